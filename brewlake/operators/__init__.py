"""The shop's jobs as DataFrame transformations, one module per area.

Some jobs also ship a reference query in DuckDB SQL (``<job>.sql`` beside the
modules) that states the same result in the plain join-then-group shape; the
tests compare the Spark job with it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The reference SQL of a job, read from ``<name>.sql`` beside this module."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
