"""Shared pieces of the table-change jobs.

A change job applies a feed of logged requests to the tables.  Applying the
feed equals applying its requests one at a time in ``seq`` order, apart from
the values of new ids, but no job loops over requests: "first valid request
wins", "last valid request wins" and "quantities add" are aggregations per
key, so every job is a few joins and group-bys over whole tables.

New ids are ``max(id) + seq`` (``max(id) + seq x k + position`` for child
rows, ``k`` the longest list in the feed): deterministic, so a rerun from the
same inputs writes the same tables, and free of any global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.sources.sinks import write_tables


def max_id(df: DataFrame, col: str = "id") -> int:
    """The largest id of a table (0 when empty); one number, taken to the driver."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def first_reason(*checks: Column) -> Column:
    """The first non-NULL reason among ``checks`` (each a reason string or NULL)."""
    return F.coalesce(*checks)


def reason_if(cond: Column, reason: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(reason))


def save(folder: str, tables: dict[str, DataFrame], rejects: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write the changed tables (and the rejects) to a new folder; return them read back."""
    out = dict(tables)
    if rejects is not None:
        out["rejects"] = rejects.select("seq", "reason")
    return write_tables(out, folder)
