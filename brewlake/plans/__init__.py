"""Ready-to-run jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``JOBS`` names every job; ``python -m brewlake.plans NAME TABLES_DIR`` runs one.
"""

from __future__ import annotations

from brewlake.plans import  catalog, changes, orders, reports

JOBS = {
    name: getattr(module, name)
    for module in (catalog, orders, reports, changes,)
    for name in dir(module)
    if not name.startswith("_")
    and name != "log_source"
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
}
