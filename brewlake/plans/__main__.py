"""Run one job: ``python -m brewlake.plans NAME TABLES_DIR [OUTPUT_DIR]``.

Without an output folder the first rows are printed; with one, the result is
written there as Parquet.  ``python -m brewlake.plans --list`` names the jobs.
"""

from __future__ import annotations

import sys

from brewlake import session
from brewlake.plans import JOBS


def main(argv: list[str]) -> int:
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "--list":
        print("\n".join(sorted(JOBS)))
        return 0
    name, tables_dir = argv[0], argv[1]
    spark = session.build()
    result = JOBS[name](spark, tables_dir)
    if len(argv) > 2:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        result.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
