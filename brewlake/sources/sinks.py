"""Writers: typed tables and JSON exports, always into a new folder.

A writer never replaces its inputs: it refuses an existing folder
(``errorifexists``), and returns the rows as read back from what it wrote, so
later steps depend on the written files rather than on a long lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

# Timestamps keep their microseconds; NULL fields are left out of the JSON.
JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_json(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as JSON lines (optionally partitioned) and return the rows read back."""
    writer = df.write.mode("errorifexists").options(**JSON_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    back = df.sparkSession.read.schema(df.schema).options(**JSON_OPTIONS).json(path)
    return back.select(*df.columns)


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table as Parquet under ``folder/<name>.parquet`` and return them read back."""
    out = {}
    for name, df in tables.items():
        path = os.path.join(folder, f"{name}.parquet")
        df.write.mode("errorifexists").parquet(path)
        out[name] = df.sparkSession.read.parquet(path)
    return out
