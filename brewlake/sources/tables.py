"""Typed loading of the shop's extract tables.

Each table is one Parquet dataset named after the table.  Reading never infers
types: the file's columns are brought to the declared schema by one projection
(``conform``), so an older extract that lacks a later column gets the column's
declared default and a retired column is dropped.  The projection is a plain
``select``, so column pruning and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.sources.schema import DEFAULTS, SCHEMAS


def conform(df: DataFrame, table: str) -> DataFrame:
    """Bring ``df`` to the declared schema of ``table``.

    Present columns are cast to their declared type (``try_cast`` semantics are
    not used: a type that cannot be cast is a broken extract and should fail).
    Absent columns take the declared default, else NULL.  Extra columns are
    dropped.
    """
    schema = SCHEMAS[table]
    present = {f.name: f.dataType for f in df.schema.fields}
    defaults = DEFAULTS.get(table, {})
    cols: list[Column] = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            if present[f.name] != f.dataType:
                c = c.cast(f.dataType)
            # The default set for reading ends here; written tables don't carry it.
            cols.append(c.alias(f.name, metadata={}) if f.name in defaults else c.alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def table_path(tables_dir: str, table: str) -> str:
    return os.path.join(tables_dir, f"{table}.parquet")


def _reading_schema(found: T.StructType, table: str) -> T.StructType:
    """The declared columns with the types of the files and the value for files that lack them."""
    types = {f.name: f.dataType for f in found.fields}
    defaults = DEFAULTS.get(table, {})
    fields = []
    for f in SCHEMAS[table].fields:
        # Spark's Parquet reader fills a column that a file lacks with this value.
        absent = {"EXISTS_DEFAULT": str(defaults[f.name]).lower()} if f.name in defaults else {}
        fields.append(T.StructField(f.name, types.get(f.name, f.dataType), True, absent))
    return T.StructType(fields)


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one extract with its declared schema.

    The extract's folder may hold older files beside newer ones: each column
    is read from the files that have it and takes its default in the others.
    """
    path = table_path(tables_dir, table)
    found = spark.read.parquet(path).schema
    return conform(spark.read.schema(_reading_schema(found, table)).parquet(path), table)


def read_database_table(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], partitions: int = 64
) -> DataFrame:
    """Read one table straight from the shop's database over JDBC, in ``partitions`` id ranges.

    The id bounds come from one ``min/max`` query; each partition then reads
    its own id range in parallel.  The result has the declared schema.
    """
    bounds = spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {table}) AS b", properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        df = spark.read.jdbc(
            url,
            table,
            column="id",
            lowerBound=int(bounds["lo"]),
            upperBound=int(bounds["hi"]) + 1,
            numPartitions=partitions,
            properties=properties,
        )
    return conform(df, table)


class Shop:
    """The shop's tables in one folder, loaded lazily and typed.

    ``Shop(spark, path).products`` is the products table as a DataFrame.  Each
    attribute is created once per instance; Spark evaluates nothing until an
    action runs.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)


def load_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All twelve tables of a folder as typed DataFrames."""
    return {name: read_table(spark, tables_dir, name) for name in SCHEMAS}


def lookup(lookups: DataFrame, kind: str, name_col: str = "name", id_col: str = "id") -> DataFrame:
    """The ``(id, name)`` pairs of one lookup kind, one row per id.

    Rows equal in ``(kind, id)`` are copies of one database row, so one row per
    id is kept.  The result is tiny (a few rows per kind) and Spark broadcasts
    it at run time once its measured size is under the broadcast threshold.
    """
    return (
        lookups.where(F.col("kind") == kind)
        .select(F.col("id").alias(id_col), F.col("name").alias(name_col))
        .dropDuplicates([id_col])
    )


def links(product_links: DataFrame, kind: str) -> DataFrame:
    """Rows of one kind of the product link tables."""
    return product_links.where(F.col("kind") == kind)
