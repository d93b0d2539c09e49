"""Positions, pages and paging summaries.

The shop's list pages are ``LIMIT n OFFSET (page - 1) * n`` over a sort.  As a
whole-table job that becomes a 1-based ``position`` per row and
``page = (position - 1) div n + 1``.

A global position must not be computed with an unpartitioned window, which
moves every row into one task.  ``global_position`` instead range-partitions
the rows on the sort key (balanced by sampling, since the key ends with a
unique id), numbers rows inside each sorted partition, checkpoints that, and
adds to each partition the row count of all partitions before it.  Only one
row per partition ever meets in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions.storage import materialize

_PART = "_bl_part"
_LOCAL = "_bl_local"
_COUNT = "_bl_count"
_OFFSET = "_bl_offset"


def page_of(position: Column, size: int) -> Column:
    """1-based page of a 1-based position for pages of ``size`` rows."""
    return F.floor((position - 1) / size).cast("long") + 1


def total_pages(total: Column, size: int) -> Column:
    """Ceiling division ``(total + size - 1) div size``."""
    return F.floor((total + (size - 1)) / size).cast("long")


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    result is deterministic.  The work is spread over all partitions.
    """
    ranked = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        # Inside one partition the generated id counts rows in sorted order
        # from (partition << 33); subtracting that base gives the local index.
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    )
    ranked = materialize(ranked)
    offsets = (
        ranked.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias(_COUNT))
        # One row per partition: a running sum over them is tiny.
        .withColumn(
            _OFFSET,
            F.coalesce(
                F.sum(_COUNT).over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .drop(_COUNT)
    )
    return (
        ranked.join(offsets, _PART)
        .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL) + 1).cast("long"))
        .drop(_PART, _LOCAL, _OFFSET)
    )


def group_position(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position of each row within its group of ``keys``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def spread_position(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """``group_position`` for groups too large for one task; the keys must not be NULL.

    Rows get their place in the order of keys and ``order`` over all tasks,
    from which the place of their group's first row is taken off.
    """
    placed = global_position(df, [*[F.col(k) for k in keys], *order], name)
    first = placed.groupBy(*keys).agg(F.min(name).alias(_OFFSET))
    return placed.join(first, list(keys)).withColumn(name, F.col(name) - F.col(_OFFSET) + 1).drop(_OFFSET)


def with_page(df: DataFrame, size: int, position: str = "position", name: str = "page") -> DataFrame:
    return df.withColumn(name, page_of(F.col(position), size))


def count_summary(df: DataFrame, size: int, with_next: bool = False) -> DataFrame:
    """One row: ``total_items`` and ``total_page`` for pages of ``size`` rows."""
    out = df.agg(F.count(F.lit(1)).alias("total_items")).withColumn(
        "total_page", total_pages(F.col("total_items"), size)
    )
    if with_next:
        out = out.withColumn("has_next", F.col("total_page") > 1)
    return out


def page_summary(df: DataFrame, size: int) -> DataFrame:
    """One row per page of a list over ``df``, as the shop's responses show it.

    The row count is a single number, so it is taken to the driver and the
    pages are generated by a distributed range.
    """
    spark = df.sparkSession
    total = df.count()
    pages = (total + size - 1) // size
    return (
        spark.range(1, pages + 1)
        .select(F.col("id").alias("page"))
        .withColumn("limit", F.lit(size).cast("long"))
        .withColumn("total_items", F.lit(total).cast("long"))
        .withColumn("total_page", F.lit(pages).cast("long"))
        .withColumn("has_prev", F.col("page") > 1)
        .withColumn("has_next", F.col("page") < F.col("total_page"))
        .withColumn(
            "rows_on_page",
            F.least(F.col("limit"), F.col("total_items") - (F.col("page") - 1) * F.col("limit")).cast("long"),
        )
    )
