"""Judge urls by allow and block rules for hosts and paths.

A rule names a host and the start of a path; it fits the host and all its
subdomains, and the longest fitting rule decides.  Written with the host's
labels reversed, ``org.example/es/``, a rule is a prefix, and the urls it fits
lie in one interval of the sorted keys.  Urls and rules are sorted together in
range partitions and swept once: each rule brings the stack of rules that
enclose it, the latest stack holds for the urls after it, and the rules that
ended before a url are popped by comparing prefixes.  The stack that is active
where a partition starts is handed on from the partitions before it.

All steps are DataFrame functions; neither rules nor urls are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions.storage import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Ends the host in a key; no host holds it, and it sorts before all labels.
HOST_END = "\x01"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _stacks(rules: DataFrame) -> DataFrame:
    """``(key, stack)``: each rule's key with itself and all rules whose key is a prefix of it."""
    host = F.translate("host", UPPER, LOWER)
    named = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .select(
            F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(HOST_END), "path").alias("key"),
            F.concat(host, "path").alias("rule"),
            F.length("host").alias("host_length"),
            "verdict",
        )
        .groupBy("key")  # of rules for the same urls, 'block' wins
        .agg(F.max("rule").alias("rule"), F.max("host_length").alias("host_length"), F.max("verdict").alias("verdict"))
    )
    prefixes = named.select(
        F.col("key").alias("inner"),
        F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", F.lit(1), n))).alias("key"),
    )
    return (
        prefixes.join(named, "key")
        .groupBy(F.col("inner").alias("key"))
        .agg(F.collect_list(F.struct("key", F.length("rule").alias("length"), "host_length", "rule", "verdict")).alias("stack"))
    )


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``(url, rule, verdict)`` of each distinct ``url`` that is not null.

    ``rules`` holds ``host``, ``path`` and ``verdict`` ('allow' or 'block').
    The longest rule (host and path together) decides, on equal length that
    with the longer host, and 'block' between rules for the same host and path.  Without a fitting
    rule, ``rule`` is null and ``verdict`` is ``default``.  Rules with a null
    part fit nothing; empty tables are fine; other columns are ignored.
    """
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    host, path = host_and_path(F.col("url"))
    labels = F.reverse(F.split("host", r"\."))
    # A url asks once for its host and once for each domain above it.
    asked = (
        distinct.select("url", host.alias("host"), path.alias("path"))
        .select("url", "path", labels.alias("labels"))
        .select("url", "path", "labels", F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("n"))
        .select("url", F.concat(F.array_join(F.slice("labels", F.lit(1), F.col("n")), "."), F.lit(HOST_END), "path").alias("key"))
    )
    starts = _stacks(rules)
    both = starts.select("key", F.lit(None).cast("string").alias("url"), "stack").unionByName(asked, allowMissingColumns=True)
    # Many urls can share a key, so the url takes part in the order.
    order = [F.col("key"), F.col("url").asc_nulls_first()]
    events = materialize(both.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    # One row a partition: its last stack, then the last one of the partitions before it.
    last = events.groupBy("part").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("stack"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed = last.select("part", F.last("stack", ignorenulls=True).over(before).alias("stack")).where(F.col("stack").isNotNull())
    swept = events.unionByName(handed.withColumns({"key": F.lit(""), "url": F.lit(None).cast("string")})).withColumn(
        "stack", F.last("stack", ignorenulls=True).over(Window.partitionBy("part").orderBy(*order))
    )
    fitting = F.filter("stack", lambda r: F.col("key").startswith(r["key"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(r["length"], r["host_length"], r["verdict"], r["rule"])))
    return (
        swept.where(F.col("url").isNotNull())
        .select("url", best.alias("best"))
        .groupBy("url")
        .agg(F.max("best").alias("best"))
        .select("url", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
