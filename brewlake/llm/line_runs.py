"""Delete runs of lines that repeat across a corpus, keeping the first copy.

The corpus is read as sequences of line ids.  Prefix doubling names the run of
1, 2, 4, ... lines that starts at each line: the name of a run is made from the
names of its halves.  Two overlapping runs of such a length name a run of any
length, so all suffixes that begin with the same run, an interval of the
suffix array with that common prefix, share a name, and the interval's first
member is a minimum over the name.  No two suffixes are ever compared.

A repeated run counts from ``min_words`` words.  A maximal repeated run of that
size is covered by the shortest counting runs that start at its lines and the
shortest that end at them; all of these repeat as well.  So it is enough to
name two runs a line to delete every maximal run whole.

All steps are DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.functions.storage import materialize

DOCUMENT = ("doc_id", "version")
#: White space inside a line, apart from the blank.
GAPS = "\t\x0b\f\r"
#: Letters of scripts that put no white space between words; the range comes first as it is quick to test.
UNSPACED = r"\x{E00}-\x{10FFFF}&&\p{L}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsBopomofo}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"


def _word_count(line: Column) -> Column:
    """Words of a line without white space around it; single blanks are counted without a pattern search.

    Each letter of a script without spaces is a word, as are the words beside it.
    """
    gaps = reduce(Column.__or__, map(line.contains, ("  ", *GAPS)))
    blanks = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    # Such letters take three bytes or more.
    unspaced = (F.octet_length(line) > F.length(line) + 1) & line.rlike(f"[{UNSPACED}]")
    letters_and_words = F.regexp_count(line, F.lit(rf"[{UNSPACED}]|(?<!\S)(?:(?![{UNSPACED}])\S)++(?!\S)"))
    return F.when(unspaced, letters_and_words).when(gaps, F.size(F.split(line, r"\s+"))).otherwise(blanks + 1).cast("long")


def _lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, version, pos, line, words)`` of every line that is not blank."""
    split = documents.where(F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("pos", "raw")
    )
    trimmed = split.withColumn("raw", F.btrim("raw", F.lit(" " + GAPS))).where(F.col("raw") != "")
    return (
        trimmed.select(*DOCUMENT, "pos", F.xxhash64("raw", F.length("raw")).alias("line"), _word_count(F.col("raw")).alias("words"))
        .repartition(*DOCUMENT)
        .dropDuplicates([*DOCUMENT, "pos"])
    )


def counting_runs(documents: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, version, first, last, run)``: the shortest runs of ``min_words`` words from and to each line."""
    in_order = Window.partitionBy(*DOCUMENT).orderBy("pos")
    lines = _lines(documents).withColumn("through", F.sum("words").over(in_order)).withColumn("before", F.col("through") - F.col("words"))
    lines = lines.withColumn("stop", F.coalesce(F.lead("pos").over(in_order) - 1, "pos"))  # with the blank lines after it
    # from_j names the run of 2**j lines from a line on, to_j that which ends with it.
    levels = max(1, min_words).bit_length()
    lines = lines.withColumns({"from_0": F.col("line"), "to_0": F.col("line")})
    for j in range(1, levels):
        half = 2 ** (j - 1)
        lines = lines.withColumn(f"from_{j}", F.xxhash64(f"from_{j - 1}", F.lead(f"from_{j - 1}", half).over(in_order)))
        lines = lines.withColumn(f"to_{j}", F.lag(f"from_{j}", 2**j - 1).over(in_order))
    # A line belongs to the shortest run from an earlier one while fewer than min_words words lie between.
    ahead = Window.partitionBy(*DOCUMENT).orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy(*DOCUMENT).orderBy("through").rangeBetween(-(min_words - 1), 0)

    def runs(frame, first, last, name_from, name_to):
        n = F.count(F.lit(1)).over(frame)
        level = lambda names: reduce(lambda rest, j: F.when(F.col("n") < 2 ** (j + 1), F.col(names(j))).otherwise(rest), reversed(range(levels - 1)), F.col(names(levels - 1)))
        ends = {f"a_{j}": name_from(f"from_{j}") for j in range(levels)} | {f"b_{j}": name_to(f"to_{j}") for j in range(levels)}
        return (
            lines.select(*DOCUMENT, first.alias("first"), last.alias("last"), n.alias("n"), F.sum("words").over(frame).alias("total"), *(c.alias(k) for k, c in ends.items()))
            .where(F.col("total") >= min_words)
            .select(*DOCUMENT, "first", "last", F.xxhash64("n", level("a_{}".format), level("b_{}".format)).alias("run"))
        )

    forward = runs(ahead, F.col("pos"), F.max("stop").over(ahead), F.col, lambda c: F.last(c).over(ahead))
    backward = runs(behind, F.min("pos").over(behind), F.col("stop"), lambda c: F.first(c).over(behind), F.col)
    return forward.unionByName(backward)


def repeated_lines(documents: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, version, lines)``: the line numbers, from 0, that later copies of runs take up in a document."""
    runs = materialize(counting_runs(documents, min_words))
    place = F.struct(*DOCUMENT, "first")
    original = runs.groupBy("run").agg(F.min(place).alias("original"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n")
    original = materialize(original)  # so that a very common run is split in the join
    later = runs.join(original, "run").where(place > F.col("original"))
    return (
        later.select(*DOCUMENT, F.explode(F.sequence("first", "last")).alias("pos"))
        .groupBy(*DOCUMENT)
        .agg(F.collect_set("pos").alias("lines"))
    )


def drop_repeated_lines(documents: DataFrame, min_words: int = 8) -> DataFrame:
    """``documents`` without later copies of line runs of at least ``min_words`` words.

    Words stand between white space; in scripts without it, each letter counts as one.
    Copies are ordered by ``doc_id`` (null first) and line; the first stays.
    Lines are equal when they are so without white space around them; blank
    lines between a deleted line and the next line with text go with it.  A document that loses all its text goes,
    others keep all their columns, with ``text`` changed.  Null, empty and blank
    texts stay as they are.  Rows that repeat both ``doc_id`` and ``text`` count
    as one document and get the same result.
    """
    # The row is kept in one column, so that its other columns clash with nothing.
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    found = repeated_lines(documents, min_words)
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("version")), "left")
    # The text is split once, whatever its number of lines.
    text = F.transform(
        F.array(F.split("row.text", "\n")),
        lambda whole: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(whole) - 1), "lines"), lambda i: F.get(whole, i)), "\n"
        ),
    )
    # One text, or none where nothing but blank lines is left.
    left = F.when(F.col("lines").isNull(), F.array("row.text")).otherwise(F.filter(text, lambda t: t.rlike(r"\S")))
    return joined.select(F.explode(left).alias("new"), "row").select(
        *(F.col("new").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns)
    )
