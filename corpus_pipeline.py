"""Prepare a document table for training: from raw documents to packed sequences.

The stages run one after the other, each on what the one before it kept:
documents in no known language go, repeated runs of lines are cut, one document
of each group of near-duplicates stays, documents that hold benchmark items go,
and the rest is packed into sequences.  Every stage takes
``(spark, docs, tables_dir)``; all but the last return the columns of the
document table.  Between stages the documents are written to the cluster's
shared folder and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.storage import new_folder
from brewlake.llm import decontaminate, jobs, language, line_runs, packing, simhash


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as those without text."""
    return language.drop_unidentified(docs, language.train(docs.where(~jobs.held_out()), jobs.VOCABULARY))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document or line has; their length is counted anew."""
    return line_runs.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE, jobs.MAX_BITS)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every piece and its place in the training sequences."""
    return packing.pack(docs, jobs.TOKENIZER, jobs.END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", cut_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_copies", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the document table; the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        folder = new_folder(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, tables_dir)
