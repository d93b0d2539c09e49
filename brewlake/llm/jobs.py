"""The corpus operators with production parameters over a folder of tables.

Each job takes ``(spark, tables_dir)`` and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm import decontaminate, html_text, language, licenses, line_runs, manifest, packing, personal, repeated_passages, simhash, url_rules, vector_graph, whitening

#: Tokenizer file (in the folder TOKENIZER_DIR) and end-of-document id of the training runs.
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the 4096-token training sequences, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), TOKENIZER, END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


#: Words in a shingle, and bits in which near-duplicate fingerprints may differ.
SHINGLE, MAX_BITS = 4, 4


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), SHINGLE, MAX_BITS)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


#: The crawl's rules: top-level domains and language sections that are wanted or not.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the url rules allow or block each page, and by which rule."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    host, path = url_rules.host_and_path(F.col("url"))
    judged = url_rules.judge(pages, rules)
    return pages.join(judged, "url", "left").select(
        "page_id", host.alias("host"), path.alias("path"), "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")
    )


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the runs of lines that an earlier document or line already has."""
    return line_runs.drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


#: Public vocabulary whose pieces tell languages apart.
VOCABULARY = "piece_bpe_32k.model"


def held_out() -> Column:
    """A third of the documents, by checksum of the id, that no language model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model of the labelled documents that are not held out."""
    documents = _table(spark, tables_dir, "documents")
    model = language.train(documents.where(~held_out()), VOCABULARY)
    return language.identify(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    found = html_text.extract(_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    found = personal.find_personal_data(_table(spark, tables_dir, "documents"))
    sure = F.filter("spans", lambda s: s["pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = map(of, ("email", "ip", "card", "phone"))
    return found.select("doc_id", *counts, F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


#: Phrases that name a license wherever they occur.
LICENSE_PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names by a phrase or by its notice."""
    phrases = [licenses.Template(label, text, phrase=True) for label, text in LICENSE_PHRASES]
    found = licenses.scan(_table(spark, tables_dir, "documents"), [*phrases, *licenses.notices()])
    matches = F.coalesce("matches", F.array())
    base = F.filter(matches, lambda m: m["phrase"])
    starts = F.transform(base, lambda m: m["first_word"])
    named = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        named(base).alias("base_labels"),
        named(matches).alias("labels"),
        F.coalesce(F.array_max(F.transform(matches, lambda m: m["cover"])), F.lit(0.0)).alias("score"),
    )


def find_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document holds, and how much of them."""
    found = decontaminate.find_test_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "score", "last_word")


#: Cosine from which two embeddings of a label count as near-duplicates.
COSINE = 0.93


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-duplicates every embedding has, its group, and whether it stays as the group's first."""
    found = vector_graph.near_duplicates(_table(spark, tables_dir, "embeddings"), COSINE)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


#: Consecutive words from which a passage of an earlier document counts as repeated.
PASSAGE = 13


def drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier document, and a checksum of the others."""
    found = repeated_passages.drop_repeated_passages(_table(spark, tables_dir, "documents"), PASSAGE)
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest's hashes of every document, and whether a copy of it proves to be unchanged.

    The copies of about half the documents, by checksum of the id, have lost their line ends.
    """
    damaged = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    received = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = manifest.manifest(_table(spark, tables_dir, "documents"), received)
    return rows.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof(F.col("path")).alias("proof_sha256"),
        manifest.fold(F.col("received"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


#: Components that the whitened embeddings keep.
COMPONENTS = 8


def whiten_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's whitened coordinates on the components of most variance."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"), COMPONENTS)
