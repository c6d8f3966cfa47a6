"""Prepare a text corpus for training a language model.

The stages run in order, each on all that the one before kept: drop texts of bad
quality, keep one document of each group of near-duplicates, drop documents that repeat
benchmark passages, mix the sources to their target weights, and write the result as
token ids. Every stage is written to the shared work folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm import decontamination, jobs, mixing, quality, simhash, token_store
from cartflow.llm.text import corpus_table, stored
from cartflow.session import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose text is likely good."""
    model = jobs.learned_quality(spark, sf_dir, docs)
    return quality.score_quality(docs, model, keep="all").where(F.col("score") >= jobs.QUALITY_THRESHOLD).select(*docs.columns)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key`` of their own, since ids can be NULL or repeated."""
    return stored(spark, docs.withColumn("row_key", F.monotonically_increasing_id()), "numbered")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, one without an id only if none has one."""
    rows = numbered(spark, docs)
    groups = simhash.near_duplicates(rows, "row_key").join(rows.select("row_key", "doc_id"), "row_key")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    return rows.join(first.select("first.row_key"), "row_key", "left_semi").select(*docs.columns)


def not_in_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that repeat no passage of a benchmark item."""
    rows = numbered(spark, docs)
    hits = decontamination.benchmark_hits(rows, corpus_table(spark, sf_dir, "benchmark"), "row_key")
    return rows.join(hits.where("n_hit > 0").select("row_key"), "row_key", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix uses them."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store; return each document's place and checksum as read back from it."""
    path = new_run_dir(spark, "corpus-tokens")
    token_store.write_tokens(docs, path, jobs.tokenizer_file("byte_bpe_50k.json"), jobs.END_ID)
    return token_store.read_documents(spark, path)


STAGES = [
    ("quality classifier", good_quality),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", not_in_benchmarks),
    ("mixing sources to target weights", mixed_sources),
    ("token-ID / binary output", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir`` and return the last one's result."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.split()[0].lower())
    return docs
