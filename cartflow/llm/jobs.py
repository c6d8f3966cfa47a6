"""Corpus jobs over a folder of tables: ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``.

Every job takes a session and the folder and returns one row per document, vector or
page. The operators themselves are in the other modules and return texts, spans and
files; these jobs reduce them to ids, counts and checksums that are quick to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm import (
    collocations,
    decontamination,
    importance,
    lattice_lm,
    line_dedup,
    mixing,
    packing,
    quality,
    simhash,
    token_counts,
    token_store,
    url_filter,
)
from cartflow.llm.text import corpus_table, held_out
from cartflow.llm.vector_dedup import near_duplicate_vectors
from cartflow.session import new_run_dir

#: Texts that score below this are taken for bad ones.
QUALITY_THRESHOLD = 0.3

#: Share of documents, one in so many, kept for measuring what was learned.
QUALITY_FOLDS, LANGUAGE_FOLDS = 5, 10

#: Id that ends a document in the token store.
END_ID = 2

#: Tokens in a training sequence.
SEQUENCE = 1024

URL_RULES = [
    url_filter.Rule.parse("allow", "com/"),
    url_filter.Rule.parse("block", "example.com/en/"),
    url_filter.Rule.parse("allow", "www.example.com/en/"),
    url_filter.Rule.parse("block", "net/es/"),
    url_filter.Rule.parse("block", "net/fr/"),
]


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def learned_quality(spark: SparkSession, folder: str, documents: DataFrame) -> quality.QualityModel:
    """The quality model of a corpus, from its labelled documents that are not held out."""
    labels = corpus_table(spark, folder, "labels").where(~held_out("doc_id", QUALITY_FOLDS))
    return quality.learn_quality(documents, labels)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by compression with good and bad text."""
    documents = corpus_table(spark, folder, "documents")
    scored = quality.score_quality(documents, learned_quality(spark, folder, documents))
    return scored.select(
        "doc_id",
        held_out("doc_id", QUALITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings."""
    return near_duplicate_vectors(corpus_table(spark, folder, "embeddings"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines of earlier ones, as a checksum."""
    kept = line_dedup.drop_repeated_lines(corpus_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token ids and return what the written files hold of each document."""
    path = new_run_dir(spark, "tokens")
    documents = corpus_table(spark, folder, "documents")
    token_store.write_tokens(documents, path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_store.read_documents(spark, path)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents."""
    return simhash.near_duplicates(corpus_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.judge_urls(corpus_table(spark, folder, "pages"), URL_RULES)


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under the corpus's language model."""
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    return lattice_lm.score_documents(corpus_table(spark, folder, "documents"), vocabulary, folds=LANGUAGE_FOLDS)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context window."""
    return token_counts.count_document_tokens(corpus_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return mixing.mix_sources(corpus_table(spark, folder, "documents")).drop("mix_key")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat passages of benchmark items."""
    hits = decontamination.benchmark_hits(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The most strongly bound phrases of each language."""
    return collocations.mine_phrases(corpus_table(spark, folder, "documents"))


def documents_like_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents that look most like the benchmark texts."""
    drawn = importance.resample(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences, with a checksum of each piece."""
    documents = corpus_table(spark, folder, "documents")
    pieces = packing.token_pieces(documents, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE)
