"""Importance resampling: draw the documents that look most like a target text collection.

Documents are bags of hashed features, runs of one to three words. How much more frequent
a feature's bucket is in the target than in the corpus is its gain, and a document weighs
the sum of its gains: an array of gains, indexed by bucket, scores a text in one step.
Adding a random number with a Gumbel distribution to every weight and taking the highest
scores draws without replacement, in proportion to the exponential of the weight.

The lowest score that is drawn is found without sorting the corpus. Every partition names
the median of its remaining scores, and the median of these medians, weighted by the rows
they stand for, splits the rest so that at least a quarter of it can be ruled out. Only
the drawn documents are sorted.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.llm.decontamination import words_of
from cartflow.llm.text import as_bytes, stored

#: Buckets that features are hashed into, words in the longest feature, and units of a score in one nat.
BUCKETS, LONGEST, SCALE = 10_000, 3, 1000

#: So few remaining scores are looked at directly.
FEW = 1 << 12

#: Order of the draw: high scores first, then small ids (NULL last), then the order of storage.
ORDER = [("score", "descending"), ("id", "ascending"), ("row", "ascending")]


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of every run of up to ``LONGEST`` words joined by single spaces."""
    spaced = [b" " + word for word in words]
    runs = list(map(crc32, words))
    found = list(runs)
    for length in range(1, LONGEST):
        runs = list(map(crc32, spaced[length:], runs))  # goes on from the checksum of the shorter run
        found += runs
    return np.array(found, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame, text_column: str) -> np.ndarray:
    """Features of all texts in each bucket."""

    def run(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                counts += np.bincount(feature_buckets(words_of(text)), minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for row in texts.select(text_column).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n  # at most BUCKETS rows
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket: the scaled log ratio of its smoothed shares of the target and of the corpus."""
    in_corpus, in_target = float(corpus.sum()), float(target.sum())
    ratios = ((t + 1.0) * (in_corpus + BUCKETS) / ((s + 1.0) * (in_target + BUCKETS)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray, id_column: str, text_column: str) -> DataFrame:
    """``(id, n_words, n_features, weight)`` of every row; a text without words weighs 0."""
    sent = documents.sparkSession.sparkContext.broadcast(gains)
    names = ["n_words", "n_features", "weight"]

    def run(batches):
        for batch in batches:
            rows = np.zeros((batch.num_rows, 3), np.int64)
            for number, text in enumerate(as_bytes(batch.column(1))):
                words = words_of(text)
                buckets = feature_buckets(words)
                rows[number] = len(words), len(buckets), sent.value[buckets].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], ["id", *names])

    schema = T.StructType([T.StructField("id", documents.schema[id_column].dataType), *(T.StructField(name, T.LongType()) for name in names)])
    return documents.select(id_column, text_column).mapInArrow(run, schema)


def _not_after(key) -> F.Column:
    """True for the rows that are drawn no later than ``key``, a row with score, id and row."""
    if key.id is None:
        earlier = F.col("id").isNotNull() | (F.col("row") <= key.row)
    else:
        earlier = (F.col("id") < F.lit(key.id)) | ((F.col("id") == F.lit(key.id)) & (F.col("row") <= key.row))
    return (F.col("score") > key.score) | ((F.col("score") == key.score) & F.coalesce(earlier, F.lit(False)))


def nth_in_order(rows: DataFrame, place: int):
    """The row ``(score, id, row)`` at ``place``, from 1, in the order of the draw.

    Every step asks each partition for the median of its rows that are still in question and
    rules out the rows on one side of the weighted median of these: at least a quarter.
    """
    rows = rows.select("score", "id", "row")
    schema = T.StructType([*rows.schema.fields, T.StructField("size", T.LongType())])

    def medians(batches):
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            middle = table.sort_by(ORDER).slice((table.num_rows - 1) // 2, 1)
            yield from middle.append_column("size", pa.array([table.num_rows])).to_batches()

    in_order = [F.col("score").desc(), F.col("id").asc_nulls_last(), "row"]
    left = rows
    while True:
        # one row for each partition
        found = left.mapInArrow(medians, schema).orderBy(*in_order).collect()
        size = sum(median.size for median in found)
        if size <= FEW:
            return left.orderBy(*in_order).collect()[place - 1]
        reached = np.cumsum([median.size for median in found])
        pivot = found[int(np.searchsorted(reached, size / 2))]
        before = left.where(_not_after(pivot)).count()
        if place <= before:
            left = left.where(_not_after(pivot))
        else:
            left, place = left.where(~_not_after(pivot)), place - before


def ranked(winners: DataFrame) -> DataFrame:
    """``winners`` with their ``rank`` from 1 in the order of the draw; partitions are numbered by their sizes."""
    in_order = winners.orderBy(F.col("score").desc(), F.col("id").asc_nulls_last(), "row")
    placed = in_order.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id())
    placed = stored(winners.sparkSession, placed, "drawn")
    parts = placed.groupBy("part").agg(F.count("*").alias("size"), F.min("at").alias("first"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")  # a row for each partition
    starts = parts.select("part", (before + 1 - F.col("first")).alias("start"))
    return placed.join(starts, "part").withColumn("rank", F.col("at") + F.col("start")).drop("part", "at", "start")


def resample(
    documents: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """``(id, n_words, n_features, weight, score, rank)`` of every row of ``documents``.

    ``percent`` of the rows with at least ``min_words`` words are drawn, rounded down; ``rank``
    counts them from 1 in the order of their scores and is NULL for all others. ``target``
    needs a column ``text_column`` too. A NULL text has no words. Rows with the same id have
    the same random part; repeated rows are drawn one by one, and a NULL id counts as empty.
    """
    spark = documents.sparkSession
    gains = bucket_gains(bucket_counts(documents, text_column), bucket_counts(target, text_column))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    rows = weigh_documents(documents, gains, id_column, text_column)
    rows = stored(spark, rows.select("*", (F.col("weight") + gumbel).alias("score"), F.monotonically_increasing_id().alias("row")), "weighed")
    eligible = rows.where(F.col("n_words") >= min_words)
    n = eligible.count() * percent // 100
    if n:
        won = (F.col("n_words") >= min_words) & _not_after(nth_in_order(eligible, n))
        rows = ranked(rows.where(won)).unionByName(rows.where(~won), allowMissingColumns=True)
    else:
        rows = rows.withColumn("rank", F.lit(None).cast("long"))
    return rows.select(F.col("id").alias(id_column), "n_words", "n_features", "weight", "score", "rank")
