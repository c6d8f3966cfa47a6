"""Line deduplication across a corpus that arrives in batches.

The keys of all lines seen so far live in sorted runs: tables bucketed and sorted by
the line's hash, each with the document that owns the line. A new batch is
merge-anti-joined with the runs, what is left is new and becomes a run of its own.
Runs are levelled: when a level holds ``fanout`` runs they are merged into one run of
the next level, so a history of n batches is read as few runs and every line is
rewritten a logarithmic number of times. The runs are bucketed by the join key, so
history is never shuffled again; only the batch is.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm.text import WHITE_SPACE, lower_ascii, stored
from cartflow.session import new_run_dir


class LineRuns:
    """Levelled sorted runs of ``(line_key, owner)``: every line seen and who keeps it."""

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark = spark
        self.fanout = fanout
        self.levels: list[list[str]] = []
        self.folder = new_run_dir(spark, "line-runs")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of ``(owner, line_key)``; owners must follow those of earlier batches.

        A line that no run holds is new, and the batch's smallest owner keeps it.
        """
        new = lines.groupBy("line_key").agg(F.min("owner").alias("owner"))
        for run in self.runs():
            new = new.join(run, "line_key", "left_anti")
        self._write(new, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self._union(self.levels[level]), []
            level += 1
            self._write(merged, level)

    def runs(self) -> list[DataFrame]:
        """The current runs, largest level first."""
        return [self.spark.table(name) for level in reversed(self.levels) for name in level]

    def owners(self) -> DataFrame:
        """``(line_key, owner)`` of every line seen; no key is in two runs."""
        return self._union([name for level in self.levels for name in level])

    def _union(self, names: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.spark.table(name) for name in names])

    def _write(self, rows: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        name = f"line_run_{uuid.uuid4().hex}"
        (
            rows.repartition(self.buckets, "line_key")
            .write.bucketBy(self.buckets, "line_key")
            .sortBy("line_key")
            .option("path", f"{self.folder}/{name}")
            .saveAsTable(name)
        )
        self.levels[level].append(name)


def _split(text_column: str):
    return F.split(F.coalesce(F.col(text_column), F.lit("")), "\n", -1)


def line_keys(documents: DataFrame, id_column: str, text_column: str, min_chars: int) -> DataFrame:
    """``(owner, text_key, position, line_key)`` of every line long enough to be compared."""
    lines = documents.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("owner"), F.xxhash64(text_column).alias("text_key"), F.posexplode(_split(text_column)).alias("position", "line")
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).where(F.char_length("line") >= min_chars)
    return stripped.select("owner", "text_key", "position", F.unhex(F.md5(lower_ascii("line"))).alias("line_key"))


def drop_repeated_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = 10,
    batches: int = 6,
    fanout: int = 4,
) -> DataFrame:
    """``(id, n_lines, n_dropped, kept_text)``: documents without the lines of earlier ones.

    Lines are compared without surrounding white space and with A-Z lower-cased. A line
    of at least ``min_chars`` code points that several documents hold stays only in the
    one with the smallest id, there as often as it occurs. The corpus is taken in as
    ``batches`` ranges of ids, as it would be when it arrives over time; the result
    doesn't depend on their number.

    A NULL or empty text is one empty line. A document without an id has no place in
    the order: it keeps all its lines and takes none from others. Repeated rows are
    the same document and keep the same lines.
    """
    spark = documents.sparkSession
    lines = line_keys(documents, id_column, text_column, min_chars)
    edges = documents.select(F.percentile_approx(id_column, [i / batches for i in range(1, batches)])).first()[0] or []
    batch = reduce(lambda total, edge: total + (F.col("owner") > edge).cast("int"), sorted(set(edges)), F.lit(0))
    lines = stored(spark, lines.withColumn("batch", batch), "line-keys")
    runs = LineRuns(spark, fanout)
    for number in range(len(set(edges)) + 1):
        runs.add(lines.where(F.col("batch") == number).select("owner", "line_key"))
    repeated = lines.join(runs.owners(), ["line_key", "owner"], "left_anti")
    dropped = repeated.groupBy("owner", "text_key").agg(F.collect_set("position").alias("dropped"))
    texts = documents.select(id_column, text_column, F.xxhash64(text_column).alias("text_key"))
    joined = texts.join(
        dropped, (texts[id_column] == dropped.owner) & (texts.text_key == dropped.text_key), "left"
    ).select(id_column, _split(text_column).alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped"), lambda position: F.get("lines", position)
    )
    return joined.select(
        id_column,
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.when(F.size("dropped") == 0, F.array_join("lines", "\n")).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
    )
