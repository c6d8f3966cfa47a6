"""Mixing the sources of a corpus to target weights.

Every source gets a share of the corpus's words by its weight, and its documents are
taken in a random order until the share is used up, starting over when a source is too
small. The order is a hash of the document, so it is the same in every run. A source's
key space is cut into equal ranges, which spread even one dominant source over many
tasks; word counts are summed per range, and the running totals of the few ranges plus
a running sum inside each range give every document its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.text import stored

#: Ranges that a source's key space is cut into (a power of two).
RANGES = 4096


def target_sizes(sizes: dict, weights: tuple[float, ...], max_epochs: int) -> dict:
    """Words to take from each source.

    Sources in code-point order (NULL last) weigh ``weights`` in turn and share the
    total. None gives more than ``max_epochs`` times its size; what it can't give is
    shared among the others by weight.
    """
    ordered = sorted((source for source in sizes if source is not None)) + [None] * (None in sizes)
    weight = {source: weights[i % len(weights)] for i, source in enumerate(ordered)}
    left, open_sources, target = float(sum(sizes.values())), list(ordered), {}
    while open_sources:
        share = left / sum(weight[source] for source in open_sources)
        full = [source for source in open_sources if share * weight[source] >= max_epochs * sizes[source]]
        if not full:
            return target | {source: share * weight[source] for source in open_sources}
        target |= {source: float(max_epochs * sizes[source]) for source in full}
        left = max(0.0, left - sum(target[source] for source in full))
        open_sources = [source for source in open_sources if source not in full]
    return target


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """``(id, size, source_size, target, taken, mix_key)``: the words taken of each document.

    ``taken`` counts repeats: a document of a source that is used up one and a half times
    gives one or two times its ``size``, and the one document at the cut gives a part.
    The words taken from a source add up to its ``target``, rounded to whole words.
    Documents of no words, and a NULL text has none, give nothing. Repeated rows are
    documents of their own. Only one row per source passes through the driver.
    """
    spark = documents.sparkSession
    key = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    rows = documents.select(
        F.col(id_column),
        F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        key.alias("mix_key"),
    )
    rows = stored(spark, rows.withColumn("part", F.shiftrightunsigned("mix_key", 64 - RANGES.bit_length() + 1)), "mix-sizes")
    ranges = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sizes = {row.source: row.size for row in ranges.groupBy("source").agg(F.sum("part_size").alias("size")).collect()}
    targets = target_sizes(sizes, weights, max_epochs)
    table = spark.createDataFrame(
        [(source, size, targets[source]) for source, size in sizes.items()],
        f"source {rows.schema['source'].dataType.simpleString()}, source_size long, target double",
    )
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size")
    starts = ranges.select(F.col("source").alias("of"), F.col("part").alias("at"), before.alias("start"))
    starts = starts.join(table, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    inside = Window.partitionBy("source", "part").orderBy("mix_key", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("end", F.sum("size").over(inside)).join(
        starts, F.col("of").eqNullSafe(F.col("source")) & (F.col("at") == F.col("part"))
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size") - F.col("start") - F.col("end") + F.col("size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0).cast("long"), F.least(rest, F.col("size")))
    return placed.select(id_column, "size", "source_size", "target", taken.alias("taken"), "mix_key")


def mixed_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """The mixed corpus itself: ``documents`` with a row for each time a document is used.

    Documents stay whole, so the one at a source's cut is used once more if at least
    half of it fits. All columns are kept as they are. Repeated rows share the uses of all
    of them: each gets the whole part of its share, and one more with the odds of the rest.
    """
    mix = mix_sources(documents, id_column, text_column, source_column, weights, max_epochs, seed)
    times = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("long")
    uses = mix.groupBy("mix_key").agg(F.sum(times).alias("uses"), F.count("*").alias("rows")).where("uses > 0")
    keyed = documents.select(F.struct("*").alias("document"), F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)).alias("mix_key"))
    drawn = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col("rows")) < F.col("uses") % F.col("rows")
    own = (F.floor(F.col("uses") / F.col("rows")) + drawn.cast("long")).cast("int")
    numbered = keyed.join(uses, "mix_key").select("document", own.alias("times"))
    copies = numbered.select("document", F.explode(F.array_repeat(F.lit(1), F.col("times"))))
    return copies.select("document.*")
