"""Relational building blocks: tagged unions, lookups, semi and anti joins, top-k.

These are thin compositions of DataFrame calls with one purpose each, so that the
models read as a sequence of named steps and every step can be tested alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Stack same-schema frames, keep duplicates and record each row's origin."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def union_keys(frames: Sequence[DataFrame], col: str) -> DataFrame:
    """Distinct values of ``col`` found in any of the frames."""
    out = frames[0].select(col)
    for df in frames[1:]:
        out = out.union(df.select(col))
    return out.distinct()


def denormalize(df: DataFrame, lookups: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join each ``(lookup, key)`` in turn; unmatched rows keep NULL attributes.

    A key present k times in a lookup yields k rows, as a SQL left join does.
    """
    out = df
    for lookup, key in lookups:
        out = out.join(lookup, key, "left")
    return out


def keep_matching(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys``, never duplicated (a semi join)."""
    return df.join(keys, on, "left_semi")


def orphans(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row.

    NULL keys are skipped: a relationship says nothing about a missing key.
    """
    return child.where(F.col(on).isNotNull()).join(parent.select(on), on, "left_anti")


def duplicates(df: DataFrame, keys: Sequence[str], count_col: str = "occurrences") -> DataFrame:
    """One row per key combination found in more than one row, with its count.

    NULLs group together, as in SQL ``GROUP BY``.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the ``k`` first rows of each ``by`` group under ``order``, numbered from 1.

    ``order`` must be a total order (end it with a unique column) so the result is
    deterministic. Spark plans the ``row_number() <= k`` filter with a partial
    window-group limit before the shuffle, so each map task forwards at most ``k``
    rows per group: a hot group never reaches one task whole.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint")).where(F.col(rank_col) <= k)


def ordered_scan(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    how: str = "sum",
    exclusive: bool = True,
    chunk_size: int = 1 << 16,
) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value_col`` along integer ``order_col`` within ``by``.

    A single window over a whole group would put a hot group (one huge file, one
    heavy user) into one task. Instead rows are cut into chunks of ``chunk_size``
    consecutive ``order_col`` values: each chunk is scanned by its own window, the
    chunk totals (one row per chunk) are scanned per group, and each row adds the
    total of the chunks before its own. ``exclusive`` leaves the row's own value out.
    NULL values are skipped; a group with nothing before a row gives NULL for max
    and 0 for sum.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    chunk = F.floor(F.col(order_col) / F.lit(chunk_size)).cast("bigint")
    chunked = df.withColumn("_chunk", chunk)
    upto = Window.unboundedPreceding, (-1 if exclusive else Window.currentRow)
    within = Window.partitionBy(*by, "_chunk").orderBy(order_col).rowsBetween(*upto)
    rows = chunked.withColumn("_within", agg(value_col).over(within))
    totals = chunked.groupBy(*by, "_chunk").agg(agg(value_col).alias("_total"))
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*by, "_chunk", agg("_total").over(before).alias("_carry"))
    joined = rows.join(carry, [*by, "_chunk"], "left")
    if how == "sum":
        combined = F.coalesce(F.col("_within"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    else:
        combined = F.greatest(F.col("_within"), F.col("_carry"))
    return joined.withColumn(out_col, combined).drop("_chunk", "_within", "_carry")


def with_copies(rows: DataFrame, count: str, chunk: int = 1 << 16) -> DataFrame:
    """Every row as many times as its column ``count`` says, without that column.

    Many copies of one row are dealt to all tasks in chunks.
    """
    chunks = F.sequence(F.lit(0), F.ceil(F.col(count) / chunk).cast("int") - 1)
    dealt = rows.select("*", F.explode(chunks).alias("_chunk")).repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    size = F.least(F.lit(chunk), F.col(count) - F.col("_chunk") * chunk).cast("int")
    return dealt.select(*[column for column in rows.columns if column != count], F.explode(F.array_repeat(F.lit(1), size)).alias("_copy")).drop("_copy")
