"""Declarative data-quality checks as DataFrame operators.

Every check returns its violations as a DataFrame; a check passes when that frame is
empty. Row-level checks on one table are fused into a single aggregation, and
relationship checks aggregate the child per key before the anti join, so a hot key
(the staple product) is reduced map-side to one row per task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import surrogate_key


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, null_rows)`` for each column, from one scan of ``df``.

    Empty text is not NULL.
    """
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows")) for i, c in enumerate(columns)]
    )
    return wide.select(F.explode(entries).alias("e")).select("e.column_name", "e.null_rows")


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """``(value, occurrences)`` for each non-NULL value found in more than one row.

    ``value`` is the value as text (integers in plain decimal).
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.col(column).cast("string").alias("value"), "occurrences")
    )


def repeated_hashes(df: DataFrame, column: str, parts: Sequence[str]) -> DataFrame:
    """:func:`repeated_values` of a column of surrogate keys, hashes of the integer columns ``parts``.

    Where each key is the hash of its row's parts, rows are counted by these, which take a
    fraction of the space of hashes in a shuffle. If a single one is not, all are counted by key.
    """
    keyed = df.where(F.col(column).isNotNull())
    hashed = keyed.select(F.bool_and(F.col(column) == surrogate_key(*parts))).scalar()
    by_parts = keyed.where(hashed).groupBy(*parts).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return by_parts.select(surrogate_key(*parts).alias("value"), "occurrences").unionByName(repeated_values(keyed.where(~hashed), column))


def disallowed_values(df: DataFrame, column: str, accepted: Sequence) -> DataFrame:
    """``(value, occurrences)`` for each distinct non-NULL value outside ``accepted``.

    Text compares exactly: case and surrounding spaces matter.
    """
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(accepted)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(c.cast("string").alias("value"), "occurrences")
    )


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str | None = None) -> DataFrame:
    """``(value, occurrences)`` for each non-NULL child key with no parent row.

    The child is first reduced to one row per key (partial aggregation), and only
    then anti-joined with the parent's distinct keys.
    """
    parent_column = parent_column or column
    per_key = (
        child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    )
    parents = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return per_key.join(parents, column, "left_anti").select(F.col(column).cast("string").alias("value"), "occurrences")


def repeated_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each combination of ``columns`` found in more than one row; NULLs group together."""
    return (
        df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    )


def out_of_range(df: DataFrame, column: str, low: float, high: float, inclusive: bool = True) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside ``[low, high]`` (or ``(low, high)``)."""
    c = F.col(column)
    inside = c.between(low, high) if inclusive else (c > low) & (c < high)
    return df.where(c.isNotNull() & ~inside)
