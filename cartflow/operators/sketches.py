"""Approximate aggregates with small, fixed memory per group.

Distinct counts use Theta sketches: a sketch keeps at most ``2**lg_nom_entries``
hashes whatever the group's size, is exact while the group has fewer distinct
values than that, and merges map-side like any aggregate, so a hot group is
reduced inside each task before the shuffle. Quantiles use Spark's
``percentile_approx`` summaries with a bounded rank error of ``1 / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: Sequence[str], columns: dict[str, str], lg_nom_entries: int = 14) -> DataFrame:
    """Per ``by`` group, an estimate of the distinct non-NULL values of each column.

    ``columns`` maps output name to input column. With the default of 16384
    retained hashes the relative standard error beyond exact range is under 1%.
    """
    aggs = [F.theta_sketch_agg(F.col(c), lg_nom_entries).alias(f"_s_{out}") for out, c in columns.items()]
    sketched = df.groupBy(*by).agg(*aggs)
    return sketched.select(
        *by, *[F.round(F.theta_sketch_estimate(f"_s_{out}")).cast("bigint").alias(out) for out in columns]
    )


def approx_quantiles(
    df: DataFrame, by: Sequence[str], column: str, levels: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """Per group, values at the given quantile levels, within ``1 / accuracy`` in rank."""
    qs = F.percentile_approx(F.col(column), list(levels.values()), accuracy)
    return df.groupBy(*by).agg(qs.alias("_q")).select(
        *by, *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(levels)]
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with their row counts.

    Counts per value are partial aggregates (one row per value per task), so the
    memory needed is bounded by the number of distinct values, and the result is
    exact: every value at or above the share is reported, none below it.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = counts.select(F.sum("lines_estimate")).scalar()
    return counts.where(F.col("lines_estimate") >= F.lit(min_share) * total)
