"""Table sinks: landing raw tables, publishing views and rebuilt tables.

Every table has an explicit folder; a table is replaced by writing a new version
(:class:`cartflow.operators.incremental.VersionedTable`), so a reader never sees a
half-written table and the previous version stays intact until the switch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators.incremental import VersionedTable


def land(
    spark: SparkSession, df: DataFrame, warehouse: str, table: str, hashes: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Replace the table ``warehouse/table`` with ``df``; return the new version.

    The surrogate keys named in ``hashes`` are worked out when the table is read.
    """
    versions = VersionedTable(spark, f"{warehouse.rstrip('/')}/{table}", hashes)
    versions.write(df)
    return versions.read()


def as_table(
    spark: SparkSession, df: DataFrame, warehouse: str, table: str, hashes: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Rebuild a mart in full (same write as :func:`land`) and publish it as a view."""
    written = land(spark, df, warehouse, table, hashes)
    written.createOrReplaceTempView(table)
    return written


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query under ``name`` without storing rows."""
    df.createOrReplaceTempView(name)
    return df


def read_current(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """The current version of ``warehouse/table``."""
    return VersionedTable(spark, f"{warehouse.rstrip('/')}/{table}").read()
