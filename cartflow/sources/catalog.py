"""The table catalog: row counts and each column's position, type and description per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: ``table_name, column_name`` (lower case),
    ``position`` (1-based), ``data_type`` (Spark's simple type name), ``description``
    (the column's comment, NULL without one) and ``row_count`` (the table's rows,
    repeats included).

    Column metadata comes from the schemas; each table contributes one count
    aggregation, and all of them run as one job.
    """
    parts = []
    for name, df in tables.items():
        columns = F.array(
            *[
                F.struct(
                    F.lit(f.name.lower()).alias("column_name"),
                    F.lit(i + 1).cast("bigint").alias("position"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.lit(f.metadata.get("comment")).cast("string").alias("description"),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        )
        counted = df.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counted.select(F.lit(name).alias("table_name"), F.explode(columns).alias("c"), "row_count").select(
                "table_name", "c.column_name", "c.position", "c.data_type", "c.description", "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
