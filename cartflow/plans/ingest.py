"""Landing a folder of CSV extracts as typed raw tables.

The folder holds one headed CSV per source extract (a file or a folder of part
files named after the extract: ``orders``, ``products``, ``aisles``,
``departments``, ``order_products__prior``, ``order_products__train``). Each one
present is read with its declared types, binding columns by header name, and
replaces its raw table; a missing extract is skipped and leaves the previous raw
table in place; a missing folder is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartflow.operators.sampling import sample_related
from cartflow.sources import fs
from cartflow.sources.csv_files import infer_csv, read_csv, write_csv
from cartflow.sources.schemas import MULTILINE_FILES, PINNED_TEXT_COLUMNS, RAW_SCHEMAS, RAW_TABLE_OF_FILE
from cartflow.sources.sinks import land


def _extract_path(spark: SparkSession, folder: str, name: str) -> str | None:
    for candidate in (f"{folder}/{name}.csv", f"{folder}/{name}"):
        if fs.exists(spark, candidate):
            return candidate
    return None


def ingest_csv_folder(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Land every extract found in ``folder``; report ``(table_name, status, rows)``.

    status is 'loaded' or 'skipped'; rows counts the landed rows, read from the new
    table version. A malformed record or a NULL integer fails the job for that
    extract with an error, before its table is replaced.
    """
    folder = folder.rstrip("/")
    if not fs.exists(spark, folder):
        raise FileNotFoundError(f"no extract folder {folder}")
    report = []
    for name, schema in RAW_SCHEMAS.items():
        path = _extract_path(spark, folder, name)
        table = RAW_TABLE_OF_FILE[name]
        if path is None:
            report.append((table, "skipped", None))
            continue
        rows = read_csv(spark, path, schema, multiline=name in MULTILINE_FILES)
        landed = land(spark, rows, warehouse, table)
        report.append((table, "loaded", landed.count()))
    return spark.createDataFrame(report, "table_name string, status string, rows bigint").withColumn(
        "rows", F.col("rows").cast("bigint")
    )


def sample_csv_folder(spark: SparkSession, folder: str, target: str, n: int, seed: int = 42) -> None:
    """Write the extracts of ``n`` users, with all rows that belong to them, as a folder of CSV extracts.

    Column types are inferred, so extracts may have columns that the raw tables lack.
    All six extracts must be in ``folder``.
    """
    pinned = dict.fromkeys(PINNED_TEXT_COLUMNS, StringType())
    tables = {}
    for name in RAW_SCHEMAS:
        path = _extract_path(spark, folder.rstrip("/"), name)
        if path is None:
            raise FileNotFoundError(f"no extract {name} in {folder}")
        tables[name] = infer_csv(spark, path, pinned, multiline=name in MULTILINE_FILES)
    for name, rows in sample_related(tables, n, seed).items():
        write_csv(rows, f"{target.rstrip('/')}/{name}")
