"""Bytes-level text helpers used inside tasks, and storage of intermediate tables.

``bytes.split()`` cuts at exactly 0x20 and 0x09-0x0D and ``bytes.lower()`` changes only
A-Z, which is the word definition that the word-based operators share.
"""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.session import new_run_dir
from cartflow.sources.tables import read_table

#: White space that separates words and is stripped from lines.
WHITE_SPACE = " \t\n\x0b\x0c\r"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


#: Applications that have been sent the library.
_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this library to the executors, once an application, so that tasks can import it."""
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        package = Path(__file__).resolve().parents[1]
        archive = f"{tempfile.mkdtemp(prefix='library-')}/{package.name}"
        context.addPyFile(shutil.make_archive(archive, "zip", package.parent, package.name))
        _SHIPPED.add(context.applicationId)


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, with the library at hand on the executors."""
    ship_library(spark)
    return read_table(spark, folder, name)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; NULL becomes the empty text."""
    binary = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [value or b"" for value in column.cast(binary).to_pylist()]


def lower_ascii(column):
    """Lower-case A-Z only. Pure ASCII texts take the faster built-in ``lower``."""
    column = F.col(column) if isinstance(column, str) else column
    return F.when(F.octet_length(column) == F.char_length(column), F.lower(column)).otherwise(F.translate(column, UPPER, LOWER))


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared work folder and read them back.

    Later steps then start from files that outlive any executor, and nothing before
    this point is computed again.
    """
    path = new_run_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Deal rows to as many tasks as a shuffle has, before a step that makes much work of few bytes."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def held_out(id_column: str, folds: int):
    """True for the ids kept away from learning: CRC-32 of the id as text is divisible by ``folds``."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == 0, F.lit(False))
