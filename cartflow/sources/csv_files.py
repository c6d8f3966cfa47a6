"""Typed CSV files: reading with declared types, inferring types, writing back.

Options keep the text exactly as delivered: doubled quotes inside quoted fields,
leading and trailing spaces, zero-padded hours. Only an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Reader options shared by the typed and inferring readers.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}

#: Writer options: quoted fields with doubled quotes, no trimming, NULL as an
#: empty field and empty text as a quoted empty field.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def header_names(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of a CSV file (or folder of part files)."""
    first = spark.read.options(**READ_OPTIONS).csv(path).schema
    return [f.name for f in first.fields]


def read_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """Read a headed CSV with declared types, binding columns by header name.

    The declared schema is reordered to the header's column order (Spark binds by
    position), a malformed record fails the read, and a NULL in an integer column
    raises: the source's integers cannot hold NULL. ``multiline`` allows quoted line
    breaks but makes each file one split, so it is meant for the small name tables.
    """
    names = header_names(spark, path)
    by_name = {f.name.lower(): f for f in schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in {n.lower() for n in names}]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}")
    ordered = StructType(
        [by_name[n.lower()] if n.lower() in by_name else StructField(n, StringType(), True) for n in names]
    )
    df = (
        spark.read.options(**READ_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .option("multiLine", "true" if multiline else "false")
        .schema(ordered)
        .csv(path)
    )
    df = df.select(*[f.name for f in schema.fields])
    integer_cols = [f.name for f in schema.fields if isinstance(f.dataType, LongType)]
    if integer_cols:
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in integer_cols]).first().asDict()
        bad = {c: n for c, n in nulls.items() if n}
        if bad:
            raise ValueError(f"{path}: NULL in integer columns {bad}")
    return df


def infer_csv(spark: SparkSession, path: str, pinned: dict[str, object] | None = None, multiline: bool = False) -> DataFrame:
    """Read a headed CSV inferring column types, except ``pinned`` columns.

    Types are inferred first; the pinned columns' types are then patched into the
    schema and the file is read again with it, because a later cast cannot restore
    text such as zero padding. ``multiline`` is that of :func:`read_csv`.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
    inferred = reader.option("inferSchema", "true").csv(path).schema
    pinned = {k.lower(): v for k, v in (pinned or {}).items()}
    patched = StructType(
        [StructField(f.name, pinned.get(f.name.lower(), f.dataType), True) for f in inferred.fields]
    )
    return reader.schema(patched).csv(path)


def fold_names(df: DataFrame, upper: bool = True) -> DataFrame:
    """Rename every column to upper (or lower) case, keeping the order."""
    return df.toDF(*[c.upper() if upper else c.lower() for c in df.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder under ``path`` with the source's names and text intact."""
    df.write.options(**WRITE_OPTIONS).mode("errorifexists").csv(path)
