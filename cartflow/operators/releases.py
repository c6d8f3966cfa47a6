"""Warehouse tables that change together.

A release is a small record that names the folders of every table. Tables are written to
fresh folders first, and the next release switches all of them at once, so a job that
stops or fails half way leaves every table as it was. Appending adds a folder to a table
and touches none of its earlier ones.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartflow.operators.incremental import check_schema
from cartflow.sources import fs


@dataclass(frozen=True)
class Stored:
    """Where a table's rows are, their schema, and the highest value of its mark column, if it has one."""

    folders: list[str]
    schema: str
    mark: int | None = None


class Warehouse:
    """Tables below ``path``: ``data/<table>/<token>/`` folders and ``releases/<number>.json``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def release(self) -> dict[str, Stored]:
        """The tables of the latest release."""
        numbers = self._numbers()
        if not numbers:
            return {}
        record = fs.read_json(self.spark, self._record(numbers[-1]))
        return {name: Stored(**table) for name, table in record.items()}

    def publish(self, tables: Mapping[str, Stored]) -> None:
        """Make ``tables`` the current ones, all at the same moment."""
        numbers = self._numbers()
        fs.write_json(self.spark, self._record(numbers[-1] + 1 if numbers else 1), {name: asdict(table) for name, table in tables.items()})

    def read(self, table: Stored) -> DataFrame:
        schema = StructType.fromJson(json.loads(table.schema))
        return self.spark.read.schema(schema).parquet(*table.folders) if table.folders else self.spark.createDataFrame([], schema)

    def store(self, name: str, rows: DataFrame, mark_column: str | None = None, after: Stored | None = None) -> Stored:
        """Write ``rows`` where no release refers to them yet.

        With ``after`` they are appended to that table, which must have the same columns.
        """
        if after is not None:
            check_schema(rows.schema, StructType.fromJson(json.loads(after.schema)))
        folder = f"{self.path}/data/{name}/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(folder)
        added = Stored([folder], rows.schema.json())
        if mark_column:
            marks = [self.read(added).agg(F.max(mark_column)).first()[0], after.mark if after else None]
            added = Stored(added.folders, added.schema, max((mark for mark in marks if mark is not None), default=None))
        return added if after is None else Stored([*after.folders, folder], after.schema, added.mark)

    def store_by(self, name: str, rows: DataFrame, column: str) -> str:
        """Write ``rows`` with a folder ``<column>=<value>`` for each value; return the folder that holds them."""
        folder = f"{self.path}/data/{name}/{uuid.uuid4().hex}"
        rows.hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(folder)
        return folder

    @staticmethod
    def only_last(table: Stored) -> Stored:
        """What was appended to a table last."""
        return replace(table, folders=table.folders[-1:])

    def _numbers(self) -> list[int]:
        names = fs.list_names(self.spark, f"{self.path}/releases")
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def _record(self, number: int) -> str:
        return f"{self.path}/releases/{number:08d}.json"
