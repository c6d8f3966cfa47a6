"""A folder in which CSV files keep arriving, followed as a stream.

Every delivery is a folder of files, ``<delivery number>/<extract>.csv``. Each file is landed
once in its typed raw table, together with its delivery and place in the file, and its
status is recorded. Order lines are joined to their orders when they are read, so it makes no
difference which of them arrives first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartflow.operators.feed import latest_versions
from cartflow.operators.incremental import RunLogTable
from cartflow.operators.relational import union_tagged
from cartflow.plans.models import stg_orders
from cartflow.sources import csv_drops as CD
from cartflow.sources.schemas import RAW_SCHEMAS, RAW_TABLE_OF_FILE
from cartflow.streaming.feed_stream import batch_run_id, run_to_end

#: Delivery and file name in the path of a file. A file written by Spark is a folder, and may name its keys.
DELIVERY, FILE = r"/(?:drop_id=)?(\d+)/[^/]+\.csv", r"/(?:file_name=)?([^/]+\.csv)(?:/[^/]*)?$"

LINE_KEY = ["order_id", "product_id", "source_eval_set"]
PLACE = ["drop_id", "record_line"]
ORDER_FIELDS = ["user_id", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"]


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines of files with a ``line_number`` each: 1 for a file's first, then ascending.

    ``place`` ascends within a block of a file. A line has at least one byte, so the start of
    a block in its file is never less than the number of lines before it.
    """
    starts = lines.groupBy("path", "block").agg(F.min("place").alias("_first"))
    return lines.join(starts, ["path", "block"]).withColumn("line_number", F.col("block") + 1 + F.col("place") - F.col("_first"))


@dataclass
class CsvDeliveries:
    """Raw tables fed by delivered files, below ``path``."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> RunLogTable:
        """A raw table, or ``file_status``."""
        return RunLogTable(self.spark, f"{self.path}/{name}", mark_column="drop_id")

    def follow(self, folder: str, max_files_per_trigger: int | None = None) -> None:
        """Land all files that have arrived in ``folder`` by now."""
        reader = self.spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        lines = reader.text(folder).select("value", "_metadata.file_path", "_metadata.file_block_start")
        run_to_end(lines, self.apply, f"{self.path}/_checkpoint")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Land the files of a batch that have not been landed; a batch that comes again finds its runs."""
        run_id, status = batch_run_id(batch_id), self.table("file_status")
        if run_id in status.applied():
            return
        staged = RunLogTable(self.spark, f"{self.path}/_lines", mark_column="drop_id")
        lines = batch.select(
            F.regexp_extract("file_path", DELIVERY, 1).try_cast("bigint").alias("drop_id"),
            F.regexp_extract("file_path", FILE, 1).alias("file_name"),
            F.col("file_path").alias("path"),
            F.col("file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
        staged.append_run(run_id, lines)
        lines = staged.read_run(run_id)
        files = lines.where(F.col("drop_id").isNotNull()).groupBy(*CD.FILE_KEY).agg(F.min("path").alias("path"))
        if status.exists():
            files = files.join(status.read().select(*CD.FILE_KEY), list(CD.FILE_KEY), "left_anti")
        lines = numbered_lines(lines.join(files, [*CD.FILE_KEY, "path"], "left_semi"))
        parsed = RunLogTable(self.spark, f"{self.path}/_records", mark_column="drop_id")
        parsed.append_run(run_id, CD.parsed_files(lines))
        records = parsed.read_run(run_id)
        reports = RunLogTable(self.spark, f"{self.path}/_reports", mark_column="drop_id")
        reports.append_run(run_id, CD.file_report(lines, records).where(F.col("status") != "skipped"))
        report = reports.read_run(run_id)
        loaded: dict[str, list[int]] = {}
        for row in report.where(F.col("status") == "loaded").collect():  # a row for each file of the batch
            loaded.setdefault(row.file_name, []).append(row.drop_id)
        for file_name, drops in loaded.items():
            rows = CD.typed_records(records.where(F.col("drop_id").isin(drops)), file_name).drop("file_name")
            self.table(RAW_TABLE_OF_FILE[file_name.removesuffix(".csv")]).append_run(run_id, rows)
        status.append_run(run_id, report)  # last, as it says that the batch is done

    def records(self, name: str) -> DataFrame:
        """All landed records of an extract, with their delivery and place in the file."""
        table = self.table(RAW_TABLE_OF_FILE[name])
        places = StructType([StructField(column, LongType()) for column in PLACE])
        return table.read() if table.exists() else self.spark.createDataFrame([], StructType([*places, *RAW_SCHEMAS[name]]))

    def order_lines(self) -> DataFrame:
        """The latest record of every order line with the fields of its order, NULL where no file had the order."""
        lines = union_tagged({split: self.records(f"order_products__{split}") for split in ("prior", "train")}, "source_eval_set")
        orders = stg_orders(latest_versions(self.records("orders"), ["order_id"], PLACE))
        joined = latest_versions(lines, LINE_KEY, PLACE).join(orders, "order_id", "left")
        return joined.select(*LINE_KEY, "drop_id", "add_to_cart_order", "reordered", *ORDER_FIELDS)


def follow_csv_deliveries(spark: SparkSession, folder: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land what has arrived in ``folder`` and return the order lines with their orders."""
    deliveries = CsvDeliveries(spark, path)
    deliveries.follow(folder, max_files_per_trigger)
    return deliveries.order_lines()
