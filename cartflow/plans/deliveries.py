"""The daily job on delivered CSV files: raw tables, models, checks and catalog of one warehouse.

Each run takes the files of one date. It builds all tables aside and publishes them in one
release, so that a run with a bad file or a failing model changes no table. Every run,
failed or not, adds its report to the table ``delivery_runs``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators.feed import utc_date
from cartflow.operators.incremental import SchemaDriftError
from cartflow.operators.releases import Stored, Warehouse
from cartflow.plans import models as M
from cartflow.plans.checks import run_checks
from cartflow.plans.marts import REBUILT_MARTS, STAGING, row_counts
from cartflow.sources import csv_drops as CD
from cartflow.sources.catalog import catalog
from cartflow.sources.descriptions import described
from cartflow.sources.schemas import RAW_SCHEMAS, RAW_TABLE_OF_FILE
from cartflow.sources.sinks import as_view
from cartflow.sources.tables import BaseTables

#: Extracts that are delivered in parts: all files of a date count. Of the others, the latest one does.
IN_PARTS = ("orders", "order_products__prior", "order_products__train")


class BadFileError(RuntimeError):
    """A delivered file holds records that can't be landed."""


#: What ends a run in failure: bad files, changed columns, and values that a model can't take.
FAILURES = (BadFileError, SchemaDriftError, PySparkException, Py4JJavaError)


def delivery_dates(lines: DataFrame) -> dict[dt.date, list[int]]:
    """Drops of every date, in order. A drop's date is that of its first line to arrive."""
    drops = lines.groupBy("drop_id").agg(utc_date(F.min("dropped_at")).alias("run_date")).orderBy("run_date", "drop_id")
    dates: dict[dt.date, list[int]] = {}
    for row in drops.collect():  # a row for each drop
        dates.setdefault(row.run_date, []).append(row.drop_id)
    return dates


def landed_raw(warehouse: Warehouse, lines: DataFrame, tables: Mapping[str, Stored]) -> dict[str, Stored]:
    """Store the delivered files as typed raw tables; a table without a file stays as it is, at first empty."""
    parsed = warehouse.read(warehouse.store("delivered_records", CD.parsed_files(lines)))
    files: dict[str, list[int]] = {}
    for row in CD.file_report(lines, parsed).where(F.col("status") != "skipped").orderBy("drop_id").collect():
        if row.status == "failed":
            raise BadFileError(f"{row.file_name} of drop {row.drop_id}")
        files.setdefault(row.file_name.removesuffix(".csv"), []).append(row.drop_id)
    raw = {}
    for name, schema in RAW_SCHEMAS.items():
        table, drops = RAW_TABLE_OF_FILE[name], files.get(name, [])
        if drops:
            drops = drops if name in IN_PARTS else drops[-1:]
            rows = CD.typed_records(parsed.where(F.col("drop_id").isin(drops)), f"{name}.csv").select(*schema.names)
            raw[table] = warehouse.store(table, described(rows))
        else:
            raw[table] = tables.get(table) or warehouse.store(table, described(warehouse.spark.createDataFrame([], schema)))
    return raw


def published_models(warehouse: Warehouse, tables: Mapping[str, Stored]) -> dict[str, DataFrame]:
    """The ten models over stored ``tables``; staging models are computed from the raw tables."""
    if "fact_orders" not in tables:
        return {}
    staging = M.build_models(_base_tables(warehouse, tables))
    models = {name: described(getattr(staging, name)) for name in STAGING}
    models |= {name: warehouse.read(tables[name]) for name in (*REBUILT_MARTS, "fact_orders")}
    return {name: models[name] for name in M.MODEL_NAMES}


def _base_tables(warehouse: Warehouse, tables: Mapping[str, Stored]) -> BaseTables:
    read = {name: warehouse.read(tables[table]) for name, table in RAW_TABLE_OF_FILE.items()}
    return BaseTables(
        orders=read["orders"],
        products=read["products"],
        aisles=read["aisles"],
        departments=read["departments"],
        lines_prior=read["order_products__prior"],
        lines_train=read["order_products__train"],
    )


def built_tables(warehouse: Warehouse, lines: DataFrame, before: Mapping[str, Stored]) -> dict[str, Stored]:
    """Store what a delivery makes of the tables ``before`` it: raw tables, models, check report and catalog.

    The fact only gains orders above its highest order id. The other models are replaced.
    """
    tables = {**before, **landed_raw(warehouse, lines, before)}
    models = M.build_models(_base_tables(warehouse, tables))
    for name in ("dim_date", "dim_product", "dim_user"):
        tables[name] = warehouse.store(name, described(getattr(models, name)))
    fact, loaded = described(models.fact_orders), before.get("fact_orders")
    if loaded is not None and loaded.mark is not None:
        fact = fact.where(F.col("order_id") > loaded.mark)
    tables["fact_orders"] = warehouse.store("fact_orders", fact, "order_id", loaded)
    features = M.fct_user_product_features(warehouse.read(tables["fact_orders"]))
    tables["fct_user_product_features"] = warehouse.store("fct_user_product_features", described(features))
    published = published_models(warehouse, tables)
    tables["quality_report"] = warehouse.store("quality_report", run_checks(published))
    raw = {name: warehouse.read(tables[name]) for name in RAW_TABLE_OF_FILE.values()}
    tables["table_catalog"] = warehouse.store("table_catalog", catalog({**raw, **published}))
    return tables


def run_delivery(spark: SparkSession, lines: DataFrame, run_date: dt.date, path: str) -> DataFrame:
    """Run the daily job on the files of one date, given as physical ``lines``, in the warehouse at ``path``.

    Returns ``(run_date, model, run_status, rows, failed_checks)``. The status is 'passed',
    'checks_failed' (everything is published, with the check report) or 'failed' (nothing
    is). ``rows`` counts each model after the run. A repeated run changes no count.
    """
    warehouse = Warehouse(spark, path)
    before = warehouse.release()
    try:
        tables = built_tables(warehouse, lines, before)
        failing = warehouse.read(tables["quality_report"]).where(F.col("status") == "fail")
        failed = {row.model: row["count"] for row in failing.groupBy("model").count().collect()}
        status, reason = "checks_failed" if failed else "passed", None
    except FAILURES as error:
        tables, failed, status, reason = dict(before), None, "failed", str(error)
    models = published_models(warehouse, tables)
    rows = {row.model: row.rows for row in row_counts(models).collect()} if models else {}
    report = spark.createDataFrame(
        [(run_date, name, status, rows.get(name), None if failed is None else failed.get(name, 0), reason) for name in M.MODEL_NAMES],
        "run_date date, model string, run_status string, rows bigint, failed_checks bigint, reason string",
    )
    tables["delivery_runs"] = warehouse.store("delivery_runs", report, after=before.get("delivery_runs"))
    warehouse.publish(tables)
    for name, model in models.items():
        as_view(model, name)
    return report.drop("reason")


def refresh_from_deliveries(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Run the daily job for every delivery date, in order; return the reports of all runs.

    A failed run doesn't keep later dates from running.
    """
    reports = None
    for run_date, drops in delivery_dates(lines).items():
        report = run_delivery(spark, lines.where(F.col("drop_id").isin(drops)), run_date, path)
        reports = report if reports is None else reports.unionByName(report)
    if reports is None:
        return spark.createDataFrame([], "run_date date, model string, run_status string, rows bigint, failed_checks bigint")
    return reports
