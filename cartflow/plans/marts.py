"""The daily job: land raw tables, publish staging views, rebuild the marts, load the
fact incrementally behind the schema guard, run the declared checks and publish the
table catalog.

Every table lives in its own folder under one warehouse folder:

* raw tables and rebuilt marts are :class:`~cartflow.operators.incremental.VersionedTable`
  folders, replaced by writing a new version;
* the fact is a :class:`~cartflow.operators.incremental.RunLogTable` per generation
  (``fact_orders/gen=<n>``): loads append committed runs above the mark, and a full
  refresh starts a new generation, so the old one stays readable until the new one
  is committed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators.incremental import RunLogTable, check_schema
from cartflow.plans import checks as C
from cartflow.plans import models as M
from cartflow.sources import fs
from cartflow.sources.catalog import catalog
from cartflow.sources.descriptions import described
from cartflow.sources.sinks import as_table, as_view, land
from cartflow.sources.tables import RAW_NAMES, BaseTables

REBUILT_MARTS = ("dim_date", "dim_product", "dim_user", "fct_user_product_features")
STAGING = ("stg_orders", "stg_order_products", "stg_products", "stg_aisles", "stg_departments")


class DailyRefreshFailed(RuntimeError):
    """Raised after publishing when a declared check fails; carries the report."""

    def __init__(self, report: DataFrame, failed: int):
        self.report = report
        super().__init__(f"{failed} data-quality checks failed")


@dataclass
class FactStore:
    """Generations of the committed-run fact table below ``path``."""

    spark: SparkSession
    path: str

    def generations(self) -> list[int]:
        return sorted(int(n[4:]) for n in fs.list_names(self.spark, self.path) if n.startswith("gen="))

    def current(self) -> RunLogTable | None:
        for g in reversed(self.generations()):
            table = RunLogTable(self.spark, f"{self.path}/gen={g:06d}", hashes=M.HASHED_KEYS)
            if table.exists():
                return table
        return None

    def new_generation(self) -> RunLogTable:
        gens = self.generations()
        return RunLogTable(self.spark, f"{self.path}/gen={(gens[-1] + 1) if gens else 1:06d}", hashes=M.HASHED_KEYS)


def load_fact(spark: SparkSession, fact: DataFrame, path: str, full_refresh: bool = False) -> RunLogTable:
    """Load the fact: a full build when there is no table or a refresh is asked for,
    otherwise append the rows whose ``order_id`` is above the committed mark.

    The schema guard runs before anything is written; a changed column set or type
    raises and leaves the table untouched. A rerun on unchanged input appends an
    empty run.
    """
    store = FactStore(spark, path)
    table = store.current()
    if table is not None:
        check_schema(fact.schema, table.schema())
    if table is None or full_refresh:
        table = store.new_generation()
        table.append_run("000000-full", fact)
        return table
    run_id = f"{len(table.records()):06d}-append"
    table.append_run(run_id, fact.where(F.col("order_id") > F.lit(table.mark())))
    return table


def land_raw(spark: SparkSession, base: BaseTables, warehouse: str) -> BaseTables:
    """Land the six base tables unchanged as raw tables; return them as read back."""
    landed = {name: land(spark, df, warehouse, RAW_NAMES[name]) for name, df in base.by_name().items()}
    return BaseTables(
        orders=landed["basket_orders"],
        products=landed["products"],
        aisles=landed["aisles"],
        departments=landed["departments"],
        lines_prior=landed["basket_lines_prior"],
        lines_train=landed["basket_lines_train"],
    )


def publish_models(spark: SparkSession, raw: BaseTables, warehouse: str, full_refresh: bool = False) -> dict[str, DataFrame]:
    """Publish staging views, rebuild the marts, load the fact; return all ten models."""
    lazy = {name: described(model) for name, model in M.build_models(raw).by_name().items()}
    published = {name: as_view(lazy[name], name) for name in STAGING}
    for name in ("dim_date", "dim_product", "dim_user"):
        published[name] = as_table(spark, lazy[name], warehouse, name)
    fact_table = load_fact(spark, lazy["fact_orders"], f"{warehouse.rstrip('/')}/fact_orders", full_refresh)
    published["fact_orders"] = as_view(fact_table.read(), "fact_orders")
    features = described(M.features_by_user(published["fact_orders"]))
    published["fct_user_product_features"] = as_table(spark, features, warehouse, "fct_user_product_features", M.HASHED_KEYS)
    return {name: published[name] for name in M.MODEL_NAMES}


def row_counts(tables: dict[str, DataFrame], name_col: str = "model") -> DataFrame:
    """``(name, rows)`` per table, as one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias(name_col), "rows") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_marts(spark: SparkSession, base: BaseTables, warehouse: str, full_refresh: bool = False) -> DataFrame:
    """Build every model from landed raw tables; report rows per model after the build."""
    return row_counts(publish_models(spark, base, warehouse, full_refresh))


def daily_refresh(spark: SparkSession, base: BaseTables, warehouse: str, strict: bool = True) -> DataFrame:
    """The whole daily job; returns the check report.

    Everything is published before the checks' verdict: with ``strict`` a failing
    check then raises :class:`DailyRefreshFailed` (carrying the report).
    """
    raw = land_raw(spark, base, warehouse)
    models = publish_models(spark, raw, warehouse)
    report = land(spark, C.run_checks(models), warehouse, "quality_report")
    raw_tables = {RAW_NAMES[name]: df for name, df in raw.by_name().items()}
    land(spark, catalog({**raw_tables, **models}), warehouse, "table_catalog")
    failed = report.where(F.col("status") == "fail").count()
    if strict and failed:
        raise DailyRefreshFailed(report, failed)
    return report
