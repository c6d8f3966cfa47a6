"""Compare a Spark result with the same query run by DuckDB over the same Parquet tables.

Statements can also read the dimensions and the fact, as the library builds them; those
models have tests of their own with values worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import cache

import duckdb
from pyspark.sql import SparkSession

from cartflow.plans.models import build_models
from cartflow.sources.tables import BaseTables

MODELS = ("dim_date", "dim_product", "dim_user", "fact_orders")

TABLES = (
    "basket_orders",
    "basket_lines_prior",
    "basket_lines_train",
    "products",
    "aisles",
    "departments",
    "order_feed",
    "partner_feed",
    "csv_drops",
)


@cache
def _built_models(folder: str) -> dict:
    models = build_models(BaseTables.load(SparkSession.getActiveSession(), folder))
    return {name: getattr(models, name).toArrow() for name in MODELS}


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    for name, rows in _built_models(folder).items():
        con.register(name, rows)
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, sql_rows) -> None:
    a = normalise(spark_rows)
    b = normalise(sql_rows)
    if a != b:
        only_a = [r for r in a if r not in set(b)][:5]
        only_b = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in spark: {only_a}; only in sql: {only_b}")
