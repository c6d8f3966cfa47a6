"""The ten models: exact values on the small export, and agreement with the DuckDB
statements on the sample data (clean and with odd rows)."""

from __future__ import annotations

import hashlib

import pytest

from cartflow.functions import customer_segment, day_name, is_weekend, surrogate_key, time_of_day
from cartflow.plans import jobs
from cartflow.plans import models as M
from cartflow.sources.tables import BaseTables
from fixture_data import ORDERS_SCHEMA, fixture_tables
from oracle import assert_same_rows, duckdb_rows

MODEL_SQL = {
    "stg_orders": M.STG_ORDERS_SQL,
    "stg_order_products": M.STG_ORDER_PRODUCTS_SQL,
    "stg_products": M.STG_PRODUCTS_SQL,
    "stg_aisles": M.STG_AISLES_SQL,
    "stg_departments": M.STG_DEPARTMENTS_SQL,
    "fct_user_product_features": M.FCT_USER_PRODUCT_FEATURES_SQL,
}


@pytest.mark.parametrize("name", sorted(MODEL_SQL))
def test_models_match_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    assert_same_rows(df.collect(), duckdb_rows(sf01, MODEL_SQL[name]))


@pytest.mark.parametrize("name", ["stg_orders", "fct_user_product_features"])
def test_models_match_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df.collect(), duckdb_rows(odd, MODEL_SQL[name]))


def test_small_export_values(spark):
    ms = M.build_models(fixture_tables(spark))
    assert ms.dim_date.count() == 96
    assert ms.dim_product.count() == 4
    fact = ms.fact_orders
    assert fact.count() == 10
    assert fact.where("order_id = 21").count() == 0
    key = ms.dim_date.where("order_dow = 0 and order_hour_of_day = 5").first().date_key
    assert key == "e59253548ffcb090ecc0cd0944afd27f" == hashlib.md5(b"0-5").hexdigest()
    users = {r.user_id: tuple(r)[1:] for r in ms.dim_user.collect()}
    assert users == {
        1: (5, 1, 5, 3.3, "occasional"),
        2: (2, 1, 2, 7.0, "occasional"),
        3: (1, 1, 1, None, "one_time"),
    }
    feats = {(r.user_id, r.product_id): tuple(r)[3:] for r in ms.fct_user_product_features.collect()}
    assert feats == {
        (1, 1): (3, 0.667, 1, 3, 1.33),
        (1, 2): (2, 0.5, 1, 5, 2.0),
        (1, 3): (3, 0.667, 3, 5, 1.0),
        (2, 1): (1, 0.0, 1, 1, 1.0),
        (3, 2): (1, 0.0, 1, 1, 1.0),
    }
    assert sum(r.times_purchased for r in ms.fct_user_product_features.collect()) == fact.count()


def test_every_product_keeps_its_row(spark):
    products = spark.createDataFrame(
        [(1, "Tea", 10, 5), (2, None, 11, 99), (3, "Salt", 900, 5)],
        "product_id bigint, product_name string, aisle_id bigint, department_id bigint",
    )
    aisles = spark.createDataFrame([(10, "hot drinks"), (11, None), (12, "unused")], "aisle_id bigint, aisle string")
    departments = spark.createDataFrame([(5, "pantry")], "department_id bigint, department string")
    rows = {r.product_id: (r.product_name, r.aisle, r.department) for r in M.dim_product(products, aisles, departments).collect()}
    assert rows == {1: ("Tea", "hot drinks", "pantry"), 2: (None, None, None), 3: ("Salt", None, "pantry")}


def test_fact_holds_each_line_of_known_orders_once(spark, odd):
    base = BaseTables.load(spark, odd)
    ms = M.build_models(base)
    copies = ms.stg_orders.groupBy("order_id").count()
    lines = ms.stg_order_products.join(copies, "order_id")
    assert ms.fact_orders.count() == (lines.agg({"count": "sum"}).first()[0] or 0)
    hours = ms.dim_date.groupBy("order_dow").count().collect()
    assert {r["count"] for r in hours} == {24} and len(hours) == base.orders.select("order_dow").distinct().count()
    unmatched = ms.fact_orders.where("date_key is null and order_hour_of_day between 0 and 23 and order_dow is not null")
    assert unmatched.isEmpty()


def test_label_boundaries(spark):
    df = spark.createDataFrame([(v,) for v in [None, 0, 1, 2, 4, 5, 6, 7, 11, 12, 15, 16, 17, 20, 21]], "v bigint")
    out = {
        r.v: (r.tod, r.seg, r.day, r.wk)
        for r in df.select(
            "v",
            time_of_day("v").alias("tod"),
            customer_segment("v").alias("seg"),
            day_name("v").alias("day"),
            is_weekend("v").alias("wk"),
        ).collect()
    }
    assert out[4][0] == "night" and out[5][0] == "morning" and out[11][0] == "morning"
    assert out[12][0] == "afternoon" and out[16][0] == "afternoon" and out[17][0] == "evening"
    assert out[20][0] == "evening" and out[21][0] == "night" and out[None][0] == "night"
    assert out[1][1] == "one_time" and out[2][1] == "occasional" and out[5][1] == "occasional"
    assert out[6][1] == "regular" and out[15][1] == "regular" and out[16][1] == "frequent" and out[0][1] == "frequent"
    assert out[0][2:] == ("Sunday", True) and out[5][2:] == ("Friday", False) and out[6][2:] == ("Saturday", True)
    assert out[7][2:] == (None, False) and out[None][2:] == (None, False)


def test_rounding_is_half_up(spark):
    # 41 / 40 = 1.025 must round to 1.03 (half up), not 1.02
    fact = spark.createDataFrame(
        [(1, 9, 1 if i < 39 else 2, 0, i + 1) for i in range(40)],
        "user_id bigint, product_id bigint, add_to_cart_order bigint, reordered bigint, order_number bigint",
    )
    assert M.fct_user_product_features(fact).first().avg_add_to_cart_position == 1.03


def test_surrogate_key_keeps_nulls_apart(spark):
    df = spark.createDataFrame([(1, None), (None, 1)], "a bigint, b bigint")
    keys = [r.k for r in df.select(surrogate_key("a", "b").alias("k")).collect()]
    assert keys[0] != keys[1]


def test_hour_cast_fails_on_bad_text(spark):
    orders = spark.createDataFrame([(1, 1, "prior", 1, 0, "x7", None)], ORDERS_SCHEMA)
    with pytest.raises(Exception):
        M.stg_orders(orders).collect()


def test_fact_plan_stays_in_the_jvm(spark, sf001):
    fact = M.base_fact(BaseTables.load(spark, sf001))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan
