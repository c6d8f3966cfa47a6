"""The daily job end to end on the small export: publishing, reruns and the guard."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartflow.operators.incremental import SchemaDriftError
from cartflow.plans import marts as MT
from cartflow.plans import models as M
from fixture_data import ORDERS, PRIOR, fixture_tables


def test_two_daily_runs_agree(spark, scratch):
    base = fixture_tables(spark)
    first = sorted(tuple(r) for r in MT.daily_refresh(spark, base, scratch).collect())
    second = sorted(tuple(r) for r in MT.daily_refresh(spark, base, scratch).collect())
    assert first == second and len(first) == 69
    assert all(r[4] == "pass" for r in first)
    catalog = spark.read.parquet(f"{scratch}/table_catalog/v=000002")
    assert catalog.select("table_name").distinct().count() == 16
    fact = MT.FactStore(spark, f"{scratch}/fact_orders").current()
    assert [r.rows for r in fact.records()] == [10, 0]


def test_daily_refresh_fails_after_publishing_when_a_check_fails(spark, scratch):
    base = fixture_tables(spark, prior=PRIOR + [(99, 1, 1, 0)])
    with pytest.raises(MT.DailyRefreshFailed) as failed:
        MT.daily_refresh(spark, base, scratch)
    bad = failed.value.report.where("status = 'fail'").collect()
    assert [(r.model, r.column_name, r.check_name, r.failures) for r in bad] == [
        ("stg_order_products", "order_id", "relationships", 1)
    ]
    assert spark.read.parquet(f"{scratch}/quality_report/v=000001").count() == 69


def test_build_marts_rerun_appends_nothing(spark, scratch):
    base = fixture_tables(spark)
    first = {r.model: r.rows for r in MT.build_marts(spark, base, scratch).collect()}
    second = {r.model: r.rows for r in MT.build_marts(spark, base, scratch).collect()}
    assert first == second
    assert first["fact_orders"] == 10 and first["dim_date"] == 96 and first["fct_user_product_features"] == 5


def test_new_and_late_orders(spark, scratch):
    base = fixture_tables(spark)
    MT.build_marts(spark, base, scratch)
    late = fixture_tables(spark, orders=ORDERS + [(31, 3, "prior", 2, 1, "09", 3.0), (8, 3, "prior", 3, 2, "10", 1.0)], prior=PRIOR + [(31, 1, 1, 1), (8, 2, 1, 0)])
    counts = {r.model: r.rows for r in MT.build_marts(spark, late, scratch).collect()}
    assert counts["fact_orders"] == 11
    refreshed = {r.model: r.rows for r in MT.build_marts(spark, late, scratch, full_refresh=True).collect()}
    assert refreshed["fact_orders"] == 12


def test_schema_change_fails_and_leaves_the_fact(spark, scratch):
    base = fixture_tables(spark)
    fact = M.base_fact(base)
    MT.load_fact(spark, fact, f"{scratch}/fact")
    for drifted in (
        fact.withColumn("basket_size", F.lit(1).cast("bigint")),
        fact.drop("days_since_prior_order"),
        fact.withColumn("reordered", F.col("reordered").cast("double")),
    ):
        with pytest.raises(SchemaDriftError):
            MT.load_fact(spark, drifted, f"{scratch}/fact")
    table = MT.FactStore(spark, f"{scratch}/fact").current()
    assert [r.rows for r in table.records()] == [10]
