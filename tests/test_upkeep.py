"""Upkeep and habit jobs on small inputs with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from cartflow.plans import marts as MT
from cartflow.plans import models as M
from cartflow.plans import reports as R
from fixture_data import AISLES, ORDERS, PRIOR, fixture_tables

FEED_SCHEMA = (
    "feed_seq bigint, landed_at timestamp, order_id bigint, user_id bigint, eval_set string, order_number bigint, order_dow bigint, "
    "order_hour_of_day string, days_since_prior_order double, product_id bigint, add_to_cart_order bigint, reordered bigint"
)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def feed_row(seq, day, order, product, reordered=0, user=1, dow=3):
    return (seq, dt.datetime(2026, 3, day, 12), order, user, "prior", 9, dow, "09", 4.0, product, 1, reordered)


def test_reorder_cohorts(spark):
    base = fixture_tables(spark, prior=[*PRIOR, (20, 99, 2, 2)])
    got = {(r.order_number, r.department_id): (r.users, r.lines, r.reorders, r.reorder_rate) for r in R.reorder_cohorts(M.base_fact(base), base.products).collect()}
    assert got[(1, 1)] == (2, 2, 0, 0.0)
    assert got[(1, None)] == (1, 1, 0, 0.0)  # not in the catalogue; a stray 2 is no reorder
    assert got[(5, 3)] == (1, 1, 1, 1.0)
    assert sum(v[1] for v in got.values()) == M.base_fact(base).count()


def test_replenishment_due(spark):
    # days of user 1's five orders: 0, 1, 4, 11, 13; every order row is repeated
    base = fixture_tables(spark, orders=ORDERS * 2)
    assert rows_of(R.replenishment_due(M.base_fact(base), base.orders)) == [
        (1, 1, 3, 2.0, 9.0, True),
        (1, 2, 2, 13.0, 0.0, False),
        (1, 3, 3, 4.5, 0.0, False),
    ]


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_jobs_on_tables_without_matching_rows(spark, tmp_path):
    """Nothing has expired or arrived, and there are no order lines."""
    from cartflow.plans import jobs

    for name, rows in fixture_tables(spark, prior=[], train=[]).by_name().items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    fresh = spark.createDataFrame([(1, dt.datetime(2026, 3, 20), *feed_row(1, 1, 50, 1)[2:])], FEED_SCHEMA)
    for number, feed in enumerate((fresh, fresh.limit(0))):
        feed.write.mode("overwrite").parquet(f"{tmp_path}/order_feed.parquet")
        assert jobs.retention_split(spark, str(tmp_path)).count() == 1 - number
    assert jobs.quarantine_bad_lines(spark, str(tmp_path)).isEmpty()
    assert jobs.product_recommendations(spark, str(tmp_path)).isEmpty()


def test_daily_refresh_on_one_warehouse(spark, scratch, tmp_path):
    """A rerun appends nothing, and a failing check raises after everything is published."""
    from cartflow.plans import jobs

    for name, rows in fixture_tables(spark, aisles=[*AISLES, AISLES[0]]).by_name().items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    for _ in range(2):
        with pytest.raises(MT.DailyRefreshFailed):
            jobs.daily_refresh(spark, str(tmp_path), scratch)
    assert MT.FactStore(spark, f"{scratch}/fact_orders").current().read().count() == 10
