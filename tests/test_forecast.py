"""The demand forecast: better than repeating last week, and blind to what comes later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartflow.operators.feed import utc_date
from cartflow.plans import histories as HI
from cartflow.plans import jobs
from cartflow.sources.tables import read_feed, read_table


def test_forecast_beats_last_week(spark, sf01):
    rows = jobs.demand_forecast(spark, sf01).collect()
    lines = read_feed(spark, sf01).where("product_id is not null").groupBy("order_id", "product_id").agg(F.min("landed_at").alias("at"))
    daily = {(r.product_id, r.day): r.n for r in lines.groupBy("product_id", utc_date("at").alias("day")).agg(F.count("*").alias("n")).collect()}
    assert len(rows) == 7 * read_table(spark, sf01, "products").select("product_id").distinct().count()
    assert all(r.actual_lines == daily.get((r.product_id, r.forecast_date), 0) and r.predicted_lines >= 0 for r in rows)
    error = sum((r.predicted_lines - r.actual_lines) ** 2 for r in rows)
    plain = sum((daily.get((r.product_id, r.forecast_date - dt.timedelta(7)), 0) - r.actual_lines) ** 2 for r in rows)
    assert error <= 0.75 * plain


def test_later_rows_change_no_forecast(spark, sf01):
    feed, products = read_feed(spark, sf01), read_table(spark, sf01, "products")
    forecast = lambda rows: {
        (r.product_id, r.forecast_date): r.predicted_lines for r in HI.demand_forecast(rows, products, jobs.FORECAST_START).collect()
    }
    assert forecast(feed) == forecast(feed.where(F.col("landed_at") < F.lit("2026-03-22 00:00:00Z").cast("timestamp")))


def test_no_history_forecasts_nothing(spark, sf01):
    rows = HI.demand_forecast(read_feed(spark, sf01).limit(0), read_table(spark, sf01, "products"), jobs.FORECAST_START).collect()
    assert rows and all(r.predicted_lines == 0 and r.actual_lines == 0 for r in rows)
