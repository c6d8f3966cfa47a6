"""Streaming jobs: the final tables equal their DuckDB statements over the whole
feed, also when the feed arrives in many files and the job restarts midway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartflow.operators.feed import utc_date
from cartflow.plans import jobs
from cartflow.plans import models as M
from cartflow.sources import fs
from cartflow.streaming import feed_stream as ST
from oracle import assert_same_rows, duckdb_rows

SQL = {
    "stream_hourly_line_counts": ST.STREAM_HOURLY_LINE_COUNTS_SQL,
    "stream_product_running_totals": ST.STREAM_PRODUCT_RUNNING_TOTALS_SQL,
    "stream_late_arrivals": ST.STREAM_LATE_ARRIVALS_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL))
def test_stream_matches_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    assert_same_rows(df.collect(), duckdb_rows(sf01, SQL[name]))


def _split_feed(spark, folder, out):
    """Write the feed as one file per landing date, in landing order."""
    feed = spark.read.parquet(f"{folder}/order_feed.parquet").withColumn("_d", utc_date("landed_at"))
    days = [r._d for r in feed.select("_d").distinct().orderBy("_d").collect()]
    for i, day in enumerate(days):
        feed.where(F.col("_d") == day).drop("_d").coalesce(1).write.parquet(f"{out}/part-{i:03d}")
    return days


def _stage(spark, src, dst, parts):
    for p in parts:
        spark.read.parquet(f"{src}/part-{p:03d}").coalesce(1).write.parquet(f"{dst}/f{p:03d}")


def _stream(spark, inbox, schema):
    return ST.stream_source(spark, f"{inbox}/*", schema, max_files_per_trigger=2)


def test_running_totals_over_many_batches_and_a_restart(spark, sf01, scratch):
    days = _split_feed(spark, sf01, f"{scratch}/split")
    inbox = f"{scratch}/inbox"
    third = len(days) // 3
    _stage(spark, f"{scratch}/split", inbox, range(third))
    ST.stream_product_running_totals(spark, f"{inbox}/*", f"{scratch}/totals", max_files_per_trigger=3)
    _stage(spark, f"{scratch}/split", inbox, range(third, len(days)))
    got = ST.stream_product_running_totals(spark, f"{inbox}/*", f"{scratch}/totals", max_files_per_trigger=3)
    assert_same_rows(got.collect(), duckdb_rows(sf01, ST.STREAM_PRODUCT_RUNNING_TOTALS_SQL))


def test_totals_follow_corrections_and_keep_no_state_per_line(spark, scratch):
    from test_upkeep import FEED_SCHEMA, feed_row

    batches = [
        ([feed_row(2, 2, 50, 7, 1), feed_row(3, 2, 51, 7, 0), feed_row(3, 2, 51, 7, 0)], {7: (2, 1)}),
        ([feed_row(4, 3, 50, 7, 0), feed_row(1, 1, 51, 7, 1), feed_row(5, 3, 51, 8, 1)], {7: (2, 0), 8: (1, 1)}),
    ]
    for number, (rows, totals) in enumerate(batches):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/{number}")
        got = ST.stream_product_running_totals(spark, f"{scratch}/feed/*", f"{scratch}/out")
        assert {r.product_id: (r.lines, r.reorders) for r in got.collect()} == totals
    assert not fs.exists(spark, f"{scratch}/out/_checkpoint/state")


def test_the_replaced_feature_version_stays_readable(spark, scratch):
    from fixture_data import fixture_tables
    from test_upkeep import FEED_SCHEMA, feed_row

    base = M.base_fact(fixture_tables(spark))
    spark.createDataFrame([feed_row(1, 2, 50, 7)], FEED_SCHEMA).write.parquet(f"{scratch}/feed")
    after = ST.stream_feature_refresh(spark, f"{scratch}/feed", base, f"{scratch}/out")
    before = ST.FeatureTable(spark, f"{scratch}/out").read(version=0)
    assert sorted(before.collect()) == sorted(M.fct_user_product_features(base).collect())
    assert [r.product_id for r in after.subtract(before).collect()] == [7]


def test_hourly_counts_over_many_batches_and_a_restart(spark, sf01, scratch):
    days = _split_feed(spark, sf01, f"{scratch}/split")
    inbox = f"{scratch}/inbox"
    _stage(spark, f"{scratch}/split", inbox, range(len(days) // 2))
    ST.stream_hourly_line_counts(spark, f"{inbox}/*", f"{scratch}/hourly", max_files_per_trigger=4)
    _stage(spark, f"{scratch}/split", inbox, range(len(days) // 2, len(days)))
    got = ST.stream_hourly_line_counts(spark, f"{inbox}/*", f"{scratch}/hourly", max_files_per_trigger=4)
    assert_same_rows(got.collect(), duckdb_rows(sf01, ST.STREAM_HOURLY_LINE_COUNTS_SQL))


def test_features_follow_corrections_after_every_batch(spark, scratch):
    """A correction moves its line to another user; a late older version changes nothing."""
    from fixture_data import fixture_tables
    from test_upkeep import FEED_SCHEMA, feed_row

    base = M.base_fact(fixture_tables(spark))
    batches = [
        [feed_row(1, 2, 50, 7, user=111), feed_row(2, 2, 50, 1, user=1)],
        [feed_row(3, 3, 50, 7, 1, user=222), feed_row(4, 3, 50, 1, user=2)],
        [feed_row(0, 1, 50, 7, user=111)],
    ]
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/{number}")
        features = ST.stream_feature_refresh(spark, f"{scratch}/feed/*", base, f"{scratch}/out")
        moved = number > 0
        got = {(r.user_id, r.product_id): (r.times_purchased, r.reorder_rate) for r in features.collect()}
        assert ((111, 7) in got) is not moved and got.get((222, 7)) == ((1, 1.0) if moved else None)
        before = {(r.user_id, r.product_id): r.times_purchased for r in M.fct_user_product_features(base).collect()}
        assert got[1, 1][0] == before[1, 1] + (not moved) and got[2, 1][0] == before[2, 1] + moved
