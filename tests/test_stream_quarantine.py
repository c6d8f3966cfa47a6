"""Two feeds validated in one stream: verdicts, restarts and what reaches the fact."""

from __future__ import annotations

import datetime as dt

import pytest

from cartflow.operators.feed import FEED_COLUMNS
from cartflow.operators.relational import with_copies
from cartflow.plans import jobs
from cartflow.sources.sinks import read_current
from cartflow.streaming import quarantine as QU
from fixture_data import fixture_tables
from oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("sample", ["sf01", "odd"])
def test_quarantine_matches_sql(spark, sample, request):
    folder = request.getfixturevalue(sample)
    assert_same_rows(jobs.stream_quarantine(spark, folder).collect(), duckdb_rows(folder, QU.STREAM_QUARANTINE_SQL))


def feed_row(seq, day, order, product, reordered=0, eval_set="prior"):
    return (seq, dt.datetime(2026, 3, day, 12), order, 1, eval_set, 9, 3, "09", 4.0, product, 1, reordered)


def test_restarts_lose_and_repeat_nothing(spark, scratch):
    base = fixture_tables(spark)
    schema = spark.createDataFrame([], QU.QUARANTINE_SCHEMA).drop("reason").schema
    first = {
        "ours": [feed_row(1, 1, 50, 1), feed_row(1, 1, 50, 1), feed_row(2, 1, 50, 2), feed_row(3, 1, 21, 1), feed_row(4, 1, 51, 99)],
        "theirs": [feed_row(5, 1, 52, 3, eval_set="test"), feed_row(6, 1, 52, None, 7), feed_row(7, 1, 53, 3, eval_set="Test ")],
    }
    second = {
        "ours": [feed_row(1, 1, 50, 1), feed_row(8, 2, 50, 2, 5), feed_row(4, 1, 51, 99)],  # a bad correction of line (50, 2)
        "theirs": [feed_row(1, 1, 50, 1), feed_row(9, 2, 50, 1, 1)],
    }
    for part, files in enumerate((first, second)):
        for feed, rows in files.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/{feed}/{part}")
        held = QU.stream_quarantine(spark, [f"{scratch}/ours/*", f"{scratch}/theirs/*"], base.orders, base.products, f"{scratch}/out", 1)
    assert sorted((r.feed_seq, r.reason) for r in held.collect()) == [
        (1, "repeated"),
        (1, "repeated"),
        (1, "repeated"),
        (3, "test_order"),
        (4, "unknown_product"),
        (4, "unknown_product"),
        (5, "test_order"),
        (6, "unknown_product"),
        (8, "bad_reordered"),
    ]
    fact = read_current(spark, f"{scratch}/out/fact", "table")
    assert sorted((r.order_id, r.product_id, r.reordered) for r in fact.collect()) == [(50, 1, 1), (50, 2, 0), (53, 3, 0)]


def test_copies_of_rows(spark):
    rows = spark.createDataFrame([("a", 5), ("b", 1), ("c", 4)], "name string, n bigint")
    assert sorted(r.name for r in with_copies(rows, "n", chunk=2).collect()) == list("aaaaabcccc")
