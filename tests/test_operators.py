"""Operators on small inputs built here, checked against brute force in Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cartflow.functions import surrogate_key
from cartflow.operators.feed import latest_versions
from cartflow.operators.incremental import RunLogTable, SchemaDriftError, VersionedTable, check_schema, schema_diff, upsert
from cartflow.operators.relational import ordered_scan, top_k
from cartflow.operators.sampling import sample_keys


def test_ordered_scan_matches_running_sums(spark):
    rng = random.Random(5)
    rows = [(g, i, rng.choice([None, 0, 1, 2, 3])) for g in ("a", "b") for i in range(1, 300)]
    df = spark.createDataFrame(rows, "g string, i bigint, v bigint")
    got = {(r.g, r.i): (r.s, r.m) for r in ordered_scan(ordered_scan(df, ["g"], "i", "v", "s", chunk_size=7), ["g"], "i", "v", "m", how="max", exclusive=False, chunk_size=7).collect()}
    for g in ("a", "b"):
        total, best = 0, None
        for _, i, v in [r for r in rows if r[0] == g]:
            assert got[(g, i)][0] == total
            if v is not None:
                best = v if best is None else max(best, v)
            assert got[(g, i)][1] == best
            total += v or 0


def test_top_k_breaks_ties_by_the_last_order_column(spark):
    df = spark.createDataFrame([("x", p, c) for p, c in [(1, 5), (2, 5), (3, 9), (4, 1)]], "g string, p bigint, c bigint")
    got = [(r.rank, r.p) for r in top_k(df, ["g"], [F.col("c").desc(), F.col("p").asc()], 3).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 1), (3, 2)]


def test_latest_versions_takes_landing_time_then_sequence(spark):
    rows = [
        (1, "2026-03-01 00:00:00", 7, 1, 5),
        (2, "2026-03-02 00:00:00", 7, 1, 6),
        (3, "2026-03-02 00:00:00", 7, 1, 7),
        (3, "2026-03-02 00:00:00", 7, 1, 7),
        (4, "2026-03-01 12:00:00", 7, 1, 8),
        (5, "2026-03-01 00:00:00", 7, None, 9),
    ]
    df = spark.createDataFrame(rows, "feed_seq bigint, landed_at string, order_id bigint, product_id bigint, v bigint")
    df = df.withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    got = [(r.feed_seq, r.v) for r in latest_versions(df).collect()]
    assert got == [(3, 7)]


def test_upsert_replaces_matching_keys(spark):
    target = spark.createDataFrame([(1, 1, "old"), (1, 2, "keep")], "a bigint, b bigint, v string")
    batch = spark.createDataFrame([(1, 1, "new"), (2, 1, "add")], "a bigint, b bigint, v string")
    got = sorted(tuple(r) for r in upsert(target, batch, ["a", "b"]).collect())
    assert got == [(1, 1, "new"), (1, 2, "keep"), (2, 1, "add")]


def test_version_is_written_again_after_a_stopped_write(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/restarted")
    table.write_version(spark.range(3), 1)
    spark.range(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/restarted/v=000002")
    assert table.read().count() == 3
    table.write_version(spark.range(5), 2)
    assert (table.versions(), table.read().count()) == ([1, 2], 5)
    table.write(spark.range(6))
    assert (table.versions(), table.read().count()) == ([1, 2, 3], 6)


def test_schema_guard_ignores_case_order_and_nullability(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, name string").schema
    b = spark.createDataFrame([("x", 1)], "NAME string, ID bigint").schema
    assert schema_diff(b, a) == []
    c = spark.createDataFrame([(1.0,)], "id double").schema
    assert schema_diff(c, a) == [("id", "retyped", "bigint", "double"), ("name", "dropped", "string", None)]
    try:
        check_schema(c, a)
        raised = False
    except SchemaDriftError:
        raised = True
    assert raised


def test_sample_keys_is_exact_size_and_ignores_partitioning(spark):
    df = spark.createDataFrame([(u % 97, u) for u in range(2000)], "user_id bigint, x bigint")
    one = {r.user_id for r in sample_keys(df.repartition(1), "user_id", 20, 42).collect()}
    many = {r.user_id for r in sample_keys(df.repartition(13, "x"), "user_id", 20, 42).collect()}
    other = {r.user_id for r in sample_keys(df, "user_id", 20, 43).collect()}
    assert len(one) == 20 and one == many and one != other


def test_stored_tables_leave_out_only_keys_that_follow_from_their_row(spark, scratch):
    hashes = {"key": ("a", "b")}
    rows = spark.createDataFrame([(1, 2), (1, None), (3, 4), (5, 6)], "a bigint, b bigint").withColumn("key", surrogate_key("a", "b"))
    rows = rows.withColumn("key", F.when(F.col("a") == 3, "other").when(F.col("a") == 5, None).otherwise(F.col("key")))
    rows = rows.withMetadata("key", {"comment": "Hash of a and b."}).select("key", "a", "b")
    versions = VersionedTable(spark, f"{scratch}/versions", hashes)
    runs = RunLogTable(spark, f"{scratch}/runs", "a", hashes)
    versions.write(rows)
    runs.append_run("1", rows)
    RunLogTable(spark, f"{scratch}/runs", "a").append_runs(rows.withColumn("run", F.lit("2")), "run", ["2"])
    runs.refresh()
    for read in (versions.read(), runs.read_run("1"), runs.read_run("2")):
        assert sorted(map(repr, read.collect())) == sorted(map(repr, rows.collect()))
        assert (read.columns, read.schema["key"].metadata) == (rows.columns, rows.schema["key"].metadata)
    stored = spark.read.parquet(f"{scratch}/versions/v=000001")
    assert [r.a for r in stored.where("key is not null").orderBy("a").collect()] == [3, 5]


def test_runs_join_a_table_that_stores_its_keys(spark, scratch):
    rows = spark.createDataFrame([(1, 2)], "a bigint, b bigint").withColumn("key", surrogate_key("a", "b"))
    RunLogTable(spark, scratch, "a").append_run("1", rows)
    table = RunLogTable(spark, scratch, "a", {"key": ("a", "b")})
    table.append_run("2", rows)
    assert table.read().collect() == rows.collect() * 2
