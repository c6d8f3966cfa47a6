"""Stages of the corpus pipeline on documents made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [
        (None, "a clean text that no other row repeats"),
        (1, "one row that is there twice"),
        (1, "one row that is there twice"),
        (2, "some words with and without an id"),
        (None, "some words with and without an id"),
        (3, "an id shared by two quite different texts"),
        (3, "nothing in here is like its namesake at all"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(set(rows) - {rows[4]}, key=str)


def test_benchmark_texts_without_id_are_dropped(spark, scratch):
    passage = "ten words of a passage that the benchmark asks about"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, passage), (None, "other words"), (5, passage), (5, "more")], "doc_id long, text string")
    kept = corpus_pipeline.not_in_benchmarks(spark, docs, scratch).collect()
    assert sorted(row.text for row in kept) == ["more", "other words"]
