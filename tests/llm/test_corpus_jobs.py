"""The jobs' ids, checksums and verdicts, against plain versions on a small folder of tables.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import zlib

import pytest

from cartflow.llm import jobs
from test_corpus_operators import documents, plain_hits, plain_lines, rows_by_id, texts


@pytest.fixture(scope="module")
def items(texts):
    return [(n, " ".join((texts[n] or "").split()[2:14])) for n in range(0, 60, 5)] + [(70, None), (None, texts[1])]


@pytest.fixture(scope="module")
def folder(spark, documents, texts, items, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, i % 2, 0) for i in texts if i < 90]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{path}/labels.parquet")
    return path


def test_checksums_of_kept_lines(spark, folder, texts):
    got = {i: (r.n_lines, r.n_dropped, r.kept_sha256) for i, r in rows_by_id(jobs.deduplicated_lines(spark, folder)).items()}
    assert got == {i: (n, dropped, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, dropped, kept) in plain_lines(texts).items()}


def test_checksums_of_benchmark_items(spark, folder, texts, items):
    named = [("" if i is None else i, text) for i, text in items]
    for i, row in rows_by_id(jobs.benchmark_overlap(spark, folder)).items():
        n_words, n_hit, found = plain_hits(texts[i], named, 10)
        sha = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (n_words, n_hit, len(found), sha, n_hit > 0)


def test_quality_verdicts_follow_the_score(spark, folder, texts):
    got = rows_by_id(jobs.text_quality(spark, folder))
    assert set(got) == set(texts)
    for i, row in got.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3)
