"""The declared checks pass on the small clean export and each kind fails on its
corrupted case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartflow.functions import surrogate_key
from cartflow.operators import quality as Q
from cartflow.plans import checks as C
from cartflow.plans import models as M
from fixture_data import AISLES, ORDERS, PRIOR, PRODUCTS, TRAIN, fixture_tables


def _report(spark, **changes):
    models = M.build_models(fixture_tables(spark, **changes)).by_name()
    return {(r.model, r.column_name, r.check_name): r.failures for r in C.run_checks(models).collect()}


def test_sixty_nine_checks_pass_on_clean_data(spark):
    report = _report(spark)
    assert len(C.DECLARED_CHECKS) == 69 and len(report) == 69
    assert {k: v for k, v in report.items() if v} == {}


def _with(rows, index, value):
    out = list(rows)
    out[index] = value
    return out


CORRUPTIONS = [
    ("blank name", {"products": _with(PRODUCTS, 2, (3, None, 3, 3))}, ("stg_products", "product_name", "not_null"), 1),
    ("aisle copies", {"aisles": AISLES + [(1, "fruit"), (1, "fruit")]}, ("stg_aisles", "aisle_id", "unique"), 1),
    (
        "other split",
        {"orders": _with(_with(ORDERS, 0, (10, 1, "other", 1, 6, "23", None)), 1, (4, 1, "other", 2, 0, "05", 1.0))},
        ("stg_orders", "eval_set", "accepted_values"),
        1,
    ),
    ("unknown order", {"prior": PRIOR + [(99, 1, 1, 0), (99, 2, 2, 0)]}, ("stg_order_products", "order_id", "relationships"), 2),
    (
        "repeated line",
        {"prior": PRIOR + [(10, 1, 1, 0)]},
        ("stg_order_products", "order_id,product_id,source_eval_set", "unique_combination"),
        1,
    ),
    ("line in both splits", {"train": TRAIN + [(10, 1, 1, 0)]}, ("fact_orders", "order_product_key", "unique"), 1),
    ("reordered two", {"prior": _with(PRIOR, 7, (30, 2, 1, 2))}, ("fct_user_product_features", "reorder_rate", "accepted_range"), 1),
    ("hour 24", {"orders": _with(ORDERS, 7, (30, 3, "prior", 1, 6, "24", None))}, ("fact_orders", "date_key", "relationships"), 0),
]


@pytest.mark.parametrize("label,change,check,failures", CORRUPTIONS, ids=[c[0] for c in CORRUPTIONS])
def test_corrupted_case_fails_its_check(spark, label, change, check, failures):
    assert _report(spark, **change)[check] == failures


def test_line_in_both_splits_passes_the_staging_combination(spark):
    report = _report(spark, train=TRAIN + [(10, 1, 1, 0)])
    assert report[("stg_order_products", "order_id,product_id,source_eval_set", "unique_combination")] == 0


def test_hour_24_shows_in_the_null_date_key_check(spark):
    models = M.build_models(fixture_tables(spark, orders=_with(ORDERS, 7, (30, 3, "prior", 1, 6, "24", None))))
    rows = C.null_date_key(models.fact_orders).collect()
    assert [(r.order_id, r.order_hour_of_day) for r in rows] == [(30, 24)]


def test_quarantine_keeps_counts_and_first_rule(spark):
    base = fixture_tables(
        spark,
        prior=PRIOR + [(99, 1, 1, 0), (10, 1, 1, 0), (10, 1, 1, 0), (30, 9, 2, 0), (20, 1, 2, 5)],
        orders=ORDERS + [(21, 2, "test", 2, 0, "20", 7.0)],
        train=TRAIN + [(21, 3, 1, 0)],
    )
    lines = M.stg_order_products(base.lines_prior, base.lines_train)
    verdicts = C.line_verdicts(lines, base.orders, base.products).collect()
    assert len(verdicts) == lines.count()
    bad = sorted((r.order_id, r.product_id, r.reason) for r in verdicts if r.reason)
    assert bad == [
        (10, 1, "repeated"),
        (10, 1, "repeated"),
        (20, 1, "bad_reordered"),
        (21, 3, "test_order"),
        (30, 9, "unknown_product"),
        (99, 1, "unknown_order"),
    ]


def test_repeated_hashes_are_counted_by_what_they_are_made_of(spark):
    rows = spark.createDataFrame([(1, 2), (1, 2), (1, None), (1, None), (12, 3), (1, 23)], "a bigint, b bigint")
    keyed = rows.withColumn("key", surrogate_key("a", "b"))
    taken = keyed.withColumn("key", F.when(F.col("b") == 23, surrogate_key(F.lit(12), F.lit(3))).otherwise(F.col("key")))
    for table, repeats in ((keyed, 2), (taken, 3), (keyed.where("a is null"), 0)):
        got = Q.repeated_hashes(table, "key", ("a", "b")).collect()
        assert len(got) == repeats and sorted(got) == sorted(Q.repeated_values(table, "key").collect())
    plan = Q.repeated_hashes(keyed, "key", ("a", "b"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(a" in plan
