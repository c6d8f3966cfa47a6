"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import datetime as dt

from cartflow.plans import jobs
from cartflow.plans import models as M
from cartflow.sources.tables import BaseTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.department_share(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan
    assert "add_to_cart_order" not in plan


def test_fact_join_is_a_merge_join_on_integer_keys(spark, sf001):
    plan = _plan(M.base_fact(BaseTables.load(spark, sf001)))
    assert "SortMergeJoin [order_id" in plan
    assert "BroadcastHashJoin" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_products_per_user(spark, sf001))
    assert plan.count("WindowGroupLimit") == 2


def test_no_python_in_batch_reports(spark, sf001):
    for name in ("fct_user_product_features", "run_quality_checks", "product_similarity", "column_profile"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "Python" not in plan, name


def test_features_of_a_stored_fact_are_shuffled_by_user(spark, sf001):
    fact = M.base_fact(BaseTables.load(spark, sf001))
    grouped = [line for line in _plan(M.features_by_user(fact)).splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert len(grouped) == 1 and "product_id" not in grouped[0]
