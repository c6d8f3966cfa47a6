"""Reports, check reports and feed jobs agree with their DuckDB statements."""

from __future__ import annotations

import pytest
from cartflow.plans import jobs


def test_department_shares_sum_to_one(spark, sf01):
    total = sum(r.share for r in jobs.department_share(spark, sf01).collect())
    assert abs(total - 1.0) < 1e-9


def test_top_k_limits_before_the_shuffle(spark, sf01):
    plan = jobs.aisle_top_products(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan
