"""Checks that follow a growing table give the failures of a full check after every run."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from cartflow.plans import jobs
from cartflow.plans.check_history import RUNS_SCHEMA, CheckHistory

LINES = "order_id bigint, product_id bigint, add_to_cart_order bigint, reordered bigint, source_eval_set string, run bigint"

#: Failures of each check over the rows of runs up to {run}: lines, orders and products are tables with a run.
FULL_CHECK = """
with l as (select * from lines where run <= {run})
select 'order_id', 'not_null', count(*) filter (order_id is null) from l
union all select 'product_id', 'not_null', count(*) filter (product_id is null) from l
union all select 'add_to_cart_order', 'not_null', count(*) filter (add_to_cart_order is null) from l
union all select 'reordered', 'not_null', count(*) filter (reordered is null) from l
union all select 'source_eval_set', 'not_null', count(*) filter (source_eval_set is null) from l
union all select 'reordered', 'accepted_values', count(distinct reordered) from l where reordered not in (0, 1)
union all select 'source_eval_set', 'accepted_values', count(distinct source_eval_set) from l where source_eval_set not in ('prior', 'train')
union all select 'order_id', 'relationships', count(order_id) from l where order_id not in (select order_id from orders where run <= {run})
union all select 'product_id', 'relationships', count(product_id) from l
  where product_id not in (select product_id from catalogue where run <= {run} and product_id is not null)
union all select 'order_id,product_id,source_eval_set', 'unique_combination', count(*) from (
  select 1 from l group by order_id, product_id, source_eval_set having count(*) > 1)
"""


def full_checks(lines, orders, products, runs) -> dict:
    con = duckdb.connect()
    for name, rows in (("lines", lines), ("orders", orders), ("catalogue", products)):
        con.register(name, rows.toArrow())
    return {(run, column, check): n for run in runs for column, check, n in con.execute(FULL_CHECK.format(run=run)).fetchall()}


ROWS = [
    (1, 1, 1, 0, "prior", 0),
    (9, 1, 1, 0, "prior", 0),  # order 9 becomes known in run 2
    (2, None, 1, 0, "prior", 0),
    (2, None, None, 7, "prior", 1),  # repeats a combination with NULL
    (1, 1, 1, None, "train", 1),
    (1, 5, 1, 7, "Prior", 1),  # product 5 becomes known in run 3
    (1, 5, 1, 8, "Prior", 2),
    (1, 1, 1, 0, "prior", 2),
    (1, 1, 1, 0, "prior", 3),
    (8, 1, 1, 0, None, 3),
    (8, 1, 1, 0, None, 3),
]


@pytest.mark.parametrize("passes", [[(0, 1, 2, 3, 4)], [(0,), (1,), (2,), (3,), (4,)], [(0, 1), (2, 3, 4)]])
def test_every_run_equals_a_full_check(spark, scratch, passes):
    lines = spark.createDataFrame(ROWS, LINES)
    orders = spark.createDataFrame([(1, 0), (2, 0), (9, 2), (1, 3)], "order_id bigint, run bigint")
    products = spark.createDataFrame([(1, 0), (5, 3), (None, 0)], "product_id bigint, run bigint")
    history = CheckHistory(spark, scratch, "stg_order_products")
    for runs in passes:
        here = F.col("run").isin(*runs)
        numbers = spark.createDataFrame([(run, None) for run in runs], RUNS_SCHEMA)
        history.add(lines.where(here), numbers, {"order_id": orders.where(here), "product_id": products.where(here)})
    got = history.read().collect()
    assert {(r.run, r.column_name, r.check_name): r.failures for r in got} == full_checks(lines, orders, products, range(5))
    assert len(got) == 50 and {r.new_failures for r in got if r.run == 4} == {0}  # run 4 brings nothing


def test_days_of_both_feeds(spark, odd):
    got = jobs.quality_check_history(spark, odd).collect()
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for name in ("order_feed", "partner_feed", "basket_lines_prior", "basket_lines_train", "basket_orders", "products"):
        con.execute(f"create view {name} as select * from read_parquet('{odd}/{name}.parquet')")
    con.execute("""
        create table fed as select *, dense_rank() over (order by landed_at::date) as run
        from (select * from order_feed union all select * from partner_feed);
        create table lines as select order_id, product_id, add_to_cart_order, reordered, eval_set as source_eval_set, run from fed
        union all select order_id, product_id, add_to_cart_order, reordered, 'prior', 0 from basket_lines_prior
        union all select order_id, product_id, add_to_cart_order, reordered, 'train', 0 from basket_lines_train;
        create table orders as select order_id, run from fed union all select order_id, 0 from basket_orders;
        create table catalogue as select product_id, 0 as run from products""")
    runs = sorted({r.run for r in got})
    want = {(run, column, check): n for run in runs for column, check, n in con.execute(FULL_CHECK.format(run=run)).fetchall()}
    assert {(r.run, r.column_name, r.check_name): r.failures for r in got} == want
    dates = dict(con.execute("select distinct run, landed_at::date from fed").fetchall())
    assert {r.run: r.landed_date for r in got} == {0: None, **dates}
