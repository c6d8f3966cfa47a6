"""CSV ingestion: delivered lines rebuilt into typed tables, CSV round trips, samples
that keep their keys, and the incremental fact load against a plain simulation."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql.types import StringType

from cartflow.operators.incremental import VersionedTable
from cartflow.operators.sampling import follow_sample, sample_keys, sample_related
from cartflow.plans import jobs
from cartflow.plans import models as M
from cartflow.sources.csv_files import READ_OPTIONS, write_csv
from cartflow.sources.tables import SOURCE_FILES, BaseTables

# made-up deliveries for the test: drop 1 is well formed but quirky, drop 2 has a
# short orders record and no departments file
DROP_FILES = {
    (1, "orders.csv"): [
        "user_id,order_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\r",
        "1,10,prior,1,6,08,\r",
        "1,11,prior,2,0,23,4.0\r",
        "1,11,prior,2,0,23,4.0\r",
        "",
    ],
    (1, "products.csv"): [
        "product_id,product_name,aisle_id,department_id",
        '1,"Tortillas, 8"" Flour",2,2',
        '2,"Two',
        'lines",3,3',
        "3, spaced ,1,1",
    ],
    (1, "aisles.csv"): ["aisle_id,aisle", "1,fruit"],
    (1, "departments.csv"): ["department_id,department", "1,produce"],
    (1, "order_products__prior.csv"): ["order_id,product_id,add_to_cart_order,reordered", "10,1,1,0"],
    (1, "order_products__train.csv"): ["order_id,product_id,add_to_cart_order,reordered", "11,2,1,1"],
    (2, "orders.csv"): ["order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order", "5,2,prior,1"],
    (2, "products.csv"): ["product_id,product_name,aisle_id,department_id", "9,x,1,1"],
    (2, "aisles.csv"): ["aisle_id,aisle", "x1,fruit"],
    (2, "order_products__prior.csv"): ["order_id,product_id,add_to_cart_order,reordered", "5,9,1,"],
    (2, "order_products__train.csv"): ["order_id,product_id,add_to_cart_order,reordered"],
}


def _drops(spark):
    rows = [
        (d, dt.datetime(2026, 3, d), f, i + 1, text)
        for (d, f), lines in DROP_FILES.items()
        for i, text in enumerate(lines)
    ]
    return spark.createDataFrame(rows, "drop_id bigint, dropped_at timestamp, file_name string, line_number bigint, line string")


def test_related_sample_has_no_orphans(spark, sf01, scratch):
    base = BaseTables.load(spark, sf01)
    tables = {SOURCE_FILES[n]: df for n, df in base.by_name().items()}
    sample = sample_related(tables, 50, seed=7)
    orders = sample["orders"].toPandas()
    assert orders.user_id.nunique() == 50
    all_orders = base.orders.toPandas()
    assert len(orders) == len(all_orders[all_orders.user_id.isin(set(orders.user_id))])
    ids = set(orders.order_id)
    lines = pd.concat([sample["order_products__prior"].toPandas(), sample["order_products__train"].toPandas()])
    every = pd.concat([base.lines_prior.toPandas(), base.lines_train.toPandas()])
    assert len(lines) == len(every[every.order_id.isin(ids)])
    products = sample["products"].toPandas()
    allp = base.products.toPandas()
    assert len(products) == len(allp[allp.product_id.isin(set(lines.product_id))])
    aisles = sample["aisles"].toPandas()
    alla = base.aisles.toPandas()
    assert len(aisles) == len(alla[alla.aisle_id.isin(set(products.aisle_id))])
    for name, df in sample.items():
        write_csv(df, f"{scratch}/{name}")
        assert spark.read.options(**READ_OPTIONS).csv(f"{scratch}/{name}").count() == df.count()


def test_small_sample_of_large_tables_is_cut_without_a_shuffle(spark, scratch):
    orders = spark.range(300_000).selectExpr("id as order_id", "id % 3000 as user_id")
    lines = orders.selectExpr("order_id", "order_id % 50 as product_id")
    products = spark.range(50).selectExpr("id as product_id", "id % 5 as aisle_id", "id % 2 as department_id")
    tables = {"orders": orders, "order_products__prior": lines, "order_products__train": lines, "products": products}
    tables |= {"aisles": products.select("aisle_id"), "departments": products.select("department_id")}
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}")
    tables = {name: spark.read.parquet(f"{scratch}/{name}") for name in tables}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        prior = sample_related(tables, 10)["order_products__prior"]
        assert "SortMergeJoin" not in prior._jdf.queryExecution().executedPlan().toString()
        assert prior.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_fact_job_writes_and_reads_back(spark, sf001):
    assert jobs.fact_orders(spark, sf001).count() == M.base_fact(BaseTables.load(spark, sf001)).count()


def test_csv_folder_lands_extracts_and_skips_missing(spark, sf001, scratch):
    from cartflow.plans.ingest import ingest_csv_folder

    base = BaseTables.load(spark, sf001)
    for name, df in base.by_name().items():
        if name != "departments":
            write_csv(df, f"{scratch}/extracts/{SOURCE_FILES[name]}")
    report = {r.table_name: (r.status, r.rows) for r in ingest_csv_folder(spark, f"{scratch}/extracts", f"{scratch}/wh").collect()}
    assert report["raw_departments"] == ("skipped", None)
    assert report["raw_orders"] == ("loaded", base.orders.count())
    assert report["raw_order_products_prior"] == ("loaded", base.lines_prior.count())
    landed = spark.read.parquet(f"{scratch}/wh/raw_orders/v=000001")
    assert landed.where("order_hour_of_day like '0_'").count() == base.orders.where("order_hour_of_day like '0_'").count()


def test_sampled_extracts_keep_text_and_line_breaks(spark, scratch):
    from cartflow.plans.ingest import sample_csv_folder
    from cartflow.sources.csv_files import infer_csv

    # made-up extracts: a name with a line break, a doubled quote and spaces
    texts = {
        "orders": "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\n1,7,prior,1,6,08,\n2,7,train,2,0,23,4.0\n",
        "products": 'product_id,product_name,aisle_id,department_id\n1," Two\nlines, 8"" round",3,4\n2,unused,3,4\n',
        "aisles": "aisle_id,aisle\n3,fresh\n",
        "departments": "department_id,department\n4,produce\n5,bulk\n",
        "order_products__prior": "order_id,product_id,add_to_cart_order,reordered\n1,1,1,0\n9,2,1,0\n",
        "order_products__train": "order_id,product_id,add_to_cart_order,reordered\n2,1,1,1\n",
    }
    for name, text in texts.items():
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(text)
    sample_csv_folder(spark, scratch, f"{scratch}/sample", n=1)
    read = lambda name: sorted(map(tuple, infer_csv(spark, f"{scratch}/sample/{name}", {"order_hour_of_day": StringType()}, multiline=True).collect()))
    assert read("products") == [(1, ' Two\nlines, 8" round', 3, 4)]
    assert [row[5] for row in read("orders")] == ["08", "23"]
    assert read("departments") == [(4, "produce")]
    assert read("order_products__prior") == [(1, 1, 1, 0)]


def test_sample_follows_deliveries(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/sample")
    deliveries = [spark.range(start, start + 60).withColumnRenamed("id", "user_id") for start in (0, 30, 200)]
    sizes = [follow_sample(table, delivered, "user_id", 70, seed=3).count() for delivered in deliveries]
    assert sizes == [60, 70, 70]
    fresh = sample_keys(deliveries[0].union(deliveries[1]).union(deliveries[2]), "user_id", 70, seed=3)
    assert {r.user_id for r in table.read().collect()} == {r.user_id for r in fresh.collect()}
