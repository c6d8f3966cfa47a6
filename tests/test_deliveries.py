"""The daily job on delivered files: one warehouse over several dates, with a bad file among them."""

from __future__ import annotations

import datetime as dt

from cartflow.operators.releases import Warehouse
from cartflow.plans import deliveries as D
from cartflow.plans import models as M
from fixture_data import AISLES, DEPARTMENTS, ORDERS, PRIOR, PRODUCTS, TRAIN

LINES = "drop_id bigint, dropped_at timestamp, file_name string, line_number bigint, line string"
FILES = {
    "orders": ("order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order", ORDERS),
    "products": ("product_id,product_name,aisle_id,department_id", PRODUCTS),
    "aisles": ("aisle_id,aisle", AISLES),
    "departments": ("department_id,department", DEPARTMENTS),
    "order_products__prior": ("order_id,product_id,add_to_cart_order,reordered", PRIOR),
    "order_products__train": ("order_id,product_id,add_to_cart_order,reordered", TRAIN),
}


def field(value) -> str:
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text


def drop(drop_id: int, day: int, **files) -> list[tuple]:
    """Physical lines of a delivery; each file is given by its records."""
    at = dt.datetime(2026, 3, day, 6)
    out = []
    for name, records in files.items():
        lines = [FILES[name][0], *(",".join(map(field, record)) for record in records)]
        out += [(drop_id, at, f"{name}.csv", number, line) for number, line in enumerate(lines, 1)]
    return out


def whole_export() -> dict:
    return {name: records for name, (_, records) in FILES.items()}


def by_model(report) -> dict:
    return {(r.run_date.day, r.model): (r.run_status, r.rows, r.failed_checks) for r in report.collect()}


def test_runs_share_one_warehouse(spark, scratch):
    later = [(50, 4, "prior", 1, 2, "09", None)]
    lines = spark.createDataFrame(
        [
            *drop(1, 1, orders=[(1, "x", "prior", 1, 1, "01", None)]),  # made up: no whole number
            *drop(2, 2, **whole_export()),
            *drop(3, 3, orders=[(51, 4, "prior", 1, 2, "late", None)]),  # lands, but staging can't take the hour
            *drop(4, 4, orders=later[:1], order_products__prior=[(50, 1, 1, 0)], aisles=AISLES[:1]),
            *drop(5, 4, orders=[(3, 5, "prior", 1, 2, "09", None)], order_products__prior=[(3, 1, 1, 0)], aisles=AISLES),
        ],
        LINES,
    )
    got = by_model(D.refresh_from_deliveries(spark, lines, scratch))
    assert len(got) == 4 * len(M.MODEL_NAMES)
    assert {got[1, model] for model in M.MODEL_NAMES} == {("failed", None, None)}
    assert got[2, "fact_orders"] == ("passed", 10, 0) and got[2, "stg_orders"] == ("passed", 8, 0)
    assert got[3, "fact_orders"] == ("failed", 10, None) and got[3, "stg_orders"] == ("failed", 8, None)
    # both files of orders count, the train lines of day 2 stay, and order 3 is below the fact's highest id
    assert got[4, "stg_orders"][1] == 2 and got[4, "stg_order_products"][1] == 4 and got[4, "fact_orders"][1] == 11
    assert got[4, "stg_aisles"][1] == 3 and got[4, "dim_user"][1] == 2
    # the old lines' orders are gone from the raw tables: 15 in the train file; 10, 4, 12, 7, 15, 20 and 30 in the fact
    assert got[4, "stg_order_products"][0] == "checks_failed" and got[4, "stg_order_products"][2] == 1
    again = D.run_delivery(spark, lines.where("drop_id in (4, 5)"), dt.date(2026, 3, 4), scratch)
    assert {model: value for (_, model), value in by_model(again).items()} == {model: got[4, model] for model in M.MODEL_NAMES}
    warehouse = Warehouse(spark, scratch)
    tables = warehouse.release()
    reasons = {r.run_date.day: r.reason for r in warehouse.read(tables["delivery_runs"]).collect()}
    assert reasons[1] == "orders.csv of drop 1" and "late" in reasons[3] and reasons[2] is None
    assert warehouse.read(tables["delivery_runs"]).count() == 5 * len(M.MODEL_NAMES)
    described = warehouse.read(tables["table_catalog"])
    assert described.where("description is null").isEmpty() and described.select("table_name").distinct().count() == 16


def test_a_stopped_run_changes_no_table(spark, scratch, monkeypatch):
    lines = spark.createDataFrame(drop(1, 1, **whole_export()), LINES)
    D.refresh_from_deliveries(spark, lines, scratch)
    before = Warehouse(spark, scratch).release()

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(D, "run_checks", stop)
    try:
        D.run_delivery(spark, spark.createDataFrame(drop(2, 2, orders=ORDERS[:2]), LINES), dt.date(2026, 3, 2), scratch)
    except KeyboardInterrupt:
        pass
    assert Warehouse(spark, scratch).release() == before


def test_no_deliveries(spark, scratch):
    assert D.refresh_from_deliveries(spark, spark.createDataFrame([], LINES), scratch).isEmpty()
