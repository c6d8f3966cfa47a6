"""A small hand-written export: zero-padded hours, a quoted name, a test order, a
one-order user, ids out of time order, missing weekdays, a rounding tie and a
product nobody ordered. All declared checks pass on it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cartflow.sources.tables import BaseTables

ORDERS_SCHEMA = (
    "order_id bigint, user_id bigint, eval_set string, order_number bigint, order_dow bigint, "
    "order_hour_of_day string, days_since_prior_order double"
)
LINES_SCHEMA = "order_id bigint, product_id bigint, add_to_cart_order bigint, reordered bigint"

ORDERS = [
    (10, 1, "prior", 1, 6, "23", None),
    (4, 1, "prior", 2, 0, "05", 1.0),
    (12, 1, "prior", 3, 3, "11", 3.0),
    (7, 1, "prior", 4, 3, "12", 7.0),
    (15, 1, "train", 5, 5, "16", 2.0),
    (20, 2, "prior", 1, 0, "17", None),
    (21, 2, "test", 2, 0, "20", 7.0),
    (30, 3, "prior", 1, 6, "04", None),
]
PRODUCTS = [(1, "Banana", 1, 1), (2, 'Tortillas, 8" Flour', 2, 2), (3, "Milk", 3, 3), (4, "Quince", 1, 1)]
AISLES = [(1, "fruit"), (2, "flatbread"), (3, "milk")]
DEPARTMENTS = [(1, "produce"), (2, "bakery"), (3, "dairy")]
PRIOR = [(10, 1, 1, 0), (10, 2, 2, 0), (4, 1, 1, 1), (12, 3, 1, 0), (12, 1, 2, 1), (7, 3, 1, 1), (20, 1, 1, 0), (30, 2, 1, 0)]
TRAIN = [(15, 3, 1, 1), (15, 2, 2, 1)]


def fixture_tables(
    spark: SparkSession,
    orders=ORDERS,
    products=PRODUCTS,
    aisles=AISLES,
    departments=DEPARTMENTS,
    prior=PRIOR,
    train=TRAIN,
) -> BaseTables:
    return BaseTables(
        orders=spark.createDataFrame(list(orders), ORDERS_SCHEMA),
        products=spark.createDataFrame(list(products), "product_id bigint, product_name string, aisle_id bigint, department_id bigint"),
        aisles=spark.createDataFrame(list(aisles), "aisle_id bigint, aisle string"),
        departments=spark.createDataFrame(list(departments), "department_id bigint, department string"),
        lines_prior=spark.createDataFrame(list(prior), LINES_SCHEMA),
        lines_train=spark.createDataFrame(list(train), LINES_SCHEMA),
    )
