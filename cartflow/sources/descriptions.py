"""What the columns of the raw tables and models mean.

A description travels as the column's ``comment`` in the table's schema, so Parquet files
keep it and :func:`cartflow.sources.catalog.catalog` lists it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: A column means the same in every table that has it.
COLUMNS = {
    "order_id": "Id of the order.",
    "user_id": "Id of the user who placed the order.",
    "eval_set": "Split that the order belongs to: prior, train or test.",
    "order_number": "Place of the order among its user's orders, from 1.",
    "order_dow": "Weekday of the order, 0 (Sunday) to 6.",
    "order_hour_of_day": "Hour of the day in which the order was placed, 0 to 23.",
    "days_since_prior_order": "Days since the user's previous order; NULL for the first one.",
    "product_id": "Id of the product.",
    "product_name": "Name of the product.",
    "aisle_id": "Id of the product's aisle.",
    "aisle": "Name of the aisle.",
    "department_id": "Id of the product's department.",
    "department": "Name of the department.",
    "add_to_cart_order": "Place of the product in the cart, from 1.",
    "reordered": "1 if the user had bought the product before, else 0.",
    "source_eval_set": "Split whose extract the order line came from.",
    "date_key": "Key of the weekday and hour in the time dimension.",
    "day_name": "English name of the weekday.",
    "is_weekend": "True on Saturday and Sunday.",
    "time_of_day_bucket": "Part of the day that the hour falls in.",
    "total_orders": "Number of orders of the user.",
    "first_order_number": "Lowest order number of the user.",
    "most_recent_order_number": "Highest order number of the user.",
    "avg_days_between_orders": "Mean days between the user's orders; NULL with one order.",
    "customer_segment": "Tenure segment of the user, by number of orders.",
    "order_product_key": "Hash of order id and product id; identifies an order line.",
    "user_product_key": "Hash of user id and product id; identifies a row of features.",
    "times_purchased": "Number of order lines in which the user bought the product.",
    "reorder_rate": "Share of these lines that are reorders.",
    "first_purchased_order_number": "Number of the user's first order with the product.",
    "last_purchased_order_number": "Number of the user's latest order with the product.",
    "avg_add_to_cart_position": "Mean place of the product in the user's carts.",
}


def described(table: DataFrame) -> DataFrame:
    """``table`` with the description of every column that has one in its schema."""
    for name in table.columns:
        if name in COLUMNS:
            table = table.withMetadata(name, {"comment": COLUMNS[name]})
    return table
