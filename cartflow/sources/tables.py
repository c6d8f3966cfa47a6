"""Readers for the source tables as the source system exports them.

Every table is one Parquet dataset named after the table inside a folder. Readers
are lazy: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

#: The six base tables of the basket export, in landing order.
BASE_TABLES = ("basket_orders", "products", "aisles", "departments", "basket_lines_prior", "basket_lines_train")

#: Name of each base table once landed in the warehouse.
RAW_NAMES = {
    "basket_orders": "raw_orders",
    "products": "raw_products",
    "aisles": "raw_aisles",
    "departments": "raw_departments",
    "basket_lines_prior": "raw_order_products_prior",
    "basket_lines_train": "raw_order_products_train",
}

#: Name of each base table's source file (the CSV extract it came from).
SOURCE_FILES = {
    "basket_orders": "orders",
    "products": "products",
    "aisles": "aisles",
    "departments": "departments",
    "basket_lines_prior": "order_products__prior",
    "basket_lines_train": "order_products__train",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class BaseTables:
    """The six base tables of one export."""

    orders: DataFrame
    products: DataFrame
    aisles: DataFrame
    departments: DataFrame
    lines_prior: DataFrame
    lines_train: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BaseTables":
        return cls(
            orders=read_table(spark, folder, "basket_orders"),
            products=read_table(spark, folder, "products"),
            aisles=read_table(spark, folder, "aisles"),
            departments=read_table(spark, folder, "departments"),
            lines_prior=read_table(spark, folder, "basket_lines_prior"),
            lines_train=read_table(spark, folder, "basket_lines_train"),
        )

    def by_name(self) -> dict[str, DataFrame]:
        """The tables keyed by their source table name."""
        return {
            "basket_orders": self.orders,
            "products": self.products,
            "aisles": self.aisles,
            "departments": self.departments,
            "basket_lines_prior": self.lines_prior,
            "basket_lines_train": self.lines_train,
        }


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The landing feed of order lines delivered after the export."""
    return read_table(spark, folder, "order_feed")


def read_csv_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Raw physical lines of delivered CSV files."""
    return read_table(spark, folder, "csv_drops")
