"""Reproducible samples that keep foreign keys intact.

Keys are ranked by a seeded 64-bit hash of their value, so the same input, size
and seed give the same sample whatever the partitioning or row order, and a new
seed draws a new, uniformly random subset. The key sets stay DataFrames and are
applied with semi joins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.operators.incremental import VersionedTable
from cartflow.operators.relational import keep_matching, union_keys
from cartflow.session import new_run_dir


class SampleTooLargeError(ValueError):
    """More keys were asked for than the population holds."""


def smallest_hashes(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """The ``n`` distinct non-NULL values of ``key`` with the smallest seeded hashes, or all if there are fewer."""
    keys = df.where(F.col(key).isNotNull()).select(key).distinct()
    rank = F.xxhash64(F.lit(seed).cast("bigint"), F.col(key))
    return keys.orderBy(rank, F.col(key)).limit(n)


def follow_sample(table: VersionedTable, delivered: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Bring the sample stored in ``table`` up to date with a delivery; return its new version.

    The result is what :func:`sample_keys` draws from all deliveries together. Only stored
    and delivered keys can be in it, so earlier deliveries aren't read again. Until ``n``
    keys have come, the sample holds all of them.
    """
    keys = delivered.select(key)
    if table.versions():
        keys = keys.unionByName(table.read())
    table.write(smallest_hashes(keys, key, n, seed))
    return table.read()


def sample_keys(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct non-NULL values of ``key``, drawn without replacement.

    The ``n`` smallest seeded hashes are taken with a distributed ordered limit (each
    task keeps its own ``n`` best, then one merge). Raises
    :class:`SampleTooLargeError` when fewer than ``n`` values exist.
    """
    chosen = smallest_hashes(df, key, n, seed)
    _require(chosen, key, n)
    return chosen


def _require(chosen: DataFrame, key: str, n: int) -> None:
    found = chosen.count()
    if found < n:
        raise SampleTooLargeError(f"asked for {n} distinct {key} values, found {found}")


def sample_related(tables: Mapping[str, DataFrame], n: int, seed: int = 42) -> dict[str, DataFrame]:
    """A referentially whole sample of ``n`` users.

    Follows users to all their orders, to every line of those orders in either split,
    to the products those lines use and to the aisles and departments of those
    products. ``tables`` uses the source names: orders, products, aisles,
    departments, order_products__prior, order_products__train. Rows are kept
    unchanged, repeats included.

    Every key set is stored once in a run folder below the shared folder. It is then not
    worked out again for each table that follows from it, and Spark knows its true size: the
    keys of a small sample are sent to the tables, which are filtered without a shuffle.
    """
    folder = new_run_dir(tables["orders"].sparkSession, "sample_related")

    def stored(keys: DataFrame, name: str) -> DataFrame:
        keys.write.parquet(f"{folder}/{name}")
        return keys.sparkSession.read.schema(keys.schema).parquet(f"{folder}/{name}")

    users = stored(smallest_hashes(tables["orders"], "user_id", n, seed), "users")
    _require(users, "user_id", n)
    orders = keep_matching(tables["orders"], users, "user_id")
    order_ids = stored(orders.select("order_id").distinct(), "orders")
    prior = keep_matching(tables["order_products__prior"], order_ids, "order_id")
    train = keep_matching(tables["order_products__train"], order_ids, "order_id")
    products = keep_matching(tables["products"], stored(union_keys([prior, train], "product_id"), "products"), "product_id")
    groups = stored(products.select("aisle_id", "department_id").distinct(), "groups")
    aisles = keep_matching(tables["aisles"], groups.select("aisle_id"), "aisle_id")
    departments = keep_matching(tables["departments"], groups.select("department_id"), "department_id")
    return {
        "orders": orders,
        "products": products,
        "aisles": aisles,
        "departments": departments,
        "order_products__prior": prior,
        "order_products__train": train,
    }
