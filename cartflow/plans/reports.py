"""Basket analytics reports over the fact table and dimensions.

Reports that need product attributes first aggregate the fact per product (partial
aggregation combines the staple product's lines map-side) and only then join the
catalogue, so no shuffle ever carries one product's lines to a single task.

Each ``*_SQL`` constant is the same report in DuckDB SQL over the base tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions import gap_bucket
from cartflow.operators.relational import top_k
from cartflow.plans.models import MODELS_CTE_SQL

#: Column names of the weekday pivot, for order_dow 0 (Sunday) to 6.
WEEKDAY_COLUMNS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")


def _ratio(num: Column, den: Column) -> Column:
    return num.cast("double") / den.cast("double")


def product_attributes(products: DataFrame) -> DataFrame:
    """One row per catalogued product: its smallest aisle_id and department_id."""
    return products.groupBy("product_id").agg(
        F.min("aisle_id").alias("aisle_id"), F.min("department_id").alias("department_id")
    )


def lines_per_product(fact: DataFrame) -> DataFrame:
    """Fact rows per product."""
    return fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))


def product_reorder_stats(fact: DataFrame) -> DataFrame:
    """Per product: lines, distinct buyers, reorders (reordered = 1) and their ratio."""
    return fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("user_id").alias("buyer_count"),
        F.count_if(F.col("reordered") == 1).alias("reorder_count"),
    ).withColumn("reorder_ratio", _ratio(F.col("reorder_count"), F.col("line_count")))


def department_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Share of all fact rows per department (unknown products form the NULL group)."""
    per_product = lines_per_product(fact)
    per_department = (
        per_product.join(product_attributes(products), "product_id", "left")
        .groupBy("department_id")
        .agg(F.sum("line_count").alias("line_count"))
    )
    total = per_product.select(F.sum("line_count")).scalar()
    return per_department.select("department_id", "line_count", _ratio(F.col("line_count"), total).alias("share"))


def aisle_top_products(fact: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` products of each aisle by fact rows, ties by smaller product_id."""
    ranked = (
        lines_per_product(fact)
        .join(product_attributes(products), "product_id", "inner")
        .where(F.col("aisle_id").isNotNull())
    )
    top = top_k(ranked, ["aisle_id"], [F.col("line_count").desc(), F.col("product_id").asc()], k)
    return top.select("aisle_id", "rank", "product_id", "line_count")


def order_heatmap(orders: DataFrame) -> DataFrame:
    """Distinct orders per (weekday, integer hour); NULL and out-of-range values group too."""
    return orders.groupBy("order_dow", "order_hour_of_day").agg(F.count_distinct("order_id").alias("order_count"))


def basket_sizes(fact: DataFrame) -> DataFrame:
    """Per order (and its user): the number of distinct products in it."""
    return fact.groupBy("order_id", "user_id").agg(F.count_distinct("product_id").alias("basket_size"))


def basket_size_by_segment(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Orders and mean basket size per customer segment."""
    sized = basket_sizes(fact).join(users.select("user_id", "customer_segment"), "user_id", "inner")
    return sized.groupBy("customer_segment").agg(
        F.count_distinct("order_id").alias("orders"), F.avg("basket_size").alias("avg_basket_size")
    )


def days_between_orders_histogram(orders: DataFrame) -> DataFrame:
    """Rows and share of all order rows per days_since_prior_order value (NULL included)."""
    hist = orders.groupBy("days_since_prior_order").agg(F.count(F.lit(1)).alias("rows"))
    total = hist.select(F.sum("rows")).scalar()
    return hist.withColumn("share", _ratio(F.col("rows"), total))


def cart_position_by_product(fact: DataFrame) -> DataFrame:
    """Per product: lines, mean cart position and the share of lines added first."""
    return fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.avg("add_to_cart_order").alias("avg_cart_position"),
        F.avg(F.when(F.col("add_to_cart_order") == 1, 1.0).otherwise(0.0)).alias("first_share"),
    )


def reorder_by_gap_bucket(fact: DataFrame) -> DataFrame:
    """Lines and reorder ratio by bucket of days since the user's previous order."""
    return (
        fact.withColumn("gap_bucket", gap_bucket("days_since_prior_order"))
        .groupBy("gap_bucket")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.avg(F.when(F.col("reordered") == 1, 1.0).otherwise(0.0)).alias("reorder_ratio"),
        )
    )


def department_weekday_pivot(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows per department, one column per weekday plus ``other_days``.

    Counts are first reduced to (product, weekday), which is tiny next to the
    fact, then joined to the catalogue and pivoted with conditional sums.
    """
    per_product_day = fact.groupBy("product_id", "order_dow").agg(F.count(F.lit(1)).alias("n"))
    joined = per_product_day.join(product_attributes(products), "product_id", "left")
    day_sums = [
        F.sum(F.when(F.col("order_dow") == number, F.col("n")).otherwise(0)).cast("bigint").alias(name)
        for number, name in enumerate(WEEKDAY_COLUMNS)
    ]
    other = F.sum(F.when(F.col("order_dow").between(0, 6), 0).otherwise(F.col("n"))).cast("bigint").alias("other_days")
    return joined.groupBy("department_id").agg(*day_sums, other)


def top_products_per_user(features: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` most bought products (then most recent, then smaller id)."""
    order = [
        F.col("times_purchased").desc(),
        F.col("last_purchased_order_number").desc(),
        F.col("product_id").asc(),
    ]
    return top_k(features, ["user_id"], order, k).select("user_id", "rank", "product_id", "times_purchased")


def user_repeat_share(fact: DataFrame) -> DataFrame:
    """Per user: lines, distinct products, distinct orders and share of reorder lines."""
    return fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.count_distinct("order_id").alias("orders"),
        F.avg(F.when(F.col("reordered") == 1, 1.0).otherwise(0.0)).alias("repeat_share"),
    )


def hot_product_skew(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with most fact rows, their share and cumulative share.

    The top ``k`` is taken with a distributed ordered limit over per-product
    counts; only ``k`` rows are ranked in the final window.
    """
    per_product = lines_per_product(fact)
    total = per_product.select(F.sum("line_count")).scalar()
    top = per_product.orderBy(F.col("line_count").desc(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("line_count").desc(), F.col("product_id").asc())
    ranked = top.withColumn("rank", F.row_number().over(w).cast("bigint")).withColumn(
        "share", _ratio(F.col("line_count"), total)
    )
    cumulative = F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranked.select("rank", "product_id", "line_count", "share", cumulative.alias("cumulative_share"))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum of every column of every table.

    A column's values are counted once and all figures follow from these counts. Each
    count reads only its own column and is combined before the shuffle, so rows are
    never multiplied by the number of columns.
    """
    profiles = []
    for table_name, df in tables.items():
        for name in df.columns:
            values = df.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            profiles.append(
                values.agg(
                    F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                    F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                    F.count("value").alias("distinct_values"),
                    F.min("value").cast("string").alias("min_value"),
                    F.max("value").cast("string").alias("max_value"),
                ).select(F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), "*")
            )
    return reduce(DataFrame.unionByName, profiles)


# --------------------------------------------------------------------------- reorder habits


def reorder_cohorts(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Reorder rate per order number of the users and department of the products.

    A product listed under several departments counts for the smallest id; products
    that aren't listed form the NULL department.
    """
    department = product_attributes(products).select("product_id", "department_id")
    cohorts = fact.join(department, "product_id", "left").groupBy("order_number", "department_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reordered") == 1).alias("reorders"),
    )
    return cohorts.withColumn("reorder_rate", F.col("reorders") / F.col("lines"))


def replenishment_due(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Whether each product that a user bought at least twice is due again.

    A user's calendar adds up the gaps between their orders; a missing gap is no time,
    and repeated rows of an order count once. The product is due when the time since the
    last purchase has reached the mean time between purchases.
    """
    gaps = orders.groupBy("user_id", "order_number").agg(F.coalesce(F.max("days_since_prior_order"), F.lit(0.0)).alias("gap"))
    user = Window.partitionBy("user_id")
    calendar = gaps.select(
        "user_id",
        "order_number",
        F.sum("gap").over(user.orderBy("order_number")).alias("day"),
        F.sum("gap").over(user).alias("today"),
    )
    bought = fact.select("user_id", "product_id", "order_number").distinct().join(calendar, ["user_id", "order_number"])
    rhythm = bought.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.min_by("day", "order_number").alias("first"),
        F.max_by("day", "order_number").alias("last"),
        F.max("today").alias("today"),
    )
    interval, since = F.try_divide(F.col("last") - F.col("first"), F.col("purchases") - 1), F.col("today") - F.col("last")
    return rhythm.where(F.col("purchases") >= 2).select(
        "user_id",
        "product_id",
        "purchases",
        interval.alias("mean_interval_days"),
        since.alias("days_since_last"),
        (since >= interval).alias("due"),
    )


# --------------------------------------------------------------------------- oracle SQL

_FACT = MODELS_CTE_SQL
_ATTRS = "attrs as (select product_id, min(aisle_id) as aisle_id, min(department_id) as department_id from products group by product_id)"

PRODUCT_REORDER_STATS_SQL = f"""{_FACT}
select product_id, count(*) as line_count, count(distinct user_id) as buyer_count,
       count(*) filter (where reordered = 1) as reorder_count,
       (count(*) filter (where reordered = 1))::double / count(*) as reorder_ratio
from fact_orders group by product_id
"""

DEPARTMENT_SHARE_SQL = f"""{_FACT}, {_ATTRS}
select a.department_id, count(*) as line_count, count(*)::double / (select count(*) from fact_orders) as share
from fact_orders f left join attrs a on f.product_id = a.product_id
group by a.department_id
"""

AISLE_TOP_PRODUCTS_SQL = f"""{_FACT}, {_ATTRS},
counts as (select product_id, count(*) as line_count from fact_orders group by product_id),
ranked as (
  select a.aisle_id, c.product_id, c.line_count,
         row_number() over (partition by a.aisle_id order by c.line_count desc, c.product_id) as rank
  from counts c join attrs a on c.product_id = a.product_id where a.aisle_id is not null)
select aisle_id, rank::bigint as rank, product_id, line_count from ranked where rank <= 5
"""

ORDER_HEATMAP_SQL = f"""{_FACT}
select order_dow, order_hour_of_day, count(distinct order_id) as order_count
from stg_orders group by order_dow, order_hour_of_day
"""

BASKET_SIZE_BY_SEGMENT_SQL = f"""{_FACT},
sizes as (select order_id, user_id, count(distinct product_id) as basket_size from fact_orders group by order_id, user_id)
select u.customer_segment, count(distinct s.order_id) as orders, avg(s.basket_size) as avg_basket_size
from sizes s join dim_user u on s.user_id = u.user_id group by u.customer_segment
"""

DAYS_BETWEEN_ORDERS_HISTOGRAM_SQL = """
select days_since_prior_order, count(*) as rows, count(*)::double / (select count(*) from basket_orders) as share
from basket_orders group by days_since_prior_order
"""

CART_POSITION_BY_PRODUCT_SQL = f"""{_FACT}
select product_id, count(*) as line_count, avg(add_to_cart_order) as avg_cart_position,
       avg(case when add_to_cart_order = 1 then 1.0 else 0.0 end)::double as first_share
from fact_orders group by product_id
"""

REORDER_BY_GAP_BUCKET_SQL = f"""{_FACT}
select case when days_since_prior_order is null then 'first'
            when days_since_prior_order between 0 and 7 then 'week'
            when days_since_prior_order > 7 and days_since_prior_order <= 14 then 'fortnight'
            when days_since_prior_order > 14 and days_since_prior_order < 30 then 'month'
            when days_since_prior_order >= 30 then '30_plus' end as gap_bucket,
       count(*) as line_count,
       avg(case when reordered = 1 then 1.0 else 0.0 end)::double as reorder_ratio
from fact_orders group by 1
"""

DEPARTMENT_WEEKDAY_PIVOT_SQL = f"""{_FACT}, {_ATTRS}
select a.department_id,
       count(*) filter (where order_dow = 0) as sun, count(*) filter (where order_dow = 1) as mon,
       count(*) filter (where order_dow = 2) as tue, count(*) filter (where order_dow = 3) as wed,
       count(*) filter (where order_dow = 4) as thu, count(*) filter (where order_dow = 5) as fri,
       count(*) filter (where order_dow = 6) as sat,
       count(*) filter (where order_dow not between 0 and 6) as other_days
from fact_orders f left join attrs a on f.product_id = a.product_id group by a.department_id
"""

TOP_PRODUCTS_PER_USER_SQL = f"""{_FACT},
ranked as (select user_id, product_id, times_purchased,
  row_number() over (partition by user_id order by times_purchased desc, last_purchased_order_number desc, product_id) as rank
  from fct_user_product_features)
select user_id, rank::bigint as rank, product_id, times_purchased from ranked where rank <= 3
"""

USER_REPEAT_SHARE_SQL = f"""{_FACT}
select user_id, count(*) as lines, count(distinct product_id) as distinct_products, count(distinct order_id) as orders,
       avg(case when reordered = 1 then 1.0 else 0.0 end)::double as repeat_share
from fact_orders group by user_id
"""

HOT_PRODUCT_SKEW_SQL = f"""{_FACT},
counts as (select product_id, count(*) as line_count from fact_orders group by product_id),
ranked as (select product_id, line_count,
  row_number() over (order by line_count desc, product_id) as rank,
  line_count::double / (select count(*) from fact_orders) as share from counts)
select rank::bigint as rank, product_id, line_count, share,
       sum(share) over (order by rank rows between unbounded preceding and current row) as cumulative_share
from ranked where rank <= 20
"""


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"select '{table}' as table_name, '{c}' as column_name, count(*) as rows, "
            f"count(*) filter (where {c} is null) as nulls, count(distinct {c}) as distinct_values, "
            f"cast(min({c}) as varchar) as min_value, cast(max({c}) as varchar) as max_value from {table}"
        )
    return "\nunion all\n".join(parts)


_PROFILE_COLUMNS = {
    "basket_orders": ["order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"],
    "products": ["product_id", "product_name", "aisle_id", "department_id"],
    "aisles": ["aisle_id", "aisle"],
    "departments": ["department_id", "department"],
    "basket_lines_prior": ["order_id", "product_id", "add_to_cart_order", "reordered"],
    "basket_lines_train": ["order_id", "product_id", "add_to_cart_order", "reordered"],
}

COLUMN_PROFILE_SQL = "\nunion all\n".join(_profile_sql(t, cols) for t, cols in _PROFILE_COLUMNS.items())
