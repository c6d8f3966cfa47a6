"""The ten models: five staging views, three dimensions, the fact and the feature table.

Each model is a pure function of DataFrames, so the whole build is one lazy plan that
Catalyst can prune and reorder. Writing is left to the callers (``plans.marts``).

Dependencies::

    stg_orders                                 -> dim_date, dim_user
    stg_products, stg_aisles, stg_departments  -> dim_product
    stg_order_products, stg_orders             -> fact_orders -> fct_user_product_features

Each ``*_SQL`` constant states the same model in DuckDB SQL over the base tables;
the tests compare both on the sample data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import customer_segment, day_name, is_weekend, surrogate_key, time_of_day
from cartflow.operators.relational import denormalize, union_tagged
from cartflow.sources.tables import BaseTables

ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
)
LINE_COLUMNS = ("order_id", "product_id", "add_to_cart_order", "reordered")
FACT_COLUMNS = (
    "order_product_key",
    "order_id",
    "product_id",
    "user_id",
    "date_key",
    "add_to_cart_order",
    "reordered",
    "source_eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
)
FEATURE_COLUMNS = (
    "user_product_key",
    "user_id",
    "product_id",
    "times_purchased",
    "reorder_rate",
    "first_purchased_order_number",
    "last_purchased_order_number",
    "avg_add_to_cart_position",
)
#: Surrogate keys of these tables, each with the columns whose hash it is.
HASHED_KEYS = {"order_product_key": ("order_id", "product_id"), "user_product_key": ("user_id", "product_id")}
#: Columns of the fact that the features are worked out from.
FEATURE_INPUTS = ("user_id", "product_id", "reordered", "order_number", "add_to_cart_order")


# --------------------------------------------------------------------------- staging


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Every order row, with the text hour of day turned into an integer.

    Nothing is filtered, trimmed or recased. ``'08'`` becomes 8; text that is not a
    whole number fails the job (ANSI cast) rather than silently becoming NULL.
    """
    return raw_orders.select(
        "order_id",
        "user_id",
        "eval_set",
        "order_number",
        "order_dow",
        F.col("order_hour_of_day").cast("bigint").alias("order_hour_of_day"),
        "days_since_prior_order",
    )


def stg_order_products(lines_prior: DataFrame, lines_train: DataFrame) -> DataFrame:
    """Prior and train lines stacked, each tagged with the split it came from."""
    return union_tagged(
        {"prior": lines_prior.select(*LINE_COLUMNS), "train": lines_train.select(*LINE_COLUMNS)},
        "source_eval_set",
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """The product catalogue, unchanged."""
    return raw_products.select("product_id", "product_name", "aisle_id", "department_id")


def stg_aisles(raw_aisles: DataFrame) -> DataFrame:
    """The aisle lookup, unchanged."""
    return raw_aisles.select("aisle_id", "aisle")


def stg_departments(raw_departments: DataFrame) -> DataFrame:
    """The department lookup, unchanged."""
    return raw_departments.select("department_id", "department")


# --------------------------------------------------------------------------- marts


def date_key(dow: str = "order_dow", hour: str = "order_hour_of_day"):
    """The time-dimension key of a (weekday, hour) pair."""
    return surrogate_key(dow, hour)


def dim_date(orders: DataFrame) -> DataFrame:
    """Weekday-by-hour time dimension over every weekday observed in orders.

    Hours always run 0-23 whatever the data holds, so the table has 24 rows per
    distinct weekday. The hours are generated per day with ``explode(sequence)``,
    which needs no join.
    """
    days = orders.select("order_dow").distinct()
    grid = days.select("order_dow", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(23).cast("bigint"))).alias("order_hour_of_day"))
    return grid.select(
        date_key().alias("date_key"),
        "order_dow",
        "order_hour_of_day",
        day_name("order_dow").alias("day_name"),
        is_weekend("order_dow").alias("is_weekend"),
        time_of_day("order_hour_of_day").alias("time_of_day_bucket"),
    )


def dim_product(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Every catalogued product, ordered or not, with its aisle and department names."""
    joined = denormalize(products, [(aisles, "aisle_id"), (departments, "department_id")])
    return joined.select("product_id", "product_name", "aisle_id", "aisle", "department_id", "department")


def dim_user(orders: DataFrame) -> DataFrame:
    """Per user: order count, first and latest order number, mean gap, tenure segment.

    All orders count, whatever their split. The distinct count is planned as two
    partial aggregations (by user and order, then by user), so a heavy user is
    combined map-side rather than shuffled whole to one task.
    """
    per_user = orders.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.min("order_number").alias("first_order_number"),
        F.max("order_number").alias("most_recent_order_number"),
        F.round(F.avg("days_since_prior_order"), 1).alias("avg_days_between_orders"),
    )
    return per_user.select(
        "user_id",
        "total_orders",
        "first_order_number",
        "most_recent_order_number",
        "avg_days_between_orders",
        customer_segment("total_orders").alias("customer_segment"),
    )


def attach_date_key(rows: DataFrame, observed_days: DataFrame | None = None) -> DataFrame:
    """Add ``date_key``: the time-dimension key of the row's weekday and hour.

    dim_date holds every observed weekday with hours 0-23, so a row has a time key
    exactly when its hour is in 0-23 and its weekday is observed. When the rows'
    orders are the ones dim_date was built from (``observed_days`` is None) the
    weekday test always holds. Otherwise the observed days, a handful of values, are
    fetched as one array by a scalar subquery, so the rows are never shuffled by weekday.
    """
    valid_hour = F.col("order_hour_of_day").between(0, 23) & F.col("order_dow").isNotNull()
    if observed_days is None:
        return rows.withColumn("date_key", F.when(valid_hour, date_key()))
    days = observed_days.agg(F.collect_set("order_dow")).scalar()
    return rows.withColumn("date_key", F.when(valid_hour & F.array_contains(days, F.col("order_dow")), date_key()))


def fact_orders(order_products: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per staged line and order row with the same order_id.

    Orphan lines and orders without lines drop out; a repeated order row repeats its
    lines. Orders are a large table in their own right, so this is a sort-merge join
    on the integer ``order_id`` (the hashed keys are computed after it), never a
    broadcast, even when a small sample would fit one. Both sides are shuffled on
    ``order_id``, which also spreads the later steps over the configured partitions
    when an input arrives in a few large splits, and skewed order ids are split by
    adaptive execution.
    """
    attrs = orders.select("order_id", "user_id", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order")
    joined = order_products.join(attrs.hint("shuffle_merge"), "order_id", "inner")
    keyed = attach_date_key(joined).withColumn("order_product_key", surrogate_key("order_id", "product_id"))
    return keyed.select(*FACT_COLUMNS)


def fct_user_product_features(fact: DataFrame) -> DataFrame:
    """User-by-product features for reorder prediction, one row per pair ever bought.

    Rates are rounded half up from the exact mean; a stray ``reordered = 2`` counts
    as 2, so the rate can exceed 1 (the range check reports it).
    """
    per_pair = fact.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("times_purchased"),
        F.round(F.avg("reordered"), 3).alias("reorder_rate"),
        F.min("order_number").alias("first_purchased_order_number"),
        F.max("order_number").alias("last_purchased_order_number"),
        F.round(F.avg("add_to_cart_order"), 2).alias("avg_add_to_cart_position"),
    )
    return per_pair.withColumn("user_product_key", surrogate_key("user_id", "product_id")).select(*FEATURE_COLUMNS)


def features_by_user(fact: DataFrame) -> DataFrame:
    """:func:`fct_user_product_features` of a stored fact, whose lines are shuffled by user.

    The lines of an order stay side by side that way, and what they have in common takes little space.
    """
    return fct_user_product_features(fact.select(*FEATURE_INPUTS).repartition("user_id"))


# --------------------------------------------------------------------------- bundles


@dataclass(frozen=True)
class Models:
    """All ten models over one set of base tables, as lazy DataFrames."""

    stg_orders: DataFrame
    stg_order_products: DataFrame
    stg_products: DataFrame
    stg_aisles: DataFrame
    stg_departments: DataFrame
    dim_date: DataFrame
    dim_product: DataFrame
    dim_user: DataFrame
    fact_orders: DataFrame
    fct_user_product_features: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MODEL_NAMES}


MODEL_NAMES = (
    "stg_orders",
    "stg_order_products",
    "stg_products",
    "stg_aisles",
    "stg_departments",
    "dim_date",
    "dim_product",
    "dim_user",
    "fact_orders",
    "fct_user_product_features",
)


def build_models(base: BaseTables) -> Models:
    """Compose the ten models lazily from the base tables."""
    orders = stg_orders(base.orders)
    lines = stg_order_products(base.lines_prior, base.lines_train)
    products = stg_products(base.products)
    aisles = stg_aisles(base.aisles)
    departments = stg_departments(base.departments)
    fact = fact_orders(lines, orders)
    return Models(
        stg_orders=orders,
        stg_order_products=lines,
        stg_products=products,
        stg_aisles=aisles,
        stg_departments=departments,
        dim_date=dim_date(orders),
        dim_product=dim_product(products, aisles, departments),
        dim_user=dim_user(orders),
        fact_orders=fact,
        fct_user_product_features=fct_user_product_features(fact),
    )


def base_fact(base: BaseTables) -> DataFrame:
    """fact_orders built in full from the base tables."""
    return fact_orders(stg_order_products(base.lines_prior, base.lines_train), stg_orders(base.orders))


# --------------------------------------------------------------------------- oracle SQL
# DuckDB statements of staging and features, for tests. Rounding is done in
# integer arithmetic, round(s / n, p) = floor((2 * 10^p * s + n) / (2 * n)) / 10^p,
# which is exact half-up for the non-negative integer sums involved.

STG_ORDERS_SQL = """
select order_id, user_id, eval_set, order_number, order_dow,
       cast(order_hour_of_day as bigint) as order_hour_of_day, days_since_prior_order
from basket_orders
"""

STG_ORDER_PRODUCTS_SQL = """
select order_id, product_id, add_to_cart_order, reordered, 'prior' as source_eval_set from basket_lines_prior
union all
select order_id, product_id, add_to_cart_order, reordered, 'train' as source_eval_set from basket_lines_train
"""

STG_PRODUCTS_SQL = "select product_id, product_name, aisle_id, department_id from products"
STG_AISLES_SQL = "select aisle_id, aisle from aisles"
STG_DEPARTMENTS_SQL = "select department_id, department from departments"

FEATURES_BODY_SQL = """
select md5(cast(user_id as varchar) || '-' || cast(product_id as varchar)) as user_product_key,
       user_id, product_id,
       count(*) as times_purchased,
       cast((2000 * sum(reordered) + count(*)) // (2 * count(*)) as double) / 1000 as reorder_rate,
       min(order_number) as first_purchased_order_number,
       max(order_number) as last_purchased_order_number,
       cast((200 * sum(add_to_cart_order) + count(*)) // (2 * count(*)) as double) / 100 as avg_add_to_cart_position
from fact_orders
group by user_id, product_id
"""

#: A WITH clause that defines the staging models over the base tables and the features
#: over the fact. Statements that start with it read the other models as tables.
MODELS_CTE_SQL = f"""with stg_orders as ({STG_ORDERS_SQL}),
stg_order_products as ({STG_ORDER_PRODUCTS_SQL}),
stg_products as ({STG_PRODUCTS_SQL}),
stg_aisles as ({STG_AISLES_SQL}),
stg_departments as ({STG_DEPARTMENTS_SQL}),
fct_user_product_features as ({FEATURES_BODY_SQL})
"""

FCT_USER_PRODUCT_FEATURES_SQL = MODELS_CTE_SQL + "select * from fct_user_product_features"
