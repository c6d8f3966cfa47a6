"""Histories derived from orders and lines: one purchase history from all order sources,
features as they stood at each order, and the demand expected from recent lines.

Each ``*_SQL`` constant is the same result in DuckDB SQL over the base tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.operators.feed import utc_date

# --------------------------------------------------------------------------- one history


def renumbered_orders(orders: DataFrame, feeds: DataFrame) -> DataFrame:
    """``(user_id, order_id, exported, order_number)``: each user's orders, numbered from 1 without gaps.

    Exported orders come first, in their exported sequence, also if a feed sends them
    again; the others follow by their earliest arrival.
    """
    exported = orders.select("user_id", "order_id", "order_number", F.lit(None).cast("timestamp").alias("landed_at"))
    arrived = feeds.select("user_id", "order_id", F.lit(None).cast("bigint").alias("order_number"), "landed_at")
    distinct = exported.unionByName(arrived).groupBy("user_id", "order_id").agg(
        F.min("order_number").alias("sequence"), F.min("landed_at").alias("arrived")
    )
    is_exported = F.col("sequence").isNotNull()
    order = [is_exported.desc(), F.col("sequence"), F.when(~is_exported, F.col("arrived")), F.col("order_id")]
    number = F.row_number().over(Window.partitionBy("user_id").orderBy(*order))
    return distinct.select("user_id", "order_id", is_exported.alias("exported"), number.cast("bigint").alias("order_number"))


def unified_order_history(orders: DataFrame, lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Every distinct line of exported and fed orders, with new order numbers and reorder flags.

    An exported line belongs to every user whose exported orders hold its ``order_id``, a
    fed line to the user it names, so one join on ``order_id`` places both. A line is a
    reorder if the user has the product in an order with a lower number. The last shuffle
    is by user and product, which serves both the removal of repeats and the flag.
    """
    sent = lines.select("order_id", "product_id", F.lit(None).cast("bigint").alias("buyer")).unionByName(
        feeds.select("order_id", "product_id", F.col("user_id").alias("buyer"))
    )
    owner = F.when(F.col("buyer").isNull(), F.col("exported")).otherwise(F.col("buyer") == F.col("user_id"))
    placed = sent.where(F.col("product_id").isNotNull()).join(renumbered_orders(orders, feeds), "order_id").where(owner)
    columns = ["user_id", "order_id", "product_id", "order_number"]
    distinct = placed.select(*columns).repartition("user_id", "product_id").distinct()
    first = F.min("order_number").over(Window.partitionBy("user_id", "product_id"))
    return distinct.withColumn("reordered", (F.col("order_number") > first).cast("bigint"))


# --------------------------------------------------------------------------- features at each order


def point_in_time_features(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Features of every product a user bought before, as they stood at each of the user's orders.

    Running sums per user and product give the features after each purchase. They hold for
    the user's orders up to and including the next purchase, so every row looks at earlier
    orders only. ``label`` says whether the product is in the order; it is NULL for orders
    without lines, which are still to be predicted.
    """
    bought = fact.repartition("user_id", "product_id").groupBy("user_id", "product_id", F.col("order_number").alias("bought_at")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("reordered").alias("reorders"), F.sum("add_to_cart_order").alias("positions")
    )
    by_order = Window.partitionBy("user_id", "product_id").orderBy("bought_at")
    so_far = by_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum("n").over(so_far)
    states = bought.select(
        "user_id",
        "product_id",
        n.alias("times_purchased"),
        F.round(F.sum("reorders").over(so_far) / n, 3).alias("reorder_rate"),
        F.min("bought_at").over(so_far).alias("first_purchased_order_number"),
        F.col("bought_at").alias("last_purchased_order_number"),
        F.round(F.sum("positions").over(so_far) / n, 2).alias("avg_add_to_cart_position"),
        F.lead("bought_at").over(by_order).alias("next_purchase"),
    )
    filled = fact.select("user_id", "order_number").distinct().withColumn("filled", F.lit(True))
    targets = orders.select("user_id", "order_number").distinct().join(filled, ["user_id", "order_number"], "left")
    until_next = F.col("next_purchase").isNull() | (F.col("order_number") <= F.col("next_purchase"))
    rows = states.join(targets, "user_id").where((F.col("order_number") > F.col("last_purchased_order_number")) & until_next)
    label = F.when(F.col("filled"), F.coalesce(F.col("order_number") == F.col("next_purchase"), F.lit(False)).cast("bigint"))
    return rows.select(
        "user_id",
        "order_number",
        "product_id",
        "times_purchased",
        "reorder_rate",
        "first_purchased_order_number",
        "last_purchased_order_number",
        "avg_add_to_cart_position",
        label.alias("label"),
    )


# --------------------------------------------------------------------------- demand


def demand_forecast(feed: DataFrame, products: DataFrame, start: dt.date, days: int = 7, weeks: int = 3) -> DataFrame:
    """Expected and actual lines of every product on each of ``days`` dates from ``start``.

    Single products sell too few lines to show a weekly rhythm of their own. A product is
    expected to keep its share of all lines in the ``weeks`` before ``start``, and all lines
    to follow the weekdays' means over these weeks. A line counts on the date of its first
    arrival, so what arrives from ``start`` on can't change the forecast.
    """
    lines = feed.where(F.col("product_id").isNotNull()).groupBy("order_id", "product_id").agg(F.min("landed_at").alias("landed_at"))
    daily = lines.groupBy("product_id", utc_date("landed_at").alias("date")).agg(F.count(F.lit(1)).alias("lines"))
    first, end = start - dt.timedelta(weeks=weeks), start + dt.timedelta(days=days)
    past = daily.where((F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(start)))
    shares = past.groupBy("product_id").agg((F.sum("lines") / past.select(F.sum("lines")).scalar()).alias("share"))
    weekdays = past.groupBy(F.dayofweek("date").alias("weekday")).agg((F.sum("lines") / weeks).alias("expected"))
    actual = daily.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))).withColumnRenamed("date", "forecast_date")
    dates = F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1))))
    rows = products.select("product_id").distinct().join(shares, "product_id", "left").withColumn("forecast_date", dates)
    rows = rows.withColumn("weekday", F.dayofweek("forecast_date")).join(weekdays, "weekday", "left")
    return rows.join(actual, ["product_id", "forecast_date"], "left").select(
        "product_id",
        "forecast_date",
        F.coalesce(F.col("share") * F.col("expected"), F.lit(0.0)).alias("predicted_lines"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("actual_lines"),
    )


# --------------------------------------------------------------------------- oracle SQL

UNIFIED_ORDER_HISTORY_SQL = """
with feeds as (
  select user_id, order_id, product_id, landed_at from order_feed
  union all select user_id, order_id, product_id, landed_at from partner_feed),
exported as (select user_id, order_id, min(order_number) as sequence from basket_orders group by all),
fed as (
  select user_id, order_id, min(landed_at) as arrived from feeds f
  where not exists (select 1 from exported e where e.user_id = f.user_id and e.order_id = f.order_id) group by all),
numbered as (
  select user_id, order_id, row_number() over (partition by user_id order by part, sequence, arrived, order_id) as order_number
  from (select 1 as part, user_id, order_id, sequence, null as arrived from exported
        union all select 2, user_id, order_id, null, arrived from fed)),
lines as (
  select o.user_id, l.order_id, l.product_id
  from (from basket_lines_prior union all from basket_lines_train) l join basket_orders o using (order_id)
  union select user_id, order_id, product_id from feeds)
select user_id, order_id, product_id, order_number,
       (order_number > min(order_number) over (partition by user_id, product_id))::bigint as reordered
from lines join numbered using (user_id, order_id) where product_id is not null
"""

POINT_IN_TIME_FEATURES_SQL = """
with targets as (select distinct user_id, order_number from basket_orders),
filled as (select distinct user_id, order_number from fact_orders),
bought as (select distinct user_id, order_number, product_id from fact_orders),
features as (
  select t.user_id, t.order_number, f.product_id, count(*) as times_purchased,
         cast((2000 * sum(f.reordered) + count(*)) // (2 * count(*)) as double) / 1000 as reorder_rate,
         min(f.order_number) as first_purchased_order_number, max(f.order_number) as last_purchased_order_number,
         cast((200 * sum(f.add_to_cart_order) + count(*)) // (2 * count(*)) as double) / 100 as avg_add_to_cart_position
  from targets t join fact_orders f on f.user_id = t.user_id and f.order_number < t.order_number
  group by t.user_id, t.order_number, f.product_id)
select x.*, case when b.product_id is not null then 1 when f.user_id is not null then 0 end as label
from features x
left join bought b on b.user_id = x.user_id and b.order_number = x.order_number and b.product_id = x.product_id
left join filled f on f.user_id = x.user_id and f.order_number = x.order_number
"""
