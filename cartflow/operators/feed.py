"""Operators over the landing feed of order lines.

The feed is a log of delivered messages: exact repeats (same ``feed_seq``),
redeliveries with a new ``feed_seq`` and corrections of a line arrive at any time.
The current version of a line is its latest arrival (greatest ``landed_at``, then
greatest ``feed_seq``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions import sha256_text

FEED_COLUMNS = (
    "feed_seq",
    "landed_at",
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "product_id",
    "add_to_cart_order",
    "reordered",
)
LINE_KEY = ("order_id", "product_id")
VERSION_ORDER = ("landed_at", "feed_seq")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def latest_versions(
    rows: DataFrame,
    key: Sequence[str] = LINE_KEY,
    version: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """One row per key: the row with the greatest ``version`` tuple.

    Rows with a NULL key part are dropped. ``max_by`` is an ordinary aggregate with
    a map-side partial step, so a line re-sent many times is reduced inside each
    task before the shuffle, never gathered in one place.
    """
    columns = rows.columns
    valid = rows
    for k in key:
        valid = valid.where(F.col(k).isNotNull())
    payload = F.struct(*[F.col(c) for c in columns if c not in key])
    order = F.struct(*[F.col(c) for c in version])
    latest = valid.groupBy(*key).agg(F.max_by(payload, order).alias("_v"))
    return latest.select(*[F.col(c) if c in key else F.col(f"_v.{c}").alias(c) for c in columns])


def feed_batch_audit(feed: DataFrame) -> DataFrame:
    """Per UTC landing date: messages, repeats, distinct lines and orders, arrival range."""
    audit = feed.groupBy(utc_date("landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("feed_seq").alias("distinct_messages"),
        F.count_distinct("order_id", "product_id").alias("distinct_lines"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return audit.select(
        "landed_date",
        "rows",
        "distinct_messages",
        (F.col("rows") - F.col("distinct_messages")).alias("repeated_rows"),
        "distinct_lines",
        "null_product_rows",
        "orders",
        "first_landed_at",
        "last_landed_at",
    )


def late_line_report(feed: DataFrame) -> DataFrame:
    """Per landing date: lines an id-based incremental load would miss.

    mark(D) is the highest order id landed on dates before D (0 if none). The
    per-date maxima are a few rows (one per day of the feed's span), so the running
    maximum over dates is cheap; the rows are then compared with their date's mark.
    """
    lines = feed.where(F.col("product_id").isNotNull()).select(
        utc_date("landed_at").alias("landed_date"), "order_id"
    )
    per_day = lines.groupBy("landed_date").agg(F.max("order_id").alias("_day_max"))
    earlier = Window.orderBy("landed_date").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.select("landed_date", F.coalesce(F.max("_day_max").over(earlier), F.lit(0)).alias("_mark"))
    marked = lines.join(marks, "landed_date", "inner")
    behind = F.col("order_id") <= F.col("_mark")
    return marked.groupBy("landed_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(behind).alias("behind_mark"),
        F.count_distinct(F.when(behind, F.col("order_id"))).alias("late_orders"),
    )


def instant(text: str) -> Column:
    """A timestamp literal; ``text`` carries its zone, as in ``'2026-03-15 00:00:00Z'``."""
    return F.lit(text).cast("timestamp")


def split_at(feed: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Rows landed before ``cutoff`` and rows landed at or after it."""
    instant_ = instant(cutoff)
    return feed.where(F.col("landed_at") < instant_), feed.where(F.col("landed_at") >= instant_)


def label_retention(feed: DataFrame, cutoff: str) -> DataFrame:
    """Add ``retention`` ('expired' before ``cutoff``, else 'kept') and ``landed_date``."""
    return feed.withColumn(
        "retention", F.when(F.col("landed_at") < instant(cutoff), "expired").otherwise("kept")
    ).withColumn("landed_date", utc_date("landed_at"))


def mask_column(df: DataFrame, column: str, masked_name: str, privileged: bool = False) -> DataFrame:
    """Replace ``column`` by ``masked_name`` in place.

    Unprivileged readers get the lower-case hex SHA-256 of the value's decimal
    text, so equal ids give equal keys. Whoever hashes all possible ids can find the
    raw id again. Privileged readers get the value's text itself.
    """
    value = F.col(column).cast("string") if privileged else sha256_text(column)
    return df.select(*[value.alias(masked_name) if c == column else F.col(c) for c in df.columns])


# --------------------------------------------------------------------------- oracle SQL
# DuckDB statements of the feed jobs over ``order_feed`` (session time zone UTC).

_FEED_COLS = ", ".join(FEED_COLUMNS)
_CUTOFF_SQL = "TIMESTAMPTZ '2026-03-15 00:00:00+00'"

FEED_CURRENT_LINES_SQL = f"""
select {_FEED_COLS} from (
  select *, row_number() over (partition by order_id, product_id order by landed_at desc, feed_seq desc) as rn
  from order_feed where order_id is not null and product_id is not null)
where rn = 1
"""

FEED_BATCH_AUDIT_SQL = """
select cast(landed_at as date) as landed_date, count(*) as rows, count(distinct feed_seq) as distinct_messages,
       count(*) - count(distinct feed_seq) as repeated_rows,
       count(distinct cast(order_id as varchar) || '-' || cast(product_id as varchar)) as distinct_lines,
       count(*) filter (where product_id is null) as null_product_rows,
       count(distinct order_id) as orders, min(landed_at) as first_landed_at, max(landed_at) as last_landed_at
from order_feed group by 1
"""

LATE_LINE_REPORT_SQL = """
with l as (select cast(landed_at as date) as d, order_id from order_feed where product_id is not null),
days as (select d, max(order_id) as m from l group by d),
marks as (select d, coalesce(max(m) over (order by d rows between unbounded preceding and 1 preceding), 0) as mark from days)
select l.d as landed_date, count(*) as rows,
       count(*) filter (where l.order_id <= marks.mark) as behind_mark,
       count(distinct l.order_id) filter (where l.order_id <= marks.mark) as late_orders
from l join marks on l.d = marks.d group by l.d
"""

HIGH_WATER_MARK_FILTER_SQL = f"""
select {_FEED_COLS} from order_feed
where landed_at >= {_CUTOFF_SQL}
  and order_id > (select coalesce(max(order_id), 0) from order_feed where landed_at < {_CUTOFF_SQL})
"""

_LATEST = """(select {cols} from (
  select *, row_number() over (partition by order_id, product_id order by landed_at desc, feed_seq desc) as rn
  from order_feed where product_id is not null and landed_at {cmp} {cutoff}) where rn = 1)"""

KEYED_UPSERT_SQL = f"""
with target as {_LATEST.format(cols=_FEED_COLS, cmp='<', cutoff=_CUTOFF_SQL)},
     batch as {_LATEST.format(cols=_FEED_COLS, cmp='>=', cutoff=_CUTOFF_SQL)}
select * from target t where not exists (select 1 from batch b where b.order_id = t.order_id and b.product_id = t.product_id)
union all
select * from batch
"""

RETENTION_SPLIT_SQL = f"""
select {_FEED_COLS},
       case when landed_at < {_CUTOFF_SQL} then 'expired' else 'kept' end as retention,
       cast(landed_at as date) as landed_date
from order_feed
"""

MASK_USER_IDS_SQL = """
select order_id, sha256(cast(user_id as varchar)) as user_key, eval_set, order_number, order_dow,
       order_hour_of_day, days_since_prior_order
from basket_orders
"""
