"""Scalar labelling expressions: day names, weekend flag and range buckets.

All are built-in column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Day names for order_dow 0 to 6; day 0 is Sunday.
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

#: Hour ranges (inclusive) of the time-of-day buckets; every other hour is night.
TIME_OF_DAY_RANGES = ((5, 11, "morning"), (12, 16, "afternoon"), (17, 20, "evening"))
TIME_OF_DAY_DEFAULT = "night"

#: Total-order ranges (inclusive) of the customer tenure segments; anything else is frequent.
SEGMENT_RANGES = ((1, 1, "one_time"), (2, 5, "occasional"), (6, 15, "regular"))
SEGMENT_DEFAULT = "frequent"

#: All values each label can take.
TIME_OF_DAY_VALUES = ("morning", "afternoon", "evening", "night")
SEGMENT_VALUES = ("one_time", "occasional", "regular", "frequent")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_name(dow: Column | str) -> Column:
    """Sunday to Saturday for 0 to 6, NULL for any other value."""
    dow = _col(dow)
    expr = None
    for number, name in enumerate(DAY_NAMES):
        expr = (F.when if expr is None else expr.when)(dow == number, F.lit(name))
    return expr


def is_weekend(dow: Column | str) -> Column:
    """True for Sunday (0) and Saturday (6); false otherwise, NULL included."""
    return F.coalesce(_col(dow).isin(0, 6), F.lit(False))


def bucket(value: Column | str, ranges: Sequence[tuple[float, float, str]], default: str | None) -> Column:
    """Label ``value`` by the first inclusive range holding it, else ``default``.

    A NULL value falls through to ``default``.
    """
    value = _col(value)
    expr = None
    for low, high, label in ranges:
        expr = (F.when if expr is None else expr.when)(value.between(low, high), F.lit(label))
    return expr.otherwise(F.lit(default))


def time_of_day(hour: Column | str) -> Column:
    """morning 5-11, afternoon 12-16, evening 17-20, otherwise night."""
    return bucket(hour, TIME_OF_DAY_RANGES, TIME_OF_DAY_DEFAULT)


def customer_segment(total_orders: Column | str) -> Column:
    """one_time 1, occasional 2-5, regular 6-15, otherwise frequent."""
    return bucket(total_orders, SEGMENT_RANGES, SEGMENT_DEFAULT)


def gap_bucket(days: Column | str) -> Column:
    """Bucket days since the previous order.

    NULL 'first', 0-7 'week', over 7 to 14 'fortnight', over 14 to under 30 'month',
    30 and above '30_plus'. Negative values get NULL.
    """
    days = _col(days)
    return (
        F.when(days.isNull(), F.lit("first"))
        .when((days >= 0) & (days <= 7), F.lit("week"))
        .when((days > 7) & (days <= 14), F.lit("fortnight"))
        .when((days > 14) & (days < 30), F.lit("month"))
        .when(days >= 30, F.lit("30_plus"))
    )
