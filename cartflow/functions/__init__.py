"""Column expressions shared by the models and reports."""

from cartflow.functions.keys import NULL_KEY_PART, sha256_text, surrogate_key
from cartflow.functions.labels import (
    DAY_NAMES,
    SEGMENT_VALUES,
    TIME_OF_DAY_VALUES,
    bucket,
    customer_segment,
    day_name,
    gap_bucket,
    is_weekend,
    time_of_day,
)

__all__ = [
    "DAY_NAMES",
    "NULL_KEY_PART",
    "SEGMENT_VALUES",
    "TIME_OF_DAY_VALUES",
    "bucket",
    "customer_segment",
    "day_name",
    "gap_bucket",
    "is_weekend",
    "sha256_text",
    "surrogate_key",
    "time_of_day",
]
