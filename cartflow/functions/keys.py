"""Surrogate keys: one hashed text key from an ordered list of columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text written in place of a NULL part of a key, so that (1, NULL) and (NULL, 1)
#: hash differently; this is the placeholder the source warehouse's key macro uses.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts cast to text and joined by ``-``.

    Integers are hashed as plain decimal text (``md5('0-5')`` for day 0, hour 5).
    A NULL part becomes :data:`NULL_KEY_PART`; Spark's ``concat_ws`` would skip it.
    """
    parts = [F.coalesce(_as_column(c).cast("string"), F.lit(NULL_KEY_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def sha256_text(col: Column | str) -> Column:
    """Lower-case hex SHA-256 of the value's text (integers in plain decimal)."""
    return F.sha2(_as_column(col).cast("string"), 256)
