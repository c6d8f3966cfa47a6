"""The 69 declared data-quality checks over the ten models, and their reports.

The checks are data (:data:`DECLARED_CHECKS`); :func:`run_checks` turns them into
one report DataFrame with a row per check. Not-null checks on one model share a
single aggregation; all other checks are one small aggregate each, and the union
runs as one Spark job.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import DAY_NAMES, SEGMENT_VALUES, TIME_OF_DAY_VALUES
from cartflow.operators import quality as Q
from cartflow.plans.models import HASHED_KEYS, MODELS_CTE_SQL

REPORT_COLUMNS = ("model", "column_name", "check_name", "failures", "status")


@dataclass(frozen=True)
class Check:
    """One declared check on ``model.column``."""

    model: str
    column: str
    check_name: str
    accepted: tuple = ()
    parent: str | None = None
    low: float | None = None
    high: float | None = None


#: Columns declared never NULL, per model.
NOT_NULL = {
    "stg_orders": ("order_id", "user_id", "order_number", "order_dow", "order_hour_of_day"),
    "stg_order_products": ("order_id", "product_id", "add_to_cart_order", "reordered", "source_eval_set"),
    "stg_products": ("product_id", "product_name", "aisle_id", "department_id"),
    "stg_aisles": ("aisle_id", "aisle"),
    "stg_departments": ("department_id", "department"),
    "dim_date": ("date_key", "order_dow", "order_hour_of_day", "day_name", "time_of_day_bucket"),
    "dim_product": ("product_id", "product_name", "aisle", "department"),
    "dim_user": ("user_id", "total_orders", "customer_segment"),
    "fact_orders": ("order_product_key", "order_id", "product_id", "user_id"),
    "fct_user_product_features": ("user_product_key", "user_id", "product_id", "times_purchased", "reorder_rate"),
}

#: Columns declared unique, as (model, column).
UNIQUE = (
    ("stg_orders", "order_id"),
    ("stg_products", "product_id"),
    ("stg_aisles", "aisle_id"),
    ("stg_departments", "department_id"),
    ("dim_date", "date_key"),
    ("dim_product", "product_id"),
    ("dim_user", "user_id"),
    ("fact_orders", "order_product_key"),
    ("fct_user_product_features", "user_product_key"),
)

#: Accepted value sets, as (model, column, values).
ACCEPTED_VALUES = (
    ("stg_orders", "eval_set", ("prior", "train", "test")),
    ("stg_orders", "order_dow", tuple(range(7))),
    ("stg_orders", "order_hour_of_day", tuple(range(24))),
    ("stg_order_products", "reordered", (0, 1)),
    ("stg_order_products", "source_eval_set", ("prior", "train")),
    ("dim_date", "day_name", DAY_NAMES),
    ("dim_date", "time_of_day_bucket", TIME_OF_DAY_VALUES),
    ("dim_user", "customer_segment", SEGMENT_VALUES),
    ("fact_orders", "reordered", (0, 1)),
)

#: Relationships, as (child model, column, parent model); the parent column has the same name.
RELATIONSHIPS = (
    ("stg_order_products", "order_id", "stg_orders"),
    ("stg_order_products", "product_id", "stg_products"),
    ("stg_products", "aisle_id", "stg_aisles"),
    ("stg_products", "department_id", "stg_departments"),
    ("fact_orders", "order_id", "stg_orders"),
    ("fact_orders", "product_id", "dim_product"),
    ("fact_orders", "user_id", "dim_user"),
    ("fact_orders", "date_key", "dim_date"),
    ("fct_user_product_features", "user_id", "dim_user"),
    ("fct_user_product_features", "product_id", "dim_product"),
)

#: Combinations declared unique, as (model, columns).
UNIQUE_COMBINATIONS = (("stg_order_products", ("order_id", "product_id", "source_eval_set")),)

#: Ranges, as (model, column, low, high), both bounds allowed.
ACCEPTED_RANGES = (("fct_user_product_features", "reorder_rate", 0.0, 1.0),)


def _declared() -> tuple[Check, ...]:
    checks = [Check(m, c, "not_null") for m, cols in NOT_NULL.items() for c in cols]
    checks += [Check(m, c, "unique") for m, c in UNIQUE]
    checks += [Check(m, c, "accepted_values", accepted=v) for m, c, v in ACCEPTED_VALUES]
    checks += [Check(m, c, "relationships", parent=p) for m, c, p in RELATIONSHIPS]
    checks += [Check(m, ",".join(cols), "unique_combination") for m, cols in UNIQUE_COMBINATIONS]
    checks += [Check(m, c, "accepted_range", low=lo, high=hi) for m, c, lo, hi in ACCEPTED_RANGES]
    return tuple(checks)


DECLARED_CHECKS = _declared()


def _tagged(df: DataFrame, model: str, column: str) -> DataFrame:
    return df.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "*")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """``(model, column_name, null_rows)`` for the 39 columns declared never NULL."""
    return _union(
        [Q.null_counts(models[m], cols).select(F.lit(m).alias("model"), "*") for m, cols in NOT_NULL.items()]
    )


def duplicate_keys(models: Mapping[str, DataFrame]) -> DataFrame:
    """``(model, column_name, value, occurrences)`` for repeated values of unique columns.

    Each column is counted on its own type (partial aggregation per task), hashed keys by
    the columns that they are made of, and only the repeated values are turned into text.
    """

    def repeated(rows: DataFrame, column: str) -> DataFrame:
        return Q.repeated_hashes(rows, column, HASHED_KEYS[column]) if column in HASHED_KEYS else Q.repeated_values(rows, column)

    return _union([_tagged(repeated(models[m], c), m, c) for m, c in UNIQUE])


def disallowed_values(models: Mapping[str, DataFrame]) -> DataFrame:
    """``(model, column_name, value, occurrences)`` for values outside accepted sets."""
    return _union([_tagged(Q.disallowed_values(models[m], c, v), m, c) for m, c, v in ACCEPTED_VALUES])


def orphan_references(models: Mapping[str, DataFrame]) -> DataFrame:
    """``(model, column_name, value, occurrences)`` for child keys with no parent.

    Each child column is first counted per value on its own type (a hot key becomes
    one row per task before any shuffle) and each parent column reduced to its
    distinct values; only these small results are turned into text and stacked, and
    one anti join finds the orphans of all relationships. Integer and text keys
    compare exactly as text.
    """
    children = _union(
        [
            models[m]
            .where(F.col(c).isNotNull())
            .groupBy(c)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(
                F.lit(m).alias("model"),
                F.lit(c).alias("column_name"),
                F.lit(p).alias("parent"),
                F.col(c).cast("string").alias("value"),
                "occurrences",
            )
            for m, c, p in RELATIONSHIPS
        ]
    )
    parent_keys = sorted({(p, c) for _, c, p in RELATIONSHIPS})
    parents = _union(
        [
            models[p]
            .where(F.col(c).isNotNull())
            .select(c)
            .distinct()
            .select(F.lit(p).alias("parent"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for p, c in parent_keys
        ]
    )
    return children.join(parents, ["parent", "column_name", "value"], "left_anti").select(
        "model", "column_name", "value", "occurrences"
    )


def duplicate_lines(order_products: DataFrame) -> DataFrame:
    """Staged lines whose (order, product, split) occurs more than once."""
    return Q.repeated_combinations(order_products, UNIQUE_COMBINATIONS[0][1])


def reorder_rate_range(features: DataFrame) -> DataFrame:
    """Feature rows whose reorder rate is outside [0, 1]."""
    _, column, low, high = ACCEPTED_RANGES[0]
    return Q.out_of_range(features, column, low, high).select("user_product_key", "user_id", "product_id", "reorder_rate")


def null_date_key(fact: DataFrame) -> DataFrame:
    """Fact rows without a time key (their weekday and hour match no dim_date row)."""
    return fact.where(F.col("date_key").isNull()).select(
        "order_product_key", "order_id", "product_id", "order_dow", "order_hour_of_day"
    )


def run_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """The report of all declared checks: one row per check with failures and status.

    failures: not_null, NULL rows; unique, repeated values; accepted_values,
    distinct disallowed values; relationships, orphan child rows; unique_combination,
    repeated combinations; accepted_range, rows out of range.

    Checks of one kind share one job: not-null and range checks are one aggregation
    per model, unique, accepted-value and relationship checks one stacked
    aggregation each. Checks that find nothing come from the declared list.
    """
    spark = next(iter(models.values())).sparkSession
    nulls = null_checks(models).select(
        "model", "column_name", F.lit("not_null").alias("check_name"), F.col("null_rows").alias("failures")
    )
    uniques = duplicate_keys(models).groupBy("model", "column_name").agg(F.count(F.lit(1)).alias("failures"))
    accepted = disallowed_values(models).groupBy("model", "column_name").agg(F.count(F.lit(1)).alias("failures"))
    orphans = orphan_references(models).groupBy("model", "column_name").agg(F.sum("occurrences").alias("failures"))
    combos = [
        _count(Q.repeated_combinations(models[m], cols), m, ",".join(cols), "unique_combination")
        for m, cols in UNIQUE_COMBINATIONS
    ]
    ranges = [_count(Q.out_of_range(models[m], c, lo, hi), m, c, "accepted_range") for m, c, lo, hi in ACCEPTED_RANGES]
    found = _union(
        [
            nulls,
            uniques.withColumn("check_name", F.lit("unique")),
            accepted.withColumn("check_name", F.lit("accepted_values")),
            orphans.withColumn("check_name", F.lit("relationships")),
            *combos,
            *ranges,
        ]
    ).select("model", "column_name", "check_name", F.col("failures").cast("bigint").alias("failures"))
    declared = spark.createDataFrame(
        [(c.model, c.column, c.check_name, i) for i, c in enumerate(DECLARED_CHECKS)],
        "model string, column_name string, check_name string, _order int",
    )
    report = declared.join(found, ["model", "column_name", "check_name"], "left").withColumn(
        "failures", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    )
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")).select(*REPORT_COLUMNS)


def _count(violations: DataFrame, model: str, column: str, check_name: str) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(check_name).alias("check_name"), "failures"
    )


# --------------------------------------------------------------------------- sequence and line validation


def order_gap_issues(orders: DataFrame) -> DataFrame:
    """Order rows whose sequence data is inconsistent, with the first failing rule.

    'first_with_gap': order 1 with a days_since_prior_order; 'missing_gap': a later
    order without one; 'number_skipped': a later order whose user has no order
    numbered one less. Each copy of a repeated row is reported.
    """
    present = orders.select("user_id", F.col("order_number").alias("_prev_no")).distinct().withColumn("_has_prev", F.lit(True))
    checked = orders.withColumn("_prev_no", F.col("order_number") - 1).join(present, ["user_id", "_prev_no"], "left")
    later = F.col("order_number") > 1
    issue = (
        F.when((F.col("order_number") == 1) & F.col("days_since_prior_order").isNotNull(), "first_with_gap")
        .when(later & F.col("days_since_prior_order").isNull(), "missing_gap")
        .when(later & F.col("_has_prev").isNull(), "number_skipped")
    )
    return checked.select("order_id", "user_id", "order_number", issue.alias("issue")).where(F.col("issue").isNotNull())


LINE_COLUMNS = ("order_id", "product_id", "add_to_cart_order", "reordered", "source_eval_set")


def line_verdicts(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every staged line with ``reason``: the first rule it fails, or NULL when clean.

    Rules in order: 'unknown_order' (no order row), 'test_order' (an order row has
    eval_set exactly 'test'), 'unknown_product' (no product row), 'bad_reordered'
    (not 0 or 1), 'repeated' (a copy beyond the first of an identical line).

    Identical lines are first collapsed to one row with their count, so the
    lookups run once per distinct line; copies are restored at the end, which also
    decides 'repeated' without ranking the copies of a hot line in one task.
    """
    distinct_lines = lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    order_flags = orders.groupBy("order_id").agg(
        F.max(F.coalesce(F.col("eval_set") == "test", F.lit(False))).alias("_test")
    )
    known_products = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    flagged = distinct_lines.join(order_flags, "order_id", "left").join(known_products, "product_id", "left")
    rule = (
        F.when(F.col("_test").isNull(), "unknown_order")
        .when(F.col("_test"), "test_order")
        .when(F.col("_known").isNull(), "unknown_product")
        .when(~F.col("reordered").isin(0, 1) | F.col("reordered").isNull(), "bad_reordered")
    )
    judged = flagged.select(*LINE_COLUMNS, "_copies", rule.alias("_rule"))
    failing = judged.where(F.col("_rule").isNotNull()).select(
        *LINE_COLUMNS, F.col("_rule").alias("reason"), F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_c")
    )
    passing = judged.where(F.col("_rule").isNull())
    firsts = passing.select(*LINE_COLUMNS, F.lit(None).cast("string").alias("reason"), F.lit(1).alias("_c"))
    repeats = passing.where(F.col("_copies") > 1).select(
        *LINE_COLUMNS,
        F.lit("repeated").alias("reason"),
        F.explode(F.array_repeat(F.lit(1), (F.col("_copies") - 1).cast("int"))).alias("_c"),
    )
    return failing.unionByName(firsts).unionByName(repeats).drop("_c")


# --------------------------------------------------------------------------- oracle SQL


def _sql_literal(v) -> str:
    return f"'{v}'" if isinstance(v, str) else str(v)


NULL_CHECKS_SQL = MODELS_CTE_SQL + "\nunion all\n".join(
    f"select '{m}' as model, '{c}' as column_name, count(*) filter (where {c} is null) as null_rows from {m}"
    for m, cols in NOT_NULL.items()
    for c in cols
)

DUPLICATE_KEYS_SQL = MODELS_CTE_SQL + "\nunion all\n".join(
    f"select '{m}' as model, '{c}' as column_name, cast({c} as varchar) as value, count(*) as occurrences "
    f"from {m} where {c} is not null group by {c} having count(*) > 1"
    for m, c in UNIQUE
)

DISALLOWED_VALUES_SQL = MODELS_CTE_SQL + "\nunion all\n".join(
    f"select '{m}' as model, '{c}' as column_name, cast({c} as varchar) as value, count(*) as occurrences "
    f"from {m} where {c} is not null and {c} not in ({', '.join(_sql_literal(x) for x in v)}) group by {c}"
    for m, c, v in ACCEPTED_VALUES
)

ORPHAN_REFERENCES_SQL = MODELS_CTE_SQL + "\nunion all\n".join(
    f"select '{m}' as model, '{c}' as column_name, cast(ch.{c} as varchar) as value, count(*) as occurrences "
    f"from {m} ch where ch.{c} is not null and not exists (select 1 from {p} pa where pa.{c} = ch.{c}) group by ch.{c}"
    for m, c, p in RELATIONSHIPS
)

DUPLICATE_LINES_SQL = (
    MODELS_CTE_SQL
    + "select order_id, product_id, source_eval_set, count(*) as occurrences from stg_order_products "
    "group by order_id, product_id, source_eval_set having count(*) > 1"
)

REORDER_RATE_RANGE_SQL = (
    MODELS_CTE_SQL
    + "select user_product_key, user_id, product_id, reorder_rate from fct_user_product_features "
    "where reorder_rate is not null and not (reorder_rate between 0 and 1)"
)

NULL_DATE_KEY_SQL = (
    MODELS_CTE_SQL
    + "select order_product_key, order_id, product_id, order_dow, order_hour_of_day from fact_orders where date_key is null"
)


def _report_sql() -> str:
    parts = [
        f"select '{m}' as model, '{c}' as column_name, 'not_null' as check_name, "
        f"count(*) filter (where {c} is null) as failures from {m}"
        for m, cols in NOT_NULL.items()
        for c in cols
    ]
    parts += [
        f"select '{m}', '{c}', 'unique', count(*) from (select {c} from {m} where {c} is not null "
        f"group by {c} having count(*) > 1)"
        for m, c in UNIQUE
    ]
    parts += [
        f"select '{m}', '{c}', 'accepted_values', count(distinct {c}) from {m} where {c} is not null "
        f"and {c} not in ({', '.join(_sql_literal(x) for x in v)})"
        for m, c, v in ACCEPTED_VALUES
    ]
    parts += [
        f"select '{m}', '{c}', 'relationships', count(*) from {m} ch where ch.{c} is not null "
        f"and not exists (select 1 from {p} pa where pa.{c} = ch.{c})"
        for m, c, p in RELATIONSHIPS
    ]
    parts += [
        f"select '{m}', '{','.join(cols)}', 'unique_combination', count(*) from (select 1 from {m} "
        f"group by {', '.join(cols)} having count(*) > 1)"
        for m, cols in UNIQUE_COMBINATIONS
    ]
    parts += [
        f"select '{m}', '{c}', 'accepted_range', count(*) from {m} where {c} is not null and not ({c} between {lo} and {hi})"
        for m, c, lo, hi in ACCEPTED_RANGES
    ]
    body = "\nunion all\n".join(parts)
    return (
        MODELS_CTE_SQL
        + f", report as ({body})\nselect model, column_name, check_name, failures, "
        "case when failures = 0 then 'pass' else 'fail' end as status from report"
    )


RUN_QUALITY_CHECKS_SQL = _report_sql()


ORDER_GAP_CONSISTENCY_SQL = """
select o.order_id, o.user_id, o.order_number,
       case when o.order_number = 1 and o.days_since_prior_order is not null then 'first_with_gap'
            when o.order_number > 1 and o.days_since_prior_order is null then 'missing_gap'
            when o.order_number > 1 and not exists (
              select 1 from basket_orders p where p.user_id = o.user_id and p.order_number = o.order_number - 1)
              then 'number_skipped' end as issue
from basket_orders o
where (o.order_number = 1 and o.days_since_prior_order is not null)
   or (o.order_number > 1 and o.days_since_prior_order is null)
   or (o.order_number > 1 and not exists (
        select 1 from basket_orders p where p.user_id = o.user_id and p.order_number = o.order_number - 1))
"""

QUARANTINE_BAD_LINES_SQL = (
    MODELS_CTE_SQL
    + """, judged as (
  select l.*,
         case when not exists (select 1 from basket_orders o where o.order_id = l.order_id) then 'unknown_order'
              when exists (select 1 from basket_orders o where o.order_id = l.order_id and o.eval_set = 'test') then 'test_order'
              when not exists (select 1 from products p where p.product_id = l.product_id) then 'unknown_product'
              when l.reordered is null or l.reordered not in (0, 1) then 'bad_reordered' end as rule,
         row_number() over (partition by l.order_id, l.product_id, l.add_to_cart_order, l.reordered, l.source_eval_set) as copy_no
  from stg_order_products l)
select order_id, product_id, add_to_cart_order, reordered, source_eval_set,
       coalesce(rule, 'repeated') as reason
from judged where rule is not null or copy_no > 1
"""
)
