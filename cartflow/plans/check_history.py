"""Data-quality checks that follow a growing table without reading its old rows again.

After every run, a model's declared checks have the same failures as a check of the whole
table. What they need of earlier rows is kept as state: how often each combination of
keys came, which values were disallowed, which parents are known and which child rows still
lack one. Several runs can be added in one pass. The state and the report of the runs are
published together, so a stopped call leaves both as they were.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartflow.operators.feed import utc_date
from cartflow.operators.releases import Warehouse
from cartflow.plans import checks as C
from cartflow.plans.loads import landing_dates
from cartflow.plans.models import LINE_COLUMNS, stg_order_products
from cartflow.sources.tables import BaseTables

#: Run number under which earlier rows take part in a pass.
EARLIER = -1

RUNS_SCHEMA = "run bigint, landed_date date"
HISTORY_COLUMNS = ("run", "landed_date", "column_name", "check_name", "failures", "new_failures")


def _changes(events: DataFrame, column: str, check_name: str) -> DataFrame:
    """``events`` (run, change) under the name of their check."""
    return events.select("run", F.lit(column).alias("column_name"), F.lit(check_name).alias("check_name"), F.col("change").cast("bigint"))


class CheckHistory:
    """The declared checks of one model, with their state and history below ``path``."""

    def __init__(self, spark: SparkSession, path: str, model: str):
        self.spark = spark
        self.model = model
        self.checks = [check for check in C.DECLARED_CHECKS if check.model == model]
        self.warehouse = Warehouse(spark, path)

    def read(self) -> DataFrame:
        """``(run, landed_date, column_name, check_name, failures, new_failures)`` of all runs so far."""
        return self.warehouse.read(self.warehouse.release()["history"]).select(*HISTORY_COLUMNS)

    def add(self, rows: DataFrame, runs: DataFrame, parents: Mapping[str, DataFrame]) -> None:
        """Check the model after each of ``runs`` (run, landed_date), which add ``rows`` to it.

        ``rows`` carry their ``run``. ``parents`` has, for each column with a relationship, the
        keys that become known, under the column's name and with the ``run`` that brings them.
        """
        self.before = self.warehouse.release()  # what this call starts from
        self.tables = dict(self.before)  # and what it publishes
        changes = []
        for kind, counted in (("not_null", self._nulls), ("accepted_values", self._disallowed), ("unique_combination", self._repeated)):
            changes += counted(rows, [check for check in self.checks if check.check_name == kind])
        for check in self.checks:
            if check.check_name == "relationships":
                changes.append(self._orphans(rows, check.column, parents[check.column]))
        self._report(runs, reduce(DataFrame.unionByName, changes))
        self.warehouse.publish(self.tables)

    def _state(self, name: str) -> DataFrame | None:
        return self.warehouse.read(self.before[name]) if name in self.before else None

    def _nulls(self, rows: DataFrame, checks: list[C.Check]) -> list[DataFrame]:
        counts = rows.groupBy("run").agg(*[F.count_if(F.col(check.column).isNull()).alias(check.column) for check in checks])
        return [_changes(counts.select("run", F.col(check.column).alias("change")), check.column, check.check_name) for check in checks]

    def _disallowed(self, rows: DataFrame, checks: list[C.Check]) -> list[DataFrame]:
        """A disallowed value counts from the run that first has it."""
        changes = []
        for check in checks:
            name, value = f"disallowed_{check.column}", F.col(check.column)
            found = rows.where(value.isNotNull() & ~value.isin(list(check.accepted))).select("run", check.column)
            earlier = self._state(name)
            if earlier is not None:
                found = found.unionByName(earlier.withColumn("run", F.lit(EARLIER).cast("bigint")))
            first = found.groupBy(check.column).agg(F.min("run").alias("run"))
            self.tables[name] = stored = self.warehouse.store(name, first.select("run", check.column))
            first = self.warehouse.read(stored)
            changes.append(_changes(first.where(F.col("run") != EARLIER).select("run", F.lit(1).alias("change")), check.column, check.check_name))
        return changes

    def _repeated(self, rows: DataFrame, checks: list[C.Check]) -> list[DataFrame]:
        """A combination counts from the run that brings its second row.

        Earlier counts are looked up for the new combinations alone. These are the small side
        of that join, so that the state is scanned but not shuffled.
        """
        changes = []
        for check in checks:
            keys, name = check.column.split(","), "combinations_" + check.column.replace(",", "_")
            counts = rows.groupBy(*keys, "run").agg(F.count(F.lit(1)).alias("n"))
            stored = self.warehouse.store(name, counts, after=self.before.get(name))
            counts = self.warehouse.read(self.warehouse.only_last(stored))
            self.tables[name] = stored
            earlier = self._state(name)
            if earlier is not None:
                new = counts.select(*[F.col(key).alias(f"_{key}") for key in keys]).distinct()
                same = reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
                known = earlier.join(new, same, "left_semi").withColumn("run", F.lit(EARLIER).cast("bigint"))
                counts = counts.unionByName(known.groupBy(*keys, "run").agg(F.sum("n").alias("n")))
            first = counts.groupBy(*keys).agg(F.min_by("n", "run").alias("n"), F.sort_array(F.collect_set("run")).alias("runs"))
            since = F.when(F.col("n") > 1, F.col("runs")[0]).otherwise(F.try_element_at("runs", F.lit(2)))
            events = first.select(since.alias("run"), F.lit(1).alias("change")).where(F.col("run") != EARLIER)
            changes.append(_changes(events, check.column, check.check_name))
        return changes

    def _orphans(self, rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
        """Child rows count from their run until the run, if any, that brings their parent."""
        known_name, lost_name = f"parents_{column}", f"orphans_{column}"
        arrived = parents.where(F.col(column).isNotNull()).groupBy(column).agg(F.min("run").alias("known_from"))
        self.tables[known_name] = stored = self.warehouse.store(known_name, arrived, after=self.before.get(known_name))
        arrived = self.warehouse.read(self.warehouse.only_last(stored))
        children = rows.where(F.col(column).isNotNull()).groupBy(column, "run").agg(F.count(F.lit(1)).alias("n"))
        known = self._state(known_name)
        if known is not None:
            known = known.join(children.select(column).distinct(), column, "left_semi").select(column)
            children = children.join(known, column, "left_anti")
            children = children.unionByName(self._state(lost_name).withColumn("run", F.lit(EARLIER).cast("bigint")))
        lost = children.join(arrived, column, "left").where(F.col("known_from").isNull() | (F.col("run") < F.col("known_from")))
        events = self.warehouse.read(self.warehouse.store(f"missing_{column}", lost))
        still = events.where(F.col("known_from").isNull()).groupBy(column).agg(F.sum("n").alias("n"))
        self.tables[lost_name] = self.warehouse.store(lost_name, still)
        came = events.where(F.col("run") != EARLIER).select("run", F.col("n").alias("change"))
        went = events.where(F.col("known_from").isNotNull()).select(F.col("known_from").alias("run"), (-F.col("n")).alias("change"))
        return _changes(came.unionByName(went), column, "relationships")

    def _report(self, runs: DataFrame, changes: DataFrame) -> None:
        names = F.array(*[F.struct(F.lit(c.column).alias("column_name"), F.lit(c.check_name).alias("check_name")) for c in self.checks])
        lines = runs.select("run", "landed_date", F.explode(names).alias("check")).select("run", "landed_date", "check.*")
        keys = ["run", "column_name", "check_name"]
        new = lines.join(changes.groupBy(*keys).agg(F.sum("change").alias("new_failures")), keys, "left").fillna(0, ["new_failures"])
        so_far = F.sum("new_failures").over(Window.partitionBy("column_name", "check_name").orderBy("run"))  # a row for each run
        history = self._state("history")
        if history is None:
            new = new.withColumn("failures", so_far)
        else:
            last = history.groupBy("column_name", "check_name").agg(F.max_by("failures", "run").alias("_last"))
            new = new.join(last, ["column_name", "check_name"]).withColumn("failures", F.col("_last") + so_far)
        self.tables["history"] = self.warehouse.store("history", new.select(*HISTORY_COLUMNS), after=self.before.get("history"))


def staged_line_history(spark: SparkSession, base: BaseTables, feed: DataFrame, path: str) -> DataFrame:
    """Failures of the staged order lines' checks after the export, and after every landing date of ``feed``.

    Feed rows are lines of the split that they name, and make their order known.
    """
    history = CheckHistory(spark, path, "stg_order_products")
    first = F.lit(0).cast("bigint").alias("run")
    history.add(
        stg_order_products(base.lines_prior, base.lines_train).select("*", first),
        spark.createDataFrame([(0, None)], RUNS_SCHEMA),
        {"order_id": base.orders.select("order_id", first), "product_id": base.products.select("product_id", first)},
    )
    dates = landing_dates(feed)
    if dates:
        number = F.array_position(F.lit(dates), utc_date("landed_at")).alias("run")  # a few dates, so no join
        lines = feed.select(*LINE_COLUMNS, F.col("eval_set").alias("source_eval_set"), number)
        runs = spark.createDataFrame(list(enumerate(dates, 1)), RUNS_SCHEMA)
        history.add(lines, runs, {"order_id": lines.select("order_id", "run"), "product_id": base.products.select("product_id", first)})
    return history.read()
