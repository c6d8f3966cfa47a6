"""Feeds validated on their way into the streaming fact.

Several feeds are read as one stream. Spark's state store counts how often every row has
come, and each micro-batch passes on the rows it touched with their counts. These are
looked up in the tables they refer to and logged with a verdict. Clean rows go on to the
fact; the log's latest entry of each row tells what to hold back, and how many copies of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators.feed import FEED_COLUMNS
from cartflow.operators.incremental import RunLogTable
from cartflow.operators.relational import with_copies
from cartflow.plans.models import stg_orders
from cartflow.sources.sinks import land
from cartflow.streaming.feed_stream import StreamingFact, batch_run_id, stream_source

#: Columns of the quarantine table.
QUARANTINE_SCHEMA = (
    "feed_seq bigint, landed_at timestamp, order_id bigint, user_id bigint, eval_set string, order_number bigint, order_dow bigint, "
    "order_hour_of_day string, days_since_prior_order double, product_id bigint, add_to_cart_order bigint, reordered bigint, reason string"
)


def judged_lines(rows: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """``rows`` of the feed with ``reason``: the first rule that a row breaks, or NULL.

    'test_order' is a row whose eval_set, or that of its order, is exactly 'test';
    'unknown_product' has no product of the catalogue; 'bad_reordered' is neither 0 nor 1.
    """
    tests = orders.where(F.col("eval_set") == "test").select("order_id").distinct().withColumn("_test", F.lit(True))
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    reason = (
        F.when(F.col("_test") | (F.col("eval_set") == "test"), "test_order")
        .when(F.col("_known").isNull(), "unknown_product")
        .when(F.coalesce(~F.col("reordered").isin(0, 1), F.lit(True)), "bad_reordered")
    )
    looked_up = rows.join(tests, "order_id", "left").join(known, "product_id", "left")
    return looked_up.select(*rows.columns, reason.alias("reason"))


@dataclass
class ValidatedFeed:
    """The fact of clean feed lines, and the rows held back from it, below ``path``."""

    spark: SparkSession
    path: str
    orders: DataFrame
    products: DataFrame

    @property
    def fact(self) -> StreamingFact:
        return StreamingFact(self.spark, f"{self.path}/fact", stg_orders(self.orders))

    @property
    def verdicts(self) -> RunLogTable:
        return RunLogTable(self.spark, f"{self.path}/verdicts", mark_column="feed_seq")

    def follow(self, feeds: Sequence[DataFrame]) -> None:
        """Take in everything that the streams ``feeds`` hold by now."""
        rows = feeds[0].select(*FEED_COLUMNS)
        for feed in feeds[1:]:
            rows = rows.unionByName(feed.select(*FEED_COLUMNS))
        counted = rows.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        query = (
            counted.writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.path}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def apply(self, counted: DataFrame, batch_id: int) -> None:
        """Log the verdicts of a batch and pass its clean rows on; both skip a batch that they have."""
        log, run_id = self.verdicts, batch_run_id(batch_id)
        log.append_run(run_id, judged_lines(counted, self.orders, self.products))
        self.fact.apply(log.read_run(run_id).where(F.col("reason").isNull()).select(*FEED_COLUMNS), batch_id)

    def quarantined(self) -> DataFrame:
        """Every row held back with its ``reason``; of equal clean rows, all but one are 'repeated'."""
        if not self.verdicts.exists():
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        latest = self.verdicts.read().groupBy(*FEED_COLUMNS).agg(F.max_by(F.struct("reason", "copies"), "copies").alias("last"))
        held = latest.select(
            *FEED_COLUMNS,
            F.coalesce("last.reason", F.lit("repeated")).alias("reason"),
            (F.col("last.copies") - F.when(F.col("last.reason").isNull(), 1).otherwise(0)).alias("copies"),
        )
        return with_copies(held.where(F.col("copies") > 0), "copies")


def stream_quarantine(
    spark: SparkSession,
    feed_paths: Sequence[str],
    orders: DataFrame,
    products: DataFrame,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the feeds at ``feed_paths`` into one fact of clean lines; return the quarantine table.

    The fact is compacted to a plain table too. Calling this again with the same ``path``
    goes on after the last batch.
    """
    schema = spark.read.parquet(feed_paths[0]).schema
    validated = ValidatedFeed(spark, path, orders, products)
    validated.follow([stream_source(spark, feed, schema, max_files_per_trigger) for feed in feed_paths])
    validated.fact.compact()
    return land(spark, validated.quarantined(), path, "quarantined_lines")


# --------------------------------------------------------------------------- reference SQL

#: All rows of both feeds with the rule that they break and their number among equal rows.
JUDGED_FEEDS_CTE_SQL = f"""with fed as (select * from order_feed union all select * from partner_feed),
judged as (
  select f.*,
         case when f.eval_set = 'test' or exists (select 1 from basket_orders o where o.order_id = f.order_id and o.eval_set = 'test')
                then 'test_order'
              when not exists (select 1 from products p where p.product_id = f.product_id) then 'unknown_product'
              when f.reordered is null or f.reordered not in (0, 1) then 'bad_reordered' end as rule,
         row_number() over (partition by {", ".join(f"f.{column}" for column in FEED_COLUMNS)}) as copy_no
  from fed f)
"""

STREAM_QUARANTINE_SQL = (
    JUDGED_FEEDS_CTE_SQL
    + f"select {', '.join(FEED_COLUMNS)}, coalesce(rule, 'repeated') as reason from judged where rule is not null or copy_no > 1"
)
