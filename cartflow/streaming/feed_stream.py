"""Structured Streaming jobs over the landing feed.

Every job reads the feed with ``readStream`` and handles each micro-batch in
``foreachBatch``:

1. the batch's rows (reduced within the batch) are appended to a change log, a
   :class:`~cartflow.operators.incremental.RunLogTable` keyed by batch id. A batch
   that Spark replays after a failure finds its id committed and writes nothing,
   so together with the stream's checkpoint every row is applied exactly once;
2. derived tables are refreshed only for the keys the batch touched, by
   recomputing those keys from the log and upserting them into a new version.

The hourly counts keep their state in Spark's state store: they are streaming
aggregations (with deduplication for the distinct counts). The running totals per
product apply only the changes that a batch causes, since the staple product would
otherwise be counted from its whole history on every batch.

Late rows are never dropped: nothing depends on a watermark, and the current
version of a line is decided by its own ``(landed_at, feed_seq)``, not by arrival
order, so any lag gives the same final tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartflow.operators.feed import LINE_KEY, VERSION_ORDER, latest_versions
from cartflow.operators.incremental import RunLogTable, VersionedTable, upsert
from cartflow.plans.loads import feed_as_fact
from cartflow.plans.models import FACT_COLUMNS, FEATURE_COLUMNS
from cartflow.sources import fs
from cartflow.functions import surrogate_key


def stream_source(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream. ``path`` is a folder of Parquet files or one file."""
    source = path
    if fs.exists(spark, path) and _is_file(spark, path):
        # a file source watches a folder; a one-file glob watches just this file
        source = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isFile())


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handler``, then stop.

    The checkpoint records the source offsets of every batch, so starting again
    with the same checkpoint continues after the last committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def batch_run_id(batch_id: int) -> str:
    return f"{batch_id:012d}"


# --------------------------------------------------------------------------- fact ingest


@dataclass
class StreamingFact:
    """The fact of current feed line versions, fed by a stream.

    ``path/changes`` is the change log: per batch, the latest version of each line
    in that batch as fact rows plus their version columns. The table's content is
    the latest version of every key across the log (:meth:`read`);
    :meth:`compact` rewrites it as a plain table version under ``path/table``.
    """

    spark: SparkSession
    path: str
    orders: DataFrame

    @property
    def changes(self) -> RunLogTable:
        return RunLogTable(self.spark, f"{self.path}/changes", mark_column="feed_seq")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = feed_as_fact(latest_versions(batch), self.orders, VERSION_ORDER)
        self.changes.append_run(batch_run_id(batch_id), rows)

    def read(self) -> DataFrame:
        log = self.changes
        if not log.exists():
            return self.spark.createDataFrame([], _fact_schema(self.spark))
        current = latest_versions(log.read(), key=("order_product_key",))
        return current.select(*FACT_COLUMNS)

    def compact(self) -> DataFrame:
        table = VersionedTable(self.spark, f"{self.path}/table")
        table.write(self.read())
        return table.read()


def _fact_schema(spark: SparkSession) -> StructType:
    return StructType.fromDDL(
        "order_product_key string, order_id bigint, product_id bigint, user_id bigint, date_key string, "
        "add_to_cart_order bigint, reordered bigint, source_eval_set string, order_number bigint, "
        "order_dow bigint, order_hour_of_day bigint, days_since_prior_order double"
    )


def streaming_fact_ingest(
    spark: SparkSession, feed_path: str, orders: DataFrame, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the feed into the fact of current line versions; return the compacted table."""
    schema = spark.read.parquet(feed_path).schema
    fact = StreamingFact(spark, path, orders)
    run_to_end(stream_source(spark, feed_path, schema, max_files_per_trigger), fact.apply, f"{path}/_checkpoint")
    return fact.compact()


# --------------------------------------------------------------------------- hourly arrivals


def _keep_upserted(spark: SparkSession, table: VersionedTable, key: list[str], empty_schema: str):
    """A foreachBatch handler that upserts a batch's updated rows into ``table``.

    Version ``batch id + 1`` holds the table after that batch, so a replayed batch
    finds its version and writes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id + 1):
            return
        previous = table.read() if table.current_path() else spark.createDataFrame([], empty_schema)
        table.write_version(upsert(previous, batch.select(*previous.columns), key), batch_id + 1)

    return handle


def stream_hourly_line_counts(spark: SparkSession, feed_path: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed arrivals per UTC hour of ``landed_at``: rows, distinct messages, distinct orders.

    Three streaming aggregations keyed by the hour window, with their state in
    Spark's state store: all rows counted; rows deduplicated on ``feed_seq`` (copies
    share their landing time, so their window) counted; and (window, order) pairs
    deduplicated and counted. No watermark is set, so no row is ever dropped as
    late. Each aggregation upserts the windows a batch updated into its table; the
    result joins the three tables.
    """
    schema = spark.read.parquet(feed_path).schema
    seconds = F.unix_seconds("landed_at")  # whole UTC hours, whatever the session's time zone
    arrivals = stream_source(spark, feed_path, schema, max_files_per_trigger).select(
        F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("window_start"), "feed_seq", "order_id"
    )
    counted = {
        "rows": arrivals,
        "distinct_messages": arrivals.dropDuplicates(["feed_seq"]),
        "orders": arrivals.dropDuplicates(["window_start", "order_id"]),
    }
    tables = {}
    for name, rows in counted.items():
        table = VersionedTable(spark, f"{path}/{name}")
        tables[name] = table
        query = (
            rows.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias(name))
            .writeStream.outputMode("update")
            .foreachBatch(_keep_upserted(spark, table, ["window_start"], f"window_start timestamp, {name} bigint"))
            .option("checkpointLocation", f"{path}/_checkpoint_{name}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    if tables["rows"].current_path() is None:
        return spark.createDataFrame([], "window_start timestamp, rows bigint, distinct_messages bigint, orders bigint")
    out = tables["rows"].read()
    for name in ("distinct_messages", "orders"):
        out = out.join(tables[name].read(), "window_start", "left")
    return out.select("window_start", "rows", "distinct_messages", "orders")


# --------------------------------------------------------------------------- running totals


def stream_product_running_totals(
    spark: SparkSession, feed_path: str, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per product: current lines and those with ``reordered = 1``, kept up to date.

    The log keeps the latest version of each line in every batch. The lines of a batch are
    compared with their earlier versions, and only the change this causes is added to their
    products' totals, so a correction moves its line's contribution instead of adding to
    it. The totals table (one row per product) is written as version ``batch id + 1``; a
    replayed batch finds its version and writes nothing.
    """
    schema = spark.read.parquet(feed_path).schema
    totals = VersionedTable(spark, f"{path}/product_totals")
    log = RunLogTable(spark, f"{path}/line_versions", mark_column="feed_seq")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if totals.has_version(batch_id + 1):
            return
        run = batch_run_id(batch_id)
        log.append_run(run, latest_versions(batch).select(*LINE_KEY, *VERSION_ORDER, "reordered"))
        change = _total_changes(log.read(before=run), log.read_run(run))
        previous = totals.read() if totals.current_path() else spark.createDataFrame([], "product_id long, lines long, reorders long")
        merged = previous.unionByName(change).groupBy("product_id").agg(F.sum("lines").alias("lines"), F.sum("reorders").alias("reorders"))
        totals.write_version(merged, batch_id + 1)

    run_to_end(stream_source(spark, feed_path, schema, max_files_per_trigger), handle, f"{path}/_checkpoint")
    if totals.current_path() is None:
        return spark.createDataFrame([], "product_id long, lines long, reorders long")
    return totals.read().select("product_id", "lines", "reorders")


def _total_changes(earlier: DataFrame, arrived: DataFrame) -> DataFrame:
    """``(product_id, lines, reorders)``: what the ``arrived`` line versions add to totals over the ``earlier`` ones."""
    touched = earlier.join(arrived.select(*LINE_KEY), list(LINE_KEY), "left_semi")
    versions = touched.withColumn("_known", F.lit(True)).unionByName(arrived.withColumn("_known", F.lit(False)))
    version, reorder = F.struct(*VERSION_ORDER), (F.col("reordered") == 1).cast("bigint")
    lines = versions.groupBy(*LINE_KEY).agg(
        F.bool_or("_known").alias("known"),
        F.max_by(reorder, version).alias("now"),
        F.max_by(reorder, F.when(F.col("_known"), version)).alias("was"),
    )
    return lines.groupBy("product_id").agg(
        F.count_if(~F.col("known")).alias("lines"),
        F.sum(F.coalesce("now", F.lit(0)) - F.coalesce("was", F.lit(0))).alias("reorders"),
    )


# --------------------------------------------------------------------------- late arrivals


def stream_late_arrivals(
    spark: SparkSession, feed_path: str, path: str, threshold_seconds: int = 3600, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Orders whose lines' first arrivals spread over more than ``threshold_seconds``.

    A line arrives at its earliest ``landed_at``; redeliveries and corrections do
    not move it. The log keeps each batch's earliest arrival per line; orders
    touched by a batch are re-evaluated and upserted into the report.
    """
    schema = spark.read.parquet(feed_path).schema
    log = RunLogTable(spark, f"{path}/first_arrivals", mark_column="order_id")
    report = VersionedTable(spark, f"{path}/late_orders")

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrivals = (
            batch.where(F.col("product_id").isNotNull())
            .groupBy(*LINE_KEY)
            .agg(F.min("landed_at").alias("arrived_at"))
        )
        log.append_run(batch_run_id(batch_id), arrivals)
        touched = arrivals.select("order_id").distinct()
        lines = log.read().join(touched, "order_id", "left_semi").groupBy(*LINE_KEY).agg(F.min("arrived_at").alias("arrived_at"))
        per_order = lines.groupBy("order_id").agg(
            F.min("arrived_at").alias("first_landed_at"),
            F.max("arrived_at").alias("last_landed_at"),
            F.count(F.lit(1)).alias("lines"),
        )
        spread = (F.unix_micros("last_landed_at") - F.unix_micros("first_landed_at")) / F.lit(1_000_000)
        evaluated = per_order.withColumn("spread_seconds", F.floor(spread).cast("bigint"))
        if report.current_path() is None:
            merged = evaluated
        else:
            merged = upsert(report.read(), evaluated, ["order_id"])
        report.write(merged.where(F.col("spread_seconds") > threshold_seconds))

    run_to_end(stream_source(spark, feed_path, schema, max_files_per_trigger), handle, f"{path}/_checkpoint")
    return report.read().select("order_id", "first_landed_at", "last_landed_at", "lines", "spread_seconds")


# --------------------------------------------------------------------------- feature refresh


PAIR = ["user_id", "product_id"]


def _pair_sums(fact: DataFrame, name: str) -> DataFrame:
    """Per user and product: a struct ``name`` of the sums that the features are worked out from."""
    sums = fact.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("reordered").alias("s_reordered"),
        F.sum("add_to_cart_order").alias("s_cart"),
        F.min("order_number").alias("first_no"),
        F.max("order_number").alias("last_no"),
    )
    return sums.select(*PAIR, F.struct("n", "s_reordered", "s_cart", "first_no", "last_no").alias(name))


def _features_from_sums(sums: DataFrame) -> DataFrame:
    """The features over the lines of the export (``base``) and of the feed (``feed``) together."""

    def total(part: str) -> Column:
        base, feed = F.col(f"base.{part}"), F.col(f"feed.{part}")
        return F.coalesce(base + feed, base, feed)

    n = total("n").cast("double")
    return sums.select(
        surrogate_key(*PAIR).alias("user_product_key"),
        *PAIR,
        total("n").alias("times_purchased"),
        F.round(total("s_reordered") / n, 3).alias("reorder_rate"),
        F.least("base.first_no", "feed.first_no").alias("first_purchased_order_number"),
        F.greatest("base.last_no", "feed.last_no").alias("last_purchased_order_number"),
        F.round(total("s_cart") / n, 2).alias("avg_add_to_cart_position"),
    )


#: Columns of a feed line that the features depend on.
LINE_VALUES = ("user_id", "reordered", "add_to_cart_order", "order_number")


@dataclass
class FeatureTable:
    """The user-by-product features after each batch of the feed; version 0 is that of the export alone.

    A row holds its pair's sums, over the export and over the feed, so a batch replaces only
    the feed's part of the pairs that it touches. Rates and keys follow from the row and
    are worked out when it is read.
    """

    spark: SparkSession
    path: str

    @property
    def sums(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/fct_user_product_features")

    def read(self, version: int | None = None) -> DataFrame:
        return _features_from_sums(self.sums.read(version)).select(*FEATURE_COLUMNS)

    def start(self, base_fact: DataFrame) -> None:
        if self.sums.current_path() is None:
            base = _pair_sums(base_fact, "base")
            self.sums.write_version(base.withColumn("feed", F.lit(None).cast(base.schema["base"].dataType)), 0)

    def replace(self, pairs: DataFrame, lines: DataFrame, version: int) -> None:
        """Write ``version``: the feed's part of ``pairs`` comes from ``lines`` now."""
        new = pairs.join(_pair_sums(lines, "_feed"), PAIR, "left").withColumn("_touched", F.lit(True))
        feed = F.when(F.col("_touched"), F.col("_feed")).otherwise(F.col("feed"))
        rows = self.sums.read().join(new, PAIR, "full").select(*PAIR, "base", feed.alias("feed"))
        self.sums.write_version(rows.where(F.col("base").isNotNull() | F.col("feed").isNotNull()), version)


def stream_feature_refresh(
    spark: SparkSession, feed_path: str, base_fact: DataFrame, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the user-by-product features current over base history plus current feed lines.

    The base fact is reduced once to sums per pair of user and product. Each micro-batch
    logs the latest version of its lines. The pairs that such a line counts for, or counted
    for before a correction changed its user, are summed again from the log and replaced in
    the :class:`FeatureTable`, which is current after every batch. A replayed batch finds its version.
    """
    schema = spark.read.parquet(feed_path).schema
    features = FeatureTable(spark, path)
    features.start(base_fact)
    log = RunLogTable(spark, f"{path}/changed_lines", mark_column="feed_seq")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if features.sums.has_version(batch_id + 1):
            return
        run = batch_run_id(batch_id)
        log.append_run(run, latest_versions(batch.where(F.col("order_id").isNotNull())).select(*LINE_KEY, *VERSION_ORDER, *LINE_VALUES))
        changed, lines = log.read_run(run), log.read()
        if log.records()[0].run_id == run:  # no line has an earlier version
            features.replace(changed.select(*PAIR).distinct(), changed, batch_id + 1)
            return
        pairs = lines.join(changed.select(*LINE_KEY), list(LINE_KEY), "left_semi").select(*PAIR).distinct()
        theirs = lines.join(pairs, PAIR, "left_semi").select(*LINE_KEY).distinct()
        latest = latest_versions(lines.join(theirs, list(LINE_KEY), "left_semi"))
        features.replace(pairs, latest.join(pairs, PAIR, "left_semi"), batch_id + 1)

    run_to_end(stream_source(spark, feed_path, schema, max_files_per_trigger), handle, f"{path}/_checkpoint")
    return features.read()


# --------------------------------------------------------------------------- oracle SQL
# DuckDB statements of the final tables over the whole ``order_feed`` table.

_CURRENT_LINES_SQL = """current_lines as (
  select * from (
    select *, row_number() over (partition by order_id, product_id order by landed_at desc, feed_seq desc) as rn
    from order_feed where product_id is not null) where rn = 1)"""

STREAM_HOURLY_LINE_COUNTS_SQL = """
select date_trunc('hour', landed_at) as window_start, count(*) as rows,
       count(distinct feed_seq) as distinct_messages, count(distinct order_id) as orders
from order_feed group by 1
"""

STREAM_PRODUCT_RUNNING_TOTALS_SQL = f"""with {_CURRENT_LINES_SQL}
select product_id, count(*) as lines, count(*) filter (where reordered = 1) as reorders
from current_lines group by product_id
"""

STREAM_LATE_ARRIVALS_SQL = """
with arrivals as (
  select order_id, product_id, min(landed_at) as arrived_at from order_feed
  where product_id is not null group by order_id, product_id),
per_order as (
  select order_id, min(arrived_at) as first_landed_at, max(arrived_at) as last_landed_at, count(*) as lines,
         (epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) // 1000000 as spread_seconds
  from arrivals group by order_id)
select * from per_order where spread_seconds > 3600
"""
