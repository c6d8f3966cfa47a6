"""Job entry points: each takes a session and the folder holding the source tables
and returns the job's result as a DataFrame.

Jobs that write (tables, checkpoints, models) write below a fresh folder inside the
shared folder named by ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators import feed as FD
from cartflow.operators.incremental import VersionedTable, newer_than, upsert
from cartflow.operators.sampling import sample_keys, sample_related
from cartflow.plans import check_history as CH
from cartflow.plans import checks as C
from cartflow.plans import deliveries as DL
from cartflow.plans import governance as GV
from cartflow.plans import histories as HI
from cartflow.plans import loads as L
from cartflow.plans import marts as MT
from cartflow.plans import mining as MN
from cartflow.plans import ml as ML
from cartflow.plans import models as M
from cartflow.plans import reports as R
from cartflow.plans import upkeep as U
from cartflow.plans.marts import row_counts
from cartflow.session import ensure_shared_checkpoints, new_run_dir
from cartflow.streaming import feed_stream as ST
from cartflow.streaming import quarantine as QU
from cartflow.sources import csv_drops as CD
from cartflow.sources.catalog import catalog
from cartflow.sources.csv_files import READ_OPTIONS, fold_names, write_csv
from cartflow.sources.schemas import RAW_SCHEMAS, RAW_TABLE_OF_FILE
from cartflow.sources.sinks import land
from cartflow.sources.tables import RAW_NAMES, SOURCE_FILES, BaseTables, read_csv_drops, read_feed, read_table

#: The instant that splits the feed into an earlier and a later part in the
#: feed-based examples (upsert, high-water mark, retention).
FEED_CUTOFF = "2026-03-15 00:00:00Z"

#: Size and seed of the development sample of users.
SAMPLE_USERS = 5000
SAMPLE_SEED = 42

#: First date of the demand forecast.
FORECAST_START = dt.date(2026, 3, 22)


def _models(spark: SparkSession, folder: str) -> M.Models:
    return M.build_models(BaseTables.load(spark, folder))


# --------------------------------------------------------------------------- models


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_orders


def stg_order_products(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_order_products


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_products


def stg_aisles(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_aisles


def stg_departments(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).stg_departments


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_date


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_product


def dim_user(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).dim_user


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact in full as the first run of its committed-run table; read it back."""
    table = L.fact_table(spark, new_run_dir(spark, "fact_orders"))
    table.append_run(L.FULL_BUILD_RUN, M.base_fact(BaseTables.load(spark, folder)))
    return table.read()


def fct_user_product_features(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).fct_user_product_features


# --------------------------------------------------------------------------- reports


def product_reorder_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.product_reorder_stats(_models(spark, folder).fact_orders)


def department_share(spark: SparkSession, folder: str) -> DataFrame:
    base = BaseTables.load(spark, folder)
    return R.department_share(M.base_fact(base), base.products)


def aisle_top_products(spark: SparkSession, folder: str) -> DataFrame:
    base = BaseTables.load(spark, folder)
    return R.aisle_top_products(M.base_fact(base), base.products)


def order_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return R.order_heatmap(_models(spark, folder).stg_orders)


def basket_size_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    ms = _models(spark, folder)
    return R.basket_size_by_segment(ms.fact_orders, ms.dim_user)


def days_between_orders_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return R.days_between_orders_histogram(BaseTables.load(spark, folder).orders)


def cart_position_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return R.cart_position_by_product(_models(spark, folder).fact_orders)


def reorder_by_gap_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return R.reorder_by_gap_bucket(_models(spark, folder).fact_orders)


def department_weekday_pivot(spark: SparkSession, folder: str) -> DataFrame:
    base = BaseTables.load(spark, folder)
    return R.department_weekday_pivot(M.base_fact(base), base.products)


def top_products_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_products_per_user(_models(spark, folder).fct_user_product_features)


def user_repeat_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.user_repeat_share(_models(spark, folder).fact_orders)


def hot_product_skew(spark: SparkSession, folder: str) -> DataFrame:
    return R.hot_product_skew(_models(spark, folder).fact_orders)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.column_profile(BaseTables.load(spark, folder).by_name())


# --------------------------------------------------------------------------- checks


def null_checks(spark: SparkSession, folder: str) -> DataFrame:
    return C.null_checks(_models(spark, folder).by_name())


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return C.duplicate_keys(_models(spark, folder).by_name())


def disallowed_values(spark: SparkSession, folder: str) -> DataFrame:
    return C.disallowed_values(_models(spark, folder).by_name())


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return C.orphan_references(_models(spark, folder).by_name())


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return C.duplicate_lines(_models(spark, folder).stg_order_products)


def reorder_rate_range(spark: SparkSession, folder: str) -> DataFrame:
    return C.reorder_rate_range(_models(spark, folder).fct_user_product_features)


def null_date_key(spark: SparkSession, folder: str) -> DataFrame:
    return C.null_date_key(_models(spark, folder).fact_orders)


# --------------------------------------------------------------------------- feed


def feed_current_lines(spark: SparkSession, folder: str) -> DataFrame:
    return FD.latest_versions(read_feed(spark, folder))


def feed_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    return FD.feed_batch_audit(read_feed(spark, folder))


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return FD.late_line_report(read_feed(spark, folder))


def high_water_mark_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows landed from the cutoff on whose order id is above the earlier rows' mark."""
    target, source = FD.split_at(read_feed(spark, folder), FEED_CUTOFF)
    return newer_than(source, target, "order_id")


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the later feed lines into the earlier ones by (order_id, product_id).

    The merged table is written as a new version next to the target's and becomes
    current once that write commits.
    """
    before, after = FD.split_at(read_feed(spark, folder), FEED_CUTOFF)
    table = VersionedTable(spark, new_run_dir(spark, "keyed_upsert"))
    table.write(FD.latest_versions(before))
    merged = upsert(table.read(), FD.latest_versions(after), FD.LINE_KEY)
    table.write(merged)
    return table.read().select(*FD.FEED_COLUMNS)


def retention_split(spark: SparkSession, folder: str) -> DataFrame:
    """Archive expired feed rows by landing date and keep the rest live; return both, labelled."""
    labelled = FD.label_retention(read_feed(spark, folder), FEED_CUTOFF)
    root = new_run_dir(spark, "retention_split")
    expired = labelled.where(F.col("retention") == "expired")
    kept = labelled.where(F.col("retention") == "kept").drop("retention", "landed_date")
    expired.drop("retention").write.partitionBy("landed_date").parquet(f"{root}/archive")
    kept.write.parquet(f"{root}/live")
    archive = spark.read.schema(expired.drop("retention").schema).parquet(f"{root}/archive").withColumn("retention", F.lit("expired"))
    live = (
        spark.read.parquet(f"{root}/live")
        .withColumn("retention", F.lit("kept"))
        .withColumn("landed_date", FD.utc_date("landed_at"))
    )
    columns = [*FD.FEED_COLUMNS, "retention", "landed_date"]
    return archive.select(*columns).unionByName(live.select(*columns))


def mask_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    return FD.mask_column(BaseTables.load(spark, folder).orders, "user_id", "user_key")


def role_masked_models(spark: SparkSession, folder: str, secret: str = "test-secret") -> DataFrame:
    """Publish the models that hold user ids for engineers in clear and for analysts masked; count rows per user."""
    models, roles, root = _models(spark, folder), ("data_engineer", "data_analyst"), new_run_dir(spark, "role_masked_models")
    first = {name: getattr(models, name) for name in ("stg_orders", "dim_user", "fact_orders")}
    published = GV.publish_for_roles(spark, first, roles, root, secret)
    lines = published["data_engineer", "fact_orders"].select(*M.FEATURE_INPUTS)
    # with a user's rows side by side, the user's long token is stored about once
    features = M.fct_user_product_features(lines.repartitionByRange("user_id", "product_id")).sortWithinPartitions("user_id")
    published |= GV.publish_for_roles(spark, {"fct_user_product_features": features}, roles, root, secret)
    return GV.rows_per_user(published)


def retention_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Run the retention policy for every day on which feeds or files arrived, up to the latest."""
    times = {"order_feed": "landed_at", "partner_feed": "landed_at", "csv_drops": "dropped_at"}
    arrivals = {name: (read_table(spark, folder, name), time) for name, time in times.items()}
    days = [rows.agg(FD.utc_date(F.max(time))).first()[0] for rows, time in arrivals.values()]
    until = max((day for day in days if day), default=dt.date.min)
    return GV.run_retention(spark, arrivals, until, new_run_dir(spark, "retention_schedule"), GV.WINDOWS)


# --------------------------------------------------------------------------- histories


def unified_order_history(spark: SparkSession, folder: str) -> DataFrame:
    base = BaseTables.load(spark, folder)
    feeds = read_feed(spark, folder).unionByName(read_table(spark, folder, "partner_feed"))
    return HI.unified_order_history(base.orders, M.stg_order_products(base.lines_prior, base.lines_train), feeds)


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    base = BaseTables.load(spark, folder)
    return HI.point_in_time_features(M.base_fact(base), base.orders)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return HI.demand_forecast(read_feed(spark, folder), BaseTables.load(spark, folder).products, FORECAST_START)


# --------------------------------------------------------------------------- fact loading


def fact_orders_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Full build, then one append per landing date above the committed mark."""
    base = BaseTables.load(spark, folder)
    path = new_run_dir(spark, "fact_orders_incremental")
    L.load_fact_incrementally(spark, base, read_feed(spark, folder), path)
    return L.fact_table(spark, path).read()


def fact_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    base = BaseTables.load(spark, folder)
    fact, _ = L.fact_full_refresh(spark, base, read_feed(spark, folder), new_run_dir(spark, "fact_full_refresh"))
    return fact


def reconcile_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact incrementally, repair what that missed, and report the repaired lines."""
    base, feed = BaseTables.load(spark, folder), read_feed(spark, folder)
    store = MT.FactStore(spark, f"{new_run_dir(spark, 'reconcile_fact')}/fact_orders")
    L.load_fact_incrementally(spark, base, feed, store.new_generation().path)
    return U.reconcile_fact(spark, store, L.full_fact(base, feed))


# --------------------------------------------------------------------------- ingestion and sampling


def _parsed_drops(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """The records of all delivered files, parsed once and stored below ``root``."""
    CD.parsed_files(lines).write.parquet(f"{root}/_parsed")
    return spark.read.parquet(f"{root}/_parsed")


def ingest_csv_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivered file as a typed raw table; return the per-file report.

    Records are parsed once into a staging folder. Drops land in order, each loaded
    file as a new version of its raw table, so the table ends as the latest loaded
    file; a failed or skipped file leaves the previous version in place.
    """
    lines = read_csv_drops(spark, folder)
    root = new_run_dir(spark, "ingest_csv_drops")
    parsed = _parsed_drops(spark, lines, root)
    report = land(spark, CD.file_report(lines, parsed), root, "drop_report")
    for row in report.where(F.col("status") == "loaded").orderBy("drop_id", "file_name").collect():
        name = row.file_name.removesuffix(".csv")
        rows = CD.typed_records(parsed.where(F.col("drop_id") == row.drop_id), row.file_name)
        land(spark, rows.select(*RAW_SCHEMAS[name].names), root, RAW_TABLE_OF_FILE[name])
    return report


def dim_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every product's catalogue entry over the product files that load."""
    lines = read_csv_drops(spark, folder).where(F.col("file_name") == "products.csv")
    parsed = _parsed_drops(spark, lines, new_run_dir(spark, "dim_product_history"))
    loaded = CD.file_report(lines, parsed).where((F.col("file_name") == "products.csv") & (F.col("status") == "loaded"))
    return U.product_history(CD.typed_records(parsed, "products.csv").join(loaded.select("drop_id"), "drop_id", "left_semi"))


def refresh_from_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job for each date on which CSV files were delivered, on one warehouse; report every run."""
    return DL.refresh_from_deliveries(spark, read_csv_drops(spark, folder), new_run_dir(spark, "refresh_from_deliveries"))


def infer_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    return CD.inferred_types(read_csv_drops(spark, folder))


def fold_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the raw orders table with the orders under upper-case column names."""
    folded = fold_names(BaseTables.load(spark, folder).orders)
    return land(spark, folded, new_run_dir(spark, "fold_column_names"), "raw_orders")


def sample_user_keys(spark: SparkSession, folder: str, n: int = SAMPLE_USERS, seed: int = SAMPLE_SEED) -> DataFrame:
    return sample_keys(BaseTables.load(spark, folder).orders, "user_id", n, seed)


def sample_related_users(spark: SparkSession, folder: str, n: int = SAMPLE_USERS, seed: int = SAMPLE_SEED) -> DataFrame:
    """Cut a development sample and write it as six headed CSV folders; report rows per file."""
    base = BaseTables.load(spark, folder)
    by_source = {SOURCE_FILES[name]: df for name, df in base.by_name().items()}
    sample = sample_related(by_source, n, seed)
    root = new_run_dir(spark, "sample_related_users")
    for name, df in sample.items():
        write_csv(df, f"{root}/{name}")
    written = {name: spark.read.options(**READ_OPTIONS, multiLine=True).csv(f"{root}/{name}") for name in sample}
    return row_counts(written, "table_name")


# --------------------------------------------------------------------------- the daily job


def build_marts(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Build all models in ``warehouse``, by default a fresh one; report rows per model."""
    return MT.build_marts(spark, BaseTables.load(spark, folder), warehouse or new_run_dir(spark, "build_marts"))


def run_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ten models into a warehouse folder, then run the declared checks on them."""
    models = MT.publish_models(spark, BaseTables.load(spark, folder), new_run_dir(spark, "run_quality_checks"))
    return C.run_checks(models)


def quality_check_history(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the checks of the staged order lines over every day on which the feeds brought lines."""
    feeds = read_feed(spark, folder).unionByName(read_table(spark, folder, "partner_feed"))
    return CH.staged_line_history(spark, BaseTables.load(spark, folder), feeds, new_run_dir(spark, "quality_check_history"))


def table_catalog(spark: SparkSession, folder: str) -> DataFrame:
    base = BaseTables.load(spark, folder)
    raw = {RAW_NAMES[name]: df for name, df in base.by_name().items()}
    return catalog({**raw, **M.build_models(base).by_name()}).drop("description")


def daily_refresh(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Run the daily job on a lasting warehouse; raise after publishing when a check fails."""
    return MT.daily_refresh(spark, BaseTables.load(spark, folder), warehouse)


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rehearse the daily job on a fresh warehouse and return its check report, whatever it says."""
    return MT.daily_refresh(spark, BaseTables.load(spark, folder), new_run_dir(spark, "daily_report"), strict=False)


# --------------------------------------------------------------------------- streaming


def _feed_path(folder: str, feed: str = "order_feed") -> str:
    return f"{folder.rstrip('/')}/{feed}.parquet"


def streaming_fact_ingest(spark: SparkSession, folder: str) -> DataFrame:
    orders = M.stg_orders(BaseTables.load(spark, folder).orders)
    return ST.streaming_fact_ingest(spark, _feed_path(folder), orders, new_run_dir(spark, "streaming_fact_ingest"))


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both feeds into one fact and return the rows held back from it, with their reasons."""
    base = BaseTables.load(spark, folder)
    feeds = [_feed_path(folder), _feed_path(folder, "partner_feed")]
    return QU.stream_quarantine(spark, feeds, base.orders, base.products, new_run_dir(spark, "stream_quarantine"))


def stream_hourly_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ST.stream_hourly_line_counts(spark, _feed_path(folder), new_run_dir(spark, "stream_hourly_line_counts"))


def stream_product_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ST.stream_product_running_totals(spark, _feed_path(folder), new_run_dir(spark, "stream_product_running_totals"))


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return ST.stream_late_arrivals(spark, _feed_path(folder), new_run_dir(spark, "stream_late_arrivals"))


def stream_feature_refresh(spark: SparkSession, folder: str) -> DataFrame:
    base = BaseTables.load(spark, folder)
    return ST.stream_feature_refresh(spark, _feed_path(folder), M.base_fact(base), new_run_dir(spark, "stream_feature_refresh"))


def feature_table_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the feature table from the feed and compare it with the version it replaces."""
    base, path = BaseTables.load(spark, folder), new_run_dir(spark, "feature_table_drift")
    after = ST.stream_feature_refresh(spark, _feed_path(folder), M.base_fact(base), path)
    before = ST.FeatureTable(spark, path).read(version=0)
    return U.feature_drift(before, after, M.dim_user(M.stg_orders(base.orders)))


# --------------------------------------------------------------------------- basket mining and estimates


def weekly_reorder_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    base = BaseTables.load(spark, folder)
    return R.reorder_cohorts(M.base_fact(base), base.products)


def replenishment_due(spark: SparkSession, folder: str) -> DataFrame:
    base = BaseTables.load(spark, folder)
    return R.replenishment_due(M.base_fact(base), base.orders)


def product_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return MN.product_pair_counts(M.base_fact(BaseTables.load(spark, folder)))


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return MN.association_rules(M.base_fact(BaseTables.load(spark, folder)))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return MN.frequent_itemsets(M.base_fact(BaseTables.load(spark, folder)))


def product_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return MN.product_similarity(M.base_fact(BaseTables.load(spark, folder)))


def product_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Components are found iteratively; their labels are checkpointed to the shared folder."""
    ensure_shared_checkpoints(spark)
    return MN.product_communities(M.base_fact(BaseTables.load(spark, folder)))


def approx_distinct_buyers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return MN.approx_distinct_buyers_per_product(M.base_fact(BaseTables.load(spark, folder)))


def approx_basket_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    ms = _models(spark, folder)
    return MN.approx_basket_size_quantiles(ms.fact_orders, ms.dim_user)


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return MN.heavy_hitter_products(M.base_fact(BaseTables.load(spark, folder)))


def approx_daily_feed_users(spark: SparkSession, folder: str) -> DataFrame:
    return MN.approx_daily_feed_users(read_feed(spark, folder))


# --------------------------------------------------------------------------- machine learning


def reorder_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score every reorder candidate; the model and held-out AUC are stored in the run folder."""
    scores, _ = ML.reorder_classifier(spark, M.base_fact(BaseTables.load(spark, folder)), new_run_dir(spark, "reorder_classifier"))
    return scores


def next_basket_prediction(spark: SparkSession, folder: str) -> DataFrame:
    base = BaseTables.load(spark, folder)
    return ML.next_basket_prediction(spark, M.base_fact(base), base.orders, new_run_dir(spark, "next_basket_prediction"))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    fact = M.base_fact(BaseTables.load(spark, folder))
    return ML.product_recommendations(spark, fact, new_run_dir(spark, "product_recommendations"))


def product_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return ML.product_embeddings(spark, M.base_fact(BaseTables.load(spark, folder)), new_run_dir(spark, "product_embeddings"))


def user_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Lloyd rounds checkpoint their assignments to the shared folder."""
    ensure_shared_checkpoints(spark)
    return ML.user_clusters(spark, _models(spark, folder).dim_user)


def order_gap_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return C.order_gap_issues(BaseTables.load(spark, folder).orders)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean lines onward and bad ones to quarantine; report counts per reason.

    Returns the quarantine table as read back.
    """
    base = BaseTables.load(spark, folder)
    lines = M.stg_order_products(base.lines_prior, base.lines_train)
    root = new_run_dir(spark, "quarantine_bad_lines")
    verdicts = C.line_verdicts(lines, base.orders, base.products)
    verdicts.write.partitionBy("reason").parquet(f"{root}/_verdicts")
    judged = spark.read.schema(verdicts.schema).parquet(f"{root}/_verdicts")
    land(spark, judged.where(F.col("reason").isNull()).select(*C.LINE_COLUMNS), root, "clean_order_lines")
    quarantine = land(spark, judged.where(F.col("reason").isNotNull()).select(*C.LINE_COLUMNS, "reason"), root, "quarantined_order_lines")
    land(spark, judged.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")), root, "quarantine_report")
    return quarantine
