"""Job entry points over a folder of Parquet tables.

Each function takes a SparkSession and the folder holding the source tables
(``bronze_events``, ``dim_users``, ``landing_lines``, ``user_snapshots``,
``table_commits``, ``bronze_mirror``), runs one job and returns its result as
a DataFrame.  Jobs that write tables put them in a new folder under the
session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvault.functions.masks import (
    USER_COLUMNS,
    mask_email,
    mask_user_id,
    mask_users,
    register_mask_functions,
)
from clickvault.functions.masks import mask_failures as _mask_failures
from clickvault.functions.parse import parse_event_timestamp, type_events
from clickvault.functions.timeparts import utc_text
from clickvault.operators import propensity, versions
from clickvault.operators.backup import (
    DEFAULT_BACKUP_SET,
    backup_location,
    content_diff,
    create_backup,
    file_diff,
    list_backups,
    prove_backups,
    read_backup,
    verify_backup,
)
from clickvault.operators.dedup import dedup_first_arrival
from clickvault.operators.erase import erase_everywhere, erase_rows
from clickvault.operators.graph import identity_clusters
from clickvault.operators.joins import ROWS_PER_TASK, hot_keys, salted_join
from clickvault.operators.layout import clustered, curve_clustered, write_clustered
from clickvault.operators.layout import skipping_report as _skipping_report
from clickvault.operators.pairs import co_occurring_pairs
from clickvault.operators.quality import (
    GOLD_USER_RULES,
    SILVER_RULES,
    expect_or_drop,
    observe_rules,
    save_rule_counts,
)
from clickvault.operators.recommend import recommend_products
from clickvault.operators.repair import repair_table
from clickvault.operators.sessions import gap_sessions as _gap_sessions
from clickvault.plans import gold, journeys, reach, recovery, reports, silver
from clickvault.plans.landing_reports import infer_landing_schema as _infer
from clickvault.plans.landing_reports import landing_file_inventory as _inventory
from clickvault.plans.landing_reports import malformed_landing_lines as _malformed
from clickvault.plans.landing_reports import schema_drift_by_file as _drift
from clickvault.plans.medallion import Environment, refresh
from clickvault.session import FileSystem, new_run_dir, read_table, table_path, written
from clickvault.sources.landing import LINEAGE, discover_columns, quoted, stream_lines_table, stream_parquet, with_fields
from clickvault.streaming.pipelines import EventTypeCounts, GoldUserDayStream, SilverStream, silver_stream
from clickvault.streaming.replicate import ReplicationStreams


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_events")


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dim_users")


def _silver(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    return silver.silver_events(_bronze(spark, tables_dir), *more)


def _candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_candidates(_bronze(spark, tables_dir), _users(spark, tables_dir))


# ---------------------------------------------------------------- typing and masks


def typed_bronze_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze with quantity, unit_price and event_timestamp typed from text."""
    return type_events(_bronze(spark, tables_dir))


def masked_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user dimension with name, email, card and IP masked, published as view ``dim_users_masked``."""
    masked = mask_users(_users(spark, tables_dir).select(*USER_COLUMNS))
    masked.createOrReplaceTempView("dim_users_masked")
    return masked


def mask_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user id next to its partial mask."""
    return _users(spark, tables_dir).select("user_id", mask_user_id("user_id").alias("masked_user_id"))


def mask_functions_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the five masks as SQL functions and apply them with a SQL query."""
    register_mask_functions(spark)
    # Passed as an argument: a named view would leave clear values open to later queries.
    return spark.sql(
        """
        SELECT user_id,
               mask_user_id(user_id)            AS masked_user_id,
               mask_name(full_name)             AS full_name,
               mask_email(email)                AS email,
               mask_credit_card(credit_card_num) AS credit_card_num,
               mask_ip(ip_address)              AS ip_address
        FROM {users}
        """,
        users=_users(spark, tables_dir),
    )


def mask_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal values present in the dimension that their mask turns into NULL."""
    return _mask_failures(_users(spark, tables_dir))


# ---------------------------------------------------------------- silver and gold


def write_silver(spark: SparkSession, candidates: DataFrame, target: str) -> list[tuple]:
    """Write silver clustered by user and event time; return per-rule drop counts.

    The rule counts are observed on the rows the rules judge while the write
    runs, so they cost no extra pass.
    """
    ordered = clustered(candidates, ["user_id", "event_timestamp"])
    observed, observation = observe_rules(ordered, SILVER_RULES, "silver_rules")
    kept = expect_or_drop(observed, SILVER_RULES).withColumn("processing_timestamp", F.current_timestamp())
    kept.write.mode("overwrite").parquet(target)
    return save_rule_counts(spark, observation, SILVER_RULES, target.rstrip("/") + "_rule_counts")


def silver_clickstream_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the silver table in batch; return it read back."""
    bronze_df, users_df = _bronze(spark, tables_dir), _users(spark, tables_dir)
    candidates = silver.silver_candidates(bronze_df, users_df)
    target = new_run_dir(spark, "silver") + "/silver_clickstream"
    write_silver(spark, candidates, target)
    cols = silver.silver_columns(bronze_df.columns) + ["processing_timestamp"]
    return spark.read.parquet(target).select(*cols)


def write_gold_user_day(spark: SparkSession, silver_df: DataFrame, target: str) -> dict:
    """Replace the user-day gold table; return the warning counts of its rules."""
    ordered = clustered(gold.daily_user_metrics(silver_df), ["event_date", "user_id"])
    observed, observation = observe_rules(ordered, GOLD_USER_RULES, "gold_user_rules")
    observed.write.mode("overwrite").partitionBy("event_date").parquet(target)
    save_rule_counts(spark, observation, GOLD_USER_RULES, target.rstrip("/") + "_rule_counts")
    return dict(observation.get)


def write_gold_product_day(spark: SparkSession, silver_df: DataFrame, target: str) -> None:
    """Replace the product-day gold table."""
    write_clustered(gold.daily_product_metrics(silver_df), target, ["product_id"], partition_by=["event_date"])


def daily_user_metrics(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build the user-day gold table from silver, replace it, and return it read back."""
    target = target or new_run_dir(spark, "gold") + "/gold_daily_user_metrics"
    write_gold_user_day(spark, _silver(spark, tables_dir), target)
    return spark.read.parquet(target).select(*gold.USER_DAY_COLUMNS)


def daily_product_metrics(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build the product-day gold table from silver, replace it, and return it read back."""
    target = target or new_run_dir(spark, "gold") + "/gold_product_daily_metrics"
    write_gold_product_day(spark, _silver(spark, tables_dir), target)
    return spark.read.parquet(target).select(*gold.PRODUCT_DAY_COLUMNS)


# ---------------------------------------------------------------- silver reports


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: distinct users, sessions and purchasers, and events, from silver."""
    return reports.daily_active_users(_silver(spark, tables_dir))


def daily_funnel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: view, cart, purchase and other counts with view-to-cart and cart-to-purchase rates."""
    return reports.daily_funnel_summary(_silver(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the highest revenue on each UTC day."""
    return reports.top_products_by_revenue(_silver(spark, tables_dir))


def gold_revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both gold aggregates over one silver plan (its shuffles are reused), compared per day."""
    s = _silver(spark, tables_dir)
    return reports.gold_revenue_reconciliation(gold.daily_user_metrics(s), gold.daily_product_metrics(s))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: user, time span, funnel counts, revenue, conversion and cart abandonment."""
    return reports.session_summary(_silver(spark, tables_dir))


def user_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user over all time: activity span, active days, events, purchases and revenue."""
    return reports.user_lifetime_summary(_silver(spark, tables_dir))


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per UTC hour and event type."""
    return reports.hourly_event_counts(_silver(spark, tables_dir))


def campaign_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and campaign value: purchases, purchasers and revenue."""
    return reports.campaign_daily_revenue(_silver(spark, tables_dir, "campaign"))


def weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by the week of their first event, active in each later week."""
    return reports.weekly_retention_cohorts(_silver(spark, tables_dir))


def approx_daily_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users and sessions per UTC day and product."""
    return reports.approx_daily_reach(_silver(spark, tables_dir))


def rolling_active_users(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Weekly and monthly active users for every day, from the daily summaries stored in ``target``."""
    target = target or new_run_dir(spark, "reach") + "/daily_users"
    reach.renew_summaries(_silver(spark, tables_dir), target)
    return reach.rolling_active_users(spark.read.parquet(target))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of purchase revenue per UTC day."""
    return reports.approx_order_value_quantiles(_silver(spark, tables_dir))


def anomalous_user_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust outlier score per user-day, flagging automated or heavy users."""
    return reports.anomalous_user_days(_silver(spark, tables_dir))


def campaign_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per campaign that the buyer last met in the week before."""
    return journeys.campaign_attribution(_silver(spark, tables_dir, "campaign"))


def product_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: users who view it, then put it in the cart, then buy it, and the time that takes."""
    return journeys.product_conversion_funnel(_silver(spark, tables_dir))


# ---------------------------------------------------------------- rule reports


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passed and failed counts per silver rule over the deduplicated rows."""
    return reports.data_quality_report(silver.first_arrivals(_bronze(spark, tables_dir)))


def rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated rows that fail a silver rule, with every rule they fail."""
    return reports.rejected_events(silver.first_arrivals(_bronze(spark, tables_dir)))


def ingest_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: bronze rows and rows deduplicated, rejected or kept in silver."""
    bronze_df = _bronze(spark, tables_dir)
    return reports.ingest_file_audit(bronze_df, silver.first_arrivals(bronze_df))


def dedup_events_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze deduplicated by event_id, keeping each event's first arrival."""
    return dedup_first_arrival(_bronze(spark, tables_dir), ["event_id"])


# ---------------------------------------------------------------- bronze reports


def product_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases of chosen products from raw bronze: sessions, quantity and mean price."""
    return reports.product_purchase_summary(_bronze(spark, tables_dir))


def user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known user from raw bronze: events, latest event time, purchase spend, masked email."""
    return reports.user_spend(_bronze(spark, tables_dir), _users(spark, tables_dir))


def top_users_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 users with the most raw events and their share of all rows."""
    return reports.top_users_by_activity(_bronze(spark, tables_dir))


def rescued_field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per rescued field name."""
    return reports.rescued_field_counts(_bronze(spark, tables_dir))


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids held by several bronze rows, with file counts and payload conflicts."""
    return reports.duplicate_event_report(_bronze(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows at or behind the watermark set by earlier files."""
    return reports.late_arrival_report(_bronze(spark, tables_dir))


def orphan_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze user ids missing from the dimension, with counts and event-time range."""
    return reports.orphan_user_events(_bronze(spark, tables_dir), _users(spark, tables_dir))


def cast_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw quantity, price and time values that fail typing, with row counts."""
    return reports.cast_failure_report(_bronze(spark, tables_dir))


def skipping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bronze files a filter on the default products reads versus skips."""
    return _skipping_report(_bronze(spark, tables_dir), "product_id", list(reports.DEFAULT_PRODUCTS))


# ---------------------------------------------------------------- behaviour and graph


def product_co_view_pairs(spark: SparkSession, tables_dir: str, min_sessions: int = 2) -> DataFrame:
    """Product pairs viewed in the same sessions, with the number of such sessions."""

    views = _silver(spark, tables_dir).filter(F.col("event_type") == "view")
    return co_occurring_pairs(views, "session_id", "product_id", min_sessions).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("baskets").alias("sessions")
    )


def gap_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions rebuilt per user by a 30-minute inactivity gap, against provided session ids."""

    return _gap_sessions(_silver(spark, tables_dir), gap_minutes)


def user_identity_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users grouped transitively by shared normalized email or IP address."""

    return identity_clusters(_users(spark, tables_dir))


# ---------------------------------------------------------------- versions


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "table_commits")


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_snapshots")


def table_history(spark: SparkSession, tables_dir: str, table_name: str = "silver_clickstream") -> DataFrame:
    """Versions of a table with commit time and operation."""
    return versions.table_history(_commits(spark, tables_dir), table_name)


def latest_commit_per_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every table with its commit details."""
    return versions.latest_commit_per_table(_commits(spark, tables_dir))


def commit_order_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits stamped earlier than the previous version of the same table."""
    return versions.commit_order_anomalies(_commits(spark, tables_dir))


def _replace_table(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Write ``rows`` beside the table at ``path`` and swap; the replaced table is kept."""
    run, base = uuid.uuid4().hex, path.rstrip("/")
    rows.write.parquet(f"{base}.rollback-{run}")
    FileSystem(spark).swap(f"{base}.rollback-{run}", base, f"{base}.replaced-{run}")


def rollback_version(
    spark: SparkSession, tables_dir: str, version: int = 1, write_to: str | None = None
) -> DataFrame:
    """The user dimension as of a version; written to ``write_to`` only when given."""

    versions.require_version(_commits(spark, tables_dir), "dim_users", version)
    rows = versions.snapshot_rows(_snapshots(spark, tables_dir), version)
    if write_to:
        _replace_table(spark, rows, write_to)
    return rows


def rollback_timestamp(
    spark: SparkSession, tables_dir: str, instant: str = "2025-06-15T00:00:00Z", write_to: str | None = None
) -> DataFrame:
    """The user dimension as of an instant: the newest version committed at or before it."""

    resolved = versions.resolve_version_at(_commits(spark, tables_dir), "dim_users", instant)
    rows = versions.snapshot_rows(_snapshots(spark, tables_dir), resolved)
    if write_to:
        _replace_table(spark, rows, write_to)
    return rows.select(F.lit(resolved).cast("long").alias("resolved_version"), *USER_COLUMNS)


def user_change_feed(spark: SparkSession, tables_dir: str, old_version: int = 1, new_version: int = 2) -> DataFrame:
    """Row-level changes of the user dimension between two snapshot versions."""
    return versions.change_feed(_snapshots(spark, tables_dir), old_version, new_version)


def user_history_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each distinct user row across snapshot versions."""
    return versions.history_intervals(_snapshots(spark, tables_dir), _commits(spark, tables_dir), "dim_users")


def events_with_user_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver event with the masked email of the dimension version in force at its time.

    Heavy users are found on the raw bronze ``user_id`` column (cheap, and an
    upper bound of their silver rows); their (version, user) keys are salted
    in the join with the snapshot rows.
    """
    events = _silver(spark, tables_dir).select("event_id", "user_id", "event_timestamp")
    dated = versions.attach_version_as_of(events, _commits(spark, tables_dir), "dim_users")
    snaps = (
        _snapshots(spark, tables_dir)
        .select(F.col("version").alias("snapshot_version"), *USER_COLUMNS)
        .distinct()
        .select("snapshot_version", "user_id", mask_email("email").alias("email"))
    )
    hot_users = hot_keys(_bronze(spark, tables_dir).select("user_id"), "user_id", ROWS_PER_TASK)
    hot = snaps.select("snapshot_version", "user_id").distinct().join(F.broadcast(hot_users), "user_id")
    joined = salted_join(dated, snaps, ["snapshot_version", "user_id"], "left", hot=hot)
    return joined.select("event_id", "user_id", "event_timestamp", "snapshot_version", "email")


# ---------------------------------------------------------------- landing zone


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def infer_landing_schema(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Top-level landing fields with first file and line counts.

    The fields, one per spelling that differs in more than case, are stored as the schema
    that ingestion into the environment ``target`` (default: a new one) starts from.
    """
    lines = _lines(spark, tables_dir)
    order = [F.col("file_modified_at"), F.col("file_path"), F.col("line_no")]
    env = Environment(target or new_run_dir(spark, "medallion"))
    store = env.ingestion(spark).schemas
    store.save(discover_columns(with_fields(lines), store.load(), order))
    return _infer(lines)


def schema_drift_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, the fields it adds to the schema known from earlier files."""
    return _drift(_lines(spark, tables_dir))


def malformed_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines that are not one complete JSON object."""
    return _malformed(_lines(spark, tables_dir))


def landing_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: line counts by kind, re-sent lines and arrival time."""
    return _inventory(_lines(spark, tables_dir))


def ingest_landing_to_bronze(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Ingest landing lines not yet loaded into the bronze table of an environment; return it read back.

    ``target`` is the environment's root folder, by default a new one.
    """
    env = Environment(target or new_run_dir(spark, "medallion"))
    ingestion = env.ingestion(spark)
    ingestion.run(stream_lines_table(spark, f"{tables_dir.rstrip('/')}/landing_lines.parquet"))
    bronze = ingestion.read()
    return bronze.select(*[quoted(c) for c in bronze.columns if c not in ("_file_modified_at", "_line_no")])


def repair_rescued_fields(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Ingest landing lines, then move values rescued under another spelling into their columns.

    Returns the repaired bronze table; the numbers of values moved per column are stored
    beside it.
    """
    target = target or new_run_dir(spark, "medallion")
    ingest_landing_to_bronze(spark, tables_dir, target)
    ingestion = Environment(target).ingestion(spark)
    moved = repair_table(spark, ingestion.bronze_path, ingestion.schemas.load())
    report = spark.createDataFrame(list(moved.items()), "column_name string, values_moved long")
    report.coalesce(1).write.mode("overwrite").parquet(f"{ingestion.bronze_path}_repairs")
    bronze = ingestion.read()
    return bronze.select(*[quoted(c) for c in bronze.columns if c not in LINEAGE])


def medallion_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Landing lines through bronze and silver into both gold tables; returns the user-day table."""
    result = refresh(
        spark,
        target or new_run_dir(spark, "medallion"),
        stream_lines_table(spark, f"{tables_dir.rstrip('/')}/landing_lines.parquet"),
        _users(spark, tables_dir),
    )
    return spark.read.parquet(result["paths"]["gold_user_day"]).select(*gold.USER_DAY_COLUMNS)


def incremental_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Refresh from the landing zone, then again when more files have arrived; returns the product-day table."""
    target = target or new_run_dir(spark, "medallion")
    for delivery in ("landing_lines", "landing_arrivals"):
        result = refresh(
            spark, target, stream_lines_table(spark, table_path(tables_dir, delivery)), _users(spark, tables_dir)
        )
    return spark.read.parquet(result["paths"]["gold_product_day"]).select(*gold.PRODUCT_DAY_COLUMNS)


# ---------------------------------------------------------------- layout and files


def cluster_events_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite bronze into a new folder ordered and range-split by user and event time."""

    bronze_df = _bronze(spark, tables_dir)
    target = new_run_dir(spark, "clustered") + "/bronze_clickstream_events"
    keyed = bronze_df.withColumn("_event_time", parse_event_timestamp("event_timestamp"))

    clustered(keyed, ["user_id", "_event_time"]).drop("_event_time").write.parquet(target)
    return spark.read.parquet(target).select(*bronze_df.columns)


def layout_comparison(spark: SparkSession, tables_dir: str, files: int = 64) -> DataFrame:
    """How many files a filter on users or on products skips, by how bronze is laid out.

    Bronze is written twice into ``files`` files: ordered by user and time, and along a curve
    through users and products.  One row per layout and filter.
    """
    bronze_df, run = _bronze(spark, tables_dir), new_run_dir(spark, "layouts")
    layouts = {
        "by user and time": clustered(bronze_df, ["user_id", "event_timestamp"], files),
        "along a curve": curve_clustered(bronze_df, ["user_id", "product_id"], files),
    }
    filters = {"user_id": ["USR_1000"], "product_id": list(reports.DEFAULT_PRODUCTS[:1])}
    found = []
    for number, (name, rows) in enumerate(layouts.items()):
        rows.write.parquet(f"{run}/{number}")
        table = spark.read.parquet(f"{run}/{number}")
        found += [_skipping_report(table, c, v).select(F.lit(name).alias("layout"), "*") for c, v in filters.items()]
    return reduce(DataFrame.unionByName, found)


JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_events_json(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write bronze as JSON lines into ``target`` (replacing it), in parallel; read it back."""
    bronze_df = _bronze(spark, tables_dir)
    target = target or new_run_dir(spark, "json") + "/events"
    bronze_df.write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP).json(target)
    return spark.read.schema(bronze_df.schema).option("timestampFormat", JSON_TIMESTAMP).json(target)


# ---------------------------------------------------------------- streaming


def _bronze_stream(spark: SparkSession, tables_dir: str) -> DataFrame:

    path = f"{tables_dir.rstrip('/')}/bronze_events.parquet"
    return stream_parquet(spark, path, spark.read.parquet(path).schema)


def silver_clickstream_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming silver over bronze: watermark, dedup within it, enrichment, rules; read back."""
    run = new_run_dir(spark, "silver_stream")
    stream = SilverStream(
        spark,
        table_path(tables_dir, "dim_users"),
        f"{run}/silver_clickstream",
        f"{run}/_checkpoints/silver",
        bronze_path=table_path(tables_dir, "bronze_events"),
    )
    stream.run(silver_stream(_bronze_stream(spark, tables_dir)))
    return stream.read()


def streaming_daily_user_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-day gold kept current from streaming silver, one touched day at a time."""
    run = new_run_dir(spark, "gold_stream")
    silver_path = f"{run}/silver_clickstream"
    SilverStream(spark, table_path(tables_dir, "dim_users"), silver_path, f"{run}/_checkpoints/silver").run(
        silver_stream(_bronze_stream(spark, tables_dir))
    )
    gold_path = f"{run}/gold_daily_user_metrics"
    GoldUserDayStream(spark, silver_path, gold_path, f"{run}/_checkpoints/gold").run(
        spark.read.parquet(silver_path).schema
    )
    return spark.read.parquet(gold_path).select(*gold.USER_DAY_COLUMNS)


def stream_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts per UTC day and event type from bronze read as a stream."""

    run = new_run_dir(spark, "type_counts")
    counts = EventTypeCounts(f"{run}/event_type_counts", f"{run}/_checkpoints/counts")
    counts.run(_bronze_stream(spark, tables_dir))
    return spark.read.parquet(f"{run}/event_type_counts")


# ---------------------------------------------------------------- backup


def backup_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back up bronze into a new backup root; return the backup read back."""

    root = new_run_dir(spark, "backups")
    bronze_path = f"{tables_dir.rstrip('/')}/bronze_events.parquet"
    create_backup(spark, "bronze_clickstream_events", "bronze", bronze_path, root)
    backup = read_backup(spark, backup_location(root, "bronze", "bronze_clickstream_events"))
    return backup.select(*_bronze(spark, tables_dir).columns)


def backup_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare bronze with its backup copy by counts, column names and content."""

    return verify_backup(
        spark,
        "bronze_clickstream_events",
        "bronze",
        f"{tables_dir.rstrip('/')}/bronze_events.parquet",
        f"{tables_dir.rstrip('/')}/bronze_mirror.parquet",
    )


def backup_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default backup set; only bronze has a backup (the mirror copy)."""

    root = new_run_dir(spark, "backups")
    located = {name: (layer, backup_location(root, layer, name)) for name, layer in DEFAULT_BACKUP_SET}
    located["bronze_clickstream_events"] = ("bronze", f"{tables_dir.rstrip('/')}/bronze_mirror.parquet")
    return list_backups(spark, located)


def backup_content_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level multiset difference between bronze and its backup copy."""
    return content_diff(_bronze(spark, tables_dir), read_table(spark, tables_dir, "bronze_mirror"))


def backup_file_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: how bronze and its backup copy differ."""
    return file_diff(_bronze(spark, tables_dir), read_table(spark, tables_dir, "bronze_mirror"))


def backup_stream_replicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate bronze into a backup with a named stream, stop it, and return the replica."""

    run = new_run_dir(spark, "replicate")
    streams = ReplicationStreams(spark, f"{run}/_checkpoints")
    replica = f"{run}/bronze/bronze_clickstream_events"
    query = streams.start(
        "bronze_clickstream_events", f"{tables_dir.rstrip('/')}/bronze_events.parquet", replica, available_now=True
    )
    query.awaitTermination()
    streams.stop()
    return spark.read.parquet(replica).select(*_bronze(spark, tables_dir).columns)


def write_layers(spark: SparkSession, candidates: DataFrame, root: str) -> dict[str, tuple[str, str]]:
    """Silver from its candidate rows and both gold tables under ``root``, as table name to layer and path."""
    env = Environment(root)
    write_silver(spark, candidates, env.silver)
    silver_df = spark.read.parquet(env.silver)
    write_gold_user_day(spark, silver_df, env.gold_user_day)
    write_gold_product_day(spark, silver_df, env.gold_product_day)
    return {
        "silver_clickstream": ("silver", env.silver),
        "gold_daily_user_metrics": ("gold", env.gold_user_day),
        "gold_product_daily_metrics": ("gold", env.gold_product_day),
    }


def replace_layers(spark: SparkSession, candidates: DataFrame, root: str) -> Environment:
    """Build silver and both gold tables aside, then put each in its place under ``root``.

    The replaced tables are kept beside the new ones.  A failed build replaces nothing.
    """
    fs, run, base = FileSystem(spark), uuid.uuid4().hex, root.rstrip("/")
    staging = f"{base}/_rebuilt/{run}"
    for _, path in write_layers(spark, candidates, staging).values():
        target = path.replace(staging, base, 1)
        fs.mkdirs(target.rsplit("/", 1)[0])
        fs.swap(path, target, f"{target}.replaced-{run}")
    return Environment(root)


def backup_table_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back up silver and both gold tables, restore each copy beside them, and compare all three."""
    root = new_run_dir(spark, "backup_set")
    tables = write_layers(spark, _candidates(spark, tables_dir), root)
    return prove_backups(spark, tables, f"{root}/_backups", f"{root}/_restored")


def replicate_table_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate silver and both gold tables with one stream each, up to all rows available now."""
    root = new_run_dir(spark, "replicate_set")
    tables = write_layers(spark, _candidates(spark, tables_dir), root)
    streams = ReplicationStreams(spark, f"{root}/_checkpoints")
    started = streams.start_set(tables, f"{root}/_replicas", available_now=True)
    for query in streams.queries.values():
        query.awaitTermination()
    return streams.report(started)


# ---------------------------------------------------------------- recovery and erasure


def recover_from_backup(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Recover a lost bronze table from its backup and the landing zone; returns the user-day table.

    The backup is ``bronze_mirror``, the landing zone ``landing_lines`` and
    ``landing_arrivals``.  ``target`` is the folder of the layers, by default a new one.
    """
    target = target or new_run_dir(spark, "recovery")
    landing = [read_table(spark, tables_dir, name) for name in TABLES_OF_LINES]
    bronze = recovery.recover_bronze(spark, table_path(tables_dir, "bronze_mirror"), landing, Environment(target).bronze)
    candidates = silver.silver_candidates(bronze, _users(spark, tables_dir), recovery.recovered_order())
    env = replace_layers(spark, candidates, target)
    return spark.read.parquet(env.gold_user_day).select(*gold.USER_DAY_COLUMNS)


ERASED_USERS = ("USR_42", "USR_1000")
# Tables that hold personal data, with the column that names the user.
TABLES_BY_USER = ("bronze_events", "bronze_mirror", "dim_users", "user_snapshots")
TABLES_OF_LINES = ("landing_lines", "landing_arrivals")


def rows_of_users(table: str, user_ids: Sequence[str]) -> Column:
    """Whether a row of a stored table belongs to one of the users.

    Landing lines are raw text, valid JSON or not: a line belongs to the users whose
    quoted id it contains.
    """
    if table in TABLES_OF_LINES:
        return reduce(lambda a, b: a | b, (F.col("line").contains(f'"{u}"') for u in user_ids), F.lit(False))
    return F.col("user_id").isin(list(user_ids))


def erase_users(
    spark: SparkSession, tables_dir: str, layers_root: str, user_ids: Sequence[str] = ERASED_USERS
) -> DataFrame:
    """Erase users from every stored table in ``tables_dir`` and rebuild silver and gold without them.

    Only files that hold such rows are rewritten.  Silver and the user-day table under
    ``layers_root`` are cleared the same way first, so the copies kept when the rebuilt tables
    take their place hold nothing of the users either.  Returns the row counts per stored table.
    """
    names = (*TABLES_OF_LINES, *TABLES_BY_USER)
    counts = erase_everywhere(
        spark, {name: (table_path(tables_dir, name), rows_of_users(name, user_ids)) for name in names}
    )
    fs, env = FileSystem(spark), Environment(layers_root)
    for path in (env.silver, env.gold_user_day):
        if fs.is_table(path):
            erase_rows(spark, path, F.col("user_id").isin(list(user_ids)))
    replace_layers(spark, _candidates(spark, tables_dir), layers_root)
    return counts


def export_user_data(spark: SparkSession, tables_dir: str, user_id: str = "USR_1000") -> DataFrame:
    """Everything stored about one person, unmasked: table_name and the row as a JSON object of texts.

    Repeated rows appear as often as they are stored; NULL columns are left out.  Only the
    person named may receive the result.
    """

    def records(name: str) -> DataFrame:
        rows = read_table(spark, tables_dir, name).where(rows_of_users(name, [user_id]))
        texts = (
            (utc_text(F.col(quoted(c))) if kind == "timestamp" else F.col(quoted(c)).cast("string")).alias(c)
            for c, kind in rows.dtypes
        )
        return rows.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*texts)).alias("record"))

    return reduce(DataFrame.unionByName, map(records, (*TABLES_OF_LINES, *TABLES_BY_USER, "product_interactions")))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for every user that they have not bought, from all users' views, carts and purchases."""
    return recommend_products(_bronze(spark, tables_dir), _users(spark, tables_dir))


PROPENSITY_MOMENT = dt.datetime(2025, 6, 22, tzinfo=dt.timezone.utc)


def purchase_propensity(spark: SparkSession, tables_dir: str, moment: dt.datetime = PROPENSITY_MOMENT) -> DataFrame:
    """Probability of every user to buy in the week from ``moment``, learnt from the weeks before."""
    return propensity.purchase_propensity(read_table(spark, tables_dir, "product_interactions"), moment)


def purchase_propensity_quality(
    spark: SparkSession, tables_dir: str, moment: dt.datetime = PROPENSITY_MOMENT
) -> DataFrame:
    """How well these probabilities foretold the week from ``moment``: order and mean."""
    scores = written(purchase_propensity(spark, tables_dir, moment), "propensity")
    return propensity.propensity_quality(scores, read_table(spark, tables_dir, "product_interactions"), moment)


def bronze_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze text column: rows, NULLs, blank values and approximate distinct values."""
    return reports.column_profile(_bronze(spark, tables_dir))


def ingestion_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day: quantiles of the delay between event time and ingestion."""
    return reports.ingestion_delay_quantiles(_bronze(spark, tables_dir))
