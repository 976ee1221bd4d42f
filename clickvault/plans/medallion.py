"""One ordered refresh from landing files to both gold tables.

Layout under an environment root (passed explicitly; there is no default):

    <root>/bronze/bronze_clickstream_events   append-only, one folder per ingest batch
    <root>/silver/silver_clickstream          one folder per refresh with new events, then per event_date
    <root>/gold/gold_daily_user_metrics       partitioned by event_date
    <root>/gold/gold_product_daily_metrics    partitioned by event_date
    <root>/_system/...                        checkpoints, progress, seen event ids and the bronze schema

Stages run in order; an exception in one stops the refresh before the next.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvault.functions.timeparts import utc_date
from clickvault.operators.dedup import nulls_last
from clickvault.operators.layout import clustered
from clickvault.operators.ledger import SeenIds
from clickvault.operators.quality import GOLD_PRODUCT_RULES, GOLD_USER_RULES, SILVER_RULES, expect_or_drop, observe_rules
from clickvault.plans import gold
from clickvault.plans.silver import silver_candidates
from clickvault.session import FileSystem
from clickvault.sources.catalog import register_table
from clickvault.streaming.ingest import BronzeIngestion

# Partition of silver: the first bronze batch whose events it holds.
FIRST_BATCH = "_first_batch"


@dataclass(frozen=True)
class Environment:
    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> str:
        return self.path("bronze", "bronze_clickstream_events")

    @property
    def silver(self) -> str:
        return self.path("silver", "silver_clickstream")

    @property
    def gold_user_day(self) -> str:
        return self.path("gold", "gold_daily_user_metrics")

    @property
    def gold_product_day(self) -> str:
        return self.path("gold", "gold_product_daily_metrics")

    def ingestion(self, spark: SparkSession) -> BronzeIngestion:
        return BronzeIngestion(
            spark,
            self.bronze,
            self.path("_system", "checkpoints", "bronze_ingest"),
            self.path("_system", "schemas", "bronze_clickstream_events.json"),
        )


# Catalog names, comments and properties of the tables a refresh publishes.
PUBLISHED_TABLES = (
    ("silver_clickstream", "silver", "First arrivals that pass every rule, with masked user attributes",
     {"quality": "silver"}, True),
    ("gold_daily_user_metrics", "gold_user_day", "Daily user-level metrics",
     {"quality": "gold", "layer": "analytics"}, True),
    ("gold_product_daily_metrics", "gold_product_day", "Daily product-level metrics",
     {"quality": "gold", "layer": "analytics"}, True),
)


def register_layers(spark: SparkSession, env: Environment) -> None:
    """Register the silver and gold folders of ``env`` as catalog tables."""
    for name, attr, comment, props, partitioned in PUBLISHED_TABLES:
        register_table(spark, name, getattr(env, attr), comment, props, partitioned)


def landing_arrival_order():
    """Arrival order of ingested lines: file arrival time, file path, line number."""
    return [F.col("_file_modified_at"), F.col("_source_file"), *nulls_last(F.col("_line_no"))]


class Progress:
    """The newest bronze batch that each later stage has taken in.

    One empty folder per completed step: creating it is a single operation, so a
    stopped run leaves a stage either done or to be done again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._fs, self._path = FileSystem(spark), path

    def reached(self, stage: str) -> int:
        return max(map(int, self._fs.list_dirs(f"{self._path}/{stage}")), default=-1)

    def reach(self, stage: str, batch: int) -> None:
        self._fs.mkdirs(f"{self._path}/{stage}/{batch}")


def append_silver(spark: SparkSession, env: Environment, users: DataFrame, done: int, latest: int) -> dict:
    """Add the events of the bronze batches after ``done``, up to ``latest``, to silver.

    Returns how many rows fail each rule.

    The rows go to a folder named for the first of these batches: a repeated step
    replaces its own rows.  Events that arrived in an earlier batch are not new, even if
    their first arrival was invalid.  Which ones are new is asked of the ledger of seen
    ids, so earlier bronze is not read again; an environment without a ledger gets one.
    """
    ingestion = env.ingestion(spark)
    ledger = SeenIds(spark, env.path("_system", "seen_event_ids"))
    if done >= 0 and not ledger.parts.covering(done):
        ledger.add(ingestion.read(until=done).select("event_id"), 0, done)
    ledger.merge(done)
    arrived = ingestion.read(after=done, until=latest)
    earlier = ledger.known(arrived.select("event_id"), done)
    candidates = silver_candidates(arrived, users, landing_arrival_order(), earlier=earlier)
    dated = candidates.withColumn("event_date", utc_date(F.col("event_timestamp")))
    ordered = clustered(dated, ["event_date", "user_id", "event_timestamp"])
    observed, observation = observe_rules(ordered, SILVER_RULES, "silver_rules")
    silver = expect_or_drop(observed, SILVER_RULES).withColumn("processing_timestamp", F.current_timestamp())
    silver.write.mode("overwrite").partitionBy("event_date").parquet(f"{env.silver}/{FIRST_BATCH}={done + 1}")
    ledger.add(arrived.select("event_id"), done + 1, latest)
    return dict(observation.get)


def update_gold(
    spark: SparkSession, silver: DataFrame, done: int, path: str, key: str, build: Callable[[DataFrame], DataFrame], rules
) -> dict:
    """Rebuild the days of a gold table that silver rows of batches after ``done`` fall on.

    Only those days are read and replaced.  Rows of a day without new events keep their
    ``processed_at``.  Returns how many rows fail each rule.
    """
    touched = silver.where(F.col(FIRST_BATCH) > done).select("event_date", key).distinct()
    days = [r.event_date for r in touched.select("event_date").distinct().collect()]  # calendar days
    if not days:
        return {}
    on_days = F.col("event_date").isin(days)
    table = build(silver.where(on_days)).join(touched.withColumn("_new", F.lit(True)), ["event_date", key], "left")
    stamp = F.col("processed_at")
    if FileSystem(spark).is_table(path):
        before = spark.read.parquet(path).where(on_days).select("event_date", key, F.col("processed_at").alias("_before"))
        table = table.join(before, ["event_date", key], "left")
        stamp = F.when(F.col("_new"), stamp).otherwise(F.coalesce("_before", stamp))
    ordered = clustered(table.withColumn("processed_at", stamp).drop("_new", "_before"), ["event_date", key])
    observed, observation = observe_rules(ordered, rules, f"gold_{key}_rules")
    writer = observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_date").parquet(path)
    return dict(observation.get)


def refresh(
    spark: SparkSession, root: str, landing_lines: DataFrame, users: DataFrame, register: bool = False
) -> dict:
    """Ingest new landing lines, append their events to silver, and update the gold days they touch.

    ``landing_lines`` is a streaming DataFrame of landing lines (see
    ``clickvault.sources.landing``); files already ingested under this root
    are skipped through the ingest checkpoint.  A run without new files changes
    nothing, and a run after a failed one starts at the stage that failed.  The result
    equals one build over everything ingested.  With ``register`` the silver
    and gold folders are also registered as catalog tables with their comment
    and quality properties.
    """
    env = Environment(root)
    progress = Progress(spark, env.path("_system", "progress"))
    ingestion = env.ingestion(spark)
    ingestion.run(landing_lines)
    latest = ingestion.latest_batch()

    failures = {"silver": {}, "gold_user_day": {}, "gold_product_day": {}}
    if progress.reached("silver") < latest:
        failures["silver"] = append_silver(spark, env, users, progress.reached("silver"), latest)
        progress.reach("silver", latest)
    golds = {
        "gold_user_day": ("user_id", gold.daily_user_metrics, GOLD_USER_RULES),
        "gold_product_day": ("product_id", gold.daily_product_metrics, GOLD_PRODUCT_RULES),
    }
    for name, (key, build, rules) in golds.items():
        done = progress.reached(name)
        if done < latest:
            silver = spark.read.option("mergeSchema", "true").parquet(env.silver)
            failures[name] = update_gold(spark, silver, done, getattr(env, name), key, build, rules)
            progress.reach(name, latest)
    if register:
        register_layers(spark, env)
    return {
        "silver_rule_failures": failures["silver"],
        "gold_user_rule_failures": failures["gold_user_day"],
        "paths": {
            "bronze": env.bronze,
            "silver": env.silver,
            "gold_user_day": env.gold_user_day,
            "gold_product_day": env.gold_product_day,
        },
    }
