"""Streaming silver, streaming gold and running event counts.

* ``silver_stream`` and ``SilverStream``: bronze read as a stream, typed and
  deduplicated by ``event_id`` within a five-minute event-time watermark
  (state for a key is dropped once the watermark passes it, so state stays
  bounded); each micro-batch is then enriched with the masked user dimension,
  filtered by the silver rules, stamped and written.
* ``GoldUserDayStream``: keeps the user-day gold table current from silver
  read as a stream.  Each micro-batch names the days it touches; only those
  days are recomputed from silver and replaced through a dynamic partition
  overwrite, so the work per batch follows the batch, not the table.
* ``EventTypeCounts``: running row counts per UTC day and event type, a
  stateful streaming aggregation whose full (small) result replaces the
  result table after each micro-batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvault.functions.parse import parse_event_timestamp, type_events
from clickvault.functions.timeparts import utc_date
from clickvault.operators.backup import restart_after_restore
from clickvault.operators.layout import clustered
from clickvault.operators.quality import SILVER_RULES, expect_or_drop, observe_rules, save_rule_counts
from clickvault.plans import gold
from clickvault.operators.joins import salted_join
from clickvault.plans.silver import masked_dimension, silver_columns

ALLOWED_LATENESS = "5 minutes"


def silver_stream(bronze_stream: DataFrame, lateness: str = ALLOWED_LATENESS, validate_first: bool = False) -> DataFrame:
    """The stateful part of streaming silver: type, watermark, dedup within the watermark.

    With ``validate_first`` the rules run before the watermark and the
    deduplication, so invalid rows neither hide valid copies nor advance the
    watermark (a far-future invalid time would otherwise make later rows late).
    Enrichment and the rules follow per micro-batch (``SilverStream``); the
    join is one-to-one, so running it after deduplication gives the same rows.
    """
    typed = type_events(bronze_stream)
    if validate_first:
        typed = expect_or_drop(typed, SILVER_RULES)
    return typed.withWatermark("event_timestamp", lateness).dropDuplicatesWithinWatermark(["event_id"])


BATCH_COLUMN = "_batch_id"
# Partition column of streamed silver: the UTC day of the event.
DAY_COLUMN = "_event_day"


class SilverStream:
    """Streaming silver: deduplicated bronze, enriched and filtered per micro-batch.

    Each micro-batch is enriched with the masked user dimension, re-read per
    batch so new dimension files are seen.  The batch's distinct users are
    counted first: up to ``broadcast_keys`` of them, the dimension is filtered
    to those users and broadcast (a checked size, and neither side is
    shuffled); beyond that the batch is joined with hot users salted
    (``operators.joins``).  Rows failing a rule are dropped (their counts per
    rule go to ``<silver>_rule_counts/_batch_id=<n>``), and the batch is
    written sorted by user and event time to ``<silver>/_batch_id=<n>`` with
    overwrite, so a retried batch replaces its own output.  Inside a batch
    folder rows are partitioned by UTC event day (``_event_day``), which lets
    day-level readers such as ``GoldUserDayStream`` prune to the days they need.

    With ``bronze_path``, the table that is streamed, silver is built anew after a restore of it.
    """

    def __init__(self, spark: SparkSession, users_path: str, silver_path: str, checkpoint: str,
                 broadcast_keys: int = 1_000_000, bronze_path: str | None = None):
        self.spark = spark
        self.users_path = users_path
        self.silver_path = silver_path.rstrip("/")
        self.checkpoint = checkpoint
        self.broadcast_keys = broadcast_keys
        self.bronze_path = bronze_path

    def enrich_batch(self, batch: DataFrame) -> DataFrame:
        users = masked_dimension(self.spark.read.parquet(self.users_path))
        keys = batch.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
        if keys.count() <= self.broadcast_keys:
            wanted = users.join(F.broadcast(keys), "user_id", "left_semi")
            return batch.join(F.broadcast(wanted), "user_id", "left")
        return salted_join(batch, users, "user_id", "left")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        staged = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            enriched = self.enrich_batch(staged).select(*silver_columns(staged.columns))
            observed, observation = observe_rules(enriched, SILVER_RULES, f"silver_rules_{batch_id}")
            rows = expect_or_drop(observed, SILVER_RULES).withColumn("processing_timestamp", F.current_timestamp())
            (
                rows.withColumn(DAY_COLUMN, utc_date(F.col("event_timestamp")))
                .sortWithinPartitions(DAY_COLUMN, "user_id", "event_timestamp")
                .write.mode("overwrite")
                .partitionBy(DAY_COLUMN)
                .parquet(f"{self.silver_path}/{BATCH_COLUMN}={batch_id}")
            )
            save_rule_counts(
                self.spark, observation, SILVER_RULES, f"{self.silver_path}_rule_counts/{BATCH_COLUMN}={batch_id}"
            )
        finally:
            staged.unpersist()

    def run(self, deduped_stream: DataFrame) -> None:
        """Process all available input, then stop; resumes from the checkpoint."""
        checkpoint = self.checkpoint
        if self.bronze_path:
            checkpoint = restart_after_restore(self.spark, self.bronze_path, checkpoint, self.silver_path)
        (
            deduped_stream.writeStream.foreachBatch(self.write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.silver_path).drop(BATCH_COLUMN, DAY_COLUMN)


class GoldUserDayStream:
    """Incrementally maintained user-day gold table over a silver table."""

    def __init__(self, spark: SparkSession, silver_path: str, gold_path: str, checkpoint: str):
        self.spark = spark
        self.silver_path = silver_path
        self.gold_path = gold_path
        self.checkpoint = checkpoint

    def refresh_days(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute and replace the gold days touched by one micro-batch of silver rows.

        The touched days (at most one per calendar day, so a short list) are
        collected to filter silver on its day partitions, so only those days'
        folders are read.
        """
        days = sorted(
            r["d"] for r in batch.select(utc_date(F.col("event_timestamp")).alias("d")).distinct().collect()
            if r["d"] is not None
        )
        if not days:
            return
        silver_all = self.spark.read.parquet(self.silver_path)
        touched = silver_all.filter(F.col(DAY_COLUMN).isin(days)).drop(BATCH_COLUMN, DAY_COLUMN)
        table = gold.daily_user_metrics(touched)
        (
            clustered(table, ["event_date", "user_id"])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date")
            .parquet(self.gold_path)
        )

    def run(self, silver_schema) -> None:
        stream = self.spark.readStream.schema(silver_schema).parquet(self.silver_path)
        checkpoint = restart_after_restore(self.spark, self.silver_path, self.checkpoint, self.gold_path)
        (
            stream.writeStream.foreachBatch(self.refresh_days)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )


class EventTypeCounts:
    """Running counts of raw events per UTC day and event type."""

    def __init__(self, result_path: str, checkpoint: str):
        self.result_path = result_path
        self.checkpoint = checkpoint

    @staticmethod
    def counts(bronze_stream: DataFrame) -> DataFrame:
        day = utc_date(parse_event_timestamp("event_timestamp"))
        return bronze_stream.groupBy(day.alias("event_date"), F.col("event_type")).agg(
            F.count(F.lit(1)).alias("events")
        )

    def _replace(self, batch: DataFrame, batch_id: int) -> None:
        # Not coalesce: one task would then keep the counts of every partition in memory.
        batch.repartition(1).write.mode("overwrite").parquet(self.result_path)

    def run(self, bronze_stream: DataFrame) -> None:
        (
            self.counts(bronze_stream)
            .writeStream.outputMode("complete")
            .foreachBatch(self._replace)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
