"""Sessions rebuilt from event time by an inactivity gap.

A user's events start a new session when more than ``gap`` has passed since
that user's previous event; events at the same instant share a session.

Time is cut into chunks of length ``gap``.  Two events of a user in the same
chunk are less than ``gap`` apart, so they always share a session; sessions
can only break between chunks.  The job therefore:

1. aggregates events per (user, chunk): first and last time and count.  This
   is an ordinary aggregate that combines on the map side, so a user holding
   a large share of all events is reduced before any shuffle;
2. orders each user's chunks by time and starts a new session where a chunk
   begins more than ``gap`` after the previous chunk ends.  A user has at
   most one row per chunk, i.e. at most (time span / gap) rows, however many
   events they have;
3. counts the distinct provided session ids of each derived session from
   distinct (user, chunk, session_id) rows, mapped to their session through
   the (user, chunk) key.

No step sorts or gathers a user's raw events in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def gap_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per user and derived session: bounds, events and distinct provided session ids."""
    gap_micros = gap_minutes * 60_000_000
    rows = events.filter(F.col("event_timestamp").isNotNull() & F.col("user_id").isNotNull()).withColumn(
        CHUNK, F.floor(F.unix_micros("event_timestamp") / F.lit(gap_micros))
    )
    chunks = rows.groupBy("user_id", CHUNK).agg(
        F.min("event_timestamp").alias("first"),
        F.max("event_timestamp").alias("last"),
        F.count(F.lit(1)).alias("n"),
    )
    by_time = Window.partitionBy("user_id").orderBy(CHUNK)
    gap_before = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    starts = chunks.withColumn("_new", F.when(gap_before <= F.lit(gap_micros), 0).otherwise(1))
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    sessions = numbered.groupBy("user_id", "_session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("n").alias("events"),
    )
    chunk_session = numbered.select("user_id", CHUNK, "_session")
    provided = (
        rows.select("user_id", CHUNK, "session_id")
        .distinct()
        .join(chunk_session, ["user_id", CHUNK])
        .groupBy("user_id", "_session")
        .agg(F.count_distinct("session_id").alias("provided_sessions"))
    )
    return sessions.join(provided, ["user_id", "_session"], "left").select(
        "user_id",
        "session_start",
        "session_end",
        F.col("events").cast("long"),
        F.coalesce(F.col("provided_sessions"), F.lit(0)).cast("long").alias("provided_sessions"),
    )
