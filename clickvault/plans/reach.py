"""Active users of any period from one small stored summary per day.

A summary is a HyperLogLog sketch of the day's users: a few kilobytes however many there
are.  Summaries of several days merge into that of the period, in which a user active on
several days counts once.  Estimates are within 5% of the exact number 19 times out of 20.
New events renew the summaries of their own days only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvault.functions.timeparts import utc_date

# 2**12 registers: a standard error of 1.6%.
REGISTERS = 12
WINDOWS = (1, 7, 28)


def renew_summaries(silver: DataFrame, path: str) -> None:
    """Replace the stored summaries of the days that ``silver`` holds, given all rows of those days."""
    days = silver.select(utc_date(F.col("event_timestamp")).alias("event_date"), "user_id").groupBy("event_date")
    summaries = days.agg(F.hll_sketch_agg("user_id", REGISTERS).alias("users")).where("event_date IS NOT NULL")
    writer = summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_date").parquet(path)


def active_users(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """One row: the estimated number of distinct users from day ``first`` to day ``last``."""
    period = summaries.where(F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return period.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).cast("double").alias("approx_users"))


def rolling_active_users(summaries: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Per day with events: estimated users of the calendar days ending with it, for each window length."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1)))
    reached = summaries.select("users", F.col("event_date").alias("day"), ahead.alias("ago"))
    ending = reached.select("users", "ago", F.date_add("day", F.col("ago")).alias("event_date"))
    merged = ending.groupBy("event_date").agg(
        *(F.hll_union_agg(F.when(F.col("ago") < n, F.col("users"))).alias(f"_{n}") for n in windows),
        F.bool_or(F.col("ago") == 0).alias("_has_events"),
    )
    estimates = (F.hll_sketch_estimate(f"_{n}").cast("double").alias(f"approx_users_{n}d") for n in windows)
    return merged.where("_has_events").select("event_date", *estimates)
