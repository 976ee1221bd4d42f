"""What users do before they buy: campaign attribution and the conversion funnel.

Both follow single users through time.  Neither gathers a user's events in one task: a
heavy user's events are cut into hours, or reduced to first times by aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickvault.functions.money import safe_rate
from clickvault.functions.timeparts import MICROS_PER_HOUR
from clickvault.operators.joins import salted_join
from clickvault.plans.gold import with_date_and_revenue


def campaign_attribution(silver: DataFrame, window_days: int = 7) -> DataFrame:
    """Purchases, purchasers and revenue per campaign, each purchase credited to the last campaign its buyer met.

    That is the latest event with a campaign at or before the purchase and at most ``window_days``
    earlier; of several at the same instant the least campaign.  Purchases without one
    have a NULL campaign.
    """
    bought = F.col("event_type") == "purchase"
    moments = (
        with_date_and_revenue(silver)
        .where(bought | F.col("campaign").isNotNull())
        .groupBy("user_id", F.unix_micros("event_timestamp").alias("at"))
        .agg(
            F.min("campaign").alias("campaign"),
            F.count_if(bought).alias("purchases"),
            F.sum(F.when(bought, F.col("revenue"))).alias("revenue"),
        )
        .withColumn("hour", F.floor(F.col("at") / F.lit(MICROS_PER_HOUR)))
        .withColumn("touch", F.when(F.col("campaign").isNotNull(), F.struct("at", "campaign")))
    )
    # The last touch is in the purchase's own hour or the latest one of the hours before.
    within_hour = Window.partitionBy("user_id", "hour").orderBy("at")
    hours_before = Window.partitionBy("user_id").orderBy("hour").rangeBetween(-24 * window_days, -1)
    hours = moments.groupBy("user_id", "hour").agg(F.max("touch").alias("latest"))
    earlier = hours.select("user_id", "hour", F.max("latest").over(hours_before).alias("earlier"))
    met = (
        moments.withColumn("recent", F.max("touch").over(within_hour))
        .join(earlier, ["user_id", "hour"])
        .where("purchases > 0")
        .withColumn("last", F.coalesce("recent", "earlier"))
    )
    oldest = F.col("at") - F.lit(window_days * 24 * MICROS_PER_HOUR)
    return met.groupBy(F.when(F.col("last.at") >= oldest, F.col("last.campaign")).alias("campaign")).agg(
        F.sum("purchases").alias("purchases"),
        F.count_distinct("user_id").alias("purchasers"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def product_conversion_funnel(silver: DataFrame) -> DataFrame:
    """Per viewed product: users who view it, then put it in the cart, then buy it, in that order.

    A step counts from the user's earliest event at or after the step before, across sessions.
    """
    pair = ["user_id", "product_id"]
    events = silver.select(*pair, "event_type", F.unix_micros("event_timestamp").alias("at"))
    viewed = events.where("event_type = 'view'").groupBy(*pair).agg(F.min("at").alias("reached"))
    viewed = viewed.withColumn("viewed", F.col("reached"))

    def next_step(event_type: str, before: DataFrame) -> DataFrame:
        own = events.where(F.col("event_type") == event_type).select(*pair, "at")
        later = salted_join(own, before, pair, "inner").where("at >= reached")
        return later.groupBy(*pair).agg(F.min("at").alias("reached"), F.min("viewed").alias("viewed"))

    carted = next_step("cart", viewed)
    steps = {"viewers": viewed, "carters": carted, "buyers": next_step("purchase", carted)}
    reached = reduce(DataFrame.unionByName, (users.withColumn("step", F.lit(name)) for name, users in steps.items()))
    waited = F.when(F.col("step") == "buyers", F.col("reached") - F.col("viewed"))
    return (
        reached.groupBy("product_id")
        .agg(*(F.count_if(F.col("step") == name).alias(name) for name in steps), F.sum(waited).alias("waited"))
        .select(
            "product_id",
            *steps,
            safe_rate(F.col("carters"), F.col("viewers")).alias("view_to_cart_rate"),
            safe_rate(F.col("buyers"), F.col("carters")).alias("cart_to_buy_rate"),
            F.when(F.col("buyers") > 0, F.col("waited") / F.col("buyers") / 1e6).alias("avg_seconds_to_buy"),
        )
    )
