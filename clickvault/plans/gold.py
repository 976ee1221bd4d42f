"""The gold tables: daily metrics per user and per product.

Both are single ``groupBy`` aggregates over silver.  Counts, sums, minima and
maxima combine on the map side; the distinct counts are planned by Spark's
expand-and-aggregate strategy, which also pre-aggregates before shuffling, so a
heavy user or product never sends its raw rows to one task.

Revenue covers every event type (a view of 2 x 10.00 adds 20.00), as does
quantity; only the funnel counts and rates look at the event type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvault.functions.money import MONEY, PRICE, half_up_mean, price_total, revenue, safe_rate
from clickvault.functions.timeparts import utc_date
from clickvault.operators.quality import GOLD_PRODUCT_RULES, GOLD_USER_RULES, expect_or_drop

USER_DAY_COLUMNS = [
    "event_date", "user_id", "total_events", "view_count", "cart_count",
    "purchase_count", "total_revenue", "avg_order_value", "max_order_value",
    "unique_products_viewed", "total_quantity", "session_count",
    "first_event_time", "last_event_time", "conversion_rate", "processed_at",
]

PRODUCT_DAY_COLUMNS = [
    "event_date", "product_id", "view_count", "cart_count", "purchase_count",
    "total_revenue", "avg_revenue_per_event", "total_quantity_sold",
    "avg_unit_price", "unique_users", "unique_sessions",
    "cart_to_purchase_rate", "view_to_purchase_rate", "processed_at",
]


def with_date_and_revenue(silver: DataFrame) -> DataFrame:
    """Add ``event_date`` (UTC) and per-row ``revenue`` (cents, half up)."""
    return silver.withColumns(
        {
            "event_date": utc_date(F.col("event_timestamp")),
            "revenue": revenue(F.col("quantity"), F.col("unit_price")),
        }
    )


def _type_count(kind: str) -> Column:
    return F.count_if(F.col("event_type") == F.lit(kind))


def daily_user_metrics(silver: DataFrame, clock: Column | None = None) -> DataFrame:
    """One row per UTC day and user: activity, revenue, reach and conversion."""
    rows = expect_or_drop(with_date_and_revenue(silver), GOLD_USER_RULES)
    agg = rows.groupBy("event_date", "user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        _type_count("view").alias("view_count"),
        _type_count("cart").alias("cart_count"),
        _type_count("purchase").alias("purchase_count"),
        F.sum("revenue").alias("_revenue_sum"),
        F.count("revenue").alias("_revenue_n"),
        F.max("revenue").alias("max_order_value"),
        F.count_distinct("product_id").alias("unique_products_viewed"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count_distinct("session_id").alias("session_count"),
        F.min("event_timestamp").alias("first_event_time"),
        F.max("event_timestamp").alias("last_event_time"),
    )
    stamp = clock if clock is not None else F.current_timestamp()
    return agg.select(
        "event_date",
        "user_id",
        "total_events",
        "view_count",
        "cart_count",
        "purchase_count",
        F.col("_revenue_sum").try_cast(MONEY).alias("total_revenue"),
        half_up_mean(F.col("_revenue_sum"), F.col("_revenue_n"), 2, MONEY).alias("avg_order_value"),
        F.col("max_order_value").cast(MONEY).alias("max_order_value"),
        "unique_products_viewed",
        "total_quantity",
        "session_count",
        "first_event_time",
        "last_event_time",
        safe_rate(F.col("purchase_count"), F.col("view_count")).alias("conversion_rate"),
        stamp.alias("processed_at"),
    )


def daily_product_metrics(silver: DataFrame, clock: Column | None = None) -> DataFrame:
    """One row per UTC day and product: funnel, revenue, price, reach and rates."""
    rows = expect_or_drop(with_date_and_revenue(silver), GOLD_PRODUCT_RULES)
    number = F.when(~F.isnan("unit_price"), F.col("unit_price"))
    agg = rows.groupBy("event_date", "product_id").agg(
        _type_count("view").alias("view_count"),
        _type_count("cart").alias("cart_count"),
        _type_count("purchase").alias("purchase_count"),
        F.sum("revenue").alias("_revenue_sum"),
        F.count("revenue").alias("_revenue_n"),
        F.sum("quantity").cast("long").alias("total_quantity_sold"),
        price_total(number).alias("_price_sum"),
        F.count(number.try_cast(PRICE)).alias("_price_n"),
        F.count(number).alias("_number_n"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
    )
    stamp = clock if clock is not None else F.current_timestamp()
    return agg.select(
        "event_date",
        "product_id",
        "view_count",
        "cart_count",
        "purchase_count",
        F.col("_revenue_sum").try_cast(MONEY).alias("total_revenue"),
        half_up_mean(F.col("_revenue_sum"), F.col("_revenue_n"), 2, MONEY).alias("avg_revenue_per_event"),
        "total_quantity_sold",
        # A price too large to sum exactly makes the mean too large for its column.
        F.when(F.col("_price_n") == F.col("_number_n"), half_up_mean(F.col("_price_sum"), F.col("_price_n"), 2, MONEY))
        .alias("avg_unit_price"),
        "unique_users",
        "unique_sessions",
        safe_rate(F.col("purchase_count"), F.col("cart_count")).alias("cart_to_purchase_rate"),
        safe_rate(F.col("purchase_count"), F.col("view_count")).alias("view_to_purchase_rate"),
        stamp.alias("processed_at"),
    )
