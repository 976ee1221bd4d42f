"""Reports over bronze, silver and gold.

Every report is a pure DataFrame transform, built from aggregates that
combine on the map side.  Where a report joins detail rows to a dimension it
aggregates first and joins the (much smaller) result, so a heavy key is
reduced before any shuffle of the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickvault.functions.masks import mask_email
from clickvault.functions.money import PRICE, half_up_ratio, price_total, safe_rate
from clickvault.functions.parse import (
    parse_event_timestamp,
    parse_quantity,
    parse_unit_price,
)
from clickvault.functions.timeparts import MICROS_PER_HOUR, utc_date, utc_hour_start, week_start
from clickvault.operators.joins import salted_join
from clickvault.operators.quality import SILVER_RULES, all_pass, expectation_report, failed_rules
from clickvault.plans.gold import with_date_and_revenue

SUM_MONEY = "decimal(28,2)"


def _count_type(kind: str) -> Column:
    return F.count_if(F.col("event_type") == F.lit(kind))


# ---------------------------------------------------------------- silver reports


def daily_active_users(silver: DataFrame) -> DataFrame:
    """Per UTC day: distinct users and sessions, events and distinct purchasers."""
    rows = silver.withColumn("event_date", utc_date(F.col("event_timestamp")))
    purchaser = F.when(F.col("event_type") == "purchase", F.col("user_id"))
    return rows.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(purchaser).alias("purchasers"),
    )


def daily_funnel_summary(silver: DataFrame) -> DataFrame:
    """Per UTC day: view, cart, purchase and other counts with step rates."""
    rows = silver.withColumn("event_date", utc_date(F.col("event_timestamp")))
    agg = rows.groupBy("event_date").agg(
        _count_type("view").alias("view_count"),
        _count_type("cart").alias("cart_count"),
        _count_type("purchase").alias("purchase_count"),
        F.count(F.lit(1)).alias("_all"),
    )
    return agg.select(
        "event_date",
        "view_count",
        "cart_count",
        "purchase_count",
        (F.col("_all") - F.col("view_count") - F.col("cart_count") - F.col("purchase_count")).alias("other_count"),
        safe_rate(F.col("cart_count"), F.col("view_count")).alias("view_to_cart_rate"),
        safe_rate(F.col("purchase_count"), F.col("cart_count")).alias("cart_to_purchase_rate"),
    )


def top_products_by_revenue(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue on each UTC day.

    Revenue is first reduced to one row per day and product; the ranking
    window then sees at most one row per product of a day (the catalogue),
    never the events themselves.
    """
    per_product = with_date_and_revenue(silver).groupBy("event_date", "product_id").agg(
        F.sum("revenue").alias("total_revenue")
    )
    w = Window.partitionBy("event_date").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc()
    )
    ranked = per_product.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select(
        "event_date", "rank", "product_id", F.col("total_revenue").cast(SUM_MONEY)
    )


def gold_revenue_reconciliation(user_day: DataFrame, product_day: DataFrame) -> DataFrame:
    """Per day, whether the user and product gold tables agree on revenue and quantity."""
    users = user_day.groupBy("event_date").agg(
        F.sum("total_revenue").cast("decimal(38,2)").alias("user_revenue"),
        F.sum("total_quantity").cast("long").alias("user_quantity"),
    )
    products = product_day.groupBy("event_date").agg(
        F.sum("total_revenue").cast("decimal(38,2)").alias("product_revenue"),
        F.sum("total_quantity_sold").cast("long").alias("product_quantity"),
    )
    both = users.join(products, "event_date", "full")
    return both.select(
        "event_date",
        "user_revenue",
        "product_revenue",
        "user_quantity",
        "product_quantity",
        (
            F.col("user_revenue").eqNullSafe(F.col("product_revenue"))
            & F.col("user_quantity").eqNullSafe(F.col("product_quantity"))
        ).alias("matches"),
    )


def session_summary(silver: DataFrame) -> DataFrame:
    """Per session: user, time span, funnel counts, revenue, conversion and cart abandonment."""
    rows = with_date_and_revenue(silver)
    agg = rows.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("event_timestamp").alias("start_time"),
        F.max("event_timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("events"),
        _count_type("view").alias("views"),
        _count_type("cart").alias("carts"),
        _count_type("purchase").alias("purchases"),
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
    )
    span = F.unix_micros("end_time") - F.unix_micros("start_time")
    return agg.select(
        "session_id",
        "user_id",
        "start_time",
        "end_time",
        F.floor(span / F.lit(1_000_000)).cast("long").alias("duration_seconds"),
        "events",
        "views",
        "carts",
        "purchases",
        "revenue",
        (F.col("purchases") > 0).alias("converted"),
        ((F.col("carts") > 0) & (F.col("purchases") == 0)).alias("abandoned_cart"),
    )


def user_lifetime_summary(silver: DataFrame) -> DataFrame:
    """Per user over all time: activity span, active days, events, purchases and revenue."""
    rows = with_date_and_revenue(silver)
    is_purchase = F.col("event_type") == "purchase"
    return rows.groupBy("user_id").agg(
        F.min("event_timestamp").alias("first_event_time"),
        F.max("event_timestamp").alias("last_event_time"),
        F.count_distinct("event_date").alias("active_days"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_purchase).alias("purchases"),
        F.sum("revenue").cast(SUM_MONEY).alias("lifetime_revenue"),
        F.sum(F.when(is_purchase, F.col("revenue"))).cast(SUM_MONEY).alias("purchase_revenue"),
    )


def hourly_event_counts(silver: DataFrame) -> DataFrame:
    """Events and distinct users per UTC hour (a tumbling one-hour window) and event type."""
    rows = silver.withColumn("window_start", utc_hour_start(F.col("event_timestamp")))
    agg = rows.groupBy("window_start", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )
    return agg.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(MICROS_PER_HOUR)).alias("window_end"),
        "event_type",
        "events",
        "users",
    )


def campaign_daily_revenue(silver: DataFrame) -> DataFrame:
    """Per UTC day and exact campaign value (NULL included): purchases, purchasers, revenue."""
    rows = with_date_and_revenue(silver).filter(F.col("event_type") == "purchase")
    if "campaign" not in rows.columns:
        rows = rows.withColumn("campaign", F.lit(None).cast("string"))
    return rows.groupBy("event_date", "campaign").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("purchasers"),
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
    )


def weekly_retention_cohorts(silver: DataFrame) -> DataFrame:
    """Users by the Monday-based UTC week of their first event, active in each later week.

    Rows are reduced to distinct (user, week) pairs first; the cohort of a
    user is the minimum of at most one row per active week, and the zero-filled
    grid holds one row per cohort and week offset.
    """
    user_weeks = (
        silver.select("user_id", week_start(utc_date(F.col("event_timestamp"))).alias("week"))
        .filter(F.col("week").isNotNull())
        .distinct()
    )
    cohorts = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = (
        user_weeks.join(cohorts, "user_id")
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_week = user_weeks.select(F.max("week")).scalar()
    grid = sizes.select(
        "cohort_week",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), (F.datediff(last_week, F.col("cohort_week")) / 7).cast("int"))).alias(
            "week_offset"
        ),
    )
    return grid.join(active, ["cohort_week", "week_offset"], "left").select(
        "cohort_week",
        F.col("week_offset").cast("int"),
        F.col("cohort_size").cast("long"),
        F.coalesce(F.col("active_users"), F.lit(0)).cast("long").alias("active_users"),
    )


def approx_daily_reach(silver: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct users and sessions per UTC day and product (HyperLogLog++).

    ``rsd`` is the relative standard deviation of each estimate; 0.02 keeps
    about 95% of estimates within 4% while each group holds only a few
    kilobytes of sketch, so the aggregate stays map-side combinable at any size.
    """
    rows = silver.withColumn("event_date", utc_date(F.col("event_timestamp")))
    return rows.groupBy("event_date", "product_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
        F.approx_count_distinct("session_id", rsd).cast("double").alias("approx_sessions"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_order_value_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of purchase revenue per UTC day.

    ``percentile_approx`` keeps a bounded quantile sketch per day; its rank
    error is at most n / ``accuracy``, and every returned value is a revenue
    value present in that day's data.
    """
    rows = with_date_and_revenue(silver).filter(
        (F.col("event_type") == "purchase") & F.col("revenue").isNotNull()
    )
    agg = rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "event_date",
        "purchases",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def anomalous_user_days(silver: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score each user-day by how far its activity lies from that day's typical user.

    Features per user-day: events, distinct sessions, distinct products and
    the peak events in one hour.  Each is compared with the day's median using
    the median absolute deviation (robust to the heavy users being searched
    for); the score is the largest of the four robust z-scores of log counts.
    ``share_of_day`` is the user's fraction of all events that day.  Rows
    scoring above ``threshold`` are flagged.
    """
    rows = silver.withColumns(
        {
            "event_date": utc_date(F.col("event_timestamp")),
            "hour": utc_hour_start(F.col("event_timestamp")),
        }
    )
    hourly = rows.groupBy("event_date", "user_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    peak = hourly.groupBy("event_date", "user_id").agg(F.max("n").alias("peak_hour_events"))
    per_day = rows.groupBy("event_date", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("product_id").alias("products"),
    )
    feats = per_day.join(peak, ["event_date", "user_id"])
    names = ["events", "sessions", "products", "peak_hour_events"]
    logs = feats.withColumns({f"l_{c}": F.log1p(F.col(c).cast("double")) for c in names})
    medians = logs.groupBy("event_date").agg(
        F.sum("events").alias("day_events"),
        *[F.percentile_approx(f"l_{c}", 0.5, 1000).alias(f"m_{c}") for c in names],
    )
    with_med = logs.join(medians, "event_date")
    deviations = with_med.withColumns({f"d_{c}": F.abs(F.col(f"l_{c}") - F.col(f"m_{c}")) for c in names})
    mads = deviations.groupBy("event_date").agg(
        *[F.percentile_approx(f"d_{c}", 0.5, 1000).alias(f"mad_{c}") for c in names]
    )
    scored = deviations.join(mads, "event_date")
    z = [
        (F.col(f"l_{c}") - F.col(f"m_{c}")) / (F.greatest(F.col(f"mad_{c}"), F.lit(0.05)) * F.lit(1.4826))
        for c in names
    ]
    return scored.select(
        "event_date",
        "user_id",
        "events",
        "sessions",
        "products",
        "peak_hour_events",
        (F.col("events") / F.col("day_events")).alias("share_of_day"),
        F.greatest(*z).alias("anomaly_score"),
    ).withColumn("is_anomalous", F.col("anomaly_score") > F.lit(threshold))


# ---------------------------------------------------------------- bronze reports


def top_users_by_activity(bronze: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with the most raw events and their share of all rows.

    Counts are reduced per user with map-side combining; the top ``n`` are
    taken with a per-partition top-k (no global sort); the total is a scalar
    subquery over the same scan.
    """
    total = bronze.select(F.count(F.lit(1))).scalar()
    counts = bronze.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    top = counts.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(n)
    w = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank"),
        "user_id",
        "events",
        (F.col("events") / total).cast("double").alias("share"),
    )


def _price_mean_or_nan(price: Column) -> tuple[list[Column], Column]:
    """Aggregates and final expression for a half-up mean that is NaN when any value is.

    With a price too large for exact sums the mean is that of the doubles.
    """
    aggs = [
        price_total(F.when(~F.isnan(price), price)).alias("_p_sum"),
        F.avg(price).alias("_p_mean"),
        F.max(price.isNotNull() & ~F.isnan(price) & price.try_cast(PRICE).isNull()).alias("_p_large"),
        F.count(F.when(~F.isnan(price), price)).alias("_p_n"),
        F.max(F.isnan(price)).alias("_p_nan"),
    ]
    final = F.when(F.col("_p_nan"), F.lit(float("nan"))).when(F.col("_p_large"), F.col("_p_mean")).otherwise(
        half_up_ratio(F.col("_p_sum"), F.col("_p_n"), 2).cast("double")
    )
    return aggs, final


DEFAULT_PRODUCTS = ("PROD_10", "PROD_25", "PROD_50")


def product_purchase_summary(bronze: DataFrame, products: Sequence[str] = DEFAULT_PRODUCTS) -> DataFrame:
    """Purchases of the listed products from raw bronze: sessions, quantity and mean price.

    Both filters are plain comparisons on stored columns, so they reach the
    Parquet scan as pushed filters.
    """
    rows = bronze.filter(
        F.col("product_id").isin(list(products)) & (F.col("event_type") == "purchase")
    ).select(
        "product_id",
        "event_type",
        "session_id",
        parse_quantity("quantity").alias("q"),
        parse_unit_price("unit_price").alias("p"),
    )
    price_aggs, price_mean = _price_mean_or_nan(F.col("p"))
    agg = rows.groupBy("product_id", "event_type").agg(
        F.count_distinct("session_id").alias("unique_sessions"),
        F.sum("q").cast("long").alias("total_qty"),
        *price_aggs,
    )
    return agg.select(
        "product_id", "event_type", "unique_sessions", "total_qty", price_mean.alias("avg_unit_price")
    )


def user_spend(bronze: DataFrame, users: DataFrame) -> DataFrame:
    """Per known user from raw bronze: events, latest event time and purchase spend.

    Bronze is aggregated per user first and the result inner-joined to the
    dimension, which is equivalent (``user_id`` is unique there) and joins one
    row per user instead of every event.
    """
    q = parse_quantity("quantity")
    p = parse_unit_price("unit_price")
    is_purchase = F.col("event_type") == "purchase"
    # A price too large for exact sums: the user's spend is then summed as doubles.
    large = is_purchase & q.isNotNull() & p.isNotNull() & ~F.isnan(p) & p.try_cast(PRICE).isNull()
    term_nan = is_purchase & q.isNotNull() & F.isnan(p)
    per_user = bronze.groupBy("user_id").agg(
        F.count("event_id").alias("total_user_events"),
        F.max(parse_event_timestamp("event_timestamp")).alias("latest_event_timestamp"),
        price_total(
            F.when(is_purchase, F.when(~F.isnan(p), p)).otherwise(0.0), F.when(is_purchase, q).otherwise(0)
        ).alias("_spend"),
        F.max(term_nan).alias("_spend_nan"),
        F.max(large).alias("_spend_large"),
        F.sum(F.when(is_purchase, q * p)).alias("_spend_double"),
    )
    dim = users.select("user_id", mask_email("email").alias("email"))
    joined = per_user.join(dim, "user_id", "inner")
    spend = F.when(F.col("_spend_nan"), F.lit(float("nan"))).when(F.col("_spend_large"), F.col("_spend_double")).otherwise(
        F.round(F.col("_spend"), 2).cast("double")
    )
    return joined.select(
        "user_id", "email", "total_user_events", "latest_event_timestamp", spend.alias("total_spend")
    )


def rescued_field_counts(bronze: DataFrame) -> DataFrame:
    """Bronze rows per rescued field name; unparsable rescued text counts as '_unparsed'."""
    keys = F.json_object_keys("_rescued_data")
    names = F.when(keys.isNull(), F.array(F.lit("_unparsed"))).otherwise(F.array_distinct(keys))
    rows = bronze.filter(F.col("_rescued_data").isNotNull()).select(F.explode(names).alias("field_name"))
    return rows.groupBy("field_name").agg(F.count(F.lit(1)).alias("row_count"))


PAYLOAD_COLUMNS = (
    "user_id", "session_id", "product_id", "event_type", "quantity", "unit_price", "event_timestamp",
)


def duplicate_event_report(bronze: DataFrame) -> DataFrame:
    """Event ids held by two or more bronze rows, with file counts and payload conflicts.

    Payloads conflict when the smallest and largest payload of an id differ;
    comparing the extremes of a total order needs no per-id collection.
    """
    payload = F.struct(*[F.col(c) for c in PAYLOAD_COLUMNS])
    agg = (
        bronze.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("_source_file").alias("file_count"),
            F.min(payload).alias("_lo"),
            F.max(payload).alias("_hi"),
        )
        .filter(F.col("row_count") > 1)
    )
    same = F.lit(True)
    for c in PAYLOAD_COLUMNS:
        same = same & F.col(f"_lo.{c}").eqNullSafe(F.col(f"_hi.{c}"))
    return agg.select("event_id", "row_count", "file_count", (~same).alias("conflicting"))


def late_arrival_report(bronze: DataFrame, lateness_minutes: int = 5) -> DataFrame:
    """Per landing file, rows at or behind the watermark set by earlier files.

    Files are ordered by ingestion time, then path.  The running maximum first runs over
    the hours of ingestion, then over the files of each hour.  Each row is
    compared with its file's watermark through a join on the file path, salted so
    that a file holding a large share of the rows is spread over several tasks.
    """
    rows = bronze.select("_source_file", "_ingested_at", parse_event_timestamp("event_timestamp").alias("ts"))
    files = rows.groupBy("_source_file").agg(
        F.min("_ingested_at").alias("_ingested_at"),
        F.max("ts").alias("max_ts"),
        F.count(F.lit(1)).alias("total_rows"),
    ).withColumn("hour", utc_hour_start(F.col("_ingested_at")))
    hours_before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    files_before = Window.partitionBy("hour").orderBy("_ingested_at", "_source_file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    hours = files.groupBy("hour").agg(F.max("max_ts").alias("hour_max"))
    seen = hours.select("hour", F.max("hour_max").over(hours_before).alias("seen"))
    marks = files.join(seen, "hour").withColumn(
        "watermark",
        F.greatest("seen", F.max("max_ts").over(files_before)) - F.expr(f"INTERVAL {int(lateness_minutes)} MINUTES"),
    )
    late = (
        salted_join(rows, marks.select("_source_file", "watermark"), "_source_file", "inner")
        .groupBy("_source_file")
        .agg(F.count_if(F.col("ts").isNotNull() & (F.col("ts") <= F.col("watermark"))).alias("late_rows"))
    )
    return marks.join(late, "_source_file").select(
        "_source_file", "_ingested_at", "watermark", "total_rows", "late_rows"
    )


def orphan_user_events(bronze: DataFrame, users: DataFrame) -> DataFrame:
    """Bronze user ids absent from the dimension, with row counts and event-time range."""
    per_user = (
        bronze.filter(F.col("user_id").isNotNull())
        .withColumn("ts", parse_event_timestamp("event_timestamp"))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
    return per_user.join(users.select("user_id"), "user_id", "left_anti")


def cast_failure_report(bronze: DataFrame) -> DataFrame:
    """Raw values of quantity, unit_price and event_timestamp that fail typing."""
    checks = {
        "quantity": parse_quantity("quantity"),
        "unit_price": parse_unit_price("unit_price"),
        "event_timestamp": parse_event_timestamp("event_timestamp"),
    }
    failures = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(c).isNotNull() & typed.isNull(),
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")),
                )
                for c, typed in checks.items()
            ]
        )
    )
    rows = bronze.select(F.explode(failures).alias("f")).select("f.*")
    return rows.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------- rule reports


def data_quality_report(candidates: DataFrame) -> DataFrame:
    """Passed and failed counts per silver rule over the deduplicated rows."""
    return expectation_report(candidates, SILVER_RULES)


def rejected_events(candidates: DataFrame) -> DataFrame:
    """Deduplicated rows that fail a silver rule, with every rule they fail."""
    return candidates.filter(~all_pass(SILVER_RULES)).select(
        "event_id", "_source_file", "id", failed_rules(SILVER_RULES).alias("failed_rules")
    )


def ingest_file_audit(bronze: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per landing file: bronze rows, and rows deduplicated, rejected or kept in silver."""
    received = bronze.groupBy("_source_file").agg(F.count(F.lit(1)).alias("bronze_rows"))
    judged = candidates.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("_kept"),
        F.count_if(all_pass(SILVER_RULES)).alias("silver_rows"),
    )
    both = received.join(judged, "_source_file", "left").fillna(0, ["_kept", "silver_rows"])
    return both.select(
        "_source_file",
        "bronze_rows",
        (F.col("bronze_rows") - F.col("_kept")).alias("duplicate_rows"),
        (F.col("_kept") - F.col("silver_rows")).alias("rejected_rows"),
        F.col("silver_rows").cast("long"),
    )


def column_profile(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.02) -> DataFrame:
    """Per text column: rows, NULLs, blank values and approximate distinct values.

    One aggregate pass computes every column's counts (map-side combined; the
    distinct estimate is a HyperLogLog++ sketch of a few kilobytes per column),
    then the single result row is unpivoted to one row per column.
    """
    cols = list(columns) if columns is not None else [c for c, t in df.dtypes if t == "string"]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"_null{i}"),
            F.count_if(F.col(c).rlike(r"^\s*$")).alias(f"_blank{i}"),
            F.approx_count_distinct(c, rsd).alias(f"_distinct{i}"),
        ]
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_null{i}").alias("null_count"),
                    F.col(f"_blank{i}").alias("blank_count"),
                    F.col(f"_distinct{i}").alias("approx_distinct"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    return df.agg(*aggs).select(F.col("_rows").alias("rows"), per_column.alias("p")).select(
        "p.column_name", "rows", "p.null_count", "p.blank_count", "p.approx_distinct"
    )


def ingestion_delay_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC event day: how long events took to be ingested, to choose the allowed lateness.

    The delay of a row is ``_ingested_at`` minus its typed event time, in
    seconds (rows whose time does not parse are left out).  Per day: rows,
    approximate p50, p95 and p99 of the delay (a bounded quantile sketch per
    day, rank error at most rows / ``accuracy``), the largest delay, and the
    share of rows later than five minutes, the silver watermark's lateness.
    """
    ts = parse_event_timestamp("event_timestamp")
    delay = (F.unix_micros("_ingested_at") - F.unix_micros(ts)) / F.lit(1_000_000)
    rows = bronze.select(utc_date(ts).alias("event_date"), delay.alias("delay")).filter(F.col("delay").isNotNull())
    agg = rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("q"),
        F.max("delay").alias("max_delay_seconds"),
        F.count_if(F.col("delay") > 300).alias("_late"),
    )
    return agg.select(
        "event_date",
        "rows",
        F.col("q")[0].alias("p50_delay_seconds"),
        F.col("q")[1].alias("p95_delay_seconds"),
        F.col("q")[2].alias("p99_delay_seconds"),
        "max_delay_seconds",
        (F.col("_late") / F.col("rows")).alias("share_later_than_5_minutes"),
    )
