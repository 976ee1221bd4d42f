"""Queries without an exact statement, checked against brute force or their stated bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clickvault.functions.timeparts import utc_date
from clickvault.operators.layout import skipping_report, write_clustered
from clickvault.plans import gold, jobs, reports


def test_approx_reach_within_stated_error(spark, sf001):
    silver = jobs._silver(spark, sf001).cache()
    approx = reports.approx_daily_reach(silver)
    exact = silver.withColumn("event_date", utc_date(F.col("event_timestamp"))).groupBy("event_date", "product_id").agg(
        F.count_distinct("user_id").alias("u"), F.count_distinct("session_id").alias("s"), F.count(F.lit(1)).alias("n")
    )
    rows = approx.join(exact, ["event_date", "product_id"], "full").collect()
    assert all(r["events"] == r["n"] for r in rows)
    for est, true in (("approx_users", "u"), ("approx_sessions", "s")):
        errors = [abs(r[est] - r[true]) / r[true] for r in rows]
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
        assert max(errors) <= 0.15


def test_approx_quantiles_within_rank_error(spark, sf001):
    silver = jobs._silver(spark, sf001)
    got = {r["event_date"]: r for r in reports.approx_order_value_quantiles(silver).collect()}
    values = (
        gold.with_date_and_revenue(silver)
        .filter((F.col("event_type") == "purchase") & F.col("revenue").isNotNull())
        .groupBy("event_date")
        .agg(F.sort_array(F.collect_list(F.col("revenue").cast("double"))).alias("v"))
        .collect()
    )
    assert values
    for r in values:
        v, n = r["v"], len(r["v"])
        row = got[r["event_date"]]
        assert row["purchases"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == row[name]]
            assert ranks, f"{name} is not a value of the day"
            tol = max(1, 0.01 * n)
            assert any(abs(k - target) <= tol for k in ranks)


def test_heavy_user_days_are_flagged(spark, sf001):
    scored = jobs.anomalous_user_days(spark, sf001)
    heavy = scored.filter(F.col("user_id") == "USR_42")
    assert heavy.count() > 0
    assert heavy.filter("is_anomalous").count() >= 0.8 * heavy.count()
    assert scored.filter("is_anomalous").count() < 0.1 * scored.count()


def test_clustered_layout_lets_a_filter_skip_files(spark, sf001, scratch_dir):
    bronze = spark.read.parquet(f"{sf001}/bronze_events.parquet")
    write_clustered(bronze, f"{scratch_dir}/clustered", ["product_id"], num_partitions=8)
    report = skipping_report(spark.read.parquet(f"{scratch_dir}/clustered"), "product_id", ["PROD_10"]).first()
    assert report["files_total"] >= 8 and report["files_read"] <= 2
    assert report["pruned_pct"] >= 75.0
    raw = skipping_report(bronze, "product_id", ["PROD_10"]).first()
    assert raw["files_read"] + raw["files_pruned"] == raw["files_total"]


def test_column_profile_counts(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_events.parquet")
    got = {r["column_name"]: r for r in jobs.bronze_column_profile(spark, sf001).collect()}
    assert set(got) == {c for c, t in bronze.dtypes if t == "string"}
    for c, r in got.items():
        assert r["rows"] == bronze.count()
        assert r["null_count"] == bronze.filter(F.col(c).isNull()).count()
        assert r["blank_count"] == bronze.filter(F.col(c).rlike(r"^\s*$")).count()
        exact = bronze.select(c).distinct().filter(F.col(c).isNotNull()).count()
        assert abs(r["approx_distinct"] - exact) <= max(2, 0.06 * exact)


def test_ingestion_delay_quantiles_within_rank_error(spark, sf001):
    from clickvault.functions.parse import parse_event_timestamp

    bronze = spark.read.parquet(f"{sf001}/bronze_events.parquet")
    got = {r["event_date"]: r for r in jobs.ingestion_delay_quantiles(spark, sf001).collect()}
    ts = parse_event_timestamp("event_timestamp")
    exact = (
        bronze.select(utc_date(ts).alias("d"), ((F.unix_micros("_ingested_at") - F.unix_micros(ts)) / 1e6).alias("x"))
        .filter(F.col("x").isNotNull())
        .groupBy("d").agg(F.sort_array(F.collect_list("x")).alias("v"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        v, n, row = r["v"], len(r["v"]), got[r["d"]]
        assert row["rows"] == n and row["max_delay_seconds"] == v[-1]
        assert row["share_later_than_5_minutes"] == sum(x > 300 for x in v) / n
        for q, name in ((0.5, "p50_delay_seconds"), (0.95, "p95_delay_seconds"), (0.99, "p99_delay_seconds")):
            ranks = [i + 1 for i, x in enumerate(v) if x == row[name]]
            assert ranks and any(abs(k - math.ceil(q * n)) <= max(1, 0.01 * n) for k in ranks)
