"""Physical-plan properties of the read-only jobs."""

from __future__ import annotations

import pytest

from clickvault.plans import jobs

READ_ONLY = [
    "typed_bronze_events", "masked_users", "mask_user_ids", "mask_failures", "daily_active_users",
    "daily_funnel_summary", "top_products_by_revenue", "gold_revenue_reconciliation", "session_summary",
    "user_lifetime_summary", "hourly_event_counts", "campaign_daily_revenue", "top_users_by_activity",
    "product_co_view_pairs", "weekly_retention_cohorts", "approx_daily_reach", "approx_order_value_quantiles",
    "anomalous_user_days", "gap_sessions", "product_purchase_summary", "user_spend", "rescued_field_counts",
    "data_quality_report", "rejected_events", "dedup_events_batch", "duplicate_event_report",
    "late_arrival_report", "orphan_user_events", "ingest_file_audit", "cast_failure_report",
    "schema_drift_by_file", "malformed_landing_lines", "landing_file_inventory", "skipping_report",
    "backup_content_diff", "backup_file_diff", "table_history", "latest_commit_per_table",
    "commit_order_anomalies", "user_change_feed", "user_history_intervals", "events_with_user_as_of",
    "bronze_column_profile", "ingestion_delay_quantiles", "campaign_attribution", "product_conversion_funnel",
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_and_no_cartesian(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_silver_scan_reads_only_needed_columns(spark, sf0001):
    plan = jobs.daily_active_users(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "ReadSchema" in line and "bronze_events" in line]
    assert scans and all("campaign" not in line and "_rescued_data" not in line for line in scans)
    assert "dim_users" not in plan


def test_command_line_lists_every_job(capsys):
    from clickvault.__main__ import available_jobs, main

    registry = available_jobs()
    assert {"daily_user_metrics", "ingest_landing_to_bronze", "backup_verify"} <= set(registry)
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert all(name in listed for name in registry)


def test_local_session_without_checkpoint_setting_gets_a_folder(tmp_path, sf0001):
    """Run in a fresh process whose Spark defaults are empty, so no checkpoint folder is set."""
    import os
    import subprocess
    import sys

    script = (
        "import sys; sys.path.insert(0, %r)\n"
        "from pyspark.sql import SparkSession\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "from clickvault.session import checkpoint_root\n"
        "from clickvault.plans import jobs\n"
        "a, b = checkpoint_root(spark), checkpoint_root(spark)\n"
        "assert a == b and a\n"
        "print(jobs.user_identity_graph(spark, %r).count())\n"
    ) % (os.path.dirname(os.path.dirname(os.path.abspath(__file__))), sf0001)
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir))
    done = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().split("\n")[-1].isdigit()
