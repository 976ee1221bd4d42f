"""Silver semantics and gold aggregates on hand-built events."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clickvault.operators import dedup
from clickvault.operators.dedup import bronze_arrival_order, dedup_first_arrival, keep_first, keep_first_stored
from clickvault.operators.quality import SILVER_RULES, all_pass, expectation_report
from clickvault.plans import gold, reports
from clickvault.plans.silver import silver_batch, silver_candidates
from helpers import T0, bronze, bronze_row, users


def test_invalid_first_arrival_hides_valid_copy(spark):
    rows = [
        bronze_row(0, "E1", qty="-5", file="a", ingested=T0),
        bronze_row(1, "E1", qty="2", file="b", ingested=T0 + dt.timedelta(hours=1)),
        bronze_row(0, "E2", qty="1", file="a", ingested=T0),
    ]
    out = silver_batch(bronze(spark, rows), users(spark)).collect()
    assert [r["event_id"] for r in out] == ["E2"]


def test_first_arrival_orders_by_time_file_then_numeric_id(spark):
    rows = [
        bronze_row(10, "E1", qty="3", file="a"),
        bronze_row(9, "E1", qty="2", file="a"),
        bronze_row(0, "E1", qty="1", file="b"),
        bronze_row(5, None, qty="4", file="a"),
        bronze_row(1, None, qty="5", file="a"),
    ]
    got = {r["event_id"]: r["quantity"] for r in dedup_first_arrival(bronze(spark, rows)).collect()}
    assert got == {"E1": "2", None: "5"}


def test_unknown_users_survive_with_null_attributes(spark):
    rows = [bronze_row(0, "E1", user="USR_X"), bronze_row(1, "E2", user="USR_1")]
    out = {r["event_id"]: r for r in silver_batch(bronze(spark, rows), users(spark)).collect()}
    assert out["E1"]["email"] is None
    assert out["E2"]["email"] == "an***@example.test"
    assert out["E2"]["full_name"] == "A***"


def test_rules_partition_the_deduplicated_rows(spark, sf001):
    from clickvault.session import read_table

    cands = silver_candidates(read_table(spark, sf001, "bronze_events"), read_table(spark, sf001, "dim_users"))
    total = cands.count()
    kept = cands.filter(all_pass(SILVER_RULES)).count()
    rejected = reports.rejected_events(cands).count()
    assert kept + rejected == total
    report = {r["rule"]: r for r in expectation_report(cands, SILVER_RULES).collect()}
    assert all(r["passed"] + r["failed"] == total for r in report.values())


def test_nan_price_passes_and_empty_event_id_passes(spark):
    rows = [bronze_row(0, "", price="NaN"), bronze_row(1, "E3", price="0")]
    out = silver_batch(bronze(spark, rows), users(spark)).collect()
    assert [r["event_id"] for r in out] == [""]


def _day(spark, rows):
    b = bronze(spark, rows)
    return gold.daily_user_metrics(silver_batch(b, users(spark))).collect()


def test_gold_revenue_covers_all_types(spark):
    rows = [
        bronze_row(0, "V1", etype="view", qty="2", price="10.00"),
        bronze_row(1, "C1", etype="cart", qty="1", price="5.50"),
        bronze_row(2, "P1", etype="purchase", qty="3", price="20.00"),
    ]
    (r,) = _day(spark, rows)
    assert r["total_revenue"] == Decimal("85.50")
    assert r["avg_order_value"] == Decimal("28.50")
    assert r["max_order_value"] == Decimal("60.00")
    assert r["conversion_rate"] == Decimal("1.0000")
    assert (r["view_count"], r["cart_count"], r["purchase_count"]) == (1, 1, 1)


def test_gold_rates_without_views_and_above_one(spark):
    rows = [bronze_row(i, f"P{i}", etype="purchase") for i in range(10)] + [bronze_row(10, "V", etype="view")]
    (r,) = _day(spark, rows)
    assert r["conversion_rate"] == Decimal("10.0000")
    (r,) = _day(spark, [bronze_row(0, "P", etype="purchase")])
    assert r["conversion_rate"] == Decimal("0.0000")


def test_signup_counts_only_as_event(spark):
    (r,) = _day(spark, [bronze_row(0, "S", etype="signup")])
    assert r["total_events"] == 1 and (r["view_count"], r["cart_count"], r["purchase_count"]) == (0, 0, 0)


def test_both_gold_tables_agree(spark, sf001):
    from clickvault.plans.jobs import gold_revenue_reconciliation

    assert gold_revenue_reconciliation(spark, sf001).filter(~F.col("matches")).count() == 0


def test_no_python_evaluation_in_gold_plan(spark, sf001):
    from clickvault.plans.jobs import _silver

    plan = gold.daily_user_metrics(_silver(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bronze_filters_reach_the_scan(spark, sf001):
    from clickvault.session import read_table

    df = reports.product_purchase_summary(read_table(spark, sf001, "bronze_events"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "In(product_id" in pushed and "EqualTo(event_type,purchase)" in pushed
    assert "ReadSchema: struct<session_id:string,product_id:string,event_type:string,quantity:string,unit_price:string>" in plan


def test_validate_first_keeps_the_first_valid_copy(spark):
    rows = [
        bronze_row(0, "E1", qty="-5", file="a", ingested=T0),
        bronze_row(1, "E1", qty="2", file="b", ingested=T0 + dt.timedelta(hours=1)),
    ]
    out = silver_batch(bronze(spark, rows), users(spark), validate_first=True).collect()
    assert [(r["event_id"], r["quantity"]) for r in out] == [("E1", 2)]


def test_silver_job_records_rule_counts(spark, sf0001):
    from clickvault.plans.jobs import silver_clickstream_batch

    out = silver_clickstream_batch(spark, sf0001)
    path = out.inputFiles()[0].rsplit("/silver_clickstream/", 1)[0] + "/silver_clickstream_rule_counts"
    counts = {r["rule"]: r for r in spark.read.json(path).collect()}
    assert set(counts) == {r.name for r in SILVER_RULES}
    rows = {r["passed"] + r["failed"] for r in counts.values()}
    assert len(rows) == 1 and rows.pop() >= out.count()


def test_only_repeated_keys_are_compared(spark, monkeypatch):
    rows = [bronze_row(k, e, qty=str(k)) for k, e in enumerate(["a", "b", "a", None, None, "", "c", "", "a"], 1)]
    stored = bronze(spark, rows).withColumn("odd.name", F.lit(1))
    found = keep_first_stored(stored, ["event_id"], bronze_arrival_order())
    want = {("a", "1"), ("b", "2"), (None, "4"), ("", "6"), ("c", "7")}
    assert found.columns == stored.columns
    assert found.count() == 5 and {(r.event_id, r.quantity) for r in found.collect()} == want
    compared = []
    monkeypatch.setattr(dedup, "keep_first", lambda df, *more: compared.append(df.count()) or keep_first(df, *more))
    dedup.keep_first_stored(stored, ["event_id"], bronze_arrival_order())
    monkeypatch.setattr(dedup, "BROADCAST_KEYS", 2)
    assert dedup.keep_first_stored(stored, ["event_id"], bronze_arrival_order()).count() == 5
    assert compared == [7, 9]
