"""Repair of rescued fields and active users from stored summaries, on made-up rows and the tables."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from clickvault.operators.repair import repair_rows, repair_table
from clickvault.plans import jobs, reach
from clickvault.plans.reference_sql import DAILY_ACTIVE_USERS_SQL
from clickvault.session import FileSystem

BRONZE = "quantity string, unit_price string, _rescued_data string"
CASES = [
    # quantity, unit_price, rescued -> quantity, unit_price, what stays rescued
    ((None, "1", '{"Quantity":"3"}'), ("3", "1", None)),
    (("2", None, '{"Quantity":"3","UNIT_PRICE":"1.50"}'), ("2", "1.50", {"Quantity": "3"})),
    ((None, None, '{"quantitY":"9","QUANTITY":null,"Quantity":"4","other":"x"}'), ("4", None, {"quantitY": "9", "QUANTITY": None, "other": "x"})),
    ((None, None, '{"Quantity":null}'), (None, None, {"Quantity": None})),
    ((None, None, '{"Quantity":"1"} {"Quantity":"2"}'), (None, None, '{"Quantity":"1"} {"Quantity":"2"}')),
    ((None, None, "{broken"), (None, None, "{broken")),
    ((None, None, None), (None, None, None)),
]


def shown(row):
    try:
        return row[0], row[1], json.loads(row[2]) if row[2] else None
    except ValueError:
        return tuple(row)


def test_rescued_values_return_to_their_columns(spark):
    given = spark.createDataFrame([c[0] for c in CASES], BRONZE).coalesce(1)
    once = repair_rows(given, ["quantity", "unit_price"])
    assert [shown(r) for r in once.collect()] == [c[1] for c in CASES]
    assert once.exceptAll(repair_rows(once, ["quantity", "unit_price"])).count() == 0


def test_repair_rewrites_only_files_with_such_values(spark, scratch_dir):
    for part, (given, _) in enumerate(CASES):
        spark.createDataFrame([given], BRONZE).coalesce(1).write.parquet(f"{scratch_dir}/part={part}")
    before = {f: FileSystem(spark).modified_at(f) for f in spark.read.parquet(scratch_dir).inputFiles()}
    assert repair_table(spark, scratch_dir, ["quantity", "unit_price"]) == {"quantity": 2, "unit_price": 1}
    after = spark.read.parquet(scratch_dir)
    assert sorted(map(str, (shown(r) for r in after.drop("part").collect()))) == sorted(str(c[1]) for c in CASES)
    assert set(after.inputFiles()) == set(before)
    untouched = [f for f in before if f.split("part=")[1][0] in "456"]
    assert all(FileSystem(spark).modified_at(f) == before[f] for f in untouched)
    assert repair_table(spark, scratch_dir, ["quantity", "unit_price"]) == {}


def test_repair_of_ingested_lines_changes_no_value(spark, sf001):
    repaired = jobs.repair_rescued_fields(spark, sf001)
    plain = jobs.ingest_landing_to_bronze(spark, sf001)
    assert repaired.columns == plain.columns and repaired.count() == plain.count()
    payload = [c for c in plain.columns if not c.startswith("_")]
    filled = {c: tuple(df.agg(F.count(c)).first()[0] for df in (plain, repaired)) for c in payload}
    assert filled["quantity"][1] > filled["quantity"][0]
    assert all(was == now for c, (was, now) in filled.items() if c != "quantity")


def test_rolling_users_are_close_to_exact_counts(spark, sf001):
    found = {r.event_date: r for r in jobs.rolling_active_users(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("bronze_events", "dim_users"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    with_clause = DAILY_ACTIVE_USERS_SQL[: DAILY_ACTIVE_USERS_SQL.rindex("SELECT")]
    days = con.execute(with_clause + " SELECT DISTINCT event_date, user_id FROM dated WHERE event_date IS NOT NULL").fetchall()
    errors = []
    for day in {d for d, _ in days}:
        for n in (1, 7, 28):
            exact = len({u for d, u in days if day - dt.timedelta(n - 1) <= d <= day})
            errors.append(abs(found[day][f"approx_users_{n}d"] / exact - 1))
    assert len(found) == len({d for d, _ in days})
    assert max(errors) < 0.15 and sorted(errors)[int(0.95 * len(errors))] < 0.05


def test_new_events_renew_only_their_days(spark, scratch_dir):
    def silver(*events):
        return spark.createDataFrame([(u, dt.datetime(2025, 6, d)) for u, d in events], "user_id string, event_timestamp timestamp")

    reach.renew_summaries(silver(("a", 1), ("b", 1), ("a", 3)), scratch_dir)
    files = set(spark.read.parquet(scratch_dir).inputFiles())
    reach.renew_summaries(silver(("a", 3), ("c", 3), ("c", 3)), scratch_dir)
    stored = spark.read.parquet(scratch_dir)
    assert len(files & set(stored.inputFiles())) == 1
    rows = {r.event_date.day: tuple(r)[1:] for r in reach.rolling_active_users(stored, (1, 2, 3)).collect()}
    assert rows == {1: (2.0, 2.0, 2.0), 3: (2.0, 2.0, 3.0)}
    assert reach.active_users(stored, "2025-06-01", "2025-06-02").first()[0] == pytest.approx(2)
    assert reach.active_users(stored, "2025-07-01", "2025-07-02").first()[0] == 0
