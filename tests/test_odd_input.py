"""Input that well-behaved senders never produce; all lines, people and prices are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import helpers
import pytest
from pyspark.sql import functions as F

from clickvault.functions.parse import parse_event_timestamp, parse_quantity, parse_unit_price
from clickvault.operators import backup, versions
from clickvault.plans import gold, jobs, reports
from clickvault.plans.silver import silver_batch
from clickvault.session import FileSystem
from clickvault.sources import landing
from clickvault.sources.landing import LINES_SCHEMA, bronze_rows, has_rewritten_number, parsed_fields, staged_lines

T0 = dt.datetime(2025, 6, 1)


def test_only_a_single_object_is_a_record(spark):
    lines = ['{"a":1}{"b":2}', '{"a":1} x}', '{"a":1},{"b":2}', '{"a"', '{"a":"}{"}', ' {"a":[1,2]} ']
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(parsed_fields(F.col("line"))).collect()
    assert [r[0] for r in rows] == [None, None, None, None, {"a": "}{"}, {"a": "[1,2]"}]


def test_numbers_keep_their_spelling(spark):
    line = '{"p": 1.50, "e":1e3, "z":-0, "s":"a 1.50 \\" 2.0", "n":{"w":390}, "t":true, "big":12345678901234567890, "u":null}'
    (row,) = spark.createDataFrame([(line,)], "line string").select(parsed_fields(F.col("line"))).collect()
    assert row[0] == {
        "p": "1.50", "e": "1e3", "z": "-0", "s": 'a 1.50 " 2.0', "n": '{"w":390}', "t": "true",
        "big": "12345678901234567890", "u": None,
    }


def test_dates_and_ids_are_no_rewritten_numbers(spark):
    lines = [
        '{"event_timestamp": "2025-06-01T10:00:00Z", "event_id": "3f6e7a10-0000-4000-8000-1234567890123456", "quantity": 3}',
        '{"unit_price": 45.50}',
        '{"unit_price": 1e3, "event_id": "1"}',
    ]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(has_rewritten_number(F.col("line"))).collect()
    assert [r[0] for r in rows] == [False, True, True]


def test_too_many_new_fields_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(landing, "MAX_NEW_COLUMNS", 2)
    lines = spark.createDataFrame([(1, "f", 1, T0, '{"k1": 1, "k2": 2, "k3": 3}')], LINES_SCHEMA)
    with pytest.raises(ValueError, match="new fields"):
        bronze_rows(staged_lines(lines), [])
    assert bronze_rows(staged_lines(lines), ["k1"], evolve=False)[1] == ["k1"]


def test_odd_field_names_reach_silver_safely(spark):
    event = {
        "id": 0, "event_id": "E1", "user_id": "USR_1", "session_id": "S", "product_id": "P", "event_type": "view",
        "quantity": 1, "unit_price": 2.5, "event_timestamp": "2025-06-01T10:00:00Z",
        "utm.source": "mail", "a`b": "tick", "email": "clear@example.test", "_source_file": "fake", "": "nameless",
    }
    lines = spark.createDataFrame([(1, "f", 1, T0, json.dumps(event))], LINES_SCHEMA)
    bronze, columns = bronze_rows(staged_lines(lines), [])
    assert "utm.source" in columns and "_source_file" not in columns and "" not in columns
    assert json.loads(bronze.first()["_rescued_data"]) == {"_source_file": "fake", "": "nameless"}
    (row,) = silver_batch(bronze, helpers.users(spark)).collect()
    assert row["utm.source"] == "mail" and row["a`b"] == "tick"
    assert "clear@example.test" not in map(str, row)


def test_text_ending_in_a_newline_is_not_typed(spark):
    row = spark.range(1).select(
        parse_quantity(F.lit("3\n")), parse_unit_price(F.lit("2.5\n")), parse_event_timestamp(F.lit("2025-06-01T10:00:00Z\n"))
    ).first()
    assert tuple(row) == (None, None, None)


def test_one_huge_price_does_not_stop_the_jobs(spark):
    rows = [
        helpers.bronze_row(k, f"E{k}", etype="purchase", price=price, product=product)
        for k, (price, product) in enumerate([("1e25", "PROD_10"), ("3.00", "PROD_10"), ("2.00", "PROD_25"), ("3.01", "PROD_25")])
    ]
    bronze = helpers.bronze(spark, rows)
    silver = silver_batch(bronze, helpers.users(spark))
    assert gold.daily_user_metrics(silver).count() == 1
    means = {r.product_id: r.avg_unit_price for r in gold.daily_product_metrics(silver).collect()}
    assert means["PROD_10"] is None and float(means["PROD_25"]) == 2.51
    summary = {r.product_id: r.avg_unit_price for r in reports.product_purchase_summary(bronze).collect()}
    assert summary["PROD_10"] == pytest.approx(5e24) and summary["PROD_25"] == 2.51
    assert reports.user_spend(bronze, helpers.users(spark)).first()["total_spend"] == pytest.approx(1e25)


def test_version_in_force_around_commits(spark):
    at = lambda day, hour: dt.datetime(2025, 6, day, hour)
    commits = spark.createDataFrame(
        [("t", 0, at(2, 12), "WRITE", 1), ("t", 1, at(2, 18), "WRITE", 1), ("t", 2, at(5, 6), "WRITE", 1)],
        "table_name string, version long, committed_at timestamp, operation string, num_rows long",
    )
    want = {
        at(1, 1): None, at(2, 11): None, at(2, 12): 0, at(2, 17): 0, at(2, 18): 1, at(3, 0): 1, at(5, 5): 1,
        at(5, 6): 2, at(20, 0): 2, None: None,
    }
    events = spark.createDataFrame([(t,) for t in want], "event_timestamp timestamp")
    found = versions.attach_version_as_of(events, commits, "t").collect()
    assert {r.event_timestamp: r.snapshot_version for r in found} == want
    none = versions.attach_version_as_of(events, commits.limit(0), "t")
    assert [r.snapshot_version for r in none.collect()] == [None] * len(want)


def test_no_view_shows_clear_addresses(spark, sf0001):
    assert jobs.mask_functions_sql(spark, sf0001).count() > 0
    jobs.masked_users(spark, sf0001)
    assert spark.table("dim_users_masked").count() > 0
    for table in spark.catalog.listTables():
        if table.isTemporary and "email" in spark.table(table.name).columns:
            assert spark.table(table.name).where("email RLIKE '^[a-z]{3,}[^*]*@'").count() == 0


def test_failed_swap_leaves_the_table_readable(spark, scratch_dir, monkeypatch):
    table, old, root = f"{scratch_dir}/table", f"{scratch_dir}/old", f"{scratch_dir}/backups"
    helpers.bronze(spark, [helpers.bronze_row(0, "NEW")]).write.parquet(table)
    helpers.bronze(spark, [helpers.bronze_row(0, "OLD")]).write.parquet(old)
    backup.create_backup(spark, "events", "bronze", old, root)
    saved = backup.backup_location(root, "bronze", "events")
    rename = FileSystem.rename

    def refuse(self, src, dst):
        if ".restore-" in src:
            raise OSError("refused")
        rename(self, src, dst)

    monkeypatch.setattr(FileSystem, "rename", refuse)
    assert backup.restore_table(spark, table, saved) == "FAIL"
    assert [r.event_id for r in spark.read.parquet(table).collect()] == ["NEW"]
    monkeypatch.undo()
    assert backup.restore_table(spark, table, saved) == "OK"
    assert [r.event_id for r in spark.read.parquet(table).collect()] == ["OLD"]
