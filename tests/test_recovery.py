"""Recovery of lost tables and streams that start anew after a restore. All events are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import helpers
import pytest

from clickvault.operators import backup
from clickvault.plans import jobs
from clickvault.plans.medallion import Environment
from clickvault.session import FileSystem, table_path
from clickvault.sources.landing import LINES_SCHEMA, stream_parquet
from clickvault.streaming.pipelines import GoldUserDayStream, SilverStream, silver_stream
from clickvault.streaming.replicate import ReplicationStreams

T1 = dt.datetime(2025, 7, 1)


def event(event_id, user, price):
    return json.dumps({
        "id": 0, "event_id": event_id, "user_id": user, "session_id": "S", "product_id": "P", "event_type": "purchase",
        "quantity": 1, "unit_price": price, "event_timestamp": "2025-06-01T10:00:00Z", "campaign": "new",
    })


def given_tables(spark, root):
    rows = [helpers.bronze_row(0, "E1", price="1.00", file="old"), helpers.bronze_row(1, "E2", price="2.00", file="old")]
    tables = {
        "bronze_mirror": helpers.bronze(spark, rows).drop("campaign"),
        "landing_lines": spark.createDataFrame(
            [(1, "old", 1, T1, event("E9", "USR_1", 99)), (2, "new", 1, T1, event("E1", "USR_1", 50))], LINES_SCHEMA
        ),
        "landing_arrivals": spark.createDataFrame(
            [(3, "newer", 1, T1, event("E3", "USR_1", 4)), (4, "newer", 2, T1, "{broken")], LINES_SCHEMA
        ),
        "dim_users": helpers.users(spark),
    }
    for name, table in tables.items():
        table.write.parquet(table_path(root, name))


def test_recovery_loads_only_what_the_backup_lacks(spark, scratch_dir):
    given_tables(spark, scratch_dir)
    for _ in range(2):  # a second recovery gives the same tables
        (row,) = jobs.recover_from_backup(spark, scratch_dir, f"{scratch_dir}/layers").collect()
        # E9 is in a file the backup holds; E1 keeps its first arrival, the one of the backup.
        assert (row.user_id, row.total_events, float(row.total_revenue)) == ("USR_1", 3, 7.0)
        bronze = spark.read.option("mergeSchema", "true").parquet(Environment(f"{scratch_dir}/layers").bronze)
        assert sorted(str(r.event_id) for r in bronze.collect()) == ["E1", "E1", "E2", "E3", "None"]


def test_without_a_backup_nothing_changes(spark, scratch_dir):
    given_tables(spark, scratch_dir)
    FileSystem(spark).rename(table_path(scratch_dir, "bronze_mirror"), f"{scratch_dir}/elsewhere")
    layers = Environment(f"{scratch_dir}/layers")
    helpers.bronze(spark, [helpers.bronze_row(0, "E5")]).write.parquet(layers.bronze)
    with pytest.raises(RuntimeError, match="no backup"):
        jobs.recover_from_backup(spark, scratch_dir, f"{scratch_dir}/layers")
    assert [r.event_id for r in spark.read.parquet(layers.bronze).collect()] == ["E5"]


def test_streams_reread_a_restored_table(spark, scratch_dir):
    table, saved = f"{scratch_dir}/bronze", f"{scratch_dir}/saved"
    helpers.bronze(spark, [helpers.bronze_row(0, "E1"), helpers.bronze_row(1, "E2")]).write.parquet(table)
    backup.write_backup(helpers.bronze(spark, [helpers.bronze_row(0, "E1"), helpers.bronze_row(2, "E3")]), saved)
    helpers.users(spark).write.parquet(f"{scratch_dir}/users")

    def run():
        streams = ReplicationStreams(spark, f"{scratch_dir}/ckpt")
        streams.start("bronze", table, f"{scratch_dir}/replica", available_now=True).awaitTermination()
        silver = SilverStream(
            spark, f"{scratch_dir}/users", f"{scratch_dir}/silver", f"{scratch_dir}/ckpt_silver", bronze_path=table
        )
        silver.run(silver_stream(stream_parquet(spark, table, spark.read.parquet(table).schema)))
        stored = spark.read.parquet(f"{scratch_dir}/silver")
        GoldUserDayStream(spark, f"{scratch_dir}/silver", f"{scratch_dir}/gold", f"{scratch_dir}/ckpt_gold").run(stored.schema)
        (day,) = spark.read.parquet(f"{scratch_dir}/gold").collect()
        replica = spark.read.parquet(f"{scratch_dir}/replica").collect()
        return sorted(r.event_id for r in replica), sorted(r.event_id for r in silver.read().collect()), day.total_events

    assert run() == (["E1", "E2"], ["E1", "E2"], 2)
    assert backup.restore_table(spark, table, saved) == "OK"
    for _ in range(2):
        assert run() == (["E1", "E3"], ["E1", "E3"], 2)


def test_a_sync_without_changes_reads_no_backup_rows(spark, scratch_dir):
    source, saved = f"{scratch_dir}/source", f"{scratch_dir}/saved"
    rows = [helpers.bronze_row(k, f"E{k % 7}", file=f"f{k % 4}", price=f"{k % 3}.00") for k in range(40)]
    helpers.bronze(spark, [*rows, rows[3]]).write.parquet(source)
    assert backup.sync_backup(spark, source, saved)["action"] == "created"
    # Rows of one file are taken away behind the library's back: only reading them would show it.
    (folder,) = [d for d in FileSystem(spark).list_dirs(saved) if d.endswith("=" + key_of(spark, "f1"))]
    FileSystem(spark).rename(f"{saved}/{folder}", f"{scratch_dir}/taken")
    assert backup.sync_backup(spark, source, saved) == {"action": "synced", "rewritten": 0, "removed": 0}
    FileSystem(spark).rename(f"{scratch_dir}/taken", f"{saved}/{folder}")
    # f0 swaps the prices of two events, f3 goes, f4 comes.
    changed = [r for r in [*rows, rows[3]] if r[12] != "f3"] + [helpers.bronze_row(1, "E1", file="f4")]
    changed[0], changed[3] = (*changed[0][:7], changed[3][7], *changed[0][8:]), (*changed[3][:7], changed[0][7], *changed[3][8:])
    helpers.bronze(spark, changed).write.mode("overwrite").parquet(source)
    done = backup.sync_backup(spark, source, saved)
    assert done["removed"] == 1 and done["rewritten"] == 2
    check = backup.verify_backup(spark, "t", "bronze", source, saved).first()
    assert check.status == "OK" and check.content_match
    assert backup.sync_backup(spark, source, saved) == {"action": "synced", "rewritten": 0, "removed": 0}


def key_of(spark, file):
    return spark.createDataFrame([(file,)], "_source_file string").select(backup.file_key()).first()[0]
