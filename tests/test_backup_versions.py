"""Backup create, verify, sync and restore; version lookups and change merges."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from clickvault.functions.masks import USER_COLUMNS
from clickvault.operators import backup, versions
from clickvault.session import FileSystem
from helpers import BRONZE_SCHEMA, USERS_SCHEMA, bronze_row


def _table(spark, path, rows):
    spark.createDataFrame(rows, BRONZE_SCHEMA).write.mode("overwrite").parquet(path)


def _status(spark, src, bk):
    return backup.verify_backup(spark, "t", "bronze", src, bk).first()


def test_create_skips_missing_source_and_existing_backup(spark, scratch_dir):
    src, root = f"{scratch_dir}/src", f"{scratch_dir}/backups"
    assert backup.create_backup(spark, "t", "bronze", src, root).status == "SKIPPED"
    _table(spark, src, [bronze_row(0, "E0", file="f1"), bronze_row(1, "E1", file="f2")])
    assert backup.create_backup(spark, "t", "bronze", src, root).status == "CREATED"
    assert backup.create_backup(spark, "t", "bronze", src, root).status == "SKIPPED"
    assert backup.backup_location(root, "bronze", "t").endswith("/bronze/t")


def test_verify_outcomes(spark, scratch_dir):
    src, root = f"{scratch_dir}/src", f"{scratch_dir}/backups"
    rows = [bronze_row(0, "E0", file="f1"), bronze_row(1, "E1", file="f2")]
    _table(spark, src, rows)
    backup.create_backup(spark, "t", "bronze", src, root)
    bk = backup.backup_location(root, "bronze", "t")
    r = _status(spark, src, bk)
    assert (r["status"], r["content_match"]) == ("OK", True)

    _table(spark, src, rows + [bronze_row(2, "E2", file="f2")])
    assert _status(spark, src, bk)["status"] == "ROWS_DIFFER"

    changed = [bronze_row(0, "E0", file="f1", price="11.00"), rows[1]]
    _table(spark, src, changed)
    r = _status(spark, src, bk)
    assert (r["status"], r["content_match"]) == ("OK", False)

    spark.createDataFrame(rows, BRONZE_SCHEMA).withColumn("extra", F.lit(1)).write.mode("overwrite").parquet(src)
    assert _status(spark, src, bk)["status"] == "SCHEMA_DIFFERS"
    spark.createDataFrame(rows[:1], BRONZE_SCHEMA).withColumn("extra", F.lit(1)).write.mode("overwrite").parquet(src)
    assert _status(spark, src, bk)["status"] == "BOTH_DIFFER"
    assert _status(spark, src, f"{scratch_dir}/none")["status"] == "SKIP"


def _files_by_partition(spark, path):
    import os

    local = path.replace("file:", "")
    return {d: sorted(os.listdir(os.path.join(local, d))) for d in os.listdir(local) if "=" in d}


def test_sync_rewrites_changed_files_only_and_is_idempotent(spark, scratch_dir):
    src, bk = f"{scratch_dir}/src", f"{scratch_dir}/bk"
    old = [bronze_row(0, "E0", file="keep"), bronze_row(0, "E1", file="stale"), bronze_row(0, "E2", file="edit")]
    backup.write_backup(spark.createDataFrame(old, BRONZE_SCHEMA).drop("campaign"), bk)
    before = _files_by_partition(spark, bk)
    new = [old[0], bronze_row(0, "E2", file="edit", qty="9"), bronze_row(0, "E3", file="new", campaign="c")]
    _table(spark, src, new)
    result = backup.sync_backup(spark, src, bk)
    assert result == {"action": "synced", "rewritten": 2, "removed": 1}
    got = backup.read_backup(spark, bk).select(*spark.read.parquet(src).columns)
    assert got.exceptAll(spark.read.parquet(src)).count() == 0 and got.count() == 3
    assert "campaign" in got.columns
    after = _files_by_partition(spark, bk)
    unchanged = [k for k in before if k in after and before[k] == after[k]]
    assert len(unchanged) == 1 and len(after) == 3
    assert backup.sync_backup(spark, src, bk)["rewritten"] == 0


def test_restore_replaces_table_or_fails_untouched(spark, scratch_dir):
    table, bk = f"{scratch_dir}/table", f"{scratch_dir}/bk"
    _table(spark, table, [bronze_row(0, "E0"), bronze_row(1, "E1")])
    assert backup.restore_table(spark, table, bk) == "FAIL"
    assert spark.read.parquet(table).count() == 2
    backup.write_backup(spark.createDataFrame([bronze_row(5, "E5")], BRONZE_SCHEMA), bk)
    assert backup.restore_table(spark, table, bk) == "OK"
    assert [r["event_id"] for r in spark.read.parquet(table).collect()] == ["E5"]
    assert backup.restore_epoch(spark, table) != "0"


def _commits(spark):
    rows = [("dim_users", 0, dt.datetime(2025, 5, 31), "CREATE", None),
            ("dim_users", 1, dt.datetime(2025, 6, 10), "WRITE", 2),
            ("dim_users", 1, dt.datetime(2025, 6, 10), "WRITE", 2)]
    return spark.createDataFrame(rows, "table_name string, version long, committed_at timestamp, operation string, num_rows long")


def test_version_lookups(spark):
    c = _commits(spark)
    with pytest.raises(ValueError):
        versions.require_version(c, "dim_users", 7)
    assert versions.resolve_version_at(c, "dim_users", "2025-06-05") == 0
    assert versions.resolve_version_at(c, "dim_users", "2025-06-10T00:00:00Z") == 1
    with pytest.raises(ValueError):
        versions.resolve_version_at(c, "dim_users", "2025-05-01")
    assert versions.table_history(c, "dim_users").count() == 2


def test_change_merge_is_idempotent(spark, scratch_dir):
    # made-up users for the test
    snaps = spark.createDataFrame(
        [(1, "U1", "A", "a@x", "1", "1.1.1.1"), (1, "U2", "B", "b@x", "2", "2.2.2.2"), (1, "U2", "B", "b@x", "2", "2.2.2.2"),
         (2, "U1", "A", "a2@x", "1", "1.1.1.1"), (2, "U3", "C", None, "3", "3.3.3.3")],
        "version long, " + USERS_SCHEMA,
    )
    feed = versions.change_feed(snaps, 1, 2)
    assert sorted(r["change_type"] for r in feed.collect()) == ["delete", "insert", "update_postimage", "update_preimage"]
    target = f"{scratch_dir}/dim"
    versions.snapshot_rows(snaps, 1).distinct().write.parquet(target)
    versions.apply_changes_in_place(spark, target, feed)
    once = spark.read.parquet(target)
    assert once.exceptAll(versions.snapshot_rows(snaps, 2).distinct()).count() == 0 and once.count() == 2
    versions.apply_changes_in_place(spark, target, feed)
    assert spark.read.parquet(target).count() == 2


def test_append_snapshot_adds_next_version(spark, scratch_dir):
    snaps, commits = f"{scratch_dir}/snaps", f"{scratch_dir}/commits"
    _commits(spark).write.parquet(commits)
    spark.createDataFrame([(0, "U1", "A", "a@x", "1", "1.1.1.1")], "version long, " + USERS_SCHEMA).write.partitionBy(
        "version").parquet(snaps)
    users = spark.createDataFrame([("U1", "A", "a@x", "1", "1.1.1.1"), ("U2", "B", None, None, None)], USERS_SCHEMA)
    assert versions.append_snapshot(spark, users, snaps, commits) == 2
    assert spark.read.parquet(snaps).filter("version = 2").count() == 2
    assert spark.read.parquet(snaps).filter("version = 0").count() == 1
    log = spark.read.parquet(commits).filter("version = 2").first()
    assert (log["operation"], log["num_rows"]) == ("WRITE", 2)


def test_refresh_registers_tables_with_properties(spark, sf0001, scratch_dir):
    from clickvault.plans.medallion import refresh
    from clickvault.sources.landing import stream_lines_table

    refresh(spark, scratch_dir, stream_lines_table(spark, f"{sf0001}/landing_lines.parquet"),
            spark.read.parquet(f"{sf0001}/dim_users.parquet"), register=True)
    props = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES gold_daily_user_metrics").collect()}
    assert props["quality"] == "gold" and props["layer"] == "analytics"
    assert spark.table("gold_daily_user_metrics").count() == spark.read.parquet(
        f"{scratch_dir}/gold/gold_daily_user_metrics").count()
    assert spark.table("silver_clickstream").count() > 0


def test_run_backups_creates_then_syncs_then_verifies(spark, scratch_dir):
    src, root = f"{scratch_dir}/src", f"{scratch_dir}/backups"
    _table(spark, src, [bronze_row(0, "E0", file="f1")])
    tables = {"t": ("bronze", src), "absent": ("silver", f"{scratch_dir}/nothing")}
    first = {r["table_name"]: r for r in backup.run_backups(spark, tables, root).collect()}
    assert first["t"]["action"] == "created" and first["t"]["status"] == "OK" and first["t"]["content_match"]
    assert first["absent"]["status"] == "SKIP"
    _table(spark, src, [bronze_row(0, "E0", file="f1"), bronze_row(1, "E1", file="f2")])
    second = {r["table_name"]: r for r in backup.run_backups(spark, tables, root).collect()}
    assert second["t"]["action"] == "synced" and second["t"]["status"] == "OK" and second["t"]["backup_rows"] == 2


def test_restore_all_skips_tables_without_backup(spark, scratch_dir):
    root = f"{scratch_dir}/backups"
    table_a, table_b = f"{scratch_dir}/a", f"{scratch_dir}/b"
    _table(spark, table_a, [bronze_row(0, "A0")])
    _table(spark, table_b, [bronze_row(0, "B0")])
    backup.create_backup(spark, "a", "bronze", table_a, root)
    _table(spark, table_a, [bronze_row(0, "A0"), bronze_row(1, "A1")])
    result = {s.table_name: s.status for s in backup.restore_all(
        spark, {"a": ("bronze", table_a), "b": ("silver", table_b)}, root)}
    assert result == {"a": "OK", "b": "SKIP"}
    assert spark.read.parquet(table_a).count() == 1 and spark.read.parquet(table_b).count() == 1


def test_json_export_replaces_target_contents(spark, sf0001, scratch_dir):
    from clickvault.plans.jobs import write_events_json

    target = f"{scratch_dir}/json"
    spark.createDataFrame([bronze_row(0, "OLD")], BRONZE_SCHEMA).write.json(target)
    back = write_events_json(spark, sf0001, target=target)
    bronze = spark.read.parquet(f"{sf0001}/bronze_events.parquet")
    assert back.count() == bronze.count() and back.filter(F.col("event_id") == "OLD").count() == 0
    assert back.exceptAll(bronze).count() == 0
    assert len([f for f in back.inputFiles()]) > 1 or bronze.rdd.getNumPartitions() == 1


def test_rollback_writes_only_on_request(spark, sf0001, scratch_dir):
    import os

    from clickvault.plans.jobs import rollback_timestamp, rollback_version

    target = f"{scratch_dir}/dim_users"
    rows = rollback_version(spark, sf0001, 1)
    assert rows.count() > 0 and not os.path.exists(target)
    rollback_version(spark, sf0001, 1, write_to=target)
    assert spark.read.parquet(target).count() == rows.count()
    with pytest.raises(ValueError):
        rollback_version(spark, sf0001, 99)
    with pytest.raises(ValueError):
        rollback_timestamp(spark, sf0001, "2020-01-01")


def test_copies_are_compared_without_shuffling_their_rows(spark, scratch_dir):
    path, moved = f"{scratch_dir}/t", f"{scratch_dir}/moved"
    spark.createDataFrame([("x", None, 1), ("x", None, 1)], "a string, b string, n int").write.parquet(path)
    spark.createDataFrame([(None, "x", 1), (None, "x", 1)], "a string, b string, n int").write.parquet(moved)
    same, other = spark.read.parquet(path), spark.read.parquet(moved)
    equal, different = backup._compare_copies([same, same, same]), backup._compare_copies([same, same, other])
    assert tuple(equal.first()) == (2, 2, 2, "OK")
    assert tuple(different.first()) == (2, 2, 2, "FAIL")
    assert not backup.verify_backup(spark, "t", "l", path, moved).first().content_match
    shuffles = re.findall(r"hashpartitioning\((.*?), \d+\)", equal._jdf.queryExecution().executedPlan().toString())
    assert shuffles and all(len(keys.split(", ")) == 2 for keys in shuffles)  # two hashes, not three columns


def test_a_backup_of_many_landing_files_has_few_folders(spark, scratch_dir):
    src, root = f"{scratch_dir}/src", f"{scratch_dir}/backups"
    rows = [bronze_row(k % 5, f"E{k}", file=f"f{k // 2}") for k in range(1000)]
    _table(spark, src, [*rows, rows[0]])
    backup.create_backup(spark, "t", "bronze", src, root)
    bk = backup.backup_location(root, "bronze", "t")
    created = _files_by_partition(spark, bk)
    assert len(created) <= backup.FOLDERS

    # One landing file changes, one goes; the others share folders with them and are not written again.
    changed = [r for r in [*rows, rows[0]] if r[12] != "f7"]
    changed[4] = (*changed[4][:7], "77.00", *changed[4][8:])
    _table(spark, src, changed)
    assert backup.sync_backup(spark, src, bk) == {"action": "synced", "rewritten": 1, "removed": 1}
    synced = _files_by_partition(spark, bk)
    (added,) = synced.keys() - created.keys()
    assert {k: v for k, v in synced.items() if k != added} == created
    assert spark.read.parquet(f"{bk}/{added}").count() == 2
    assert backup.verify_backup(spark, "t", "bronze", src, bk).first().content_match
    assert backup.sync_backup(spark, src, bk) == {"action": "synced", "rewritten": 0, "removed": 0}

    # A sync that stopped before it stored its digests leaves rows that do not count.
    backup.write_backup(spark.read.parquet(src).limit(5), bk, mode="append", run="-stopped")
    assert backup.verify_backup(spark, "t", "bronze", src, bk).first().content_match
    assert backup.restore_table(spark, f"{scratch_dir}/restored", bk) == "OK"
    assert spark.read.parquet(f"{scratch_dir}/restored").count() == len(changed)
