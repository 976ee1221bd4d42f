"""Backup and replication of a set of tables."""

from __future__ import annotations

from clickvault.operators.backup import prove_backups
from clickvault.streaming.replicate import ReplicationStreams


def _tables(spark, root):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "n int, s string")
    rows.write.parquet(f"{root}/first")
    rows.write.partitionBy("n").parquet(f"{root}/second")
    return {name: ("gold", f"{root}/{name}") for name in ("first", "missing", "second")}


def test_backups_of_a_set_are_proven_by_restoring_them(spark, scratch_dir):
    tables = _tables(spark, scratch_dir)
    for _ in range(2):
        found = prove_backups(spark, tables, f"{scratch_dir}/backups", f"{scratch_dir}/restored")
        assert sorted(map(tuple, found.collect())) == [
            ("first", "gold", 3, 3, 3, "OK"),
            ("missing", "gold", None, None, None, "SKIP"),
            ("second", "gold", 3, 3, 3, "OK"),
        ]


def test_replication_of_a_set_skips_missing_and_active_tables(spark, scratch_dir):
    tables = _tables(spark, scratch_dir)
    streams = ReplicationStreams(spark, f"{scratch_dir}/checkpoints")
    first = streams.start_set(tables, f"{scratch_dir}/replicas")
    second = streams.start_set(tables, f"{scratch_dir}/replicas")
    for query in streams.queries.values():
        query.processAllAvailable()
    report = sorted(map(tuple, streams.report(second).collect()))
    stopped = streams.stop()
    assert [s.status for s in first] == ["started", "no source", "started"]
    assert report == [
        ("first", "gold", "backup_stream_first", "already active", 3, 3),
        ("missing", "gold", "backup_stream_missing", "no source", None, None),
        ("second", "gold", "backup_stream_second", "already active", 3, 3),
    ]
    assert len(stopped) == 2 and not any(s.active for s in stopped)
