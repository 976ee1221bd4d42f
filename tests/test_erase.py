"""Erasing users: exact rows, untouched files, nothing left behind. All people are made up for the test."""

from __future__ import annotations

from collections import Counter

import helpers
from pyspark.sql import functions as F

from clickvault.operators.erase import erase_rows
from clickvault.plans import jobs, silver
from clickvault.plans.medallion import Environment
from clickvault.session import FileSystem, table_path


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_only_files_with_hits_are_rewritten(spark, scratch_dir):
    users = ["USR_1", "USR_2", "USR_420", " USR_42 ", None, "USR_3", "USR_42", "USR_4", "USR_42", "USR_42"]
    rows = [(k, u, k // 2) for k, u in enumerate(users)]
    df = spark.createDataFrame(rows, "n int, user_id string, part int")
    df.repartition(5, "part").write.partitionBy("part").parquet(scratch_dir)
    files = set(spark.read.parquet(scratch_dir).inputFiles())
    untouched = {f for f in files if any(f"part={k}/" in f for k in (0, 1, 2))}
    before = {f: FileSystem(spark).modified_at(f) for f in untouched}
    done = erase_rows(spark, scratch_dir, F.col("user_id") == "USR_42")
    assert (done.rows_before, done.rows_matched, done.files_rewritten) == (10, 3, 2)
    left = spark.read.parquet(scratch_dir)
    assert rows_of(left) == Counter(r for r in rows if r[1] != "USR_42")
    assert set(left.inputFiles()) == files  # the file that lost all its rows is there, empty
    assert {f: FileSystem(spark).modified_at(f) for f in untouched} == before
    again = erase_rows(spark, scratch_dir, F.col("user_id") == "USR_42")
    assert (again.rows_before, again.rows_matched, again.files_rewritten) == (7, 0, 0)


def test_users_vanish_from_every_table_and_layer(spark, scratch_dir):
    person = ("Ann Example", "ann@example.test", "1111-2222-3333-4444", "10.0.0.1")
    events = [helpers.bronze_row(k, f"E{k}", user=u) for k, u in enumerate(["USR_1", "USR_42", "USR_1000", "USR_420"])]
    bronze = helpers.bronze(spark, [*events, events[1]])
    users = helpers.users(spark, [(f"USR_{k}", *person) for k in (1, 42, 420)])
    lines = spark.createDataFrame(
        [(1, '{"user_id": "USR_42"}'), (2, '{"user_id": "USR_420"}'), (3, '{broken "USR_1000"'), (4, None)], "line_id int, line string"
    )
    tables = {
        "bronze_events": bronze, "bronze_mirror": bronze.drop("campaign"), "dim_users": users,
        "user_snapshots": users.withColumn("version", F.lit(0)), "landing_lines": lines, "landing_arrivals": lines.limit(0),
    }
    for name, table in tables.items():
        table.write.parquet(table_path(scratch_dir, name))
    layers = f"{scratch_dir}/layers"
    jobs.replace_layers(spark, silver.silver_candidates(bronze, users), layers)
    counts = {r.table_name: tuple(r)[1:] for r in jobs.erase_users(spark, scratch_dir, layers).collect()}
    assert counts == {
        "bronze_events": (5, 3, 2), "bronze_mirror": (5, 3, 2), "dim_users": (3, 1, 2), "user_snapshots": (3, 1, 2),
        "landing_lines": (4, 2, 2), "landing_arrivals": (0, 0, 0),
    }
    env = Environment(layers)
    for path in (env.silver, env.gold_user_day):
        assert {r.user_id for r in spark.read.parquet(path).collect()} == {"USR_1", "USR_420"}
        (kept_copy,) = [d for d in FileSystem(spark).list_dirs(path.rsplit("/", 1)[0]) if d.startswith(path.rsplit("/", 1)[1] + ".replaced")]
        assert {r.user_id for r in spark.read.parquet(f"{path.rsplit('/', 1)[0]}/{kept_copy}").collect()} == {"USR_1", "USR_420"}
    again = jobs.erase_users(spark, scratch_dir, layers, [*jobs.ERASED_USERS, "USR_42"])
    assert {r.rows_erased for r in again.collect()} == {0}


def test_rows_of_large_files_keep_their_order(spark, scratch_dir):
    spark.range(300_000).selectExpr("id", "id % 1000 AS user").repartitionByRange(3, "id").sortWithinPartitions("id").write.parquet(scratch_dir)
    files = set(spark.read.parquet(scratch_dir).inputFiles())
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert erase_rows(spark, scratch_dir, F.col("user") == 7).files_rewritten == 3
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "64k"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    left = spark.read.parquet(scratch_dir)
    assert set(left.inputFiles()) == files and left.count() == 299_700
    for file in files:
        ids = [r.id for r in spark.read.parquet(file).coalesce(1).collect()]
        assert ids == sorted(ids)
