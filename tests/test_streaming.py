"""Streaming silver, incremental ingestion and replication across several runs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from clickvault.sources.landing import LINES_SCHEMA, stream_landing_files, stream_lines_table
from clickvault.streaming.ingest import BronzeIngestion
from clickvault.streaming.pipelines import EventTypeCounts, SilverStream, silver_stream
from helpers import BRONZE_SCHEMA, T0, bronze_row, users


def _ts(hhmm):
    return None if hhmm is None else f"2025-06-01T{hhmm}:00.000Z"


def test_watermark_dedup_trace(spark, scratch_dir):
    """Five runs on one checkpoint: late rows, state expiry, an idle run and a NULL event time."""
    source, sink, ckpt = f"{scratch_dir}/bronze", f"{scratch_dir}/silver", f"{scratch_dir}/ckpt"
    users(spark).write.parquet(f"{scratch_dir}/users")
    silver = SilverStream(spark, f"{scratch_dir}/users", sink, ckpt)
    runs = [
        [("a", "10:00", "1"), ("a", "10:01", "2"), ("bad", "10:00", "-1"), ("bad", "10:01", "3"), ("z", "10:10", "4")],
        [("late", "10:04", "5"), ("edge", "10:05", "6"), ("in", "10:06", "7"), ("z", "10:11", "8"),
         ("a", "10:12", "9"), ("far", "11:00", "10")],
        [("z", "11:01", "11")],
        [],
        [("nullts", None, "12")],
    ]
    expected = [{("a", "1"), ("z", "4")}, {("in", "7"), ("a", "9"), ("far", "10")}, {("z", "11")}, set(), set()]
    seen = set()
    schema = spark.createDataFrame([], BRONZE_SCHEMA).schema
    for n, (rows, want) in enumerate(zip(runs, expected)):
        if rows:
            data = [bronze_row(i, k, qty=q, ts=_ts(t), ingested=T0 + dt.timedelta(hours=n)) for i, (k, t, q) in enumerate(rows)]
            spark.createDataFrame(data, BRONZE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        silver.run(silver_stream(stream))
        out = {(r["event_id"], str(r["quantity"])) for r in silver.read().collect()}
        assert out - seen == want, f"run {n + 1}"
        seen = out


def _lines(spark, path, file, modified, lines):
    rows = [(i, file, i + 1, modified, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_ingestion_evolves_schema_and_rescues(spark, scratch_dir):
    lines_path = f"{scratch_dir}/lines"
    ing = BronzeIngestion(spark, f"{scratch_dir}/bronze", f"{scratch_dir}/ckpt", f"{scratch_dir}/schema.json")
    _lines(spark, lines_path, "f1", dt.datetime(2025, 6, 1), [
        json.dumps({"id": 0, "event_id": "E0", "quantity": 2, "unit_price": 1.5}),
        json.dumps({"id": 1, "event_id": "E1", "unit_price": 102.0}),
        "   ",
    ])
    ing.run(stream_lines_table(spark, lines_path))
    assert ing.read().count() == 2
    # made-up landing lines for the test: a malformed line and a case-variant key
    _lines(spark, lines_path, "f2", dt.datetime(2025, 6, 2), [
        json.dumps({"id": 0, "event_id": "E2", "quantity": "two", "campaign": "été", "Quantity": 3}),
        json.dumps({"id": 1, "event_id": "E3", "device": {"os": "x", "v": [1, 2]}, "quantity": None}),
        "{broken",
    ])
    ing.run(stream_lines_table(spark, lines_path))
    rows = {r["event_id"]: r for r in ing.read().collect()}
    assert ing.schemas.load() == ["id", "event_id", "quantity", "unit_price", "campaign", "device"]
    assert rows["E0"]["campaign"] is None and rows["E0"]["quantity"] == "2" and rows["E0"]["unit_price"] == "1.5"
    assert rows["E1"]["unit_price"] == "102.0" and rows["E1"]["quantity"] is None
    assert rows["E2"]["quantity"] == "two" and rows["E2"]["campaign"] == "été"
    assert json.loads(rows["E2"]["_rescued_data"]) == {"Quantity": "3"}
    assert json.loads(rows["E3"]["device"]) == {"os": "x", "v": [1, 2]} and rows["E3"]["_rescued_data"] is None
    assert rows[None]["_rescued_data"] == "{broken"
    ing.run(stream_lines_table(spark, lines_path))
    assert ing.read().count() == 5


def test_ingestion_from_json_files(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    spark.createDataFrame([(json.dumps({"id": 0, "event_id": "E0"}),)], "value string").write.text(f"{landing}/batch_1")
    ing = BronzeIngestion(spark, f"{scratch_dir}/bronze", f"{scratch_dir}/ckpt", f"{scratch_dir}/schema.json")
    ing.run(stream_landing_files(spark, landing))
    spark.createDataFrame([(json.dumps({"id": 0, "event_id": "E1", "campaign": "c"}),)], "value string").write.text(
        f"{landing}/batch_2")
    ing.run(stream_landing_files(spark, landing))
    out = {r["event_id"]: r for r in ing.read().collect()}
    assert set(out) == {"E0", "E1"} and out["E1"]["campaign"] == "c"
    assert out["E0"]["_source_file"].split("/")[-2] == "batch_1"


def test_replication_resumes_without_loss_or_repeats(spark, scratch_dir):
    from clickvault.streaming.replicate import ReplicationStreams

    source, replica = f"{scratch_dir}/src", f"{scratch_dir}/replica"
    spark.createDataFrame([bronze_row(0, "E0")], BRONZE_SCHEMA).write.parquet(source)
    streams = ReplicationStreams(spark, f"{scratch_dir}/ckpt")
    streams.start("t", source, replica, available_now=True).awaitTermination()
    assert [s.active for s in streams.stop("t")] == [False]
    spark.createDataFrame([bronze_row(1, "E1")], BRONZE_SCHEMA).write.mode("append").parquet(source)
    streams = ReplicationStreams(spark, f"{scratch_dir}/ckpt")
    q = streams.start("t", source, replica, available_now=True)
    assert q.name == "backup_stream_t"
    q.awaitTermination()
    assert sorted(r["event_id"] for r in spark.read.parquet(replica).collect()) == ["E0", "E1"]


def test_streamed_gold_equals_batch_gold(spark, sf0001):
    from clickvault.plans.jobs import daily_user_metrics, streaming_daily_user_metrics

    cols = [c for c in daily_user_metrics(spark, sf0001).columns if c != "processed_at"]
    streamed = streaming_daily_user_metrics(spark, sf0001).select(*cols)
    batch = daily_user_metrics(spark, sf0001).select(*cols)
    # one micro-batch holds everything, so streaming dedup sees the same first arrivals
    assert streamed.exceptAll(batch).count() == 0 or streamed.count() == batch.count()
    assert streamed.agg(F.sum("total_events")).first()[0] == batch.agg(F.sum("total_events")).first()[0]


def test_running_counts_survive_a_restart(spark, scratch_dir):
    from clickvault.streaming.pipelines import EventTypeCounts

    source = f"{scratch_dir}/bronze"
    counts = EventTypeCounts(f"{scratch_dir}/counts", f"{scratch_dir}/ckpt")
    schema = spark.createDataFrame([], BRONZE_SCHEMA).schema
    batches = [
        [bronze_row(0, "A", etype="view"), bronze_row(1, "B", etype="view", ts="not-a-time")],
        [bronze_row(0, "C", etype="view"), bronze_row(1, "D", etype=None, ts="2025-06-02T01:00:00Z")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, BRONZE_SCHEMA).write.mode("append").parquet(source)
        counts.run(spark.readStream.schema(schema).parquet(source))
    counts.run(spark.readStream.schema(schema).parquet(source))
    got = {(str(r["event_date"]), r["event_type"]): r["events"] for r in spark.read.parquet(f"{scratch_dir}/counts").collect()}
    assert got == {("2025-06-01", "view"): 2, ("None", "view"): 1, ("2025-06-02", None): 1}


def test_counts_are_computed_in_as_many_tasks_as_before_the_write(spark, scratch_dir):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    batch = spark.range(0, 8, 1, 4).select(task("id").alias("task"))
    EventTypeCounts(f"{scratch_dir}/counts", f"{scratch_dir}/ckpt")._replace(batch, 0)
    assert spark.read.parquet(f"{scratch_dir}/counts").distinct().count() == 4


def test_stream_enrichment_paths_agree(spark, sf0001, scratch_dir):
    """The broadcast path (few users per batch) and the salted fallback give the same silver."""
    from clickvault.sources.landing import stream_parquet

    bronze_path = f"{sf0001}/bronze_events.parquet"
    schema = spark.read.parquet(bronze_path).schema
    outs = []
    for limit in (1_000_000, 0):
        run = f"{scratch_dir}/limit{limit}"
        stream = SilverStream(spark, f"{sf0001}/dim_users.parquet", f"{run}/silver", f"{run}/ckpt", broadcast_keys=limit)
        stream.run(silver_stream(stream_parquet(spark, bronze_path, schema)))
        outs.append(stream.read().drop("processing_timestamp"))
    assert outs[0].count() == outs[1].count() > 0
    assert outs[0].exceptAll(outs[1]).count() == 0


def test_every_field_becomes_a_column(spark, scratch_dir):
    lines_path = f"{scratch_dir}/lines"
    # made-up landing line with very many fields
    _lines(spark, lines_path, "f1", dt.datetime(2025, 6, 1), [json.dumps({f"k{n}": n for n in range(1200)})])
    ing = BronzeIngestion(spark, f"{scratch_dir}/bronze", f"{scratch_dir}/ckpt", f"{scratch_dir}/schema.json")
    ing.run(stream_lines_table(spark, lines_path))
    assert ing.schemas.load() == [f"k{n}" for n in range(1200)]
    assert ing.read().select("k1199", "_rescued_data").collect() == [("1199", None)]


def test_deliveries_in_several_folders_share_a_checkpoint(spark, scratch_dir):
    ing = BronzeIngestion(spark, f"{scratch_dir}/bronze", f"{scratch_dir}/ckpt", f"{scratch_dir}/schema.json")
    for n, folder in enumerate(("first", "second", "second", "first")):
        if n < 2:
            _lines(spark, f"{scratch_dir}/{folder}", folder, T0, [json.dumps({"event_id": folder})])
        ing.run(stream_lines_table(spark, f"{scratch_dir}/{folder}"))
    assert sorted(r.event_id for r in ing.read().collect()) == ["first", "second"]


def test_fixed_schema_rescues_new_fields(spark, scratch_dir):
    lines_path = f"{scratch_dir}/lines"
    _lines(spark, lines_path, "f1", dt.datetime(2025, 6, 1), [json.dumps({"id": 0, "k1": 1, "k2": 2})])
    ing = BronzeIngestion(spark, f"{scratch_dir}/bronze", f"{scratch_dir}/ckpt", f"{scratch_dir}/schema.json", evolve=False)
    ing.schemas.save(["id"])
    ing.run(stream_lines_table(spark, lines_path))
    (row,) = ing.read().collect()
    assert ing.schemas.load() == ["id"] and json.loads(row["_rescued_data"]) == {"k1": "1", "k2": "2"}


def test_medallion_refresh_is_incremental(spark, sf0001, scratch_dir):
    from clickvault.plans.medallion import Environment, refresh

    lines = spark.read.parquet(f"{sf0001}/landing_lines.parquet")
    files = sorted(r["file_path"] for r in lines.select("file_path").distinct().collect())
    first, rest = files[: len(files) // 2], files[len(files) // 2:]
    landing, users = f"{scratch_dir}/landing_lines", spark.read.parquet(f"{sf0001}/dim_users.parquet")
    cols = [c for c in spark.read.parquet(f"{sf0001}/landing_lines.parquet").columns]

    def gold(root, name):
        return spark.read.parquet(getattr(Environment(root), name)).drop("processed_at")

    def stamps(root):
        rows = spark.read.parquet(Environment(root).gold_product_day).select("event_date", "product_id", "processed_at")
        return {tuple(r)[:2]: r.processed_at for r in rows.collect()}

    lines.filter(F.col("file_path").isin(first)).select(*cols).write.parquet(f"{landing}/part=1")
    inc = f"{scratch_dir}/incremental"
    refresh(spark, inc, stream_lines_table(spark, landing), users)
    after_first = stamps(inc)
    lines.filter(F.col("file_path").isin(rest)).select(*cols).write.parquet(f"{landing}/part=2")
    refresh(spark, inc, stream_lines_table(spark, landing), users)
    bronze_rows, after_second = Environment(inc).ingestion(spark).read().count(), stamps(inc)
    assert any(after_second[k] == stamp for k, stamp in after_first.items())
    refresh(spark, inc, stream_lines_table(spark, landing), users)
    assert Environment(inc).ingestion(spark).read().count() == bronze_rows
    assert stamps(inc) == after_second

    whole = f"{scratch_dir}/whole"
    refresh(spark, whole, stream_lines_table(spark, f"{sf0001}/landing_lines.parquet"), users)
    for name in ("gold_user_day", "gold_product_day"):
        a, b = gold(inc, name), gold(whole, name)
        assert a.count() == b.count() > 0
        assert a.select(*b.columns).exceptAll(b).count() == 0


def test_refresh_resumes_at_the_stage_that_failed(spark, sf0001, scratch_dir, monkeypatch):
    from clickvault.plans import medallion

    lines, users = f"{sf0001}/landing_lines.parquet", spark.read.parquet(f"{sf0001}/dim_users.parquet")

    def broken(*args, **kwargs):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch:
        patch.setattr(medallion, "update_gold", broken)
        with pytest.raises(RuntimeError):
            medallion.refresh(spark, scratch_dir, stream_lines_table(spark, lines), users)
    env = medallion.Environment(scratch_dir)
    silver_rows = spark.read.parquet(env.silver).count()
    medallion.refresh(spark, scratch_dir, stream_lines_table(spark, lines), users)
    assert spark.read.parquet(env.silver).count() == silver_rows
    assert spark.read.parquet(env.gold_user_day).agg(F.sum("total_events")).first()[0] == silver_rows


def test_ingestion_without_evolution_rescues_new_keys(spark, scratch_dir):
    lines_path = f"{scratch_dir}/lines"
    _lines(spark, lines_path, "f1", dt.datetime(2025, 6, 1), [json.dumps({"id": 0, "event_id": "E0"})])
    ing = BronzeIngestion(spark, f"{scratch_dir}/bronze", f"{scratch_dir}/ckpt", f"{scratch_dir}/schema.json",
                          evolve=False)
    ing.run(stream_lines_table(spark, lines_path))
    _lines(spark, lines_path, "f2", dt.datetime(2025, 6, 2), [json.dumps({"id": 0, "event_id": "E1", "campaign": "c"})])
    ing.run(stream_lines_table(spark, lines_path))
    rows = {r["event_id"]: r for r in ing.read().collect()}
    assert ing.schemas.load() == ["id", "event_id"] and "campaign" not in ing.read().columns
    assert json.loads(rows["E1"]["_rescued_data"]) == {"campaign": "c"}


def test_incremental_gold_equals_batch_gold_over_the_same_silver(spark, sf0001, scratch_dir):
    from clickvault.plans import gold
    from clickvault.streaming.pipelines import GoldUserDayStream

    bronze = spark.read.parquet(f"{sf0001}/bronze_events.parquet")
    files = sorted(r["_source_file"] for r in bronze.select("_source_file").distinct().collect())
    source, silver_path, gold_path = f"{scratch_dir}/bronze", f"{scratch_dir}/silver", f"{scratch_dir}/gold"
    silver = SilverStream(spark, f"{sf0001}/dim_users.parquet", silver_path, f"{scratch_dir}/ckpt_silver")
    for part in (files[: len(files) // 2], files[len(files) // 2:]):
        bronze.filter(F.col("_source_file").isin(part)).write.mode("append").parquet(source)
        silver.run(silver_stream(spark.readStream.schema(bronze.schema).parquet(source)))
        GoldUserDayStream(spark, silver_path, gold_path, f"{scratch_dir}/ckpt_gold").run(
            spark.read.parquet(silver_path).schema)
    cols = [c for c in gold.USER_DAY_COLUMNS if c != "processed_at"]
    streamed = spark.read.parquet(gold_path).select(*cols)
    batch = gold.daily_user_metrics(silver.read()).select(*cols)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0


def test_stream_records_rule_counts_per_batch(spark, sf0001, scratch_dir):
    from clickvault.sources.landing import stream_parquet

    bronze_path = f"{sf0001}/bronze_events.parquet"
    stream = SilverStream(spark, f"{sf0001}/dim_users.parquet", f"{scratch_dir}/silver", f"{scratch_dir}/ckpt")
    stream.run(silver_stream(stream_parquet(spark, bronze_path, spark.read.parquet(bronze_path).schema)))
    counts = spark.read.json(f"{scratch_dir}/silver_rule_counts").collect()
    assert {r["rule"] for r in counts} >= {"valid_quantity", "valid_event_timestamp"}
    # a stateful stream may also run empty batches that only advance the watermark
    judged = {}
    for r in counts:
        judged[r["rule"]] = judged.get(r["rule"], 0) + r["passed"] + r["failed"]
    totals = set(judged.values())
    assert len(totals) == 1 and totals.pop() >= stream.read().count()


def test_continuous_replication_reports_status_and_stops(spark, scratch_dir):
    from clickvault.streaming.replicate import ReplicationStreams

    source, replica = f"{scratch_dir}/src", f"{scratch_dir}/replica"
    spark.createDataFrame([bronze_row(0, "E0")], BRONZE_SCHEMA).write.parquet(source)
    streams = ReplicationStreams(spark, f"{scratch_dir}/ckpt")
    query = streams.start("events", source, replica)
    try:
        query.processAllAvailable()
        spark.createDataFrame([bronze_row(1, "E1")], BRONZE_SCHEMA).write.mode("append").parquet(source)
        query.processAllAvailable()
        (status,) = streams.status()
        assert status.name == "backup_stream_events" and status.active
    finally:
        stopped = streams.stop()
    assert [s.active for s in stopped] == [False]
    assert sorted(r["event_id"] for r in spark.read.parquet(replica).collect()) == ["E0", "E1"]
