"""The ledger of seen ids: exact answers, few opened buckets, repeatable steps."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickvault.operators import ledger
from clickvault.operators.ledger import SeenIds


def ids(spark, first, last, prefix="event-"):
    return spark.range(first, last).select(F.concat(F.lit(prefix), F.col("id")).alias("event_id"))


def answers(seen, asked, until):
    return {r.event_id for r in seen.known(asked, until).collect()}


def test_known_ids_are_exactly_those_of_earlier_batches(spark, scratch_dir):
    seen = SeenIds(spark, scratch_dir)
    assert answers(seen, ids(spark, 0, 5), -1) == set()
    seen.add(ids(spark, 0, 3000).unionByName(spark.sql("SELECT CAST(NULL AS STRING) AS event_id UNION ALL SELECT ''")), 0, 2)
    seen.add(ids(spark, 3000, 3100), 3, 3)
    asked = ids(spark, 2990, 3200).unionByName(spark.sql("SELECT CAST(NULL AS STRING) AS event_id UNION ALL SELECT ''"))
    assert answers(seen, asked, 3) == {f"event-{k}" for k in range(2990, 3100)} | {""}
    assert answers(seen, asked, 2) == {f"event-{k}" for k in range(2990, 3000)} | {""}


def test_new_ids_open_few_buckets(spark, scratch_dir):
    seen = SeenIds(spark, scratch_dir)
    seen.add(ids(spark, 0, 100_000), 0, 0)

    def opened(asked):
        return sum(len(buckets) for _, buckets in seen.buckets_to_open(asked.toDF("key"), 0))

    assert opened(ids(spark, 0, 100, "new-")) <= 10
    assert 1 <= opened(ids(spark, 7, 8)) <= 1
    files = seen.known(ids(spark, 7, 8), 0).inputFiles()
    assert len({f.split("bucket=")[1].split("/")[0] for f in files if "bucket=" in f}) <= 1


def test_a_repeated_step_replaces_its_part_and_many_parts_are_merged(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ledger, "MAX_PARTS", 3)
    seen = SeenIds(spark, scratch_dir)
    for batch in (0, 1, 1, 2):
        seen.add(ids(spark, 10 * batch, 10 * batch + 10), batch, batch)
    assert seen.parts.covering(2) == [(0, 0), (1, 1), (2, 2)]
    seen.merge(2)
    assert seen.parts.covering(2) == [(0, 2)]
    seen.add(ids(spark, 30, 40), 3, 3)
    assert seen.parts.covering(3) == [(0, 2), (3, 3)]
    assert answers(seen, ids(spark, 25, 45), 3) == {f"event-{k}" for k in range(25, 40)}
