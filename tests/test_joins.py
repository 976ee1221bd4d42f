"""The salted join equals the plain equi-join, with hot, cold, unknown and NULL keys."""

from __future__ import annotations

import pytest

from clickvault.operators.joins import ROWS_PER_TASK, hot_keys, salted_join


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_equals_plain_join(spark, how):
    facts = spark.createDataFrame(
        [("hot", i) for i in range(500)] + [("cold", i) for i in range(3)] + [(None, i) for i in range(40)]
        + [("unknown", 1), ("hot", 1), ("hot", 1)],
        "k string, v long",
    )
    dim = spark.createDataFrame([("hot", "H"), ("cold", "C"), ("other", "O")], "k string, attr string")
    got = salted_join(facts, dim, "k", how, rows_per_task=7, null_salts=4)
    want = facts.join(dim, "k", how)
    assert sorted(got.select("k", "v", "attr").collect(), key=str) == sorted(want.select("k", "v", "attr").collect(), key=str)


def test_hot_keys_are_bounded_by_rows_per_task(spark):
    keys = spark.createDataFrame([("a",)] * 30 + [("b",)] * 10 + [("c",)] * 3 + [(None,)] * 50, "k string")
    got = {r["k"]: r["_salts"] for r in hot_keys(keys, "k", 9).collect()}
    assert got == {"a": 4, "b": 2}


def test_a_key_with_a_million_rows_goes_to_several_tasks(spark):
    keys = spark.range(1_000_000).selectExpr("'a' AS k")
    assert hot_keys(keys, "k", ROWS_PER_TASK).first()["_salts"] >= 4


def test_salted_join_on_two_keys(spark):
    facts = spark.createDataFrame([("a", 1, i) for i in range(50)] + [("a", 2, 0), (None, 1, 0)], "k string, v int, i int")
    dim = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("a", 2, "z")], "k string, v int, attr string")
    got = salted_join(facts, dim, ["k", "v"], "left", rows_per_task=4)
    want = facts.join(dim, ["k", "v"], "left")
    assert sorted(got.select("k", "v", "i", "attr").collect(), key=str) == sorted(
        want.select("k", "v", "i", "attr").collect(), key=str)


def test_components_of_a_long_chain(spark):
    from clickvault.operators.graph import connected_components

    edges = spark.createDataFrame([(f"u{i:03d}", f"a{i}") for i in range(60)] + [(f"u{i + 1:03d}", f"a{i}") for i in range(60)]
                                  + [("v1", "b"), ("v2", "b")], "node string, attr string")
    labels = {r["node"]: r["label"] for r in connected_components(edges, max_rounds=20, rows_per_task=3).collect()}
    assert set(labels[f"u{i:03d}"] for i in range(61)) == {"u000"}
    assert labels["v2"] == "v1"


def test_gap_sessions_break_only_beyond_the_gap(spark):
    import datetime as dt

    from clickvault.operators.sessions import gap_sessions

    t = dt.datetime(2025, 6, 1, 10, 0)
    m = dt.timedelta(minutes=1)
    rows = [("u", "s1", t), ("u", "s1", t), ("u", "s2", t + 30 * m), ("u", "s2", t + 60 * m + dt.timedelta(microseconds=1)),
            ("u", "s3", t + 89 * m), ("v", "x", t + 29 * m), ("v", "x", t + 31 * m), ("w", None, t)]
    df = spark.createDataFrame(rows, "user_id string, session_id string, event_timestamp timestamp")
    got = sorted((r["user_id"], r["session_start"], r["events"], r["provided_sessions"])
                 for r in gap_sessions(df).collect())
    assert got == [("u", t, 3, 2), ("u", t + 60 * m + dt.timedelta(microseconds=1), 2, 2),
                   ("v", t + 29 * m, 2, 1), ("w", t, 1, 0)]


def test_pairs_from_split_baskets_equal_plain_pairs(spark):
    import itertools
    from collections import Counter

    from clickvault.operators.pairs import co_occurring_pairs

    baskets = {"big1": [f"p{i:02d}" for i in range(40)], "big2": [f"p{i:02d}" for i in range(10, 50)],
               "small": ["p01", "p02", "p45"], "one": ["p99"], "dup": ["p01", "p01", "p02"]}
    rows = [(b, i) for b, items in baskets.items() for i in items] + [(None, "p01"), ("x", None)]
    df = spark.createDataFrame(rows, "basket string, item string")
    want = Counter()
    for items in baskets.values():
        for p in itertools.combinations(sorted(set(items)), 2):
            want[p] += 1
    want = {p: n for p, n in want.items() if n >= 2}
    for block_size in (3, 2000):
        got = {(r["item_a"], r["item_b"]): r["baskets"] for r in co_occurring_pairs(df, "basket", "item", 2, block_size).collect()}
        assert got == want
