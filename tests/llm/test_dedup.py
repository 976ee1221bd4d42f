"""Exact, line and near deduplication against SQL and brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest
import xxhash
from rows import ODD_TEXTS, documents, multiset

from clickvault.llm import exact_dedup, line_dedup, queries, simhash
from clickvault.llm.components import components


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_copies, exact_dedup.EXACT_DEDUP_SQL),
        (queries.documents_without_repeated_lines, line_dedup.LINE_DEDUP_SQL),
    ],
)
def test_queries_match_sql(spark, sf001, query, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    found = con.execute(sql)
    columns = [c[0] for c in found.description]
    assert multiset(query(spark, sf001), *columns) == Counter(found.fetchall())


def test_first_of_equal_texts_stays_once(spark):
    docs = documents(spark, ["b  c", "a", "b c", "b\nc", None, "", " "], extra=True)
    marks = exact_dedup.mark_copies(docs)
    assert multiset(marks.where("kept"), "keep_id", "group_size") == Counter(
        {(1, 3): 1, (2, 1): 1, (5, 2): 1, (7, 2): 1, (None, 2): 0} | {(None, 1): 1}
    )
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter([1, 2, 5, 7, None])


def test_heavy_and_ordinary_copies_agree(spark, monkeypatch):
    docs = documents(spark, [f"text {k % 7}" if k % 3 else "the heavy one" for k in range(300)])
    want = multiset(exact_dedup.mark_copies(docs), "doc_id", "keep_id", "group_size", "kept")
    monkeypatch.setattr(exact_dedup, "HEAVY", 1)
    assert multiset(exact_dedup.mark_copies(docs), "doc_id", "keep_id", "group_size", "kept") == want


def test_lines_in_enough_documents_go(spark):
    docs = documents(spark, [f" Menu\t\nown {k}\n\nmenu\nmenu" for k in range(3)] + ["MENÜ\nmenu", None], extra=True, repeat=False)
    kept = line_dedup.drop_repeated_lines(docs, min_documents=4)
    assert sorted(map(tuple, kept.select("doc_id", "text", "n_lines", "n_dropped").collect())) == [
        (1, "own 0\n", 5, 3), (2, "own 1\n", 5, 3), (3, "own 2\n", 5, 3), (4, "MENÜ", 2, 1), (5, "", 1, 0),
    ]
    assert kept.select("lines").distinct().collect() == docs.select("lines").distinct().collect()


def brute_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + n]) for k in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(monkeypatch):
    texts = [*ODD_TEXTS, "a b", "A b c d e f g h i j"]
    want = list(map(brute_fingerprint, texts))
    assert list(map(simhash.fingerprint, texts)) == want
    monkeypatch.setattr(simhash, "_BLOCK", 4)
    assert list(map(simhash.fingerprint, texts)) == want


def test_all_close_fingerprints_are_linked(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**64, 60, np.uint64)
    near = [c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, k, replace=False))) for c in centres for k in range(6)]
    values = np.unique(np.array([*near, 0, 1, 2**64 - 1], np.uint64))
    want = {
        (min(a, b), max(a, b))
        for a, b in combinations(values.view(np.int64).tolist(), 2)
        if ((a ^ b) & (2**64 - 1)).bit_count() <= 3
    }
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    assert set(multiset(simhash.linked_fingerprints(table), "a", "b")) == want


def test_components_of_paths_stars_and_rings(spark):
    path = [(k, k + 1) for k in range(100, 140)]
    star = [(500, k) for k in range(501, 540)]
    ring = [(900 + k, 900 + (k + 7) % 20) for k in range(20)]
    found = components(spark.createDataFrame([*path, *star, *ring, (7, 7)], "a long, b long"))
    want = {k: 100 for k in range(101, 141)} | {k: 500 for k in range(501, 540)} | {k: 900 for k in range(901, 920)}
    assert dict(map(tuple, found.collect())) == want


def test_one_of_each_near_group_stays(spark):
    text = " ".join(f"w{k * k % 97}" for k in range(400))
    docs = documents(spark, ["other words altogether here", text, text.upper(), text + " end", None, ""], extra=True, repeat=False)
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert groups[3] == 2 and groups[6] == 5 and groups[1] == 1
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(groups.values())


@pytest.mark.parametrize("operator", [exact_dedup.drop_copies, line_dedup.drop_repeated_lines, simhash.drop_near_duplicates])
def test_empty_tables(spark, operator):
    assert operator(documents(spark).limit(0)).count() == 0
