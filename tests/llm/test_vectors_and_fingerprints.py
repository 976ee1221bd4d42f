"""Whitening against numpy's eigenvectors, fingerprints against exact shingle sets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import ODD_TEXTS, documents

from clickvault.llm import fingerprints, whitening
from clickvault.llm.fingerprints import SIZE

VECTORS = "vec_id long, embedding array<float>, x string, p string"


def whitened(spark, vectors, **options):
    rows = [(k, v, "x", "p") for k, v in enumerate(vectors)]
    return whitening.whiten(spark.createDataFrame(rows, VECTORS), **options).collect()


def test_whitening_matches_numpy(spark):
    draw = np.random.default_rng(3)
    # Nearly dependent components: their Gram matrix alone would lose the small ones.
    basis = draw.normal(size=(6, 6)) * [300, 80, 20, 5, 1, 0.3]
    vectors = (draw.normal(size=(400, 6)) @ basis.T).astype(np.float32).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, vectors[7], vectors[7]]
    rows = whitened(spark, vectors + odd, components=6)
    x = np.floor(256 * np.array(vectors, float)).astype(np.int64)
    n, centred = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(rows) == 6 * (n + 2) and {r.n for r in rows} == {n}
    assert max(r.identity_error for r in rows) < 1e-9
    every = np.vstack([x, x[7], x[7]])
    ids = [*range(n), n + 4, n + 5]
    for component in range(1, 7):
        own = {r.vec_id: r for r in rows if r.component == component}
        got = np.array([own[k].whitened for k in ids])
        want = (every - x.mean(axis=0)) @ directions[:, -component] / np.sqrt(values[-component])
        assert np.allclose(got, want * np.sign(got[0] * want[0]), atol=1e-6)
        assert np.isclose(own[0].explained, values[-component] / values.sum(), rtol=1e-8)
        assert [own[k].deviation for k in ids] == ((n * every - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_directions_without_variance_are_left_out(spark):
    flat = [[float(k), 2.0 * k, 5.0] for k in range(20)] + [[1.0]]
    rows = whitened(spark, flat)
    assert {r.component for r in rows} == {1, 2} and len(rows) == 2 * 21
    assert max(r.identity_error for r in rows) < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_too_few_vectors_give_no_rows(spark, vectors):
    assert whitened(spark, vectors) == []


def test_large_deviations_are_exact_or_null():
    model = whitening.Whitening(10**6, np.array([0, 0]), np.eye(2), np.ones(2), 2.0)
    found = model.deviations(np.array([[3, 4], [3 * 10**3, 1], [10**4, 0]]))
    assert found.tolist() == [25 * 10**12, 9 * 10**18 + 10**12, None]


def shingles(text, n=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


LONG = [f"w{k}" for k in range(4000)]
PAIRS = [
    *zip(ODD_TEXTS, ODD_TEXTS[1:]),
    ("A b c d e f", "a B c d\te g"),
    (" ".join(LONG), " ".join(LONG[2000:] + LONG[:500])),
    (" ".join(LONG[:3000]), " ".join(LONG)),
    (" ".join(LONG[:60]), " ".join(LONG[30:90])),
]


def test_estimates_are_close_to_the_shingle_sets(spark):
    docs = spark.createDataFrame([(k, *p) for k, p in enumerate(PAIRS)], "k int, a string, b string")
    a, b = F.col("fa"), F.col("fb")
    rows = docs.select("k", fingerprints.fingerprint(F.col("a")).alias("fa"), fingerprints.fingerprint(F.col("b")).alias("fb"))
    found = rows.select(
        "k",
        fingerprints.resemblance(a, b).alias("resemblance"),
        fingerprints.containment(a, b).alias("containment"),
        fingerprints.distinct_shingles(a).alias("distinct"),
    ).collect()
    for r in found:
        left, right = map(shingles, PAIRS[r.k])
        exact = len(left | right) <= SIZE
        assert r.resemblance == pytest.approx(len(left & right) / max(len(left | right), 1) if left | right else 1, abs=0 if exact else 0.15)
        assert r.containment == pytest.approx(len(left & right) / len(left) if left else 1, abs=1e-9 if exact else 0.25)
        assert r.distinct == pytest.approx(len(left), rel=0 if len(left) < SIZE else 0.3)


def test_blocks_and_parts_give_the_whole_sketch(spark, monkeypatch):
    text = " ".join(LONG[:700]).encode()
    whole = fingerprints.sketch(text)
    monkeypatch.setattr(fingerprints, "_BLOCK", 100)
    assert (fingerprints.sketch(text) == whole).all()
    # Parts that overlap by four words have the shingles of the whole.
    parts = [("long", " ".join(LONG[k : k + 104])) for k in range(0, 700, 100)] + [("none", None), ("none", "")]
    parts[6] = ("long", " ".join(LONG[600:700]))
    sketches = fingerprints.document_fingerprints(spark.createDataFrame(parts, "part string, text string"))
    merged = {r.part: r.fingerprint for r in fingerprints.merge_parts(sketches, "part", "fingerprint").collect()}
    assert merged == {"long": whole.tolist(), "none": []}


def test_equal_texts_have_equal_fingerprints(spark):
    docs = fingerprints.document_fingerprints(documents(spark, extra=True), name="key")
    assert docs.columns == documents(spark, extra=True).columns
    found = {r.doc_id: r.text for r in docs.select("doc_id", fingerprints.as_text(F.col("key")).alias("text")).collect()}
    assert found[1] == found[2] == found[3] == "" and found[4] == found[5] and len(found[4]) == 8
    assert fingerprints.document_fingerprints(documents(spark).limit(0)).count() == 0
