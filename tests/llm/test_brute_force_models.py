"""The language and quality models against direct statements of their formulas, and the whole pipeline."""

from __future__ import annotations

import math
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import documents

from clickvault.llm import language, quality
from clickvault.session import read_table

TEXTS = ["the cat sat on the mat", "a dog and the cat", "der hund und die katze", "die katze sass da", "the dog sat", "und der hund da"]
LANGS = ["en", "en", "de", "de", "en", "de"]


def grams(text, lengths):
    return [text[k : k + n] for n in lengths for k in range(len(text) - n + 1)]


def test_language_scores_are_those_of_kernel_ridge_regression():
    own = [set(grams(t, (1, 2, 3))) for t in TEXTS]
    asked = ["a cat", "hund", "", "x" * 300_000 + " the katze", "on the mat da"]
    kernel = np.array([[len(a & b) / math.sqrt(len(a) * len(b)) for b in own] for a in own])
    target = np.array([[1.0 if name == lang else -1.0 for name in ("de", "en")] for lang in LANGS])
    weights = np.linalg.lstsq(kernel.T @ kernel + language.RIDGE * len(own) * kernel, kernel.T @ target, rcond=None)[0]
    model = language.LanguageModel.fit(LANGS, [language.distinct_ngrams(t) for t in TEXTS])
    best, score = model.predict(asked)
    for text, found, value in zip(asked, best, score):
        of = set(grams(text, (1, 2, 3)))
        scores = np.array([len(of & b) / math.sqrt(max(len(of), 1) * len(b)) for b in own]) @ weights
        assert value == pytest.approx(np.clip((scores.max() + 1) / 2, 0, 1), abs=1e-6)
        assert scores[found] == pytest.approx(scores.max(), abs=1e-6)


def test_quality_weights_are_log_ratios_of_trigrams(spark):
    rows = list(zip(range(len(TEXTS)), TEXTS, LANGS))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    good = {0, 2, 3}
    labels = spark.createDataFrame([(k, 1) for k in good], "doc_id long, quality int")
    raw, target = {}, {}
    for k, text, lang in rows:
        raw.setdefault(lang, Counter()).update(grams(text, (3,)))
        target.setdefault(lang, Counter()).update(grams(text, (3,)) if k in good else [])
    share = {lang: target[lang].total() / raw[lang].total() for lang in raw}

    def ratio(gram):
        seen = sum(target[lang][gram] for lang in raw)
        expected = sum(raw[lang][gram] * share[lang] for lang in raw)
        return math.log((seen + quality.PRIOR) / (expected + quality.PRIOR))

    for r in quality.score_quality(docs, labels).collect():
        assert r.log_weight == pytest.approx(sum(map(ratio, grams(r.text, (3,)))), abs=1e-9)


def test_columns_named_like_helpers_do_no_harm(spark):
    extra = ("id", "draw", "n", "good_id", "is_good", "gram", "place", "words", "range")
    docs = documents(spark).withColumns({c: F.lit("own") for c in extra})
    labels = spark.createDataFrame([(4, 1)], "doc_id long, quality int")
    found = language.identify_language(quality.score_quality(docs, labels), F.lit(True))
    assert found.count() == docs.count() and found.where("id = 'own' AND good_id = 'own'").count() == docs.count()


def test_every_stage_works_on_what_the_one_before_it_left(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns, name
        sizes.append(docs.count())
        if name in ("drop exact copies", "drop near copies"):
            assert docs.select("text").distinct().count() == sizes[-1]
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    mixed = Counter(r[0] for r in docs.select(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).collect())
    assert Counter(r.decoded_sha256 for r in result.collect()) == mixed
