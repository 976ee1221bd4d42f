"""Quality selection, mixing, language identification, vector search and personal data."""

from __future__ import annotations

import hashlib
import math
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import documents, multiset

from clickvault.llm import language, mixing, personal_data, quality, queries, vector_search
from clickvault.session import read_table


def test_quality_separates_held_out_labels(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    scored = quality.score_quality(docs, labels.where(~held_out))
    kept = {
        r.quality: r.share
        for r in scored.join(labels.where(held_out), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()
    }
    assert kept[1] > 0.98 and kept[0] < 0.2


def test_quality_of_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (1, 0), (4, 1), (4, 1), (None, 1), (5, None)], "doc_id long, quality int")
    assert [r.good_id for r in quality.good_documents(labels).collect()] == [4]
    docs = documents(spark, extra=True)
    assert quality.score_quality(docs, labels).where("log_weight IS NULL OR kept IS NULL").count() == 0
    assert quality.score_quality(docs, labels.limit(0)).where("kept").count() == docs.count()
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_language_without_labels_is_kept_beside_any_labelled_one(spark):
    """Made-up words: each language has its own letters, and only German documents are labelled."""
    codes = ["de", "pl", None, *(f"x{k}" for k in range(100))]
    rng = np.random.default_rng(1)
    rows = []
    for k, code in enumerate(codes):
        letters = [chr(0x4E00 + 8 * k + j) for j in range(8)]
        rows += [(len(rows) + j, "".join(rng.choice(letters, 3000)), code) for j in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, 1) for k in range(4)], "doc_id long, quality int")
    assert quality.score_quality(docs, labels).where("NOT kept").count() == 0


@pytest.mark.parametrize("k", [1, 2, 700, 1999, 2000])
def test_kth_largest(spark, k):
    values = [math.exp(x % 40) for x in range(1990)] + [-1e9] * 10
    table = spark.createDataFrame([(float(v),) for v in values], "x double")
    assert quality.kth_largest(table, "x", k) == sorted(values, reverse=True)[k - 1]


def shares(sizes, weights, most):
    """Targets by sharing the excess again until no source is above its limit."""
    targets, open_, left = dict.fromkeys(sizes, 0.0), dict(zip(sizes, weights)), float(sum(sizes.values()))
    while open_:
        total = sum(open_.values())
        over = [s for s, w in open_.items() if left * w / total > most * sizes[s]]
        if not over:
            return targets | {s: left * w / total for s, w in open_.items()}
        for s in over:
            targets[s] = most * sizes[s]
            left -= targets[s]
            del open_[s]
    return targets


def test_mix_meets_targets_and_gives_whole_turns(spark):
    sizes = {"a": 40, "b": 3000, "c": 900, None: 100}
    texts = [(s, " ".join(f"{s}{k}.{j}" for j in range(size // 10))) for s, size in sizes.items() for k in range(10)]
    docs = spark.createDataFrame([(k, t, s) for k, (s, t) in enumerate(texts)], "doc_id long, text string, source string")
    want = shares(sizes, [5, 2, 1, 5], 3)
    plan = mixing.plan_mix(docs)
    for row in plan.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert row.target == pytest.approx(want[row.source]) and row.taken == round(row.target)
    taken = {r.doc_id: r.taken for r in plan.collect()}
    mixed = mixing.mix(docs).collect()
    assert {i: sum(len(r.text.split()) for r in mixed if r.doc_id == i) for i in taken} == taken
    whole = {k: t for k, (_, t) in enumerate(texts)}
    assert all(whole[r.doc_id].startswith(r.text) for r in mixed)
    assert sum(whole[r.doc_id] != r.text for r in mixed) <= len(sizes)


def test_mix_of_odd_rows(spark):
    docs = documents(spark, extra=True)
    assert mixing.plan_mix(docs).where("taken > 3 * size OR taken IS NULL").count() == 0
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(docs).count() > 0
    assert mixing.mix(docs.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    found = queries.document_languages(spark, sf001).where("held_out").join(read_table(spark, sf001, "documents"), "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()


def test_long_texts_in_large_scripts_keep_their_language():
    """Made-up texts over 3,000 characters each; the long ones hold some 100,000 different n-grams."""
    rng = np.random.default_rng(2)

    def text(first, size):
        return "".join(map(chr, rng.integers(first, first + 3000, size)))

    starts = {"a": 0x4E00, "b": 0x6000}
    names = ["a", "b"] * 20
    model = language.LanguageModel.fit(names, [language.distinct_ngrams(text(starts[n], 2000)) for n in names])
    best, score = model.predict([text(starts[n], 50_000) for n in "abab"])
    assert [model.languages[k] for k in best] == list("abab") and len(set(score)) == 4


def test_language_of_odd_rows(spark):
    docs = documents(spark, extra=True)
    found = language.identify_language(docs, F.lit(True))
    by_text = {r.text: (r.lang_pred, r.score) for r in found.collect()}
    assert by_text[None] == by_text[""] == by_text["   "] == ("und", 0.0) and by_text["one"][0] == "en"
    assert all(0 <= score <= 1 for _, score in by_text.values())
    assert language.identify_language(docs, F.lit(False)).where("lang_pred <> 'und'").count() == 0
    assert language.identify_language(docs.limit(0), F.lit(True)).count() == 0


def test_search_matches_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{sf001}/embeddings.parquet')")
    found = con.execute(vector_search.TOP_K_SQL)
    columns = [c[0] for c in found.description]
    assert set(multiset(queries.nearest_vectors(spark, sf001), *columns)) == set(found.fetchall())


@pytest.mark.parametrize("spread", [0.05, 5.0])
def test_search_is_exact_in_many_small_blocks(spark, monkeypatch, spread):
    """Close directions use coordinate pruning, scattered ones length pruning; both with ties and odd vectors."""
    for name, value in {"CANDIDATES_PER_BLOCK": 150, "QUERIES_PER_BLOCK": 10, "BUCKET": 16}.items():
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=8) + spread * rng.normal(size=(400, 8))) * rng.lognormal(size=(400, 1))
    vectors[100:160] = vectors[0]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(500, None), (501, [None] * 8), (502, [float("nan")] * 8), (503, [float("inf")] * 8), (550, []), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(256 * np.vstack([vectors, np.zeros(8)])).astype(int)
    ids = np.array([*range(400), 550])
    want = set()
    for q in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        want |= {(int(ids[q]), n, int(ids[j]), int(scores[j])) for n, j in enumerate(best, 1)}
    found = vector_search.top_k(table, F.col("vec_id") % 50 == 0)
    assert set(multiset(found, "query_id", "rank", "vec_id", "score")) == want
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


# Made-up personal data for the test, with near misses.
PERSONAL = [
    "mail a.b+c@x-y.example.org, or _d@e.fg_h@i.jk; not @x.y nor a@b",
    "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 001.02.3.255 9.9.9",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 4111111111111111x 00000000000000000000",
    "+1 (201) 555-0123 +49.30-901820 ext +1 2 +123456789012345678",
    "東京🙂 x@y.zz 4111  1111 10.0.0.1",
    "a" * 20000 + "@" + "b." * 5000 + "c",
    None,
    "",
]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m.group() if c.isdecimal()][::-1]
            luhn = sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((m.start(), order, m.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_direct_identifiers_match_plain_patterns(spark):
    found = personal_data.find_personal_data(documents(spark, PERSONAL, extra=True, repeat=False))
    for row in found.collect():
        assert [(s.kind, s.start, s.end) for s in row.spans] == plain_spans(PERSONAL[row.doc_id - 1])


def test_words_that_give_an_identifier_away_are_replaced(spark):
    """Made-up people: 'Zorro' only ever stands next to one address, 'the' stands everywhere."""
    texts = [f"the {k} Zorro writes{k} from z@x.yz on day{k}" for k in range(5)]
    texts += [f"the weather {k} is fine and the rest too" for k in range(200)]
    docs = documents(spark, texts, extra=True, repeat=False)
    found = personal_data.find_personal_data(docs)
    terms = {texts[r.doc_id - 1][s.start : s.end] for r in found.collect() for s in r.spans if s.kind == "term"}
    assert terms == {"Zorro", "from", "on"}
    redacted = {r.doc_id: r.text for r in personal_data.redact(docs, found).collect()}
    assert redacted[1] == "the 0  writes0  <EMAIL>  day0" and redacted[100] == texts[99]


def revealing_words(docs, texts):
    """Words marked per document id."""
    found = personal_data.find_personal_data(docs).collect()
    return {r.doc_id: {texts[r.doc_id - 1][s.start : s.end] for s in r.spans if s.kind == "term"} for r in found}


def test_name_in_a_fixed_footer_is_found(spark):
    """A made-up contact block, the same in different documents; copies of one text are no evidence."""
    footer = "and that is all we have to say about this matter today, kind regards, Zorro z@x.yz"
    texts = [f"letter{k} {footer}" for k in range(4)] + ["Copied c@opy.yz"] * 4
    texts += [f"other{k} {footer[:-13]}" for k in range(200)]
    marked = revealing_words(documents(spark, texts, repeat=False), texts)
    assert all(marked[k] == {"Zorro"} for k in range(1, 5)) and not any(marked[k] for k in range(5, 209))


def test_rare_identifiers_borrow_from_their_domain(spark):
    """Made-up addresses, each in one document, at one firm."""
    texts = [f"Zorro person{k} p{k}@firm.yz" for k in range(4)] + [f"the weather {k}" for k in range(400)]
    marked = revealing_words(documents(spark, texts, repeat=False), texts)
    assert all(marked[k] == {"Zorro"} for k in range(1, 5)) and not any(marked[k] for k in range(5, 405))


def test_name_far_from_the_identifier_is_found(spark):
    """Made-up letters with the name in the heading and the address at the end."""
    middle = "the weather is fine " * 50
    texts = [f"İ{k} Zorro {middle} day{k} z@x.yz" for k in range(5)] + [f"{middle} {k}" for k in range(200)]
    marked = revealing_words(documents(spark, texts, repeat=False), texts)
    assert all(marked[k] == {"Zorro"} for k in range(1, 6)) and not any(marked[k] for k in range(6, 206))


def test_personal_data_in_empty_table_and_digest(spark, sf0001):
    assert personal_data.find_personal_data(documents(spark).limit(0)).count() == 0
    none = hashlib.sha256(b"").hexdigest()
    clean = queries.personal_data_spans(spark, sf0001).where("n_email + n_ip + n_card + n_phone = 0")
    assert {r.base_sha256 for r in clean.collect()} == {none}
