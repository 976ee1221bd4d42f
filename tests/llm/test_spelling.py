"""Spelling variants against a brute-force search over small made-up vocabularies."""

from __future__ import annotations

import random
import re
from collections import Counter

from rows import ODD_TEXTS, documents

from clickvault.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_force(counts, dominance=2):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= dominance * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def variants(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = [tuple(r) for r in spelling.spelling_variants(words).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_variants_match_brute_force(spark):
    draw = random.Random(5)
    counts = {}
    for _ in range(1500):
        word = "".join(draw.choice("abé") for _ in range(draw.randint(5, 9)))
        counts[word] = draw.choice([3, 4, 6, 7, 12, 30, 100])
    assert variants(spark, counts) == brute_force(counts)


def test_forms_lead_to_the_last_root(spark):
    chain = {"house": 2000, "housee": 900, "houseee": 400, "houseeee": 100, "houseeeee": 40, "houseeeeee": 3, "garden": 9}
    found = variants(spark, chain)
    assert found == brute_force(chain)
    assert {root for _, _, root, *_ in found} == {"house", "garden"}


def test_ties_go_to_the_first_word(spark):
    counts = {"lamps": 3, "lampe": 50, "lampz": 50, "lampé": 50}
    assert variants(spark, counts) == brute_force(counts)


def test_words_are_counted_over_all_documents(spark, monkeypatch):
    texts = [*ODD_TEXTS, "Naïve NAÏVE naïve, naïve_wort", "Straße strasse2strasse", "tiny word WORDS words-words"]
    docs = documents(spark, texts, extra=True, repeat=False)
    want = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        want.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(w) >= 5)
    for held, long_text in ((1, 1 << 20), (1000, 2)):
        monkeypatch.setattr(spelling, "_HELD", held)
        monkeypatch.setattr(spelling, "_LONG_TEXT", long_text)
        counted = spelling.count_words(docs, min_count=1)
        assert {r.word: r.n for r in counted.collect()} == want
    assert {r.word for r in spelling.count_words(docs, min_count=3).collect()} == {w for w, n in want.items() if n >= 3}


def test_no_words_at_all(spark):
    empty = documents(spark, [None, "", "1 2 3"], repeat=False)
    assert spelling.spelling_variants(spelling.count_words(empty)).collect() == []
    assert spelling.spelling_variants(spelling.count_words(empty.limit(0))).collect() == []
