"""Encoding, decoding and counting against the public tokenizer libraries."""

from __future__ import annotations

import base64

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import ODD_TEXTS, documents
from tokenizers import Tokenizer

from clickvault.llm import bpe, token_counts


@pytest.fixture(scope="module")
def rank_file():
    with open(bpe.default_rank_file(), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder(rank_file):
    return bpe.BytePairEncoder(rank_file, bpe.SPLIT_PATTERN)


def ids_of(encoder, texts):
    offsets, flat = encoder.encode(texts)
    return [flat[a:b].tolist() for a, b in zip(offsets, offsets[1:])]


def test_documents_encode_like_the_library_and_decode_to_their_bytes(spark, library):
    encoded = bpe.decode(bpe.encode(documents(spark, extra=True)))
    for row in encoded.collect():
        text = row.text or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert encoded.columns.count("ids") == 1


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("aAbe'st  \n\t\x1c\x85 　1.é東🙂"), max_size=60), max_size=4))
def test_random_texts_encode_like_the_library(encoder, library, texts):
    assert ids_of(encoder, texts) == [library.encode_ordinary(t) for t in texts]


@pytest.mark.parametrize("alphabet", ["a", "ab", "abcdefghijklmnopqrstuvwxyz", "etaoin", "-=", "é東"])
def test_long_pieces_encode_like_the_library(encoder, library, alphabet):
    letters = np.random.default_rng(7).choice(list(alphabet), 3000)
    texts = ["".join(letters[:n]) for n in (127, 128, 129, 500, 3000)]
    assert ids_of(encoder, texts) == [library.encode_ordinary(t) for t in texts]


def test_empty_table(spark):
    none = documents(spark).limit(0)
    assert bpe.decode(bpe.encode(none)).count() == 0
    assert token_counts.count_tokens(none).count() == 0


def test_counts_equal_the_library_counts(spark):
    library = Tokenizer.from_file(token_counts.default_tokenizer_file())
    counted = token_counts.count_tokens(documents(spark, extra=True), limit=10)
    for row in counted.collect():
        text = row.text or ""
        want = len(library.encode(text, add_special_tokens=False))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), want, want > 10)


@pytest.mark.parametrize("frequent", [1, 20])
def test_rare_and_frequent_words_are_counted_alike(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "_GATHERED", 3)
    monkeypatch.setattr(token_counts, "_LONG_TEXT", 50)
    library = Tokenizer.from_file(token_counts.default_tokenizer_file())
    texts = [*ODD_TEXTS, *ODD_TEXTS[:5], "the the end", "the end of the line", "the"]
    rows = spark.createDataFrame([(t, 0, "x") for t in texts], "text string, n_tokens int, mark string")
    for row in token_counts.count_tokens(rows, frequent=frequent).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False))
        assert row.mark == "x"
