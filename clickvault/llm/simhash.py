"""Near-duplicate documents by SimHash fingerprints, found through Golay codewords.

A document's fingerprint has one bit per position of a 64-bit hash: 1 if more than
half of the hashes of its word shingles have it.  Documents are linked when their
fingerprints differ in at most ``max_bits`` (up to 3) positions, and components of
linked documents are groups of near-duplicates.

Finding the links.  A fingerprint is cut into three segments of at most 23 bits.
Three differing bits leave two of the segments with at most one each (pigeonhole).
The binary Golay code covers all 23-bit words: each lies within 3 bits of exactly one
codeword.  If two segments differ in at most one bit, the nearest codeword of one is
within 4 bits of the other, and at most 6 codewords are.  So every fingerprint is
filed under the nearest codewords of each two of its segments and looked up under all
codewords within 4 bits of them; an equi-join on these keys meets every linked pair,
and counting the differing bits removes the others.

Equal fingerprints are one entry throughout, so groups of exact copies cost nothing.

Defined results: words are runs of characters other than ASCII white space, with A-Z
lower-cased; fewer words than a shingle make one shingle; a NULL text or one without
words has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvault.llm.columns import stored
from clickvault.llm.components import components
from clickvault.llm.exact_dedup import document_key, keep_rows

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# First bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the binary Golay code.
GOLAY = 0b101011100011
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as an unsigned 64-bit number."""
    words = (text or "").encode().lower().split()
    ones, total = np.zeros(64, np.int64), 0
    # Blocks overlap by a shingle less one word, so every shingle is hashed once.
    for first in range(0, max(1, len(words) - shingle_words + 1), _BLOCK):
        block = words[first : first + _BLOCK + shingle_words - 1]
        if len(block) >= shingle_words:
            shingles = map(b" ".join, zip(*(block[k:] for k in range(shingle_words))))
        else:
            shingles = [b" ".join(block)] if block else []
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """doc_id, fingerprint (as a signed long) and text hash of every document."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(values.view(np.int64))

    return docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        simhash(F.col(f"`{text}`")).alias("fingerprint"),
        F.xxhash64(F.col(f"`{text}`")).alias("text_hash"),
    )


@functools.cache
def _near_codewords() -> np.ndarray:
    """By syndrome: the words of at most 4 bits to add to reach the nearest codewords.

    The first column leads to the nearest codeword; -1 where fewer than 6 are within 4 bits.
    """
    found = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << k for k in c) for c in combinations(range(23), weight)], np.int64)
        for error, syndrome in zip(errors, _syndrome(errors)):
            found[syndrome, used[syndrome]] = error
            used[syndrome] += 1
    return found


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words, as polynomials, by the generator."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (GOLAY << (bit - 11))
    return rest


def segment_codewords(fingerprints: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords within 4 bits of each segment: fingerprint x segment x 6, -1 for none."""
    segments = np.stack(
        [(fingerprints >> np.uint64(at)).astype(np.int64) & ((1 << size) - 1) for at, size in SEGMENTS], axis=1
    )
    errors = _near_codewords()[_syndrome(segments)]
    return np.where(errors < 0, -1, (segments[:, :, None] ^ errors) >> 11)


def _keys(nearest_only: bool):
    """Batches of fingerprints to rows (key, fingerprint), the key made of two segments' codewords."""

    def rows(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for first in range(0, len(values), _BLOCK):
                part = values[first : first + _BLOCK]
                codes = segment_codewords(part.view(np.uint64))
                for pair, (a, b) in enumerate(combinations(range(3), 2)):
                    left, right = codes[:, a, :, None], codes[:, b, None, :]
                    if nearest_only:
                        left, right = left[:, :1], right[:, :, :1]
                    key = (pair << 24) | (left << 12) | right
                    use = (left >= 0) & (right >= 0)
                    owner = np.broadcast_to(part[:, None, None], key.shape)
                    yield pa.RecordBatch.from_arrays([pa.array(key[use]), pa.array(owner[use])], ["key", "fingerprint"])

    return rows


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of different fingerprints that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("links are found for up to 3 differing bits")
    filed = distinct.mapInArrow(_keys(True), "key long, a long")
    asked = distinct.mapInArrow(_keys(False), "key long, b long")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return filed.join(asked, "key").where((F.col("a") < F.col("b")) & (differing <= max_bits)).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id and text_hash.

    ``component_id`` is the smallest id among the documents it is linked to, itself included.
    """
    rows = stored(fingerprints(docs, doc_id, text, shingle_words))
    smallest = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(linked_fingerprints(smallest.select("fingerprint"), max_bits))
    grouped = smallest.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    ids = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = grouped.join(ids, "root").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_hash"
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Documents without an id keep one row per text.
    """
    kept = near_duplicates(docs, doc_id, text, **options).where("doc_id IS NULL OR doc_id = component_id")
    return keep_rows(
        docs,
        document_key(doc_id, F.xxhash64(F.col(f"`{text}`"))),
        kept.select(document_key("doc_id", F.col("text_hash")).alias("key")),
    )
