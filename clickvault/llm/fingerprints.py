"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint holds the ``SIZE`` smallest distinct hashes of a text's shingles, in order.
Since hashes are as good as random, they are a fair sample of all shingles, and the same
sample for the same text wherever it is computed.  Two fingerprints give the share of
shingles that two documents have in common (resemblance) or that one has of the other
(containment), one gives the number of distinct shingles, and the fingerprint of several
parts together comes from those of the parts (``merged``, ``merge_parts``).  Texts with at
most ``SIZE`` distinct shingles are compared exactly; for others the standard error of the
resemblance is below 0.5 / sqrt(SIZE), 0.044.

Texts are read once, in blocks, so memory does not grow with their length.  Comparisons
are ordinary column expressions over the stored fingerprints.

Defined results: words are runs of characters other than ASCII white space, with A-Z
lower-cased; fewer words than a shingle make one shingle; a NULL text or one without words
has an empty fingerprint; two empty fingerprints resemble each other fully.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIZE = 128
# Hashes are the upper 32 bits of XXH64.
HASHES = float(1 << 32)
_BLOCK = 1 << 16


def sketch(text: bytes | None, shingle_words: int = SHINGLE_WORDS, size: int = SIZE) -> np.ndarray:
    """The smallest distinct shingle hashes of a text in UTF-8."""
    words = (text or b"").lower().split()
    smallest = np.zeros(0, np.uint64)
    # Blocks overlap by a shingle less one word, so every shingle is hashed once.
    for first in range(0, max(min(len(words), 1), len(words) - shingle_words + 1), _BLOCK):
        block = words[first : first + _BLOCK + shingle_words - 1]
        n = min(shingle_words, len(block))
        shingles = map(b" ".join, zip(*(block[k:] for k in range(n))))
        hashes = np.array([xxhash.xxh64_intdigest(s) for s in shingles], np.uint64) >> np.uint64(32)
        smallest = np.unique(np.concatenate([smallest, hashes]))[:size]
    return smallest


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS, size: int = SIZE) -> Column:
    """The fingerprint of a text column, an ordered array of hashes."""

    @F.arrow_udf("array<long>")
    def sketches(texts: pa.Array) -> pa.Array:
        found = [sketch(t.as_py(), shingle_words, size) for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(f) for f in found], dtype=np.int64)]).astype(np.int32)
        hashes = np.concatenate([np.zeros(0, np.uint64), *found]).astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes))

    return sketches(text.cast("binary"))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def merge_parts(parts: DataFrame, key: str, sketches: str, size: int = SIZE) -> DataFrame:
    """One fingerprint per ``key`` from those of its parts, however many they are."""
    hashes = parts.select(F.col(f"`{key}`").alias("key"), F.explode_outer(F.col(f"`{sketches}`")).alias("hash")).distinct()
    smallest = hashes.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))))
    together = smallest.where(F.col("rank") <= size).groupBy("key").agg(F.array_sort(F.collect_list("hash")).alias("sketch"))
    return together.toDF(key, sketches)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of all shingles of two documents that both have, from 0 to 1."""
    both = merged(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * HASHES / F.get(a, F.lit(size - 1)))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, from 0 to 1; 1 if ``a`` has none."""
    together = distinct_shingles(merged(a, b, size), size)
    share = resemblance(a, b, size) * together / distinct_shingles(a, size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), share))


def as_text(a: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")


def document_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", **options) -> DataFrame:
    """``docs`` with the fingerprint of every text in column ``name``, which is replaced if it exists."""
    return docs.withColumn(name, fingerprint(F.col(f"`{text}`"), **options))
