"""Quality selection by importance resampling.

Two generative models of hashed character trigrams are fitted: one on documents known
to be good (the target), one on all raw text.  The importance weight of a document is
how much likelier the target model makes it than the raw model, summed over its
trigrams as a logarithm.  Adding Gumbel noise to the log weights and taking the k
largest draws k documents without replacement in proportion to their weights.

``k`` follows the corpus: it is the number of documents whose log weight is at least
``floor``.  Good documents lie above zero, junk thousands below, so the noise only
decides between documents near the floor.  The noise comes from a hash of the document:
a rerun selects the same ones.

The raw model is counted over every document.  Languages are weighted in it as in the
target, so a language with few good examples is not held against a document.  Where
evidence is thin the ratio is drawn towards 1, as if every trigram had been seen ``PRIOR``
times more in both.  The target model is fitted on at most
``TARGET_SAMPLE`` good documents, drawn by a hash of their id.

Defined results: a NULL or empty text has log weight 0; without any good document all
weights are 0 and everything is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvault.llm.columns import stored, text_or_empty
from clickvault.llm.ngrams import character_ngrams

TARGET_SAMPLE = 20_000
FLOOR = -5.0
NGRAM = range(3, 4)
BITS = 16
PRIOR = 20.0
# Hashes that wait to be counted, and tables of counts held at a time; both bound memory.
_WAITING = 1 << 20
_COUNTED = 128
_BINS = 1000


def good_documents(labels: DataFrame, limit: int = TARGET_SAMPLE) -> DataFrame:
    """At most ``limit`` ids (``good_id``) that all their labels call good (quality 1)."""
    judged = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return judged.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).select(
        F.col("doc_id").alias("good_id")
    )


def _count_ngrams(batches):
    """Batches of (text, lang, is_good) to counts of hashed trigrams per language, all and good.

    A language has several rows for a trigram if its counts were handed on in between.
    """
    totals: dict[tuple[str | None, bool], np.ndarray] = {}
    for batch in batches:
        waiting: dict[tuple[str | None, bool], list[np.ndarray]] = {}
        size = 0
        for text, *key in zip(*batch.columns):
            key = tuple(k.as_py() for k in key)
            for hashes in character_ngrams(text.as_py() or "", NGRAM, BITS):
                waiting.setdefault(key, []).append(hashes)
                size += len(hashes)
                if size > _WAITING:
                    yield from _add(totals, waiting)
                    size = 0
        yield from _add(totals, waiting)
    yield from _hand_on(totals)


def _add(totals, waiting):
    """Count the waiting hashes; hand the counts on when they are of many languages."""
    while waiting:
        key, hashes = waiting.popitem()
        totals[key] = totals.get(key, 0) + np.bincount(np.concatenate(hashes), minlength=1 << BITS)
        if len(totals) >= _COUNTED:
            yield from _hand_on(totals)


def _hand_on(totals):
    while totals:
        (lang, is_good), counts = totals.popitem()
        grams = np.flatnonzero(counts)
        columns = [pa.array(x, pa.int64()) for x in (grams, counts[grams], counts[grams] * is_good)]
        langs = pa.repeat(pa.scalar(lang, pa.string()), len(grams))
        yield pa.RecordBatch.from_arrays([langs, *columns], ["lang", "gram", "n_raw", "n_good"])


def log_ratios(docs: DataFrame, good: DataFrame, doc_id: str, text: str, lang: str) -> np.ndarray:
    """Log of target over raw probability for every hashed trigram."""
    rows = docs.select(
        F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").cast("string").alias("lang")
    )
    marked = rows.join(F.broadcast(good), F.col("id") == F.col("good_id"), "left").select(
        "text", "lang", F.col("good_id").isNotNull().alias("is_good")
    )
    counts = stored(
        marked.mapInArrow(_count_ngrams, "lang string, gram long, n_raw long, n_good long")
        .groupBy("lang", "gram")
        .agg(F.sum("n_raw").alias("n_raw"), F.sum("n_good").alias("n_good"))
    )
    # Languages without good documents expect nothing; the others are at most as many as good documents.
    shares = (
        counts.groupBy(F.col("lang").alias("good_lang"))
        .agg((F.sum("n_good") / F.sum("n_raw")).alias("share"))
        .where("share > 0")
    )
    expected = counts.join(F.broadcast(shares), F.col("lang").eqNullSafe(F.col("good_lang"))).groupBy("gram").agg(
        F.sum("n_good").cast("double"), F.sum(F.col("n_raw") * F.col("share"))
    )
    found = expected.toPandas().to_numpy()  # at most 2**BITS rows
    ratios = np.zeros(1 << BITS)
    ratios[found[:, 0].astype(np.int64)] = np.log((found[:, 1] + PRIOR) / (found[:, 2] + PRIOR))
    return ratios


def log_weight(docs: DataFrame, ratios: np.ndarray, text: str) -> Column:
    """Log importance weight of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        ratios = shared.value
        return pa.array(
            [float(sum(ratios[h].sum() for h in character_ngrams(t.as_py() or "", NGRAM, BITS))) for t in texts],
            pa.float64(),
        )

    return weigh(F.col(f"`{text}`"))


def gumbel_noise(doc_id: str, text: str) -> Column:
    """Standard Gumbel noise from a hash of the document."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), F.col(f"`{doc_id}`"), text_or_empty(text)), 12) + 0.5) / (
        1 << 52
    )
    return -F.log(-F.log(uniform))


def kth_largest(table: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a double column, found by ever finer histograms."""
    low, high = table.agg(F.min(column), F.max(column)).first()
    while True:
        width = (high - low) / _BINS
        inside = table.where(F.col(column).between(low, high))
        if low + width <= low:
            return low
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(_BINS - 1))
        bins = inside.groupBy(place.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")
        )
        for found in sorted(bins.collect(), reverse=True):
            if k <= found.n:
                break
            k -= found.n
        low, high = found.low, found.high
        if low == high:
            return low


def score_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", floor: float = FLOOR
) -> DataFrame:
    """``docs`` with ``log_weight``, ``sample_key`` (weight plus noise) and ``kept``.

    ``labels`` has doc_id and quality (1 good, 0 bad).  Columns named like a result are replaced.
    """
    ratios = log_ratios(docs, good_documents(labels), doc_id, text, lang)
    weighed = docs.withColumn("log_weight", log_weight(docs, ratios, text))
    weighed = weighed.withColumn("sample_key", F.col("log_weight") + gumbel_noise(doc_id, text))
    keys = stored(weighed.select("log_weight", "sample_key"))
    k = keys.where(F.col("log_weight") >= floor).count()
    return weighed.withColumn("kept", F.col("sample_key") >= (kth_largest(keys, "sample_key", k) if k else float("inf")))
