"""Language identification with string kernels.

Two texts are similar when they have the same short character sequences: the kernel is
the share of n-grams of one to three characters that both contain (presence, not
frequency, over the blended lengths), normalised to 1 for a text with itself.

Kernel ridge regression learns one score per language, that language against the rest.
The Nystroem method makes it scale: texts are described by their kernel values with a
fixed set of landmark texts, so training solves one small system.  The weights of the
landmarks are added up per n-gram, so prediction is one sum over the n-grams of a text.

Training uses at most ``PER_LANGUAGE`` labelled texts per language, drawn by a hash of
the document id; the driver gathers their distinct n-grams, a few kilobytes for a page and
at most 4 MB for any text.  The number of languages does not grow with the corpus, so
neither does the model.

Defined results: texts that are NULL or have no letters are ``und`` with score 0, and so
is every text if nothing is labelled.  Ties go to the language first in order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickvault.llm.ngrams import BLOCK, character_ngrams

PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 1e-4
LENGTHS = range(1, 4)
# So many hash places that long texts in large scripts do not fill them.
BITS = 20
UNKNOWN = "und"
_BATCH = 256
_BLOCK = 1 << 16


def distinct_ngrams(text: str | None) -> np.ndarray:
    """Hashes of all n-grams of a text, each once, in order."""
    hashes = character_ngrams((text or "").lower(), LENGTHS, BITS)
    if len(text or "") <= BLOCK:
        return np.unique(np.concatenate([np.zeros(0, np.int64), *hashes])).astype(np.int32)
    present = np.zeros(1 << BITS, bool)
    for block in hashes:
        present[block] = True
    return np.flatnonzero(present).astype(np.int32)


@dataclass
class LanguageModel:
    """Weight of every n-gram of the landmark texts for each language.

    ``place`` gives the row in ``weights`` by hash; row 0 is for n-grams of no landmark.
    """

    languages: list[str]
    place: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, languages: list[str], ngrams: list[np.ndarray]) -> LanguageModel:
        """Fit on one language name and the distinct n-grams of each text, in random order."""
        names = sorted(set(languages))
        target = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
        turn = np.zeros(len(ngrams), int)  # landmarks take the languages in turn
        for column in range(len(names)):
            own = np.flatnonzero(target[:, column] == 1)
            turn[own] = np.arange(len(own))
        chosen = np.argsort(turn, kind="stable")[:LANDMARKS]
        known = np.unique(np.concatenate([ngrams[k] for k in chosen]))
        place = np.zeros(1 << BITS, np.int32)
        place[known] = np.arange(1, len(known) + 1)
        member = np.zeros((len(known) + 1, len(chosen)), bool)
        for column, k in enumerate(chosen):
            member[place[ngrams[k]], column] = True
        scale = 1 / np.sqrt([max(len(own), 1) for own in ngrams])
        shared = np.stack([_total(member, place[own], np.int64) for own in ngrams])
        kernel = shared * scale[:, None] * scale[chosen]
        penalty = RIDGE * len(ngrams) * kernel[chosen]
        solved = np.linalg.lstsq(kernel.T @ kernel + penalty, kernel.T @ target, rcond=None)[0]
        weights = np.zeros((len(known) + 1, len(names)))
        for column, k in enumerate(chosen):
            weights[place[ngrams[k]]] += solved[column] * scale[k]
        return cls(names, place, weights)

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language and its score from 0 to 1 for each text."""
        scores, waiting, size = [], [], 0
        for text in texts:
            waiting.append(self.place[distinct_ngrams(text)])
            size += len(waiting[-1])
            if size > _BLOCK:
                scores.append(self._scores(waiting))
                waiting, size = [], 0
        scores = np.concatenate([*scores, self._scores(waiting)])
        best = scores.argmax(axis=1)
        return best, np.clip((scores[np.arange(len(best)), best] + 1) / 2, 0, 1)

    def _scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Presence matrix of the texts times the weights, given the weights' rows that each text has."""
        if len(texts) == 1:
            return _total(self.weights, texts[0], float)[None] / np.sqrt(max(len(texts[0]), 1))
        if not texts:
            return np.zeros((0, len(self.languages)))
        # Row 0 has no weight; with it, no text is without rows.
        rows = np.concatenate([part for own in texts for part in ([0], own)]).astype(np.int64)
        lengths = np.array([len(own) for own in texts])
        starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
        return np.add.reduceat(self.weights[rows], starts, axis=0) / np.sqrt(np.maximum(lengths, 1))[:, None]


def _total(table: np.ndarray, rows: np.ndarray, kind: type) -> np.ndarray:
    """Sum of the given rows of a table, in blocks, which bounds memory for long texts."""
    total = np.zeros(table.shape[1], kind)
    for first in range(0, len(rows), _BLOCK):
        total += table[rows[first : first + _BLOCK]].sum(axis=0, dtype=kind)
    return total


def fit_language_model(docs: DataFrame, learn: Column, doc_id: str, text: str, lang: str) -> LanguageModel | None:
    """Model of the labelled rows for which ``learn`` holds; None if there are none."""
    labelled = docs.where(learn & F.col(f"`{lang}`").isNotNull() & F.col(f"`{doc_id}`").isNotNull()).select(
        F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")
    )
    draw = Window.partitionBy("lang").orderBy("draw", "id")
    drawn = (
        labelled.select("lang", "id", F.xxhash64("id").alias("draw"))
        .withColumn("n", F.row_number().over(draw))
        .where(F.col("n") <= PER_LANGUAGE)
        .select("id", "draw")
        .distinct()
    )

    @F.arrow_udf("binary")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([distinct_ngrams(t.as_py()).tobytes() for t in texts], pa.binary())

    sample = labelled.join(F.broadcast(drawn), "id").select("draw", "lang", hashes("text").alias("ngrams"))
    rows = sorted(map(tuple, sample.collect()))
    if not rows:
        return None
    return LanguageModel.fit([r[1] for r in rows], [np.frombuffer(r[2], np.int32) for r in rows])


def identify_language(
    docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learnt from the rows where ``learn`` holds.

    Predictions depend on the text alone.  Columns named like a result are replaced.
    """
    model = fit_language_model(docs, learn, doc_id, text, lang)
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<name: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        parts = [model.predict(texts[k : k + _BATCH].to_pylist()) for k in range(0, len(texts), _BATCH)]
        best = np.concatenate([np.zeros(0, np.int64), *(p[0] for p in parts)])
        score = np.concatenate([np.zeros(0), *(p[1] for p in parts)])
        names = pa.array([model.languages[k] for k in best], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(score, pa.float64())], ["name", "score"])

    found = docs.withColumn("lang_pred", predict(F.col(f"`{text}`")))
    lettered = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    return found.withColumn("score", F.when(lettered, F.col("lang_pred.score")).otherwise(0.0)).withColumn(
        "lang_pred", F.when(lettered, F.col("lang_pred.name")).otherwise(UNKNOWN)
    )
