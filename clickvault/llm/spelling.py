"""Grouping of spelling variants: words that differ by one letter lead to the most frequent form.

The words of all texts are counted first; everything after that works on the vocabulary.

Two words are near if one edit (a code point inserted, deleted or replaced) turns one
into the other.  They are found through asymmetric chunks.  The word that is not longer
is cut into two disjoint chunks.  One edit lies in one of them, so the other survives in
the partner: at its place, or one place further behind an inserted letter.  The partner
contributes its positional grams of the chunks' lengths at just those places, and an
equi-join on (length, place, chunk) meets every near pair.  The half with the edit is cut
in two again in the same way, so a key holds three quarters of a word and even a common
beginning such as "inter" leads to few candidates.  The edit distance settles the rest.

The form of a word is its near word with the largest count, if that is ``dominance`` times
its own.  Forms of forms are followed to the last one, the root, by doubling steps.

Defined results: words are runs of Latin letters, with A-Z lower-cased; NULL and empty
texts have none; of equally frequent forms the first in code-point order counts.  Words
without a form are their own root.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvault.llm.columns import stored

MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE = 2
LETTERS = "A-Za-zÀ-ÿ"
# Two chunks, the one with the edit cut in two again.
_PARTS = 4
# Different words counted by a task before it hands its counts on, and characters read at a time.
_HELD = 200_000
_LONG_TEXT = 1 << 20


def count_words(
    docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """word and its number ``n`` of occurrences, for words of at least that length and count."""
    pattern = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def rows(batches):
        counts = Counter()
        for batch in batches:
            for value in batch.column(0):
                content = (value.as_py() or b"").lower().decode()  # bytes lower A-Z only
                if len(content) < _LONG_TEXT:
                    counts.update(pattern.findall(content))
                else:
                    counts.update(m.group() for m in pattern.finditer(content))
                if len(counts) > _HELD:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    found = docs.select(F.col(f"`{text}`").cast("binary").alias("text")).mapInArrow(rows, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _counted(counts: Counter) -> pa.RecordBatch:
    columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["word", "n"])


def _cut(size: Column, part: int | Column) -> Column:
    return F.floor(size * part / _PARTS).cast("int")


def _keys(size: Column) -> Column:
    """What is left of ``word`` around an edit in each part of a word of ``size`` letters."""
    around = (
        F.struct(
            size.alias("size"),
            F.lit(part).alias("part"),
            F.left("word", _cut(size, part)).alias("before"),
            F.right("word", size - _cut(size, part + 1)).alias("behind"),
        )
        for part in range(_PARTS)
    )
    return F.array(*around)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) one edit apart, each once: short, short_n, long, long_n."""
    size = F.length("word")
    chunks = words.select(F.explode(_keys(size)).alias("key"), F.col("word").alias("short"), F.col("n").alias("short_n"))
    grams = words.select(
        F.explode(F.concat(_keys(size), _keys(size - 1))).alias("key"), F.col("word").alias("long"), F.col("n").alias("long_n")
    )
    # A doubled letter may count as inserted in two neighbouring parts: the first one counts.
    rest = F.col("key.size") - _cut(F.col("key.size"), F.col("key.part"))
    first = (F.col("key.part") == 0) | (F.right("short", rest) != F.right("long", rest))
    ordered = (F.length("short") < F.length("long")) | (F.col("short") < F.col("long"))
    met = chunks.join(grams, "key").where(ordered & first & (F.levenshtein("short", "long", 1) == 1))
    return met.select("short", "short_n", "long", "long_n")


def final_forms(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form), which hold no circle, to word and ``root``, the end of its chain."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(roots.join(ahead, "root", "left"))
        if steps.where("further IS NOT NULL").isEmpty():
            return roots
        roots = steps.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, dominance: float = DOMINANCE) -> DataFrame:
    """``words`` (word, n) with form, root, n_near (number of near words) and form_n (count of the form)."""
    words = stored(words.select("word", "n"))
    pairs = stored(near_words(words))
    near = pairs.toDF("word", "n", "near", "near_n").unionByName(pairs.toDF("near", "near_n", "word", "n"))
    # The smallest pair of negative count and word has the largest count, and the first word of that count.
    best = near.groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    form_n = -F.col("best.less")
    ruled = form_n >= F.col("n") * dominance
    found = stored(
        best.select("word", "n_near", F.when(ruled, F.col("best.near")).alias("form"), F.when(ruled, form_n).alias("form_n"))
    )
    roots = final_forms(found.where("form IS NOT NULL"))
    return (
        words.join(found, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            "form_n",
        )
    )
