"""Mixing document sources to target weights.

Every source gets a share of the mix by its weight.  A source may be repeated up
to ``max_epochs`` times; what a small source cannot use is shared again among the
others by weight, until no target is above its source's limit.

Documents get a random order from a hash of their content.  Within a source the
order is cut into ranges of equal width; words are added up per range, the totals
are added along the ranges, and each range adds its own documents in order.  These
distributed prefix sums put every document of a source, however large, at its place
in the running total, and the source is cut where its budget ends.  A rerun takes
the same documents.

A target of 2.4 times the source means every document twice and the first 40% of
the order once more.  The document on the cut gives only its first words then, so every
source meets its target to the word.

Defined results: size is the number of words (NULL text: 0); a NULL source is a source of
its own, last in order.  Rows equal in id and text share a place in the order; which of
them comes first makes no difference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickvault.llm.columns import SPACE, stored, text_or_empty

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
# Up to so many sources, the numbers per source go to the texts; beyond, both are shuffled.
FEW_SOURCES = 100_000
# Ranges per source: one task adds up 1 / 2**14 of a source in order.
RANGE_BITS = 14
_PLACE_BITS = 62


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(text_or_empty(text), F.lit(f"[^{SPACE}]+")).cast("long")


def random_order(doc_id: str, text: str) -> Column:
    """A place in [0, 2**62) that depends on the document only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(f"`{doc_id}`"), text_or_empty(text)), 64 - _PLACE_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size) with the target of each source.

    Put the sources in order of limit / weight.  If those before some source take
    their limit, the rest is shared at a level (words per unit of weight).  The level
    rises as long as a source is at its limit and falls afterwards, so the highest one
    is final.  The table has one row per source.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights))) + 1
    limited = sizes.withColumns(
        {"weight": F.element_at(F.array(*map(F.lit, weights)), turn), "limit": F.col("source_size") * float(max_epochs)}
    )
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def left(total: str, taken: str) -> Column:
        return F.sum(total).over(everything) - F.coalesce(F.sum(taken).over(before), F.lit(0.0))

    levels = limited.withColumn("level", left("source_size", "limit") / left("weight", "weight"))
    target = F.least("limit", F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """One row per document: doc_id, source, size, place, source_size, target, epochs, again and taken.

    The mix takes a document ``epochs`` times whole and its first ``again`` words once more:
    ``taken`` words together.  ``place`` is its place in the random order.
    """
    rows = stored(
        docs.select(
            F.col(f"`{doc_id}`").alias("doc_id"),
            F.col(f"`{source}`").alias("source"),
            word_count(text).alias("size"),
            random_order(doc_id, text).alias("place"),
        )
    ).withColumn("range", F.shiftright("place", _PLACE_BITS - RANGE_BITS))
    ranges = stored(rows.groupBy("source", "range").agg(F.sum("size").alias("words")))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    starts = ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    budgets = _join_source(starts, targets)
    along = Window.partitionBy("source", "range").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = _join_source(rows.withColumn("along", F.coalesce(F.sum("size").over(along), F.lit(0))), budgets, "range")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    again = F.greatest(F.lit(0), F.least("size", rest - F.col("before") - F.col("along")))
    return (
        placed.withColumn("epochs", epochs)
        .withColumn("again", again)
        .withColumn("taken", F.col("epochs") * F.col("size") + F.col("again"))
        .drop("before", "along", "range")
    )


def _join_source(left: DataFrame, right: DataFrame, *also: str) -> DataFrame:
    """Inner join on ``source``, where NULL is a source like any other, and on ``also``."""
    names = ("source", *also)
    renamed = right.withColumnsRenamed({name: f"right_{name}" for name in names})
    same = [F.col(name).eqNullSafe(F.col(f"right_{name}")) for name in names]
    return left.join(renamed, same).drop(*(f"right_{name}" for name in names))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed documents themselves: each row of ``docs`` as often as the plan takes it.

    The plan comes down to three numbers per source (full turns, the last place taken once
    more, and the words taken there), so the texts stay where they are.
    """
    plan = plan_mix(docs, doc_id, text, source, **options)
    more = F.col("again") > 0
    turns = stored(
        plan.groupBy("source").agg(
            F.first("epochs").cast("int").alias("epochs"),
            F.max(F.when(more, F.col("place"))).alias("last"),
            F.max_by(F.when(more, F.col("again")), F.when(more, F.col("place"))).alias("words"),
        )
    )
    if turns.count() <= FEW_SOURCES:
        turns = F.broadcast(turns)
    rows = docs.select(
        F.struct("*").alias("row"), F.col(f"`{source}`").alias("source"), random_order(doc_id, text).alias("place")
    )
    # One entry per copy: the number of words to take, or -1 for the whole text.
    once_more = F.when(F.col("place") < F.col("last"), F.array(F.lit(-1).cast("long"))).when(
        F.col("place") == F.col("last"), F.array("words")
    )
    copies = F.concat(F.array_repeat(F.lit(-1).cast("long"), F.col("epochs")), F.coalesce(once_more, F.array().cast("array<long>")))
    taken = _join_source(rows, turns).select("row", F.explode(copies).alias("words"))
    first_words = F.format_string(f"^(?:[{SPACE}]*+[^{SPACE}]++){{%d}}+", "words")
    first = F.regexp_substr(F.col(f"row.`{text}`"), first_words)
    content = F.when(F.col("words") < 0, F.col(f"row.`{text}`")).otherwise(first)
    return taken.select(
        *(content.alias(c) if c.lower() == text.lower() else F.col(f"row.`{c}`") for c in docs.columns)
    )
