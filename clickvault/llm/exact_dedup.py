"""Exact deduplication of texts, safe against groups of millions of copies.

Texts are equal when they are the same after every run of ASCII white space is
replaced by one space.  Of equal texts the row with the smallest document id
stays (NULL ids last; of rows that also share the id, exactly one).

Copies are heavily skewed: one boilerplate text may fill a third of the table,
and an ordinary shuffle would send all of it to one task.  So the digests are
split first:

1. A Misra-Gries summary (``approx_top_k``, mergeable and of fixed size) names
   up to ``HEAVY`` digests that may be frequent.
2. An exact aggregate over just those digests verifies their sizes and finds the
   row that stays.  It combines before the shuffle and has at most ``HEAVY``
   rows, so it is broadcast and settles all heavy copies where they are.
3. The remaining digests, none of which is frequent, are grouped by an ordinary
   shuffle.

Only (id, digest) rows are ever shuffled; texts are read and hashed once.

Defined results: a NULL text counts as empty, and empty texts equal each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickvault.llm.columns import SPACE, stored, text_or_empty

HEAVY = 1000
# Counters of the summary: a digest on more than about 1 / TRACKED of the rows is always found.
TRACKED = 8192

EXACT_DEDUP_SQL = r"""
WITH hashed AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id) = 1 AS kept,
       text_sha256
FROM hashed
WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text: str) -> Column:
    """SHA-256 (lowercase hex) of a text column after white space is normalised."""
    return F.sha2(F.regexp_replace(text_or_empty(text), f"[{SPACE}]+", " ").cast("binary"), 256)


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256."""
    rows = stored(
        docs.select(
            F.col(f"`{doc_id}`").alias("doc_id"),
            text_digest(text).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    # NULL ids sort last; the row number, fixed by the stored table, settles equal ids.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    summary = rows.select(F.explode(F.expr(f"approx_top_k(text_sha256, {HEAVY}, {TRACKED})")).alias("found"))
    suspects = summary.select(F.col("found.item").alias("text_sha256")).where("text_sha256 IS NOT NULL")
    winners = stored(
        rows.join(F.broadcast(suspects), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
    )
    split = rows.join(F.broadcast(winners), "text_sha256", "left")
    heavy = split.where(F.col("first").isNotNull())
    same = Window.partitionBy("text_sha256")
    rest = (
        rows.join(F.broadcast(winners), "text_sha256", "left_anti")
        .withColumn("first", F.min(order).over(same))
        .withColumn("group_size", F.count(F.lit(1)).over(same))
    )
    return heavy.unionByName(rest).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def document_key(doc_id: str, digest: Column) -> Column:
    """Id and text digest as one value; unlike a plain column it also joins NULL ids."""
    return F.struct(F.col(f"`{doc_id}`").alias("id"), digest.alias("digest"))


def keep_rows(docs: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``key`` found in column ``key`` of ``kept``, all columns as they are."""
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(kept.select("key"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the copies, all columns kept.

    Of rows that share both text and id (a row repeated as a whole) one stays.
    """
    kept = mark_copies(docs, doc_id, text).where("kept")
    return keep_rows(
        docs,
        document_key(doc_id, text_digest(text)),
        kept.select(document_key("doc_id", F.col("text_sha256")).alias("key")),
    )
