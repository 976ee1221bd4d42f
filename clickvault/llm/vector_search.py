"""Exact top-k search by inner product, pruned by vector length and coordinates.

Every query meets every candidate, block against block: candidates and queries are
cut into blocks of bounded size, and one task compares one block of each.  Inside a
block the candidates are sorted by length into buckets, longest first.  The k-th best
score found so far, divided by the lengths of the query and of the bucket's longest
vector, is the cosine that a vector of this bucket must reach at least:

* above 1: neither this bucket nor any later one can improve the query's list;
* high: few directions qualify.  The query's largest coordinate and the cosine bound
  the same coordinate of a qualifying unit vector, and only vectors inside that
  interval are multiplied (coordinate pruning);
* low: only the vectors long enough to reach the score are multiplied (length pruning).

Surviving products are exact integers, so results never depend on the pruning.

Vectors are used as floor(scale * x).  Defined results: NULL vectors and those with
NULL or non-finite components take no part; a query is compared with every row but
those of its own id; ties go to the smaller id; products must fit 64 bits.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickvault.llm.columns import stored

SCALE = 256
CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 2_048
BUCKET = 1_024
# From this cosine on, coordinates prune better than lengths.
HIGH_COSINE = 0.7
# Whole numbers up to here are exact as doubles.
_EXACT = 2.0**53
_UNSET = np.iinfo(np.int64).min
_TINY, _SLACK = 1e-300, 1e-7

TOP_K_SQL = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
  FROM embeddings
  WHERE embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         CAST(list_sum(list_transform(range(1, len(q.v) + 1), lambda i: q.v[i] * c.v[i])) AS BIGINT) AS score
  FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
  WHERE q.vec_id % 50 = 0
)
SELECT query_id, rank, vec_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM scored)
WHERE rank <= 5
"""


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding", scale: int = SCALE
) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best candidates of every query.

    ``is_query`` says which rows of ``vectors`` are queries; all rows are candidates.
    """
    whole = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = stored(
        vectors.where(usable(F.col(f"`{vector}`")) & F.col(f"`{vec_id}`").isNotNull()).select(
            F.col(f"`{vec_id}`").alias("id"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")
        )
    )
    count, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    candidate_blocks = max(1, math.ceil(count / CANDIDATES_PER_BLOCK))
    query_blocks = max(1, math.ceil(asking / QUERIES_PER_BLOCK))

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    candidates = rows.select("id", "v", block(candidate_blocks).alias("c")).select("*", every(query_blocks).alias("q"))
    queries = rows.where("asks").select("id", "v", block(query_blocks).alias("q")).select(
        "*", every(candidate_blocks).alias("c")
    )

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        return _best_of_block(asked, held, k)

    best = (
        queries.groupBy("c", "q")
        .cogroup(candidates.groupBy("c", "q"))
        .applyInArrow(compare, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Vectors as rows; components that a shorter vector lacks are 0."""
    column = table.column("v").combine_chunks()
    lengths = column.value_lengths().to_numpy()
    matrix = np.zeros((len(table), width))
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


def _best_of_block(asked: pa.Table, held: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of one block for each query of another."""
    found = np.zeros((3, 0), np.int64)
    if len(asked) and len(held):
        width = max(pc.max(pc.list_value_length(t.column("v"))).as_py() for t in (asked, held))
        queries, vectors = _matrix(asked, width), _matrix(held, width)
        ids, lengths = held.column("id").to_numpy(), np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths)
        ids, vectors, lengths = ids[order], vectors[order], lengths[order]
        query_lengths = np.linalg.norm(queries, axis=1)
        if query_lengths.max() * lengths[0] >= _EXACT:
            queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
        lists = _Lists(asked.column("id").to_numpy(), queries, k)
        _search(lists, query_lengths, ids, vectors, lengths)
        found = lists.rows()
    return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))


class _Lists:
    """The best candidates found so far for each query of a block, best first."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries = ids, queries
        self.scores = np.full((len(ids), k), _UNSET, np.int64)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        """Multiply the queries ``rows`` with ``vectors`` and keep what improves their lists."""
        k = self.scores.shape[1]
        products = (self.queries[rows] @ vectors.T).astype(np.int64)
        products[self.query_ids[rows][:, None] == ids] = _UNSET
        bar = self.scores[rows, -1]
        if products.shape[1] > k:
            bar = np.maximum(bar, np.partition(products, -k, axis=1)[:, -k])
        # Whatever equals the k-th best stays for now: ties are settled by id.
        row, column = np.nonzero((products >= bar[:, None]) & (products != _UNSET))
        owner = np.concatenate([np.repeat(np.arange(len(rows)), k), row])
        scores = np.concatenate([self.scores[rows].ravel(), products[row, column]])
        found = np.concatenate([self.found[rows].ravel(), ids[column]])
        order = np.lexsort((found, ~scores, owner))
        best = order[np.searchsorted(owner[order], np.arange(len(rows)))[:, None] + np.arange(k)]
        self.scores[rows], self.found[rows] = scores[best], found[best]

    def rows(self) -> np.ndarray:
        row, column = np.nonzero(self.scores != _UNSET)
        return np.stack([self.query_ids[row], self.found[row, column], self.scores[row, column]])


def _search(lists: _Lists, query_lengths: np.ndarray, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
    """Walk the buckets, the longest vectors first, and multiply what can still improve a list."""
    focus = np.abs(lists.queries).argmax(axis=1)
    for first in range(0, len(ids), BUCKET):
        bucket = slice(first, first + BUCKET)
        worst = lists.scores[:, -1]
        # A length that a vector needs to reach the k-th score, and the cosine that this bucket's longest needs.
        needed = np.where(worst > 0, worst / np.maximum(query_lengths, _TINY), 0.0) * (1 - _SLACK)
        cosine = needed / max(lengths[first], _TINY)
        if (cosine > 1).all():
            break
        long_enough = np.flatnonzero(cosine < HIGH_COSINE)
        if len(long_enough):
            n = int(np.searchsorted(-lengths[bucket], -needed[long_enough].min(), side="right"))
            lists.add(long_enough, vectors[bucket][:n], ids[bucket][:n])
        for row in np.flatnonzero((cosine >= HIGH_COSINE) & (cosine <= 1)):
            # A unit vector within this angle of the query has its coordinate within the same angle of the query's.
            along = vectors[bucket, focus[row]] / np.maximum(lengths[bucket], _TINY)
            own = np.arccos(np.clip(lists.queries[row, focus[row]] / query_lengths[row], -1, 1))
            angle = np.arccos(cosine[row])
            low, high = np.cos(min(np.pi, own + angle)), np.cos(max(0.0, own - angle))
            near = np.flatnonzero((along >= low - _SLACK) & (along <= high + _SLACK))
            if len(near):
                lists.add(np.array([row]), vectors[bucket][near], ids[bucket][near])
