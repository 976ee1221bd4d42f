"""Co-occurrence of items within baskets (products viewed in one session).

The count of baskets holding both items of a pair is a sparse product
M^T M of the basket-item incidence matrix.  It is computed as a self-join of
distinct (basket, item) rows on the basket, keeping ordered pairs
(a < b), then counted per pair.

* Items held by fewer than ``min_baskets`` baskets are removed first: no pair
  containing them can reach the threshold, which prunes the rare tail
  without changing the result.
* A basket with k items yields k^2 / 2 pairs.  Baskets larger than
  ``block_size`` are split into ceil(k / block_size) blocks by a hash of the
  item, and the join key becomes (basket, block of a, block of b): each task
  then sees at most ``block_size``^2 pairs, and each unordered pair still
  meets exactly once (in the task of its own two blocks, where a < b keeps
  one orientation).  Only the rows of large baskets are replicated, once per
  block.
* An item in millions of baskets is spread over several tasks (see ``operators.joins``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvault.operators.joins import ROWS_PER_TASK, SALTS, salted_join


def co_occurring_pairs(
    baskets: DataFrame, basket_col: str, item_col: str, min_baskets: int = 2, block_size: int = 2000
) -> DataFrame:
    """Unordered item pairs (item_a < item_b) held together by at least ``min_baskets`` baskets."""
    incidence = (
        baskets.filter(F.col(basket_col).isNotNull() & F.col(item_col).isNotNull())
        .select(F.col(basket_col).alias("basket"), F.col(item_col).alias("item"))
        .distinct()
    )
    frequent = incidence.groupBy("item").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_baskets)
    hot = frequent.where(F.col("n") > ROWS_PER_TASK).select("item", F.ceil(F.col("n") / ROWS_PER_TASK).cast("int").alias(SALTS))
    kept = salted_join(incidence, frequent.select("item"), "item", "inner", hot=hot)
    large = (
        kept.groupBy("basket")
        .agg(F.count(F.lit(1)).alias("k"))
        .filter(F.col("k") > block_size)
        .select("basket", F.ceil(F.col("k") / F.lit(block_size)).cast("int").alias("blocks"))
    )
    blocked = (
        kept.join(large, "basket", "left")
        .withColumn("blocks", F.coalesce(F.col("blocks"), F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))
    )
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = blocked.select("basket", F.col("item").alias("item_a"), F.col("block").alias("block_a"),
                       every_block.alias("block_b"))
    b = blocked.select("basket", F.col("item").alias("item_b"), every_block.alias("block_a"),
                       F.col("block").alias("block_b"))
    pairs = a.join(b, ["basket", "block_a", "block_b"]).filter(F.col("item_a") < F.col("item_b"))
    return (
        pairs.groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )
