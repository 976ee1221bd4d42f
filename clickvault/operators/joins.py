"""Equi-joins of a large fact table with a dimension, robust to hot keys.

A shuffle join sends every row of a key to one task.  When one key holds a
large share of the facts (a bot user with a tenth of all events) that task
does a tenth of the whole job.  ``salted_join`` spreads each hot key over
several tasks:

1. Count facts per key with a map-side-combined aggregate (over a narrow
   projection, usually just the key column of the raw input) and keep the keys
   holding more than ``rows_per_task`` rows; smaller keys fit in one task
   anyway.  There are at most total / ``rows_per_task`` such keys, so the list
   is broadcast with a proven bound.
2. Give each hot key ``ceil(rows / rows_per_task)`` salts.  A fact row of a hot
   key gets a salt from a hash of its own values (deterministic, so a retried
   task reproduces it); all other rows get salt 0.  Rows with a NULL key,
   which never match, are spread the same way so they do not pile up in one
   task either.
3. Replicate only the hot keys' dimension rows once per salt, and join on
   (key, salt).  The extra dimension rows number the total salts, a small
   fraction of the hot rows.

The result equals the plain equi-join for ``how`` in ("left", "inner") when
the dimension is unique on the key.  When the dimension is small enough,
Spark still broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvault.sources.landing import quoted

SALT = "_salt"
SALTS = "_salts"
# Rows one task handles comfortably; keys with more are salted.
ROWS_PER_TASK = 250_000


def _any_null(keys: list[str]):
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def hot_keys(keys: DataFrame, key: str | list[str], rows_per_task: int) -> DataFrame:
    """Keys of ``keys`` with more than ``rows_per_task`` rows, with their salt counts."""
    names = [key] if isinstance(key, str) else list(key)
    counts = keys.filter(~_any_null(names)).groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > F.lit(rows_per_task)).select(
        *names, F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias(SALTS)
    )


def salted_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str | list[str],
    how: str = "left",
    key_counts_from: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    null_salts: int = 64,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``facts.join(dim, key, how)`` with hot keys and NULL keys spread over several tasks.

    ``key_counts_from`` is where keys are counted (default ``facts``); pass a
    cheap projection of the raw input to avoid evaluating ``facts`` twice.
    ``hot`` may give the result of ``hot_keys`` computed earlier, for joins
    repeated over the same facts.
    """
    if how not in ("left", "inner"):
        raise ValueError("salted_join supports 'left' and 'inner'")
    names = [key] if isinstance(key, str) else list(key)
    if hot is None:
        counted = key_counts_from if key_counts_from is not None else facts.select(*names)
        hot = hot_keys(counted, names, rows_per_task)
    hot = F.broadcast(hot)
    row_hash = F.xxhash64(*[F.col(quoted(c)) for c in facts.columns])
    spread = F.pmod(row_hash, F.col(SALTS))
    salt = (
        F.when(_any_null(names), F.pmod(row_hash, F.lit(null_salts)))
        .when(F.col(SALTS).isNotNull(), spread)
        .otherwise(F.lit(0))
        .cast("int")
    )
    salted_facts = facts.join(hot, names, "left").select(*[F.col(quoted(c)) for c in facts.columns], salt.alias(SALT))
    salted_dim = dim.join(hot, names, "left").select(
        *[F.col(quoted(c)) for c in dim.columns],
        F.explode(
            F.when(F.col(SALTS).isNotNull(), F.sequence(F.lit(0), F.col(SALTS) - 1)).otherwise(F.array(F.lit(0)))
        ).alias(SALT),
    )
    return salted_facts.join(salted_dim, [*names, SALT], how).drop(SALT)
