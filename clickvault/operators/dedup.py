"""Batch deduplication that keeps each key's first arrival.

The first row of each key is found with one aggregate, ``min`` over a struct
whose leading fields are the arrival order and whose remaining fields are the
row itself.  Unlike a ``row_number`` window, the aggregate combines rows on the
map side before the shuffle, so a key holding a large share of all rows (the
NULL key, a replayed event) never arrives whole at one task.  Ties in arrival
order are broken by the row's own values, so the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvault.session import written
from clickvault.sources.landing import quoted

_FIRST = "_first"
_HASH = "_key_hash"
# Up to so many repeated keys are sent to every task, eight bytes each.
BROADCAST_KEYS = 4_000_000


def nulls_last(c: Column) -> list[Column]:
    """Order fields that sort ``c`` ascending with NULLs after every value."""
    return [c.isNull(), c]


def bronze_arrival_order() -> list[Column]:
    """Arrival order of bronze rows: ingestion time, landing file, then the
    row's position ``id`` as an integer (rows without a position last)."""
    return [F.col("_ingested_at"), F.col("_source_file"), *nulls_last(F.col("id").try_cast("long"))]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys`` value (NULL is one group): the first in ``order``."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    ordered = F.struct(
        *[o.alias(f"_order{i}") for i, o in enumerate(order)],
        *[F.col(quoted(c)) for c in payload],
    )
    first = df.groupBy(*keys).agg(F.min(ordered).alias(_FIRST))
    return first.select(*[F.col(c) if c in keys else F.col(_FIRST)[c].alias(c) for c in df.columns])


def keep_first_stored(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The rows of ``keep_first``, for stored rows, which can be read more than once.

    A first pass over ``keys`` alone finds the hashes that more than one row has.  Rows with
    another hash are the only ones of their key and stay where they are; just the rest is
    shuffled and compared.  With very many repeated keys all rows are.
    """
    hashed = F.xxhash64(*(F.col(quoted(k)) for k in keys)).alias(_HASH)
    repeated = written(df.groupBy(hashed).count().where("count > 1").select(_HASH), "repeated_keys")
    if repeated.count() > BROADCAST_KEYS:
        return keep_first(df, keys, order)
    columns = [F.col(quoted(c)) for c in df.columns]
    rows, repeated = df.select(*columns, hashed), F.broadcast(repeated)
    single = rows.join(repeated, _HASH, "left_anti").select(*columns)
    return single.unionByName(keep_first(rows.join(repeated, _HASH, "left_semi").select(*columns), keys, order))


def dedup_first_arrival(df: DataFrame, keys: Sequence[str] = ("event_id",)) -> DataFrame:
    """Bronze rows deduplicated on ``keys``, keeping each key's first arrival."""
    return keep_first(df, keys, bronze_arrival_order())
