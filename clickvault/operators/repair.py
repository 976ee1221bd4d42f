"""Winning back bronze values that arrived under another spelling of their field.

Ingestion keeps a key such as ``Quantity`` in ``_rescued_data`` when the table has a column
``quantity``.  A repair moves such values into their column where it is NULL.  Of several
keys for one column the first in text order with a value is taken.  Taken keys leave
``_rescued_data``; keys whose column had a value stay, as do lines rescued whole.  No value
of a column changes, so a second repair finds nothing to do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvault.operators.erase import rewrite_files
from clickvault.sources.landing import RESCUED, parsed_fields, quoted

_KEYS, _TAKEN = "_rescued_keys", "_taken_keys"


def _key_for(column: str) -> Column:
    """The rescued key that ``column`` takes, NULL if it takes none."""
    fitting = F.map_filter(_KEYS, lambda k, v: (F.lower(k) == column.lower()) & v.isNotNull())
    return F.when(F.col(quoted(column)).isNull(), F.array_min(F.map_keys(fitting)))


def repair_rows(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bronze rows with rescued values moved into the payload ``columns`` they belong to."""
    missing = {c: F.lit(None).cast("string") for c in columns if c not in bronze.columns}
    read = bronze.withColumns({**missing, _KEYS: parsed_fields(F.col(RESCUED))})
    # One entry per column, worked out before any column changes.
    read = read.withColumn(_TAKEN, F.array(*map(_key_for, columns)))
    rest = F.map_filter(_KEYS, lambda k, v: ~F.coalesce(F.array_contains(F.array_compact(_TAKEN), k), F.lit(False)))
    left = F.when(F.size(F.array_compact(_TAKEN)) == 0, F.col(RESCUED)).when(F.size(rest) > 0, F.to_json(rest))
    rescued = F.when(F.col(_KEYS).isNull(), F.col(RESCUED)).otherwise(left)
    values = {
        c: F.coalesce(F.col(quoted(c)), F.try_element_at(_KEYS, F.get(_TAKEN, F.lit(place))))
        for place, c in enumerate(columns)
    }
    return read.withColumn(RESCUED, rescued).withColumns(values).drop(_KEYS, _TAKEN)


def moved_values(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name and the number of values that a repair moves into it, for columns with any."""
    keyed = bronze.where(F.col(RESCUED).isNotNull()).withColumn(_KEYS, parsed_fields(F.col(RESCUED)))
    filled = F.array(*(F.when(_key_for(c).isNotNull(), F.lit(c)) for c in columns))
    names = keyed.select(F.explode(filled).alias("column_name")).where("column_name IS NOT NULL")
    return names.groupBy("column_name").agg(F.count(F.lit(1)).alias("values_moved"))


def repair_table(spark: SparkSession, path: str, columns: Sequence[str]) -> dict[str, int]:
    """Repair the bronze table at ``path`` in place; returns the number of values moved per column.

    Only files that hold a value to move are written again.
    """
    table = spark.read.option("mergeSchema", "true").parquet(path)
    moved = {r.column_name: r.values_moved for r in moved_values(table, columns).collect()}
    if moved:
        fields = parsed_fields(F.col(RESCUED))
        names = F.transform(F.map_keys(fields), F.lower)
        rewrite_files(
            spark, path, F.arrays_overlap(names, F.array(*(F.lit(c.lower()) for c in moved))), lambda rows: repair_rows(rows, columns)
        )
    return moved
