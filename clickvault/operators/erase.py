"""Erasing or changing rows of a stored Parquet table by rewriting only the files that hold them.

One pass counts, per file, the rows concerned.  Files without any stay untouched.  Each of
the others is written again, rows in the same order, and takes the place and name of the
old file in one atomic step.  A reader therefore finds every file either as it was or as it
will be, never a partly written one, and no copy of an erased row is left.  A query that
listed the files before the step may have to be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvault.session import FileSystem, checkpoint_root


@dataclass
class Rewritten:
    rows_before: int
    rows_matched: int
    files_rewritten: int


def erase_rows(spark: SparkSession, path: str, matches: Column) -> Rewritten:
    """Erase the rows of the table at ``path`` for which ``matches`` is true; NULL keeps a row."""
    return rewrite_files(spark, path, matches, lambda rows: rows.where(~F.coalesce(matches, F.lit(False))))


def rewrite_files(
    spark: SparkSession, path: str, matches: Column, change: Callable[[DataFrame], DataFrame]
) -> Rewritten:
    """Apply ``change`` to the files of the table at ``path`` that hold a row for which ``matches`` is true.

    ``change`` gets whole files and may drop rows, change values and add columns, each row by itself.
    """
    hit = F.coalesce(matches, F.lit(False))
    table = spark.read.option("mergeSchema", "true").parquet(path)
    per_file = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(hit).alias("hits"), F.max("_metadata.file_size").alias("size")
    )
    checkpoint_root(spark)
    per_file = per_file.checkpoint()
    rows, hits = per_file.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum("hits"), F.lit(0))).first()
    # File names only; Spark's own list of the table's files is longer.
    found = per_file.where("hits > 0").select("file", "size").collect()
    if found:
        with _unsplit_files(spark, max(r.size for r in found)):
            _rewrite(spark, path, [r.file for r in found], change)
    return Rewritten(rows, hits, len(found))


@contextmanager
def _unsplit_files(spark: SparkSession, largest: int) -> Iterator[None]:
    """Meanwhile files of up to ``largest`` bytes are each read by one task, so their rows need no shuffle."""
    wanted = {"spark.sql.files.maxPartitionBytes": str(largest), "spark.sql.files.minPartitionNum": "1"}
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _rewrite(spark: SparkSession, path: str, files: list[str], change: Callable[[DataFrame], DataFrame]) -> None:
    fs = FileSystem(spark)
    staging = f"{path.rstrip('/')}/_erasing/{uuid.uuid4().hex}"
    given = spark.read.option("mergeSchema", "true").parquet(*files)
    changed = change(given.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")))
    key = F.lower(F.hex(F.xxhash64("_file")))
    placed = changed.withColumn("_key", key).sortWithinPartitions("_key", "_row")
    placed.drop("_file", "_row").write.partitionBy("_key").option("maxRecordsPerFile", 0).parquet(staging)
    names = spark.createDataFrame([(f,) for f in files], "_file string").select("_file", key.alias("key"))
    left = set(fs.list_dirs(staging))
    for file, folder in names.collect():
        if f"_key={folder}" in left:
            (new,) = fs.list_files(f"{staging}/_key={folder}")
        else:  # nothing stays of this file
            given.limit(0).coalesce(1).write.parquet(f"{staging}/empty_{folder}")
            (new,) = fs.list_files(f"{staging}/empty_{folder}")
        fs.replace_file(new, file)


def erase_everywhere(spark: SparkSession, tables: dict[str, tuple[str, Column]]) -> DataFrame:
    """Erase from every table of ``{name: (path, matches)}``; one row per table with its row counts."""
    rows = []
    for name, (path, matches) in tables.items():
        done = erase_rows(spark, path, matches)
        rows.append((name, done.rows_before, done.rows_matched, done.rows_before - done.rows_matched))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_erased long, rows_after long")
