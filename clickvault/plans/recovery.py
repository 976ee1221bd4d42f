"""Recovery of the bronze table from its backup and the landing zone.

The backup is restored and compared with its copy row by row.  Landing files that the
backup has no row of arrived after it was taken; only they are read again.  A failure
stops the recovery, and without a backup no table changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvault.operators.backup import restore_table, verify_backup
from clickvault.operators.dedup import nulls_last
from clickvault.sources.landing import bronze_rows, staged_lines


def recover_bronze(spark: SparkSession, backup_path: str, landing: list[DataFrame], bronze_path: str) -> DataFrame:
    """Restore bronze into ``bronze_path`` and add the landing files that the backup lacks."""
    if restore_table(spark, bronze_path, backup_path) != "OK":
        raise RuntimeError(f"no backup to restore at {backup_path}")
    check = verify_backup(spark, "bronze", "bronze", bronze_path, backup_path).first()
    if check.status != "OK" or not check.content_match:
        raise RuntimeError(f"the restored table differs from its backup: {check.status}")
    restored = spark.read.parquet(bronze_path)
    present = restored.select(F.col("_source_file").alias("file_path")).distinct()
    lines = reduce(DataFrame.unionByName, landing).join(present, "file_path", "left_anti")
    staged = staged_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loaded, _ = bronze_rows(staged, [c for c in restored.columns if not c.startswith("_")])
        loaded.write.mode("append").parquet(bronze_path)
    finally:
        staged.unpersist()
    return spark.read.option("mergeSchema", "true").parquet(bronze_path)


def recovered_order() -> list[Column]:
    """Arrival order of recovered rows: those of the backup in their own order, then the loaded lines."""
    loaded = F.col("_file_modified_at").isNotNull()
    position = F.when(loaded, F.col("_line_no")).otherwise(F.col("id").try_cast("long"))
    arrived = F.when(loaded, F.col("_file_modified_at")).otherwise(F.col("_ingested_at"))
    return [loaded, arrived, F.col("_source_file"), *nulls_last(position)]
