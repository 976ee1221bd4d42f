"""Incremental ingestion of landing lines into the append-only bronze table.

A Structured Streaming query reads new landing input (files of a landing
folder, or appended files of a lines table) and hands each micro-batch to
``foreachBatch``.  Per batch: parse the lines once (persisted), extend the
stored schema with the batch's new keys, project the rows, and write them to
``<bronze>/_batch_id=<n>`` with overwrite, so a retried batch replaces its own
output instead of duplicating it.  The checkpoint records which input files
were processed, so each file is loaded exactly once, a run without new files
adds nothing, and a stopped run resumes where it left off.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvault.session import FileSystem
from clickvault.sources.landing import SchemaStore, bronze_rows, quoted, staged_lines

BATCH_COLUMN = "_batch_id"


class BronzeIngestion:
    """Load landing lines into bronze incrementally, evolving the schema."""

    def __init__(self, spark: SparkSession, bronze_path: str, checkpoint_path: str, schema_path: str,
                 evolve: bool = True):
        """``evolve=False`` keeps the stored columns fixed: new keys are rescued instead."""
        self.spark = spark
        self.evolve = evolve
        self.bronze_path = bronze_path.rstrip("/")
        self.checkpoint_path = checkpoint_path
        self.schemas = SchemaStore(spark, schema_path)

    def load_batch(self, lines: DataFrame, batch_id: int) -> list[str]:
        """Ingest one batch of lines; returns the bronze columns after it."""
        staged = staged_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            known = self.schemas.load()
            rows, columns = bronze_rows(staged, known, evolve=self.evolve)
            if columns != known:
                self.schemas.save(columns)
            rows.write.mode("overwrite").parquet(f"{self.bronze_path}/{BATCH_COLUMN}={batch_id}")
            return columns
        finally:
            staged.unpersist()

    def run(self, lines_stream: DataFrame) -> None:
        """Process everything available now, then stop (a triggered, resumable run).

        Limit the size of micro-batches with ``max_files`` of the stream readers.
        """
        writer = (
            lines_stream.writeStream.foreachBatch(lambda df, i: self.load_batch(df, i))
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(availableNow=True)
        )
        writer.start().awaitTermination()

    def latest_batch(self) -> int:
        """Number of the newest batch in bronze, -1 if there is none."""
        names = FileSystem(self.spark).list_dirs(self.bronze_path)
        return max((int(n.split("=")[1]) for n in names if n.startswith(f"{BATCH_COLUMN}=")), default=-1)

    def read(self, after: int | None = None, until: int | None = None) -> DataFrame:
        """The bronze table, later columns NULL in earlier rows; optionally only batches ``after`` or ``until`` one."""
        df = self.spark.read.option("mergeSchema", "true").parquet(self.bronze_path)
        if after is not None:
            df = df.where(F.col(BATCH_COLUMN) > after)
        if until is not None:
            df = df.where(F.col(BATCH_COLUMN) <= until)
        columns = self.schemas.load()
        tail = ["_rescued_data", "_ingested_at", "_source_file", "_file_modified_at", "_line_no"]
        return df.select(*map(quoted, columns), *[c for c in tail if c in df.columns])
