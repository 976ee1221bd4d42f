"""Continuous replication of append-only tables into backups.

One streaming query per table copies the source's files into the replica.
The first micro-batch is the baseline (everything present when the stream
starts), later batches carry appended files, so no row written between a
baseline copy and the start of replication can be missed.  Each table has its
own checkpoint; stopping and restarting resumes without loss or repetition
(the Parquet sink commits each batch once through its metadata log).  After its
source has been restored from a backup, a replica is built anew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickvault.operators.backup import restart_after_restore
from clickvault.session import FileSystem
from clickvault.sources.landing import stream_parquet

STREAM_PREFIX = "backup_stream_"


@dataclass
class StreamStatus:
    name: str
    active: bool
    message: str


@dataclass
class SetStatus:
    table: str
    layer: str
    status: str
    source: str
    replica: str


SET_SCHEMA = (
    "table_name string, layer string, stream_name string, status string, source_rows long, replica_rows long"
)


class ReplicationStreams:
    """Start, stop and inspect named replication streams."""

    def __init__(self, spark: SparkSession, checkpoint_root: str):
        self.spark = spark
        self.checkpoint_root = checkpoint_root.rstrip("/")
        self.queries: dict[str, StreamingQuery] = {}

    def start(self, table: str, source_path: str, replica_path: str, available_now: bool = False) -> StreamingQuery:
        """Start replicating ``table`` from ``source_path`` into ``replica_path``."""
        name = STREAM_PREFIX + table
        schema = self.spark.read.parquet(source_path).schema
        checkpoint = restart_after_restore(self.spark, source_path, f"{self.checkpoint_root}/{table}", replica_path)
        writer = (
            stream_parquet(self.spark, source_path, schema)
            .writeStream.format("parquet")
            .queryName(name)
            .outputMode("append")
            .option("checkpointLocation", checkpoint)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        query = writer.start(replica_path)
        self.queries[name] = query
        return query

    def start_set(self, tables: dict, replica_root: str, available_now: bool = False) -> list[SetStatus]:
        """Start a stream for every table of ``{name: (layer, table_path)}``.

        Tables that are missing, or whose stream is active in this session, are left alone.
        """
        fs, out = FileSystem(self.spark), []
        for table, (layer, path) in tables.items():
            replica = f"{replica_root.rstrip('/')}/{layer}/{table}"
            if not fs.is_table(path):
                status = "no source"
            elif any(q.name == STREAM_PREFIX + table for q in self.spark.streams.active):
                status = "already active"
            else:
                self.start(table, path, replica, available_now)
                status = "started"
            out.append(SetStatus(table, layer, status, path, replica))
        return out

    def report(self, started: list[SetStatus]) -> DataFrame:
        """One row per table of a set: its stream, how it was started, and the rows of table and replica."""
        parts = [self.spark.createDataFrame([], SET_SCHEMA)]
        for s in started:
            names = [F.lit(v).alias(k) for k, v in
                     {"table_name": s.table, "layer": s.layer, "stream_name": STREAM_PREFIX + s.table, "status": s.status}.items()]
            if s.status == "no source":
                unknown = F.lit(None).cast("long")
                parts.append(self.spark.range(1).select(*names, unknown.alias("source_rows"), unknown.alias("replica_rows")))
                continue
            source = self.spark.read.parquet(s.source)
            replica = self.spark.read.schema(source.schema).parquet(s.replica)
            both = source.select(F.lit(1).alias("own")).unionByName(replica.select(F.lit(0).alias("own")))
            rows = [F.count_if(F.col("own") == own).alias(name) for name, own in (("source_rows", 1), ("replica_rows", 0))]
            parts.append(both.agg(*rows).select(*names, "source_rows", "replica_rows"))
        return reduce(DataFrame.unionByName, parts)

    def stop(self, table: str | None = None) -> list[StreamStatus]:
        """Stop one stream (by table name) or all; return their final status."""
        names = [STREAM_PREFIX + table] if table else list(self.queries)
        for name in names:
            query = self.queries.get(name)
            if query is not None and query.isActive:
                query.stop()
        return [s for s in self.status() if s.name in names]

    def status(self) -> list[StreamStatus]:
        return [
            StreamStatus(name, q.isActive, q.status.get("message", "") if q.isActive else "stopped")
            for name, q in self.queries.items()
        ]
