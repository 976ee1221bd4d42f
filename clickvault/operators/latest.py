"""The latest row of every key, kept from changes that arrive late, repeated or out of order.

A change carries its key, a sequence number, whether it deletes, and the row.  The change
with the highest sequence wins, whenever it arrives.  Deletes are kept like any other
change, so an older upsert that comes later has no effect.

Each batch is reduced to one change per key and stored as one part; the table is the
winner over all parts.  Nothing stored is changed by a new batch, so a stopped run loses
nothing and a repeated one adds nothing.  From ``MAX_PARTS`` parts on they are merged,
which bounds what a reader has to compare.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvault.operators.parts import Parts

MAX_PARTS = 16


def winners(changes: DataFrame, key: str) -> DataFrame:
    """One change per key: the highest ``sequence``; of equal ones a delete, then the greatest row.

    ``changes`` has the key, ``sequence``, ``deleted`` and the struct ``row``.
    """
    best = F.max(F.struct("sequence", "deleted", "row")).alias("best")
    return changes.groupBy(key).agg(best).select(key, "best.*")


class LatestRows:
    """A table of latest rows under ``path``, fed by batches of changes."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.key, self.parts = spark, key, Parts(spark, path)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Take in one batch; the same batch number again replaces what it brought before."""
        self.parts.put(batch_id, batch_id, winners(changes, self.key).write.parquet)
        parts = self.parts.covering(batch_id)
        if len(parts) >= MAX_PARTS:
            self.parts.put(parts[0][0], batch_id, self._winners(batch_id).write.parquet)

    def _winners(self, until: int) -> DataFrame:
        stored = [self.spark.read.parquet(self.parts.folder(part)) for part in self.parts.covering(until)]
        return winners(reduce(DataFrame.unionByName, stored), self.key)

    def run(self, changes: DataFrame, checkpoint: str) -> None:
        """Take in everything a stream of changes has now, then stop; the next run resumes."""
        writer = changes.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint)
        writer.trigger(availableNow=True).start().awaitTermination()

    def read(self) -> DataFrame:
        """Key, the columns of the row, and ``last_changed``, the sequence of the change that brought it."""
        alive = self._winners(2**62).where(~F.col("deleted"))
        return alive.select(self.key, "row.*", F.col("sequence").alias("last_changed"))
