"""A ledger of ids seen before, so that new rows need not meet the whole old table.

Every delivery adds one part: its distinct ids, spread over ``BUCKETS`` folders by hash,
and for each bucket a Bloom filter.  To find which ids of a new delivery are known, the
filters are asked first (two bytes per id ever seen), and only the buckets that may hold
one are opened.  The answer is exact: the filters only say where to look.

A filter is a row of bitmaps of ``BITS`` bits.  An id sets two bits of one bitmap, and a
bitmap serves about ``IDS_PER_BITMAP`` ids, so one unknown id in 70 opens a bucket for
nothing.  When there are ``MAX_PARTS`` parts they are merged into one.

A reader names the last batch it wants, so a repeated step never meets its own ids.  NULL
is no id.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvault.operators.parts import Parts
from clickvault.session import FileSystem

BUCKETS = 64
BITS = 32_768
IDS_PER_BITMAP = 2_048
MAX_PARTS = 32


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _bitmap(key: Column, bitmaps: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("bitmap"), key), F.lit(bitmaps))


def _bits(key: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(which), key), F.lit(BITS)) for which in (1, 2)]


def _is_set(bits: Column, at: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, F.pmod(at, F.lit(8)).cast("int")) == 1


class SeenIds:
    """Ids of all batches so far, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.parts, self._fs = spark, Parts(spark, path), FileSystem(spark)

    def add(self, ids: DataFrame, first: int, last: int) -> None:
        """Store the distinct values of the only column of ``ids`` as those of batches ``first`` to ``last``."""
        keys = ids.toDF("key").where("key IS NOT NULL").distinct()
        self.parts.put(first, last, lambda folder: self._write(keys, folder))

    def _write(self, keys: DataFrame, folder: str) -> None:
        placed = keys.withColumn("bucket", _bucket(F.col("key"))).repartition("bucket")
        placed.write.partitionBy("bucket").parquet(f"{folder}/ids")
        stored, key = self._read_ids(f"{folder}/ids"), F.col("key")
        bitmaps = max(1, math.ceil(stored.count() / BUCKETS / IDS_PER_BITMAP))
        filters = (
            stored.select("bucket", _bitmap(key, bitmaps).alias("bitmap"), F.explode(F.array(*_bits(key))).alias("at"))
            .groupBy("bucket", "bitmap")
            .agg(F.bitmap_construct_agg("at").alias("bits"))
        )
        filters.write.parquet(f"{folder}/filters/bitmaps={bitmaps}")

    def _read_ids(self, path: str, buckets: list[int] | None = None) -> DataFrame:
        folders = [path] if buckets is None else [f"{path}/bucket={b}" for b in buckets]
        return self.spark.read.schema("key string, bucket int").option("basePath", path).parquet(*folders)

    def buckets_to_open(self, keys: DataFrame, until: int) -> list[tuple[tuple[int, int], list[int]]]:
        """For each part the buckets whose filter may hold one of ``keys`` (column key)."""
        key, parts = F.col("key"), self.parts.covering(until)
        asked = []
        for number, part in enumerate(parts):
            folder = f"{self.parts.folder(part)}/filters"
            (bitmaps,) = self._fs.list_dirs(folder)
            filters = self.spark.read.schema("bucket int, bitmap long, bits binary").parquet(f"{folder}/{bitmaps}")
            bitmap = _bitmap(key, int(bitmaps.split("=")[1]))
            placed = keys.select("key", _bucket(key).alias("bucket"), bitmap.alias("bitmap"))
            may_hold = reduce(lambda a, b: a & b, (_is_set(F.col("bits"), at) for at in _bits(key)))
            met = placed.join(filters, ["bucket", "bitmap"]).where(may_hold)
            asked.append(met.select(F.lit(number).alias("part"), "bucket"))
        if not asked:
            return []
        rows = reduce(DataFrame.unionByName, asked).distinct().collect()  # at most MAX_PARTS * BUCKETS
        return [(part, sorted(r.bucket for r in rows if r.part == number)) for number, part in enumerate(parts)]

    def known(self, ids: DataFrame, until: int) -> DataFrame:
        """Those values of the only column of ``ids`` that the batches up to ``until`` hold, each once."""
        name = ids.columns[0]
        keys = ids.toDF("key").where("key IS NOT NULL").distinct()
        held = [
            self._read_ids(f"{self.parts.folder(part)}/ids", buckets).select("key")
            for part, buckets in self.buckets_to_open(keys, until)
            if buckets
        ]
        if not held:
            return ids.limit(0)
        return keys.join(reduce(DataFrame.unionByName, held), "key", "left_semi").toDF(name)

    def merge(self, until: int) -> None:
        """Turn the parts up to batch ``until`` into one if there are ``MAX_PARTS`` of them."""
        parts = self.parts.covering(until)
        if len(parts) >= MAX_PARTS:
            every = [self._read_ids(f"{self.parts.folder(part)}/ids").select("key") for part in parts]
            self.add(reduce(DataFrame.unionByName, every), parts[0][0], parts[-1][1])
