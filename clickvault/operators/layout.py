"""Physical layout: clustered writes and a data-skipping report.

Parquet keeps min/max statistics per file and row group.  Writing rows range
partitioned and sorted on the columns readers filter by gives each file a
narrow value range, so filters on those columns skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURVE_BITS = 6
SAMPLED = 10_000
_PLACE = "_curve_place"


def clustered(df: DataFrame, cluster_by: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort rows by ``cluster_by``.

    ``repartitionByRange`` samples the data to pick split points, so each
    output partition, and hence each file, holds a contiguous key range even
    when one key is much more frequent than the others.
    """
    cols = [F.col(c) for c in cluster_by]
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *cols)
    else:
        ranged = df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)


def curve_clustered(df: DataFrame, cluster_by: Sequence[str], num_partitions: int, bits: int = CURVE_BITS) -> DataFrame:
    """Range-partition and sort rows along a Z-order curve through the columns ``cluster_by``.

    ``clustered`` gives only its first column narrow ranges per file.  Here every column gets
    some, so a filter on any one of them skips files.  Each value is ranked among 2**``bits``
    quantiles of its column, taken from a sample of about ``SAMPLED`` rows, and the ranks' bits
    are interleaved.  NULL has the lowest rank.
    """
    count = df.count()
    sample = df.select(*cluster_by).sample(min(1.0, SAMPLED / max(count, 1)), seed=1).limit(2 * SAMPLED).collect()
    place = F.lit(0).cast("long")
    for at, column in enumerate(cluster_by):
        values = sorted(r[column] for r in sample if r[column] is not None)
        cuts = [values[len(values) * k >> bits] for k in range(1, 1 << bits)] if values else []
        rank = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(column))) if cuts else F.lit(0)
        rank = F.when(F.col(column).isNull(), 0).otherwise(rank)
        for bit in range(bits):
            single = F.shiftright(rank, bit).bitwiseAND(F.lit(1)).cast("long")
            place = place + F.shiftleft(single, bit * len(cluster_by) + at)
    along = df.withColumn(_PLACE, place)
    return along.repartitionByRange(num_partitions, _PLACE).sortWithinPartitions(_PLACE, *cluster_by).drop(_PLACE)


def write_clustered(
    df: DataFrame,
    path: str,
    cluster_by: Sequence[str],
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` as Parquet with files ordered and range-split by ``cluster_by``.

    Range partitioning first samples its input to choose split points.  That runs the
    steps after the last shuffle of ``df`` twice, so rows are to be counted
    (``observe``) after ``clustered``, not before.
    """
    writer = clustered(df, [*partition_by, *cluster_by], num_partitions).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def skipping_report(table: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Files and bytes a filter ``column IN values`` must read versus can skip.

    Per-file minimum and maximum of ``column`` are computed from the data
    (the same statistics Parquet footers hold); a file must be read when some
    filter value lies within its range.  One row: files_total, files_read,
    files_pruned, bytes_read, bytes_pruned and pruned_pct, the share of files
    skipped in percent (0 without files).
    """
    ranges = table.groupBy(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
    ).agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    hit = F.lit(False)
    for v in values:
        hit = hit | ((F.col("lo") <= F.lit(v)) & (F.col("hi") >= F.lit(v)))
    marked = ranges.withColumn("must_read", F.coalesce(hit, F.lit(False)))
    return marked.agg(
        F.count(F.lit(1)).alias("files_total"),
        F.count_if("must_read").alias("files_read"),
        F.count_if(~F.col("must_read")).alias("files_pruned"),
        F.coalesce(F.sum(F.when(F.col("must_read"), F.col("file_size"))), F.lit(0)).cast("long").alias("bytes_read"),
        F.coalesce(F.sum(F.when(~F.col("must_read"), F.col("file_size"))), F.lit(0)).cast("long").alias("bytes_pruned"),
    ).select(
        F.lit(column).alias("filter_column"),
        "files_total",
        "files_read",
        "files_pruned",
        "bytes_read",
        "bytes_pruned",
        F.when(
            F.col("files_total") > 0,
            F.round(F.col("files_pruned") / F.col("files_total") * 100, 2),
        ).otherwise(F.lit(0.0)).alias("pruned_pct"),
    )
