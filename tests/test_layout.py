"""A curve through two columns lets filters on either of them skip files."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickvault.operators.layout import clustered, curve_clustered, skipping_report


def test_filters_on_either_column_skip_files(spark, scratch_dir):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 10 == 0, "u0042").otherwise(F.format_string("u%04d", F.pmod(F.xxhash64("id"), F.lit(900)))).alias("user"),
        F.when(F.col("id") % 97 > 0, F.format_string("p%03d", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(300)))).alias("product"),
    )
    pruned = {}
    for name, laid in {"curve": curve_clustered(rows, ["user", "product"], 64), "sorted": clustered(rows, ["user", "product"], 64)}.items():
        laid.write.parquet(f"{scratch_dir}/{name}")
        table = spark.read.parquet(f"{scratch_dir}/{name}")
        assert table.exceptAll(rows).count() == 0 and table.count() == 20_000
        for column, value in (("user", "u0500"), ("product", "p100")):
            pruned[name, column] = skipping_report(table, column, [value]).first().pruned_pct
    assert pruned["curve", "user"] > 60 and pruned["curve", "product"] > 60
    assert pruned["sorted", "product"] < 20


def test_empty_and_null_columns_are_laid_out(spark):
    rows = spark.createDataFrame([(None, None)] * 3, "user string, product string")
    assert curve_clustered(rows, ["user", "product"], 4).count() == 3
    assert curve_clustered(rows.limit(0), ["user", "product"], 4).count() == 0
