"""Reports on the landing zone, before ingestion.

Files are ordered by arrival (``file_modified_at``, then path).  All reports
parse each line once with the same strict JSON rules as ingestion and reduce
with map-side-combining aggregates; only key names are ever grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvault.sources.landing import BLANK_LINE, line_kind, parsed_fields


def _file_order():
    return F.struct(F.col("file_modified_at").alias("at"), F.col("file_path").alias("path"))


def _keyed_lines(lines: DataFrame) -> DataFrame:
    """JSON-object lines exploded to one row per distinct top-level key."""
    line = F.col("line")
    objects = lines.filter(parsed_fields(line).isNotNull())
    return objects.select(
        "line_id",
        "file_path",
        "file_modified_at",
        F.explode(F.array_distinct(F.json_object_keys(line))).alias("field_name"),
    )


def infer_landing_schema(lines: DataFrame) -> DataFrame:
    """Distinct top-level keys with the first file holding each and the lines holding it."""
    keyed = _keyed_lines(lines)
    agg = keyed.groupBy("field_name").agg(
        F.min(_file_order()).alias("first"), F.count(F.lit(1)).alias("line_count")
    )
    return agg.select(
        "field_name",
        F.col("first.path").alias("first_file"),
        F.col("first.at").alias("first_seen_at"),
        "line_count",
    )


def schema_drift_by_file(lines: DataFrame) -> DataFrame:
    """Per file, the keys it adds to the schema known from earlier files.

    A key is new in the first file holding it, unless an earlier file holds a
    key equal to it ignoring case.  Keys are few, so this works on one row per
    key after a single aggregate.
    """
    firsts = _keyed_lines(lines).groupBy("field_name").agg(F.min(_file_order()).alias("first"))
    by_case = firsts.groupBy(F.lower("field_name").alias("folded")).agg(F.min("first").alias("group_first"))
    new = firsts.join(by_case, F.lower(firsts["field_name"]) == by_case["folded"]).filter(
        F.col("first") == F.col("group_first")
    )
    return new.groupBy(F.col("first.path").alias("file_path"), F.col("first.at").alias("file_modified_at")).agg(
        F.array_sort(F.collect_list("field_name")).alias("new_fields")
    )


def malformed_landing_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one complete JSON object."""
    return lines.filter(line_kind(F.col("line")) == "malformed").select(
        "line_id", "file_path", "line_no", F.length("line").cast("int").alias("line_length")
    )


def landing_file_inventory(lines: DataFrame) -> DataFrame:
    """Per file: line counts by kind, and JSON lines whose text occurred earlier.

    A JSON line is repeated unless it is the first occurrence of its text (in
    file order, then line number).  Each distinct text has one first
    occurrence, so the repeated lines of a file are its JSON lines minus the
    first occurrences it holds; no per-text list is ever built.
    """
    kinds = lines.withColumn("kind", line_kind(F.col("line")))
    per_file = kinds.groupBy("file_path").agg(
        F.min("file_modified_at").alias("file_modified_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "malformed").alias("malformed_lines"),
        F.count_if(F.col("kind") == "json").alias("json_lines"),
    )
    order = F.struct(F.col("file_modified_at"), F.col("file_path"), F.col("line_no"))
    # Texts are grouped by their SHA-256 digest: the shuffle carries 32 bytes
    # per line instead of the whole line.
    first_seen = (
        kinds.filter(F.col("kind") == "json")
        .groupBy(F.sha2(F.col("line"), 256).alias("digest"))
        .agg(F.min(order).alias("first"))
        .groupBy(F.col("first.file_path").alias("file_path"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    return per_file.join(first_seen, "file_path", "left").select(
        "file_path",
        "file_modified_at",
        "lines",
        "blank_lines",
        "malformed_lines",
        "json_lines",
        (F.col("json_lines") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("repeated_lines"),
    )
