"""Table versions: commit history, point-in-time reads and change feeds.

Versioned tables are stored as full snapshots, one ``version`` partition per
write, next to a commit log (table_name, version, committed_at, operation,
num_rows).  Reading a version is a partition filter; the change feed between
two versions is a pair of set differences; validity intervals come from
grouping each distinct row's consecutive versions.

The commit log is metadata: one row per write of a table, independent of the
data volume.  The few small results taken to the driver here (a resolved
version number) come from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickvault.functions.masks import USER_COLUMNS
from clickvault.functions.timeparts import utc_date
from clickvault.operators.joins import salted_join

COMMIT_COLUMNS = ("table_name", "version", "committed_at", "operation", "num_rows")


def unique_commits(commits: DataFrame) -> DataFrame:
    """The commit log with each (table_name, version) once; repeated commits are copies."""
    return commits.dropDuplicates(["table_name", "version"])


def table_history(commits: DataFrame, table_name: str) -> DataFrame:
    """Versions of one table with commit time and operation, as recorded."""
    return (
        unique_commits(commits.filter(F.col("table_name") == F.lit(table_name)))
        .select("version", F.col("committed_at").alias("timestamp"), "operation")
    )


def latest_commit_per_table(commits: DataFrame) -> DataFrame:
    """The highest version of every table with its commit time, operation and row count."""
    newest = commits.groupBy("table_name").agg(
        F.max(F.struct("version", "committed_at", "operation", "num_rows")).alias("c")
    )
    return newest.select(
        "table_name",
        F.col("c.version").alias("latest_version"),
        F.col("c.committed_at").alias("committed_at"),
        F.col("c.operation").alias("operation"),
        F.col("c.num_rows").alias("num_rows"),
    )


def commit_order_anomalies(commits: DataFrame) -> DataFrame:
    """Versions committed earlier than the previous version of the same table."""
    cur = unique_commits(commits).select("table_name", "version", "committed_at")
    prev = cur.select(
        "table_name",
        (F.col("version") + 1).alias("version"),
        F.col("committed_at").alias("previous_committed_at"),
    )
    return cur.join(prev, ["table_name", "version"]).filter(
        F.col("committed_at") < F.col("previous_committed_at")
    )


def versions_of(commits: DataFrame, table_name: str) -> DataFrame:
    """(version, committed_at) of one table, one row per version."""
    return unique_commits(commits.filter(F.col("table_name") == F.lit(table_name))).select(
        "version", "committed_at"
    )


def require_version(commits: DataFrame, table_name: str, version: int) -> None:
    """Raise ValueError unless ``version`` of ``table_name`` is in the commit log."""
    found = versions_of(commits, table_name).filter(F.col("version") == F.lit(version)).limit(1).count()
    if not found:
        raise ValueError(f"version {version} of {table_name} is not in the table history")


def resolve_version_at(commits: DataFrame, table_name: str, instant) -> int:
    """The highest version of ``table_name`` committed at or before ``instant``.

    Raises ValueError when no version was committed by then.
    """
    row = (
        versions_of(commits, table_name)
        .filter(F.col("committed_at") <= instant_column(instant))
        .agg(F.max("version").alias("v"))
        .first()
    )
    if row is None or row["v"] is None:
        raise ValueError(f"no version of {table_name} was committed at or before {instant}")
    return int(row["v"])


def instant_column(instant):
    """A timestamp literal for an ISO date or timestamp text; a bare date is midnight UTC."""
    from clickvault.functions.parse import parse_event_timestamp

    text = str(instant)
    if len(text) == 10:
        text = text + "T00:00:00Z"
    return parse_event_timestamp(F.lit(text))


def snapshot_rows(snapshots: DataFrame, version: int) -> DataFrame:
    """Rows of one snapshot version without the version column, as stored."""
    return snapshots.filter(F.col("version") == F.lit(version)).select(*USER_COLUMNS)


def change_feed(snapshots: DataFrame, old_version: int, new_version: int) -> DataFrame:
    """Row-level changes between two snapshot versions.

    Rows are compared whole (NULL equal to NULL) as sets.  A row only in the
    new version is an ``insert`` when its user_id is absent from the old
    version and an ``update_postimage`` otherwise; a row only in the old
    version is a ``delete`` or an ``update_preimage`` likewise.
    """
    old = snapshot_rows(snapshots, old_version).distinct()
    new = snapshot_rows(snapshots, new_version).distinct()
    old_only = old.subtract(new)
    new_only = new.subtract(old)
    old_ids = old.select("user_id").distinct()
    new_ids = new.select("user_id").distinct()
    parts = [
        new_only.join(old_ids, "user_id", "left_anti").withColumn("change_type", F.lit("insert")),
        new_only.join(old_ids, "user_id", "left_semi").withColumn("change_type", F.lit("update_postimage")),
        old_only.join(new_ids, "user_id", "left_anti").withColumn("change_type", F.lit("delete")),
        old_only.join(new_ids, "user_id", "left_semi").withColumn("change_type", F.lit("update_preimage")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("change_type", *USER_COLUMNS)


def apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change feed into a target: remove deletes and pre-images, add inserts and post-images.

    Set semantics make the merge idempotent: applying the same changes twice
    gives the same distinct rows.
    """
    removed = changes.filter(F.col("change_type").isin("delete", "update_preimage")).select(*USER_COLUMNS)
    added = changes.filter(F.col("change_type").isin("insert", "update_postimage")).select(*USER_COLUMNS)
    return target.select(*USER_COLUMNS).distinct().subtract(removed).unionByName(added).distinct()


def history_intervals(snapshots: DataFrame, commits: DataFrame, table_name: str = "dim_users") -> DataFrame:
    """Validity intervals of each distinct row over consecutive snapshot versions.

    Versions are numbered by their order in the history; a row's runs are the
    islands of consecutive ordinals holding it.  Each partition of the window
    holds one row per version at most, so it stays small for any table size.
    """
    versions = versions_of(commits, table_name)
    ordinals = versions.withColumn("ordinal", F.row_number().over(Window.orderBy("version")))
    nxt = ordinals.select(
        (F.col("ordinal") - 1).alias("ordinal"), F.col("committed_at").alias("next_committed_at")
    )
    timeline = ordinals.join(nxt, "ordinal", "left")
    rows = snapshots.select("version", *USER_COLUMNS).distinct().join(
        timeline.select("version", "ordinal"), "version"
    )
    row_key = [F.col(c) for c in USER_COLUMNS]
    island = F.col("ordinal") - F.row_number().over(Window.partitionBy(*row_key).orderBy("ordinal"))
    runs = rows.withColumn("island", island).groupBy(*USER_COLUMNS, "island").agg(
        F.min("ordinal").alias("first_ordinal"), F.max("ordinal").alias("last_ordinal")
    )
    first = timeline.select(
        F.col("ordinal").alias("first_ordinal"),
        F.col("version").alias("first_version"),
        F.col("committed_at").alias("valid_from"),
    )
    last = timeline.select(
        F.col("ordinal").alias("last_ordinal"),
        F.col("version").alias("last_version"),
        F.col("next_committed_at").alias("valid_to"),
    )
    out = runs.join(first, "first_ordinal").join(last, "last_ordinal")
    return out.select(
        *USER_COLUMNS,
        "first_version",
        "last_version",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def as_of_versions(commits: DataFrame, table_name: str) -> DataFrame:
    """Intervals of time in which each version is the one in force.

    The version in force at instant t is the highest version committed at or
    before t.  Sorting commits by time and taking the running maximum of the
    version gives a step function; each step is [valid_from, valid_to).
    """
    versions = versions_of(commits, table_name)
    by_time = Window.orderBy("committed_at", "version")
    steps = versions.withColumn(
        "in_force", F.max("version").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("valid_to", F.lead("committed_at").over(by_time))
    return steps.select(
        F.col("committed_at").alias("valid_from"), "valid_to", F.col("in_force").alias("version")
    )


def versions_by_day(commits: DataFrame, table_name: str) -> DataFrame:
    """Per UTC day from the first to the last commit: the version in force at its start and the day's steps.

    Columns are day, at_start and steps, an array of (valid_from, version) in order.
    """
    steps = as_of_versions(commits, table_name)
    daily = steps.groupBy(utc_date(F.col("valid_from")).alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("valid_from", "version"))).alias("steps")
    )
    by_day = Window.orderBy("day")
    last = F.element_at("steps", -1)["version"]
    spans = daily.withColumns({"before": F.lag(last).over(by_day), "next": F.lead("day").over(by_day), "after": last})
    # Days without a commit start with the version that the last commit day left.
    days = F.sequence("day", F.coalesce(F.date_sub("next", 1), "day"))
    each = spans.select("*", F.explode(days).alias("on"))
    own = F.col("on") == F.col("day")
    return each.select(
        F.col("on").alias("day"),
        F.when(own, F.col("before")).otherwise(F.col("after")).alias("at_start"),
        F.when(own, F.col("steps")).otherwise(F.slice("steps", 1, 0)).alias("steps"),
    )


def attach_version_as_of(
    events: DataFrame, commits: DataFrame, table_name: str, ts_col: str = "event_timestamp"
) -> DataFrame:
    """Add ``snapshot_version``: the version of ``table_name`` in force at each event's time.

    Events meet the version history on their UTC day, those after the last commit on
    its day, so this is an equi-join whatever the length of the history.  Events
    before the first commit have no version.
    """
    days = versions_by_day(commits, table_name).withColumnRenamed("day", "_day")
    last_day = days.agg(F.max("_day")).first()[0]
    ts = F.col(ts_col)
    dated = events.withColumn("_day", F.least(utc_date(ts), F.lit(last_day).cast("date")))
    dated = dated.withColumn("_day", F.when(ts.isNotNull(), F.col("_day")))
    joined = salted_join(dated, days, "_day", "left")
    reached = F.filter("steps", lambda s: s["valid_from"] <= ts)
    version = F.when(F.size(reached) > 0, F.try_element_at(reached, F.lit(-1))["version"]).otherwise(F.col("at_start"))
    return joined.withColumn("snapshot_version", version).drop("_day", "steps", "at_start")


def apply_changes_in_place(spark, target_path: str, changes: DataFrame) -> None:
    """Merge a change feed into the table at ``target_path``.

    The merged rows are written to a staging folder and swapped into place,
    so readers see the old or the new table, never a partial one.  Applying
    the same changes again leaves the table as it is.
    """
    import uuid

    from clickvault.session import FileSystem

    fs = FileSystem(spark)
    run = uuid.uuid4().hex
    staging = f"{target_path.rstrip('/')}.merge-{run}"
    apply_changes(spark.read.parquet(target_path), changes).write.parquet(staging)
    fs.swap(staging, target_path, f"{target_path.rstrip('/')}.replaced-{run}")


def append_snapshot(
    spark, users: DataFrame, snapshots_path: str, commits_path: str, table_name: str = "dim_users"
) -> int:
    """Record ``users`` as the next version of the snapshot history; returns the version.

    The next version is one more than the newest version of ``table_name`` in
    the commit log.  Rows are appended as a new ``version`` partition (earlier
    versions are untouched) and a WRITE commit with the row count is appended
    to the log.
    """
    commits = spark.read.parquet(commits_path)
    latest = versions_of(commits, table_name).agg(F.max("version").alias("v")).first()["v"]
    version = 0 if latest is None else int(latest) + 1
    rows = users.select(F.lit(version).cast("long").alias("version"), *USER_COLUMNS)
    rows.write.mode("append").partitionBy("version").parquet(snapshots_path)
    written = spark.read.parquet(snapshots_path).filter(F.col("version") == version).count()
    entry = spark.range(1).select(
        F.lit(table_name).alias("table_name"),
        F.lit(version).cast("long").alias("version"),
        F.current_timestamp().alias("committed_at"),
        F.lit("WRITE").alias("operation"),
        F.lit(written).cast("long").alias("num_rows"),
    )
    entry.write.mode("append").parquet(commits_path)
    return version
