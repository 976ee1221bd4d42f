"""Backups of Parquet tables: create, verify, diff, sync, restore and list.

A backup lives at ``<backup_root>/<layer>/<table>``.  Tables that carry the
landing file (``_source_file``) are backed up in folders (``_file_key``) that many
landing files share, so the time a backup takes follows its rows, not the number of
landing files.

A sync compares one digest per landing file; those of the backup are kept with it,
together with the folder that holds the file's rows.  Rows of changed files are written
to new folders, and readers pass over the rows that these replace, so a sync rewrites no
landing file that is unchanged.
Every other comparison of a table with its backup is one aggregation over the union
of both sides, each row signed +1 (source) or -1 (backup) and grouped by all
shared columns.  Grouping treats NULL as equal to NULL, the sum of signs is
the difference in multiplicity, and partial aggregation collapses repeated
rows before the shuffle.  Where only the verdict is asked for, rows are grouped by 128
bits of hashes of those columns, so the rows themselves are not shuffled.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvault.session import FileSystem, checkpoint_root

FILE_COLUMN = "_source_file"
FILE_KEY = "_file_key"
# All landing files written at once share so many folders; Spark splits large folders into several files.
FOLDERS = 64
FOLDER = "_folder"
SIGN = "_sign"
DIGESTS = "_digests"
# Up to so many changed landing files are sent to every task by name.
BROADCAST_FILES = 1_000_000

# The tables backed up by default, with their layer.
DEFAULT_BACKUP_SET = (
    ("bronze_clickstream_events", "bronze"),
    ("silver_clickstream", "silver"),
    ("gold_daily_user_metrics", "gold"),
    ("gold_product_daily_metrics", "gold"),
)


def backup_location(backup_root: str, layer: str, table: str) -> str:
    """Where the backup of ``table`` in ``layer`` is kept."""
    return f"{backup_root.rstrip('/')}/{layer}/{table}"


def file_key(column: str = FILE_COLUMN):
    """Short, path-safe partition key for a landing file path, shared by many of them."""
    return F.lower(F.hex(F.pmod(F.xxhash64(F.col(column)), F.lit(FOLDERS))))


def read_backup(spark: SparkSession, path: str) -> DataFrame:
    """A backup as a table: schemas of all partitions merged, without replaced rows and partition key."""
    rows = _stored_rows(spark, path)
    digests = read_digests(spark, path)
    if digests is not None:
        rows = _rows_of_files(rows, digests, FOLDER)
    return rows.drop(FOLDER)


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows in a backup's folders, replaced ones too, each with the name of its folder."""
    rows = spark.read.option("mergeSchema", "true").parquet(path)
    # Taken from the path: as a column, Spark would read a name of digits as a number.
    folder = F.regexp_extract("_metadata.file_path", f"/{FILE_KEY}=([^/]+)/", 1)
    return rows.withColumn(FOLDER, folder).drop(FILE_KEY)


def _rows_of_files(rows: DataFrame, files: DataFrame, *also: str) -> DataFrame:
    """The rows whose landing file is in ``files``, with equal values in the columns ``also``."""
    keys = (FILE_COLUMN, *also)
    wanted = files.select(*(F.col(k).alias(f"_wanted{k}") for k in keys))
    # The files are few beside the rows, which then need no shuffle.
    wanted = F.broadcast(wanted) if files.count() <= BROADCAST_FILES else wanted
    equal = (F.col(k).eqNullSafe(F.col(f"_wanted{k}")) for k in keys)
    return rows.join(wanted, reduce(lambda a, b: a & b, equal), "left_semi")


def write_backup(df: DataFrame, path: str, mode: str = "errorifexists", run: str = "") -> None:
    """Write rows in the backup layout (partitioned by file key when possible).

    The names of the folders end in ``run``, which sets them apart from those already there.
    """
    if FILE_COLUMN in df.columns:
        keyed = df.withColumn(FILE_KEY, F.concat(file_key(), F.lit(run)))
        # Each folder gets few files: its rows are brought together, and split again where they are many.
        keyed.hint("rebalance", FILE_KEY).write.mode(mode).partitionBy(FILE_KEY).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def file_digests(df: DataFrame) -> DataFrame:
    """One digest per landing file: its number of rows and two sums of row hashes.

    The order of rows and columns makes no difference, nor do columns without values, so a
    column that the table gained later changes only the files that use it.  Rows read from a
    backup's folders also give the folder of each file.
    """
    columns = [c for c in df.columns if c != FOLDER]
    folder = [F.max(FOLDER).alias(FOLDER)] if FOLDER in df.columns else []

    def row_hash(seed: int):
        values = (F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.lit(c), f"`{c}`")).otherwise(0) for c in columns)
        # Hashed once more: a sum of plain combinations could not tell which values stand together.
        mixed = F.xxhash64(F.lit(seed), reduce(lambda a, b: a.bitwiseXOR(b), values))
        return F.sum(mixed.cast("decimal(20,0)"))

    digest = F.struct(F.count(F.lit(1)).alias("rows"), row_hash(1).alias("a"), row_hash(2).alias("b"))
    return df.groupBy(FILE_COLUMN).agg(digest.alias("digest"), *folder)


def save_digests(digests: DataFrame, backup_path: str) -> None:
    """Keep the digests and folders of a backup's files in a hidden folder beside its rows."""
    folder = f"{backup_path.rstrip('/')}/{DIGESTS}"
    latest = max(map(int, FileSystem(digests.sparkSession).list_dirs(folder)), default=-1)
    digests.coalesce(1).write.parquet(f"{folder}/{latest + 1}")


def read_digests(spark: SparkSession, backup_path: str) -> DataFrame | None:
    """The digests stored last, None if a backup has none or they do not name the files' folders."""
    fs, folder = FileSystem(spark), f"{backup_path.rstrip('/')}/{DIGESTS}"
    if not fs.is_dir(backup_path):
        return None
    complete = [n for n in map(int, fs.list_dirs(folder)) if fs.exists(f"{folder}/{n}/_SUCCESS")]
    digests = spark.read.parquet(f"{folder}/{max(complete)}") if complete else None
    return digests if digests is not None and FOLDER in digests.columns else None


@dataclass
class BackupStatus:
    table_name: str
    layer: str
    status: str
    detail: str = ""


def create_backup(spark: SparkSession, table: str, layer: str, source_path: str, backup_root: str) -> BackupStatus:
    """Full copy of a table.  Skips a missing source and never overwrites a backup."""
    fs = FileSystem(spark)
    target = backup_location(backup_root, layer, table)
    if not fs.is_table(source_path):
        return BackupStatus(table, layer, "SKIPPED", "source missing")
    if fs.exists(target):
        return BackupStatus(table, layer, "SKIPPED", "backup exists")
    write_backup(spark.read.parquet(source_path), target, mode="errorifexists")
    return BackupStatus(table, layer, "CREATED", target)


def _aligned(df: DataFrame, columns: list[str], types: dict) -> DataFrame:
    return df.select(
        *[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in columns]
    )


def signed_union(source: DataFrame, backup: DataFrame, columns: list[str]) -> DataFrame:
    """Source rows signed +1 and backup rows signed -1, over ``columns``."""
    types = {f.name: f.dataType for f in source.schema.fields}
    types.update({f.name: f.dataType for f in backup.schema.fields if f.name not in types})
    src = _aligned(source, columns, types).withColumn(SIGN, F.lit(1))
    bk = _aligned(backup, columns, types).withColumn(SIGN, F.lit(-1))
    return src.unionByName(bk)


def shared_columns(source: DataFrame, backup: DataFrame) -> list[str]:
    """Columns present in both, in source order."""
    return [c for c in source.columns if c in set(backup.columns)]


def row_hashes(columns: list[str]) -> list[Column]:
    """Two hashes that together stand for a row's values in ``columns``, NULLs included."""
    # The hash functions pass over NULL, so each value follows a mark that says whether there is one.
    values = [part for c in columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (1, 2)]


def multiplicity_diff(source: DataFrame, backup: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows whose count differs between the sides, with ``_d`` = source minus backup."""
    return (
        signed_union(source, backup, columns)
        .groupBy(*columns)
        .agg(F.sum(SIGN).alias("_d"))
        .filter(F.col("_d") != 0)
    )


def content_diff(source: DataFrame, backup: DataFrame) -> DataFrame:
    """Rows held more often by one side, repeated by the excess, over shared columns."""
    columns = shared_columns(source, backup)
    diff = multiplicity_diff(source, backup, columns)
    side = F.when(F.col("_d") > 0, F.lit("source_only")).otherwise(F.lit("backup_only"))
    return diff.select(
        side.alias("side"),
        *columns,
        F.explode(F.sequence(F.lit(1), F.abs(F.col("_d")))).alias("_copy"),
    ).drop("_copy")


def file_diff(source: DataFrame, backup: DataFrame) -> DataFrame:
    """Per landing file: row counts on each side and how the file differs."""
    columns = shared_columns(source, backup)
    union = signed_union(source, backup, columns)
    counts = union.groupBy(FILE_COLUMN).agg(
        F.count_if(F.col(SIGN) > 0).alias("source_rows"),
        F.count_if(F.col(SIGN) < 0).alias("backup_rows"),
    )
    changed = (
        union.groupBy(*columns)
        .agg(F.sum(SIGN).alias("_d"))
        .filter(F.col("_d") != 0)
        .select(FILE_COLUMN)
        .distinct()
        .withColumn("_changed", F.lit(True))
    )
    status = (
        F.when(F.col("backup_rows") == 0, "missing_in_backup")
        .when(F.col("source_rows") == 0, "missing_in_source")
        .when(F.col("_changed"), "changed")
        .otherwise("same")
    )
    return counts.join(changed, FILE_COLUMN, "left").select(
        FILE_COLUMN, "source_rows", "backup_rows", status.alias("status")
    )


VERIFY_SCHEMA = (
    "table_name string, layer string, source_rows long, backup_rows long, "
    "schema_match boolean, content_match boolean, status string"
)


def verify_backup(
    spark: SparkSession, table: str, layer: str, source_path: str, backup_path: str
) -> DataFrame:
    """One row comparing a table with its backup by counts, column names and content.

    Missing tables give status SKIP; read errors propagate.
    """
    fs = FileSystem(spark)
    if not (fs.is_table(source_path) and fs.is_table(backup_path)):
        return spark.createDataFrame([(table, layer, None, None, None, None, "SKIP")], VERIFY_SCHEMA)
    source = spark.read.parquet(source_path)
    backup = read_backup(spark, backup_path)
    schema_match = set(source.columns) == set(backup.columns)
    columns = shared_columns(source, backup)
    union = signed_union(source, backup, columns)
    differing = (
        union.groupBy(*row_hashes(columns))
        .agg(F.sum(SIGN).alias("_d"))
        .filter(F.col("_d") != 0)
        .select(F.count(F.lit(1)))
    )
    counts = union.agg(
        F.count_if(F.col(SIGN) > 0).alias("source_rows"),
        F.count_if(F.col(SIGN) < 0).alias("backup_rows"),
    )
    rows_match = F.col("source_rows") == F.col("backup_rows")
    status = (
        F.when(rows_match & F.lit(schema_match), "OK")
        .when(rows_match, "SCHEMA_DIFFERS")
        .when(F.lit(schema_match), "ROWS_DIFFER")
        .otherwise("BOTH_DIFFER")
    )
    return counts.select(
        F.lit(table).alias("table_name"),
        F.lit(layer).alias("layer"),
        "source_rows",
        "backup_rows",
        F.lit(schema_match).alias("schema_match"),
        (differing.scalar() == 0).alias("content_match"),
        status.alias("status"),
    )


def sync_backup(spark: SparkSession, source_path: str, backup_path: str) -> dict:
    """Make the backup equal to the source, rewriting only what differs.

    Creates the backup when absent.  Otherwise the files whose rows differ (or
    that only one side has) are found by comparing digests: those of the source are
    computed, those of the backup were stored by the last sync, so the backup's rows are
    not read (``verify_backup`` does read them).  Rows of changed and new files are written to
    new folders.  They count, and the rows they replace no longer do, once the new digests are
    stored; a sync that stops before changes nothing for readers.  Folders without a
    row that counts are then moved into the hidden ``_retired/<run>`` folder of the backup
    (nothing is deleted).  The backup's schema grows to the source's.  A second run finds no
    difference and writes nothing.  Tables without ``_source_file`` are overwritten whole.
    """
    fs = FileSystem(spark)
    source = spark.read.parquet(source_path)
    if not fs.is_table(backup_path):
        write_backup(source, backup_path)
        if FILE_COLUMN in source.columns:
            save_digests(file_digests(source).withColumn(FOLDER, file_key()), backup_path)
        return {"action": "created", "rewritten": None, "removed": 0}
    if FILE_COLUMN not in source.columns:
        backup = read_backup(spark, backup_path)
        same_columns = set(backup.columns) == set(source.columns)
        if same_columns and multiplicity_diff(source, backup, source.columns).limit(1).count() == 0:
            return {"action": "unchanged", "rewritten": 0, "removed": 0}
        source.write.mode("overwrite").parquet(backup_path)
        return {"action": "overwritten", "rewritten": None, "removed": 0}

    checkpoint_root(spark)
    now = file_digests(source).checkpoint()
    if read_digests(spark, backup_path) is None:
        save_digests(file_digests(_stored_rows(spark, backup_path)), backup_path)
    then = read_digests(spark, backup_path).select(F.col(FILE_COLUMN).alias("_file"), F.col("digest").alias("_then"), FOLDER)
    run = uuid.uuid4().hex
    differs = ~F.col("digest").eqNullSafe(F.col("_then"))
    state = (
        now.join(then, F.col(FILE_COLUMN).eqNullSafe(F.col("_file")), "full")
        .withColumn("_differs", differs)
        .withColumn(FOLDER, F.when(differs, F.concat(file_key(), F.lit(f"-{run}"))).otherwise(F.col(FOLDER)))
        .checkpoint()
    )
    kept = state.where("digest IS NOT NULL")
    changed = kept.where("_differs")
    n_changed, n_removed = changed.count(), state.where("digest IS NULL").count()
    if n_changed:
        write_backup(_rows_of_files(source, changed), backup_path, mode="append", run=f"-{run}")
    if n_changed or n_removed:
        save_digests(kept.select(FILE_COLUMN, "digest", FOLDER), backup_path)
    _retire_folders(fs, backup_path, {r[FOLDER] for r in kept.select(FOLDER).distinct().collect()}, run)
    return {"action": "synced", "rewritten": n_changed, "removed": n_removed}


def _retire_folders(fs: FileSystem, backup_path: str, used: set[str], run: str) -> None:
    """Move a backup's folders that are not in ``used`` out of the way of readers."""
    base = backup_path.rstrip("/")
    unused = [n for n in fs.list_dirs(base) if n.startswith(f"{FILE_KEY}=") and n.split("=", 1)[1] not in used]
    if unused:
        fs.mkdirs(f"{base}/_retired/{run}")
    for name in unused:
        fs.rename(f"{base}/{name}", f"{base}/_retired/{run}/{name}")


def restore_table(spark: SparkSession, table_path: str, backup_path: str) -> str:
    """Replace a table with its backup: write to staging, then swap directories.

    Returns "OK", or "FAIL" when no backup exists or the swap fails; the table is
    then as it was.  The
    replaced copy is kept beside the table.  A ``_RESTORE_EPOCH`` marker in
    the restored table makes stream readers start anew (``restart_after_restore``).
    """
    fs = FileSystem(spark)
    if not fs.is_table(backup_path):
        return "FAIL"
    run = uuid.uuid4().hex
    staging = f"{table_path.rstrip('/')}.restore-{run}"
    read_backup(spark, backup_path).write.parquet(staging)
    fs.write_text(f"{staging}/_RESTORE_EPOCH", run)
    try:
        fs.swap(staging, table_path, f"{table_path.rstrip('/')}.replaced-{run}")
    except (OSError, Py4JJavaError):
        return "FAIL"
    return "OK"


def restore_epoch(spark: SparkSession, table_path: str) -> str:
    """The restore marker of a table ("0" if never restored); stream readers key checkpoints on it."""
    text = FileSystem(spark).read_text(f"{table_path.rstrip('/')}/_RESTORE_EPOCH")
    return text.strip() if text else "0"


def restart_after_restore(spark: SparkSession, source: str, checkpoint: str, output: str) -> str:
    """Checkpoint folder for a stream from table ``source`` into table ``output``.

    The files that an old checkpoint knows are gone once its source has been restored, so
    every restore has a checkpoint folder of its own.  What the stream wrote before is moved
    aside, since it came from the replaced table.  The output takes over the marker: streams
    that read it start anew as well.
    """
    epoch = restore_epoch(spark, source)
    if epoch == "0":
        return checkpoint
    fs, output = FileSystem(spark), output.rstrip("/")
    if restore_epoch(spark, output) != epoch:
        if fs.exists(output):
            fs.rename(output, f"{output}.before-{epoch}")
        fs.write_text(f"{output}/_RESTORE_EPOCH", epoch)
    return f"{checkpoint.rstrip('/')}-{epoch}"


def restore_all(spark: SparkSession, tables: dict, backup_root: str) -> list[BackupStatus]:
    """Restore every table of ``{name: (layer, table_path)}``; SKIP those without a backup."""
    out = []
    fs = FileSystem(spark)
    for name, (layer, path) in tables.items():
        bk = backup_location(backup_root, layer, name)
        if not fs.is_table(bk):
            out.append(BackupStatus(name, layer, "SKIP", "no backup"))
        else:
            out.append(BackupStatus(name, layer, restore_table(spark, path, bk)))
    return out


LIST_SCHEMA = "table_name string, layer string, status string, backup_rows long, last_data_at timestamp"


def list_backups(spark: SparkSession, backups: dict) -> DataFrame:
    """One row per table of ``{name: (layer, backup_path)}``: backup rows and newest data time."""
    fs = FileSystem(spark)
    parts = []
    for name, (layer, path) in backups.items():
        if path and fs.is_table(path):
            bk = read_backup(spark, path)
            newest = F.max("_ingested_at") if "_ingested_at" in bk.columns else F.lit(None)
            parts.append(
                bk.agg(F.count(F.lit(1)).alias("backup_rows"), newest.cast("timestamp").alias("last_data_at")).select(
                    F.lit(name).alias("table_name"),
                    F.lit(layer).alias("layer"),
                    F.lit("OK").alias("status"),
                    "backup_rows",
                    "last_data_at",
                )
            )
        else:
            parts.append(spark.createDataFrame([(name, layer, "no backup", None, None)], LIST_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_backups(spark: SparkSession, tables: dict, backup_root: str) -> DataFrame:
    """Back up a set of tables ``{name: (layer, table_path)}`` and verify the result.

    Missing backups are created and existing ones synced; each table is then
    verified against its backup (after the sync, so the check reflects the
    copy just made).  One row per table: the verify columns plus ``action``.
    """
    fs = FileSystem(spark)
    parts = []
    for name, (layer, path) in tables.items():
        target = backup_location(backup_root, layer, name)
        if not fs.is_table(path):
            action = "skipped: source missing"
        elif not fs.exists(target):
            action = create_backup(spark, name, layer, path, backup_root).status.lower()
        else:
            action = sync_backup(spark, path, target)["action"]
        parts.append(verify_backup(spark, name, layer, path, target).withColumn("action", F.lit(action)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PROOF_SCHEMA = (
    "table_name string, layer string, source_rows long, backup_rows long, restored_rows long, status string"
)


def prove_backups(spark: SparkSession, tables: dict, backup_root: str, restore_root: str) -> DataFrame:
    """Back up a set of tables ``{name: (layer, table_path)}`` and restore every copy under ``restore_root``.

    The tables themselves stay as they are.  One row per table with the rows of the table, its
    backup and the restored copy: OK when all three are equal, FAIL when not, SKIP without a source.
    """
    fs = FileSystem(spark)
    parts = [spark.createDataFrame([], PROOF_SCHEMA)]
    for name, (layer, path) in tables.items():
        if not fs.is_table(path):
            parts.append(spark.createDataFrame([(name, layer, None, None, None, "SKIP")], PROOF_SCHEMA))
            continue
        backup, restored = backup_location(backup_root, layer, name), backup_location(restore_root, layer, name)
        sync_backup(spark, path, backup)
        restore_table(spark, restored, backup)
        copies = [spark.read.parquet(path), read_backup(spark, backup), spark.read.parquet(restored)]
        parts.append(_compare_copies(copies).select(F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "*"))
    return reduce(DataFrame.unionByName, parts)


def _compare_copies(copies: list[DataFrame]) -> DataFrame:
    """Row counts of a table, its backup and its restored copy, and whether they hold the same rows."""
    same_schema = all(dict(c.dtypes) == dict(copies[0].dtypes) for c in copies)
    columns = [c for c in copies[0].columns if all(c in other.columns for other in copies)]
    counts = ["source_rows", "backup_rows", "restored_rows"]
    rows = reduce(DataFrame.unionByName, (c.select(*columns, F.lit(n).alias(SIGN)) for c, n in zip(copies, counts)))
    distinct = rows.groupBy(*row_hashes(columns)).agg(*(F.count_if(F.col(SIGN) == n).alias(f"_{n}") for n in counts))
    source, *others = (F.col(f"_{n}") for n in counts)
    differing = F.count_if(reduce(lambda a, b: a | b, (source != other for other in others)))
    equal = (differing == 0) & F.lit(same_schema)
    return distinct.agg(
        *(F.coalesce(F.sum(f"_{n}"), F.lit(0)).alias(n) for n in counts),
        F.when(equal, "OK").otherwise("FAIL").alias("status"),
    )
