"""Landing-zone JSON lines: classification, schema discovery and projection to bronze.

Each non-blank landing line becomes one bronze row.  Every top-level key of a
JSON object fills the text column of exactly that name: strings decoded,
numbers as text, nested objects and arrays as compact JSON, JSON null as NULL.
The bronze schema is the list of keys seen so far; it only grows.  A key that
differs from a known column only in case is not a column: it is kept in
``_rescued_data`` (a JSON object of rescued keys), as is the raw text of a
line that is not a JSON object.

Lines are parsed once into a ``map<string,string>`` with Spark's JSON reader
(strict: no single quotes, no NaN literals).  Only the distinct key names of a
batch are collected to the driver to extend the schema.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvault.session import FileSystem

LINES_SCHEMA = "line_id long, file_path string, line_no int, file_modified_at timestamp, line string"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
BLANK_LINE = r"^\s*$"
MAX_NEW_COLUMNS = 10_000
FIELDS = "_fields"
RESCUED = "_rescued_data"
LINEAGE = ("_file_modified_at", "_line_no")
# Columns that ingestion writes itself; a field of such a name, or without a name, is rescued.
RESERVED = ("", RESCUED, "_ingested_at", "_source_file", *LINEAGE, "_batch_id", FIELDS, "_keys")
# Numbers that Spark's JSON reader would rewrite: "1.50", "1e3", "-0", more digits than a double holds.
_REWRITTEN_NUMBER = r"[0-9]\.[0-9]*0(?![0-9])|[0-9][eE][+-]?[0-9]|-0|[0-9]{16}|[0-9.]{17}"
_QUOTED = r'"(?:[^"\\]|\\.)*+"'
# Everything up to the next number outside of quotes, then the number.
_BARE_NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def quoted(name: str) -> str:
    """A column name as a reference that works whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _one_object(line: Column) -> Column:
    """Fields of a line that holds exactly one JSON object, else NULL.

    Read as the only element of an array, so text after the object is an error
    instead of being ignored.
    """
    objects = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    return F.when(bare.startswith("{") & bare.endswith("}"), _once(objects, lambda found: F.when(F.size(found) == 1, found[0])))


def has_rewritten_number(line: Column) -> Column:
    """Whether the line holds, outside of quotes, a number that the JSON reader would respell."""
    return F.regexp_replace(line, _QUOTED, '""').rlike(_REWRITTEN_NUMBER)


def parsed_fields(line: Column) -> Column:
    """The line's top-level fields as a string map, NULL when it is not one JSON object.

    Numbers keep their spelling: where the reader would change it, the line is read a
    second time with its numbers in quotes.  Nested values stay as they are.
    """

    def as_written(fields: Column) -> Column:
        as_text = _once(F.regexp_replace(line, _BARE_NUMBER, '$1"$2"'), _one_object)
        spelled = F.map_zip_with(fields, as_text, lambda k, own, text: F.when(own.rlike(r"^[\[{]"), own).otherwise(text))
        return F.when(has_rewritten_number(line), F.coalesce(spelled, fields)).otherwise(fields)

    return _once(_one_object(line), as_written)


def line_kind(line: Column) -> Column:
    """'blank', 'json' (one complete JSON object) or 'malformed'."""
    return (
        F.when(line.rlike(BLANK_LINE), F.lit("blank"))
        .when(parsed_fields(line).isNotNull(), F.lit("json"))
        .otherwise(F.lit("malformed"))
    )


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-blank lines with their parsed fields (NULL for malformed lines) and key list."""
    line = F.col(line_col)
    fields = lines.filter(~line.rlike(BLANK_LINE)).withColumn(FIELDS, parsed_fields(line))
    return fields.withColumn("_keys", F.map_keys(FIELDS))


def discover_columns(parsed: DataFrame, known: list[str], order: list[Column]) -> list[str]:
    """Columns after this batch: ``known`` plus its new keys.

    A key is new when no known column or earlier new key equals it ignoring
    case.  New keys are ordered as they appear in the batch's first JSON line
    (in ``order``), then by name.  Only new key names reach the driver, one per
    spelling and at most ``MAX_NEW_COLUMNS``: more mean that a sender puts ids into
    keys, which is an error here and needs ingestion with a fixed schema.
    """
    keyed = parsed.filter(F.col("_keys").isNotNull()).select(
        F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]).alias("_at"),
        F.posexplode("_keys").alias("pos", "key"),
    )
    taken = {c.lower() for c in (*known, *RESERVED)}
    firsts = keyed.groupBy(F.lower("key").alias("folded")).agg(F.min(F.struct("_at", "pos", "key")).alias("first"))
    rows = firsts.filter(~F.col("folded").isin(list(taken))).select("first.*").limit(MAX_NEW_COLUMNS + 1).collect()
    if len(rows) > MAX_NEW_COLUMNS:
        raise ValueError(f"more than {MAX_NEW_COLUMNS} new fields in one batch: ingest with a fixed schema")
    if not rows:
        return list(known)
    earliest = keyed.agg(F.min("_at")).first()[0]

    def rank(r):
        return (0, r["pos"], r["key"]) if r["_at"] == earliest else (1, 0, r["key"])

    return list(known) + [r["key"] for r in sorted(rows, key=rank)]


def project_bronze(parsed: DataFrame, columns: list[str], line_col: str = "line") -> DataFrame:
    """Bronze payload columns from parsed lines, with rescued data.

    Keys outside ``columns`` (case variants of a column) go to
    ``_rescued_data`` as a JSON object; a malformed line's raw text goes
    there whole.
    """
    fields = F.col(FIELDS)
    known = F.array(*[F.lit(c) for c in columns]) if columns else F.array().cast("array<string>")
    extra = F.map_filter(fields, lambda k, v: ~F.array_contains(known, k))
    rescued = F.when(fields.isNull(), F.col(line_col)).when(F.size(extra) > 0, F.to_json(extra))
    payload = [F.try_element_at(fields, F.lit(c)).alias(c) for c in columns]
    return parsed.select(*payload, rescued.alias(RESCUED), *[c for c in parsed.columns if c.startswith("_") and c not in (FIELDS, "_keys")])


class SchemaStore:
    """The discovered bronze column list, kept as JSON at ``path`` across runs."""

    def __init__(self, spark: SparkSession, path: str):
        self._fs = FileSystem(spark)
        self.path = path

    def load(self) -> list[str]:
        text = self._fs.read_text(self.path)
        return json.loads(text)["columns"] if text else []

    def save(self, columns: list[str]) -> None:
        self._fs.write_text(self.path, json.dumps({"columns": columns}))


def staged_lines(lines: DataFrame) -> DataFrame:
    """Landing lines (file_path, file_modified_at, line_no, line) parsed, with their lineage columns."""
    return with_fields(
        lines.select(
            "line",
            F.col("file_path").alias("_source_file"),
            F.col("file_modified_at").alias("_file_modified_at"),
            F.col("line_no").alias("_line_no"),
        )
    )


def bronze_rows(
    staged: DataFrame,
    known: list[str],
    ingested_at: Column | None = None,
    evolve: bool = True,
) -> tuple[DataFrame, list[str]]:
    """Turn a batch of ``staged_lines`` into bronze rows.

    Returns the rows (payload columns, ``_rescued_data``, ``_ingested_at``,
    ``_source_file`` and the lineage columns ``_file_modified_at`` and
    ``_line_no``) and the extended column list.  Without ``evolve`` a known
    column list stays as it is and new keys are rescued.  The lines are read up to
    three times, so callers keep the staged lines.
    """
    order = [F.col("_file_modified_at"), F.col("_source_file"), F.col("_line_no")]
    columns = discover_columns(staged, known, order) if evolve or not known else list(known)
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    out = project_bronze(staged, columns).withColumn("_ingested_at", stamp)
    ordered = [*columns, RESCUED, "_ingested_at", "_source_file", *LINEAGE]
    return out.select(*map(quoted, ordered)), columns


def stream_lines_table(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Read a table of landing lines as a stream of appended files, at most ``max_files`` per micro-batch.

    ``path`` may be a folder of Parquet files or a single Parquet file.  Deliveries in
    several folders may share one checkpoint.
    """
    if not FileSystem(spark).is_dir(path):
        return stream_parquet(spark, path, LINES_SCHEMA, max_files)
    # A stream of the folder itself could not resume from a checkpoint that knows files outside of it.
    return _limited(spark.readStream.schema(LINES_SCHEMA), max_files).parquet(f"{path.rstrip('/')}/*")


def stream_parquet(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table folder, or of a single-file table."""
    reader = _limited(spark.readStream.schema(schema), max_files)
    if FileSystem(spark).is_dir(path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def _limited(reader, max_files: int | None):
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def stream_landing_files(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Read a landing folder of JSON-lines files (batches may be sub-folders) as a stream of lines."""
    raw = (
        _limited(spark.readStream.format("text"), max_files)
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").alias("file_modified_at"),
        )
    )
    return raw.withColumn("line_no", F.lit(None).cast("int"))
