"""Removal of lines that many documents share (menus, notices, licences).

A line's key is the line without ASCII white space at its ends and with A-Z
lower-cased.  Keys found in at least ``min_documents`` documents lose all their
lines everywhere; the other lines stay, in order, joined by newlines.

Per document each distinct key counts once, so documents per key is a plain
count over (key hash), combined before the shuffle.  The hashes of repeated keys
meet the documents' hashes in a join, come back as one list of positions per
text, and each text is put together again from the positions that stay.  Lines
travel as two 64-bit hashes; whole texts are shuffled once at most.

Defined results: a NULL or empty text is one empty line; keys shorter than
``min_length`` code points always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvault.llm.columns import ascii_lower, free_name, stored, text_or_empty

LINE_DEDUP_SQL = r"""
WITH lines AS (
  SELECT row, doc_id, line, position,
         translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (
    SELECT row, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT row_number() OVER () AS row, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
  )
),
repeated AS (
  SELECT key FROM lines WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT row) >= 10
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (key IN (SELECT key FROM repeated)) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                       FILTER (key NOT IN (SELECT key FROM repeated)), '')) AS kept_sha256
FROM lines
GROUP BY row, doc_id
"""


def line_keys(text: Column) -> Column:
    """The key of every line of a text, in order.  Letters are lowered once for the whole text."""
    return F.transform(F.split(ascii_lower(text), "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")))


def _hashes(key: Column) -> Column:
    """128 bits of a key: XXH64 under two seeds."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def drop_repeated_lines(
    docs: DataFrame, text: str = "text", min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """``docs`` with ``text`` rebuilt from the lines that stay, and with ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before dropping.  Columns of those names are replaced.
    """
    lines, mark, gone = (free_name(docs, name) for name in ("lines", "text_hash", "gone"))
    split = F.split(text_or_empty(text), "\n")

    def hashed(key: Column) -> Column:
        return F.when(F.length(key) >= min_length, _hashes(key))

    keys = stored(
        docs.select(
            _hashes(text_or_empty(text)).alias(mark), F.transform(line_keys(text_or_empty(text)), hashed).alias("keys")
        )
    )
    repeated = (
        keys.select(F.explode(F.array_distinct("keys")).alias("key"))
        .where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") >= min_documents)
    )
    # Which positions go depends on the text alone, so equal texts share one list.
    positions = (
        keys.select(mark, F.posexplode("keys").alias("position", "key"))
        .where("key IS NOT NULL")
        .join(repeated, "key", "left_semi")
        .groupBy(mark)
        .agg(F.collect_set("position").alias(gone))
    )
    joined = docs.withColumns({lines: split, mark: _hashes(text_or_empty(text))}).join(positions, mark, "left")
    n_lines = F.size(lines)
    stay = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.coalesce(gone, F.array().cast("array<int>")))
    return joined.withColumns(
        {
            text: F.array_join(F.transform(stay, lambda k: F.col(lines)[k]), "\n"),
            "n_lines": n_lines.cast("long"),
            "n_dropped": (n_lines - F.size(stay)).cast("long"),
        }
    ).drop(lines, mark, gone)
