"""Small document tables for the tests; all texts, addresses and numbers are made up."""

from __future__ import annotations

from collections import Counter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [
    None,
    "",
    "   ",
    "one",
    "one",
    "Ein  zweiter\tText\nmit Zeilen",
    "Ein zweiter Text mit Zeilen",
    "naïve café — 東京 🙂 don't 1234567",
    "a" * 5000,
    "x \n\n y   z \r\n",
    "word " * 3000,
    "<|endoftext|> inside<|endoftext|>text",
    "İstanbul ΟΔΟΣ ß ́e é",
]


def documents(spark, texts=ODD_TEXTS, extra=False, repeat=True):
    """One row per text, ids from 1; the last row twice; optionally columns named like results."""
    rows = [(k, t, "en", f"s{k % 3}" if k % 4 else None, len(t or "")) for k, t in enumerate(texts, 1)]
    rows += rows[-1:] * repeat
    rows += [(None, "no id", None, None, None)] * repeat
    if not extra:
        return spark.createDataFrame(rows, SCHEMA)
    clashing = "row string, key string, ids string, kept string, lines string, spans string, score string, size string"
    return spark.createDataFrame([(*r, *"abcdefgh") for r in rows], f"{SCHEMA}, {clashing}")


def multiset(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())
