"""Column helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvault.session import checkpoint_root

# ASCII white space (space, tab to carriage return), as a regular-expression class body.
SPACE = r"\x20\x09-\x0D"


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def text_or_empty(name: str) -> Column:
    """A text column in which NULL counts as the empty text."""
    return F.coalesce(F.col(f"`{name}`"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept.

    ``lower`` does this for pure ASCII text, several times faster than ``translate``.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read from there.

    For narrow intermediate results that several later steps read: a lost
    executor costs a reread, never a recomputation of the texts.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
