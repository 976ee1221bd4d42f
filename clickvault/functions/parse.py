"""Typing of bronze payload text.

Bronze keeps every payload value as the text it arrived with.  These column
expressions type ``quantity``, ``unit_price`` and ``event_timestamp`` without
ever failing a job: text that does not have the expected shape becomes NULL,
which the silver rules then reject.  The shapes are checked with regular
expressions first because Spark's own casts are more lenient (they accept
five-digit years, padded text and more).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number with an optional exponent: "12", "12.5", ".5", "1e3".
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# YYYY-MM-DD, 'T' or a space, HH:MM:SS, optional fraction, optional zone.
TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
# The zone part alone, to tell zoned text from zone-less text.
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

TYPED_COLUMNS = ("quantity", "unit_price", "event_timestamp")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quantity(c: Column | str) -> Column:
    """Integer text, trimmed of spaces, within int range; else NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_unit_price(c: Column | str) -> Column:
    """Decimal or exponent text as a double; 'NaN' gives NaN; else NULL."""
    text = _col(c)
    return F.when(text == F.lit("NaN"), F.lit(float("nan"))).when(
        text.rlike(NUMBER_TEXT), text.try_cast("double")
    )


def parse_event_timestamp(c: Column | str) -> Column:
    """ISO-8601 text as a timestamp; text without a zone is read as UTC."""
    text = _col(c)
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_TEXT), zoned.try_cast("timestamp"))


def type_events(df: DataFrame) -> DataFrame:
    """Type the three payload columns in place; all other columns unchanged."""
    return df.withColumns(
        {
            "quantity": parse_quantity("quantity"),
            "unit_price": parse_unit_price("unit_price"),
            "event_timestamp": parse_event_timestamp("event_timestamp"),
        }
    )
