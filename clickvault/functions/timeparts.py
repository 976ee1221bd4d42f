"""UTC calendar parts of a timestamp, independent of the session time zone.

Spark's ``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``.
Event dates in this library are always UTC, so they are computed from the
epoch microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    )


def utc_midnight(date: Column) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY))


def week_start(date: Column) -> Column:
    """The Monday starting the week of a date (1970-01-01 was a Thursday)."""
    return F.date_sub(date, F.pmod(F.unix_date(date) + F.lit(3), F.lit(7)))


def utc_text(ts: Column) -> Column:
    """ISO 8601 text of a timestamp in UTC with six decimals, such as 2025-06-01T09:30:00.000000Z."""
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    seconds = F.floor(micros / 1_000_000)
    clock = (F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60, micros % 1_000_000)
    return F.when(ts.isNotNull(), F.format_string("%sT%02d:%02d:%02d.%06dZ", utc_date(ts).cast("string"), *clock))
