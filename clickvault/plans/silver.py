"""The silver build: bronze events cleaned, enriched and deduplicated.

Steps, in the order that defines the result:

1. keep each ``event_id``'s first arrival (NULL ids form one group);
2. left-join the user dimension, masked, on the exact ``user_id``;
3. type ``quantity``, ``unit_price`` and ``event_timestamp`` from text;
4. drop rows failing any of the six silver rules;
5. stamp ``processing_timestamp``.

The rules run after deduplication, so an invalid first arrival hides later
valid copies of the same event.  Deduplication runs before the join: the join
is one-to-one (``user_id`` is unique in the dimension), so the order does not
change the result, and the join then sees one row per event instead of every
re-sent copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvault.functions.masks import USER_COLUMNS, mask_users
from clickvault.functions.parse import TYPED_COLUMNS, type_events
from clickvault.operators.dedup import bronze_arrival_order, keep_first, keep_first_stored
from clickvault.operators.joins import salted_join
from clickvault.operators.quality import SILVER_RULES, expect_or_drop
from clickvault.sources.landing import quoted

USER_ATTRIBUTES = [c for c in USER_COLUMNS if c != "user_id"]
# What reports on events work with.
EVENT_COLUMNS = (
    "event_id", "user_id", "session_id", "product_id", "event_type", "quantity", "unit_price", "event_timestamp"
)
# Lineage columns some bronze tables carry for ordering; not part of silver.
LINEAGE_COLUMNS = ("_file_modified_at", "_line_no")


def masked_dimension(users: DataFrame) -> DataFrame:
    """The user dimension with its personal columns masked."""
    return mask_users(users.select(*USER_COLUMNS))


def enrich_batch(events: DataFrame, users: DataFrame, key_counts_from: DataFrame | None = None) -> DataFrame:
    """Left-join masked user attributes on the exact ``user_id``, spreading heavy users.

    The dimension grows with the data and is not broadcast by force; a user
    holding a large share of the events would otherwise make one task of the
    shuffle join do that share of the work (see ``operators.joins``).
    """
    return salted_join(events, masked_dimension(users), "user_id", "left", key_counts_from)


def payload_columns(bronze_columns: list[str]) -> list[str]:
    """Bronze columns other than those named like a masked user attribute."""
    return [c for c in bronze_columns if c.lower() not in USER_ATTRIBUTES]


def silver_columns(bronze_columns: list[str]) -> list[str]:
    """Output column order: event_id, other bronze columns, user attributes.

    Payload fields named like a user attribute are left out: they are not masked.
    """
    rest = [c for c in payload_columns(bronze_columns) if c != "event_id" and c not in LINEAGE_COLUMNS]
    return ["event_id", *rest, *USER_ATTRIBUTES]


def valid_raw_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose typed values pass every silver rule, kept as raw text."""
    raw = {c: f"_raw_{c}" for c in TYPED_COLUMNS}
    typed = type_events(bronze.withColumns({v: F.col(k) for k, v in raw.items()}))
    valid = expect_or_drop(typed, SILVER_RULES)
    return valid.withColumns({k: F.col(v) for k, v in raw.items()}).select(*map(quoted, bronze.columns))


def silver_candidates(
    bronze: DataFrame,
    users: DataFrame,
    order: list[Column] | None = None,
    validate_first: bool = False,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Deduplicated, enriched and typed rows: what the silver rules judge.

    ``order`` is the arrival order that decides which copy of an event is
    first; by default ingestion time, landing file, then position ``id``.
    By default the rules judge the first arrival, so an invalid first copy
    hides later valid ones; with ``validate_first`` rows failing a rule are
    removed before deduplication and the first valid copy is kept.  Events whose
    ``event_id`` is in ``earlier`` have arrived before these rows and are left out.
    """
    bronze = bronze.select(*map(quoted, payload_columns(bronze.columns)))
    source = valid_raw_rows(bronze) if validate_first else bronze
    deduped = keep_first_stored(source, ["event_id"], order if order is not None else bronze_arrival_order())
    if earlier is not None:
        deduped = deduped.join(earlier.select("event_id").distinct(), "event_id", "left_anti")
    typed = type_events(enrich_batch(deduped, users, key_counts_from=bronze.select("user_id")))
    return typed.select(*map(quoted, silver_columns(bronze.columns)))


def first_arrivals(bronze: DataFrame, *more: str) -> DataFrame:
    """Deduplicated and typed rows, as the silver rules judge them, without user attributes.

    Each event is joined to one user at most, so leaving out the join changes no
    row.  Only ``EVENT_COLUMNS``, ``more`` and the position of a row are read: columns are
    chosen before deduplication, which carries whole rows.
    """
    narrow = bronze.select(*EVENT_COLUMNS, *more, "id", "_ingested_at", "_source_file")
    return type_events(keep_first(narrow, ["event_id"], bronze_arrival_order()))


def silver_events(bronze: DataFrame, *more: str) -> DataFrame:
    """Valid first arrivals for reports that need no user attribute."""
    return expect_or_drop(first_arrivals(bronze, *more), SILVER_RULES).select(*EVENT_COLUMNS, *more)


def silver_batch(
    bronze: DataFrame,
    users: DataFrame,
    clock: Column | None = None,
    order: list[Column] | None = None,
    validate_first: bool = False,
) -> DataFrame:
    """The silver table as a batch: candidates that pass every rule, stamped."""
    kept = expect_or_drop(silver_candidates(bronze, users, order, validate_first), SILVER_RULES)
    stamp = clock if clock is not None else F.current_timestamp()
    return kept.withColumn("processing_timestamp", stamp)
