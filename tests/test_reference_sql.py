"""Every batch query against its DuckDB reference SQL, at sf0.01.

Rows are compared as multisets after normalizing types; clock columns
(processing time, load time) are left out of the comparison.
"""

from __future__ import annotations

import pytest

import compare
from clickvault.plans import jobs
from clickvault.plans import reference_sql as R

CLOCK = {"processed_at", "processing_timestamp", "_ingested_at"}

QUERIES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(R)
    if name.endswith("_SQL") and not name.startswith("_")
)
# Jobs that change tables in place are checked in their own tests.
IN_PLACE = {"backup_sync", "backup_restore", "apply_user_changes", "snapshot_user_dimension"}


@pytest.fixture(scope="module")
def duck(sf001):
    return compare.duck(sf001)


@pytest.mark.parametrize("name", [q for q in QUERIES if q not in IN_PLACE])
def test_query_matches_reference_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    columns = [c for c in df.columns if c not in CLOCK]
    got = compare.spark_rows(df, columns)
    want = compare.duck_rows(duck, getattr(R, name.upper() + "_SQL"), columns)
    only_spark, only_duck = compare.diff(got, want)
    assert not only_spark and not only_duck, f"spark-only {only_spark}\nduck-only {only_duck}"
    assert len(got) == len(want)


ODD_QUERIES = [
    "silver_clickstream_batch", "daily_user_metrics", "daily_product_metrics", "dedup_events_batch",
    "user_spend", "ingest_landing_to_bronze", "user_history_intervals", "backup_file_diff",
]


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_query_matches_reference_sql_on_odd_rows(spark, name):
    """The same comparison on the small tables with NULLs, repeated rows and repeated keys."""
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    df = getattr(jobs, name)(spark, odd)
    columns = [c for c in df.columns if c not in CLOCK]
    got = compare.spark_rows(df, columns)
    want = compare.duck_rows(compare.duck(odd), getattr(R, name.upper() + "_SQL"), columns)
    only_spark, only_duck = compare.diff(got, want)
    assert not only_spark and not only_duck, f"spark-only {only_spark}\nduck-only {only_duck}"
