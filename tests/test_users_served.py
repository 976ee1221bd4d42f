"""Recommendations and the export of one person's data, on made-up rows and the tables."""

from __future__ import annotations

import datetime as dt
import json

import duckdb

from clickvault.functions.timeparts import utc_text
from clickvault.plans import jobs

EVENTS = "user_id string, product_id string, event_type string"


def picks(found):
    lists = {}
    for row in sorted(found.collect(), key=lambda r: (r.user_id, r.rank)):
        lists.setdefault(row.user_id, []).append(row.product_id)
        assert row.rank == len(lists[row.user_id])
    return lists


def test_every_user_gets_ten_products_they_have_not_bought(spark, sf001):
    found = picks(jobs.product_recommendations(spark, sf001))
    con = duckdb.connect()
    bronze, users = f"'{sf001}/bronze_events.parquet'", f"'{sf001}/dim_users.parquet'"
    known = con.execute(f"SELECT user_id FROM {bronze} UNION SELECT user_id FROM {users}").fetchall()
    bought = con.execute(f"SELECT DISTINCT user_id, product_id FROM {bronze} WHERE event_type = 'purchase'").fetchall()
    assert set(found) == {u for (u,) in known if u is not None}
    assert all(len(set(own)) == 10 for own in found.values())
    assert not {(u, p) for u, own in found.items() for p in own} & set(bought)


def test_times_are_written_in_utc(spark):
    times = [dt.datetime(2025, 6, 1, 9, 5, 7, 12, dt.timezone.utc), dt.datetime(1969, 12, 31, 23, 59, 59, 999999, dt.timezone.utc), None]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp").coalesce(1)
    assert [r[0] for r in rows.select(utc_text(rows.t)).collect()] == ["2025-06-01T09:05:07.000012Z", "1969-12-31T23:59:59.999999Z", None]


def test_export_holds_every_row_of_the_person_and_no_other(spark, sf001):
    found = {}
    for row in jobs.export_user_data(spark, sf001).collect():
        found.setdefault(row.table_name, []).append(json.loads(row.record))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in (*jobs.TABLES_OF_LINES, *jobs.TABLES_BY_USER, "product_interactions"):
        mine = "contains(line, '\"USR_1000\"')" if table in jobs.TABLES_OF_LINES else "user_id = 'USR_1000'"
        rows = con.execute(f"SELECT * FROM '{sf001}/{table}.parquet' WHERE {mine}")
        names = [d[0] for d in rows.description]

        def text(value):
            return value.strftime("%Y-%m-%dT%H:%M:%S.%fZ") if isinstance(value, dt.datetime) else str(value)

        want = [{n: text(v) for n, v in zip(names, row) if v is not None} for row in rows.fetchall()]
        assert sorted(map(str, found.get(table, []))) == sorted(map(str, want))
    assert jobs.export_user_data(spark, sf001, "nobody").count() == 0
