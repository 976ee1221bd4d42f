"""Builders of small bronze and dimension tables for tests."""

from __future__ import annotations

import datetime as dt

BRONZE_SCHEMA = (
    "id string, event_id string, user_id string, session_id string, product_id string, event_type string, "
    "quantity string, unit_price string, event_timestamp string, campaign string, _rescued_data string, "
    "_ingested_at timestamp, _source_file string"
)
USERS_SCHEMA = "user_id string, full_name string, email string, credit_card_num string, ip_address string"

T0 = dt.datetime(2025, 6, 2, 0, 0, 0)


def bronze_row(i, event_id, user="USR_1", etype="view", qty="1", price="10.00", ts="2025-06-01T10:00:00.000Z",
               session="S1", product="PROD_1", file="f1", ingested=T0, campaign=None):
    return (str(i), event_id, user, session, product, etype, qty, price, ts, campaign, None, ingested, file)


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def users(spark, rows=None):
    # made-up user for the test
    rows = rows or [("USR_1", "Ann Example", "ann@example.test", "1111-2222-3333-4444", "10.0.0.1")]
    return spark.createDataFrame(rows, USERS_SCHEMA)
