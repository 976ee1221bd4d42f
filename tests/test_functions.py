"""Masks, typing of raw text and exact rounding, on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickvault.functions import masks
from clickvault.functions.money import half_up_ratio, revenue, safe_rate
from clickvault.functions.parse import parse_event_timestamp, parse_quantity, parse_unit_price
from clickvault.functions.timeparts import utc_date, utc_hour_start, week_start


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


# The personal values below are made up for the test.
@pytest.mark.parametrize(
    "value, expected",
    [
        ("user_12@company.com", "us***@company.com"),
        ("a@b.org", "a***@b.org"),
        ("abc@x@y", "ab***@x"),
        ("@d.test", "***@d.test"),
        (" a@x", " a***@x"),
        ("nobody", None),
        (None, None),
        ("çé@ü.test", "çé***@ü.test"),
    ],
)
def test_mask_email(spark, value, expected):
    assert _one(spark, masks.mask_email, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [("4532-1111-2222-3333", "****-****-****-3333"), ("12", "****-****-****-12"), (None, None)],
)
def test_mask_credit_card(spark, value, expected):
    assert _one(spark, masks.mask_credit_card, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [("10.20.1.100", "10.XXX.XXX.100"), ("10.20", None), ("::1", None), ("1.2.3.4.5", "1.XXX.XXX.4"), (None, None)],
)
def test_mask_ip(spark, value, expected):
    assert _one(spark, masks.mask_ip, value) == expected


@pytest.mark.parametrize("value, expected", [("User_7", "U***"), ("", "***"), ("張偉", "張***"), (None, None)])
def test_mask_name(spark, value, expected):
    assert _one(spark, masks.mask_name, value) == expected


@pytest.mark.parametrize("value, expected", [("USR_123", "USR_***23"), ("USR_7", "USR_***_7"), ("7", "USR_***7")])
def test_mask_user_id(spark, value, expected):
    assert _one(spark, masks.mask_user_id, value) == expected


def test_sql_mask_functions_agree_with_columns(spark):
    masks.register_mask_functions(spark)
    # made-up personal values for the test
    rows = [("USR_1", "Ann", "an@x.test", "1234-5678-9012-3456", "10.0.0.1"),
            ("USR_22", "", "nobody", "12", "10.20"), ("USR_3", None, None, None, None)]
    df = spark.createDataFrame(rows, "user_id string, full_name string, email string, credit_card_num string, ip_address string")
    df.createOrReplaceTempView("mask_probe")
    via_sql = spark.sql(
        "SELECT user_id, mask_user_id(user_id) u, mask_name(full_name) n, mask_email(email) e, "
        "mask_credit_card(credit_card_num) c, mask_ip(ip_address) i FROM mask_probe"
    ).collect()
    via_cols = df.select(
        "user_id", masks.mask_user_id("user_id").alias("u"), masks.mask_name("full_name").alias("n"),
        masks.mask_email("email").alias("e"), masks.mask_credit_card("credit_card_num").alias("c"),
        masks.mask_ip("ip_address").alias("i"),
    ).collect()
    assert sorted(via_sql) == sorted(via_cols)


@pytest.mark.parametrize(
    "text, expected",
    [("3", 3), (" 3", 3), ("-5", -5), ("+4", 4), ("2.5", None), ("two", None), ("", None),
     ("99999999999", None), (None, None)],
)
def test_parse_quantity(spark, text, expected):
    assert _one(spark, parse_quantity, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("12.5", 12.5), ("1e3", 1000.0), ("-50.0", -50.0), (".5", 0.5), ("12,50", None), ("abc", None), (None, None)],
)
def test_parse_unit_price(spark, text, expected):
    assert _one(spark, parse_unit_price, text) == expected


def test_parse_unit_price_nan(spark):
    assert math.isnan(_one(spark, parse_unit_price, "NaN"))


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-06-01T00:15:06.929Z", dt.datetime(2025, 6, 1, 0, 15, 6, 929000)),
        ("2025-06-03T12:23:37.148+02:00", dt.datetime(2025, 6, 3, 10, 23, 37, 148000)),
        ("2025-06-02 06:17:21", dt.datetime(2025, 6, 2, 6, 17, 21)),
        ("not-a-time", None),
        ("12025-06-01T00:00:00Z", None),
        (" 2025-06-02 06:17:21", None),
        (None, None),
    ],
)
def test_parse_event_timestamp_is_utc(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(
        F.date_format(parse_event_timestamp(F.col("v")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("r")
    ).first()["r"]
    assert got == (expected.strftime("%Y-%m-%d %H:%M:%S.%f") if expected else None)


def test_dates_do_not_follow_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.createDataFrame([("2025-06-02T03:30:00Z",)], "v string").select(
            utc_date(parse_event_timestamp(F.col("v"))).alias("d"),
            F.unix_micros(utc_hour_start(parse_event_timestamp(F.col("v")))).alias("h"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["d"] == dt.date(2025, 6, 2)
    assert row["h"] == int(dt.datetime(2025, 6, 2, 3, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_week_starts_on_monday(spark):
    got = spark.createDataFrame([(dt.date(2025, 6, 1),), (dt.date(2025, 6, 2),), (dt.date(2025, 6, 8),)], "d date")
    assert [r["w"] for r in got.select(week_start(F.col("d")).alias("w")).collect()] == [
        dt.date(2025, 5, 26), dt.date(2025, 6, 2), dt.date(2025, 6, 2)]


@pytest.mark.parametrize(
    "n, d, expected",
    [(1, 1, "1.0000"), (10, 1, "10.0000"), (57, 800, "0.0713"), (1, 0, "0.0000"), (0, 5, "0.0000"),
     (2, 3, "0.6667"), (1, 8, "0.1250")],
)
def test_safe_rate_rounds_half_up(spark, n, d, expected):
    row = spark.createDataFrame([(n, d)], "n long, d long").select(safe_rate(F.col("n"), F.col("d")).alias("r")).first()
    assert row["r"] == Decimal(expected)


def test_half_up_mean_from_exact_quotient(spark):
    # 0.01 + 0.00 + 0.00 ... : mean 0.005 exactly rounds up, 0.0049 rounds down
    df = spark.createDataFrame([(Decimal("0.01"), 2), (Decimal("0.49"), 100), (Decimal("-0.01"), 2)],
                               "s decimal(18,2), n long")
    got = [r["m"] for r in df.select(half_up_ratio(F.col("s"), F.col("n"), 2).alias("m")).collect()]
    assert got == [Decimal("0.01"), Decimal("0.00"), Decimal("-0.01")]


def test_revenue_is_null_for_nan_price(spark):
    df = spark.createDataFrame([(3, float("nan")), (3, 33.335), (2, 10.0)], "q int, p double")
    got = [r["r"] for r in df.select(revenue(F.col("q"), F.col("p")).alias("r")).collect()]
    assert got == [None, Decimal("100.01"), Decimal("20.00")]
