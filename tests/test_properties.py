"""Masks and typing against plain-Python statements of the same rules, on random text."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickvault.functions import masks
from clickvault.functions.money import half_up_ratio, price_total
from clickvault.functions.parse import parse_quantity, parse_unit_price

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("ab@.-_ 0123456789éü張")), max_size=12),
    st.text(max_size=8),
)


def py_mask_email(v):
    if v is None or "@" not in v:
        return None
    parts = v.split("@")
    return parts[0][:2] + "***@" + parts[1]


def py_mask_ip(v):
    if v is None:
        return None
    parts = v.split(".")
    return parts[0] + ".XXX.XXX." + parts[3] if len(parts) >= 4 else None


def py_mask_card(v):
    return None if v is None else "****-****-****-" + v[-4:]


def py_mask_name(v):
    return None if v is None else v[:1] + "***"


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["r"] for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_masks_match_plain_python(spark, values):
    for expr, py in ((masks.mask_email, py_mask_email), (masks.mask_ip, py_mask_ip),
                     (masks.mask_credit_card, py_mask_card), (masks.mask_name, py_mask_name)):
        assert _apply(spark, values, expr) == [py(v) for v in values]


def py_quantity(v):
    if v is None:
        return None
    t = v.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -(2**31) <= n < 2**31 else None


def py_price(v):
    if v is None:
        return None
    if v == "NaN":
        return "nan"
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
        return float(v)
    return None


NUMBERS = st.one_of(
    st.none(),
    st.integers(-(2**40), 2**40).map(str),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.text(alphabet=st.sampled_from(list(" +-.e0123456789aN,")), max_size=8),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBERS, min_size=1, max_size=60))
def test_typing_matches_plain_python(spark, values):
    assert _apply(spark, values, parse_quantity) == [py_quantity(v) for v in values]
    got = _apply(spark, values, parse_unit_price)
    want = [py_price(v) for v in values]
    for g, w in zip(got, want):
        if w == "nan":
            assert g is not None and math.isnan(g)
        elif w is None or g is None:
            assert g is None and w is None
        else:
            assert g == w or math.isclose(g, w, rel_tol=1e-15)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**6), st.sampled_from([2, 4])),
        min_size=1,
        max_size=80,
    )
)
def test_half_up_ratio_matches_decimal(spark, cases):
    df = spark.createDataFrame(
        [(i, Decimal(n) / 100, d, s) for i, (n, d, s) in enumerate(cases)], "i int, n decimal(20,2), d long, s int"
    )
    got = {}
    for scale in (2, 4):
        for r in df.filter(F.col("s") == scale).select("i", half_up_ratio(F.col("n"), F.col("d"), scale).alias("r")).collect():
            got[r["i"]] = r["r"]
    for i, (n, d, s) in enumerate(cases):
        # exact half up of (n / 100) / d to s places, in integers: halves go away from zero
        units = (2 * abs(n) * 10**s + 100 * d) // (200 * d)
        want = Decimal(units if n >= 0 else -units).scaleb(-s)
        assert got[i] == want, (n, d, s, got[i], want)


# Doubles a hair below or above half a cent, ordinary and large ones.
PRICES = st.one_of(
    st.sampled_from([0.0049999999, 0.005, 0.004999999999999999, 0.015, 12.345, 12.3449999999, 1e9, 9999999999.005]),
    st.floats(-1e4, 1e4, allow_nan=False).filter(lambda x: x == 0 or abs(x) > 1e-3),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.tuples(PRICES, st.integers(1, 9)), min_size=1, max_size=5), min_size=20, max_size=60))
def test_prices_are_rounded_once(spark, groups):
    rows = [(g, p, q) for g, items in enumerate(groups) for p, q in items]
    df = spark.createDataFrame(rows, "g int, p double, q int")
    sums = df.groupBy("g").agg(
        price_total(F.col("p")).alias("s"), F.count("p").alias("n"), price_total(F.col("p"), F.col("q")).alias("spend")
    )
    got = {r.g: (r.mean, r.spend) for r in sums.select("g", half_up_ratio(F.col("s"), F.col("n"), 2).alias("mean"), F.round("spend", 2).alias("spend")).collect()}
    for g, items in enumerate(groups):
        with localcontext() as exact:
            exact.prec = 60
            mean = sum(Decimal(repr(p)) for p, _ in items) / len(items)
            spend = sum(Decimal(repr(p)) * q for p, q in items)
            want = [x.quantize(Decimal("0.01"), ROUND_HALF_UP) for x in (mean, spend)]
        assert list(got[g]) == want


def test_small_amounts_against_the_sign_of_the_total(spark):
    rows = [(g, sign * p) for g, sign in enumerate((1, -1)) for p in (0.0049999999, -9999.0, 1e9)]
    totals = spark.createDataFrame(rows, "g int, p double").groupBy("g").agg(F.round(price_total(F.col("p")), 2).alias("s"))
    # 999990001.0049999999 is a hair below half a cent
    assert {r.g: r.s for r in totals.collect()} == {0: Decimal("999990001.00"), 1: Decimal("-999990001.00")}
