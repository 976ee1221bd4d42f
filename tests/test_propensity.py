"""Purchase propensity on the tables and on made-up interactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from clickvault.operators.propensity import propensity_quality, purchase_propensity
from clickvault.plans import jobs
from clickvault.session import read_table

MOMENT = jobs.PROPENSITY_MOMENT
SCHEMA = "interaction_id long, user_id string, event_type string, event_timestamp timestamp"


def rows_of(spark, *events):
    rows = [(n, user, kind, None if days is None else MOMENT + dt.timedelta(days=days)) for n, user, kind, days in events]
    return spark.createDataFrame(rows, SCHEMA)


def test_probabilities_foretell_the_held_out_week(spark, sf001):
    found = jobs.purchase_propensity_quality(spark, sf001).first()
    assert found.right_order >= 0.68
    assert abs(found.mean_probability - found.buyer_share) <= 0.1


def test_later_rows_change_no_probability(spark, sf0001):
    rows = read_table(spark, sf0001, "product_interactions")
    past = rows.where(F.col("event_timestamp") < F.lit(MOMENT))
    full, cut = ({r.user_id: round(r.probability, 6) for r in purchase_propensity(t, MOMENT).collect()} for t in (rows, past.union(past)))
    assert full == cut
    assert set(full) == {r.user_id for r in past.select("user_id").distinct().collect()} - {None}


def test_short_histories(spark):
    recent = rows_of(spark, (1, "a", "view", -1), (2, None, "view", -1), (3, "b", "view", None), (4, "c", "purchase", 0))
    assert [tuple(r) for r in purchase_propensity(recent, MOMENT).collect()] == [("a", 0.5)]
    assert purchase_propensity(recent.limit(0), MOMENT).count() == 0
    never_bought = rows_of(spark, (1, "a", "view", -20), (2, "b", "view", -9))
    assert all(r.probability < 0.5 for r in purchase_propensity(never_bought, MOMENT).collect())


def observe_something(spark):
    """Since then the session holds an object that cannot be sent to tasks."""
    spark.range(1).observe(Observation("rows"), F.count(F.lit(1)).alias("n")).collect()


def test_scores_after_an_observation(spark):
    observe_something(spark)
    rows = rows_of(spark, (1, "a", "view", -20), (2, "b", "view", -9))
    assert {r.user_id for r in purchase_propensity(rows, MOMENT).collect()} == {"a", "b"}


def test_quality_after_an_observation(spark, sf0001):
    observe_something(spark)
    found = jobs.purchase_propensity_quality(spark, sf0001).first()
    assert found.users > 0 and 0 < found.mean_probability < 1


def test_quality_counts_pairs_with_ties_as_half(spark):
    scores = spark.createDataFrame([("a", 0.9), ("b", 0.5), ("c", 0.5), ("d", 0.1)], "user_id string, probability double")
    week = rows_of(spark, (1, "a", "purchase", 0), (2, "b", "purchase", 6.9), (3, "c", "purchase", 7), (4, "d", "purchase", -1))
    found = propensity_quality(scores, week, MOMENT).first()
    assert (found.right_order, found.mean_probability, found.buyer_share, found.users) == (0.875, 0.5, 0.5, 4)
