"""How likely each user is to buy in the week after a given moment.

The weeks before that moment show who bought after which behaviour: for each of the last
``WEEKS`` week starts, users are described by what they did until then and labelled by
whether they bought in the seven days that follow.  A logistic regression learns from all
of these and scores the users as they stand at the moment itself.  Nothing later is learnt from.

Defined results: rows with equal interaction_id count once; rows without a user or time do
not count.  Every user with a row before the moment has a probability.  Without earlier weeks
to learn from it is 0.5.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvault.session import new_run_dir, written

WEEKS = 6
WEEK = dt.timedelta(days=7)
TYPES = ("view", "cart", "purchase")
RECENT_DAYS = (3, 7, 14, 28)
_DAY_MICROS = 86_400_000_000


def _micros(moment: dt.datetime) -> int:
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def valid_events(interactions: DataFrame) -> DataFrame:
    """user_id, event_type and days (since 1970, with fractions) of every interaction that counts."""
    once = interactions.dropna(subset=["user_id", "event_timestamp"]).dropDuplicates(["interaction_id"])
    return once.select("user_id", "event_type", (F.unix_micros("event_timestamp") / F.lit(_DAY_MICROS)).alias("day"))


def _log_count(condition: Column) -> Column:
    return F.log1p(F.count_if(condition))


def behaviour(events: DataFrame, moment: dt.datetime) -> DataFrame:
    """user_id and features of the users with events before ``moment``, from these events only."""
    ago = F.lit(_micros(moment) / _DAY_MICROS) - F.col("day")
    features = {f"{t}_{n}d": _log_count((F.col("event_type") == t) & (ago <= n)) for t in TYPES for n in RECENT_DAYS}
    features |= {f"{t}_ever": _log_count(F.col("event_type") == t) for t in TYPES}
    features |= {"last": F.log1p(F.min(ago)), "first": F.log1p(F.max(ago))}
    return events.where(ago > 0).groupBy("user_id").agg(*(f.alias(name) for name, f in features.items()))


def with_buyers(users: DataFrame, events: DataFrame, moment: dt.datetime) -> DataFrame:
    """``users`` with ``label``: 1 if the user buys within a week from ``moment``, else 0."""
    start = _micros(moment) / _DAY_MICROS
    week = (F.col("event_type") == "purchase") & (F.col("day") >= start) & (F.col("day") < start + 7)
    buyers = events.where(week).select("user_id", F.lit(1.0).alias("label")).distinct()
    return users.join(buyers, "user_id", "left").fillna(0.0, "label")


def purchase_propensity(interactions: DataFrame, moment: dt.datetime) -> DataFrame:
    """user_id and probability to buy within a week from ``moment`` (with a time zone)."""
    past = written(valid_events(interactions.where(F.unix_micros("event_timestamp") < _micros(moment))), "propensity")
    starts = [moment - n * WEEK for n in range(1, WEEKS + 1)]
    weeks = (with_buyers(behaviour(past, s), past, s) for s in starts)
    examples = written(reduce(DataFrame.unionByName, weeks), "propensity")
    users = behaviour(past, moment)
    if examples.isEmpty():
        return users.select("user_id", F.lit(0.5).alias("probability"))
    names = [c for c in users.columns if c != "user_id"]
    steps = [VectorAssembler(inputCols=names, outputCol="features"), LogisticRegression(regParam=0.01)]
    stored = new_run_dir(users.sparkSession, "propensity")
    Pipeline(stages=steps).fit(examples).write().save(stored)
    # A model read back holds no training summary, which would take the whole session along to the tasks.
    scored = PipelineModel.load(stored).transform(users)
    return scored.select("user_id", vector_to_array("probability")[1].alias("probability"))


def propensity_quality(scores: DataFrame, interactions: DataFrame, moment: dt.datetime) -> DataFrame:
    """One row that compares scores with the week from ``moment``.

    right_order: share of pairs of a buyer and a non-buyer in which the buyer has the higher
    probability (0.5 where there are no such pairs); mean_probability; buyer_share; users.
    """
    judged = with_buyers(scores, valid_events(interactions), moment)
    totals = judged.agg(
        F.avg("probability").alias("mean_probability"), F.avg("label").alias("buyer_share"), F.count(F.lit(1)).alias("users")
    )
    if not 0 < (totals.first().buyer_share or 0) < 1:
        return totals.withColumn("right_order", F.lit(0.5))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", metricName="areaUnderROC", numBins=0)
    # Every distinct probability is a step of the curve, so ties count half.
    return totals.withColumn("right_order", F.lit(evaluator.evaluate(judged)))
