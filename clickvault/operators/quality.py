"""Named data-quality rules.

A rule is a name, a SQL predicate and an action: ``drop`` removes failing
rows, ``warn`` keeps them and only counts them.  A predicate that evaluates to
NULL counts as a failure.  Rules are applied as one filter, so Spark fuses
them into the surrounding generated code; their pass/fail counts are gathered
with ``observe`` (no extra job) or with one aggregate for a report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = "drop"

    def passes(self) -> Column:
        """True when the row satisfies the rule; NULL predicates fail."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


# Rules of the silver table, in the order they are reported.
SILVER_RULES = (
    Rule("valid_quantity", "quantity > 0"),
    Rule("valid_unit_price", "unit_price > 0"),
    Rule("valid_user_id", "user_id IS NOT NULL"),
    Rule("valid_event_id", "event_id IS NOT NULL"),
    Rule("valid_product_id", "product_id IS NOT NULL"),
    Rule("valid_event_timestamp", "event_timestamp IS NOT NULL"),
)

# Rules of the user-day gold table.
GOLD_USER_RULES = (
    Rule("valid_event_date", "event_date IS NOT NULL"),
    Rule("valid_user_id", "user_id IS NOT NULL"),
    Rule("reasonable_revenue", "total_revenue >= 0", "warn"),
)

# Rules of the product-day gold table.
GOLD_PRODUCT_RULES = (
    Rule("valid_product_date", "event_date IS NOT NULL AND product_id IS NOT NULL"),
)


def _drop_rules(rules) -> list[Rule]:
    return [r for r in rules if r.action == "drop"]


def all_pass(rules) -> Column:
    """True when a row passes every ``drop`` rule."""
    cond = F.lit(True)
    for rule in _drop_rules(rules):
        cond = cond & rule.passes()
    return cond


def expect_or_drop(df: DataFrame, rules) -> DataFrame:
    """Keep only rows that pass every ``drop`` rule; ``warn`` rules keep all rows."""
    return df.filter(all_pass(rules))


def failed_rules(rules) -> Column:
    """Sorted array of the names of every rule a row fails."""
    names = [F.when(~r.passes(), F.lit(r.name)) for r in rules]
    return F.array_sort(F.array_compact(F.array(*names)))


def observe_rules(df: DataFrame, rules, name: str) -> tuple[DataFrame, Observation]:
    """Attach per-rule failure counts to ``df`` without an extra pass.

    The counts are filled in when an action runs on the returned DataFrame;
    read them with ``observation.get`` afterwards.
    """
    observation = Observation(name)
    metrics = [F.count_if(~r.passes()).alias(r.name) for r in rules]
    metrics.append(F.count(F.lit(1)).alias("_rows"))
    return df.observe(observation, *metrics), observation


def expectation_report(df: DataFrame, rules) -> DataFrame:
    """One row per rule: rule, action, passed and failed counts.

    Computed with a single aggregate over ``df`` (partial aggregation on every
    partition), then unpivoted to one row per rule.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~r.passes()).alias(f"failed_{i}") for i, r in enumerate(rules)]
    totals = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.lit(r.action).alias("action"),
                    F.col(f"failed_{i}").alias("failed"),
                    F.lit(i).alias("ordinal"),
                )
                for i, r in enumerate(rules)
            ]
        )
    ).alias("r")
    return totals.select("_rows", stacked).select(
        F.col("r.rule").alias("rule"),
        F.col("r.action").alias("action"),
        (F.col("_rows") - F.col("r.failed")).cast("long").alias("passed"),
        F.col("r.failed").cast("long").alias("failed"),
    )


def observation_rows(observation: Observation, rules) -> list[tuple]:
    """(rule, action, passed, failed) tuples from a finished observation."""
    values = observation.get
    total = values.get("_rows", 0)
    return [
        (r.name, r.action, total - values.get(r.name, 0), values.get(r.name, 0))
        for r in rules
    ]


RULE_COUNTS_SCHEMA = "rule string, action string, passed long, failed long"


def save_rule_counts(spark, observation: Observation, rules, path: str) -> list[tuple]:
    """Write a finished observation's per-rule counts as one small JSON file; return them."""
    counts = observation_rows(observation, rules)
    spark.createDataFrame(counts, RULE_COUNTS_SCHEMA).coalesce(1).write.mode("overwrite").json(path)
    return counts
