"""Connected components of users linked through shared attributes.

Users sharing a value are linked through that value, never pairwise: the
graph is bipartite (user -- attribute value), so a value held by a third of
all users adds one edge per user instead of a quadratic number of pairs.

Components are found by minimum-label propagation: every user starts with
its own id; each round, every attribute takes the smallest label among its
users, then every user the smallest label among its attributes.  Both steps
are ``groupBy ... min`` aggregates, which combine on the map side, so a
popular attribute is reduced before the shuffle.  Each round then jumps
pointers: a node's label is replaced by its label's label when smaller, which
shortens long chains geometrically.  Rounds repeat until no label changes;
labels are checkpointed to the session's checkpoint folder in every round, which
bounds the lineage and lets a lost executor recompute from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvault.operators.joins import ROWS_PER_TASK, hot_keys, salted_join


def connected_components(edges: DataFrame, max_rounds: int = 1000, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Component label (smallest member id) per node of a bipartite edge list.

    ``edges`` has columns ``node`` (a user id) and ``attr`` (a linking value).
    Returns ``node, label`` for every node with at least one edge.  Joins on
    a popular attribute or on the shared label of a large component are
    salted (see ``operators.joins``).
    """
    edges = edges.select("node", "attr").distinct().checkpoint()
    hot_attrs = hot_keys(edges, "attr", rows_per_task).checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_rounds):
        attr_labels = edges.join(labels, "node").groupBy("attr").agg(F.min("label").alias("label"))
        proposed = (
            salted_join(edges, attr_labels, "attr", "inner", hot=hot_attrs)
            .groupBy("node")
            .agg(F.min("label").alias("proposed"))
        )
        stepped = labels.join(proposed, "node", "left").select(
            "node",
            F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("label"),
        ).checkpoint()
        parents = stepped.select(F.col("node").alias("label"), F.col("label").alias("parent_label"))
        merged = salted_join(stepped, parents, "label", "left", rows_per_task=rows_per_task).select(
            "node",
            F.least(F.col("label"), F.coalesce(F.col("parent_label"), F.col("label"))).alias("label"),
            "old",
        )
        merged = merged.withColumn("changed", F.col("label") < F.col("old")).drop("old").checkpoint()
        changed = merged.filter(F.col("changed")).limit(1).count()
        labels = merged.drop("changed")
        if not changed:
            return labels
    raise RuntimeError(f"labels did not converge in {max_rounds} rounds")


def identity_clusters(users: DataFrame) -> DataFrame:
    """Users linked by an equal normalized email or an exactly equal IP address.

    Emails count when they contain '@' and are compared trimmed and
    lower-cased.  One row per user in a cluster of two or more: user_id,
    cluster_id (the least user_id of the cluster) and cluster_size.
    """
    email = F.lower(F.trim(F.col("email")))
    by_email = users.filter(F.col("email").contains("@")).select(
        F.col("user_id").alias("node"), F.concat(F.lit("email:"), email).alias("attr")
    )
    by_ip = users.filter(F.col("ip_address").isNotNull()).select(
        F.col("user_id").alias("node"), F.concat(F.lit("ip:"), F.col("ip_address")).alias("attr")
    )
    labels = connected_components(by_email.unionByName(by_ip))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")).filter(F.col("cluster_size") > 1)
    return labels.join(sizes, "label").select(
        F.col("node").alias("user_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )
