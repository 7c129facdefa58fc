"""Connected components over DataFrames, and the groups of linked leads, opportunities and accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``edges``: (src, dst) ids of one type. Returns (node, component), one row per node with an
    edge to another node; component is the smallest id reachable from it.

    Alternates two rewrites of the edge list until it stops changing: every node hands its larger
    neighbours, then its smaller ones, to the smallest id it knows. Paths shorten by a constant
    factor each time, so long chains take few rounds, and the list never grows beyond one edge
    per input edge. Each round is two partial aggregates and two joins that adaptive execution
    can split at a hub; the edges are checkpointed to cut the lineage."""
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("component")
    ).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)")).alias("h")).first()
        if state == before:
            return links.unionByName(links.select(F.col("component").alias("node"), "component").distinct())
        before = state
        both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("low"))
        larger = both.join(least, "node").where(F.col("component") > F.col("node")).select(
            F.col("component").alias("node"), F.col("low").alias("component")
        ).distinct()
        least = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = larger.join(least, "node").where(F.col("component") != F.col("low")).select(
            F.col("component").alias("node"), F.col("low").alias("component")
        )
        links = smaller.unionByName(least.withColumnRenamed("low", "component")).distinct().checkpoint()


def linked_record_groups(leads: DataFrame, opportunities: DataFrame) -> DataFrame:
    """One row per lead, opportunity and account node: its component's smallest id and size.

    Only opportunities and accounts enter the component search. A lead joins the group of its
    opportunity afterwards, and the few lead ids that converted to several opportunities link
    those directly, so the largest table is not shuffled in every round."""
    def node(kind: str, c: str) -> Column:
        return F.struct(F.col(c).alias("id"), F.lit(kind).alias("type"))

    converted = leads.where("lead_id IS NOT NULL").groupBy("lead_id").agg(
        F.min("converted_opportunity_id").alias("first"), F.max("converted_opportunity_id").alias("last")
    )
    shared = leads.join(converted.where("first != last"), "lead_id").select(
        node("opportunity", "converted_opportunity_id").alias("src"), node("opportunity", "first").alias("dst")
    ).where("src.id IS NOT NULL")
    owned = opportunities.where("opportunity_id IS NOT NULL AND account_id IS NOT NULL").select(
        node("opportunity", "opportunity_id").alias("src"), node("account", "account_id").alias("dst")
    )
    found = smallest_reachable(owned.unionByName(shared))
    core = opportunities.select(node("opportunity", "opportunity_id").alias("node")).unionByName(
        opportunities.select(node("account", "account_id").alias("node"))
    ).unionByName(leads.select(node("opportunity", "converted_opportunity_id").alias("node")))
    core = core.where("node.id IS NOT NULL").distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    lead = node("lead", "lead_id")
    alone = converted.where("first IS NULL").select(lead.alias("node"), lead.alias("component"))
    attached = converted.select(lead.alias("lead"), node("opportunity", "first").alias("node")).where("node.id IS NOT NULL").join(
        core, "node"
    ).select(F.col("lead").alias("node"), "component")
    placed = core.unionByName(attached).unionByName(alone).checkpoint()
    groups = placed.groupBy("component").agg(F.min("node.id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return placed.join(groups, "component").select(
        F.col("node.type").alias("node_type"), F.col("node.id").alias("node_id"), "group_id", "group_size"
    )
