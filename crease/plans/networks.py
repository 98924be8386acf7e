"""Player networks derived from the deliveries.

The graphs are built with grouped aggregates, so their size is bounded by the
number of players and distinct player pairs that actually occur, not by the
number of deliveries, and the iterative work runs on those small edge tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.graph import connected_components, pagerank


def dismissal_graph(d: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: every batter and bowler id, and weighted edges from
    the dismissed player to the bowler credited with the wicket."""
    nodes = (
        d.select(F.col("batter_id").alias("node"))
        .union(d.select(F.col("bowler_id").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    wickets = (
        d.where(
            F.col("wicket_kind").isNotNull()
            & F.col("player_out_id").isNotNull()
            & F.col("bowler_id").isNotNull()
            & (F.col("player_out_id") != F.col("bowler_id"))
        )
        .groupBy(F.col("player_out_id").alias("src"), F.col("bowler_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    edges = wickets.join(nodes.withColumnRenamed("node", "src"), "src", "left_semi").join(
        nodes.withColumnRenamed("node", "dst"), "dst", "left_semi"
    )
    return nodes, edges


def dismissal_rank(d: DataFrame) -> DataFrame:
    """PageRank of players on the dismissal graph (batters point to the bowlers
    who dismissed them, weighted by how often)."""
    nodes, edges = dismissal_graph(d)
    return pagerank(nodes, edges).select(F.col("node").alias("player_id"), "rank")


def teammate_links(d: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` of the teammate graph.

    Players of one side in one innings are all linked to each other; instead
    of listing every pair, each player is linked to the side's smallest player
    id, which connects exactly the same players. Repeated links across
    matches collapse in the distinct, so the edge table stays near the number
    of players.
    """
    rows = d.where(F.col("match_id").isNotNull() & F.col("innings").isNotNull())
    members = (
        rows.select("match_id", "innings", F.lit("bat").alias("side"), F.col("batter_id").alias("player"))
        .union(rows.select("match_id", "innings", F.lit("bat"), F.col("non_striker_id")))
        .union(rows.select("match_id", "innings", F.lit("bowl"), F.col("bowler_id")))
        .where(F.col("player").isNotNull())
        .distinct()
    )
    hubs = members.groupBy("match_id", "innings", "side").agg(F.min("player").alias("hub"))
    edges = (
        members.join(hubs, ["match_id", "innings", "side"])
        .where(F.col("player") != F.col("hub"))
        .select(F.col("player").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )
    nodes = members.select(F.col("player").alias("node")).distinct()
    return nodes, edges


def teammate_components(d: DataFrame) -> DataFrame:
    """Connected communities of teammates: each player's component (its
    smallest player id) and the component's size."""
    nodes, edges = teammate_links(d)
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("player_id"), "component", "component_size"
    )
