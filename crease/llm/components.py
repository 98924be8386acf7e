"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.corpus import saved


def _minima(pairs: DataFrame) -> DataFrame:
    """Smallest of each node ``u`` and its neighbours ``v``."""
    return pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one around."""
    both = edges.union(edges.select("v", "u"))
    return both.where("v > u").join(_minima(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = _minima(down)
    moved = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low.select("u", F.col("m").alias("v")))


def settled_stars(edges: DataFrame) -> DataFrame:
    """Link every node but the smallest of its component to that smallest one.

    ``edges`` has the integer columns ``u`` and ``v``; direction, repeats, loops
    and nulls do not matter. Returns ``u`` and its centre ``v``. Both steps keep
    the components and shorten the paths in them until every component is a star
    around its smallest node. A hub's links spread over tasks: each task sends one
    minimum per node, and the join with it splits large keys.
    """
    edges = edges.select("u", "v").where("u <> v")
    before = None
    while True:
        edges = saved(_small_star(_large_star(edges)).where("u <> v").distinct())
        total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        seen = edges.agg(F.count("*"), total).first()
        if seen == before:
            return edges
        before = seen


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node that has a link to the smallest node of its component.

    Takes what :func:`settled_stars` takes. Returns ``node`` and ``component``.
    """
    stars = settled_stars(edges)
    nodes = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(stars.select("v", "v").distinct())
