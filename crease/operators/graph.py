"""Iterative graph operators on edge DataFrames.

Both run as a loop of ordinary DataFrame steps (a join of the current
per-node values with the edges, then a grouped aggregate per node), so every
step is partitioned by node and no node's neighbourhood is ever gathered in
one place. The loop checks convergence with one small aggregate per step and
cuts the growing lineage with ``checkpoint()`` into the session's checkpoint
folder every few steps, so a lost executor recomputes at most those steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import ensure_checkpoint_dir

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, step: int) -> DataFrame:
    if step % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df


def connected_components(nodes: DataFrame, edges: DataFrame, max_steps: int = 1_000) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``
    (undirected, repeats allowed; both ends must be in ``nodes``). Each step
    replaces a node's label by the smallest label among itself and its
    neighbours, then lets every node jump to its label's label, which roughly
    halves the remaining distance; it stops when no label changes. Returns
    ``node`` and ``component``.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    both = (
        edges.select("src", "dst")
        .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .checkpoint(eager=True)
    )
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint(eager=True)
    for step in range(1, max_steps + 1):
        offers = both.join(labels, both.src == labels.node).select(
            F.col("dst").alias("node"), F.col("label")
        )
        spread = labels.union(offers).groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: take the label of the node named by the label.
        hop = spread.alias("a").join(
            spread.alias("b"), F.col("a.label") == F.col("b.node"), "left"
        ).select(
            F.col("a.node").alias("node"),
            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
        )
        new = _cut(hop, step) if step % CHECKPOINT_EVERY == 0 else hop.cache()
        changed = (
            new.alias("n")
            .join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError(f"connected components did not settle within {max_steps} steps")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    relative_error: float = 1e-5,
    max_steps: int = 1_000,
) -> DataFrame:
    """PageRank over weighted directed edges, with dangling mass spread evenly.

    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst`` and ``weight`` (both
    ends in ``nodes``). Solves ``rank(v) = (1 - d) / N + d * (sum over u of
    rank(u) * w(u, v) / W(u) + dangling / N)`` by power iteration, where
    ``W(u)`` is the total weight leaving ``u`` and ``dangling`` the summed
    rank of nodes with no outgoing weight. Ranks sum to 1. Stops when the
    total absolute change of one step falls below a tolerance ``t``; the
    total error left is then below ``t * d / (1 - d)``. Every rank is at least
    ``(1 - d) / N``, so ``t = relative_error * (1 - d)^2 / (d * N)`` bounds the
    relative error of every single rank by ``relative_error``, however many
    nodes there are. Returns ``node``, ``rank``.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = nodes.select("node").distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    links = (
        edges.groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
        .join(out_weight.hint("merge"), "src")
        .select("src", "dst", (F.col("weight") / F.col("out")).alias("share"))
        .checkpoint(eager=True)
    )
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangles"))
    flagged = (
        nodes.join(has_out.hint("merge"), "node", "left")
        .select("node", F.coalesce(F.col("dangles"), F.lit(True)).alias("dangles"))
        .checkpoint(eager=True)
    )
    ranks = flagged.select("node", "dangles", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    dangling = flagged.where("dangles").count() / n
    tolerance = relative_error * (1.0 - damping) ** 2 / (damping * n)
    for step in range(1, max_steps + 1):
        # Merge joins: a broadcast would send all ranks through the driver in every step.
        flow = (
            links.join(ranks.hint("merge"), links.src == ranks.node)
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
            .withColumnRenamed("dst", "node")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        rank = F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))
        ranks = ranks.join(flow.hint("merge"), "node", "left").select(
            "node", "dangles", rank.alias("rank"), F.abs(rank - F.col("rank")).alias("change")
        ).checkpoint(eager=True)
        # One small action per step: the change of this step and the rank
        # now held by dangling nodes, which the next step spreads evenly.
        delta, dangling = ranks.agg(
            F.sum("change"), F.coalesce(F.sum(F.when(F.col("dangles"), F.col("rank"))), F.lit(0.0))
        ).first()
        if delta < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"pagerank did not converge within {max_steps} steps")
