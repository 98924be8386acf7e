"""Measure how document filters overlap, and what their order hides.

A document that fails several filters is charged to whichever runs first, so the counts
of a filter say as much about its place as about its worth. All orders are examined here
without running any: the sets of filters already applied form a lattice, each order is a
path through it, and a step of an order is an edge. Documents are counted once by the set
of filters they fail, which gives the removals of every edge. The number of orders that
reach an edge, times the number that leave it, weighs them for the Shapley value.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.corpus import SPACES, documents
from crease.sources.tables import read_table

#: More filters than this have too many orders to list.
MOST_FILTERS = 7


def text_failures(text: Column) -> dict[str, Column]:
    """What each filter on a single text rejects, by the filter's letter."""
    words = F.filter(F.split(text, SPACES), lambda word: word != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column]) -> DataFrame:
    """Count documents by language and by the set of filters they fail.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality``
    and ``toxic``. ``failures`` are conditions on the text alone. One more filter follows
    them: it rejects every row but one of those with equal texts, keeping the smallest
    ``doc_id`` (a null one comes last). A null text is empty and a null language is the
    empty string; labels that contradict each other count as set. Returns ``part``,
    ``failed`` (a bit per filter), ``good``, ``toxic`` and ``documents``.

    Copies are combined before they are compared: all that a text contributes to one
    language is a single row, however many copies there are.
    """
    repeat = 1 << len(failures)
    bits = [F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(failures.values())]
    rows = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
        sum(bits, F.lit(0)).alias("failed"),
    )
    marked = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    rows = rows.join(marked, F.col("doc_id") == F.col("labelled"), "left")
    group = ["part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")]
    texts = rows.groupBy("digest", *group).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"), "part", "good", "toxic"))
    split = F.array(
        F.struct((F.col("failed") + repeat).alias("failed"), (F.col("n") - F.col("kept")).alias("n")),
        F.struct("failed", F.col("kept").alias("n")),
    )
    return (
        texts.withColumn("kept", (place == 1).cast("long"))
        .select("part", "good", "toxic", F.inline(split))
        .groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("documents"))
    )


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """Each edge of the lattice: filters applied before it, the filter it adds, orders through it.

    Sets of filters are numbers with one bit per filter.
    """
    full = (1 << filters) - 1
    reach, leave = [1] + [0] * full, [0] * full + [1]
    edges = [(state, 1 << i) for state in range(full) for i in range(filters) if not state >> i & 1]
    for state, added in edges:
        reach[state | added] += reach[state]
    for state, added in reversed(edges):
        leave[state] += leave[state | added]
    return [(state, added, reach[state] * leave[state | added]) for state, added in edges]


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """What every filter does at every step of every order.

    ``counts`` comes from :func:`failure_counts`; ``filters`` has a letter per bit.
    Returns a row per part, order and step with the documents that are kept after it,
    removed by it, redundant (removed before, but failing it too), failing it alone,
    good or toxic among the removed, and ``shapley``: its removals over all orders.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"{len(filters)} filters have too many orders; at most {MOST_FILTERS} can be audited")
    edges = [
        F.struct(F.lit(state).alias("state"), F.lit(added).alias("added"), F.lit(orders).cast("long").alias("orders"))
        for state, added, orders in lattice_edges(len(filters))
    ]
    fails = F.col("failed").bitwiseAND(F.col("added")) != 0
    before = F.col("failed").bitwiseAND(F.col("state")) != 0

    def documents_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("documents")).otherwise(0))

    steps = counts.select("*", F.inline(F.array(*edges))).groupBy("part", "state", "added", "orders").agg(
        documents_where(~fails & ~before).alias("kept"),
        documents_where(fails & ~before).alias("removed"),
        documents_where(fails & before).alias("redundant"),
        documents_where(F.col("failed") == F.col("added")).alias("unique_fails"),
        documents_where(fails & ~before & F.col("good")).alias("good_lost"),
        documents_where(fails & ~before & F.col("toxic")).alias("toxic_lost"),
    )
    weighed = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "added"))
    steps = steps.withColumn("shapley", weighed).drop("orders")
    return steps.join(F.broadcast(_order_steps(counts.sparkSession, filters)), ["state", "added"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def _order_steps(spark: SparkSession, filters: str) -> DataFrame:
    """The edge that each step of each order takes."""
    rows = []
    for order in permutations(range(len(filters))):
        name, state = "".join(filters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            rows.append((name, step, state, 1 << i))
            state |= 1 << i
    return spark.createDataFrame(rows, "filter_order string, step int, state int, added int")


def audited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of five filters over the corpus: length, variety, capitals, symbols and repeats."""
    failures = text_failures(F.coalesce("text", F.lit("")))
    counts = failure_counts(documents(spark, data_dir), read_table(spark, data_dir, "labels"), failures)
    return audit_orders(counts, "".join(failures) + "E")
