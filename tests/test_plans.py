"""Shapes of plans that matter at scale."""

from __future__ import annotations

import re

import pytest

from crease import jobs
from crease.operators.graph import pagerank
from tests.conftest import sf_dir


@pytest.mark.parametrize("job", [jobs.match_results, jobs.toss_decisions])
def test_raw_deliveries_are_hashed_and_not_sorted(spark, job):
    plan = job(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    below_first_shuffle = plan[plan.rindex("Exchange") :]
    assert "HashAggregate" in below_first_shuffle and "Sort" not in below_first_shuffle


@pytest.mark.parametrize("name", [
    "innings_totals", "batting_innings", "batter_season_stats", "bowler_season_stats", "best_bowling_figures",
    "batter_rank_by_season", "match_reconciliation",
])
def test_no_sort_or_object_aggregate_on_deliveries(spark, name):
    """Deliveries are first summed up by hashing; what is sorted has been aggregated and shuffled."""
    df = getattr(jobs, name)(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not any("ObjectHashAggregate" in line for line in plan)
    # A plan is printed from the result down to the scans: walk up from each scan of the deliveries.
    scans = [i for i, line in enumerate(plan) if "FileScan" in line and "deliveries" in line]
    assert scans
    for i in scans:
        first = next(line for line in reversed(plan[:i]) if re.search("Aggregate|Sort|Exchange", line))
        assert "HashAggregate" in first, first


def test_pagerank_sends_no_table_through_the_driver(spark):
    nodes = spark.range(4).withColumnRenamed("id", "node")
    edges = spark.createDataFrame([(0, 1, 2.0), (1, 0, 1.0), (1, 2, 1.0)], "src long, dst long, weight double")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        ranks = dict(pagerank(nodes, edges).collect())
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert abs(sum(ranks.values()) - 1) < 1e-6 and ranks[1] > ranks[0] > ranks[3]
