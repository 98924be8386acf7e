"""Reports, dashboards and nightly loads from stored states, against reports over all rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crease import jobs
from crease.plans.ingest import feed_to_reports
from crease.plans.report_state import report_states
from tests.conftest import assert_same_rows, rows_of, sf_dir


@pytest.fixture(scope="module")
def deliveries(spark):
    return spark.read.parquet(os.path.join(sf_dir("odd"), "deliveries.parquet"))


def thirds(deliveries):
    return [deliveries.where(F.pmod(F.xxhash64("ingested_at", "batter"), F.lit(3)) == i) for i in range(3)]


def test_states_hold_no_sort_of_deliveries(deliveries):
    for state in report_states(deliveries).values():
        plan = state._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan
        assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_states_keep_null_keys_and_repeated_rows(spark):
    columns = {
        "match_id": "bigint", "year": "int", "batting_team": "string", "win_outcome": "string", "toss_decision": "string",
        "batter": "string", "bowler": "string", "over": "int", "wicket_kind": "string",
        "runs_batter": "int", "runs_total": "int", "runs_bowler": "int", "valid_ball": "int",
    }
    six = (1, 2020, "A", None, "bat", "b", None, 3, "bowled", 6, 7, 6, 1)
    d = spark.createDataFrame([six, six, (None,) * 13], ", ".join(f"`{c}` {kind}" for c, kind in columns.items()))
    found = {name: set(rows_of(state)) for name, state in report_states(d).items()}
    assert found == {
        "match": {("A", 2020, 1, None, "bat", 12, 14, 2, 2, 2, 0), (None, None, None, None, None, None, None, None, 0, 0, 0)},
        "batter": {("b", 12, 2), (None, None, None)},
        "bowler": {(None, 12, 2, 2)},
        "over": {(3, "bowled", 12, 2), (None, None, None, 1)},
    }
    assert not any(rows_of(state) for state in report_states(d.limit(0)).values())


def test_live_dashboard_matches_the_batch_dashboard(spark, deliveries):
    live = jobs.live_dashboard(spark, sf_dir("odd"))
    newest = deliveries.agg(F.max("ingested_at")).first()[0]
    expected = [(*row, newest) for row in rows_of(jobs.refresh_dashboard(spark, sf_dir("odd")))]
    assert_same_rows(rows_of(live), [tuple(r) for r in expected])
