"""Confidence bands of par scores, and corrections that settle."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from crease import jobs
from crease.functions import student_t
from crease.plans.conform import PLAYER_COLUMNS, SHEET_COLUMNS, conform_deliveries
from crease.plans.matches import venue_par_scores
from tests.conftest import assert_same_rows, rows_of, sf_dir

#: Published two-sided 95% points of Student's t distribution.
T = {1: 12.7062047364, 2: 4.3026527297, 3: 3.1824463053, 4: 2.7764451052, 9: 2.2621571628, 10: 2.2281388520, 30: 2.0422724563, 120: 1.9799304051}


def test_student_t_matches_published_points(spark):
    rows = spark.createDataFrame([(n,) for n in [*T, 0, 999, 1000]], "n long").select("n", student_t(F.col("n")).alias("t"))
    found = {r.n: r.t for r in rows.collect()}
    assert found.pop(0) is None
    # The expansion for many degrees of freedom takes over without a step.
    assert 0 < found.pop(999) - found.pop(1000) < 3e-6
    assert found == pytest.approx(T, abs=1e-9)


def test_par_scores_of_an_example(spark):
    rows = [("A", "2020", 1, m, t) for m, t in enumerate((150, 160, 170))] + [("A", "2021", 1, 9, 99), ("B", "2021", 2, 9, 50)]
    d = spark.createDataFrame(rows, "venue string, season string, innings int, match_id long, runs_total int")
    found = {r.season: r for r in venue_par_scores(d).collect()}
    assert (found["2020"].par, found["2020"].innings) == (160, 3)
    assert [round(found["2020"][c], 4) for c in ("low", "high")] == [135.1586, 184.8414]
    assert (found["2021"].par, found["2021"].low, found["2021"].high) == (99, None, None)


def test_par_scores_of_a_whole_table(spark):
    totals = defaultdict(list)
    columns = ["venue", "season", "match_id", "runs_total"]
    d = spark.read.parquet(os.path.join(sf_dir("odd"), "deliveries.parquet"))
    for *key, runs in d.where("innings = 1 and match_id is not null").select(*columns).collect():
        totals[tuple(key)].append(runs)
    groups = defaultdict(list)
    for (venue, season, _), runs in totals.items():
        if any(r is not None for r in runs):
            groups[venue, season].append(sum(r or 0 for r in runs))
    found = {(r.venue, r.season): r for r in jobs.venue_par_scores(spark, sf_dir("odd")).collect()}
    assert set(found) == set(groups)
    for key, values in groups.items():
        assert found[key].innings == len(values) and math.isclose(found[key].par, mean(values))
        if len(values) - 1 in T:
            half = T[len(values) - 1] * stdev(values) / math.sqrt(len(values))
            assert math.isclose(found[key].high, mean(values) + half, rel_tol=1e-9)


def test_correcting_twice_changes_nothing(spark):
    corrected = jobs.conform_deliveries(spark, sf_dir("odd"))
    sheets = spark.read.parquet(os.path.join(sf_dir("odd"), "match_info.parquet"))
    assert_same_rows(rows_of(conform_deliveries(corrected, sheets)), rows_of(corrected))


def test_corrections_of_matches_are_worked_out_once(spark):
    tables = [spark.read.parquet(os.path.join(sf_dir("odd"), f"{t}.parquet")) for t in ("deliveries", "match_info")]
    plan = conform_deliveries(*tables)._jdf.queryExecution().executedPlan().toString()
    # Neither are names unfolded nor revisions compared each time the corrected rows are used.
    assert "Generate" not in plan and "max_by" not in plan


def test_corrections_of_rows_without_match_sheet_or_id(spark):
    texts = ", ".join(f"{c} string" for c in SHEET_COLUMNS)
    players = ", ".join(f"{c} string, {c}_id bigint" for c in PLAYER_COLUMNS)
    old, new, none = ("old",) * 6, (None, "new", "new", "new", "new", "new"), (None,) * 6
    sheets = spark.createDataFrame([(1, 1, *old), (1, 2, *new), (2, 1, *none), (4, 1, *new)], f"match_id bigint, revision int, {texts}")
    given, lacking = ("a", 7, "b", None, "c", 3, None, None), ("a", None, "b", None, "c", 3, None, None)
    matches = (1, 2, 3, None)
    d = spark.createDataFrame([(m, *p, *old) for m in matches for p in (given, lacking)], f"match_id bigint, {players}, {texts}")
    expected = [(1, *given, *new), (2, *given, *none), (3, *given, *old), (None, *given, *old), (None, *lacking, *old)]
    assert_same_rows(rows_of(conform_deliveries(d, sheets)), expected)
    assert rows_of(conform_deliveries(d.limit(0), sheets)) == []
    assert_same_rows(rows_of(conform_deliveries(d.where("match_id = 3"), sheets.limit(0))), [(3, *given, *old)])
