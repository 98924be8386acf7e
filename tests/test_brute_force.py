"""Queries without exact reference SQL, checked against plain Python.

Graph ranks and components, Elo ratings and the approximate summaries are
recomputed here by straightforward loops over the sample tables, read with
pandas, and compared with the Spark jobs within the stated error bounds.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from crease import jobs
from crease.plans import approx
from tests.conftest import duck_rows, rows_of, sf_dir

FOLDERS = ["sf0.001", "odd"]


def _table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(sf_dir(folder), f"{name}.parquet"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_dismissal_rank_solves_pagerank(spark, folder):
    d = _table(folder, "deliveries")
    nodes = sorted(set(d["batter_id"].dropna().astype("int64")) | set(d["bowler_id"].dropna().astype("int64")))
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    wk = d[d["wicket_kind"].notna() & d["player_out_id"].notna() & d["bowler_id"].notna()]
    for u, v in zip(wk["player_out_id"].astype("int64"), wk["bowler_id"].astype("int64")):
        if u != v and u in index and v in index:
            w[index[u], index[v]] += 1.0
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(10_000):
        flow = (rank / np.where(out > 0, out, 1.0)) @ w
        new = 0.15 / n + 0.85 * (flow + rank[out == 0].sum() / n)
        done = np.abs(new - rank).sum() < 1e-15
        rank = new
        if done:
            break
    got = dict(rows_of(jobs.dismissal_rank(spark, sf_dir(folder))))
    assert set(got) == set(nodes)
    for v, i in index.items():
        assert math.isclose(got[v], rank[i], rel_tol=1e-4)


@pytest.mark.parametrize("folder", FOLDERS)
def test_teammate_components_match_union_find(spark, folder):
    d = _table(folder, "deliveries")
    d = d[d["match_id"].notna() & d["innings"].notna()]
    parent: dict[int, int] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(group):
        ids = [int(x) for x in group if not pd.isna(x)]
        for x in ids:
            parent.setdefault(x, x)
        for x in ids[1:]:
            a, b = find(ids[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)

    for _, g in d.groupby(["match_id", "innings"]):
        link(list(g["batter_id"]) + list(g["non_striker_id"]))
        link(list(g["bowler_id"]))
    members: dict[int, list[int]] = {}
    for x in parent:
        members.setdefault(find(x), []).append(x)
    expected = {x: (min(m), len(m)) for m in members.values() for x in m}
    got = {r[0]: (r[1], r[2]) for r in rows_of(jobs.teammate_components(spark, sf_dir(folder)))}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_team_elo_replays_results_in_date_order(spark, folder):
    mi = _table(folder, "match_info")
    cur = mi.sort_values("revision").groupby("match_id").tail(1)
    cur = cur.sort_values(["match_date", "match_id"])
    rating: dict[str, float] = {}
    played: dict[str, int] = {}
    last: dict[str, object] = {}
    for t1, t2, won_by, day in zip(cur["team1"], cur["team2"], cur["match_won_by"], cur["match_date"]):
        if won_by is None or (won_by != t1 and won_by != t2):
            continue
        a, b = rating.get(t1, 1500.0), rating.get(t2, 1500.0)
        expected = 1.0 / (1.0 + 10.0 ** ((b - a) / 400.0))
        change = 20.0 * ((1.0 if won_by == t1 else 0.0) - expected)
        rating[t1], rating[t2] = a + change, b - change
        for t in (t1, t2):
            played[t] = played.get(t, 0) + 1
            last[t] = day
    got = {r[0]: r[1:] for r in rows_of(jobs.team_elo(spark, sf_dir(folder)))}
    assert set(got) == set(rating)
    for t, (r, n, day) in got.items():
        assert math.isclose(r, rating[t], rel_tol=1e-9)
        assert n == played[t]
        assert day == last[t]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_batters_within_five_percent(spark, folder):
    exact = dict(duck_rows(approx.APPROX_DISTINCT_BATTERS_EXACT_SQL, sf_dir(folder)))
    got = dict(rows_of(jobs.approx_distinct_batters(spark, sf_dir(folder))))
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_six_hitters_are_exact(spark, folder):
    got = rows_of(jobs.approx_top_six_hitters(spark, sf_dir(folder)))
    assert got == duck_rows(approx.TOP_SIX_HITTERS_SQL, sf_dir(folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_innings_quantiles_within_rank_bounds(spark, folder):
    totals: dict[object, list[int]] = {}
    for venue, _, total in duck_rows(approx.FIRST_INNINGS_TOTALS_SQL, sf_dir(folder)):
        totals.setdefault(venue, []).append(total)
    got = {r[0]: r[1:] for r in rows_of(jobs.approx_innings_quantiles(spark, sf_dir(folder)))}
    assert set(got) == set(totals)
    for venue, values in totals.items():
        values.sort()
        n = len(values)
        count, p50, p90 = got[venue]
        assert count == n
        for q, value in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
