"""The dashboard's data steps as DataFrame functions.

Each view takes one report, live from :mod:`crease.plans.reports` or read back
with :func:`crease.sources.report_io.read_report`, and cuts, renames, reshapes
or re-sorts it. Views run on already aggregated reports of at most a few
hundred rows, which is why the whole-table windows used for shares are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_N_MIN = 5
TOP_N_MAX = 50


def check_top_n(n: int) -> int:
    """Reject a leaderboard size outside the dashboard's slider range."""
    if isinstance(n, bool) or not isinstance(n, int) or not TOP_N_MIN <= n <= TOP_N_MAX:
        raise ValueError(f"n must be an integer from {TOP_N_MIN} to {TOP_N_MAX}, got {n!r}")
    return n


def kpi_cards(summary: DataFrame) -> DataFrame:
    """The five headline cards as ``(position, label, value)`` text rows.

    Counts are written with thousands separators, the average match aggregate
    as a plain decimal with one digit after the point.
    """

    def card(pos: int, label: str, value) -> F.Column:
        return F.struct(
            F.lit(pos).alias("position"), F.lit(label).alias("label"), value.alias("value")
        )

    return summary.select(
        F.inline(
            F.array(
                card(1, "Matches", F.format_number(F.col("matches"), 0)),
                card(2, "Runs", F.format_number(F.col("runs"), 0)),
                card(3, "Balls", F.format_number(F.col("balls"), 0)),
                card(4, "Wickets", F.format_number(F.col("wickets"), 0)),
                card(5, "Avg Score", F.format_string("%.1f", F.col("avg_score"))),
            )
        )
    )


def _with_share(df: DataFrame) -> DataFrame:
    total = F.sum("count").over(Window.partitionBy())
    return df.withColumn("share", F.try_divide(F.col("count").cast("double"), total))


def wicket_type_share(wicket_kinds: DataFrame) -> DataFrame:
    """Each dismissal kind's fraction of all wickets, for the pie chart."""
    return _with_share(wicket_kinds.select(F.col("wicket_kind").alias("type"), "count"))


def toss_decision_share(toss_decisions: DataFrame) -> DataFrame:
    """Each toss decision's fraction of all matches, NULL decision included."""
    return _with_share(toss_decisions.select(F.col("toss_decision").alias("decision"), "count"))


def match_outcomes(match_results: DataFrame) -> DataFrame:
    """The outcome distribution with ``win_outcome`` relabelled ``outcome``."""
    return match_results.withColumnsRenamed({"win_outcome": "outcome"})


def top_n_batters(top_batters: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` rows of the batting leaderboard, in its order."""
    check_top_n(n)
    return top_batters.orderBy(F.desc_nulls_last("runs"), F.asc_nulls_first("batter")).limit(n)


def top_n_bowlers(top_bowlers: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` rows of the bowling leaderboard, in its order."""
    check_top_n(n)
    return top_bowlers.orderBy(F.desc_nulls_last("wickets"), F.asc_nulls_first("bowler")).limit(
        n
    )


def team_runs_ascending(team_runs: DataFrame) -> DataFrame:
    """Teams from fewest runs to most, NULL runs last."""
    return team_runs.orderBy(F.asc_nulls_last("runs"), F.asc_nulls_first("batting_team"))


def team_trend_series(team_trends: DataFrame) -> DataFrame:
    """One year-ordered ``(year, runs_batter)`` series per team.

    A team has at most one point per season, so each list is bounded by the
    number of seasons.
    """
    return team_trends.groupBy("batting_team").agg(
        F.sort_array(F.collect_list(F.struct("year", "runs_batter"))).alias("points")
    )


# Series of the season panel, in display order, with the column each reads.
SEASON_PANEL_METRICS = (
    ("Runs", "total_runs"),
    ("Sixes", "sixes"),
    ("Fours", "fours"),
    ("Wickets", "total_wickets"),
    ("Avg", "avg"),
)


def season_panel(season_stats: DataFrame) -> DataFrame:
    """Five per-season series in long form: ``(year, metric, value)``."""
    cells = [
        F.struct(
            F.lit(i).alias("pos"),
            F.lit(name).alias("metric"),
            F.col(col).cast("double").alias("value"),
        )
        for i, (name, col) in enumerate(SEASON_PANEL_METRICS)
    ]
    return (
        season_stats.select("year", F.inline(F.array(*cells)))
        .orderBy(F.asc_nulls_first("year"), "pos")
        .drop("pos")
    )


# Reference SQL of the views, over a view named ``deliveries``.
KPI_CARDS_SQL = """
WITH m AS (
  SELECT match_id, SUM(runs_total) AS t, SUM(runs_batter) AS r, SUM(valid_ball) AS b,
         COUNT(CASE WHEN wicket_kind IS NOT NULL THEN 1 END) AS w
  FROM deliveries GROUP BY match_id),
g AS (
  SELECT COUNT(*) AS matches, COALESCE(SUM(r), 0) AS runs, COALESCE(SUM(b), 0) AS balls,
         COALESCE(SUM(w), 0) AS wickets, AVG(CAST(t AS DOUBLE)) AS x FROM m),
s AS (
  SELECT *, floor(x * 10.0) AS f FROM g),
a AS (
  SELECT *, COALESCE(CASE WHEN x IS NULL THEN NULL
            WHEN (x * 16.0 - (f * 2.0 + 1.0)) + x * 4.0 > 0 THEN (f + 1.0) / 10.0
            WHEN (x * 16.0 - (f * 2.0 + 1.0)) + x * 4.0 < 0 THEN f / 10.0
            ELSE (f + (f % 2)) / 10.0 END, 0.0) AS avg_score FROM s)
SELECT 1 AS position, 'Matches' AS label, format('{:,}', CAST(matches AS BIGINT)) AS value FROM a
UNION ALL SELECT 2, 'Runs', format('{:,}', CAST(runs AS BIGINT)) FROM a
UNION ALL SELECT 3, 'Balls', format('{:,}', CAST(balls AS BIGINT)) FROM a
UNION ALL SELECT 4, 'Wickets', format('{:,}', CAST(wickets AS BIGINT)) FROM a
UNION ALL SELECT 5, 'Avg Score', printf('%.1f', avg_score) FROM a
"""

WICKET_TYPE_SHARE_SQL = """
SELECT wicket_kind AS type, COUNT(*) AS count,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM deliveries WHERE wicket_kind IS NOT NULL GROUP BY wicket_kind
"""

TOSS_DECISION_SHARE_SQL = """
SELECT toss_decision AS decision, COUNT(*) AS count,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM (SELECT match_id, MIN(toss_decision) AS toss_decision FROM deliveries GROUP BY match_id)
GROUP BY toss_decision
"""

MATCH_OUTCOMES_SQL = """
SELECT win_outcome AS outcome, COUNT(*) AS count
FROM (SELECT match_id, MIN(win_outcome) AS win_outcome FROM deliveries GROUP BY match_id)
GROUP BY win_outcome
"""

_TOP_BATTERS_CORE = """
SELECT batter, runs, balls,
       CAST(ROUND(CAST(CAST(CAST(runs AS DOUBLE) / NULLIF(CAST(balls AS DOUBLE), 0) * 100
                        AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS SR
FROM (SELECT batter, CAST(SUM(runs_batter) AS BIGINT) AS runs,
             CAST(SUM(valid_ball) AS BIGINT) AS balls
      FROM deliveries GROUP BY batter)
ORDER BY runs DESC NULLS LAST, batter ASC NULLS FIRST
"""

TOP_N_BATTERS_SQL = _TOP_BATTERS_CORE + "LIMIT 15\n"

TOP_N_BOWLERS_SQL = """
SELECT bowler, wickets, runs_given, balls,
       CAST(ROUND(CAST(CAST(CAST(runs_given AS DOUBLE) / NULLIF(CAST(balls AS DOUBLE) / 6, 0)
                        AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS Economy
FROM (SELECT bowler, COUNT(CASE WHEN wicket_kind IS NOT NULL THEN 1 END) AS wickets,
             CAST(SUM(runs_bowler) AS BIGINT) AS runs_given,
             CAST(SUM(valid_ball) AS BIGINT) AS balls
      FROM deliveries GROUP BY bowler)
WHERE balls >= 60
ORDER BY wickets DESC NULLS LAST, bowler ASC NULLS FIRST
LIMIT 15
"""

TEAM_RUNS_ASCENDING_SQL = """
SELECT batting_team, runs, matches,
       CAST(ROUND(CAST(CAST(CAST(runs AS DOUBLE) / NULLIF(CAST(matches AS DOUBLE), 0)
                        AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS RPM
FROM (SELECT batting_team, CAST(SUM(runs_batter) AS BIGINT) AS runs,
             COUNT(DISTINCT match_id) AS matches
      FROM deliveries GROUP BY batting_team)
ORDER BY runs ASC NULLS LAST, batting_team ASC NULLS FIRST
"""

TEAM_TREND_SERIES_SQL = """
SELECT batting_team,
       list(struct_pack(year := year, runs_batter := runs_batter) ORDER BY year NULLS FIRST)
         AS points
FROM (SELECT year, batting_team, CAST(SUM(runs_batter) AS BIGINT) AS runs_batter
      FROM deliveries GROUP BY year, batting_team)
GROUP BY batting_team
"""

SEASON_PANEL_SQL = """
WITH s AS (
  SELECT year, CAST(SUM(runs_batter) AS BIGINT) AS total_runs,
         COUNT(CASE WHEN wicket_kind IS NOT NULL THEN 1 END) AS total_wickets,
         COUNT(DISTINCT match_id) AS matches,
         COUNT(CASE WHEN runs_batter = 6 THEN 1 END) AS sixes,
         COUNT(CASE WHEN runs_batter = 4 THEN 1 END) AS fours
  FROM deliveries GROUP BY year),
a AS (
  SELECT *, CAST(ROUND(CAST(CAST(CAST(total_runs AS DOUBLE) / NULLIF(CAST(matches AS DOUBLE), 0)
                  AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS avg FROM s),
l AS (
  SELECT year, 0 AS pos, 'Runs' AS metric, CAST(total_runs AS DOUBLE) AS value FROM a
  UNION ALL SELECT year, 1, 'Sixes', CAST(sixes AS DOUBLE) FROM a
  UNION ALL SELECT year, 2, 'Fours', CAST(fours AS DOUBLE) FROM a
  UNION ALL SELECT year, 3, 'Wickets', CAST(total_wickets AS DOUBLE) FROM a
  UNION ALL SELECT year, 4, 'Avg', avg FROM a)
SELECT year, metric, value FROM l ORDER BY year NULLS FIRST, pos
"""
