"""Season and team breakdowns: phases, franchises, ranks, growth and rollups.

All of them aggregate first; windows and pivots then run over the aggregated
rows (at most teams x seasons), never over raw deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import count_where, ratio
from crease.operators.common import share_within
from crease.plans.reports import is_wicket

OVERS = tuple(range(20))


def _valid_over(d: DataFrame) -> DataFrame:
    return d.where(F.col("over").between(0, 19))


def phase_of_over() -> F.Column:
    """Powerplay for overs 0-5, middle for 6-14, death for 15-19."""
    o = F.col("over")
    return F.when(o <= 5, "powerplay").when(o <= 14, "middle").otherwise("death")


def phase_runs(d: DataFrame) -> DataFrame:
    """Runs, legal balls, wickets and run rate per team, season and phase."""
    return (
        _valid_over(d)
        .withColumn("phase", phase_of_over())
        .groupBy("batting_team", "year", "phase")
        .agg(
            F.sum("runs_batter").alias("runs"),
            F.sum("valid_ball").alias("balls"),
            count_where(is_wicket()).alias("wickets"),
        )
        .withColumn("run_rate", F.try_multiply(ratio(F.col("runs"), F.col("balls")), F.lit(6.0)))
    )


def franchise_runs(d: DataFrame, teams: DataFrame) -> DataFrame:
    """Team runs with renamed teams merged into their franchise.

    Deliveries are reduced to ``(batting_team, match_id)`` before the join
    with the team register, so the join and the distinct match count work on
    match-grain rows.
    """
    per_team_match = d.groupBy("batting_team", "match_id").agg(F.sum("runs_batter").alias("runs"))
    names = teams.select(F.col("team_name").alias("batting_team"), "franchise")
    j = per_team_match.join(names, "batting_team", "left")
    return (
        j.groupBy("franchise")
        .agg(
            F.sum("runs").alias("runs"),
            F.count_distinct("match_id").alias("matches"),
            F.sort_array(F.collect_set("batting_team")).alias("names"),
        )
        .orderBy(F.desc_nulls_last("runs"), F.asc_nulls_first("franchise"))
    )


def team_season_rank(d: DataFrame) -> DataFrame:
    """Rank of every batting team within its season by runs; ties share a rank."""
    per = d.groupBy("year", "batting_team").agg(F.sum("runs_batter").alias("runs"))
    w = Window.partitionBy("year").orderBy(F.desc_nulls_last("runs"))
    return per.withColumn(
        "rank", F.when(F.col("runs").isNotNull(), F.rank().over(w)).cast("int")
    )


def season_growth(d: DataFrame) -> DataFrame:
    """Season-over-season change in runs off the bat."""
    per = d.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.sum("runs_batter").alias("total_runs")
    )
    w = Window.orderBy("year")
    prev_total = F.col("prev_total_runs")
    return (
        per.withColumn("prev_year", F.lag("year").over(w))
        .withColumn("prev_total_runs", F.lag("total_runs").over(w))
        .withColumn("change", F.col("total_runs") - prev_total)
        .withColumn(
            "change_pct",
            F.try_multiply(ratio(F.col("change"), prev_total), F.lit(100.0)),
        )
        .orderBy("year")
    )


def over_season_matrix(d: DataFrame) -> DataFrame:
    """Runs off the bat by season (rows) and over (columns ``over_0``..``over_19``)."""
    wide = _valid_over(d).groupBy("year").pivot("over", list(OVERS)).agg(F.sum("runs_batter"))
    return wide.select(
        "year", *[F.col(str(o)).cast("bigint").alias(f"over_{o}") for o in OVERS]
    ).orderBy(F.asc_nulls_first("year"))


def wicket_kinds_by_season(d: DataFrame) -> DataFrame:
    """Dismissal kinds per season with each kind's share of the season's wickets."""
    return (
        d.where(is_wicket())
        .groupBy("year", "wicket_kind")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("share", share_within("count", "year"))
    )


_ROLLUP_LEVELS = {0: "team", 1: "season", 3: "competition", 7: "all"}


def runs_rollup(d: DataFrame) -> DataFrame:
    """Runs with subtotals by competition, season and team, plus a grand total."""
    rolled = d.rollup("competition", "year", "batting_team").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("runs_batter").alias("runs"),
    )
    level = F.lit(None).cast("string")
    for gid, name in _ROLLUP_LEVELS.items():
        level = F.when(F.col("_gid") == gid, name).otherwise(level)
    return rolled.select(
        level.alias("level"), "competition", "year", "batting_team", "rows", "runs"
    )


def extras_by_team(d: DataFrame) -> DataFrame:
    """Extras conceded per bowling team and kind of extra."""
    return (
        d.where(F.col("extra_type").isNotNull())
        .groupBy("bowling_team", "extra_type")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.sum("runs_extras").alias("runs"))
    )


def competition_season_stats(d: DataFrame) -> DataFrame:
    """Season statistics split by competition."""
    return (
        d.groupBy("competition", "year")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            F.sum("runs_batter").alias("runs"),
            count_where(is_wicket()).alias("wickets"),
            count_where(F.col("runs_batter") == 6).alias("sixes"),
            count_where(F.col("runs_batter") == 4).alias("fours"),
        )
        .withColumn("runs_per_match", ratio(F.col("runs"), F.col("matches")))
        .orderBy(F.asc_nulls_first("competition"), F.asc_nulls_first("year"))
    )


# Reference SQL over views named ``deliveries`` and ``teams``, run on DuckDB by
# the tests.
PHASE_RUNS_SQL = """
WITH p AS (
  SELECT *, CASE WHEN over <= 5 THEN 'powerplay' WHEN over <= 14 THEN 'middle' ELSE 'death' END
           AS phase
  FROM deliveries WHERE over BETWEEN 0 AND 19)
SELECT batting_team, year, phase, CAST(SUM(runs_batter) AS BIGINT) AS runs,
       CAST(SUM(valid_ball) AS BIGINT) AS balls,
       COUNT(CASE WHEN wicket_kind IS NOT NULL THEN 1 END) AS wickets,
       CAST(SUM(runs_batter) AS DOUBLE) / NULLIF(SUM(valid_ball), 0) * 6 AS run_rate
FROM p GROUP BY ALL
"""

FRANCHISE_RUNS_SQL = """
SELECT t.franchise, CAST(SUM(d.runs_batter) AS BIGINT) AS runs,
       COUNT(DISTINCT d.match_id) AS matches,
       coalesce(list_sort(list(DISTINCT d.batting_team) FILTER (WHERE d.batting_team IS NOT NULL)),
                []) AS names
FROM deliveries d LEFT JOIN teams t ON t.team_name = d.batting_team
GROUP BY t.franchise ORDER BY runs DESC NULLS LAST, franchise NULLS FIRST
"""

TEAM_SEASON_RANK_SQL = """
WITH r AS (SELECT year, batting_team, CAST(SUM(runs_batter) AS BIGINT) AS runs FROM deliveries
           GROUP BY ALL)
SELECT *, CASE WHEN runs IS NOT NULL THEN CAST(rank() OVER (PARTITION BY year
                                                  ORDER BY runs DESC NULLS LAST) AS INTEGER) END
         AS rank
FROM r
"""

SEASON_GROWTH_SQL = """
WITH s AS (SELECT year, CAST(SUM(runs_batter) AS BIGINT) AS total_runs FROM deliveries
           WHERE year IS NOT NULL GROUP BY year),
l AS (SELECT *, lag(year) OVER (ORDER BY year) AS prev_year,
             lag(total_runs) OVER (ORDER BY year) AS prev_total_runs FROM s)
SELECT year, total_runs, prev_year, prev_total_runs, total_runs - prev_total_runs AS change,
       CAST(total_runs - prev_total_runs AS DOUBLE) / NULLIF(prev_total_runs, 0) * 100
         AS change_pct
FROM l ORDER BY year
"""

OVER_SEASON_MATRIX_SQL = (
    "SELECT year, "
    + ", ".join(
        f"CAST(SUM(CASE WHEN over = {o} THEN runs_batter END) AS BIGINT) AS over_{o}" for o in OVERS
    )
    + " FROM deliveries WHERE over BETWEEN 0 AND 19 GROUP BY year ORDER BY year NULLS FIRST"
)

WICKET_KINDS_BY_SEASON_SQL = """
SELECT year, wicket_kind, COUNT(*) AS count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY year) AS share
FROM deliveries WHERE wicket_kind IS NOT NULL GROUP BY year, wicket_kind
"""

RUNS_ROLLUP_SQL = """
SELECT CASE GROUPING(competition, year, batting_team)
         WHEN 0 THEN 'team' WHEN 1 THEN 'season' WHEN 3 THEN 'competition' ELSE 'all' END AS level,
       competition, year, batting_team, COUNT(*) AS rows, CAST(SUM(runs_batter) AS BIGINT) AS runs
FROM deliveries GROUP BY ROLLUP (competition, year, batting_team)
"""

EXTRAS_BY_TEAM_SQL = """
SELECT bowling_team, extra_type, COUNT(*) AS deliveries, CAST(SUM(runs_extras) AS BIGINT) AS runs
FROM deliveries WHERE extra_type IS NOT NULL GROUP BY ALL
"""

COMPETITION_SEASON_STATS_SQL = """
SELECT competition, year, COUNT(DISTINCT match_id) AS matches,
       CAST(SUM(runs_batter) AS BIGINT) AS runs,
       COUNT(CASE WHEN wicket_kind IS NOT NULL THEN 1 END) AS wickets,
       COUNT(CASE WHEN runs_batter = 6 THEN 1 END) AS sixes,
       COUNT(CASE WHEN runs_batter = 4 THEN 1 END) AS fours,
       CAST(SUM(runs_batter) AS DOUBLE) / NULLIF(COUNT(DISTINCT match_id), 0) AS runs_per_match
FROM deliveries GROUP BY ALL ORDER BY competition, year NULLS FIRST
"""
