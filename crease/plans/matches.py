"""Match-level analytics: innings scorecards, results, standings and venues.

Sheet-based reports first reduce ``match_info`` to the current sheet of every
match (:func:`crease.sources.match_sheets.current_sheets`); delivery-based ones
aggregate deliveries to the match or innings grain before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import count_where, ratio, student_t
from crease.operators.common import share_within, sums_with_value, two_sides
from crease.plans.reports import is_wicket
from crease.sources.match_sheets import current_sheets


def innings_totals(d: DataFrame) -> DataFrame:
    """Scorecard totals per match innings: runs with extras, wickets, balls, extras."""
    sums = {
        "runs": F.sum("runs_total"),
        "wickets": count_where(is_wicket()),
        "legal_balls": F.sum("valid_ball"),
        "extras": F.sum("runs_extras"),
    }
    return sums_with_value(d, ["match_id", "innings"], "batting_team", sums)


MARGIN_PATTERN = r"^([0-9]+) (run|runs|wicket|wickets)\z"


def win_margins(match_info: DataFrame) -> DataFrame:
    """Matches per parsed winning margin ``(margin_type, margin)``."""
    cur = current_sheets(match_info, "win_outcome")
    unit = F.regexp_extract("win_outcome", MARGIN_PATTERN, 2)
    parsed = F.coalesce(F.col("win_outcome").rlike(MARGIN_PATTERN), F.lit(False))
    return (
        cur.select(
            F.when(parsed, F.when(unit.startswith("run"), "runs").otherwise("wickets"))
            .alias("margin_type"),
            F.when(parsed, F.regexp_extract("win_outcome", MARGIN_PATTERN, 1).try_cast("int"))
            .alias("margin"),
        )
        .groupBy("margin_type", "margin")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def toss_advantage(match_info: DataFrame) -> DataFrame:
    """How often the toss winner wins, per toss decision."""
    cur = current_sheets(match_info, "match_won_by", "toss_winner", "toss_decision").where(
        F.col("match_won_by").isNotNull() & F.col("toss_winner").isNotNull()
    )
    return (
        cur.groupBy("toss_decision")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            count_where(F.col("match_won_by") == F.col("toss_winner")).alias("toss_winner_won"),
        )
        .withColumn("win_share", ratio(F.col("toss_winner_won"), F.col("matches")))
    )


def points_table(match_info: DataFrame) -> DataFrame:
    """League standings per competition and season: two points a win, one a no result."""
    cur = current_sheets(match_info, "competition", "season", "match_won_by", "team1", "team2")
    sides = cur.select("competition", "season", "match_won_by", two_sides("team1", "team2").alias("team"))
    return (
        sides.groupBy("competition", "season", "team")
        .agg(
            F.count(F.lit(1)).alias("played"),
            count_where(F.col("match_won_by") == F.col("team")).alias("won"),
            count_where(F.col("match_won_by").isNull()).alias("no_result"),
        )
        .withColumn("lost", F.col("played") - F.col("won") - F.col("no_result"))
        .withColumn("points", F.col("won") * 2 + F.col("no_result"))
        .select("competition", "season", "team", "played", "won", "lost", "no_result", "points")
        .orderBy(
            F.asc_nulls_first("competition"),
            F.asc_nulls_first("season"),
            F.desc("points"),
            F.desc("won"),
            F.asc_nulls_first("team"),
        )
    )


def head_to_head(match_info: DataFrame) -> DataFrame:
    """Wins between every pair of teams that have met."""
    cur = current_sheets(match_info, "team1", "team2", "match_won_by").where(
        F.col("team1") != F.col("team2")
    )
    return (
        cur.select(
            F.least("team1", "team2").alias("team_a"),
            F.greatest("team1", "team2").alias("team_b"),
            "match_won_by",
        )
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            count_where(F.col("match_won_by") == F.col("team_a")).alias("team_a_wins"),
            count_where(F.col("match_won_by") == F.col("team_b")).alias("team_b_wins"),
            count_where(F.col("match_won_by").isNull()).alias("no_result"),
        )
    )


def innings_scores_by_venue(d: DataFrame) -> DataFrame:
    """Innings totals of runs_total per ``(venue, match_id, innings)`` for innings 1 and 2."""
    return (
        d.where(F.col("match_id").isNotNull() & F.col("innings").isin(1, 2))
        .groupBy("venue", "match_id", "innings")
        .agg(F.sum("runs_total").alias("total"))
    )


def venue_scoring(d: DataFrame) -> DataFrame:
    """Typical first- and second-innings totals per venue."""
    totals = innings_scores_by_venue(d)
    first = F.when(F.col("innings") == 1, F.col("total"))
    second = F.when(F.col("innings") == 2, F.col("total"))
    return totals.groupBy("venue").agg(
        F.count_distinct("match_id").alias("matches"),
        F.avg(first).alias("avg_first"),
        F.avg(second).alias("avg_second"),
        F.max(first).alias("max_first"),
    )


def venue_par_scores(d: DataFrame) -> DataFrame:
    """Par first-innings score per venue and season, with the 95% confidence band of the mean.

    One innings gives no band. Innings without any known run are left out.
    """
    totals = (
        d.where("innings = 1 and match_id is not null")
        .groupBy("venue", "season", "match_id").agg(F.sum("runs_total").cast("double").alias("total"))
        .where("total is not null")
    )
    pars = totals.groupBy("venue", "season").agg(
        F.count("*").alias("innings"), F.avg("total").alias("par"), F.stddev_samp("total").alias("spread")
    )
    band = student_t(F.col("innings") - 1) * F.col("spread") / F.sqrt("innings")
    return pars.select("venue", "season", "innings", "par", (F.col("par") - band).alias("low"), (F.col("par") + band).alias("high"))


def player_of_match_awards(match_info: DataFrame) -> DataFrame:
    """Player-of-the-match awards per name, with the date of the latest one."""
    return (
        current_sheets(match_info, "player_of_match", "match_date")
        .where(F.col("player_of_match").isNotNull())
        .groupBy("player_of_match")
        .agg(F.count(F.lit(1)).alias("awards"), F.max("match_date").alias("last_award"))
        .orderBy(F.desc("awards"), F.asc("player_of_match"))
    )


def home_advantage(match_info: DataFrame, teams: DataFrame) -> DataFrame:
    """Home and away win rates of every team; home is the team register's home venue."""
    cur = current_sheets(match_info, "venue", "match_won_by", "team1", "team2").where(
        F.col("match_won_by").isNotNull()
    )
    sides = cur.select("venue", "match_won_by", two_sides("team1", "team2").alias("team"))
    homes = teams.select(F.col("team_name").alias("team"), "home_venue")
    joined = sides.join(homes, "team", "left")
    at_home = F.coalesce(F.col("venue") == F.col("home_venue"), F.lit(False))
    won = F.col("match_won_by") == F.col("team")
    return joined.groupBy("team").agg(
        count_where(at_home).alias("home_played"),
        count_where(at_home & won).alias("home_won"),
        count_where(~at_home).alias("away_played"),
        count_where(~at_home & won).alias("away_won"),
    )


def toss_decision_trend(match_info: DataFrame) -> DataFrame:
    """Share of bat and field decisions per season."""
    return (
        current_sheets(match_info, "year", "toss_decision")
        .groupBy("year", "toss_decision")
        .agg(F.count(F.lit(1)).alias("matches"))
        .withColumn("share", share_within("matches", "year"))
        .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("toss_decision"))
    )


def match_reconciliation(match_info: DataFrame, d: DataFrame) -> DataFrame:
    """Matches missing a sheet, missing deliveries, or disagreeing on the toss.

    Deliveries are reduced to one row per match (row count and the smallest
    and largest toss decision) before the full outer join with the sheets, so
    the join works on two match-grain tables.
    """
    sheets = current_sheets(match_info, "toss_decision").select(
        "match_id", F.col("toss_decision").alias("sheet_toss"), F.lit(True).alias("has_sheet")
    )
    per_match = (
        d.where(F.col("match_id").isNotNull())
        .groupBy("match_id", "toss_decision").agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("match_id")
        .agg(
            F.sum("rows").alias("delivery_rows"),
            F.min("toss_decision").alias("toss_lo"),
            F.max("toss_decision").alias("toss_hi"),
        )
    )
    j = sheets.join(per_match, "match_id", "full")

    def differs(c: str):
        return F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col("sheet_toss"))

    out = j.select(
        "match_id",
        F.coalesce(F.col("has_sheet"), F.lit(False)).alias("in_sheets"),
        F.coalesce(F.col("delivery_rows"), F.lit(0)).cast("bigint").alias("delivery_rows"),
        (F.coalesce(F.col("has_sheet"), F.lit(False)) & (differs("toss_lo") | differs("toss_hi")))
        .alias("toss_mismatch"),
    )
    return out.where(~F.col("in_sheets") | (F.col("delivery_rows") == 0) | F.col("toss_mismatch"))


# Reference SQL, over views named ``deliveries``, ``match_info`` and ``teams``;
# the tests run it on DuckDB and compare it with the DataFrame functions.
CURRENT_SHEETS_SQL = """
SELECT * FROM match_info
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY revision DESC) = 1
"""

INNINGS_TOTALS_SQL = """
WITH team_rows AS (
  SELECT match_id, innings, batting_team, COUNT(*) AS n FROM deliveries
  WHERE batting_team IS NOT NULL GROUP BY ALL),
modal AS (
  SELECT match_id, innings, batting_team FROM team_rows
  QUALIFY row_number() OVER (PARTITION BY match_id, innings ORDER BY n DESC, batting_team) = 1),
agg AS (
  SELECT match_id, innings, CAST(SUM(runs_total) AS BIGINT) AS runs,
         COUNT(CASE WHEN wicket_kind IS NOT NULL THEN 1 END) AS wickets,
         CAST(SUM(valid_ball) AS BIGINT) AS legal_balls, CAST(SUM(runs_extras) AS BIGINT) AS extras
  FROM deliveries GROUP BY ALL)
SELECT a.match_id, a.innings, m.batting_team, a.runs, a.wickets, a.legal_balls, a.extras
FROM agg a LEFT JOIN modal m
  ON a.match_id IS NOT DISTINCT FROM m.match_id AND a.innings IS NOT DISTINCT FROM m.innings
"""

WIN_MARGINS_SQL = f"""
WITH cur AS ({CURRENT_SHEETS_SQL}),
p AS (
  SELECT CASE WHEN regexp_full_match(win_outcome, '([0-9]+) (run|runs|wicket|wickets)')
              THEN CASE WHEN win_outcome LIKE '% run%' THEN 'runs' ELSE 'wickets' END END
           AS margin_type,
         CASE WHEN regexp_full_match(win_outcome, '([0-9]+) (run|runs|wicket|wickets)')
              THEN TRY_CAST(regexp_extract(win_outcome, '^([0-9]+)', 1) AS INTEGER) END AS margin
  FROM cur)
SELECT margin_type, margin, COUNT(*) AS matches FROM p GROUP BY ALL
"""

TOSS_ADVANTAGE_SQL = f"""
WITH cur AS ({CURRENT_SHEETS_SQL})
SELECT toss_decision, COUNT(*) AS matches,
       COUNT(CASE WHEN match_won_by = toss_winner THEN 1 END) AS toss_winner_won,
       COUNT(CASE WHEN match_won_by = toss_winner THEN 1 END) / COUNT(*) AS win_share
FROM cur WHERE match_won_by IS NOT NULL AND toss_winner IS NOT NULL GROUP BY ALL
"""

POINTS_TABLE_SQL = f"""
WITH cur AS ({CURRENT_SHEETS_SQL}),
s AS (
  SELECT competition, season, team1 AS team, match_won_by FROM cur
  UNION ALL SELECT competition, season, team2, match_won_by FROM cur),
a AS (
  SELECT competition, season, team, COUNT(*) AS played,
         COUNT(CASE WHEN match_won_by = team THEN 1 END) AS won,
         COUNT(CASE WHEN match_won_by IS NULL THEN 1 END) AS no_result
  FROM s GROUP BY ALL)
SELECT competition, season, team, played, won, played - won - no_result AS lost, no_result,
       2 * won + no_result AS points
FROM a ORDER BY competition, season, points DESC, won DESC, team
"""

HEAD_TO_HEAD_SQL = f"""
WITH cur AS ({CURRENT_SHEETS_SQL}),
p AS (
  SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, match_won_by
  FROM cur WHERE team1 <> team2)
SELECT team_a, team_b, COUNT(*) AS matches,
       COUNT(CASE WHEN match_won_by = team_a THEN 1 END) AS team_a_wins,
       COUNT(CASE WHEN match_won_by = team_b THEN 1 END) AS team_b_wins,
       COUNT(CASE WHEN match_won_by IS NULL THEN 1 END) AS no_result
FROM p GROUP BY ALL
"""

VENUE_SCORING_SQL = """
WITH t AS (
  SELECT venue, match_id, innings, SUM(runs_total) AS total FROM deliveries
  WHERE match_id IS NOT NULL AND innings IN (1, 2) GROUP BY ALL)
SELECT venue, COUNT(DISTINCT match_id) AS matches,
       AVG(CASE WHEN innings = 1 THEN total END) AS avg_first,
       AVG(CASE WHEN innings = 2 THEN total END) AS avg_second,
       CAST(MAX(CASE WHEN innings = 1 THEN total END) AS BIGINT) AS max_first
FROM t GROUP BY venue
"""

PLAYER_OF_MATCH_AWARDS_SQL = f"""
WITH cur AS ({CURRENT_SHEETS_SQL})
SELECT player_of_match, COUNT(*) AS awards, MAX(match_date) AS last_award
FROM cur WHERE player_of_match IS NOT NULL GROUP BY ALL
ORDER BY awards DESC, player_of_match
"""

HOME_ADVANTAGE_SQL = f"""
WITH cur AS ({CURRENT_SHEETS_SQL}),
s AS (
  SELECT venue, match_won_by, team1 AS team FROM cur WHERE match_won_by IS NOT NULL
  UNION ALL SELECT venue, match_won_by, team2 FROM cur WHERE match_won_by IS NOT NULL),
j AS (
  SELECT s.*, coalesce(s.venue = t.home_venue, false) AS home
  FROM s LEFT JOIN teams t ON t.team_name = s.team)
SELECT team, COUNT(CASE WHEN home THEN 1 END) AS home_played,
       COUNT(CASE WHEN home AND match_won_by = team THEN 1 END) AS home_won,
       COUNT(CASE WHEN NOT home THEN 1 END) AS away_played,
       COUNT(CASE WHEN NOT home AND match_won_by = team THEN 1 END) AS away_won
FROM j GROUP BY team
"""

TOSS_DECISION_TREND_SQL = f"""
WITH cur AS ({CURRENT_SHEETS_SQL})
SELECT year, toss_decision, COUNT(*) AS matches,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY year) AS share
FROM cur GROUP BY year, toss_decision ORDER BY year NULLS FIRST, toss_decision NULLS FIRST
"""

MATCH_RECONCILIATION_SQL = f"""
WITH cur AS ({CURRENT_SHEETS_SQL}),
dm AS (
  SELECT match_id, COUNT(*) AS delivery_rows FROM deliveries WHERE match_id IS NOT NULL
  GROUP BY ALL),
mm AS (
  SELECT DISTINCT d.match_id FROM deliveries d JOIN cur c ON c.match_id = d.match_id
  WHERE d.toss_decision IS NOT NULL AND d.toss_decision IS DISTINCT FROM c.toss_decision),
ids AS (SELECT match_id FROM cur UNION SELECT match_id FROM dm),
r AS (
  SELECT i.match_id, c.match_id IS NOT NULL AS in_sheets,
         coalesce(dm.delivery_rows, 0) AS delivery_rows,
         (c.match_id IS NOT NULL AND mm.match_id IS NOT NULL) AS toss_mismatch
  FROM ids i LEFT JOIN cur c ON c.match_id = i.match_id
  LEFT JOIN dm ON dm.match_id = i.match_id LEFT JOIN mm ON mm.match_id = i.match_id)
SELECT * FROM r WHERE NOT in_sheets OR delivery_rows = 0 OR toss_mismatch
"""
