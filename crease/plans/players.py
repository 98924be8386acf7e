"""Player analytics keyed by player id: season records, scorecards, careers.

Names on delivery rows vary in spelling, so records are keyed by id and carry
the name used most often. Dismissals are credited through ``player_out_id``,
which may be the non-striker, so they come from a separate aggregate keyed by
the dismissed player and are joined at the aggregated grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import count_where, economy, ratio
from crease.operators.common import frequent_values, sums_with_value
from crease.plans.reports import is_wicket


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, how)
    return joined.select(*[left[k] for k in keys], *[c for c in left.columns if c not in keys],
                         *[right[c] for c in right.columns if c not in keys])


def _dismissals(d: DataFrame, keys: list[str], name: str = "dismissals") -> DataFrame:
    """Wicket rows per dismissed player id and the given extra keys."""
    return (
        d.where(is_wicket() & F.col("player_out_id").isNotNull())
        .groupBy(F.col("player_out_id").alias("batter_id"), *keys)
        .agg(F.count(F.lit(1)).alias(name))
    )


def batter_season_stats(d: DataFrame) -> DataFrame:
    """Batting record per ``(batter_id, year)``."""
    batting = (
        d.where(F.col("batter_id").isNotNull())
        .groupBy("batter_id", "year")
        .agg(
            F.count_distinct("match_id", "innings").alias("innings"),
            F.sum("runs_batter").alias("runs"),
            F.sum("valid_ball").alias("balls"),
            count_where(F.col("runs_batter") == 4).alias("fours"),
            count_where(F.col("runs_batter") == 6).alias("sixes"),
        )
    )
    keys = ["batter_id", "year"]
    names = frequent_values(d.where(F.col("batter_id").isNotNull()), keys, "batter")
    j = _null_safe_join(_null_safe_join(batting, names, keys, "left"), _dismissals(d, ["year"]), keys, "left")
    return j.select(
        "batter_id",
        "year",
        "batter",
        "innings",
        "runs",
        "balls",
        "fours",
        "sixes",
        F.coalesce(F.col("dismissals"), F.lit(0)).cast("bigint").alias("dismissals"),
        F.try_multiply(ratio(F.col("runs"), F.col("balls")), F.lit(100.0)).alias("strike_rate"),
    )


def bowler_season_stats(d: DataFrame) -> DataFrame:
    """Bowling record per ``(bowler_id, year)``."""
    sums = {
        "balls": F.sum("valid_ball"),
        "runs_conceded": F.sum("runs_bowler"),
        "wickets": count_where(is_wicket()),
        "dot_balls": count_where((F.col("valid_ball") == 1) & (F.col("runs_bowler") == 0)),
    }
    record = sums_with_value(d.where(F.col("bowler_id").isNotNull()), ["bowler_id", "year"], "bowler", sums)
    return record.withColumn("economy", economy(F.col("runs_conceded"), F.col("balls")))


# Dismissal kinds not credited to the bowler.
NOT_BOWLER_WICKETS = ("run out", "retired hurt", "retired out", "obstructing the field")


def bowler_phase_stats(d: DataFrame) -> DataFrame:
    """Bowling record per ``(bowler_id, phase)``: powerplay, middle and death overs.

    Wickets here are the bowler's own (run outs, retirements and obstruction
    are not credited to the bowler); dot balls are legal balls that cost the
    bowler nothing. Rows with a NULL or out-of-range over are left out.
    """
    o = F.col("over")
    phase = F.when(o <= 5, "powerplay").when(o <= 14, "middle").otherwise("death")
    credited = is_wicket() & ~F.col("wicket_kind").isin(*NOT_BOWLER_WICKETS)
    return (
        d.where(F.col("bowler_id").isNotNull() & o.between(0, 19))
        .groupBy("bowler_id", phase.alias("phase"))
        .agg(
            F.sum("valid_ball").alias("balls"),
            F.sum("runs_bowler").alias("runs_conceded"),
            count_where(credited).alias("wickets"),
            count_where((F.col("valid_ball") == 1) & (F.col("runs_bowler") == 0)).alias("dot_balls"),
        )
        .withColumn("economy", economy(F.col("runs_conceded"), F.col("balls")))
    )


def batter_bowler_matchups(d: DataFrame) -> DataFrame:
    """Head-to-head record of every batter against every bowler they faced."""
    return (
        d.where(F.col("batter_id").isNotNull() & F.col("bowler_id").isNotNull())
        .groupBy("batter_id", "bowler_id")
        .agg(
            F.sum("valid_ball").alias("balls"),
            F.sum("runs_batter").alias("runs"),
            count_where(is_wicket() & (F.col("player_out_id") == F.col("batter_id"))).alias(
                "dismissals"
            ),
            count_where(F.col("runs_batter") == 4).alias("fours"),
            count_where(F.col("runs_batter") == 6).alias("sixes"),
        )
    )


def batting_innings(d: DataFrame) -> DataFrame:
    """One scorecard line per batter per match innings, with whether they were out."""
    keys = ["match_id", "innings", "batter_id"]
    sums = {
        "runs": F.sum("runs_batter"),
        "balls": F.sum("valid_ball"),
        "fours": count_where(F.col("runs_batter") == 4),
        "sixes": count_where(F.col("runs_batter") == 6),
    }
    keyed = d.where(F.col("match_id").isNotNull() & F.col("innings").isNotNull() & F.col("batter_id").isNotNull())
    lines = sums_with_value(keyed, keys, "batter", sums)
    outs = (
        _dismissals(d.where(F.col("match_id").isNotNull() & F.col("innings").isNotNull()),
                    ["match_id", "innings"], "n_out")
    )
    return lines.join(outs, keys, "left").select(
        *keys, "batter", "runs", "balls", "fours", "sixes",
        F.col("n_out").isNotNull().alias("out"),
    )


def batting_milestones(innings: DataFrame) -> DataFrame:
    """Career fifties, hundreds, not-outs and highest score per batter."""
    runs = F.col("runs")
    return innings.groupBy("batter_id").agg(
        F.count(F.lit(1)).alias("innings"),
        count_where(~F.col("out")).alias("not_outs"),
        count_where((runs >= 50) & (runs <= 99)).alias("fifties"),
        count_where(runs >= 100).alias("hundreds"),
        F.max("runs").alias("highest"),
    )


def highest_innings(innings: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` highest individual innings scores."""
    return (
        innings.orderBy(
            F.desc_nulls_last("runs"),
            F.asc_nulls_last("balls"),
            F.asc_nulls_first("match_id"),
            F.asc_nulls_first("innings"),
            F.asc_nulls_first("batter_id"),
        )
        .limit(limit)
        .select("match_id", "innings", "batter_id", "batter", "runs", "balls")
    )


def best_bowling_figures(d: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` best single-innings bowling figures: most wickets, fewest runs."""
    keys = ["match_id", "innings", "bowler_id"]
    keyed = d.where(F.col("match_id").isNotNull() & F.col("innings").isNotNull() & F.col("bowler_id").isNotNull())
    sums = {"wickets": count_where(is_wicket()), "runs_conceded": F.sum("runs_bowler"), "balls": F.sum("valid_ball")}
    return (
        sums_with_value(keyed, keys, "bowler", sums)
        .orderBy(
            F.desc("wickets"),
            F.asc_nulls_last("runs_conceded"),
            F.asc("match_id"),
            F.asc("innings"),
            F.asc("bowler_id"),
        )
        .limit(limit)
    )


def player_involvement(d: DataFrame) -> DataFrame:
    """Per player id: matches played and batting and bowling totals.

    Every delivery row is unfolded into one row per role (batter, non-striker,
    bowler) carrying only that role's measures, so a single aggregate keyed by
    player id covers all of them.
    """
    zero = F.lit(None).cast("int")
    roles = F.array(
        F.struct(
            F.col("batter_id").alias("pid"),
            F.col("runs_batter").alias("bat_runs"),
            F.col("valid_ball").alias("bat_balls"),
            F.lit(False).alias("bowl_wicket"),
            zero.alias("bowl_runs"),
        ),
        F.struct(
            F.col("non_striker_id").alias("pid"),
            zero.alias("bat_runs"),
            zero.alias("bat_balls"),
            F.lit(False).alias("bowl_wicket"),
            zero.alias("bowl_runs"),
        ),
        F.struct(
            F.col("bowler_id").alias("pid"),
            zero.alias("bat_runs"),
            zero.alias("bat_balls"),
            is_wicket().alias("bowl_wicket"),
            F.col("runs_bowler").alias("bowl_runs"),
        ),
    )
    return (
        d.select("match_id", F.inline(roles))
        .where(F.col("pid").isNotNull())
        .groupBy("pid")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            F.sum("bat_runs").alias("runs"),
            F.sum("bat_balls").alias("balls"),
            count_where(F.col("bowl_wicket")).alias("wickets"),
            F.sum("bowl_runs").alias("runs_conceded"),
        )
    )


def player_careers(players: DataFrame, d: DataFrame) -> DataFrame:
    """Career summary for every registered player, also those with no deliveries."""
    inv = player_involvement(d).withColumnRenamed("pid", "player_id")
    j = players.select("player_id", "known_as", "country").join(inv, "player_id", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return j.select(
        "player_id", "known_as", "country",
        z("matches"), z("runs"), z("balls"), z("wickets"), z("runs_conceded"),
    )


def country_leaderboard(players: DataFrame, d: DataFrame) -> DataFrame:
    """Runs and wickets per player country."""
    roles = F.array(
        F.struct(
            F.col("batter_id").alias("pid"),
            F.col("runs_batter").alias("runs"),
            F.lit(False).alias("wicket"),
        ),
        F.struct(
            F.col("bowler_id").alias("pid"),
            F.lit(None).cast("int").alias("runs"),
            is_wicket().alias("wicket"),
        ),
    )
    per_player = (
        d.select(F.inline(roles))
        .where(F.col("pid").isNotNull())
        .groupBy("pid")
        .agg(F.sum("runs").alias("runs"), count_where(F.col("wicket")).alias("wickets"))
        .withColumnRenamed("pid", "player_id")
    )
    j = players.select("player_id", "country").join(per_player, "player_id", "left")
    return (
        j.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.coalesce(F.sum("runs"), F.lit(0)).cast("bigint").alias("runs"),
            F.coalesce(F.sum("wickets"), F.lit(0)).cast("bigint").alias("wickets"),
        )
        .orderBy(F.desc("runs"), F.asc_nulls_first("country"))
    )


def batter_rank_by_season(d: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` run scorers of each season, ranked 1..k by runs then id."""
    runs = {"runs": F.sum("runs_batter")}
    per = sums_with_value(d.where(F.col("batter_id").isNotNull()), ["year", "batter_id"], "batter", runs)
    w = Window.partitionBy("year").orderBy(F.desc_nulls_last("runs"), F.asc("batter_id"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "rank", "batter_id", "batter", "runs")
    )


def rolling_form(innings: DataFrame, d: DataFrame) -> DataFrame:
    """Runs over each batter's last five innings, innings by innings in date order."""
    dates = d.groupBy("match_id").agg(F.min("match_date").alias("match_date"))
    j = innings.join(dates, "match_id", "left")
    order = Window.partitionBy("batter_id").orderBy(
        F.asc_nulls_first("match_date"), F.asc("match_id"), F.asc("innings")
    )
    last5 = order.rowsBetween(-4, Window.currentRow)
    return j.select(
        "batter_id",
        "match_id",
        "innings",
        "match_date",
        F.row_number().over(order).alias("innings_no"),
        "runs",
        F.sum("runs").over(last5).alias("runs_last5"),
        F.avg("runs").over(last5).alias("avg_last5"),
    )


# Reference SQL over views named ``deliveries`` and ``players``, run on DuckDB
# by the tests. ``_modal`` picks the most used name per key, ties to the smallest.
def _modal(name: str, keys: str, where: str) -> str:
    return f"""
  SELECT {keys}, {name} FROM (
    SELECT {keys}, {name}, COUNT(*) AS n FROM deliveries
    WHERE {where} AND {name} IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, {name}) = 1"""


BATTER_SEASON_STATS_SQL = f"""
WITH b AS (
  SELECT batter_id, year, COUNT(DISTINCT CASE WHEN match_id IS NOT NULL AND innings IS NOT NULL
                                     THEN (match_id, innings) END) AS innings,
         CAST(SUM(runs_batter) AS BIGINT) AS runs, CAST(SUM(valid_ball) AS BIGINT) AS balls,
         COUNT(CASE WHEN runs_batter = 4 THEN 1 END) AS fours,
         COUNT(CASE WHEN runs_batter = 6 THEN 1 END) AS sixes
  FROM deliveries WHERE batter_id IS NOT NULL GROUP BY ALL),
n AS ({_modal("batter", "batter_id, year", "batter_id IS NOT NULL")}),
o AS (
  SELECT player_out_id, year, COUNT(*) AS dismissals FROM deliveries
  WHERE wicket_kind IS NOT NULL AND player_out_id IS NOT NULL GROUP BY ALL)
SELECT b.batter_id, b.year, n.batter, b.innings, b.runs, b.balls, b.fours, b.sixes,
       coalesce(o.dismissals, 0) AS dismissals,
       CAST(b.runs AS DOUBLE) / NULLIF(b.balls, 0) * 100 AS strike_rate
FROM b
LEFT JOIN n ON n.batter_id = b.batter_id AND n.year IS NOT DISTINCT FROM b.year
LEFT JOIN o ON o.player_out_id = b.batter_id AND o.year IS NOT DISTINCT FROM b.year
"""

BOWLER_SEASON_STATS_SQL = f"""
WITH b AS (
  SELECT bowler_id, year, CAST(SUM(valid_ball) AS BIGINT) AS balls,
         CAST(SUM(runs_bowler) AS BIGINT) AS runs_conceded,
         COUNT(CASE WHEN wicket_kind IS NOT NULL THEN 1 END) AS wickets,
         COUNT(CASE WHEN valid_ball = 1 AND runs_bowler = 0 THEN 1 END) AS dot_balls
  FROM deliveries WHERE bowler_id IS NOT NULL GROUP BY ALL),
n AS ({_modal("bowler", "bowler_id, year", "bowler_id IS NOT NULL")})
SELECT b.bowler_id, b.year, n.bowler, b.balls, b.runs_conceded, b.wickets, b.dot_balls,
       CAST(b.runs_conceded AS DOUBLE) / NULLIF(CAST(b.balls AS DOUBLE) / 6, 0) AS economy
FROM b LEFT JOIN n ON n.bowler_id = b.bowler_id AND n.year IS NOT DISTINCT FROM b.year
"""

BATTER_BOWLER_MATCHUPS_SQL = """
SELECT batter_id, bowler_id, CAST(SUM(valid_ball) AS BIGINT) AS balls,
       CAST(SUM(runs_batter) AS BIGINT) AS runs,
       COUNT(CASE WHEN wicket_kind IS NOT NULL AND player_out_id = batter_id THEN 1 END)
         AS dismissals,
       COUNT(CASE WHEN runs_batter = 4 THEN 1 END) AS fours,
       COUNT(CASE WHEN runs_batter = 6 THEN 1 END) AS sixes
FROM deliveries WHERE batter_id IS NOT NULL AND bowler_id IS NOT NULL GROUP BY ALL
"""

_KEYS3 = "match_id IS NOT NULL AND innings IS NOT NULL AND batter_id IS NOT NULL"

BATTING_INNINGS_SQL = f"""
WITH l AS (
  SELECT match_id, innings, batter_id, CAST(SUM(runs_batter) AS BIGINT) AS runs,
         CAST(SUM(valid_ball) AS BIGINT) AS balls,
         COUNT(CASE WHEN runs_batter = 4 THEN 1 END) AS fours,
         COUNT(CASE WHEN runs_batter = 6 THEN 1 END) AS sixes
  FROM deliveries WHERE {_KEYS3} GROUP BY ALL),
n AS ({_modal("batter", "match_id, innings, batter_id", _KEYS3)}),
o AS (
  SELECT DISTINCT match_id, innings, player_out_id FROM deliveries
  WHERE wicket_kind IS NOT NULL AND player_out_id IS NOT NULL)
SELECT l.match_id, l.innings, l.batter_id, n.batter, l.runs, l.balls, l.fours, l.sixes,
       o.player_out_id IS NOT NULL AS out
FROM l
LEFT JOIN n USING (match_id, innings, batter_id)
LEFT JOIN o ON o.match_id = l.match_id AND o.innings = l.innings AND o.player_out_id = l.batter_id
"""

BATTING_MILESTONES_SQL = f"""
WITH bi AS ({BATTING_INNINGS_SQL})
SELECT batter_id, COUNT(*) AS innings, COUNT(CASE WHEN NOT out THEN 1 END) AS not_outs,
       COUNT(CASE WHEN runs BETWEEN 50 AND 99 THEN 1 END) AS fifties,
       COUNT(CASE WHEN runs >= 100 THEN 1 END) AS hundreds, MAX(runs) AS highest
FROM bi GROUP BY batter_id
"""

HIGHEST_INNINGS_SQL = f"""
WITH bi AS ({BATTING_INNINGS_SQL})
SELECT match_id, innings, batter_id, batter, runs, balls FROM bi
ORDER BY runs DESC NULLS LAST, balls ASC NULLS LAST, match_id, innings, batter_id
LIMIT 50
"""

_BKEYS3 = "match_id IS NOT NULL AND innings IS NOT NULL AND bowler_id IS NOT NULL"

BEST_BOWLING_FIGURES_SQL = f"""
WITH f AS (
  SELECT match_id, innings, bowler_id,
         COUNT(CASE WHEN wicket_kind IS NOT NULL THEN 1 END) AS wickets,
         CAST(SUM(runs_bowler) AS BIGINT) AS runs_conceded, CAST(SUM(valid_ball) AS BIGINT) AS balls
  FROM deliveries WHERE {_BKEYS3} GROUP BY ALL),
n AS ({_modal("bowler", "match_id, innings, bowler_id", _BKEYS3)})
SELECT f.match_id, f.innings, f.bowler_id, n.bowler, f.wickets, f.runs_conceded, f.balls
FROM f LEFT JOIN n USING (match_id, innings, bowler_id)
ORDER BY wickets DESC, runs_conceded ASC NULLS LAST, match_id, innings, bowler_id
LIMIT 50
"""

PLAYER_CAREERS_SQL = """
WITH m AS (
  SELECT pid, COUNT(DISTINCT match_id) AS matches FROM (
    SELECT batter_id AS pid, match_id FROM deliveries
    UNION ALL SELECT non_striker_id, match_id FROM deliveries
    UNION ALL SELECT bowler_id, match_id FROM deliveries)
  WHERE pid IS NOT NULL GROUP BY pid),
b AS (SELECT batter_id AS pid, SUM(runs_batter) AS runs, SUM(valid_ball) AS balls
      FROM deliveries WHERE batter_id IS NOT NULL GROUP BY 1),
w AS (SELECT bowler_id AS pid, COUNT(CASE WHEN wicket_kind IS NOT NULL THEN 1 END) AS wickets,
             SUM(runs_bowler) AS runs_conceded
      FROM deliveries WHERE bowler_id IS NOT NULL GROUP BY 1)
SELECT p.player_id, p.known_as, p.country, coalesce(m.matches, 0) AS matches,
       CAST(coalesce(b.runs, 0) AS BIGINT) AS runs, CAST(coalesce(b.balls, 0) AS BIGINT) AS balls,
       coalesce(w.wickets, 0) AS wickets,
       CAST(coalesce(w.runs_conceded, 0) AS BIGINT) AS runs_conceded
FROM players p LEFT JOIN m ON m.pid = p.player_id LEFT JOIN b ON b.pid = p.player_id
LEFT JOIN w ON w.pid = p.player_id
"""

COUNTRY_LEADERBOARD_SQL = """
WITH b AS (SELECT batter_id AS pid, SUM(runs_batter) AS runs FROM deliveries GROUP BY 1),
w AS (SELECT bowler_id AS pid, COUNT(*) AS wickets FROM deliveries
      WHERE wicket_kind IS NOT NULL GROUP BY 1)
SELECT p.country, COUNT(*) AS players, CAST(coalesce(SUM(b.runs), 0) AS BIGINT) AS runs,
       CAST(coalesce(SUM(w.wickets), 0) AS BIGINT) AS wickets
FROM players p LEFT JOIN b ON b.pid = p.player_id LEFT JOIN w ON w.pid = p.player_id
GROUP BY p.country ORDER BY runs DESC, country NULLS FIRST
"""

BATTER_RANK_BY_SEASON_SQL = f"""
WITH r AS (
  SELECT year, batter_id, CAST(SUM(runs_batter) AS BIGINT) AS runs FROM deliveries
  WHERE batter_id IS NOT NULL GROUP BY ALL),
n AS ({_modal("batter", "year, batter_id", "batter_id IS NOT NULL")}),
k AS (
  SELECT r.year, CAST(row_number() OVER (PARTITION BY r.year
                                          ORDER BY runs DESC NULLS LAST, r.batter_id) AS INTEGER)
           AS rank, r.batter_id, n.batter, r.runs
  FROM r LEFT JOIN n ON n.batter_id = r.batter_id AND n.year IS NOT DISTINCT FROM r.year)
SELECT * FROM k WHERE rank <= 10
"""

ROLLING_FORM_SQL = f"""
WITH bi AS ({BATTING_INNINGS_SQL}),
md AS (SELECT match_id, MIN(match_date) AS match_date FROM deliveries GROUP BY 1),
j AS (SELECT bi.*, md.match_date FROM bi LEFT JOIN md USING (match_id))
SELECT batter_id, match_id, innings, match_date,
       CAST(row_number() OVER w AS INTEGER) AS innings_no, runs,
       CAST(SUM(runs) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS runs_last5,
       AVG(runs) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS avg_last5
FROM j
WINDOW w AS (PARTITION BY batter_id ORDER BY match_date NULLS FIRST, match_id, innings)
"""

BOWLER_PHASE_STATS_SQL = """
SELECT bowler_id,
       CASE WHEN "over" <= 5 THEN 'powerplay' WHEN "over" <= 14 THEN 'middle' ELSE 'death' END AS phase,
       CAST(SUM(valid_ball) AS BIGINT) AS balls,
       CAST(SUM(runs_bowler) AS BIGINT) AS runs_conceded,
       COUNT(*) FILTER (WHERE wicket_kind IS NOT NULL
                        AND wicket_kind NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')) AS wickets,
       COUNT(*) FILTER (WHERE valid_ball = 1 AND runs_bowler = 0) AS dot_balls,
       CASE WHEN SUM(valid_ball) = 0 THEN NULL ELSE SUM(runs_bowler) / (SUM(valid_ball) / 6.0) END AS economy
FROM deliveries
WHERE bowler_id IS NOT NULL AND "over" BETWEEN 0 AND 19
GROUP BY 1, 2
"""
