"""Data-quality analytics over the delivery table.

These find what the feeds get wrong: exact repeats, rows that break scoring
rules, match attributes that disagree across a match, late arrivals and player
ids spelled more than one way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import count_where, ratio
from crease.operators.common import delay_seconds, distinct_rows, is_late


def dedupe_deliveries(d: DataFrame) -> DataFrame:
    """Distinct delivery rows: equal in every column (NULL equal to NULL) become one."""
    return distinct_rows(d)


def _quality_rules(max_delay_hours: float = 6.0) -> list[tuple[str, F.Column]]:
    c = F.col
    return [
        (
            "null_key",
            c("match_id").isNull() | c("innings").isNull() | c("over").isNull() | c("ball").isNull(),
        ),
        ("bad_over", c("over").isNotNull() & ((c("over") < 0) | (c("over") > 19))),
        ("bad_valid_ball", c("valid_ball").isNull() | ~c("valid_ball").isin(0, 1)),
        (
            "bad_total",
            c("runs_total").isNull()
            | c("runs_batter").isNull()
            | c("runs_extras").isNull()
            | (c("runs_total") != c("runs_batter") + c("runs_extras")),
        ),
        (
            "bad_bowler_runs",
            c("runs_bowler").isNull()
            | (c("runs_bowler") < 0)
            | F.coalesce(c("runs_bowler") > c("runs_total"), F.lit(False)),
        ),
        ("wicket_without_player", c("wicket_kind").isNotNull() & c("player_out").isNull()),
        ("late_arrival", is_late(max_delay_hours)),
        ("early_arrival", c("ingested_at") < c("ball_ts")),
    ]


# Rule names, in reporting order.
RULE_NAMES = (
    "null_key",
    "bad_over",
    "bad_valid_ball",
    "bad_total",
    "bad_bowler_runs",
    "wicket_without_player",
    "late_arrival",
    "early_arrival",
)


def flag_rule_breaks(d: DataFrame, max_delay_hours: float = 6.0) -> DataFrame:
    """Every delivery row with ``failed_rules``, the names of the rules it breaks."""
    checks = [
        F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in _quality_rules(max_delay_hours)
    ]
    return d.withColumn("failed_rules", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def quarantined_rows(flagged: DataFrame) -> DataFrame:
    """The rows that break at least one rule, with the rules they break."""
    return flagged.where(F.size("failed_rules") > 0)


def rule_violations(flagged: DataFrame) -> DataFrame:
    """Violations per rule, one row for each of the eight rules even when zero."""
    counts = flagged.agg(
        *[count_where(F.array_contains("failed_rules", n)).alias(n) for n in RULE_NAMES]
    )
    cells = [F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in RULE_NAMES]
    return counts.select(F.inline(F.array(*cells)))


def delivery_quality_checks(d: DataFrame, max_delay_hours: float = 6.0) -> DataFrame:
    """Violations per scoring rule over all delivery rows, repeats included."""
    return rule_violations(flag_rule_breaks(d, max_delay_hours))


def quarantine_and_count(d: DataFrame, location: str, max_delay_hours: float = 6.0) -> DataFrame:
    """Write the rows breaking any rule, with the rules they break, to
    ``location`` and return the violations per rule.

    Only failing rows can count towards a rule, so the counts are taken from
    the quarantine table read back: the deliveries are read once, and the
    second pass reads only the failing rows.
    """
    quarantined_rows(flag_rule_breaks(d, max_delay_hours)).write.mode("errorifexists").parquet(location)
    return rule_violations(d.sparkSession.read.parquet(location))


MATCH_LEVEL_COLUMNS = (
    "competition",
    "year",
    "toss_winner",
    "toss_decision",
    "match_won_by",
    "win_outcome",
    "venue",
    "city",
)


def match_consistency(d: DataFrame) -> DataFrame:
    """Matches whose match-level attributes take more than one value.

    Each row is unfolded into ``(match_id, column_name, value)`` cells and
    reduced to distinct cells before the shuffle, so the lists gathered per
    match and column hold only its distinct values.
    """
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in MATCH_LEVEL_COLUMNS
        ]
    )
    distinct_cells = (
        d.where(F.col("match_id").isNotNull())
        .select("match_id", F.inline(cells))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return (
        distinct_cells.groupBy("match_id", "column_name")
        .agg(
            F.count(F.lit(1)).alias("distinct_values"),
            F.sort_array(F.collect_list("value")).alias("observed"),
        )
        .where(F.col("distinct_values") > 1)
    )


def late_deliveries(d: DataFrame, max_delay_hours: float = 6.0) -> DataFrame:
    """Late-arriving delivery rows per competition and season."""
    return (
        d.groupBy("competition", "year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            count_where(is_late(max_delay_hours)).alias("late_rows"),
            F.max(delay_seconds("ingested_at", "ball_ts")).alias("max_delay_seconds"),
        )
        .withColumn("late_share", ratio(F.col("late_rows"), F.col("rows")))
        .select("competition", "year", "rows", "late_rows", "late_share", "max_delay_seconds")
    )


# Player id and name columns that name the same player on a delivery row.
PLAYER_PAIRS = (
    ("batter_id", "batter"),
    ("non_striker_id", "non_striker"),
    ("bowler_id", "bowler"),
    ("player_out_id", "player_out"),
)


def player_name_variants(d: DataFrame) -> DataFrame:
    """Players whose id appears under two or more name spellings."""
    pairs = F.array(
        *[F.struct(F.col(i).alias("player_id"), F.col(n).alias("name")) for i, n in PLAYER_PAIRS]
    )
    named = (
        d.select(F.inline(pairs))
        .where(F.col("player_id").isNotNull() & F.col("name").isNotNull())
        .groupBy("player_id", "name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("player_id"))
    return named.withColumn("_n", spellings).where(F.col("_n") >= 2).drop("_n")


# Reference SQL over a view named ``deliveries``, run on DuckDB by the tests.
_LATE_US = "(epoch_us(ingested_at) - epoch_us(ball_ts)) > CAST(21600000000 AS BIGINT)"

DELIVERY_QUALITY_CHECKS_SQL = f"""
WITH c AS (
  SELECT
    COUNT(CASE WHEN match_id IS NULL OR innings IS NULL OR over IS NULL OR ball IS NULL
               THEN 1 END) AS null_key,
    COUNT(CASE WHEN over IS NOT NULL AND (over < 0 OR over > 19) THEN 1 END) AS bad_over,
    COUNT(CASE WHEN valid_ball IS NULL OR valid_ball NOT IN (0, 1) THEN 1 END) AS bad_valid_ball,
    COUNT(CASE WHEN runs_total IS NULL OR runs_batter IS NULL OR runs_extras IS NULL
                    OR runs_total <> runs_batter + runs_extras THEN 1 END) AS bad_total,
    COUNT(CASE WHEN runs_bowler IS NULL OR runs_bowler < 0
                    OR coalesce(runs_bowler > runs_total, false) THEN 1 END) AS bad_bowler_runs,
    COUNT(CASE WHEN wicket_kind IS NOT NULL AND player_out IS NULL THEN 1 END)
      AS wicket_without_player,
    COUNT(CASE WHEN {_LATE_US} THEN 1 END) AS late_arrival,
    COUNT(CASE WHEN ingested_at < ball_ts THEN 1 END) AS early_arrival
  FROM deliveries)
SELECT 'null_key' AS rule, null_key AS violations FROM c
UNION ALL SELECT 'bad_over', bad_over FROM c
UNION ALL SELECT 'bad_valid_ball', bad_valid_ball FROM c
UNION ALL SELECT 'bad_total', bad_total FROM c
UNION ALL SELECT 'bad_bowler_runs', bad_bowler_runs FROM c
UNION ALL SELECT 'wicket_without_player', wicket_without_player FROM c
UNION ALL SELECT 'late_arrival', late_arrival FROM c
UNION ALL SELECT 'early_arrival', early_arrival FROM c
"""

MATCH_CONSISTENCY_SQL = """
WITH cells AS (
  SELECT DISTINCT match_id, column_name, value FROM (
    SELECT match_id, 'competition' AS column_name, competition AS value FROM deliveries
    UNION ALL SELECT match_id, 'year', CAST(year AS VARCHAR) FROM deliveries
    UNION ALL SELECT match_id, 'toss_winner', toss_winner FROM deliveries
    UNION ALL SELECT match_id, 'toss_decision', toss_decision FROM deliveries
    UNION ALL SELECT match_id, 'match_won_by', match_won_by FROM deliveries
    UNION ALL SELECT match_id, 'win_outcome', win_outcome FROM deliveries
    UNION ALL SELECT match_id, 'venue', venue FROM deliveries
    UNION ALL SELECT match_id, 'city', city FROM deliveries)
  WHERE match_id IS NOT NULL AND value IS NOT NULL)
SELECT match_id, column_name, COUNT(*) AS distinct_values, list(value ORDER BY value) AS observed
FROM cells GROUP BY ALL HAVING COUNT(*) > 1
"""

LATE_DELIVERIES_SQL = f"""
SELECT competition, year, COUNT(*) AS rows,
       COUNT(CASE WHEN {_LATE_US} THEN 1 END) AS late_rows,
       COUNT(CASE WHEN {_LATE_US} THEN 1 END) / COUNT(*) AS late_share,
       MAX(CAST(floor((epoch_us(ingested_at) - epoch_us(ball_ts)) / 1000000.0) AS BIGINT))
         AS max_delay_seconds
FROM deliveries GROUP BY ALL
"""

PLAYER_NAME_VARIANTS_SQL = """
WITH p AS (
  SELECT batter_id AS player_id, batter AS name FROM deliveries
  UNION ALL SELECT non_striker_id, non_striker FROM deliveries
  UNION ALL SELECT bowler_id, bowler FROM deliveries
  UNION ALL SELECT player_out_id, player_out FROM deliveries),
c AS (
  SELECT player_id, name, COUNT(*) AS rows FROM p
  WHERE player_id IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
SELECT * FROM c QUALIFY COUNT(*) OVER (PARTITION BY player_id) >= 2
"""

DEDUPE_DELIVERIES_SQL = "SELECT DISTINCT * FROM deliveries"
