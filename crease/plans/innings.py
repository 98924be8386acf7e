"""Within-innings analytics: partnerships and over-by-over progress.

Both are windows partitioned by ``(match_id, innings)``, a partition of a few
hundred rows however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import count_where
from crease.plans.reports import is_wicket

# Balls of an over are numbered from 1 and run past 6 on wides and no-balls;
# this factor keeps (over, ball) in order when folded into one number.
_BALL_SLOTS = 1_000


def partnerships(d: DataFrame) -> DataFrame:
    """Runs and balls of each wicket partnership in every innings.

    A row's partnership is 1 plus the wickets at strictly earlier ``(over,
    ball)`` positions of its innings, found with a range window that ends just
    before the row's own position, so rows sharing a position agree.
    """
    keyed = d.where(
        F.col("match_id").isNotNull()
        & F.col("innings").isNotNull()
        & F.col("over").isNotNull()
        & F.col("ball").isNotNull()
    ).withColumn("_pos", F.col("over").cast("bigint") * _BALL_SLOTS + F.col("ball"))
    earlier = (
        Window.partitionBy("match_id", "innings")
        .orderBy("_pos")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    wicket = F.when(is_wicket(), 1).otherwise(0)
    numbered = keyed.withColumn(
        "partnership", (F.coalesce(F.sum(wicket).over(earlier), F.lit(0)) + 1).cast("int")
    )
    return numbered.groupBy("match_id", "innings", "partnership").agg(
        F.sum("runs_total").alias("runs"),
        F.sum("valid_ball").alias("balls"),
        F.max(is_wicket()).alias("ended_by_wicket"),
    )


def run_rate_worm(d: DataFrame) -> DataFrame:
    """Per-over and cumulative runs and wickets of every innings."""
    per_over = (
        d.where(F.col("match_id").isNotNull() & F.col("innings").isNotNull() & F.col("over").isNotNull())
        .groupBy("match_id", "innings", "over")
        .agg(
            F.coalesce(F.sum("runs_total"), F.lit(0)).cast("bigint").alias("runs"),
            count_where(is_wicket()).alias("wickets"),
        )
    )
    upto = (
        Window.partitionBy("match_id", "innings")
        .orderBy("over")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_over.select(
        "match_id",
        "innings",
        "over",
        "runs",
        "wickets",
        F.sum("runs").over(upto).alias("cumulative_runs"),
        F.sum("wickets").over(upto).alias("cumulative_wickets"),
    )


# Reference SQL over a view named ``deliveries``, run on DuckDB by the tests.
PARTNERSHIPS_SQL = """
WITH k AS (
  SELECT *, CAST(over AS BIGINT) * 1000 + ball AS pos FROM deliveries
  WHERE match_id IS NOT NULL AND innings IS NOT NULL AND over IS NOT NULL AND ball IS NOT NULL),
n AS (
  SELECT k.*, CAST(1 + coalesce(SUM(CASE WHEN wicket_kind IS NOT NULL THEN 1 ELSE 0 END) OVER (
            PARTITION BY match_id, innings ORDER BY pos
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS partnership
  FROM k)
SELECT match_id, innings, partnership, CAST(SUM(runs_total) AS BIGINT) AS runs,
       CAST(SUM(valid_ball) AS BIGINT) AS balls, bool_or(wicket_kind IS NOT NULL) AS ended_by_wicket
FROM n GROUP BY ALL
"""

RUN_RATE_WORM_SQL = """
WITH o AS (
  SELECT match_id, innings, over, CAST(coalesce(SUM(runs_total), 0) AS BIGINT) AS runs,
         COUNT(CASE WHEN wicket_kind IS NOT NULL THEN 1 END) AS wickets
  FROM deliveries WHERE match_id IS NOT NULL AND innings IS NOT NULL AND over IS NOT NULL
  GROUP BY ALL)
SELECT *, CAST(SUM(runs) OVER w AS BIGINT) AS cumulative_runs,
       CAST(SUM(wickets) OVER w AS BIGINT) AS cumulative_wickets
FROM o WINDOW w AS (PARTITION BY match_id, innings ORDER BY over
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
