"""Approximate analytics: figures whose cost must stay flat as the data grows.

Each uses a mergeable summary that Spark builds per task and combines after
the shuffle, so no task ever holds more than a fixed-size summary per group:
HyperLogLog++ sketches for distinct counts and Greenwald-Khanna summaries for
quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.plans.matches import innings_scores_by_venue

# Relative standard deviation of the distinct-count sketches: a 5% error is
# five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile summaries answer within rank n / QUANTILE_ACCURACY of the target.
QUANTILE_ACCURACY = 10_000


def approx_distinct_batters(d: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct batter names per season.

    A HyperLogLog++ sketch per (task, year) is built before the shuffle and
    the sketches are merged after it, so repeats and hot seasons cost nothing
    extra. Names are compared exactly; NULL names are not counted.
    """
    return d.groupBy("year").agg(F.approx_count_distinct("batter", rsd).alias("batters"))


def approx_innings_quantiles(d: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of first-innings totals per venue.

    Totals are one row per (venue, match); the quantiles come from a summary
    per venue whose size is bounded by ``accuracy``, and each is one of the
    venue's totals.
    """
    totals = innings_scores_by_venue(d).where(
        (F.col("innings") == 1) & F.col("total").isNotNull()
    )
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (
        totals.groupBy("venue")
        .agg(F.count(F.lit(1)).alias("totals"), q.alias("q"))
        .select(
            "venue",
            "totals",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
        )
    )


def top_six_hitters(d: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` batters with the most sixes, in one pass over the deliveries.

    The count per batter is exact, so it lies inside any error bound: the
    aggregate is combined inside each task before the shuffle, so the work
    after the scan is bounded by the number of distinct batters, not by the
    number of sixes, and a batter with a third of all sixes costs one partial
    row per task. The final top-k is a bounded sort (``TakeOrderedAndProject``).
    """
    return (
        d.where(F.col("runs_batter") == 6)
        .groupBy("batter")
        .agg(F.count(F.lit(1)).alias("sixes"))
        .orderBy(F.desc("sixes"), F.asc_nulls_first("batter"))
        .limit(k)
    )


APPROX_DISTINCT_BATTERS_EXACT_SQL = """
SELECT year, COUNT(DISTINCT batter) AS batters FROM deliveries GROUP BY year
"""

TOP_SIX_HITTERS_SQL = """
SELECT batter, COUNT(*) AS sixes FROM deliveries WHERE runs_batter = 6
GROUP BY batter ORDER BY sixes DESC, batter ASC NULLS FIRST LIMIT 20
"""

FIRST_INNINGS_TOTALS_SQL = """
SELECT venue, match_id, SUM(runs_total) AS total FROM deliveries
WHERE match_id IS NOT NULL AND innings = 1 GROUP BY ALL HAVING SUM(runs_total) IS NOT NULL
"""
