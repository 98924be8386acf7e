"""Fielding records from the deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import count_where

#: Kinds of dismissal that credit the fielders named, and the measure they count for.
CREDITS = {"caught": "catches", "run out": "run_outs", "stumped": "stumpings"}


def fielding_records(d: DataFrame) -> DataFrame:
    """Catches, run outs and stumpings per fielder.

    Every fielder named on a delivery gets one credit for it; a bowler who takes the catch
    gets it alone. Names are taken as they are spelled.
    """
    own_catch = F.col("wicket_kind") == "caught and bowled"
    named = F.array_distinct(F.when(own_catch, F.array("bowler")).otherwise(F.col("fielders")))
    credited = (
        d.where(own_catch | F.col("wicket_kind").isin(*CREDITS))
        .select(F.when(own_catch, "caught").otherwise(F.col("wicket_kind")).alias("kind"), F.explode(named).alias("fielder"))
        .where("fielder is not null")
    )
    counts = [count_where(F.col("kind") == kind).alias(measure) for kind, measure in CREDITS.items()]
    return credited.groupBy("fielder").agg(*counts, F.count("*").alias("dismissals"))


# Reference SQL of the fielding records.
FIELDING_RECORDS_SQL = """
WITH credited AS (
  SELECT DISTINCT row_id, kind, fielder FROM (
    SELECT row_number() OVER () AS row_id, wicket_kind AS kind, unnest(fielders) AS fielder
    FROM (SELECT * FROM deliveries WHERE wicket_kind IN ('caught', 'run out', 'stumped')) )
  UNION ALL
  SELECT NULL, 'caught', bowler FROM deliveries WHERE wicket_kind = 'caught and bowled')
SELECT fielder, count(*) FILTER (kind = 'caught') AS catches, count(*) FILTER (kind = 'run out') AS run_outs,
       count(*) FILTER (kind = 'stumped') AS stumpings, count(*) AS dismissals
FROM credited WHERE fielder IS NOT NULL GROUP BY fielder
"""
