"""The corrected delivery table: one row per delivery, agreeing with the match sheets.

Feeds load batches twice, copy match results that are corrected later, and at times lack a
player's id. All three are put right from what the tables themselves hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.plans.quality import dedupe_deliveries
from crease.session import fresh_dir
from crease.sources.match_sheets import current_sheets

#: Columns that every delivery of a match copies from its sheet.
SHEET_COLUMNS = ("toss_winner", "toss_decision", "match_won_by", "win_outcome", "venue", "city")
#: Columns that name a player; the id is in the column of the same name with ``_id``.
PLAYER_COLUMNS = ("batter", "non_striker", "bowler", "player_out")


def known_ids(d: DataFrame) -> DataFrame:
    """For each match that lacks a player's id, the ids its other deliveries give to the names.

    Returns ``match_id`` and ``ids``, a map from name to id. Names with several ids are left
    out. A match has a few dozen names, so the maps stay small.
    """
    pairs = F.array(*[F.struct(F.col(c).alias("name"), F.col(f"{c}_id").alias("id")) for c in PLAYER_COLUMNS])
    named = d.where("match_id is not null").select("match_id", F.inline(pairs)).where("name is not null")
    found = named.groupBy("match_id", "name").agg(
        F.min("id").alias("id"), F.max("id").alias("other"), F.max(F.col("id").isNull()).alias("lacking")
    )
    entries = F.map_from_entries(F.collect_list(F.struct("name", "id")))
    return found.where("lacking and id = other").groupBy("match_id").agg(entries.alias("ids"))


def match_values(d: DataFrame, match_info: DataFrame) -> DataFrame:
    """What corrects the deliveries of each match: its current ``sheet`` and the known ``ids``, or null."""
    sheets = current_sheets(match_info, *SHEET_COLUMNS).select("match_id", F.struct(*SHEET_COLUMNS).alias("sheet"))
    return sheets.join(known_ids(d), "match_id", "full")


def conform_deliveries(d: DataFrame, match_info: DataFrame) -> DataFrame:
    """Correct the deliveries; doing it again changes nothing.

    Match values come from the current sheet, nulls included, if the match has one. A
    missing player id is filled in if the match's deliveries give the name exactly one.
    Rows that are then equal in every column become one.

    Finding the repeats uses the corrected rows several times, so the values of each match
    are stored first. Spark then knows their size, and moves no deliveries to join a small table.
    """
    found = match_values(d, match_info)
    table = fresh_dir(d.sparkSession, "match-values")
    found.write.parquet(table)
    stored = d.sparkSession.read.schema(found.schema).parquet(table).withColumnRenamed("match_id", "values_of")
    joined = d.join(stored, d["match_id"] == F.col("values_of"), "left")
    values = {c: F.when(F.col("sheet").isNotNull(), F.col("sheet")[c]).otherwise(d[c]) for c in SHEET_COLUMNS}
    values |= {f"{c}_id": F.coalesce(d[f"{c}_id"], F.try_element_at("ids", F.col(c))) for c in PLAYER_COLUMNS}
    return dedupe_deliveries(joined.withColumns(values).select(*d.columns))


# Reference SQL of the corrected table.
_ID = """coalesce({c}_id, (SELECT min(id) FROM names n WHERE n.match_id = d.match_id AND n.name = d.{c}
                            HAVING count(DISTINCT id) = 1)) AS {c}_id"""
CONFORM_DELIVERIES_SQL = f"""
WITH names AS (
  {" UNION ALL ".join(f"SELECT match_id, {c} AS name, {c}_id AS id FROM deliveries WHERE {c}_id IS NOT NULL" for c in PLAYER_COLUMNS)}),
sheets AS (
  SELECT DISTINCT ON (match_id) match_id AS sheet_of, {", ".join(f"{c} AS new_{c}" for c in SHEET_COLUMNS)}
  FROM match_info ORDER BY match_id, revision DESC)
SELECT DISTINCT d.* REPLACE (
  {", ".join(f"CASE WHEN sheet_of IS NULL THEN {c} ELSE new_{c} END AS {c}" for c in SHEET_COLUMNS)},
  {", ".join(_ID.format(c=c) for c in PLAYER_COLUMNS)})
FROM deliveries d LEFT JOIN sheets ON sheet_of = d.match_id
"""
