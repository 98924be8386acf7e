"""The thirteen dashboard reports, kept as four small tables of sums.

Every report follows from sums per match and batting team, per batter, per bowler, and per
over and kind of dismissal. These states grow with matches and players, not with
deliveries. States of different deliveries add up: their rows are put together and grouped
again. So a report job reads each delivery once, whether it comes in one load or in many.

Match results and tosses are part of the key of the first state. A match whose rows
disagree then has a few rows more, and no text has to be compared until the deliveries
have been summed up, which would sort them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import count_where, economy, half_up, per_match, python_round_1
from crease.plans import reports
from crease.schema import REPORT_SCHEMAS

_SUMS = {
    "match": ("runs_batter", "runs_total", "valid_ball", "wickets", "sixes", "fours"),
    "batter": ("runs_batter", "valid_ball"),
    "bowler": ("runs_bowler", "valid_ball", "wickets"),
    "over": ("runs_batter", "deliveries"),
}
_KEYS = {
    "match": {"batting_team": "string", "year": "int", "match_id": "bigint", "win_outcome": "string", "toss_decision": "string"},
    "batter": {"batter": "string"},
    "bowler": {"bowler": "string"},
    "over": {"over": "int", "wicket_kind": "string"},
}
#: Columns of every state, as DDL: its keys, then its sums.
STATE_SCHEMAS = {
    name: ", ".join([*[f"`{k}` {kind}" for k, kind in keys.items()], *[f"{s} bigint" for s in _SUMS[name]]])
    for name, keys in _KEYS.items()
}


def delivery_sums(d: DataFrame) -> DataFrame:
    """The sums of all states in one table, from one pass over some deliveries.

    The keys of each state are a grouping set. ``state`` names the one that a row belongs
    to; keys of other states are null there.
    """
    counts = {
        "wickets": count_where(reports.is_wicket()),
        "sixes": count_where(F.col("runs_batter") == 6),
        "fours": count_where(F.col("runs_batter") == 4),
        "deliveries": F.count(F.lit(1)),
    }
    sums = dict.fromkeys(s for names in _SUMS.values() for s in names)
    sets = {name: list(keys) for name, keys in _KEYS.items()}
    # No other state has the first key of a state.
    state = F.coalesce(*[F.when(F.grouping(keys[0]) == 0, F.lit(name)) for name, keys in sets.items()])
    return d.groupingSets(list(sets.values()), *[k for keys in sets.values() for k in keys]).agg(
        state.alias("state"), *[counts.get(s, F.sum(s)).cast("bigint").alias(s) for s in sums]
    )


def report_states(d: DataFrame, sums: DataFrame | None = None) -> dict[str, DataFrame]:
    """The states of some deliveries.

    Each use of a state reads the deliveries, unless ``sums`` has their :func:`delivery_sums`
    as stored by the caller.
    """
    sums = delivery_sums(d) if sums is None else sums
    return {name: sums.where(F.col("state") == name).select(*keys, *_SUMS[name]) for name, keys in _KEYS.items()}


def added_up(name: str, parts: DataFrame) -> DataFrame:
    """One row per key from the rows of several states of the same kind."""
    return parts.groupBy(*_KEYS[name]).agg(*[F.sum(s).alias(s) for s in _SUMS[name]])


def reports_from_states(states: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The reports by name, with their published columns.

    A state may have several rows for a key. Reports of sums are those of
    :mod:`crease.plans.reports` over the states, since sums of sums are sums.
    """
    match, over = states["match"], states["over"]
    bowlers = (
        states["bowler"].groupBy("bowler")
        .agg(F.sum("wickets").alias("wickets"), F.sum("runs_bowler").alias("runs_given"), F.sum("valid_ball").alias("balls"))
        .where("balls >= 60")
        .withColumn("Economy", half_up(economy(F.col("runs_given"), F.col("balls")), 2))
        .orderBy(F.desc_nulls_last("wickets"), F.asc_nulls_first("bowler"))
        .limit(50)
    )
    seasons = match.groupBy("year").agg(
        F.sum("runs_batter").alias("total_runs"), F.sum("wickets").alias("total_wickets"),
        F.count_distinct("match_id").alias("matches"), F.sum("sixes").alias("sixes"), F.sum("fours").alias("fours"),
    )
    totals = {"runs": "runs_batter", "balls": "valid_ball", "wickets": "wickets"}
    matches = match.groupBy("match_id").agg(
        F.sum("runs_total").alias("match_total"), *[F.sum(c).alias(name) for name, c in totals.items()]
    )
    dismissals = over.where(reports.is_wicket())
    by_year = F.asc_nulls_first("year")
    found = {
        "season_runs": reports.season_runs(match),
        "wicket_kinds": dismissals.groupBy("wicket_kind").agg(F.sum("deliveries").alias("count")),
        "match_results": reports.match_results(match),
        "toss_decisions": reports.toss_decisions(match),
        "top_batters": reports.top_batters(states["batter"]),
        "runs_by_over": reports.runs_by_over(over),
        "top_bowlers": bowlers,
        "wickets_by_over": dismissals.groupBy("over").agg(F.sum("deliveries").alias("wicket_kind")).orderBy(F.asc_nulls_first("over")),
        "team_runs": reports.team_runs(match),
        "team_trends": reports.team_trends(match),
        "season_stats": seasons.withColumn("avg", half_up(per_match(F.col("total_runs"), F.col("matches")), 1)).orderBy(by_year),
        "sixes_fours": seasons.select("year", "sixes", "fours").orderBy(by_year),
        "summary_metrics": matches.agg(
            F.count(F.lit(1)).alias("matches"),
            *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in totals],
            F.coalesce(python_round_1(F.avg("match_total")), F.lit(0.0)).alias("avg_score"),
        ),
    }
    return {name: found[name].select(*schema.fieldNames()) for name, schema in REPORT_SCHEMAS.items()}


#: The columns that tell the rows of a report apart.
REPORT_KEYS = {
    "season_runs": ("year",),
    "wicket_kinds": ("wicket_kind",),
    "match_results": ("win_outcome",),
    "toss_decisions": ("toss_decision",),
    "top_batters": ("batter",),
    "runs_by_over": ("over",),
    "top_bowlers": ("bowler",),
    "wickets_by_over": ("over",),
    "team_runs": ("batting_team",),
    "team_trends": ("year", "batting_team"),
    "season_stats": ("year",),
    "sixes_fours": ("year",),
    "summary_metrics": (),
}


def report_values(published: dict[str, DataFrame]) -> DataFrame:
    """All reports as one table with a row per report row and measure.

    ``row_key`` has the row's key values as text, and ``value`` the measure as a number.
    """
    parts = []
    for name, report in published.items():
        keys = F.array(*[F.col(k).cast("string") for k in REPORT_KEYS[name]]).cast("array<string>")
        measures = [c for c in report.columns if c not in REPORT_KEYS[name]]
        listed = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        parts.append(report.select(F.lit(name).alias("report"), keys.alias("row_key"), F.inline(listed)))
    return reduce(DataFrame.unionAll, parts)
