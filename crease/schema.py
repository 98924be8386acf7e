"""Column names and output schemas of the delivery reports."""

from __future__ import annotations

from pyspark.sql import types as T

# Integer columns of the delivery table, read leniently when they arrive as text.
INT_COLUMNS = (
    "runs_batter",
    "runs_extras",
    "runs_total",
    "balls_faced",
    "valid_ball",
    "year",
    "over",
    "ball",
    "runs_bowler",
    "innings",
)

# Columns the thirteen dashboard reports read; publishing checks them first.
REPORT_INPUT_COLUMNS = (
    "match_id",
    "year",
    "over",
    "batting_team",
    "batter",
    "bowler",
    "runs_batter",
    "runs_total",
    "runs_bowler",
    "valid_ball",
    "wicket_kind",
    "toss_decision",
    "win_outcome",
)

_I, _L, _S, _D = T.IntegerType(), T.LongType(), T.StringType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared schema of every published report, in column order.
REPORT_SCHEMAS: dict[str, T.StructType] = {
    "season_runs": _struct(("year", _I), ("total_runs", _L)),
    "wicket_kinds": _struct(("wicket_kind", _S), ("count", _L)),
    "match_results": _struct(("win_outcome", _S), ("count", _L)),
    "toss_decisions": _struct(("toss_decision", _S), ("count", _L)),
    "top_batters": _struct(("batter", _S), ("runs", _L), ("balls", _L), ("SR", _D)),
    "runs_by_over": _struct(("over", _I), ("runs_batter", _L)),
    "top_bowlers": _struct(
        ("bowler", _S), ("wickets", _L), ("runs_given", _L), ("balls", _L), ("Economy", _D)
    ),
    "wickets_by_over": _struct(("over", _I), ("wicket_kind", _L)),
    "team_runs": _struct(("batting_team", _S), ("runs", _L), ("matches", _L), ("RPM", _D)),
    "team_trends": _struct(("year", _I), ("batting_team", _S), ("runs_batter", _L)),
    "season_stats": _struct(
        ("year", _I),
        ("total_runs", _L),
        ("total_wickets", _L),
        ("matches", _L),
        ("sixes", _L),
        ("fours", _L),
        ("avg", _D),
    ),
    "sixes_fours": _struct(("year", _I), ("sixes", _L), ("fours", _L)),
    "summary_metrics": _struct(
        ("matches", _L), ("runs", _L), ("balls", _L), ("wickets", _L), ("avg_score", _D)
    ),
}

# Typed columns produced when raw CSV ball files are parsed.
FEED_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("match_id", _L),
    ("year", _I),
    ("innings", _I),
    ("over", _I),
    ("ball", _I),
    ("batting_team", _S),
    ("batter", _S),
    ("bowler", _S),
    ("runs_batter", _I),
    ("runs_extras", _I),
    ("runs_total", _I),
    ("runs_bowler", _I),
    ("balls_faced", _I),
    ("valid_ball", _I),
    ("wicket_kind", _S),
    ("toss_decision", _S),
    ("win_outcome", _S),
)
