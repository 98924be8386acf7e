"""Team ratings replayed over match results in date order."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.graph import connected_components
from crease.sources.match_sheets import current_sheets

ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0

ELO_SCHEMA = "team string, rating double, rated_matches bigint, last_rated date"


def rated_matches(match_info: DataFrame) -> DataFrame:
    """Current sheets whose recorded winner is one of the two teams."""
    cur = current_sheets(match_info, "match_date", "team1", "team2", "match_won_by")
    won = (F.col("match_won_by") == F.col("team1")) | (F.col("match_won_by") == F.col("team2"))
    return cur.where(F.coalesce(won, F.lit(False))).select(
        "match_id",
        "match_date",
        "team1",
        "team2",
        (F.col("match_won_by") == F.col("team1")).alias("team1_won"),
    )


def team_elo(match_info: DataFrame) -> DataFrame:
    """Elo rating of every team after all its rated matches.

    Ratings only interact between teams that are connected through matches,
    so the teams are first split into connected components (in practice one
    per competition). Each component's matches are sent to one partition and
    sorted there by date and match id; a Python fold then streams through them
    in Arrow batches, holding only one rating per team. Different components
    replay in parallel.
    """
    games = rated_matches(match_info)
    teams = games.select(F.col("team1").alias("node")).union(games.select(F.col("team2")))
    edges = games.select(F.col("team1").alias("src"), F.col("team2").alias("dst"))
    comp = connected_components(teams.distinct(), edges)
    ordered = (
        games.join(comp.withColumnRenamed("node", "team1"), "team1")
        .repartition("component")
        .sortWithinPartitions("component", "match_date", "match_id")
        .select("team1", "team2", "team1_won", "match_date")
    )
    # Defined here so that Spark ships the fold to the Python workers by value.
    def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Fold the Elo update over matches that arrive in replay order.

        Only the ratings of the teams seen so far are held, never the matches.
        """
        rating: dict[str, float] = {}
        played: dict[str, int] = {}
        last: dict[str, object] = {}
        for b in batches:
            for t1, t2, won, day in zip(b["team1"], b["team2"], b["team1_won"], b["match_date"]):
                a = rating.get(t1, ELO_START)
                c = rating.get(t2, ELO_START)
                expected = 1.0 / (1.0 + 10.0 ** ((c - a) / ELO_SCALE))
                change = ELO_K * ((1.0 if won else 0.0) - expected)
                rating[t1] = a + change
                rating[t2] = c - change
                for t in (t1, t2):
                    played[t] = played.get(t, 0) + 1
                    last[t] = day
        if rating:
            names = list(rating)
            yield pd.DataFrame(
                {
                    "team": names,
                    "rating": [rating[t] for t in names],
                    "rated_matches": [played[t] for t in names],
                    "last_rated": [last[t] for t in names],
                }
            )

    return ordered.mapInPandas(_replay, ELO_SCHEMA)
