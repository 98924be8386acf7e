"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds one Parquet table per name (``deliveries``, ``match_info``,
``delivery_feed``, ``players``, ``teams``). Jobs that write output put it in a
fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.plans import (
    approx,
    conform,
    fielding,
    ingest,
    innings,
    matches,
    models,
    networks,
    players,
    publish,
    quality,
    ratings,
    reports,
    seasons,
    stores,
    views,
)
from crease.plans.report_state import report_values
from crease.session import fresh_dir
from crease.sources import tables
from crease.sources.snapshots import Snapshots
from crease.streaming import feed_files, live, publishing
from crease.streaming.sources import table_stream


def _d(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.deliveries(spark, data_dir)


# The thirteen dashboard reports and the input row count.
def delivery_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delivery_count(_d(spark, data_dir))


def season_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.season_runs(_d(spark, data_dir))


def wicket_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wicket_kinds(_d(spark, data_dir))


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.match_results(_d(spark, data_dir))


def toss_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.toss_decisions(_d(spark, data_dir))


def top_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_batters(_d(spark, data_dir))


def runs_by_over(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.runs_by_over(_d(spark, data_dir))


def top_bowlers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_bowlers(_d(spark, data_dir))


def wickets_by_over(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wickets_by_over(_d(spark, data_dir))


def team_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_runs(_d(spark, data_dir))


def team_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_trends(_d(spark, data_dir))


def season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.season_stats(_d(spark, data_dir))


def sixes_fours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sixes_fours(_d(spark, data_dir))


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.summary_metrics(_d(spark, data_dir))


# Dashboard views over live reports.
def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.kpi_cards(reports.summary_metrics(_d(spark, data_dir)))


def wicket_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.wicket_type_share(reports.wicket_kinds(_d(spark, data_dir)))


def toss_decision_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.toss_decision_share(reports.toss_decisions(_d(spark, data_dir)))


def match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.match_outcomes(reports.match_results(_d(spark, data_dir)))


def top_n_batters(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return views.top_n_batters(reports.top_batters(_d(spark, data_dir)), n)


def top_n_bowlers(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return views.top_n_bowlers(reports.top_bowlers(_d(spark, data_dir)), n)


def team_runs_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.team_runs_ascending(reports.team_runs(_d(spark, data_dir)))


def team_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.team_trend_series(reports.team_trends(_d(spark, data_dir)))


def season_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.season_panel(reports.season_stats(_d(spark, data_dir)))


# Publishing and the dashboard read path.
def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.publish_reports(_d(spark, data_dir), fresh_dir(spark, "reports"))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish.load_report(spark, _d(spark, data_dir), fresh_dir(spark, "reports"))


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    location = fresh_dir(spark, "reports")
    publish.publish_reports(_d(spark, data_dir), location).collect()
    return publish.refresh_dashboard(spark, location)


def _mi(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.match_info(spark, data_dir)


# Match-level analytics.
def venue_par_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.venue_par_scores(_d(spark, data_dir))


def fielding_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return fielding.fielding_records(_d(spark, data_dir))


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.innings_totals(_d(spark, data_dir))


def win_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.win_margins(_mi(spark, data_dir))


def toss_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.toss_advantage(_mi(spark, data_dir))


def points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.points_table(_mi(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.head_to_head(_mi(spark, data_dir))


def venue_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.venue_scoring(_d(spark, data_dir))


def player_of_match_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.player_of_match_awards(_mi(spark, data_dir))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.home_advantage(_mi(spark, data_dir), tables.teams(spark, data_dir))


def toss_decision_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.toss_decision_trend(_mi(spark, data_dir))


def match_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.match_reconciliation(_mi(spark, data_dir), _d(spark, data_dir))


# Data quality.
def delivery_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_and_count(_d(spark, data_dir), fresh_dir(spark, "quarantine"))


def match_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.match_consistency(_d(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_deliveries(_d(spark, data_dir))


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.player_name_variants(_d(spark, data_dir))


# Players.
def batter_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.batter_season_stats(_d(spark, data_dir))


def bowler_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.bowler_season_stats(_d(spark, data_dir))


def bowler_phase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.bowler_phase_stats(_d(spark, data_dir))


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.batter_bowler_matchups(_d(spark, data_dir))


def batting_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.batting_innings(_d(spark, data_dir))


def batting_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.batting_milestones(players.batting_innings(_d(spark, data_dir)))


def highest_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.highest_innings(players.batting_innings(_d(spark, data_dir)))


def best_bowling_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.best_bowling_figures(_d(spark, data_dir))


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.player_careers(tables.players(spark, data_dir), _d(spark, data_dir))


def country_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.country_leaderboard(tables.players(spark, data_dir), _d(spark, data_dir))


def batter_rank_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.batter_rank_by_season(_d(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return players.rolling_form(players.batting_innings(d), d)


# Within innings.
def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    return innings.partnerships(_d(spark, data_dir))


def run_rate_worm(spark: SparkSession, data_dir: str) -> DataFrame:
    return innings.run_rate_worm(_d(spark, data_dir))


# Seasons and teams.
def phase_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.phase_runs(_d(spark, data_dir))


def franchise_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.franchise_runs(_d(spark, data_dir), tables.teams(spark, data_dir))


def team_season_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.team_season_rank(_d(spark, data_dir))


def season_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.season_growth(_d(spark, data_dir))


def over_season_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.over_season_matrix(_d(spark, data_dir))


def wicket_kinds_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.wicket_kinds_by_season(_d(spark, data_dir))


def runs_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.runs_rollup(_d(spark, data_dir))


def extras_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.extras_by_team(_d(spark, data_dir))


def competition_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.competition_season_stats(_d(spark, data_dir))


# Stored tables.
def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.write_clean_deliveries(_d(spark, data_dir), fresh_dir(spark, "clean-deliveries"))


def write_delivery_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.write_delivery_store(_d(spark, data_dir), fresh_dir(spark, "delivery-store"))


def match_sheet_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.upsert_match_sheets(spark, fresh_dir(spark, "current-matches"), _mi(spark, data_dir))


def ingest_delivery_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_delivery_feed(
        spark, tables.delivery_feed(spark, data_dir), fresh_dir(spark, "feed-deliveries")
    )


def conform_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    table = fresh_dir(spark, "corrected-deliveries")
    rows = conform.conform_deliveries(_d(spark, data_dir), _mi(spark, data_dir))
    rows.write.parquet(table)
    return spark.read.schema(rows.schema).parquet(table)


# Approximate analytics.
def approx_distinct_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_batters(_d(spark, data_dir))


def approx_innings_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_innings_quantiles(_d(spark, data_dir))


def approx_top_six_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_six_hitters(_d(spark, data_dir))


# Ratings and player networks.
def team_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.team_elo(_mi(spark, data_dir))


def dismissal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.dismissal_rank(_d(spark, data_dir))


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.teammate_components(_d(spark, data_dir))


# Streaming jobs. Each reads the delivery (or feed) table of the data folder
# as a file stream, runs until the stream holds nothing new, and returns the
# table it keeps. Running one again on the same output folder resumes it.
def _delivery_stream(spark: SparkSession, data_dir: str):
    return table_stream(spark, f"{data_dir.rstrip('/')}/deliveries.parquet")


def live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "live-scoreboard")
    live.run_live_scoreboard(_delivery_stream(spark, data_dir), out)
    return live.read_scoreboard(spark, out)


def late_row_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "live-scoreboard")
    live.run_live_scoreboard(_delivery_stream(spark, data_dir), out)
    return live.read_late_rows(spark, out)


def windowed_match_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "match-windows")
    live.run_windowed_match_runs(_delivery_stream(spark, data_dir), out)
    return live.read_windowed_match_runs(spark, out)


def streaming_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "live-seasons")
    live.run_season_stats(_delivery_stream(spark, data_dir), out)
    return live.read_season_stats(spark, out)


def streaming_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "stream-dedup")
    live.run_dedup(_delivery_stream(spark, data_dir), out)
    return live.read_dedup(spark, out)


def feed_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "feed-stream")
    feed = table_stream(spark, f"{data_dir.rstrip('/')}/delivery_feed.parquet")
    feed_files.run_feed_file_stream(feed, out)
    return feed_files.read_accepted(spark, out)


def incremental_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "live-reports")
    publishing.run_incremental_publish(_delivery_stream(spark, data_dir), out)
    return publishing.current_row_counts(spark, out)


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "live-dashboard")
    dashboard = Snapshots(spark, f"{out}/dashboard")
    publishing.run_incremental_publish(
        _delivery_stream(spark, data_dir), f"{out}/reports", lambda reports: publishing.publish_dashboard(reports, dashboard)
    )
    return publishing.dashboard_counts(dashboard)


def feed_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = tables.delivery_feed(spark, data_dir)
    store = ingest.feed_to_reports(_d(spark, data_dir), feed, fresh_dir(spark, "nightly-reports"))
    return report_values(publishing.published_reports(store))


# Learned models.
def first_innings_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.first_innings_projection(_d(spark, data_dir))


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.chase_win_probability(_d(spark, data_dir))


def player_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.player_role_clusters(_d(spark, data_dir), tables.players(spark, data_dir))
