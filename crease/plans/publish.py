"""Batch jobs around the published reports.

``publish_reports`` builds the thirteen reports from the delivery table and
writes each under its name; ``refresh_dashboard`` reads them back by name and
produces the data behind every chart and card.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans import views
from crease.plans.report_state import delivery_sums, report_states, reports_from_states
from crease.plans.reports import REPORTS
from crease.schema import REPORT_INPUT_COLUMNS
from crease.session import ensure_checkpoint_dir
from crease.sources.report_io import read_report, report_path, write_report

T, R = TypeVar("T"), TypeVar("R")


def missing_columns(d: DataFrame, required=REPORT_INPUT_COLUMNS) -> list[str]:
    present = set(d.columns)
    return [c for c in required if c not in present]


def check_report_input(d: DataFrame) -> None:
    """Fail, naming every missing column, before anything is written."""
    missing = missing_columns(d)
    if missing:
        raise ValueError(f"delivery table lacks columns needed by the reports: {', '.join(missing)}")


def _row_counts(spark: SparkSession, location: str, names, label: str) -> DataFrame:
    parts = [
        read_report(spark, location, n).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias(label), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionAll, parts)


def publish_reports(d: DataFrame, location: str) -> DataFrame:
    """Write the thirteen reports under ``location`` and return their row counts.

    The deliveries are summed up first, in one pass for all of the four small states that
    hold what the reports need; the reports are then computed and written side by side. The
    counts are those of the rows written, by reading each output back.
    """
    check_report_input(d)
    ensure_checkpoint_dir(d.sparkSession)
    states = report_states(d, delivery_sums(d).checkpoint())
    side_by_side(lambda item: write_report(item[1], location, item[0]), reports_from_states(states).items())
    return _row_counts(d.sparkSession, location, REPORTS, "report")


def side_by_side(work: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """Do several small Spark jobs at the same time, so that the cluster is not idle between them."""
    with ThreadPoolExecutor(8) as pool:
        return list(pool.map(work, items))


def read_reports(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Every published report, read back by name; fails on the first missing one."""
    return {name: read_report(spark, location, name) for name in REPORTS}


def dashboard_data(
    spark: SparkSession, location: str, n_batters: int = 15, n_bowlers: int = 15
) -> dict[str, DataFrame]:
    """The data behind every chart and card of the dashboard, by dataset name."""
    views.check_top_n(n_batters)
    views.check_top_n(n_bowlers)
    return dashboard_datasets(read_reports(spark, location), n_batters, n_bowlers)


def dashboard_datasets(r: dict[str, DataFrame], n_batters: int = 15, n_bowlers: int = 15) -> dict[str, DataFrame]:
    """The twelve datasets of the dashboard from the reports by name."""
    return {
        "kpi_cards": views.kpi_cards(r["summary_metrics"]),
        "wicket_type_share": views.wicket_type_share(r["wicket_kinds"]),
        "match_outcomes": views.match_outcomes(r["match_results"]),
        "top_n_batters": views.top_n_batters(r["top_batters"], n_batters),
        "top_n_bowlers": views.top_n_bowlers(r["top_bowlers"], n_bowlers),
        "team_runs_ascending": views.team_runs_ascending(r["team_runs"]),
        "toss_decision_share": views.toss_decision_share(r["toss_decisions"]),
        "team_trend_series": views.team_trend_series(r["team_trends"]),
        "season_panel": views.season_panel(r["season_stats"]),
        "season_runs": r["season_runs"],
        "runs_by_over": r["runs_by_over"],
        "wickets_by_over": r["wickets_by_over"],
    }


def refresh_dashboard(
    spark: SparkSession, location: str, n_batters: int = 15, n_bowlers: int = 15
) -> DataFrame:
    """Row count of each of the twelve dashboard datasets built from ``location``."""
    data = dashboard_data(spark, location, n_batters, n_bowlers)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), "row_count"
        )
        for name, df in data.items()
    ]
    return reduce(DataFrame.unionAll, parts)


def load_report(spark: SparkSession, d: DataFrame, location: str, name: str = "match_results"):
    """Publish one report to ``location`` and read it back by name."""
    write_report(REPORTS[name](d), location, name)
    return read_report(spark, location, name)


__all__ = [
    "check_report_input",
    "dashboard_data",
    "load_report",
    "publish_reports",
    "read_reports",
    "refresh_dashboard",
    "report_path",
]
