"""Keep the thirteen dashboard reports current while delivery rows arrive.

New deliveries are reduced to the small states of :mod:`crease.plans.report_state`, which
are added to those of earlier ones. One commit then makes the new states, the reports that
follow from them and the note of what has been taken visible together. A batch that is
replayed after a stop finds its own number there and is skipped, so every row counts as
often as it arrived. A load costs its own rows plus the states, never all rows so far.

States pile up, one part for each load. :func:`fold_states` puts them together again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans.publish import check_report_input, dashboard_datasets, side_by_side
from crease.plans.report_state import STATE_SCHEMAS, added_up, delivery_sums, report_states, reports_from_states
from crease.plans.views import check_top_n
from crease.schema import REPORT_INPUT_COLUMNS, REPORT_SCHEMAS
from crease.sources.report_io import ReportNotFound
from crease.sources.snapshots import Commit, Snapshots
from crease.streaming.batches import run_to_end

#: Parts of a state after which the live job folds them.
FOLD_AFTER = 16


def _state(name: str) -> str:
    return f"state_{name}"


def add_deliveries(store: Snapshots, d: DataFrame, added: dict[str, str] | None = None, notes: dict | None = None) -> Commit:
    """Count more deliveries in the reports of a store.

    ``added`` and ``notes`` go into the same commit: folders of other tables that grow with
    this load, and what to remember of it.
    """
    check_report_input(d)
    before = store.latest()
    with store.aside(delivery_sums(d)) as sums:
        new = dict(side_by_side(lambda s: (_state(s[0]), store.write(s[1], _state(s[0]))), report_states(d, sums).items()))
    states = {
        name: store.spark.read.schema(schema).parquet(*before.tables.get(_state(name), []), new[_state(name)])
        for name, schema in STATE_SCHEMAS.items()
    }
    reports = reports_from_states(states).items()
    published = dict(side_by_side(lambda r: (r[0], store.write(r[1].coalesce(1), r[0])), reports))
    return store.add(before, new | (added or {}), published, notes)


def fold_states(store: Snapshots) -> Commit:
    """Put the parts of every state together into one.

    Readers have all parts or the folded one, never both. Parts that arrive meanwhile stay
    beside it for the next time. If another job has folded the same parts first, its result
    stands. The reports do not change.
    """
    before = store.latest()
    parts = {name: before.tables.get(_state(name), []) for name in STATE_SCHEMAS}
    parts = {name: folders for name, folders in parts.items() if len(folders) > 1}

    def fold(name: str) -> tuple[str, str]:
        return name, store.write(added_up(name, store.read(_state(name), STATE_SCHEMAS[name], before)), _state(name))

    folded = dict(side_by_side(fold, parts))

    def change(current: Commit) -> tuple[dict, dict]:
        tables = dict(current.tables)
        for name, folder in folded.items():
            if set(parts[name]) <= set(tables[_state(name)]):
                tables[_state(name)] = [folder, *[f for f in tables[_state(name)] if f not in parts[name]]]
        return tables, current.notes

    return store.commit(change) if folded else before


def run_incremental_publish(stream: DataFrame, location: str, then: Callable[[Snapshots], None] | None = None) -> None:
    """Publish the reports under ``location`` after every batch of the stream, and call ``then``.

    The newest ``ingested_at`` of the rows counted is noted as ``as_of``, in microseconds,
    where the stream has that column.
    """
    check_report_input(stream)
    store = Snapshots(stream.sparkSession, location)
    timed = "ingested_at" in stream.columns

    def handle(batch: DataFrame, batch_id: int) -> None:
        done = store.latest()
        if done.notes.get("batch", -1) < batch_id:
            notes = {"batch": batch_id}
            if timed:
                newest = batch.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
                notes["as_of"] = max([t for t in (newest, done.notes.get("as_of")) if t is not None], default=None)
            done = add_deliveries(store, batch, notes=notes)
            if len(done.tables[_state("match")]) >= FOLD_AFTER:
                fold_states(store)
                store.clean()
        if then:
            then(store)

    columns = [*REPORT_INPUT_COLUMNS, *["ingested_at"] * timed]
    run_to_end(stream.select(*columns), handle, f"{store.location}/_checkpoint")


def published_reports(store: Snapshots, commit: Commit | None = None) -> dict[str, DataFrame]:
    """All reports as of one commit; fails naming the location if one is missing."""
    commit = commit or store.latest()
    for name in REPORT_SCHEMAS:
        if name not in commit.tables:
            raise ReportNotFound(f"report {name!r} has not been published at {store.location}/{name}")
    return {name: store.read(name, schema, commit) for name, schema in REPORT_SCHEMAS.items()}


def reports_from_parts(store: Snapshots) -> dict[str, DataFrame]:
    """The reports computed anew from the stored states."""
    commit = store.latest()
    return reports_from_states({name: store.read(_state(name), schema, commit) for name, schema in STATE_SCHEMAS.items()})


def read_current_report(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The newest version of a report kept by :func:`run_incremental_publish`."""
    return published_reports(Snapshots(spark, location))[name]


def row_counts(tables: dict[str, DataFrame], label: str) -> DataFrame:
    """``label`` (the table's name) and ``row_count`` of each table."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias(label), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionAll, parts)


def current_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """``report``, ``row_count`` of the newest version of every report."""
    return row_counts(published_reports(Snapshots(spark, location)), "report")


def publish_dashboard(reports: Snapshots, dashboard: Snapshots, n_batters: int = 15, n_bowlers: int = 15) -> Commit:
    """Write the data behind every chart and card, all of it from one state of the live reports.

    The datasets replace the earlier ones together, with the ``as_of`` of their reports.
    """
    check_top_n(n_batters)
    check_top_n(n_bowlers)
    source, before = reports.latest(), dashboard.latest()
    data = dashboard_datasets(published_reports(reports, source), n_batters, n_bowlers).items()
    written = dict(side_by_side(lambda d: (d[0], dashboard.write(d[1].coalesce(1), d[0])), data))
    return dashboard.add(before, {}, written, {"as_of": source.notes.get("as_of")})


def dashboard_counts(dashboard: Snapshots) -> DataFrame:
    """``dataset``, ``row_count`` and ``as_of`` of the newest dashboard."""
    commit = dashboard.latest()
    stored = {name: dashboard.spark.read.parquet(*folders) for name, folders in commit.tables.items()}
    as_of = F.timestamp_micros(F.lit(commit.notes["as_of"]).cast("bigint"))
    return row_counts(stored, "dataset").withColumn("as_of", as_of)
