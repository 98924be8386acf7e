"""Live jobs over the delivery stream: scoreboard, late rows, windows, seasons, repeats.

The stream carries delivery rows in arrival order. A row is *late* when it
arrived more than ``max_delay`` after its ball was bowled (``ingested_at``
against ``ball_ts``); late rows never change live figures and are written to a
side table instead.

Aggregating jobs reduce each micro-batch to partial sums per key before
writing, so what a batch writes is bounded by the keys it touches (innings,
five-minute windows, season-and-match pairs), not by its rows; a key holding a
third of the rows still yields one partial row per task. Readers add the
partials of all batches, which gives the same totals however the stream was
cut into batches. Every write goes through :mod:`crease.streaming.batches`,
so a stop and restart neither loses nor repeats a batch.
"""

from __future__ import annotations

import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions import count_where, half_up, per_match
from crease.operators.common import BROADCAST_ROWS
from crease.streaming.batches import (
    fold_version,
    latest_version,
    publish_version,
    read_batches,
    read_published,
    read_version,
    run_to_end,
    write_batch,
)

MAX_DELAY = datetime.timedelta(hours=6)
WINDOW = datetime.timedelta(minutes=5)

LATE_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("innings", T.IntegerType()),
        T.StructField("over", T.IntegerType()),
        T.StructField("ball", T.IntegerType()),
        T.StructField("ball_ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("delay_seconds", T.LongType()),
    ]
)
SCOREBOARD_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("innings", T.IntegerType()),
        T.StructField("runs", T.LongType()),
        T.StructField("wickets", T.LongType()),
        T.StructField("legal_balls", T.LongType()),
        T.StructField("last_ball_ts", T.TimestampType()),
    ]
)
WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("runs", T.LongType()),
        T.StructField("deliveries", T.LongType()),
        T.StructField("wickets", T.LongType()),
    ]
)
SEASON_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("total_runs", T.LongType()),
        T.StructField("total_wickets", T.LongType()),
        T.StructField("matches", T.LongType()),
        T.StructField("sixes", T.LongType()),
        T.StructField("fours", T.LongType()),
        T.StructField("avg", T.DoubleType()),
    ]
)


def _micros(delay: datetime.timedelta) -> int:
    return int(delay.total_seconds() * 1_000_000)


def delay_micros() -> Column:
    """How long after its ball a row arrived, in microseconds."""
    return F.unix_micros("ingested_at") - F.unix_micros("ball_ts")


def is_late(max_delay: datetime.timedelta = MAX_DELAY) -> Column:
    """True for rows that arrived more than ``max_delay`` after their ball."""
    return F.coalesce(delay_micros() > F.lit(_micros(max_delay)), F.lit(False))


def late_rows(d: DataFrame, max_delay: datetime.timedelta = MAX_DELAY) -> DataFrame:
    """Late rows with their delay in whole seconds, rounded down."""
    return d.where(is_late(max_delay)).select(
        "match_id",
        "innings",
        "over",
        "ball",
        "ball_ts",
        "ingested_at",
        F.floor(delay_micros() / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("bigint")


# Live innings scoreboard with the late rows set aside.
def scoreboard_parts(d: DataFrame, max_delay: datetime.timedelta = MAX_DELAY) -> DataFrame:
    """Partial scoreboard of some rows: one row per innings they touch."""
    return (
        d.where(~is_late(max_delay) & F.col("match_id").isNotNull() & F.col("innings").isNotNull())
        .groupBy("match_id", "innings")
        .agg(
            _zero(F.sum("runs_total")).alias("runs"),
            count_where(F.col("wicket_kind").isNotNull()).alias("wickets"),
            _zero(F.sum("valid_ball")).alias("legal_balls"),
            F.max("ball_ts").alias("last_ball_ts"),
        )
    )


def combine_scoreboard(parts: DataFrame) -> DataFrame:
    """Add up partial scoreboards into one row per innings."""
    return parts.groupBy("match_id", "innings").agg(
        _zero(F.sum("runs")).alias("runs"),
        _zero(F.sum("wickets")).alias("wickets"),
        _zero(F.sum("legal_balls")).alias("legal_balls"),
        F.max("last_ball_ts").alias("last_ball_ts"),
    )


def run_live_scoreboard(
    stream: DataFrame, location: str, max_delay: datetime.timedelta = MAX_DELAY
) -> None:
    """Keep the scoreboard under ``location`` current with everything the stream holds.

    Each batch appends its late rows to ``<location>/late`` and adds its
    partial scoreboard to the previous scoreboard, published as a new version;
    updating costs the batch and one row per innings, never the earlier rows.
    The stream's checkpoint lives in ``<location>/_checkpoint``, so calling this
    again resumes where it stopped.
    """
    base = location.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(late_rows(rows, max_delay), f"{base}/late", batch_id)
            fold_version(scoreboard_parts(rows, max_delay), base, "scoreboard", batch_id, combine_scoreboard)
        finally:
            rows.unpersist()

    run_to_end(stream, handle, f"{base}/_checkpoint")


def read_scoreboard(spark: SparkSession, location: str) -> DataFrame:
    """The current scoreboard: one row per innings, as of the last batch."""
    return read_published(spark, location, "scoreboard", SCOREBOARD_SCHEMA)


def read_late_rows(spark: SparkSession, location: str) -> DataFrame:
    """Every late row set aside so far, repeats included."""
    return read_batches(spark, f"{location.rstrip('/')}/late", LATE_SCHEMA)


# Runs per match in windows of play time.
def window_parts(
    d: DataFrame,
    max_delay: datetime.timedelta = MAX_DELAY,
    window: datetime.timedelta = WINDOW,
) -> DataFrame:
    """Partial window totals of some rows, windows aligned to whole steps of UTC time."""
    span = f"{int(window.total_seconds())} seconds"
    return (
        d.where(~is_late(max_delay) & F.col("match_id").isNotNull())
        .groupBy("match_id", F.window("ball_ts", span).start.alias("window_start"))
        .agg(
            _zero(F.sum("runs_total")).alias("runs"),
            F.count(F.lit(1)).alias("deliveries"),
            count_where(F.col("wicket_kind").isNotNull()).alias("wickets"),
        )
    )


def combine_windows(parts: DataFrame) -> DataFrame:
    """Add window partials up to one row per match and window."""
    return parts.groupBy("match_id", "window_start").agg(
        _zero(F.sum("runs")).alias("runs"),
        _zero(F.sum("deliveries")).alias("deliveries"),
        _zero(F.sum("wickets")).alias("wickets"),
    )


PROGRESS_SCHEMA = T.StructType([T.StructField("newest_arrival", T.TimestampType())])


def run_windowed_match_runs(
    stream: DataFrame,
    location: str,
    max_delay: datetime.timedelta = MAX_DELAY,
    window: datetime.timedelta = WINDOW,
) -> None:
    """Keep per-match window totals under ``location``, closing windows as the stream passes them.

    Late rows are left out, so a window can only gain rows that arrive within
    ``max_delay`` of its end. Each batch adds its partial totals to the open
    windows; windows that ended more than ``max_delay`` before the newest
    arrival so far can no longer change, so they are appended to the closed
    table and leave the open state. The state therefore holds only the
    windows still in play, however long the stream runs. Files are taken
    oldest first; should rows of a closed window still land out of order, they
    re-enter the open state and are added to it when read, so no row is lost.
    """
    base = location.rstrip("/")
    spark = stream.sparkSession
    step = F.expr(f"INTERVAL {int(window.total_seconds())} SECONDS")

    def newest_arrival(rows: DataFrame, batch_id: int):
        """The newest ``ingested_at`` of this and all earlier batches."""
        newest = rows.agg(F.max("ingested_at")).first()[0]
        before = latest_version(spark, base, "progress", before=batch_id)
        if before is not None:
            seen = read_version(spark, base, "progress", before, PROGRESS_SCHEMA).first()[0]
            if newest is None or (seen is not None and seen > newest):
                newest = seen
        return newest

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            newest = newest_arrival(rows, batch_id)
            part = window_parts(rows, max_delay, window)
            before = latest_version(spark, base, "open_windows", before=batch_id)
            if before is not None:
                part = read_version(spark, base, "open_windows", before, WINDOW_SCHEMA).unionByName(part)
            merged = combine_windows(part).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                if newest is None:
                    ended = F.lit(False)
                else:
                    cutoff = F.lit(newest) - F.expr(f"INTERVAL {int(max_delay.total_seconds())} SECONDS")
                    ended = (F.col("window_start") + step) <= cutoff
                write_batch(merged.where(ended), f"{base}/closed", batch_id)
                publish_version(merged.where(~ended), base, "open_windows", batch_id)
            finally:
                merged.unpersist()
        finally:
            rows.unpersist()
        publish_version(spark.createDataFrame([(newest,)], PROGRESS_SCHEMA), base, "progress", batch_id)

    run_to_end(stream, handle, f"{base}/_checkpoint")


def read_windowed_match_runs(spark: SparkSession, location: str) -> DataFrame:
    """Every window's totals: the closed windows and the ones still open."""
    base = location.rstrip("/")
    closed = read_batches(spark, f"{base}/closed", WINDOW_SCHEMA)
    version = latest_version(spark, base, "open_windows")
    if version is None:
        return combine_windows(closed)
    still_open = read_version(spark, base, "open_windows", version, WINDOW_SCHEMA)
    return combine_windows(closed.unionByName(still_open))


# Season statistics kept current.
def season_parts(d: DataFrame) -> DataFrame:
    """Partial season figures per season and match; the match ids carry the
    distinct-match count across batches."""
    runs = F.col("runs_batter")
    return d.groupBy("year", "match_id").agg(
        F.sum(runs).cast("bigint").alias("runs"),
        count_where(F.col("wicket_kind").isNotNull()).alias("wickets"),
        count_where(runs == 6).alias("sixes"),
        count_where(runs == 4).alias("fours"),
    )


def merge_season_parts(parts: DataFrame) -> DataFrame:
    """Add season partials up to one row per season and match."""
    return parts.groupBy("year", "match_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("runs", "wickets", "sixes", "fours")]
    )


def season_table(parts: DataFrame) -> DataFrame:
    """Season statistics from partials: the same rows as the batch season report."""
    return (
        parts.groupBy("year")
        .agg(
            F.sum("runs").alias("total_runs"),
            _zero(F.sum("wickets")).alias("total_wickets"),
            F.count_distinct("match_id").alias("matches"),
            _zero(F.sum("sixes")).alias("sixes"),
            _zero(F.sum("fours")).alias("fours"),
        )
        .withColumn("avg", half_up(per_match(F.col("total_runs"), F.col("matches")), 1))
    )


def run_season_stats(stream: DataFrame, location: str) -> None:
    """After every batch, publish a new complete version of the season table.

    The batch's partials are added to a state of one row per season and match
    (the match ids carry the distinct-match count across batches), and the
    season table is built from that state, so a batch costs the batch and a
    row per match, never the earlier deliveries.
    """
    base = location.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = fold_version(season_parts(batch), base, "season_parts", batch_id, merge_season_parts)
        publish_version(season_table(state), base, "season_stats", batch_id)

    run_to_end(stream, handle, f"{base}/_checkpoint")


def read_season_stats(spark: SparkSession, location: str) -> DataFrame:
    return read_published(spark, location, "season_stats", SEASON_SCHEMA).orderBy(F.asc_nulls_first("year"))


# Exact repeats dropped from the stream.
def row_digest(d: DataFrame) -> Column:
    """A SHA-256 digest of every column of the row, as 32 bytes.

    Timestamps and dates enter as whole microseconds and days, so no precision
    is lost in the text; a null field is left out of the JSON while present
    fields are named, so rows differing only in where their nulls are still
    differ, and arrays keep their order and null elements.
    """
    fields = []
    for f in d.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        fields.append(c.alias(f.name))
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


DIGEST_SCHEMA = T.StructType([
    T.StructField("_digest", T.BinaryType()), T.StructField("known", T.BooleanType()), T.StructField("repeats", T.BooleanType()),
])


def run_dedup(stream: DataFrame, location: str) -> None:
    """Pass each distinct row once into the Parquet table ``<location>/rows``.

    Each batch first adds its digests to the table ``<location>/digests``, marked if an earlier
    batch had them (``known``) or the batch repeats them. Only digests are shuffled for that.
    Rows without a mark are written where they are, and the marked ones are sorted out. Both
    tables have a folder per batch, which a replay replaces.
    """
    base = location.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, columns = batch.sparkSession, batch.columns
        rows = batch.withColumn("_digest", row_digest(batch))
        before = read_batches(spark, f"{base}/digests", DIGEST_SCHEMA, upto=batch_id - 1)
        before = before.where("not known").select("_digest", F.lit(True).alias("known"))
        counts = rows.select("_digest").repartition("_digest").groupBy("_digest").count()
        marks = counts.join(before, "_digest", "left").select(
            "_digest", F.coalesce("known", F.lit(False)).alias("known"), (F.col("count") > 1).alias("repeats")
        )
        write_batch(marks, f"{base}/digests", batch_id)
        marked = spark.read.schema(DIGEST_SCHEMA).parquet(f"{base}/digests/batch_id={batch_id}").where("known or repeats")
        if marked.count() <= BROADCAST_ROWS:
            marked = F.broadcast(marked)
        joined = rows.join(marked, "_digest", "left")
        first = joined.where("not known").dropDuplicates(["_digest"])
        write_batch(joined.where("known is null").union(first).select(*columns), f"{base}/rows", batch_id)

    run_to_end(stream, handle, f"{base}/_checkpoint")


def read_dedup(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/rows").drop("batch_id")


# Reference SQL over a view named ``deliveries``: what the live jobs hold once
# the whole table has streamed through them, for the default six-hour delay
# and five-minute windows.
LATE_ROWS_SQL = """
SELECT match_id, innings, "over", ball, ball_ts, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(ball_ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM deliveries
WHERE epoch_us(ingested_at) - epoch_us(ball_ts) > 21600000000
"""

LIVE_SCOREBOARD_SQL = """
SELECT match_id, innings,
       CAST(COALESCE(SUM(runs_total), 0) AS BIGINT) AS runs,
       COUNT(wicket_kind) AS wickets,
       CAST(COALESCE(SUM(valid_ball), 0) AS BIGINT) AS legal_balls,
       MAX(ball_ts) AS last_ball_ts
FROM deliveries
WHERE NOT (epoch_us(ingested_at) - epoch_us(ball_ts) > 21600000000)
  AND match_id IS NOT NULL AND innings IS NOT NULL
GROUP BY match_id, innings
"""

WINDOWED_MATCH_RUNS_SQL = """
SELECT match_id,
       make_timestamp((epoch_us(ball_ts) // 300000000) * 300000000) AS window_start,
       CAST(COALESCE(SUM(runs_total), 0) AS BIGINT) AS runs,
       COUNT(*) AS deliveries,
       COUNT(wicket_kind) AS wickets
FROM deliveries
WHERE NOT (epoch_us(ingested_at) - epoch_us(ball_ts) > 21600000000)
  AND match_id IS NOT NULL
GROUP BY 1, 2
"""
