"""Streaming jobs give the batch answer however the input is split and restarted.

The delivery table (odd rows: nulls, repeats, repeated keys) is cut into
slices that land as separate files. Each job first sees only some of them,
one file per micro-batch, and is then started again on the same output
folder after the rest have landed; its table must equal the batch answer
over the whole input.
"""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from crease import jobs
from crease.plans import stores
from crease.streaming import feed_files, live
from crease.streaming.batches import read_batches, read_published
from crease.streaming.sources import file_stream
from tests.conftest import assert_same_rows, duck_rows, rows_of, sf_dir

SLICES = 4


def _slice_files(spark, df, key, root):
    """Write ``df`` as SLICES single-file parts, cut by ``key``; return their paths."""
    paths = []
    for i in range(SLICES):
        out = os.path.join(root, f"slice-{i}")
        df.where(F.col(key) == i).drop(key).coalesce(1).write.parquet(out)
        paths.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    return paths


@pytest.fixture(scope="module")
def delivery_slices(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("slices"))
    d = spark.read.parquet(os.path.join(sf_dir("odd"), "deliveries.parquet"))
    # Arrival order: earlier ingestion goes to earlier slices.
    cut = d.withColumn("_s", F.unix_micros("ingested_at"))
    q = cut.approxQuantile("_s", [0.25, 0.5, 0.75], 0.0)
    sliced = cut.withColumn(
        "_slice",
        F.when(F.col("_s") <= q[0], 0).when(F.col("_s") <= q[1], 1).when(F.col("_s") <= q[2], 2).otherwise(3),
    ).drop("_s")
    return _slice_files(spark, sliced, "_slice", root)


def _land(paths, landing, which):
    """Land slices as files; their modification times keep the arrival order,
    which is the order the file stream takes them in."""
    for i in which:
        target = os.path.join(landing, f"part-{i}.parquet")
        shutil.copy(paths[i], target)
        os.utime(target, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))


def _two_runs(spark, paths, scratch, run):
    """Run a job on the first two slices, then again after the other two land."""
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out = os.path.join(scratch, "out")
    _land(paths, landing, [0, 1])
    run(file_stream(spark, landing, files_per_batch=1), out)
    _land(paths, landing, [2, 3])
    run(file_stream(spark, landing, files_per_batch=1), out)
    return out


def test_live_scoreboard_and_late_rows(spark, delivery_slices, scratch):
    out = _two_runs(spark, delivery_slices, scratch, live.run_live_scoreboard)
    odd = sf_dir("odd")
    assert_same_rows(rows_of(live.read_scoreboard(spark, out)), duck_rows(live.LIVE_SCOREBOARD_SQL, odd))
    assert_same_rows(rows_of(live.read_late_rows(spark, out)), duck_rows(live.LATE_ROWS_SQL, odd))


def test_windowed_match_runs(spark, delivery_slices, scratch):
    out = _two_runs(spark, delivery_slices, scratch, live.run_windowed_match_runs)
    expected = duck_rows(live.WINDOWED_MATCH_RUNS_SQL, sf_dir("odd"))
    assert_same_rows(rows_of(live.read_windowed_match_runs(spark, out)), expected)
    # Windows the stream has passed are closed once and leave the open state.
    closed = read_batches(spark, os.path.join(out, "closed"), live.WINDOW_SCHEMA)
    still_open = read_published(spark, out, "open_windows", live.WINDOW_SCHEMA)
    keys = ["match_id", "window_start"]
    assert closed.count() > 0
    assert closed.select(*keys).distinct().count() == closed.count()
    assert closed.join(still_open, keys).count() == 0


def test_dedup_emits_each_row_once_across_restarts(spark, delivery_slices, scratch):
    out = _two_runs(spark, delivery_slices, scratch, live.run_dedup)
    # The first slice lands again under a new name, as a batch loaded twice.
    landing = os.path.join(scratch, "landing")
    shutil.copy(delivery_slices[0], os.path.join(landing, "part-again.parquet"))
    live.run_dedup(file_stream(spark, landing, files_per_batch=1), out)
    expected = duck_rows(stores.DISTINCT_DELIVERIES_SQL, sf_dir("odd"))
    assert_same_rows(rows_of(live.read_dedup(spark, out)), expected)


def test_dedup_leaves_rows_that_do_not_repeat_where_they_are(spark, scratch):
    single = spark.range(1000, numPartitions=1).selectExpr("id", "nullif(id % 3, 0) AS b")
    single.union(single.where("id < 3")).coalesce(1).write.parquet(f"{scratch}/landing")
    live.run_dedup(file_stream(spark, f"{scratch}/landing"), f"{scratch}/out")
    found = live.read_dedup(spark, f"{scratch}/out")
    assert rows_of(found.where("id >= 3")) == rows_of(single.where("id >= 3"))
    assert_same_rows(rows_of(found), rows_of(single))


def test_feed_file_stream_takes_each_file_once(spark, scratch, tmp_path):
    feed = spark.read.parquet(os.path.join(sf_dir("odd"), "delivery_feed.parquet"))
    # Whole files stay together: a file's lines go to one slice.
    sliced = feed.withColumn("_slice", F.pmod(F.xxhash64("source_file"), F.lit(SLICES)))
    paths = _slice_files(spark, sliced, "_slice", str(tmp_path))
    out = _two_runs(spark, paths, scratch, feed_files.run_feed_file_stream)
    # A file landing a second time is not taken again.
    landing = os.path.join(scratch, "landing")
    shutil.copy(paths[1], os.path.join(landing, "part-again.parquet"))
    feed_files.run_feed_file_stream(file_stream(spark, landing, files_per_batch=1), out)
    expected = rows_of(jobs.ingest_delivery_feed(spark, sf_dir("odd")))
    assert_same_rows(rows_of(feed_files.read_accepted(spark, out)), expected)
    taken = [r[0] for r in feed_files.read_taken_files(spark, out).collect()]
    assert len(taken) == len(set(taken)) == feed.select("source_file").distinct().count()


def test_streaming_jobs_read_tables_of_many_files(spark, tmp_path):
    source, many = sf_dir("sf0.001"), str(tmp_path)
    for name in ("deliveries", "delivery_feed"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        parts = table.repartition(3, "source_file") if name == "delivery_feed" else table.repartition(3)
        parts.write.parquet(f"{many}/{name}.parquet")
    for job in (jobs.streaming_season_stats, jobs.late_row_capture, jobs.streaming_dedup, jobs.feed_file_stream):
        assert_same_rows(rows_of(job(spark, many)), rows_of(job(spark, source)))
