"""Continuous ingestion of raw CSV ball files as they land.

The stream carries the lines of feed files, every file's lines landing
together. Each micro-batch is parsed exactly like a batch load
(:mod:`crease.sources.feed`); accepted rows, rejected lines and the names of
the files taken are written per batch, replacing any earlier attempt of the
same batch. A file already taken by an earlier batch is skipped if its lines
land again, so no file is loaded twice, and the stream checkpoint makes a
restart continue with the first batch that did not complete.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.plans.ingest import ACCEPTED_SCHEMA, REJECTED_SCHEMA
from crease.sources.feed import accepted_rows, classify_lines, rejected_lines
from crease.streaming.batches import read_batches, run_to_end, write_batch

FILES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])


def run_feed_file_stream(stream: DataFrame, location: str) -> None:
    """Load every feed file the stream holds into the table under ``location``."""
    base = location.rstrip("/")
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        taken = read_batches(spark, f"{base}/_files", FILES_SCHEMA, upto=batch_id - 1)
        new = batch.join(taken, "source_file", "left_anti")
        classified = classify_lines(new).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(accepted_rows(classified), f"{base}/accepted", batch_id)
            write_batch(rejected_lines(classified), f"{base}/rejected", batch_id)
        finally:
            classified.unpersist()
        # The file list is written last: it is what later batches check.
        write_batch(new.select("source_file").distinct(), f"{base}/_files", batch_id)

    run_to_end(stream, handle, f"{base}/_checkpoint")


def read_accepted(spark: SparkSession, location: str) -> DataFrame:
    """Typed delivery rows of every accepted line loaded so far."""
    return read_batches(spark, f"{location.rstrip('/')}/accepted", ACCEPTED_SCHEMA)


def read_rejected(spark: SparkSession, location: str) -> DataFrame:
    """Quarantined lines with file, line number and reason."""
    return read_batches(spark, f"{location.rstrip('/')}/rejected", REJECTED_SCHEMA)


def read_taken_files(spark: SparkSession, location: str) -> DataFrame:
    return read_batches(spark, f"{location.rstrip('/')}/_files", FILES_SCHEMA).select(
        F.col("source_file")
    )
