"""Load raw CSV ball files into a typed delivery table, each file exactly once.

Every run parses only the files not yet recorded as loaded. Accepted rows,
rejected lines and the names of the files become visible in one commit, so a
run that stops half way leaves nothing behind that readers see, and its files
are taken again by the next run; a committed file is never taken twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crease.schema import FEED_COLUMNS
from crease.sources.feed import accepted_rows, classify_lines, rejected_lines
from crease.sources.snapshots import Commit, Snapshots
from crease.streaming.publishing import add_deliveries

ACCEPTED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *[T.StructField(n, t) for n, t in FEED_COLUMNS],
    ]
)
REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)
FILES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])


def write_new_files(store: Snapshots, feed: DataFrame, before: Commit) -> dict[str, str]:
    """Parse the feed files that ``before`` does not list and write them to new folders.

    Returns the folders of the tables ``accepted``, ``rejected`` and ``files``, for a commit.
    """
    new = feed.join(store.read("files", FILES_SCHEMA, before), "source_file", "left_anti")
    classified = classify_lines(new).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = store.write(accepted_rows(classified), "accepted")
        rejected = store.write(rejected_lines(classified), "rejected")
    finally:
        classified.unpersist()
    files = store.write(new.select("source_file").distinct(), "files")
    return {"accepted": accepted, "rejected": rejected, "files": files}


class FeedTable:
    """The typed delivery table loaded from feed files, with its list of files."""

    def __init__(self, spark: SparkSession, location: str):
        self.store = Snapshots(spark, location)

    def loaded_files(self) -> DataFrame:
        return self.store.read("files", FILES_SCHEMA)

    def accepted(self) -> DataFrame:
        return self.store.read("accepted", ACCEPTED_SCHEMA)

    def rejected(self) -> DataFrame:
        return self.store.read("rejected", REJECTED_SCHEMA)

    def load(self, feed: DataFrame) -> None:
        """Load every file of ``feed`` not loaded before."""
        before = self.store.latest()
        self.store.add(before, write_new_files(self.store, feed, before))


def ingest_delivery_feed(spark: SparkSession, feed: DataFrame, location: str) -> DataFrame:
    """Load the feed files into the table at ``location``; return its accepted rows."""
    table = FeedTable(spark, location)
    table.load(feed)
    return table.accepted()


def feed_to_reports(deliveries: DataFrame, feed: DataFrame, location: str) -> Snapshots:
    """Add the ball files not loaded yet to the delivery table and republish the reports over everything.

    The first run counts ``deliveries``, the table as it was before any feed. Each run then
    commits the new rows, the rejected lines, the names of the files and the reports
    together: a run that stops half way has done nothing, and none takes a file twice.
    """
    store = Snapshots(feed.sparkSession, location)
    if not store.latest().tables:
        add_deliveries(store, deliveries)
    written = write_new_files(store, feed, store.latest())
    add_deliveries(store, store.spark.read.schema(ACCEPTED_SCHEMA).parquet(written["accepted"]), written)
    return store
