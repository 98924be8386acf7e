"""Exactly-once plumbing shared by the streaming jobs.

Each job runs as a Structured Streaming query whose micro-batches are handed
to ``foreachBatch``. The streaming checkpoint records which input files make
up batch ``N`` before the batch runs, so after a stop or a failure Spark
replays batch ``N`` with exactly the same input. Every write of a batch goes to
its own folder ``batch_id=N`` and replaces that folder, so a replayed batch
overwrites its earlier attempt instead of adding to it: nothing is lost and
nothing is counted twice, however the input is split into batches.

Tables that readers must only ever see whole are published as versions:
the new version is written to a folder of its own first and only then named
in an append-only manifest, and readers take the newest version the manifest
names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("table", T.StringType()), T.StructField("version", T.LongType())]
)


def missing_path(exc: AnalysisException) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def run_to_end(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    """Process everything the stream's source holds now, batch by batch, then stop.

    Starting again with the same ``checkpoint`` resumes after the last batch
    that completed; a batch that was cut off is replayed with the same input.
    """
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"streaming query stopped with an error: {failure}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch's rows to ``<table>/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def read_batches(
    spark: SparkSession, table: str, schema: T.StructType, upto: int | None = None
) -> DataFrame:
    """All rows written to ``table`` by :func:`write_batch` (up to batch ``upto``).

    The ``batch_id`` column comes from the folder names; filtering on it prunes
    whole folders. A table nothing was written to yet reads as empty.
    """
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(table)
    except AnalysisException as exc:
        if missing_path(exc):
            return spark.createDataFrame([], schema)
        raise
    if upto is not None:
        df = df.where(F.col("batch_id") <= F.lit(upto))
    return df.select(*schema.fieldNames())


def publish_version(df: DataFrame, location: str, table: str, version: int) -> None:
    """Write ``df`` as version ``version`` of ``table`` and name it in the manifest.

    The manifest row is appended only after the version is fully written, so a
    reader never reaches a version that is still being written.
    """
    base = location.rstrip("/")
    df.write.mode("overwrite").parquet(f"{base}/{table}/v={version}")
    spark = df.sparkSession
    spark.createDataFrame([(table, int(version))], MANIFEST_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(f"{base}/_manifest")


def latest_version(
    spark: SparkSession, location: str, table: str, before: int | None = None
) -> int | None:
    """The newest version of ``table`` named in the manifest (older than ``before``), if any."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{location.rstrip('/')}/_manifest")
    except AnalysisException as exc:
        if missing_path(exc):
            return None
        raise
    named = manifest.where(F.col("table") == F.lit(table))
    if before is not None:
        named = named.where(F.col("version") < F.lit(before))
    row = named.agg(F.max("version")).first()
    return None if row is None or row[0] is None else int(row[0])


def read_version(spark: SparkSession, location: str, table: str, version: int, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{location.rstrip('/')}/{table}/v={version}")


def read_published(
    spark: SparkSession, location: str, table: str, schema: T.StructType
) -> DataFrame:
    """The newest complete version of a published table."""
    version = latest_version(spark, location, table)
    if version is None:
        raise FileNotFoundError(f"table {table!r} has not been published under {location}")
    return spark.read.schema(schema).parquet(f"{location.rstrip('/')}/{table}/v={version}")


def fold_version(
    part: DataFrame,
    location: str,
    table: str,
    batch_id: int,
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Fold one batch's partial rows into the versioned state ``table``.

    Version ``batch_id`` is ``merge`` of the newest version before it and
    ``part``, so a replayed batch rebuilds the same version from the same
    inputs. Returns the new version as written.
    """
    spark = part.sparkSession
    before = latest_version(spark, location, table, before=batch_id)
    rows = part
    if before is not None:
        rows = read_version(spark, location, table, before, part.schema).unionByName(part)
    publish_version(merge(rows), location, table, batch_id)
    return read_version(spark, location, table, batch_id, part.schema)

