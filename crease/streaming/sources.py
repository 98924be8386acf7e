"""Streaming sources: landing folders of Parquet files read as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table as a stream, be it a folder of part files or a single file."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.getFileStatus(place).isDirectory():
        return file_stream(spark, path)
    return file_stream(spark, place.getParent().toString(), place.getName())


def file_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` (names matching ``pattern``) as a stream.

    The schema is taken once from the files already there, which reads only
    their footers. Files are taken oldest first; ``files_per_batch`` bounds the
    size of a micro-batch so a backlog is worked off in steps.
    """
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", pattern)
        .option("latestFirst", "false")
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)
