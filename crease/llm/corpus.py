"""Input tables and shared intermediate storage of the corpus operators."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import crease
from crease.sources.tables import read_table

#: Size of the batches in which rows travel to Python and back. Spark's default takes ten
#: thousand rows at a time, which is much memory for long texts.
BATCH_BYTES = 4 << 20

#: Makes Spark delete the files of a query's shuffles when the query ends, not at some later time.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Characters that separate words, as a regular expression.
SPACES = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return read_table(spark, data_dir, "documents")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw web pages: ``page_id``, ``url``, ``html``."""
    return read_table(spark, data_dir, "pages")


def _shared(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one only where none is set."""
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="corpus-"))
    return (named or context.getCheckpointDir()).rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept where every executor can read it again.

    What its shuffles wrote is deleted then, so that a job of many steps needs no more
    disk than its largest step.
    """
    _shared(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, None)
    conf.set(CLEANUP, "true")
    try:
        # The setting holds for data frames made under it.
        return df.select("*").checkpoint(eager=True)
    finally:
        conf.unset(CLEANUP) if before is None else conf.set(CLEANUP, before)


def broadcast_if_small(df: DataFrame, rows: int = 10_000) -> DataFrame:
    """``df`` computed once; marked for a broadcast join only if it has few rows."""
    df = saved(df)
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the shared storage for one run of an operator."""
    return f"{_shared(spark)}/{name}-{uuid.uuid4().hex}"


@cache
def _ship_package(application: str) -> None:
    """Send this package to the executors of an application, which import it from there."""
    package = Path(crease.__file__).parent
    to = Path(tempfile.mkdtemp(prefix="package-")) / package.name
    archive = shutil.make_archive(str(to), "zip", package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(archive)


def _return_memory() -> None:
    """Give freed memory back to the system, where the C library can: workers wait for their next task with it."""
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``mapInArrow`` for functions that use modules of this package.

    Bounds the size of Arrow batches for the session.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    _ship_package(df.sparkSession.sparkContext.applicationId)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _return_memory()

    return df.mapInArrow(run, schema)
