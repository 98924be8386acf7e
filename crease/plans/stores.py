"""Jobs that maintain stored tables: the cleaned and partitioned delivery tables
and the current-matches table.

Each writes with Spark's own writers and reads its result back, so what a job
returns is what a later reader will see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans.quality import dedupe_deliveries
from crease.sources.match_sheets import current_sheets
from crease.sources.snapshots import Snapshots

STORE_PARTITIONS = ("competition", "year")


def write_clean_deliveries(d: DataFrame, location: str) -> DataFrame:
    """Write the distinct delivery rows to ``location`` and read them back."""
    dedupe_deliveries(d).write.mode("errorifexists").parquet(location)
    return d.sparkSession.read.schema(d.schema).parquet(location)


def write_delivery_store(
    d: DataFrame, location: str, max_records_per_file: int = 5_000_000
) -> DataFrame:
    """Write every delivery row to a table partitioned by competition and year.

    Dynamic partition overwrite replaces exactly the (competition, year)
    folders present in ``d`` and leaves every other folder as it was; a NULL
    year is stored in Spark's default partition and reads back as NULL. Rows are
    rebalanced by the partition columns first: a small partition becomes one file,
    and a large one is split between tasks.

    Returns one row per partition written with the number of rows stored in
    it, counted by reading the table back.
    """
    (
        d.hint("rebalance", *STORE_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*STORE_PARTITIONS)
        .parquet(location)
    )
    stored = read_delivery_store(d.sparkSession, location, d)
    touched = d.select(*STORE_PARTITIONS).distinct()
    counts = stored.groupBy(*STORE_PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))
    on = [counts[c].eqNullSafe(touched[c]) for c in STORE_PARTITIONS]
    return counts.join(touched, on, "left_semi")


def read_delivery_store(spark: SparkSession, location: str, like: DataFrame) -> DataFrame:
    """The partitioned delivery table, typed and ordered like ``like``."""
    return spark.read.schema(like.schema).parquet(location).select(*like.columns)


def merge_sheets(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-matches table after merging one batch of match sheets.

    For every match the sheet with the highest revision wins, whether it was
    stored before or arrives in ``batch``, so an old revision that arrives late
    never replaces a newer one, and merging batches in any order and any sizes
    ends with the same table.
    """
    merged = batch if current is None else current.unionByName(batch.select(*current.columns))
    return current_sheets(merged)


def upsert_match_sheets(spark: SparkSession, location: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the current-matches table at ``location``.

    The merged table is written as a new complete version, so readers see the
    old table or the new one, never a mix. Returns the new current table.
    """
    return merge_into_store(Snapshots(spark, location), batch)


def merge_into_store(store: Snapshots, batch: DataFrame) -> DataFrame:
    """Merge match sheets into the table ``current_matches`` of a store; returns it."""
    before = store.latest()
    current = store.read("current_matches", batch.schema, before) if before.tables else None
    after = store.add(before, {}, {"current_matches": store.write(merge_sheets(current, batch), "current_matches")})
    return store.read("current_matches", batch.schema, after)


# Reference SQL: the cleaned table is the distinct rows of the input.
DISTINCT_DELIVERIES_SQL = """
SELECT DISTINCT * FROM deliveries
"""

# Reference SQL: rows per (competition, year) partition after one write.
STORE_PARTITION_ROWS_SQL = """
SELECT competition, year, count(*) AS rows
FROM deliveries
GROUP BY competition, year
"""
