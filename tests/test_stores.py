"""Stored tables: partition replacement and match-sheet upserts in any order."""

from __future__ import annotations

import glob
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from crease.operators.common import distinct_rows
from crease.plans import stores
from crease.sources.match_sheets import current_sheets
from tests.conftest import assert_same_rows, rows_of, sf_dir


def test_store_replaces_only_partitions_in_the_input(spark, scratch):
    d = spark.read.parquet(os.path.join(sf_dir("odd"), "deliveries.parquet"))
    location = os.path.join(scratch, "store")
    stores.write_delivery_store(d, location)
    key = d.where(F.col("year").isNotNull()).select("competition", "year").first()
    in_part = (F.col("competition") == key[0]) & (F.col("year") == key[1])
    # The new input holds only that partition's rows, once, with runs doubled.
    update = d.where(in_part).limit(3).withColumn("runs_total", F.col("runs_total") * 2)
    written = rows_of(stores.write_delivery_store(update, location))
    assert written == [(key[0], key[1], 3)]
    stored = stores.read_delivery_store(spark, location, d)
    assert_same_rows(rows_of(stored.where(in_part)), rows_of(update))
    others = ~F.coalesce(in_part, F.lit(False))
    assert_same_rows(rows_of(stored.where(others)), rows_of(d.where(others)))


def test_upsert_keeps_the_newest_revision_in_any_order(spark, scratch):
    mi = spark.read.parquet(os.path.join(sf_dir("odd"), "match_info.parquet"))
    expected = rows_of(current_sheets(mi))
    marked = mi.withColumn(
        "_newest", F.col("revision") == F.max("revision").over(Window.partitionBy("match_id"))
    )
    late_first = marked.where("_newest").drop("_newest")
    older = marked.where("NOT _newest").drop("_newest")
    location = os.path.join(scratch, "current")
    stores.upsert_match_sheets(spark, location, late_first)
    final = stores.upsert_match_sheets(spark, location, older)
    assert_same_rows(rows_of(final), expected)
    # The other order, and the whole table again, end in the same table.
    other = os.path.join(scratch, "current-2")
    stores.upsert_match_sheets(spark, other, older)
    stores.upsert_match_sheets(spark, other, late_first)
    assert_same_rows(rows_of(stores.upsert_match_sheets(spark, other, mi)), expected)


def test_small_partitions_are_single_files(spark, scratch):
    d = spark.read.parquet(f"{sf_dir('sf0.001')}/deliveries.parquet").repartition(16)
    partitions = stores.write_delivery_store(d, f"{scratch}/store").count()
    assert len(glob.glob(f"{scratch}/store/*/*/*.parquet")) == partitions


def test_only_repeated_rows_move_when_repeats_are_dropped(spark):
    columns = "id", "CASE WHEN id % 2 = 0 THEN array('a', NULL) END AS names", "nullif(id % 3, 0) AS b"
    single = spark.range(1000, numPartitions=2).selectExpr(*columns)
    rows = single.union(single.where("id < 3")).union(single.where("id < 2"))
    found = rows_of(distinct_rows(rows))
    assert found[:997] == rows_of(single.where("id >= 3"))
    assert_same_rows(found, rows_of(single))
