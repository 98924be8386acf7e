import os
import time

from crease.llm.corpus import CLEANUP, saved


def shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for top in manager.localDirsString() for _, _, names in os.walk(top) for f in names if f.startswith("shuffle_")}


def test_shuffle_files_go_once_a_table_is_saved(spark):
    before, setting = shuffle_files(spark), spark.conf.get(CLEANUP, None)
    counts = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    kept = saved(counts)
    until = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(CLEANUP, None) == setting
    # Both the saved table and the one it came from can still be read.
    assert sorted(kept.collect()) == sorted(counts.collect()) == [(k, 143 if k < 6 else 142) for k in range(7)]
