"""Stored intermediate rows."""

from __future__ import annotations

import time

from shelfmark.tables import DROP_SHUFFLES, saved


def shuffle_files(spark) -> int:
    return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").count("shuffle_")


def test_shuffled_rows_are_dropped_once_saved(spark):
    before, setting = shuffle_files(spark), spark.conf.get(DROP_SHUFFLES, None)
    rows, end = saved(spark.range(1000).selectExpr("id % 700 as k").groupBy("k").count(), "counts"), time.time() + 20
    while (left := shuffle_files(spark)) > before and time.time() < end:
        time.sleep(0.5)
    assert left <= before and spark.conf.get(DROP_SHUFFLES, None) == setting
    assert rows.count() == 700
