"""Tests that materializing a DataFrame cleans up its shuffle files."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from candlemill.llm.storing import SHUFFLE_CLEANUP_CONF, materialize_and_release


def list_shuffle_files(spark) -> set[Path]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]
    return {
        file for local_dir in local_dirs for file in local_dir.rglob("shuffle_*.data")
    }


def test_materialize_removes_only_its_own_shuffle_files(spark):
    counts_df = spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count()
    expected = sorted(counts_df.collect())
    files_before = list_shuffle_files(spark)
    materialized_df = materialize_and_release(counts_df)

    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert set() < list_shuffle_files(spark) <= files_before
    assert sorted(materialized_df.collect()) == sorted(counts_df.collect()) == expected
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
