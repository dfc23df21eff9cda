"""Materialization for steps whose shuffle files are too large to leave on disk."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame

from candlemill.frames import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared directory, then have Spark delete its shuffle files.

    The files would otherwise remain until garbage collection, alongside those of later steps.
    The materialized result no longer depends on them, even if an executor is lost.
    """
    conf = df.sparkSession.conf
    # A DataFrame captures this setting when it is defined, so it need not stay set during the job.
    with _CONF_LOCK:
        previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            df_with_cleanup = df.select("*")
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(df_with_cleanup)
