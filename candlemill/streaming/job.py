"""Base class for all streaming jobs.

Arbitrarily late data is accepted, so watermarks cannot bound streaming state. Jobs therefore keep
their state in Parquet tables rather than in the executors' state stores. Every micro-batch is
applied idempotently, which turns Spark's at-least-once replay after a restart into exactly-once
results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlemill.settings import DEFAULTS, Settings
from candlemill.sources.bar_store import BarStore
from candlemill.sources.keyed_table import KeyedTable, SegmentLayout
from candlemill.sources.lake import Lake
from candlemill.sources.tables import TABLE_SCHEMAS

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A job that streams from Parquet directories and keeps a stored result up to date.

    ``feeds`` names the input tables to read from the ``tables`` directory. The job's own tables
    and checkpoint are stored under ``streams/<name>`` in the lake.
    """

    name: ClassVar[str]
    feeds: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"
    # Spark keeps one state store per shuffle partition, so jobs with little state need only a few.
    state_partitions: ClassVar[int | None] = None

    def __init__(self, lake: Lake, tables: str, settings: Settings = DEFAULTS) -> None:
        self.lake = lake
        self.tables = tables
        self.settings = settings
        self.home = f"{lake.root}/streams/{self.name}"

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Return the single stream whose micro-batches are passed to :meth:`apply`."""
        (feed,) = feeds
        return feed

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch into the stored result. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of the micro-batches applied so far."""

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        If ``every`` is a trigger interval such as '5 minutes', the job keeps running. If omitted,
        the job processes all new files and then stops, which suits scheduled runs.
        """
        # By default, Spark skips files more than a week older than the newest file.
        options = {"maxFileAge": "36500d"}
        if files_per_batch:
            options["maxFilesPerTrigger"] = str(files_per_batch)
        session = _get_session_with_shuffle_partitions(
            self.lake.spark, self.state_partitions
        )
        feeds = (
            session.readStream.load(
                f"{self.tables}/{table}.parquet",
                "parquet",
                TABLE_SCHEMAS[table],
                **options,
            )
            for table in self.feeds
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*feeds)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.home}/progress")
            .trigger(**trigger)
            .foreachBatch(lambda batch_df, _batch_id: self.apply(batch_df))
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Process all new input and block until the query terminates."""
        self.start(files_per_batch=files_per_batch).awaitTermination()

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        month_of: str | None = None,
        hash_of: str | None = None,
        series: str | None = None,
    ) -> KeyedTable:
        """Return a keyed table stored under this job's directory."""
        stream_settings = self.settings.streams
        path = f"{self.home}/{name}"
        layout = SegmentLayout(
            month_of, hash_of, stream_settings.buckets if hash_of else 1
        )
        return KeyedTable(
            self.lake.spark,
            path,
            schema,
            keys,
            layout,
            stream_settings.remove_superseded,
            series,
        )

    def bar_store(self) -> BarStore:
        """Return this job's table of current bars."""
        stream_settings = self.settings.streams
        path = f"{self.home}/bars"
        return BarStore(
            self.lake.spark,
            path,
            stream_settings.buckets,
            stream_settings.remove_superseded,
        )


def _get_session_with_shuffle_partitions(
    spark: SparkSession, num_partitions: int | None
) -> SparkSession:
    """Apply any shuffle partition override in a new session so other queries are unaffected."""
    if num_partitions is None:
        return spark
    session = spark.newSession()
    conf_overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in (
        conf_overrides | {SHUFFLE_PARTITIONS_KEY: num_partitions}
    ).items():
        session.conf.set(name, value)
    return session
