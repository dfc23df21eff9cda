"""Streaming job that processes quote service responses on arrival instead of once a day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.plans.daily import rebuild_runs
from candlemill.sources.datasets import FEATURES, RESPONSES
from candlemill.sources.tables import read_table
from candlemill.streaming.job import StreamJob


class DownloadRuns(StreamJob):
    """Builds the bronze, silver and gold layers for only the run dates with new responses.

    A late response can change which response is used for a ticker, so responses are stored and each
    affected run date is fully rebuilt, including its universe. A run with no bars, features or
    picks is logged and does not stop the stream, since more responses may still arrive.
    """

    name = "download_runs"
    feeds = ("quote_responses",)

    def apply(self, batch_df: DataFrame) -> None:
        run_dates = self.lake.append_unseen(RESPONSES, batch_df, "response_id")
        responses = self.lake.read(RESPONSES, run_dates)
        profiles = read_table(self.lake.spark, self.tables, "ticker_profiles")
        rebuild_runs(self.lake, responses, profiles, run_dates, self.settings)

    def result(self) -> DataFrame:
        """Return the features for all run dates. Picks and metrics are in the lake's gold layer."""
        return self.lake.read(FEATURES)
