"""Streaming jobs that consume the metrics, scores and picks published by each run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.frames import materialize
from candlemill.operators.history import (
    LIST_DAY_KEY,
    LIST_DAY_TICKER_KEY,
    with_as_of_date,
    filter_finite_scores,
)
from candlemill.operators.indicators import label_next_bar
from candlemill.operators.next_bar import with_next_bar
from candlemill.operators.picks import select_picks
from candlemill.plans.running import run_concurrently
from candlemill.schemas import DATE, DOUBLE, FLAG, LONG, TEXT, schema
from candlemill.settings import DEFAULTS, Settings
from candlemill.sources.lake import Lake
from candlemill.streaming.job import StreamJob

# A pick has no outcome if its ticker does not trade within a week.
DAYS_PER_WEEK = 7

LIVE_PICKS = schema(
    list_id=LONG,
    as_of_date=DATE,
    ticker=TEXT,
    sector=TEXT,
    predicted_probability=DOUBLE,
    rank=LONG,
)
_PICK_FIELDS = {"pick_id": LONG, "list_id": LONG, "ticker": TEXT, "as_of_date": DATE}
TRACKED_PICKS = schema(**_PICK_FIELDS)
OUTCOMES = schema(**_PICK_FIELDS, bar_date=DATE, next_move=DOUBLE, hit=FLAG)
_LIST_DATE_KEYS = ("as_of_date", "list_id")


class MetricsUpsert(StreamJob):
    """Upserts overlapping backtest metrics from all runs, keeping one row per list and test day."""

    name = "metrics_upsert"
    feeds = ("metric_history",)

    def __init__(self, lake: Lake, tables: str, settings: Settings = DEFAULTS) -> None:
        super().__init__(lake, tables, settings)
        self.metrics = self.table(
            "metrics", schemas.METRIC_HISTORY, LIST_DAY_KEY, *_LIST_DATE_KEYS
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.metrics.upsert(batch_df, ["dt", "metric_id"])

    def result(self) -> DataFrame:
        return self.metrics.read()


class LivePicks(StreamJob):
    """Updates the picks for each list and day as tickers are scored and rescored.

    All current scores are stored, since a retracted score can restore any displaced ticker.
    """

    name = "live_picks"
    feeds = ("score_history",)

    def __init__(self, lake: Lake, tables: str, settings: Settings = DEFAULTS) -> None:
        super().__init__(lake, tables, settings)
        self.scores = self.table(
            "scores", schemas.SCORE_HISTORY, LIST_DAY_TICKER_KEY, *_LIST_DATE_KEYS
        )
        self.picks = self.table(
            "picks", LIVE_PICKS, LIST_DAY_TICKER_KEY, *_LIST_DATE_KEYS
        )

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        return with_as_of_date(*feeds)

    def apply(self, batch_df: DataFrame) -> None:
        self.scores.upsert(batch_df, ["dt", "score_id"])
        batch_dates = [
            row.as_of_date for row in batch_df.select("as_of_date").distinct().collect()
        ]
        scores = filter_finite_scores(self.scores.read(near=batch_df))
        scores = scores.filter(F.col("as_of_date").isin(batch_dates))
        # Join after selecting picks, when even the largest list is down to a few rows.
        changed_keys = batch_df.select(*LIST_DAY_KEY).distinct()
        picks = select_picks(scores, LIST_DAY_KEY, self.settings.picks).join(
            changed_keys, list(LIST_DAY_KEY)
        )
        self.picks.replace(changed_keys, picks)

    def result(self) -> DataFrame:
        return self.picks.read()


class PickOutcomes(StreamJob):
    """Joins each published pick to its ticker's next bar, regardless of arrival order.

    An outcome is updated when an earlier or corrected bar arrives, which a stream-stream join
    cannot do. Instead, both feeds are stored and the picks a micro-batch can affect are rejoined.
    """

    name = "pick_outcomes"
    feeds = ("pick_history", "price_bars")

    def __init__(self, lake: Lake, tables: str, settings: Settings = DEFAULTS) -> None:
        super().__init__(lake, tables, settings)
        self.store = self.bar_store()
        self.picks = self.table(
            "picks", TRACKED_PICKS, ["pick_id"], "as_of_date", "ticker"
        )
        self.outcomes = self.table(
            "outcomes", OUTCOMES, ["pick_id"], "as_of_date", "ticker"
        )

    def prepare(self, *feeds: DataFrame) -> DataFrame:
        picks, bars = feeds
        top_picks = with_as_of_date(picks).filter(
            F.col("rank") <= self.settings.picks.top_k
        )
        combined_df = top_picks.select(TRACKED_PICKS.names).unionByName(
            bars, allowMissingColumns=True
        )
        return combined_df.withColumn(
            "week", F.trunc(F.coalesce("as_of_date", "date"), "week")
        )

    def apply(self, batch_df: DataFrame) -> None:
        summary = materialize(self._summary(batch_df))
        picks = summary.filter(F.isnotnull("pick_id"))
        bars = batch_df.filter(F.isnotnull("bar_id"))
        run_concurrently(
            self.lake.spark,
            lambda: self.store.load(
                bars, outline=summary.filter(F.col("row_count") > 0)
            ),
            lambda: self.picks.upsert(picks, ["as_of_date"]),
        )
        ticker_weeks = summary.select("ticker", "week")
        # A three-week range covers the picks and their next bars, and spans at most two months.
        boundary_dates = F.explode(
            F.array(
                F.date_sub("week", DAYS_PER_WEEK),
                F.date_add("week", 2 * DAYS_PER_WEEK - 1),
            )
        )
        scope = self.store.locate(ticker_weeks.withColumn("date", boundary_dates))
        affected_picks = self._affected(self.picks.read(scope), ticker_weeks.distinct())
        outcomes = materialize(self._match(affected_picks, self.store.bars(scope)))
        self.outcomes.replace(
            outcomes.select("pick_id", "ticker", "as_of_date"), outcomes
        )

    def result(self) -> DataFrame:
        return self.outcomes.read()

    @staticmethod
    def _summary(batch_df: DataFrame) -> DataFrame:
        """Return the distinct picks, plus the bar count and date range per ticker and week.

        Weeks are split at month boundaries, as the ``outline`` of ``BarStore.load`` requires.
        """
        return (
            batch_df.groupBy(
                *TRACKED_PICKS.names, "week", F.trunc("date", "month").alias("month")
            )
            .agg(
                F.count("bar_id").alias("row_count"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
            )
            .drop("month")
        )

    @staticmethod
    def _affected(picks: DataFrame, ticker_weeks: DataFrame) -> DataFrame:
        """Return the picks for each given ticker and week, including the preceding week."""
        ticker_weeks = ticker_weeks.withColumn(
            "week", F.explode(F.array("week", F.date_sub("week", DAYS_PER_WEEK)))
        )
        picks_with_week = picks.withColumn("week", F.trunc("as_of_date", "week"))
        return picks_with_week.join(ticker_weeks, ticker_weeks.columns, "left_semi")

    def _match(self, picks: DataFrame, bars: DataFrame) -> DataFrame:
        matched_df = with_next_bar(picks, bars, spread_by="pick_id")
        return (
            label_next_bar(matched_df, self.settings.features)
            .filter(F.datediff("next_date", "as_of_date") <= DAYS_PER_WEEK)
            .withColumns({"bar_date": F.col("next_date"), "hit": F.col("target") == 1})
            .select(OUTCOMES.names)
        )
