"""Silver-layer transformations: features for the universe's tickers, for one or many runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from candlemill.functions.dates import in_lookback
from candlemill.functions.numeric import nullify_non_finite
from candlemill.operators.bars import BAR_KEY
from candlemill.operators.indicators import (
    filter_usable_rows,
    with_features,
    with_history_length,
)
from candlemill.operators.versions import (
    latest_within_partitions,
    collect_run_dates,
    thinned,
)
from candlemill.schemas import COMPANY_COLUMNS, OHLCV
from candlemill.settings import DEFAULTS, Settings

RUN_TICKER_KEY = ("dt", "ticker")
# Number of hash buckets for universe tickers, which bounds the broadcast size.
MEMBER_SLOTS = 1 << 22


def bars_of_run(
    versions: DataFrame,
    run_date: date,
    settings: Settings = DEFAULTS,
    version: str = "bar_id",
) -> DataFrame:
    """Return the latest version, as of ``run_date``, of each bar in the lookback window.

    ``dt`` is set to the run date. Downstream windows and joins reuse the partitioning by ticker.
    """
    is_recent = in_lookback("date", run_date, settings.download.lookback_days)
    available = versions.filter(is_recent & (F.col("dt") <= run_date))
    available = thinned(
        available.select(*BAR_KEY, version, *OHLCV), "ticker", BAR_KEY, [version]
    )
    bars = latest_within_partitions(
        available.repartition("ticker"), BAR_KEY, [version]
    ).drop(version)
    return nullify_non_finite(bars, *OHLCV).withColumn("dt", F.lit(run_date))


def filter_bars_by_run_universe(
    versions: DataFrame,
    to_bars: Callable[[DataFrame], DataFrame],
    universe: DataFrame,
    run_dates: Sequence[date],
) -> DataFrame:
    """Filter each run's bars to its universe. A run with an empty universe keeps all its bars.

    ``to_bars`` converts ingested versions into the bars for each ``dt``. If every run has a
    universe, a ticker-hash prefilter drops nearly all other tickers first to avoid shuffling them.
    """
    if unfiltered_dates := sorted(set(run_dates) - set(collect_run_dates(universe))):
        members = (
            universe.select(*RUN_TICKER_KEY)
            .distinct()
            .withColumn("_member", F.lit(True))
        )
        bars = _join_preserving_ticker_partitioning(to_bars(versions), members, "left")
        return bars.filter(F.col("_member") | F.col("dt").isin(unfiltered_dates)).drop(
            "_member"
        )
    bucket = F.pmod(F.hash("ticker"), F.lit(MEMBER_SLOTS))
    member_buckets = F.broadcast(universe.select(bucket.alias("_slot")).distinct())
    candidates = versions.join(member_buckets, bucket == F.col("_slot"), "left_semi")
    return _join_preserving_ticker_partitioning(
        to_bars(candidates), universe, "left_semi"
    )


def build_silver_features(
    bars: DataFrame,
    universe: DataFrame,
    settings: Settings = DEFAULTS,
    observation: Observation | None = None,
) -> DataFrame:
    """Return the usable bars of each run and ticker with indicators, label and company columns.

    If given, ``observation`` records the ``tickers`` and ``too_short`` counts during execution.
    """
    features = with_features(bars, settings.features, RUN_TICKER_KEY)
    if observation:
        features = features.observe(observation, *_ticker_count_aggregates(settings))
    # An imported universe may contain duplicate tickers.
    companies = universe.groupBy(*RUN_TICKER_KEY).agg(
        F.max(F.struct(*COMPANY_COLUMNS)).alias("company")
    )
    companies = companies.select(*RUN_TICKER_KEY, "company.*")
    return _join_preserving_ticker_partitioning(
        filter_usable_rows(features, settings.features), companies, "left"
    )


def compute_ticker_counts(bars: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the counts observed by :func:`build_silver_features` as a standalone query."""
    return with_history_length(bars, RUN_TICKER_KEY).select(
        _ticker_count_aggregates(settings)
    )


def _join_preserving_ticker_partitioning(
    bars: DataFrame, members: DataFrame, how: str
) -> DataFrame:
    """Join on run date and ticker without shuffling or sorting bars partitioned by ticker.

    Run dates are compared with ``datediff``, since equality would make ``dt`` a shuffle key.
    """
    members = members.withColumnsRenamed({"dt": "_dt", "ticker": "_ticker"}).hint(
        "shuffle_hash"
    )
    join_condition = (F.col("ticker") == F.col("_ticker")) & (
        F.datediff("dt", "_dt") == 0
    )
    return bars.join(members, join_condition, how).drop("_dt", "_ticker")


def _ticker_count_aggregates(settings: Settings) -> list[Column]:
    history_length = F.when(F.col("bar_no") == 1, F.col("bars"))
    too_short = history_length < settings.features.min_bars
    return [
        F.count(history_length).alias("tickers"),
        F.count_if(too_short).alias("too_short"),
    ]
