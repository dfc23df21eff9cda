"""Universe selection: screen company profiles for common stocks in target sectors and exchanges.

The profiles table grows with the market, so it never gets a broadcast hint; Spark broadcasts it
automatically when it is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.numeric import parse_number
from candlemill.functions.symbols import is_common_name, is_common_symbol
from candlemill.operators.bars import current_in_runs, first_run_since
from candlemill.operators.versions import latest, latest_run_date_subquery, thinned
from candlemill.schemas import COMPANY_COLUMNS
from candlemill.settings import DEFAULTS, UniverseSettings

SCREENING_CHECKS = ("quote_type", "instrument", "sector", "exchange")


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest profile for each ticker."""
    return latest(profiles, ["ticker"], ["profile_id"])


def get_latest_profiles_per_snapshot(profiles: DataFrame) -> DataFrame:
    """Return the latest profile for each ticker within each snapshot ``dt``."""
    return latest(profiles, ["dt", "ticker"], ["profile_id"])


def get_profiles_for_runs(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the latest profile, with a numeric market cap, per ``dt`` and ticker in ``prices``."""
    return (
        prices.select("dt", "ticker")
        .distinct()
        .join(get_latest_profiles(profiles.drop("dt")), "ticker")
        .withColumn("market_cap", parse_number("market_cap"))
    )


def get_profiles_as_of_runs(
    raw_bars: DataFrame, profiles: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return point-in-time profiles for the tickers that have prices as of each run date ``dt``."""
    first_priced = raw_bars.groupBy("ticker").agg(F.min("dt").alias("_priced"))
    available = profiles.withColumn("dt", first_run_since("dt", run_dates)).filter(
        F.isnotnull("dt")
    )
    versions = thinned(available, "ticker", ["dt", "ticker"], ["profile_id"]).join(
        first_priced, "ticker"
    )
    as_of_profiles = current_in_runs(versions, ["ticker"], "profile_id", run_dates)
    return as_of_profiles.filter(F.col("dt") >= F.col("_priced")).drop("_priced")


def screen_profiles(
    profiles: DataFrame, rules: UniverseSettings = DEFAULTS.universe
) -> DataFrame:
    """Add a ``<check>_ok`` flag per screening check, and ``in_universe``. Flags are never null.

    A null exchange passes, since the profile lookup often omits it; an unknown type or sector fails.
    """
    in_target = F.col("sector").isin(*rules.sectors) | F.col("industry").isin(
        *rules.industries
    )
    flags = {
        "quote_type_ok": F.coalesce(
            F.col("quote_type").isin(*rules.quote_types), F.lit(False)
        ),
        "instrument_ok": is_common_symbol("ticker", rules)
        & is_common_name("name", rules),
        "sector_ok": F.coalesce(in_target, F.lit(False)),
        "exchange_ok": F.isnull("exchange") | F.col("exchange").isin(*rules.exchanges),
    }
    return profiles.withColumns(flags).withColumn("in_universe", F.least(*flags))


def members(
    profiles: DataFrame, rules: UniverseSettings = DEFAULTS.universe
) -> DataFrame:
    """Return the profiles that pass every screening check."""
    return (
        screen_profiles(profiles, rules).filter("in_universe").select(profiles.columns)
    )


def compute_screening_funnel(
    snapshots: DataFrame, rules: UniverseSettings = DEFAULTS.universe
) -> DataFrame:
    """Count the tickers remaining after each successive check, per snapshot, in one aggregation."""
    conditions = accumulate(
        (F.col(f"{check}_ok") for check in SCREENING_CHECKS), and_, initial=F.lit(True)
    )
    remaining = [F.count_if(condition) for condition in conditions]
    steps = (
        F.struct(
            F.lit(index).alias("step_no"),
            F.lit(step).alias("step"),
            remaining[index].alias("remaining"),
            (remaining[max(index - 1, 0)] - remaining[index]).alias("removed"),
        )
        for index, step in enumerate(("all", *SCREENING_CHECKS))
    )
    totals = (
        screen_profiles(snapshots, rules)
        .groupBy("dt")
        .agg(F.array(*steps).alias("steps"))
    )
    return totals.select("dt", F.inline("steps"))


def sector_counts(universe: DataFrame) -> DataFrame:
    """Count tickers per snapshot and sector, excluding null sectors."""
    with_sector = universe.filter(F.isnotnull("sector"))
    return with_sector.groupBy("dt", "sector").agg(F.count("*").alias("tickers"))


def detect_membership_changes(
    profiles: DataFrame, rules: UniverseSettings = DEFAULTS.universe
) -> DataFrame:
    """Find tickers that 'entered' or 'left' the universe, or 'moved' sector, between snapshots."""
    # There is only one row per snapshot date, so the unpartitioned window and broadcasts stay small.
    date_pairs = F.broadcast(
        profiles.select("dt")
        .distinct()
        .withColumn("previous_dt", F.lag("dt").over(Window.orderBy("dt")))
        .dropna()
    )
    universe = members(get_latest_profiles_per_snapshot(profiles), rules)
    universe = universe.select("dt", "ticker", "sector", F.lit(True))
    current = universe.toDF("dt", "ticker", "new_sector", "is_member").join(
        date_pairs, "dt"
    )
    previous = universe.toDF("previous_dt", "ticker", "old_sector", "was_member")
    change = (
        F.when(F.isnull("was_member"), "entered")
        .when(F.isnull("is_member"), "left")
        .when(~F.equal_null("old_sector", "new_sector"), "moved")
    )
    return (
        current.join(
            previous.join(date_pairs, "previous_dt"),
            ["dt", "ticker", "previous_dt"],
            "full",
        )
        .select(
            "dt",
            "ticker",
            "previous_dt",
            change.alias("change"),
            "old_sector",
            "new_sector",
        )
        .filter(F.isnotnull("change"))
    )


def join_bars_to_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Filter bars to the universe and add company columns. An empty universe keeps all bars."""
    if not universe.isEmpty():
        bars = bars.join(universe, "ticker", "left_semi")
    return bars.join(universe.select("ticker", *COMPANY_COLUMNS), "ticker", "left")


def find_tickers_without_profile(raw_bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return priced tickers missing from the latest snapshot, with their last profile date."""
    price_stats = raw_bars.groupBy("ticker").agg(
        F.count_distinct("date").alias("bars"), F.max("date").alias("last_date")
    )
    profile_dates = profiles.groupBy("ticker").agg(F.max("dt").alias("last_profile_dt"))
    is_stale = F.isnull("last_profile_dt") | (
        F.col("last_profile_dt") < latest_run_date_subquery(profiles)
    )
    return price_stats.join(profile_dates, "ticker", "left").filter(is_stale)
