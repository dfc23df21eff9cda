"""Forward as-of join to a ticker's first bar after a given date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.frames import materialize
from candlemill.operators.hot_keys import (
    LANES_IN_USE,
    salted_join,
    aggregate_salted,
    with_salt,
)


def with_next_bar(
    events: DataFrame, bars: DataFrame, spread_by: str = "list_id"
) -> DataFrame:
    """Add ``next_date``, ``next_open``, ``next_high`` and ``next_close`` to each event.

    Values come from the ticker's first bar strictly after the event's ``as_of_date``, and are null
    if there is none. ``bars`` must have one row per ticker and date.

    To avoid a range join against all later bars, the distinct event keys are unioned with the
    bars, backward-filled and joined back to the events. That join is salted by ``spread_by``
    to mitigate skew when many events share a ticker and date.
    """
    keys = ["ticker", "as_of_date"]
    events = with_salt(materialize(events), spread_by)
    # Collect the date as a literal so the filter is pushed down to the scan and skips older bars.
    min_date = events.select(F.min("as_of_date")).first()[0]
    fields = (
        F.col(name).alias(f"next_{name}") for name in ("date", "open", "high", "close")
    )
    timeline = (
        bars.filter(F.col("date") > min_date)
        .select(
            "ticker", F.col("date").alias("as_of_date"), F.struct(*fields).alias("_bar")
        )
        .unionByName(aggregate_salted(events, keys, {}), allowMissingColumns=True)
    )

    # Events sort before the bar of the same date, so they never match a same-day bar.
    fill_window = (
        Window.partitionBy("ticker")
        .orderBy(F.desc("as_of_date"), F.asc_nulls_last(LANES_IN_USE))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = timeline.withColumn(
        "_bar", F.last("_bar", ignorenulls=True).over(fill_window)
    )
    joined = salted_join(events, filled.filter(F.isnotnull(LANES_IN_USE)), keys, "left")
    return joined.select("*", "_bar.*").drop("_bar")
