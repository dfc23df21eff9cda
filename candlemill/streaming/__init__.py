"""Structured Streaming jobs that keep results up to date between daily runs."""

from candlemill.streaming.bars import (
    BronzeLanding,
    BarQualityMonitor,
    LatestIndicators,
    SilverRefresh,
)
from candlemill.streaming.downloads import DownloadRuns
from candlemill.streaming.results import LivePicks, MetricsUpsert, PickOutcomes

STREAM_JOBS = {
    job.name: job
    for job in (
        DownloadRuns,
        BronzeLanding,
        BarQualityMonitor,
        SilverRefresh,
        LatestIndicators,
        MetricsUpsert,
        LivePicks,
        PickOutcomes,
    )
}
