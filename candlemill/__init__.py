"""Daily price-bar analytics on Spark: a medallion lake, indicators, a classifier and backtests."""

from candlemill.session import build_session
from candlemill.settings import Settings
from candlemill.sources.lake import Lake

__all__ = ["Lake", "Settings", "build_session"]
