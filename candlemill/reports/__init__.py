"""Reports and dashboard datasets over published features, scores, picks and metrics.

Window functions here run only after aggregation, over a watchlist's dates or a day's few picks.
"""
