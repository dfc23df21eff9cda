"""Distributed connected components, computed without collecting the graph to the driver.

Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Neither increases the edge count, and high-degree nodes are salted to avoid skew.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.hot_keys import with_group_aggregates
from candlemill.sources.files import materialize_to_temp_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``node`` and ``other``. Edge direction and duplicates are ignored.
    """
    ends = F.greatest("node", "other").alias("node"), F.least("node", "other").alias(
        "other"
    )
    edges = materialize_to_temp_dir(
        edges.filter(F.col("node") != F.col("other")).select(*ends).distinct()
    )
    steps = cycle([_small_star, _large_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        new_edges = (
            next(steps)(edges)
            .groupBy("node", "other")
            .agg(F.max("moved").alias("moved"))
        )
        new_edges = materialize_to_temp_dir(new_edges)
        unchanged_steps = (
            0 if new_edges.filter("moved").count() else unchanged_steps + 1
        )
        edges = new_edges.drop("moved")
    return edges.withColumnRenamed("other", "root")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], ["other"], {"least": F.min("other")})


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    is_relinked = F.col("other") != F.col("least")
    return _with_min_neighbour(edges).select(
        F.when(is_relinked, F.col("other")).otherwise(F.col("node")).alias("node"),
        F.col("least").alias("other"),
        is_relinked.alias("moved"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest among the node and its neighbours."""
    reversed_edges = edges.select(
        F.col("other").alias("node"), F.col("node").alias("other")
    )
    return (
        _with_min_neighbour(edges.unionByName(reversed_edges))
        .filter(F.col("other") > F.col("node"))
        .select(
            F.col("other").alias("node"),
            F.least("node", "least").alias("other"),
            (F.col("least") < F.col("node")).alias("moved"),
        )
    )
