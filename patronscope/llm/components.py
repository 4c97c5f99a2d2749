"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronscope.llm.frames import store
from patronscope.operators.joins import skew_join


def connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` (its smallest node) of each ``node`` in a two-column edge list.

    Each step moves one end of every edge to a smaller node, so the edge count never grows and the
    graph converges to stars in O(log² n) steps. Each step is materialized to truncate the lineage.
    """
    links = links.select(F.greatest(*links.columns), F.least(*links.columns)).toDF(
        "high", "low"
    )
    links = links.filter("high > low")
    steps = cycle((_large_star, _small_star))
    while True:
        links = store(links.distinct())
        nodes = store(_aggregate_neighbours(links))
        if nodes.filter("lowest < node AND n_rows > 1").isEmpty():
            return nodes.select("node", F.col("lowest").alias("component"))
        links = next(steps)(links, nodes).toDF("high", "low")


def _aggregate_neighbours(links: DataFrame) -> DataFrame:
    """Return each node's degree and the minimum (``lowest``) of itself and its neighbours."""
    return (
        links.select(F.explode(F.array("high", "low")).alias("node"), "low")
        .groupBy("node")
        .agg(F.min("low").alias("lowest"), F.count("*").alias("n_rows"))
    )


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    return _join_min_neighbour(links, nodes, of="low", other="high").select(
        "high", "lowest"
    )


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    child = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _join_min_neighbour(links, nodes, of="high", other="low").select(
        child, "lowest"
    )


def _join_min_neighbour(
    links: DataFrame, nodes: DataFrame, of: str, other: str
) -> DataFrame:
    keyed_links = links.withColumn("node", F.col(of))
    return skew_join(
        keyed_links, nodes, nodes.select("node", "n_rows"), spread_by=other
    )
