"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from fitloom.plans.joins import join_summary
from fitloom.plans.lineage import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``component`` (its smallest reachable id), omitting nodes where the two are equal.

    ``edges`` has two id columns. Self-loops, duplicate edges and edges with a null endpoint are ignored. Neither
    step increases the edge count, and a node's neighbours are only aggregated to their minimum, so no adjacency list
    has to fit in a task. Each iteration is staged in the shared folder.
    """
    endpoints = edges.toDF("a", "b")
    edges = endpoints.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    ).filter("high <> low")
    while True:
        edges = stage_table(edges.distinct())
        inner_nodes = stage_table(_find_inner_nodes(edges))
        if inner_nodes.isEmpty():
            return edges.toDF("id", "component")
        edges = _small_star(_large_star(edges, inner_nodes))


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a smaller neighbour and a degree above 1. A graph with none is a forest of stars."""
    symmetric_edges = edges.toDF("node", "other").union(edges.select("low", "high"))
    neighbour_stats = symmetric_edges.groupBy("node").agg(
        F.min("other").alias("least"), count("*").alias("degree")
    )
    return neighbour_stats.filter("least < node and degree > 1")


def _large_star(edges: DataFrame, inner_nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = join_summary(
        edges, inner_nodes.withColumnRenamed("node", "low"), ["low"], "degree", "left"
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"), count("*").alias("degree"))
        .filter("degree > 1")
    )
    joined = join_summary(edges, min_neighbours, ["high"], "degree", "left")
    high = when(col("least") < col("low"), col("low")).otherwise(col("high"))
    return joined.select(high.alias("high"), coalesce("least", "low").alias("low"))
