"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The iteration count grows with the logarithm of the longest path, the edge count never increases, and
a node's neighbours are only aggregated, never collected into a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from orderflow.operators.joins import lookup_join
from orderflow.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each ``node`` with its ``root``, the minimum node in its component.

    Roots themselves are omitted from the output.
    """
    edges = materialize(
        pairs.where("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_edges = lookup_join(edges, min_neighbours, ["high"]).selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )
