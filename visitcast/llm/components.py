"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

No step builds adjacency lists: each needs only a node's minimum neighbour, which is aggregated before the shuffle and
joined back. The edge count never grows, and each step's result is materialised in the shared scratch directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from visitcast.llm.documents import materialize
from visitcast.operators.lookup import join_lookups, build_lookup


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node, given an edge list of two integer columns.

    A component's smallest node has no row of its own. Edges are deduplicated; self-loops and edges with a null
    endpoint are ignored.
    """
    oriented_df = raw_edges_df.select(
        greatest(*raw_edges_df.columns).alias("high"),
        least(*raw_edges_df.columns).alias("low"),
    )
    edges_df = materialize(oriented_df.filter("high > low").distinct())
    while True:
        parents_df = materialize(_find_parents(edges_df))
        # The graph has converged to a star forest once every node with a smaller neighbour has degree 1.
        if parents_df.filter("degree > 1").isEmpty():
            return edges_df.toDF("node", "component")
        edges_df = materialize(_small_star(_large_star(edges_df, parents_df)))


def _find_parents(edges_df: DataFrame) -> DataFrame:
    """Return the ``parent`` (minimum neighbour) and ``degree`` of each node that has a smaller neighbour."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, low, low, NULL) AS (node, smaller)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.min("smaller").alias("parent"), count("*").alias("degree"))
        .dropna()
    )


def _large_star(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including itself."""
    joined_df = join_lookups(
        edges_df, build_lookup(parents_df.selectExpr("node AS low", "parent"), "low")
    )
    return joined_df.selectExpr("high", "coalesce(parent, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = edges_df.join(
        edges_df.groupBy("high").agg(F.min("low").alias("least")), "high"
    )
    return joined_df.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()
