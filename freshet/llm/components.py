"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from freshet.operators.keys import lookup_join
from freshet.workspace import materialize, temporary_steps


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` (the component's minimum id) for every node except that minimum.

    ``edge_list`` has two id columns. Edge direction, duplicates, self-loops and nulls are ignored.
    Each step is a per-node minimum and a join, so adjacency lists are never collected, and even
    a path graph of n nodes converges in about 2 * log2(n) steps.
    """
    with temporary_steps(edge_list.sparkSession) as keep_result:
        edges = (
            edge_list.toDF("a", "b")
            .filter("a <> b")
            .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        )
        for step in cycle([_large_star, _small_star]):
            edges = materialize(edges)
            nodes = materialize(_find_min_neighbours(edges))
            unsettled = nodes.filter("NOT settled").select("id", "least")
            if unsettled.isEmpty():
                return keep_result(nodes.selectExpr("id", "least AS component_id"))
            edges = step(edges, unsettled)


def add_component_ids(df: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Add the ``component_id`` of each row's ``key``, defaulting to the key itself if it isn't in ``components``."""
    joined_df = lookup_join(df, components.withColumnRenamed("id", key), [key])
    return joined_df.withColumn("component_id", coalesce("component_id", key))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return nodes with a smaller neighbour: ``least`` is the minimum one, and ``settled`` means it is the only neighbour."""
    neighbours_by_node = edges.selectExpr(
        "stack(2, high, low, low, high) AS (id, neighbour)"
    ).groupBy("id")
    nodes = neighbours_by_node.agg(
        F.min("neighbour").alias("least"),
        expr("min(neighbour) = max(neighbour) AS settled"),
    )
    return nodes.filter("least < id")


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return lookup_join(edges, unsettled.toDF("low", "least"), ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    other_edges = lookup_join(edges, unsettled.toDF("high", "least"), ["high"]).filter(
        "low IS DISTINCT FROM least"
    )
    return other_edges.selectExpr(
        "IF(least IS NULL, high, low) AS high", "coalesce(least, low) AS low"
    ).union(unsettled)
