"""Traversal of parent-child hierarchies of any depth, tolerating cycles and dangling references.

Traversal uses pointer jumping: in each iteration a node appends the path of the ancestor it has
reached, so the distance covered doubles and depth d needs about log2(d) iterations. Each iteration
is materialized to the shared folder, and only incomplete paths enter the next. Leaves, which are
most nodes, are excluded from the iterations and joined to their parents at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freshet.operators.columns import union_all
from freshet.operators.keys import lookup_join
from freshet.workspace import materialize

_HAS_NEXT_NODE = "next_id IS NOT NULL"


def traverse_to_root(
    nodes: DataFrame, path_of: str | None = None, weight: str | None = None
) -> DataFrame:
    """Follow ``parent_id`` from every node to its root. Node ``id`` values must be unique.

    ``state`` is ``rooted`` if the path ends at a node without a parent, ``orphan`` if it ends at one
    whose parent is missing, and ``loop`` if it enters a cycle. For acyclic paths, ``top_id`` is the last
    node and ``depth`` the number of edges. With ``path_of``, ``full_path`` concatenates that column from
    the root down. With ``weight``, ``subtree_weight`` sums that column over the node and its descendants.
    """
    initial_paths = nodes.selectExpr(
        "id",
        "parent_id AS next_id",
        "'rooted' AS state",
        "id AS top_id",
        "0 AS depth",
        f"string({path_of or 'NULL'}) AS full_path",
        f"bigint({weight or 'NULL'}) AS subtree_weight",
    )
    parent_paths, partial_weights = _walk_parents(
        initial_paths, is_weighted=bool(weight)
    )
    paths = _extend_walks(
        (
            _accumulate_weights(initial_paths, partial_weights)
            if weight
            else initial_paths
        ),
        parent_paths,
        "left",
    )
    output_columns = [
        "top_id",
        "depth",
        *(["full_path"] if path_of else []),
        *(["subtree_weight"] if weight else []),
    ]
    return paths.selectExpr(
        "id",
        f"IF({_HAS_NEXT_NODE}, 'loop', state) AS state",
        *[f"IF({_HAS_NEXT_NODE}, NULL, {name}) AS {name}" for name in output_columns],
    )


def _walk_parents(
    initial_paths: DataFrame, is_weighted: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the resolved path of every parent node, and partial sums of its descendants' weights."""
    child_weights = (
        initial_paths.filter(_HAS_NEXT_NODE)
        .groupBy(expr("next_id AS id"))
        .agg(expr("sum(subtree_weight) AS subtree_weight"))
    )
    # A missing parent becomes a terminal node that adds no depth, name or id to a path.
    parents = child_weights.join(
        initial_paths.drop("subtree_weight"), "id", "left"
    ).fillna({"state": "orphan", "depth": -1})
    paths = materialize(parents)
    completed_paths = []
    partial_weights = [paths.select("id", "subtree_weight")]
    previous_count = None
    active_count = paths.filter(_HAS_NEXT_NODE).count()
    # Every iteration completes a tree's shallowest active path; if none completes, only cycles remain.
    while active_count and active_count != previous_count:
        active_paths = paths.filter(_HAS_NEXT_NODE)
        known_paths = union_all([*completed_paths, paths])
        completed_paths.append(paths.filter(f"NOT {_HAS_NEXT_NODE}"))
        partial_weights.append(
            active_paths.selectExpr("next_id AS id", "subtree_weight")
        )
        paths = materialize(
            _extend_walks(
                (
                    _accumulate_weights(active_paths, partial_weights[-1])
                    if is_weighted
                    else active_paths
                ),
                known_paths,
                "inner",
            )
        )
        previous_count = active_count
        active_count = paths.filter(_HAS_NEXT_NODE).count()
    return union_all([*completed_paths, paths]), union_all(partial_weights)


def _extend_walks(
    active_paths: DataFrame, known_paths: DataFrame, how: str
) -> DataFrame:
    """Extend each path with the known path of its ``next_id`` node."""
    ancestor_paths = known_paths.selectExpr(
        "id AS next_id", "struct(next_id, state, top_id, depth, full_path) AS ahead"
    )
    return lookup_join(active_paths, ancestor_paths, ["next_id"], how).selectExpr(
        "id",
        "ahead.next_id",
        "coalesce(ahead.state, state) AS state",
        "coalesce(ahead.top_id, top_id) AS top_id",
        "depth + coalesce(ahead.depth + 1, 0) AS depth",
        "coalesce(ahead.full_path || '/', '') || full_path AS full_path",
        "subtree_weight",
    )


def _accumulate_weights(paths: DataFrame, partial_weights: DataFrame) -> DataFrame:
    """Add the partial weights propagated from descendants to each node's ``subtree_weight``."""
    descendant_weights = partial_weights.groupBy("id").agg(
        expr("sum(subtree_weight) AS _received")
    )
    total_weight = expr("subtree_weight + coalesce(_received, 0)")
    return (
        paths.join(descendant_weights, "id", "left")
        .withColumn("subtree_weight", total_weight)
        .drop("_received")
    )


def find_ancestors(nodes: DataFrame, start_nodes: DataFrame | None = None) -> DataFrame:
    """Return the transitive closure as (``id``, ``ancestor_id``) pairs for ``start_nodes``, by default all nodes.

    Every node is its own ancestor, and nodes in a cycle are ancestors of each other, once per pair. The row
    count is the number of start nodes times their mean depth, so prefer ``traverse_to_root`` if a sum is enough.
    """
    closure = (nodes if start_nodes is None else start_nodes).selectExpr(
        "id", "id AS ancestor_id"
    )
    edges = nodes.selectExpr("id AS ancestor_id", "parent_id AS beyond").dropna()

    def follow_edges(pairs: DataFrame) -> DataFrame:
        return lookup_join(
            pairs.toDF("id", "ancestor_id"), edges, ["ancestor_id"], "inner"
        ).select("id", "beyond")

    while not (
        new_pairs := materialize(follow_edges(closure).subtract(closure))
    ).isEmpty():
        closure, edges = closure.union(new_pairs), materialize(
            follow_edges(edges).toDF(*edges.columns)
        )
    return closure
