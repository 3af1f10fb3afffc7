from random import Random

import pytest

from freshet.operators.hierarchy import find_ancestors, traverse_to_root
from tests.support import assert_rows_equal, create_df


def random_parent_map(seed):
    rng = Random(seed)
    return {
        node: rng.choice([None, -1, *rng.choices(range(150), k=30)])
        for node in range(150)
    }


PARENT_MAPS = {
    "tangle": random_parent_map(0),
    "long chain": {node: node - 1 if node else None for node in range(140)},
    "orphan chains": {
        node: node - 1 for node in range(40) if node not in (0, 2, 5, 10, 19, 36)
    },
    "loops with tails": {
        0: 0,
        1: 0,
        **{node: node + 1 for node in range(2, 30)},
        30: 17,
    },
    "no links": {1: None},
}


def walk_ancestors(parents, node):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, "rooted" if node is None else "loop" if node in path else "orphan"


@pytest.mark.parametrize("shape", PARENT_MAPS)
def test_traverse_to_root_matches_naive_traversal(spark, shape):
    traversals = {
        node: walk_ancestors(PARENT_MAPS[shape], node) for node in PARENT_MAPS[shape]
    }
    expected = []
    for node, (path, state) in traversals.items():
        subtree_weight = sum(
            other for other, (ancestors, _) in traversals.items() if node in ancestors
        )
        result = (
            path[-1],
            len(path) - 1,
            "/".join(map(str, reversed(path))),
            subtree_weight,
        )
        expected.append((node, state, *([None] * 4 if state == "loop" else result)))
    nodes_df = create_df(spark, "id int, parent_id int", PARENT_MAPS[shape].items())
    assert_rows_equal(traverse_to_root(nodes_df, path_of="id", weight="id"), expected)


@pytest.mark.parametrize("shape", PARENT_MAPS)
def test_find_ancestors_returns_each_ancestor_once(spark, shape):
    parents = PARENT_MAPS[shape]
    nodes_df = create_df(spark, "id int, parent_id int", parents.items())
    ancestors_df = find_ancestors(nodes_df).join(
        nodes_df.selectExpr("id AS ancestor_id"), "ancestor_id", "semi"
    )
    assert_rows_equal(
        ancestors_df,
        [
            (ancestor, node)
            for node in parents
            for ancestor in walk_ancestors(parents, node)[0]
        ],
    )
