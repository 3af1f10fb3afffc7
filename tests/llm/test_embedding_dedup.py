import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from freshet.llm.embedding_dedup import Hyperplanes, find_near_duplicate_vectors
from tests.llm.support import (
    VECTOR_SCHEMA,
    reference_connected_components,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((40, 16))
    # Clusters with cosine similarities on both sides of the threshold (one oversized, to create skew),
    # exact duplicates, and a chain of neighbouring vectors along the unit circle.
    valid_vectors = [
        centroids[max(0, cluster)] + 0.22 * rng.standard_normal(16)
        for cluster in rng.integers(-25, 40, 350)
    ]
    valid_vectors += [centroids[1]] * 40 + [
        centroids[2] * 1e30,
        centroids[2] * 1e-30,
        -centroids[2],
    ]
    valid_vectors += [
        np.array([math.cos(step * 0.3), math.sin(step * 0.3)]) for step in range(12)
    ]
    valid_vectors = dict(
        zip(
            rng.permutation(len(valid_vectors)).tolist(),
            (np.float32(vector).tolist() for vector in valid_vectors),
        )
    )
    invalid_vectors = dict(
        enumerate(
            [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2,
            start=1000,
        )
    )
    rows = [
        *valid_vectors.items(),
        *invalid_vectors.items(),
        (0, valid_vectors[0]),
        (1, None),
        (None, valid_vectors[0]),
    ]

    unit_vectors = {
        vec_id: np.divide(vector, math.hypot(*vector))
        for vec_id, vector in valid_vectors.items()
    }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(unit_vectors.items(), 2)
        if len(x) == len(y) and x @ y >= 0.95
    ]
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    component_ids = reference_connected_components(
        valid_vectors | invalid_vectors, edges
    )
    result_df = find_near_duplicate_vectors(
        create_df_with_conflicting_columns(spark, VECTOR_SCHEMA, rows), part_size=32
    )
    assert_rows_equal(
        result_df,
        [
            (
                vec_id,
                degrees[vec_id],
                component_ids[vec_id],
                vec_id == component_ids[vec_id],
            )
            for vec_id in component_ids
        ],
    )


@pytest.mark.parametrize("vectors", [0, 10**5, 10**10])
def test_lsh_sizing_bounds_miss_rate_and_bucket_size(vectors):
    planes = Hyperplanes.sized_for(
        vectors, threshold=0.95, miss_rate=1e-5, bucket_size=256, seed=0
    )
    assert (1 - (1 - math.acos(0.95) / math.pi) ** planes.bits) ** planes.tables <= 1e-5
    assert vectors / 2**planes.bits <= 256


def test_lsh_keys_are_independent_of_batching():
    planes = Hyperplanes(tables=5, bits=30)
    vectors = np.random.default_rng(1).uniform(-1, 1, (50, 300))
    batch_keys = np.array(list(planes.keys(vectors)))
    assert batch_keys.shape == (5, 50) and len(np.unique(batch_keys)) == batch_keys.size
    assert (
        np.hstack([list(planes.keys(vector[None])) for vector in vectors]) == batch_keys
    ).all()


@pytest.mark.parametrize("bits", [6, 26])
def test_signatures_encode_leading_keys_and_separate_near_from_far_pairs(bits):
    planes = Hyperplanes(tables=50, bits=bits)
    rng = np.random.default_rng(2)
    base, orthogonal = np.linalg.qr(rng.standard_normal((2000, 64, 2))).Q.transpose(
        2, 0, 1
    )
    at_threshold = 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal
    keys = [
        np.column_stack(list(planes.keys(vectors)))
        for vectors in (base, at_threshold, orthogonal)
    ]
    base_signatures, near_signatures, far_signatures = map(planes.sign, keys)
    assert (
        np.column_stack(list(planes.signed_keys(base_signatures)))
        == keys[0][:, : planes.signed_tables]
    ).all()
    near_hamming, far_hamming = (
        np.bitwise_count(base_signatures ^ other).sum(axis=1)
        for other in (near_signatures, far_signatures)
    )
    assert near_hamming.max() <= planes.most_differing(0.95, 1e-6) < far_hamming.min()


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_df(spark, VECTOR_SCHEMA, [])).collect() == []
    )
