import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from freshet.llm.top_k import quantize, find_top_inner_products
from tests.llm.support import VECTOR_SCHEMA, create_df_with_conflicting_columns
from tests.support import assert_rows_equal, create_df

random = np.random.default_rng(0)
CENTRES = random.standard_normal((12, 8))
VECTOR_DISTRIBUTIONS = {
    "spread lengths": random.standard_normal((400, 8))
    * np.exp(random.standard_normal((400, 1))),
    "tight clusters": [
        centre / np.linalg.norm(centre) + 0.03 * random.standard_normal(8)
        for centre in CENTRES.repeat(30, axis=0)
    ],
    "ties and zeros": [
        *random.integers(-1, 2, (200, 3)),
        *[[1, 1, 1]] * 100,
        [],
        [1],
        [0, 0, 0, 2],
    ],
    "beyond doubles": [[2**22, step / 256] for step in range(-10, 10)],
    "fewer than k": [[1, 0], [-1, 0], [-2, 0]],
}


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_top_k_matches_brute_force(spark, shape):
    valid_vectors = {
        vec_id: np.float32(vector).tolist()
        for vec_id, vector in enumerate(VECTOR_DISTRIBUTIONS[shape])
    }
    invalid_rows = enumerate(
        [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]], start=1000
    )
    vectors_df = quantize(
        create_df_with_conflicting_columns(
            spark,
            VECTOR_SCHEMA,
            [
                *valid_vectors.items(),
                *invalid_rows,
                (0, valid_vectors[0]),
                (None, valid_vectors[0]),
            ],
        ),
        256,
    )

    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    expected = []
    for query_id in list(quantized)[::2]:
        scores = sorted(
            (
                -sum(x * y for x, y in zip(quantized[query_id], quantized[vec_id])),
                vec_id,
            )
            for vec_id in quantized
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:5], start=1)
        ]
    assert_rows_equal(
        find_top_inner_products(
            vectors_df.filter("vec_id % 2 = 0"), vectors_df, 5, 100, block_size=80
        ),
        expected,
    )


def test_raises_on_potential_score_overflow(spark):
    vectors_df = quantize(
        create_df(spark, VECTOR_SCHEMA, [(0, [1e30]), (1, [1.0])]), 256
    )
    with pytest.raises(PySparkException, match="vector 0 may not fit"):
        find_top_inner_products(vectors_df, vectors_df, 1)


def test_empty_input_returns_no_rows(spark):
    vectors_df = quantize(create_df(spark, VECTOR_SCHEMA, []), 256)
    assert find_top_inner_products(vectors_df, vectors_df, 5).collect() == []
