import re
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, expr

from freshet.llm.arrays import slice_batches
from freshet.llm.components import connected_components
from freshet.llm.ordering import add_running_total
from freshet.llm.tokens import (
    WORD_BYTE_CLASSES,
    WORD_AND_PUNCTUATION_BYTE_CLASSES,
    hash_tokens,
)
from tests.llm.support import reference_connected_components
from tests.support import assert_rows_equal, create_df

TEXTS = st.lists(st.none() | st.text("aAbÉé\0.! \n\t\x1f\xa0", max_size=40), max_size=8)


@pytest.mark.parametrize(
    "classes, pattern",
    [
        (WORD_BYTE_CLASSES, r"[^ \n\t]+"),
        (WORD_AND_PUNCTUATION_BYTE_CLASSES, r"[.!]+|[^.! \n\t]+"),
    ],
)
@given(TEXTS)
@settings(deadline=None, database=None)
def test_token_hashes_are_equal_iff_tokens_are_equal(classes, pattern, texts):
    hashes, offsets = hash_tokens(
        pa.array(["skipped", *texts], pa.string())[1:], classes, fold_case=True
    )
    tokens = [re.findall(pattern, (text or "").replace("A", "a")) for text in texts]
    assert offsets.tolist() == list(accumulate(map(len, tokens), initial=0))
    flat_tokens = sum(tokens, [])
    assert (
        len(set(flat_tokens)) == len(set(hashes)) == len(set(zip(flat_tokens, hashes)))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_slice_batches_preserves_all_rows(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    assert [
        text
        for batch_slice in slice_batches([batch], "text", 16)
        for text in batch_slice["text"].to_pylist()
    ] == texts


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    chain = rng.sample(range(-20, 40), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(300, 700)), (7, 7)]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)] * 2
    expected = reference_connected_components(
        {node_id for edge in edges for node_id in edge}, edges
    )
    components_df = connected_components(
        create_df(spark, "x long, y long", [*edges, (None, 3), (None, None)])
    )
    assert_rows_equal(
        components_df,
        [
            (node_id, component_id)
            for node_id, component_id in expected.items()
            if node_id != component_id
        ],
    )


def test_running_total_accumulates_across_ranges_of_skewed_group(spark):
    rows = [
        (row_id, ["hot", "hot", None, f"rare-{row_id % 7}"][row_id % 4])
        for row_id in range(400)
    ]
    df = create_df(spark, "id long, name string", rows)
    totals_df = add_running_total(
        df, "total", col("id"), [desc("id")], expr("-id DIV 30"), by=["name"]
    )
    assert_rows_equal(
        totals_df,
        [
            (row_id, name, sum(i for i, n in rows if n == name and i >= row_id))
            for row_id, name in rows
        ],
    )
