from collections import Counter
from itertools import accumulate
from random import Random

import pytest

from freshet.llm.mixing import mix_documents, plan_mix, assign_round_robin_weights
from tests.llm.support import random_words, create_df_with_conflicting_columns
from tests.support import assert_rows_equal, create_df

SCHEMA = "doc_id long, source string, text string"
WEIGHT_SCHEMA = "source string, weight double"
random = Random(0)
# 6,000 words in total. The source weights are 1, 2, 3, 1, 2, in this order.
SOURCE_SIZES = {"B": 4200, "a": 1000, "b": 100, "é": 0, None: 700}
SOURCE_WORD_COUNTS = [
    (source, word_count)
    for source, size in SOURCE_SIZES.items()
    for word_count in [2, 5, 13] * (size // 20)
]
ROWS = [
    (doc_id, source, random_words(random, word_count))
    for doc_id, (source, word_count) in enumerate(SOURCE_WORD_COUNTS)
]
ROWS += [(1000, "é", None), (1001, "é", ""), (1002, "a", " \t\n")]
# "b" is exhausted at 300 words, then the null source at 2,100. "B" and "a" split the remaining 3,600.
TARGETS = {"B": 1200, "a": 2400, "b": 300, "é": 0, None: 2100}


@pytest.fixture(scope="module")
def docs(spark):
    return create_df_with_conflicting_columns(spark, SCHEMA, ROWS)


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, assign_round_robin_weights(docs, (1, 2, 3)))


def test_redistributes_shortfall_of_small_sources(plan):
    sources_df = plan.select("source", "source_size", "target").distinct()
    assert_rows_equal(
        sources_df,
        [(source, size, TARGETS[source]) for source, size in SOURCE_SIZES.items()],
    )
    assert_rows_equal(
        plan.select("doc_id", "size"),
        [(doc_id, len((text or "").split())) for doc_id, _, text in ROWS],
    )


def test_every_stream_prefix_matches_target_proportions(plan):
    stream = sorted(
        (position, row.size, row.source)
        for row in plan.collect()
        for position in row.positions
    )
    *starts, total = accumulate((size for _, size, _ in stream), initial=0)
    assert [position for position, *_ in stream] == starts and 6000 - 13 < total <= 6000
    word_counts = Counter()
    for _, size, source in stream:
        word_counts[source] += size
        assert all(
            abs(word_counts[name] - target * word_counts.total() / 6000) <= 2 * 13
            for name, target in TARGETS.items()
        )


def test_documents_repeat_only_after_source_is_exhausted(plan):
    copy_counts_df = (
        plan.filter("size > 0").selectExpr("source", "taken DIV size").distinct()
    )
    assert_rows_equal(
        copy_counts_df, [("B", 0), ("B", 1), ("a", 2), ("a", 3), ("b", 3), (None, 3)]
    )


def test_mix_returns_rows_in_planned_order(docs, plan):
    stream = sorted(
        (position, row.doc_id) for row in plan.collect() for position in row.positions
    )
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert mix_documents(docs, plan).collect() == [
        rows_by_id[doc_id] for _, doc_id in stream
    ]


def test_plan_is_independent_of_row_order(spark, plan):
    weights_df = create_df(spark, WEIGHT_SCHEMA, zip(SOURCE_SIZES, [1, 2, 3, 1, 2]))
    assert_rows_equal(plan_mix(create_df(spark, SCHEMA, ROWS[::-1]), weights_df), plan)


def test_handles_duplicate_rows_null_ids_and_unweighted_sources(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "x\xa0y"),
        (2, "unlisted", "x"),
        (3, "zero", "x"),
    ]
    docs = create_df(spark, SCHEMA, rows)
    plan = plan_mix(
        docs,
        create_df(spark, WEIGHT_SCHEMA, [("a", 1), ("zero", 0)]),
        budget=100,
        max_epochs=2,
    )
    assert_rows_equal(mix_documents(docs, plan), rows[:3] * 2)


def test_empty_input_returns_empty_mix(spark):
    docs = create_df(spark, SCHEMA, [])
    assert (
        mix_documents(
            docs, plan_mix(docs, assign_round_robin_weights(docs, (1, 2, 3)))
        ).collect()
        == []
    )
