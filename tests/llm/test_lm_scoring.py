import math
import re
import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from freshet.llm.lm_scoring import _NgramModels, cross_entropy_difference
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    random_words,
    random_sentences,
    create_df_with_conflicting_columns,
)
from tests.support import create_df

random = Random(0)
CLEAN_ROWS = [(doc_id, random_sentences(random, 12)) for doc_id in range(30)]
JUNK_ROWS = [
    (doc_id, random_words(random, 40, "xyz").replace(" ", "!! "))
    for doc_id in range(30, 40)
]
EDGE_CASE_ROWS = [
    (40, None),
    (41, ""),
    (42, " \n"),
    (43, random_sentences(random, 4000)),
    (44, "THE"),
    (None, "the river"),
    CLEAN_ROWS[0],
]
ROWS = CLEAN_ROWS + JUNK_ROWS + EDGE_CASE_ROWS
TARGET = [*range(20), 0, 40, 999, None]


def brute_force(rows, target_ids, order, prior):
    tokens = [re.findall(r"\w+|[^\w\s]+", (text or "").lower()) for _, text in rows]
    vocabulary = {token for doc in tokens for token in doc}
    doc_ngrams = []
    for doc in tokens:
        padded = [None] * order + doc + [None] * max(order - 1, 1)
        doc_ngrams.append(
            [
                tuple(padded[end - order : end])
                for end in range(order + 1, len(padded) + 1)
            ]
        )
    target_mask = [doc_id is not None and doc_id in target_ids for doc_id, _ in rows]

    def compute_cross_entropies(training_mask):
        ngram_counts = Counter(
            ngram[start:]
            for doc, in_training in zip(doc_ngrams, training_mask)
            if in_training
            for ngram in doc
            for start in range(order)
        )
        context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())

        def compute_probability(ngram, in_training):
            lower_order_prob = (
                compute_probability(ngram[1:], in_training)
                if ngram[1:]
                else 1 / (len(vocabulary) + 2)
            )
            return (ngram_counts[ngram] - in_training + prior * lower_order_prob) / (
                context_counts[ngram[:-1]] - in_training + prior
            )

        return [
            -sum(math.log2(compute_probability(ngram, in_training)) for ngram in doc)
            / len(doc)
            for doc, in_training in zip(doc_ngrams, training_mask)
        ]

    doc_stats = zip(
        rows,
        target_mask,
        tokens,
        compute_cross_entropies(target_mask),
        compute_cross_entropies([True] * len(rows)),
    )
    return [
        (
            doc_id,
            in_target,
            len(doc),
            *(
                [target_ce, background_ce, target_ce - background_ce]
                if doc
                else [None] * 3
            ),
        )
        for (doc_id, _), in_target, doc, target_ce, background_ce in doc_stats
    ]


@pytest.mark.parametrize("order, target", [(2, TARGET), (3, TARGET), (1, [])])
def test_scores_match_brute_force(spark, order, target):
    docs_df = create_df_with_conflicting_columns(spark, DOCUMENT_SCHEMA, ROWS)
    target_ids_df = create_df(spark, "doc_id long", zip(target))
    scores = cross_entropy_difference(
        docs_df, target_ids_df, order, prior=5.0, block_tokens=1500
    ).collect()
    expected = brute_force(ROWS, target, order, prior=5.0)
    for actual_row, expected_row in zip(
        *(sorted(rows, key=lambda row: str(row[0])) for rows in (scores, expected)),
        strict=True,
    ):
        assert tuple(actual_row) == pytest.approx(expected_row, abs=1e-5)


def test_large_vocabulary_has_no_token_collisions(spark):
    # Synthetic text: 70,000 words that occur twice, and 1,000 that occur once.
    texts = [
        " ".join(f"w{word_id}" for word_id in range(start, start + 1000))
        for start in range(0, 71_000, 1000)
    ]
    rows = [*CLEAN_ROWS, *enumerate(texts + texts[1:], 100)]
    scores = cross_entropy_difference(
        create_df(spark, DOCUMENT_SCHEMA, rows), spark.range(20).toDF("doc_id")
    ).collect()
    for actual_row, expected_row in zip(
        sorted(scores), brute_force(rows, range(20), order=2, prior=1000.0), strict=True
    ):
        assert tuple(actual_row) == pytest.approx(expected_row, abs=1e-5)


def test_scores_are_independent_of_chunk_boundaries_within_block(spark):
    rng = Random(1)
    rows = [
        *ROWS,
        *((doc_id, random_sentences(rng, 4000)) for doc_id in range(100, 110)),
    ]
    target_ids_df = create_df(spark, "doc_id long", zip([*TARGET, 100]))
    scores = cross_entropy_difference(
        create_df(spark, DOCUMENT_SCHEMA, rows * 2), target_ids_df, order=3
    ).collect()
    expected = brute_force(rows * 2, [*TARGET, 100], order=3, prior=1000.0)
    for actual_row, expected_row in zip(
        *(sorted(rows, key=lambda row: str(row[0])) for rows in (scores, expected)),
        strict=True,
    ):
        assert tuple(actual_row) == pytest.approx(expected_row, abs=1e-5)


def test_counting_and_scoring_full_block_has_bounded_peak_memory():
    # Synthetic text: two million Zipf-distributed words, so a few are very common.
    words = np.random.default_rng(0).zipf(1.3, (4000, 500)) % 50_000
    texts = [" ".join(map(str, row)) for row in words.tolist()]
    block = pa.table(
        {
            "doc_id": range(4000),
            "text": texts,
            "block": [0] * 4000,
            "is_label": [False] * 4000,
        }
    )
    models = _NgramModels(order=2, vocabulary_size=50_000, prior=1000.0, shards=80)
    tracemalloc.start()
    try:
        scores = models.score_block(
            block, models.add_up_shard(models.count_block(block))
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scores["n_tokens"].to_pylist() == [500] * 4000
    assert peak_bytes < 32 * words.size


def test_clean_documents_outside_target_score_better_than_junk(spark):
    scored_df = cross_entropy_difference(
        create_df(spark, DOCUMENT_SCHEMA, CLEAN_ROWS + JUNK_ROWS),
        spark.range(20).toDF("doc_id"),
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert max(scores[doc_id] for doc_id in range(20, 30)) < min(
        scores[doc_id] for doc_id, _ in JUNK_ROWS
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = create_df(spark, DOCUMENT_SCHEMA, [])
    assert cross_entropy_difference(docs_df, docs_df).collect() == []
