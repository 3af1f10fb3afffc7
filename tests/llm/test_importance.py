import math
from random import Random

import pytest

from freshet.llm.importance import (
    gumbel_top_k,
    compute_importance_weights,
    sample_by_id,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    random_words,
    random_sentences,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

random = Random(0)
CLEAN_TEXTS = [random_sentences(random, random.randint(1, 40)) for _ in range(120)]
# Deliberately low-quality texts: all caps, table fragments and repeated words.
JUNK_TEXTS = [
    random_sentences(random, 10).upper().replace(" ", "!! ") for _ in range(8)
]
JUNK_TEXTS += [random_words(random, 50).replace(" ", " | ") for _ in range(8)] + [
    f"{random_words(random, 1)} " * 50 for _ in range(8)
]


def test_drops_junk_and_keeps_clean_text_inside_and_outside_target(spark):
    rows = list(
        enumerate([*CLEAN_TEXTS, *JUNK_TEXTS, None, "", random_sentences(random, 3000)])
    )
    docs_df = create_df_with_conflicting_columns(
        spark, DOCUMENT_SCHEMA, [*rows, rows[0], (None, CLEAN_TEXTS[0])]
    )
    selection_df = gumbel_top_k(
        compute_importance_weights(docs_df, docs_df.filter("doc_id < 50"))
    )
    assert_rows_equal(
        selection_df.select("doc_id", "kept"),
        [(None, True), *((doc_id, text not in JUNK_TEXTS) for doc_id, text in rows)],
    )
    assert_rows_equal(selection_df.select("rank"), list(zip(range(1, len(rows) + 2))))


def test_drops_short_junk_and_keeps_short_clean_text(spark):
    # Short synthetic junk: a table fragment and all-caps text.
    short_junk = ["zq | xv |", "OLD!! US"]
    rows = list(enumerate([*CLEAN_TEXTS, *JUNK_TEXTS, *short_junk, "the old river"]))
    docs_df = create_df(spark, DOCUMENT_SCHEMA, rows)
    selection_df = gumbel_top_k(
        compute_importance_weights(docs_df, docs_df.filter("doc_id < 50"))
    )
    assert_rows_equal(
        selection_df.select("doc_id", "kept"),
        [(doc_id, text not in JUNK_TEXTS + short_junk) for doc_id, text in rows],
    )


def test_short_junk_does_not_displace_long_text_with_lower_weight(spark):
    rows = [(1, 7, -12.0), (2, 500, -27.0), (3, 0, 0.0), (4, 64, -13.0)]
    selection_df = gumbel_top_k(
        create_df(spark, "doc_id long, n_tokens long, log_weight double", rows)
    )
    assert_rows_equal(
        selection_df.filter("kept").select("doc_id", "n_tokens", "log_weight"), rows[1:]
    )


def test_importance_weight_is_likelihood_ratio(spark):
    docs_df = create_df(
        spark, DOCUMENT_SCHEMA, [(1, "good text"), (2, "bad text"), (3, None)]
    )
    weights_df = compute_importance_weights(
        docs_df, docs_df.filter("doc_id = 1"), smoothing=1.0
    )
    # The features of "text" are equally frequent in both models. All others have an expected target count of 0.5.
    assert_rows_equal(
        weights_df,
        [(1, 2, 2 * math.log(2 / 1.5)), (2, 2, 2 * math.log(1 / 1.5)), (3, 0, 0.0)],
    )
    assert_rows_equal(
        compute_importance_weights(docs_df, docs_df.filter("false")).select(
            "log_weight"
        ),
        [(0.0,)] * 3,
    )


def test_samples_documents_in_proportion_to_weight(spark):
    weights_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "1 AS n_tokens", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    sampled_df = gumbel_top_k(weights_df, k=1000).filter("kept")
    assert sampled_df.count() == 1000
    assert sampled_df.filter("log_weight > 0").count() == pytest.approx(750, abs=45)


def test_target_sample_respects_limit(spark):
    docs_df = spark.range(500).toDF("doc_id")
    assert [
        sample_by_id(docs_df, docs_df.filter("doc_id < 300"), limit).count()
        for limit in (40, 1000)
    ] == [40, 300]


def test_empty_input_returns_no_rows(spark):
    docs_df = create_df(spark, DOCUMENT_SCHEMA, [])
    assert gumbel_top_k(compute_importance_weights(docs_df, docs_df)).collect() == []
