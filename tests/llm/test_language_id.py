import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from freshet.llm.language_id import fit_language_model, identify_languages
from freshet.llm.lattice import Lattice, build_piece_trie
from freshet.llm.queries import LANGUAGE_VOCABULARY
from freshet.llm.vocabularies import resolve_vocabulary_path
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    random_words,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

EXAMPLE_SCHEMA = "lang string, text string"
# Synthetic languages, each with its own alphabet.
ALPHABETS = {"north": "aeiklnst", "south": "aoubdlmr", "east": "аеиклнст"}
PIECE_PROBABILITIES = {
    b"a": 0.2,
    b"b": 0.1,
    b"ab": 0.3,
    b"ba": 0.15,
    b"abab": 0.2,
    b"bbb": 0.05,
}
WORDS = [b"a", b"ab", b"ababab", b"bbbbabba", b"aba"]


def enumerate_segmentations(word):
    prefixes = [piece for piece in PIECE_PROBABILITIES if word.startswith(piece)]
    return (
        [
            [prefix, *rest]
            for prefix in prefixes
            for rest in enumerate_segmentations(word[len(prefix) :])
        ]
        if word
        else [[]]
    )


def test_lattice_marginalizes_over_all_segmentations():
    lattice = Lattice(pa.array(WORDS), build_piece_trie(list(PIECE_PROBABILITIES)))
    weights = np.log(list(PIECE_PROBABILITIES.values()))[lattice.pieces]
    likelihoods, expected_counts = [], Counter()
    for word in WORDS:
        segmentation_probs = [
            (segmentation, math.prod(map(PIECE_PROBABILITIES.get, segmentation)))
            for segmentation in enumerate_segmentations(word)
        ]
        likelihoods.append(sum(prob for _, prob in segmentation_probs))
        for segmentation, prob in segmentation_probs:
            expected_counts.update(
                {
                    piece: segmentation.count(piece) * prob / likelihoods[-1]
                    for piece in segmentation
                }
            )
    assert np.exp(lattice.log_likelihoods(weights)) == pytest.approx(likelihoods)
    assert np.bincount(lattice.pieces, lattice.posteriors(weights)) == pytest.approx(
        [expected_counts[piece] for piece in PIECE_PROBABILITIES]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (lang, random_words(rng, 40, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for _ in range(30)
    ]
    examples_df = create_df_with_conflicting_columns(
        spark,
        EXAMPLE_SCHEMA,
        [*rows, rows[0], (None, "no language"), ("void", None), ("void", "1 2")],
    )
    return fit_language_model(
        examples_df, resolve_vocabulary_path(LANGUAGE_VOCABULARY), texts_per_language=20
    )


def test_classifies_unseen_and_edge_case_texts(spark, model):
    rng = Random(1)
    cases = [
        (random_words(rng, 8, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(20)
    ]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3 …")]
    cases += [("KLINSTE!!", "north"), ("bodu" * 3000, "south"), cases[0]]
    cases += [
        (
            f"{random_words(rng, 5000, ALPHABETS['north'])} {random_words(rng, 20_000, ALPHABETS['south'])}",
            "south",
        )
    ]
    doc_ids = [None, 1, 1, *range(3, len(cases))]
    predictions_df = identify_languages(
        create_df_with_conflicting_columns(
            spark, DOCUMENT_SCHEMA, zip(doc_ids, (text for text, _ in cases))
        ),
        model,
    )
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred"),
        list(zip(doc_ids, (lang for _, lang in cases))),
    )
    assert predictions_df.filter(
        "IF(lang_pred = 'und', score <> 0, NOT score BETWEEN 0.5 AND 1)"
    ).isEmpty()


def test_piece_probabilities_sum_to_one_per_language(model):
    assert model.languages == sorted(ALPHABETS)
    assert np.exp(model.log_probabilities.astype(float)).sum(axis=0) == pytest.approx(
        [1, 1, 1], abs=1e-4
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(
        create_df(spark, EXAMPLE_SCHEMA, []),
        resolve_vocabulary_path(LANGUAGE_VOCABULARY),
    )
    assert_rows_equal(
        identify_languages(
            create_df(spark, DOCUMENT_SCHEMA, [(1, "text")]), empty_model
        ),
        [(1, "und", 0.0)],
    )
    assert (
        identify_languages(create_df(spark, DOCUMENT_SCHEMA, []), model).collect() == []
    )
    assert_rows_equal(
        identify_languages(create_df(spark, DOCUMENT_SCHEMA, [(1, None)]), model),
        [(1, "und", 0.0)],
    )


def test_rejects_model_too_large_to_broadcast(spark):
    examples_df = create_df(spark, EXAMPLE_SCHEMA, [("a", "x"), ("b", "y")])
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(
            examples_df, resolve_vocabulary_path(LANGUAGE_VOCABULARY), max_languages=1
        )
