import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from freshet.llm.minhash import MinHash, find_near_duplicate_documents
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    reference_connected_components,
    random_words,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df


def shingles(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows):
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and 4 * len(x & y) >= 3 * len(x | y)
    ]
    component_ids = reference_connected_components(
        [doc_id for doc_id, _ in shingle_sets], edges
    )
    return [
        (
            doc_id,
            max(len(x) for other_id, x in shingle_sets if other_id == doc_id),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in component_ids
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = random_words(rng, 1)
    return " ".join(words)


def test_near_duplicates_match_brute_force(spark):
    rng = Random(0)
    base_text, template, long_text, threshold_text = (
        random_words(rng, num_words) for num_words in (120, 100, 60_000, 12)
    )
    texts = [
        apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(80)
    ] + [base_text.upper()] * 30
    # Near-duplicate pairs that share LSH buckets with many texts just below the similarity threshold.
    texts += [
        f"{template} {body} {suffix}"
        for body in (random_words(rng, 20) for _ in range(25))
        for suffix in "xy"
    ]
    # Jaccard similarity at and just below the threshold: 6 of 8 shingles, and 8 of 11.
    texts += [
        threshold_text,
        " ".join(threshold_text.split()[:10]),
        f"{threshold_text} a b c",
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        None,
        None,
        "",
        " \t\n",
        "a b",
        "A\tB ",
        "a b a",
        "É",
        "é",
        "a\xa0b",
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [
        rows[0],
        (None, base_text),
        (600, "one text"),
        (600, "and another under that id"),
        (601, "one text"),
    ]
    assert_rows_equal(
        find_near_duplicate_documents(
            create_df_with_conflicting_columns(spark, DOCUMENT_SCHEMA, rows),
            part_size=8,
        ),
        brute_force(rows),
    )


def test_finds_near_duplicates_when_first_document_in_only_bucket_is_dissimilar(spark):
    minhash, rng = MinHash(bands=1, rows=1), Random(1)
    template = random_words(rng, 300)
    shared_body = random_words(rng, 60)
    rows = [
        (0, f"{template} {random_words(rng, 60)}"),
        (1, f"{template} {shared_body} x"),
        (2, f"{template} {shared_body} y"),
    ]
    (sketches,) = minhash.sketch(
        [pa.record_batch(list(map(pa.array, zip(*rows))), ["id", "text"])]
    )
    assert len(sketches["signature"].unique()) == 1
    components_df = find_near_duplicate_documents(
        create_df(spark, DOCUMENT_SCHEMA, rows), minhash
    )
    assert_rows_equal(
        components_df.select("doc_id", "component_id"), [(0, 0), (1, 1), (2, 1)]
    )


def test_signature_matches_have_binomial_mean_and_variance():
    minhash, rng = MinHash(), Random(2)
    texts = [
        " ".join(words[:length])
        for words in (random_words(rng, 84).split() for _ in range(1000))
        for length in (84, 64)
    ]
    sketches = pa.Table.from_batches(
        minhash.sketch([pa.record_batch({"id": range(2000), "text": texts})])
    )
    signatures = np.frombuffer(
        b"".join(sketches["signature"].to_pylist()), np.uint16
    ).reshape(1000, 2, -1)
    match_counts = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(0.75 * minhash.hashes, rel=0.01)
    assert match_counts.var() == pytest.approx(0.75 * 0.25 * minhash.hashes, rel=0.15)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_documents(create_df(spark, DOCUMENT_SCHEMA, [])).collect()
        == []
    )
