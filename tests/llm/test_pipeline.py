from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from freshet.sources.tables import read_table
from freshet.workspace import materialize
from tests.llm.support import random_sentences
from tests.support import create_arrow_table, assert_rows_equal

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, removed_lines string"
random = Random(0)
CLEAN_TEXTS = {doc_id: random_sentences(random, 30) for doc_id in range(40)}
# IDs of deliberately low-quality, duplicated and edge-case documents.
JUNK, COPY, QUOTING, NEAR_COPY, EMPTY, MISSING = range(100, 106)
TEXTS = CLEAN_TEXTS | {
    JUNK: "BUY!! NOW!! " * 150,
    COPY: CLEAN_TEXTS[0],
    QUOTING: f"the heron finds us\n{CLEAN_TEXTS[1]}",
    NEAR_COPY: f"{CLEAN_TEXTS[2]} home",
    EMPTY: "",
    MISSING: None,
    None: random_sentences(random, 3),
}


def write_corpus(data_dir, texts):
    docs = [
        (doc_id, text, None, [None, "a"][bool(doc_id)], len(text or ""), "own", "own")
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, None) for doc_id in list(texts)[:20]]
    pq.write_table(
        create_arrow_table(SCHEMA, docs + docs[3:4]), data_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("doc_id long, quality int, toxic int", labels),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), TEXTS)
    results = {"input": (docs := read_table(spark, data_dir, "documents"))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir))
    return results


@pytest.mark.parametrize(
    "before, stage, gone",
    [
        ("input", "quality", JUNK),
        ("quality", "line_dedup", COPY),
        ("line_dedup", "near_dedup", NEAR_COPY),
    ],
)
def test_each_filter_drops_only_the_expected_document(results, before, stage, gone):
    assert results[stage].dtypes == results["input"].dtypes
    assert_rows_equal(
        results[before].select("doc_id").exceptAll(results[stage].select("doc_id")),
        [(gone,)],
    )


def test_only_the_quoting_document_is_rewritten(results):
    changed_df = results["near_dedup"].exceptAll(results["input"])
    assert_rows_equal(
        changed_df, [(QUOTING, "the heron finds us", None, "a", 18, "own", "own")]
    )


def test_packing_includes_every_upsampled_copy(results):
    assert results["mixing"].dtypes == results["input"].dtypes
    assert results["mixing"].filter("doc_id = 0").count() == 3
    assert_rows_equal(
        results["packing"].filter("start = 0").select("doc_id"),
        results["mixing"].select("doc_id"),
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).collect() == []
