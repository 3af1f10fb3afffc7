"""Test the LLM operators on the sample tables with their production settings."""

import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from freshet.llm import queries
from freshet.llm.vocabularies import resolve_vocabulary_path
from freshet.sources.tables import read_table, table_path
from freshet.sql_files import load_sql
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "query", ["nearest_embeddings", "embedding_duplicates", "document_duplicates"]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(table_path(sample_dir, table)).create_view(table)
        expected = connection.sql(load_sql(query)).to_arrow_table()
    actual_df = getattr(queries, query)(spark, sample_dir)
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, expected)


def test_language_prediction_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.predict_document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    rows = predictions_df.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_resampling_agrees_with_quality_labels(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    labelled_df = queries.resample_by_quality(spark, sample_dir).join(
        labels_df, "doc_id", "left"
    )
    keep_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
    # Unlabelled documents have the same high-quality rate as labelled ones, but were not used to fit the target.
    assert keep_rates[None] == pytest.approx(
        labels_df.selectExpr("avg(quality)").first()[0], abs=0.04
    )


def test_piece_checksums_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(queries.PACKING_TOKENIZER))
    )
    expected = []
    for doc in read_table(spark, sample_dir, "documents").collect():
        token_ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(token_ids), 1024):
            piece = token_ids[start : start + 1024]
            expected.append(
                (doc.doc_id, start, len(piece), zlib.crc32(piece), len(token_ids))
            )
    assert_rows_equal(
        queries.build_packed_pieces(spark, sample_dir).drop("sequence_id", "offset"),
        expected,
    )


def test_pseudonymization_replaces_all_pii_and_secrets_in_sample(spark, sample_dir):
    original_df = read_table(spark, sample_dir, "documents").selectExpr(
        "doc_id", "text AS old"
    )
    joined_df = (
        queries.pseudonymize_documents(spark, sample_dir)
        .join(original_df, "doc_id")
        .selectExpr(
            "*",
            r"regexp_extract_all(old, r'\w+@[\w.]+\w|\d{3}-\d{4}|(?i)[\da-f]{16,}|AKIA\w+|(\d+\.){3}\d+', 0) AS found",
        )
    )
    assert joined_df.filter(
        "exists(found, value -> contains(text, value)) OR size(found) = 0 AND text <> old"
    ).isEmpty()
