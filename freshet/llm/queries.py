"""Queries that run each corpus operator with production settings on a full table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from freshet.llm.embedding_dedup import find_near_duplicate_vectors
from freshet.llm.importance import (
    gumbel_top_k,
    compute_importance_weights,
    sample_by_id,
)
from freshet.llm.language_id import fit_language_model, identify_languages
from freshet.llm.line_dedup import remove_repeated_runs
from freshet.llm.lm_scoring import cross_entropy_difference
from freshet.llm.minhash import find_near_duplicate_documents
from freshet.llm.mixing import plan_mix, assign_round_robin_weights
from freshet.llm.packing import pack_documents
from freshet.llm.surrogates import replace_personal_data
from freshet.llm.top_k import quantize, find_top_inner_products
from freshet.llm.vocabularies import resolve_vocabulary_path
from freshet.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)
PACKING_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Maximum number of labelled documents used to fit the quality classifier's target distribution.
MAX_TARGET_DOCUMENTS = 100_000
# This key is public, so use it for sample data only.
SAMPLE_KEY = "sample"


def get_good_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled high quality and not labelled toxic."""
    return (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )


def sample_quality_target(
    spark: SparkSession, data_dir: str, limit: int = MAX_TARGET_DOCUMENTS
) -> DataFrame:
    """Sample at most ``limit`` high-quality documents to use as the target distribution."""
    return sample_by_id(
        read_table(spark, data_dir, "documents"),
        get_good_document_ids(spark, data_dir),
        limit,
    )


def compute_cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its cross-entropy difference between the high-quality subset and the full corpus."""
    return cross_entropy_difference(
        read_table(spark, data_dir, "documents"), get_good_document_ids(spark, data_dir)
    )


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of three lines or fifty words, keeping the first occurrence."""
    return remove_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95 and keep one per cluster."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def pseudonymize_documents(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_KEY
) -> DataFrame:
    """Replace PII and secrets in each document, returning the new text and the replacement spans."""
    return replace_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )


def predict_document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out 20% of documents from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")
    model = fit_language_model(
        docs.filter(~is_held_out),
        resolve_vocabulary_path(LANGUAGE_VOCABULARY, tokenizer_dir),
    )
    return identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def resample_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the high-quality target and flag the documents selected by resampling."""
    return gumbel_top_k(
        compute_importance_weights(
            read_table(spark, data_dir, "documents"),
            sample_quality_target(spark, data_dir),
        )
    )


def build_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words sampled from each document in a weighted source mix, capped at three epochs per source."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def build_packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, resolve_vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Quantize embeddings to steps of 1/256 and find the top ``k`` inner products for ids divisible by ``query_every``."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), 256)
    return find_top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 75% of their five-word shingles and keep one per cluster."""
    return find_near_duplicate_documents(read_table(spark, data_dir, "documents"))
