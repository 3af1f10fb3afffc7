"""Data selection via importance resampling (DSIR) on hashed n-gram features (Xie et al., 2023)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from freshet.llm.arrays import row_sums, slice_batches
from freshet.llm.ordering import add_running_total
from freshet.llm.tokens import (
    WORD_AND_PUNCTUATION_BYTE_CLASSES,
    hash_ngrams,
    hash_tokens,
)
from freshet.workspace import materialize, temporary_steps

_SLICE_BYTES = 1 << 20


def compute_importance_weights(
    docs: DataFrame,
    target: DataFrame,
    num_buckets: int = 10_000,
    smoothing: float = 5.0,
    example_tokens: int = 128,
) -> DataFrame:
    """Weight each document by its likelihood ratio between a model of ``target`` and a model of ``docs``.

    Each model is a distribution over unigrams and bigrams of words and punctuation, hashed into ``num_buckets``
    and counted over the whole corpus. Both use additive smoothing of ``smoothing`` pseudo-counts per bucket,
    at the scale of the target, so features too rare to be informative have a ratio near 1.

    Ratios are only comparable between texts of equal length, so the log ratio of a text longer than
    ``example_tokens`` is normalized to that length. Otherwise a long clean text could score below a short low-quality one.

    Returns ``doc_id``, ``n_tokens`` and ``log_weight`` for every row, regardless of its id. The log weight
    is 0 for null or blank texts, and for all texts if the target has no tokens.
    """
    target_counts = _count_features(target, num_buckets)
    raw_counts = _count_features(docs, num_buckets)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        np.log((target_counts + smoothing) / (expected_counts + smoothing))
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            features, offsets = _extract_hashed_features(batch["text"], num_buckets)
            n_tokens = np.diff(offsets)
            total_log_ratios = row_sums(log_ratios.value[features].sum(axis=0), offsets)
            log_weights = total_log_ratios / np.maximum(n_tokens / example_tokens, 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": n_tokens,
                    "log_weight": log_weights,
                }
            )

    texts_df = docs.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        score_batches, "doc_id long, n_tokens long, log_weight double"
    )


def gumbel_top_k(
    weights: DataFrame,
    k: int | None = None,
    min_log_weight: float = -28.0,
    seed: int = 0,
    example_tokens: int = 128,
) -> DataFrame:
    """Sample ``k`` documents without replacement, in proportion to their weights.

    By default ``k`` is the number of documents that reach ``min_log_weight``, whose default corresponds to
    128 tokens that are each 0.8 times as likely in the target. The sample size then matches the part of the
    corpus that resembles the target, however much low-quality text there is. The threshold is prorated for
    texts shorter than ``example_tokens``. A short text below it is sampled by its weight extrapolated to
    the full length, so short low-quality texts can't displace longer ones that meet the threshold.

    Returns one row per id: ``doc_id``, ``n_tokens``, ``log_weight``, ``rank`` (after adding Gumbel noise)
    and ``kept`` (true for the top ``k``). The noise is a hash of the id and seed, so results are deterministic;
    ties go to the smaller id. Rows with the same id, including null, are deduplicated by keeping the highest weight.
    """
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2**52
    log_weight = col("log_weight")
    if k is None:
        extrapolated_weight = log_weight * greatest(
            example_tokens / greatest("n_tokens", lit(1)), lit(1)
        )
        log_weight = when(
            extrapolated_weight < min_log_weight, extrapolated_weight
        ).otherwise(log_weight)
    sort_order = [desc(log_weight - log(-log(uniform))), "doc_id"]
    with temporary_steps(weights.sparkSession) as keep_result:
        deduped_df = weights.groupBy("doc_id").agg(
            F.max(struct("log_weight", "n_tokens")).alias("row")
        )
        partitioned_df = deduped_df.select(
            "doc_id", "row.n_tokens", "row.log_weight"
        ).repartitionByRange(*sort_order)
        # Spark picks range boundaries by sampling, so materialize the partition ids before reading them twice.
        partitioned_df = materialize(
            partitioned_df.withColumn("range", spark_partition_id())
        )
        if k is None:
            k = partitioned_df.select(
                count_if(extrapolated_weight >= min_log_weight)
            ).scalar()
        ranked_df = add_running_total(
            partitioned_df, "rank", lit(1), sort_order, col("range")
        )
        return keep_result(ranked_df.drop("range").withColumn("kept", col("rank") <= k))


def sample_by_id(docs: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """Return the documents for up to ``limit`` ids, sampled by hash. The ids are broadcast to avoid shuffling the texts."""
    return docs.join(
        broadcast(ids.select("doc_id").orderBy(xxhash64("doc_id")).limit(limit)),
        "doc_id",
        "semi",
    )


def _extract_hashed_features(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and bigram bucket of each token, along with per-text offsets.

    All bigrams that repeat a token map to one feature; otherwise repetition of a rare word would go undetected.
    """
    tokens, offsets = hash_tokens(
        texts, WORD_AND_PUNCTUATION_BYTE_CLASSES, fold_case=False
    )
    bigrams, tokens_remaining = hash_ngrams(tokens, offsets, 2)
    bigrams[(tokens == np.roll(tokens, -1)) & (tokens_remaining > 1)] = 0
    return ((np.stack([tokens, bigrams]) >> 32) * num_buckets >> 32).view(
        np.int64
    ), offsets


def _count_features(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            counts += np.bincount(
                _extract_hashed_features(batch["text"], num_buckets)[0].ravel(),
                minlength=num_buckets,
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), num_buckets
    )
