"""Language identification using unigram models over a fixed vocabulary, marginalised over all segmentations."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, when, xxhash64

from freshet.llm.arrays import row_sums, slice_batches
from freshet.llm.lattice import Lattice, Trie, build_piece_trie
from freshet.llm.vocabularies import read_byte_pieces
from freshet.workspace import materialize, temporary_steps

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Batch size in text bytes times languages. Words are deduplicated per batch, so larger batches rescore fewer words.
_SLICE_CELLS = 1 << 25
_LATTICE_CELLS = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and piece log-probabilities, with one column per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: Trie


def fit_language_model(
    examples: DataFrame,
    vocabulary_file: str | Path,
    texts_per_language: int = 2000,
    iterations: int = 3,
    smoothing: float = 0.1,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit piece probabilities for each ``lang`` from ``text`` using expectation maximisation.

    The vocabulary is fixed and byte-level, so every text has a segmentation. Each language is trained on
    a deduplicated, hash-based sample of about ``texts_per_language`` whole texts. Examples with a null
    language or no letters are ignored. The model is broadcast to every executor, so more than
    ``max_languages`` languages raises a ``ValueError``.
    """
    spark = examples.sparkSession
    pieces = list(read_byte_pieces(vocabulary_file))
    examples = examples.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    lang_counts = dict(
        sorted(examples.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"The examples are in more than {max_languages} languages.")
    trie_bc, counts = spark.sparkContext.broadcast(build_piece_trie(pieces)), np.zeros(
        (len(pieces), len(lang_counts))
    )

    def compute_log_probs() -> np.ndarray:
        return np.log((counts + smoothing) / (counts + smoothing).sum(axis=0)).astype(
            np.float32
        )

    if lang_counts:
        indexed = examples.select(
            (array_position(lit(list(lang_counts)), col("lang")) - 1).alias("language"),
            "text",
        )
        in_sample = (
            pmod(xxhash64("text"), lit(list(lang_counts.values()))[col("language")])
            < texts_per_language
        )
        word_counts = (
            indexed.filter(in_sample)
            .distinct()
            .mapInArrow(_count_words, "language long, word string, uses long")
        )
        with temporary_steps(spark):
            word_counts = materialize(
                word_counts.groupBy("language", "word").agg(F.sum("uses").alias("uses"))
            )
            for _ in range(iterations):
                counts = _compute_expected_counts(
                    word_counts, trie_bc, compute_log_probs()
                )
    return LanguageModel(
        list(lang_counts),
        np.log(list(lang_counts.values())),
        compute_log_probs(),
        trie_bc.value,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred``, and its posterior ``score`` for every row.

    A text's likelihood is the product of its word likelihoods, after lower-casing and stripping leading and
    trailing ASCII digits and punctuation. A word's likelihood is the sum over all its segmentations.

    The prediction uses only ``text``. If it is null or has no letters, or if the model has no languages, the
    result is ``und`` with a score of 0. Ties go to the language that sorts first.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    if not model.languages:
        return texts.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.trie, model.log_probabilities)
    )
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    width = max(len(model.languages), 4)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, log_probabilities = model_bc.value
        for batch in slice_batches(batches, "text", _SLICE_CELLS // width):
            words, offsets = _split_words(batch["text"])
            word_scores = [np.empty((0, len(log_priors)))]
            for chunk in slice_batches(
                [pa.record_batch({"word": words.dictionary})],
                "word",
                _LATTICE_CELLS // width,
            ):
                lattice = Lattice(chunk["word"], trie)
                word_scores.append(
                    lattice.log_likelihoods(
                        log_probabilities.take(lattice.pieces, axis=0)
                    )
                )
            log_joint = (
                row_sums(
                    np.vstack(word_scores).take(words.indices.to_numpy(), axis=0),
                    offsets,
                )
                + log_priors
            )
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            has_words = np.diff(offsets) > 0
            languages = pa.array(labels).take(
                np.where(has_words, log_joint.argmax(axis=1), len(labels) - 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": languages,
                    "score": posterior * has_words,
                }
            )

    masked_texts = texts.withColumn(
        "text", when(col("text").rlike(_LETTER_PATTERN), col("text"))
    )
    return masked_texts.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded words, with the leading space the vocabulary expects, and per-text offsets."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    trimmed = pc.ascii_trim(tokens.values, string.punctuation + string.digits)
    non_empty = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    words = trimmed.take(non_empty).dictionary_encode()
    prefixed = pc.binary_replace_slice(words.dictionary, 0, 0, " ")
    return pa.DictionaryArray.from_arrays(words.indices, prefixed), np.searchsorted(
        non_empty, tokens.offsets.to_numpy()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", 1 << 23):
        for language in pc.unique(batch["language"]):
            words, _ = _split_words(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            counts = np.bincount(words.indices.to_numpy())
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(counts)),
                    "word": words.dictionary,
                    "uses": counts,
                }
            )


def _compute_expected_counts(
    word_counts: DataFrame, trie_bc: Broadcast, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece in each language under the given probabilities (the E-step)."""
    model_bc = word_counts.sparkSession.sparkContext.broadcast(log_probabilities)
    shape = log_probabilities.shape

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "word", _LATTICE_CELLS):
            lattice = Lattice(batch["word"], trie_bc.value)
            cells = (
                lattice.pieces * shape[1] + batch["language"].to_numpy()[lattice.words]
            )
            counts = batch["uses"].to_numpy()[lattice.words] * lattice.posteriors(
                model_bc.value.take(cells)
            )
            cells = pa.array(cells).dictionary_encode()
            yield pa.record_batch(
                {
                    "cell": cells.dictionary,
                    "uses": np.bincount(cells.indices.to_numpy(), counts),
                }
            )

    partial_counts = word_counts.mapInArrow(
        compute_partial_counts, "cell long, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    model_bc.destroy()
    return np.bincount(
        totals["cell"].to_numpy(), totals["uses"].to_numpy(), shape[0] * shape[1]
    ).reshape(shape)
