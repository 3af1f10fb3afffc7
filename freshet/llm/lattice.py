"""Subword segmentation lattices and the forward-backward algorithm, vectorised over batches of words."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from freshet.llm.arrays import offsets_to_row_indices, run_offsets, unpack_column

Trie = tuple[pd.Index, np.ndarray]


def build_piece_trie(pieces: Sequence[bytes]) -> Trie:
    """Return the transition key ``256 * parent + byte`` of each non-root node, and each node's piece id or -1."""
    prefixes = sorted(
        {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
    )
    node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
    piece_ids = np.full(len(prefixes), -1)
    piece_ids[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
    piece_ids[0] = -1
    return (
        pd.Index([256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]),
        piece_ids,
    )


class Lattice:
    """A segmentation graph whose nodes are byte boundaries in words and whose edges are vocabulary pieces.

    ``pieces`` and ``words`` hold the piece id and word index of each edge.
    """

    def __init__(self, words: pa.Array, trie: Trie):
        data, offsets = unpack_column(words, np.uint8)
        word_indices = offsets_to_row_indices(offsets)
        starts, lengths, pieces = _find_piece_matches(
            data, offsets[1:][word_indices], trie
        )
        # Group edges into waves by end offset within the word and length. Edges in a wave never share a node.
        wave_keys = (starts + lengths - offsets[word_indices[starts]]) * (
            lengths.max() + 1
        ) + lengths
        order = np.argsort(
            wave_keys.astype(np.min_scalar_type(wave_keys.max())), kind="stable"
        )
        self.pieces = pieces[order]
        self.words = word_indices[starts[order]]
        self._tails = starts[order] + self.words
        self._heads = self._tails + lengths[order]
        self._waves = [
            slice(*bounds)
            for bounds in pairwise(run_offsets(wave_keys[order]).tolist())
        ]
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = offsets[1:] + np.arange(len(words))

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all segmentations with the forward algorithm.

        ``weights`` holds log-probabilities, with one row per edge and one column per model.
        """
        return self._sweep(
            weights, self._firsts, self._tails, self._heads, self._waves
        )[self._lasts]

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is part of its word's segmentation."""
        forward = self._sweep(
            weights, self._firsts, self._tails, self._heads, self._waves
        )
        backward = self._sweep(
            weights, self._lasts, self._heads, self._tails, self._waves[::-1]
        )
        return np.exp(
            forward[self._tails]
            + weights
            + backward[self._heads]
            - forward[self._lasts[self.words]]
        )

    def _sweep(
        self, weights: np.ndarray, start_nodes, sources, targets, waves: list[slice]
    ) -> np.ndarray:
        log_sums = np.full((self._lasts[-1] + 1, *weights.shape[1:]), -np.inf)
        log_sums[start_nodes] = 0
        for edges in waves:
            incoming = log_sums.take(sources[edges], axis=0) + weights[edges]
            log_sums[targets[edges]] = np.logaddexp(
                log_sums.take(targets[edges], axis=0), incoming
            )
        return log_sums


def _find_piece_matches(
    data: np.ndarray, word_ends: np.ndarray, trie: Trie
) -> list[np.ndarray]:
    """Return the start, length and piece id of every match, traversing the trie from all byte offsets at once."""
    transitions, piece_ids = trie
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    matches = []
    while len(starts):
        length = len(matches) + 1
        nodes = transitions.get_indexer(256 * nodes + data[starts + length - 1]) + 1
        terminal = np.flatnonzero(piece_ids[nodes] >= 0)
        matches.append(
            (
                starts[terminal],
                np.full(len(terminal), length),
                piece_ids[nodes[terminal]],
            )
        )
        active = np.flatnonzero((nodes > 0) & (starts + length < word_ends[starts]))
        starts, nodes = starts[active], nodes[active]
    return [np.concatenate(column) for column in zip(*matches)]
