"""Batch byte-level BPE tokenization that encodes each distinct word only once."""

import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from freshet.llm.arrays import lengths_to_offsets, pack_column, unpack_column
from freshet.llm.vocabularies import read_added_tokens, read_byte_pieces

TOKEN_DTYPE = np.dtype("<u4")
# Pre-tokenization regex for byte-level BPE. Merges never cross the boundary of a match (a pre-token).
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The encoding, the byte length of each token, and a mapping from added token to id.
Tokenizer = tuple[tiktoken.Encoding, np.ndarray, dict[bytes, int]]

# Lookup table of the bytes that can't start a UTF-8 whitespace character.
_IS_NON_WHITESPACE_BYTE = ~np.isin(
    np.arange(256),
    [chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()],
)
_LONG_WHITESPACE_PATTERN = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}")


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a tokenizer from a rank file, or from a tokenizer JSON file whose ids are in merge order."""
    ranks = read_byte_pieces(path)
    token_lengths = np.bincount(list(ranks.values()), list(map(len, ranks))).astype(
        np.int64
    )
    encoding = tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding, token_lengths, read_added_tokens(path)


def encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts into a flat array of token ids and per-text offsets.

    Each added token maps to a single id, and the segments on either side of it are encoded separately.
    """
    *_, added_tokens = tokenizer
    added_pattern = re.compile(
        b"(%b)" % b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
    )
    data, text_offsets = unpack_column(texts, np.uint8)
    if not added_tokens or not added_pattern.search(data):
        return _encode_ordinary(tokenizer, texts)
    split_texts = [
        added_pattern.split(data[start:end].tobytes())
        for start, end in pairwise(text_offsets)
    ]
    ids, offsets = _encode_ordinary(
        tokenizer, pa.array([part for parts in split_texts for part in parts[::2]])
    )
    first_segments = lengths_to_offsets([len(parts[::2]) for parts in split_texts])
    ids = np.insert(
        ids,
        np.delete(offsets, first_segments),
        [added_tokens[token] for parts in split_texts for token in parts[1::2]],
    )
    return ids, offsets[first_segments] + first_segments - np.arange(
        len(first_segments)
    )


def _encode_ordinary(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids and offsets of texts that contain no added tokens.

    A space followed by non-whitespace always starts a new pre-token. Texts can therefore be split into
    words at those positions, and such words concatenated in any order, without changing any token id.
    """
    encoding, token_lengths, _ = tokenizer
    data, text_offsets = unpack_column(texts, np.uint8)
    is_leading_space = np.zeros(len(data) + 1, bool)
    is_leading_space[:-2] = (data[:-1] == ord(" ")) & _IS_NON_WHITESPACE_BYTE[data[1:]]
    is_leading_space[text_offsets - 1] = False
    is_word_boundary = is_leading_space.copy()
    is_word_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_boundary)
    words = pack_column(data, word_offsets).dictionary_encode()

    # Encode the distinct words in long concatenated chunks, splitting only before words with no leading space.
    distinct_bytes, offsets = unpack_column(words.dictionary, np.uint8)
    chunk_offsets = np.union1d(
        offsets[words.indices.to_numpy()[~is_leading_space[word_offsets[:-1]]]],
        [0, len(distinct_bytes)],
    )
    chunks = (
        distinct_bytes[start:end].tobytes().decode()
        for start, end in pairwise(chunk_offsets)
    )
    ids = np.concatenate(
        [
            np.empty(0, TOKEN_DTYPE),
            *(part for chunk in chunks for part in _encode(encoding, chunk)),
        ]
    )
    ids_by_word = pack_column(
        ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
    )
    ids, offsets = unpack_column(ids_by_word.take(words.indices), TOKEN_DTYPE)
    return ids, offsets[np.searchsorted(word_offsets, text_offsets)]


def _encode(encoding: tiktoken.Encoding, text: str) -> list[np.ndarray]:
    """Encode a text, returning one array of token ids per segment.

    The encoder's regex engine overflows on very long whitespace runs. Such a run is a single pre-token,
    except that its last character belongs to any text that follows, so it is encoded without the regex.
    """
    split_points = [0]
    for match in _LONG_WHITESPACE_PATTERN.finditer(text):
        split_points += [match.start(), match.end() - (match.end() < len(text))]
    return [
        (
            np.array(encoding._encode_single_piece(text[start:end]), TOKEN_DTYPE)
            if index % 2
            else encoding.encode_to_numpy(text[start:end], disallowed_special=())
        )
        for index, (start, end) in enumerate(pairwise([*split_points, len(text)]))
    ]
