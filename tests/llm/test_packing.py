from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from freshet.llm.bpe import TOKEN_DTYPE, encode_texts, load_tokenizer
from freshet.llm.packing import assemble_sequences, best_fit_decreasing, pack_documents
from freshet.llm.queries import PACKING_TOKENIZER
from freshet.llm.vocabularies import resolve_vocabulary_path
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    random_words,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

WINDOW = 64
random = Random(0)
FRAGMENTS = [*" \n\t\r\xa0　\x1c\0é中🙂1'.", "  ", "'s", "'ll", "word", "<|endoftext|>"]
TEXTS = [random_words(random, random.randint(1, 60)) for _ in range(200)]
TEXTS += ["".join(random.choices(FRAGMENTS, k=30)) for _ in range(100)]
TEXTS += [
    None,
    "",
    " a" * (WINDOW - 1),
    " a" * WINDOW,
    random_words(random, 30_000),
    "a" + " " * 150_000 + "b",
    "x" * 20_000,
]
ROWS = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id")]


@pytest.fixture(scope="module")
def pieces(spark):
    docs = create_df_with_conflicting_columns(spark, DOCUMENT_SCHEMA, ROWS)
    return pack_documents(
        docs, resolve_vocabulary_path(PACKING_TOKENIZER), WINDOW, pool_tokens=100_000
    )


def test_pieces_concatenate_to_document_token_ids(pieces):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(PACKING_TOKENIZER)))
    token_ids_by_row = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        token_ids = token_ids_by_row[piece.row_id, piece.doc_id, piece.doc_tokens]
        assert piece.start == len(token_ids) and piece.length == min(
            WINDOW, piece.doc_tokens - piece.start
        )
        token_ids += np.frombuffer(piece.ids, TOKEN_DTYPE).tolist()
    expected = Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        for doc_id, text in ROWS
    )
    assert (
        Counter(
            (doc_id, *token_ids)
            for (_, doc_id, _), token_ids in token_ids_by_row.items()
        )
        == expected
    )


@pytest.mark.parametrize(
    "texts",
    [[None], ["", " "], ["a  ", "b", "  ", " \xa0c", "\n\n", "\n\n d\n\n", " d"]],
)
def test_batch_encoding_matches_per_text_encoding_at_text_boundaries(texts):
    tokenizer = load_tokenizer(resolve_vocabulary_path(PACKING_TOKENIZER))
    token_ids, offsets = encode_texts(tokenizer, pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        tokenizer[0].encode(t or "") for t in texts
    ]


@pytest.mark.parametrize(
    "texts",
    [
        [
            "<|endoftext|>",
            None,
            "a  <|endoftext|> b",
            "",
            "<|endoftext|><|endoftext|>'s",
            "c",
        ],
        ["a<|endof", "text|>b"],
    ],
)
def test_added_token_encodes_to_single_id_only_within_one_text(texts):
    path = resolve_vocabulary_path(PACKING_TOKENIZER)
    token_ids, offsets = encode_texts(
        load_tokenizer(path), pa.array(texts, pa.string())
    )
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_sequences_are_contiguous_with_minimal_padding(pieces):
    pieces_by_sequence = defaultdict(list)
    for piece in pieces.orderBy("offset").collect():
        pieces_by_sequence[piece.sequence_id].append(piece)
    for sequence in assemble_sequences(pieces, WINDOW).collect():
        seq_pieces = pieces_by_sequence[sequence.sequence_id]
        assert [piece.offset for piece in seq_pieces] == list(
            accumulate(sequence.lengths[:-1], initial=0)
        )
        assert sequence.ids == b"".join(piece.ids for piece in seq_pieces).ljust(
            WINDOW * TOKEN_DTYPE.itemsize, b"\0"
        )
    assert sum(
        piece.length
        for seq_pieces in pieces_by_sequence.values()
        for piece in seq_pieces
    ) > 0.99 * WINDOW * len(pieces_by_sequence)


def test_packing_is_independent_of_row_order(spark, pieces):
    docs = create_df(spark, DOCUMENT_SCHEMA, ROWS[::-1])
    assert_rows_equal(
        pack_documents(
            docs,
            resolve_vocabulary_path(PACKING_TOKENIZER),
            WINDOW,
            pool_tokens=100_000,
        ),
        pieces,
    )


@given(st.lists(st.integers(1, 20), max_size=60))
@settings(deadline=None, database=None)
def test_best_fit_decreasing_matches_brute_force(lengths):
    windows, offsets = best_fit_decreasing(np.array(lengths, int), 20)
    used_by_window = defaultdict(int)
    for idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        best_fit_offset = max(
            (used for used in used_by_window.values() if used + lengths[idx] <= 20),
            default=0,
        )
        assert offsets[idx] == used_by_window[windows[idx]] == best_fit_offset
        used_by_window[windows[idx]] += lengths[idx]


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            create_df(spark, DOCUMENT_SCHEMA, []),
            resolve_vocabulary_path(PACKING_TOKENIZER),
        ).collect()
        == []
    )
