"""Readers for the vocabulary files of public tokenizers."""

import base64
import json
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return Path(tokenizer_dir, name)


def read_byte_pieces(path: str | Path) -> dict[bytes, int]:
    """Read the piece-to-id mapping of a byte-level vocabulary from a rank file or tokenizer JSON, excluding added tokens."""
    path = Path(path)
    if path.suffix != ".json":
        lines = map(bytes.split, path.read_bytes().splitlines())
        return {base64.b64decode(piece): int(rank) for piece, rank in lines}
    tokenizer = json.loads(path.read_bytes())
    if (tokenizer["pre_tokenizer"] or {}).get("type") != "ByteLevel" or tokenizer[
        "normalizer"
    ]:
        raise ValueError(f"{path} is not a plain byte-level tokenizer.")
    added_token_ids = {token["id"] for token in tokenizer["added_tokens"]}
    # The JSON format encodes the space and non-printable bytes as code points starting at U+0100.
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(escaped_bytes, 256))
    pieces = tokenizer["model"]["vocab"].items()
    return {
        piece.translate(unicode_to_byte).encode("latin-1"): rank
        for piece, rank in pieces
        if rank not in added_token_ids
    }


def read_added_tokens(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-id mapping of the added tokens in a tokenizer JSON. Rank files have none."""
    path = Path(path)
    added_tokens = (
        json.loads(path.read_bytes())["added_tokens"] if path.suffix == ".json" else []
    )
    if any(
        token.get(option)
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ):
        raise ValueError(
            f"{path} has added tokens that depend on the text around them."
        )
    return {token["content"].encode(): token["id"] for token in added_tokens}
