"""Broadcast tokenizer files and split texts at boundaries that preserve their tokenization."""

import os
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from starsift.llm.batches import get_utf8_buffers

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

SENTENCEPIECE, TOKENIZERS = ".model", ".json"
# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"
# Prepended to a piece from the middle of a text so the tokenizer does not treat it as the start of the input.
CONTEXT_PREFIX = "a"

_SEPARATORS = " \n"
# Printable characters that a tokenizer may treat as whitespace.
_SPACE_LIKE_CHARS = f" {SPACE_MARK}\N{REPLACEMENT CHARACTER}"


def broadcast_tokenizer(
    spark: SparkSession, tokenizer: str, folder: str | None = None
) -> Broadcast:
    """Broadcast a tokenizer file's contents and suffix, so executors need only the tokenizer library.

    `tokenizer` is a file path or a file name in `folder`, which defaults to the TOKENIZER_DIR environment variable.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    if path.suffix not in (SENTENCEPIECE, TOKENIZERS):
        raise ValueError(f"{tokenizer} is none of: {SENTENCEPIECE}, {TOKENIZERS}")
    return spark.sparkContext.broadcast((path.read_bytes(), path.suffix))


def sentencepiece_separators(processor: "SentencePieceProcessor") -> str:
    """Return the whitespace characters that always mark a token boundary after a word in a SentencePiece model."""
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    interior_chars = "".join(
        piece.lstrip(f"{SPACE_MARK}\n") for piece in pieces
    ).replace(SPACE_MARK, " ")
    return (
        ""
        if " " in interior_chars
        else "".join(sep for sep in _SEPARATORS if sep not in interior_chars)
    )


def tokenizers_separators(tokenizer: "Tokenizer") -> str:
    """Return the whitespace characters that always mark a token boundary after a word in a Tokenizers model."""

    def is_safe_separator(sep: str) -> bool:
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if tokenizer.pre_tokenizer is None or any(
            token.rstrip or sep in token.content.lstrip() for token in added_tokens
        ):
            return False
        return all(
            tokenizer.pre_tokenizer.pre_tokenize_str(f"{left}{sep}b")[0][1] == (0, 1)
            for left in "a1."
        )

    return "".join(filter(is_safe_separator, _SEPARATORS))


def split_at_separators(
    texts: pa.Array, separators: str
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before every separator that follows a visible character.

    Returns the pieces and the index of each text's first piece. Texts must not be null, and an empty text yields
    one empty piece.
    """
    utf8, bounds = get_utf8_buffers(texts)
    sep_offsets = _filter_after_visible_char(
        utf8, np.flatnonzero(np.isin(utf8, list(separators.encode()), kind="sort"))
    )
    split_offsets = np.sort(
        np.r_[
            bounds,
            sep_offsets[bounds[np.searchsorted(bounds, sep_offsets)] != sep_offsets],
        ],
        kind="stable",
    )
    pieces = pa.LargeStringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(utf8)
    )
    # Empty texts share their offset with the next text.
    return (
        pieces,
        (
            np.searchsorted(split_offsets, bounds)
            + np.arange(len(bounds))
            - np.searchsorted(bounds, bounds)
        )[:-1],
    )


def _filter_after_visible_char(utf8: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that follow a visible character in any script."""
    offsets = offsets[offsets >= 4]
    last_byte = utf8[offsets - 1]
    is_visible = (last_byte > 0x20) & (last_byte < 0x7F)
    is_multibyte = last_byte > 0x7F
    suffixes, suffix_indices = np.unique(
        utf8[offsets[is_multibyte, None] + np.arange(-4, 0)].ravel().view("u4"),
        return_inverse=True,
    )
    characters = (suffix.tobytes().decode(errors="ignore")[-1:] for suffix in suffixes)
    is_visible[is_multibyte] = np.array(
        [char.isprintable() and char not in _SPACE_LIKE_CHARS for char in characters],
        bool,
    )[suffix_indices]
    return offsets[is_visible]
