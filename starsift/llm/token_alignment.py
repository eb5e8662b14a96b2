"""Align the tokens that two tokenizers, A and B, produce for the same text.

Tokens with overlapping byte ranges form a group, which ends wherever both sides share a token boundary. Every token
points to the rightmost token of the other side that it overlaps. Pointers only lead rightwards and never leave a
group, so pointer doubling resolves all tokens of a batch to their group's last token in a logarithmic number of steps.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starsift.functions.arrow import register_pickle_by_value
from starsift.llm.batches import (
    to_list_array,
    iter_byte_batches,
    concat_ranges,
    segment_sums,
)
from starsift.llm.tokenizer_files import (
    CONTEXT_PREFIX,
    SENTENCEPIECE,
    SPACE_MARK,
    broadcast_tokenizer,
    split_at_separators,
    sentencepiece_separators,
    tokenizers_separators,
)

_IDS = pa.list_(pa.int32())
ALIGNMENT = pa.struct(dict.fromkeys(("a_ids", "b_ids", "a_groups", "b_groups"), _IDS))

# Words are deduplicated before encoding within each batch of this size.
BATCH_BYTES = 16 << 20

_BYTES_PER_CALL = 64 << 10
_BYTES_PER_BATCH = 256 << 10


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that adds no prefix or special tokens. `spellings` maps each token id to its bytes."""

    encode: Callable[[list[str]], list[list[int]]]
    spellings: pa.Array
    separators: str

    def tokens(self, pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the token ids of each piece of text, and whether they decode back to exactly that piece."""
        batches = iter_byte_batches(pieces, _BYTES_PER_CALL)
        ids = pa.concat_arrays(
            [pa.array(self.encode(batch.to_pylist()), _IDS) for _, batch in batches]
        )
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self.spellings.take(ids.values)), b""
        )
        return ids, pc.equal(decoded, pieces.cast(pa.binary())).to_numpy(
            zero_copy_only=False
        )


def load_encoder(model: bytes, suffix: str) -> Encoder:
    """Load an encoder from the contents of a SentencePiece `.model` file or a byte-level Tokenizers `.json` file."""
    return (
        _load_sentencepiece_encoder(model)
        if suffix == SENTENCEPIECE
        else _load_byte_level_encoder(model)
    )


def align_text(
    spark: SparkSession, text: Column, a: str, b: str, folder: str | None = None
) -> Column:
    """Return a struct of a text's token ids (`a_ids`, `b_ids`) and their zero-based groups (`a_groups`, `b_groups`).

    Both tokenizers receive the text with one leading space and treat special token strings as plain text. `a` and
    `b` are tokenizer files, resolved by `broadcast_tokenizer`. A text has no tokens if it is null or empty, or if
    either tokenizer fails to round-trip it byte for byte.
    """
    register_pickle_by_value()
    models = [broadcast_tokenizer(spark, tokenizer, folder) for tokenizer in (a, b)]

    @F.arrow_udf(from_arrow_type(ALIGNMENT))
    def align_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = [load_encoder(*model.value) for model in models]
        for texts in batches:
            for _, batch in iter_byte_batches(texts, BATCH_BYTES):
                yield from align_batch(batch, *encoders)

    prefixed_text = F.concat(F.lit(" "), F.try_validate_utf8(F.nullif(text, F.lit(""))))
    return align_texts.asNondeterministic()(F.coalesce(prefixed_text, F.lit("")))


def align_tokens(
    docs: DataFrame, a: str, b: str, folder: str | None = None
) -> DataFrame:
    """Return `doc_id` and the four arrays from `align_text` for each input row, in one pass with no shuffle.

    Null and empty texts yield empty arrays. Texts are never truncated, and a span without whitespace is encoded in
    one piece. Null ids and duplicate rows are aligned like any other. Empty input gives an empty result, and other
    columns are ignored.
    """
    aligned = docs.select(
        "doc_id",
        align_text(docs.sparkSession, F.col("text"), a, b, folder).alias("tokens"),
    )
    return aligned.select("doc_id", "tokens.*")


def label_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> list[np.ndarray]:
    """Assign zero-based group ids to the tokens of two tokenizations of the same bytes, given their end offsets."""
    a_to_b = np.searchsorted(b_ends, a_ends)
    b_to_a = np.searchsorted(a_ends, b_ends)
    # Tokens with the same end offset would form a cycle, so the A token points to itself and terminates the group.
    is_terminal = b_ends[a_to_b] == a_ends
    successor = np.r_[
        np.where(is_terminal, np.arange(len(a_ends)), len(a_ends) + a_to_b), b_to_a
    ]
    while not np.array_equal(doubled := successor[successor], successor):
        successor = doubled
    return np.split(
        (np.cumsum(is_terminal, dtype=np.int32) - 1)[successor], [len(a_ends)]
    )


def align_batch(texts: pa.Array, a: Encoder, b: Encoder) -> Iterator[pa.Array]:
    """Align texts without preprocessing and yield arrays of type `ALIGNMENT`. Texts must not be null."""
    pieces, text_starts = split_at_separators(
        texts, "".join(set(a.separators) & set(b.separators))
    )
    dict_encoded, piece_counts = pieces.dictionary_encode(), np.diff(
        text_starts, append=len(pieces)
    )
    piece_indices = dict_encoded.indices.to_numpy()
    (a_pieces, a_lossless), (b_pieces, b_lossless) = a.tokens(
        dict_encoded.dictionary
    ), b.tokens(dict_encoded.dictionary)
    piece_counts *= np.logical_and.reduceat(
        (a_lossless & b_lossless)[piece_indices], text_starts
    )
    a_byte_lengths, b_byte_lengths = (
        pc.binary_length(encoder.spellings).to_numpy() for encoder in (a, b)
    )

    for rows, _ in iter_byte_batches(texts, _BYTES_PER_BATCH):
        batch_indices = piece_indices[
            concat_ranges(text_starts[rows], piece_counts[rows])
        ]
        (a_ids, a_counts), (b_ids, b_counts) = (
            _concat_token_ids(ids.take(batch_indices), piece_counts[rows])
            for ids in (a_pieces, b_pieces)
        )
        a_groups, b_groups = label_groups(
            np.cumsum(a_byte_lengths[a_ids]), np.cumsum(b_byte_lengths[b_ids])
        )
        ids = to_list_array(a_ids, a_counts), to_list_array(b_ids, b_counts)
        groups = _rebase_group_ids(a_groups, a_counts), _rebase_group_ids(
            b_groups, b_counts
        )
        yield pa.StructArray.from_arrays([*ids, *groups], fields=list(ALIGNMENT))


def _concat_token_ids(
    pieces: pa.Array, piece_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of all pieces and the token count of each text."""
    return pieces.flatten().to_numpy(), segment_sums(
        pieces.value_lengths().to_numpy(), piece_counts
    )


def _rebase_group_ids(groups: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split group ids into one list per text, renumbered to start at 0."""
    nonzero_counts = counts[counts > 0]
    return to_list_array(
        groups
        - np.repeat(groups[np.cumsum(nonzero_counts) - nonzero_counts], nonzero_counts),
        counts,
    )


def _load_sentencepiece_encoder(model: bytes) -> Encoder:
    """Load a SentencePiece encoder. Its dummy prefix replaces a text's leading space or precedes `CONTEXT_PREFIX`."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    ids = list(range(processor.get_piece_size()))
    token_bytes = [
        (
            bytes.fromhex(piece[3:-1])
            if is_byte
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for piece, is_byte in zip(processor.id_to_piece(ids), processor.is_byte(ids))
    ]
    separators = sentencepiece_separators(processor)

    def encode_texts(texts: list[str]) -> list[list[int]]:
        return processor.encode(
            [text.removeprefix(" ") for text in texts], num_threads=1
        )

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        prefix_length = len(processor.encode(CONTEXT_PREFIX))
        return [
            ids[prefix_length:]
            for ids in processor.encode(
                [CONTEXT_PREFIX + piece for piece in pieces], num_threads=1
            )
        ]

    return Encoder(
        encode_pieces if separators else encode_texts, pa.array(token_bytes), separators
    )


def _load_byte_level_encoder(model: bytes) -> Encoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(
        re.sub(rb'("add_prefix_space"\s*:\s*)true', rb"\1false", model)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    # A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest, in order, to U+0100 and above.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 0x100))
    vocabulary = tokenizer.get_vocab()
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(byte_decoder).encode(
            "latin-1", "replace"
        )
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = added_token.content.encode()

    def encode(texts: list[str]) -> list[list[int]]:
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    return Encoder(encode, pa.array(token_bytes), tokenizers_separators(tokenizer))
