"""Compute exact token counts, returning only the counts from the Python workers.

Texts are processed in batches of similar byte size. They are split at safe boundaries that no token can span, so
the tokenizer never receives a long text, and duplicate pieces within a batch are encoded once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.arrow import register_pickle_by_value
from starsift.llm.batches import iter_byte_batches
from starsift.llm.corpus import text_or_empty
from starsift.llm.tokenizer_files import (
    CONTEXT_PREFIX,
    SENTENCEPIECE,
    TOKENIZERS,
    broadcast_tokenizer,
    split_at_separators,
    sentencepiece_separators,
    tokenizers_separators,
)

BATCH_BYTES = 16 << 20

_BYTES_PER_CALL = 256 << 10


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer wrapper that returns only encoding `lengths`. Texts can be split safely before its `separators`."""

    lengths: Callable[[list[str]], list[int]]
    separators: str

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must not be null."""
        pieces, text_starts = split_at_separators(texts, self.separators)
        dict_encoded = pieces.dictionary_encode()
        prefixed_pieces = pc.binary_replace_slice(
            dict_encoded.dictionary, 0, 0, CONTEXT_PREFIX
        )
        counts = (self._encode(prefixed_pieces) - self.lengths([CONTEXT_PREFIX])[0])[
            dict_encoded.indices.to_numpy()
        ]
        counts[text_starts] = self._encode(pieces.take(text_starts))
        return np.add.reduceat(counts, text_starts)

    def _encode(self, pieces: pa.Array) -> np.ndarray:
        return np.concatenate(
            [
                self.lengths(batch.to_pylist())
                for _, batch in iter_byte_batches(pieces, _BYTES_PER_CALL)
            ]
        )


def load_counter(model: bytes, suffix: str) -> TokenCounter:
    """Load a token counter from the contents of a SentencePiece `.model` file or a Tokenizers `.json` file."""
    return _LOADERS[suffix](model)


def token_count(
    spark: SparkSession, text: Column, tokenizer: str, folder: str | None = None
) -> Column:
    """Return a text's token count without added special tokens, truncation or padding, or 0 for null.

    `tokenizer` is a file path or a file name in `folder`, which defaults to the TOKENIZER_DIR environment variable.
    The file is read on the driver and broadcast, so executors need only the tokenizer library.
    """
    register_pickle_by_value()
    model = broadcast_tokenizer(spark, tokenizer, folder)

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load_counter(*model.value)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        counter.count(batch)
                        for _, batch in iter_byte_batches(texts, BATCH_BYTES)
                    ]
                )
            )

    return count_tokens.asNondeterministic()(
        F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = 4096, folder: str | None = None
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and an `over_limit` flag for each input row.

    Null and empty texts have 0 bytes and 0 tokens, and a token count equal to `limit` is not flagged. Texts are
    never truncated, and a span without a safe boundary is encoded in one piece. Null ids and duplicate rows are
    counted like any other. Empty input gives an empty result, and other columns are ignored.
    """
    counts = docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        token_count(docs.sparkSession, F.col("text"), tokenizer, folder).alias(
            "n_tokens"
        ),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def _load_sentencepiece_counter(model: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    separators = sentencepiece_separators(processor)
    return TokenCounter(
        lambda texts: list(map(len, processor.encode(texts, num_threads=1))), separators
    )


def _load_tokenizers_counter(model: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_encoded_lengths(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    return TokenCounter(get_encoded_lengths, tokenizers_separators(tokenizer))


_LOADERS = {
    SENTENCEPIECE: _load_sentencepiece_counter,
    TOKENIZERS: _load_tokenizers_counter,
}
