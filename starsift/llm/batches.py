"""Vectorised steps on the Arrow batches of texts that a task receives."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut a sequence into runs whose sizes add up to about `limit`: less than that plus the last item."""
    run = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def iter_byte_batches(
    texts: pa.Array, limit: int = BATCH_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """The texts, none of them null, in slices of about `limit` bytes, so that working memory stays level."""
    for rows in split_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 1, limit
    ):
        yield rows, texts[rows]


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which they begin followed by that of the end."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split at ASCII white space. Returns each word's row and vocabulary index, and that vocabulary."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten().dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    indexes = words.indices.to_numpy()
    real = (pc.binary_length(words.dictionary).to_numpy() > 0)[indexes]
    return rows[real], indexes[real], words.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return pd.util.hash_array(values, categorize=False).view(np.int64)


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """A mask of the first element of each run of equal values."""
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return first


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; for integers several times faster than `np.unique`."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of `values` as an Arrow array of lists."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """So many consecutive numbers from each start, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The exact sums of consecutive runs of integers. An empty run has the sum 0."""
    sums = np.zeros(len(lengths), np.int64)
    sums[lengths > 0] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[lengths > 0], dtype=np.int64
    )
    return sums
