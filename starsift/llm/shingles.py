"""Word shingling and prefix filtering to find near-duplicate candidates with no false negatives.

Shingles are 64-bit hashes. For two texts of 10,000 words, the probability of a hash collision between their
shingles is about 1 in 10^11.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrow import map_batches, register_pickle_by_value
from starsift.llm.batches import (
    to_list_array,
    iter_byte_batches,
    hash_strings,
    run_start_mask,
    sorted_distinct,
    split_words,
)
from starsift.llm.corpus import text_or_empty

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Extend each prefix by 1/N of the minimum overlap, so that one boilerplate line does not make a text a candidate.
_PREFIX_EXTENSION_DIVISOR = 8
_SHINGLES_PER_BUCKET = 4_000_000
_MIN_BUCKETS = 64
# Sentinel owner for a shingle already known to occur in multiple texts.
_MULTIPLE_OWNERS = 0

_BUCKET_SCHEMA = "bucket BIGINT, shingles ARRAY<BIGINT>, owners ARRAY<BIGINT>, credited ARRAY<BIGINT>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `width`-word shingles have a Jaccard similarity of at least `percent`."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size shares with any matching set."""
        return F.floor((size * self.percent + 99) / 100)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted distinct shingles. A-Z is lower-cased; fewer than `width` words form one shingle."""
        row_indexes, vocab_indexes, vocabulary = split_words(texts)
        word_hashes = hash_strings(pc.ascii_lower(vocabulary)).view(np.uint64)[
            vocab_indexes
        ]
        offsets = np.searchsorted(row_indexes, np.arange(len(texts) + 1))
        words_remaining = offsets[row_indexes + 1] - np.arange(len(word_hashes))
        shingles = np.zeros_like(word_hashes)
        for step in range(self.width):
            shingles += np.roll(word_hashes, -step) * (words_remaining > step)
            shingles *= _GOLDEN_RATIO_64
            shingles ^= shingles >> np.uint64(32)
        signed_shingles = shingles.view(np.int64)
        return [
            sorted_distinct(
                signed_shingles[start : max(end - self.width + 1, min(start + 1, end))]
            )
            for start, end in pairwise(offsets.tolist())
        ]

    def set_of(self, text: Column) -> Column:
        """Return the distinct shingles of a non-null text as an array."""

        def shingle_sets(texts: pa.Array) -> pa.Array:
            sets = [
                shingles
                for _, batch in iter_byte_batches(texts)
                for shingles in self.sets(batch)
            ]
            return pa.array(sets, pa.list_(pa.int64()))

        return map_batches(text, shingle_sets, pa.list_(pa.int64()))

    def size_of(self, text: Column) -> Column:
        """Count the distinct shingles of a non-null text."""

        def set_sizes(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    len(shingles)
                    for _, batch in iter_byte_batches(texts)
                    for shingles in self.sets(batch)
                ],
                pa.int64(),
            )

        return map_batches(text, set_sizes, pa.int64())


def find_candidate_texts(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter `texts` (`text_hash`, `n_shingles`) to rows that may match a different text, with no false negatives.

    If two sets share `o` shingles, the `k` smallest shared ones are among the `size - o + k` smallest of each set.
    Only that prefix, about a third of a set, is shuffled, and a text is a candidate if `k` of its prefix shingles
    also occur in other prefixes. Each batch emits a shingle at most once, which avoids hot keys.
    """
    register_pickle_by_value()
    total_shingles = texts.agg(F.sum("n_shingles")).first()[0] or 0
    num_buckets = max(total_shingles // _SHINGLES_PER_BUCKET, _MIN_BUCKETS)

    def bucket_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_byte_batches(batch["text"]):
                prefixes = [
                    _prefix(shingles, similarity.percent)
                    for shingles in similarity.sets(chunk)
                ]
                owners = np.repeat(
                    batch["text_hash"][rows].to_numpy(),
                    [len(prefix) for prefix in prefixes],
                )
                if len(owners):
                    yield _build_bucket_batch(
                        *_merge_shingle_owners(np.concatenate(prefixes), owners),
                        num_buckets,
                    )

    hashed = docs.select(
        F.xxhash64(text_or_empty()).alias("text_hash"), text_or_empty().alias("text")
    )
    bucketed = hashed.mapInArrow(bucket_prefixes, _BUCKET_SCHEMA)
    partial_counts = bucketed.groupBy("bucket").applyInArrow(
        _count_shared, "text_hash BIGINT, shared BIGINT"
    )
    shared_counts = partial_counts.groupBy("text_hash").agg(
        F.sum("shared").alias("shared")
    )
    min_match_size = similarity.least_overlap(F.col("n_shingles"))
    min_shared = 1 + F.floor(
        similarity.least_overlap(min_match_size) / _PREFIX_EXTENSION_DIVISOR
    )
    return (
        texts.join(shared_counts, "text_hash")
        .filter(F.col("shared") >= min_shared)
        .drop("shared")
    )


def _prefix(shingles: np.ndarray, percent: int) -> np.ndarray:
    min_overlap = (len(shingles) * percent + 99) // 100
    return shingles[
        : len(shingles) - min_overlap + 1 + min_overlap // _PREFIX_EXTENSION_DIVISOR
    ]


def _merge_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, their owners, and the owners of newly shared shingles (once per shingle)."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    is_new_pair = run_start_mask(shingles) | run_start_mask(owners)
    shingles = shingles[is_new_pair]
    owners = owners[is_new_pair]
    is_first = run_start_mask(shingles)
    is_shared = ~(is_first & np.roll(is_first, -1))
    return (
        shingles[is_first],
        np.where(is_shared, _MULTIPLE_OWNERS, owners)[is_first],
        owners[is_shared & (owners != _MULTIPLE_OWNERS)],
    )


def _build_bucket_batch(
    shingles: np.ndarray,
    owners: np.ndarray,
    matched_owners: np.ndarray,
    num_buckets: int,
) -> pa.RecordBatch:
    """Build one row per bucket, sorted by owner for compression. All `matched_owners` are stored in a single row."""
    bucket_ids = shingles % num_buckets
    order = np.lexsort((owners, bucket_ids))
    distinct_buckets, sizes = np.unique(bucket_ids, return_counts=True)
    stores_matches = np.arange(len(distinct_buckets)) == np.bitwise_xor.reduce(
        shingles
    ) % len(distinct_buckets)
    return pa.record_batch(
        {
            "bucket": distinct_buckets,
            "shingles": to_list_array(shingles[order], sizes),
            "owners": to_list_array(owners[order], sizes),
            "credited": to_list_array(
                np.sort(matched_owners), stores_matches * len(matched_owners)
            ),
        }
    )


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a bucket's shared shingles per text, keeping only distinct ones in memory. Counts are upper bounds."""
    shingles = owners = np.empty(0, np.int64)
    for batch in batches:
        columns = {
            name: batch[name].flatten().to_numpy()
            for name in ("shingles", "owners", "credited")
        }
        shingles, owners, matched_owners = _merge_shingle_owners(
            np.r_[shingles, columns["shingles"]], np.r_[owners, columns["owners"]]
        )
        text_hashes, counts = np.unique(
            np.r_[matched_owners, columns["credited"]], return_counts=True
        )
        yield pa.record_batch({"text_hash": text_hashes, "shared": counts})
