"""Near-duplicate removal using SimHash over word shingles.

Each text is read once and reduced to an eight-byte fingerprint. Fingerprints are deduplicated before the neighbour
search, so any number of exact duplicates counts as one point. The search is implemented in `popcount_grid`.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starsift.functions.arrow import map_batches
from starsift.llm.batches import (
    iter_byte_batches,
    concat_ranges,
    run_start_mask,
    get_utf8_buffers,
)
from starsift.llm.corpus import doc_key, join_groups_salted, exclude_documents
from starsift.llm.popcount_grid import BITS, find_spanning_edges
from starsift.operators.components import connected_components
from starsift.sources.scratch import materialize

SEED = 42

_BATCH_BYTES = 1 << 20
_SHINGLES_PER_BATCH = 1 << 15
_SPACE = ord(" ")
# Eight one-byte counters are packed into a 64-bit word. This limit prevents overflow.
_MAX_VOTES_PER_BATCH = 255
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def shingle_simhash(text: Column, width: int = 3) -> Column:
    """Compute a text's BIGINT fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is `width` space-joined words with A-Z lower-cased, weighted by its frequency. Shorter texts form a
    single shingle. Null texts and texts with no words hash to 0.
    """
    if width < 1:
        raise ValueError("width must be positive")

    def shingle_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(batch, width)
                    for _, batch in iter_byte_batches(texts, _BATCH_BYTES)
                ]
            )
        )

    return map_batches(
        F.make_valid_utf8(F.coalesce(text, F.lit(""))), shingle_fingerprints, pa.int64()
    )


def cluster_by_simhash(
    docs: DataFrame, radius: int = 2, width: int = 3, segments: int | None = None
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each input row.

    Documents match if their fingerprints are within Hamming distance `radius`. Each connected component is
    identified by its smallest id, and its size is its row count. No match is missed, regardless of `segments`.

    Null, empty and blank texts hash to 0, which is matched like any other fingerprint. Tied bits are 0, and texts are
    never truncated. Duplicate rows are counted separately; sharing an id does not make rows match. `component_id` is
    null only if all ids in the component are null. Empty input produces an empty result. Other columns are ignored.
    """
    clusters = _build_clusters(docs, radius, width, segments)
    return clusters.selectExpr(
        "key.doc_id",
        "fingerprint",
        "first.key.doc_id AS component_id",
        "component_size",
    )


def drop_simhash_duplicates(
    docs: DataFrame, radius: int = 2, width: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each `cluster_by_simhash` component, with all its columns.

    If different texts share that id, the one with the lowest hash is kept. Rows with the same id and text count as
    one document and are kept or dropped together.
    """
    return exclude_documents(
        docs, _build_clusters(docs, radius, width, None).filter("key != first.key")
    )


def _build_clusters(
    docs: DataFrame, radius: int, width: int, segments: int | None
) -> DataFrame:
    fingerprint = shingle_simhash(F.col("text"), width).alias("fingerprint")
    rows = materialize(
        docs.select(
            doc_key().alias("key"),
            fingerprint,
            F.monotonically_increasing_id().alias("no"),
        )
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    groups = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), F.count("*").alias("copies")
        )
    )

    roots = connected_components(
        find_spanning_edges(groups, radius, segments)
    ).withColumnRenamed("node", "fingerprint")
    labelled = materialize(
        groups.join(roots, "fingerprint", "left").withColumn(
            "root", F.nvl("root", "fingerprint")
        )
    )
    components = labelled.groupBy("root").agg(
        F.min("rank").alias("first"),
        F.sum("copies").alias("component_size"),
        F.count("*").alias("members"),
    )
    membership = join_groups_salted(
        labelled, components, "root", "members", "fingerprint"
    )
    return join_groups_salted(
        rows, membership.drop("rank", "root", "members"), "fingerprint", "copies", "no"
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    normalized, word_ends, word_counts = _normalize_words(texts)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    row_indexes = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = concat_ranges(np.cumsum(word_counts) - word_counts, shingle_counts)
    starts = np.r_[0, word_ends + 1][first_words]
    ends = word_ends[first_words + np.minimum(word_counts, width)[row_indexes] - 1]

    bit_counts = np.zeros((len(texts), BITS), np.int64)
    for offset in range(0, len(row_indexes), _SHINGLES_PER_BATCH):
        batch = slice(offset, offset + _SHINGLES_PER_BATCH)
        shingles = [
            normalized[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        _add_votes(
            bit_counts,
            row_indexes[batch],
            np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles)
            ),
        )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _normalize_words(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return a buffer of lower-cased, space-terminated words, their end offsets, and each text's word count."""
    utf8, offsets = get_utf8_buffers(pc.ascii_lower(texts))
    utf8 = np.insert(utf8, offsets[1:], _SPACE)
    is_whitespace = (utf8 == _SPACE) | (utf8 >= ord("\t")) & (utf8 <= ord("\r"))
    is_word_end = is_whitespace & ~np.roll(is_whitespace, 1)
    word_counts = np.diff(
        np.searchsorted(np.flatnonzero(is_word_end), offsets + np.arange(len(offsets)))
    )
    keep_mask = is_word_end | ~is_whitespace
    normalized = utf8[keep_mask]
    word_ends = np.flatnonzero(is_word_end[keep_mask])
    normalized[word_ends] = _SPACE
    return normalized.tobytes(), word_ends, word_counts


def _add_votes(
    bit_counts: np.ndarray, row_indexes: np.ndarray, hashes: np.ndarray
) -> None:
    """Add the set bits of each row's hashes to `bit_counts`, in eight passes that each cover one bit of every byte."""
    is_batch_start = run_start_mask(row_indexes)
    is_batch_start[::_MAX_VOTES_PER_BATCH] = True
    starts = np.flatnonzero(is_batch_start)
    for bit in range(8):
        packed_counts = np.add.reduceat(
            hashes >> np.uint64(bit) & _LOWEST_BIT_OF_EACH_BYTE, starts
        )
        np.add.at(
            bit_counts[:, bit::8],
            row_indexes[starts],
            packed_counts.astype("<u8").view(np.uint8).reshape(-1, 8),
        )
