"""Map tokens between two vocabularies by counting how often they align in a corpus.

A link is an A token and a B token that end at the same byte: the last two of a `token_alignment` group. The A id
most often linked to a B id is its best match for transferring embeddings or logits between models.

Of two linked tokens, one is a suffix of the other. The number of distinct id pairs is therefore bounded by roughly
the total byte length of both vocabularies (a few hundred thousand), regardless of corpus size. This limits both each
task's output to the single shuffle and the size of the broadcast table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starsift.functions.arrow import map_batches
from starsift.llm.batches import (
    to_list_array,
    split_by_size,
    run_start_mask,
    segment_sums,
)
from starsift.llm.token_alignment import align_text
from starsift.sources.scratch import materialize

# Bits per token id. A pair packs the A id above the B id, leaving the high bits free for a row index.
_ID_BITS = 21
_PAIRS_PER_BATCH = 1 << 20

_SUMMARY_TYPE = pa.struct(
    {
        **dict.fromkeys(("n_a", "n_b", "n_groups"), pa.int64()),
        "groups_sha256": pa.string(),
        "pairs": pa.list_(pa.int64()),
        "uses": pa.list_(pa.int32()),
    }
)
_AGREEMENT_TYPE = pa.struct(
    dict.fromkeys(("n_links", "n_best", "count_sum"), pa.int64())
)


@dataclass(frozen=True)
class TokenLinks:
    """The links of a corpus: materialized summaries of its `documents` and the `count` of each `pair` of ids."""

    documents: DataFrame
    counts: DataFrame

    def id_pairs(self) -> DataFrame:
        """Return each linked `a_id` and `b_id` with its `count`. `is_best` flags the highest count per B id."""
        return self.counts.select("a_id", "b_id", "count", "is_best")

    def per_document(self) -> DataFrame:
        """Return `doc_id`, the counts of tokens, groups, links and best links, the links' `count_sum`, and a digest.

        `groups_sha256` hashes the ids serialized as `a1,a2|b1;a3|b2,b3`, and is empty if there are no tokens.
        """
        table = self.counts.select("pair", "count", "is_best").toArrow()
        broadcast_counts = self.counts.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in table.columns]
        )

        def look_up_links(links: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _compute_agreement(chunk, *broadcast_counts.value)
                    for chunk in _iter_link_batches(links)
                ]
            )

        agreement = map_batches(
            F.struct("pairs", "uses"), look_up_links, _AGREEMENT_TYPE
        )
        scored = self.documents.withColumn("links", agreement)
        return scored.select(
            "doc_id", "n_a", "n_b", "n_groups", "links.*", "groups_sha256"
        )


def link_tokens(
    docs: DataFrame, a: str, b: str, folder: str | None = None
) -> TokenLinks:
    """Align each document once with tokenizers `a` and `b`, and count the links across the corpus.

    Null and empty texts, and those that a tokenizer cannot round-trip, have no tokens and all counts 0. Texts are
    never truncated. Duplicate rows and null ids are counted like any other. Pairs that tie for the highest count
    are all marked best. Empty input gives empty results, and other columns are ignored.
    """

    @F.arrow_udf(from_arrow_type(_SUMMARY_TYPE))
    def summarise(alignments: Iterator[pa.Array]) -> Iterator[pa.Array]:
        formatter = _TokenIdFormatter()
        for aligned in alignments:
            yield _summarise_alignments(aligned, formatter)

    # Spark chains both UDFs in one Python worker, so the token arrays are never sent back to the JVM.
    summary = summarise(align_text(docs.sparkSession, F.col("text"), a, b, folder))
    documents = materialize(
        docs.select("doc_id", summary.alias("summary")).select("doc_id", "summary.*")
    )

    partial_counts = documents.select("pairs", "uses").mapInArrow(
        _count_pairs, "pair BIGINT, count BIGINT"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    unpacked = counts.withColumns(
        {
            "a_id": F.shiftright("pair", _ID_BITS),
            "b_id": F.col("pair") % (1 << _ID_BITS),
        }
    )
    is_best = F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    return TokenLinks(documents, materialize(unpacked.withColumn("is_best", is_best)))


class _TokenIdFormatter:
    """Formats ids in decimal using a lookup table of eight-byte entries: digits, NUL padding and a delimiter."""

    def __init__(self) -> None:
        self._table = np.empty(0, np.uint64)

    def padded(self, ids: np.ndarray, delimiters: np.ndarray) -> np.ndarray:
        if (max_id := ids.max(initial=0)) >= len(self._table):
            self._table = np.arange(2 * max_id + 1).astype("S8").view(np.uint64)
        formatted = self._table[ids]
        formatted.view(np.uint8)[7::8] = delimiters
        return formatted


def _summarise_alignments(aligned: pa.Array, formatter: _TokenIdFormatter) -> pa.Array:
    (a_ids, a_counts, a_is_last), (b_ids, b_counts, b_is_last) = _unpack_alignment_side(
        aligned, "a"
    ), _unpack_alignment_side(aligned, "b")
    a_last_indices = np.flatnonzero(a_is_last)
    b_last_indices = np.flatnonzero(b_is_last)
    group_counts = segment_sums(a_is_last, a_counts)

    run_lengths = np.diff(
        np.column_stack([a_last_indices, b_last_indices]), axis=0, prepend=-1
    ).ravel()
    is_a = np.repeat(np.tile([True, False], len(a_last_indices)), run_lengths)
    serialized = np.empty(len(is_a), np.uint64)
    serialized[np.flatnonzero(is_a)] = formatter.padded(
        a_ids, np.frombuffer(b",|", np.uint8).take(a_is_last)
    )
    serialized[np.flatnonzero(~is_a)] = formatter.padded(
        b_ids, np.frombuffer(b",;", np.uint8).take(b_is_last)
    )
    digests = [
        (
            sha256(
                serialized[start:end].tobytes().translate(None, b"\0")[:-1]
            ).hexdigest()
            if start < end
            else ""
        )
        for start, end in pairwise(np.r_[0, np.cumsum(a_counts + b_counts)].tolist())
    ]
    links = _count_distinct_links(
        a_ids[a_last_indices].astype(np.int64) << _ID_BITS | b_ids[b_last_indices],
        group_counts,
    )
    columns = [
        *map(pa.array, (a_counts, b_counts, group_counts)),
        pa.array(digests, pa.string()),
        *links,
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_SUMMARY_TYPE))


def _unpack_alignment_side(
    aligned: pa.Array, side: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one tokenizer's ids, the token count of each text, and a mask of the last token in each group."""
    ids = aligned.field(f"{side}_ids").flatten().to_numpy()
    groups = aligned.field(f"{side}_groups")
    if ids.max(initial=0) >> _ID_BITS:
        raise ValueError(f"token ids must be below {1 << _ID_BITS}")
    counts = groups.value_lengths().to_numpy().astype(np.int64)
    is_last = np.roll(run_start_mask(groups.flatten().to_numpy()), -1)
    is_last[np.cumsum(counts)[counts > 0] - 1] = True
    return ids, counts, is_last


def _count_distinct_links(
    pairs: np.ndarray, pairs_per_doc: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return each document's distinct pairs and their occurrence counts as two list arrays."""
    sorted_keys = np.sort(
        np.repeat(np.arange(len(pairs_per_doc)) << 2 * _ID_BITS, pairs_per_doc) | pairs
    )
    starts = np.flatnonzero(run_start_mask(sorted_keys))
    distinct_keys = sorted_keys[starts]
    counts = np.diff(starts, append=len(sorted_keys)).astype(np.int32)
    lengths = np.bincount(distinct_keys >> 2 * _ID_BITS, minlength=len(pairs_per_doc))
    return to_list_array(
        distinct_keys & (1 << 2 * _ID_BITS) - 1, lengths
    ), to_list_array(counts, lengths)


def _iter_link_batches(links: pa.Array) -> Iterator[pa.Array]:
    """Split a struct array of `pairs` and `uses` into slices with similar numbers of pairs."""
    return (
        links[rows]
        for rows in split_by_size(
            links.field("pairs").value_lengths().to_numpy() + 1, _PAIRS_PER_BATCH
        )
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate pair counts per partition, so each task shuffles only one row even for the most frequent pair."""
    totals = pa.table(
        {"pair": pa.array([], pa.int64()), "count": pa.array([], pa.int64())}
    )
    for chunk in (
        chunk
        for batch in batches
        for chunk in _iter_link_batches(batch.to_struct_array())
    ):
        chunk_counts = pa.table(
            [chunk.field("pairs").flatten(), chunk.field("uses").flatten()],
            schema=totals.schema,
        )
        summed = (
            pa.concat_tables([totals, chunk_counts])
            .group_by("pair", use_threads=False)
            .aggregate([("count", "sum")])
        )
        totals = pa.table([summed["pair"], summed["count_sum"]], schema=totals.schema)
    yield from totals.to_batches()


def _compute_agreement(
    links: pa.Array, corpus_pairs: np.ndarray, counts: np.ndarray, is_best: np.ndarray
) -> pa.Array:
    pair_indices = pc.index_in(
        links.field("pairs").flatten(), pa.array(corpus_pairs)
    ).to_numpy()
    occurrences = links.field("uses").flatten().to_numpy()
    lengths = links.field("uses").value_lengths().to_numpy()
    sums = (
        segment_sums(occurrences * weights, lengths)
        for weights in (1, is_best[pair_indices], counts[pair_indices])
    )
    return pa.StructArray.from_arrays(
        list(map(pa.array, sums)), fields=list(_AGREEMENT_TYPE)
    )
