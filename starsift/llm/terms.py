"""Extract terms (words and their stems) from texts and find the terms that predict a label."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrow import register_pickle_by_value
from starsift.llm.batches import (
    iter_byte_batches,
    hash_strings,
    run_start_mask,
    sorted_distinct,
    split_words,
)

# Prefixes of these lengths approximate stems in any language that inflects with suffixes.
STEM_LENGTHS = (6, 4)
# A word or stem that is frequent within a text also yields a "dense" term, flagged by the lowest bit of its hash.
DENSE_COUNT = 2
DENSE_SHARE = 0.007
_DENSE = 1
_ROW_BITS = 0xFFFFFFFF

_PUNCTUATION_TO_SPACE = np.array(
    [code if code > 127 or chr(code).isalnum() else 32 for code in range(256)], np.uint8
)
_OUTER_MARKS = "«»“”„‘’‚…–—¡¿·•。、！？ "


def find_term_occurrences(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse document-term matrix as row indices, term indices and the sorted term hashes they refer to.

    The (row, term) pairs are distinct and grouped by term. `vocabulary`, a sorted hash array, restricts the terms.
    """
    rows, word_indices, words = split_words(_strip_punctuation(texts))
    forms = pc.utf8_lower(pc.utf8_trim(words, _OUTER_MARKS))
    form_indices = np.arange(len(words))
    hashes = [hash_strings(forms)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(forms, 0, length).dictionary_encode()
        forms = stems.dictionary
        form_indices = stems.indices.to_numpy()[form_indices]
        hashes.append((hash_strings(forms) ^ length << 1)[form_indices])

    all_hashes = np.concatenate(hashes) & ~_DENSE
    base_terms = sorted_distinct(
        all_hashes if vocabulary is None else vocabulary & ~_DENSE
    )
    pairs = []
    for word_to_term in (
        pc.index_in(all_hashes, pa.array(base_terms))
        .fill_null(-1)
        .to_numpy()
        .reshape(len(hashes), len(words))
    ):
        is_match = (word_to_term >= 0)[word_indices]
        pairs.append(
            word_to_term[word_indices[is_match]].astype(np.int64) << 33 | rows[is_match]
        )
    sorted_pairs = np.sort(np.concatenate(pairs))
    starts = np.flatnonzero(run_start_mask(sorted_pairs))
    distinct_pairs = sorted_pairs[starts]
    counts = np.diff(starts, append=len(sorted_pairs))
    is_dense = (
        counts
        >= np.maximum(DENSE_SHARE * np.bincount(rows), DENSE_COUNT)[
            distinct_pairs & _ROW_BITS
        ]
    )
    distinct_pairs = np.r_[distinct_pairs, distinct_pairs[is_dense] | _DENSE << 32]

    rows = distinct_pairs & _ROW_BITS
    term_indices = distinct_pairs >> 32
    terms = np.column_stack([base_terms, base_terms | _DENSE]).ravel()
    if vocabulary is None:
        return rows, term_indices, terms
    term_indices = (
        pc.index_in(terms, pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)[term_indices]
    )
    return rows[term_indices >= 0], term_indices[term_indices >= 0], vocabulary


def words_to_terms(words: pa.Array) -> np.ndarray:
    """Return the term hashes of the given lowercase words."""
    return hash_strings(words) & ~_DENSE


def find_predictive_terms(examples: DataFrame, min_lift: float) -> DataFrame:
    """Return the terms that predict the `label` (0 to 1) of a `text`, with their `support` and `surprise`.

    A term's positive rate must close at least `min_lift` of the gap between the base rate and 1. `support` counts
    its positive texts, with near-duplicates usually counted once. `surprise` is the log-likelihood ratio of its
    rate against the base rate at that sample size.
    """
    register_pickle_by_value()
    num_texts, num_positives = examples.agg(F.count("*"), F.sum("label")).first()
    base_rate = ((num_positives or 0) + 0.5) / (num_texts + 1)
    counts = (
        examples.select("text", F.col("label").cast("double"))
        .mapInArrow(
            _count_terms, "term BIGINT, texts BIGINT, positives DOUBLE, families BIGINT"
        )
        .groupBy("term")
        .agg(
            F.sum("texts").alias("texts"),
            F.sum("positives").alias("positives"),
            F.bit_or("families").alias("families"),
        )
    )
    # Estimate the number of near-duplicate clusters by linear counting. A saturated bitmap counts all positive texts.
    support = F.expr(
        "greatest(bit_count(families), least(positives, floor(-64 * ln(1 - bit_count(families) / 64))))"
    )
    rate = F.col("positives") / F.col("texts")
    kl_divergence = rate * F.log(rate / base_rate) + F.coalesce(
        (1 - rate) * F.log((1 - rate) / (1 - base_rate)), F.lit(0)
    )
    return counts.filter(rate >= base_rate + min_lift * (1 - base_rate)).select(
        "term",
        support.alias("support"),
        (support / rate * kl_divergence).alias("surprise"),
    )


def _strip_punctuation(texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    cleaned = _PUNCTUATION_TO_SPACE.take(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    )
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(cleaned)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms per batch. A positive text sets one of 64 bits by MinHash, so near-duplicates tend to share it."""
    for batch in batches:
        for row_slice, texts in iter_byte_batches(batch["text"]):
            rows, term_indices, hashes = find_term_occurrences(texts)
            if len(rows):
                labels = batch["label"][row_slice].to_numpy()
                starts = np.flatnonzero(run_start_mask(term_indices))
                min_term_indices = np.full(len(texts), len(hashes) - 1)
                np.minimum.at(min_term_indices, rows, term_indices)
                cluster_bits = (labels >= 0.5).astype(np.int64) << (
                    hashes[min_term_indices] >> 1 & 63
                )
                yield pa.record_batch(
                    {
                        "term": hashes[term_indices[starts]],
                        "texts": np.diff(starts, append=len(term_indices)),
                        "positives": np.add.reduceat(labels[rows], starts),
                        "families": np.bitwise_or.reduceat(cluster_bits[rows], starts),
                    }
                )
