"""Exact Jaccard similarity self-join on word shingles, using set relations to skip redundant work.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join", 2017:

1. Deduplicate identical texts and prune those with too little corpus overlap (`shingles.find_candidate_texts`).
2. Sort each remaining set by ascending shingle frequency and group similar sets into blocks of bounded size.
3. Split each prefix shingle's posting list into skip blocks by set size and position. A probe reads the header
   and skips the entries if they occur too late in their sets to reach the threshold.
4. For each candidate pair of set blocks, compute the overlaps of one anchor set in full. Derive the overlaps of
   every other set from the few shingles in which it differs from the anchor.

Document pairs are never materialized as rows: each task emits only a spanning forest and per-set link counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.corpus import (
    digest,
    doc_key,
    filter_by_keys,
    join_groups_salted,
    row_key,
    text_or_empty,
    exclude_documents,
)
from starsift.llm.shingles import SimilarityConfig, find_candidate_texts
from starsift.operators.components import connected_components, find_local_roots
from starsift.sources.scratch import materialize, materialize_with_cleanup

SHINGLES_PER_BLOCK = 2**18
BUNDLE_SETS = 1024
SKIP_BLOCK_ENTRIES = 64

_MATRIX_COLUMNS = 2048


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id`, `n_links`, `is_first` and `key`.
    `component_id` is the smallest id in the component, and `n_links` counts the other rows directly linked to this
    one, including exact duplicates. `is_first` marks the component's representative document.

    Null, empty and blank texts have no shingles and no links. Texts are never truncated, and the threshold is
    inclusive. Each row is treated as a document, so duplicate rows link to each other. Null ids link normally but
    sort last. Empty input returns an empty result; other columns are ignored.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _build_clusters(docs, similarity)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the representative document of each `cluster_near_duplicates` component, with all its columns.

    Rows with the same id and text are deduplicated to one row.
    """
    key_counts = (
        cluster_near_duplicates(docs, similarity).groupBy("key", "is_first").count()
    )
    duplicate_keys = materialize(key_counts.filter("NOT is_first OR count > 1"))
    packed = docs.select(
        doc_key().alias("key"), row_key().alias("row_key"), F.struct("*").alias("row")
    )
    repeated_representatives = filter_by_keys(
        packed, duplicate_keys.filter("is_first"), "key"
    )
    deduplicated = repeated_representatives.groupBy("key").agg(
        F.min_by("row", "row_key").alias("row")
    )
    return exclude_documents(docs, duplicate_keys).union(deduplicated.select("row.*"))


def _build_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    text = text_or_empty()
    keyed = docs.select(
        doc_key().alias("key"), digest(text).alias("digest"), text.alias("text")
    )
    rows = materialize(
        keyed.select(
            "key", "digest", similarity.size_of(F.col("text")).alias("n_shingles")
        )
    )
    first = F.min(F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")).alias(
        "first"
    )
    texts = materialize(
        rows.groupBy("digest", "key.text_hash", "n_shingles").agg(
            first, F.count("*").alias("copies")
        )
    )
    sets = materialize(
        find_candidate_texts(docs, texts, similarity).withColumn(
            "set_id", F.monotonically_increasing_id()
        )
    )

    members = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _assign_blocks(_rank_shingles(docs, sets, similarity)),
    )
    matches = materialize(
        _verify_candidates(
            members, _find_candidate_pairs(members, similarity), similarity.percent
        )
    )
    clusters = texts.select("digest", "first", "copies").join(
        _resolve_components(sets, matches), "digest", "left"
    )

    has_words = F.col("n_shingles") > 0
    representative = F.when(has_words, F.coalesce("leader", "first")["key"]).otherwise(
        F.col("key")
    )
    return join_groups_salted(rows, clusters, "digest", "copies", "key").select(
        "key.doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        F.when(has_words, F.expr("coalesce(links, 0) + copies - 1"))
        .otherwise(0)
        .alias("n_links"),
        (representative == F.col("key")).alias("is_first"),
        "key",
    )


def _rank_shingles(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Sort each set's `shingles` by ascending frequency, drop those unique to it, and assign its `family`.

    The family is a blocking key: the smallest of the set's shingles with near-median frequency. Near duplicates
    usually share it, since edits and boilerplate fall outside that range. It affects only join performance.
    """
    texts = docs.select(
        F.xxhash64(text_or_empty()).alias("text_hash"), text_or_empty().alias("text")
    )
    candidate_texts = filter_by_keys(texts, sets, "text_hash")
    distinct_texts = candidate_texts.select(
        digest(F.col("text")).alias("digest"), "text"
    ).dropDuplicates(["digest"])
    set_texts = materialize(
        distinct_texts.join(sets, "digest").select("set_id", "text")
    )
    postings = set_texts.select(
        "set_id", F.explode(similarity.set_of(F.col("text"))).alias("shingle")
    )
    frequencies = (
        postings.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    )
    ranked = (
        join_groups_salted(postings, frequencies, "shingle", "sets", "set_id")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("ranked"))
        .join(sets.select("set_id", "n_shingles", "copies"), "set_id")
        .filter(F.size("ranked") >= similarity.least_overlap(F.col("n_shingles")))
    )
    median = F.expr("ranked[size(ranked) DIV 2].sets")
    near_median = F.filter(
        "ranked", lambda entry: entry["sets"].between(median / 2, median * 2)
    )
    family = F.array_min(near_median["shingle"]).alias("family")
    return materialize(
        ranked.select(
            "set_id",
            "n_shingles",
            "copies",
            F.col("ranked.shingle").alias("shingles"),
            family,
        )
    )


def _assign_blocks(ranked: DataFrame) -> DataFrame:
    """Hash-partition each family into blocks of up to roughly `SHINGLES_PER_BLOCK` shingles or `BUNDLE_SETS` sets.

    The high bits of the block id (`bundle`) increase with family size, so the lower id identifies the smaller block.
    """
    weight = F.sum(
        F.greatest("n_shingles", F.lit(SHINGLES_PER_BLOCK // BUNDLE_SETS))
    ).alias("weight")
    families = ranked.groupBy("family").agg(weight, F.count("*").alias("sets"))
    bucket = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("weight") / SHINGLES_PER_BLOCK))
    block_id = F.shiftleft(F.floor(F.log2("weight")), 56) + F.shiftrightunsigned(
        F.xxhash64("family", bucket), 8
    )
    weighted_sets = join_groups_salted(ranked, families, "family", "sets", "set_id")
    return weighted_sets.select(
        block_id.alias("bundle"), "set_id", "n_shingles", "copies", "shingles"
    )


def _find_candidate_pairs(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the block pairs (`light`, `heavy`) that pass the prefix and positional filters.

    `reach` expresses an entry's position as a size bound: the size of the largest set that could match if this
    were their first common shingle. It decreases as the position increases.
    """
    prefix_length = (
        F.size("shingles") - similarity.least_overlap(F.col("n_shingles")) + 1
    )
    prefixes = members.select(
        "bundle",
        "n_shingles",
        F.size("shingles").alias("shared"),
        F.slice("shingles", 1, prefix_length.cast("int")).alias("prefix"),
    ).select(
        "bundle",
        "n_shingles",
        "shared",
        F.posexplode("prefix").alias("position", "shingle"),
    )
    reach = F.expr(
        f"(shared - position) * {100 + similarity.percent}L DIV {similarity.percent} - n_shingles"
    )
    entries = prefixes.groupBy("shingle", "bundle").agg(
        F.min("n_shingles").alias("size"), F.max(reach).alias("reach")
    )

    # The larger set of a pair is the probe side, so only index entries that can match a set of their own size.
    indexed = entries.filter("reach >= size").withColumn(
        "band", F.floor(4 * F.log2("size"))
    )
    rank = F.row_number().over(
        Window.partitionBy("shingle", "band").orderBy(F.desc("reach"), "bundle")
    )
    skip_blocks = (
        indexed.withColumn("block", F.ceil(rank / SKIP_BLOCK_ENTRIES))
        .groupBy("shingle", "band", "block")
        .agg(
            F.min(F.struct("size", "bundle")).alias("smallest"),
            F.max("reach").alias("furthest"),
            F.collect_list(F.struct("size", "bundle", "reach")).alias("entries"),
        )
    )
    probe_hits = entries.join(skip_blocks, "shingle").filter(
        "smallest < struct(size, bundle) AND smallest.size <= reach AND size <= furthest"
    )
    predicate = "struct(e.size, e.bundle) < struct(size, bundle) AND e.size <= reach AND size <= e.reach"
    pairs = probe_hits.selectExpr(
        "bundle", f"explode(filter(entries, e -> {predicate}).bundle) AS other"
    )
    return pairs.selectExpr(
        "least(bundle, other) AS light", "greatest(bundle, other) AS heavy"
    ).distinct()


def _verify_candidates(
    members: DataFrame, candidates: DataFrame, threshold_pct: int
) -> DataFrame:
    """Compare each block with itself and its candidates, returning `set_id`, a local `root` and `links`."""
    sets = F.collect_list(F.struct("set_id", "n_shingles", "copies", "shingles")).alias(
        "sets"
    )
    blocks = materialize(members.groupBy("bundle").agg(sets))
    # Join the larger block last so it is shuffled only once, regardless of its number of candidates.
    cross_pairs = candidates.join(blocks.toDF("light", "others"), "light").join(
        blocks.toDF("heavy", "sets"), "heavy"
    )
    self_pairs = blocks.filter(F.size("sets") > 1).select(
        "sets", F.lit(None).alias("others")
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["sets"], batch["others"])
            if results := [
                _compare_blocks(left.values, right.values, threshold_pct)
                for left, right in pairs
            ]:
                yield pa.record_batch(
                    list(np.hstack(results)), ["set_id", "root", "links"]
                )

    block_pairs = cross_pairs.select("sets", "others").union(self_pairs)
    return block_pairs.mapInArrow(
        verify_batches, "set_id BIGINT, root BIGINT, links BIGINT"
    )


def _compare_blocks(
    sets: pa.StructArray, other_sets: pa.StructArray | None, threshold_pct: int
) -> np.ndarray:
    """Compute the `_verify_candidates` output for two blocks, or within one block if `other_sets` is None."""
    all_sets = sets if other_sets is None else pa.concat_arrays([sets, other_sets])
    ids, sizes, copies = (
        all_sets.field(name).to_numpy() for name in ("set_id", "n_shingles", "copies")
    )
    left = slice(0, len(sets))
    right = slice(0 if other_sets is None else len(sets), len(all_sets))
    overlaps = compute_overlaps_from_anchor(all_sets.field("shingles"), left, right)
    adjacency = (100 + threshold_pct) * overlaps >= threshold_pct * (
        sizes[left, None] + sizes[right]
    )
    if other_sets is None:
        np.fill_diagonal(adjacency, False)
    link_counts = np.zeros(len(all_sets), np.int64)
    link_counts[left], link_counts[right] = (
        adjacency @ copies[right],
        copies[left] @ adjacency,
    )
    rows, columns = np.nonzero(adjacency)
    roots = find_local_roots(rows, columns + right.start, len(all_sets))
    return np.stack([ids, ids[roots], link_counts])[:, link_counts > 0]


def compute_overlaps_from_anchor(
    sets: pa.ListArray, left: slice, right: slice
) -> np.ndarray:
    """Return the pairwise intersection sizes of `sets[left]` and `sets[right]`.

    Only the anchor `a`, the set closest to the majority, is intersected with every set. The other overlaps use
    |x & y| = |a & y| - |a - x| + |(x ^ a) & (y ^ a)|, which is cheap because near duplicates have few differences.
    """
    sizes = sets.value_lengths().to_numpy()
    set_idx = np.repeat(np.arange(len(sets)), sizes)
    _, shingle_idx, frequencies = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    majority_counts = np.bincount(
        set_idx[2 * frequencies[shingle_idx] > len(sets)], minlength=len(sets)
    )
    anchor = shingle_idx[set_idx == np.argmax(2 * majority_counts - sizes)]

    anchor_pos = np.full(len(frequencies), -1)
    anchor_pos[anchor] = np.arange(len(anchor))
    in_anchor = anchor_pos[shingle_idx] >= 0
    is_missing = np.ones((len(sets), len(anchor)), bool)
    is_missing[set_idx[in_anchor], anchor_pos[shingle_idx[in_anchor]]] = False
    missing_counts = is_missing.sum(axis=1)
    anchor_overlaps = len(anchor) - missing_counts[right]

    missing_set_idx, missing_pos = np.nonzero(is_missing)
    edits = (
        np.r_[set_idx[~in_anchor], missing_set_idx],
        np.r_[shingle_idx[~in_anchor], anchor[missing_pos]],
    )
    return (
        anchor_overlaps
        - missing_counts[left, None]
        + _count_common_edits(*edits, left, right)
    )


def _count_common_edits(
    set_idx: np.ndarray, shingle_idx: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Count the edits shared by each pair of left and right sets, using tiled matrix multiplication."""
    counts = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
    shared_shingles = np.intersect1d(
        shingle_idx[set_idx < left.stop], shingle_idx[set_idx >= right.start]
    )
    is_shared = np.isin(shingle_idx, shared_shingles)
    set_idx = set_idx[is_shared]
    tile_idx, column_idx = np.divmod(
        np.searchsorted(shared_shingles, shingle_idx[is_shared]), _MATRIX_COLUMNS
    )
    for tile in range(tile_idx.max(initial=-1) + 1):
        in_tile = tile_idx == tile
        matrix = np.zeros((right.stop, column_idx[in_tile].max() + 1), np.float32)
        matrix[set_idx[in_tile], column_idx[in_tile]] = 1
        counts += (matrix[left] @ matrix[right].T).astype(np.int64)
    return counts


def _resolve_components(sets: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `links` and the component representative (`leader`) for each `digest` linked to another text."""
    roots = connected_components(matches.select("set_id", "root")).toDF(
        "set_id", "root"
    )
    link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked = materialize(
        sets.join(link_counts, "set_id")
        .join(roots, "set_id", "left")
        .select("digest", "first", "links", F.coalesce("root", "set_id").alias("root"))
    )
    representatives = linked.groupBy("root").agg(
        F.min("first").alias("leader"), F.count("*").alias("sets")
    )
    return join_groups_salted(linked, representatives, "root", "sets", "digest").select(
        "digest", "links", "leader"
    )
