"""An exact Jaccard similarity join between two tables of word sets, using prefix filtering.

If two sets share `k` words, then under any global word order the first `w` shared words fall within the
first `size - k + w` words of both (Wang et al., "Can We Beat the Prefix Filtering?", 2012). Each set therefore
emits every combination of `w` words from that prefix as a signature, once per possible size of a matching set,
and only sets with a common signature become candidate pairs. Short sets can afford `w = k`, so every candidate
is a true match, however frequent its words are. Long sets use their rarest words.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import ceil, comb, floor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrow import map_values
from starsift.operators.keyed import lookup
from starsift.sources.scratch import materialize

# Signatures allowed per set and candidate size, which limits their width. Affects speed, never the result.
_SIGNATURE_BUDGET = 24

_SIGNATURE_PATTERN_TYPE = pa.struct(
    {"partner_size": pa.int32(), "picks": pa.list_(pa.int32())}
)


def jaccard_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of `left_words` and `right_words` whose Jaccard `similarity` is at least `threshold`.

    Both inputs need a `words` column of sorted, non-empty arrays of distinct words. Identical sets are deduplicated.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    combined = left.selectExpr("words", "true AS is_left").union(
        right.selectExpr("words", "false")
    )
    ordered = _with_rarity_order(materialize(combined.distinct()))
    sets = materialize(ordered.withColumn("set_id", F.monotonically_increasing_id()))

    patterns_col = map_values(
        "size", _patterns, pa.list_(_SIGNATURE_PATTERN_TYPE), Fraction(str(threshold))
    )
    patterns = materialize(
        sets.select("size").distinct().withColumn("choices", patterns_col)
    )
    signatures = (
        lookup(sets, patterns, ["size"])
        .selectExpr("set_id", "is_left", "size", "ordered", "inline(choices)")
        .withColumn("shared", F.expr("transform(picks, pick -> ordered[pick])"))
    )
    left_signatures = signatures.filter("is_left").selectExpr(
        "set_id AS left_id", "xxhash64(size, partner_size, shared) AS signature"
    )
    right_signatures = signatures.filter("NOT is_left").selectExpr(
        "set_id AS right_id", "xxhash64(partner_size, size, shared) AS signature"
    )
    similarity_sql = "size(array_intersect(left_words, right_words)) / size(array_union(left_words, right_words))"
    # Force a sort-merge join: Spark's size estimate ignores the explode into signatures, so a broadcast is unsafe.
    candidates = (
        left_signatures.join(right_signatures.hint("merge"), "signature")
        .drop("signature")
        .distinct()
    )
    for side in ("left", "right"):
        words = sets.selectExpr(f"set_id AS {side}_id", f"words AS {side}_words")
        candidates = candidates.join(words, f"{side}_id").drop(f"{side}_id")
    return candidates.withColumn("similarity", F.expr(similarity_sql)).filter(
        F.col("similarity") >= threshold
    )


def _with_rarity_order(sets: DataFrame) -> DataFrame:
    """Add each set's `size` and its words sorted by ascending frequency, as `ordered`."""
    exploded = sets.selectExpr(
        "sha2(to_json(words), 256) AS digest", "is_left", "explode(words) AS word"
    )
    frequencies = exploded.groupBy("word").agg(F.count("*").alias("frequency"))
    grouped = lookup(exploded, frequencies, ["word"]).groupBy("digest", "is_left")
    ordered = grouped.agg(
        F.expr("sort_array(collect_list(struct(frequency, word))).word AS ordered")
    )
    return ordered.selectExpr(
        "sort_array(ordered) AS words", "is_left", "size(ordered) AS size", "ordered"
    )


def _candidate_sizes(size: int, threshold: Fraction) -> Iterator[tuple[int, int]]:
    """Yield each possible size of a matching set, with the minimum overlap it requires."""
    for candidate_size in range(ceil(size * threshold), floor(size / threshold) + 1):
        yield candidate_size, ceil(
            (size + candidate_size) * threshold / (1 + threshold)
        )


def _patterns(size: int, threshold: Fraction) -> list[tuple[int, tuple[int, ...]]]:
    """Return the candidate size and word indices of each signature for a set of this size."""
    patterns = []
    for candidate_size, min_overlap in _candidate_sizes(size, threshold):
        max_unmatched, width = max(size, candidate_size) - min_overlap, 1
        while (
            width < min_overlap
            and comb(max_unmatched + width + 1, max_unmatched) <= _SIGNATURE_BUDGET
        ):
            width += 1
        patterns += [
            (candidate_size, indices)
            for indices in combinations(range(size - min_overlap + width), width)
        ]
    return patterns
