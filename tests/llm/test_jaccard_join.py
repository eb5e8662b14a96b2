import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import jaccard_join
from starsift.llm.jaccard_join import (
    compute_overlaps_from_anchor,
    cluster_near_duplicates,
)
from starsift.llm.queries import near_duplicate_classes
from starsift.llm.shingles import SimilarityConfig
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    sample_folder,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows

COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def brute_force(rows, width=5, percent=75):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_idx, (_, text, *_) in enumerate(rows):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, min(len(words), 1)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row_idx)
    components = [{row_idx} for row_idx in range(len(rows))]
    degrees = Counter()
    for a, b in {
        pair
        for postings in map(tuple, inverted_index.values())
        for pair in combinations(postings, 2)
    }:
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= percent * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            degrees.update((a, b))
            for row_idx in (merged := components[a] | components[b]):
                components[row_idx] = merged
    member_ids = [
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    ]
    return [
        dict(
            zip(
                COLUMNS,
                (
                    row[0],
                    len(shingle_sets[i]),
                    min(member_ids[i], default=None),
                    degrees[i],
                ),
            )
        )
        for i, row in enumerate(rows)
    ]


def make_near_duplicate_texts():
    """Generate near-duplicate clusters around the threshold, a transitive chain, and texts with shared passages."""
    rng, texts = random.Random(5), []
    for cluster_id, size in enumerate((90, 12, 3, 2)):
        for _ in range(size):
            words = random_text(cluster_id, 60 + 40 * cluster_id).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(
                    ["x", "y", random_text(rng.random(), 2)]
                )
            texts.append(" ".join(words))
    chain_words = random_text("chain", 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 12)]
    passages = [random_text(f"passage {i}", 10 + 8 * i) for i in range(6)]
    texts += ["\n".join(rng.sample(passages, rng.randint(1, 5))) for _ in range(60)]
    return texts


def test_sample_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    assert_same_rows(
        near_duplicate_classes(spark, sample_folder()).select(COLUMNS),
        brute_force(rows),
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 90)])
def test_edge_cases_match_brute_force_with_small_bundles(
    spark, like_a_cluster, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard_join, "BUNDLE_SETS", 4)
    monkeypatch.setattr(jaccard_join, "SKIP_BLOCK_ENTRIES", 2)
    threshold_texts = ["a b c d e f g", "a b c d e f g h", "A\tB c  D e f g h i j"]
    short_texts = ["one two", "ONE  two", "one two three", "É", "é", None, ""]
    long_near_duplicate = random_text("long", 29_000)
    rows = [
        *enumerate(
            make_near_duplicate_texts()
            + threshold_texts
            + short_texts
            + [long_near_duplicate]
        ),
        *edge_case_rows(),
        (None, "one two"),
    ]
    result_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(width, percent)
    )
    assert_same_rows(result_df.select(COLUMNS), brute_force(rows, width, percent))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(-8, 8), min_size=1), min_size=2, max_size=8),
    st.booleans(),
)
def test_overlaps_from_anchor_match_intersection_sizes(sets, self_join):
    mid = len(sets) // 2
    left, right = (
        (slice(0, len(sets)),) * 2
        if self_join
        else (slice(0, mid), slice(mid, len(sets)))
    )
    actual = compute_overlaps_from_anchor(
        pa.array([list(members) for members in sets]), left, right
    )
    assert np.array_equal(
        actual, [[len(a & b) for b in sets[right]] for a in sets[left]]
    )
