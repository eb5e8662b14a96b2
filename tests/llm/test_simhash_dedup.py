import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from starsift.llm import popcount_grid
from starsift.llm.popcount_grid import Grid, find_spanning_edges
from starsift.llm.queries import simhash_components
from starsift.llm.simhash_dedup import drop_simhash_duplicates
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    sample_folder,
    read_sample_rows,
    make_documents_table,
)
from tests.support.compare import assert_same_rows, values


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def pairs_within_radius(nodes, radius):
    return [
        (src, dst)
        for src in nodes
        for dst in nodes
        if ((src ^ dst) % 2**64).bit_count() <= radius
    ]


def brute_force(rows):
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    nodes = {fingerprint for _, fingerprint in doc_fingerprints}
    component_by_node = components(nodes, pairs_within_radius(nodes, 2))
    expected = []
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in component_by_node[fingerprint]
        ]
        component_fields = {
            "component_id": min(set(member_ids) - {None}, default=None),
            "component_size": len(member_ids),
        }
        expected.append(
            {"doc_id": doc_id, "fingerprint": f"{fingerprint:016x}"} | component_fields
        )
    return expected


def make_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint BIGINT"
    )


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def test_sample_matches_brute_force(spark):
    expected = brute_force(
        [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    )
    assert max(values(expected, "component_size")) > 1
    assert_same_rows(simhash_components(spark, sample_folder()), expected)


@pytest.mark.parametrize(
    "radius, segments", [(0, 16), (1, 8), (2, 2), (2, 16), (2, 32), (3, 8)]
)
def test_connected_components_match_brute_force_for_each_grid(
    spark, monkeypatch, radius, segments
):
    monkeypatch.setattr(popcount_grid, "TILE_FINGERPRINTS", 4)
    rng, nodes = random.Random(radius), set()
    for fingerprint in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]:
        for _ in range(15):
            nodes.add(signed(fingerprint))
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(
                    [*range(6), *range(50, 64)], rng.randint(1, radius + 1)
                )
            )
    edges = find_spanning_edges(
        make_fingerprints_df(spark, nodes), radius, segments
    ).collect()
    assert components(nodes, edges) == components(
        nodes, pairs_within_radius(nodes, radius)
    )


def test_grid_l1_distance_never_exceeds_hamming_distance():
    rng = np.random.default_rng(1)
    fingerprints, flip_masks, sparsity_masks = rng.integers(-(2**63), 2**63, (3, 2000))
    flip_masks &= sparsity_masks
    l1_distances = np.abs(
        Grid().counts(fingerprints) - Grid().counts(fingerprints ^ flip_masks)
    ).sum(axis=1)
    assert (l1_distances <= np.bitwise_count(flip_masks.view(np.uint64))).all()
    assert Grid(segments=4).counts(np.array([-1 << 47])).tolist() == [[0, 0, 1, 16]]


def test_skewed_grid_point_is_split_into_bounded_tiles(spark, monkeypatch):
    monkeypatch.setattr(popcount_grid, "TILE_FINGERPRINTS", 50)
    rng = random.Random(2)
    nodes = {
        sum(1 << 4 * segment + rng.randrange(4) for segment in range(7))
        for _ in range(600)
    }
    fingerprints_df = make_fingerprints_df(spark, nodes)
    groups_df = popcount_grid._build_comparison_groups(
        fingerprints_df.withColumn("point", Grid().point("fingerprint")), Grid()
    )
    assert max(Counter(values(groups_df, "meeting")).values()) < 150
    assert components(
        nodes, find_spanning_edges(fingerprints_df).collect()
    ) == components(nodes, pairs_within_radius(nodes, 2))


@pytest.mark.parametrize("filled", [False, True])
def test_handles_edge_cases_and_heavily_duplicated_text(
    spark, like_a_cluster, tmp_path, filled
):
    texts = [
        "One",
        "one\x0btwo",
        " ONE\r\n two\f",
        "a b c",
        "a b c d",
        "É b\xa0c",
        "é b\xa0c",
        "ha " * 900,
        "\0 \x1c",
    ]
    near_duplicates = [f"{random_text('near', 400)} {i}" for i in range(40)]
    rows = [
        *edge_case_rows(),
        *enumerate([*texts, *near_duplicates, *[random_text("hot", 20)] * 500]),
        (None, "a b c"),
    ] * filled
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    assert_same_rows(simhash_components(spark, str(tmp_path)), brute_force(rows))


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    retained_rows = [
        (1, random_text(1, 3000)),
        (4, None),
        (6, random_text(2, 9)),
        (6, random_text(2, 9)),
        (6, random_text(3, 9)),
        (None, random_text(4, 9)),
    ]
    duplicate_rows = [
        (2, random_text(1, 3000).upper()),
        (3, random_text(1, 2999)),
        (None, random_text(1, 3000)),
        (5, " "),
    ]
    assert_same_rows(
        drop_simhash_duplicates(documents(spark, retained_rows + duplicate_rows)),
        documents(spark, retained_rows),
    )
