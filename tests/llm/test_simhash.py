import random
from collections import Counter

import pytest
import xxhash

from starsift.llm import simhash
from starsift.llm.simhash import compute_fingerprints, with_neighbours
from tests.llm.corpora import documents, edge_case_rows, random_text
from tests.support.compare import assert_same_rows, values
from tests.support.metrics import measured

ALL_BITS = 2**64 - 1


def reference_simhash(text):
    votes = [0] * 64
    for word, count in Counter((text or "").lower().split()).items():
        weight = min((len(word) + 2) // 3, 3)
        term = (xxhash.xxh64_intdigest(word.encode(), 42) << 2 | weight) & ALL_BITS
        term_hash = xxhash.xxh64_intdigest(term.to_bytes(8, "little"), 42)
        for bit in range(64):
            votes[bit] += (
                weight
                * min(count, 3)
                * (1 if term_hash >> (bit % 8 * 8 + bit // 8) & 1 else -1)
            )
    return signed(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def signed(bits):
    return int.from_bytes(bits.to_bytes(8), signed=True)


def distance(left, right):
    return ((left ^ right) & ALL_BITS).bit_count()


def test_fingerprints_match_reference_on_edge_cases(spark):
    rows = [
        *edge_case_rows(),
        (1, "tie tow"),
        (2, "The the THE the the cat"),
        (3, random_text(3, 127)),
        (4, random_text(4, 700)),
    ]
    expected = [
        {"doc_id": doc_id, "fingerprint": reference_simhash(text)}
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(compute_fingerprints(documents(spark, rows)), expected)
    assert with_neighbours(compute_fingerprints(documents(spark, []))).count() == 0


def test_hamming_distance_increases_with_edit_size(spark):
    texts = [
        random_text(1, 1000),
        random_text(1, 995),
        f"{random_text(1, 500)} {random_text(2, 500)}",
        random_text(3, 1000),
    ]
    original, *others = (
        fingerprint
        for _, fingerprint in values(
            compute_fingerprints(documents(spark, enumerate(texts))),
            "doc_id",
            "fingerprint",
        )
    )
    small_edit_distance, half_edit_distance, unrelated_distance = (
        distance(original, other) for other in others
    )
    assert small_edit_distance <= 3 < half_edit_distance < unrelated_distance


@pytest.mark.parametrize(("radius", "key_blocks"), [(3, 3), (5, 1)])
def test_neighbour_search_matches_brute_force(
    spark, like_a_cluster, monkeypatch, radius, key_blocks
):
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", 8)
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)] + [ALL_BITS]
    fingerprints = [
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(300)
    ]
    rows = [
        (i, signed(fingerprint), "own") for i, fingerprint in enumerate(fingerprints)
    ]
    rows += [rows[0], (None, rows[1][1], "own"), (900, None, "own"), (901, 1, "own")]
    expected = []
    for doc_id, fingerprint, _ in rows:
        neighbour_ids = [
            other_id
            for other_id, other_fp, _ in rows
            if distance(fingerprint or 0, other_fp or 0) <= radius
        ]
        expected.append(
            {
                "doc_id": doc_id,
                "n_near": len(neighbour_ids) - 1,
                "first_near_id": min(set(neighbour_ids) - {None}),
            }
        )
    fingerprints_df = spark.createDataFrame(
        rows, "doc_id BIGINT, fingerprint BIGINT, copies STRING"
    )
    assert_same_rows(
        with_neighbours(fingerprints_df, radius, key_blocks).drop(
            "fingerprint", "copies"
        ),
        expected,
    )


def test_neighbour_search_does_not_broadcast_fingerprints(spark):
    rng = random.Random(2)
    fingerprints = [
        centre ^ flip_mask
        for centre in [rng.getrandbits(64) for _ in range(200)]
        for flip_mask in (0, 1)
    ]
    fingerprints_df = spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "doc_id BIGINT, fingerprint BIGINT"
    )

    with measured(spark) as metrics:
        actual = values(
            with_neighbours(fingerprints_df), "doc_id", "n_near", "first_near_id"
        )

    assert actual == [(i, 1, i - i % 2) for i in range(400)]
    assert metrics.broadcast_rows == 0
