"""Test the DataFrame operators against plain Python references, with many partitions and broadcast joins disabled."""

import random
from collections import Counter
from hashlib import md5
from itertools import product
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from starsift.operators.chains import follow_chains
from starsift.operators.components import connected_components
from starsift.operators.heavy_hitters import find_heavy_hitters
from starsift.operators.ids import IdHighWaterMarks, with_new_ids
from starsift.operators.keyed import (
    first_per_key,
    last_per_key,
    lookup,
    weighted_mode_per_key,
)
from starsift.operators.ordering import median_by_position, with_position, with_ranks
from starsift.operators.salting import salted_lookup
from starsift.operators.sampling import exact_sample
from starsift.operators.set_similarity import jaccard_join
from starsift.operators.two_way_ridge import two_way_ridge
from tests.support import brute_force
from tests.support.compare import assert_same_rows, group_rows, collect_rows, values
from tests.support.metrics import measured

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture
def members(chance):
    """Return skewed rows with one hot key, a null key and many tied scores."""
    groups = ["hot"] * 6 + ["a", "b", None]
    return [
        {"id": id, "team": chance.choice(groups), "score": chance.randrange(9)}
        for id in range(600)
    ]


@pytest.fixture
def table(spark, members):
    return spark.createDataFrame(members, "id BIGINT, team STRING, score INT")


def test_first_and_last_per_key(table, members):
    teams = [
        sorted(rows, key=lambda row: (row["score"], row["id"]))
        for rows in group_rows(members, "team").values()
    ]
    first_df = first_per_key(table, ["team"], ["score", "id"], size=F.count("*"))
    assert_same_rows(first_df, [rows[0] | {"size": len(rows)} for rows in teams])
    assert_same_rows(
        last_per_key(table, ["team"], ["score", "id"]), [rows[-1] for rows in teams]
    )


def test_lookup_matches_null_keys(table, members):
    sizes = Counter(row["team"] for row in members)
    actual_df = lookup(table, table.groupBy("team").count(), ["team"])
    assert_same_rows(
        actual_df, [row | {"count": sizes[row["team"]]} for row in members]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_regardless_of_key_types_or_skew_estimate(
    table, how
):
    join_keys = ["team", "score"]
    sizes_df = (
        table.filter("score > 2")
        .groupBy("team", F.col("score").cast("bigint").alias("score"))
        .count()
    )
    expected = collect_rows(lookup(table, sizes_df, join_keys, how))
    assert_same_rows(salted_lookup(table, sizes_df, join_keys, "id", how), expected)
    assert_same_rows(
        salted_lookup(table, sizes_df, join_keys, "id", how, census=table.limit(0)),
        expected,
    )


def test_salted_lookup_spreads_hot_null_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(7000).selectExpr("id", "if(id % 2 = 0, NULL, id) AS team")
    joined_df = salted_lookup(
        skewed_df,
        skewed_df.groupBy("team").agg(F.count("*").alias("size")),
        ["team"],
        "id",
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("size").alias("matched")
    )
    assert (
        sum(values(partition_counts_df, "matched")) == 7000
        and max(values(partition_counts_df, "matched")) < 1750
    )


def test_weighted_mode(spark):
    rows = [
        ("tie", "b", 9, 2),
        ("tie", "a", 8, 1),
        ("tie", "a", None, 1),
        ("none", None, None, 1),
    ]
    rows += [("blank", "", None, 2), ("blank", "a", 1, 1), ("blank", None, None, 9)]
    actual_df = weighted_mode_per_key(
        spark.createDataFrame(rows, "key STRING, x STRING, y INT, n INT"),
        "key",
        ["x", "y"],
        "n",
    )
    assert values(actual_df, "key", "x", "y", "x_values", "n") == [
        ("blank", "", 1, 2, 12),
        ("none", None, None, 0, 1),
        ("tie", "a", 9, 2, 4),
    ]


def test_weighted_mode_handles_null_keys_duplicates_and_empty_input(spark):
    rows = [
        ("agreed", "a", 1, 2),
        ("agreed", "a", 1, 2),
        ("agreed", "a", 1, 9),
        ("unweighted", "a", None, None),
    ]
    rows += [("gaps", "a", None, 1), ("gaps", None, 1, 9)]
    rows += [
        (None, "b", 1, 2),
        (None, "b", 1, 2),
        (None, "a", 2, 3),
        (None, "c", 2, 3),
        ("", None, None, 1),
    ]
    listings_df = spark.createDataFrame(
        rows, "key STRING, x STRING, y INT, n INT"
    ).withColumn("rows", F.lit(1))

    actual_df = weighted_mode_per_key(listings_df, "key", ["x", "y"], "n", ["rows"])

    assert actual_df.columns == ["key", "x", "y", "x_values", "y_values", "n", "rows"]
    assert values(actual_df, *actual_df.columns) == [
        (None, "b", 2, 3, 2, 10, 4),
        ("", None, None, 0, 0, 1, 1),
        ("agreed", "a", 1, 1, 1, 13, 3),
        ("gaps", "a", 1, 1, 1, 10, 2),
        ("unweighted", "a", None, 1, 0, None, 1),
    ]
    assert weighted_mode_per_key(listings_df.limit(0), "key", ["x", "y"], "n").isEmpty()


def test_weighted_mode_avoids_extra_shuffle_for_keys_without_conflicts(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr(
        "id AS key", "id % 7 AS x", "id % 5 AS y", "id % 3 AS z", "1 AS n"
    )
    with measured(spark) as metrics:
        assert (
            len(weighted_mode_per_key(df, "key", ["x", "y", "z"], "n").collect())
            == 1000
        )
    # With broadcast joins disabled, finding the rows of keys with conflicting values shuffles each row once more.
    assert metrics.shuffled_rows <= 2000


def test_positions_and_medians(table, members):
    positions_df = with_position(table, ["score", "id"], ["team"])
    teams = group_rows(
        sorted(members, key=lambda row: (row["score"], row["id"])), "team"
    )
    expected = [
        row | {"position": index, "group_size": len(rows)}
        for rows in teams.values()
        for index, row in enumerate(rows)
    ]
    assert_same_rows(positions_df, expected)
    assert dict(
        positions_df.groupBy("team").agg(median_by_position("score")).collect()
    ) == {team: median(row["score"] for row in rows) for team, rows in teams.items()}
    assert values(with_position(table, [F.desc("id")]), "id", "position") == [
        (id, 599 - id) for id in range(600)
    ]
    assert with_position(table.limit(0), ["id"]).isEmpty()


def test_ranks(table, members):
    expected = []
    for rows in group_rows(members, "team").values():
        scores = sorted((row["score"] for row in rows), reverse=True)
        for row in rows:
            tied_ranks = [
                rank for rank, score in enumerate(scores, 1) if score == row["score"]
            ]
            expected.append(
                row | {"rank": tied_ranks[0], "mean_rank": float(mean(tied_ranks))}
            )
    assert_same_rows(with_ranks(table, F.col("score"), ["team"], "id"), expected)


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    def generate_ids(num_partitions):
        ids_df = with_new_ids(
            spark.range(0, 200_000, 1, num_partitions), ["id"], IdHighWaterMarks((50,))
        )
        return ids_df.toArrow().sort_by("id")["new_id"].to_pylist()

    new_ids = generate_ids(1)
    assert new_ids == generate_ids(13)
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > 50


@pytest.mark.parametrize("size", [0, 1, 70, 5000])
def test_exact_sample(table, members, size):
    hash_ordered = sorted(
        members, key=lambda row: md5(f"9:{row['id']}".encode()).hexdigest()
    )
    expected = [
        row | {"population": len(rows)}
        for rows in group_rows(hash_ordered, "team").values()
        for row in rows[:size]
    ]
    assert_same_rows(exact_sample(table, "id", size, 9, ["team"]), expected)
    assert values(exact_sample(table, "id", size, 9), "id") == values(
        hash_ordered[:size], "id"
    )


def test_connected_components_of_long_path_star_and_random_edges(spark, chance):
    nodes = chance.sample(range(-(2**62), 2**62, 2**40), 3000)
    edges = list(zip(nodes[:999], nodes[1:1000])) + [
        (nodes[1000], node) for node in nodes[1000:2000]
    ]
    edges += [
        (chance.choice(nodes[2000:]), chance.choice(nodes[2000:])) for _ in range(500)
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges * 2, "a BIGINT, b BIGINT")
    )
    roots = brute_force.smallest_connected(edges)
    assert values(actual_df, "node", "root") == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_heavy_hitters_stay_within_error_bounds_when_long_tail_overflows_sketch(spark):
    value = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 5 = 0 THEN string(int(sqrt(id) / 40)) ELSE 'x' || id END"
    values_df = spark.range(0, 150_000, 1, 3).selectExpr(f"{value} AS value")
    exact_counts = Counter(values_df.toArrow()["value"].to_pylist())

    estimates = {
        row["value"]: row
        for row in collect_rows(find_heavy_hitters(values_df, share=0.02, error=0.004))
    }

    assert {value for value, count in exact_counts.items() if count >= 3000} <= set(
        estimates
    )
    for value, row in estimates.items():
        assert row["total"] == 150_000
        assert (
            exact_counts[value] >= 2400
            and 0 <= exact_counts[value] - row["count"] <= 600
        )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_jaccard_join_finds_every_pair(spark, chance, threshold):
    vocabulary = [f"w{index}" for index in range(90)]
    base_sets = [
        chance.sample(vocabulary, size)
        for size in (1, 2, 4, 5, 8, 9, 10, 14, 20, 35, 60)
    ]

    def generate_variants():
        subsets = (
            base_set[chance.randrange(1 + len(base_set) // 4) :]
            for base_set in base_sets
            for _ in range(12)
        )
        return {
            tuple(sorted({*subset, *chance.sample(vocabulary, chance.randrange(3))}))
            for subset in subsets
        }

    left = generate_variants()
    right = generate_variants()
    dfs = (
        spark.createDataFrame([(words,) for words in side] * 2, "words ARRAY<STRING>")
        for side in (left, right)
    )
    scored_pairs = (
        (a, b, len(set(a) & set(b)) / len({*a, *b})) for a, b in product(left, right)
    )
    expected = sorted(
        (list(a), list(b), similarity)
        for a, b, similarity in scored_pairs
        if similarity >= threshold
    )

    assert (
        values(jaccard_join(*dfs, threshold), "left_words", "right_words", "similarity")
        == expected
    )
    assert expected


@pytest.mark.parametrize("max_nodes_per_row", [4, 1000])
def test_both_chain_traversal_strategies_match_reference(
    spark, chance, max_nodes_per_row
):
    graphs = [{node: node + 1 for node in range(size)} for size in (1, 7, 8, 9, 40)]
    graphs += [{node: (node + 1) % size for node in range(size)} for size in (1, 8, 9)]
    graphs += [
        {node: chance.choice([None, *range(22)]) for node in range(20)}
        for _ in range(20)
    ]
    edges = [
        (graph_id, node, target, node)
        for graph_id, graph in enumerate(graphs)
        for node, target in graph.items()
    ]
    edges_df = spark.createDataFrame(
        edges, "graph INT, node INT, target INT, priority INT"
    )

    actual_df = follow_chains(edges_df, ["graph"], 8, max_nodes_per_row)

    traversals = [
        (graph_id, len(graph), *brute_force.follow_links(graph, 0, 8))
        for graph_id, graph in enumerate(graphs)
    ]
    assert values(actual_df, "graph", "nodes", "reached", "last_node", "ending") == [
        (graph_id, node_count, len(path), path[-1], end_reason)
        for graph_id, node_count, path, end_reason in traversals
    ]


@pytest.mark.parametrize("max_direct_levels", [0, 1000])
def test_both_ridge_solvers_match_reference(spark, chance, max_direct_levels):
    # Narrow level 3 is disconnected (it shares no wide level with the others), and one cell has a very large count.
    pairs = [pair for pair in product("abcde", range(3)) if chance.random() < 0.7] + [
        ("z", 3)
    ]
    sizes = [10**6] + [chance.randrange(1, 200) for _ in pairs[1:]]
    cells = [
        (wide, narrow, n, n * chance.uniform(-2, 2))
        for (wide, narrow), n in zip(pairs, sizes)
    ]
    cells_df = spark.createDataFrame(
        cells, "wide STRING, narrow BIGINT, n BIGINT, total DOUBLE"
    )

    actual_df = two_way_ridge(cells_df, 20, max_direct_levels)

    effects = {
        (wide, narrow): effect
        for wide, narrow, effect in values(actual_df, "wide", "narrow", "effect")
    }
    assert effects == pytest.approx(brute_force.fit_ridge_effects(cells, 20), abs=1e-8)
