import pytest

from starsift.llm import corpus
from starsift.sources.scratch import materialize
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def without_broadcast(monkeypatch, like_a_cluster):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)


@pytest.mark.parametrize("blocks", [1, 1000])
@pytest.mark.parametrize("wanted", [[], [*range(0, 900, 3), 3, None]])
def test_filter_by_keys_is_exact_at_any_bloom_filter_saturation(
    spark, without_broadcast, monkeypatch, blocks, wanted
):
    monkeypatch.setattr(corpus, "_BLOOM_BLOCKS", blocks)
    df = spark.range(600).selectExpr(
        "nullif(id % 500, 7) AS id", "string(id % 500) AS text"
    )
    keys_df = materialize(
        spark.createDataFrame([(key,) for key in wanted], "id BIGINT")
    )
    for keep_matches in (True, False):
        expected = [
            row
            for row in collect_rows(df)
            if (row["id"] in set(wanted) - {None}) == keep_matches
        ]
        assert_same_rows(
            corpus.filter_by_keys(df, keys_df, "id", keep_matches), expected
        )


def test_bloom_filter_is_applied_before_shuffle(spark, without_broadcast, capsys):
    df = materialize(spark.range(100).selectExpr("id", "string(id) AS text"))
    corpus.filter_by_keys(df, materialize(spark.range(10)), "id").explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("BroadcastHashJoin")
        < plan.index("FileScan")
    )


@pytest.mark.parametrize("keys_per_block, most_passing", [(10, 0.001), (100, 0.18)])
def test_bloom_filter_false_positive_rate_is_bounded(
    spark, monkeypatch, keys_per_block, most_passing
):
    monkeypatch.setattr(corpus, "_BLOOM_BLOCKS", 1000)
    bloom_df, might_contain = corpus._build_bloom_filter(
        spark.range(1000 * keys_per_block), "id"
    )
    assert (
        spark.range(-50_000, 0).join(bloom_df, might_contain, "left_semi").count()
        <= 50_000 * most_passing
    )


def test_join_sparse_matches_inner_join_and_filters_before_shuffle(
    spark, without_broadcast, capsys
):
    df = materialize(spark.range(600).selectExpr("nullif(id % 500, 7) AS hash", "id"))
    lookup_df = materialize(
        spark.range(40).selectExpr("nullif(id % 20 * 30, 0) AS hash", "id AS entry")
    )
    joined_df = corpus.join_sparse(df, lookup_df, "hash")
    joined_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("BroadcastHashJoin")
        < plan.index("FileScan")
    )
    assert_same_rows(joined_df, df.join(lookup_df, "hash"))
