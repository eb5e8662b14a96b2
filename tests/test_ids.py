"""Tests for ID allocation and high-water marks across the full BIGINT range."""

import pytest
from pyspark.sql import functions as F

from starsift.operators.ids import IdHighWaterMarks
from starsift.plans.ingest.products import merge_product_feed
from starsift.plans.ingest.reviews import REVIEW_IDENTITIES, append_review_feed
from starsift.plans.ratings.refresh import refresh_ratings
from starsift.plans.sentiment.labelling import load_model
from starsift.streaming import feeds
from starsift.tables import CATEGORIES, PRODUCTS, REVIEW_FEED, REVIEWS
from tests.support.compare import values
from tests.support.rows import WORD_MODEL, feed_product, feed_review, product, review

LOWEST, HIGHEST = -(2**63), 2**63 - 1


@pytest.mark.parametrize(
    "stored, first_free",
    [
        ([None], 1),
        ([LOWEST, -4], 1),
        ([3, 7], 8),
        ([7, 10**18], 10**18 + 1),
        ([HIGHEST], 1),
        ([LOWEST, 7, HIGHEST - 5], 8),
        ([7, 2**62, HIGHEST - 2**56, HIGHEST], 2**62 + 1),
    ],
)
def test_is_new_matches_only_newly_allocated_ids(spark, stored, first_free):
    existing_df = spark.createDataFrame([(id,) for id in stored], "id BIGINT")
    high_water_marks = IdHighWaterMarks().including(existing_df)
    allocated_df = spark.range(2).select(
        high_water_marks.free_id(F.col("id")).alias("id")
    )
    assert values(
        existing_df.dropna().union(allocated_df).filter(high_water_marks.is_new("id")),
        "id",
    ) == [first_free, first_free + 1]


def test_exhausted_id_range_raises_instead_of_colliding(spark):
    free_id = (
        IdHighWaterMarks(tuple(block * 2**56 - 3 for block in range(1, 129)))
        .free_id(F.col("id"))
        .alias("id")
    )
    assert values(spark.range(2).select(free_id), "id") == [HIGHEST - 1, HIGHEST]
    with pytest.raises(Exception, match="no stretch of free ids"):
        spark.range(3).select(free_id).collect()


def test_high_water_mark_filter_is_pushed_down(warehouse_with):
    reviews_df = (
        warehouse_with(reviews=[review(1)])
        .read(REVIEWS)
        .filter(IdHighWaterMarks((7,)).is_new("id"))
    )
    assert (
        "Or(LessThan(id,0),GreaterThan(id,7))"
        in reviews_df._jdf.queryExecution().executedPlan().toString()
    )


def test_max_bigint_id_does_not_block_inserts_or_skip_reviews(
    warehouse_with, monkeypatch
):
    monkeypatch.setattr(feeds, "MAX_PENDING_CHANGES", 2)
    warehouse = warehouse_with(
        **WORD_MODEL,
        categories=[{"id": HIGHEST, "url": "last"}],
        products=[product(1), product(HIGHEST)],
        reviews=[review(LOWEST), review(1), review(HIGHEST)],
        product_feed=[feed_product(1, 2, category_url="new")],
        review_feed=[feed_review(1), feed_review(2)],
    )
    warehouse.replace(feeds.INITIAL_CATEGORIES, warehouse.read(CATEGORIES).select("id"))
    scorer = load_model(warehouse)
    merge_product_feed(warehouse)

    for max_feed_id, expected_review_count in ((1, 4), (2, 5), (2, 5)):
        append_review_feed(
            warehouse,
            warehouse.read(REVIEW_FEED).filter(F.col("feed_id") <= max_feed_id),
        )
        for ratings_df in (
            refresh_ratings(warehouse),
            feeds.rescore(warehouse, scorer),
        ):
            assert values(ratings_df, "sku", "reviews_count") == [
                ("S1", expected_review_count)
            ]

    for table, expected_row_count in (
        (CATEGORIES, 3),
        (PRODUCTS, 3),
        (REVIEWS, 5),
        (REVIEW_IDENTITIES, 5),
    ):
        ids = values(warehouse.read(table), "id")
        assert len(ids) == len(set(ids)) == expected_row_count
