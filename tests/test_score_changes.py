from pytest import approx, raises

from starsift.plans.ingest.products import merge_product_feed
from starsift.plans.ingest.reviews import append_review_feed
from starsift.plans.ratings.smoothing import save_ratings
from starsift.plans.scores import scoring
from starsift.plans.scores.changes import compare_runs
from starsift.plans.scores.penalty import Scenario
from starsift.plans.scores.queries import explain_score_changes, pages_to_scores
from starsift.plans.sentiment.features import save_features
from starsift.sources.warehouse import Warehouse
from starsift.streaming.queries import stream_feeds_to_scores
from starsift.tables import REVIEW_FEED, REVIEWS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import WORD_MODEL, product, review


def test_score_change_is_decomposed_into_ratings_prior_and_penalty(warehouse_with):
    before = [
        review(1, rating=2, text="bad"),
        review(2, rating=4, text="good"),
        review(3, product_id=2, rating=3),
    ]
    after = [review(4, rating=5, text="good"), review(5, product_id=3, rating=3)]
    warehouse = warehouse_with(
        categories=[],
        products=[*map(product, (1, 2, 3))],
        reviews=before + after,
        **WORD_MODEL,
    )
    reviews = warehouse.read(REVIEWS)
    for run_id, predicate in (("old", "id <= 3"), ("new", "id > 3")):
        warehouse.replace(REVIEWS, reviews.filter(predicate))
        run_warehouse = warehouse.labelled(run_id)
        aggregates = scoring.aggregate_stored_reviews(warehouse)
        save_features(run_warehouse, aggregates)
        save_ratings(run_warehouse, aggregates)

    changes = compare_runs(
        warehouse,
        "old",
        "new",
        Scenario("plain", lam=1.0, gamma=1.0, beta=0.0, min_reviews=1),
    )

    # The global mean rating rises from 3 to 4, and the penalty for S1 drops from 0.5 to 0.
    assert sorted(map(tuple, changes.collect())) == [
        (
            "S1",
            "kept",
            2,
            1,
            approx(2.5),
            approx(65 / 21 - 0.5),
            approx(85 / 21 - 0.5),
            approx(85 / 21),
        ),
        ("S2", "removed", 1, 0, approx(3), None, None, None),
        ("S3", "added", 0, 1, None, None, None, approx(83 / 21)),
    ]
    with raises(ValueError, match="never"):
        compare_runs(warehouse, "old", "never")


def test_score_changes_match_scores_before_and_after_ingest(spark, odd):
    changes = explain_score_changes(spark, odd.path)
    for suffix, scores in (
        ("before", odd.expected("final_scores")),
        ("after", pages_to_scores(spark, odd.path)),
    ):
        actual = changes.selectExpr(
            "sku",
            f"reviews_{suffix} AS reviews_count",
            f"score_{suffix} AS final_score__balanced",
        )
        expected = [
            {column: row[column] for column in actual.columns}
            for row in collect_rows(scores)
        ]
        assert_same_rows(actual.filter("reviews_count > 0"), expected)


def test_streaming_scores_match_batch_scores(spark, data):
    warehouse = Warehouse.over(spark, data.path)
    merge_product_feed(warehouse)
    old_counts = scoring.build_scoring_features(
        scoring.aggregate_stored_reviews(warehouse)
    ).selectExpr("sku", "reviews_count AS old")
    append_review_feed(warehouse, warehouse.read(REVIEW_FEED), order=["feed_id"])
    scores = scoring.build_score_table(
        scoring.build_scoring_features(scoring.aggregate_stored_reviews(warehouse))
    ).join(old_counts, "sku", "left")
    expected = scores.selectExpr("*", "reviews_count - coalesce(old, 0) AS new_reviews")

    actual = stream_feeds_to_scores(spark, data.path)
    assert_same_rows(actual, expected.select(actual.columns))
