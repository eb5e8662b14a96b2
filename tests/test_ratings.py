from collections import Counter
from math import lgamma
from statistics import mean

import numpy as np
import pytest

from starsift.plans.export.cleaning import RAW_REVIEWS
from starsift.plans.ingest.reviews import append_review_feed
from starsift.plans.ratings import queries, refresh, smoothing
from starsift.tables import REVIEW_FEED
from tests.support import brute_force
from tests.support.compare import assert_same_rows, group_rows, collect_rows, values
from tests.support.rows import feed_review, product, review


def test_fitted_prior_strengths_maximise_likelihood(spark, data):
    def log_likelihood(sku_counts, shares, strength):
        return sum(
            lgamma(strength)
            - lgamma(strength + star_counts.total())
            + sum(
                lgamma(n + strength * shares[k]) - lgamma(strength * shares[k])
                for k, n in star_counts.items()
            )
            for star_counts in sku_counts
        )

    reviews_by_category = group_rows(data.expected("export_raw_reviews"), "category_id")
    actual = collect_rows(queries.fit_prior_strengths(spark, data.path))

    assert {row["category_id"] for row in actual} == set(reviews_by_category) - {None}
    for row in actual:
        reviews = reviews_by_category[row["category_id"]]
        sku_counts = [
            Counter(values(group, "rating"))
            for group in group_rows(reviews, "sku").values()
        ]
        shares = {
            star: len(group) / len(reviews)
            for star, group in group_rows(reviews, "rating").items()
        }
        assert (row["skus"], row["reviews_count"]) == (len(sku_counts), len(reviews))
        assert 1 <= row["strength"] <= 1000
        assert row["log_likelihood"] == pytest.approx(
            log_likelihood(sku_counts, shares, row["strength"]), abs=1e-8
        )
        candidates = np.clip(
            [
                *np.geomspace(1, 1000, 40),
                row["strength"] * 0.999,
                row["strength"] * 1.001,
            ],
            1,
            1000,
        )
        assert (
            max(
                log_likelihood(sku_counts, shares, candidate)
                for candidate in candidates
            )
            <= row["log_likelihood"] + 1e-8
        )


def test_brand_and_category_effects_match_ridge_reference(spark, data):
    reviews = [
        row
        for row in data.expected("export_raw_reviews")
        if row["brand"] and row["category_id"] is not None
    ]
    global_mean = mean(row["rating"] for row in reviews)
    by_pair = group_rows(reviews, "brand", "category_id")
    cells = [
        (*pair, len(group), sum(row["rating"] - global_mean for row in group))
        for pair, group in by_pair.items()
    ]
    by_brand = group_rows(reviews, "brand")
    by_category = group_rows(reviews, "category_id")
    expected = []
    for (brand, category), effect in brute_force.fit_ridge_effects(cells, 20).items():
        ratings = values(by_brand[brand] or by_category[category], "rating")
        expected.append(
            {
                "kind": "brand" if brand else "category",
                "brand": brand,
                "category_id": category,
            }
            | {"reviews_count": len(ratings), "rating_raw": float(mean(ratings))}
            | {"rating_adjusted": float(global_mean + effect)}
        )
    assert_same_rows(queries.brand_category_effects(spark, data.path), expected)


def test_credible_intervals_match_sampling(spark, data):
    priors = {row["category_id"]: row for row in data.expected("category_priors")}
    ratings = {row["sku"]: row for row in data.expected("sku_smoothed_ratings")}
    rng = np.random.default_rng(5)
    stars = np.arange(1, 6)

    actual = collect_rows(queries.rating_credible_intervals(spark, data.path))

    assert values(actual, "sku") == sorted(ratings)
    for row in actual:
        sku_rating = ratings[row["sku"]]
        alphas = [
            sku_rating[f"n_{star}"] + priors[sku_rating["category_id"]][f"alpha_{star}"]
            for star in stars
        ]
        draws = rng.gamma(alphas, size=(40_000, 5))
        sampled_interval = np.quantile(draws @ stars / draws.sum(axis=1), [0.05, 0.95])
        assert row["rating_smoothed"] == pytest.approx(sku_rating["rating_smoothed"])
        assert 1 <= row["rating_low"] <= row["rating_high"] <= 5
        assert [row["rating_low"], row["rating_high"]] == pytest.approx(
            sampled_interval, abs=0.02
        )


def test_smoothing_validates_externally_produced_raw_reviews(spark, warehouse_with):
    rows = [
        (" A", "5.9", 1),
        ("A\n", "0", 1),
        ("B", "3", None),
        (" ", "5", 1),
        (None, "5", 1),
        ("B", "x", 1),
    ]
    warehouse = warehouse_with()
    warehouse.replace(
        RAW_REVIEWS,
        spark.createDataFrame(rows, "sku STRING, rating STRING, category_id BIGINT"),
    )

    ratings = smoothing.smooth_ratings(warehouse)

    assert values(ratings, "sku", "n_1", "n_5", "rating_smoothed") == [
        ("A", 1, 1, 3.0),
        ("B", 0, 0, 3.0),
    ]
    assert not {"brand", "category_name"} & set(ratings.columns)


def test_prior_is_uniform_without_reviews(spark, warehouse_with):
    priors = queries.category_priors(
        spark, warehouse_with(reviews=[], products=[], categories=[]).input_dir
    )
    assert values(
        priors, "scope", "reviews_count", "alpha_1", "alpha_5", "prior_mean"
    ) == [("global", 0, 4, 4, 3)]


def test_refresh_is_incremental_and_idempotent(warehouse_with):
    warehouse = warehouse_with(
        categories=[],
        products=[product(1, category_id=1), product(2, sku="S1", category_id=2)],
        reviews=[review(1, rating=5)],
        review_feed=[
            feed_review(id, number=2, rating=2, date_text=None) for id in (1, 2)
        ],
    )
    refresh.refresh_ratings(warehouse)
    # Change the already processed review to one star so that reprocessing it would fail the assertion.
    warehouse_with(reviews=[review(1, rating=1)])

    for _ in range(2):
        append_review_feed(warehouse, warehouse.read(REVIEW_FEED))
        ratings = refresh.refresh_ratings(warehouse)
        assert values(ratings, "sku", "category_id", "n_1", "n_2", "n_5") == [
            ("S1", 2, 0, 2, 1)
        ]
