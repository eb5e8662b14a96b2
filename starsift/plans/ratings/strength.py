"""Backtesting and maximum likelihood estimation of the prior strength."""

from collections.abc import Sequence
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrow import register_pickle_by_value
from starsift.functions.numbers import STARS
from starsift.plans.ratings.smoothing import (
    PRIOR_STRENGTH,
    compute_sku_ratings,
    smoothed_rating,
)
from starsift.plans.ratings.tallies import STAR_COUNTS, sum_columns

BACKTEST_STRENGTHS = (0, 1, 2, 5, 10, 20, 50, 100, 200)
MANY_REVIEWS_THRESHOLD = 10
STRENGTH_RANGE = (1.0, 1000.0)

_FIT_SCHEMA = "category_id BIGINT, skus BIGINT, reviews_count BIGINT, strength DOUBLE, log_likelihood DOUBLE"

# Coarse-to-fine grid search: scan the full range, then refine around the best point.
_GRID_SIZES = (97, *[9] * 12)


def backtest(
    star_counts: DataFrame, strengths: Sequence[int] = BACKTEST_STRENGTHS
) -> DataFrame:
    """Compute the RMSE and MAE of past ratings against the holdout (`later`) reviews for each prior strength."""
    train_ratings = compute_sku_ratings(
        star_counts.filter("NOT later").select("sku", "category_id", *STAR_COUNTS)
    )
    holdout_by_sku = star_counts.filter("later").groupBy("sku")
    holdout_counts = holdout_by_sku.agg(
        *(F.expr(f"sum({name}) AS later_{name}") for name in STAR_COUNTS)
    )
    trials = train_ratings.join(holdout_counts, "sku").withColumn(
        "strength", F.explode(F.lit(list(strengths)))
    )
    forecasts = trials.withColumns(
        {
            "forecast": smoothed_rating(F.col("strength")),
            "band": F.expr(
                f"if(reviews_count < {MANY_REVIEWS_THRESHOLD}, 'few', 'many')"
            ),
        }
    )
    squared_error_sql = " + ".join(
        f"later_n_{star} * pow({star} - forecast, 2)" for star in STARS
    )
    absolute_error_sql = " + ".join(
        f"later_n_{star} * abs({star} - forecast)" for star in STARS
    )
    return forecasts.groupBy("strength", "band").agg(
        F.expr("count(*) AS skus"),
        F.expr("sum(later_reviews_count) AS scored"),
        F.expr(f"sqrt(sum({squared_error_sql}) / sum(later_reviews_count)) AS rmse"),
        F.expr(f"sum({absolute_error_sql}) / sum(later_reviews_count) AS mae"),
    )


def fit_strengths(star_counts: DataFrame) -> DataFrame:
    """Find the prior strength that maximises the Dirichlet-multinomial likelihood of each category's SKUs.

    The likelihood depends only on the histogram of per-SKU counts for each star. With `n` reviews there
    are fewer than `sqrt(2n)` distinct counts per star, so even the largest category fits in one task.
    """
    skus = (
        star_counts.filter("category_id IS NOT NULL")
        .groupBy("category_id", "sku")
        .agg(*sum_columns(STAR_COUNTS))
    )
    counts = F.posexplode(
        F.array("reviews_count", *(f"n_{star}" for star in STARS))
    ).alias("star", "n")
    histogram = (
        skus.select("category_id", counts)
        .filter("n > 0")
        .groupBy("category_id", "star", "n")
        .count()
    )
    register_pickle_by_value()
    return histogram.groupBy("category_id").applyInArrow(_fit_category, _FIT_SCHEMA)


def _fit_category(histogram: pa.Table) -> pa.Table:
    """Fit one category's strength. Star 0 holds per-SKU totals, whose log-likelihood terms are subtracted."""
    histogram = histogram.sort_by([("star", "ascending"), ("n", "ascending")])
    star, n, sku_counts = (
        histogram[name].to_numpy() for name in ("star", "n", "count")
    )
    review_counts = np.bincount(star, n * sku_counts)
    share = review_counts[star] / review_counts[0]
    weight = np.where(star == 0, -sku_counts, sku_counts)
    log_gamma = np.vectorize(lgamma, otypes=[float])

    strength, log_likelihood = PRIOR_STRENGTH, 0.0
    if np.count_nonzero(review_counts[1:]) > 1:
        low, high = STRENGTH_RANGE
        for grid_size in _GRID_SIZES:
            grid = np.geomspace(low, high, grid_size)
            alphas = np.outer(grid, share)
            log_likelihoods = (log_gamma(alphas + n) - log_gamma(alphas)) @ weight
            best_index = log_likelihoods.argmax()
            strength = grid[best_index]
            log_likelihood = log_likelihoods[best_index]
            low = grid[max(best_index - 1, 0)]
            high = grid[min(best_index + 1, grid_size - 1)]
    return pa.table(
        {
            "category_id": histogram["category_id"][:1],
            "skus": [int(sku_counts[star == 0].sum())],
            "reviews_count": [int(review_counts[0])],
            "strength": [strength],
            "log_likelihood": [log_likelihood],
        }
    )
