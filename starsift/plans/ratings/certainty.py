"""Rating uncertainty and sensitivity to off-topic reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.dirichlet import rating_quantiles
from starsift.functions.numbers import STARS
from starsift.plans.ratings.smoothing import compute_sku_ratings
from starsift.plans.ratings.tallies import STAR_COUNTS, STAR_SUM_SQL


def compute_credible_intervals(
    star_counts: DataFrame, coverage: float = 0.9
) -> DataFrame:
    """Return each SKU's smoothed rating and the equal-tailed interval with posterior probability `coverage`."""
    posterior = F.array(*(F.expr(f"n_{star} + alpha_{star}") for star in STARS))
    bounds = rating_quantiles(posterior, [(1 - coverage) / 2, (1 + coverage) / 2])
    skus = compute_sku_ratings(
        star_counts.select("sku", "category_id", *STAR_COUNTS)
    ).withColumn("bounds", bounds)
    return skus.selectExpr(
        "sku",
        "reviews_count",
        "rating_smoothed",
        "array_min(bounds) AS rating_low",
        "array_max(bounds) AS rating_high",
    )


def compute_off_topic_effect(star_counts: DataFrame) -> DataFrame:
    """Compare each SKU's rating with one recomputed, including priors, from `relevant` reviews only."""
    counts = star_counts.select("sku", "category_id", "relevant", *STAR_COUNTS)
    on_topic = compute_sku_ratings(counts.filter("relevant")).selectExpr(
        "sku",
        "reviews_count AS on_topic",
        f"{STAR_SUM_SQL} AS on_topic_stars",
        "rating_smoothed AS rating_on_topic",
    )
    skus = (
        compute_sku_ratings(counts)
        .join(on_topic, "sku", "left")
        .fillna(0, ["on_topic", "on_topic_stars"])
    )
    return skus.selectExpr(
        "sku",
        "reviews_count",
        "reviews_count - on_topic AS off_topic",
        f"try_divide({STAR_SUM_SQL} - on_topic_stars, reviews_count - on_topic) AS off_topic_mean",
        "rating_smoothed",
        "rating_on_topic",
    )
