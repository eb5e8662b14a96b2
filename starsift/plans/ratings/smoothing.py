"""Empirical Bayes ratings: SKU star counts smoothed with a category-level Dirichlet prior."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starsift.functions.numbers import STARS, clip_stars, parse_stars
from starsift.functions.text import strip
from starsift.operators.keyed import lookup, weighted_mode_per_key
from starsift.plans.export.cleaning import RAW_REVIEWS
from starsift.plans.ratings.tallies import (
    LISTING_ATTRIBUTES,
    STAR_COUNTS,
    STAR_SUM_SQL,
    sum_columns,
    aggregate_counts,
)
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import Table

log = logging.getLogger(__name__)

SKU_RATINGS = Table("sku_ratings")

# Weight of the prior, as a pseudo-count of reviews.
PRIOR_STRENGTH = 20.0

ALPHA_COLUMNS = [f"alpha_{star}" for star in STARS]


def smoothed_rating(strength: Column | float = PRIOR_STRENGTH) -> Column:
    """Return the posterior mean rating, computed from the star count and `prior_mean` columns."""
    return (F.expr(STAR_SUM_SQL) + F.col("prior_mean") * strength) / (
        F.col("reviews_count") + strength
    )


def compute_priors(
    star_counts: DataFrame, strength: float = PRIOR_STRENGTH
) -> DataFrame:
    """Compute star counts and priors per category and globally (null `category_id`).

    The global row is always present; its prior is uniform if there are no reviews.
    """
    zero_row = star_counts.sparkSession.sql(
        f"SELECT NULL, {', '.join('0' for _ in STAR_COUNTS)}"
    )
    rolled_up = (
        star_counts.select("category_id", *STAR_COUNTS)
        .union(zero_row)
        .rollup("category_id")
        .agg(
            F.expr("if(grouping(category_id) = 1, 'global', 'category') AS scope"),
            *sum_columns(STAR_COUNTS),
        )
    )
    shares = (
        f"coalesce(try_divide(n_{star}, reviews_count), 1 / {len(STARS)})"
        for star in STARS
    )
    return rolled_up.filter("scope = 'global' OR category_id IS NOT NULL").selectExpr(
        "scope",
        "category_id",
        *STAR_COUNTS,
        *(
            f"{strength}D * {share} AS {alpha}"
            for alpha, share in zip(ALPHA_COLUMNS, shares)
        ),
        f"coalesce(try_divide({STAR_SUM_SQL}, reviews_count), {sum(STARS)} / {len(STARS)}) AS prior_mean",
    )


def with_ratings(
    counts: DataFrame, prior_counts: DataFrame, strength: float = PRIOR_STRENGTH
) -> DataFrame:
    """Join `counts` to category priors computed from `prior_counts`, and add `rating_raw` and `rating_smoothed`.

    Rows without a category use the global prior.
    """
    category_priors = compute_priors(prior_counts, strength).select(
        "category_id", "prior_mean", *ALPHA_COLUMNS
    )
    return lookup(counts, category_priors, ["category_id"]).withColumns(
        {
            "rating_raw": F.expr(f"{STAR_SUM_SQL} / reviews_count"),
            "rating_smoothed": smoothed_rating(strength),
        }
    )


def _get_attribute_columns(df: DataFrame) -> list[str]:
    return [name for name in LISTING_ATTRIBUTES if name in df.columns]


def compute_sku_ratings(
    star_counts: DataFrame,
    strength: float = PRIOR_STRENGTH,
    counts: Iterable[str] = STAR_COUNTS,
) -> DataFrame:
    """Sum the `counts` columns per SKU and add priors and ratings using `with_ratings`.

    Conflicting listing attributes resolve to the value with the most reviews.
    """
    skus = weighted_mode_per_key(
        star_counts,
        "sku",
        _get_attribute_columns(star_counts),
        "reviews_count",
        list(counts),
    )
    return with_ratings(skus, star_counts, strength)


def sku_ratings(star_counts: DataFrame, strength: float = PRIOR_STRENGTH) -> DataFrame:
    """Build the rating table from `compute_sku_ratings`, dropping the prior columns."""
    columns = [
        "sku",
        *STAR_COUNTS,
        *_get_attribute_columns(star_counts),
        "rating_raw",
        "rating_smoothed",
    ]
    return compute_sku_ratings(star_counts, strength).select(columns)


def filter_rateable_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Normalize SKU and rating and drop invalid rows, since the raw review table may not come from the export."""
    is_integral = isinstance(raw_reviews.schema["rating"].dataType, IntegralType)
    stars = (
        clip_stars("rating")
        if is_integral
        else parse_stars(F.col("rating").cast("string"))
    )
    normalized = raw_reviews.withColumns(
        {"sku": strip(F.col("sku").cast("string")), "rating": stars}
    )
    return normalized.filter("sku != '' AND rating IS NOT NULL")


def save_ratings(
    warehouse: Warehouse, star_counts: DataFrame, strength: float = PRIOR_STRENGTH
) -> DataFrame:
    """Overwrite the rating table and log its row count."""
    ratings = warehouse.replace(SKU_RATINGS, sku_ratings(star_counts, strength))
    log.info("Rated %d SKUs", ratings.count())
    return ratings


def smooth_ratings(warehouse: Warehouse, strength: float = PRIOR_STRENGTH) -> DataFrame:
    """Rebuild the rating table from the raw review table, which may lack `brand` and `category_name`."""
    reviews = filter_rateable_reviews(warehouse.read(RAW_REVIEWS))
    return save_ratings(
        warehouse,
        materialize(
            aggregate_counts(reviews, ["sku", *_get_attribute_columns(reviews)])
        ),
        strength,
    )
