"""Ratings by brand and by product specification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import round_for_ranking
from starsift.functions.strict_json import string_members
from starsift.operators.ordering import with_ranks
from starsift.operators.two_way_ridge import two_way_ridge
from starsift.plans.ratings.smoothing import PRIOR_STRENGTH, with_ratings
from starsift.plans.ratings.tallies import STAR_COUNTS, STAR_SUM_SQL, sum_columns

_HAS_CATEGORY_AND_BRAND_SQL = "category_id IS NOT NULL AND brand != ''"


def compute_brand_ratings(
    star_counts: DataFrame, strength: float = PRIOR_STRENGTH
) -> DataFrame:
    """Compute brand ratings smoothed toward the category mean and rank them within each category."""
    by_brand = star_counts.filter(_HAS_CATEGORY_AND_BRAND_SQL).groupBy(
        "category_id", "brand"
    )
    brand_counts = by_brand.agg(
        F.expr("count(DISTINCT sku) AS skus"), *sum_columns(STAR_COUNTS)
    )
    ratings = with_ratings(brand_counts, star_counts, strength).selectExpr(
        "category_id",
        "brand",
        "skus",
        "reviews_count",
        "rating_raw",
        "prior_mean AS category_mean",
        "rating_smoothed",
    )
    ranked = with_ranks(
        ratings, round_for_ranking("rating_smoothed"), ["category_id"], "brand"
    )
    return ranked.selectExpr(*ratings.columns, "int(rank) AS place")


def compute_specification_ratings(
    star_counts: DataFrame, products: DataFrame, strength: float = PRIOR_STRENGTH
) -> DataFrame:
    """Compute a rating per category and specification value from the reviews of matching products."""
    product_specs = products.filter("specs_json IS NOT NULL").selectExpr(
        "id AS product_id", "specs_json"
    )
    joined = star_counts.filter("category_id IS NOT NULL").join(
        product_specs, "product_id"
    )
    exploded = joined.withColumn("specs", string_members("specs_json")).selectExpr(
        "category_id", "explode(specs) AS (spec_key, spec_value)", *STAR_COUNTS
    )
    group_cols = ["category_id", "spec_key", "spec_value"]
    spec_counts = exploded.groupBy(*group_cols).agg(
        F.count("*").alias("product_count"), *sum_columns(STAR_COUNTS)
    )
    return with_ratings(spec_counts, star_counts, strength).select(
        *group_cols, "product_count", "reviews_count", "rating_raw", "rating_smoothed"
    )


def compute_adjusted_ratings(
    star_counts: DataFrame, l2_penalty: float = PRIOR_STRENGTH
) -> DataFrame:
    """Compute brand ratings controlling for category, and category ratings controlling for brand.

    Ridge regression models a rating as the global mean plus a brand effect and a category effect.
    `l2_penalty` shrinks the effects toward zero.
    """
    branded = star_counts.filter(_HAS_CATEGORY_AND_BRAND_SQL)
    global_mean = branded.selectExpr(
        f"coalesce(sum({STAR_SUM_SQL}) / sum(reviews_count), 0)"
    ).first()[0]
    cells = branded.groupBy(
        F.col("brand").alias("wide"), F.col("category_id").alias("narrow")
    ).agg(
        F.sum("reviews_count").alias("n"),
        (F.sum(F.expr(STAR_SUM_SQL)) - F.sum("reviews_count") * global_mean).alias(
            "total"
        ),
    )
    return two_way_ridge(cells, l2_penalty).select(
        F.expr("if(wide IS NULL, 'category', 'brand') AS kind"),
        F.col("wide").alias("brand"),
        F.col("narrow").alias("category_id"),
        F.col("n").alias("reviews_count"),
        (F.expr("total / n") + global_mean).alias("rating_raw"),
        (F.col("effect") + global_mean).alias("rating_adjusted"),
    )
