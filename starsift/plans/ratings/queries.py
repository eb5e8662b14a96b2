"""Rating queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.parallelism import ensure_parallelism
from starsift.plans.export.cleaning import export_reviews, select_usable_reviews
from starsift.plans.export.legacy import clean_legacy_dump
from starsift.plans.ingest.reviews import append_review_feed
from starsift.plans.ratings import (
    certainty,
    history,
    refresh,
    segments,
    smoothing,
    strength,
)
from starsift.plans.ratings.tallies import (
    STAR_COUNTS,
    join_listing_attributes,
    compute_star_counts,
    aggregate_counts,
)
from starsift.plans.sentiment.rules import is_relevant
from starsift.sources.warehouse import Warehouse
from starsift.tables import PRODUCTS, REVIEW_FEED, REVIEWS


def sku_smoothed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews and write each SKU's star counts and smoothed rating."""
    warehouse = Warehouse.over(spark, data_dir)
    export_reviews(warehouse)
    return smoothing.smooth_ratings(warehouse)


def category_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute star counts and Dirichlet priors per category and globally."""
    return smoothing.compute_priors(
        compute_star_counts(Warehouse.over(spark, data_dir))
    )


def incremental_rating_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratings, append the review feed, refresh incrementally and return the rating changes."""
    warehouse = Warehouse.over(spark, data_dir)
    before = refresh.refresh_ratings(warehouse)
    append_review_feed(warehouse, warehouse.read(REVIEW_FEED))
    return refresh.compute_rating_changes(before, refresh.refresh_ratings(warehouse))


def legacy_rating_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's rating with and without the cleaned legacy dumps."""
    warehouse = Warehouse.over(spark, data_dir)
    key_cols = ["sku", "category_id"]
    stored_counts = compute_star_counts(warehouse).select(*key_cols, *STAR_COUNTS)
    combined_counts = stored_counts.unionByName(
        aggregate_counts(clean_legacy_dump(warehouse), key_cols)
    )
    return refresh.compute_rating_changes(
        smoothing.sku_ratings(stored_counts), smoothing.sku_ratings(combined_counts)
    )


def monthly_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's month-end smoothed rating for every month in which it was reviewed."""
    month = F.trunc("review_date", "month").alias("month_start")
    return history.compute_monthly_ratings(
        compute_star_counts(Warehouse.over(spark, data_dir), month, dated_only=True)
    )


def prior_strength_backtest(
    spark: SparkSession, data_dir: str, split_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Backtest each prior strength against reviews dated on or after `split_date`."""
    is_holdout = (F.col("review_date") >= split_date).alias("later")
    return strength.backtest(
        compute_star_counts(
            Warehouse.over(spark, data_dir), is_holdout, dated_only=True
        )
    )


def fit_prior_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each category's prior strength to the star counts of its SKUs."""
    return strength.fit_strengths(compute_star_counts(Warehouse.over(spark, data_dir)))


def rating_credible_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% credible interval for every smoothed SKU rating."""
    return certainty.compute_credible_intervals(
        compute_star_counts(Warehouse.over(spark, data_dir))
    )


def off_topic_rating_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's rating with and without short reviews about delivery and service."""
    warehouse = Warehouse.over(spark, data_dir)
    reviews = select_usable_reviews(
        ensure_parallelism(warehouse.read(REVIEWS))
    ).withColumn("relevant", is_relevant("text"))
    return certainty.compute_off_topic_effect(
        join_listing_attributes(
            warehouse, aggregate_counts(reviews, ["product_id", "relevant"])
        )
    )


def brand_smoothed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the brands in each category by smoothed rating."""
    return segments.compute_brand_ratings(
        compute_star_counts(Warehouse.over(spark, data_dir))
    )


def spec_value_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating of each specification value within its category."""
    warehouse = Warehouse.over(spark, data_dir)
    return segments.compute_specification_ratings(
        compute_star_counts(warehouse), warehouse.read(PRODUCTS)
    )


def brand_category_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand and category ratings, each adjusted for the effect of the other."""
    return segments.compute_adjusted_ratings(
        compute_star_counts(Warehouse.over(spark, data_dir))
    )
