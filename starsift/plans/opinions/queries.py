"""Opinion queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.export.cleaning import clean_reviews
from starsift.plans.opinions import coverage, phrases
from starsift.plans.sentiment.labelling import load_model, with_sentiment
from starsift.sources.warehouse import Warehouse


def top_pros_and_cons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent pros and ten most frequent cons in each category."""
    return phrases.top_pros_and_cons(clean_reviews(Warehouse.over(spark, data_dir)))


def approx_frequent_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent bigrams in one- and two-star reviews."""
    return phrases.find_frequent_complaints(
        clean_reviews(Warehouse.over(spark, data_dir))
    )


def approx_category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of SKUs and texts in each category."""
    return coverage.estimate_monthly_coverage(
        clean_reviews(Warehouse.over(spark, data_dir))
    )
