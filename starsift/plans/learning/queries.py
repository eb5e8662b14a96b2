"""Training queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.learning import categories, classifiers, stars
from starsift.sources.warehouse import Warehouse


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the hand labels and predict the sentiment of every exported review."""
    predictions = classifiers.learn_sentiment(Warehouse.over(spark, data_dir))
    return predictions.select("review_id", "fold", "sentiment", "confidence")


def train_relevance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each exported review is about the product, with both a trained classifier and the keyword rule."""
    predictions = classifiers.learn_relevance(Warehouse.over(spark, data_dir))
    return predictions.select(
        "review_id", "fold", "rule_relevant", "probability", "on_topic"
    )


def predict_missing_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of each unrated or recently stored review from its text."""
    return stars.predict_stars(Warehouse.over(spark, data_dir))


def assign_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its title, so that uncategorized products can use a category prior."""
    return categories.assign_categories(Warehouse.over(spark, data_dir))
