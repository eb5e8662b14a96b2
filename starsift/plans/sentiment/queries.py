"""Sentiment queries over a directory of input tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.plans.export.cleaning import clean_reviews, export_reviews
from starsift.plans.sentiment import (
    cache,
    calibration,
    comparison,
    features,
    labelling,
    rules,
)
from starsift.plans.sentiment.labelling import (
    DEFAULT_MODEL,
    NEURAL_PREFIX,
    load_all_models,
    load_model,
)
from starsift.sources.warehouse import Warehouse
from starsift.tables import SENTIMENT_LABELS

LAST_SENTIMENT_RUN = datetime(2025, 5, 1, tzinfo=UTC)

# Spark config key for a comma-separated list of neural model directories.
MODEL_FOLDERS_SETTING = "spark.starsift.model.dir"


def _resolve_neural_models(spark: SparkSession, model_dirs: Sequence[str]) -> list[str]:
    paths = [
        path
        for path in model_dirs or spark.conf.get(MODEL_FOLDERS_SETTING, "").split(",")
        if path
    ]
    if not paths:
        raise ValueError(
            f"name the folder of an ONNX model, as an argument or in {MODEL_FOLDERS_SETTING}"
        )
    return [NEURAL_PREFIX + path for path in paths]


def _load_labelled_reviews(warehouse: Warehouse) -> DataFrame:
    return comparison.with_hand_labels(
        clean_reviews(warehouse), warehouse.read(SENTIMENT_LABELS)
    )


def review_sentiment(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Classify the sentiment of every exported review using a stored model or `onnx:<folder>`."""
    warehouse = Warehouse.over(spark, data_dir)
    labelled = labelling.with_sentiment(
        clean_reviews(warehouse), load_model(warehouse, model)
    )
    return labelled.select("review_id", "sent_label_raw", "sent_score", "sentiment")


def pretrained_model_sentiment(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Classify every exported review with the neural model in `model_dir`, defaulting to the first configured."""
    return review_sentiment(
        spark,
        data_dir,
        _resolve_neural_models(spark, [model_dir] if model_dir else [])[0],
    )


def compare_neural_models(
    spark: SparkSession, data_dir: str, model_dirs: Sequence[str] = ()
) -> DataFrame:
    """Compare runtime, confidence and label shares of the given or configured neural models on one sample."""
    models = _resolve_neural_models(spark, model_dirs)
    warehouse = Warehouse.over(spark, data_dir)
    export_reviews(warehouse)
    return comparison.compare_models(warehouse, models)


def multi_model_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's prediction for every exported review."""
    warehouse = Warehouse.over(spark, data_dir)
    reviews = clean_reviews(warehouse).select("review_id", "text")
    return labelling.with_model_predictions(reviews, load_all_models(warehouse)).drop(
        "text"
    )


def review_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each exported review's relevance. Short remarks on delivery, payment or service are off-topic."""
    return clean_reviews(Warehouse.over(spark, data_dir)).select(
        "review_id",
        F.length(F.lower("text")).alias("text_length"),
        rules.off_topic_marker("text").alias("marker"),
        rules.is_relevant("text").alias("relevant"),
    )


def rating_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose sentiment contradicts their star rating, for moderation."""
    warehouse = Warehouse.over(spark, data_dir)
    mismatches = labelling.with_flags(
        clean_reviews(warehouse), load_model(warehouse)
    ).filter("mismatch")
    return mismatches.select(
        "review_id", "sku", "rating", "text", "sentiment", "sent_score", "relevant"
    )


def sku_sentiment_features(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Export and classify the reviews, then write per-SKU sentiment features."""
    warehouse = Warehouse.over(spark, data_dir)
    export_reviews(warehouse)
    return features.build_features(warehouse, model)


def sampled_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's sentiment shares from a sample of its reviews."""
    warehouse = Warehouse.over(spark, data_dir)
    return features.estimate_category_shares(
        clean_reviews(warehouse), load_model(warehouse)
    )


def incremental_sentiment_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_SENTIMENT_RUN
) -> DataFrame:
    """Cache predictions for reviews created before `cutoff`, then label the later reviews using that cache."""
    warehouse = Warehouse.over(spark, data_dir)
    reviews = clean_reviews(warehouse, "created_at")
    scorer = load_model(warehouse)
    cache.label_with_cache(
        warehouse, reviews.filter(F.col("created_at") < cutoff), scorer
    )
    return cache.label_with_cache(
        warehouse, reviews.filter(F.col("created_at") >= cutoff), scorer
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review sample used for model comparison."""
    return comparison.sample_reviews(clean_reviews(Warehouse.over(spark, data_dir)))


def compare_sentiment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews and report each model's runtime, confidence and label shares on one sample."""
    warehouse = Warehouse.over(spark, data_dir)
    export_reviews(warehouse)
    return comparison.compare_models(warehouse)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chance-corrected agreement (Cohen's kappa) for each pair of models."""
    warehouse = Warehouse.over(spark, data_dir)
    return comparison.agreement(clean_reviews(warehouse), load_all_models(warehouse))


def model_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall and F1 against the ground truth labels."""
    warehouse = Warehouse.over(spark, data_dir)
    return comparison.compute_classification_metrics(
        _load_labelled_reviews(warehouse), load_all_models(warehouse)
    )


def calibrate_model_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the temperature that best calibrates each model's confidence to the ground truth labels."""
    warehouse = Warehouse.over(spark, data_dir)
    return calibration.calibrate(
        _load_labelled_reviews(warehouse), load_all_models(warehouse)
    )
