"""Sentiment and relevance classifiers trained on hand-labelled reviews."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.plans.export.cleaning import clean_reviews
from starsift.plans.learning.text_models import train_classifier, with_prediction
from starsift.plans.sentiment.rules import SENTIMENTS, is_relevant
from starsift.sources.warehouse import Warehouse
from starsift.tables import SENTIMENT_LABELS, Table

log = logging.getLogger(__name__)

SENTIMENT_MODEL = Table("sentiment_classifier")
LEARNED_SENTIMENT = Table("learned_sentiment")
RELEVANCE_MODEL = Table("relevance_classifier")
LEARNED_RELEVANCE = Table("learned_relevance")


class Evaluation(NamedTuple):
    """Test fold metrics: accuracy (None if the fold is empty) and per-class recall."""

    accuracy: float | None
    recalls: dict[object, float]


def evaluate(predictions: DataFrame, prediction_column: str) -> Evaluation:
    """Evaluate `prediction_column` against the non-null values of `hand_label` in the test fold."""
    test_by_label = predictions.filter(
        "fold = 'test' AND hand_label IS NOT NULL"
    ).groupBy("hand_label")
    counts = test_by_label.agg(
        F.expr("count(*) AS n"),
        F.expr(f"count_if({prediction_column} = hand_label) AS hits"),
    )
    class_counts = sorted(counts.collect())
    accuracy = (
        sum(row.hits for row in class_counts) / sum(row.n for row in class_counts)
        if class_counts
        else None
    )
    return Evaluation(
        accuracy, {row.hand_label: row.hits / row.n for row in class_counts}
    )


def _train_and_predict(
    warehouse: Warehouse, model_table: Table, label_column: str, classes: list
) -> tuple[DataFrame, DataFrame]:
    """Train on one column of the hand labels; return predictions for all exported reviews, and the labels."""
    reviews = clean_reviews(warehouse).select("review_id", "text")
    hand_label = F.when(F.col(label_column).isin(classes), F.col(label_column))
    labels = warehouse.read(SENTIMENT_LABELS).select(
        "review_id", "fold", hand_label.alias("hand_label")
    )
    training = reviews.join(
        labels.filter("fold = 'train' AND hand_label IS NOT NULL"), "review_id"
    )
    encoded = training.withColumn(
        "label", F.array_position(F.lit(classes), F.col("hand_label")) - 1
    )
    return (
        with_prediction(
            reviews, train_classifier(warehouse, model_table, encoded, len(classes))
        ),
        labels,
    )


def learn_sentiment(warehouse: Warehouse) -> DataFrame:
    """Train a sentiment classifier on the training fold, classify every exported review and log test metrics."""
    scored, labels = _train_and_predict(
        warehouse, SENTIMENT_MODEL, "sentiment", list(SENTIMENTS)
    )
    argmax_position = F.expr(
        "int(array_position(probabilities, array_max(probabilities)))"
    )
    predictions = scored.select(
        "review_id",
        F.element_at(F.lit(list(SENTIMENTS)), argmax_position).alias("sentiment"),
        F.array_max("probabilities").alias("confidence"),
    )
    written = warehouse.replace(
        LEARNED_SENTIMENT, predictions.join(labels, "review_id", "left")
    )
    log.info(
        "Sentiment classifier on the test fold: %s", evaluate(written, "sentiment")
    )
    return written


def learn_relevance(warehouse: Warehouse) -> DataFrame:
    """Train a relevance classifier, apply it to all exported reviews and compare it to the rule-based baseline."""
    scored, labels = _train_and_predict(
        warehouse, RELEVANCE_MODEL, "on_topic", [False, True]
    )
    predictions = scored.select(
        "review_id",
        is_relevant("text").alias("rule_relevant"),
        F.expr("probabilities[1] AS probability"),
        F.expr("probabilities[1] >= 0.5 AS on_topic"),
    )
    written = warehouse.replace(
        LEARNED_RELEVANCE, predictions.join(labels, "review_id", "left")
    )
    log.info("Relevance classifier on the test fold: %s", evaluate(written, "on_topic"))
    log.info("Relevance rule on the test fold: %s", evaluate(written, "rule_relevant"))
    return written
