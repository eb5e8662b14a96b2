"""Rating imputation for reviews whose star rating could not be parsed."""

import logging
from datetime import UTC, datetime
from statistics import mean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import STARS, clip_stars
from starsift.operators.parallelism import ensure_parallelism
from starsift.plans.export.cleaning import combine_review_text, has_text
from starsift.plans.learning.text_models import train_regressor, with_prediction
from starsift.sources.warehouse import Warehouse
from starsift.tables import REVIEWS, Table

log = logging.getLogger(__name__)

STAR_MODEL = Table("star_regressor")
PREDICTED_STARS = Table("predicted_stars")

TRAINING_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)


def predict_stars(warehouse: Warehouse, cut: datetime = TRAINING_CUTOFF) -> DataFrame:
    """Train a regressor on the text of rated reviews stored before `cut`, and predict ratings for the rest.

    Unrated reviews get the role `missing`. Later rated ones get `check` and form the holdout set for the logged RMSE.
    """
    in_training = F.isnotnull("rating") & (F.col("created_at") < cut)
    reviews = (
        ensure_parallelism(warehouse.read(REVIEWS))
        .filter(has_text())
        .withColumns(
            {
                "text": combine_review_text(),
                "rating": clip_stars("rating"),
                "in_training": in_training,
            }
        )
    )
    training = reviews.filter("in_training").withColumnRenamed("rating", "label")
    model = train_regressor(warehouse, STAR_MODEL, training, default=mean(STARS))
    predictions = with_prediction(reviews.filter("NOT in_training"), model).select(
        F.col("id").alias("review_id"),
        F.expr("if(rating IS NULL, 'missing', 'check') AS role"),
        "rating",
        clip_stars("prediction").alias("predicted"),
    )
    written = warehouse.replace(PREDICTED_STARS, predictions)

    with_baseline = written.withColumn(
        "baseline", training.agg(F.avg("label")).scalar()
    )
    rmse = with_baseline.selectExpr(
        "sqrt(avg(pow(rating - predicted, 2)))", "sqrt(avg(pow(rating - baseline, 2)))"
    )
    log.info(
        "Root mean squared error: %s, against %s for the training mean", *rmse.first()
    )
    return written
