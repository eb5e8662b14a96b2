"""Bag-of-words models on Spark ML. Each model is saved and reloaded before it is used for prediction."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import words
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import Table

# Every task holds the model in memory. Feature hashing fixes its size without truncating the vocabulary.
NUM_HASHED_FEATURES = 2**18

# At 1 the class priors would be uniform, and rounding errors would decide the class of texts with no known words.
_CLASS_BALANCE = 0.9

_RIDGE_PENALTY = 0.2
_RIDGE_ITERATIONS = 15


def _fit_pipeline(
    warehouse: Warehouse,
    model_table: Table,
    examples: DataFrame,
    *stages: Estimator | Transformer
) -> PipelineModel:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=NUM_HASHED_FEATURES
    )
    model = Pipeline(stages=[hashing_tf, *stages]).fit(examples)
    return PipelineModel.load(warehouse.publish(model_table, model.save))


def _build_prior_examples(warehouse: Warehouse, labels: Sequence[float]) -> DataFrame:
    """Build one synthetic example per label, using a token found in no text, as a prior that keeps the model defined."""
    label_rows = warehouse.spark.tvf.explode(F.lit(list(labels)))
    return label_rows.selectExpr("array('') AS words", "double(col) AS label")


def _prepare_examples(df: DataFrame) -> DataFrame:
    return materialize(
        df.select(words("text").alias("words"), F.col("label").cast("double"))
    )


def train_classifier(
    warehouse: Warehouse, model_table: Table, df: DataFrame, num_classes: int
) -> PipelineModel:
    """Fit naive Bayes to rows of `text` and a `label` in [0, `num_classes`), in a fixed number of passes.

    Examples are weighted to equalize token counts across classes. This corrects for class imbalance and keeps
    unseen words from favouring any class. Synthetic examples with no tokens make the priors nearly uniform.
    """
    prior_examples = _build_prior_examples(warehouse, range(num_classes))
    examples = _prepare_examples(df).union(prior_examples)
    class_sizes = sorted(
        examples.groupBy("label").agg(F.count("*"), F.sum(F.size("words"))).collect()
    )
    _, doc_counts, token_counts = np.array(class_sizes).T
    weights = token_counts.mean() / token_counts
    priors = doc_counts ** (1 - _CLASS_BALANCE)
    prior_adjustments = (
        2 * (weights * doc_counts / priors).max() * priors - weights * doc_counts
    )

    def with_weights(unweighted: DataFrame, class_weights: np.ndarray) -> DataFrame:
        return unweighted.withColumn(
            "weight", F.get(F.lit(class_weights.tolist()), F.col("label").cast("int"))
        )

    training = with_weights(examples, weights).union(
        with_weights(prior_examples.withColumn("words", F.array()), prior_adjustments)
    )
    return _fit_pipeline(
        warehouse,
        model_table,
        training,
        NaiveBayes(featuresCol="counts", weightCol="weight"),
    )


def train_regressor(
    warehouse: Warehouse, model_table: Table, df: DataFrame, default: float
) -> PipelineModel:
    """Fit a ridge regression to rows of `text` and a numeric `label`. With no training rows, it predicts `default`."""
    examples = _prepare_examples(df)
    if examples.filter("size(words) > 0").isEmpty():
        examples = examples.union(_build_prior_examples(warehouse, [default]))
    ridge = LinearRegression(
        regParam=_RIDGE_PENALTY, solver="l-bfgs", maxIter=_RIDGE_ITERATIONS, tol=1e-4
    )
    return _fit_pipeline(
        warehouse,
        model_table,
        examples,
        Normalizer(inputCol="counts", outputCol="features"),
        ridge,
    )


def with_prediction(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the model's `prediction` for the `text` column and, for a classifier, its `probabilities`."""
    scored = model.transform(df.withColumn("words", words("text")))
    probability_columns = (
        [vector_to_array("probability").alias("probabilities")]
        if "probability" in scored.columns
        else []
    )
    return scored.select(*df.columns, "prediction", *probability_columns)
