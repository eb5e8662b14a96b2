"""Load sentiment models and use them to label reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.plans.sentiment.linear import build_linear_scorer, model_classes
from starsift.plans.sentiment.neural import build_neural_scorer
from starsift.plans.sentiment.rules import (
    common_label,
    is_mismatch,
    is_relevant,
    sentiment_of,
)
from starsift.plans.sentiment.scorer import Scorer
from starsift.sources.warehouse import Warehouse
from starsift.tables import MODEL_CLASSES, MODEL_WEIGHTS

DEFAULT_MODEL = "base"
NEURAL_PREFIX = "onnx:"


def list_stored_models(warehouse: Warehouse) -> list[str]:
    """Return the sorted model names from the class table."""
    return sorted({row.model for row in model_classes(warehouse.read(MODEL_CLASSES))})


def load_model(warehouse: Warehouse, model: str = DEFAULT_MODEL) -> Scorer:
    """Load a stored model by name, or a neural model specified as `onnx:<folder>`."""
    if model.startswith(NEURAL_PREFIX):
        return build_neural_scorer(warehouse.spark, model.removeprefix(NEURAL_PREFIX))
    classes = model_classes(
        warehouse.read(MODEL_CLASSES).filter(F.col("model") == model)
    )
    if not classes:
        raise ValueError(
            f"there is no model {model!r}; the stored ones are {list_stored_models(warehouse)}"
        )
    return build_linear_scorer(classes, warehouse.read(MODEL_WEIGHTS))


def load_all_models(warehouse: Warehouse) -> Scorer:
    """Load every stored model into one scorer."""
    classes = model_classes(warehouse.read(MODEL_CLASSES))
    if not classes:
        raise ValueError("there are no stored models")
    return build_linear_scorer(classes, warehouse.read(MODEL_WEIGHTS))


def with_sentiment(reviews: DataFrame, scorer: Scorer) -> DataFrame:
    """Add a single model's raw label (`sent_label_raw`), confidence (`sent_score`) and `sentiment`."""
    (head,) = scorer.heads
    prediction_cols = {
        "sent_label_raw": head.label(),
        "sent_score": head.confidence(),
        "sentiment": head.label(sentiment_of),
    }
    return scorer.with_logits(reviews).withColumns(prediction_cols).drop("logits")


def with_flags(reviews: DataFrame, scorer: Scorer) -> DataFrame:
    """Add the `with_sentiment` columns plus the `relevant` and `mismatch` flags."""
    flags = {"relevant": is_relevant("text"), "mismatch": is_mismatch()}
    return with_sentiment(reviews, scorer).withColumns(flags)


def with_model_predictions(reviews: DataFrame, scorer: Scorer) -> DataFrame:
    """Return one row per review and `model`, with `label_raw`, the normalized `label` and `confidence`."""
    prediction_cols = {
        f"verdict_{head.offset}": F.struct(
            F.lit(head.model).alias("model"),
            head.label().alias("label_raw"),
            head.label(common_label).alias("label"),
            head.confidence().alias("confidence"),
        )
        for head in scorer.heads
    }
    scored = scorer.with_logits(reviews).withColumns(prediction_cols)
    by_model = scored.unpivot(reviews.columns, list(prediction_cols), "head", "verdict")
    return by_model.select(*reviews.columns, "verdict.*")
