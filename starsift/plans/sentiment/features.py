"""Sentiment features per SKU, and sentiment shares per category."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.parallelism import ensure_parallelism
from starsift.operators.sampling import exact_sample
from starsift.plans.export.cleaning import RAW_REVIEWS
from starsift.plans.ratings.tallies import sum_columns, aggregate_counts
from starsift.plans.sentiment.labelling import (
    DEFAULT_MODEL,
    load_model,
    with_flags,
    with_sentiment,
)
from starsift.plans.sentiment.rules import SENTIMENTS
from starsift.plans.sentiment.scorer import Scorer
from starsift.sources.warehouse import Warehouse
from starsift.tables import Table

log = logging.getLogger(__name__)

SKU_FEATURES = Table("sku_features")

SAMPLE_SEED = 42
SAMPLE_PER_CATEGORY = 2_000

SENTIMENT_COUNTS = {
    "reviews_count": "count(*)",
    **{
        f"sent_{sentiment}": f"count_if(sentiment = '{sentiment}')"
        for sentiment in SENTIMENTS
    },
    "relevant_count": "count_if(relevant)",
    "mismatch_count": "count_if(mismatch)",
    "score_sum": "sum(sent_score)",
}

# Maps each per-review mean to its total column. The score is the predicted label's confidence, not a polarity.
_MEANS = {
    "relevant_share": "relevant_count",
    "mismatch_share": "mismatch_count",
    "avg_sent_score": "score_sum",
    "sent_pos_share": "sent_pos",
    "sent_neg_share": "sent_neg",
}


def with_means(totals: DataFrame) -> DataFrame:
    """Add share and mean confidence columns to `SENTIMENT_COUNTS` aggregates."""
    return totals.selectExpr(
        "*", *(f"{total} / reviews_count AS {mean}" for mean, total in _MEANS.items())
    )


def sku_features(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Build the feature table from `SENTIMENT_COUNTS` aggregates, grouped by SKU and `group_cols`."""
    totals = counts.groupBy("sku", *group_cols).agg(*sum_columns(SENTIMENT_COUNTS))
    return with_means(totals).select(
        "sku", *group_cols, "reviews_count", "sent_pos", "sent_neu", "sent_neg", *_MEANS
    )


def save_features(warehouse: Warehouse, counts: DataFrame) -> DataFrame:
    """Overwrite the feature table and log its row count."""
    features = warehouse.replace(SKU_FEATURES, sku_features(counts))
    log.info("Wrote the features of %d SKUs", features.count())
    return features


def build_features(warehouse: Warehouse, model: str = DEFAULT_MODEL) -> DataFrame:
    """Classify the raw review table and overwrite the feature table."""
    reviews = ensure_parallelism(warehouse.read(RAW_REVIEWS)).filter("sku IS NOT NULL")
    flagged = with_flags(reviews, load_model(warehouse, model))
    return save_features(
        warehouse, aggregate_counts(flagged, ["sku"], SENTIMENT_COUNTS)
    )


def sentiment_shares(label_col: str) -> list[Column]:
    """Build aggregate expressions for the share of each sentiment in `label_col`."""
    return [
        F.expr(f"count_if({label_col} = '{sentiment}') / count(*) AS share_{sentiment}")
        for sentiment in SENTIMENTS
    ]


def estimate_category_shares(
    raw_reviews: DataFrame,
    scorer: Scorer,
    size: int = SAMPLE_PER_CATEGORY,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Estimate each category's sentiment shares from a sample of up to `size` reviews per category."""
    categorized = raw_reviews.filter("category_id IS NOT NULL").select(
        "category_id", "review_id", "text"
    )
    sample = with_sentiment(
        exact_sample(categorized, "review_id", size, seed, ["category_id"]), scorer
    )
    return sample.groupBy("category_id").agg(
        F.max("population").alias("reviews_count"),
        F.count("*").alias("sampled"),
        *sentiment_shares("sentiment"),
    )
