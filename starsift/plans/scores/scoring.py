"""Combine ratings with sentiment features to build the score table."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import clip_stars
from starsift.operators.parallelism import ensure_parallelism
from starsift.plans.export.cleaning import select_usable_reviews
from starsift.plans.ratings.smoothing import (
    SKU_RATINGS,
    compute_sku_ratings,
    sku_ratings,
)
from starsift.plans.ratings.tallies import (
    STAR_COUNTS,
    join_listing_attributes,
    aggregate_counts,
)
from starsift.plans.scores.penalty import BALANCED, SCENARIOS, Scenario, final_score
from starsift.plans.sentiment.features import (
    SENTIMENT_COUNTS,
    SKU_FEATURES,
    sku_features,
    with_means,
)
from starsift.plans.sentiment.labelling import (
    DEFAULT_MODEL,
    load_all_models,
    load_model,
    with_model_predictions,
    with_flags,
)
from starsift.plans.sentiment.rules import is_mismatch, is_relevant
from starsift.plans.sentiment.scorer import Scorer
from starsift.sources.warehouse import Warehouse
from starsift.tables import REVIEWS, Table

log = logging.getLogger(__name__)

SKU_SCORES = Table("sku_scores")

SCORE_COUNTS = STAR_COUNTS | SENTIMENT_COUNTS

# SKUs without features default to neutral and relevant, so they incur no penalty.
DEFAULT_RATES = {
    "share_pos": 0.0,
    "share_neu": 1.0,
    "share_neg": 0.0,
    "relevant_rate": 1.0,
    "mismatch_rate": 0.0,
}

# Maps feature table columns to the rate names above.
_RATE_NAMES = {
    "sent_pos_share": "share_pos",
    "sent_neg_share": "share_neg",
    "relevant_share": "relevant_rate",
    "mismatch_share": "mismatch_rate",
}

# Score table columns that precede the final scores.
_SKU_COLUMNS = (
    "sku",
    "brand",
    "category_id",
    "category_name",
    "reviews_count",
    "rating_raw",
    "rating_smoothed",
    "base_score",
)


def extract_feature_rates(features: DataFrame, *group_cols: str) -> DataFrame:
    """Extract the penalty's input rates from a feature table that may have an older or external schema.

    Missing or null rates default to 0, except that a missing `share_neu` is derived. All are clipped to [0, 1].
    """
    renamed = features.withColumnsRenamed(_RATE_NAMES)
    available_cols = set(renamed.columns)
    rate_exprs = {
        name: name if name in available_cols else "0" for name in DEFAULT_RATES
    }
    if "share_neu" not in available_cols:
        # Prefer counts: they give an exact zero where subtracting the other shares leaves a rounding error.
        remainder_sql = "1 - {share_pos} - {share_neg}".format(**rate_exprs)
        has_counts = {"sent_neu", "reviews_count"} <= available_cols
        rate_exprs["share_neu"] = (
            "try_divide(sent_neu, reviews_count)" if has_counts else remainder_sql
        )
    clip_sql = "greatest(0, least(1, nanvl(coalesce(double({}), 0), 0))) AS {}"
    return renamed.selectExpr(
        "sku",
        *group_cols,
        *(clip_sql.format(expr, name) for name, expr in rate_exprs.items())
    )


def _with_base_score(skus: DataFrame) -> DataFrame:
    return skus.withColumn("base_score", clip_stars("rating_smoothed"))


def with_features(
    ratings: DataFrame, features: DataFrame, *group_cols: str
) -> DataFrame:
    """Left join feature rates to SKU ratings, fill in defaults, and add `base_score` and `has_features`."""
    rates = extract_feature_rates(features, *group_cols).withColumn(
        "has_features", F.lit(True)
    )
    joined = ratings.join(rates, "sku", "left").fillna(
        DEFAULT_RATES | {"has_features": False}
    )
    return _with_base_score(joined)


def with_scores(
    skus: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Add one final score column per scenario to the output of `with_features`."""
    return skus.withColumns(
        {scenario.column: final_score(scenario) for scenario in scenarios}
    )


def build_score_table(
    skus: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Score the output of `with_features` and select the published columns, skipping missing attributes."""
    available_cols = [name for name in _SKU_COLUMNS if name in skus.columns]
    return with_scores(skus, scenarios).select(
        *available_cols, *(scenario.column for scenario in scenarios)
    )


def publish_scores(
    warehouse: Warehouse, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Rebuild and overwrite the score table from the stored rating and feature tables."""
    skus = with_features(warehouse.read(SKU_RATINGS), warehouse.read(SKU_FEATURES))
    scores = warehouse.replace(SKU_SCORES, build_score_table(skus, scenarios))
    log.info("Scored %d SKUs", scores.count())
    return scores


def aggregate_product_counts(
    reviews: DataFrame,
    scorer: Scorer,
    counts: Mapping[str, str] = SCORE_COUNTS,
    group_cols: Sequence[Column] = (),
) -> DataFrame:
    """Clean, classify and aggregate reviews by product and `group_cols` in one pass, without shuffling text."""
    return aggregate_counts(
        with_flags(select_usable_reviews(ensure_parallelism(reviews)), scorer),
        ["product_id", *group_cols],
        counts,
    )


def aggregate_stored_reviews(
    warehouse: Warehouse, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Compute `SCORE_COUNTS` per listing from the stored tables."""
    return join_listing_attributes(
        warehouse,
        aggregate_product_counts(warehouse.read(REVIEWS), load_model(warehouse, model)),
    )


def build_scoring_features(listing_counts: DataFrame) -> DataFrame:
    """Build per-SKU scoring inputs directly from `SCORE_COUNTS`, using one aggregation instead of a join."""
    skus = with_means(compute_sku_ratings(listing_counts, counts=SCORE_COUNTS))
    return _with_base_score(skus.withColumnsRenamed(_RATE_NAMES))


def scores_by_model(warehouse: Warehouse, scenario: Scenario = BALANCED) -> DataFrame:
    """Compute each SKU's score under each stored sentiment model."""
    scorer = load_all_models(warehouse)
    reviews = select_usable_reviews(
        ensure_parallelism(warehouse.read(REVIEWS))
    ).withColumn("relevant", is_relevant("text"))
    flagged = (
        with_model_predictions(reviews, scorer)
        .withColumnsRenamed({"label": "sentiment", "confidence": "sent_score"})
        .withColumn("mismatch", is_mismatch())
    )
    listing_counts = join_listing_attributes(
        warehouse, aggregate_counts(flagged, ["product_id", "model"], SCORE_COUNTS)
    )
    # Every model scores every review, so any single model's rows hold the complete star counts.
    ratings = sku_ratings(
        listing_counts.filter(F.col("model") == scorer.heads[0].model)
    )
    return with_features(
        ratings, sku_features(listing_counts, "model"), "model"
    ).select(
        "sku",
        "model",
        F.col("share_neg").alias("sent_neg_share"),
        F.col("mismatch_rate").alias("mismatch_share"),
        "base_score",
        final_score(scenario).alias("final_score"),
    )
