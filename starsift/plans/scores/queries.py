"""Score queries over a directory of input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.plans.ratings.smoothing import save_ratings, sku_ratings
from starsift.plans.ratings.tallies import join_listing_attributes, compute_star_counts
from starsift.plans.scores import (
    changes,
    end_to_end,
    penalty,
    rankings,
    scoring,
    summaries,
)
from starsift.plans.sentiment.features import save_features
from starsift.plans.sentiment.labelling import load_model
from starsift.sources.warehouse import Warehouse
from starsift.tables import REVIEWS

OLD_SENTIMENT_RUN = datetime(2024, 9, 1, tzinfo=UTC)

_SCORE_COLUMNS = [scenario.column for scenario in penalty.SCENARIOS]


def _load_sku_features(warehouse: Warehouse) -> DataFrame:
    return scoring.build_scoring_features(scoring.aggregate_stored_reviews(warehouse))


def _compute_scores(warehouse: Warehouse) -> DataFrame:
    return scoring.build_score_table(_load_sku_features(warehouse))


def final_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features and ratings from one pass over the reviews, then publish SKU scores for each scenario."""
    warehouse = Warehouse.over(spark, data_dir)
    counts = scoring.aggregate_stored_reviews(warehouse)
    save_features(warehouse, counts)
    save_ratings(warehouse, counts)
    return scoring.publish_scores(warehouse)


def pages_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all page snapshots and score the updated warehouse, writing all tables and reports."""
    scores = end_to_end.run_all_stages(Warehouse.over(spark, data_dir), "query")
    return scores.select(
        "sku",
        "brand",
        "category_name",
        "reviews_count",
        "new_reviews",
        "rating_smoothed",
        *_SCORE_COLUMNS
    )


def explain_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores before and after snapshot ingestion, flagging added or removed SKUs and attributing changes."""
    warehouse = Warehouse.over(spark, data_dir)
    baseline_run = warehouse.labelled("before")
    counts = scoring.aggregate_stored_reviews(warehouse)
    save_features(baseline_run, counts)
    save_ratings(baseline_run, counts)
    end_to_end.run_all_stages(warehouse, "after")
    return changes.compare_runs(warehouse, "before", "after")


def scores_with_stale_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = OLD_SENTIMENT_RUN
) -> DataFrame:
    """Compute scores from the current ratings and the features of reviews stored before `cutoff`."""
    warehouse = Warehouse.over(spark, data_dir)
    old_reviews = warehouse.read(REVIEWS).filter(F.col("created_at") < cutoff)
    old_counts = join_listing_attributes(
        warehouse, scoring.aggregate_product_counts(old_reviews, load_model(warehouse))
    )
    skus = scoring.with_features(
        sku_ratings(compute_star_counts(warehouse)),
        save_features(warehouse, old_counts),
    )
    return scoring.with_scores(skus).select(
        "sku",
        "has_features",
        "reviews_count",
        *scoring.DEFAULT_RATES,
        "base_score",
        *_SCORE_COLUMNS
    )


def penalty_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the penalty factors for each SKU and scenario."""
    breakdown = penalty.apply_scenarios(
        _load_sku_features(Warehouse.over(spark, data_dir))
    )
    return breakdown.select(
        "sku", "scenario", "base_score", *penalty.FACTORS, "penalty", "final_score"
    )


def model_score_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's balanced score under each sentiment model."""
    return scoring.scores_by_model(Warehouse.over(spark, data_dir))


def scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each scenario's impact on scores and write the report as CSV."""
    warehouse = Warehouse.over(spark, data_dir)
    return summaries.report_scenarios(warehouse, _compute_scores(warehouse))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and balanced score per category and write the report as CSV."""
    warehouse = Warehouse.over(spark, data_dir)
    return summaries.report_categories(warehouse, _compute_scores(warehouse))


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and balanced score per brand."""
    return summaries.summarize_groups(
        _compute_scores(Warehouse.over(spark, data_dir)), "brand"
    )


def category_brand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores by category and brand, with all subtotals."""
    return summaries.rollup_scores(_compute_scores(Warehouse.over(spark, data_dir)))


def penalty_grid_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every combination in the penalty parameter grid to help choose a scenario."""
    return summaries.sweep_parameters(
        _load_sku_features(Warehouse.over(spark, data_dir))
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles for each category and scenario."""
    return summaries.score_quantiles(_compute_scores(Warehouse.over(spark, data_dir)))


def top_skus_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten SKUs in each category by balanced score."""
    return rankings.get_top_and_bottom_skus(
        _compute_scores(Warehouse.over(spark, data_dir))
    )


def scenario_rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much smoothing and each scenario change the catalogue-wide ranking."""
    return rankings.compute_rank_agreement(
        _compute_scores(Warehouse.over(spark, data_dir))
    )
