"""Summary statistics and CSV reports for the score table."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import COMPARISON_DECIMALS
from starsift.operators.ordering import median_by_position, with_position
from starsift.plans.scores.penalty import (
    BALANCED,
    PARAMETERS,
    SCENARIOS,
    Scenario,
    apply_scenarios,
)
from starsift.plans.scores.scoring import SKU_SCORES
from starsift.sources.reports import write_report
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import Table

SCENARIO_REPORT = Table("scenario_summary")
CATEGORY_REPORT = Table("category_summary")

# The relative rank error of `percentile_approx` is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Dots in Spark column names need escaping, so the dotted names are used only in the CSV header.
_CSV_HEADERS = {
    "share_drop_gt_0_3": "share_drop_gt_0.3",
    "share_drop_gt_0_7": "share_drop_gt_0.7",
}


def _share_below(expr: str, threshold: float) -> str:
    """Build SQL for the share of rows where `expr`, rounded for comparison, is below `threshold`."""
    return f"count_if({expr} < {threshold} - 5e-{COMPARISON_DECIMALS + 1}) / count(*)"


def _summarize_penalty_effect(scores: DataFrame, *group_cols: str) -> DataFrame:
    return scores.groupBy(*group_cols).agg(
        F.expr("count(*) AS skus"),
        F.expr("avg(base_score) AS avg_base"),
        F.expr("avg(final_score) AS avg_final"),
        F.expr("avg(final_score - base_score) AS avg_delta"),
        F.expr(_share_below("final_score - base_score", -0.3)).alias(
            "share_drop_gt_0_3"
        ),
        F.expr(_share_below("final_score - base_score", -0.7)).alias(
            "share_drop_gt_0_7"
        ),
        F.expr(_share_below("final_score", 3)).alias("share_final_lt_3"),
    )


def _unpivot_scenarios(
    scores: DataFrame, scenarios: Sequence[Scenario], *id_cols: str
) -> DataFrame:
    value_cols = [F.col(scenario.column).alias(scenario.name) for scenario in scenarios]
    return scores.unpivot(list(id_cols), value_cols, "scenario", "final_score")


def summarize_scenarios(
    scores: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Summarize each scenario's effect on the scores, weighting all SKUs equally."""
    return _summarize_penalty_effect(
        _unpivot_scenarios(scores, scenarios, "base_score"), "scenario"
    )


def sweep_parameters(
    skus: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Score and summarize `with_features` output for every combination of the scenarios' parameter values."""
    param_values = (
        sorted({getattr(scenario, name) for scenario in scenarios})
        for name in PARAMETERS
    )
    grid = [Scenario("", *combination) for combination in product(*param_values)]
    return _summarize_penalty_effect(apply_scenarios(skus, grid), *PARAMETERS).drop(
        "avg_base"
    )


def summarize_groups(scores: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the mean smoothed rating and balanced score per group, weighting all SKUs equally."""
    return scores.groupBy(*group_cols).agg(
        F.count("*").alias("skus"),
        F.sum("reviews_count").alias("reviews_count"),
        F.avg("rating_smoothed").alias("avg_base"),
        F.avg(BALANCED.column).alias("avg_final_balanced"),
    )


def summarize_categories(scores: DataFrame) -> DataFrame:
    """Summarize scores by category ID and name, excluding SKUs without a category."""
    category_cols = ["category_id", "category_name"]
    return summarize_groups(scores.dropna(subset=category_cols), *category_cols).drop(
        "reviews_count"
    )


def report_scenarios(
    warehouse: Warehouse, scores: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Publish the scenario summary as CSV, in the order of `scenarios`, and return it."""
    summary = materialize(summarize_scenarios(scores, scenarios))
    sort_key = F.array_position(
        F.lit([scenario.name for scenario in scenarios]), F.col("scenario")
    )
    report = summary.orderBy(sort_key).withColumnsRenamed(_CSV_HEADERS)
    warehouse.publish(SCENARIO_REPORT, lambda path: write_report(report, path))
    return summary


def report_categories(warehouse: Warehouse, scores: DataFrame) -> DataFrame:
    """Publish the category summary as CSV, sorted by ID and name, and return it."""
    summary = materialize(summarize_categories(scores))
    report = summary.orderBy("category_id", "category_name")
    warehouse.publish(CATEGORY_REPORT, lambda path: write_report(report, path))
    return summary


def publish_reports(
    warehouse: Warehouse, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Publish the scenario report, plus the category report if balanced scores and category names exist."""
    scores = warehouse.read(SKU_SCORES)
    if {BALANCED.column, "category_name"} <= set(scores.columns):
        report_categories(warehouse, scores)
    return report_scenarios(warehouse, scores, scenarios)


def rollup_scores(scores: DataFrame) -> DataFrame:
    """Aggregate balanced scores by category and brand, including all subtotals and exact medians."""
    levels_sql = """stack(4,
        'category_brand', category_id, brand,
        'category', category_id, NULL,
        'brand', NULL, brand,
        'all', NULL, NULL) AS (level, category_id, brand)"""
    group_cols = ["level", "category_id", "brand"]
    stacked = scores.selectExpr(
        levels_sql, "sku", "reviews_count", "base_score", f"{BALANCED.column} AS score"
    )
    return (
        with_position(stacked, ["score", "sku"], group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS skus"),
            F.expr("sum(reviews_count) AS reviews_count"),
            F.expr("avg(base_score) AS avg_base"),
            F.expr("avg(score) AS avg_final"),
            median_by_position("score").alias("median_final"),
            F.expr("sum(score * reviews_count) / sum(reviews_count) AS weighted_final"),
        )
    )


def score_quantiles(
    scores: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Approximate the p10, p50 and p90 scores per category and scenario using mergeable sketches."""
    unpivoted = _unpivot_scenarios(
        scores.filter("category_id IS NOT NULL"), scenarios, "category_id"
    )
    quantiles = unpivoted.groupBy("category_id", "scenario").agg(
        F.count("*").alias("skus"),
        F.percentile_approx("final_score", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
            "p"
        ),
    )
    return quantiles.selectExpr(
        "category_id", "scenario", "skus", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90"
    )
