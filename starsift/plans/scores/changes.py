"""Attribution of score changes between two runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import clip_stars
from starsift.plans.ratings.smoothing import PRIOR_STRENGTH, SKU_RATINGS
from starsift.plans.ratings.tallies import STAR_SUM_SQL
from starsift.plans.scores.penalty import BALANCED, Scenario, final_score, penalty
from starsift.plans.scores.scoring import with_features
from starsift.plans.sentiment.features import SKU_FEATURES
from starsift.sources.warehouse import Warehouse
from starsift.tables import Table

SCORE_CHANGES = Table("score_changes")

_PRESENCE_SQL = "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'kept' END AS presence"


def compare_runs(
    warehouse: Warehouse,
    old_run_id: str,
    new_run_id: str,
    scenario: Scenario = BALANCED,
    strength: float = PRIOR_STRENGTH,
) -> DataFrame:
    """Write each SKU's score change between two runs, both of which must have been smoothed with `strength`.

    Each SKU is marked `added`, `removed` or `kept`. For `kept` SKUs, the change from `score_before` is decomposed
    into three cumulative steps: the new star counts give `score_new_stars`, the new category prior gives
    `score_new_prior`, and the new penalty gives `score_after`. Only the runs' rating and feature tables are read.
    """
    old_df, new_df = (
        _get_score_components(warehouse.labelled(run_id), scenario, strength)
        for run_id in (old_run_id, new_run_id)
    )
    joined = old_df.toDF("sku", "before").join(
        new_df.toDF("sku", "after"), "sku", "full"
    )
    rating_new_stars = F.expr("after.stars + before.prior_stars") / (
        F.col("after.reviews_count") + strength
    )
    changes = joined.select(
        "sku",
        F.expr(_PRESENCE_SQL),
        F.expr("coalesce(before.reviews_count, 0) AS reviews_before"),
        F.expr("coalesce(after.reviews_count, 0) AS reviews_after"),
        F.expr("before.score AS score_before"),
        _score_with_old_penalty(rating_new_stars).alias("score_new_stars"),
        _score_with_old_penalty(F.col("after.base_score")).alias("score_new_prior"),
        F.expr("after.score AS score_after"),
    )
    return warehouse.replace(SCORE_CHANGES, changes)


def _score_with_old_penalty(rating: Column) -> Column:
    """Subtract the old penalty from `rating` and clip to the star scale; null unless the SKU is in both runs."""
    return F.when(
        F.expr("before IS NOT NULL AND after IS NOT NULL"),
        clip_stars(rating - F.col("before.penalty")),
    )


def _get_score_components(
    run: Warehouse, scenario: Scenario, strength: float
) -> DataFrame:
    if not (run.has_written(SKU_RATINGS) and run.has_written(SKU_FEATURES)):
        raise ValueError(
            f"the run {run.label!r} has not written its ratings and features"
        )
    components = F.struct(
        "reviews_count",
        "base_score",
        F.expr(STAR_SUM_SQL).alias("stars"),
        (
            F.col("rating_smoothed") * (F.col("reviews_count") + strength)
            - F.expr(STAR_SUM_SQL)
        ).alias("prior_stars"),
        penalty(scenario).alias("penalty"),
        final_score(scenario).alias("score"),
    )
    return with_features(
        run.written_rows(SKU_RATINGS), run.written_rows(SKU_FEATURES)
    ).select("sku", components)
