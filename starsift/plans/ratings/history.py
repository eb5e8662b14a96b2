"""Monthly point-in-time ratings."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starsift.operators.keyed import lookup
from starsift.plans.ratings.smoothing import PRIOR_STRENGTH, smoothed_rating
from starsift.plans.ratings.tallies import STAR_COUNTS, STAR_SUM_SQL, sum_columns
from starsift.sources.scratch import materialize


def _cumulative_window(*partition_cols: str) -> WindowSpec:
    """Build a cumulative window. Partitions in this module have one row per month, so they stay small."""
    return Window.partitionBy(*partition_cols).orderBy("month_start")


def _compute_monthly_priors(star_counts: DataFrame) -> DataFrame:
    """Compute the cumulative mean rating by month, per category and globally (null `category_id`).

    Months without reviews are forward-filled.
    """
    group_cols = ["month_start", "category_id"]
    totals = star_counts.groupingSets([group_cols, ["month_start"]], *group_cols).agg(
        F.expr("grouping(category_id) = 1 AS overall"), *sum_columns(STAR_COUNTS)
    )
    window = _cumulative_window("category_id")
    prior_intervals = totals.filter("overall OR category_id IS NOT NULL").withColumns(
        {
            "prior_mean": F.sum(F.expr(STAR_SUM_SQL)).over(window)
            / F.sum("reviews_count").over(window),
            "until": F.add_months(F.lead("month_start").over(window), -1),
        }
    )
    last_month = star_counts.agg(F.max("month_start")).scalar()
    month_range = F.sequence(
        "month_start", F.coalesce("until", last_month), F.expr("INTERVAL 1 MONTH")
    )
    return prior_intervals.withColumn("covered", month_range).selectExpr(
        "category_id", "explode(covered) AS month_start", "prior_mean"
    )


def compute_monthly_ratings(
    star_counts: DataFrame, strength: float = PRIOR_STRENGTH
) -> DataFrame:
    """Compute each SKU's month-end rating for every month it was reviewed, from star counts by `month_start`.

    A SKU is assigned the category with the most reviews to date. Cumulative counts never decrease,
    so this is the category with the highest cumulative count in any month up to the current one.
    """
    counts = star_counts.groupBy("sku", "category_id", "month_start").agg(
        *sum_columns(STAR_COUNTS)
    )
    category_counts = counts.withColumn(
        "votes", F.sum("reviews_count").over(_cumulative_window("sku", "category_id"))
    )
    monthly = category_counts.groupBy("sku", "month_start").agg(
        *sum_columns(STAR_COUNTS),
        F.expr(
            "min(struct(-votes, category_id)) FILTER (WHERE category_id IS NOT NULL) AS leader"
        ),
    )
    window = _cumulative_window("sku")
    cumulative = monthly.select(
        "sku",
        "month_start",
        F.col("reviews_count").alias("new_reviews"),
        F.min("leader").over(window)["category_id"].alias("category_id"),
        *(F.sum(name).over(window).alias(name) for name in STAR_COUNTS),
    )
    return lookup(
        cumulative,
        materialize(_compute_monthly_priors(star_counts)),
        ["category_id", "month_start"],
    ).select(
        "sku",
        "month_start",
        "new_reviews",
        "reviews_count",
        "category_id",
        F.expr(f"{STAR_SUM_SQL} / reviews_count AS rating_raw"),
        smoothed_rating(strength).alias("rating_smoothed"),
    )
