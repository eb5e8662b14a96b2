"""Approximate distinct counts of SKUs and review texts per category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_COLUMNS = ("skus", "texts")


def estimate_monthly_coverage(raw_reviews: DataFrame) -> DataFrame:
    """Estimate distinct SKUs and texts per category and month, merging the sketches for cumulative counts."""
    hashed = raw_reviews.filter(
        "category_id IS NOT NULL AND review_date IS NOT NULL"
    ).selectExpr(
        "category_id",
        "trunc(review_date, 'month') AS month_start",
        "xxhash64(sku) AS skus",
        "xxhash64(text) AS texts",
    )
    monthly = hashed.groupBy("category_id", "month_start").agg(
        F.count("*").alias("reviews_count"),
        *(F.hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in _SKETCH_COLUMNS),
    )
    window = Window.partitionBy("category_id").orderBy("month_start")
    sketches = {name: F.col(name) for name in _SKETCH_COLUMNS}
    sketches |= {
        f"{name}_to_date": F.hll_union_agg(name).over(window)
        for name in _SKETCH_COLUMNS
    }
    return monthly.withColumns(
        {name: F.hll_sketch_estimate(sketch) for name, sketch in sketches.items()}
    )
