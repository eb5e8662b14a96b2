"""Data quality checks on the inputs to the per-SKU ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import clip_stars
from starsift.functions.text import has_content, normalize_whitespace, squash_to_null
from starsift.operators.keyed import weighted_mode_per_key
from starsift.plans.ingest.reviews import text_start


def compute_review_stats(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the stored review count and mean rating for each product."""
    stats = reviews.groupBy("product_id").agg(
        F.count("*").alias("reviews_count"),
        F.count("rating").alias("rated_count"),
        F.avg(clip_stars("rating")).alias("rating_avg"),
    )
    product_stats = products.selectExpr("id AS product_id", "url").join(
        stats, "product_id", "left"
    )
    return product_stats.fillna(0, ["reviews_count", "rated_count"])


def find_conflicting_skus(products: DataFrame) -> DataFrame:
    """Return the SKUs whose listings have multiple brands or categories, with the most common of each."""
    listings = products.filter(has_content("sku")).withColumns(
        {
            "sku": normalize_whitespace("sku"),
            "brand": squash_to_null("brand"),
            "product_count": F.lit(1),
        }
    )
    sku_stats = weighted_mode_per_key(
        listings, "sku", ["brand", "category_id"], "product_count"
    ).selectExpr(
        "sku",
        "product_count",
        "brand_values AS brand_count",
        "category_id_values AS category_count",
        "brand AS top_brand",
        "category_id AS top_category_id",
    )
    return sku_stats.filter("brand_count > 1 OR category_count > 1")


def find_shared_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return the SKUs with reviews duplicated across listings, and their rating before and after deduplication."""
    review_groups = raw_reviews.groupBy(
        "sku", "review_date", "rating", text_start()
    ).agg(
        F.expr("count(*) AS members"),
        F.expr(
            "review_date IS NOT NULL AND min(product_id) != max(product_id) AS shared"
        ),
    )
    weighted = review_groups.withColumn("once", F.expr("if(shared, 1, members)"))
    sku_stats = weighted.groupBy("sku").agg(
        F.expr("sum(members) AS reviews_count"),
        F.expr("count_if(shared) AS shared_groups"),
        F.expr("sum(members - once) AS extra_reviews"),
        F.expr("sum(rating * members) / sum(members) AS rating_raw"),
        F.expr("sum(rating * once) / sum(once) AS rating_once"),
    )
    return sku_stats.filter("shared_groups > 0")
