"""Clean legacy review dumps, in which every column is a string."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import parse_id, parse_stars
from starsift.functions.text import has_content, normalize_whitespace
from starsift.operators.parallelism import ensure_parallelism
from starsift.sources.warehouse import Warehouse
from starsift.tables import LEGACY_REVIEWS, Table

TYPED_LEGACY_REVIEWS = Table("typed_legacy_reviews")
REJECTED_LEGACY_REVIEWS = Table("rejected_legacy_reviews")


def clean_legacy_dump(warehouse: Warehouse) -> DataFrame:
    """Cast, clean and write the dump's valid rows, and quarantine invalid rows unchanged with a `reason`."""
    rating = parse_stars(F.col("rating"))
    reject_reason = (
        F.when(rating.isNull(), "no_rating")
        .when(~has_content("sku").eqNullSafe(True), "no_sku")
        .when(~has_content("text").eqNullSafe(True), "no_text")
    )
    legacy_reviews = ensure_parallelism(warehouse.read(LEGACY_REVIEWS)).withColumn(
        "reason", reject_reason
    )
    warehouse.replace(
        REJECTED_LEGACY_REVIEWS, legacy_reviews.filter("reason IS NOT NULL")
    )

    typed_cols = {"rating": rating, "category_id": parse_id(F.col("category_id"))}
    normalized_cols = {
        name: normalize_whitespace(name)
        for name in ("sku", "brand", "category_name", "text")
    }
    valid_reviews = legacy_reviews.filter("reason IS NULL").drop("reason")
    return warehouse.replace(
        TYPED_LEGACY_REVIEWS, valid_reviews.withColumns(typed_cols | normalized_cols)
    )
