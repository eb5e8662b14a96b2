"""Incremental rating refresh that skips already processed reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.ids import IdHighWaterMarks, id_block
from starsift.plans.export.cleaning import select_usable_reviews
from starsift.plans.ratings.smoothing import PRIOR_STRENGTH, save_ratings
from starsift.plans.ratings.tallies import (
    STAR_COUNTS,
    join_listing_attributes,
    sum_columns,
    aggregate_counts,
)
from starsift.sources.warehouse import Warehouse
from starsift.tables import REVIEWS, Table

STAR_STATE = Table(
    "star_state",
    ", ".join(
        f"{name} BIGINT" for name in ["product_id", *STAR_COUNTS, "last_review_id"]
    ),
)


def refresh_ratings(
    warehouse: Warehouse, strength: float = PRIOR_STRENGTH
) -> DataFrame:
    """Merge reviews appended since the last refresh into the saved star counts and overwrite the ratings.

    Appended reviews get higher ids, so the last processed ids act as high-water marks and older files
    are skipped. The first refresh processes all reviews; a rerun without new reviews processes none.
    Counts are stored per product, so they remain valid if its SKU or category changes.
    """
    saved_state = warehouse.read(STAR_STATE, missing_ok=True)
    high_water_marks = IdHighWaterMarks().including(
        saved_state.select("last_review_id")
    )
    new_reviews = select_usable_reviews(
        warehouse.read_beyond(REVIEWS, high_water_marks)
    )

    new_counts = aggregate_counts(
        new_reviews,
        ["product_id", id_block("id")],
        STAR_COUNTS | {"last_review_id": "max(id)"},
    )
    grouped = (
        saved_state.select("*", id_block("last_review_id"))
        .unionByName(new_counts)
        .groupBy("product_id", "id_block")
    )
    state = grouped.agg(
        *sum_columns(STAR_COUNTS), F.expr("max(last_review_id) AS last_review_id")
    ).drop("id_block")
    return save_ratings(
        warehouse,
        join_listing_attributes(warehouse, warehouse.replace(STAR_STATE, state)),
        strength,
    )


def compute_rating_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each SKU rating in `after` with its previous rating from `before` and the number of reviews added."""
    previous = before.selectExpr(
        "sku", "reviews_count AS count_before", "rating_smoothed AS rating_before"
    )
    return after.join(previous, "sku", "left").selectExpr(
        "sku",
        "reviews_count - coalesce(count_before, 0) AS added",
        "reviews_count",
        "category_id",
        "rating_before",
        "rating_smoothed",
    )
