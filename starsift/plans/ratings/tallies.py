"""Additive review counts, from which ratings, features and scores are derived.

Additive counts allow partial aggregation before every shuffle, regardless of product skew,
and can be updated incrementally as new reviews arrive.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import STARS
from starsift.plans.export.cleaning import select_usable_reviews, with_listing
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import CATEGORIES, PRODUCTS, REVIEWS

STAR_COUNTS = {f"n_{star}": f"count_if(rating = {star})" for star in STARS} | {
    "reviews_count": "count(*)"
}

# The sum of all ratings, computed from the star count columns.
STAR_SUM_SQL = "(" + " + ".join(f"{star} * n_{star}" for star in STARS) + ")"

LISTING_ATTRIBUTES = ["category_id", "category_name", "brand"]


def aggregate_counts(
    reviews: DataFrame,
    group_cols: Sequence[Column | str],
    aggregates: Mapping[str, str] = STAR_COUNTS,
) -> DataFrame:
    """Group reviews and apply `aggregates`, which maps column names to additive SQL aggregates."""
    return reviews.groupBy(*group_cols).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def join_listing_attributes(
    warehouse: Warehouse, product_counts: DataFrame
) -> DataFrame:
    """Join the SKU and listing attributes to counts keyed by `product_id`, and materialize the result for reuse."""
    enriched = with_listing(
        product_counts, warehouse.read(PRODUCTS), warehouse.read(CATEGORIES)
    )
    return materialize(
        enriched.select("sku", *LISTING_ATTRIBUTES, *product_counts.columns)
    )


def compute_star_counts(
    warehouse: Warehouse, *extra_group_cols: Column, dated_only: bool = False
) -> DataFrame:
    """Compute star counts from the usable stored reviews, grouped by listing and `extra_group_cols`."""
    reviews = select_usable_reviews(warehouse.read(REVIEWS))
    if dated_only:
        reviews = reviews.filter("review_date IS NOT NULL")
    return join_listing_attributes(
        warehouse, aggregate_counts(reviews, ["product_id", *extra_group_cols])
    )
