"""Apply the cleaning rules and export the raw review table.

Reviews and products are cleaned separately, so jobs that only need totals can aggregate reviews
by product before joining and avoid shuffling review text.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import STARS, clip_stars
from starsift.functions.text import has_content, normalize_whitespace
from starsift.operators.keyed import lookup
from starsift.operators.parallelism import ensure_parallelism
from starsift.operators.salting import fits_broadcast, find_hot_keys, salted_join
from starsift.sources.warehouse import Warehouse
from starsift.tables import CATEGORIES, PRODUCTS, REVIEWS, Table

log = logging.getLogger(__name__)

RAW_REVIEWS = Table("raw_reviews")

_REVIEW_COLUMNS = [
    "review_id",
    "product_id",
    "rating",
    "text",
    "pros",
    "cons",
    "review_date",
    "review_url",
]
_PRODUCT_COLUMNS = ["product_pk", "product_name", "brand", "sku", "product_url"]
RAW_COLUMNS = [*_REVIEW_COLUMNS, *_PRODUCT_COLUMNS, "category_id", "category_name"]

_LISTING_COLUMNS = [
    "id AS product_pk",
    "title AS product_name",
    "brand",
    "sku",
    "url AS product_url",
    "category_id",
]

# Review text columns and their prefixes in the combined text.
_PART_LABELS = {"text": "", "pros": "Pros: ", "cons": "Cons: "}


def has_text() -> Column:
    """Return whether any of `text`, `pros` or `cons` is non-blank."""
    return (has_content("text") | has_content("pros") | has_content("cons")).eqNullSafe(
        True
    )


def combine_review_text() -> Column:
    """Concatenate a review's non-blank text fields, one per line, with labels and normalized whitespace."""
    lines = (
        F.when(
            has_content(column), F.concat(F.lit(label), normalize_whitespace(column))
        )
        for column, label in _PART_LABELS.items()
    )
    return F.concat_ws("\n", *lines)


def select_usable_reviews(reviews: DataFrame) -> DataFrame:
    """Select reviews that have a rating and text, then clip the rating and combine the text fields."""
    cleaned_cols = {
        "rating": clip_stars("rating"),
        "text": combine_review_text(),
        "source_url": normalize_whitespace("source_url"),
    }
    return reviews.filter(F.isnotnull("rating") & has_text()).withColumns(cleaned_cols)


def find_hot_product_ids(reviews: DataFrame, products: DataFrame) -> list[int]:
    """Return the skewed product IDs to salt in a join, or an empty list if the catalogue can be broadcast."""
    return (
        []
        if fits_broadcast(products.selectExpr(*_LISTING_COLUMNS))
        else find_hot_keys(reviews, "product_id")
    )


def join_catalogue(
    df: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    hot_keys: Sequence[int] = (),
) -> DataFrame:
    """Join product and category columns without cleaning them. Rows with no matching product are dropped.

    If `df` has one row per review, pass the result of `find_hot_product_ids` as `hot_keys`.
    """
    listings = products.selectExpr("id AS product_id", *_LISTING_COLUMNS)
    category_names = categories.selectExpr("id AS category_id", "name AS category_name")
    renamed = df.withColumnsRenamed({"id": "review_id", "source_url": "review_url"})
    return lookup(
        salted_join(renamed, listings, "product_id", hot_keys, "review_id"),
        category_names,
        ["category_id"],
    )


def with_listing(
    df: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    hot_keys: Sequence[int] = (),
) -> DataFrame:
    """Join like `join_catalogue`, but normalize catalogue whitespace and drop rows whose product has no SKU."""
    normalized_cols = {
        name: normalize_whitespace(name) for name in ("title", "brand", "sku", "url")
    }
    valid_products = products.filter(has_content("sku")).withColumns(normalized_cols)
    joined = join_catalogue(
        df,
        valid_products,
        categories.withColumn("name", normalize_whitespace("name")),
        hot_keys,
    )
    return joined.fillna({"category_name": ""})


def clean_reviews(warehouse: Warehouse, *extra_cols: str) -> DataFrame:
    """Build the raw review rows from the stored tables, including the review columns in `extra_cols`."""
    reviews, products, categories = map(warehouse.read, (REVIEWS, PRODUCTS, CATEGORIES))
    enriched = with_listing(
        select_usable_reviews(ensure_parallelism(reviews)),
        products,
        categories,
        find_hot_product_ids(reviews, products),
    )
    return enriched.select(*RAW_COLUMNS, *extra_cols)


def export_reviews(warehouse: Warehouse) -> DataFrame:
    """Rebuild the raw review table from the stored tables."""
    return save_raw_reviews(warehouse, clean_reviews(warehouse))


def save_raw_reviews(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Overwrite the raw review table and log its row count and columns."""
    written = warehouse.replace(RAW_REVIEWS, reviews.select(RAW_COLUMNS))
    log.info(
        "Exported %d reviews with the columns %s",
        written.count(),
        ", ".join(written.columns),
    )
    return written


def audit_rejects(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Count stored reviews by category and outcome: the first cleaning rule they fail, or `exported`."""
    flagged = reviews.withColumns(
        {"rated": F.isnotnull("rating"), "has_text": has_text()}
    )
    review_counts = flagged.groupBy("product_id", "rated", "has_text").agg(
        F.expr("count(*) AS review_count"),
        F.expr(
            f"count_if(rating NOT BETWEEN {STARS[0]} AND {STARS[-1]}) AS out_of_range"
        ),
        F.expr("count_if(review_date IS NULL) AS undated"),
    )
    outcome_sql = """CASE
        WHEN id IS NULL THEN 'no_product'
        WHEN NOT rated THEN 'no_rating'
        WHEN has_sku IS NOT TRUE THEN 'no_sku'
        WHEN NOT has_text THEN 'no_text'
        ELSE 'exported' END"""
    listings = products.select("id", "category_id", has_content("sku").alias("has_sku"))
    classified = review_counts.join(
        listings, F.expr("product_id = id"), "left"
    ).withColumn("outcome", F.expr(outcome_sql))
    return classified.groupBy("category_id", "outcome").agg(
        F.expr("sum(review_count) AS review_count"),
        F.expr("count(DISTINCT product_id) AS product_count"),
        F.expr("sum(out_of_range) AS out_of_range"),
        F.expr("sum(undated) AS undated"),
    )
