"""Entity resolution for listings that refer to the same product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import has_content, normalize_whitespace, words
from starsift.operators.components import connected_components
from starsift.operators.keyed import weighted_mode_per_key
from starsift.operators.salting import salted_lookup
from starsift.operators.set_similarity import jaccard_join
from starsift.plans.export.cleaning import select_usable_reviews
from starsift.plans.ratings.smoothing import with_ratings
from starsift.plans.ratings.tallies import STAR_COUNTS, aggregate_counts
from starsift.shop import UNKNOWN_TITLE
from starsift.sources.scratch import materialize

MIN_TITLE_SIMILARITY = 0.8

_TITLE_WORD_PATTERN = r"[\p{L}0-9]+"

# Placeholders that sellers enter when a product has no code, in Ukrainian, Russian and English.
_PLACEHOLDER_CODES = (
    *(
        "без коду",
        "без артикулу",
        "немає",
        "відсутній",
        "без кода",
        "без артикула",
        "нет",
        "отсутствует",
        "б/н",
        "н/д",
    ),
    *("n/a", "na", "no sku", "none", "null", "unknown"),
)


def _is_placeholder(code: Column) -> Column:
    """Return whether a code is a known placeholder or contains only zeros and punctuation."""
    return F.lower(code).isin(*_PLACEHOLDER_CODES) | ~code.rlike(r"[\p{L}1-9]")


def assign_group_ids(products: DataFrame, link_fillers: bool = True) -> DataFrame:
    """Assign each listing a `group_id`: the smallest id connected to it by shared SKUs or source product ids.

    Each listing is linked only to the smallest id with its SKU and the smallest with its source product id,
    so the edge count grows linearly rather than quadratically. If `link_fillers` is false, placeholder codes
    such as `-` create no edges.
    """
    code_cols = F.posexplode(
        F.array(normalize_whitespace("sku"), normalize_whitespace("source_product_id"))
    ).alias("scheme", "code")
    codes = products.select("id", code_cols).filter(
        F.col("code") != "" if link_fillers else ~_is_placeholder(F.col("code"))
    )
    min_ids = codes.groupBy("scheme", "code").agg(F.min("id").alias("first_id"))
    components = connected_components(
        salted_lookup(codes, min_ids, ["scheme", "code"], "id").select("id", "first_id")
    )
    joined = products.join(components, F.expr("id = node"), "left")
    return joined.selectExpr(
        "id AS product_id", "coalesce(root, id) AS group_id", "category_id"
    )


def build_identity_groups(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each listing from `assign_group_ids` with its group's listing count and stored review count."""
    review_counts = reviews.groupBy("product_id").agg(F.count("*").alias("reviews"))
    listings = assign_group_ids(products).join(review_counts, "product_id", "left")
    members = materialize(
        listings.selectExpr("product_id", "group_id", "coalesce(reviews, 0) AS reviews")
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("reviews").alias("group_reviews")
    )
    return salted_lookup(
        members.drop("reviews"), group_stats, ["group_id"], "product_id"
    )


def compute_group_ratings(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute smoothed ratings per identity group. Unlike SKUs, groups cover moved listings and those with no SKU."""
    product_counts = aggregate_counts(select_usable_reviews(reviews), ["product_id"])
    listings = assign_group_ids(products, link_fillers=False).join(
        product_counts, "product_id"
    )
    counts = materialize(listings.withColumn("reviewed_listings", F.lit(1)))
    groups = weighted_mode_per_key(
        counts,
        "group_id",
        ["category_id"],
        "reviews_count",
        [*STAR_COUNTS, "reviewed_listings"],
    )
    return with_ratings(groups, counts).select(
        "group_id",
        "category_id",
        "reviewed_listings",
        "reviews_count",
        "rating_raw",
        "rating_smoothed",
    )


def tokenize_product_titles(products: DataFrame) -> DataFrame:
    """Add each title's sorted, distinct `words`, dropping products with a blank or placeholder title."""
    titled = products.filter(has_content("title") & (F.col("title") != UNKNOWN_TITLE))
    return titled.withColumn(
        "words", F.sort_array(F.array_distinct(words("title", _TITLE_WORD_PATTERN)))
    )


def suggest_skus(
    products: DataFrame, min_similarity: float = MIN_TITLE_SIMILARITY
) -> DataFrame:
    """Match each product without a SKU to every product that has one and a similar title, by Jaccard similarity."""
    tokenized = tokenize_product_titles(products).select(
        "id", "words", normalize_whitespace("sku").alias("sku")
    )
    non_empty = materialize(tokenized).filter("size(words) > 0")
    without_sku = non_empty.filter("sku = ''")
    with_sku = non_empty.filter("sku != ''")
    matches = jaccard_join(without_sku, with_sku, min_similarity)
    product_matches = without_sku.selectExpr(
        "id AS product_id", "words AS left_words"
    ).join(matches, "left_words")
    sku_candidates = with_sku.selectExpr(
        "id AS match_id", "sku", "words AS right_words"
    )
    return sku_candidates.join(product_matches, "right_words").select(
        "product_id", "match_id", "sku", "similarity"
    )
