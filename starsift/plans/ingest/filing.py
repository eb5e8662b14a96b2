"""Assign products to categories based on the listings and manifests they appear in.

A product in the unknown category, or with a null or dangling category ID, is rated against a meaningless prior.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.strict_json import parse_string_array
from starsift.functions.urls import canonical_url
from starsift.operators.keyed import first_per_key, lookup
from starsift.operators.parallelism import ensure_parallelism
from starsift.plans.crawl.discovery import explode_product_urls, extract_listing_links
from starsift.plans.ingest.categories import category_ids, upsert_categories
from starsift.shop import DEFAULT_SHOP, UNKNOWN_CATEGORY_URL, ShopConfig
from starsift.sources.warehouse import Warehouse
from starsift.tables import CATEGORIES, PRODUCTS, SNAPSHOTS, URL_MANIFESTS, Table

CATEGORY_ASSIGNMENT_LOG = Table("filing_log")


def build_category_votes(
    snapshots: DataFrame, manifests: DataFrame, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """Return one (`url`, `category_url`) vote per distinct product in each listing and each manifest."""
    listing_votes = (
        explode_product_urls(extract_listing_links(ensure_parallelism(snapshots)), shop)
        .select("product_url", "page_url")
        .distinct()
    )
    parsed_manifests = manifests.select(
        "category_url", parse_string_array("body")["strings"].alias("entries")
    )
    urls = F.array_distinct(F.transform(F.array_compact("entries"), canonical_url))
    votes = listing_votes.union(
        parsed_manifests.select(F.explode(urls), "category_url")
    ).toDF("url", "category_url")
    return votes.filter(F.col("category_url") != UNKNOWN_CATEGORY_URL)


def choose_categories(
    products: DataFrame, categories: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return each uncategorized product with its top-voted `category_url` and the `votes` and `candidates` counts.

    Ties are broken by the smallest URL. Products with no votes get a null category and zero counts.
    """
    valid_categories = categories.filter(
        F.col("url") != UNKNOWN_CATEGORY_URL
    ).selectExpr("id AS stored_category_id")
    product_keys = products.selectExpr(
        "id AS product_id", "url", "category_id AS stored_category_id"
    )
    uncategorized = lookup(
        product_keys, valid_categories, ["stored_category_id"], "left_anti"
    )
    vote_counts = (
        votes.groupBy("url", "category_url")
        .agg(F.count("*").alias("votes"))
        .withColumn("rank", -F.col("votes"))
    )
    top_categories = first_per_key(
        vote_counts, ["url"], ["rank", "category_url"], candidates=F.count("*")
    )
    assignments = uncategorized.join(top_categories, "url", "left").fillna(
        0, ["votes", "candidates"]
    )
    return assignments.select(
        *product_keys.columns, "category_url", "votes", "candidates"
    )


def file_products(warehouse: Warehouse, shop: ShopConfig = DEFAULT_SHOP) -> DataFrame:
    """Assign categories to uncategorized products, insert any new categories, and log the assignments.

    Only reassigned products are written, and only their category changes. They are then no longer uncategorized,
    so a rerun makes no further changes.
    """
    sources = (
        warehouse.read(table, missing_ok=True) for table in (SNAPSHOTS, URL_MANIFESTS)
    )
    products = warehouse.read(PRODUCTS)
    categories = warehouse.read(CATEGORIES, missing_ok=True)
    assignments = warehouse.replace(
        CATEGORY_ASSIGNMENT_LOG,
        choose_categories(products, categories, build_category_votes(*sources, shop)),
    )
    reassigned = assignments.filter("category_url IS NOT NULL")
    if not reassigned.isEmpty():
        incoming_categories = reassigned.selectExpr(
            "category_url AS url",
            "string(NULL) AS category_name",
            "false AS overwrites",
        )
        category_lookup = category_ids(
            upsert_categories(warehouse, incoming_categories.distinct())
        )
        updates = lookup(reassigned, category_lookup, ["category_url"]).selectExpr(
            "product_id AS id", "category_id"
        )
        warehouse.append(
            PRODUCTS,
            products.drop("category_id").join(updates, "id").select(PRODUCTS.columns),
        )
    return assignments
