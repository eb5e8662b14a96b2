"""Catalogue queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.catalogue import audits, brands, history, identity
from starsift.plans.export.cleaning import clean_reviews
from starsift.plans.ingest.products import feed_to_records
from starsift.sources.warehouse import Warehouse
from starsift.tables import PRODUCT_FEED, PRODUCTS, REVIEWS


def product_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean rating of every stored product."""
    warehouse = Warehouse.over(spark, data_dir)
    return audits.compute_review_stats(
        warehouse.read(PRODUCTS), warehouse.read(REVIEWS)
    )


def sku_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs whose listings are rated together but have conflicting brands or categories."""
    return audits.find_conflicting_skus(Warehouse.over(spark, data_dir).read(PRODUCTS))


def cross_listing_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how reviews duplicated across a SKU's listings affect its rating."""
    return audits.find_shared_reviews(clean_reviews(Warehouse.over(spark, data_dir)))


def product_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of title, brand, SKU and category changes for each product in the feed."""
    return history.build_product_versions(
        feed_to_records(Warehouse.over(spark, data_dir).read(PRODUCT_FEED))
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings of the same product by shared SKUs and source product ids."""
    warehouse = Warehouse.over(spark, data_dir)
    return identity.build_identity_groups(
        warehouse.read(PRODUCTS), warehouse.read(REVIEWS)
    )


def identity_group_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed rating of each identity group, regardless of its listings' SKUs."""
    warehouse = Warehouse.over(spark, data_dir)
    return identity.compute_group_ratings(
        warehouse.read(PRODUCTS), warehouse.read(REVIEWS)
    )


def match_missing_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest SKUs for products without one, whose reviews the export would otherwise drop."""
    return identity.suggest_skus(Warehouse.over(spark, data_dir).read(PRODUCTS))


def resolve_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each product's canonical brand, merging spelling variants and fixing missing or incorrect values."""
    return brands.resolve_product_brands(Warehouse.over(spark, data_dir).read(PRODUCTS))
