"""Crawl queries over a folder of input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starsift.functions import urls
from starsift.plans.crawl import archive, discovery, manifests, recrawl, visits
from starsift.sources.warehouse import Warehouse
from starsift.tables import PRODUCT_FEED, REVIEW_FEED, SNAPSHOTS, URL_MANIFESTS


def discover_product_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, distinct product URLs of every captured listing, and write them as manifests."""
    return discovery.discover_products(Warehouse.over(spark, data_dir))


def manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed entries of all readable manifests, and quarantine the unreadable ones."""
    warehouse = Warehouse.over(spark, data_dir)
    return manifests.load_entries(warehouse, warehouse.read(URL_MANIFESTS))


def canonical_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every requested product URL with the normalized forms used to store and fetch it."""
    warehouse = Warehouse.over(spark, data_dir)
    sources = (
        warehouse.read(table).select("product_url")
        for table in (SNAPSHOTS, PRODUCT_FEED, REVIEW_FEED)
    )
    raw_urls = reduce(DataFrame.union, sources).toDF("raw_url").dropna().distinct()
    return raw_urls.withColumn(
        "canonical_url", urls.canonical_url("raw_url")
    ).withColumns(
        {
            "comments_url": urls.comments_url("canonical_url"),
            "source_product_id": urls.source_product_id("canonical_url"),
            "strict_url": urls.strict_product_url("raw_url"),
        }
    )


def archive_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and archive the delivered pages, and return counts by day and kind."""
    return archive.archive_snapshots(Warehouse.over(spark, data_dir))


def challenge_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bot-challenge pages and the visits they invalidate."""
    pages = visits.quarantine_challenges(Warehouse.over(spark, data_dir))
    return pages.select("snapshot_id", "kind", "page_url", "fetched_at", "marker")


def visit_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review pages retained for each visit after truncation."""
    snapshots = Warehouse.over(spark, data_dir).read(SNAPSHOTS)
    return visits.truncate_review_pages(
        visits.select_visit_pages(snapshots).filter("kind = 'reviews'")
    )


def recrawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products to recrawl with the reason for each, and write them as a manifest."""
    return recrawl.plan_recrawl(Warehouse.over(spark, data_dir))
