"""Ingest queries over a directory of input tables. Updated tables are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.ingest import (
    filing,
    held,
    loads,
    manifest_runs,
    products,
    reviews,
    visits,
)
from starsift.sources.database import open_query_database
from starsift.sources.scratch import materialize, scratch_path, scratch_scope
from starsift.sources.warehouse import Warehouse
from starsift.tables import (
    PRODUCT_FEED,
    PRODUCTS,
    REVIEW_FEED,
    REVIEWS,
    SNAPSHOTS,
    URL_MANIFESTS,
)

_REVIEW_CONTENT_COLUMNS = ["rating", "review_date", "text", "pros", "cons"]


def ingest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all captured visits and return one status row per visit."""
    warehouse = Warehouse.over(spark, data_dir)
    with scratch_scope(spark):
        return visits.ingest_snapshots(warehouse, warehouse.read(SNAPSHOTS)).visits


def ingest_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the products from all successful visits and return the resulting catalogue."""
    warehouse = Warehouse.over(spark, data_dir)
    before = warehouse.read(PRODUCTS)
    with scratch_scope(spark):
        written = visits.ingest_products(warehouse)
    return products.describe_upsert(warehouse, before, written).drop(
        "description_html", "specs_json"
    )


def ingest_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all captured visits and return the inserted reviews."""
    warehouse = Warehouse.over(spark, data_dir)
    inserted = visits.ingest_snapshots(
        warehouse, warehouse.read(SNAPSHOTS)
    ).reviews.added()
    return inserted.select(
        "snapshot_id", "pos", "product_url", "source_url", *_REVIEW_CONTENT_COLUMNS
    )


def run_manifest_range(
    spark: SparkSession, data_dir: str, start: int = 1, end: int = 20
) -> DataFrame:
    """Ingest a range of positions from every manifest and log the outcome of each entry."""
    warehouse = Warehouse.over(spark, data_dir)
    with scratch_scope(spark):
        return manifest_runs.ingest_range(
            warehouse, warehouse.read(URL_MANIFESTS), start, end
        )


def manifest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the successful and failed entries of each full manifest, with failures broken down by reason."""
    warehouse = Warehouse.over(spark, data_dir)
    return manifest_runs.count_manifest_outcomes(
        warehouse.read(URL_MANIFESTS), warehouse.read(SNAPSHOTS)
    )


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed and return the resulting catalogue."""
    warehouse = Warehouse.over(spark, data_dir)
    before = warehouse.read(PRODUCTS)
    return products.describe_upsert(
        warehouse, before, products.merge_product_feed(warehouse)
    )


def shape_feed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the review feed for loading into the reviews table."""
    normalized = reviews.normalize_feed(
        Warehouse.over(spark, data_dir).read(REVIEW_FEED)
    )
    provenance_columns = [
        "source",
        "source_review_id",
        "source_url",
        "author_name",
        "author_badge",
    ]
    return normalized.select(
        "feed_id",
        "product_url",
        *provenance_columns,
        *_REVIEW_CONTENT_COLUMNS,
        "raw_json"
    )


def review_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the review feed to the reviews table and return each feed review's outcome."""
    warehouse = Warehouse.over(spark, data_dir)
    appended = reviews.append_review_feed(warehouse, warehouse.read(REVIEW_FEED))
    return appended.outcomes().select("feed_id", "product_id", "outcome")


def store_held_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold feed reviews of unknown products, then upsert the product feed to release those that now match."""
    warehouse = Warehouse.over(spark, data_dir)
    with scratch_scope(spark):
        reviews.append_review_feed(warehouse, warehouse.read(REVIEW_FEED))
        products.merge_product_feed(warehouse)
    outcomes = held.describe_held_reviews(warehouse)
    return outcomes.select(
        "feed_id",
        "product_url",
        "outcome",
        "product_id",
        "review_id",
        *_REVIEW_CONTENT_COLUMNS
    )


def build_store_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds and the visits into an empty warehouse, then reconcile each URL's product and reviews."""
    input_warehouse = Warehouse.over(spark, data_dir)
    store_path = scratch_path(spark)
    for source in loads.SOURCE_LOADERS:
        loads.load_source(
            Warehouse(spark, store_path, store_path),
            source,
            input_warehouse.read(source),
        )
    return loads.reconcile_reviews(
        Warehouse(spark, store_path, store_path), input_warehouse.read(REVIEW_FEED)
    )


def file_products_from_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each uncategorized product to the category whose listings and manifests include it most often."""
    return filing.file_products(Warehouse.over(spark, data_dir))


def compact_stored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reviews without the duplicates created by repeat visits."""
    deduplicated = reviews.compact_reviews(Warehouse.over(spark, data_dir))
    return deduplicated.select(
        "id", "product_id", *_REVIEW_CONTENT_COLUMNS, "created_at", "copies"
    )


def missed_review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reviews with an edit in the feed that an append would skip as a duplicate."""
    warehouse = Warehouse.over(spark, data_dir)
    normalized = reviews.normalize_feed(warehouse.read(REVIEW_FEED))
    return reviews.find_missed_edits(
        normalized, warehouse.read(PRODUCTS), warehouse.read(REVIEWS)
    )
