"""Extraction queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.pages import parse_page
from starsift.operators.parallelism import ensure_parallelism
from starsift.plans.extraction import outcomes, products, reviews
from starsift.sources.warehouse import Warehouse
from starsift.tables import SNAPSHOTS


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(Warehouse.over(spark, data_dir).read(SNAPSHOTS))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each captured page, one text node per line."""
    pages = _read_snapshots(spark, data_dir).filter("html IS NOT NULL")
    parsed = pages.withColumn("nodes", parse_page("html")["nodes"])
    texts = parsed.selectExpr(
        "snapshot_id",
        "kind",
        r"array_join(nodes, '\n') AS text",
        "size(nodes) AS nodes",
    )
    return texts.dropDuplicates(["snapshot_id"])


def extract_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract name-value pairs from the tables and definition lists on product pages."""
    return products.extract_specifications(_read_snapshots(spark, data_dir))


def jsonld_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and flatten the JSON-LD items on product pages."""
    return products.linked_data(_read_snapshots(spark, data_dir))


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a product record from each captured product page."""
    records = products.product_records(_read_snapshots(spark, data_dir))
    return records.drop("category_url", "brand_source", "sku_source", "specs_json")


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report brand and SKU sources per category, with counts of pages missing a description or specifications."""
    return products.compute_source_coverage(
        products.product_records(_read_snapshots(spark, data_dir))
    )


def extract_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the star bars on review pages to ratings, numbered in page order."""
    return reviews.extract_star_bars(_read_snapshots(spark, data_dir))


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the body, pros, cons, date and rating of each review on a captured page."""
    return reviews.review_records(_read_snapshots(spark, data_dir))


def star_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review pages where ratings may be matched to the wrong reviews."""
    return reviews.misaligned_pages(_read_snapshots(spark, data_dir))


def page_parse_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each captured page's parse outcome, and quarantine failed pages along with their visits."""
    return outcomes.log_page_outcomes(Warehouse.over(spark, data_dir))
