"""Export queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.export import cleaning, legacy
from starsift.sources.database import open_query_database
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import PRODUCTS, REVIEWS


def export_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stored reviews, join their products and categories, and write the raw review table."""
    return cleaning.export_reviews(Warehouse.over(spark, data_dir))


def export_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported and rejected reviews per category, broken down by rejection rule."""
    warehouse = Warehouse.over(spark, data_dir)
    return cleaning.audit_rejects(warehouse.read(REVIEWS), warehouse.read(PRODUCTS))


def clean_legacy_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and clean the legacy review dumps, and quarantine invalid rows."""
    return legacy.clean_legacy_dump(Warehouse.over(spark, data_dir))
