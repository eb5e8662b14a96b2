"""Crawl manifests: JSON arrays of product URLs to fetch."""

from pyspark.sql import DataFrame

from starsift.functions.strict_json import parse_string_array
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import Table

UNREADABLE_MANIFESTS = Table("unreadable_manifests")

_REJECT_REASON_SQL = """CASE
    WHEN body IS NULL THEN 'missing_body'
    WHEN NOT parsed.well_formed THEN 'malformed_json'
    WHEN parsed.strings IS NULL THEN 'not_an_array' END"""


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Return one row per manifest with its `urls` or, if it is unreadable, the reject `reason` and raw `body`."""
    parsed = manifests.withColumn("parsed", parse_string_array("body"))
    return parsed.selectExpr(
        "manifest_id",
        "parsed.strings AS urls",
        f"{_REJECT_REASON_SQL} AS reason",
        "if(parsed.strings IS NULL, body, NULL) AS body",
    )


def explode_entries(parsed: DataFrame) -> DataFrame:
    """Explode parsed manifests into one row per element. Non-string elements keep their `idx` with a null URL."""
    return parsed.selectExpr(
        "manifest_id", "posexplode(urls) AS (idx, product_url)"
    ).selectExpr("manifest_id", "bigint(idx) AS idx", "product_url")


def load_entries(warehouse: Warehouse, manifests: DataFrame) -> DataFrame:
    """Quarantine unreadable manifests and return the entries of the valid ones."""
    parsed = materialize(parse_manifests(manifests))
    warehouse.replace(
        UNREADABLE_MANIFESTS, parsed.filter("reason IS NOT NULL").drop("urls")
    )
    return explode_entries(parsed)
