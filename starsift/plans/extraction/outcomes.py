"""Record each page's parse outcome and quarantine failures so that they never abort a batch."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.pages import parse_page
from starsift.operators.parallelism import ensure_parallelism
from starsift.plans.crawl.discovery import extract_product_urls, extract_hrefs
from starsift.plans.crawl.visits import (
    VISIT_KEY,
    select_visit_pages,
    with_failure_flags,
)
from starsift.plans.extraction.products import with_product_fields
from starsift.plans.extraction.reviews import extract_page_reviews
from starsift.shop import DEFAULT_SHOP, UNKNOWN_TITLE, ShopConfig
from starsift.sources.warehouse import Warehouse
from starsift.tables import SNAPSHOTS, Table

log = logging.getLogger(__name__)

PAGE_LOG = Table("page_log")
UNPARSED_PAGES = Table("unparsed_pages")

_STATUS = """CASE
    WHEN no_html THEN 'no_html'
    WHEN challenged THEN 'blocked'
    WHEN error IS NOT NULL THEN 'failed'
    WHEN found > 0 THEN 'ok'
    ELSE 'empty' END"""


def log_page_outcomes(
    warehouse: Warehouse, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """Write each page's `status`, its count of extracted links, products or reviews (`found`), and any `error`.

    Pages that fail to parse are quarantined with their error, along with the other pages of the same visit.
    """
    snapshots = warehouse.read(SNAPSHOTS).filter(
        "kind IN ('category', 'product', 'reviews')"
    )
    outcomes = warehouse.replace(
        PAGE_LOG, _compute_page_outcomes(ensure_parallelism(snapshots), shop)
    )
    log.info(
        "Pages by status: %s",
        dict(sorted(outcomes.groupBy("status").count().collect())),
    )

    failed = outcomes.filter("status = 'failed'")
    failed_visit_pages = select_visit_pages(outcomes).join(
        select_visit_pages(failed).select(VISIT_KEY).distinct(), VISIT_KEY, "left_semi"
    )
    to_quarantine = (
        failed.unionByName(failed_visit_pages).select("snapshot_id", "error").distinct()
    )
    warehouse.replace(
        UNPARSED_PAGES,
        snapshots.join(to_quarantine, "snapshot_id").dropDuplicates(["snapshot_id"]),
    )
    return outcomes.drop(*VISIT_KEY)


def _compute_page_outcomes(snapshots: DataFrame, shop: ShopConfig) -> DataFrame:
    parsed = with_product_fields(
        with_failure_flags(snapshots, shop).withColumn("page", parse_page("html")), shop
    )
    page = F.col("page")
    has_product = F.isnotnull("product_url") & (
        F.isnotnull("sku") | (F.col("title") != UNKNOWN_TITLE)
    )
    extracted_count = (
        F.when(
            F.col("kind") == "category",
            F.size(extract_product_urls(extract_hrefs(page), shop)),
        )
        .when(F.col("kind") == "reviews", F.size(extract_page_reviews(page, shop)))
        .otherwise(has_product.cast("int"))
    )
    parse_results = parsed.withColumns(
        {"found": extracted_count, "error": page["error"]}
    )
    return (
        parse_results.withColumn("status", F.expr(_STATUS))
        .selectExpr(
            *("snapshot_id", "kind", "page_url", "status", *VISIT_KEY),
            "if(status = 'ok', found, 0L) AS found",
            "if(status = 'failed', error, NULL) AS error",
        )
        .distinct()
    )
