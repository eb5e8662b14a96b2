"""Visit ingestion: validate and parse captured visits, then store products and reviews from the successful ones."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.pages import parse_page
from starsift.operators.keyed import lookup
from starsift.operators.parallelism import ensure_parallelism
from starsift.operators.salting import salted_lookup
from starsift.plans.crawl.visits import (
    PAGE_ORDER,
    VISIT_KEY,
    truncate_review_pages,
    select_visit_pages,
    compute_visit_status,
    with_failure_flags,
)
from starsift.plans.extraction.products import with_product_fields
from starsift.plans.extraction.reviews import explode_reviews, extract_page_reviews
from starsift.plans.ingest.products import DETAIL_COLUMNS, FROM_VISIT, upsert_products
from starsift.plans.ingest.reviews import (
    AppendedReviews,
    append_reviews,
    build_product_id_lookup,
    build_review_candidates,
    normalize_reviews,
)
from starsift.shop import DEFAULT_SHOP, ShopConfig
from starsift.sources.observed import run_with_metrics
from starsift.sources.partitions import by_day
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import PRODUCTS, SNAPSHOTS, Table

VISIT_LOG = Table(
    "visit_log",
    """product_url STRING, fetched_at TIMESTAMP, status STRING, pages BIGINT, review_count BIGINT,
    attempted_insert BIGINT, page_ids ARRAY<BIGINT>, error STRING""",
    key=tuple(VISIT_KEY),
    partitioning=by_day("fetched_at"),
)
FAILED_VISIT_PAGES = Table(
    "failed_visit_pages",
    f"{SNAPSHOTS.schema}, status STRING, error STRING",
    partitioning=by_day("fetched_at"),
    write_once=True,
)


class IngestResult(NamedTuple):
    """The per-visit status report and the result of the review append."""

    visits: DataFrame
    reviews: AppendedReviews


def parse_pages(
    snapshots: DataFrame,
    shop: ShopConfig = DEFAULT_SHOP,
    only: DataFrame | None = None,
    with_reviews: bool = True,
) -> DataFrame:
    """Parse each visit page into failure flags, product details and `reviews` in one pass, dropping the HTML.

    `only` restricts parsing to the listed visits. A page that raises during parsing gets an `error` and is treated
    as a failed load. If `with_reviews` is false, review pages are only checked for failures.
    """
    pages = select_visit_pages(ensure_parallelism(snapshots))
    if only is not None:
        pages = lookup(pages, only, VISIT_KEY, "left_semi")
    page = parse_page(
        "html", wanted=None if with_reviews else F.col("kind") == "product"
    )
    parsed = with_product_fields(
        with_failure_flags(pages, shop).withColumn("page", page), shop
    ).withColumns(
        {
            "reviews": F.when(
                F.col("kind") == "reviews", extract_page_reviews(F.col("page"), shop)
            ),
            "no_html": F.expr("no_html OR page.error IS NOT NULL"),
            "error": F.col("page.error"),
        }
    )
    parsed = parsed.drop("html", "page", "brand_source", "sku_source", "spec_count")
    return parsed if with_reviews else parsed.drop("reviews")


def assess_visits(pages: DataFrame) -> DataFrame:
    """Aggregate parsed pages to one row per visit, with its status and, if successful, its accepted review pages."""
    review_pages = pages.filter("kind = 'reviews'").withColumn(
        "found", F.size("reviews")
    )
    review_stats = (
        truncate_review_pages(review_pages, "found")
        .groupBy(*VISIT_KEY)
        .agg(
            F.expr("sort_array(collect_list(snapshot_id)) AS page_ids"),
            F.expr("sum(found) AS found"),
        )
    )
    # Both sides are already partitioned by visit, so a sort-merge join moves no data, whereas a broadcast would.
    visits = compute_visit_status(pages, F.min("error").alias("error")).join(
        review_stats.hint("merge"), VISIT_KEY, "left"
    )
    return visits.selectExpr(
        *VISIT_KEY,
        "status",
        "if(status = 'ok', size(page_ids), 0L) AS pages",
        "if(status = 'ok', found, 0) AS review_count",
        "if(status = 'ok', found, 0) AS attempted_insert",
        "if(status = 'ok', page_ids, NULL) AS page_ids",
        "error",
    )


def _select_accepted_products(pages: DataFrame, visits: DataFrame) -> DataFrame:
    accepted = lookup(
        pages.filter("kind = 'product'"),
        visits.filter("status = 'ok'"),
        VISIT_KEY,
        "left_semi",
    )
    return accepted.selectExpr(
        "product_url AS url",
        "fetched_at",
        f"'{FROM_VISIT}' AS origin",
        "snapshot_id AS record_id",
        "category_url",
        "string(NULL) AS category_name",
        *DETAIL_COLUMNS,
    )


def _select_accepted_reviews(
    pages: DataFrame, visits: DataFrame, shop: ShopConfig
) -> DataFrame:
    review_pages = pages.filter("kind = 'reviews'")
    with_page_ids = salted_lookup(
        review_pages,
        visits.select(*VISIT_KEY, "page_ids"),
        VISIT_KEY,
        "snapshot_id",
        "inner",
    )
    parsed = explode_reviews(
        with_page_ids.filter("array_contains(page_ids, snapshot_id)"),
        *VISIT_KEY,
        *PAGE_ORDER,
    )
    return normalize_reviews(parsed, "page", ["snapshot_id", "pos"], shop)


def select_failed_pages(snapshots: DataFrame, visits: DataFrame) -> DataFrame:
    """Return all pages of failed visits, HTML included, with the visit's `status` and parsing `error`."""
    status_columns = [name for name in ("status", "error") if name in visits.columns]
    pages = select_visit_pages(snapshots).join(
        visits.filter("status != 'ok'").select(*VISIT_KEY, *status_columns), VISIT_KEY
    )
    return pages.select(*snapshots.columns, *status_columns).dropDuplicates(
        ["snapshot_id", "status"]
    )


def _quarantine_failed_pages(
    warehouse: Warehouse, snapshots: DataFrame, visits: DataFrame
) -> None:
    """Append failed pages missing from their daily partition. A visit that fails with a new status is added again."""
    pages = select_failed_pages(snapshots, visits)
    existing = warehouse.matching(
        FAILED_VISIT_PAGES, visits.filter("status != 'ok'").select(VISIT_KEY)
    )
    new_pages = pages.join(existing, ["snapshot_id", "status"], "left_anti")
    warehouse.append(FAILED_VISIT_PAGES, new_pages.select(FAILED_VISIT_PAGES.columns))


def ingest_snapshots(
    warehouse: Warehouse,
    snapshots: DataFrame,
    shop: ShopConfig = DEFAULT_SHOP,
    only: DataFrame | None = None,
    streamed: bool = False,
) -> IngestResult:
    """Store the product and reviews of every successful visit, and quarantine all pages of failed visits."""
    pages = materialize(parse_pages(snapshots, shop, only))
    log_visits = partial(warehouse.labelled("").append, VISIT_LOG)
    visits, (failed_count,) = run_with_metrics(
        assess_visits(pages), log_visits, F.expr("count_if(status != 'ok')")
    )
    if failed_count:
        _quarantine_failed_pages(warehouse, snapshots, visits)
    written = upsert_products(
        warehouse, _select_accepted_products(pages, visits), streamed
    )
    product_ids = written.selectExpr("url AS product_url", "id AS product_id")
    if streamed:
        # A late-arriving visit writes no product row, but its reviews must still be ingested.
        product_ids = build_product_id_lookup(
            warehouse.matching(PRODUCTS, visits.selectExpr("product_url AS url"))
        )
    candidates = build_review_candidates(
        _select_accepted_reviews(pages, visits, shop), product_ids, pages
    )
    reviews = append_reviews(warehouse, candidates, ["fetched_at", *PAGE_ORDER, "pos"])
    return IngestResult(visits.drop("page_ids", "error"), reviews)


def ingest_products(warehouse: Warehouse, shop: ShopConfig = DEFAULT_SHOP) -> DataFrame:
    """Upsert only the products from successful visits and return the written rows."""
    pages = materialize(
        parse_pages(warehouse.read(SNAPSHOTS), shop, with_reviews=False)
    )
    return upsert_products(
        warehouse,
        _select_accepted_products(pages, materialize(compute_visit_status(pages))),
    )
