"""End-to-end tests for store jobs: building from all sources, database ingestion and product categorisation."""

import json
from collections import Counter
from dataclasses import replace

import pytest

from starsift.plans.ingest import filing, loads, queries
from starsift.plans.ingest.reviews import UNKNOWN_PRODUCT_REVIEWS
from starsift.tables import (
    CATEGORIES,
    PRODUCT_FEED,
    PRODUCTS,
    REVIEW_FEED,
    REVIEWS,
    SNAPSHOTS,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows, group_rows, values
from tests.support.datasets import Dataset
from tests.support.failures import stopped_while_writing
from tests.support.rows import (
    feed_product,
    feed_review,
    product,
    review,
    review_html,
    snapshot,
    url,
    visit,
    write_tables,
)

UNKNOWN_CATEGORY_URL = "about:unknown"


def sequential_store(data, folder):
    write_tables(folder, snapshots=data["snapshots"], products=[], reviews=[])
    crawl = brute_force.ReferenceIngest(Dataset(folder))
    products = {
        product_url: record | {"origin": "visit"}
        for product_url, record in crawl.products.items()
    }
    for record in sorted(
        data["product_feed"], key=lambda row: (row["fetched_at"], row["feed_id"])
    ):
        product_url, fetched_at = (
            brute_force.canonicalize_url(record["product_url"]),
            record["fetched_at"],
        )
        if (
            product_url not in products
            or fetched_at >= products[product_url]["updated_at"]
        ):
            category_url = (
                UNKNOWN_CATEGORY_URL
                if record["category_url"] is None
                else record["category_url"]
            )
            products[product_url] = record | {
                "origin": "feed",
                "updated_at": fetched_at,
                "category_url": category_url,
            }

    feed_reviews, crawled_reviews, visits = (
        group_rows(rows, "product_url")
        for rows in (data.expected("shape_feed_reviews"), crawl.reviews, crawl.visits)
    )
    reconciliation = []
    for product_url in {*products, *feed_reviews}:
        candidates = feed_reviews[product_url] + crawled_reviews[product_url]
        dedup_keys = [
            (row["review_date"], row["rating"], (row["text"] or "")[:80])
            for row in candidates
        ]
        stored = len(
            {index if None in key else key for index, key in enumerate(dedup_keys)}
        )
        received = len(feed_reviews[product_url]) + sum(
            row["review_count"] for row in visits[product_url]
        )
        counts = (
            (stored, received - stored, 0)
            if product_url in products
            else (0, 0, received)
        )
        product_row = products.get(product_url, {"origin": "none"})
        reconciliation.append(
            {"url": product_url}
            | {
                column: product_row.get(column)
                for column in (
                    "origin",
                    "category_url",
                    "title",
                    "brand",
                    "sku",
                    "updated_at",
                )
            }
            | dict(zip(("reviews_stored", "duplicates", "waiting"), counts))
        )
    return reconciliation


def test_store_built_from_all_sources_matches_sequential_reference(
    spark, data, tmp_path
):
    assert_same_rows(
        queries.build_store_from_sources(spark, data.path),
        sequential_store(data, tmp_path),
    )


@pytest.mark.parametrize(
    "order, stop",
    [
        ((REVIEW_FEED, SNAPSHOTS, PRODUCT_FEED, REVIEW_FEED), UNKNOWN_PRODUCT_REVIEWS),
        ((PRODUCT_FEED, SNAPSHOTS, REVIEW_FEED), REVIEWS),
    ],
)
def test_store_is_unaffected_by_load_order_or_interrupted_writes(
    warehouse_with, order, stop
):
    undated = review_html("undated", written="")
    warehouse = warehouse_with(
        snapshots=[
            *visit(10, 1, 5, "only crawled", review_html("both"), undated),
            *visit(20, 2, 5, "loses the tie", undated),
            *visit(30, 3, 5, "newer visit", undated),
        ],
        product_feed=[
            feed_product(1, 2, at=5, title="wins the tie"),
            feed_product(99, 3, at=4, title="older"),
        ],
        review_feed=[
            feed_review(1, 1, text="both"),
            *[feed_review(2, 1, rating=None)] * 2,
            feed_review(3, 4),
        ],
    )
    for source in order:
        if source == SNAPSHOTS:
            with stopped_while_writing(stop):
                loads.load_source(warehouse, source, warehouse.read(source))
        loads.load_source(warehouse, source, warehouse.read(source))

    reconciliation = loads.reconcile_reviews(warehouse, warehouse.read(REVIEW_FEED))
    assert values(
        reconciliation,
        "url",
        "origin",
        "title",
        "reviews_stored",
        "duplicates",
        "waiting",
    ) == [
        (url(1), "visit", "only crawled", 3, 1, 0),
        (url(2), "feed", "wins the tie", 1, 0, 0),
        (url(3), "visit", "newer visit", 1, 0, 0),
        (url(4), "none", None, 0, 0, 1),
    ]


def test_category_assignment_matches_reference_vote_counts(spark, data):
    listings = brute_force.pages(data, "category")
    listing_links = {
        (None, page["page_url"], link)
        for page in listings
        for link in brute_force.extract_product_links(page["html"])
    }
    category_by_manifest = {
        row["manifest_id"]: row["category_url"] for row in data["url_manifests"]
    }
    listing_links |= {
        (
            entry["manifest_id"],
            category_by_manifest[entry["manifest_id"]],
            brute_force.canonicalize_url(entry["product_url"]),
        )
        for entry in data.expected("manifest_entries")
        if entry["product_url"] is not None
    }
    known_category_ids = {
        row["id"] for row in data["categories"] if row["url"] != UNKNOWN_CATEGORY_URL
    }
    expected = []
    for row in (
        row for row in data["products"] if row["category_id"] not in known_category_ids
    ):
        votes = Counter(
            category
            for _, category, link in listing_links
            if link == row["url"] and category not in (None, UNKNOWN_CATEGORY_URL)
        )
        top_category = min(
            votes, key=lambda category: (-votes[category], category), default=None
        )
        expected.append(
            {
                "product_id": row["id"],
                "url": row["url"],
                "stored_category_id": row["category_id"],
            }
            | {
                "category_url": top_category,
                "votes": votes[top_category],
                "candidates": len(votes),
            }
        )
    assert_same_rows(queries.file_products_from_listings(spark, data.path), expected)


def test_category_assignment_updates_only_categories_and_is_idempotent(
    warehouse_with, tmp_path
):
    def make_manifest(id, category_url, *product_ids):
        return {
            "manifest_id": id,
            "category_url": category_url,
            "body": json.dumps([url(n) + "?a" for n in product_ids]),
        }

    listing_html = f'<a href="{url(1)}"><a href="{url(2)}">'
    warehouse = warehouse_with(
        categories=[
            {"id": 1, "url": UNKNOWN_CATEGORY_URL},
            {"id": 2, "url": "kettles", "name": "Kettles"},
        ],
        products=[
            product(id, category_id=category)
            for id, category in enumerate([2, 1, None, 3, 4])
        ],
        snapshots=[
            snapshot(id, "category", listing_html, page_url="kettles") for id in (1, 2)
        ],
        url_manifests=[
            *(
                make_manifest(1, "irons", 0, 1, 2, 2),
                make_manifest(2, "kettles", 2),
                make_manifest(3, "new", 3),
            ),
            *(
                make_manifest(4, None, 4),
                make_manifest(5, UNKNOWN_CATEGORY_URL, 4),
                {"manifest_id": 6, "category_url": "x", "body": "["},
            ),
        ],
    )
    with stopped_while_writing(PRODUCTS):
        filing.file_products(warehouse)
    filing.file_products(warehouse)
    committed_folders = [
        warehouse.current_folders(table) for table in (CATEGORIES, PRODUCTS)
    ]

    assert values(filing.file_products(warehouse), "product_id", "category_url") == [
        (4, None)
    ]
    assert [
        warehouse.current_folders(table) for table in (CATEGORIES, PRODUCTS)
    ] == committed_folders
    assert values(warehouse.read(CATEGORIES), "id", "url")[2:] == [
        (5, "irons"),
        (6, "new"),
    ]
    assert values(warehouse.read(PRODUCTS), "id", "category_id") == list(
        enumerate([2, 5, 2, 6, 4])
    )
    baseline = replace(warehouse, output_dir=str(tmp_path / "none"))
    assert_same_rows(
        warehouse.read(PRODUCTS).drop("category_id"),
        baseline.read(PRODUCTS).drop("category_id"),
    )
