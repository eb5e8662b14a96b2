"""Product upserts, keyed by URL.

A product record has `url` (canonical), `fetched_at`, `origin`, `record_id` (its id within that origin),
`category_url`, `category_name` and the columns in `DETAIL_COLUMNS`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.urls import canonical_url, source_product_id
from starsift.operators.ids import IdHighWaterMarks, with_new_ids
from starsift.operators.keyed import first_per_key, last_per_key, lookup
from starsift.plans.ingest.categories import (
    category_ids,
    merge_categories,
    upsert_action,
)
from starsift.plans.ingest.held import release_reviews
from starsift.plans.ingest.reviews import FEED_ORDER
from starsift.shop import UNKNOWN_CATEGORY_URL
from starsift.sources.warehouse import Warehouse
from starsift.tables import CATEGORIES, PRODUCT_FEED, PRODUCTS, REVIEWS

DETAIL_COLUMNS = [
    "title",
    "brand",
    "sku",
    "description_html",
    "description_text",
    "specs_json",
]
FROM_FEED, FROM_VISIT = "feed", "visit"

# On equal timestamps, a feed record takes precedence over a visit record.
_NEWER_THAN_STREAMED_SQL = f"""streamed_record_id IS NULL OR
    (fetched_at, origin = '{FROM_FEED}', record_id)
        > (updated_at, stored_origin <=> '{FROM_FEED}', streamed_record_id)"""


def feed_to_records(feed: DataFrame) -> DataFrame:
    """Convert product feed rows to product records."""
    new_columns = {
        "url": canonical_url("product_url"),
        "origin": F.lit(FROM_FEED),
        "record_id": F.col("feed_id"),
    }
    return feed.withColumns(new_columns).select(
        *new_columns, "fetched_at", "category_url", "category_name", *DETAIL_COLUMNS
    )


def compute_product_changes(
    records: DataFrame,
    stored: DataFrame,
    categories: DataFrame,
    id_marks: IdHighWaterMarks,
    streamed: bool = False,
) -> DataFrame:
    """Build a product row from each URL's latest record, reusing the stored id or assigning a new one.

    If a URL is stored more than once, the smallest id is used.
    """
    latest = last_per_key(
        records.drop("category_name"), ["url"], ["fetched_at", "record_id"]
    )
    recency_columns = (
        ["updated_at", "origin AS stored_origin", "streamed_record_id"]
        if streamed
        else []
    )
    # Both sides are already partitioned by URL, so a sort-merge join moves no data, whereas a broadcast would.
    existing = first_per_key(
        stored.selectExpr("url", "id", *recency_columns), ["url"], ["id"]
    ).hint("merge")
    joined = latest.join(existing, "url", "left").filter(
        _NEWER_THAN_STREAMED_SQL if streamed else "true"
    )
    categorized = lookup(
        joined.fillna({"category_url": UNKNOWN_CATEGORY_URL}),
        category_ids(categories),
        ["category_url"],
    )
    changes = with_new_ids(categorized, ["url"], id_marks).withColumns(
        {
            "id": F.coalesce("id", "new_id"),
            "source_product_id": source_product_id("url"),
            "updated_at": F.col("fetched_at"),
            "streamed_record_id": F.when(F.lit(streamed), F.col("record_id")),
        }
    )
    return changes.select(PRODUCTS.columns)


def upsert_products(
    warehouse: Warehouse,
    records: DataFrame,
    streamed: bool = False,
    review_order: list[str] = FEED_ORDER,
) -> DataFrame:
    """Upsert each URL's latest record, overwriting the whole row (nulls included), and release its held reviews.

    Only the upserted products are written and returned. A batch job always overwrites the stored row. With
    `streamed`, a late-arriving record does not overwrite a newer one from an earlier micro-batch.
    """
    merge_categories(warehouse, records, rename=False)
    urls = records.select("url")
    # Never reuse an id that reviews still reference: reviews of deleted products must stay orphaned.
    id_marks = warehouse.id_marks({PRODUCTS: "id", REVIEWS: "product_id"})
    changes = compute_product_changes(
        records,
        warehouse.matching(PRODUCTS, urls),
        warehouse.read(CATEGORIES),
        id_marks,
        streamed,
    )
    written = warehouse.append(PRODUCTS, changes)
    release_reviews(warehouse, review_order, urls)
    return written


def merge_product_feed(warehouse: Warehouse) -> DataFrame:
    """Upsert the product feed into the catalogue and return the written rows."""
    return upsert_products(warehouse, feed_to_records(warehouse.read(PRODUCT_FEED)))


def describe_catalogue(warehouse: Warehouse, before: DataFrame) -> DataFrame:
    """Return the current product for each URL, with its `category_url` and its id in `before` as `stored_id`."""
    stored_ids = before.groupBy("url").agg(F.min("id").alias("stored_id"))
    categories = warehouse.read(CATEGORIES, missing_ok=True)
    products = (
        warehouse.read(PRODUCTS)
        .join(stored_ids, "url", "left")
        .filter("id = coalesce(stored_id, id)")
    )
    category_urls = categories.selectExpr("id AS category_id", "url AS category_url")
    return products.join(category_urls, "category_id", "left")


def describe_upsert(
    warehouse: Warehouse, before: DataFrame, written: DataFrame
) -> DataFrame:
    """Return every current product with its upsert `action`: `inserted`, `updated` or `kept`."""
    upserted_urls = written.selectExpr("url", "true AS touched")
    products = describe_catalogue(warehouse, before).join(upserted_urls, "url", "left")
    return products.withColumn("action", upsert_action("touched")).select(
        "url",
        "id",
        "stored_id",
        "action",
        "category_url",
        "source_product_id",
        *DETAIL_COLUMNS,
        "updated_at",
    )
