"""Load crawled visits, the product feed and the review feed into one store, independently and in any order.

Unlike a plain upsert, a load never overwrites a newer product record from an earlier load, regardless of source.
Reviews use the same deduplication key across sources, and feed reviews are held until any load adds their product.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.urls import canonical_url
from starsift.plans.ingest.held import waiting_reviews
from starsift.plans.ingest.products import (
    describe_catalogue,
    feed_to_records,
    upsert_products,
)
from starsift.plans.ingest.reviews import append_review_feed
from starsift.plans.ingest.visits import VISIT_LOG, ingest_snapshots
from starsift.sources.scratch import scratch_scope
from starsift.sources.warehouse import Warehouse
from starsift.tables import (
    PRODUCT_FEED,
    PRODUCTS,
    REVIEW_FEED,
    REVIEWS,
    SNAPSHOTS,
    Table,
)

SOURCE_LOADERS: dict[Table, Callable[[Warehouse, DataFrame], object]] = {
    REVIEW_FEED: append_review_feed,
    PRODUCT_FEED: lambda warehouse, feed: upsert_products(
        warehouse, feed_to_records(feed), streamed=True
    ),
    SNAPSHOTS: lambda warehouse, snapshots: ingest_snapshots(
        warehouse, snapshots, streamed=True
    ),
}


def load_source(warehouse: Warehouse, source: Table, df: DataFrame) -> None:
    """Load `df` with the `SOURCE_LOADERS` entry for `source`. Idempotent, even after an interrupted load."""
    with scratch_scope(warehouse.spark):
        SOURCE_LOADERS[source](warehouse, df)


def reconcile_reviews(warehouse: Warehouse, review_feed: DataFrame) -> DataFrame:
    """Reconcile input, stored and waiting review counts per URL in a loaded store, with the URL's product if any.

    Input reviews come from the feed and the logged visits. Those neither stored nor waiting count as `duplicates`.
    """

    def to_count_rows(feed: DataFrame, count_col: str) -> DataFrame:
        deduplicated = feed.select(
            canonical_url("product_url").alias("url"), "feed_id", "fetched_at"
        ).distinct()
        return deduplicated.select("url", F.lit(1).alias(count_col))

    successful_visits = warehouse.read(VISIT_LOG, missing_ok=True).filter(
        "status = 'ok'"
    )
    events = (
        to_count_rows(review_feed, "offered")
        .union(successful_visits.selectExpr("product_url", "review_count"))
        .unionByName(
            to_count_rows(waiting_reviews(warehouse), "waiting"),
            allowMissingColumns=True,
        )
    )
    counts_by_url = events.groupBy("url").agg(
        F.sum("offered").alias("offered"), F.sum("waiting").alias("waiting")
    )
    stored_counts = (
        warehouse.read(REVIEWS, missing_ok=True)
        .groupBy(F.col("product_id").alias("id"))
        .count()
    )
    products = describe_catalogue(warehouse, warehouse.read(PRODUCTS).limit(0)).join(
        stored_counts, "id", "left"
    )
    reconciled = products.join(counts_by_url, "url", "full").fillna(
        {"origin": "none", "count": 0, "offered": 0, "waiting": 0}
    )
    return reconciled.selectExpr(
        *("url", "origin", "category_url", "title", "brand", "sku", "updated_at"),
        "count AS reviews_stored",
        "offered - count - waiting AS duplicates",
        "waiting",
    )
