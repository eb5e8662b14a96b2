"""Streaming ingestion into the category, product and review tables.

These jobs use the tables themselves as state, so they share all ingestion logic with the batch jobs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starsift.plans.ingest.held import release_for_new_products
from starsift.plans.ingest.products import feed_to_records, upsert_products
from starsift.plans.ingest.reviews import append_review_feed
from starsift.plans.ingest.visits import ingest_snapshots
from starsift.shop import DEFAULT_SHOP, ShopConfig
from starsift.sources.warehouse import Warehouse
from starsift.streaming.runner import read_inbox, start_delivery_stream, start_stream
from starsift.tables import PRODUCT_FEED, REVIEW_FEED, SNAPSHOTS


def follow_visits(
    warehouse: Warehouse,
    inbox: str,
    interval: str | None = None,
    shop: ShopConfig = DEFAULT_SHOP,
) -> StreamingQuery:
    """Ingest visits as they arrive. All pages of a visit must arrive together, in one file or directory."""

    def process_batch(batch: Warehouse, snapshots: DataFrame) -> None:
        ingest_snapshots(batch, snapshots, shop, streamed=True)

    return start_delivery_stream(
        warehouse, "visits", SNAPSHOTS, inbox, process_batch, interval
    )


def follow_product_feed(
    warehouse: Warehouse, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming product records, regardless of lateness, and store their pending reviews."""

    def process_batch(batch: Warehouse, feed: DataFrame) -> None:
        upsert_products(batch, feed_to_records(feed), streamed=True)

    stream = read_inbox(warehouse.spark, PRODUCT_FEED, inbox)
    return start_stream(warehouse, "product_feed", stream, process_batch, interval)


def follow_review_feed(
    warehouse: Warehouse, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Append incoming parsed reviews that are not already stored, and pending reviews whose product has arrived."""

    def process_batch(batch: Warehouse, feed: DataFrame) -> None:
        release_for_new_products(batch)
        append_review_feed(batch, feed)

    stream = read_inbox(warehouse.spark, REVIEW_FEED, inbox)
    return start_stream(warehouse, "review_feed", stream, process_batch, interval)
