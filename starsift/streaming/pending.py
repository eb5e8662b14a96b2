"""Buffer reviews that arrive before their product.

A stream-stream join would keep all reviews of a hot product in one state partition indefinitely. Instead, they
are appended to a table, and `release_reviews` moves them into the store once their product is stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.urls import canonical_url
from starsift.operators.salting import salted_lookup
from starsift.plans.ingest.held import WAITING_REVIEWS
from starsift.sources.partitions import by_day
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.streaming.runner import read_inbox, start_stream
from starsift.tables import PRODUCT_FEED, PRODUCTS, REVIEW_FEED, Table

PRODUCT_SIGHTINGS = Table(
    "product_sightings", "product_url STRING, product_seen_at TIMESTAMP"
)
LINKED_REVIEWS = Table(
    "linked_reviews",
    REVIEW_FEED.schema,
    key=("feed_id",),
    partitioning=by_day("fetched_at"),
)


def _get_first_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("product_url").agg(
        F.min("product_seen_at").alias("product_seen_at")
    )


def _link_reviews(batch: Warehouse, arrivals: DataFrame) -> None:
    """Link the batch's reviews of previously seen products, and all pending reviews of products first seen in it.

    Each table is filtered to the batch's URLs as it is scanned. Sightings are written last, so a replay detects the
    same new products. A sighting is stored only if it predates all those recorded for its product, so the table
    grows with the number of products rather than the size of the feed.
    """
    arrivals = materialize(arrivals.distinct(), batch.spark)
    urls = arrivals.select("product_url")
    reviews = arrivals.filter("product_seen_at IS NULL").drop("product_seen_at")
    known_urls = batch.matching(PRODUCTS, urls.toDF("url")).selectExpr(
        "url AS product_url"
    )
    pending = batch.append(
        WAITING_REVIEWS,
        salted_lookup(reviews, known_urls, ["product_url"], "feed_id", "left_anti"),
    )

    sightings = _get_first_sightings(arrivals.filter("product_seen_at IS NOT NULL"))
    previous_sightings = _get_first_sightings(
        batch.matching(PRODUCT_SIGHTINGS, urls)
    ).toDF("product_url", "on_record")
    joined = sightings.join(previous_sightings, "product_url", "left")
    new_urls = joined.filter("on_record IS NULL").select("product_url")
    matched = salted_lookup(
        pending,
        previous_sightings.select("product_url"),
        ["product_url"],
        "feed_id",
        "left_semi",
    )
    batch.append(
        LINKED_REVIEWS, matched.unionByName(batch.matching(WAITING_REVIEWS, new_urls))
    )
    earliest_sightings = joined.filter(
        "on_record IS NULL OR product_seen_at < on_record"
    )
    batch.append(
        PRODUCT_SIGHTINGS, earliest_sightings.select(PRODUCT_SIGHTINGS.columns)
    )


def follow_pending_reviews(
    warehouse: Warehouse, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Buffer reviews of products missing from the catalogue, and link them when their product arrives."""
    reviews = read_inbox(warehouse.spark, REVIEW_FEED, inbox)
    products = read_inbox(warehouse.spark, PRODUCT_FEED, inbox)
    sightings = products.selectExpr("product_url", "fetched_at AS product_seen_at")
    events = reviews.unionByName(sightings, allowMissingColumns=True)
    stream = events.withColumn("product_url", canonical_url("product_url"))
    return start_stream(warehouse, "pending_reviews", stream, _link_reviews, interval)


def read_review_link_status(warehouse: Warehouse) -> DataFrame:
    """Return each linked or pending review with its `state` and the time its product was first seen."""
    linked = warehouse.read(LINKED_REVIEWS, missing_ok=True).selectExpr(
        "feed_id", "product_url", "'linked' AS state"
    )
    unlinked = warehouse.read(WAITING_REVIEWS, missing_ok=True).join(
        linked, "feed_id", "left_anti"
    )
    reviews = linked.union(unlinked.selectExpr("feed_id", "product_url", "'waiting'"))
    sightings = warehouse.read(PRODUCT_SIGHTINGS, missing_ok=True)
    return salted_lookup(
        reviews, _get_first_sightings(sightings), ["product_url"], "feed_id"
    )
