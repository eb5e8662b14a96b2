"""A single stream that ingests the product and review feeds and updates all scores.

Sentiment is aggregated per product. The counts remain valid when a product's SKU, brand or category changes,
so no review is classified twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.ids import id_block
from starsift.operators.keyed import lookup
from starsift.plans.ingest.products import feed_to_records, upsert_products
from starsift.plans.ingest.reviews import append_review_feed
from starsift.plans.ratings.tallies import join_listing_attributes, sum_columns
from starsift.plans.scores import scoring
from starsift.plans.sentiment.labelling import DEFAULT_MODEL, load_model
from starsift.plans.sentiment.scorer import Scorer
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import MAX_PENDING_CHANGES, Warehouse
from starsift.streaming.runner import read_inbox, start_stream
from starsift.streaming.scores import SCORE_STATE
from starsift.tables import CATEGORIES, PRODUCT_FEED, REVIEW_FEED, REVIEWS, Table

# `last_id` is the high-water mark of aggregated reviews. It is committed with the counts to keep the two consistent.
FEED_COUNTS = Table(
    "feed_tallies",
    f"{SCORE_STATE.schema}, new_reviews BIGINT, last_id BIGINT",
    ids=("last_id",),
)
INITIAL_CATEGORIES = Table("starting_categories", "id BIGINT")

_COUNTS = scoring.SCORE_COUNTS | {
    "new_reviews": "count_if(startswith(delivery, 'feed:'))"
}
_ARRIVAL_ORDER = ["feed_id"]


def follow_feeds(
    warehouse: Warehouse,
    inbox: str,
    interval: str | None = None,
    model: str = DEFAULT_MODEL,
) -> StreamingQuery:
    """Start a stream that upserts products, stores reviews of known products and publishes scores per micro-batch.

    Product records may arrive in any order; reviews must arrive in `feed_id` order. Reviews of unknown products stay
    pending indefinitely. Duplicate deliveries, batch boundaries and restarts do not affect the scores.
    """
    scorer = load_model(warehouse, model)
    warehouse.labelled("feeds").replace(
        INITIAL_CATEGORIES, warehouse.read(CATEGORIES, missing_ok=True).select("id")
    )

    def process_batch(batch: Warehouse, events: DataFrame) -> None:
        _ingest_batch(batch, materialize(events, batch.spark))
        rescore(batch, scorer)

    products = read_inbox(warehouse.spark, PRODUCT_FEED, inbox).select(
        F.struct("*").alias("product")
    )
    reviews = read_inbox(warehouse.spark, REVIEW_FEED, inbox).select(
        F.struct("*").alias("review")
    )
    return start_stream(
        warehouse,
        "feeds",
        products.unionByName(reviews, allowMissingColumns=True),
        process_batch,
        interval,
    )


def rescore(warehouse: Warehouse, scorer: Scorer) -> DataFrame:
    """Classify stored reviews that are not yet aggregated, and publish all scores with each SKU's `new_reviews`."""
    unprocessed = warehouse.read_beyond(
        REVIEWS, warehouse.id_marks({FEED_COUNTS: "last_id"})
    )
    if len(warehouse.current_folders(FEED_COUNTS)) >= MAX_PENDING_CHANGES:
        warehouse.replace(FEED_COUNTS, _read_running_counts(warehouse))
    delta = scoring.aggregate_product_counts(
        unprocessed, scorer, _COUNTS | {"last_id": "max(id)"}, [id_block("id")]
    )
    warehouse.append(FEED_COUNTS, delta.drop("id_block"))

    product_counts = join_listing_attributes(warehouse, _read_running_counts(warehouse))
    features = scoring.build_scoring_features(
        _with_category_order(warehouse, product_counts)
    )
    scores = scoring.build_score_table(features).withColumn(
        "category_id", F.col("category_id.id")
    )
    new_review_counts = product_counts.groupBy("sku").agg(*sum_columns(["new_reviews"]))
    return warehouse.replace(scoring.SKU_SCORES, scores.join(new_review_counts, "sku"))


def _ingest_batch(batch: Warehouse, events: DataFrame) -> None:
    products, reviews = (
        events.filter(F.isnotnull(feed)).select(f"{feed}.*")
        for feed in ("product", "review")
    )
    # Leave new category names null: taking the name from the first record would depend on arrival order.
    records = feed_to_records(products).withColumn(
        "category_name", F.lit(None).cast("string")
    )
    upsert_products(batch, records, streamed=True, review_order=_ARRIVAL_ORDER)
    append_review_feed(batch, reviews, order=_ARRIVAL_ORDER)


def _read_running_counts(warehouse: Warehouse) -> DataFrame:
    grouped = warehouse.read(FEED_COUNTS).groupBy("product_id", id_block("last_id"))
    return grouped.agg(*sum_columns(_COUNTS), F.max("last_id").alias("last_id")).drop(
        "id_block"
    )


def _with_category_order(warehouse: Warehouse, product_counts: DataFrame) -> DataFrame:
    """Replace `category_id` with a struct that sorts initial categories by id, followed by new categories by URL.

    This order breaks ties between a SKU's categories. The ids of new categories only reflect arrival order.
    """
    new_categories = warehouse.read(CATEGORIES).join(
        warehouse.read(INITIAL_CATEGORIES), "id", "left_anti"
    )
    joined = lookup(
        product_counts,
        new_categories.selectExpr("id AS category_id", "url AS new_url"),
        ["category_id"],
    )
    sort_key = F.struct("new_url", F.col("category_id").alias("id"))
    return joined.withColumn(
        "category_id", F.when(F.isnotnull("category_id"), sort_key)
    )
