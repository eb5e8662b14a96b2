"""Queries that replay a directory of input tables through the streaming jobs and return the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.urls import canonical_url
from starsift.plans.ingest.products import describe_catalogue
from starsift.plans.ingest.reviews import text_start
from starsift.plans.scores.penalty import SCENARIOS
from starsift.plans.scores.scoring import SKU_SCORES
from starsift.plans.sentiment.labelling import DEFAULT_MODEL, load_model
from starsift.sources.warehouse import Warehouse
from starsift.streaming import feeds, monitors, pending, scores, store
from starsift.streaming.replay import replay
from starsift.tables import PRODUCT_FEED, PRODUCTS, REVIEW_FEED, REVIEWS, SNAPSHOTS


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the visit snapshots as a stream and return every product with its review counts."""
    warehouse = Warehouse.over(spark, data_dir)
    products_before = warehouse.read(PRODUCTS)
    watermarks = warehouse.id_marks({REVIEWS: "id"})
    replay(
        warehouse,
        store.follow_visits,
        {SNAPSHOTS: [canonical_url("product_url"), "fetched_at"]},
    )

    reviews = warehouse.read(REVIEWS).withColumn("added", watermarks.is_new("id"))
    counts = reviews.groupBy(F.col("product_id").alias("id")).agg(
        F.count_if("added").alias("reviews_added"), F.count("*").alias("reviews_total")
    )
    products = describe_catalogue(warehouse, products_before).join(counts, "id", "left")
    return products.select(
        "url",
        "category_url",
        "title",
        "brand",
        "sku",
        "updated_at",
        "reviews_added",
        "reviews_total",
    ).fillna(0)


def stream_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed as a stream and return the resulting catalogue."""
    warehouse = Warehouse.over(spark, data_dir)
    products_before = warehouse.read(PRODUCTS)
    replay(warehouse, store.follow_product_feed, {PRODUCT_FEED: ["feed_id"]})
    products = describe_catalogue(warehouse, products_before)
    return products.select(
        "url", "stored_id", "title", "brand", "sku", "specs_json", "updated_at"
    )


def stream_review_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the review feed and count the inserted reviews by deduplication key."""
    warehouse = Warehouse.over(spark, data_dir)
    watermarks = warehouse.id_marks({REVIEWS: "id"})
    replay(warehouse, store.follow_review_feed, {REVIEW_FEED: ["feed_id"]})
    inserted = (
        warehouse.read(REVIEWS)
        .filter(watermarks.is_new("id"))
        .withColumn("text_start", text_start())
    )
    return inserted.groupBy("product_id", "review_date", "rating", "text_start").agg(
        F.count("*").alias("added")
    )


def stream_pending_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and return the link status of reviews whose product was missing from the catalogue."""
    warehouse = Warehouse.over(spark, data_dir)
    replay(
        warehouse,
        pending.follow_pending_reviews,
        {REVIEW_FEED: ["feed_id"], PRODUCT_FEED: ["feed_id"]},
    )
    return pending.read_review_link_status(warehouse)


def stream_final_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored reviews and return the published scores."""
    warehouse = Warehouse.over(spark, data_dir)
    replay(warehouse, scores.follow_scores, {REVIEWS: ["id"]})
    has_scores = bool(warehouse.current_folders(SKU_SCORES))
    sku_scores = (
        warehouse.read(SKU_SCORES)
        if has_scores
        else scores.publish_current_scores(warehouse)
    )
    score_cols = (scenario.column for scenario in SCENARIOS)
    return sku_scores.select(
        "sku", "category_id", "reviews_count", "rating_smoothed", *score_cols
    )


def stream_feeds_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the product and review feeds as a single stream and return the published scores."""
    warehouse = Warehouse.over(spark, data_dir)
    replay(
        warehouse,
        feeds.follow_feeds,
        {PRODUCT_FEED: ["feed_id"], REVIEW_FEED: ["feed_id"]},
        in_order=[REVIEW_FEED],
    )
    if not warehouse.current_folders(SKU_SCORES):
        feeds.rescore(warehouse, load_model(warehouse, DEFAULT_MODEL))
    score_cols = (scenario.column for scenario in SCENARIOS)
    sku_scores = warehouse.read(SKU_SCORES)
    return sku_scores.select(
        "sku", "brand", "reviews_count", "new_reviews", "rating_smoothed", *score_cols
    )


def stream_url_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing pages and return the linked product URLs that are missing from the catalogue."""
    warehouse = Warehouse.over(spark, data_dir)
    replay(warehouse, monitors.follow_listings, {SNAPSHOTS: ["snapshot_id"]})
    return warehouse.read(monitors.URL_SIGHTINGS, missing_ok=True)


def stream_challenge_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshots and return hourly bot challenge rates and empty page counts."""
    warehouse = Warehouse.over(spark, data_dir)
    replay(warehouse, monitors.follow_challenge_rate, {SNAPSHOTS: ["snapshot_id"]})
    return warehouse.read(monitors.CHALLENGE_RATES, missing_ok=True)


def stream_low_star_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reviews and return the final low-rating alerts by product and seven-day window."""
    warehouse = Warehouse.over(spark, data_dir)
    replay(warehouse, monitors.follow_low_ratings, {REVIEWS: ["id"]})
    return warehouse.read(monitors.LOW_STAR_ALERTS, missing_ok=True)
