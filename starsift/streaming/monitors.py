"""Streaming jobs that monitor the crawl and incoming reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.dates import utc_hour
from starsift.functions.numbers import LOW_RATING
from starsift.plans.crawl.discovery import explode_product_urls, extract_listing_links
from starsift.plans.crawl.visits import find_challenge_marker
from starsift.shop import DEFAULT_SHOP, ShopConfig
from starsift.sources.partitions import by_hash
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.streaming.runner import deduplicate_stream, read_inbox, start_aggregation
from starsift.tables import PRODUCTS, REVIEWS, SNAPSHOTS, Table

URL_QUEUE = Table("url_queue", "product_url STRING")
URL_SIGHTINGS = Table(
    "url_sightings",
    "product_url STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, sightings BIGINT",
    key=("product_url",),
    partitioning=by_hash("product_url"),
)
CHALLENGE_RATES = Table(
    "challenge_rates",
    """hour_start TIMESTAMP, kind STRING, pages BIGINT, challenged BIGINT, empty_pages BIGINT,
    challenge_share DOUBLE""",
    key=("hour_start", "kind"),
)
LOW_STAR_ALERTS = Table(
    "low_star_alerts",
    "product_id BIGINT, window_start DATE, rated BIGINT, low BIGINT, low_share DOUBLE",
)

ALERT_WINDOW_DAYS = 7
ALERT_MIN_LOW_RATINGS = 5
ALERT_MIN_LOW_SHARE = 0.5


def _exclude_known_urls(urls: DataFrame, known_urls: DataFrame) -> DataFrame:
    """Anti join with `known_urls`, prefiltered by a semi join so that a small batch does not shuffle the large side."""
    return urls.join(
        known_urls.join(urls, "product_url", "left_semi"), "product_url", "left_anti"
    )


def _merge_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("product_url").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    )


def follow_listings(
    warehouse: Warehouse,
    inbox: str,
    interval: str | None = None,
    shop: ShopConfig = DEFAULT_SHOP,
) -> StreamingQuery:
    """Enqueue each linked product URL missing from the catalogue exactly once, and count its sightings.

    The counts are persisted in a table, so the stream keeps no state for products already in the catalogue.
    """

    def enqueue_new_urls(batch: Warehouse, links: DataFrame) -> None:
        known_urls = batch.read(PRODUCTS, missing_ok=True).selectExpr(
            "url AS product_url"
        )
        new_sightings = materialize(
            _exclude_known_urls(_merge_sightings(links), known_urls)
        )
        previous_sightings = batch.matching(
            URL_SIGHTINGS, new_sightings.select("product_url")
        )
        upserted = batch.append(
            URL_SIGHTINGS,
            _merge_sightings(new_sightings.unionByName(previous_sightings)),
        )
        queued_urls = batch.read(URL_QUEUE, missing_ok=True)
        batch.append(
            URL_QUEUE, _exclude_known_urls(upserted.select("product_url"), queued_urls)
        )

    pages = extract_listing_links(read_inbox(warehouse.spark, SNAPSHOTS, inbox))
    links = explode_product_urls(
        deduplicate_stream(pages, "snapshot_id"), shop
    ).selectExpr(
        "product_url",
        "fetched_at AS first_seen",
        "fetched_at AS last_seen",
        "1L AS sightings",
    )
    return start_aggregation(warehouse, "listings", links, enqueue_new_urls, interval)


def follow_challenge_rate(
    warehouse: Warehouse,
    inbox: str,
    interval: str | None = None,
    shop: ShopConfig = DEFAULT_SHOP,
) -> StreamingQuery:
    """Count bot challenges and empty pages by UTC hour and page kind."""
    pages = read_inbox(warehouse.spark, SNAPSHOTS, inbox).select(
        "snapshot_id",
        "kind",
        utc_hour("fetched_at").alias("hour_start"),
        find_challenge_marker(shop).isNotNull().alias("is_challenge"),
        F.expr("html IS NULL OR html = '' AS is_empty"),
    )
    grouped = deduplicate_stream(pages, "snapshot_id").groupBy("hour_start", "kind")
    rates = grouped.agg(
        F.expr("count(*) AS pages"),
        F.expr("count_if(is_challenge) AS challenged"),
        F.expr("count_if(is_empty) AS empty_pages"),
        F.expr("count_if(is_challenge) / count(*) AS challenge_share"),
    )
    return start_aggregation(
        warehouse,
        "challenge_rate",
        rates,
        lambda batch, df: batch.append(CHALLENGE_RATES, df),
        interval,
    )


def _count_by_sliding_window(
    reviews: DataFrame, days: int = ALERT_WINDOW_DAYS
) -> DataFrame:
    """Count rated and low-rated reviews per product over windows of length `days` that slide by one day.

    Each state row holds a block of `days` consecutive windows, so a review updates at most two rows.
    """
    valid_reviews = reviews.filter(
        "rating IS NOT NULL AND review_date IS NOT NULL"
    ).selectExpr(
        "product_id",
        f"rating <= {LOW_RATING} AS is_low",
        "unix_date(review_date) AS day",
    )
    block_ids = F.expr(
        f"sequence(floor((day - {days - 1}) / {days}), floor(day / {days}))"
    )

    def count_window(offset: int) -> Column:
        in_window = f"day - (block * {days} + {offset}) BETWEEN 0 AND {days - 1}"
        return F.expr(
            f"struct(count_if({in_window}) AS rated, count_if(is_low AND {in_window}) AS low)"
        )

    grouped = valid_reviews.withColumn("block", F.explode(block_ids)).groupBy(
        "product_id", "block"
    )
    counts = grouped.agg(F.array(*map(count_window, range(days))).alias("windows"))
    return counts.selectExpr(
        "*", "posexplode_outer(windows) AS (offset, counted)"
    ).selectExpr(
        "product_id",
        f"date_from_unix_date(int(block * {days} + offset)) AS window_start",
        "counted.*",
        "try_divide(counted.low, counted.rated) AS low_share",
    )


def follow_low_ratings(
    warehouse: Warehouse, inbox: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain an alert for each product and seven-day window of review dates with a high share of low ratings.

    Windows slide by one day. A late review can raise or clear an alert.
    """
    join_keys = ["product_id", "window_start"]

    def update_alerts(batch: Warehouse, updates: DataFrame) -> None:
        unchanged_alerts = batch.read(LOW_STAR_ALERTS, missing_ok=True).join(
            updates, join_keys, "left_anti"
        )
        triggered_alerts = updates.filter(F.col("low_share") >= ALERT_MIN_LOW_SHARE)
        batch.replace(LOW_STAR_ALERTS, unchanged_alerts.unionByName(triggered_alerts))

    window_counts = _count_by_sliding_window(
        read_inbox(warehouse.spark, REVIEWS, inbox)
    )
    # The low-rating count never decreases, so a window below the threshold cannot have an alert to clear.
    candidates = window_counts.filter(F.col("low") >= ALERT_MIN_LOW_RATINGS)
    return start_aggregation(
        warehouse, "low_ratings", candidates, update_alerts, interval
    )
