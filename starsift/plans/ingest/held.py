"""Release held reviews into the store once their late-arriving product is available.

A released review moves from its holding table to a log that releases never read. The cost of a release therefore
depends on the waiting and releasable reviews, not on the size of the store or the release history. Some products
never arrive, so the backlog grows too. Only its keys are scanned, and only when there are new products to match.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.plans.ingest.reviews import (
    FEED_ORDER,
    UNKNOWN_PRODUCT_REVIEWS,
    append_reviews,
    build_feed_candidates,
    normalize_feed,
)
from starsift.sources.observed import run_with_metrics
from starsift.sources.partitions import by_day
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import PRODUCTS, REVIEW_FEED, Table

# Reviews held by the pending review stream until their product is stored, whether or not linked yet.
WAITING_REVIEWS = Table(
    "waiting_reviews",
    REVIEW_FEED.schema,
    key=("feed_id",),
    partitioning=by_day("fetched_at"),
)
RELEASE_LOG = Table(
    "release_log",
    f"{REVIEW_FEED.schema}, product_id BIGINT, review_id BIGINT",
    key=UNKNOWN_PRODUCT_REVIEWS.key,
    partitioning=by_day("fetched_at"),
)
# High-water marks of the product IDs that `release_for_new_products` has already checked.
CHECKED_PRODUCTS = Table("checked_products", "id BIGINT", ids=("id",))
_HOLDING_TABLES = (UNKNOWN_PRODUCT_REVIEWS, WAITING_REVIEWS)

_OUTCOME_SQL = "CASE WHEN product_id IS NULL THEN 'waiting' WHEN review_id IS NULL THEN 'duplicate' ELSE 'inserted' END"


def release_reviews(
    warehouse: Warehouse,
    order_by: list[str] = FEED_ORDER,
    stored_urls: DataFrame | None = None,
) -> None:
    """Append held reviews whose product is now stored, or is in `stored_urls` if given. The rest remain held.

    Reviews are appended, then logged, and only then retired from the holding tables. Each step is idempotent,
    so the next run completes an interrupted release.
    """
    warehouse = warehouse.labelled("")
    tables = list(filter(warehouse.current_folders, _HOLDING_TABLES))
    if not tables:
        return
    if stored_urls is None:
        waiting_urls = materialize(
            waiting_reviews(warehouse).selectExpr("product_url AS url").distinct()
        )
        stored_urls, (match_count,) = run_with_metrics(
            warehouse.matching(PRODUCTS, waiting_urls).select("url"),
            materialize,
            F.count("*"),
        )
        if not match_count:
            return
    if not (
        releasable_by_table := _find_releasable_reviews(
            warehouse, tables, stored_urls.toDF("product_url")
        )
    ):
        return
    candidates = build_feed_candidates(
        warehouse, materialize(reduce(DataFrame.union, releasable_by_table.values()))
    )
    released = (
        append_reviews(warehouse, candidates, order_by)
        .with_review_ids()
        .filter("product_id IS NOT NULL")
    )
    logged = warehouse.append(RELEASE_LOG, released.select(RELEASE_LOG.columns))
    for table in releasable_by_table:
        warehouse.retire(table, logged)


def release_for_new_products(warehouse: Warehouse) -> None:
    """Release held reviews for products stored since the last call. Runs no Spark job if there are no new products.

    A job that stores products can miss a review that is being held concurrently, so review streams call this
    before each batch. The high-water marks are read first and saved last, so an interruption in between is safe.
    """
    if not any(map(warehouse.current_folders, _HOLDING_TABLES)):
        return
    checked_marks, stored_marks = (
        warehouse.id_marks({table: "id"}) for table in (CHECKED_PRODUCTS, PRODUCTS)
    )
    if checked_marks.cover(stored_marks):
        return
    new_urls = warehouse.read(PRODUCTS).filter(checked_marks.is_new("id")).select("url")
    release_reviews(
        warehouse, stored_urls=materialize(new_urls) if checked_marks.highest else None
    )
    high_water_marks = F.explode(
        F.lit(list(stored_marks.highest)).cast("array<bigint>")
    ).alias("id")
    warehouse.labelled("").replace(
        CHECKED_PRODUCTS,
        warehouse.spark.range(1, numPartitions=1).select(high_water_marks),
    )


def _find_releasable_reviews(
    warehouse: Warehouse, tables: list[Table], urls: DataFrame
) -> dict[Table, DataFrame]:
    """Return the rows matching `urls` for each table that has any. Prunes day partitions by key before reading text."""
    partitions = {
        table: table.partitioning.touched_by(warehouse.matching(table, urls))
        for table in tables
    }
    return {
        table: warehouse.matching(table, urls, partitions[table])
        for table in tables
        if partitions[table]
    }


def waiting_reviews(warehouse: Warehouse) -> DataFrame:
    """Return the currently held feed rows. A row held by both a batch job and the stream appears twice."""
    return reduce(
        DataFrame.union,
        (warehouse.read(table, missing_ok=True) for table in _HOLDING_TABLES),
    )


def describe_held_reviews(warehouse: Warehouse) -> DataFrame:
    """Return every review ever held, normalized for storage, with its `outcome`, `product_id` and `review_id`."""
    released = warehouse.read(RELEASE_LOG, missing_ok=True)
    waiting = waiting_reviews(warehouse).join(
        released, list(RELEASE_LOG.key), "left_anti"
    )
    return normalize_feed(
        released.unionByName(waiting, allowMissingColumns=True)
    ).withColumn("outcome", F.expr(_OUTCOME_SQL))
