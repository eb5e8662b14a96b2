"""Manifest ingestion. Each entry is matched to the latest captured visit to its product."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.urls import canonical_url
from starsift.operators.keyed import lookup
from starsift.plans.crawl.manifests import (
    explode_entries,
    load_entries,
    parse_manifests,
)
from starsift.plans.crawl.visits import get_latest_visits, select_visit_pages
from starsift.plans.ingest.products import DETAIL_COLUMNS
from starsift.plans.ingest.visits import assess_visits, ingest_snapshots, parse_pages
from starsift.shop import DEFAULT_SHOP, ShopConfig
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import SNAPSHOTS, Table

log = logging.getLogger(__name__)

ENTRY_LOG = Table(
    "entry_log",
    """manifest_id BIGINT, idx BIGINT, product_url STRING, status STRING, fetched_at TIMESTAMP,
    review_count BIGINT, attempted_insert BIGINT""",
    key=("manifest_id", "idx"),
)

_FAILURE_STATUSES = ("blocked", "incomplete", "not_captured", "bad_entry")


def _get_latest_entry_visits(entries: DataFrame, snapshots: DataFrame) -> DataFrame:
    urls = entries.select(canonical_url("product_url").alias("product_url"))
    return materialize(get_latest_visits(select_visit_pages(snapshots), urls))


def _with_outcomes(entries: DataFrame, latest_visits: DataFrame) -> DataFrame:
    with_url = entries.withColumn("url", canonical_url("product_url"))
    return lookup(
        with_url, latest_visits.withColumnRenamed("product_url", "url"), ["url"]
    ).selectExpr(
        *entries.columns,
        "if(product_url IS NULL, 'bad_entry', coalesce(status, 'not_captured')) AS status",
        "fetched_at",
        "review_count",
        "attempted_insert",
    )


def ingest_range(
    warehouse: Warehouse,
    manifests: DataFrame,
    start: int,
    end: int,
    shop: ShopConfig = DEFAULT_SHOP,
) -> DataFrame:
    """Ingest each manifest's entries from `start` (inclusive) to `end` (exclusive) and log their outcomes."""
    if start < 0 or end < 0:
        raise ValueError(f"positions cannot be negative: start {start}, end {end}")
    snapshots = warehouse.read(SNAPSHOTS)
    entries = load_entries(warehouse, manifests).filter(
        F.col("idx").between(start, end - 1)
    )
    ingested = ingest_snapshots(
        warehouse, snapshots, shop, only=_get_latest_entry_visits(entries, snapshots)
    )
    outcomes = warehouse.append(ENTRY_LOG, _with_outcomes(entries, ingested.visits))
    ok_count, failed_count = outcomes.selectExpr(
        "count_if(status = 'ok')", "count_if(status != 'ok')"
    ).first()
    log.info("Entries %d to %d: %d ok, %d failed", start, end, ok_count, failed_count)
    return outcomes


def count_manifest_outcomes(
    manifests: DataFrame, snapshots: DataFrame, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """Count each manifest's entries by ingest outcome. This is a dry run: no warehouse tables are written."""
    parsed = materialize(parse_manifests(manifests).drop("body"))
    entries = explode_entries(parsed)
    pages = materialize(
        parse_pages(snapshots, shop, _get_latest_entry_visits(entries, snapshots)).drop(
            *DETAIL_COLUMNS
        )
    )
    outcome_counts = (
        _with_outcomes(entries, assess_visits(pages))
        .groupBy("manifest_id")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("count_if(status = 'ok') AS ok"),
            F.expr("count_if(status != 'ok') AS fail"),
            *(
                F.expr(f"count_if(status = '{status}') AS {status}")
                for status in _FAILURE_STATUSES
            ),
            F.expr("sum(review_count) AS review_count"),
        )
    )
    all_manifests = parsed.selectExpr("manifest_id", "reason IS NULL AS readable")
    return all_manifests.join(outcome_counts, "manifest_id", "left").fillna(0)
