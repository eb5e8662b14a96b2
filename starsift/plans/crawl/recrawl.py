"""Plan which products to crawl next."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.urls import canonical_url, source_product_id
from starsift.operators.ordering import with_position
from starsift.operators.parallelism import ensure_parallelism
from starsift.plans.crawl.manifests import explode_entries, parse_manifests
from starsift.plans.crawl.visits import (
    select_visit_pages,
    compute_visit_status,
    with_failure_flags,
)
from starsift.shop import DEFAULT_SHOP, ShopConfig
from starsift.sources.manifests import write_manifests
from starsift.sources.warehouse import Warehouse
from starsift.tables import PRODUCTS, SNAPSHOTS, URL_MANIFESTS, Table

RECRAWL_MANIFEST = Table("recrawl_manifest")

STALE_AFTER_HOURS = 168


def plan_recrawl(
    warehouse: Warehouse,
    stale_after_hours: int = STALE_AFTER_HOURS,
    shop: ShopConfig = DEFAULT_SHOP,
) -> DataFrame:
    """Publish a manifest of known products that were never captured, failed on their last visit or are stale.

    Staleness is relative to the latest snapshot rather than the current time, so the plan is reproducible.
    """
    snapshots = warehouse.read(SNAPSHOTS)
    manifest_urls = explode_entries(
        parse_manifests(warehouse.read(URL_MANIFESTS))
    ).select("product_url")
    known_urls = manifest_urls.union(warehouse.read(PRODUCTS).select("url"))
    candidates = known_urls.select(
        canonical_url("product_url").alias("product_url")
    ).distinct()
    visit_history = (
        compute_visit_status(
            with_failure_flags(select_visit_pages(ensure_parallelism(snapshots)), shop)
        )
        .groupBy("product_url")
        .agg(
            F.expr("max(fetched_at) AS last_visit_at"),
            F.expr("max(fetched_at) FILTER (WHERE status = 'ok') AS last_ok_at"),
        )
    )
    max_age_micros = timedelta(hours=stale_after_hours) // timedelta(microseconds=1)
    stale_cutoff = snapshots.agg(
        F.unix_micros(F.max("fetched_at")) - max_age_micros
    ).scalar()
    reason = (
        F.when(F.isnull("last_visit_at"), "not_captured")
        .when(F.expr("last_ok_at IS DISTINCT FROM last_visit_at"), "failed")
        .when(F.unix_micros("last_visit_at") < stale_cutoff, "stale")
    )
    products = candidates.filter(source_product_id("product_url").isNotNull())
    to_recrawl = (
        products.join(visit_history, "product_url", "left")
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
    ordered = with_position(to_recrawl, ["product_url"])
    plan = ordered.selectExpr("product_url", "position AS idx", "reason", "last_ok_at")
    warehouse.publish(
        RECRAWL_MANIFEST, lambda path: write_manifests(plan, F.lit("recrawl"), path)
    )
    return plan
