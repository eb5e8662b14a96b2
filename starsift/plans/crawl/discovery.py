"""Product URL discovery from category listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.pages import parse_page, filter_by_tag
from starsift.functions.urls import resolve_product_url
from starsift.operators.ordering import with_position
from starsift.operators.parallelism import ensure_parallelism
from starsift.shop import DEFAULT_SHOP, ShopConfig
from starsift.sources.manifests import write_manifests
from starsift.sources.warehouse import Warehouse
from starsift.tables import SNAPSHOTS, Table

LISTING_MANIFESTS = Table("listing_manifests")


def extract_hrefs(page: Column) -> Column:
    """Return the non-empty `href` of every link in a page parsed by `parse_page`."""
    hrefs = F.transform(
        filter_by_tag(page["elements"], "a"), lambda link: link["attributes"]["href"]
    )
    return F.filter(hrefs, lambda href: href != "")


def extract_listing_links(snapshots: DataFrame) -> DataFrame:
    """Return one row per delivered listing page, with the `hrefs` of its links."""
    listings = snapshots.filter("kind = 'category' AND html IS NOT NULL").withColumn(
        "page", parse_page("html")
    )
    return listings.select(
        "snapshot_id",
        "page_url",
        "fetched_at",
        extract_hrefs(F.col("page")).alias("hrefs"),
    )


def extract_product_urls(hrefs: Column, shop: ShopConfig = DEFAULT_SHOP) -> Column:
    """Return the distinct product URLs in an array of hrefs."""
    return F.array_distinct(
        F.array_compact(
            F.transform(hrefs, lambda href: resolve_product_url(href, shop))
        )
    )


def explode_product_urls(
    pages: DataFrame, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """Explode each row from `extract_listing_links` into one row per distinct `product_url`."""
    return pages.withColumn(
        "product_url", F.explode(extract_product_urls(F.col("hrefs"), shop))
    ).drop("hrefs")


def discover_products(
    warehouse: Warehouse, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """Publish a sorted manifest of product URLs for each listing, and return the indexed entries."""
    pages = extract_listing_links(ensure_parallelism(warehouse.read(SNAPSHOTS)))
    links = (
        explode_product_urls(pages, shop)
        .selectExpr("page_url AS listing_url", "product_url")
        .distinct()
    )
    entries = with_position(links, ["product_url"], ["listing_url"]).selectExpr(
        "listing_url", "position AS idx", "product_url"
    )
    warehouse.publish(
        LISTING_MANIFESTS,
        lambda path: write_manifests(entries, F.col("listing_url"), path),
    )
    return entries
