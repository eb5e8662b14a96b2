"""Group snapshots into visits: the product and review pages that share a product URL and fetch timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.text import first_marker
from starsift.functions.urls import canonical_url
from starsift.operators.keyed import top_per_group
from starsift.operators.parallelism import ensure_parallelism
from starsift.shop import DEFAULT_SHOP, ShopConfig
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import SNAPSHOTS, Table

VISIT_KEY = ["product_url", "fetched_at"]
PAGE_ORDER = ["page_no", "snapshot_id"]

# Maximum number of review pages the crawler is expected to fetch per visit.
MAX_REVIEW_PAGES = 200

CHALLENGED_PAGES = Table("challenged_pages")

_IS_VISIT_PAGE_SQL = "kind IN ('product', 'reviews') AND product_url IS NOT NULL"

_STATUS_SQL = """CASE
    WHEN bool_or(challenged) THEN 'blocked'
    WHEN bool_or(no_html) OR bool_and(kind = 'product') OR bool_and(kind = 'reviews') THEN 'incomplete'
    ELSE 'ok' END"""


def find_challenge_marker(shop: ShopConfig = DEFAULT_SHOP) -> Column:
    """Return the first bot challenge marker in the `html` column, or null if there is none."""
    return first_marker("html", shop.challenge_markers)


def select_visit_pages(snapshots: DataFrame) -> DataFrame:
    """Select the snapshots that belong to a visit and canonicalize their `product_url`."""
    return snapshots.filter(_IS_VISIT_PAGE_SQL).withColumn(
        "product_url", canonical_url("product_url")
    )


def with_failure_flags(pages: DataFrame, shop: ShopConfig = DEFAULT_SHOP) -> DataFrame:
    """Flag pages that are bot challenges (`challenged`) or failed to load (`no_html`)."""
    return pages.withColumns(
        {
            "challenged": find_challenge_marker(shop).isNotNull(),
            "no_html": F.isnull("html"),
        }
    )


def compute_visit_status(pages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each visit's status and any `extra_aggs` from the output of `with_failure_flags`.

    A visit is `blocked` if any page is a bot challenge, `incomplete` if a page failed to load or either
    page kind is missing, and `ok` otherwise.
    """
    return pages.groupBy(*VISIT_KEY).agg(
        F.expr(f"{_STATUS_SQL} AS status"), *extra_aggs
    )


def get_latest_visits(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the latest visit for each canonical `product_url` in `urls`."""
    latest = pages.groupBy("product_url").agg(F.max("fetched_at").alias("fetched_at"))
    return latest.join(urls.select("product_url").distinct(), "product_url")


def truncate_review_pages(
    review_pages: DataFrame, *extra_cols: str, max_pages: int = MAX_REVIEW_PAGES
) -> DataFrame:
    """Truncate each visit's review pages at the first duplicate URL or `max_pages`, and number them as `seq`.

    The page limit is applied first, so duplicate detection runs on a bounded number of rows.
    """
    columns = ["snapshot_id", *VISIT_KEY, "page_url", "page_no", *extra_cols]
    first_pages = top_per_group(
        review_pages.select(columns).distinct(), VISIT_KEY, PAGE_ORDER, max_pages, "seq"
    )
    url_occurrence = F.row_number().over(
        Window.partitionBy(*VISIT_KEY, "page_url").orderBy("seq")
    )
    first_duplicate_seq = F.min(F.expr("if(sighting > 1, seq, NULL)")).over(
        Window.partitionBy(*VISIT_KEY)
    )
    annotated = first_pages.withColumn("sighting", url_occurrence).withColumn(
        "first_repeat", first_duplicate_seq
    )
    return annotated.filter("first_repeat IS NULL OR seq < first_repeat").select(
        *columns, "seq"
    )


def quarantine_challenges(
    warehouse: Warehouse, shop: ShopConfig = DEFAULT_SHOP
) -> DataFrame:
    """Write bot challenge pages and the other pages of their visits to a quarantine table with a `marker` column."""

    def with_group_key(pages: DataFrame) -> DataFrame:
        # Pages outside a visit are keyed by snapshot ID. IDs cannot collide with URLs, which end in a slash.
        visit_url = F.when(F.expr(_IS_VISIT_PAGE_SQL), canonical_url("product_url"))
        return pages.withColumn(
            "unit", F.coalesce(visit_url, F.expr("string(snapshot_id)"))
        )

    snapshots = warehouse.read(SNAPSHOTS)
    group_keys = ["unit", "fetched_at"]
    grouped = with_failure_flags(
        with_group_key(ensure_parallelism(snapshots)), shop
    ).groupBy(*group_keys)
    is_blocked = F.col("challenges") > 0
    blocked_groups = materialize(
        grouped.agg(F.count_if("challenged").alias("challenges")).filter(is_blocked)
    )
    # Repeating the filter lets Spark prune pages with a runtime Bloom filter if it cannot broadcast.
    blocked_pages = with_group_key(snapshots).join(
        blocked_groups.filter(is_blocked), group_keys, "left_semi"
    )
    pages = blocked_pages.select(snapshots.columns).dropDuplicates(["snapshot_id"])
    return warehouse.replace(
        CHALLENGED_PAGES, pages.withColumn("marker", find_challenge_marker(shop))
    )
