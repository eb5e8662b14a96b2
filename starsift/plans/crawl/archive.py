"""The long-term archive of captured pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import utc_date
from starsift.sources.files import Location
from starsift.sources.partitions import by_day
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse
from starsift.tables import SNAPSHOTS, Table

SNAPSHOT_ARCHIVE = Table("snapshot_archive", f"{SNAPSHOTS.schema}, fetch_day DATE")
REJECTED_SNAPSHOTS = Table(
    "rejected_snapshots",
    f"{SNAPSHOTS.schema}, reason STRING",
    key=("snapshot_id",),
    partitioning=by_day("fetched_at"),
)

_PARTITION_COLUMNS = ["kind", "fetch_day"]

_REJECT_REASON_SQL = """CASE
    WHEN kind NOT IN ('category', 'product', 'reviews') THEN 'unknown_kind'
    WHEN html IS NULL OR html = '' THEN 'no_html'
    WHEN kind != 'category' AND product_url IS NULL THEN 'no_product_url' END"""


def read_archive(warehouse: Warehouse) -> DataFrame:
    """Read the archived pages from a plain Parquet folder partitioned by `kind` and `fetch_day`."""
    archive_path = warehouse.folder(SNAPSHOT_ARCHIVE)
    return warehouse.spark.read.schema(SNAPSHOT_ARCHIVE.schema).parquet(archive_path)


def archive_snapshots(warehouse: Warehouse) -> DataFrame:
    """Archive the valid delivered pages, quarantine the rest, and return counts by day and kind.

    Only pages missing from their day's partition are appended. Repeated or resumed loads are therefore
    idempotent, and late-arriving pages do not overwrite existing data.
    """
    pages = warehouse.read(SNAPSHOTS).withColumns(
        {"fetch_day": utc_date("fetched_at"), "reason": F.expr(_REJECT_REASON_SQL)}
    )
    report = materialize(_build_delivery_report(pages))
    warehouse.append(
        REJECTED_SNAPSHOTS,
        pages.filter("reason IS NOT NULL").drop("fetch_day").distinct(),
    )

    archive_path = warehouse.folder(SNAPSHOT_ARCHIVE)
    valid_pages = (
        pages.filter("reason IS NULL").drop("reason").dropDuplicates(["snapshot_id"])
    )
    fetch_days = [
        row.fetch_day for row in report.select("fetch_day").distinct().collect()
    ]
    if Location(warehouse.spark, archive_path).exists():
        archived_pages = read_archive(warehouse).filter(
            F.col("fetch_day").isin(fetch_days)
        )
        valid_pages = valid_pages.join(archived_pages, "snapshot_id", "left_anti")
    if len(fetch_days) > 1:
        # Rebalance to avoid one small file per task in every partition. Large partitions are still split.
        valid_pages = valid_pages.hint("rebalance", *_PARTITION_COLUMNS)
    valid_pages.write.mode("append").partitionBy(*_PARTITION_COLUMNS).parquet(
        archive_path
    )
    return report


def _build_delivery_report(pages: DataFrame) -> DataFrame:
    page_sizes = pages.selectExpr(
        *_PARTITION_COLUMNS,
        "snapshot_id",
        "if(reason IS NULL, length(html), NULL) AS chars",
    )
    snapshot_counts = page_sizes.groupBy(page_sizes.columns).agg(
        F.expr("count(*) AS copies")
    )
    return snapshot_counts.groupBy("fetch_day", "kind").agg(
        F.expr("sum(copies) AS delivered"),
        F.expr("sum(copies - 1) AS repeats"),
        F.expr("count_if(chars IS NULL) AS rejected"),
        F.expr("count(chars) AS archived"),
        F.expr("coalesce(sum(chars), 0) AS html_chars"),
    )
