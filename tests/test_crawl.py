import json
from pathlib import Path

from pyspark.sql import functions as F

from starsift.plans.crawl import archive, discovery, manifests, queries, recrawl, visits
from starsift.shop import ShopConfig
from starsift.sources.manifests import read_manifests, write_manifests
from starsift.tables import URL_MANIFESTS
from tests.support import brute_force
from tests.support.compare import assert_same_rows, group_rows, values
from tests.support.rows import hour, product, snapshot, url, visit


def read_manifest_files(manifest_dir):
    files = sorted(Path(manifest_dir).rglob("part-*"))
    return [json.loads(file.read_text(encoding="utf-8")) for file in files]


def _review_visits(data):
    pages = [
        row
        for row in data.expected("marked_pages")
        if row["kind"] == "reviews" and row["url"]
    ]
    return group_rows(
        sorted(pages, key=lambda row: (row["page_no"], row["snapshot_id"])),
        "url",
        "fetched_at",
    )


def test_discovered_urls(spark, data):
    expected = []
    for listing_url, pages in group_rows(
        brute_force.pages(data, "category"), "page_url"
    ).items():
        links = sorted(
            set().union(
                *(brute_force.extract_product_links(page["html"]) for page in pages)
            )
        )
        expected += [
            {"listing_url": listing_url, "idx": idx, "product_url": link}
            for idx, link in enumerate(links)
        ]
    assert_same_rows(queries.discover_product_urls(spark, data.path), expected)


def test_discovery_overwrites_existing_manifests(warehouse_with):
    def run_discovery(html):
        warehouse = warehouse_with(snapshots=[snapshot(1, "category", html)])
        discovery.discover_products(
            warehouse, ShopConfig(origin="https://other.example")
        )
        (manifest_dir,) = warehouse.current_folders(discovery.LISTING_MANIFESTS)
        return read_manifest_files(manifest_dir)

    assert run_discovery('<a href="/я/p2/"><a href="/b/p1/?x"><a href="/b/p1/">') == [
        ["https://other.example/b/p1/", "https://other.example/я/p2/"]
    ]
    assert run_discovery('<a href="/c/p3/">') == [["https://other.example/c/p3/"]]


def test_manifest_split_across_files_round_trips(spark, tmp_path):
    urls = [f'{url(number)}"я' for number in range(25)]
    entries_df = spark.createDataFrame(
        list(enumerate(urls)), "idx BIGINT, product_url STRING"
    )
    manifest_dir = str(tmp_path / "manifests")

    write_manifests(entries_df, F.lit("x" * 500), manifest_dir, urls_per_file=2)

    assert sum(read_manifest_files(manifest_dir), []) == urls
    reloaded_df = manifests.explode_entries(
        manifests.parse_manifests(read_manifests(spark, manifest_dir))
    )
    assert values(reloaded_df, "product_url") == sorted(urls)


def test_invalid_manifests_are_quarantined(warehouse_with):
    # The truncated and malformed bodies are synthetic test data.
    bodies = ['["a", 1]', "[]", None, '["cut', "{}"]
    warehouse = warehouse_with(
        url_manifests=[{"manifest_id": id, "body": b} for id, b in enumerate(bodies)]
    )
    entries_df = manifests.load_entries(warehouse, warehouse.read(URL_MANIFESTS))
    assert values(entries_df, "manifest_id", "idx", "product_url") == [
        (0, 0, "a"),
        (0, 1, None),
    ]
    assert values(
        warehouse.read(manifests.UNREADABLE_MANIFESTS), "manifest_id", "reason", "body"
    ) == [
        (2, "missing_body", None),
        (3, "malformed_json", '["cut'),
        (4, "not_an_array", "{}"),
    ]


def test_reloading_a_day_adds_no_duplicates_and_preserves_other_partitions(
    warehouse_with,
):
    first_day = [
        snapshot(1, "product", "<p>a"),
        snapshot(2, "video", "b"),
        snapshot(3, "reviews", ""),
    ]
    second_day = [
        snapshot(4, "category", "c", at=24),
        snapshot(5, "reviews", "d", at=24, product_url=None),
    ]
    warehouse = warehouse_with(snapshots=first_day * 2 + second_day)
    archive.archive_snapshots(warehouse)
    second_day_partition = Path(
        warehouse.folder(archive.SNAPSHOT_ARCHIVE),
        "kind=category",
        "fetch_day=2025-06-02",
    )
    files_before = set(second_day_partition.iterdir())

    archive.archive_snapshots(
        warehouse_with(snapshots=[*first_day, snapshot(6, "product", "late", at=23)])
    )

    assert values(archive.read_archive(warehouse), "snapshot_id", "html") == [
        (1, "<p>a"),
        (4, "c"),
        (6, "late"),
    ]
    assert set(second_day_partition.iterdir()) == files_before
    assert values(
        warehouse.read(archive.REJECTED_SNAPSHOTS), "snapshot_id", "reason"
    ) == [
        (2, "unknown_kind"),
        (3, "no_html"),
        (5, "no_product_url"),
    ]


def test_bot_challenge_quarantines_only_the_affected_visit(warehouse_with):
    # The bot challenge pages are synthetic test data.
    warehouse = warehouse_with(
        snapshots=[
            snapshot(1, "product", "fine", product_url=url(1) + "?ref=a"),
            snapshot(2, "reviews", "CF-RAY, Just a Moment"),
            snapshot(3, "reviews", "a later visit", at=1),
            snapshot(4, "category", "same address and time, but no part of the visit"),
            snapshot(5, "category", "cf-chl-box", product_url=None),
            snapshot(6, "category", "fine", product_url=None),
        ]
    )
    assert values(
        visits.quarantine_challenges(warehouse), "snapshot_id", "html", "marker"
    ) == [
        (1, "fine", None),
        (2, "CF-RAY, Just a Moment", "just a moment"),
        (5, "cf-chl-box", "cf-chl-"),
    ]


def test_recrawl_reasons_and_manifest(warehouse_with):
    warehouse = warehouse_with(
        products=[
            product(1),
            product(2),
            product(3),
            product(9, url="https://shop.example/no-number/"),
        ],
        url_manifests=[
            {"manifest_id": 1, "body": json.dumps([url(4) + "?a", url(4), None])}
        ],
        snapshots=[
            *visit(10, 1, 0, "exactly a week old"),
            *visit(20, 2, -0.001, "just over a week old"),
            *visit(30, 3, 100, "fine at first"),
            snapshot(40, "product", "no review page", number=3, at=168),
        ],
    )
    assert values(
        recrawl.plan_recrawl(warehouse), "idx", "product_url", "reason", "last_ok_at"
    ) == [
        (0, url(2), "stale", hour(-0.001)),
        (1, url(3), "failed", hour(100)),
        (2, url(4), "not_captured", None),
    ]
    assert read_manifest_files(
        *warehouse.current_folders(recrawl.RECRAWL_MANIFEST)
    ) == [[url(2), url(3), url(4)]]
