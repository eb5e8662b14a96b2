import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starsift.plans.ingest import (
    held,
    manifest_runs,
    products,
    queries,
    reviews,
    visits,
)
from starsift.plans.scores import scoring
from starsift.plans.scores.queries import pages_to_scores
from starsift.streaming.queries import stream_ingest
from starsift.tables import (
    CATEGORIES,
    PRODUCTS,
    REVIEW_FEED,
    REVIEWS,
    SNAPSHOTS,
    URL_MANIFESTS,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows, group_rows, collect_rows, values
from tests.support.datasets import Dataset
from tests.support.failures import stopped_while_writing
from tests.support.rows import (
    WORD_MODEL,
    feed_product,
    feed_review,
    hour,
    product,
    review,
    review_html,
    snapshot,
    url,
    visit,
    write_tables,
)

STORE_TABLES = (CATEGORIES, PRODUCTS, REVIEWS)


@pytest.fixture(scope="module")
def ingest(data):
    return brute_force.ReferenceIngest(data)


@pytest.fixture(scope="module")
def catalogue(data, ingest):
    """Return the expected products after the sequential reference ingest, keyed by URL."""
    category_urls = {row["id"]: row["url"] for row in data["categories"]}
    merged = {
        row["url"]: row
        | {
            "stored_id": row["id"],
            "action": "kept",
            "category_url": category_urls.get(row["category_id"]),
        }
        for row in data["products"]
    }
    for product_url, record in ingest.products.items():
        stored_id = merged.get(product_url, {}).get("id")
        merged[product_url] = record | {
            "stored_id": stored_id,
            "action": "updated" if stored_id else "inserted",
        }
    return merged


@pytest.fixture(scope="module")
def entry_outcomes(data, ingest):
    latest_visits = {row["product_url"]: row for row in ingest.visits}
    outcomes = []
    for entry in data.expected("manifest_entries"):
        product_url = entry["product_url"]
        matched_visit = (
            {"status": "bad_entry"}
            if product_url is None
            else latest_visits.get(brute_force.canonicalize_url(product_url), {})
        )
        details = {
            name: matched_visit.get(name)
            for name in ("fetched_at", "review_count", "attempted_insert")
        }
        outcomes.append(
            entry | details | {"status": matched_visit.get("status", "not_captured")}
        )
    return outcomes


def assert_matches(actual_df, expected):
    assert_same_rows(
        actual_df, [{name: row[name] for name in actual_df.columns} for row in expected]
    )


def assert_valid_ids(report_df):
    rows = collect_rows(report_df)
    assert len({row["id"] for row in rows} - {None}) == len(rows)
    assert all(row["stored_id"] in (None, row["id"]) for row in rows)


def read_store(warehouse):
    return [
        sorted(collect_rows(warehouse.read(table)), key=lambda row: row["id"])
        for table in STORE_TABLES
    ]


def test_visit_report(spark, data, ingest):
    assert_same_rows(queries.ingest_visits(spark, data.path), ingest.visits)


def test_ingested_products(spark, data, catalogue):
    actual_df = queries.ingest_product_table(spark, data.path)
    assert_valid_ids(actual_df)
    assert_matches(actual_df.drop("id"), catalogue.values())


def test_ingested_reviews(spark, data, ingest):
    assert_same_rows(queries.ingest_review_table(spark, data.path), ingest.reviews)


def test_streaming_ingest_matches_sequential_ingest(spark, data, ingest, catalogue):
    added_counts = Counter(row["product_url"] for row in ingest.reviews)
    stored_counts = Counter(row["product_id"] for row in data["reviews"])
    expected = [
        row
        | {
            "reviews_added": added_counts[product_url],
            "reviews_total": added_counts[product_url]
            + stored_counts[row["stored_id"]],
        }
        for product_url, row in catalogue.items()
    ]
    assert_matches(stream_ingest(spark, data.path), expected)


def test_scores_from_pages(spark, data, ingest, catalogue, tmp_path):
    existing_urls = {row["url"] for row in data["categories"]}
    new_urls = sorted(
        {row["category_url"] for row in ingest.products.values()} - existing_urls
    )
    names = {"about:unknown": "Unknown"}
    new_categories = [
        {"id": id, "url": new_url, "name": names.get(new_url)}
        for id, new_url in enumerate(new_urls, 2**60)
    ]
    all_categories = data["categories"] + new_categories
    category_ids = {row["url"]: row["id"] for row in all_categories}
    product_ids = {
        product_url: row["stored_id"] or new_id
        for new_id, (product_url, row) in enumerate(catalogue.items(), 2**60)
    }
    added_reviews = dict(enumerate(ingest.reviews, 2**60))
    write_tables(
        tmp_path,
        categories=all_categories,
        products=[
            {"category_id": category_ids.get(row["category_url"])}
            | row
            | {"id": product_ids[product_url]}
            for product_url, row in catalogue.items()
        ],
        reviews=data["reviews"]
        + [
            row | {"id": id, "product_id": product_ids[row["product_url"]]}
            for id, row in added_reviews.items()
        ],
        model_classes=data["model_classes"],
        model_weights=data["model_weights"],
    )
    updated_data = Dataset(tmp_path)
    new_review_counts = Counter(
        row["sku"]
        for row in updated_data.expected("export_raw_reviews")
        if row["review_id"] in added_reviews
    )
    expected = [
        row | {"new_reviews": new_review_counts[row["sku"]]}
        for row in updated_data.expected("final_scores")
    ]
    assert_matches(pages_to_scores(spark, data.path), expected)


def test_manifest_range(spark, data, entry_outcomes):
    expected = [entry for entry in entry_outcomes if 1 <= entry["idx"] < 20]
    assert_same_rows(queries.run_manifest_range(spark, data.path), expected)


def test_manifest_outcomes(spark, data, entry_outcomes):
    def is_json_array(body):
        try:
            return isinstance(json.loads(body or ""), list)
        except ValueError:
            return False

    entries_by_manifest = group_rows(entry_outcomes, "manifest_id")
    expected = []
    for manifest in data["url_manifests"]:
        entries = entries_by_manifest[manifest["manifest_id"]]
        status_counts = Counter(entry["status"] for entry in entries)
        expected.append(
            {
                "manifest_id": manifest["manifest_id"],
                "readable": is_json_array(manifest["body"]),
            }
            | {
                name: status_counts[name]
                for name in ("ok", "blocked", "incomplete", "not_captured", "bad_entry")
            }
            | {"entries": len(entries), "fail": len(entries) - status_counts["ok"]}
            | {"review_count": sum(entry["review_count"] or 0 for entry in entries)}
        )
    assert_same_rows(queries.manifest_outcomes(spark, data.path), expected)


@pytest.mark.parametrize(
    "query, result",
    [(queries.product_upsert, "merged_products")],
)
def test_feed_merges(spark, data, query, result):
    actual_df = query(spark, data.path)
    assert_valid_ids(actual_df)
    assert_same_rows(actual_df.drop("id"), data.expected(result))


@pytest.fixture
def small_shop(warehouse_with):
    """Build a warehouse where product 2 and review 2 have dangling foreign keys just above the highest ID in use."""
    undated_review = review_html("undated", written="")
    return warehouse_with(
        categories=[{"id": 1, "name": "Kettles", "url": "kettles"}],
        products=[
            product(1, brand="Old", updated_at=hour(99)),
            product(2, category_id=3),
        ],
        reviews=[review(1, text="stored"), review(2, product_id=3)],
        url_manifests=[
            {
                "manifest_id": 1,
                "body": json.dumps([url(1), url(7) + "?a", url(7), 5, url(9)]),
            }
        ],
        snapshots=[
            *visit(
                10,
                1,
                1,
                "First",
                review_html("stored"),
                review_html("new"),
                undated_review,
            ),
            *visit(20, 1, 2, "Second", review_html("new"), undated_review) * 2,
            *visit(30, 7, 1, "Fresh", review_html("new"), category_url="irons"),
            *visit(40, 8, 1, "Blocked", review_html("Just a moment")),
            snapshot(50, "product", "<h1>No reviews", number=1, at=3),
        ],
    )


def test_ingest_stores_successful_visits_idempotently(small_shop):
    visits.ingest_snapshots(small_shop, small_shop.read(SNAPSHOTS))
    written_categories, written_products, written_reviews = after_first_run = (
        read_store(small_shop)
    )

    category_urls = {row["id"]: row["url"] for row in written_categories}
    titles = {row["id"]: row["title"] for row in written_products}
    assert values(written_categories, "url", "name") == [
        ("about:unknown", "Unknown"),
        ("irons", None),
        ("kettles", "Kettles"),
    ]
    assert [
        (row["title"], category_urls.get(row["category_id"]), row["specs_json"])
        for row in written_products
    ] == [
        ("Second", "about:unknown", '{"SKU":"S1"}'),
        ("Item 2", None, None),
        ("Fresh", "irons", '{"SKU":"S7"}'),
    ]
    assert Counter(
        (titles.get(row["product_id"]), row["text"]) for row in written_reviews
    ) == {
        ("Second", "stored"): 1,
        ("Second", "new"): 1,
        ("Second", "undated"): 2,
        ("Fresh", "new"): 1,
        (None, "text 2"): 1,
    }
    assert len({row["id"] for row in written_reviews}) == 6

    visits.ingest_snapshots(small_shop, small_shop.read(SNAPSHOTS))

    assert read_store(small_shop) == after_first_run
    assert values(
        small_shop.read(visits.FAILED_VISIT_PAGES), "snapshot_id", "status"
    ) == [
        (40, "blocked"),
        (41, "blocked"),
        (50, "incomplete"),
    ]


def test_restarted_ingest_matches_uninterrupted_run(small_shop, tmp_path):
    baseline = replace(small_shop, output_dir=str(tmp_path / "undisturbed"))
    visits.ingest_snapshots(baseline, baseline.read(SNAPSHOTS))

    with stopped_while_writing(PRODUCTS):
        visits.ingest_snapshots(small_shop, small_shop.read(SNAPSHOTS))
    assert values(small_shop.read(PRODUCTS), "title") == ["Item 1", "Item 2"]
    with stopped_while_writing(REVIEWS):
        visits.ingest_snapshots(small_shop, small_shop.read(SNAPSHOTS))
    visits.ingest_snapshots(small_shop, small_shop.read(SNAPSHOTS))

    assert read_store(small_shop) == read_store(baseline)


def test_range_ingest_stores_only_visits_matched_to_its_entries(small_shop, caplog):
    caplog.set_level("INFO", "starsift")
    manifests_df = small_shop.read(URL_MANIFESTS)

    outcomes_df = manifest_runs.ingest_range(small_shop, manifests_df, 0, 99)

    assert values(outcomes_df, "idx", "status") == list(
        enumerate(["incomplete", "ok", "ok", "bad_entry", "not_captured"])
    )
    assert "2 ok, 3 failed" in caplog.text
    assert values(small_shop.read(PRODUCTS), "title") == ["Fresh", "Item 1", "Item 2"]
    assert values(small_shop.read(REVIEWS), "text") == ["new", "stored", "text 2"]
    with pytest.raises(ValueError, match="negative"):
        manifest_runs.ingest_range(small_shop, manifests_df, -1, 5)


def test_append_reports_outcomes_and_is_idempotent(warehouse_with):
    long_text = "😀" * 80
    warehouse = warehouse_with(
        products=[product(1), product(5, url=url(1))],
        reviews=[review(1, text=long_text + " first"), review(2, text=None)],
        review_feed=[
            feed_review(1, text=long_text + " edited"),
            feed_review(2, text="", pros="pros do not count"),
            feed_review(3, at=2, text="twice"),
            feed_review(4, at=1, text="twice"),
            *[feed_review(5, text="twice", rating=None)] * 2,
            feed_review(6, text="twice", rating=None),
            feed_review(7, text=long_text[:-1] + "!"),
            feed_review(8, number=2),
        ],
    )
    feed_df = warehouse.read(REVIEW_FEED)

    outcomes = group_rows(
        reviews.append_review_feed(warehouse, feed_df).outcomes(), "outcome"
    )
    after_first_run = values(warehouse.read(REVIEWS), "id", "product_id", "text")
    reviews.append_review_feed(warehouse, feed_df)
    reviews.append_review_feed(warehouse, feed_df.limit(0))

    assert {outcome: values(rows, "feed_id") for outcome, rows in outcomes.items()} == {
        "stored_duplicate": [1, 2],
        "batch_duplicate": [3],
        "inserted": [4, 5, 6, 7],
        "unknown_product": [8],
    }
    assert len({id for id, _, _ in after_first_run}) == 6
    assert (
        values(warehouse.read(REVIEWS), "id", "product_id", "text") == after_first_run
    )
    assert values(warehouse.read(reviews.UNKNOWN_PRODUCT_REVIEWS), "feed_id") == [8]


def test_compaction_maps_removed_ids_to_surviving_ids(warehouse_with):
    shared_fields = {"rating": None, "review_date": None}
    warehouse = warehouse_with(
        reviews=[
            review(1, text=None, **shared_fields),
            review(
                2, text="", created_at=hour(-99), author_name="kept", **shared_fields
            ),
            review(3, text="", created_at=hour(-99), **shared_fields),
            review(4, product_id=2, text="", **shared_fields),
        ]
    )
    deduplicated_df = reviews.compact_reviews(warehouse)
    assert values(deduplicated_df, "id", "copies", "author_name") == [
        (2, 3, "kept"),
        (4, 1, None),
    ]
    assert values(
        warehouse.read(reviews.REMOVED_REVIEWS), "removed_id", "surviving_id"
    ) == [(1, 2), (3, 2)]


def test_second_append_does_not_read_existing_review_text(warehouse_with):
    feed = [
        feed_review(1, text="new"),
        feed_review(2, text="stored"),
        feed_review(3, text="new"),
    ]
    warehouse = warehouse_with(
        products=[product(1)], reviews=[review(1, text="stored")], review_feed=feed
    )
    reviews.append_review_feed(
        warehouse, warehouse.read(REVIEW_FEED).filter("feed_id = 1")
    )
    # Corrupt the stored text column so that any attempt to read it again fails.
    reviews_path = Path(warehouse.input_dir, "reviews.parquet")
    text_chunk = (
        pq.read_metadata(reviews_path)
        .row_group(0)
        .column(pq.read_schema(reviews_path).names.index("text"))
    )
    with reviews_path.open("r+b") as parquet_file:
        parquet_file.seek(text_chunk.dictionary_page_offset)
        parquet_file.write(b"\xff" * text_chunk.total_compressed_size)

    second_append = reviews.append_review_feed(
        warehouse, warehouse.read(REVIEW_FEED).filter("feed_id > 1")
    )

    assert values(second_append.outcomes(), "outcome") == ["stored_duplicate"] * 2


def test_held_review_is_stored_and_scored_once_and_only_new_products_are_written(
    spark, warehouse_with
):
    early_reviews = [
        feed_review(1, 2, at=2, text="same"),
        feed_review(2, 2, at=1, text="same"),
    ]
    feed = [*early_reviews, *[feed_review(3, 2, date_text=None)] * 2, feed_review(4, 3)]
    warehouse = warehouse_with(
        products=[product(1)],
        review_feed=feed,
        product_feed=[feed_product(1, 2, sku="NEW")],
        **WORD_MODEL
    )
    reviews.append_review_feed(warehouse, warehouse.read(REVIEW_FEED))
    with stopped_while_writing(held.RELEASE_LOG):
        products.merge_product_feed(warehouse)
    assert values(spark.read.parquet(warehouse.folder(PRODUCTS)), "sku") == ["NEW"]

    with stopped_while_writing(reviews.UNKNOWN_PRODUCT_REVIEWS):
        held.release_reviews(warehouse)
    held.release_reviews(warehouse)
    held.release_reviews(warehouse)

    report = collect_rows(held.describe_held_reviews(warehouse))
    assert values(report, "feed_id", "outcome") == [
        (1, "duplicate"),
        (2, "inserted"),
        (3, "inserted"),
        (4, "waiting"),
    ]
    assert values(report, "review_id") == [
        None,
        None,
        *values(warehouse.read(REVIEWS), "id"),
    ]
    scores_df = scoring.build_score_table(
        scoring.build_scoring_features(scoring.aggregate_stored_reviews(warehouse))
    )
    assert values(scores_df, "sku", "reviews_count") == [("NEW", 2)]


def test_edit_detection_requires_matching_text_and_later_fetch(spark, warehouse_with):
    texts = ["edited", None, " ", "seen before", "spaced", "changed back"]
    stored_reviews = [
        review(id, text=text, pros="light") for id, text in enumerate(texts)
    ]
    feed = [
        feed_review(id, text=text, pros="light", cons="broke")
        for id, text in enumerate(texts)
    ]
    feed[3]["fetched_at"] = hour(-48)
    feed[4] |= {"pros": " light\n", "cons": ""}
    feed.append(feed_review(9, at=1, text="changed back", pros="light"))
    input_dir = warehouse_with(
        products=[product(1)], reviews=stored_reviews, review_feed=feed
    ).input_dir
    edits_df = queries.missed_review_edits(spark, input_dir)
    assert values(edits_df, "review_id", "latest_text") == [
        (0, "edited\nPros: light\nCons: broke")
    ]
