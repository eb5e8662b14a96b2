"""Streaming tests for late data, duplicates and failure recovery. Each delivery is one micro-batch."""

import os
from datetime import timedelta
from itertools import count

import pytest

from starsift.plans.ingest.held import release_reviews
from starsift.plans.ingest.reviews import UNKNOWN_PRODUCT_REVIEWS
from starsift.plans.scores.scoring import SKU_SCORES
from starsift.streaming import feeds, monitors, pending, runner, scores, store
from starsift.tables import PRODUCTS, REVIEWS, SNAPSHOTS
from tests.support.compare import values
from tests.support.failures import stopped_while_writing
from tests.support.rows import (
    DAY,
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
    write_table,
)


@pytest.fixture
def deliver(tmp_path):
    """Write rows to the inbox and run a stream to completion, optionally injecting a write failure first."""
    inbox, file_counter = tmp_path / "inbox", count()

    def write_and_process(start_stream, warehouse, failing_at=None, **tables):
        for name, rows in tables.items():
            file_index = next(file_counter)
            write_table(inbox / name / f"{file_index}.parquet", name, rows)
            # Set each file's modification time to 30 days before the previous file's.
            os.utime(
                inbox / name / f"{file_index}.parquet",
                (hour(-720 * file_index).timestamp(),) * 2,
            )
        if failing_at:
            with stopped_while_writing(failing_at):
                start_stream(warehouse, str(inbox)).awaitTermination()
        start_stream(warehouse, str(inbox)).awaitTermination()

    return write_and_process


def test_late_visit_adds_reviews_without_overwriting_product(warehouse_with, deliver):
    warehouse = warehouse_with()
    newer = visit(
        10, 1, 5, "Newer", review_html("both"), review_html("undated", written="")
    )
    older = visit(20, 1, 1, "Older", review_html("both"), review_html("only older"))

    deliver(store.follow_visits, warehouse, snapshots=newer, failing_at=REVIEWS)
    deliver(store.follow_visits, warehouse, snapshots=older + newer)

    ((product_id, title),) = values(warehouse.read(PRODUCTS), "id", "title")
    assert title == "Newer"
    assert values(warehouse.read(REVIEWS), "product_id", "text") == [
        (product_id, "both"),
        (product_id, "only older"),
        (product_id, "undated"),
    ]


def test_product_upsert_preserves_id_and_keeps_latest_record(warehouse_with, deliver):
    warehouse = warehouse_with(products=[product(1, updated_at=hour(99))])
    first_batch = [
        feed_product(5, 1, at=2, title="beats the stored row"),
        feed_product(6, 2, at=2, title="old"),
    ]
    second_batch = [
        feed_product(4, 1, at=2, title="tie"),
        feed_product(9, 1, at=1),
        feed_product(7, 2, at=2),
    ]

    deliver(store.follow_product_feed, warehouse, product_feed=first_batch)
    original_ids = values(warehouse.read(PRODUCTS), "url", "id")
    deliver(
        store.follow_product_feed,
        warehouse,
        product_feed=second_batch,
        failing_at=PRODUCTS,
    )

    assert values(warehouse.read(PRODUCTS), "url", "title") == [
        (url(1), "beats the stored row"),
        (url(2), None),
    ]
    assert values(warehouse.read(PRODUCTS), "url", "id") == original_ids


def test_redelivered_reviews_are_deduplicated(warehouse_with, deliver):
    warehouse = warehouse_with(products=[product(1)])
    feed = [
        feed_review(1, text="dated"),
        feed_review(2, text="unrated", rating=None),
        feed_review(3, number=2),
    ]

    deliver(
        store.follow_review_feed,
        warehouse,
        review_feed=feed,
        failing_at=UNKNOWN_PRODUCT_REVIEWS,
    )
    deliver(
        store.follow_review_feed,
        warehouse,
        review_feed=[*feed, feed_review(4, at=-9999, text="dated")],
    )

    assert values(warehouse.read(REVIEWS), "text") == ["dated", "unrated"]
    assert values(warehouse.read(UNKNOWN_PRODUCT_REVIEWS), "feed_id") == [3]


def test_reviews_stay_pending_until_product_arrives(warehouse_with, deliver):
    warehouse = warehouse_with(products=[product(1)])
    feed = [feed_review(number, number) for number in (1, 2, 3, 4)]

    def get_link_statuses():
        return values(
            pending.read_review_link_status(warehouse),
            "feed_id",
            "state",
            "product_seen_at",
        )

    deliver(
        pending.follow_pending_reviews,
        warehouse,
        review_feed=feed[:3],
        product_feed=[feed_product(1, 4, 7)],
    )
    assert get_link_statuses() == [(2, "waiting", None), (3, "waiting", None)]

    second_batch = {
        "review_feed": feed,
        "product_feed": [feed_product(2, 2, 5), feed_product(3, 4, 6)],
    }
    deliver(
        pending.follow_pending_reviews,
        warehouse,
        failing_at=pending.WAITING_REVIEWS,
        **second_batch,
    )
    assert get_link_statuses() == [
        (2, "linked", hour(5)),
        (3, "waiting", None),
        (4, "linked", hour(6)),
    ]

    deliver(
        pending.follow_pending_reviews,
        warehouse,
        product_feed=[feed_product(4, 2, 5), feed_product(5, 4, 9)],
    )
    assert values(warehouse.read(pending.PRODUCT_SIGHTINGS), "product_seen_at") == [
        hour(5),
        hour(6),
        hour(7),
    ]

    deliver(store.follow_product_feed, warehouse)
    release_reviews(warehouse)
    assert values(warehouse.read(REVIEWS), "text") == ["feed 2", "feed 4"]


@pytest.mark.parametrize("batches", [1, 3])
def test_pending_reviews_are_deduplicated_across_batches_and_compaction(
    warehouse_with, deliver, monkeypatch, batches
):
    monkeypatch.setattr("starsift.sources.warehouse.MAX_PENDING_CHANGES", 2)
    warehouse = warehouse_with()
    feed = [feed_review(i // 2, i // 2 % 2, at=24 * (i // 4)) for i in range(12)]
    for start in range(0, len(feed), len(feed) // batches):
        review_rows = feed[: start + len(feed) // batches]
        product_rows = [feed_product(1, 1)] * 2 if len(review_rows) > 4 else []
        deliver(
            pending.follow_pending_reviews,
            warehouse,
            review_feed=review_rows,
            product_feed=product_rows,
        )
    assert values(
        pending.read_review_link_status(warehouse), "feed_id", "state"
    ) == list(enumerate(["waiting", "linked"] * 3))


@pytest.mark.parametrize(
    "follow, arrivals",
    [
        (store.follow_product_feed, {"product_feed": [feed_product(1, 1)]}),
        (
            store.follow_visits,
            {"snapshots": visit(10, 1, 1, "Crawled", review_html("feed 1"))},
        ),
    ],
)
def test_product_ingestion_releases_held_reviews(
    warehouse_with, deliver, follow, arrivals
):
    warehouse = warehouse_with()
    early_reviews = [
        feed_review(1),
        feed_review(2, rating=None),
        feed_review(3, number=2),
    ]
    deliver(store.follow_review_feed, warehouse, review_feed=early_reviews)
    deliver(follow, warehouse, failing_at=UNKNOWN_PRODUCT_REVIEWS, **arrivals)
    assert values(warehouse.read(REVIEWS), "text") == ["feed 1", "feed 2"]
    assert values(warehouse.read(UNKNOWN_PRODUCT_REVIEWS), "feed_id") == [3]


def test_replayed_review_batch_is_counted_once(warehouse_with, deliver):
    warehouse = warehouse_with(
        categories=[], products=[product(1), product(2)], **WORD_MODEL
    )

    deliver(scores.follow_scores, warehouse, reviews=[review(1, rating=5)])
    assert values(warehouse.read(SKU_SCORES), "sku", "rating_smoothed") == [("S1", 5)]

    deliver(
        scores.follow_scores,
        warehouse,
        reviews=[review(2, product_id=2, rating=1)],
        failing_at=SKU_SCORES,
    )
    assert values(
        warehouse.read(SKU_SCORES), "sku", "reviews_count", "rating_smoothed"
    ) == [
        ("S1", 1, pytest.approx(65 / 21)),
        ("S2", 1, pytest.approx(61 / 21)),
    ]


def test_scores_reflect_early_reviews_and_sku_changes(warehouse_with, deliver):
    initial_tables = {
        "products": [product(1), product(3)],
        "reviews": [review(-1, text="bad"), review(7, product_id=3)],
    }
    warehouse = warehouse_with(categories=[], **initial_tables, **WORD_MODEL)
    early_reviews = [
        feed_review(1, 2, at=9, text="same", pros="first"),
        feed_review(2, 2, at=1, text="same", pros="second"),
    ]
    early_reviews += [feed_review(3, 2, date_text=None), feed_review(4, 1)]

    def get_review_counts():
        return values(warehouse.read(SKU_SCORES), "sku", "reviews_count", "new_reviews")

    deliver(
        feeds.follow_feeds,
        warehouse,
        review_feed=early_reviews,
        product_feed=[],
        failing_at=SKU_SCORES,
    )
    assert get_review_counts() == [("S1", 2, 1), ("S3", 1, 0)]

    product_updates = [
        feed_product(1, 1, sku="moved"),
        feed_product(2, 2, sku="moved"),
        feed_product(3, 3, sku=" "),
    ]
    deliver(
        feeds.follow_feeds,
        warehouse,
        review_feed=early_reviews,
        product_feed=product_updates,
        failing_at=feeds.FEED_COUNTS,
    )
    assert get_review_counts() == [("moved", 4, 3)]
    assert values(warehouse.read(REVIEWS).filter("text = 'same'"), "pros") == ["first"]
    batch_dfs = map(
        warehouse.spark.read.parquet, warehouse.current_folders(feeds.FEED_COUNTS)
    )
    assert [sum(values(batch_df, "reviews_count")) for batch_df in batch_dfs] == [3, 2]


def test_new_category_tie_is_broken_by_url_not_arrival_order(warehouse_with, deliver):
    warehouse = warehouse_with(**WORD_MODEL)
    for number, category in ((1, "z"), (2, "a")):
        record = feed_product(number, number, sku="shared", category_url=category)
        deliver(
            feeds.follow_feeds,
            warehouse,
            product_feed=[record],
            review_feed=[feed_review(number, number)],
        )

    category_ids = dict(values(warehouse.read(PRODUCTS), "url", "category_id"))
    assert category_ids[url(1)] < category_ids[url(2)]
    assert values(warehouse.read(SKU_SCORES), "reviews_count", "category_id") == [
        (2, category_ids[url(2)])
    ]


@pytest.mark.parametrize("bound", ["MAX_BATCH_BYTES", "MAX_BATCH_FILES"])
def test_backlog_is_split_at_delivery_boundaries(
    warehouse_with, like_a_cluster, tmp_path, monkeypatch, bound
):
    inbox, ids_by_batch = tmp_path / "in box", {}
    for snapshot_id, name in enumerate(
        ["c/1", "b [1] 100%", "a", "c/deep/2", "c/3", "d"]
    ):
        path = inbox / "snapshots" / f"{name}.parquet"
        write_table(path, "snapshots", [snapshot(snapshot_id, "product", "")] * 2)
        os.utime(path, (hour(snapshot_id).timestamp(),) * 2)
    monkeypatch.setattr(
        runner, bound, 2.5 * path.stat().st_size if bound == "MAX_BATCH_BYTES" else 2
    )

    def record_batch_ids(batch, batch_df):
        ids_by_batch[batch.label] = values(batch_df.distinct(), "snapshot_id")

    runner.start_delivery_stream(
        warehouse_with(), "visits", SNAPSHOTS, str(inbox), record_batch_ids
    ).awaitTermination()
    assert list(ids_by_batch.values()) == [[0, 3, 4], [1, 2], [5]]


def test_each_new_url_is_queued_once(warehouse_with, deliver):
    def make_listing(snapshot_id, at, *product_numbers):
        return snapshot(
            snapshot_id,
            "category",
            "".join(f'<a href="{url(number)}">' for number in product_numbers),
            at=at,
        )

    warehouse = warehouse_with(products=[product(1)])
    first_listing = make_listing(1, 5, 1, 2, 2)

    deliver(
        monitors.follow_listings,
        warehouse,
        snapshots=[first_listing],
        failing_at=monitors.URL_QUEUE,
    )
    deliver(
        monitors.follow_listings,
        warehouse,
        snapshots=[first_listing, make_listing(2, 1, 2, 3)],
    )

    assert values(warehouse.read(monitors.URL_QUEUE), "product_url") == [url(2), url(3)]
    assert values(
        warehouse.read(monitors.URL_SIGHTINGS), "product_url", "first_seen", "sightings"
    ) == [
        (url(2), hour(1), 2),
        (url(3), hour(1), 1),
    ]


def test_listing_stream_state_excludes_existing_products(warehouse_with, tmp_path):
    warehouse = warehouse_with(products=[product(number) for number in range(50)])
    links = "".join(f'<a href="{url(number)}">' for number in range(51))
    write_table(
        tmp_path / "inbox" / "snapshots" / "1.parquet",
        "snapshots",
        [snapshot(1, "category", links)],
    )

    query = monitors.follow_listings(warehouse, str(tmp_path / "inbox"))
    query.awaitTermination()

    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1]
    assert values(warehouse.read(monitors.URL_SIGHTINGS), "product_url") == [url(50)]


def test_late_pages_are_counted_in_their_event_time_window(
    warehouse_with, deliver, monkeypatch
):
    warehouse = warehouse_with()
    first_batch = [
        snapshot(1, "product", "CF-RAY", at=1),
        snapshot(2, "product", "fine", at=500),
    ]
    original_append = type(warehouse).append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("stopped after the last write")

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="after the last write"
    ):
        patched.setattr(type(warehouse), "append", append_then_fail)
        deliver(monitors.follow_challenge_rate, warehouse, snapshots=first_batch)
    deliver(
        monitors.follow_challenge_rate,
        warehouse,
        snapshots=[*first_batch, snapshot(3, "product", "", at=1.99)],
    )

    rates_df = warehouse.read(monitors.CHALLENGE_RATES)
    assert values(
        rates_df, "hour_start", "pages", "challenged", "empty_pages", "challenge_share"
    ) == [
        (hour(1), 2, 1, 1, 0.5),
        (hour(500), 1, 0, 0, 0),
    ]


def test_late_reviews_trigger_and_retract_alerts(warehouse_with, deliver):
    warehouse = warehouse_with()

    def get_alert_day_offsets():
        return [
            (start - DAY).days
            for start in values(
                warehouse.read(monitors.LOW_STAR_ALERTS), "window_start"
            )
        ]

    deliver(
        monitors.follow_low_ratings,
        warehouse,
        reviews=[review(review_id, rating=1) for review_id in range(4)],
    )
    assert get_alert_day_offsets() == []
    fifth_low_review = [review(4, rating=2)]
    deliver(
        monitors.follow_low_ratings,
        warehouse,
        reviews=fifth_low_review,
        failing_at=monitors.LOW_STAR_ALERTS,
    )
    assert get_alert_day_offsets() == list(range(-6, 1))
    positive_reviews = [
        review(review_id, review_date=DAY - timedelta(days=2))
        for review_id in range(10, 16)
    ]
    deliver(monitors.follow_low_ratings, warehouse, reviews=positive_reviews)
    assert get_alert_day_offsets() == [-1, 0]
