import re
from collections import Counter
from itertools import pairwise, product

import pytest

from starsift.plans.catalogue import queries
from tests.support import brute_force, rows
from tests.support.compare import assert_same_rows, group_rows, values
from tests.support.datasets import Dataset


def _group_ids(data, is_valid_code=bool):
    listings = data.expected("squashed_products")
    code_groups = [
        group
        for column in ("sku", "number")
        for code, group in group_rows(listings, column).items()
        if is_valid_code(code)
    ]
    edges = [(a["id"], b["id"]) for group in code_groups for a, b in pairwise(group)]
    return brute_force.smallest_connected(
        edges + [(row["id"], row["id"]) for row in listings]
    )


def test_identity_groups(spark, data):
    group_ids = _group_ids(data)
    group_sizes = Counter(group_ids.values())
    review_counts = Counter(group_ids.get(row["product_id"]) for row in data["reviews"])
    expected = [
        {
            "product_id": id,
            "group_id": group_id,
            "group_size": group_sizes[group_id],
            "group_reviews": review_counts[group_id],
        }
        for id, group_id in group_ids.items()
    ]
    assert_same_rows(queries.product_identity_groups(spark, data.path), expected)


def test_group_ratings_match_sku_ratings_keyed_by_group_id(spark, data, tmp_path):
    group_ids = _group_ids(data, lambda code: code not in ("", "-", "без коду"))
    rekeyed_products = [
        row | {"sku": str(group_ids[row["id"]])} for row in data["products"]
    ]
    rows.write_tables(
        tmp_path, products=rekeyed_products, reviews=data["reviews"], categories=[]
    )
    reviews_by_sku = group_rows(Dataset(tmp_path).expected("export_raw_reviews"), "sku")
    expected = [
        {
            "group_id": int(row["sku"]),
            "reviewed_listings": len(
                group_rows(reviews_by_sku[row["sku"]], "product_id")
            ),
        }
        | {
            column: row[column]
            for column in (
                "category_id",
                "reviews_count",
                "rating_raw",
                "rating_smoothed",
            )
        }
        for row in Dataset(tmp_path).expected("sku_smoothed_ratings")
    ]
    assert_same_rows(queries.identity_group_ratings(spark, data.path), expected)


def test_sku_never_matches_source_product_id(spark, warehouse_with):
    codes = [
        ("7", None),
        (None, "7"),
        (" ", ""),
        (" ", ""),
        ("a  b", "7"),
        ("a b", None),
        ("A B", None),
    ]
    products = [
        rows.product(id, sku=sku, source_product_id=source_id)
        for id, (sku, source_id) in enumerate(codes)
    ]
    actual_df = queries.product_identity_groups(
        spark, warehouse_with(products=products, reviews=[]).input_dir
    )
    assert values(actual_df, "product_id", "group_id") == list(
        enumerate([0, 1, 2, 3, 1, 1, 6])
    )


def test_group_ratings_ignore_placeholder_codes_and_merge_moved_listings(
    spark, warehouse_with
):
    codes = [
        ("-", "1"),
        ("-", "2"),
        ("без  коду", "3"),
        ("без коду", "0"),
        ("N/A", "0"),
        ("OLD", "9"),
        ("-", "9"),
    ]
    products = [
        rows.product(id, sku=sku, source_product_id=source_id)
        for id, (sku, source_id) in enumerate(codes)
    ]
    reviews = [
        rows.review(id, product_id=id, rating=rating)
        for id, rating in enumerate([1, 2, 3, 4, 5, 1, 2])
    ]
    actual_df = queries.identity_group_ratings(
        spark, warehouse_with(products=products, reviews=reviews).input_dir
    )
    assert values(actual_df, "group_id", "rating_raw") == list(
        enumerate([1, 2, 3, 4, 5, 1.5])
    )


def test_suggested_skus(spark, data):
    tokenized_products = [
        (
            row["id"],
            " ".join((row["sku"] or "").split()),
            set(re.findall(r"[^\W_]+", row["title"].lower())),
        )
        for row in data["products"]
        if row["title"] not in (None, "Unknown title")
    ]
    without_sku = [row for row in tokenized_products if not row[1]]
    with_sku = [row for row in tokenized_products if row[1]]
    expected = [
        {
            "product_id": id,
            "match_id": match_id,
            "sku": sku,
            "similarity": len(a & b) / len(a | b),
        }
        for (id, _, a), (match_id, sku, b) in product(without_sku, with_sku)
        if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert_same_rows(queries.match_missing_skus(spark, data.path), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_change_history_for_url_spanning_multiple_partitions(spark, warehouse_with):
    titles = [None, "", None, "a"]
    feed = [
        rows.feed_product(id, 1, at=id // 2, title=titles[id // 37 % 4])
        for id in range(500)
    ]
    input_dir = warehouse_with(
        product_feed=[*feed, rows.feed_product(500, 2)]
    ).input_dir
    actual_df = queries.product_change_history(spark, input_dir)
    assert_same_rows(actual_df, Dataset(input_dir).expected("product_change_history"))
