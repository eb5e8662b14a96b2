import csv
from math import ceil, floor
from pathlib import Path

import pytest

from starsift.plans.export.cleaning import RAW_REVIEWS
from starsift.plans.ratings.smoothing import SKU_RATINGS
from starsift.plans.scores import end_to_end, queries, rankings, scoring, summaries
from starsift.plans.scores.penalty import SCENARIOS
from starsift.plans.sentiment.features import SKU_FEATURES
from starsift.tables import REVIEWS
from tests.support.compare import group_rows, collect_rows, values
from tests.support.failures import stopped_while_writing
from tests.support.rows import WORD_MODEL, product, review, review_html, visit

SCORE_COLUMNS = [scenario.column for scenario in SCENARIOS]


def read_report_rows(warehouse, table):
    (csv_path,) = Path(*warehouse.current_folders(table)).glob("*.csv")
    return list(csv.reader(csv_path.read_text(encoding="utf-8").splitlines()))


def test_scores_match_hand_computed_values(spark, warehouse_with):
    reviews_by_product = {
        1: [(5, "good"), (5, "bad"), (4, "good доставка"), (1, "bad")],
        2: [(2, "good")],
        3: [(1, "bad"), (2, "bad"), (3, "so so")],
        4: [(5, "bad"), (3, "доставка")],
    }
    rows = [
        (product_id, *entry)
        for product_id, entries in reviews_by_product.items()
        for entry in entries
    ]
    warehouse = warehouse_with(
        categories=[],
        products=[
            product(id, category_id=category)
            for id, category in enumerate([1, 1, 2, None], 1)
        ],
        reviews=[
            review(id, product_id, rating=rating, text=text)
            for id, (product_id, rating, text) in enumerate(rows)
        ],
        **WORD_MODEL,
    )
    actual = values(
        queries.final_scores(spark, warehouse.input_dir),
        "sku",
        "rating_smoothed",
        *SCORE_COLUMNS,
    )
    assert [row[1:] for row in actual] == [
        pytest.approx((3.458333, 3.379583, 3.305987, 3.237141, 3.287464)),
        pytest.approx((3.333333,) * 5),
        pytest.approx((2.000000, 1.920000, 1.852463, 1.787711, 1.836124)),
        pytest.approx((3.181818, 3.144318, 3.103469, 3.061168, 3.084179)),
    ]


def test_scoring_handles_invalid_and_missing_features(spark):
    ratings = [(sku, 20, 1.5) for sku in ("missing", "null", "wild")]
    features = [
        ("null", None, float("nan"), None),
        ("wild", -1.0, 7.0, 2.0),
        ("unrated", 0.0, 1.0, 1.0),
    ]
    skus = scoring.with_features(
        spark.createDataFrame(
            ratings, "sku STRING, reviews_count BIGINT, rating_smoothed DOUBLE"
        ),
        spark.createDataFrame(
            features,
            "sku STRING, sent_pos_share DOUBLE, share_neg DOUBLE, relevant_share DOUBLE",
        ),
    )
    assert values(
        scoring.with_scores(skus), "sku", *scoring.DEFAULT_RATES, "final_score__strict"
    ) == [
        ("missing", 0, 1, 0, 1, 0, 1.5),
        ("null", 0, 0, 0, 0, 0, 1.5),
        ("wild", 0, 0, 1, 1, 0, 1),
    ]


def test_floating_point_errors_do_not_affect_thresholds_or_ties(spark):
    rows = [
        ("a", 4.0, 4.4, *[4.4 - 0.1 - 0.2] * 4),
        ("b", 4.0, 3.0, *[3.0 - 1e-12] * 4),
    ]
    scores = spark.createDataFrame(
        rows, ["sku", "rating_raw", "base_score", *SCORE_COLUMNS]
    )

    summary = summaries.summarize_scenarios(scores)
    agreement = group_rows(rankings.compute_rank_agreement(scores), "measure_a")

    assert set(values(summary, "share_drop_gt_0_3", "share_final_lt_3")) == {(0, 0)}
    assert set(values(agreement["raw"], "spearman", "max_shift")) == {(None, 0.5)}
    assert set(values(agreement["base"], "spearman", "max_shift")) == {(1, 0)}
    assert rankings.compute_rank_agreement(scores.limit(0)).isEmpty()


def test_approx_quantiles_are_within_rank_tolerance(spark, data):
    scores_by_category = group_rows(data.expected("final_scores"), "category_id")
    actual = collect_rows(queries.approx_score_quantiles(spark, data.path))

    assert len(actual) == len(set(scores_by_category) - {None}) * len(SCENARIOS)
    for row in actual:
        scores = values(
            scores_by_category[row["category_id"]], f"final_score__{row['scenario']}"
        )
        assert row["skus"] == len(scores) and row["p10"] <= row["p50"] <= row["p90"]
        for percentile in (10, 50, 90):
            min_rank = floor((percentile - 1) * len(scores) / 100)
            max_rank = ceil((percentile + 1) * len(scores) / 100)
            assert (
                pytest.approx(row[f"p{percentile}"], abs=1e-9)
                in scores[max(min_rank - 1, 0) : max_rank]
            )


def test_interrupted_run_resumes_without_repeating_completed_stages(warehouse_with):
    category_name = 'Миші, "комбо"'
    warehouse = warehouse_with(
        categories=[{"id": 9, "name": category_name, "url": "mice"}],
        products=[product(1, sku="replaced"), product(2, category_id=9)],
        reviews=[review(1, text="good"), review(2, product_id=2)],
        snapshots=visit(
            10,
            1,
            1,
            "Acme mouse",
            review_html("bad", 1, written=""),
            category_url="new",
        ),
        **WORD_MODEL,
    )
    with stopped_while_writing(SKU_RATINGS):
        end_to_end.run_all_stages(warehouse, "june")
    committed_folders = [
        warehouse.current_folders(table)
        for table in (REVIEWS, RAW_REVIEWS, SKU_FEATURES)
    ]

    scores = end_to_end.run_all_stages(warehouse_with(), "june")

    assert values(scores, "sku", "brand", "reviews_count", "new_reviews") == [
        ("S1", "Acme", 2, 1),
        ("S2", "", 1, 0),
    ]
    assert [
        warehouse.current_folders(table)
        for table in (REVIEWS, RAW_REVIEWS, SKU_FEATURES)
    ] == committed_folders
    header, *scenario_rows = read_report_rows(warehouse, summaries.SCENARIO_REPORT)
    assert header[5:] == ["share_drop_gt_0.3", "share_drop_gt_0.7", "share_final_lt_3"]
    assert [row[0] for row in scenario_rows] == [
        "soft",
        "balanced",
        "strict",
        "very_strict",
    ]
    assert [
        row[1] for row in read_report_rows(warehouse, summaries.CATEGORY_REPORT)
    ] == ["category_name", category_name, ""]
