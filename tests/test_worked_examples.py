"""Check report queries against hand-calculated values for a synthetic shop with seven valid reviews.

SKU A has two listings tied for top brand and ratings 5, 5, 2, 2. B has ratings 4 and 5. C has rating 1 and no category.
"""

from datetime import date

import pytest

from starsift.queries import discover_queries
from tests.support.compare import assert_same_rows
from tests.support.rows import WORD_MODEL, product, review, write_tables

DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)

CATEGORY_MEAN = 23 / 6
A = (14 + 20 * CATEGORY_MEAN) / 24
B = (9 + 20 * CATEGORY_MEAN) / 22
C = (1 + 20 * 24 / 7) / 21
FINAL_A = A - 0.8 * 0.25**1.2 * 1 * 0.875 * 0.4
FINAL_B = B - 0.8 * 0.5**1.2 * 1.5 * 1 * 0.2
SOFT_PENALTIES = 0.4 * 0.25 * 1 * 0.875 * 0.4 + 0.4 * 0.5 * 1.25 * 1 * 0.2

# Query name -> (filter condition, columns to compare, expected rows).
EXAMPLES = {
    "export_reject_audit": (
        "true",
        "category_id outcome review_count product_count out_of_range undated",
        [
            *(
                (1, "exported", 6, 3, 1, 1),
                (1, "no_rating", 1, 1, 0, 0),
                (1, "no_sku", 1, 1, 0, 0),
            ),
            *(
                (1, "no_text", 1, 1, 0, 0),
                (None, "exported", 1, 1, 0, 0),
                (None, "no_product", 1, 1, 0, 0),
            ),
        ],
    ),
    "sku_conflicts": (
        "true",
        "sku product_count brand_count category_count top_brand",
        [("A", 2, 2, 1, "X")],
    ),
    "cross_listing_repeats": (
        "true",
        "sku reviews_count shared_groups extra_reviews rating_raw rating_once",
        [("A", 4, 1, 1, 3.5, 3.0)],
    ),
    "top_pros_and_cons": (
        "true",
        "category_id side place phrase mentions avg_rating",
        [
            (1, "pros", 1, "fast", 2, 5.0),
            (1, "pros", 2, "quiet", 2, 5.0),
            (1, "cons", 1, "too loud", 1, 2.0),
        ],
    ),
    "sampled_sentiment_shares": (
        "true",
        "category_id reviews_count sampled share_neg share_neu share_pos",
        [(1, 6, 6, 2 / 6, 1 / 6, 3 / 6)],
    ),
    "monthly_rating_history": (
        "true",
        "sku month_start new_reviews reviews_count category_id rating_smoothed",
        [
            ("A", DECEMBER, 2, 2, 1, (10 + 20 * 14 / 3) / 22),
            ("B", DECEMBER, 1, 1, 1, (4 + 20 * 14 / 3) / 21),
            ("A", JANUARY, 1, 3, 1, (12 + 20 * 21 / 5) / 23),
            ("B", JANUARY, 1, 2, 1, (9 + 20 * 21 / 5) / 22),
            ("C", JANUARY, 1, 1, None, (1 + 20 * 22 / 6) / 21),
        ],
    ),
    # The holdout ratings are 2 for A and 5 for B. With prior strength 1, the predictions are 44/9 and 13/3.
    "prior_strength_backtest": (
        "strength <= 1",
        "strength band skus scored rmse mae",
        [
            (0, "few", 2, 2, 5**0.5, 2.0),
            (1, "few", 2, 2, ((26**2 + 6**2) / 2) ** 0.5 / 9, 16 / 9),
        ],
    ),
    "off_topic_rating_effect": (
        "true",
        "sku off_topic off_topic_mean rating_smoothed rating_on_topic",
        [
            ("A", 1, 2.0, A, (12 + 20 * 21 / 5) / 23),
            ("B", 0, None, B, (9 + 20 * 21 / 5) / 22),
            ("C", 1, 1.0, C, None),
        ],
    ),
    "legacy_rating_effect": (
        "true",
        "sku added rating_before rating_smoothed",
        [
            *(
                ("A", 0, A, (14 + 20 * 24 / 7) / 24),
                ("B", 1, B, (10 + 20 * 24 / 7) / 23),
            ),
            *(
                ("C", 0, C, (1 + 20 * 29 / 9) / 21),
                ("D", 1, None, (4 + 20 * 29 / 9) / 21),
            ),
        ],
    ),
    "spec_value_ratings": (
        "true",
        "category_id spec_key spec_value product_count reviews_count rating_raw rating_smoothed",
        [(1, "Colour", "red", 2, 4, 3.5, A)],
    ),
    "brand_smoothed_ratings": (
        "true",
        "category_id brand rating_raw rating_smoothed place",
        [
            (1, "Z", 4.5, B, 1),
            *((1, brand, 3.5, (7 + 20 * CATEGORY_MEAN) / 22, 2) for brand in "XY"),
        ],
    ),
    "penalty_breakdown": (
        "scenario = 'balanced'",
        "sku base_score negativity mismatch_boost trust confidence final_score",
        [
            ("A", A, 0.8 * 0.25**1.2, 1.0, 0.875, 0.4, FINAL_A),
            ("B", B, 0.8 * 0.5**1.2, 1.5, 1.0, 0.2, FINAL_B),
            ("C", C, 0.0, 1.0, 0.5, 0.1, C),
        ],
    ),
    "model_score_impact": (
        "true",
        "sku model sent_neg_share mismatch_share final_score",
        [
            ("A", "base", 0.25, 0.0, FINAL_A),
            ("B", "base", 0.5, 0.5, FINAL_B),
            ("C", "base", 0.0, 0.0, C),
        ],
    ),
    "penalty_grid_sweep": (
        "lam < 0.5 AND gamma < 1.1 AND beta < 0.6 AND min_reviews = 10",
        "skus avg_final avg_delta share_drop_gt_0_3 share_final_lt_3",
        [(3, (A + B + C - SOFT_PENALTIES) / 3, -SOFT_PENALTIES / 3, 0.0, 0.0)],
    ),
    "top_skus_per_category": (
        "true",
        "category_id side place sku brand",
        [
            (1, "best", 1, "B", "Z"),
            (1, "best", 2, "A", "X"),
            (1, "worst", 1, "A", "X"),
            (1, "worst", 2, "B", "Z"),
        ],
    ),
    "category_brand_rollup": (
        "coalesce(brand, '') = ''",
        "level category_id brand skus median_final weighted_final",
        [
            ("all", None, None, 3, FINAL_A, (4 * FINAL_A + 2 * FINAL_B + C) / 7),
            (
                "category",
                1,
                None,
                2,
                (FINAL_A + FINAL_B) / 2,
                (4 * FINAL_A + 2 * FINAL_B) / 6,
            ),
            *(
                ("category", None, None, 1, C, C),
                ("brand", None, "", 1, C, C),
                ("category_brand", None, "", 1, C, C),
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    write_tables(
        data_dir,
        categories=[{"id": 1, "name": "Kettles", "url": "kettles"}],
        products=[
            product(
                1,
                sku="A",
                brand="X",
                category_id=1,
                specs_json='{"Colour": "blue", "Colour": "red"}',
            ),
            product(
                2,
                sku=" A ",
                brand="Y",
                category_id=1,
                specs_json='{"Colour": "red", "Size": 5}',
            ),
            product(
                3, sku="B", brand="Z", category_id=1, specs_json='{"Colour": "red"'
            ),
            product(4, sku="C", specs_json='{"Colour": "red"}'),
            product(5, sku=" ", category_id=1),
        ],
        reviews=[
            *(
                review(
                    i, i, review_date=DECEMBER, text="good", pros="Quiet, fast, quiet"
                )
                for i in (1, 2)
            ),
            review(3, 1, rating=2, review_date=JANUARY, text="bad доставка"),
            review(4, 2, rating=2, review_date=None, text="so so", cons=" Too  loud,"),
            review(5, 3, rating=4, review_date=date(2024, 12, 31), text="bad"),
            review(6, 3, rating=9, review_date=JANUARY, text="good"),
            review(7, 4, rating=1, review_date=JANUARY, text="доставка", cons="late"),
            *(
                review(8, 5),
                review(9, 99),
                review(10, 5, rating=None),
                review(11, 1, text=" "),
            ),
        ],
        legacy_reviews=[
            {
                "review_id": 1,
                "sku": "B",
                "category_id": "1",
                "rating": "1.9",
                "text": "old",
            },
            {"review_id": 2, "sku": "D", "rating": "4", "text": "old"},
        ],
        **WORD_MODEL,
    )
    return str(data_dir)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_results(spark, shop, name):
    condition, columns, expected_rows = EXAMPLES[name]
    actual_df = (
        discover_queries()[name](spark, shop).filter(condition).select(columns.split())
    )
    assert_same_rows(
        actual_df,
        [dict(zip(columns.split(), row, strict=True)) for row in expected_rows],
    )
