from math import sqrt
from statistics import mean

import pytest

from starsift.plans.learning import categories, queries
from starsift.plans.learning.stars import TRAINING_CUTOFF
from starsift.tables import CATEGORIES, PRODUCTS
from tests.support.compare import group_rows, collect_rows, values
from tests.support.rows import product, review


def _holdout_metrics(sample, predicted_rows, label_col):
    """Return accuracy and macro-averaged recall on the test fold."""
    labels = {
        row["review_id"]: row[label_col]
        for row in sample["sentiment_labels"]
        if row["fold"] == "test"
    }
    evaluated = [
        {
            "truth": labels[row["review_id"]],
            "hit": row[label_col] == labels[row["review_id"]],
        }
        for row in predicted_rows
        if labels.get(row["review_id"]) is not None
    ]
    return mean(values(evaluated, "hit")), mean(
        mean(values(class_rows, "hit"))
        for class_rows in group_rows(evaluated, "truth").values()
    )


def test_sentiment_classifier_quality(spark, sample):
    actual = collect_rows(queries.train_sentiment_classifier(spark, sample.path))
    folds = {row["review_id"]: row["fold"] for row in sample["sentiment_labels"]}
    exported_ids = values(sample.expected("export_raw_reviews"), "review_id")

    assert values(actual, "review_id", "fold") == [
        (id, folds.get(id)) for id in exported_ids
    ]
    assert all(1 / 3 <= row["confidence"] <= 1 for row in actual)
    accuracy, recall = _holdout_metrics(sample, actual, "sentiment")
    assert accuracy >= 0.75 and recall >= 0.7


def test_relevance_classifier_quality(spark, sample):
    actual = collect_rows(queries.train_relevance_classifier(spark, sample.path))
    rule_labels = values(sample.expected("review_relevance"), "review_id", "relevant")

    assert values(actual, "review_id", "rule_relevant") == rule_labels
    assert all(
        0 <= row["probability"] <= 1 and row["on_topic"] == (row["probability"] >= 0.5)
        for row in actual
    )
    assert _holdout_metrics(sample, actual, "on_topic")[1] >= 0.85


def test_predicted_ratings_outperform_mean_baseline(spark, sample):
    text_reviews = [
        row for row in sample.expected("squashed_reviews") if row["combined"]
    ]
    training_rows = [
        row
        for row in text_reviews
        if row["rating"] is not None and row["created_at"] < TRAINING_CUTOFF
    ]
    baseline = mean(min(5, max(1, row["rating"])) for row in training_rows)

    actual = collect_rows(queries.predict_missing_stars(spark, sample.path))

    assert values(actual, "review_id") == sorted(
        {*values(text_reviews, "id")} - {*values(training_rows, "id")}
    )
    assert all(
        1 <= row["predicted"] <= 5 and (row["role"] == "missing") == (not row["rating"])
        for row in actual
    )
    holdout = values(group_rows(actual, "role")["check"], "rating", "predicted")
    model_rmse = sqrt(mean((rating - predicted) ** 2 for rating, predicted in holdout))
    assert model_rmse <= 0.9 * sqrt(
        mean((rating - baseline) ** 2 for rating, _ in holdout)
    )


def test_predicted_categories(spark, sample):
    actual = collect_rows(queries.assign_unknown_categories(spark, sample.path))
    labeled_rows = [row for row in actual if row["filed_category_id"] is not None]
    titled_products = [
        row
        for row in sample["products"]
        if (row["title"] or "").strip() and row["title"] != "Unknown title"
    ]

    assert values(actual, "product_id") == values(titled_products, "id")
    assert set(values(actual, "predicted_category_id")) <= set(
        values(labeled_rows, "filed_category_id")
    )
    assert (
        mean(
            row["predicted_category_id"] == row["filed_category_id"]
            for row in labeled_rows
        )
        >= 0.75
    )


@pytest.fixture
def predictions(warehouse_with):
    """Return a function that predicts a category ID for each (title, assigned category ID) pair."""

    def predict(*examples):
        warehouse = warehouse_with(
            categories=[
                {"id": id, "url": url}
                for id, url in enumerate(["about:unknown", "a", "b", "c"])
            ],
            products=[
                product(id, title=title, category_id=label)
                for id, (title, label) in enumerate(examples)
            ],
        )
        predictions_df = categories.predict_categories(
            warehouse.read(PRODUCTS), warehouse.read(CATEGORIES)
        )
        return [
            predicted
            for _, predicted in values(
                predictions_df, "product_id", "predicted_category_id"
            )
        ]

    return predict


def test_discriminative_word_outweighs_common_words_of_majority_category(predictions):
    examples = [("acme pro new black phone", 1)] * 12 + [
        ("acme pro new black kettle", 2)
    ] * 8
    assert predictions(*examples) == [label for _, label in examples]


def test_category_prediction_excludes_own_label(predictions):
    other_examples = [
        ("kettle x", 2),
        ("iron", 3),
        ("iron", 3),
        ("KETTLE", 0),
        ("???", 404),
    ]
    assert [
        predictions(("kettle q1", own_label), *other_examples)[0]
        for own_label in (1, 2, 3)
    ] == [2, 2, 2]
    assert predictions(*other_examples) == [3, 3, 3, 2, 3]
    assert predictions(("alone", 1), ("unfiled", None)) == [None, 1]
    assert predictions(("unfiled", None)) == [None]


def test_models_ignore_test_labels_and_handle_empty_training_set(spark, warehouse_with):
    input_dir = warehouse_with(
        categories=[],
        products=[product(1)],
        reviews=[
            review(1, text="superb"),
            review(2, text="awful", rating=None),
            review(3, text="42"),
        ],
        sentiment_labels=[{"review_id": 1, "sentiment": "pos", "fold": "test"}],
    ).input_dir
    assert (
        len(
            set(
                values(
                    queries.train_sentiment_classifier(spark, input_dir),
                    "sentiment",
                    "confidence",
                )
            )
        )
        == 1
    )
    assert values(queries.predict_missing_stars(spark, input_dir), "predicted") == [
        3,
        3,
        3,
    ]
