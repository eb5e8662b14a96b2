import random

import pytest

from starsift.plans.opinions import queries
from tests.support.compare import group_rows, collect_rows


def test_frequent_complaints_stay_within_error_bounds(spark, data):
    exact_counts = {
        row["phrase"]: row["mentions"]
        for row in data.expected("exact_complaint_phrases")
    }
    total = sum(exact_counts.values())

    estimates = {
        row["phrase"]: row
        for row in collect_rows(queries.approx_frequent_complaints(spark, data.path))
    }

    assert {
        phrase for phrase, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for phrase, row in estimates.items():
        assert row["total"] == total and exact_counts[phrase] >= 0.004 * total
        assert abs(row["mentions"] - exact_counts[phrase]) <= 0.001 * total


def test_coverage_estimates_stay_within_error_bounds(spark, data):
    exact_coverage = group_rows(
        data.expected("exact_category_coverage"), "category_id", "month_start"
    )
    estimates = group_rows(
        queries.approx_category_coverage(spark, data.path), "category_id", "month_start"
    )

    assert set(estimates) == set(exact_coverage)
    for key, (row,) in estimates.items():
        (exact,) = exact_coverage[key]
        assert row["reviews_count"] == exact["reviews_count"]
        for name in ("skus", "texts", "skus_to_date", "texts_to_date"):
            assert row[name] >= 1 and abs(row[name] - exact[name]) <= max(
                2, 0.05 * exact[name]
            )
