"""Helpers for comparing results regardless of row order."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from math import isclose

from pyspark.sql import DataFrame

Rows = DataFrame | Iterable[dict]


def collect_rows(rows: Rows) -> list[dict]:
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def values(rows: Rows, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    selected = sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(rows)),
        key=_sort_key,
    )
    return [value for (value,) in selected] if len(columns) == 1 else selected


def group_rows(rows: Rows, *columns: str) -> dict:
    groups = defaultdict(list)
    for row in collect_rows(rows):
        groups[
            (
                row[columns[0]]
                if len(columns) == 1
                else tuple(row[name] for name in columns)
            )
        ].append(row)
    return groups


def _sort_key(row: Iterable) -> list:
    """Build a sort key that compares exact values before floats, so rounding errors cannot change the order."""
    ordered = sorted(row, key=lambda value: isinstance(value, float))
    normalized = (
        value.timestamp() if isinstance(value, datetime) else value for value in ordered
    )
    return [(type(value).__name__, value) for value in normalized]


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    columns = list(actual[0])
    assert set(columns) == set(
        expected[0]
    ), f"columns {columns} instead of {list(expected[0])}"
    actual_sorted, expected_sorted = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_sorted, expected_sorted):
        for name, value, target in zip(columns, actual_row, expected_row):
            both_floats = isinstance(value, float) and isinstance(target, float)
            matches = (
                isclose(value, target, rel_tol=tolerance, abs_tol=tolerance)
                if both_floats
                else value == target
            )
            assert matches, f"{name} differs: {actual_row} instead of {expected_row}"
