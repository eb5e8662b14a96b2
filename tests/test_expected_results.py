"""Check each query that has reference SQL against the result of running that SQL in DuckDB."""

import pytest

from starsift.plans.expected_sql import list_result_names
from starsift.queries import discover_queries
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name in list_result_names()]
)
def test_query_matches_reference_sql(spark, data, name):
    assert_same_rows(discover_queries()[name](spark, data.path), data.expected(name))
