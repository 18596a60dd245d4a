"""Tests that each query with a reference SQL statement returns the same result as that SQL."""

import inspect

import pytest

from seriesmill.plans import discover_queries
from tests.support import assert_same_rows, run_sql

CASES = [
    pytest.param(query, sql, id=name)
    for name, query in discover_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, mixed_dataset, query, sql):
    result_df = query(spark, mixed_dataset)
    expected = run_sql(mixed_dataset, sql)
    assert result_df.columns == expected.column_names
    assert len(expected) > 0
    assert_same_rows(result_df, expected, tolerance=1e-12)
