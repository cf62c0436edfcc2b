"""Check each query's results against its reference SQL, where available."""

from importlib import import_module

import pytest

from reelrank.plans.registry import QUERIES
from tests.comparing import assert_same_rows, run_sql

SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[name])
    )
