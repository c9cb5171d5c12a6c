"""Every query with a reference SQL implementation returns the same rows as that SQL."""

import pytest

from tests.support import assert_same_rows, arrow_to_rows
from tidemark.plans.catalog import QUERIES, get_reference_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, tables, name):
    result_df = QUERIES[name](spark, tables.path)
    expected = tables.sql(get_reference_sql(name))

    assert result_df.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(result_df, arrow_to_rows(expected))


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty, name):
    assert QUERIES[name](spark, empty.path).collect() == []
