"""Check that each query with a DuckDB reference statement returns the same columns and rows."""

import pytest

from tests.support.campaigns import SQL_STATEMENTS
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(campaign, answers, name):
    expected = campaign.sql(SQL_STATEMENTS[name])
    columns, rows = answers[name].result()
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
