"""Tests that each deterministic query matches its independent SQL reference implementation."""

import pytest

from tests.support.catalogue import QUERIES, SQL_STATEMENTS
from tests.support.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, awkward_dir, name):
    expected = run_sql(SQL_STATEMENTS[name], awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)
