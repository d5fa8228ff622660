"""The DuckDB comparisons again, on tables with nulls, repeated rows and repeated keys."""

import pytest

from candela import jobs
from tests.frames import assert_same_rows, duckdb_result
from tests.test_oracle_core import KEYED
from tests.test_oracle_more import MORE
from tests.test_oracle_reports import CASES

ALL = KEYED + CASES + MORE


@pytest.mark.parametrize("name,sql,key", ALL, ids=[c[0] for c in ALL])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name, sql, key):
    got = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(got, duckdb_result(sql, odd_dir), sort_cols=key)
