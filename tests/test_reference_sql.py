"""Every query with a DuckDB statement returns the same rows as that statement, on the
regular sample and on the sample with NULLs, repeated rows and repeated keys."""

import os

import pytest

from tests.compare import assert_same, duckdb_frame
from tests.conftest import data_root
from tripmart import reference_sql, runs

CASES = sorted(reference_sql.statements())


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name, sample):
    source = os.path.join(data_root(), sample)
    expected = duckdb_frame(source, reference_sql.statements()[name])
    assert_same(getattr(runs, name)(spark, source), expected)
