"""Every job with an equivalent SQL query returns exactly the same rows as that query."""

import pytest

from audiencemill.catalog import JOBS, get_equivalent_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), JOBS[name], sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, either_size, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), JOBS[name], awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir)
    if name == "column_profile":
        assert {row.row_count for row in result.collect()} == {0}
    elif name in JOBS_WITH_SQL:
        assert_matches_sql(result, JOBS[name], empty_dir)
    else:
        assert result.collect() == []
