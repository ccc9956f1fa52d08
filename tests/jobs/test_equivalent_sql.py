"""Check that every job with an equivalent SQL query matches it, including on edge-case rows."""

import pytest

from sylvamix.catalog import all_jobs
from sylvamix.statements import equivalent_sql
from tests.support.compare import assert_same_rows

JOBS_WITH_SQL = [job for job in all_jobs().values() if equivalent_sql(job)]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, data, database, job):
    assert_same_rows(job(spark, data), database.table(equivalent_sql(job)))
