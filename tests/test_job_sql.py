"""Every standard job against its reference SQL over the sf0.01 tables."""

import pytest

from ledgerline import job_sql, jobs
from tests.conftest import assert_same_rows, data_dir

CASES = sorted(job_sql.by_job())


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, duck, name):
    df = getattr(jobs, name)(spark, data_dir())
    assert_same_rows(df, duck, job_sql.by_job()[name])
