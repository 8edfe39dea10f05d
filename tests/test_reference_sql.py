"""Every job with reference SQL returns the same rows as DuckDB running that SQL, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from adtrail import jobs
from adtrail.operators import sql
from tests.compare import compare_job


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, tables):
    root = os.path.join(data_dir, tables)
    ok, msg = compare_job(spark, getattr(jobs, name), sql.load(name), root)
    assert ok, msg
