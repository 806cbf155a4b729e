"""Every job runs on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from logpulse.__main__ import jobs

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
JOBS = jobs()


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd tables")
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_odd_tables(spark, name):
    df = JOBS[name](spark, ODD)
    df.collect()
    assert df.columns
