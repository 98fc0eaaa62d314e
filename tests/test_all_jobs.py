"""Every runnable job completes over the small tables with nulls, repeated rows and repeated keys."""

import pytest

from hirelens.__main__ import job_names
from hirelens.plans import jobs


@pytest.mark.parametrize("name", job_names())
def test_job_runs_on_odd_tables(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/odd")
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
