"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tripflow.plans import jobs
from tripflow.plans.jobs_sql import JOB_SQL

# Jobs whose row order is part of the result.
ORDERED = {
    "weekly_avg_region",
    "weekly_avg_bbox",
    "weekly_average",
    "weekly_average_by_city",
    "weekly_average_by_country",
    "top_regions",
    "mart_od_time_of_day",
    "regeocode_trips",
}


@pytest.mark.parametrize("name", sorted(JOB_SQL))
def test_job_matches_sql(spark, sf001, duck_for, name):
    got = rows_of_spark(getattr(jobs, name)(spark, sf001))
    want = rows_of_duck(duck_for(sf001), JOB_SQL[name])
    assert_same_rows(got, want, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(JOB_SQL))
def test_job_matches_sql_on_odd_rows(spark, duck_for, name):
    """The same on a copy of the tables with NULLs, repeated rows and repeated keys."""
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    got = rows_of_spark(getattr(jobs, name)(spark, odd))
    want = rows_of_duck(duck_for(odd), JOB_SQL[name])
    assert_same_rows(got, want, ordered=name in ORDERED)
