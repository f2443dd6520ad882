"""Physical-plan checks: JVM-side expressions, pushed filters, partitioned windows."""

import re

import pytest

from geotrail.plans import analyses as A
from geotrail.plans import trajectories as T


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    A.top_altitude_gain,
    A.backward_time_jumps,
    A.invalid_activities,
    A.users_in_box,
    A.total_distance,
    T.segment_speeds,
    T.recording_gaps,
    T.split_trips_at_gaps,
    T.user_summary,
    T.grid_visit_counts,
    T.co_location_pairs,
    T.data_quality_report,
    T.activity_summary,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_and_windows_partitioned(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", p):
        # Every window over rows names a partition key before its ordering.
        assert not spec.strip().startswith(("specifiedwindowframe", "date_time", "id#")) or "__day" in spec


def test_box_filter_reaches_scan(spark, sf001):
    p = plan(A.users_in_box(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(latitude", p)


def test_column_pruning(spark, sf001):
    p = plan(A.top_altitude_gain(spark, sf001))
    assert "ReadSchema: struct<id:bigint,activity_id:bigint,altitude:int>" in p
