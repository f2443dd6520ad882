"""Properties: dense ids, linked points, partition independence, distance symmetry."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from geotrail.functions.geo import haversine_km
from geotrail.operators import analytics as A
from geotrail.sources.tables import read_table


def test_results_do_not_depend_on_partitioning(spark, sf001):
    acts, pts = read_table(spark, sf001, "activities"), read_table(spark, sf001, "trackpoints")
    base = sorted(tuple(r) for r in A.top_altitude_gain(acts, pts).collect())
    shuffled = sorted(
        tuple(r) for r in A.top_altitude_gain(acts.repartition(7), pts.repartition(11, "latitude")).collect()
    )
    assert base == shuffled
    base = sorted(tuple(r) for r in A.invalid_activities(acts, pts).collect())
    assert base == sorted(tuple(r) for r in A.invalid_activities(acts.repartition(3), pts.repartition(5)).collect())


coord = st.tuples(st.floats(-89.9, 89.9), st.floats(-179.9, 179.9))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(coord, coord), min_size=1, max_size=20))
def test_haversine_symmetric_and_non_negative(spark, pairs):
    rows = [(a[0], a[1], b[0], b[1]) for a, b in pairs]
    df = spark.createDataFrame(rows, "la double, lo double, lb double, lob double")
    out = df.select(
        haversine_km("la", "lo", "lb", "lob").alias("ab"), haversine_km("lb", "lob", "la", "lo").alias("ba")
    ).collect()
    for r in out:
        assert r.ab >= 0 and r.ab <= math.pi * 6371.0 + 1e-6
        assert math.isclose(r.ab, r.ba, rel_tol=1e-9, abs_tol=1e-9)


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from geotrail.plans import analyses as PA
    from geotrail.plans import trajectories as PT

    jobs = [PA.year_most_hours, PA.invalid_activities, PT.recording_gaps, PT.split_trips_at_gaps, PT.user_summary]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [sorted(tuple(r) for r in job(spark, sf001).collect()) for job in jobs]
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = [sorted(tuple(r) for r in job(spark, sf001).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == ny


def test_backward_jumps_across_id_ranges(spark, sf001, odd, monkeypatch):
    from geotrail.plans import analyses as PA
    from tests.oracle import assert_same

    # Tiny ranges put many id-adjacent pairs across range boundaries.
    monkeypatch.setattr(A, "ID_RANGE", 7)
    for d in (sf001, odd):
        assert_same(PA.backward_time_jumps(spark, d), PA.BACKWARD_TIME_JUMPS_SQL, d)
