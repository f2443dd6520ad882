"""Hand-worked answers for values at the edge of what the tables allow."""

import json
from datetime import datetime

from geotrail.operators import analytics, profiles
from geotrail.plans import report

ACTIVITIES = "id long, user_id string, transportation_mode string, start_date_time timestamp_ntz, end_date_time timestamp_ntz"
POINTS = "id long, activity_id long, latitude double, longitude double, altitude int, date_time timestamp_ntz"
T = datetime(2008, 1, 1)


def test_climb_over_the_whole_range_of_altitudes(spark):
    acts = spark.createDataFrame([(1, "000", None, T, T)], ACTIVITIES)
    pts = spark.createDataFrame([(1, 1, 0.0, 0.0, -700, T), (2, 1, 0.0, 0.0, 2147483647, T)], POINTS)
    assert [tuple(r) for r in analytics.top_altitude_gain(acts, pts).collect()] == [("000", 2147484347)]


def test_radius_covers_activities_without_a_user(spark):
    acts = spark.createDataFrame([(1, None, None, T, T), (2, "001", None, T, T)], ACTIVITIES)
    pts = spark.createDataFrame([(k, 1 + k // 2, 1.0, 2.0, 0, T) for k in range(4)], POINTS)
    found = {r.user_id: (r.points, r.center_lat, round(r.rg_km, 6)) for r in profiles.user_radius_of_gyration(acts, pts).collect()}
    assert found == {None: (2, 1.0, 0.0), "001": (2, 1.0, 0.0)}


def test_report_keeps_the_order_of_rankings(spark, sf0001):
    rows = report.run_all_analyses(spark, sf0001).filter("analysis = 'top_users_by_activity'").orderBy("row_no").collect()
    counts = [list(json.loads(r.result).values())[-1] for r in rows]
    assert counts == sorted(counts, reverse=True) and len(counts) > 1
