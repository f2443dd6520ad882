"""The twelve analyses on a 13-point table whose answers are worked out by hand."""

import datetime as dt

import pytest

from geotrail.plans import analyses as A
from geotrail.schemas import ACTIVITIES, TRACKPOINTS, USERS

T = dt.datetime.fromisoformat

USERS_ROWS = [("000", False), ("001", False), ("010", True), ("020", True), ("112", True), ("128", True)]
ACT_ROWS = [
    (1, "010", "taxi", T("2007-12-31 23:30:00"), T("2008-01-01 02:29:59")),
    (2, "010", "bus", T("2008-03-01 08:00:00"), T("2008-03-01 08:59:59")),
    (3, "020", "bike", T("2009-05-01 10:00:00"), T("2009-05-01 10:00:00")),
    (4, "112", "walk", T("2008-06-01 09:00:00"), T("2008-06-01 09:11:59")),
    (5, "112", "walk", T("2008-06-02 09:00:00"), T("2008-06-02 09:20:00")),
    (6, "112", "taxi", T("2008-02-01 12:00:00"), T("2008-02-01 13:00:00")),
    (7, "128", None, T("2009-01-01 00:00:00"), T("2009-01-01 00:01:00")),
]
PT_ROWS = [
    (1, 1, 39.916, 116.397, 100, T("2007-12-31 23:30:00")),
    (2, 1, 39.95, 116.4, 150, T("2008-01-01 02:29:59")),
    (3, 2, 40.0, 116.3, 200, T("2008-03-01 08:00:00")),
    (4, 2, 40.0, 116.31, 190, T("2008-03-01 08:59:59")),
    (5, 3, 39.921, 116.397, 50, T("2009-05-01 10:00:00")),
    (6, 4, 39.0, 116.0, 10, T("2008-06-01 09:00:00")),
    (7, 4, 39.01, 116.0, -777, T("2008-06-01 09:05:59")),
    (8, 4, 39.02, 116.0, 30, T("2008-06-01 09:11:59")),
    (9, 5, 40.0, 116.0, 500, T("2008-06-02 09:00:00")),
    (10, 5, 40.01, 116.0, 490, T("2008-06-02 09:10:00")),
    (11, 5, 40.02, 116.0, 495, T("2008-06-02 09:20:00")),
    (12, 6, 39.911, 116.397, 0, T("2008-02-01 12:00:00")),
    (13, 6, 39.8, 116.3, 5, T("2008-02-01 13:00:00")),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("fixture"))
    spark.createDataFrame(USERS_ROWS, USERS).write.parquet(f"{d}/users.parquet")
    spark.createDataFrame(ACT_ROWS, ACTIVITIES).write.parquet(f"{d}/activities.parquet")
    spark.createDataFrame(PT_ROWS, TRACKPOINTS).write.parquet(f"{d}/trackpoints.parquet")
    return d


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts(spark, tables):
    assert rows(A.count_entries(spark, tables)) == [(6, 7, 13)]
    assert rows(A.avg_activities_per_user(spark, tables)) == [(1.1667,)]


def test_rankings(spark, tables):
    got = [tuple(r) for r in A.top_users_by_activity(spark, tables).collect()]
    assert got == [("112", 3), ("010", 2), ("020", 1), ("128", 1)]
    assert rows(A.users_by_mode(spark, tables)) == [("010",), ("112",)]
    got = [tuple(r) for r in A.mode_counts(spark, tables).collect()]
    assert got == [("taxi", 2), ("walk", 2), ("bike", 1), ("bus", 1)]
    assert rows(A.year_most_activities(spark, tables)) == [(2008, 4)]
    assert rows(A.year_most_hours(spark, tables)) == [(2007, 2)]


def test_distance(spark, tables):
    (u, d), = rows(A.total_distance(spark, tables))
    assert u == "112" and d == pytest.approx(113.418825, abs=1e-6)
    (_, d), = rows(A.total_distance(spark, tables, per_activity=True))
    assert d == pytest.approx(4.447797, abs=1e-6)


def test_altitude_gaps_box_modes(spark, tables):
    got = [tuple(r) for r in A.top_altitude_gain(spark, tables).collect()]
    assert got == [("010", 50), ("112", 30), ("020", None)]
    assert rows(A.backward_time_jumps(spark, tables)) == [("112", 2)]
    assert rows(A.invalid_activities(spark, tables)) == [("010", 2), ("112", 3)]
    assert rows(A.users_in_box(spark, tables)) == [("010",), ("112",)]
    assert rows(A.most_used_mode(spark, tables)) == [("010", "bus"), ("020", "bike"), ("112", "walk")]
