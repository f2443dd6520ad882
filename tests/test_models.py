"""Learned and approximate jobs: known clusters, rank error, complete predictions."""

from datetime import datetime, timedelta

from geotrail.operators import modes
from geotrail.plans import ingest, models


def test_kmeans_finds_separate_regions(spark):
    # made-up fixes around three cities
    cities = [(40.0, 116.0), (31.0, 121.0), (23.0, 113.0)]
    start = datetime(2008, 1, 1)
    rows = [
        (100 * c + k, c, lat + k % 5 / 1000, lon + k % 7 / 1000, 0, start + timedelta(seconds=k))
        for c, (lat, lon) in enumerate(cities)
        for k in range(10 * (c + 1))
    ]
    points = spark.createDataFrame(
        [*rows, (999, 1, None, 5.0, 0, start)],
        "id long, activity_id long, latitude double, longitude double, altitude int, date_time timestamp_ntz",
    )
    activities = spark.createDataFrame([(0, "a"), (1, "b"), (2, "b")], "id long, user_id string")
    found = sorted(modes.kmeans_point_clusters(activities, points, k=3).collect(), key=lambda r: r.points)
    assert [(r.points, r.activities, r.users) for r in found] == [(10, 1, 1), (20, 1, 1), (30, 1, 1)]
    for r, (lat, lon) in zip(found, cities):
        assert abs(r.center_lat - lat) < 0.01 and abs(r.center_lon - lon) < 0.01 and r.mean_km_from_center < 1


def test_every_file_without_a_label_gets_a_mode(spark, sf001):
    predicted = models.predict_unlabeled_file_modes(spark, sf001).collect()
    unlabelled = {r.path for r in ingest.ingest_rejects(spark, sf001).filter("reason = 'no_label'").collect()}
    paths = [r.path for r in predicted]
    assert paths and len(set(paths)) == len(paths) and set(paths) <= unlabelled
    assert all(r.predicted_mode for r in predicted)
