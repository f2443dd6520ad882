"""Trips for outside use: pseudonyms instead of user ids, and nothing near anyone's home."""

from __future__ import annotations

import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geo import haversine_km
from geotrail.operators.hubs import broadcast_if_small
from geotrail.session import cut_lineage


def _pseudonyms(key: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [hmac.new(key, user.encode(), "sha256").hexdigest() for user in batch.column("user_id").to_pylist()]
            yield batch.append_column("person", pa.array(names, pa.string()))

    return run


def publish_tracks(activities: DataFrame, trackpoints: DataFrame, homes: DataFrame, key: bytes, radius_m: float = 500.0) -> DataFrame:
    """Fixes more than `radius_m` metres from their traveller's home, with person instead of the user.

    `homes` has user_id, latitude and longitude; users without a home release nothing. person is a keyed
    digest of the user id. The key goes to the tasks inside the function that computes the digests, so
    neither the plan nor the result shows it; the same key gives the same names in a later release.
    """
    homes = homes.select("user_id", F.col("latitude").cast("double").alias("home_lat"), F.col("longitude").cast("double").alias("home_lon"))
    people = homes.mapInArrow(_pseudonyms(key), "user_id string, home_lat double, home_lon double, person string")
    # user ids end here: only activities carry a pseudonym on
    trips = activities.select(F.col("id").alias("activity_id"), "user_id").join(people, "user_id").drop("user_id")
    away = haversine_km("latitude", "longitude", "home_lat", "home_lon") * 1000.0 > radius_m
    return (
        trackpoints.filter("latitude IS NOT NULL AND longitude IS NOT NULL AND date_time IS NOT NULL")
        .join(broadcast_if_small(cut_lineage(trips)), "activity_id")
        .filter(away)
        .select("id", "person", "activity_id", "latitude", "longitude", "altitude", "date_time")
    )
