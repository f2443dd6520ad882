"""Jobs on stays, places and communities of users."""

from __future__ import annotations

import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.operators import contacts as C
from geotrail.operators import next_place as NP
from geotrail.operators import release as R
from geotrail.operators import spatial as SP
from geotrail.operators import stays as ST
from geotrail.operators.graph import connected_components
from geotrail.session import cut_lineage, new_run_dir
from geotrail.sources.tables import read_table, table_path


def stay_points(spark: SparkSession, table_dir: str, dist_m: float = 200.0, min_s: int = 1200) -> DataFrame:
    """Places where a traveller stayed within 200 m for at least 20 minutes."""
    return ST.stay_points(read_table(spark, table_dir, "trackpoints"), dist_m, min_s)


def place_clusters(spark: SparkSession, table_dir: str, link_m: float = 100.0) -> DataFrame:
    """Stay points of all users grouped into places linked by chains of short distances."""
    return ST.place_clusters(cut_lineage(ST.stay_points(read_table(spark, table_dir, "trackpoints"))), link_m)


def _day_logs(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    logs, points = (read_table(spark, table_dir, n) for n in ("day_logs", "day_log_points"))
    return logs, points.withColumnRenamed("log_id", "activity_id")


def user_home_place(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each user's home, from where their recorder stays at night."""
    homes = ST.user_home_place(*_day_logs(spark, table_dir))
    return homes.withColumnRenamed("place_activity_id", "place_log_id")


def travel_diary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The alternating stays and moves of each day log."""
    return ST.travel_diary(*_day_logs(spark, table_dir)).withColumnRenamed("activity_id", "log_id")


def predict_next_place(spark: SparkSession, table_dir: str) -> DataFrame:
    """The place expected after every stay that another one follows; written to a new folder.

    Logs whose id is divisible by five are held out: nothing is learned from them.
    """
    found = NP.predict_next_place(NP.place_changes(*_day_logs(spark, table_dir)))
    out = table_path(new_run_dir(spark, "predict_next_place"), "predictions")
    name = lambda c, to: [F.col(f"{c}.place_activity_id").alias(f"{to}_log_id"), F.col(f"{c}.place_arrive").alias(f"{to}_arrive")]
    split = F.when(F.col("fold") == NP.HOLDOUT, "holdout").otherwise("train").alias("split")
    found.select(F.col("activity_id").alias("log_id"), "arrive", split, *name("next", "next"), *name("predicted", "predicted")).write.parquet(out)
    return spark.read.parquet(out)


def publish_tracks(spark: SparkSession, table_dir: str, radius_m: float = 500.0, key: bytes | None = None) -> DataFrame:
    """Stored fixes away from their traveller's home, under pseudonyms; written to a new folder.

    `key` makes the pseudonyms. By default it is random and kept nowhere, so nobody can work them out
    and the next release has new ones.
    """
    acts, pts = (read_table(spark, table_dir, n) for n in ("activities", "trackpoints"))
    out = table_path(new_run_dir(spark, "publish_tracks"), "trackpoints")
    R.publish_tracks(acts, pts, user_home_place(spark, table_dir), key or secrets.token_bytes(32), radius_m).write.parquet(out)
    return spark.read.parquet(out)


def co_location_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Communities of users connected through chains of co-locations."""
    acts, pts = (read_table(spark, table_dir, n) for n in ("activities", "trackpoints"))
    pairs = SP.co_location_pairs(acts, pts)
    comp = connected_components(pairs, "user_a", "user_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )


def trace_contacts(
    spark: SparkSession, table_dir: str, user_id: str = "112", since: datetime | None = None, cell: float = 0.001, window_s: int = 600
) -> DataFrame:
    """Who may have been exposed to a traveller, directly or through others: when first, and by whom.

    Fixes of trips and of day logs count alike.
    """
    trips = (read_table(spark, table_dir, n) for n in ("activities", "trackpoints"))
    found = SP.presence(*trips, cell, window_s).unionByName(SP.presence(*_day_logs(spark, table_dir), cell, window_s))
    return C.trace_contacts(found, user_id, since, window_s)
