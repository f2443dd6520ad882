"""Grid heat maps, origin-destination counts, co-location and speed percentiles.

Point tables are first reduced to one row per (cell, activity); only that
reduced table meets the activity table to learn users, so the join input
shrinks by the number of fixes per activity and cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geo import grid_cell
from geotrail.functions.text import lower_mode
from geotrail.functions.timecols import epoch_seconds, from_epoch_seconds
from geotrail.operators.sequences import segment_speeds


def _cell_activity(trackpoints: DataFrame, cell: float) -> DataFrame:
    return (
        trackpoints.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy(
            grid_cell("longitude", cell).alias("cell_x"),
            grid_cell("latitude", cell).alias("cell_y"),
            "activity_id",
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _with_user(df: DataFrame, activities: DataFrame) -> DataFrame:
    acts = activities.select(F.col("id").alias("activity_id"), "user_id")
    return df.join(acts, "activity_id", "left")


def grid_visit_counts(activities: DataFrame, trackpoints: DataFrame, cell: float = 0.01) -> DataFrame:
    """Points, distinct activities and distinct users per grid cell."""
    ca = _with_user(_cell_activity(trackpoints, cell), activities)
    # Rows are already one per (cell, activity), so counting activity ids is
    # exact and leaves a single distinct aggregate (no row expansion).
    return ca.groupBy("cell_x", "cell_y").agg(
        F.sum("n").cast("bigint").alias("points"),
        F.count("activity_id").alias("activities"),
        F.count_distinct("user_id").alias("users"),
    )


def approx_distinct_users_per_cell(
    activities: DataFrame, trackpoints: DataFrame, cell: float = 0.01, rsd: float = 0.01
) -> DataFrame:
    """Exact points and HyperLogLog++ distinct users per grid cell.

    The sketch merges in the partial aggregation, so a cell crowded with
    users never forces all its user ids through one task.
    """
    ca = _with_user(_cell_activity(trackpoints, cell), activities)
    return ca.groupBy("cell_x", "cell_y").agg(
        F.sum("n").cast("bigint").alias("points"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users_approx"),
    )


def origin_destination_matrix(activities: DataFrame, trackpoints: DataFrame, cell: float = 0.01) -> DataFrame:
    """Activities by the grid cells of their first and last fix (by time, then id)."""
    pts = trackpoints.filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("date_time").isNotNull()
    )
    key = F.struct("date_time", "id")
    ends = pts.groupBy("activity_id").agg(
        F.min_by(F.struct("latitude", "longitude"), key).alias("o"),
        F.max_by(F.struct("latitude", "longitude"), key).alias("d"),
    )
    acts = activities.select(F.col("id").alias("activity_id"), "user_id", lower_mode().alias("transportation_mode"))
    return (
        ends.join(acts, "activity_id")
        .groupBy(
            grid_cell("o.longitude", cell).alias("origin_x"),
            grid_cell("o.latitude", cell).alias("origin_y"),
            grid_cell("d.longitude", cell).alias("dest_x"),
            grid_cell("d.latitude", cell).alias("dest_y"),
            "transportation_mode",
        )
        .agg(F.count(F.lit(1)).alias("activities"), F.count_distinct("user_id").alias("users"))
    )


def presence(activities: DataFrame, trackpoints: DataFrame, cell: float = 0.001, window_s: int = 600) -> DataFrame:
    """Distinct (cell, time window, user) presences of located, timed fixes."""
    pts = trackpoints.filter(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("date_time").isNotNull()
        & F.col("activity_id").isNotNull()
    ).select(
        "activity_id",
        grid_cell("longitude", cell).alias("cx"),
        grid_cell("latitude", cell).alias("cy"),
        F.floor(epoch_seconds("date_time") / F.lit(window_s)).cast("bigint").alias("win"),
    )
    per_act = pts.distinct()
    acts = activities.filter(F.col("user_id").isNotNull()).select(F.col("id").alias("activity_id"), "user_id")
    return per_act.join(acts, "activity_id").select("cx", "cy", "win", "user_id").distinct()


def co_location_pairs(
    activities: DataFrame, trackpoints: DataFrame, cell: float = 0.001, window_s: int = 600
) -> DataFrame:
    """Pairs of users seen in the same small cell during the same time window.

    Fixes are first reduced to distinct (cell, window, user) presences, so a
    crowded cell contributes at most one row per user however many fixes it
    holds; pairs are then formed only among the distinct users of a meeting.
    """
    p = presence(activities, trackpoints, cell, window_s)
    a = p.select("cx", "cy", "win", F.col("user_id").alias("user_a"))
    b = p.select("cx", "cy", "win", F.col("user_id").alias("user_b"))
    pairs = a.join(b, ["cx", "cy", "win"]).filter(F.col("user_a") < F.col("user_b"))
    return pairs.groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        from_epoch_seconds(F.min("win") * F.lit(window_s)).alias("first_meeting"),
    )


def approx_speed_percentiles(
    activities: DataFrame, trackpoints: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of segment speed per mode."""
    sp = segment_speeds(trackpoints).filter(F.col("speed_kmh").isNotNull())
    acts = activities.select(F.col("id").alias("activity_id"), lower_mode().alias("transportation_mode")).filter(
        F.col("transportation_mode").isNotNull()
    )
    q = F.percentile_approx("speed_kmh", [0.5, 0.9, 0.99], accuracy)
    return (
        sp.join(acts, "activity_id")
        .groupBy("transportation_mode")
        .agg(F.count(F.lit(1)).alias("segments"), q.alias("q"))
        .select(
            "transportation_mode",
            "segments",
            F.col("q")[0].alias("p50_kmh"),
            F.col("q")[1].alias("p90_kmh"),
            F.col("q")[2].alias("p99_kmh"),
        )
    )
