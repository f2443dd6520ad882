"""User- and calendar-level profiles of activities and their distances.

Point-level work is reduced to one row per activity (or per activity and
day) before it meets the activity table, so the joins here are between
tables of activity size, never point size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import haversine_km
from geotrail.functions.text import lower_mode
from geotrail.functions.timecols import month_start, whole_hours, year_of
from geotrail.operators.sequences import (
    POINT_COLUMNS,
    distance_per_activity,
    points_and_distance_per_activity,
    previous_in_buckets,
    segments,
)


def _acts(activities: DataFrame) -> DataFrame:
    return activities.withColumnRenamed("id", "activity_id")


def daily_distance_per_user(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Kilometres per user and calendar day of the later point of each pair."""
    seg = segments(trackpoints.select(*POINT_COLUMNS), include_orphans=False)
    per = seg.groupBy("activity_id", F.to_date("date_time").alias("day")).agg(
        F.sum("segment_km").alias("km"), F.count(F.lit(1)).alias("n")
    )
    acts = _acts(activities).select("activity_id", "user_id")
    return (
        per.join(acts, "activity_id")
        .groupBy("user_id", "day")
        .agg(F.sum("km").alias("distance_km"), F.sum("n").cast("bigint").alias("pairs"))
    )


def top_users_by_distance(activities: DataFrame, trackpoints: DataFrame, k: int = 20) -> DataFrame:
    """The k users with the longest total path; users without pairs have 0.0."""
    dist = distance_per_activity(trackpoints)
    acts = _acts(activities).select("activity_id", "user_id")
    return (
        acts.join(dist, "activity_id", "left")
        .groupBy("user_id")
        .agg(F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km"))
        .orderBy(F.col("distance_km").desc(), F.col("user_id").asc_nulls_last())
        .limit(k)
    )


def user_summary(users: DataFrame, activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """One profile row per user: counts, first/last start, whole hours, modes, distance."""
    per_act = points_and_distance_per_activity(trackpoints).select("activity_id", "points", "distance_km")
    acts = _acts(activities).select(
        "activity_id",
        "user_id",
        "start_date_time",
        whole_hours("start_date_time", "end_date_time").alias("hours"),
        lower_mode().alias("mode"),
    )
    by_user = (
        acts.join(per_act, "activity_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("activities"),
            F.coalesce(F.sum("points"), F.lit(0)).alias("points"),
            F.min("start_date_time").alias("first_start"),
            F.max("start_date_time").alias("last_start"),
            F.coalesce(F.sum("hours"), F.lit(0)).alias("total_hours"),
            F.count_distinct("mode").alias("modes"),
            F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km"),
        )
    )
    u = users.select(F.col("id").alias("user_id"))
    j = u.join(by_user, "user_id", "left")
    return j.select(
        "user_id",
        F.coalesce("activities", F.lit(0)).cast("bigint").alias("activities"),
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        "first_start",
        "last_start",
        F.coalesce("total_hours", F.lit(0)).cast("bigint").alias("total_hours"),
        F.coalesce("modes", F.lit(0)).cast("bigint").alias("modes"),
        F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"),
    )


def user_year_mode_stats(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Activities, whole hours and distance per (user, start year, lower-cased mode)."""
    dist = distance_per_activity(trackpoints).select("activity_id", "distance_km")
    acts = _acts(activities).select(
        "activity_id",
        "user_id",
        year_of("start_date_time").alias("year"),
        lower_mode().alias("transportation_mode"),
        whole_hours("start_date_time", "end_date_time").alias("hours"),
    )
    return (
        acts.join(dist, "activity_id", "left")
        .groupBy("user_id", "year", "transportation_mode")
        .agg(
            F.count(F.lit(1)).alias("activities"),
            F.coalesce(F.sum("hours"), F.lit(0)).cast("bigint").alias("total_hours"),
            F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km"),
        )
    )


def user_radius_of_gyration(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """How far each user ranges from the mean of their fixes (root mean square km)."""
    pts = trackpoints.filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("activity_id").isNotNull()
    ).select("activity_id", "latitude", "longitude")
    acts = _acts(activities).select("activity_id", "user_id")
    # Sums per activity first, then per user: no fix is shuffled by user, and
    # activities without a user form a group of their own.
    per_act = pts.groupBy("activity_id").agg(
        F.sum("latitude").alias("slat"), F.sum("longitude").alias("slon"), F.count(F.lit(1)).alias("n")
    )
    centres = (
        per_act.join(acts, "activity_id")
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("points"),
            (F.sum("slat") / F.sum("n")).alias("center_lat"),
            (F.sum("slon") / F.sum("n")).alias("center_lon"),
        )
    )
    centred = acts.join(centres.withColumnRenamed("user_id", "centre_user"), F.col("user_id").eqNullSafe(F.col("centre_user")))
    d = haversine_km("latitude", "longitude", "center_lat", "center_lon")
    return (
        pts.join(centred, "activity_id")
        .groupBy("activity_id", "user_id", "points", "center_lat", "center_lon")
        .agg(F.sum(d * d).alias("squares"))
        .groupBy("user_id", "points", "center_lat", "center_lon")
        .agg(F.sum("squares").alias("squares"))
        .select(
            "user_id",
            F.col("points").cast("bigint").alias("points"),
            "center_lat",
            "center_lon",
            F.sqrt(F.col("squares") / F.col("points")).alias("rg_km"),
        )
    )


def monthly_active_users(activities: DataFrame) -> DataFrame:
    """Activities and distinct active users per calendar month of the start."""
    return (
        activities.filter(F.col("start_date_time").isNotNull())
        .groupBy(month_start("start_date_time").alias("month"))
        .agg(F.count(F.lit(1)).alias("activities"), F.count_distinct("user_id").alias("active_users"))
    )


def mode_share_by_month(activities: DataFrame) -> DataFrame:
    """Activities per (month, lower-cased mode) and their share of the month."""
    per = (
        activities.filter(F.col("start_date_time").isNotNull())
        .groupBy(month_start("start_date_time").alias("month"), lower_mode().alias("transportation_mode"))
        .agg(F.count(F.lit(1)).alias("activities"))
    )
    # One row per (month, mode): the per-month window runs over a small table.
    total = F.sum("activities").over(Window.partitionBy("month"))
    return per.select("*", (F.col("activities") / total).cast("double").alias("share"))


def hourly_activity_profile(activities: DataFrame) -> DataFrame:
    """Activity starts by ISO weekday (Monday 1) and hour of day."""
    s = F.col("start_date_time")
    return (
        activities.filter(s.isNotNull())
        .groupBy(
            (F.weekday(s) + 1).cast("int").alias("weekday"),
            F.hour(s).cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("activities"), F.count_distinct("user_id").alias("distinct_users"))
    )


def mode_transitions(activities: DataFrame) -> DataFrame:
    """Counts of consecutive activity pairs of a user by (from_mode, to_mode).

    A user's activities may be numerous, so the sequence is scanned per
    (user, month) and stitched at month boundaries.
    """
    acts = activities.filter(
        F.col("transportation_mode").isNotNull() & F.col("start_date_time").isNotNull()
    ).select("id", "user_id", "start_date_time", lower_mode().alias("mode"))
    ordering = [F.col("start_date_time"), F.col("id")]
    prev = previous_in_buckets(
        acts,
        ["user_id"],
        ordering,
        ["mode"],
        month_start("start_date_time"),
        F.struct("start_date_time", "id"),
    )
    pairs = prev.filter(F.col("prev_mode").isNotNull()).select(
        F.col("prev_mode").alias("from_mode"), F.col("mode").alias("to_mode"), "user_id"
    )
    return pairs.groupBy("from_mode", "to_mode").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("user_id").alias("users")
    )


def approx_duration_quantiles(activities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of activity duration (seconds) per lower-cased mode."""
    from geotrail.functions.timecols import seconds_between

    d = activities.filter(
        F.col("start_date_time").isNotNull()
        & F.col("end_date_time").isNotNull()
        & F.col("transportation_mode").isNotNull()
    ).select(
        lower_mode().alias("transportation_mode"),
        seconds_between("start_date_time", "end_date_time").cast("double").alias("s"),
    )
    q = F.percentile_approx("s", [0.25, 0.5, 0.75], accuracy)
    return (
        d.groupBy("transportation_mode")
        .agg(F.count(F.lit(1)).alias("activities"), q.alias("q"))
        .select(
            "transportation_mode",
            "activities",
            F.col("q")[0].alias("q25_s"),
            F.col("q")[1].alias("q50_s"),
            F.col("q")[2].alias("q75_s"),
        )
    )
