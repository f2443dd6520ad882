"""Table maintenance: cascading deletes and merging new deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.operators.ingest import explode_points, number_kept_files


def cascade_delete(
    users: DataFrame, activities: DataFrame, trackpoints: DataFrame, user_ids: list[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove users, their activities and those activities' points.

    Rows with NULL or unknown keys are not dependants of a removed row and
    stay. The removed activity ids are found by a filter on the activity
    table and removed from the points with an anti join.
    """
    ids = [str(u) for u in user_ids]
    gone = F.col("user_id").isin(ids)
    kept_users = users.filter(~F.coalesce(F.col("id").isin(ids), F.lit(False)))
    kept_acts = activities.filter(~F.coalesce(gone, F.lit(False)))
    removed = activities.filter(gone).select(F.col("id").alias("activity_id"))
    kept_pts = trackpoints.join(removed, "activity_id", "left_anti")
    return kept_users, kept_acts, kept_pts.select(*trackpoints.columns)


def new_deliveries(
    classified: DataFrame, activities: DataFrame, trackpoints: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Activities and points of kept files not yet stored, ids after the stored maxima.

    A kept file is already stored when an activity with the same user, start
    and end exists; among new files sharing those, the smallest path is taken.
    Returns (new activity rows with path and points, new points, new ids).
    """
    kept = classified.filter(F.col("reason").isNull())
    stored_keys = activities.select(
        F.col("user_id").alias("user_folder"), "start_date_time", "end_date_time"
    ).distinct()
    fresh = kept.join(stored_keys, ["user_folder", "start_date_time", "end_date_time"], "left_anti")
    first = fresh.groupBy("user_folder", "start_date_time", "end_date_time").agg(F.min("path").alias("path"))
    fresh = fresh.join(first.select("path"), "path", "left_semi")
    a0 = (activities.agg(F.max("id")).first()[0] or 0) + 1
    t0 = (trackpoints.agg(F.max("id")).first()[0] or 0) + 1
    ids = number_kept_files(fresh, a0, t0)
    meta = fresh.select("path", "transportation_mode", "start_date_time", "end_date_time")
    new_acts = ids.join(meta, "path").select(
        "id", "user_id", "path", "transportation_mode", "start_date_time", "end_date_time", "points"
    )
    return new_acts, explode_points(fresh, ids), ids
