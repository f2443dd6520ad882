"""Consecutive fixes of a trajectory and the segments between them.

A trajectory is the time series of one activity's points. Activities are
single trips, so a window partitioned by `activity_id` keeps every task
bounded. Points whose `activity_id` is NULL still form one group where a
job asks for it; since nothing bounds that group, it is ordered with a
two-level scan instead: a window per calendar day, then each day's first
point is linked to the last point of the previous non-empty day through a
per-day summary that is small (one row per day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import haversine_km
from geotrail.functions.timecols import seconds_between

POINT_COLUMNS = ["id", "activity_id", "latitude", "longitude", "altitude", "date_time"]
CARRIED = ["id", "latitude", "longitude", "altitude", "date_time"]


def time_order() -> list[Column]:
    """Trajectory order: by time (NULL times first), then by id."""
    return [F.col("date_time").asc_nulls_first(), F.col("id").asc_nulls_first()]


def id_order() -> list[Column]:
    return [F.col("id").asc_nulls_first()]


def _prev_cols(w, cols):
    return [F.lag(c).over(w).alias(f"prev_{c}") for c in cols]


def with_previous(
    points: DataFrame,
    order: str = "time",
    carried: list[str] | None = None,
    include_orphans: bool = True,
) -> DataFrame:
    """Add `prev_<c>` columns holding the previous point of the same activity.

    `order` is "time" for (date_time, id) or "id" for id order. Points with
    a NULL activity_id form their own group when `include_orphans` is true,
    and are dropped otherwise.
    """
    carried = carried or [c for c in CARRIED if c in points.columns]
    ordering = time_order() if order == "time" else id_order()
    keyed = points.filter(F.col("activity_id").isNotNull())
    w = Window.partitionBy("activity_id").orderBy(*ordering)
    out = keyed.select(*points.columns, *_prev_cols(w, carried))
    if include_orphans:
        orphans = points.filter(F.col("activity_id").isNull())
        out = out.unionByName(_previous_single_group(orphans, ordering, carried, order))
    return out


def _previous_single_group(
    df: DataFrame, ordering: list[Column], carried: list[str], order: str
) -> DataFrame:
    """Previous row over the one unbounded group of points without an activity."""
    if order == "time":
        bucket = F.to_date("date_time")
        key = F.struct(F.col("date_time").isNotNull(), "date_time", "id")
    else:
        bucket = F.floor(F.col("id") / F.lit(1 << 20))
        key = F.struct("id")
    return previous_in_buckets(df, [], ordering, carried, bucket, key)


def previous_in_buckets(
    df: DataFrame,
    group_cols: list[str],
    ordering: list[Column],
    carried: list[str],
    bucket: Column,
    order_key: Column,
) -> DataFrame:
    """`prev_<c>` columns over groups that may be too large for one task.

    Rows are windowed per (group, bucket), where `bucket` is monotone in
    `ordering` (for example the day of the time). The first row of each
    bucket takes the last row of the previous non-empty bucket of its group,
    found in a per-bucket summary with one row per bucket. `order_key` is a
    struct whose maximum picks a bucket's last row. NULL group keys match.
    """
    b = "__bucket"
    d = df.withColumn(b, bucket)
    w = Window.partitionBy(*group_cols, b).orderBy(*ordering)
    d = d.select("*", *_prev_cols(w, carried), F.row_number().over(w).alias("__rn"))
    last = d.groupBy(*group_cols, b).agg(F.max_by(F.struct(*carried), order_key).alias("__last"))
    wb = Window.partitionBy(*group_cols).orderBy(F.col(b).asc_nulls_first())
    links = last.select(
        *[F.col(g).alias(f"__g_{g}") for g in group_cols],
        F.col(b).alias("__b2"),
        F.lag("__last").over(wb).alias("__prev"),
    )
    cond = d[b].eqNullSafe(links["__b2"])
    for g in group_cols:
        cond = cond & d[g].eqNullSafe(links[f"__g_{g}"])
    d = d.join(links, cond, "left")
    fixed = [
        F.when(F.col("__rn") == 1, F.col(f"__prev.{c}"))
        .otherwise(F.col(f"prev_{c}"))
        .alias(f"prev_{c}")
        for c in carried
    ]
    return d.select(*df.columns, *fixed)


def valid_pair(require_time: bool = True) -> Column:
    """Both points of the pair have coordinates (and times, if required)."""
    cond = (
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("prev_latitude").isNotNull()
        & F.col("prev_longitude").isNotNull()
    )
    if require_time:
        cond = cond & F.col("date_time").isNotNull() & F.col("prev_date_time").isNotNull()
    return cond


def segment_km() -> Column:
    return haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude")


def segments(
    points: DataFrame, include_orphans: bool = True, require_time: bool = True
) -> DataFrame:
    """One row per consecutive pair in (date_time, id) order within an activity.

    Pairs with a NULL coordinate (or time, when `require_time`) are skipped.
    The row carries the later point's columns, the earlier point's as
    `prev_*`, `segment_km` and `seconds` (later minus earlier time).
    """
    pairs = with_previous(points, "time", include_orphans=include_orphans)
    pairs = pairs.filter(F.col("prev_id").isNotNull() & valid_pair(require_time))
    return pairs.withColumn("segment_km", segment_km()).withColumn(
        "seconds", seconds_between("prev_date_time", "date_time")
    )


def distance_per_activity(points: DataFrame) -> DataFrame:
    """Path length and pair count per activity: (activity_id, distance_km, pairs).

    Aggregated per activity before any join, so joins to activities see one
    row per activity instead of one per point.
    """
    seg = segments(points.select(*POINT_COLUMNS), include_orphans=False)
    return seg.groupBy("activity_id").agg(
        F.sum("segment_km").alias("distance_km"), F.count(F.lit(1)).alias("pairs")
    )


def points_and_distance_per_activity(points: DataFrame) -> DataFrame:
    """(activity_id, points, distance_km, pairs) in one window pass over the points.

    Every point counts; only consecutive pairs with coordinates and times
    add distance. One shuffle by activity serves both figures.
    """
    pairs = with_previous(points.select(*POINT_COLUMNS), "time", include_orphans=False)
    ok = F.col("prev_id").isNotNull() & valid_pair(True)
    return pairs.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum(F.when(ok, segment_km())), F.lit(0.0)).alias("distance_km"),
        F.sum(ok.cast("bigint")).alias("pairs"),
    )


def segment_distances(points: DataFrame) -> DataFrame:
    """Every trackpoint with the great-circle distance from the previous one.

    NULL for the first point of an activity or when either point lacks a
    coordinate. NULL activity_id forms its own group.
    """
    pairs = with_previous(points.select(*POINT_COLUMNS), "time", carried=["id", "latitude", "longitude"])
    km = F.when(F.col("prev_id").isNotNull() & valid_pair(False), segment_km())
    return pairs.select("id", "activity_id", km.alias("segment_km"))


def segment_speeds(points: DataFrame) -> DataFrame:
    """Speed between consecutive points: (id, activity_id, segment_km, seconds, speed_kmh)."""
    seg = segments(points.select(*POINT_COLUMNS))
    speed = F.when(
        F.col("seconds") != 0, F.col("segment_km") / (F.col("seconds") / F.lit(3600.0))
    )
    return seg.select("id", "activity_id", "segment_km", "seconds", speed.alias("speed_kmh"))


def activity_speed_profile(activities: DataFrame, points: DataFrame, stop_kmh: float = 1.0) -> DataFrame:
    """Exact speed percentiles of every activity, and the share of its time slower than `stop_kmh`.

    Pairs without a duration have no speed; an activity without other pairs has 0 segments and NULLs.
    """
    pairs = segments(points.select(*POINT_COLUMNS), include_orphans=False).filter(F.col("seconds") != 0)
    pairs = pairs.withColumn("kmh", F.col("segment_km") / (F.col("seconds") / F.lit(3600.0)))
    slow = F.sum(F.when(F.col("kmh") < stop_kmh, F.col("seconds")).otherwise(0))
    profile = pairs.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("segments"),
        F.percentile("kmh", F.array(F.lit(0.5), F.lit(0.85), F.lit(0.95))).alias("q"),
        (slow / F.sum("seconds")).alias("stop_share"),
    )
    return activities.select(F.col("id").alias("activity_id")).join(profile, "activity_id", "left").select(
        "activity_id",
        F.coalesce("segments", F.lit(0)).cast("bigint").alias("segments"),
        F.col("q")[0].alias("p50_kmh"),
        F.col("q")[1].alias("p85_kmh"),
        F.col("q")[2].alias("p95_kmh"),
        "stop_share",
    )


def gps_jumps(points: DataFrame, max_kmh: float = 1000.0) -> DataFrame:
    """Fixes implying impossible movement from the previous fix of their activity."""
    sp = segment_speeds(points)
    jump = (F.col("speed_kmh") > F.lit(max_kmh)) | (
        (F.col("seconds") == 0) & (F.col("segment_km") > F.lit(1.0))
    )
    return sp.filter(jump).select("id", "activity_id", "segment_km", "seconds")
