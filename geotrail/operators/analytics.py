"""The stored-table analyses: counts, rankings, modes, years, distance, climb.

Each function takes the stored tables as DataFrames and returns a small
result DataFrame. Rankings break ties explicitly so results are stable.
Aggregation happens per activity before joining to activities wherever the
point table is involved, so the join sees one row per activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import BOX_HALF_WIDTH, BOX_LAT, BOX_LON, box_prefilter, haversine_km, in_box
from geotrail.functions.text import lower_mode
from geotrail.functions.timecols import hour_start, whole_hours, whole_minutes, year_of
from geotrail.operators.sequences import with_previous


def _tagged_counts(**tables: DataFrame) -> DataFrame:
    """One row with the row count of each named table.

    Each table contributes a one-row partial count tagged with its name; the
    small union is folded by a single aggregation, so no join is needed.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n") for name, df in tables.items()
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.agg(*[F.sum(F.when(F.col("t") == name, F.col("n"))).cast("bigint").alias(name) for name in tables])


def count_entries(users: DataFrame, activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Row counts of the three tables in one row."""
    return _tagged_counts(users=users, activities=activities, trackpoints=trackpoints)


def avg_activities_per_user(users: DataFrame, activities: DataFrame) -> DataFrame:
    """Activities divided by all users (inactive ones too), half-up to 4 places.

    The division runs in decimal arithmetic so that the half-up rounding is
    exact; NULL when there are no users.
    """
    c = _tagged_counts(a=activities, u=users)
    avg = F.round(
        F.try_divide(F.col("a").cast("decimal(20,0)"), F.col("u").cast("decimal(20,0)")), 4
    ).cast("double")
    return c.select(avg.alias("avg_activities"))


def top_users_by_activity(activities: DataFrame, k: int = 20) -> DataFrame:
    """The k users with most activities; ties by user id, NULL user last."""
    return (
        activities.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("activity_count"))
        .orderBy(F.col("activity_count").desc(), F.col("user_id").asc_nulls_last())
        .limit(k)
    )


def users_by_mode(activities: DataFrame, mode: str = "taxi") -> DataFrame:
    """Distinct users with at least one activity of `mode` (case-insensitive)."""
    return (
        activities.filter(lower_mode() == F.lower(F.lit(mode)))
        .select("user_id")
        .distinct()
    )


def mode_counts(activities: DataFrame) -> DataFrame:
    """Activities per lower-cased mode, most frequent first; NULL modes left out."""
    return (
        activities.select(lower_mode().alias("transportation_mode"))
        .filter(F.col("transportation_mode").isNotNull())
        .groupBy("transportation_mode")
        .agg(F.count(F.lit(1)).alias("activity_count"))
        .orderBy(F.col("activity_count").desc(), F.col("transportation_mode").asc())
    )


def year_most_activities(activities: DataFrame) -> DataFrame:
    """The start year with most activities; ties to the earliest, NULL last."""
    return (
        activities.groupBy(year_of("start_date_time").alias("year"))
        .agg(F.count(F.lit(1)).alias("activity_count"))
        .orderBy(F.col("activity_count").desc(), F.col("year").asc_nulls_last())
        .limit(1)
    )


def year_most_hours(activities: DataFrame) -> DataFrame:
    """The start year with most recorded whole hours (truncated per activity)."""
    return (
        activities.groupBy(year_of("start_date_time").alias("year"))
        .agg(F.sum(whole_hours("start_date_time", "end_date_time")).cast("bigint").alias("total_hours"))
        .orderBy(F.col("total_hours").desc_nulls_last(), F.col("year").asc_nulls_last())
        .limit(1)
    )


def walk_path_points(
    activities: DataFrame,
    trackpoints: DataFrame,
    user_id: str,
    mode: str,
    year: int,
) -> DataFrame:
    """Points of one user's activities of one mode starting in one year."""
    start = F.col("start_date_time")
    acts = activities.filter(
        (F.col("user_id") == F.lit(user_id))
        & (lower_mode() == F.lower(F.lit(mode)))
        # Plain range on the start time so the Parquet scan can skip row groups.
        & (start >= F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz"))
        & (start < F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz"))
    ).select(F.col("id").alias("activity_id"))
    pts = trackpoints.filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("date_time").isNotNull()
    ).select("id", "activity_id", "latitude", "longitude", "date_time")
    return pts.join(acts, "activity_id", "left_semi")


def total_distance(
    activities: DataFrame,
    trackpoints: DataFrame,
    user_id: str = "112",
    mode: str = "walk",
    year: int = 2008,
    per_activity: bool = False,
) -> DataFrame:
    """Distance one user travelled in one mode during one year.

    By default the chosen points form one time-ordered path, so the jumps
    between activities count. That path may be long, so it is cut into hours:
    one pass gives the distance inside each hour with its first and last
    point, and the hours are then linked. With `per_activity` only pairs
    within an activity count.
    """
    pts = walk_path_points(activities, trackpoints, user_id, mode, year)
    part = F.col("activity_id") if per_activity else hour_start("date_time")
    pts = pts.withColumn("__part", part)
    w = Window.partitionBy("__part").orderBy("date_time", "id")
    pairs = pts.select(
        "*",
        F.lag("latitude").over(w).alias("plat"),
        F.lag("longitude").over(w).alias("plon"),
    )
    place, key = F.struct("latitude", "longitude"), F.struct("date_time", "id")
    parts = pairs.groupBy("__part").agg(
        F.sum(haversine_km("plat", "plon", "latitude", "longitude")).alias("d"),
        F.min_by(place, key).alias("first"),
        F.max_by(place, key).alias("last"),
    )
    if not per_activity:
        before = F.lag("last").over(Window.orderBy("__part"))  # one row per hour: small
        link = haversine_km(before["latitude"], before["longitude"], F.col("first.latitude"), F.col("first.longitude"))
        parts = parts.select((F.coalesce("d", F.lit(0.0)) + F.coalesce(link, F.lit(0.0))).alias("d"))
    total = parts.agg(F.coalesce(F.sum("d"), F.lit(0.0)).alias("distance_km"))
    return total.select(F.lit(user_id).alias("user_id"), "distance_km")


def altitude_gain_per_activity(trackpoints: DataFrame) -> DataFrame:
    """Climb per activity: sum of max(0, step) between consecutive valid points by id.

    Invalid altitudes (NULL or -777 and below) are removed first, so a climb
    bridges them. NULL when the activity has valid points but no pair.
    """
    valid = trackpoints.filter(
        F.col("altitude").isNotNull() & (F.col("altitude") > -777) & F.col("activity_id").isNotNull()
    ).select("id", "activity_id", F.col("altitude").cast("bigint").alias("altitude"))
    w = Window.partitionBy("activity_id").orderBy("id")
    step = F.col("altitude") - F.lag("altitude").over(w)
    gains = valid.select("activity_id", F.when(step.isNotNull(), F.greatest(F.lit(0), step)).alias("gain"))
    return gains.groupBy("activity_id").agg(F.sum("gain").cast("bigint").alias("altitude_gain"))


def top_altitude_gain(activities: DataFrame, trackpoints: DataFrame, k: int = 20) -> DataFrame:
    """The k users with the largest total climb; NULL totals last, ties by user."""
    per_act = altitude_gain_per_activity(trackpoints)
    acts = activities.select(F.col("id").alias("activity_id"), "user_id")
    return (
        per_act.join(acts, "activity_id")
        .groupBy("user_id")
        .agg(F.sum("altitude_gain").cast("bigint").alias("total_altitude_gain"))
        .orderBy(F.col("total_altitude_gain").desc_nulls_last(), F.col("user_id").asc_nulls_last())
        .limit(k)
    )


ID_RANGE = 1 << 20


def backward_time_jumps(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Per user, pairs of points with adjacent ids where the lower id is 6+ minutes later.

    This is the literal "invalid activity" rule: p.id = q.id + 1 across any
    activities, counted when q is at least 360 s after p (whole minutes > 5),
    charged to p's user. Points are scanned in id ranges by one window; the
    last point of each range is also copied into the next range, so pairs
    across a range boundary are seen too. One shuffle, no self-join. Counts
    are taken per activity before the join to activities.
    """
    pts = trackpoints.filter(F.col("id").isNotNull()).select("id", "activity_id", "date_time")
    b = F.floor(F.col("id") / F.lit(ID_RANGE))
    last_of_range = (F.col("id") + 1) % F.lit(ID_RANGE) == 0
    copies = F.when(
        last_of_range, F.array(F.struct(b.alias("b"), F.lit(False).alias("carry")), F.struct((b + 1).alias("b"), F.lit(True).alias("carry")))
    ).otherwise(F.array(F.struct(b.alias("b"), F.lit(False).alias("carry"))))
    rows = pts.select("*", F.explode(copies).alias("c")).select("id", "activity_id", "date_time", "c.b", "c.carry")
    w = Window.partitionBy("b").orderBy("id")
    x = rows.select(
        "*", F.lag("id").over(w).alias("prev_id"), F.lag("date_time").over(w).alias("prev_time")
    )
    pairs = x.filter(
        ~F.col("carry")
        & (F.col("prev_id") == F.col("id") - 1)
        & (whole_minutes("date_time", "prev_time") > 5)
    )
    per_act = pairs.groupBy("activity_id").agg(F.count(F.lit(1)).alias("n"))
    acts = activities.select(F.col("id").alias("activity_id"), "user_id")
    return (
        per_act.join(acts, "activity_id")
        .groupBy("user_id")
        .agg(F.sum("n").cast("bigint").alias("invalid_activities"))
    )


def gap_pairs(trackpoints: DataFrame, min_minutes_exclusive: int = 5) -> DataFrame:
    """Consecutive pairs by id within an activity with a forward gap of 360 s or more."""
    pts = trackpoints.select("id", "activity_id", "date_time")
    pairs = with_previous(pts, "id", carried=["id", "date_time"], include_orphans=False)
    return pairs.filter(
        F.col("date_time").isNotNull()
        & F.col("prev_date_time").isNotNull()
        & (whole_minutes("prev_date_time", "date_time") > min_minutes_exclusive)
    )


def invalid_activities(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Per user, distinct activities containing a forward gap over five whole minutes."""
    bad = gap_pairs(trackpoints).select("activity_id").distinct()
    acts = activities.select(F.col("id").alias("activity_id"), "user_id")
    return (
        bad.join(acts, "activity_id")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("invalid_activities"))
    )


def users_in_box(
    activities: DataFrame,
    trackpoints: DataFrame,
    lat0: float = BOX_LAT,
    lon0: float = BOX_LON,
    d: float = BOX_HALF_WIDTH,
) -> DataFrame:
    """Distinct users with a point strictly inside the box around (lat0, lon0)."""
    hits = (
        trackpoints.filter(box_prefilter("latitude", "longitude", lat0, lon0, d))
        .filter(in_box("latitude", "longitude", lat0, lon0, d))
        .select(F.col("activity_id").alias("id"))
    )
    return activities.join(hits, "id", "left_semi").select("user_id").distinct()


def most_used_mode(activities: DataFrame) -> DataFrame:
    """Each user's most frequent lower-cased mode; ties to the alphabetically first."""
    counts = (
        activities.select("user_id", lower_mode().alias("transportation_mode"))
        .filter(F.col("transportation_mode").isNotNull())
        .groupBy("user_id", "transportation_mode")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per (user, mode): small, so the per-user window is cheap.
    w = Window.partitionBy("user_id").orderBy(F.col("n").desc(), F.col("transportation_mode").asc())
    return (
        counts.withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") == 1)
        .select("user_id", "transportation_mode")
    )
