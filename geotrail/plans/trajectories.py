"""Jobs over trajectories: segments, gaps, trips, profiles, grids, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotrail.operators import profiles as P
from geotrail.operators import quality as Q
from geotrail.operators import sequences as S
from geotrail.operators import spatial as SP
from geotrail.operators import trajectories as T
from geotrail.plans.sqlparts import SEGMENTS_CTE, haversine_sql
from geotrail.sources.tables import read_table


def _t(spark, table_dir, *names):
    return [read_table(spark, table_dir, n) for n in names]


def segment_distances(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every trackpoint with the distance from the previous point of its activity."""
    return S.segment_distances(read_table(spark, table_dir, "trackpoints"))


SEGMENT_DISTANCES_SQL = f"""
SELECT id, activity_id,
  CASE WHEN prev_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND plat IS NOT NULL AND plon IS NOT NULL
       THEN {haversine_sql('plat', 'plon', 'latitude', 'longitude')} END AS segment_km
FROM (SELECT *, lag(id) OVER w AS prev_id, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
      FROM trackpoints WINDOW w AS (PARTITION BY activity_id ORDER BY date_time ASC NULLS FIRST, id ASC))
"""


def segment_speeds(spark: SparkSession, table_dir: str) -> DataFrame:
    """Speed between every pair of consecutive points of an activity."""
    return S.segment_speeds(read_table(spark, table_dir, "trackpoints"))


SEGMENT_SPEEDS_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT id, activity_id, segment_km, seconds,
       CASE WHEN seconds <> 0 THEN segment_km / (seconds / 3600.0) END AS speed_kmh
FROM seg
"""


def activity_speed_profile(spark: SparkSession, table_dir: str, stop_kmh: float = 1.0) -> DataFrame:
    """Speed distribution of every activity: median, 85th and 95th percentile and share of time stopped."""
    return S.activity_speed_profile(*_t(spark, table_dir, "activities", "trackpoints"), stop_kmh)


ACTIVITY_SPEED_PROFILE_SQL = f"""
WITH {SEGMENTS_CTE},
v AS (SELECT activity_id, seconds, segment_km / (seconds / 3600.0) AS kmh FROM seg WHERE seconds <> 0)
SELECT a.id AS activity_id, count(v.kmh) AS segments, quantile_cont(v.kmh, 0.5) AS p50_kmh,
       quantile_cont(v.kmh, 0.85) AS p85_kmh, quantile_cont(v.kmh, 0.95) AS p95_kmh,
       CAST(sum(CASE WHEN v.kmh < 1 THEN v.seconds WHEN v.kmh IS NOT NULL THEN 0 END) AS DOUBLE) / sum(v.seconds) AS stop_share
FROM (SELECT row_number() OVER () AS row_no, id FROM activities) a LEFT JOIN v ON v.activity_id = a.id
GROUP BY a.row_no, a.id
"""


def gps_jumps(spark: SparkSession, table_dir: str, max_kmh: float = 1000.0) -> DataFrame:
    """Fixes implying impossible movement from the previous fix."""
    return S.gps_jumps(read_table(spark, table_dir, "trackpoints"), max_kmh)


GPS_JUMPS_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT id, activity_id, segment_km, seconds FROM seg
WHERE (seconds <> 0 AND segment_km / (seconds / 3600.0) > 1000) OR (seconds = 0 AND segment_km > 1.0)
"""


def recording_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every recording gap longer than five whole minutes inside an activity."""
    return T.recording_gaps(*_t(spark, table_dir, "activities", "trackpoints"))


RECORDING_GAPS_SQL = """
WITH g AS (
  SELECT id, activity_id, date_time, lag(date_time) OVER (PARTITION BY activity_id ORDER BY id) AS prev
  FROM trackpoints
)
SELECT g.id, g.activity_id, a.user_id, g.prev AS gap_start, g.date_time AS gap_end,
       date_sub('second', g.prev, g.date_time) AS gap_seconds
FROM g LEFT JOIN activities a ON a.id = g.activity_id
WHERE g.prev IS NOT NULL AND g.date_time IS NOT NULL AND date_sub('minute', g.prev, g.date_time) > 5
"""


def split_trips_at_gaps(spark: SparkSession, table_dir: str, max_gap_s: int = 300) -> DataFrame:
    """Trips inside activities, split where recording pauses over five minutes."""
    return T.split_trips_at_gaps(read_table(spark, table_dir, "trackpoints"), max_gap_s)


SPLIT_TRIPS_AT_GAPS_SQL = """
WITH o AS (
  SELECT activity_id, id, date_time,
         CASE WHEN lag(date_time) OVER w IS NULL
                OR date_sub('second', lag(date_time) OVER w, date_time) > 300 THEN 1 ELSE 0 END AS brk
  FROM trackpoints WHERE date_time IS NOT NULL
  WINDOW w AS (PARTITION BY activity_id ORDER BY date_time, id)
), n AS (
  SELECT activity_id, date_time,
         CAST(sum(brk) OVER (PARTITION BY activity_id ORDER BY date_time, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS trip_no
  FROM o
)
SELECT activity_id, trip_no, min(date_time) AS start_time, max(date_time) AS end_time, count(*) AS points
FROM n GROUP BY activity_id, trip_no
"""


def downsample_trajectories(spark: SparkSession, table_dir: str, interval_s: int = 60) -> DataFrame:
    """At most one fix per minute bucket per activity."""
    return T.downsample_trajectories(read_table(spark, table_dir, "trackpoints"), interval_s)


DOWNSAMPLE_TRAJECTORIES_SQL = """
WITH b AS (
  SELECT *, row_number() OVER (PARTITION BY activity_id, bucket ORDER BY date_time, id) AS rn FROM (
    SELECT *, floor(date_sub('second', first_t, date_time) / 60) AS bucket FROM (
    SELECT *, first_value(date_time) OVER (PARTITION BY activity_id ORDER BY date_time, id) AS first_t
    FROM trackpoints WHERE date_time IS NOT NULL))
)
SELECT id, activity_id, latitude, longitude, altitude, date_time FROM b WHERE rn = 1
"""


def box_dwell_time(spark: SparkSession, table_dir: str) -> DataFrame:
    """Time each user spent inside the palace-square box."""
    return T.box_dwell_time(*_t(spark, table_dir, "activities", "trackpoints"))


BOX_DWELL_TIME_SQL = """
WITH p AS (
  SELECT id, activity_id, date_time,
         coalesce(abs(latitude - 39.916) < 0.005 AND abs(longitude - 116.397) < 0.005, false) AS inside
  FROM trackpoints WHERE date_time IS NOT NULL
), q AS (
  SELECT *, lag(inside) OVER w AS pin, lag(date_time) OVER w AS pt FROM p
  WINDOW w AS (PARTITION BY activity_id ORDER BY date_time, id)
)
SELECT a.user_id, sum(CASE WHEN inside THEN 1 ELSE 0 END) AS in_box_points,
       CAST(coalesce(sum(CASE WHEN inside AND pin THEN date_sub('second', pt, date_time) END), 0) AS BIGINT) AS in_box_seconds
FROM q JOIN activities a ON a.id = q.activity_id
GROUP BY a.user_id HAVING sum(CASE WHEN inside THEN 1 ELSE 0 END) > 0
"""


def activity_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-activity profile: counts, span, path length, climb and bounding box."""
    return T.activity_summary(*_t(spark, table_dir, "activities", "trackpoints"))


ACTIVITY_SUMMARY_SQL = f"""
WITH p AS (
  SELECT *, lag(latitude) OVER wt AS plat, lag(longitude) OVER wt AS plon
  FROM trackpoints WHERE activity_id IS NOT NULL
  WINDOW wt AS (PARTITION BY activity_id ORDER BY date_time ASC NULLS FIRST, id ASC)
), v AS (
  SELECT activity_id, altitude - lag(altitude) OVER (PARTITION BY activity_id ORDER BY id) AS step
  FROM trackpoints WHERE activity_id IS NOT NULL AND altitude IS NOT NULL AND altitude > -777
), g AS (
  SELECT activity_id, CAST(sum(CASE WHEN step IS NULL THEN NULL ELSE greatest(0, step) END) AS BIGINT) AS gain
  FROM v GROUP BY activity_id
), s AS (
  SELECT activity_id, count(*) AS points,
         sum(CASE WHEN altitude IS NOT NULL AND altitude > -777 THEN 1 ELSE 0 END) AS valid_altitude_points,
         min(date_time) AS first_time, max(date_time) AS last_time,
         coalesce(sum(CASE WHEN plat IS NOT NULL AND plon IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
                      THEN {haversine_sql('plat', 'plon', 'latitude', 'longitude')} END), 0.0) AS path_km,
         min(latitude) AS min_latitude, max(latitude) AS max_latitude,
         min(longitude) AS min_longitude, max(longitude) AS max_longitude
  FROM p GROUP BY activity_id
)
SELECT a.id AS activity_id, a.user_id, lower(a.transportation_mode) AS mode,
       coalesce(s.points, 0) AS points, CAST(coalesce(s.valid_altitude_points, 0) AS BIGINT) AS valid_altitude_points,
       s.first_time, s.last_time, coalesce(s.path_km, 0.0) AS path_km, g.gain AS altitude_gain,
       s.min_latitude, s.max_latitude, s.min_longitude, s.max_longitude
FROM activities a LEFT JOIN s ON s.activity_id = a.id LEFT JOIN g ON g.activity_id = a.id
"""


def daily_distance_per_user(spark: SparkSession, table_dir: str) -> DataFrame:
    """Kilometres travelled per user and calendar day."""
    return P.daily_distance_per_user(*_t(spark, table_dir, "activities", "trackpoints"))


DAILY_DISTANCE_PER_USER_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT a.user_id, CAST(seg.date_time AS DATE) AS day, sum(segment_km) AS distance_km, count(*) AS pairs
FROM seg JOIN activities a ON a.id = seg.activity_id
GROUP BY 1, 2
"""


def top_users_by_distance(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """The twenty users who travelled the furthest."""
    return P.top_users_by_distance(*_t(spark, table_dir, "activities", "trackpoints"), k)


TOP_USERS_BY_DISTANCE_SQL = f"""
WITH {SEGMENTS_CTE},
per AS (SELECT activity_id, sum(segment_km) AS km FROM seg GROUP BY 1)
SELECT a.user_id, coalesce(sum(per.km), 0.0) AS distance_km
FROM activities a LEFT JOIN per ON per.activity_id = a.id
GROUP BY a.user_id ORDER BY distance_km DESC, a.user_id ASC NULLS LAST LIMIT 20
"""


def user_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """One profile row per user."""
    return P.user_summary(*_t(spark, table_dir, "users", "activities", "trackpoints"))


USER_SUMMARY_SQL = f"""
WITH {SEGMENTS_CTE},
per AS (SELECT activity_id, sum(segment_km) AS km FROM seg GROUP BY 1),
pc AS (SELECT activity_id, count(*) AS n FROM trackpoints GROUP BY 1),
ua AS (
  SELECT a.user_id, count(*) AS activities, coalesce(sum(pc.n), 0) AS points,
         min(start_date_time) AS first_start, max(start_date_time) AS last_start,
         coalesce(sum(date_sub('hour', start_date_time, end_date_time)), 0) AS total_hours,
         count(DISTINCT lower(transportation_mode)) AS modes, coalesce(sum(per.km), 0.0) AS distance_km
  FROM activities a LEFT JOIN per ON per.activity_id = a.id LEFT JOIN pc ON pc.activity_id = a.id
  GROUP BY a.user_id
)
SELECT u.id AS user_id, coalesce(ua.activities, 0) AS activities, CAST(coalesce(ua.points, 0) AS BIGINT) AS points,
       ua.first_start, ua.last_start, CAST(coalesce(ua.total_hours, 0) AS BIGINT) AS total_hours,
       coalesce(ua.modes, 0) AS modes, coalesce(ua.distance_km, 0.0) AS distance_km
FROM users u LEFT JOIN ua ON ua.user_id = u.id
"""


def user_year_mode_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Activities, whole hours and distance per user, start year and mode."""
    return P.user_year_mode_stats(*_t(spark, table_dir, "activities", "trackpoints"))


USER_YEAR_MODE_STATS_SQL = f"""
WITH {SEGMENTS_CTE},
per AS (SELECT activity_id, sum(segment_km) AS km FROM seg GROUP BY 1)
SELECT a.user_id, CAST(year(a.start_date_time) AS BIGINT) AS year, lower(a.transportation_mode) AS transportation_mode,
       count(*) AS activities,
       CAST(coalesce(sum(date_sub('hour', start_date_time, end_date_time)), 0) AS BIGINT) AS total_hours,
       coalesce(sum(per.km), 0.0) AS distance_km
FROM activities a LEFT JOIN per ON per.activity_id = a.id
GROUP BY 1, 2, 3
"""


def user_radius_of_gyration(spark: SparkSession, table_dir: str) -> DataFrame:
    """Root-mean-square distance of each user's fixes from their centre."""
    return P.user_radius_of_gyration(*_t(spark, table_dir, "activities", "trackpoints"))


USER_RADIUS_OF_GYRATION_SQL = f"""
WITH p AS (
  SELECT a.user_id, t.latitude, t.longitude FROM trackpoints t JOIN activities a ON a.id = t.activity_id
  WHERE t.latitude IS NOT NULL AND t.longitude IS NOT NULL
), c AS (
  SELECT user_id, count(*) AS points, avg(latitude) AS clat, avg(longitude) AS clon FROM p GROUP BY 1
)
SELECT c.user_id, c.points, c.clat AS center_lat, c.clon AS center_lon,
       sqrt(avg(pow({haversine_sql('p.latitude', 'p.longitude', 'c.clat', 'c.clon')}, 2))) AS rg_km
FROM p JOIN c ON c.user_id IS NOT DISTINCT FROM p.user_id
GROUP BY c.user_id, c.points, c.clat, c.clon
"""


def monthly_active_users(spark: SparkSession, table_dir: str) -> DataFrame:
    """Active users and activities per calendar month."""
    return P.monthly_active_users(read_table(spark, table_dir, "activities"))


MONTHLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('month', start_date_time) AS DATE) AS month, count(*) AS activities,
       count(DISTINCT user_id) AS active_users
FROM activities WHERE start_date_time IS NOT NULL GROUP BY 1
"""


def mode_share_by_month(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly transport-mode mix."""
    return P.mode_share_by_month(read_table(spark, table_dir, "activities"))


MODE_SHARE_BY_MONTH_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', start_date_time) AS DATE) AS month,
         lower(transportation_mode) AS transportation_mode, count(*) AS activities
  FROM activities WHERE start_date_time IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(activities AS DOUBLE) / sum(activities) OVER (PARTITION BY month) AS share FROM m
"""


def hourly_activity_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Activity starts by weekday and hour of day."""
    return P.hourly_activity_profile(read_table(spark, table_dir, "activities"))


HOURLY_ACTIVITY_PROFILE_SQL = """
SELECT CAST(isodow(start_date_time) AS INTEGER) AS weekday, CAST(hour(start_date_time) AS INTEGER) AS hour,
       count(*) AS activities, count(DISTINCT user_id) AS distinct_users
FROM activities WHERE start_date_time IS NOT NULL GROUP BY 1, 2
"""


def mode_transitions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts of consecutive activity pairs by their modes."""
    return P.mode_transitions(read_table(spark, table_dir, "activities"))


MODE_TRANSITIONS_SQL = """
WITH o AS (
  SELECT user_id, lower(transportation_mode) AS m,
         lag(lower(transportation_mode)) OVER (PARTITION BY user_id ORDER BY start_date_time, id) AS pm
  FROM activities WHERE transportation_mode IS NOT NULL AND start_date_time IS NOT NULL
)
SELECT pm AS from_mode, m AS to_mode, count(*) AS transitions, count(DISTINCT user_id) AS users
FROM o WHERE pm IS NOT NULL GROUP BY 1, 2
"""


def approx_duration_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate quartiles of activity duration per mode."""
    return P.approx_duration_quantiles(read_table(spark, table_dir, "activities"))


def approx_speed_percentiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of segment speed per mode."""
    return SP.approx_speed_percentiles(*_t(spark, table_dir, "activities", "trackpoints"))


def grid_visit_counts(spark: SparkSession, table_dir: str, cell: float = 0.01) -> DataFrame:
    """Points, activities and distinct users per 0.01-degree grid cell."""
    return SP.grid_visit_counts(*_t(spark, table_dir, "activities", "trackpoints"), cell)


GRID_VISIT_COUNTS_SQL = """
SELECT CAST(floor(t.longitude / 0.01) AS BIGINT) AS cell_x, CAST(floor(t.latitude / 0.01) AS BIGINT) AS cell_y,
       count(*) AS points, count(DISTINCT t.activity_id) AS activities, count(DISTINCT a.user_id) AS users
FROM trackpoints t LEFT JOIN activities a ON a.id = t.activity_id
WHERE t.latitude IS NOT NULL AND t.longitude IS NOT NULL
GROUP BY 1, 2
"""


def approx_distinct_users_per_cell(spark: SparkSession, table_dir: str, cell: float = 0.01) -> DataFrame:
    """Approximate distinct users per grid cell, with exact point counts."""
    return SP.approx_distinct_users_per_cell(*_t(spark, table_dir, "activities", "trackpoints"), cell)


def origin_destination_matrix(spark: SparkSession, table_dir: str, cell: float = 0.01) -> DataFrame:
    """Activities counted by the grid cells of their first and last fix."""
    return SP.origin_destination_matrix(*_t(spark, table_dir, "activities", "trackpoints"), cell)


ORIGIN_DESTINATION_MATRIX_SQL = """
WITH p AS (
  SELECT activity_id,
         arg_min(struct_pack(lat := latitude, lon := longitude), struct_pack(t := date_time, i := id)) AS o,
         arg_max(struct_pack(lat := latitude, lon := longitude), struct_pack(t := date_time, i := id)) AS d
  FROM trackpoints WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND date_time IS NOT NULL
  GROUP BY activity_id
)
SELECT CAST(floor(o.lon / 0.01) AS BIGINT) AS origin_x, CAST(floor(o.lat / 0.01) AS BIGINT) AS origin_y,
       CAST(floor(d.lon / 0.01) AS BIGINT) AS dest_x, CAST(floor(d.lat / 0.01) AS BIGINT) AS dest_y,
       lower(a.transportation_mode) AS transportation_mode, count(*) AS activities,
       count(DISTINCT a.user_id) AS users
FROM p JOIN activities a ON a.id = p.activity_id
GROUP BY 1, 2, 3, 4, 5
"""


def co_location_pairs(spark: SparkSession, table_dir: str, cell: float = 0.001, window_s: int = 600) -> DataFrame:
    """Pairs of users in the same cell of `cell` degrees during the same `window_s` seconds."""
    return SP.co_location_pairs(*_t(spark, table_dir, "activities", "trackpoints"), cell, window_s)


CO_LOCATION_PAIRS_SQL = """
WITH p AS (
  SELECT DISTINCT CAST(floor(t.longitude / 0.001) AS BIGINT) AS cx, CAST(floor(t.latitude / 0.001) AS BIGINT) AS cy,
         CAST(floor(epoch(t.date_time) / 600) AS BIGINT) AS win, a.user_id
  FROM trackpoints t JOIN activities a ON a.id = t.activity_id
  WHERE t.latitude IS NOT NULL AND t.longitude IS NOT NULL AND t.date_time IS NOT NULL AND a.user_id IS NOT NULL
)
SELECT x.user_id AS user_a, y.user_id AS user_b, count(*) AS meetings,
       CAST(to_timestamp(min(x.win) * 600) AS TIMESTAMP) AS first_meeting
FROM p x JOIN p y ON x.cx = y.cx AND x.cy = y.cy AND x.win = y.win AND x.user_id < y.user_id
GROUP BY 1, 2
"""


def activity_overlaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Activities of one user whose recorded time spans overlap."""
    return Q.activity_overlaps(read_table(spark, table_dir, "activities"))


ACTIVITY_OVERLAPS_SQL = """
SELECT a.id AS id_a, b.id AS id_b, a.user_id,
       date_sub('second', greatest(a.start_date_time, b.start_date_time), least(a.end_date_time, b.end_date_time)) AS overlap_seconds
FROM activities a JOIN activities b ON a.user_id = b.user_id AND a.id < b.id
WHERE b.start_date_time < a.end_date_time AND a.start_date_time < b.end_date_time
"""


def duplicate_trackpoints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fixes repeated within an activity under different ids."""
    return Q.duplicate_trackpoints(read_table(spark, table_dir, "trackpoints"))


DUPLICATE_TRACKPOINTS_SQL = """
SELECT min(id) AS keep_id, activity_id, date_time, latitude, longitude, altitude, count(*) AS copies
FROM trackpoints GROUP BY activity_id, date_time, latitude, longitude, altitude HAVING count(*) >= 2
"""


def data_quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts of known defects of the stored tables, one row per check."""
    return Q.data_quality_report(*_t(spark, table_dir, "users", "activities", "trackpoints"))


DATA_QUALITY_REPORT_SQL = """
WITH s AS (
  SELECT date_time, lag(date_time) OVER (PARTITION BY activity_id ORDER BY id) AS prev FROM trackpoints
)
SELECT * FROM (VALUES
 ('activities_null_mode', (SELECT count(*) FROM activities WHERE transportation_mode IS NULL)),
 ('activities_end_before_start', (SELECT count(*) FROM activities WHERE end_date_time < start_date_time)),
 ('activities_unknown_user', (SELECT count(*) FROM activities WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))),
 ('activities_without_points', (SELECT count(*) FROM activities WHERE id IS NULL OR id NOT IN (SELECT activity_id FROM trackpoints WHERE activity_id IS NOT NULL))),
 ('points_invalid_altitude', (SELECT count(*) FROM trackpoints WHERE altitude <= -777)),
 ('points_null_altitude', (SELECT count(*) FROM trackpoints WHERE altitude IS NULL)),
 ('points_unknown_activity', (SELECT count(*) FROM trackpoints WHERE activity_id IS NULL OR activity_id NOT IN (SELECT id FROM activities WHERE id IS NOT NULL))),
 ('points_backward_step', (SELECT count(*) FROM s WHERE date_time < prev)),
 ('points_gap_over_5min', (SELECT count(*) FROM s WHERE date_sub('minute', prev, date_time) > 5)),
 ('points_repeated', (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM trackpoints GROUP BY activity_id, date_time, latitude, longitude, altitude)))
) v("check", "rows")
"""


def sample_trackpoints(spark: SparkSession, table_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of trackpoints chosen by a hash of seed and id."""
    return Q.sample_trackpoints(read_table(spark, table_dir, "trackpoints"), fraction, seed)
