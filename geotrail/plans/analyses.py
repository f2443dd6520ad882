"""The twelve stored-table analyses and the corrected invalid-activity count.

Each job reads `users`, `activities` and/or `trackpoints` from a table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotrail.operators import analytics as A
from geotrail.plans.sqlparts import haversine_sql
from geotrail.sources.tables import read_table


def _t(spark: SparkSession, table_dir: str, *names: str):
    return [read_table(spark, table_dir, n) for n in names]


def count_entries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Row counts of users, activities and trackpoints."""
    return A.count_entries(*_t(spark, table_dir, "users", "activities", "trackpoints"))


COUNT_ENTRIES_SQL = """
SELECT (SELECT count(*) FROM users) AS users,
       (SELECT count(*) FROM activities) AS activities,
       (SELECT count(*) FROM trackpoints) AS trackpoints
"""


def avg_activities_per_user(spark: SparkSession, table_dir: str) -> DataFrame:
    """Average activities per user, inactive users included."""
    return A.avg_activities_per_user(*_t(spark, table_dir, "users", "activities"))


AVG_ACTIVITIES_PER_USER_SQL = """
SELECT CAST(round(CAST((SELECT count(*) FROM activities) AS DECIMAL(38,10))
             / nullif((SELECT count(*) FROM users), 0), 4) AS DOUBLE) AS avg_activities
"""


def top_users_by_activity(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """The twenty users with the most activities."""
    return A.top_users_by_activity(read_table(spark, table_dir, "activities"), k)


TOP_USERS_BY_ACTIVITY_SQL = """
SELECT user_id, count(*) AS activity_count FROM activities
GROUP BY user_id ORDER BY activity_count DESC, user_id ASC NULLS LAST LIMIT 20
"""


def users_by_mode(spark: SparkSession, table_dir: str, mode: str = "taxi") -> DataFrame:
    """Distinct users with an activity of the given mode (taxi by default)."""
    return A.users_by_mode(read_table(spark, table_dir, "activities"), mode)


USERS_BY_MODE_SQL = """
SELECT DISTINCT user_id FROM activities WHERE lower(transportation_mode) = 'taxi'
"""


def mode_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Activities per transport mode, most frequent first."""
    return A.mode_counts(read_table(spark, table_dir, "activities"))


MODE_COUNTS_SQL = """
SELECT lower(transportation_mode) AS transportation_mode, count(*) AS activity_count
FROM activities WHERE transportation_mode IS NOT NULL
GROUP BY 1 ORDER BY activity_count DESC, transportation_mode
"""


def year_most_activities(spark: SparkSession, table_dir: str) -> DataFrame:
    """The start year with the most activities."""
    return A.year_most_activities(read_table(spark, table_dir, "activities"))


YEAR_MOST_ACTIVITIES_SQL = """
SELECT CAST(year(start_date_time) AS BIGINT) AS year, count(*) AS activity_count
FROM activities GROUP BY 1 ORDER BY activity_count DESC, year ASC NULLS LAST LIMIT 1
"""


def year_most_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The start year with the most recorded whole hours."""
    return A.year_most_hours(read_table(spark, table_dir, "activities"))


YEAR_MOST_HOURS_SQL = """
SELECT CAST(year(start_date_time) AS BIGINT) AS year,
       CAST(sum(date_sub('hour', start_date_time, end_date_time)) AS BIGINT) AS total_hours
FROM activities GROUP BY 1 ORDER BY total_hours DESC NULLS LAST, year ASC NULLS LAST LIMIT 1
"""


def total_distance(
    spark: SparkSession,
    table_dir: str,
    user_id: str = "112",
    mode: str = "walk",
    year: int = 2008,
    per_activity: bool = False,
) -> DataFrame:
    """Distance one user covered in one mode in one year (user 112 walking in 2008)."""
    acts, pts = _t(spark, table_dir, "activities", "trackpoints")
    return A.total_distance(acts, pts, user_id, mode, year, per_activity)


TOTAL_DISTANCE_SQL = f"""
WITH p AS (
  SELECT t.id, t.latitude, t.longitude, t.date_time
  FROM trackpoints t
  WHERE t.activity_id IN (
    SELECT id FROM activities
    WHERE user_id = '112' AND lower(transportation_mode) = 'walk' AND year(start_date_time) = 2008)
    AND t.latitude IS NOT NULL AND t.longitude IS NOT NULL AND t.date_time IS NOT NULL
), q AS (
  SELECT latitude, longitude,
         lag(latitude) OVER (ORDER BY date_time, id) AS plat,
         lag(longitude) OVER (ORDER BY date_time, id) AS plon
  FROM p
)
SELECT '112' AS user_id,
       coalesce(sum({haversine_sql('plat', 'plon', 'latitude', 'longitude')}), 0.0) AS distance_km
FROM q
"""


def top_altitude_gain(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """The twenty users with the largest total climb."""
    return A.top_altitude_gain(*_t(spark, table_dir, "activities", "trackpoints"), k)


TOP_ALTITUDE_GAIN_SQL = """
WITH v AS (
  SELECT activity_id, altitude - lag(altitude) OVER (PARTITION BY activity_id ORDER BY id) AS step
  FROM trackpoints WHERE altitude IS NOT NULL AND altitude > -777 AND activity_id IS NOT NULL
)
SELECT a.user_id,
       CAST(sum(CASE WHEN step IS NULL THEN NULL ELSE greatest(0, step) END) AS BIGINT) AS total_altitude_gain
FROM v JOIN activities a ON v.activity_id = a.id
GROUP BY a.user_id
ORDER BY total_altitude_gain DESC NULLS LAST, a.user_id ASC NULLS LAST LIMIT 20
"""


def backward_time_jumps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per user, id-adjacent point pairs where the lower id is six minutes or more later."""
    return A.backward_time_jumps(*_t(spark, table_dir, "activities", "trackpoints"))


BACKWARD_TIME_JUMPS_SQL = """
SELECT a.user_id, count(*) AS invalid_activities
FROM trackpoints p
JOIN trackpoints q ON p.id = q.id + 1
JOIN activities a ON a.id = p.activity_id
WHERE date_sub('minute', p.date_time, q.date_time) > 5
GROUP BY a.user_id
"""


def invalid_activities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per user, activities with a recording gap over five whole minutes."""
    return A.invalid_activities(*_t(spark, table_dir, "activities", "trackpoints"))


INVALID_ACTIVITIES_SQL = """
WITH g AS (
  SELECT activity_id, date_time, lag(date_time) OVER (PARTITION BY activity_id ORDER BY id) AS prev
  FROM trackpoints WHERE activity_id IS NOT NULL
)
SELECT a.user_id, count(DISTINCT g.activity_id) AS invalid_activities
FROM g JOIN activities a ON a.id = g.activity_id
WHERE date_sub('minute', prev, date_time) > 5
GROUP BY a.user_id
"""


def users_in_box(
    spark: SparkSession, table_dir: str, lat0: float = A.BOX_LAT, lon0: float = A.BOX_LON, d: float = A.BOX_HALF_WIDTH
) -> DataFrame:
    """Distinct users with a point less than `d` degrees from (lat0, lon0) both ways; the palace square by default."""
    return A.users_in_box(*_t(spark, table_dir, "activities", "trackpoints"), lat0, lon0, d)


USERS_IN_BOX_SQL = """
SELECT DISTINCT a.user_id FROM activities a
WHERE a.id IN (SELECT activity_id FROM trackpoints
               WHERE abs(latitude - 39.916) < 0.005 AND abs(longitude - 116.397) < 0.005)
"""


def most_used_mode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each user's most frequent transport mode."""
    return A.most_used_mode(read_table(spark, table_dir, "activities"))


MOST_USED_MODE_SQL = """
WITH c AS (
  SELECT user_id, lower(transportation_mode) AS m, count(*) AS n FROM activities
  WHERE transportation_mode IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, m AS transportation_mode FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, m ASC) AS rn FROM c)
WHERE rn = 1
"""
