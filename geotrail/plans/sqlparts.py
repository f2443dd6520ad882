"""SQL fragments shared by the check queries (DuckDB dialect)."""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle km on a 6371 km sphere, atan2 form, term clamped to [0, 1]."""
    a = (
        f"least(greatest(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * "
        f"cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2), 0.0), 1.0)"
    )
    return f"(6371.0 * (2 * atan2(sqrt({a}), sqrt(1 - {a}))))"


# Consecutive pairs within an activity in (date_time, id) order, keeping only
# pairs whose two points have coordinates and times.
SEGMENTS_CTE = f"""
seg_all AS (
  SELECT id, activity_id, latitude, longitude, date_time,
         lag(id) OVER w AS prev_id,
         lag(latitude) OVER w AS prev_latitude,
         lag(longitude) OVER w AS prev_longitude,
         lag(date_time) OVER w AS prev_date_time
  FROM trackpoints
  WINDOW w AS (PARTITION BY activity_id ORDER BY date_time ASC NULLS FIRST, id ASC)
),
seg AS (
  SELECT *, {haversine_sql('prev_latitude', 'prev_longitude', 'latitude', 'longitude')} AS segment_km,
         date_sub('second', prev_date_time, date_time) AS seconds
  FROM seg_all
  WHERE prev_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND prev_latitude IS NOT NULL AND prev_longitude IS NOT NULL
    AND date_time IS NOT NULL AND prev_date_time IS NOT NULL
)
"""
