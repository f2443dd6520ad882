"""Maintenance jobs over stored tables; each writes its result to a new folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.operators import cleaning as C
from geotrail.operators import ingest as I
from geotrail.operators import maintenance as M
from geotrail.operators import quality as Q
from geotrail.session import cut_lineage, new_run_dir
from geotrail.sources.tables import read_table, table_path, write_table


def cascade_delete(spark: SparkSession, table_dir: str, user_ids: list[str] | None = None) -> DataFrame:
    """Remove users (112 by default) with their activities and points; return the kept activities."""
    users, acts, pts = (read_table(spark, table_dir, n) for n in ("users", "activities", "trackpoints"))
    u, a, t = M.cascade_delete(users, acts, pts, user_ids if user_ids is not None else ["112"])
    out = new_run_dir(spark, "cascade_delete")
    write_table(u, table_path(out, "users"), "users", ["id"])
    write_table(a, table_path(out, "activities"), "activities", ["id"])
    write_table(t, table_path(out, "trackpoints"), "trackpoints", ["id"])
    return read_table(spark, out, "activities")


CASCADE_DELETE_SQL = """
SELECT * FROM activities WHERE user_id IS NULL OR user_id NOT IN ('112')
"""


def dedupe_trackpoints(spark: SparkSession, table_dir: str) -> DataFrame:
    """The trackpoint table without repeated fixes, written to a new folder."""
    out = table_path(new_run_dir(spark, "dedupe_trackpoints"), "trackpoints")
    write_table(Q.dedupe_trackpoints(read_table(spark, table_dir, "trackpoints")), out, "trackpoints", ["id"])
    return spark.read.parquet(out)


DEDUPE_TRACKPOINTS_SQL = """
SELECT min(id) AS id, activity_id, latitude, longitude, altitude, date_time
FROM trackpoints GROUP BY activity_id, date_time, latitude, longitude, altitude
"""


def merge_new_deliveries(spark: SparkSession, table_dir: str, out_dir: str) -> str:
    """Append newly landed, not yet stored activities and their points; write merged tables."""
    traj, labels = (read_table(spark, table_dir, n) for n in ("trajectory_files", "label_files"))
    acts, pts = (read_table(spark, table_dir, n) for n in ("activities", "trackpoints"))
    # Several steps read the classified files: materialise the parse once.
    classified = cut_lineage(I.analyse(traj, labels))
    new_acts, new_pts, _ = M.new_deliveries(classified, acts, pts)
    merged_acts = acts.unionByName(new_acts.select(*acts.columns))
    merged_pts = pts.unionByName(new_pts.select(*pts.columns))
    write_table(merged_acts, table_path(out_dir, "activities"), "activities", ["id"])
    write_table(merged_pts, table_path(out_dir, "trackpoints"), "trackpoints", ["id"])
    return out_dir


def append_new_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge newly landed files into the stored tables; one row per merged activity."""
    out = merge_new_deliveries(spark, table_dir, new_run_dir(spark, "append_new_deliveries"))
    acts = read_table(spark, out, "activities")
    counts = (
        read_table(spark, out, "trackpoints")
        .groupBy("activity_id")
        .agg(F.count(F.lit(1)).alias("points"))
        .withColumnRenamed("activity_id", "id")
    )
    return acts.join(counts, "id", "left").select(
        *acts.columns, F.coalesce("points", F.lit(0)).cast("bigint").alias("points")
    )


def clean_stored_tables(spark: SparkSession, table_dir: str, max_kmh: float = 1000.0) -> DataFrame:
    """The stored trips without repeats and glitches; one row per activity with what was removed.

    A new folder holds the cleaned activities and trackpoints, and removed_trackpoints with the reason.
    """
    acts, pts = (read_table(spark, table_dir, n) for n in ("activities", "trackpoints"))
    flagged = cut_lineage(C.flag_fixes(pts, max_kmh))
    cleaned = cut_lineage(C.clean_activities(acts, flagged))
    out = new_run_dir(spark, "clean_stored_tables")
    write_table(cleaned.select(*acts.columns), table_path(out, "activities"), "activities", ["id"])
    write_table(C.clean_fixes(flagged), table_path(out, "trackpoints"), "trackpoints", ["id"])
    flagged.filter("reason IS NOT NULL").write.parquet(table_path(out, "removed_trackpoints"))
    return cleaned


CLEAN_STORED_TABLES_SQL = """
WITH marked AS (
  SELECT *, row_number() OVER (PARTITION BY activity_id, date_time, latitude, longitude, altitude ORDER BY id) > 1 AS again
  FROM trackpoints WHERE activity_id IS NOT NULL
), pairs AS (
  SELECT id, activity_id, latitude AS y, longitude AS x, date_time AS t,
         lag(latitude) OVER w AS y0, lag(longitude) OVER w AS x0, lag(date_time) OVER w AS t0,
         lead(latitude) OVER w AS y1, lead(longitude) OVER w AS x1, lead(date_time) OVER w AS t1
  FROM marked WHERE NOT again AND latitude IS NOT NULL AND longitude IS NOT NULL AND date_time IS NOT NULL
  WINDOW w AS (PARTITION BY activity_id ORDER BY id)
), sides AS (
  SELECT id, unnest([{'n': 1, 'a': y0, 'b': x0, 'c': y, 'd': x, 's': abs(date_diff('second', t0, t))},
                     {'n': 2, 'a': y, 'b': x, 'c': y1, 'd': x1, 's': abs(date_diff('second', t, t1))},
                     {'n': 3, 'a': y0, 'b': x0, 'c': y1, 'd': x1, 's': abs(date_diff('second', t0, t1))}]) AS p
  FROM pairs WHERE t0 IS NOT NULL AND t1 IS NOT NULL
), far AS (
  SELECT id, p.n AS n, p.s AS s,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(p.c - p.a) / 2), 2)
           + cos(radians(p.a)) * cos(radians(p.c)) * pow(sin(radians(p.d - p.b) / 2), 2)))) AS km
  FROM sides
), glitches AS (
  SELECT id FROM far GROUP BY id
  HAVING bool_and(CASE WHEN s = 0 THEN km > 1 ELSE km / (s / 3600.0) > 1000 END = (n < 3))
), judged AS (
  SELECT m.*, g.id IS NOT NULL AS glitch FROM marked m LEFT JOIN glitches g ON m.id = g.id
), per AS (
  SELECT activity_id, min(struct_pack(id := id, t := date_time)) FILTER (NOT again AND NOT glitch AND date_time IS NOT NULL) AS first,
         max(struct_pack(id := id, t := date_time)) FILTER (NOT again AND NOT glitch AND date_time IS NOT NULL) AS last,
         count(*) FILTER (NOT again AND NOT glitch) AS points, count(*) FILTER (again) AS repeats, count(*) FILTER (glitch) AS glitches
  FROM judged GROUP BY activity_id
)
SELECT a.id, a.user_id, lower(a.transportation_mode) AS transportation_mode,
       coalesce(p.first.t, a.start_date_time) AS start_date_time, coalesce(p.last.t, a.end_date_time) AS end_date_time,
       coalesce(p.points, 0) AS points, coalesce(p.repeats, 0) AS repeats, coalesce(p.glitches, 0) AS glitches
FROM activities a LEFT JOIN per p ON a.id = p.activity_id
"""
