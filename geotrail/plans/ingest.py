"""Ingest jobs: load landed files into tables, report rejects, refresh users.

Jobs that write put every table of one run in a fresh run folder under the
shared checkpoint folder (`<shared>/geotrail/<job>/run-<id>/<table>.parquet`).
A rerun, or a restart after a stop, writes a new complete set; nothing is
appended to or deleted from an earlier run, so no row can appear twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotrail.operators import ingest as I
from geotrail.operators import labels as LB
from geotrail.operators import landing_views as L
from geotrail.session import cut_lineage, new_run_dir
from geotrail.sources.tables import read_table, table_path, write_table


def _landing(spark, table_dir):
    return [read_table(spark, table_dir, n) for n in ("trajectory_files", "label_files", "id_lists", "users")]


def run_ingest(spark: SparkSession, table_dir: str, out_dir: str, max_points: int = I.MAX_POINTS) -> str:
    """Load the landing logs of `table_dir` into tables under `out_dir` (a new folder).

    Writes users, activities, trackpoints, rejects and activity_files (the
    source path and point count of each activity). Label lines are checked
    before anything is written.
    """
    traj, labels, ids, users = _landing(spark, table_dir)
    res = I.ingest(traj, labels, ids, users, max_points)
    write_table(res.users, table_path(out_dir, "users"), "users", ["id"])
    write_table(res.activities, table_path(out_dir, "activities"), "activities", ["id"])
    write_table(res.trackpoints, table_path(out_dir, "trackpoints"), "trackpoints", ["id"])
    write_table(res.rejects, table_path(out_dir, "rejects"), "rejects")
    res.activity_files.write.parquet(table_path(out_dir, "activity_files"))
    return out_dir


def ingest_dataset(spark: SparkSession, table_dir: str, max_points: int = I.MAX_POINTS) -> DataFrame:
    """Load landed files into users, activities and trackpoints; return the activities.

    Each returned activity carries its source path and its point count.
    """
    out = run_ingest(spark, table_dir, new_run_dir(spark, "ingest"), max_points)
    return spark.read.parquet(table_path(out, "activity_files")).select(
        "id", "user_id", "path", "transportation_mode", "start_date_time", "end_date_time", "points"
    )


def ingest_trackpoints(spark: SparkSession, table_dir: str) -> DataFrame:
    """The trackpoint table that ingest_dataset writes, computed without writing."""
    traj, labels, ids, users = _landing(spark, table_dir)
    return I.ingest(traj, labels, ids, users).trackpoints


def ingest_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every landed trajectory file or line that ingest drops, with its reason."""
    traj, labels, _, _ = _landing(spark, table_dir)
    return I.rejects(I.analyse(traj, labels, strict=False))


def ingest_summary_by_delivery(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per delivery folder: files landed, loaded and rejected by reason."""
    traj, labels, _, _ = _landing(spark, table_dir)
    return I.summary_by_delivery(traj, I.analyse(traj, labels, strict=False).drop("fields", "times"))


def labeled_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Single-mode segments of trajectory files, wherever a label covers their fixes.

    Label lines are checked first; then the covered fixes and the segments are written to a new folder.
    """
    traj, labels, _, _ = _landing(spark, table_dir)
    parsed = I.parse_labels(labels)
    I.check_labels(parsed)
    out = new_run_dir(spark, "labeled_segments")
    LB.labeled_fixes(cut_lineage(LB.file_fixes(traj)), parsed).write.parquet(table_path(out, "fixes"))
    LB.labeled_segments(spark.read.parquet(table_path(out, "fixes"))).write.parquet(table_path(out, "segments"))
    return spark.read.parquet(table_path(out, "segments")).select(
        "path", "label_no", "user_id", "transportation_mode", "start_time", "end_time", "points"
    )


def label_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every landed label, whether a trajectory file matches it, and the nearest file."""
    traj, labels, _, _ = _landing(spark, table_dir)
    return LB.label_audit(traj, labels)


def refresh_users(spark: SparkSession, table_dir: str) -> DataFrame:
    """Add missing generated user ids and flag listed users; written to a new folder."""
    users = read_table(spark, table_dir, "users")
    ids = read_table(spark, table_dir, "id_lists")
    out = table_path(new_run_dir(spark, "refresh_users"), "users")
    write_table(I.refresh_users(users, ids), out, "users", ["id"])
    return spark.read.parquet(out)


REFRESH_USERS_SQL = r"""
WITH cur AS (SELECT path, arg_max(body, (modified_at, body)) AS body FROM id_lists GROUP BY path),
lines AS (
  SELECT unnest(regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS x FROM cur
),
listed AS (
  SELECT DISTINCT trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS id FROM lines
),
gen AS (SELECT lpad(CAST(i AS VARCHAR), 3, '0') AS id FROM range(182) t(i)),
base AS (
  SELECT id, has_label FROM users
  UNION ALL SELECT id, false FROM gen WHERE id NOT IN (SELECT id FROM users)
)
SELECT b.id, CASE WHEN l.id IS NOT NULL THEN true ELSE b.has_label END AS has_label
FROM base b LEFT JOIN (SELECT id FROM listed WHERE id <> '') l ON l.id = b.id
"""


def current_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of each landed path, with its landing history."""
    traj, labels, ids, _ = _landing(spark, table_dir)
    return L.current_files(traj, labels, ids)


CURRENT_FILES_SQL = """
WITH t AS (
  SELECT 'trajectory' AS kind, * FROM trajectory_files UNION ALL
  SELECT 'label', * FROM label_files UNION ALL
  SELECT 'ids', * FROM id_lists
)
SELECT kind, path,
       max(modified_at) AS modified_at,
       CAST(octet_length(encode(arg_max(body, (modified_at, body)))) AS BIGINT) AS bytes,
       count(*) AS landings,
       count(DISTINCT (modified_at, body)) AS versions
FROM t GROUP BY kind, path
"""


def duplicate_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trajectory files that landed under several paths with identical content."""
    return L.duplicate_files(read_table(spark, table_dir, "trajectory_files"))


DUPLICATE_FILES_SQL = """
WITH c AS (
  SELECT path, arg_max(body, (modified_at, body)) AS body FROM trajectory_files GROUP BY path
), g AS (
  SELECT body, min(path) AS original, count(*) AS copies FROM c GROUP BY body HAVING count(*) >= 2
)
SELECT c.path, g.original, g.copies FROM c JOIN g ON c.body = g.body
"""


def user_point_cloud(spark: SparkSession, table_dir: str, user_id: str = "128") -> DataFrame:
    """All raw points of one user's trajectory files, for plotting (user 128)."""
    return L.point_cloud(read_table(spark, table_dir, "trajectory_files"), user_id)


def altitude_grid(spark: SparkSession, table_dir: str, user_id: str = "128", cell: float = 0.01) -> DataFrame:
    """One user's raw points binned into a 0.01-degree grid with mean valid altitude."""
    return L.altitude_grid(L.point_cloud(read_table(spark, table_dir, "trajectory_files"), user_id), cell)
