"""Views of the landing logs: current file tree, duplicate bodies, raw point clouds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geo import grid_cell
from geotrail.sources.landing import (
    DECIMAL_NUMBER,
    after_header,
    body_digest,
    current_versions,
    split_lines,
    strip_ws,
)


def file_history(landings: DataFrame, kind: str) -> DataFrame:
    """Per path: its current version's time and size, landings and distinct versions."""
    return (
        landings.groupBy("path")
        .agg(
            F.max(F.struct("modified_at", "body")).alias("v"),
            F.count(F.lit(1)).alias("landings"),
            F.count_distinct("modified_at", body_digest("body")).alias("versions"),
        )
        .select(
            F.lit(kind).alias("kind"),
            "path",
            F.col("v.modified_at").alias("modified_at"),
            F.octet_length("v.body").cast("bigint").alias("bytes"),
            "landings",
            "versions",
        )
    )


def current_files(trajectory_files: DataFrame, label_files: DataFrame, id_lists: DataFrame) -> DataFrame:
    """The current file tree of all three landing logs, with landing history."""
    return (
        file_history(trajectory_files, "trajectory")
        .unionByName(file_history(label_files, "label"))
        .unionByName(file_history(id_lists, "ids"))
    )


def duplicate_files(trajectory_files: DataFrame) -> DataFrame:
    """Current trajectory paths whose body equals another current path's body.

    Bodies are grouped by a fixed-size digest (SHA-256 and length), so the
    shuffle and the join back carry short keys instead of whole bodies; the
    join is many-to-one, which adaptive execution splits when one body is
    very common.
    """
    cur = current_versions(trajectory_files).select("path", body_digest("body").alias("digest"))
    groups = (
        cur.groupBy("digest")
        .agg(F.min("path").alias("original"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )
    return cur.join(groups, "digest").select("path", "original", "copies")


def point_cloud(trajectory_files: DataFrame, user_id: str = "128") -> DataFrame:
    """All raw fixes of one user's trajectory files, with no length, label or time check.

    Rows whose latitude, longitude and altitude fields are decimal numbers;
    -777 altitudes are kept.
    """
    pattern = r"^[^/]+/Data/" + user_id + r"/Trajectory/[^/]+\.plt$"
    cur = current_versions(
        trajectory_files.filter(F.col("path").contains(f"/Data/{user_id}/Trajectory/") & F.col("path").rlike(pattern))
    )
    rows = cur.select("path", F.posexplode(after_header(split_lines("body"))).alias("pos", "line"))
    f = F.split(strip_ws(F.col("line")), ",", -1)

    def num(i):
        return strip_ws(F.get(f, i))

    ok = num(0).rlike(DECIMAL_NUMBER) & num(1).rlike(DECIMAL_NUMBER) & num(3).rlike(DECIMAL_NUMBER)
    return rows.filter(F.coalesce(ok, F.lit(False))).select(
        "path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        num(1).cast("double").alias("lon"),
        num(0).cast("double").alias("lat"),
        num(3).cast("double").alias("alt"),
    )


def altitude_grid(cloud: DataFrame, cell: float = 0.01) -> DataFrame:
    """Point cloud binned into a degree grid: counts and mean valid altitude."""
    return cloud.groupBy(grid_cell("lon", cell).alias("cell_x"), grid_cell("lat", cell).alias("cell_y")).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(F.when(F.col("alt") > -777, F.col("alt"))).alias("avg_alt"),
    )
