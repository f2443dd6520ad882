"""The twelve stored-table analyses run in sequence as one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrail.plans import analyses as A

ANALYSES = [
    ("count_entries", A.count_entries),
    ("avg_activities_per_user", A.avg_activities_per_user),
    ("top_users_by_activity", A.top_users_by_activity),
    ("users_by_mode", A.users_by_mode),
    ("mode_counts", A.mode_counts),
    ("year_most_activities", A.year_most_activities),
    ("year_most_hours", A.year_most_hours),
    ("total_distance", A.total_distance),
    ("top_altitude_gain", A.top_altitude_gain),
    ("backward_time_jumps", A.backward_time_jumps),
    ("users_in_box", A.users_in_box),
    ("most_used_mode", A.most_used_mode),
]


def run_all_analyses(spark: SparkSession, table_dir: str) -> DataFrame:
    """All twelve results as one table: (step, analysis, row_no, result as JSON).

    Every result is small (a count, a top list or one row per user), so the
    union stays small; each part keeps its own plan and pruning.
    """
    parts = []
    for step, (name, job) in enumerate(ANALYSES, 1):
        df = job(spark, table_dir)
        cols = df.columns
        rows = df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("result"), F.monotonically_increasing_id().alias("place"))
        parts.append(rows.select(F.lit(step).alias("step"), F.lit(name).alias("analysis"), "result", "place"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # A handful of rows per analysis: numbering them in one partition is cheap.
    # Rankings keep their own order.
    w = Window.partitionBy("step").orderBy("place", "result")
    return out.select("step", "analysis", F.row_number().over(w).alias("row_no"), "result")
