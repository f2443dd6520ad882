"""Transport-mode labels that needn't match a trajectory file's ends.

Ingest takes a label only if it has exactly the start and end of a file. Here labels meet the
fixes they cover, and an audit shows how far each label is from the nearest file.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.timecols import epoch_seconds
from geotrail.operators.ingest import KNOWN_USER, _number_ok, parse_labels, parse_lines, scanned_files
from geotrail.sources.landing import strip_ws

FOLDER = ["delivery", "user_folder"]


def file_fixes(trajectory_files: DataFrame) -> DataFrame:
    """(path, delivery, user_folder, fixes) of the current files of known users.

    `fixes` holds the valid lines: seven fields, a valid date and time, and finite decimal numbers
    for latitude, longitude and altitude. Other lines are skipped singly, so `fixes` may be empty;
    a filter on it here would make Spark parse every line twice.
    """
    files = scanned_files(trajectory_files).filter(F.col("user_folder").rlike(KNOWN_USER))
    parsed = parse_lines(files.select("path", *FOLDER, "lines"), F.lit(True))
    number = lambda f, k: strip_ws(F.get(f, k)).try_cast("double")
    fix = lambda f, t: F.when(
        t.isNotNull() & (F.size(f) == 7) & _number_ok(F.get(f, 0)) & _number_ok(F.get(f, 1)) & _number_ok(F.get(f, 3)),
        F.struct(t.alias("date_time"), number(f, 0).alias("latitude"), number(f, 1).alias("longitude"), number(f, 3).alias("altitude")),
    )
    return parsed.select("path", *FOLDER, F.filter(F.zip_with("fields", "times", fix), lambda x: x.isNotNull()).alias("fixes"))


def labeled_fixes(files: DataFrame, labels: DataFrame) -> DataFrame:
    """(path, label_no, user_id, transportation_mode, date_time, latitude, longitude, altitude) of covered fixes.

    A label covers the fixes of its delivery and user folder from its start to its end; of several
    labels, the first in file order takes a fix. Labels first meet only the time span of each file,
    so a file's fixes are compared with the few labels that touch it.
    """
    times = F.transform("fixes", lambda x: x["date_time"])
    spans = files.select("path", *FOLDER, F.array_min(times).alias("first"), F.array_max(times).alias("last"))
    label = F.struct("label_no", "start_date_time", "end_date_time", "mode")
    touching = (
        spans.join(labels.filter("valid").drop("path"), FOLDER)
        .filter((F.col("start_date_time") <= F.col("last")) & (F.col("end_date_time") >= F.col("first")))
        .groupBy("path")
        .agg(F.sort_array(F.collect_list(label)).alias("labels"))
    )
    each = files.join(touching, "path").select("path", "user_folder", "labels", F.explode("fixes").alias("fix"))
    covers = F.filter("labels", lambda x: (x["start_date_time"] <= F.col("fix.date_time")) & (x["end_date_time"] >= F.col("fix.date_time")))
    found = each.select("path", F.col("user_folder").alias("user_id"), F.get(covers, 0).alias("label"), "fix").filter("label IS NOT NULL")
    return found.select("path", "label.label_no", "user_id", F.col("label.mode").alias("transportation_mode"), "fix.*")


def labeled_segments(fixes: DataFrame) -> DataFrame:
    """One row per file and label from its `labeled_fixes`: mode, earliest and latest time, number of fixes."""
    return fixes.groupBy("path", "label_no").agg(
        F.first("user_id").alias("user_id"),
        F.first("transportation_mode").alias("transportation_mode"),
        F.min("date_time").alias("start_time"),
        F.max("date_time").alias("end_time"),
        F.count("*").alias("points"),
    )


def _nearest(labels: pd.DataFrame, files: pd.DataFrame) -> pd.DataFrame:
    """The file of a folder whose start and end are nearest to those of each label.

    The files on both sides of a label's start bound the distance; only files that start within
    this bound can be nearer.
    """
    found = labels[["path", "label_no"]].assign(trajectory_path=None, off_seconds=pd.array([None] * len(labels), "Int64"))
    if not len(files) or not len(labels):
        return found
    files = files.sort_values(["start", "file"], kind="mergesort")
    starts, ends, names = (files[c].to_numpy() for c in ("start", "end", "file"))
    best, off = [], []
    for start, end in zip(labels["start"].to_numpy(), labels["end"].to_numpy()):
        at = np.searchsorted(starts, start)
        beside = slice(max(0, at - 1), at + 1)
        bound = (np.abs(starts[beside] - start) + np.abs(ends[beside] - end)).min()
        near = slice(np.searchsorted(starts, start - bound), np.searchsorted(starts, start + bound, "right"))
        distance = np.abs(starts[near] - start) + np.abs(ends[near] - end)
        off.append(int(distance.min()))
        best.append(min(names[near][distance == off[-1]], key=str.encode))
    return found.assign(trajectory_path=best, off_seconds=pd.array(off, "Int64"))


def label_audit(trajectory_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """(path, label_no, status, trajectory_path, off_seconds) for every line of the current label files.

    status is malformed, repeated (an earlier label of the file has the same times), exact (a
    trajectory file has these times) or unmatched. The nearest file of the same delivery and user
    folder is shown with the seconds that its start and end are off. Malformed lines have none.
    """
    labels = parse_labels(label_files)
    times = ["start_date_time", "end_date_time"]
    seconds = [epoch_seconds(c).alias(n) for c, n in zip(times, ("start", "end"))]
    files = scanned_files(trajectory_files).filter("start_date_time IS NOT NULL AND end_date_time IS NOT NULL").select(*FOLDER, F.col("path").alias("file"), *seconds)
    valid = labels.filter("valid").select(*FOLDER, "path", "label_no", *seconds)
    nearest = (
        valid.groupBy(*FOLDER)
        .cogroup(files.groupBy(*FOLDER))
        .applyInPandas(_nearest, "path string, label_no int, trajectory_path string, off_seconds long")
    )
    first = labels.filter("valid").groupBy("path", *times).agg(F.min("label_no").alias("first_no"))
    status = (
        F.when(~F.col("valid"), "malformed").when(F.col("first_no") < F.col("label_no"), "repeated").when(F.col("off_seconds") == 0, "exact").otherwise("unmatched")
    )
    return (
        labels.join(first, ["path", *times], "left").join(nearest, ["path", "label_no"], "left")
        .select("path", "label_no", status.alias("status"), "trajectory_path", "off_seconds")
    )
