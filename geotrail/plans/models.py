"""Learned jobs: transport-mode prediction and k-means regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.operators import ingest as I
from geotrail.operators import modes as MO
from geotrail.session import cut_lineage, new_run_dir
from geotrail.sources.tables import read_table


def predict_activity_mode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict every activity's mode from movement features; written to a new folder."""
    acts, pts = (read_table(spark, table_dir, n) for n in ("activities", "trackpoints"))
    out = f"{new_run_dir(spark, 'predict_activity_mode')}/predictions.parquet"
    MO.predict_activity_mode(acts, pts).write.parquet(out)
    return spark.read.parquet(out)


def predict_unlabeled_file_modes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Modes for landed files without a matching label, learned from matched files.

    Files whose only failing rule is the missing label (known user, length
    and bounds fine) are predicted; the kept files with their label mode
    train the model.
    """
    traj, labels = (read_table(spark, table_dir, n) for n in ("trajectory_files", "label_files"))
    cl = I.analyse(traj, labels, parse_too=("no_label",))
    usable = cut_lineage(
        cl.filter(
            (F.col("reason").isNull() | (F.col("reason") == "no_label"))
            & (F.col("first_bad_fields") == 0)
            & (F.col("first_bad_number") == 0)
        ).select("path", "user_folder", "reason", "transportation_mode", "fields", "times")
    )
    pts = (
        usable.select("path", F.posexplode(F.arrays_zip(F.col("times").alias("t"), F.col("fields").alias("f"))).alias("pos", "p"))
        .filter(F.col("p.t").isNotNull())
        .select(
            "path",
            F.col("pos").cast("bigint").alias("id"),
            F.get(F.col("p.f"), 0).try_cast("double").alias("latitude"),
            F.get(F.col("p.f"), 1).try_cast("double").alias("longitude"),
            F.get(F.col("p.f"), 3).try_cast("double").alias("altitude"),
            F.col("p.t").alias("date_time"),
        )
    )
    labelled = usable.filter(F.col("reason").isNull()).select(
        "path", F.lower("transportation_mode").alias("label")
    )
    unlabelled = usable.filter(
        (F.col("reason") == "no_label") & F.col("user_folder").rlike(I.KNOWN_USER)
    ).select("path", F.col("user_folder").alias("user_id"))
    return MO.predict_file_modes(pts, labelled, unlabelled)


def kmeans_point_clusters(spark: SparkSession, table_dir: str, k: int = 8) -> DataFrame:
    """All fixes clustered into k geographic regions, one summary row per region."""
    acts, pts = (read_table(spark, table_dir, n) for n in ("activities", "trackpoints"))
    return MO.kmeans_point_clusters(acts, pts, k)
