"""Transport-mode inference from movement features, and k-means regions.

Features of a trajectory come only from its own fixes and times: duration,
path length, speed distribution, stop share and altitude variation. They
are aggregated per trajectory in one grouped pass over its segments
(partial aggregation, no per-trajectory collect), then a Spark ML random
forest learns the mode from labelled trajectories.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import haversine_km
from geotrail.functions.text import lower_mode
from geotrail.functions.timecols import seconds_between
from geotrail.session import cut_lineage

FEATURES = [
    "n_points",
    "duration_s",
    "path_km",
    "avg_kmh",
    "p50_kmh",
    "p85_kmh",
    "p95_kmh",
    "max_kmh",
    "std_kmh",
    "stop_share",
    "fast_share",
    "alt_range",
    "alt_step",
    "bbox_km",
]


def movement_features(points: DataFrame, key: str = "activity_id") -> DataFrame:
    """One feature row per trajectory `key` from (key, latitude, longitude, altitude, date_time, id).

    Consecutive pairs in (date_time, id) order within the trajectory give
    segment distance and speed; percentiles keep a single GPS jump from
    dominating.
    """
    pts = points.filter(
        F.col(key).isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("date_time").isNotNull()
    )
    w = Window.partitionBy(key).orderBy("date_time", "id")
    seg = pts.select(
        key,
        "id",
        "latitude",
        "longitude",
        "date_time",
        F.when((F.col("altitude").isNotNull()) & (F.col("altitude") > -777), F.col("altitude").cast("bigint")).alias("alt"),
        haversine_km(F.lag("latitude").over(w), F.lag("longitude").over(w), F.col("latitude"), F.col("longitude")).alias(
            "km"
        ),
        seconds_between(F.lag("date_time").over(w), F.col("date_time")).alias("dt"),
    )
    alt_prev = F.lag("alt").over(w)
    seg = seg.withColumn("alt_step", F.abs(F.col("alt") - alt_prev))
    speed = F.when(F.col("dt") > 0, F.col("km") / (F.col("dt") / 3600.0))
    seg = seg.withColumn("kmh", speed)
    q = F.percentile_approx("kmh", [0.5, 0.85, 0.95], 1000)
    agg = seg.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_points"),
        seconds_between(F.min("date_time"), F.max("date_time")).cast("double").alias("duration_s"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("path_km"),
        q.alias("q"),
        F.max("kmh").alias("max_kmh"),
        F.stddev("kmh").alias("std_kmh"),
        F.avg((F.col("kmh") < 2.0).cast("double")).alias("stop_share"),
        F.avg((F.col("kmh") > 40.0).cast("double")).alias("fast_share"),
        (F.max("alt") - F.min("alt")).cast("double").alias("alt_range"),
        F.avg("alt_step").alias("alt_step"),
        haversine_km(F.min("latitude"), F.min("longitude"), F.max("latitude"), F.max("longitude")).alias("bbox_km"),
    )
    out = agg.select(
        key,
        "n_points",
        "duration_s",
        "path_km",
        F.when(F.col("duration_s") > 0, F.col("path_km") / (F.col("duration_s") / 3600.0)).alias("avg_kmh"),
        F.col("q")[0].alias("p50_kmh"),
        F.col("q")[1].alias("p85_kmh"),
        F.col("q")[2].alias("p95_kmh"),
        "max_kmh",
        "std_kmh",
        "stop_share",
        "fast_share",
        "alt_range",
        "alt_step",
        "bbox_km",
    )
    return out.fillna(0.0, subset=[c for c in FEATURES if c != "n_points"])


def mode_model(num_trees: int = 200, max_depth: int = 10, seed: int = 7) -> Pipeline:
    """Label indexing, feature assembly and a random forest, as one pipeline."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="skip"),
            VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
            RandomForestClassifier(
                labelCol="label_idx",
                featuresCol="features",
                numTrees=num_trees,
                maxDepth=max_depth,
                seed=seed,
            ),
        ]
    )


def _predict(model, feats: DataFrame) -> DataFrame:
    """Score with the fitted assembler and forest; the label indexer is not applied."""
    labels = model.stages[0].labels
    scored = PipelineModel(stages=model.stages[1:]).transform(feats)
    back = IndexToString(inputCol="prediction", outputCol="predicted_mode", labels=labels)
    return back.transform(scored)


def predict_activity_mode(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Predict a mode for every activity; labelled activities with id % 5 = 0 are held out.

    Only the train split fits the model. Activities without usable fixes get
    all-zero features and still receive a prediction.
    """
    acts = activities.select(F.col("id").alias("activity_id"), lower_mode().alias("label"))
    split = (
        F.when(F.col("label").isNull(), "unlabeled").when(F.col("activity_id") % 5 == 0, "holdout").otherwise("train")
    )
    feats = movement_features(trackpoints.select("id", "activity_id", "latitude", "longitude", "altitude", "date_time"))
    data = acts.withColumn("split", split).join(feats, "activity_id", "left").fillna(0.0, subset=FEATURES)
    # One row per activity, read by every training pass: materialise it once.
    data = cut_lineage(data.withColumn("n_points", F.col("n_points").cast("double")))
    model = mode_model().fit(data.filter(F.col("split") == "train"))
    pred = _predict(model, data.drop("label"))
    return pred.select("activity_id", "predicted_mode", "split")


def predict_file_modes(files_points: DataFrame, labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Train on labelled trajectory files and predict modes of unlabelled ones.

    `files_points` has (path, id, latitude, longitude, altitude, date_time);
    `labelled` has (path, label); `unlabelled` has (path, user_id).
    """
    # One row per file, read by every training pass: materialise it once.
    feats = cut_lineage(movement_features(files_points, "path").withColumn("n_points", F.col("n_points").cast("double")))
    train = labelled.join(feats, "path")
    model = mode_model().fit(train)
    target = unlabelled.join(feats, "path", "left").fillna(0.0, subset=FEATURES)
    return _predict(model, target).select("path", "user_id", "predicted_mode", F.col("n_points").cast("bigint").alias("points"))


def kmeans_point_clusters(activities: DataFrame, trackpoints: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    """k geographic regions of all fixes by k-means on unit-sphere coordinates.

    Returns one summary row per region: centre, fixes, activities, users and
    the mean distance of its fixes from the centre.
    """
    pts = trackpoints.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    la, lo = F.radians("latitude"), F.radians("longitude")
    xyz = pts.select(
        "activity_id",
        "latitude",
        "longitude",
        (F.cos(la) * F.cos(lo)).alias("x"),
        (F.cos(la) * F.sin(lo)).alias("y"),
        F.sin(la).alias("z"),
    )
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(xyz)
    model = KMeans(k=k, seed=seed, maxIter=30, featuresCol="features", predictionCol="region").fit(vec)
    assigned = model.transform(vec)
    acts = activities.select(F.col("id").alias("activity_id"), "user_id")
    per_region = assigned.groupBy("region").agg(
        F.avg("latitude").alias("center_lat"),
        F.avg("longitude").alias("center_lon"),
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("activity_id").alias("activities"),
    )
    users = (
        assigned.select("region", "activity_id")
        .distinct()
        .join(acts, "activity_id")
        .groupBy("region")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    # k rows, so the fixes stay where they are
    centres = F.broadcast(per_region.select("region", "center_lat", "center_lon"))
    spread = assigned.join(centres, "region").groupBy("region").agg(
        F.avg(haversine_km("latitude", "longitude", "center_lat", "center_lon")).alias("mean_km_from_center")
    )
    return (
        per_region.join(users, "region", "left")
        .join(spread, "region")
        .select(
            F.col("region").cast("int").alias("region"),
            "center_lat",
            "center_lon",
            "points",
            "activities",
            F.coalesce("users", F.lit(0)).alias("users"),
            "mean_km_from_center",
        )
    )
