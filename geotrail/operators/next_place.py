"""Where people go next, learned from the places of their earlier stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.operators.hubs import broadcast_if_small
from geotrail.operators.stays import place_clusters, stay_points
from geotrail.session import cut_lineage

FOLDS = 5
HOLDOUT = 0
DOUBT = 1.5


def place_changes(logs: DataFrame, points: DataFrame) -> DataFrame:
    """Every stay that is followed by another one in its log, with both places and what is known on leaving.

    Columns: activity_id, arrive, fold (part of the logs, by id), user_id, place, before (the place
    of the stay before, if any), hours (part of the day when leaving) and next.
    """
    stays = cut_lineage(stay_points(points))
    places = place_clusters(stays).select("activity_id", "arrive", F.struct("place_activity_id", "place_arrive").alias("place"))
    order = Window.partitionBy("activity_id").orderBy("arrive")
    cases = (
        stays.join(places, ["activity_id", "arrive"])
        .join(logs.select(F.col("id").alias("activity_id"), "user_id"), "activity_id", "left")
        .withColumns({"before": F.lag("place").over(order), "next": F.lead("place").over(order)})
        .filter("next IS NOT NULL")
    )
    fold, hours = F.pmod("activity_id", F.lit(FOLDS)).alias("fold"), F.floor(F.hour("leave") / 4).alias("hours")
    return cases.select("activity_id", "arrive", fold, "user_id", "place", "before", hours, "next")


def _contexts(cases: DataFrame, *others: str) -> DataFrame:
    """One row per case and context: what a user did after the same places, at this hour, here, or anywhere."""
    user, place = F.coalesce("user_id", F.lit("")), F.to_json("place")
    known = {
        "path": [user, F.coalesce(F.to_json("before"), F.lit("")), place],
        "hour": [user, F.col("hours").cast("string"), place],
        "place": [user, place],
        "user": [user],
        "all": [place],
    }
    keys = F.array(*(F.concat_ws("|", F.lit(name), *parts) for name, parts in known.items()))
    return cases.select("fold", *others, F.explode(keys).alias("context"))


def predict_next_place(cases: DataFrame) -> DataFrame:
    """`cases` of `place_changes` with predicted, the place expected next; it is never null.

    Logs of fold `HOLDOUT` teach nothing. The others are predicted from folds other than their own, so
    no prediction uses its own log. Each context names the place that followed most often; of
    all contexts the one with the largest share decides, where small numbers count less. Without
    any, people are expected to stay where they are.
    """
    seen = _contexts(cases.filter(F.col("fold") != HOLDOUT), "next").groupBy("context", "next", "fold").agg(F.count("*").alias("n"))
    # what is known without each fold
    without = F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))).alias("without")
    counts = seen.select("*", without).filter("without <> fold").groupBy("without", "context", "next").agg(F.sum("n").alias("n"))
    share = F.max("n") / (F.sum("n") + DOUBT)
    model = cut_lineage(
        counts.groupBy("without", "context")
        .agg(share.alias("share"), F.max_by("next", F.struct(F.col("n"), F.col("next"))).alias("guess"))
        .withColumnRenamed("without", "fold")
    )
    guesses = (
        _contexts(cases, "activity_id", "arrive").join(broadcast_if_small(model), ["fold", "context"])
        .groupBy("activity_id", "arrive")
        .agg(F.max_by("guess", F.struct("share", "context")).alias("guess"))
    )
    return cases.join(guesses, ["activity_id", "arrive"], "left").select(*cases.columns, F.coalesce("guess", "place").alias("predicted"))
