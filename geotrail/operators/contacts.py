"""Contact tracing over chains of meetings.

Two users meet when both are in the same small cell during the same time window. Someone
who was exposed in an earlier window exposes everyone they meet, so exposure only travels
forward in time. Each round follows the users whose exposure has just become known, or has
moved to an earlier window, to the meetings they had afterwards. A crowded meeting is never
expanded into pairs: it is enough to know that somebody there was exposed before.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.timecols import from_epoch_seconds
from geotrail.operators.hubs import broadcast_if_small
from geotrail.session import cut_lineage

MEETING = ["cx", "cy", "win"]
BEFORE_ALL = -(1 << 62)


def trace_contacts(presence: DataFrame, user_id: str, since: datetime | None = None, window_s: int = 600) -> DataFrame:
    """(user_id, exposed_at, exposed_by) of everyone whom `user_id` exposed, directly or through others.

    `presence` has one row per (cx, cy, win, user_id), repeats allowed. exposed_at is the start of the
    first window in which the user met someone exposed in an earlier one; exposed_by is the smallest
    id among those they met then. Windows that start before `since` are ignored. A user who met
    nobody, or is unknown, gives no rows.
    """
    if since is not None:
        presence = presence.filter(F.col("win") >= math.ceil((since - datetime(1970, 1, 1)).total_seconds() / window_s))
    shared = presence.groupBy(*MEETING).agg(F.min("user_id").alias("a"), F.max("user_id").alias("b")).filter("a < b")
    met = cut_lineage(presence.join(shared.select(*MEETING), MEETING, "left_semi").distinct())

    exposed = changed = presence.sparkSession.createDataFrame([(user_id, BEFORE_ALL)], "user_id string, at long")
    while not changed.isEmpty():
        risky = met.join(broadcast_if_small(changed), "user_id").filter("at < win").select(*MEETING).distinct()
        reached = met.join(risky, MEETING, "left_semi").groupBy("user_id").agg(F.min("win").alias("first"))
        news = reached.join(exposed, "user_id", "left").filter("at IS NULL OR first < at")
        changed = cut_lineage(news.select("user_id", F.col("first").alias("at")))
        exposed = cut_lineage(exposed.unionByName(changed).groupBy("user_id").agg(F.min("at").alias("at")))

    there = met.join(broadcast_if_small(exposed), "user_id")
    sources = there.filter("at < win").groupBy(*MEETING).agg(F.min("user_id").alias("source"))
    return (
        there.filter("at = win")
        .join(sources, MEETING)
        .groupBy("user_id", "win")
        .agg(F.min("source").alias("exposed_by"))
        .select("user_id", from_epoch_seconds(F.col("win") * F.lit(window_s)).alias("exposed_at"), "exposed_by")
    )
