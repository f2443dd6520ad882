"""Idempotence and key rules of the maintenance jobs."""

from pyspark.sql import functions as F
from geotrail.operators import maintenance as M
from geotrail.sources.tables import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cascade_delete_keeps_unrelated_rows(spark, odd):
    users, acts, pts = (read_table(spark, odd, n) for n in ("users", "activities", "trackpoints"))
    u, a, t = M.cascade_delete(users, acts, pts, ["112"])
    assert u.filter(F.col("id") == "112").count() == 0
    assert a.filter(F.col("user_id") == "112").count() == 0
    assert a.count() == acts.filter(F.col("user_id").isNull() | (F.col("user_id") != "112")).count()
    removed = acts.filter(F.col("user_id") == "112").select(F.col("id").alias("activity_id"))
    assert t.count() == pts.join(removed, "activity_id", "left_anti").count()
