"""Stored trips made ready for analysis: no repeated or glitched fixes, no marks for missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import haversine_km
from geotrail.functions.text import lower_mode
from geotrail.functions.timecols import seconds_between

NO_ALTITUDE = -777
JUMP_KM = 1.0


def flag_fixes(trackpoints: DataFrame, max_kmh: float = 1000.0) -> DataFrame:
    """`trackpoints` with reason: repeat, glitch, or NULL for fixes that stay.

    A repeat equals a fix with a smaller id in activity, time, place and altitude. A glitch is further
    from both its neighbours than anyone travels, while these are not from each other; all fixes
    are judged before any is removed. Fixes without an activity are only checked for repeats.
    """
    key = ["activity_id", "date_time", "latitude", "longitude", "altitude"]
    found = lambda rows: rows.withColumn("repeat", F.row_number().over(Window.partitionBy(*key).orderBy("id")) > 1)
    # one shuffle by activity serves both windows
    trips = found(trackpoints.filter("activity_id IS NOT NULL").repartition("activity_id"))
    usable = ~F.col("repeat") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("date_time").isNotNull()
    order = Window.partitionBy("activity_id", "usable").orderBy("id")
    here = F.struct("latitude", "longitude", "date_time")
    trips = trips.withColumn("usable", usable).withColumns({"before": F.lag(here).over(order), "behind": F.lead(here).over(order)})

    def jump(a: Column, b: Column) -> Column:
        km, seconds = haversine_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"]), F.abs(seconds_between(a["date_time"], b["date_time"]))
        return F.when(seconds == 0, km > JUMP_KM).otherwise(km * 3600.0 > max_kmh * seconds)

    before, behind = F.col("before"), F.col("behind")
    glitch = F.col("usable") & before.isNotNull() & behind.isNotNull() & jump(before, here) & jump(here, behind) & ~jump(before, behind)
    judged = trips.select(*trackpoints.columns, F.when(F.col("repeat"), "repeat").when(glitch, "glitch").alias("reason"))
    loose = found(trackpoints.filter("activity_id IS NULL")).select(*trackpoints.columns, F.when(F.col("repeat"), "repeat").alias("reason"))
    return judged.unionByName(loose)


def clean_fixes(flagged: DataFrame) -> DataFrame:
    """The fixes that stay, with NULL for invalid altitudes."""
    altitude = F.when(F.col("altitude") > NO_ALTITUDE, F.col("altitude"))
    return flagged.filter("reason IS NULL").withColumn("altitude", altitude).drop("reason")


def clean_activities(activities: DataFrame, flagged: DataFrame) -> DataFrame:
    """`activities` with modes in lower case, the times of their first and last fix, and counts of fixes."""
    stays = F.col("reason").isNull()
    timed = F.when(stays & F.col("date_time").isNotNull(), F.col("id"))
    count = lambda condition: F.count_if(condition).cast("long")
    per = flagged.filter("activity_id IS NOT NULL").groupBy("activity_id").agg(
        F.min_by("date_time", timed).alias("first"), F.max_by("date_time", timed).alias("last"),
        count(stays).alias("points"), count(F.col("reason") == "repeat").alias("repeats"), count(F.col("reason") == "glitch").alias("glitches"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return activities.join(per.withColumnRenamed("activity_id", "id"), "id", "left").select(
        "id", "user_id", lower_mode().alias("transportation_mode"),
        F.coalesce("first", "start_date_time").alias("start_date_time"), F.coalesce("last", "end_date_time").alias("end_date_time"),
        zero("points"), zero("repeats"), zero("glitches"),
    )
