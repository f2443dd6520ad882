"""Declared schemas of the stored and landed tables.

Every field is nullable so that `DataFrame.to(schema)` and schema-on-read
accept rows with missing values; keys are checked by the jobs, not the types.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

USERS = StructType(
    [
        StructField("id", StringType()),
        StructField("has_label", BooleanType()),
    ]
)

ACTIVITIES = StructType(
    [
        StructField("id", LongType()),
        StructField("user_id", StringType()),
        StructField("transportation_mode", StringType()),
        StructField("start_date_time", TimestampNTZType()),
        StructField("end_date_time", TimestampNTZType()),
    ]
)

TRACKPOINTS = StructType(
    [
        StructField("id", LongType()),
        StructField("activity_id", LongType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("altitude", IntegerType()),
        StructField("date_time", TimestampNTZType()),
    ]
)

# Recorders left on for days: one row per log, and its fixes.
DAY_LOGS = StructType(
    [
        StructField("id", LongType()),
        StructField("user_id", StringType()),
        StructField("start_date_time", TimestampNTZType()),
        StructField("end_date_time", TimestampNTZType()),
    ]
)

DAY_LOG_POINTS = StructType(
    [
        StructField("id", LongType()),
        StructField("log_id", LongType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("altitude", IntegerType()),
        StructField("date_time", TimestampNTZType()),
    ]
)

# One row per landing of a raw text file in the drop zone.
LANDING = StructType(
    [
        StructField("path", StringType()),
        StructField("body", StringType()),
        StructField("modified_at", TimestampType()),
    ]
)

REJECTS = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("reason", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "users": USERS,
    "activities": ACTIVITIES,
    "trackpoints": TRACKPOINTS,
    "day_logs": DAY_LOGS,
    "day_log_points": DAY_LOG_POINTS,
    "trajectory_files": LANDING,
    "label_files": LANDING,
    "id_lists": LANDING,
    "rejects": REJECTS,
}
