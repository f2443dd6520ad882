"""geotrail: GPS-trajectory ingest and mobility analytics on Apache Spark.

The package turns landed trajectory files (one GPS fix per line) and
transport-mode label files into typed user, activity and trackpoint tables,
and answers mobility questions over those tables with DataFrame plans.

Layout:
    functions/  column expressions (great-circle distance, grid cells, time)
    sources/    readers and writers for landed files and stored tables
    operators/  DataFrame -> DataFrame transforms (ingest, analytics, ...)
    plans/      ready-to-run jobs that take (spark, table_dir) and return a DataFrame
    streaming/  Structured Streaming jobs over landing logs and point streams
"""

__version__ = "0.1.0"
