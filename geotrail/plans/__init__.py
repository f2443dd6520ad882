"""Ready-to-run jobs.

Every job takes `(spark, table_dir)`, reads the tables it needs from
`table_dir` with their declared schemas, and returns a DataFrame. Jobs that
can be stated in SQL carry that SQL as a module constant named after what it
computes; it is written for DuckDB over the same tables and serves as an
independent check of the Spark plan.
"""
