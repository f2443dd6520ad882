"""Stored tables as Parquet with declared schemas.

Tables live as `<table_dir>/<name>.parquet` (a file or a folder of part
files). Reads always apply the declared schema, so no inference pass runs;
a column that a file lacks is read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.schemas import TABLE_SCHEMAS


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read a stored or landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(table_dir, name))


def scan_table(spark: SparkSession, table_dir: str, table: str = "trackpoints") -> DataFrame:
    """Every row of a stored table, unchanged, with the declared columns."""
    return read_table(spark, table_dir, table).to(TABLE_SCHEMAS[table])


SCAN_TABLE_SQL = "SELECT * FROM trackpoints"


def preview_table(
    spark: SparkSession, table_dir: str, table: str = "activities", n: int = 20
) -> DataFrame:
    """The `n` rows with the smallest id, ordered by id.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its own n
    smallest rows, so no full sort or shuffle of the table happens.
    """
    return read_table(spark, table_dir, table).orderBy(F.col("id").asc_nulls_last()).limit(n)


PREVIEW_TABLE_SQL = "SELECT * FROM activities ORDER BY id LIMIT 20"


def write_table(
    df: DataFrame, path: str, name: str, sort_by: list[str] | None = None, mode: str = "errorifexists"
) -> str:
    """Write `df` with the declared schema of `name`.

    By default the folder must not exist yet, so a job never overwrites data
    it did not make in the same run; `mode="append"` adds part files to an
    existing table instead. Replacing a table is not offered.
    """
    if mode not in ("errorifexists", "append"):
        raise ValueError("mode must be 'errorifexists' or 'append'")
    out = df.to(TABLE_SCHEMAS[name])
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode(mode).parquet(path)
    return path
