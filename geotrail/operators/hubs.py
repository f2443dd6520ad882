"""Joins that keep the rows of frequent keys where they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HUBS = 10_000
LEAST_ROWS = 100


def hub_limit(rows: int) -> int:
    """Keys with more rows than this are hubs; among so many rows there are at most HUBS of them."""
    return max(LEAST_ROWS, rows // HUBS)


def join_spread(rows: DataFrame, table: DataFrame, keys: list[str], hub: Column) -> DataFrame:
    """Inner join of `rows` with `table`, which has one row for each of `keys`.

    Rows of `table` where `hub` holds are broadcast, so `hub` must bound their number (see
    `hub_limit`); all others meet in a shuffle. `hub` may not be null.
    """
    values = [c for c in table.columns if c not in keys]
    marked = rows.join(F.broadcast(table.filter(hub).select(*keys, F.struct(*values).alias("__hub"))), keys, "left")
    plain = marked.filter("__hub IS NULL").drop("__hub").join(table.filter(~hub), keys)
    spread = marked.filter("__hub IS NOT NULL").select(*(F.col(c) for c in rows.columns), *(F.col("__hub")[c].alias(c) for c in values))
    return plain.select(*rows.columns, *values).unionByName(spread)


def broadcast_if_small(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """`table` marked for broadcast if it has at most so many rows; it should be narrow and written already."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
