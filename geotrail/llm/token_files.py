"""Token counts of documents in flat, unindexed token files.

A flat token file is one sequence of fixed-width token ids in which a separator id
ends every document. Each block is searched for separators with one vectorised
comparison. Documents may run across any number of blocks: a prefix scan over one
short row per block tells where the document at its start began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.session import cut_lineage

SCAN_GROUP = 4096


def _separators(separator: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for content in batch.column("content"):
                data = content.as_buffer() if content.is_valid else b""
                tokens = np.frombuffer(data, f"<u{width}") if content.is_valid and data.size else np.zeros(0, np.uint8)
                sizes.append(len(tokens))
                ends.append(np.flatnonzero(tokens == separator) + 1)
            bounds = np.concatenate(([0], np.cumsum([len(e) for e in ends], dtype=np.int64)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("stream"),
                    batch.column("block"),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([*ends, np.zeros(0, np.int64)]).astype(np.int64))),
                ],
                ["stream", "block", "size", "ends"],
            )

    return run


def count_document_tokens(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """(stream, start, n_tokens, finished) for every document of every stream.

    `blocks` has stream, block (its number in the stream, from 0, each once) and content: whole token
    ids of `width` bytes, lowest byte first. start is the place of the document's first token in the
    stream; n_tokens doesn't count the separator. Two separators in a row enclose an empty document.
    Tokens behind the last separator are a document with finished false. Null blocks are empty.
    """
    found = cut_lineage(
        blocks.select(F.col("stream").cast("long").alias("stream"), F.col("block").cast("long").alias("block"), "content").mapInArrow(
            _separators(separator, width), "stream long, block long, size long, ends array<long>"
        )
    )
    # prefix scan on two levels: within groups of blocks, then over the groups
    summary = found.select("stream", "block", F.floor(F.col("block") / SCAN_GROUP).alias("part"), "size", F.array_max("ends").alias("last"))
    inner = Window.partitionBy("stream", "part").orderBy("block")
    inside = summary.withColumn("ahead", F.sum("size").over(inner) - F.col("size"))
    inside = inside.withColumn("open", F.max(F.col("ahead") + F.col("last")).over(inner.rowsBetween(Window.unboundedPreceding, -1)))
    parts = inside.groupBy("stream", "part").agg(F.sum("size").alias("part_size"), F.max(F.col("ahead") + F.col("last")).alias("part_last"))
    outer = Window.partitionBy("stream").orderBy("part")
    parts = parts.withColumn("part_ahead", F.sum("part_size").over(outer) - F.col("part_size")).withColumn(
        "part_open", F.max(F.col("part_ahead") + F.col("part_last")).over(outer.rowsBetween(Window.unboundedPreceding, -1))
    )
    placed = inside.join(parts, ["stream", "part"]).select(
        "stream",
        "block",
        (F.col("part_ahead") + F.col("ahead")).alias("offset"),
        # where the document that runs into this block began
        F.coalesce(F.col("part_ahead") + F.col("open"), "part_open", F.lit(0)).alias("began"),
    )
    located = found.join(placed, ["stream", "block"])
    ends = F.transform("ends", lambda e: e + F.col("offset"))
    starts = F.concat(F.array("began"), F.slice(ends, 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    whole = (
        located.filter(F.size("ends") > 0)
        .select("stream", F.explode(F.arrays_zip(starts.alias("start"), ends.alias("end"))).alias("x"))
        .select("stream", F.col("x.start").alias("start"), (F.col("x.end") - F.col("x.start") - 1).alias("n_tokens"), F.lit(True).alias("finished"))
    )
    rest = (
        parts.groupBy("stream")
        .agg(F.sum("part_size").alias("size"), F.coalesce(F.max(F.col("part_ahead") + F.col("part_last")), F.lit(0)).alias("start"))
        .filter("size > start")
        .select("stream", "start", (F.col("size") - F.col("start")).alias("n_tokens"), F.lit(False).alias("finished"))
    )
    return whole.unionByName(rest)


def read_token_files(spark, path: str) -> DataFrame:
    """The files of each folder below `path` as the blocks of one stream, in order of their names.

    A file is one block and must fit in a task's memory; cut larger dumps at any token.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    folder = F.xxhash64(F.regexp_replace("path", "[^/]*$", ""))
    order = Window.partitionBy("stream").orderBy("path")
    names = files.select("path", folder.alias("stream")).withColumn("block", F.row_number().over(order) - 1)
    return files.select("path", "content").join(names, "path").select("stream", "block", "content")
