"""Near-duplicate vectors by counting collisions of one-dimensional projections.

The difference of two unit vectors, projected on a random direction, is normally distributed
with their distance as its deviation, whatever the data. So the values of all vectors are sorted
along many directions, and a window around each value collides with the values beside it. Near
vectors collide often: a count that a pair at the threshold reaches with a known probability
selects the candidates, and their cosines decide.

Counting all pairs would grow with the square of the rows. Vectors are therefore dealt into
cells first, by the sides of a few hyperplanes through their mean, several times over. Cells
hold small sketches; full vectors move only if they have a candidate. Cells and groups of any
size are compared in blocks, and a block returns counts and a forest, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import lists, mix
from geotrail.operators.graph import connected_components
from geotrail.session import cut_lineage

PROJECTIONS = 32
WINDOW = 1.2
RECALL = 0.99
CELL_ROWS = 128
MAX_DEALS = 32
BLOCK_ROWS = 512
SMALL_TABLE_ROWS = 100_000
STEP = 0.04


@dataclass
class Plan:
    """How vectors are dealt and when a pair is a candidate."""

    means: dict[int, np.ndarray]
    planes: int
    deals: int
    window: float
    least: int


def least_collisions(projections: int, chance: float, recall: float) -> int:
    """The highest count that a pair with this chance of a collision reaches with probability `recall`."""
    reached = 0.0
    for count in range(projections, 0, -1):
        reached += math.comb(projections, count) * chance**count * (1 - chance) ** (projections - count)
        if reached >= recall:
            return count
    return 0


def make_plan(means: dict[int, np.ndarray], rows: int, similarity: float) -> Plan:
    """Choose the number of hyperplanes and deals for pairs at the threshold to share a cell."""
    spread = max(1e-9, 1 - max((float(m @ m) for m in means.values()), default=0.0))
    side = 1 - math.acos(max(0.0, 1 - (1 - similarity) / spread)) / math.pi
    planes = max(0, math.ceil(math.log2(max(1, rows) / CELL_ROWS)))
    deals = lambda k: 1 if k == 0 else math.ceil(math.log(1 - RECALL) / math.log(1 - side**k))
    while planes and deals(planes) > MAX_DEALS:
        planes -= 1
    chance = math.erf(WINDOW / math.sqrt(2))
    return Plan(means, planes, deals(planes), WINDOW * math.sqrt(2 * (1 - similarity)), least_collisions(PROJECTIONS, chance, RECALL))


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, matrix of unit vectors in double precision) for the vectors of each length; none may be zero."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    starts = column.offsets.to_numpy()[:-1]
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        x = values[starts[at][:, None] + np.arange(size)]
        x /= np.abs(x).max(axis=1, keepdims=True)
        yield at, x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for _, x in unit_vectors(batch.column("vector")):
            rows, total = totals.get(x.shape[1], (0, 0.0))
            totals[x.shape[1]] = rows + len(x), total + x.sum(axis=0)
    for size, (rows, total) in totals.items():
        columns = [np.full(size, size), np.arange(size), np.full(size, rows), total]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["size", "place", "rows", "total"])


def _sketch(plan: Plan):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros((batch.num_rows, plan.deals), np.uint64)
            values = np.zeros((batch.num_rows, PROJECTIONS), np.int8)
            for at, x in unit_vectors(batch.column("vector")):
                size = x.shape[1]
                directions = np.random.default_rng(size).standard_normal((size, PROJECTIONS + plan.planes * plan.deals))
                along = (x - plan.means[size]) @ directions
                values[at] = np.clip(np.rint(along[:, :PROJECTIONS] / STEP), -127, 127)
                sides = (along[:, PROJECTIONS:] > 0).reshape(len(at), plan.deals, plan.planes)
                cells[at] = mix((sides * (np.uint64(1) << np.arange(plan.planes, dtype=np.uint64))).sum(2, dtype=np.uint64) + np.uint64(size << 40))
            sketches = pa.FixedSizeBinaryArray.from_buffers(pa.binary(PROJECTIONS), len(values), [None, pa.py_buffer(values.tobytes())])
            bounds = np.arange(batch.num_rows + 1) * plan.deals
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("a"), batch.column("b"), sketches.cast(pa.binary()), lists(cells.reshape(-1).view(np.int64), bounds, pa.int64())],
                ["vec_id", "a", "b", "sketch", "cells"],
            )

    return run


def in_blocks(rows: DataFrame, group: list[str], limit: int = BLOCK_ROWS) -> DataFrame:
    """`rows` with part, low and high: two rows of a group meet in one block (group, low, high).

    Groups of up to `limit` rows are one block. Larger ones are cut into parts, and every two parts
    make a block, in which rows of different parts are to be compared; a part alone is a block, too.
    """
    crowded = cut_lineage(rows.groupBy(*group).agg(F.count("*").alias("size")).filter(F.col("size") > limit))
    if crowded.count() <= SMALL_TABLE_ROWS:
        crowded = F.broadcast(crowded)
    parts = F.coalesce(F.ceil(F.col("size") / (limit // 2)), F.lit(1))
    dealt = rows.join(crowded, group, "left").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    blocks = dealt.select("*", other).withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    return blocks.drop("size", "parts", "other").repartition(*group, "low", "high")


def collisions(values: np.ndarray, window: float) -> np.ndarray:
    """How often each two rows collide: counts at [smaller row, larger row]."""
    n = len(values)
    counts = np.zeros(n * n, np.int32)
    for column in values.T:
        order = np.argsort(column, kind="stable")
        line = column[order]
        behind = np.searchsorted(line, line + window, "right") - np.arange(1, n + 1)
        first = np.repeat(np.arange(n), behind)
        second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(behind) - behind, behind)
        x, y = order[first], order[second]
        counts += np.bincount(np.minimum(x, y) * n + np.maximum(x, y), minlength=n * n).astype(np.int32)
    return counts.reshape(n, n)


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that links (a, b) connect each of `n` rows with."""
    low = np.arange(n)
    while True:
        new = low.copy()
        both = np.minimum(low[a], low[b])
        np.minimum.at(new, a, both)
        np.minimum.at(new, b, both)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _apart(table: pa.Table) -> bool:
    """Whether a block compares rows of different parts."""
    return table["low"][0] != table["high"][0]


def _candidates(plan: Plan):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("node")
        nodes, part = table["node"].to_numpy(), table["part"].to_numpy()
        values = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.int8).reshape(len(nodes), PROJECTIONS).astype(np.float32) * np.float32(STEP)
        a, b = np.nonzero(collisions(values, plan.window + STEP / 2) >= plan.least)
        if _apart(table):
            apart = part[a] != part[b]
            a, b = a[apart], b[apart]
        low = smallest_linked(len(nodes), a, b)
        linked = low != np.arange(len(nodes))
        return pa.table({"node": nodes[linked], "other": nodes[low[linked]]})

    return run


def _compare(similarity: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("node")
        nodes, part, copies = (table[c].to_numpy() for c in ("node", "part", "copies"))
        # rows of one group have vectors of one length
        (_, x), = unit_vectors(table["vector"].combine_chunks())
        near = x @ x.T >= similarity
        near &= part[:, None] != part if _apart(table) else ~np.eye(len(nodes), dtype=bool)
        low = smallest_linked(len(nodes), *np.nonzero(np.triu(near)))
        linked = near.any(axis=1)
        return pa.table({"node": nodes[linked], "other": nodes[low[linked]], "links": (near @ copies)[linked]})

    return run


def near_vectors(vectors: DataFrame, vector: str = "embedding", similarity: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors`, which has vec_id and a vector column.

    Two vectors are linked if their cosine in double precision is at least `similarity`. n_links
    counts the vectors that a vector is linked with, component_id is the smallest vec_id that links
    lead to, and only that vector is kept. Vectors that are null, empty or zero, or hold a null, NaN
    or infinity, are linked with nothing; vectors of different lengths aren't compared. A repeated row
    is one vector and gets its result each time; if a vec_id has different vectors, one of them counts.
    A row without vec_id is kept, without a component. Other columns are ignored.
    """
    kind = vectors.schema[vector].dataType.elementType.simpleString()
    value = F.col(vector) if kind in ("float", "double") else F.col(vector).cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    valid = rows.filter(F.col("vec_id").isNotNull() & finite).withColumns({"a": F.xxhash64("vector"), "b": F.xxhash64(F.lit(1), "vector")})

    sums = valid.mapInArrow(_sums, "size long, place long, rows long, total double").groupBy("size", "place")
    found = sums.agg(F.sum("rows").alias("rows"), F.sum("total").alias("total")).orderBy("size", "place").toPandas()
    means = {int(size): (group["total"] / group["rows"]).to_numpy() for size, group in found.groupby("size")}
    plan = make_plan(means, int(found.loc[found["place"] == 0, "rows"].sum()), similarity)

    # equal vectors are one class, named by the smallest vec_id
    sketched = cut_lineage(valid.mapInArrow(_sketch(plan), "vec_id long, a long, b long, sketch binary, cells array<long>"))
    named = sketched.groupBy("vec_id").agg(F.min(F.struct("a", "b")).alias("x")).select("vec_id", "x.*")
    classes = cut_lineage(named.groupBy("a", "b").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    ours = lambda df: df.join(classes.select(F.col("node").alias("vec_id"), "a", "b"), ["vec_id", "a", "b"], "left_semi").dropDuplicates(["vec_id"])

    dealt = ours(sketched).select(F.col("vec_id").alias("node"), "sketch", F.posexplode("cells").alias("deal", "cell"))
    candidates = in_blocks(dealt, ["deal", "cell"]).groupBy("deal", "cell", "low", "high").applyInArrow(_candidates(plan), "node long, other long")
    groups = cut_lineage(connected_components(cut_lineage(candidates), "node", "other"))

    # links never leave a group of candidates, so all its vectors are compared
    members = valid.join(groups.join(classes, "node").select(F.col("node").alias("vec_id"), "a", "b", "component", "copies"), ["vec_id", "a", "b"])
    members = members.dropDuplicates(["vec_id"]).select("component", F.col("vec_id").alias("node"), "copies", "vector")
    compared = in_blocks(members, ["component"]).groupBy("component", "low", "high").applyInArrow(_compare(similarity), "node long, other long, links long")
    compared = cut_lineage(compared)
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    linked = classes.join(links, "node", "left").join(connected_components(compared, "node", "other"), "node", "left")
    result = named.join(
        linked.select("a", "b", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")), ["a", "b"]
    )
    out = rows.select("vec_id").join(result.select("vec_id", "n_links", "component_id"), "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark, table_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, one row per vector."""
    return near_vectors(spark.read.parquet(f"{table_dir}/embeddings.parquet"))
