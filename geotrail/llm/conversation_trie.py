"""Prefix trie of conversations: which openings they share and what sharing saves.

Every turn is a fixed-width id, so a conversation is a byte string and its openings are the
prefixes at multiples of the width. Tasks add the sorted strings to adaptive radix trees and
return the nodes at those depths with totals; nodes that several tasks know are merged by the
hash of their opening.

No group meets in one task. Conversations of any length are cut into pieces that carry the hash
of what came before. Sums over a subtree are sums over its conversations: a node belongs to the
smallest of them, so each conversation contributes what it shares with smaller ones, and the
leaf that it owns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.llm.radix_tree import RadixTree
from geotrail.llm.words import lists, mix
from geotrail.operators.hubs import hub_limit, join_spread
from geotrail.session import cut_lineage

WIDTH = 16
PIECE_TURNS = 256
TREE_BYTES = 1 << 24
JOINED_IDS = 1 << 15
NODE = ["depth", "a", "b"]
_BASE = 0x9E3779B97F4A7C15
_ALL = 2**64 - 1
_powers = np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(PIECE_TURNS, _BASE, np.uint64))))


@dataclass(frozen=True)
class Opening:
    """What is known of a conversation's first turns: their number, hash and length."""

    turns: int = 0
    a: int = 0
    b: int = 0
    chars: int = 0

    def then(self, more: Opening) -> Opening:
        power = pow(_BASE, self.turns, 2**64)
        return Opening(self.turns + more.turns, (self.a + more.a * power) & _ALL, (self.b + more.b * power) & _ALL, self.chars + more.chars)


def turn_values(ids: bytes) -> np.ndarray:
    """Two 64-bit values for each turn id."""
    return mix(np.frombuffer(ids, ">u8").astype(np.uint64)).reshape(-1, 2)


def opening(ids: bytes, chars: np.ndarray) -> Opening:
    out = Opening()
    for at in range(0, len(chars), PIECE_TURNS):
        values = turn_values(ids[at * WIDTH : (at + PIECE_TURNS) * WIDTH])
        a, b = (values * _powers[: len(values), None]).sum(axis=0, dtype=np.uint64).tolist()
        out = out.then(Opening(len(values), a, b, int(chars[at : at + PIECE_TURNS].sum())))
    return out


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """(conv_id, turn ids, lengths) of neighbouring turns of one conversation."""
    names, chars = batch.column("conv_id").to_numpy(), batch.column("chars").to_numpy()
    column = batch.column("id").cast(pa.large_binary())
    ids = column.buffers()[2][column.offset * WIDTH : (column.offset + len(names)) * WIDTH].to_pybytes() if len(names) else b""
    bounds = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)] if len(names) else []
    for first, last in zip(bounds, bounds[1:]):
        yield int(names[first]), ids[first * WIDTH : last * WIDTH], chars[first:last]


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last conversation of a partition, with the turns they have in it."""
    part, first, last = None, None, None
    for batch in batches:
        runs = list(_runs(batch))
        for k, (name, ids, chars) in enumerate(runs):
            part = batch.column("part")[0].as_py() if part is None else part
            if first is None:
                first = name, Opening()
            if k in (0, len(runs) - 1):
                here = opening(ids, chars)
                last = name, (last[1] if last and last[0] == name else Opening()).then(here)
                if name == first[0]:
                    first = last
    if first:
        signed = lambda x: x - 2**64 if x >= 2**63 else x
        rows = [(part, order, name, o.turns, signed(o.a), signed(o.b), o.chars) for order, (name, o) in enumerate((first, last))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["part", "place", "conv_id", "turns", "a", "b", "chars"])


def _carried(edges: list) -> tuple[dict[int, Opening], set[int]]:
    """What each partition's first conversation had before, and the partitions whose last one goes on."""
    before, goes_on = {}, set()
    name, known, at = None, Opening(), None
    for first, last in zip(edges[::2], edges[1::2]):
        part = first["part"]
        if name == first["conv_id"]:
            before[part] = known
            goes_on.add(at)
        here = Opening(last["turns"], last["a"] & _ALL, last["b"] & _ALL, last["chars"])
        known = before.get(part, Opening()).then(here) if last["conv_id"] == first["conv_id"] else here
        name, at = last["conv_id"], part
    return before, goes_on


PIECES = "conv_id long, start long, a long, b long, before long, ids binary, chars array<long>, last boolean, end_a long, end_b long"


def _pieces(before: dict[int, Opening], goes_on: set[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, part, name, ids, chars, known = [], None, None, b"", [], Opening()

        def close(last: bool) -> None:
            nonlocal ids, chars, known
            while chars or last:
                here = opening(ids[: PIECE_TURNS * WIDTH], np.array(chars[:PIECE_TURNS], np.int64))
                after = known.then(here)
                ends = last and len(chars) <= PIECE_TURNS
                out.append((name, known.turns, known.a, known.b, known.chars, ids[: PIECE_TURNS * WIDTH], chars[:PIECE_TURNS], ends, after.a, after.b))
                ids, chars, known = ids[PIECE_TURNS * WIDTH :], chars[PIECE_TURNS:], after
                if ends:
                    return

        def emit() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 10
            out.clear()
            number = lambda c: pa.array(np.array(c, np.uint64).view(np.int64))
            bounds = np.concatenate(([0], np.cumsum([len(c) for c in columns[6]], dtype=np.int64)))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), number(columns[2]), number(columns[3]), pa.array(columns[4], pa.int64()),
                    pa.array(columns[5], pa.binary()), lists(np.array([x for c in columns[6] for x in c], np.int64), bounds, pa.int64()),
                    pa.array(columns[7], pa.bool_()), number(columns[8]), number(columns[9]),
                ],
                ["conv_id", "start", "a", "b", "before", "ids", "chars", "last", "end_a", "end_b"],
            )

        for batch in batches:
            for conversation, more_ids, more_chars in _runs(batch):
                if part is None:
                    part = batch.column("part")[0].as_py()
                    name, known = conversation, before.get(part, Opening())
                elif conversation != name:
                    close(True)
                    name, ids, chars, known = conversation, b"", [], Opening()
                ids, chars = ids + more_ids, chars + more_chars.tolist()
                if len(chars) > 4 * PIECE_TURNS:
                    rest = len(chars) % PIECE_TURNS or PIECE_TURNS
                    held = ids[-rest * WIDTH :], chars[-rest:]
                    ids, chars = ids[: -rest * WIDTH], chars[:-rest]
                    close(False)
                    ids, chars = held
            yield emit()
        if part is not None:
            close(part not in goes_on)
            yield emit()

    return run


def cut_conversations(turns: DataFrame) -> DataFrame:
    """Pieces of all conversations, each with the hash and length of the turns before it.

    `turns` has conv_id, turn, role and text. The turns are sorted over all tasks, whatever the length
    of a conversation; two short rows of each partition tell where its first one stands.
    """
    clean = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", clean("role").alias("role"), clean("text").alias("text"))
    rows = rows.select("conv_id", "turn", "role", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))).alias("id"), F.length("text").cast("long").alias("chars"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "id"]
    ranged = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "id", "chars", F.spark_partition_id().cast("long").alias("part")))
    edges = ranged.mapInArrow(_edges, "part long, place long, conv_id long, turns long, a long, b long, chars long")
    before, goes_on = _carried(sorted(edges.collect(), key=lambda r: (r["part"], r["place"])))
    return ranged.mapInArrow(_pieces(before, goes_on), PIECES)


def _tree(rows: pa.Table) -> pa.RecordBatch:
    """All nodes of some pieces: totals of the conversations that pass."""
    names, starts, before, weight, leaves = (rows[c].to_numpy() for c in ("conv_id", "start", "before", "shared", "leaves"))
    ids, chars = rows["ids"].to_pylist(), rows["chars"].combine_chunks()
    base = np.column_stack([rows[c].to_numpy().view(np.uint64) for c in ("a", "b")])
    # one place for each piece's opening and one for each of its turns
    turns = np.diff(chars.offsets.to_numpy())
    first = np.concatenate(([0], np.cumsum(turns + 1)))
    owner = np.repeat(np.arange(len(names)), turns + 1)
    place = np.arange(first[-1]) - first[owner]
    inner = place > 0
    terms, size = np.zeros((first[-1], 2), np.uint64), np.zeros(first[-1], np.int64)
    power = np.array([pow(_BASE, int(s), 2**64) if s else 1 for s in starts], np.uint64)
    terms[inner] = turn_values(b"".join(ids)) * (_powers[place[inner] - 1] * power[owner[inner]])[:, None]
    size[inner] = chars.flatten().to_numpy()
    running = lambda x, add: np.cumsum(x, axis=0, dtype=x.dtype) - (np.cumsum(x, axis=0, dtype=x.dtype))[first[owner]] + add[owner]
    hashes, through = running(terms, base), running(size, before)

    tree = RadixTree()
    for k, key in enumerate(ids):
        tree.add(base[k].astype(">u8").tobytes() + key, k, int(names[k]), int(weight[k]), int(leaves[k]))
    at, found = [], []
    for low, high, node in tree.nodes():
        # only depths between two turns are openings
        for depth in range(max(1, -(-low // WIDTH)), high // WIDTH + 1):
            if depth > 1 or starts[node.row] == 0:
                at.append(first[node.row] + depth - 1)
                found.append((node.low, node.rows, node.weight, node.low_weight, node.marked))
    at = np.array(at, np.int64)
    up = np.maximum(at - 1, 0)
    totals = [pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 5
    columns = [starts[owner[at]] + place[at], *hashes[at].view(np.int64).T, *hashes[up].view(np.int64).T, size[at], through[at] - size[at]]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(np.ascontiguousarray(c)) for c in columns), *totals],
        [*NODE, "up_a", "up_b", "chars", "before", "conv_id", "n_convs", "shared", "own_shared", "leaves"],
    )


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            held.append(batch.slice(at, 1000))
            size += held[-1].nbytes
            if size > TREE_BYTES:
                yield _tree(pa.Table.from_batches(held))
                held, size = [], 0
    if held:
        yield _tree(pa.Table.from_batches(held))


def trie_nodes(pieces: DataFrame) -> DataFrame:
    """One row per opening of the pieces, with totals of `shared` and `leaves` of its conversations."""
    order = ["a", "b", "ids", "conv_id"]
    sorted_ = pieces.select("conv_id", "start", "a", "b", "before", "ids", "chars", "shared", "leaves").repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "depth long, a long, b long, up_a long, up_b long, chars long, before long, conv_id long, n_convs long, shared long, own_shared long, leaves long"
    same = [F.any_value(c).alias(c) for c in ("up_a", "up_b", "chars", "before")]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "shared", "leaves")]
    return sorted_.mapInArrow(_trees, schema).groupBy(*NODE).agg(*same, *sums, F.min_by("own_shared", "conv_id").alias("own_shared"), F.min("conv_id").alias("conv_id"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring ids of one node as text, at most JOINED_IDS in a row."""
    for batch in batches:
        columns = [batch.column(c).to_numpy() for c in (*NODE, "conv_id")]
        new = np.ones(batch.num_rows, bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in columns[:3]], axis=0)
        new[::JOINED_IDS] = True
        first = np.flatnonzero(new)
        ids = columns[3].tolist()
        texts = [",".join(map(str, ids[x:y])) for x, y in zip(first, [*first[1:], len(ids)])]
        yield pa.RecordBatch.from_arrays([*(pa.array(c[first]) for c in columns), pa.array(texts, pa.string())], [*NODE, "conv_id", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        out = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield _digests(out)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())], [*NODE, "ends_sha256"])


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conv_ids of each node, in ascending order, read as a stream."""
    order = [*NODE, "conv_id"]
    joined = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_join_ids, "depth long, a long, b long, conv_id long, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*order).mapInArrow(_digest, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct opening of the conversations in `turns` (conv_id, turn, role, text).

    An opening of depth d is a sequence of d turns (role, text); the one of depth 0 is part of every
    conversation. Columns: conv_id, the smallest conversation that begins so; depth; parent_conv_id,
    conv_id of the opening one turn shorter; n_convs, conversations that begin so; n_children, openings
    one turn longer; n_leaves, openings below it, itself included, that no conversation continues;
    saved_tokens, the code points that a shared cache saves in this subtree: all but one occurrence of
    each opening's last text; ends_sha256, a digest of the conversations that end here.

    Turns are ordered by turn (null first), equal ones by role and content; null roles and texts count
    as empty, rows without conv_id are left out, repeated rows are turns of their own. `conversations`
    may name further conv_ids, which have no turns if they aren't in `turns`. Texts and conversations of
    any length are read whole; other columns are ignored; without conversations the result is empty.
    """
    pieces = cut_conversations(turns)
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id IS NOT NULL").distinct()
        silent = named.join(turns.select(F.col("conv_id").cast("long").alias("conv_id")), "conv_id", "left_anti")
        zero, none = F.lit(0).cast("long"), F.array().cast("array<long>")
        values = {"start": zero, "a": zero, "b": zero, "before": zero, "ids": F.lit(b""), "chars": none, "last": F.lit(True), "end_a": zero, "end_b": zero}
        pieces = pieces.unionByName(silent.withColumns(values))
    pieces = cut_lineage(pieces)
    nothing = F.lit(0).cast("long")
    nodes = cut_lineage(trie_nodes(pieces.withColumns({"shared": nothing, "leaves": nothing})).drop("shared", "own_shared", "leaves"))
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))

    # what each conversation shares with smaller ones, and whether it owns a leaf
    owned = nodes.groupBy("conv_id").agg(F.min_by("before", "depth").alias("owned_from"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    total = F.col("before") + F.aggregate("chars", nothing, lambda x, y: x + y)
    shares = pieces.filter("last").select("conv_id", total.alias("total")).join(owned, "conv_id", "left")
    shares = shares.select("conv_id", F.coalesce("owned_from", "total").alias("shared"), F.coalesce("leaves", nothing).alias("leaves"))
    sums = trie_nodes(cut_lineage(pieces.join(shares, "conv_id"))).select(*NODE, "shared", "own_shared", F.col("leaves").alias("n_leaves"))
    ends = id_digests(pieces.filter("last").select("conv_id", (F.col("start") + F.size("chars")).cast("long").alias("depth"), F.col("end_a").alias("a"), F.col("end_b").alias("b")))
    saved = F.col("shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("before")
    whole = cut_lineage(nodes.join(sums, NODE).join(ends, NODE, "left").withColumn("saved_tokens", saved))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    below = join_spread(
        whole.filter("depth > 0").withColumnRenamed("n_children", "children"), parents.filter("n_children > 0"), ["depth", "up_a", "up_b"], F.col("n_children") > hub_limit(whole.count())
    ).drop("n_children").withColumnRenamed("children", "n_children")
    top = whole.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return below.unionByName(top).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    )
