"""Near-duplicate documents by min-max hashing.

Each random permutation of a document's shingle set gives two signature values,
the smallest and the largest, so half as many permutations are evaluated for
the same number of values. Bands of values find candidates; full shingle sets
confirm every link.

Large groups never meet in one task and never expand into all pairs: documents
with equal sets collapse into one class first, a class is compared with the
smallest class of each bucket it is in, and classes that are connected already
are not compared again. Classes of a bucket that are still apart are compared
only if they share enough of what sets them apart from that smallest class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import chunks, distinct_per_text, lists, mix, shingles, split_words
from geotrail.operators.graph import connected_components
from geotrail.operators.hubs import broadcast_if_small
from geotrail.session import cut_lineage

PERMUTATIONS = 48
BAND_VALUES = 4


def _sets(texts, size: int):
    hashes, owner = shingles(split_words(texts), size)
    return distinct_per_text(hashes, owner, len(texts))


def signatures(values: np.ndarray, bounds: np.ndarray, permutations: int) -> np.ndarray:
    """Smallest and largest value of each non-empty set under each permutation, one row per set."""
    begins = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(begins), 2 * permutations), np.uint64)
    keys = mix(np.arange(1, 2 * permutations + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    if len(begins):
        for k in range(permutations):
            dealt = (values ^ keys[2 * k]) * (keys[2 * k + 1] | np.uint64(1))
            out[:, 2 * k] = np.minimum.reduceat(dealt, begins)
            out[:, 2 * k + 1] = np.maximum.reduceat(dealt, begins)
    return out


def _sketch(size: int, permutations: int, band_values: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            values, bounds = _sets(texts, size)
            counts = np.diff(bounds)
            full = counts > 0
            bands = np.zeros((int(full.sum()), 2 * permutations // band_values), np.uint64)
            marks = signatures(values, bounds, permutations)
            for k in range(band_values):
                bands = mix(bands + marks[:, k::band_values][:, : bands.shape[1]] + np.uint64(k + 1))
            parts = [np.zeros(len(counts), np.int64) for _ in range(2)]
            if full.any():
                for part, salt in zip(parts, (0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)):
                    part[full] = np.add.reduceat(mix(values ^ np.uint64(salt)), bounds[:-1][full]).view(np.int64)
            at = np.concatenate(([0], np.cumsum(full * bands.shape[1])))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(parts[0]),
                    pa.array(parts[1]),
                    lists(bands.reshape(-1).view(np.int64), at, pa.int64()),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            values, bounds = _sets(texts, size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), lists(values.view(np.int64), bounds, pa.int64())], ["node", "items"]
            )

    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left_items"), batch.column("right_items")):
                a, b = (x.values.to_numpy(zero_copy_only=False) for x in (left, right))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full sets share at least `percent` of their union."""
    joined = pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("left_items")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("items").alias("right_items")), "b"
    )
    return joined.select("a", "b", "left_items", "right_items").mapInArrow(_similar(percent), "a long, b long")


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    permutations: int = PERMUTATIONS,
    band_values: int = BAND_VALUES,
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups of documents linked by similarity.

    Two documents are linked when the shared part of their distinct shingles is at
    least `percent` of the union; a group is what links connect, named by its
    smallest doc_id, and only that document is kept. Null or wordless texts are
    linked with nothing. A repeated row gets the same result as its twin. A row
    without doc_id cannot be named: it is kept, and its component_id is null.
    `documents` needs doc_id (whole number) and text; other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = cut_lineage(
        docs.mapInArrow(
            _sketch(shingle_words, permutations, band_values),
            "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>",
        )
    )
    named = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # documents with equal sets are one class, named by its smallest doc_id
    classes = named.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("node"))
    nodes = named.join(classes.select("node"), F.col("doc_id") == F.col("node"), "left_semi").dropDuplicates(["doc_id"])
    entries = nodes.select(F.col("doc_id").alias("node"), "n_shingles", F.posexplode("bands").alias("band", "key"))
    heads = entries.groupBy("band", "key").agg(F.min("node").alias("head"), F.count("*").alias("members")).filter("members > 1")
    buckets = cut_lineage(entries.join(heads, ["band", "key"]).select("band", "key", "node", "n_shingles", "head"))

    involved = cut_lineage(buckets.select(F.col("node").alias("doc_id")).distinct())
    texts = docs.join(broadcast_if_small(involved), "doc_id", "left_semi")
    if not named.groupBy("doc_id").count().filter("count > 1").isEmpty():
        texts = texts.dropDuplicates(["doc_id"])
    sets = cut_lineage(texts.select(F.col("doc_id").alias("node"), "text").mapInArrow(_full_sets(shingle_words), "node long, items array<long>"))

    # each class with the heads of its buckets: similar ones are linked
    stars = buckets.filter("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()
    edits = cut_lineage(_edits(stars, sets))
    union = F.col("size") + F.col("head_size") + F.size("edits")
    links = edits.filter(100 * (union - 2 * F.size("edits")) >= percent * union).select("a", "b")
    groups = cut_lineage(connected_components(links, "a", "b"))

    # links between classes of one bucket that no head connects
    links = cut_lineage(links.unionByName(confirm(_open_pairs(edits, groups, percent), sets, percent)))
    groups = connected_components(links, "a", "b")

    class_group = classes.join(groups, "node", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "node").alias("component")
    )
    return (
        sketched.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(class_group, ["set_a", "set_b", "n_shingles"], "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, sizes, heads = [], [], []
        for left, right in zip(batch.column("left_items"), batch.column("right_items")):
            a, b = (x.values.to_numpy(zero_copy_only=False) for x in (left, right))
            found.append(np.setxor1d(a, b, assume_unique=True))
            sizes.append(len(a))
            heads.append(len(b))
        bounds = np.concatenate(([0], np.cumsum([len(x) for x in found], dtype=np.int64)))
        values = np.concatenate([*found, np.zeros(0, np.int64)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(sizes, pa.int64()), pa.array(heads, pa.int64()), lists(values, bounds, pa.int64())],
            ["a", "b", "size", "head_size", "edits"],
        )


def _edits(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, size, head_size, edits) for pairs (a, b): set sizes and the shingles that only one of them has."""
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("left_items")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("items").alias("right_items")), "b")
        .select("a", "b", "left_items", "right_items")
        .mapInArrow(_differences, "a long, b long, size long, head_size long, edits array<long>")
    )


def _open_pairs(edits: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes with a common head that may be similar though they are in different groups.

    The edits of a class are the shingles in which it differs from its head. Two similar
    classes differ in few shingles, and they differ from each other just where their edits
    differ; so when the head isn't similar to one of them, they must share many edits. Ordered
    from rare to frequent, the first few edits of both then have one in common, which makes a
    join key. No pair is lost, and a large group of copies doesn't expand into all pairs.
    """
    named = groups.select(F.col("node").alias("b"), F.col("component").alias("cb"))
    placed = (
        edits.select("a", "b")
        .join(groups.select(F.col("node").alias("a"), F.col("component").alias("ca")), "a", "left")
        .join(named, "b", "left")
        .select("a", "b", F.coalesce("ca", "a").alias("group"), (F.coalesce("ca", "a") != F.coalesce("cb", "b")).alias("outside"))
    )
    # a head matters when one of its classes is outside its group and has company
    mixed = placed.groupBy("b").agg(F.max("outside").alias("any"), F.count("*").alias("n")).filter("any AND n > 1")
    placed = cut_lineage(placed.join(mixed.select("b"), "b"))
    edits = edits.join(placed.select("a", "b"), ["a", "b"])
    each = edits.select("a", "b", F.explode("edits").alias("edit"))
    often = each.groupBy("b", "edit").agg(F.count("*").alias("times")).filter("times > 1")
    ranked = (
        each.join(often, ["b", "edit"])
        .groupBy("a", "b")
        .agg(F.sort_array(F.collect_list(F.struct("times", "edit"))).alias("shared"))
        .join(edits.select("a", "b", "size", F.size("edits").alias("n")), ["a", "b"])
        .join(placed, ["a", "b"])
    )
    # edits that no other class has come first in the order; they are counted but can't match
    allowed = (100 - percent) / (100 + percent)
    entries = cut_lineage(
        ranked.select("a", "b", "group", "size", "n", (F.col("n") - F.size("shared")).alias("own"), F.posexplode("shared").alias("at", "item"))
        .select("a", "b", "group", "size", "n", (F.col("own") + F.col("at")).alias("rank"), F.col("item.edit").alias("edit"))
        # the first edits that matter for any partner: see the bound below
        .filter(F.col("rank") <= F.col("size") * (allowed * (1 + 100 / percent)))
    )
    # of the groups that share an edit, the largest isn't compared with itself
    sizes = entries.groupBy("b", "edit", "group").agg(F.count("*").alias("classes"))
    top = sizes.groupBy("b", "edit").agg(F.max_by("group", F.struct("classes", "group")).alias("top"), F.count("*").alias("groups")).filter("groups > 1")
    entries = cut_lineage(entries.join(top.select("b", "edit", "top"), ["b", "edit"]).withColumn("rest", F.col("group") != F.col("top")))
    x, y = entries.alias("x"), entries.filter("rest").alias("y")
    shared = (F.col("x.n") + F.col("y.n") - allowed * (F.col("x.size") + F.col("y.size"))) / 2
    return (
        x.join(y, (F.col("x.b") == F.col("y.b")) & (F.col("x.edit") == F.col("y.edit"))
            & (F.col("x.group") != F.col("y.group"))
            & (~F.col("x.rest") | (F.col("x.a") < F.col("y.a")))
            & (F.col("x.rank") <= F.col("x.n") - shared + 1e-6)
            & (F.col("y.rank") <= F.col("y.n") - shared + 1e-6))
        .select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b"))
        .distinct()
    )


def near_duplicate_groups(spark, table_dir: str) -> DataFrame:
    """Groups of near-duplicate documents on four-word shingles, one row per document."""
    return near_duplicates(spark.read.parquet(f"{table_dir}/documents.parquet"), shingle_words=4)
