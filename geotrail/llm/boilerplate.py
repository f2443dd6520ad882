"""Removal of boilerplate lines that spread over many sites.

For every line, HyperLogLog sketches count the sites it is on; sketches of
partitions merge by aggregation. Lines close to the threshold get an exact count.

Copies of whole documents also repeat their lines on many sites, but that is no
boilerplate: near-duplicate detection deals with them. So documents that are nearly
the same form a group, found by min-max hashing of their whole text, and a group
counts as one document on one site. A notice that different documents share doesn't
make them a group, however many lines it has, unless it is most of their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.llm.near_duplicates import signatures
from geotrail.llm.words import PUNCTUATED, Texts, Words, chunks, lists, mix, shingles_at, split_words, texts_of
from geotrail.operators.graph import connected_components
from geotrail.session import cut_lineage

MIN_SITES = 3
# shorter lines come about by chance more easily and need more sites
SURE_WORDS = 4
SKETCH_BITS = 12
FREQUENT_LINES = 1000
# texts that share 80 % of their words with others agree in a band nearly always, at 50 % one in five does
PERMUTATIONS = 48
BAND_VALUES = 6


def line_hashes(texts: Texts, words: Words | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text, number in its text, words) of every line with a word.

    Case and the amount of white space make no difference.
    """
    words = words or split_words(texts)
    n = len(words.hashes)
    if not n:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    ends = np.flatnonzero(texts.data == 10)
    owner, line = words.owner(), np.searchsorted(ends, words.starts)
    begins = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (line[1:] != line[:-1]))))
    size = np.diff(np.append(begins, n))
    place = (np.arange(n) - np.repeat(begins, size)).astype(np.uint64)
    hashes = mix(np.add.reduceat(mix(words.hashes + place * np.uint64(0x9FB21C651E98DF25)), begins))
    return hashes, owner[begins], line[begins] - np.searchsorted(ends, texts.offsets[owner[begins]]), size


def _bands(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that nearly equal texts have in common, one row per text with a word, and which texts those are."""
    hashes, first = shingles_at(words, 5)
    marks = signatures(hashes, np.searchsorted(first, words.first), PERMUTATIONS)
    bands = np.zeros((len(marks), marks.shape[1] // BAND_VALUES), np.uint64)
    bands += np.arange(bands.shape[1], dtype=np.uint64)
    for k in range(BAND_VALUES):
        bands = mix(bands + marks[:, k::BAND_VALUES])
    return bands, np.flatnonzero(words.counts)


def _lines(min_sites: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            words = split_words(texts)
            hashes, owner, _, size = line_hashes(texts, words)
            # lines of signs only, such as a closing bracket, belong to what they stand in
            signs = np.concatenate(([0], np.cumsum(~PUNCTUATED[texts.data])))
            ends = np.cumsum(size)
            telling = np.flatnonzero(signs[words.ends[ends - 1]] > signs[words.starts[ends - size]])
            # each line once a text
            order = telling[np.lexsort((hashes[telling], owner[telling]))]
            new = np.ones(len(order), bool)
            new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
            order = order[new]
            # the first line of a text carries its bands
            bands, full = _bands(words)
            begins = np.flatnonzero(np.diff(owner[order], prepend=-1))
            carried = np.zeros(len(order), np.int64)
            carried[begins] = bands.shape[1]
            bands = bands[np.isin(full, owner[order][begins])]
            which = pa.array(owner[order])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[order].view(np.int64)),
                    pa.array(min_sites * -(-SURE_WORDS // np.minimum(size[order], SURE_WORDS)), pa.int64()),
                    batch.column("site").take(which),
                    batch.column("key").take(which),
                    lists(bands.reshape(-1).view(np.int64), np.concatenate(([0], np.cumsum(carried))), pa.int64()),
                ],
                ["line", "need", "site", "key", "bands"],
            )

    return run


def _meet(lines: DataFrame, table: DataFrame, frequent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`lines` joined with `table` on line: the frequent lines, which stay where they are, and the others."""
    few = F.broadcast(frequent)
    return (
        lines.join(F.broadcast(table.join(few, "line", "left_semi")), "line"),
        lines.join(few, "line", "left_anti").join(table, "line"),
    )


def copy_groups(lines: DataFrame) -> DataFrame:
    """(key, copies): texts that are nearly the same as others, with the name of their group."""
    entries = lines.filter(F.size("bands") > 0).select("key", F.explode("bands").alias("band")).distinct()
    heads = entries.groupBy("band").agg(F.min("key").alias("head"), F.count("*").alias("texts")).filter("texts > 1")
    links = entries.join(heads, "band").filter("key <> head").select("key", "head").distinct()
    return connected_components(links, "key", "head").select(F.col("node").alias("key"), F.col("component").alias("copies"))


def lines_on_sites(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(line) for lines on at least `need` sites, and the frequent lines.

    Frequent lines make up more than one in `FREQUENT_LINES` rows each, so there are fewer than
    that many. Their rows are never gathered: they meet broadcast tables, and only sketches move.
    """
    often = lines.groupBy("line", "need").agg(F.count("*").alias("docs")).filter("docs >= need")
    frequent = cut_lineage(often.filter(F.col("docs") > lines.count() / FREQUENT_LINES).select("line"))
    sketched = [
        part.groupBy("line", "need").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        for part in _meet(lines.select("line", "need", "site"), often.select("line"), frequent)
    ]
    estimated = cut_lineage(sketched[0].unionByName(sketched[1]))
    # five standard errors of the sketch, at least one site
    margin = F.greatest(F.lit(1.0), F.col("need") * (5 * 1.04 / 2 ** (SKETCH_BITS / 2)))
    near = estimated.filter(F.abs(F.col("sites") - F.col("need")) <= margin).select("line")
    counted = [
        part.distinct().groupBy("line").agg(F.count("*").alias("exact"))
        for part in _meet(lines.select("line", "site"), near, frequent)
    ]
    spread = (
        estimated.filter(F.col("sites") >= F.col("need") - margin)
        .join(counted[0].unionByName(counted[1]), "line", "left")
        .filter(F.coalesce("exact", "sites") >= F.col("need"))
        .select("line")
    )
    return cut_lineage(spread), frequent


def boilerplate_lines(lines: DataFrame) -> DataFrame:
    """(key, line): the boilerplate lines of each text that has any."""
    on_sites, frequent = lines_on_sites(lines)
    found = [
        part.groupBy("line", "need", "key").agg(F.min("site").alias("low"), F.max("site").alias("high"))
        for part in _meet(lines.select("line", "need", "key", "site"), on_sites, frequent)
    ]
    found = cut_lineage(found[0].unionByName(found[1]))
    # a group of copies counts once: on its site, or on any one of its sites if it has several
    groups = (
        found.join(copy_groups(lines), "key", "left")
        .groupBy("line", "need", F.coalesce("copies", "key").alias("copies"))
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    spread = (
        groups.groupBy("line", "need", F.when(F.col("low") == F.col("high"), F.col("low")).alias("site"))
        .agg(F.count("*").alias("groups"))
        .groupBy("line", "need")
        .agg((F.count("site") + F.coalesce(F.sum(F.when(F.col("site").isNull(), F.col("groups"))), F.lit(0))).alias("sites"))
        .filter("sites >= need")
        .select("line")
    )
    parts = _meet(found.select("line", "key"), cut_lineage(spread), frequent)
    return parts[0].unionByName(parts[1])


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, drop in zip(batch.column("text").to_pylist(), batch.column("drop").to_pylist()):
            gone = 0
            if drop:
                hashes, _, number, _ = line_hashes(texts_of(pa.array([text])))
                lines = text.split("\n")
                out = set(number[np.isin(hashes.view(np.int64), drop)].tolist())
                gone = len(out)
                text = "\n".join(line for k, line in enumerate(lines) if k not in out)
            texts.append(text)
            removed.append(gone)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], ["row", "text", "removed_lines"]
        )


def remove_boilerplate(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """`documents` with boilerplate lines taken out of text, and their number as removed_lines.

    A line is boilerplate when it is on at least `min_sites` sites in different documents, where
    documents that are nearly the same count once. Lines of two or three words need twice as many
    sites, single words four times as many. All other lines stay as they are, and so do lines
    without a letter or digit. Rows without a site count as one site. Every row and column is
    kept; null texts stay null, and a column named removed_lines is replaced.
    """
    others = [c for c in documents.columns if c not in ("text", "removed_lines")]
    docs = documents.select(
        F.struct(*others).alias("row"), F.col("text").cast("string").alias("text"), F.xxhash64(F.col("text").cast("string")).alias("key"), F.xxhash64(site).alias("site")
    )
    schema = "line long, need long, site long, key long, bands array<long>"
    lines = cut_lineage(docs.select("text", "site", "key").mapInArrow(_lines(min_sites), schema))
    # equal texts lose equal lines, so the hash of the text serves as key
    drop = boilerplate_lines(lines).groupBy("key").agg(F.collect_set("line").alias("drop"))
    # written first, so that the join can split the rows of a text with very many copies
    drop = cut_lineage(drop)
    joined = docs.join(drop, "key", "left").select("row", "text", "drop")
    schema = f"row {docs.schema['row'].dataType.simpleString()}, text string, removed_lines long"
    cleaned = joined.mapInArrow(_cleaned, schema)
    return cleaned.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != "removed_lines"), "removed_lines")


def documents_without_boilerplate(spark, table_dir: str) -> DataFrame:
    """Every document without the lines that spread over sites."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    return remove_boilerplate(docs).select("doc_id", "source", "text", "removed_lines")
