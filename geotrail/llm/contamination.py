"""Benchmark passages inside documents, by SimHash of item-sized windows.

A fingerprint of 64 bits is taken of windows about as long as the benchmark
items, and of parts of them: a passage that is similar enough has at least one
part without a change. Fingerprints are split into four blocks; two that differ
in at most three bits agree in one block, so a table per block finds all of them.
The weighted similarity of the full shingles then decides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import PUNCTUATED, Words, chunks, mix, shingles_at, split_words, texts_of
from geotrail.operators.hubs import broadcast_if_small
from geotrail.session import cut_lineage

SHINGLE_WORDS = 5
PERCENT = 80
RADIUS = 3
MIN_ITEM_WORDS = 8
BLOCK_BYTES = 4_000_000
# window lengths in words, each about a quarter longer than the one before
WINDOWS = (6, 8, 10, 13, 16, 20, 25, 32, 40, 50, 64, 80, 100, 128, 160, 200, 250)


def stride(window: int) -> int:
    """Documents are read at every so many words; items are indexed at that many neighbouring offsets or more."""
    return max(1, window // 8)


def read_words(texts: pa.Array) -> Words:
    """Words without case, in any script, and without punctuation."""
    return split_words(texts_of(pc.utf8_lower(texts)), gaps_at=PUNCTUATED)


def lanes(words: Words) -> np.ndarray:
    """Running sums of the bits of all word pairs, one column a bit; only differences matter, so they may wrap."""
    pairs = mix(words.hashes * np.uint64(3) + np.concatenate((words.hashes[1:], np.zeros(1, np.uint64))))
    bits = np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1)
    return np.concatenate((np.zeros((1, 64), np.uint8), np.cumsum(bits, axis=0, dtype=np.uint8)))


def fingerprints(sums: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """SimHash of the word pairs in the window behind each start."""
    ones = sums[starts + window - 1] - sums[starts]
    return np.packbits(ones > (window - 1) // 2, axis=1).view(np.uint64).reshape(-1)


def _counted(hashes: np.ndarray) -> Counter:
    runs = np.lib.stride_tricks.sliding_window_view(hashes, min(SHINGLE_WORDS, len(hashes)))
    return Counter(map(bytes, np.ascontiguousarray(runs)))


def similarity(a: Counter, b: Counter) -> tuple[int, int]:
    """Shared and united weight of two shingle sets; a shingle weighs as much as it occurs."""
    both = sum(min(n, b[k]) for k, n in a.items())
    return both, a.total() + b.total() - both


class Index:
    """Fingerprints of benchmark items by window length and block."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids = [i for i, _ in items]
        words = read_words(pa.array([t for _, t in items], pa.string()))
        sums = lanes(words)
        self.words = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        self.shingles = [_counted(w) if len(w) >= MIN_ITEM_WORDS else None for w in self.words]
        found = defaultdict(list)
        for item, (first, n) in enumerate(zip(words.first[:-1].tolist(), words.counts.tolist())):
            if n < MIN_ITEM_WORDS:
                continue
            # as many changed words as leave the similarity at 80 %, and one part more
            parts = (n - SHINGLE_WORDS + 1) // (9 * SHINGLE_WORDS) + 2
            whole, part = (max((w for w in WINDOWS if w + stride(w) - 1 <= size), default=WINDOWS[0]) for size in (n, n // parts))
            # an unchanged stretch as long as a part can begin at any word
            for window, offsets in {whole: stride(whole), part: n - part + 1}.items():
                offset = np.arange(offsets)
                found[window].append((first + offset, np.full(offsets, item), offset))
        # shorter items allow no change: they are looked up as whole phrases
        self.phrases = {}
        for size in range(SHINGLE_WORDS, MIN_ITEM_WORDS):
            hashes, at = shingles_at(words, size)
            own = words.owner()[at]
            fits = (words.counts[own] == size) | (size == SHINGLE_WORDS) & (words.counts[own] < size)
            if fits.any():
                order = np.argsort(hashes[fits], kind="stable")
                self.phrases[size] = hashes[fits][order], own[fits][order]
        self.tables = {}
        for window, rows in found.items():
            at, item, offset = (np.concatenate(x) for x in zip(*rows))
            prints = fingerprints(sums, at, window)
            blocks = prints.view(np.uint16).reshape(-1, 4)
            tables = []
            for k in range(4):
                order = np.argsort(blocks[:, k], kind="stable")
                tables.append((order, np.searchsorted(blocks[order, k], np.arange(65537))))
            self.tables[window] = prints, item, offset, tables

    def candidates(self, words: Words) -> set[tuple[int, int, int]]:
        """(text, item, first word of the passage) where a window is within the radius."""
        out = set()
        if not len(words.hashes):
            return out
        sums, owner = lanes(words), words.owner()
        place = np.arange(len(owner)) - words.first[owner]
        left = words.first[owner + 1] - np.arange(len(owner))
        for window, (prints, item, offset, tables) in self.tables.items():
            starts = np.flatnonzero((place % stride(window) == 0) & (left >= window))
            if not len(starts):
                continue
            own = fingerprints(sums, starts, window)
            blocks = own.view(np.uint16).reshape(-1, 4)
            for k, (order, bounds) in enumerate(tables):
                low, high = bounds[blocks[:, k]], bounds[blocks[:, k].astype(np.int64) + 1]
                hit = np.flatnonzero(high > low)
                many = (high - low)[hit]
                at = np.repeat(hit, many)
                entry = order[np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low[hit], many)]
                near = np.bitwise_count(own[at] ^ prints[entry]) <= RADIUS
                at, entry = starts[at[near]], entry[near]
                out.update(zip(owner[at].tolist(), item[entry].tolist(), (place[at] - offset[entry]).tolist()))
        return out

    def phrases_in(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(text, item, first word) of every short item; one without a full shingle is found only as a whole text."""
        for size, (known, item) in self.phrases.items():
            hashes, at = shingles_at(words, size)
            low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, "right")
            for k in np.flatnonzero(high > low):
                text = int(words.owner()[at[k]])
                yield from ((text, int(i), int(at[k] - words.first[text])) for i in item[low[k] : high[k]])

    def matches(self, words: Words, percent: int) -> dict[int, dict[int, tuple[float, int]]]:
        """For each text with a passage: item -> (similarity, first word), the best one of each item."""
        found = defaultdict(dict)
        for text, item, start in sorted(self.candidates(words)):
            first, last = words.first[text], words.first[text + 1]
            passage = words.hashes[first + max(0, start) : min(last, first + start + len(self.words[item]))]
            if len(passage) < SHINGLE_WORDS:
                continue
            both, all_ = similarity(self.shingles[item], _counted(passage))
            if 100 * both >= percent * all_ and both / all_ > found[text].get(item, (0, 0))[0]:
                found[text][item] = both / all_, max(0, start)
        for text, item, start in self.phrases_in(words):
            found[text].setdefault(item, (1.0, start))
        return found


def _find(shared, percent: int, kind: pa.DataType, only_found: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: Index = shared.value
        for batch, _ in chunks(batches, "text"):
            found = index.matches(read_words(batch.column("text")), percent)
            rows = [[] for _ in range(batch.num_rows)]
            for text, items in found.items():
                rows[text] = [{"item_id": index.ids[i], "similarity": s, "first_word": w} for i, (s, w) in items.items()]
            out = pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], [*batch.schema.names, "matches"])
            yield out.take(pa.array(sorted(found), pa.int64())).drop_columns(["text"]) if only_found else out

    return run


def find_passages(documents: DataFrame, benchmark: DataFrame, percent: int = PERCENT) -> DataFrame:
    """`documents` with matches, an array of (item_id, similarity, first_word): benchmark items found in the text.

    Words are compared without case and punctuation, on shingles of five words; an item is found
    where the shared weight is at least `percent` of the united weight. Items of fewer than
    `MIN_ITEM_WORDS` words are found as unchanged phrases, those of fewer than five only where they are
    the whole text. All rows stay; null and empty texts match nothing; texts of any length are read
    whole, a few megabytes of them at a time; a column named matches is replaced.

    The benchmark is the query set: it is read in blocks of `BLOCK_BYTES`, and each block is searched
    for in all documents. With more than one block, every block has a pass of its own and leaves a
    narrow table of the texts that it found, so tasks hold one index at a time.
    """
    items = benchmark.filter(F.length("text") > 0).select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    columns = [c for c in documents.columns if c != "matches"]
    text = F.col("text").cast("string").alias("text")
    entry = "array<struct<item_id:bigint,similarity:double,first_word:bigint>>"
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]))
    searcher = lambda block: documents.sparkSession.sparkContext.broadcast(
        Index([tuple(r) for r in items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()])
    )
    if blocks == 1:
        rows = documents.select(F.struct(*(c for c in columns if c != "text")).alias("row"), text)
        schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, matches {entry}"
        out = rows.mapInArrow(_find(searcher(0), percent, kind, False), schema)
        return out.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns), "matches")
    # equal texts have equal matches, so a hash of the text is the key
    key = {"_a": F.xxhash64("text"), "_b": F.xxhash64(F.lit(1), "text")}
    found = None
    for block in range(blocks):
        shared = searcher(block)
        hits = cut_lineage(documents.select(text).withColumns(key).mapInArrow(_find(shared, percent, kind, True), f"_a long, _b long, matches {entry}").dropDuplicates(["_a", "_b"]))
        shared.destroy()
        found = hits if found is None else found.unionByName(hits)
    found = cut_lineage(found.groupBy("_a", "_b").agg(F.flatten(F.collect_list("matches")).alias("matches")))
    keyed = documents.select(*(text if c == "text" else c for c in columns)).withColumns(key)
    return keyed.join(broadcast_if_small(found, 100_000), ["_a", "_b"], "left").select(*columns, F.coalesce("matches", F.array().cast(entry)).alias("matches"))


def benchmark_passages(spark, table_dir: str) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for every benchmark item found in a document."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{table_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")
