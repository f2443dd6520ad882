"""Spelling variants in the vocabulary of a corpus.

Two words are near if one code point inserted, deleted or replaced turns one into the
other. Every word's edits are generated and looked up in Bloom filters of the vocabulary,
one range of blocks per word length: one block of 64 bits answers a lookup. Only edits that
the filters know are joined with the vocabulary, which removes the false positives.

An insertion into one word is a deletion from the other, and a replacement works both ways,
so deletions and replacements by later letters find every pair once. Filters are built by an
aggregation and sent out in parts of a fixed size, whatever the size of the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import mix
from geotrail.session import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]+"
WORDS_A_BLOCK = 2.5
PART_BLOCKS = 1 << 22
HELD_WORDS = 1 << 19
PIECE_CHARS = 1 << 20
CHUNK_EDITS = 1 << 21
BITS = 5

_step = 0x9E3779B97F4A7C15
_back = pow(_step, -1, 2**64)


def _count(pattern: str):
    word, gap = re.compile(pattern), re.compile(rf"(?!{pattern}).", re.S)

    def pieces(text: str) -> Iterator[str]:
        at = 0
        while at < len(text):
            cut = gap.search(text, at + PIECE_CHARS)
            yield text[at : cut.end() if cut else len(text)]
            at = cut.end() if cut else len(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        emit = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column("text"):
                # lower-casing bytes changes A to Z only
                for piece in pieces((text.as_py() or "").encode().lower().decode()):
                    seen.update(word.findall(piece))
                    if len(seen) > HELD_WORDS:
                        yield emit()
                        seen.clear()
        yield emit()

    return run


def count_words(documents: DataFrame, pattern: str = LETTERS) -> DataFrame:
    """(word, n): how often each run of letters occurs in the text column, A to Z in lower case."""
    texts = documents.select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_count(pattern), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _values(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(0x2545F4914F6CDD1D))


def _powers(base: int, size: int) -> np.ndarray:
    return np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(max(0, size - 1), base, np.uint64))))[:size]


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in the list, matrix of code points) of the words of each length."""
    places = defaultdict(list)
    for k, word in enumerate(words):
        places[len(word)].append(k)
    for length, at in places.items():
        codes = np.frombuffer("".join(words[k] for k in at).encode("utf-32-le"), np.uint32)
        yield np.array(at), codes.reshape(len(at), length)


class Layout:
    """Where the blocks of each word length lie, one length behind the other."""

    def __init__(self, sizes: dict[int, int]):
        longest = max(sizes, default=0)
        self.blocks = np.zeros(longest + 2, np.uint64)
        for length, words in sizes.items():
            self.blocks[length] = int(words / WORDS_A_BLOCK) + 1
        self.first = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.blocks)[:-1]))
        self.total = int(self.blocks.sum())

    def block(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(block, hash) of words with these letter sums."""
        hashes = mix(sums)
        return self.first[length] + (hashes >> np.uint64(32)) % max(self.blocks[length], np.uint64(1)), hashes


def _bit(hashes: np.ndarray, k: int) -> np.ndarray:
    return (hashes >> np.uint64(6 * k)) & np.uint64(63)


def _marks(layout: Layout):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in by_length(batch.column("word").to_pylist()):
                length = codes.shape[1]
                block, hashes = layout.block((_values(codes) * _powers(_step, length)).sum(1, dtype=np.uint64), length)
                bits = np.zeros(len(hashes), np.uint64)
                for k in range(BITS):
                    bits |= np.uint64(1) << _bit(hashes, k)
                yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int64)), pa.array(bits.view(np.int64))], ["block", "bits"])

    return run


class Filter:
    """A range of blocks: tells which edits may be words."""

    def __init__(self, layout: Layout, low: int, bits: np.ndarray):
        self.layout, self.low, self.bits = layout, low, bits

    def known(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Places of the sums whose words may be in the vocabulary."""
        if length < 1 or not self.layout.blocks[length]:
            return np.zeros(0, np.int64)
        block, hashes = self.layout.block(sums, length)
        at = np.flatnonzero((block >= self.low) & (block < self.low + len(self.bits)))
        for k in range(BITS):
            found = self.bits[(block[at] - np.uint64(self.low)).astype(np.int64)]
            at = at[(found >> _bit(hashes[at], k)) & np.uint64(1) == 1]
        return at


def edits(codes: np.ndarray, alphabet: np.ndarray, known) -> Iterator[tuple[int, np.ndarray]]:
    """(row, code points of an edit) for deletions and replacements by a later letter that `known` lets pass."""
    length = codes.shape[1]
    up, values, letters = _powers(_step, length), _values(codes), _values(alphabet)
    before = np.concatenate((np.zeros((len(codes), 1), np.uint64), np.cumsum(values * up, axis=1, dtype=np.uint64)), axis=1)
    total = before[:, -1:]
    # of equal letters in a row, deleting the first is enough
    fresh = np.concatenate((np.ones((len(codes), 1), bool), codes[:, 1:] != codes[:, :-1]), axis=1)
    row, place = np.nonzero(fresh)
    shorter = before[row, place] + (total[row, 0] - before[row, place + 1]) * np.uint64(_back)
    for k in known(shorter, length - 1):
        yield row[k], np.delete(codes[row[k]], place[k])
    wide = max(1, CHUNK_EDITS // (len(alphabet) * len(codes)))
    for start in range(0, length, wide):
        part = slice(start, start + wide)
        row, place, letter = np.nonzero(alphabet > codes[:, part, None])
        place += start
        for k in known(total[row, 0] + (letters[letter] - values[row, place]) * up[place], length):
            other = codes[row[k]].copy()
            other[place[k]] = alphabet[letter[k]]
            yield row[k], other


def _probe(shared, alphabet: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.known
        for batch in batches:
            words = batch.column("word").to_pylist()
            for at, codes in by_length(words):
                rows = max(1, CHUNK_EDITS // (len(alphabet) * codes.shape[1]))
                for first in range(0, len(at), rows):
                    found = [(at[first + row], other.tobytes().decode("utf-32-le")) for row, other in edits(codes[first : first + rows], alphabet, known)]
                    source = pa.array([k for k, _ in found], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("word").take(source), batch.column("n").take(source), pa.array([w for _, w in found], pa.string())],
                        ["word", "n", "near"],
                    )

    return run


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every two words of (word, n) that differ by one code point, each pair once."""
    spark = vocabulary.sparkSession
    sizes = {r["length"]: r["words"] for r in vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("words")).collect()}
    layout = Layout(sizes)
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).filter("letter <> ''").distinct()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters.collect()), np.uint32)
    marks = vocabulary.select("word").mapInArrow(_marks(layout), "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    if layout.total > PART_BLOCKS:
        marks = cut_lineage(marks)
    found = None
    for low in range(0, max(1, layout.total), PART_BLOCKS):
        part = marks.filter(F.col("block").between(low, low + PART_BLOCKS - 1)).toArrow()
        bits = np.zeros(min(PART_BLOCKS, layout.total - low), np.uint64)
        bits[part.column("block").to_numpy() - low] = part.column("bits").to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(Filter(layout, low, bits))
        near = cut_lineage(vocabulary.select("word", "n").mapInArrow(_probe(shared, alphabet), "word string, n long, near string"))
        shared.destroy()
        found = near if found is None else found.unionByName(near)
    return found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following (word, form) ends; the distance covered doubles in every round."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if not moved.filter("moved").limit(1).count():
            return roots


def spelling_variants(documents: DataFrame, pattern: str = LETTERS, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the text column with `min_letters` and `min_count`.

    n is how often the word occurs, n_near how many near words it has. form is the most frequent of
    them (the first in code-point order among equals) if it occurs at least `ratio` times as often,
    else null; form_n is its count. root is where following the forms ends, the word itself without
    one. Words are matches of `pattern`, which matches runs of single characters, with A to Z in lower
    case. Null and empty texts have no words; very long texts are read in pieces; repeated rows count
    each time; other columns are ignored; an empty table gives an empty result.
    """
    counts = count_words(documents, pattern)
    words = cut_lineage(counts.filter((F.col("n") >= min_count) & (F.length("word") >= min_letters)))
    # both directions of each pair
    ends = F.explode(F.array(F.struct("word", F.col("near").alias("other"), F.col("near_n").alias("other_n")), F.struct(F.col("near").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    linked = near_words(words).select(ends.alias("x")).select("x.*").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    judged = cut_lineage(
        words.join(linked, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best")).alias("best"),
        )
    )
    roots = _roots(judged.filter("best IS NOT NULL").select("word", F.col("best.other").alias("form")))
    return judged.join(roots, "word", "left").select(
        "word", F.col("best.other").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", (-F.col("best.rank")).alias("form_n")
    )
