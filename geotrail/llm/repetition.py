"""Quality rules on repetition inside a text, by suffix array.

The suffixes of a text's words are sorted by prefix doubling. Neighbours in
that order share the longest repeated runs; the intervals of their common
prefixes are the maximal repeats. Their spans are united, and a text fails when
they cover too much of it or when one repeat alone is too long.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import SPACE, Texts, Words, chunks, mix, split_words

MIN_REPEAT_WORDS = 8
MAX_COVERED_PERCENT = 25
MAX_LONGEST_PERCENT = 20

# characters counted as symbols
SYMBOLS = "#*$%&|<>"

_WORD_START = np.zeros(256, bool)
_WORD_START[:] = (np.arange(256) & 0xC0) != 0x80
_WORD_START &= ~SPACE
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in SYMBOLS]] = True


def suffix_array(words: Words) -> np.ndarray:
    """Word positions in the order of the suffixes of their texts, text by text."""
    n = len(words.hashes)
    order = np.argsort(words.hashes)
    ids = np.empty(n, np.int64)
    ids[order] = np.cumsum(np.concatenate(([0], words.hashes[order][1:] != words.hashes[order][:-1])))[:n]
    owner = words.owner()
    end = words.first[1:][owner]
    # rank: place of a suffix among all, equal for suffixes not yet told apart
    rank = np.zeros(n, np.int64)
    open_, key = np.arange(n), (owner << 32) | ids
    base = np.zeros(n, np.int64)
    step = 0
    while len(open_):
        by = np.argsort(key, kind="stable") if not step else np.lexsort((key, base))
        open_, key, base = open_[by], key[by], base[by]
        new_base = np.concatenate(([True], base[1:] != base[:-1]))
        new = new_base | np.concatenate(([True], key[1:] != key[:-1]))
        at = np.arange(len(open_))
        group = np.maximum.accumulate(np.where(new_base, at, 0))
        sub = np.maximum.accumulate(np.where(new, at, 0))
        rank[open_] = base + sub - group
        size = np.diff(np.append(np.flatnonzero(new), len(open_)))
        open_ = open_[np.repeat(size > 1, size)]
        step = 2 * step or 1
        ahead = open_ + step
        inside = ahead < end[open_]
        base = rank[open_]
        key = np.where(inside, rank[np.minimum(ahead, n - 1)] + 1, 0)
    out = np.empty(n, np.int64)
    out[rank] = np.arange(n)
    return out


def longest_repeats(words: Words, at_least: int) -> np.ndarray:
    """For each word position, the length of the longest run starting there that occurs elsewhere
    in its text; runs under `at_least` words count as 0."""
    n = len(words.hashes)
    best = np.zeros(n, np.int64)
    if n < 2:
        return best
    order = suffix_array(words)
    left, right = order[:-1], order[1:]
    owner = words.owner()
    end = words.first[1:][owner]
    room = np.minimum(end[left] - left, end[right] - right)
    # hashes of any run of words from sums over prefixes
    base = 0x9E3779B97F4A7C15
    up = np.full(n + 1, base, np.uint64)
    down = np.full(n + 1, pow(base, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    up, down = np.cumprod(up), np.cumprod(down)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words.hashes) * up[:n])))
    run = lambda start, size: (total[start + size] - total[start]) * down[start]
    may = np.flatnonzero((room >= at_least) & (owner[left] == owner[right]))
    may = may[run(left[may], at_least) == run(right[may], at_least)]
    low, high = np.full(len(may), at_least), room[may]
    while len(may) and (low < high).any():
        middle = (low + high + 1) // 2
        same = run(left[may], middle) == run(right[may], middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    np.maximum.at(best, left[may], low)
    np.maximum.at(best, right[may], low)
    return best


def covered_words(words: Words, lengths: np.ndarray) -> np.ndarray:
    """How many words of each text lie in the union of the spans that start at each word."""
    n = len(lengths)
    starts = np.flatnonzero(lengths)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths[starts], -1)
    inside = np.concatenate(([0], np.cumsum(np.cumsum(change[:n]) > 0)))
    return inside[words.first[1:]] - inside[words.first[:-1]]


def repeated_lines(text: str | None) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = (text or "").split("\n")
    if len(set(lines)) == len(lines):
        return 0
    return sum(c - 1 for line, c in Counter(lines).items() if c > 1 and line.strip(" \t\n\v\f\r"))


def count_marked(texts: Texts, marked: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked in a table of 256 flags."""
    if len(texts) == 1:
        return np.array([sum(int(np.count_nonzero(marked[texts.data[k : k + (1 << 20)]])) for k in range(0, len(texts.data), 1 << 20))])
    total = np.concatenate(([0], np.cumsum(marked[texts.data])))
    return total[texts.offsets[1:]] - total[texts.offsets[:-1]]


def _measure(at_least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            words = split_words(texts, lower=False)
            lengths = longest_repeats(words, at_least)
            longest = np.zeros(len(texts), np.int64)
            some = np.flatnonzero(lengths)
            np.maximum.at(longest, words.owner()[some], lengths[some])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *(
                        pa.array(x, pa.int64())
                        for x in (
                            words.counts,
                            count_marked(texts, _WORD_START),
                            count_marked(texts, _SYMBOL),
                            [repeated_lines(t) for t in batch.column("text").to_pylist()],
                            covered_words(words, lengths),
                            longest,
                        )
                    ),
                ],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"],
            )

    return run


def repetition_rules(
    documents: DataFrame,
    at_least: int = MIN_REPEAT_WORDS,
    max_covered_percent: int = MAX_COVERED_PERCENT,
    max_longest_percent: int = MAX_LONGEST_PERCENT,
) -> DataFrame:
    """Measures of every text and whether it is kept, one row per row of `documents`.

    Returned are doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    (words inside repeats of `at_least` words or more), longest_repeat, base_failed
    (under 20 words, or over 30 % of them repeated) and kept. A text is kept if it
    passes that base rule, its repeats cover at most `max_covered_percent` of its
    words, and its longest repeat has at most `max_longest_percent` of them. Null
    and empty texts have no words and are not kept; a null doc_id stays null.
    """
    measured = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _measure(at_least),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long",
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept",
        ~F.col("base_failed")
        & (100 * F.col("n_repeat_words") <= max_covered_percent * F.col("n_words"))
        & (100 * F.col("longest_repeat") <= max_longest_percent * F.col("n_words")),
    )


def document_quality(spark, table_dir: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    return repetition_rules(spark.read.parquet(f"{table_dir}/documents.parquet"))
