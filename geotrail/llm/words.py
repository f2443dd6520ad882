"""Vectorised word handling for text columns inside Arrow-mapped tasks.

Words are runs of characters other than the six ASCII white-space characters;
A to Z are lower-cased. Every word is represented by a 64-bit hash, so a task
works on flat numpy arrays instead of one Python string per word. Memory is
bounded by `CHUNK_BYTES` of text at a time plus the words of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
BLOCK_BYTES = 1 << 19
_STEP = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2^64

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# white space and ASCII punctuation
PUNCTUATED = SPACE.copy()
PUNCTUATED[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(BLOCK_BYTES, 1 << int(n).bit_length())
    if size not in _powers:
        _powers.clear()
        up = np.full(size + 1, _STEP & (2**64 - 1), np.uint64)
        down = np.full(size + 1, pow(_STEP, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        _powers[size] = np.cumprod(up), np.cumprod(down)
    return _powers[size]


@dataclass
class Texts:
    """Texts of a chunk as bytes: text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a chunk: hash, first byte and end of each; text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def texts_of(column: pa.Array) -> Texts:
    """Bytes of a string column; null counts as empty."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    body = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(body, at - at[0])


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Slices of the batches with at most `limit` bytes of text in `column`; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + limit, "right")))
            part = batch.slice(row, stop - row)
            yield part, texts_of(part.column(column))
            row = stop


def split_words(texts: Texts, lower: bool = True, gaps_at: np.ndarray = SPACE) -> Words:
    """Find and hash the words of all texts; `gaps_at` flags the bytes that separate words."""
    data, offsets = texts.data, texts.offsets
    begins = np.unique(offsets[:-1][offsets[:-1] < len(data)])
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        stop = min(len(data), at + BLOCK_BYTES)
        if stop < len(data):
            # a block ends behind a gap or at a text's end, never inside a word
            gaps = np.flatnonzero(gaps_at[data[at:stop]])
            cut = begins[np.searchsorted(begins, stop, "right") - 1]
            stop = max(at + int(gaps[-1]) + 1 if len(gaps) else 0, int(cut))
            while stop <= at:
                ahead = at + BLOCK_BYTES
                stop = 0
                while ahead < len(data) and not stop:
                    more = np.flatnonzero(gaps_at[data[ahead : ahead + BLOCK_BYTES]])
                    after = np.searchsorted(begins, ahead)
                    ends_at = int(begins[after]) if after < len(begins) else len(data)
                    if len(more):
                        stop = min(ahead + int(more[0]) + 1, ends_at)
                    elif ends_at <= ahead + BLOCK_BYTES:
                        stop = ends_at
                    ahead += BLOCK_BYTES
                stop = stop or len(data)
        part = data[at:stop]
        letter = ~gaps_at[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[0] = edge[-1] = True
        edge[begins[np.searchsorted(begins, at) : np.searchsorted(begins, stop)] - at] = True
        before = np.concatenate(([False], letter[:-1]))
        after = np.concatenate((letter[1:], [False]))
        s = np.flatnonzero(letter & (~before | edge[:-1]))
        e = np.flatnonzero(letter & (~after | edge[1:])) + 1
        up, down = _power_tables(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTER[LOWER[part] if lower else part] * up[: len(part)], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + at)
        ends.append(e + at)
        at = stop
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), start, np.concatenate(ends), np.searchsorted(start, offsets))


def prefix_hashes(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every beginning of every word, byte by byte, and where each word's begin."""
    length = words.ends - words.starts
    starts = np.concatenate(([0], np.cumsum(length)))
    out = np.empty(starts[-1], np.uint64)
    done = 0
    while done < len(length):
        # words in blocks, so that the tables of powers stay small
        stop = max(done + 1, int(np.searchsorted(starts, starts[done] + BLOCK_BYTES, "right")) - 1)
        size, at = length[done:stop], starts[done:stop] - starts[done]
        place = np.arange(size.sum()) - np.repeat(at, size)
        letters = _LETTER[LOWER[texts.data[np.repeat(words.starts[done:stop], size) + place]]]
        up, down = _power_tables(len(letters))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(letters * up[: len(letters)])))
        out[starts[done] : starts[stop]] = mix((total[1:] - np.repeat(total[at], size)) * np.repeat(down[at], size))
        done = stop
    return out, starts


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every run of `size` words; a text with fewer words gives its whole sequence as one."""
    hashes, first = shingles_at(words, size)
    return hashes, words.owner()[first]


def shingles_at(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, number of its first word) of every shingle, in order."""
    n = len(words.hashes)
    counts, owner = words.counts, words.owner()
    run = np.zeros(n, np.uint64)
    left = words.first[1:][owner] - np.arange(n) if n else np.zeros(0, np.int64)
    for k in range(size):
        run *= np.uint64(0xD6E8FEB86659FD93)
        inside = left > k
        shifted = np.zeros(n, np.uint64)
        shifted[: max(0, n - k)] = words.hashes[k:]
        run += np.where(inside, shifted, np.uint64(k + 1))
    first = np.arange(n) == words.first[:-1][owner] if n else np.zeros(0, bool)
    wanted = (left >= size) | (first & (counts[owner] < size))
    return mix(run[wanted]), np.flatnonzero(wanted)


def distinct_per_text(hashes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text, and the bounds of each text in them."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(texts + 1))


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))
