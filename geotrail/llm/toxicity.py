"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on windows of toxic
text, reduced to the words that it has far more often. A window of words that the second
dictionary helps to compress resembles toxic text; the saved bytes of all windows, put
through a calibrated curve, give the score.

Letters are written as two-byte codes of the word so far. Words that begin alike
then share a long run of bytes whatever follows, while letters in other words
have nothing in common, so even one short word shows in the compressed length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import Texts, chunks, distinct_per_text, prefix_hashes, shingles, split_words, texts_of
from geotrail.operators.hubs import broadcast_if_small
from geotrail.session import cut_lineage

SAMPLE_BYTES = 12_000_000
LONGEST_SAMPLE_TEXT = 200_000
WINDOW_WORDS = 32
ORDINARY_BYTES = 32_768
TOXIC_BYTES = 4_096
TRAINING_TIMES = 100
TOXIC = 0.7
FEATURES = 6
LEVEL = 3


@dataclass
class Model:
    """Both dictionaries and the calibration: weights of a logistic curve over the features."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def coded_windows(texts: Texts) -> Iterator[tuple[int, int, list[bytes]]]:
    """(text, number of words, coded windows) of every text."""
    words = split_words(texts)
    codes, starts = prefix_hashes(texts, words)
    codes = (codes >> np.uint64(48)).astype(np.uint16)
    for k in range(len(texts)):
        first, last = words.first[k], words.first[k + 1]
        cuts = [*range(first, last, WINDOW_WORDS), last]
        yield k, last - first, [codes[starts[a] : starts[b]].tobytes() for a, b in zip(cuts, cuts[1:])]


class Saver:
    """Measures how many bytes the toxic dictionary saves."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        kind = zstandard.DICT_TYPE_RAWCONTENT
        make = lambda content: zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(content, dict_type=kind), write_content_size=False, write_dict_id=False
        )
        self.plain, self.toxic = make(ordinary), make(ordinary + toxic)

    def features(self, texts: Texts) -> np.ndarray:
        """Per text: saved bytes in all, words, and logarithms of both, of their ratio and of the best window."""
        out = np.zeros((len(texts), FEATURES))
        for k, size, windows in coded_windows(texts):
            saved = [max(0, len(self.plain.compress(w)) - len(self.toxic.compress(w)) - 1) for w in windows]
            if saved:
                total = sum(saved)
                out[k] = min(total, 500) / 50, min(size, 5000) / 500, *np.log1p([total, size, 100 * total / size, max(saved)])
        return out


def _beginnings(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text, last byte, first byte) of every word beginning of four bytes or more, as places in the codes."""
    words = split_words(texts)
    codes, starts = prefix_hashes(texts, words)
    length = np.diff(starts)
    place = np.arange(len(codes)) - np.repeat(starts[:-1], length)
    at = np.flatnonzero(place >= 3)
    return codes, np.repeat(words.owner(), length)[at], at, at - place[at]


def _telling(parts: list[tuple[Texts, np.ndarray]]) -> np.ndarray:
    """Hashes of beginnings of words that toxic texts have far more often than ordinary ones."""
    found = []
    for texts, toxic in parts:
        codes, owner, at, _ = _beginnings(texts)
        hashes, bounds = distinct_per_text(codes[at], owner, len(texts))
        found.append(_tally(hashes, np.repeat(toxic, np.diff(bounds))))
    hashes = np.concatenate([f[0] for f in found])
    order = np.argsort(hashes)
    hashes = hashes[order]
    begins = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    yes, no = (np.add.reduceat(np.concatenate([f[k] for f in found])[order], begins) for k in (1, 2))
    n_toxic = sum(int(t.sum()) for _, t in parts)
    n_plain = sum(len(t) for _, t in parts) - n_toxic
    expected = (no + 0.5) * n_toxic / max(1, n_plain)
    return hashes[begins][(yes >= 3) & (yes >= 3 * expected) & (yes - expected >= 6.5 * np.sqrt(expected + 0.25))]


def _telling_windows(texts: Texts, toxic: np.ndarray, telling: np.ndarray) -> Iterator[bytes]:
    """Coded windows of the toxic texts, reduced to the longest telling beginning of each word."""
    codes, owner, last, first = _beginnings(texts)
    hits = np.flatnonzero(np.isin(codes[last], telling) & toxic[owner]) if len(last) else np.zeros(0, np.int64)
    longest = np.append(first[hits][1:] != first[hits][:-1], True)[: len(hits)]
    hits = hits[longest]
    short = (codes >> np.uint64(48)).astype(np.uint16)
    for text in np.unique(owner[hits]):
        words = [short[first[k] : last[k] + 1].tobytes() for k in hits[owner[hits] == text]]
        for at in range(0, len(words), WINDOW_WORDS):
            yield b"".join(words[at : at + WINDOW_WORDS])


def _tally(hashes: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, how often with the label, how often without)."""
    names, index = np.unique(hashes, return_inverse=True)
    yes = np.bincount(index[label], minlength=len(names))
    return names, yes, np.bincount(index, minlength=len(names)) - yes


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression, by Newton's method."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.01 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), slope)
    return w


def _parts(texts: list[str], labels: np.ndarray) -> Iterator[tuple[Texts, np.ndarray]]:
    """The texts with their labels, 200 at a time."""
    for k in range(0, len(texts), 200):
        yield texts_of(pa.array(texts[k : k + 200], pa.string())), labels[k : k + 200]


def _train(size: int, samples: Iterator[bytes]) -> bytes:
    """A dictionary of `size` bytes from the first samples, up to `TRAINING_TIMES` its size."""
    used, room = [], TRAINING_TIMES * size
    for sample in samples:
        used.append(sample)
        room -= len(sample)
        if room < 0:
            break
    try:
        return zstandard.train_dictionary(size, used).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        return b"".join(used)[-size:]


def train_dictionaries(texts: list[str], toxic: np.ndarray) -> tuple[bytes, bytes]:
    """A dictionary of ordinary text and one of what toxic text says more often."""
    parts = list(_parts(texts, toxic))
    telling = _telling(parts)
    plain = (b"".join(w) for part, label in parts for k, _, w in coded_windows(part) if not label[k])
    return _train(ORDINARY_BYTES, plain), _train(TOXIC_BYTES, (w for part, label in parts for w in _telling_windows(part, label, telling)))


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """Train the dictionaries on all texts, and the calibration on what dictionaries of one half save in the other.

    Of near copies, which share their smallest shingle, one is used: words that only
    copies share would otherwise look telling.
    """
    smallest = []
    for part, _ in _parts(texts, toxic):
        values, bounds = distinct_per_text(*shingles(split_words(part), 5), len(part))
        smallest.append(np.where(np.diff(bounds) > 0, np.append(values, np.uint64(0))[bounds[:-1]], 0))
    _, firsts = np.unique(np.concatenate([*smallest, np.zeros(0, np.uint64)]), return_index=True)
    texts, toxic = [texts[k] for k in np.sort(firsts)], toxic[np.sort(firsts)]
    if toxic.sum() < 10 or (~toxic).sum() < 10:
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return Model(b"", b"", np.array([*[0.0] * FEATURES, np.log(share / (1 - share)) if len(toxic) else -5.0]))
    # halves with as many toxic texts each
    half = np.empty(len(texts), bool)
    for label in (True, False):
        half[toxic == label] = np.arange((toxic == label).sum()) % 2 == 0
    features = np.zeros((len(texts), FEATURES))
    for side in (half, ~half):
        saver = Saver(*train_dictionaries([t for t, h in zip(texts, side) if h], toxic[side]))
        rest = [t for t, h in zip(texts, side) if not h]
        features[~side] = np.concatenate([saver.features(part) for part, _ in _parts(rest, toxic[~side])])
    return Model(*train_dictionaries(texts, toxic), _logistic(features, toxic.astype(float)))


def fit_on(documents: DataFrame, labels: DataFrame, learn_from: Column, sample_bytes: int = SAMPLE_BYTES) -> Model:
    """Learn from the documents with a label where `learn_from`, a condition on doc_id, holds.

    At most about `sample_bytes` of text are read, chosen by a hash of the text. Toxic texts get up
    to half of them, however rare they are, and the calibration is corrected for their true share.
    Texts over `LONGEST_SAMPLE_TEXT` characters are not used for learning. Labels meet the size and
    hash of each text; only the chosen texts move.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).filter(learn_from)
    mark = F.xxhash64("text").alias("mark")
    marks = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    usable = texts.filter((F.length("text") > 0) & (F.length("text") <= LONGEST_SAMPLE_TEXT))
    rows = cut_lineage(usable.select("doc_id", mark, F.octet_length("text").alias("size")).join(marks, "doc_id"))
    size = {0: 1, 1: 1} | {r["toxic"]: r["size"] for r in rows.groupBy("toxic").agg(F.sum("size").alias("size")).collect()}
    # what one label leaves of its half is free for the other
    share = {label: min(1.0, max(sample_bytes / 2, sample_bytes - size[1 - label]) / size[label]) for label in size}
    chosen = F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])
    keys = cut_lineage(rows.filter(F.pmod("mark", F.lit(10**12)) < chosen * 10**12).select("doc_id", "mark", "toxic").distinct())
    sample = texts.select("*", mark).join(broadcast_if_small(keys), ["doc_id", "mark"]).select("text", "toxic")
    # the sample is small by its bound, so one task learns from it and the driver gets the model only
    row = sample.repartition(1).mapInArrow(_fit_sample, "ordinary binary, toxic binary, weights array<double>").first()
    if row is None:
        return fit([], np.zeros(0, bool))
    weights = np.array(row["weights"])
    weights[-1] -= np.log(share[1] / share[0])
    return Model(bytes(row["ordinary"]), bytes(row["toxic"]), weights)


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [(t.lower(), x) for batch in batches for t, x in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic")))]
    # an order that depends on the rows alone
    rows.sort(key=lambda row: (zlib.crc32(row[0].encode()), row))
    model = fit([t for t, _ in rows], np.array([x == 1 for _, x in rows], bool))
    yield pa.RecordBatch.from_arrays(
        [pa.array([model.ordinary], pa.binary()), pa.array([model.toxic], pa.binary()), pa.array([model.weights.tolist()], pa.list_(pa.float64()))],
        ["ordinary", "toxic", "weights"],
    )


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        saver = Saver(model.ordinary, model.toxic) if model.toxic else None
        for batch, texts in chunks(batches, "text"):
            features = saver.features(texts_of(pc.utf8_lower(batch.column("text")))) if saver else np.zeros((len(texts), FEATURES))
            score = 1 / (1 + np.exp(-(features @ model.weights[:-1] + model.weights[-1])))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])

    return run


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """(row, text, score) for every row of `documents`, which has a text and any `row` struct to carry along.

    The score, from 0 to 1, depends on the text only. A null or empty text saves no bytes, so
    it gets the lowest score of the curve.
    """
    rows = documents.select("row", F.col("text").cast("string").alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, score double"
    return rows.mapInArrow(_score(model), schema)


def held_out() -> Column:
    """A third of the documents, by doc_id, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark, table_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; predicted is 1 from a score of 0.7."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    labels = spark.read.parquet(f"{table_dir}/labels.parquet")
    model = fit_on(docs, labels, ~held_out())
    rows = docs.select(F.struct("doc_id", held_out().alias("held_out")).alias("row"), "text")
    return score_toxicity(rows, model).select("row.*", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
