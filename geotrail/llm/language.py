"""Language identification by error-correcting output codes.

Every language gets a codeword of bits. For each bit, a binary n-gram
classifier tells the languages with 1 from those with 0. Decoding adds up the
loss of each codeword over all bits and takes the language with the least; when
the runner-up is close, the row is flagged as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import LOWER, SPACE, Texts, chunks

SAMPLE_PER_LANGUAGE = 3000
LONGEST_SAMPLE_TEXT = 200_000
BUCKETS = 1 << 16
UNKNOWN = "und"
AMBIGUOUS = 0.7
_BLOCK = 1 << 19
_FOLD = np.where(SPACE, 32, LOWER).astype(np.int64)
_letter = re.compile(r"[^\W\d_]")


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of bits per language. Up to 7 languages get every distinct split; more get random
    bits, the best of 200 draws by the smallest distance between two rows."""
    if languages < 2:
        return np.ones((languages, 1), bool)
    if languages <= 7:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.array([[False] * len(splits), *((splits >> k & 1).astype(bool) for k in range(languages - 1))])
    rng = np.random.default_rng(seed)
    bits = 8 * int(np.ceil(np.log2(languages)))

    def apart(code: np.ndarray) -> int:
        signs = np.where(code, 1, -1)
        return bits - int(np.abs(signs @ signs.T - 2 * bits * np.eye(languages)).max())

    return max((rng.random((languages, bits)) < 0.5 for _ in range(200)), key=apart)


def _grams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (bucket, first gram of each text in the block, text); grams are two and three bytes long."""
    data, offsets = texts.data, texts.offsets
    for at in range(0, len(data), _BLOCK):
        stop = min(len(data), at + _BLOCK)
        part = _FOLD[data[max(0, at - 2) : stop]]
        part = np.concatenate((np.full(2 - min(2, at), 32), part))
        texts_here = np.arange(np.searchsorted(offsets, at, "right") - 1, np.searchsorted(offsets, stop, "left"))
        texts_here = texts_here[offsets[texts_here + 1] > offsets[texts_here]]
        # a space stands before each text, not the end of its neighbour
        last, second_last, first = part[1:-1].copy(), part[:-2].copy(), offsets[texts_here] - at
        last[first[first >= 0]] = 32
        for behind in (first, first + 1):
            second_last[behind[(behind >= 0) & (behind < stop - at)]] = 32
        two = last * 256 + part[2:]
        three = ((second_last * 65536 + two) * 2654435761 >> 7) % BUCKETS + BUCKETS
        yield np.stack((two, three)), np.maximum(offsets[texts_here], at) - at, texts_here


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in the texts of a task, one row per language."""
    seen: dict[str, np.ndarray] = {}
    for batch, texts in chunks(batches, "text"):
        names = batch.column("lang").to_pylist()
        for grams, begins, which in _grams(texts):
            for k, (a, b) in enumerate(zip(begins, np.append(begins[1:], grams.shape[1]))):
                count = seen.setdefault(names[which[k]], np.zeros(2 * BUCKETS, np.int64))
                np.add.at(count, grams[:, a:b].ravel(), 1)
    for name, count in seen.items():
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count.tobytes()], pa.binary())], ["lang", "counts"])


def _add_up(parts: pa.Table) -> pa.Table:
    """One row with the counts of a language over all tasks."""
    total = np.zeros(2 * BUCKETS, np.int64)
    for counts in parts.column("counts"):
        total += np.frombuffer(counts.as_buffer(), np.int64)
    return pa.table({"lang": parts.column("lang")[:1], "counts": pa.array([total.tobytes()], pa.binary())})


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, codewords, weights) learned from text and lang of `labelled`.

    About `per_language` rows of each language are read, chosen by a hash of doc_id and text, so that
    copies of one text are no more likely than others, or all of them if there are fewer. Texts over
    `LONGEST_SAMPLE_TEXT` characters are not used for learning. The sample is bounded by that and by
    the number of languages.
    """
    rows = labelled.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & (F.length("text") > 0) & (F.length("text") <= LONGEST_SAMPLE_TEXT)
    )
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    code = codewords(len(languages))
    if not languages:
        return languages, code, np.zeros((2 * BUCKETS, code.shape[1]), np.float32)
    share = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, per_language / sizes[name]))))
    sample = rows.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < F.lit(1_000_000) * share[F.col("lang")])
    parts = sample.select("text", "lang").repartition(8).mapInArrow(_count_grams, "lang string, counts binary")
    totals = parts.groupBy("lang").applyInArrow(_add_up, "lang string, counts binary").toPandas()
    counts = np.zeros((code.shape[1] + 1, 2 * BUCKETS), np.int64)
    for name, of_language in zip(totals["lang"], totals["counts"]):
        count = np.frombuffer(of_language, np.int64)
        counts[:-1][code[languages.index(name)]] += count
        counts[-1] += count
    weights = np.zeros((2 * BUCKETS, code.shape[1]), np.float32)
    for half in (slice(0, BUCKETS), slice(BUCKETS, 2 * BUCKETS)):
        yes, all_ = counts[:-1, half] + 0.5, counts[-1:, half] + 1.0
        no = all_ - yes
        weights[half] = (np.log(yes / yes.sum(1, keepdims=True)) - np.log(no / no.sum(1, keepdims=True))).T
    return languages, code, weights


def decode(margins: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Share of each codeword, one row per text: the softmax of minus its logistic loss over all bits."""
    signs = np.where(code, 1.0, -1.0)
    loss = np.logaddexp(0, -margins[:, None, :] * signs[None]).sum(2)
    share = np.exp(loss.min(1, keepdims=True) - loss)
    return share / share.sum(1, keepdims=True)


def has_letter(text: str | None) -> bool:
    return any(m[0].isalpha() for m in _letter.finditer(text or ""))


def _predict(languages: list[str], code: np.ndarray, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            sums = np.zeros((len(texts), code.shape[1]))
            for grams, begins, which in _grams(texts):
                for row in grams:
                    if len(begins):
                        sums[which] += np.add.reduceat(np.take(weights, row, axis=0), begins, axis=0)
            letters = np.array([has_letter(t) for t in batch.column("text").to_pylist()], bool)
            known = letters & bool(languages)
            names, score, close = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.ones(len(texts), bool)
            if known.any():
                # evidence of neighbouring n-grams overlaps, so it counts by the root of the length
                size = np.sqrt(np.maximum(1, np.diff(texts.offsets)))[:, None]
                share = decode(sums[known] / size[known], code)
                names[known] = np.array(languages, object)[share.argmax(1)]
                score[known] = share.max(1)
                close[known] = share.max(1) < AMBIGUOUS
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names, pa.string()), pa.array(score), pa.array(close)],
                ["row", "lang_pred", "score", "ambiguous"],
            )

    return run


def identify_language(documents: DataFrame, learn_from: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """(doc_id, learned_from, lang_pred, score, ambiguous), one row per row of `documents`.

    Learns from the text and lang of the rows where `learn_from` holds; predictions use
    the text only. A text that is null or has no letter gets `und` and score 0, as does
    every text when no language can be learned. `ambiguous` marks scores under 0.7.
    """
    docs = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.col("lang").cast("string").alias("lang"),
        F.coalesce(learn_from, F.lit(False)).alias("learned_from"),
    )
    model = fit_language_model(docs.filter("learned_from"), per_language)
    return (
        docs.select(F.struct("doc_id", "learned_from").alias("row"), "text")
        .mapInArrow(_predict(*model), "row struct<doc_id:long,learned_from:boolean>, lang_pred string, score double, ambiguous boolean")
        .select("row.*", "lang_pred", "score", "ambiguous")
    )


def document_languages(spark, table_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    return identify_language(docs, ~held_out).select(
        "doc_id", (~F.col("learned_from")).alias("held_out"), "lang_pred", "score", "ambiguous"
    )
