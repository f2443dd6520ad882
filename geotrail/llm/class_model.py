"""Language-model scores from a class-based bigram model.

Words are grouped into classes by exchange: a word moves to the class under which its
neighbours on both sides are most likely. A word's probability is that of its class after the
class before it, times that of the word within its class.

The most frequent words found the classes in several rounds. Then every other word that occurs
`MIN_COUNT` times or more gets the class that fits its own neighbours best, so the table of word
classes grows with the corpus. Rarer and unseen words take the class of their ending, which is
part of a word's id. Tasks hold the counts and classes of the most frequent words; those of all
others come by a join, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.llm.words import LOWER, Texts, Words, chunks, split_words
from geotrail.session import cut_lineage

FOUNDING_WORDS = 4096
MIN_COUNT = 5
ENDINGS = 512
CLASSES = 64
ROUNDS = 10
HELD_WORDS = 1 << 19
FLUSH_ROWS = 1 << 20
CONTEXT_TOKENS = 1 << 21
END = np.uint64(0x5851F42D4C957E00)


def endings(texts: Texts, words: Words) -> np.ndarray:
    """A number below ENDINGS made of each word's last two bytes."""
    if not len(words.hashes):
        return np.zeros(0, np.int64)
    last = LOWER[texts.data[words.ends - 1]].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, LOWER[texts.data[np.maximum(words.ends - 2, 0)]], 0).astype(np.int64)
    return (before * 257 + last) * 40503 % 65521 % ENDINGS


def word_ids(texts: Texts) -> Words:
    """The words of all texts; the last bits of each hash name the word's ending."""
    words = split_words(texts)
    words.hashes = words.hashes & ~np.uint64(ENDINGS - 1) | endings(texts, words).astype(np.uint64)
    return words


def with_ends(values: np.ndarray, words: Words, end) -> np.ndarray:
    """Per-word values with the value of the end token behind each text's."""
    return np.insert(values, words.first[1:], end)


class Held:
    """Sorted word hashes with values; looks up many at once."""

    def __init__(self, hashes: np.ndarray, *values: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], [v[order] for v in values]

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, found) of each wanted hash."""
        if not len(self.hashes):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return at, self.hashes[at] == wanted


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key, count = key[order], count[order]
    begins = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, np.int64)
    return key[begins], np.add.reduceat(count, begins) if len(key) else count


def _tally(keys_of, names: list[str], split) -> object:
    """Count the keys of all texts of a task, in tables of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, size = [], [], 0
        emit = lambda k, c: pa.RecordBatch.from_arrays([*split(k), pa.array(c, pa.int64())], names)
        for _, texts in chunks(batches, "text"):
            key = keys_of(texts)
            k, c = _summed([key], [np.ones(len(key), np.int64)])
            keys.append(k)
            counts.append(c)
            size += len(k)
            if size > FLUSH_ROWS:
                k, c = _summed(keys, counts)
                keys, counts, size = [k], [c], len(k)
                if size > FLUSH_ROWS // 2:
                    yield emit(k, c)
                    keys, counts, size = [], [], 0
        if keys:
            yield emit(*_summed(keys, counts))

    return run


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word hash, or the end token, occurs in the text column."""
    keys = lambda t: with_ends((w := word_ids(t)).hashes, w, END)
    partial = texts.mapInArrow(_tally(keys, ["word", "n"], lambda k: [pa.array(k.view(np.int64))]), "word long, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _items(texts: Texts, clustered: Held) -> tuple[Words, np.ndarray]:
    """Clustered item of every token: a frequent word, an ending, or the end token (the last item)."""
    words = word_ids(texts)
    at, found = clustered.find(words.hashes)
    size = len(clustered.hashes)
    return words, with_ends(np.where(found, at, size + (words.hashes % ENDINGS).astype(np.int64)), words, size + ENDINGS)


def count_pairs(texts: DataFrame, clustered: Held) -> DataFrame:
    """(before, item, n) over neighbouring items; an end token stands before each text."""
    total = len(clustered.hashes) + ENDINGS + 1
    shared = texts.sparkSession.sparkContext.broadcast(clustered)

    def keys(t: Texts) -> np.ndarray:
        item = _items(t, shared.value)[1]
        return np.concatenate(([total - 1], item[:-1])) * total + item if len(item) else item

    split = lambda k: [pa.array(k // total, pa.int64()), pa.array(k % total, pa.int64())]
    partial = texts.mapInArrow(_tally(keys, ["before", "item", "n"], split), "before long, item long, n long")
    return partial.groupBy("before", "item").agg(F.sum("n").alias("n"))


def exchange(pairs: DataFrame, items: int, classes: int = CLASSES, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """(class of each item, counts of class after class).

    The table of pairs stays on the cluster; each round brings back how often each item stands
    beside each class, which is bounded by items times classes. Such tables come as Arrow columns:
    as rows, they would take many times the memory.
    """
    spark = pairs.sparkSession
    sizes = np.zeros(items)
    for row in pairs.groupBy("item").agg(F.sum("n").alias("n")).toArrow().to_pandas().itertuples():
        sizes[row.item] = row.n
    # the most frequent items found the classes, the others start in the last one
    group = np.full(items, classes - 1)
    group[np.argsort(-sizes, kind="stable")[: classes - 1]] = np.arange(min(classes - 1, items))

    def beside(of: str, other: str) -> np.ndarray:
        table = spark.createDataFrame([(int(i), int(c)) for i, c in enumerate(group)], "other long, class long")
        found = (
            pairs.join(F.broadcast(table), F.col(other) == F.col("other")).groupBy(of, "class").agg(F.sum("n").alias("n")).toArrow().to_pandas()
        )
        out = np.zeros((items, classes))
        out[found[of], found["class"]] = found["n"]
        return out

    for turn in range(rounds + 1):
        after = beside("before", "item")
        moves = np.zeros((classes, classes))
        np.add.at(moves, group, after)
        if turn == rounds:
            return group, moves
        ahead = beside("item", "before")
        inside = np.bincount(group, sizes, classes) + 1
        log = np.log(moves + 0.1)
        gain = ahead @ log + after @ log.T - 2 * sizes[:, None] * np.log(inside)
        best = gain.argmax(1)
        moving = (np.arange(items) * 2654435761 >> 7) % 2 == turn % 2 if turn > 1 else np.ones(items, bool)
        moved = moving & (best != group)
        group = np.where(moved, best, group)


@dataclass
class Model:
    """What a task needs to score: frequent words with counts and classes, and log10 tables by class."""

    held: Held
    ending_class: np.ndarray
    end_class: int
    follows: np.ndarray
    class_size: np.ndarray
    unseen: np.ndarray
    discount: float
    end_count: int
    tokens: int
    words: int


def _neighbours(shared, classes: int):
    """How often each word stands behind and before words of each class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        founding, item_class, known = shared.value
        ids, slots, size = [], [], 0

        def emit() -> pa.RecordBatch:
            names, index = np.unique(np.concatenate(ids), return_inverse=True)
            key, n = np.unique(index * (2 * classes) + np.concatenate(slots), return_counts=True)
            bounds = np.searchsorted(key, np.arange(len(names) + 1) * (2 * classes))
            beside = pa.StructArray.from_arrays([pa.array((key % (2 * classes)).astype(np.int16)), pa.array(n.astype(np.int32))], ["slot", "n"])
            return pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), beside)], ["word", "beside"])

        for _, texts in chunks(batches, "text"):
            words, items = _items(texts, founding)
            group = item_class[items]
            at = np.arange(len(words.hashes)) + words.owner()
            before = np.concatenate((item_class[-1:], group[:-1]))[at]
            wanted = ~founding.find(words.hashes)[1]
            if known is not None:
                wanted &= known.find(words.hashes)[1]
            ids += [words.hashes[wanted]] * 2
            slots += [before[wanted], classes + group[at + 1][wanted]]
            size += 2 * int(wanted.sum())
            if size > CONTEXT_TOKENS:
                yield emit()
                ids, slots, size = [], [], 0
        if size:
            yield emit()

    return run


def _best_class(log: np.ndarray, inside: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.concatenate((log, log.T))
        for batch in batches:
            beside = batch.column("beside")
            row = np.repeat(np.arange(batch.num_rows), np.diff(beside.offsets.to_numpy()))
            slot, n = (beside.flatten().field(k).to_numpy() for k in (0, 1))
            seen = np.zeros((batch.num_rows, len(table)))
            np.add.at(seen, (row, slot), n)
            gain = seen @ table - seen.sum(1, keepdims=True) * np.log(inside)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(gain.argmax(1).astype(np.int64))], ["word", "class"])

    return run


def fit(texts: DataFrame, counts: DataFrame, founding_words: int = FOUNDING_WORDS, classes: int = CLASSES) -> tuple[Model, DataFrame]:
    """(model, word table) from the text column and its word counts; the table has word, n and class."""
    end = int(END.view(np.int64))
    # how many words occur n times: a short table that gives the thresholds and the discount
    often = counts.groupBy("n").agg(F.count("*").alias("words")).toArrow().to_pandas().sort_values("n", ascending=False)
    tokens, words = int((often["n"] * often["words"]).sum()), int(often["words"].sum())

    def least(limit: int) -> int:
        fits = often[often["words"].cumsum() <= limit]
        return int(fits["n"].min()) if len(fits) else int(often["n"].max() + 1) if len(often) else 1

    once, twice = (int(often.loc[often["n"] == k, "words"].sum()) for k in (1, 2))
    discount = min(0.95, max(0.1, once / (once + 2 * twice))) if once else 0.5
    held_from = least(HELD_WORDS)
    ids = lambda found: found["word"].to_numpy(np.int64).view(np.uint64)
    held = counts.filter((F.col("n") >= held_from) & (F.col("word") != end)).toArrow().to_pandas()
    founding = Held(ids(held[held["n"] >= least(founding_words)]))
    pairs = cut_lineage(count_pairs(texts, founding))
    item_class, moves = exchange(pairs, len(founding.hashes) + ENDINGS + 1, classes)
    follows = moves.sum(0)
    share = (follows + 0.5) / (follows + 0.5).sum()
    follows = (moves + classes * share) / (moves.sum(1, keepdims=True) + classes)

    # every other word that is frequent enough: the class that suits its neighbours
    spark = texts.sparkSession
    known = Held(ids(held[held["n"] >= MIN_COUNT])) if held_from <= MIN_COUNT else None
    shared = spark.sparkContext.broadcast((founding, item_class, known))
    beside = texts.mapInArrow(_neighbours(shared, classes), "word long, beside array<struct<slot:smallint,n:int>>")
    if known is None:  # tasks couldn't tell which words are frequent enough
        beside = beside.join(counts.filter(F.col("n") >= MIN_COUNT).select("word"), "word", "left_semi")
    grouped = beside.groupBy("word").agg(F.flatten(F.collect_list("beside")).alias("beside"))
    chosen = grouped.mapInArrow(_best_class(np.log(moves + 0.1), moves.sum(0) + 1), "word long, class long")
    founders = [(int(w), int(c)) for w, c in zip(founding.hashes.view(np.int64), item_class)] + [(end, int(item_class[-1]))]
    chosen = chosen.unionByName(spark.createDataFrame(founders, "word long, class long"))
    of_ending = item_class[len(founding.hashes) : -1]
    ending = F.get(F.array(*(F.lit(int(c)).cast("long") for c in of_ending)), F.pmod("word", F.lit(ENDINGS)).cast("int"))
    table = cut_lineage(counts.join(chosen, "word", "left").select("word", "n", F.coalesce("class", ending).alias("class")))

    totals = table.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow().to_pandas()
    size, kinds = np.zeros(classes), np.zeros(classes)
    size[totals["class"]], kinds[totals["class"]] = totals["n"], totals["kinds"]
    held = table.filter((F.col("n") >= held_from) & (F.col("word") != end)).toArrow().to_pandas()
    end_count = int(table.filter(F.col("word") == end).agg(F.sum("n")).first()[0] or 0)
    words_held = Held(ids(held), held["n"].to_numpy(np.int64), held["class"].to_numpy(np.int64))
    # the discounted part of every seen word of a class is what its unseen words share
    model = Model(words_held, of_ending, int(item_class[-1]), np.log10(follows), np.log10(size + discount), np.log10(discount * (kinds + 1)), discount, end_count, tokens, words)
    return model, table


def _within(m: Model, n: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Log10 probability of words within their classes; n is 0 for unseen ones."""
    return np.where(n > 0, np.log10(np.maximum(n, 1) - m.discount), m.unseen[group]) - m.class_size[group]


def _score(shared):
    """Scores of all that can be told in the task, and what is needed for the words that can't."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Model = shared.value
        for batch, texts in chunks(batches, "text"):
            words = word_ids(texts)
            at, found = m.held.find(words.hashes)
            n, group = (v[at] if len(v) else np.zeros(len(at), np.int64) for v in m.held.values)
            n, group = with_ends(np.where(found, n, 0), words, m.end_count), with_ends(np.where(found, group, 0), words, m.end_class)
            known = with_ends(found, words, True)
            begins = words.first[:-1] + np.arange(len(texts))
            before, sure = np.concatenate(([m.end_class], group[:-1])), np.concatenate(([True], known[:-1]))
            before[begins], sure[begins] = m.end_class, True
            step = np.where(known & sure, m.follows[before, group], 0.0)
            score = step + np.where(known, _within(m, n, group), 0.0)
            base = np.where(known, np.log10(n + 1.0), 0.0)
            rare = np.flatnonzero(~known)
            bounds = np.searchsorted(rare, np.append(begins, len(known)))
            # the classes beside a word that is looked up later; -1 where that one is looked up, too
            left, right = np.where(sure, before, -1)[rare], np.where(known[rare + 1], group[rare + 1], -1) if len(rare) else rare
            entries = pa.StructArray.from_arrays(
                [pa.array(c) for c in (np.arange(len(rare)), with_ends(words.hashes, words, END)[rare].view(np.int64), left, right)], ["place", "word", "left", "right"]
            )
            counted = lambda x: pa.array(np.add.reduceat(x, begins))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("learned_from"), pa.array(words.counts + 1, pa.int64()),
                    counted((known & (n > 0)).astype(np.int64)), counted(base), counted(score),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), entries),
                ],
                ["doc_id", "learned_from", "n_tokens", "n_known", "base", "score", "rare"],
            )

    return run


def _score_rare(shared):
    """What the looked-up words of each row add to its scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Model = shared.value
        for batch in batches:
            words = batch.column("words")
            place, word, left, right, n, group = (words.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(6))
            sizes = np.diff(words.offsets.to_numpy())
            group = np.where(group < 0, m.ending_class[word.view(np.uint64) % ENDINGS], group)
            left = np.where(left < 0, np.concatenate(([0], group[:-1])), left)
            score = m.follows[left, group] + _within(m, n, group) + np.where(right < 0, 0.0, m.follows[group, np.maximum(right, 0)])
            begins = np.cumsum(sizes) - sizes
            sums = [np.add.reduceat(x, begins) for x in ((n > 0).astype(np.int64), np.log10(n + 1.0), score)] if len(place) else [[], [], []]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(x) for x in sums)], ["row", "more_known", "more_base", "more_score"])

    return run


def score_texts(documents: DataFrame, learn_from: Column, founding_words: int = FOUNDING_WORDS, classes: int = CLASSES) -> DataFrame:
    """Log10 probabilities of every text, learned from the rows where `learn_from` holds.

    One row per row of `documents`: doc_id, learned_from, n_tokens (words and one end token),
    n_known (tokens seen in training), train_tokens, base_score (a unigram model with one added
    to each count) and score (the class model). Both models treat all unseen words as one word:
    the unigram model overall, the class model within each class. Null and empty texts consist of
    the end token; texts of any length are read whole; other columns are ignored. Without training
    rows both scores are 0.
    """
    docs = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(learn_from, F.lit(False)).alias("learned_from"),
    )
    training = docs.filter("learned_from").select("text")
    counts = cut_lineage(count_words(training))
    model, table = fit(training, counts, founding_words, classes)
    none = model.tokens == 0
    entry = "array<struct<place:bigint,word:bigint,left:bigint,right:bigint>>"
    schema = f"doc_id long, learned_from boolean, n_tokens long, n_known long, base double, score double, rare {entry}"
    shared = docs.sparkSession.sparkContext.broadcast(model)
    # the row number is fixed by the checkpoint
    local = cut_lineage(docs.mapInArrow(_score(shared), schema).withColumn("row", F.monotonically_increasing_id()))
    found = local.select("row", F.explode("rare").alias("x")).select("row", "x.*").join(table, "word", "left")
    word = F.struct("place", "word", "left", "right", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("class", F.lit(-1)).alias("class"))
    looked_up = (
        found.groupBy("row").agg(F.sort_array(F.collect_list(word)).alias("words"))
        .mapInArrow(_score_rare(shared), "row long, more_known long, more_base double, more_score double")
    )
    more = lambda name: F.coalesce(name, F.lit(0))
    total = float(np.log10(model.tokens + model.words + 1.0))
    return local.join(looked_up, "row", "left").select(
        "doc_id",
        "learned_from",
        "n_tokens",
        (F.col("n_known") + more("more_known")).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more("more_base") - F.col("n_tokens") * F.lit(total)).alias("base_score"),
        F.lit(0.0).alias("score") if none else (F.col("score") + more("more_score")).alias("score"),
    )


def document_scores(spark, table_dir: str) -> DataFrame:
    """Class-model and unigram scores of every document; a seventh of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spark.read.parquet(f"{table_dir}/documents.parquet"), ~held_out).select(
        "doc_id", (~F.col("learned_from")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
