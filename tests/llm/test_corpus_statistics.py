import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from geotrail.llm import boilerplate, class_model, contamination, mixing, token_files, toxicity
from geotrail.llm.words import texts_of


def test_unigram_part_equals_direct_counts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").unionByName(
        spark.createDataFrame([(-1, None), (-2, ""), (-3, "unheard of")], "doc_id long, text string"), allowMissingColumns=True
    )
    learned = F.col("doc_id") % 3 != 0
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), 0] for r in docs.collect()}
    counts = Counter(w for i, ws in tokens.items() if math.fmod(i, 3) != 0 for w in ws)
    total, held = counts.total() + len(counts) + 1, []
    for r in class_model.score_texts(docs, learned).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), counts.total())
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / total) for w in own), rel_tol=1e-9)
        if not r.learned_from:
            held.append((r.score, r.base_score))
    assert sum(s for s, _ in held) > sum(b for _, b in held)


def _class_scores(docs, learned, model, table) -> dict:
    """The class model spelled out in plain Python: class after class, then word within class."""
    known = {r.word: (r.n, r["class"]) for r in table.collect()}
    size = Counter()
    kinds = Counter()
    for n, c in known.values():
        size[c] += n
        kinds[c] += 1
    out = {}
    for r in docs.collect():
        words = class_model.word_ids(texts_of(pa.array([r.text], pa.string()))).hashes
        score, before = 0.0, model.end_class
        for word in [*words, class_model.END]:
            n, c = known.get(int(word.view(np.int64)), (0, int(model.ending_class[int(word) % class_model.ENDINGS])))
            own = n - model.discount if n else model.discount * (kinds[c] + 1)
            score += model.follows[before, c] + math.log10(own / (size[c] + model.discount))
            before = c
        out[r.doc_id] = score
    return out


def test_class_scores_equal_plain_python_and_sum_to_one(spark, sf0001, monkeypatch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").unionByName(spark.createDataFrame([(-1, None), (-2, "zz zz yy")], "doc_id long, text string"))
    learned = F.col("doc_id") % 3 != 0
    training = docs.filter(learned).select("text")
    scores = []
    # with few words held in tasks, most classes come by the join
    for held in (class_model.HELD_WORDS, 300):
        monkeypatch.setattr(class_model, "HELD_WORDS", held)
        model, table = class_model.fit(training, class_model.count_words(training).checkpoint(), founding_words=200)
        want = _class_scores(docs, learned, model, table)
        scores.append({r.doc_id: r.score for r in class_model.score_texts(docs, learned, founding_words=200).collect()})
        assert all(math.isclose(scores[-1][i], want[i], rel_tol=1e-9) for i in want)
        # following classes and the words of each class are probabilities
        assert np.allclose((10**model.follows).sum(1), 1)
        within = Counter({c: 10 ** (model.unseen[c] - model.class_size[c]) for c in range(class_model.CLASSES)})
        for r in table.collect():
            within[r["class"]] += (r.n - model.discount) / 10 ** model.class_size[r["class"]]
        assert np.allclose(list(within.values()), 1)
    assert all(math.isclose(scores[0][i], scores[1][i], rel_tol=1e-9) for i in scores[0])


def test_model_tables_are_not_collected_as_rows(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"word{k % 7} and word{k % 5} again") for k in range(40)], "doc_id long, text string")

    def as_rows(self):
        raise AssertionError("rows take many times the memory of Arrow columns")

    monkeypatch.setattr(type(docs), "toPandas", as_rows)
    model, _ = class_model.fit(docs.select("text"), class_model.count_words(docs.select("text")), founding_words=5, classes=4)
    assert model.tokens == 40 * 5 and len(model.held.hashes) == 9


def test_scores_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = class_model.score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)


def test_boilerplate_goes_and_copies_stay(spark):
    # invented pages: a shared notice, and one text copied to many sites
    shared, copied = "all rights belong to us", "\n".join(f"line {k} of the copied story" for k in range(6))
    rows = [(k, f"own text {k * k} of page {k}\n{shared.upper()}\nanother {k} line {k + 7} here", f"s{k}") for k in range(6)]
    rows += [(10 + k, copied, f"s{k}") for k in range(6)] + [(20, None, None), (21, "", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("line", F.lit(1))
    found = {r.doc_id: r for r in boilerplate.remove_boilerplate(docs).collect()}
    assert len(found) == len(rows)
    assert all(found[k].removed_lines == 1 and shared.upper() not in found[k].text for k in range(6))
    assert all(found[10 + k].text == copied for k in range(6))
    assert found[20].text is None and found[21].text == ""


def _words(rng, n):
    return " ".join(f"w{k}" for k in rng.integers(10**6, size=n))


def _removed(spark, rows):
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, source string")
    return [r.removed_lines for r in boilerplate.remove_boilerplate(docs).orderBy("doc_id").collect()]


def test_copies_of_one_page_do_not_save_its_boilerplate(spark):
    # invented pages: forty different ones with a notice, and one of them copied sixty times, half of the copies with a changed word
    rng = np.random.default_rng(5)
    notice = "this notice is on every page"
    rows = [(f"{_words(rng, 60)}\n{notice}", f"s{k % 8}") for k in range(40)]
    story = [_words(rng, 15) for _ in range(10)]
    for k in range(60):
        copy = "\n".join([*story, notice])
        rows.append((copy.replace(story[k % 10].split()[7], f"changed{k}") if k % 2 else copy, f"s{k % 8}"))
    assert _removed(spark, rows) == [1] * 100


def test_lines_of_one_notice_do_not_hide_each_other(spark):
    # invented pages: four notices of eight lines, each longer than the text of its pages
    rng = np.random.default_rng(6)
    notices = ["\n".join(_words(rng, 10) for _ in range(8)) for _ in range(4)]
    assert _removed(spark, [(f"{_words(rng, 60)}\n{notices[k % 4]}", f"s{k // 4 % 8}") for k in range(160)]) == [8] * 160


def test_short_lines_go_when_they_are_on_more_sites(spark):
    # invented pages: a short notice on eight sites, short lines on four, and brackets everywhere
    rng = np.random.default_rng(7)
    rows = [(f"{_words(rng, 60)}\nAll rights reserved.\n}}\n{'So it is.' if k < 4 else k}", f"s{k}") for k in range(8)]
    assert _removed(spark, rows) == [1] * 8


def test_benchmark_passages_with_one_changed_word(spark):
    rng = np.random.default_rng(3)
    word = lambda: f"w{rng.integers(10**6)}"
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate((8, 15, 60, 120, 300))] + [(9, None), (10, "too short")]
    filler = lambda: " ".join(word() for _ in range(rng.integers(1, 90)))
    docs, expected = [(100, None), (101, ""), (102, filler())], set()
    for k, text in items[:5]:
        changed = text.split()
        if len(changed) >= 60:
            changed[len(changed) // 3] = "other"
        docs.append((k, f"{filler()} {' '.join(changed).upper()}, {filler()}"))
        expected.add((k, k))
    found = contamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert found.count() == len(docs)
    assert {(r.doc_id, m.item_id) for r in found.collect() for m in r.matches} == expected


def test_passages_changed_at_both_ends(spark):
    rng = np.random.default_rng(8)
    items = [(n, _words(rng, n)) for n in (26, 31, 49, 70)]
    docs = [
        (100 * n + before, f"{_words(rng, before)} other {' '.join(text.split()[1:-1])} another {_words(rng, 40)}")
        for n, text in items
        for before in range(1, 9)
    ]
    found = contamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert all([m.item_id for m in r.matches] == [r.doc_id // 100] for r in found.collect())


def _passages(text: str, item: str) -> bool:
    """Whether a window as long as the item shares 80 % of the weight of five-word shingles."""
    words, wanted = text.lower().split(), item.lower().split()
    runs = lambda ws: Counter(tuple(ws[k : k + 5]) for k in range(max(1, len(ws) - 4)))
    if len(wanted) < 5:
        return words == wanted
    share = lambda a, b: (a & b).total() / (a | b).total()
    return any(share(runs(words[k : k + len(wanted)]), runs(wanted)) >= 0.8 for k in range(len(words) - len(wanted) + 1))


def test_passages_equal_all_windows_compared(spark, monkeypatch):
    rng = np.random.default_rng(11)
    items = [(n, _words(rng, n)) for n in (1, 3, 4, 5, 6, 7, 8, 12, 20, 33, 64, 90)]
    docs = []
    for n, text in items * 12:
        words = text.split()
        for at in rng.integers(n, size=rng.integers(0, 1 + n // 16)):
            words[at] = f"x{rng.integers(10**6)}"
        before = _words(rng, rng.integers(0, 40)) if rng.random() < 0.8 else ""
        docs.append((len(docs), f"{before} {' '.join(words)} {_words(rng, rng.integers(0, 40)) if before else ''}", "clash"))
    expected = {(i, n) for i, text, _ in docs for n, item in items if _passages(text, item)}
    assert len(expected) > 80
    docs, items = spark.createDataFrame(docs, "doc_id long, text string, matches string"), spark.createDataFrame(items, "item_id long, text string")
    for size in (contamination.BLOCK_BYTES, 500):
        monkeypatch.setattr(contamination, "BLOCK_BYTES", size)
        rows = contamination.find_passages(docs, items).collect()
        assert len(rows) == docs.count()
        assert {(r.doc_id, m.item_id) for r in rows for m in r.matches} == expected
    assert contamination.find_passages(docs.limit(0), items).count() == 0
    assert contamination.find_passages(docs, items.limit(0)).filter(F.size("matches") > 0).count() == 0


def test_mixture_meets_weights_and_budget(spark):
    rows = [(k, "a b c d e", "large" if k % 10 else "small") for k in range(4000)] + [(-1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, target_entropy=0.9).collect()
    used = Counter()
    for r in found:
        assert r.placements and all(0 <= p.position < 1 for p in r.placements)
        used[r.source] += len(r.placements)
    share = used["small"] / (used["small"] + used["large"])
    entropy = -(share * math.log(share) + (1 - share) * math.log(1 - share)) / math.log(2)
    assert abs(entropy - 0.9) < 0.01 and used["large"] == 3600
    limited = mixing.mix_sources(docs, target_entropy=1.0, max_repeats=2.0, budget_tokens=10_000).collect()
    assert abs(sum(r.n_tokens * len(r.placements) for r in limited) - 10_000) <= 10


def test_every_epoch_permutes_whole_blocks(spark):
    blocks = spark.range(64).crossJoin(spark.range(5).toDF("epoch")).withColumn("blocks", F.lit(64).cast("long"))
    orders = {}
    for r in blocks.select("id", "epoch", mixing.permuted(F.col("id"), F.col("epoch"), F.col("blocks"), 3).alias("slot")).collect():
        orders.setdefault(r.epoch, {})[r.id] = r.slot
    assert all(sorted(order.values()) == list(range(64)) for order in orders.values())
    assert len({tuple(sorted(order.items())) for order in orders.values()}) == 5

    docs = spark.createDataFrame([(k, "a b c", "large" if k < 3000 else "small") for k in range(4000)], "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, target_entropy=1.0, max_repeats=9.0).filter("source = 'small'").collect()
    first, second = (sorted((p.position, r.doc_id) for r in found for p in r.placements if p.epoch == e) for e in (0, 1))
    assert len(first) == len(second) == 1000 and [d for _, d in first] != [d for _, d in second]
    # documents that follow each other in one epoch do so in the next, except where blocks meet
    follows = lambda order: {(a[1], b[1]) for a, b in zip(order, order[1:])}
    assert len(follows(first) - follows(second)) <= 64


def test_token_counts_across_blocks(spark):
    rng = np.random.default_rng(2)
    for size in (1, 3, 50):
        streams = [np.where(rng.random(300) < 0.1, 9, rng.integers(10, 99, 300)).astype("<u2") for _ in range(2)]
        rows = [(s, k // size, bytearray(t[k : k + size].tobytes())) for s, t in enumerate(streams) for k in range(0, 300, size)]
        expected = set()
        for s, tokens in enumerate(streams):
            start = 0
            for end in np.flatnonzero(tokens == 9).tolist():
                expected.add((s, start, end - start, True))
                start = end + 1
            if start < 300:
                expected.add((s, start, 300 - start, False))
        found = token_files.count_document_tokens(spark.createDataFrame(rows, "stream long, block long, content binary"), 9)
        assert {tuple(r) for r in found.collect()} == expected


def test_toxic_texts_are_found(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit_on(docs, labels, ~toxicity.held_out())
    rows = docs.filter(toxicity.held_out()).select(F.struct("doc_id").alias("row"), "text")
    scores = {r.row.doc_id: r.score for r in toxicity.score_toxicity(rows, model).collect()}
    held = [(scores[r.doc_id], r.toxic) for r in labels.collect() if r.doc_id in scores and r.toxic is not None]
    toxic, plain = ([s >= toxicity.TOXIC for s, t in held if t == label] for label in (1, 0))
    assert sum(toxic) >= 0.6 * len(toxic) and sum(plain) <= 0.05 * len(plain)


def test_rare_toxic_texts_are_learned_from(spark):
    # invented texts: one in a hundred has made-up insults
    rng = np.random.default_rng(9)
    insults = ["grobnik", "schlurfus", "plonkard", "wazzockel"]
    text = lambda toxic: " ".join([f"word{k}" for k in rng.integers(500, size=60)] + (list(rng.choice(insults, 3, replace=False)) if toxic else []))
    rows = [(text(k % 100 == 0), int(k % 100 == 0)) for k in range(6000)]
    table = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, toxic int")
    model = toxicity.fit_on(table, table.drop("text"), F.lit(True), sample_bytes=200_000)
    new = spark.createDataFrame([(k, text(k < 20)) for k in range(200)], "doc_id long, text string").select(F.struct("doc_id").alias("row"), "text")
    found = {r.row.doc_id for r in toxicity.score_toxicity(new, model).collect() if r.score >= toxicity.TOXIC}
    assert found == set(range(20))


def test_toxicity_without_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    rows = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string").select(F.struct("doc_id").alias("row"), "text")
    assert all(0 <= r.score < toxicity.TOXIC for r in toxicity.score_toxicity(rows, toxicity.fit_on(empty, empty, F.lit(True))).collect())
