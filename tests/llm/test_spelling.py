import random
import re
from collections import Counter

from geotrail.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts) -> dict:
    counts = Counter(w for t in texts for w in re.findall(spelling.LETTERS, (t or "").encode().lower().decode()))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    others = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(others[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    out = {}
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, len(others[w]), words.get(form[w]))
    return out


def made_up_texts() -> list[str | None]:
    """Invented words with chance misspellings, frequent ones with many variants."""
    rng = random.Random(3)
    stems = ["".join(rng.choice("abcdeéÿ") for _ in range(rng.randrange(4, 9))) for _ in range(60)]
    texts = []
    for _ in range(900):
        words = []
        for _ in range(12):
            word = stems[min(rng.randrange(60), rng.randrange(60))]
            if rng.random() < 0.4:
                k = rng.randrange(len(word))
                word = rng.choice([word[:k] + word[k + 1 :], word[:k] + rng.choice("abé") + word[k:], word[:k] + rng.choice("abé") + word[k + 1 :]])
            words.append(word if rng.random() < 0.9 else word.upper())
        texts.append("-1 ".join(words))
    texts += ["ghijklmn " * 12, "ghijklm " * 6, "ghijkl " * 3]
    return texts + [None, "", " \n", "x" * 5000, "x" * 5000 + " " + "x" * 4999, "x" * 5000 + "," + "x" * 4999, "x" * 4999]


def collected(spark, texts):
    found = spelling.spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, word int")).collect()
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found}, len(found)


def test_variants_equal_all_pairs_compared(spark):
    texts = made_up_texts()
    want = expected(texts)
    found, rows = collected(spark, texts)
    assert found == want and rows == len(want)
    # chains of forms and words without one occur
    assert any(form and root != form for form, root, *_ in want.values()) and any(form is None for form, *_ in want.values())


def test_filters_in_parts_and_pieces_of_text_change_nothing(spark, monkeypatch):
    texts = made_up_texts()
    layout = spelling.Layout({5: 100, 7: 3})
    assert layout.total == 41 + 2
    monkeypatch.setattr(spelling, "PART_BLOCKS", 200)
    monkeypatch.setattr(spelling, "CHUNK_EDITS", 300)
    assert collected(spark, texts)[0] == expected(texts)


def test_pieces_end_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "PIECE_CHARS", 3)
    import pyarrow as pa

    batches = spelling._count(spelling.LETTERS)(iter([pa.RecordBatch.from_arrays([pa.array(["Abcdef, ghi jklmno abcdef", None])], ["text"])]))
    found = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
    assert sorted(found) == [("abcdef", 2), ("ghi", 1), ("jklmno", 1)]


def test_empty_table(spark):
    assert collected(spark, []) == ({}, 0)
    assert collected(spark, [None, "a b"]) == ({}, 0)
