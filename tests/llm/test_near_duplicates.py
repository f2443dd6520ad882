import random
from itertools import combinations

from geotrail.llm.near_duplicates import near_duplicates


def made_up_copies(groups: int, copies: int) -> list[tuple[int, str | None]]:
    """Invented texts with some words exchanged, so that many pairs lie near the threshold."""
    rng = random.Random(5)
    rows = []
    for _ in range(groups):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 40, 90]))]
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(words)))
    return rows + [(len(rows), None), (len(rows) + 1, " \n"), (len(rows) + 2, ""), (len(rows) + 3, "one"), (len(rows) + 4, "ONE ")]


def expected_groups(rows, size):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_equal_all_pairs_compared(spark):
    rows = made_up_copies(25, 12)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(rows, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (None, "a b c d e f", None), (7, "a b c d e f", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert found == [(0, None, True), (1, 1, True), (1, 1, True), (7, 1, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_a_related_page_does_not_multiply_the_work(spark):
    # invented pages: many near copies of one text, and a page with a smaller id that has half of it
    rng = random.Random(6)
    base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    rows = [(0, " ".join(base[:120] + [f"o{k}" for k in range(30)]))]
    for i in range(1, 3001):
        words = list(base)
        words[rng.randrange(200)] = f"x{i}"
        rows.append((i, " ".join(words)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("component_id").count().collect()
    assert {(r.component_id, r["count"]) for r in found} == {(0, 1), (1, 3000)}
