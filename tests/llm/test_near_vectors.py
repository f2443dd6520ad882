import math

import numpy as np

from geotrail.llm import near_vectors as nv


def made_up_vectors(rng, groups: int, size: int = 24) -> list[list[float]]:
    """Invented vectors: single ones, and groups whose members lie around the threshold."""
    out = list(rng.normal(size=(60, size)) + 0.3)
    for _ in range(groups):
        centre = rng.normal(size=size)
        out += list(centre + rng.normal(size=(rng.integers(2, 12), size)) * rng.uniform(0.05, 0.25))
    out = [list(map(float, v * rng.uniform(0.1, 50))) for v in out]
    return out + [out[3], out[3], out[70]]


def expected(rows) -> dict:
    """Links and smallest reachable id of every vector, from all pairs."""
    good = {i: np.array(v, float) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    cosine = lambda a, b: len(a) == len(b) and a @ b / math.sqrt(a @ a) / math.sqrt(b @ b)
    near = {i: [j for j in good if j != i and i in good and cosine(good[i], good[j]) >= 0.95] for i, _ in rows}
    low = {i: i for i, _ in rows}
    while True:
        new = {i: min([low[i], *(low[j] for j in near[i])]) for i in low}
        if new == low:
            return {i: (len(near[i]), low[i], low[i] == i) for i in low}
        low = new


def result(spark, rows, kind="double"):
    found = nv.near_vectors(spark.createDataFrame([(i, v, 0) for i, v in rows], f"vec_id long, embedding array<{kind}>, component_id int")).collect()
    assert len(found) == len(rows)
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}


def test_links_equal_all_pairs_compared(spark, monkeypatch):
    # small cells, so that vectors are dealt by several hyperplanes, and small blocks
    monkeypatch.setattr(nv, "CELL_ROWS", 16)
    monkeypatch.setattr(nv.in_blocks, "__defaults__", (8,))
    vectors = made_up_vectors(np.random.default_rng(1), 40)
    rows = list(zip(np.random.default_rng(2).permutation(len(vectors)).tolist(), vectors))
    want = expected(rows)
    assert sum(n > 0 for n, _, _ in want.values()) > 100
    assert result(spark, rows) == want


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.01]), (3, [0.0, 0.0]), (4, None), (5, []), (6, [1.0, None]), (7, [nan, 1.0]), (8, [inf, 0.0]), (9, [1.0, 0.0, 0.0]), (10, [1e-30, 0.0]), (11, [-1.0, 0.0])]
    for kind in ("double", "float"):
        assert result(spark, rows, kind) == expected(rows)
    repeated = spark.createDataFrame([(5, [1.0, 2.0]), (5, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = sorted(((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in nv.near_vectors(repeated).collect()), key=str)
    assert found == [(0, 0, None, True), (2, 1, 2, True), (5, 1, 2, False), (5, 1, 2, False)]
    assert nv.near_vectors(repeated.limit(0)).count() == 0


def test_collisions_equal_compared_values():
    values = np.random.default_rng(3).normal(size=(40, 5)).round(1)
    want = (np.abs(values[:, None] - values) <= 0.35).sum(2)
    assert (nv.collisions(values, 0.35) == np.triu(want, 1)).all()


def test_count_is_reached_with_the_recall():
    rng = np.random.default_rng(4)
    plan = nv.make_plan({}, 1000, 0.95)
    difference = rng.normal(size=(20_000, nv.PROJECTIONS)) * math.sqrt(0.1)
    assert ((np.abs(difference) <= plan.window).sum(1) >= plan.least).mean() > 0.985
