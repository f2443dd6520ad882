import hashlib
import random
from collections import defaultdict

import pytest

from geotrail.llm import conversation_trie as ct
from geotrail.llm.radix_tree import RadixTree


def made_up_turns(rng) -> list[tuple]:
    """Invented conversations from few turns, so that openings are shared; one is very long, some are equal."""
    talk = {i: [(rng.choice(["user", "bot", None]), rng.choice(["", None, "a", "b", "cé", "hello"])) for _ in range(rng.randrange(1, 7))] for i in range(150)}
    talk[150] = [("user", str(k % 7)) for k in range(900)]
    talk[151] = talk[150][:700] + [("bot", "x")]
    talk |= {i: talk[3] for i in range(152, 260)}
    return [(i, None if k == 0 and i % 2 else k, *turn) for i, turns in talk.items() for k, turn in enumerate(turns)]


def expected(rows, silent=()) -> set:
    talk = defaultdict(list, {i: [] for i in silent})
    for i, turn, role, text in rows:
        talk[i].append((-1 if turn is None else turn, role or "", text or ""))
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(int)
    for i, turns in talk.items():
        path = tuple(t[1:] for t in sorted(turns))
        ends[path].append(i)
        for depth in range(len(path) + 1):
            members[path[:depth]].add(i)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, found in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(found) - 1) * len(path[-1][1]) if path else 0
    digest = lambda path: hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], digest(p)) for p, m in members.items()
    }


def result(spark, rows, silent=None):
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    named = None if silent is None else spark.createDataFrame([(i,) for i in silent], "conv_id long")
    found = [tuple(r) for r in ct.prefix_trie(turns, named).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("tree_bytes", [ct.TREE_BYTES, 2000])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, tree_bytes):
    monkeypatch.setattr(ct, "TREE_BYTES", tree_bytes)
    monkeypatch.setattr(ct, "JOINED_IDS", 50)
    rows = made_up_turns(random.Random(1))
    assert result(spark, rows) == expected(rows)


def test_conversations_without_turns_and_repeated_rows(spark):
    rows = [(7, 1, "user", "hi"), (7, 1, "user", "hi"), (9, 1, "user", "hi"), (8, 2, "us", "erhi")]
    assert result(spark, rows, [5, 5, 7, None]) == expected(rows, [5])
    assert result(spark, rows + [(None, 1, "user", "hi")]) == expected(rows)
    assert result(spark, [], [4]) == expected([], [4])
    assert result(spark, []) == set()


def test_tree_counts_every_prefix_and_grows():
    rng = random.Random(2)
    keys = [bytes(rng.choice([0, 1, rng.randrange(256)]) for _ in range(rng.randrange(1, 6))) for _ in range(3000)]
    tree, want = RadixTree(), defaultdict(list)
    for name, key in enumerate(keys):
        tree.add(key, name, -name, name, name % 2)
        for depth in range(len(key) + 1):
            want[key[:depth]].append(name)
    found, sizes = {}, set()
    for first, last, node in tree.nodes():
        sizes.add(node.places)
        for depth in range(first, last + 1):
            found[keys[node.row][:depth]] = node.rows, node.low, node.low_weight, node.weight, node.marked
    assert found == {k: (len(v), -max(v), max(v), sum(v), sum(x % 2 for x in v)) for k, v in want.items()}
    assert sizes == {4, 16, 48, 256}
