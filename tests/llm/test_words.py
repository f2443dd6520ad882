import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from geotrail.llm import words
from geotrail.llm.words import distinct_per_text, shingles, split_words, texts_of

TEXT = st.text(alphabet=st.sampled_from("aAbéÑ .,\n\t\x0b\x1f "), max_size=40)
SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@settings(deadline=None)
@given(st.lists(st.none() | TEXT, min_size=1, max_size=6), st.integers(1, 9))
def test_words_match_the_pattern_for_any_block_size(texts, block):
    size, words.BLOCK_BYTES = words.BLOCK_BYTES, block
    try:
        column = texts_of(pa.array(texts, pa.string()))
        found = split_words(column)
    finally:
        words.BLOCK_BYTES = size
    expected = [SPLIT.findall(lower(t or "")) for t in texts]
    assert found.counts.tolist() == [len(w) for w in expected]
    flat = [w for ws in expected for w in ws]
    spans = [lower(bytes(column.data[a:b]).decode()) for a, b in zip(found.starts, found.ends)]
    assert spans == flat
    names = dict(zip(flat, found.hashes.tolist()))
    assert found.hashes.tolist() == [names[w] for w in flat]
    assert len(set(names.values())) == len(names)


@settings(deadline=None)
@given(st.lists(st.none() | TEXT, min_size=1, max_size=6), st.integers(1, 5))
def test_shingle_sets_have_the_size_of_plain_sets(texts, size):
    found = split_words(texts_of(pa.array(texts, pa.string())))
    _, bounds = distinct_per_text(*shingles(found, size), len(texts))
    expected = []
    for text in texts:
        w = SPLIT.findall(lower(text or ""))
        runs = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)}
        expected.append(len(runs) or bool(w))
    assert np.diff(bounds).tolist() == expected
