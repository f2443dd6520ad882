import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geotrail.llm import language, main_text, repetition
from geotrail.llm.words import split_words, texts_of


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text(alphabet="ab ", max_size=60), min_size=1, max_size=4), st.integers(1, 4))
def test_covered_words_equal_repeated_windows(texts, size):
    words = split_words(texts_of(pa.array(texts)), lower=False)
    lengths = repetition.longest_repeats(words, size)
    for k, text in enumerate(texts):
        w = text.split(" ")
        w = [x for x in w if x]
        seen = Counter(tuple(w[i : i + size]) for i in range(len(w) - size + 1))
        covered = {j for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        assert repetition.covered_words(words, lengths)[k] == len(covered)


def test_rules_on_odd_texts(spark):
    clean = " ".join(f"word{k}" for k in range(60))
    rows = [(1, clean), (2, clean + " " + clean), (3, None), (4, ""), (None, "a\na\n \n \nb"), (5, "#é $")]
    found = {r.doc_id: r for r in repetition.repetition_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].kept for k in (1, 2, 3, 4)] == [True, False, False, False]
    assert (found[2].n_repeat_words, found[2].longest_repeat) == (120, 60)
    assert found[None].n_dup_lines == 1
    assert (found[5].word_chars, found[5].n_symbols, found[5].n_words) == (3, 2, 2)


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.identify_language(docs, F.col("doc_id") % 2 == 0).filter("NOT learned_from").join(docs.select("doc_id", "lang"), "doc_id")
    right = found.filter("lang = lang_pred").count()
    assert right >= 0.97 * found.filter("lang IS NOT NULL").count()


def test_language_without_letters_or_training_rows(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "12 !", "en"), (3, "some words", None)], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score) for r in language.identify_language(docs, F.lit(True)).filter("doc_id < 3").collect()} == {("und", 0.0)}
    assert language.identify_language(docs, F.lit(False)).filter("lang_pred <> 'und'").count() == 0


def test_language_counts_equal_plain_counts(spark):
    texts = [("en", "the cat"), ("en", "a dog"), ("de", "der Hund"), ("fr", "le chat noir")] * 3
    docs = spark.createDataFrame([(k, t, n) for k, (n, t) in enumerate(texts)], "doc_id long, text string, lang string")
    languages, code, weights = language.fit_language_model(docs)
    assert languages == ["de", "en", "fr"]
    count = {name: Counter() for name in languages}
    for name, text in texts:
        data = b" " + text.lower().encode()
        count[name].update(a * 256 + b for a, b in zip(data, data[1:]))
    for bit in range(code.shape[1]):
        yes, no = (np.full(language.BUCKETS, 0.5) for _ in range(2))
        for name, has in zip(languages, code[:, bit]):
            for gram, n in count[name].items():
                (yes if has else no)[gram] += n
        assert np.allclose(weights[: language.BUCKETS, bit], np.log(yes / yes.sum()) - np.log(no / no.sum()), atol=1e-5)


def test_grams_do_not_depend_on_neighbours_or_blocks(monkeypatch):
    words = ["one text", "", "b", "another text of more words", "c d"]

    def grams_of(texts):
        found = {}
        for grams, begins, which in language._grams(texts_of(pa.array(texts))):
            for k, (a, b) in enumerate(zip(begins, [*begins[1:], grams.shape[1]])):
                found.setdefault(texts[which[k]], []).extend(map(tuple, grams[:, a:b].T.tolist()))
        return found

    alone = {w: grams_of([w])[w] for w in words if w}
    for block in (1, 2, 5, 1000):
        monkeypatch.setattr(language, "_BLOCK", block)
        assert grams_of(words) == alone


def test_codewords_are_distinct():
    for n in (2, 4, 7, 8, 40):
        code = language.codewords(n)
        assert len(np.unique(code, axis=0)) == n


# an invented page with furniture inside and around the story
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
<%s><h1>A &amp; B</h1><p>First  <b>bold</b>
words of the story.<div class="ad-box">Buy</div><script>var x="</p>"</script><ul><li>one item<li>another item</ul><p>The end.</p>
<div class="comments"><p>I disagree with every word of this.</p></div></%s><aside>More stories</aside><footer>&copy; me</footer>"""
STORY = "A & B\nFirst bold words of the story.\none item\nanother item\nThe end."


def test_main_text_with_and_without_a_content_element():
    assert main_text.extract(PAGE % ("article", "article"), {}) == STORY
    assert main_text.extract(PAGE % ("div", "div"), {"p": 1.0, "li": 0.5, "h1": 1.0}) == STORY


def test_content_elements_are_one_hint_among_others(spark):
    # invented pages: most mark their story, one marks only a teaser below it
    story = " ".join(f"story{k}" for k in range(80))
    links = "<div><p>" + " ".join(f"<a href=/{k}>link{k}</a>" for k in range(30)) + "</p></div>"
    rows = [(k, "u", f"<body>{links}<div><article><p>{story}</p></article></div>{links}</body>") for k in range(20)]
    rows.append((20, "u", f'<body>{links}<div class="text"><p>{story}</p></div><article><p>Read this too</p></article></body>'))
    found = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[k] == story for k in range(20))
    assert story in found[20]


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p"), (4, "u", "<script>x")], "page_id long, url string, html string")
    assert {r.page_id: r.n_chars for r in main_text.main_text(pages).collect()} == {1: 0, 2: 0, 3: 2, 4: 0}


def test_best_region_is_the_best_of_all():
    rng = np.random.default_rng(1)
    for _ in range(50):
        scores = rng.integers(-3, 4, 12).tolist()
        first, last = main_text.best_region(scores)
        assert sum(scores[first:last]) == max(0, max(sum(scores[a:b]) for a in range(12) for b in range(a + 1, 13)))


def test_word_pattern_is_the_split_of_the_module():
    assert re.findall(r"[^\x20\x09-\x0D]+", "a\x0bb\x1cc") == ["a", "b\x1cc"]


def test_names_and_broken_markup_do_not_cost_text():
    import time

    # invented pages
    page = lambda body: f"<html><body><nav>menu words</nav>{body}<footer>end</footer></body></html>"
    words = "some words of the story that go on for a while"
    get = lambda body: main_text.extract(page(body), {"": 1.0})
    assert get(f'<article><p>{words}</p><section id="discussion"><h2 id="privacy-law">Law</h2><p>{words}</p></section></article>') == f"{words}\nLaw\n{words}"
    assert get(f'<div class="has-sidebar"><p>{words}</p></div>') == words
    assert get(f'<div class="sidebar-wrapper"><p>{words}</p><div class="sidebar">other pages</div></div>') == words
    assert get(f"<p>{words}<svg /> more</p><p>{words}</p>") == f"{words} more\n{words}"
    assert get(f"<p>{words} <math><mi>x</mi><mo>=</mo><mn>2</mn></math></p>") == f"{words} x=2"
    assert get(f'<p title="5" tall">{words}</p>') == words
    assert get(f'<p>{words}</p><div class="comment-list">first reader</div><div id="comments">second</div><div class="ad">buy</div>') == words
    assert get(f"<p>{words}</p><!-- never closed <p>{words}</p>") == words
    start = time.process_time()
    for part in ("<p ", '<p title="', "<!", "<!-- ", "<svg>", "</", "<div><", "<a href='x"):
        main_text.extract(part * (1_000_000 // len(part)), {"": 1.0})
        main_text.extract(part * (1_000_000 // len(part)) + '">"', {"": 1.0})
    assert time.process_time() - start < 60
