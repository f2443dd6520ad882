"""Main text of web pages as a maximum-scoring subsequence.

A page is read as a sequence of words and tags. Words score by where they stand,
tags cost a little, and one linear scan finds the contiguous region with the
highest sum. The weights are learned from labelled pages: pages whose own markup
names their content (`article`, `main` or an equivalent attribute) tell which
elements hold main text and which don't; a content element is one of them and has
a learned weight like any other. What never belongs to an article, such as menus, forms or
reader comments, is left out of the region. Element names say so by themselves; a class, id or
role says so only if all of it names furniture and the element holds the smaller part of the page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 20_000
MAX_KEYS = 5_000
TAG_COST = 0.2
FURNITURE_COST = 0.5
DEEPEST = 200

# elements whose content is not text
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "object", "select"}
# those that swallow the rest of the page if they aren't closed
OPEN_ENDED = {"script", "style", "textarea", "title"}
# elements that never hold main text; `header` only counts outside the content element
NOISE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head", "header", "label", "fieldset"}
# elements that never have content of their own
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# elements that don't end a block of text
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "math", "mfrac", "mi", "mn", "mo", "mrow", "msqrt", "msub", "msup", "mtext", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# elements that are text themselves, whatever their names say
TEXT = {"h1", "h2", "h3", "h4", "h5", "h6", "html", "body", "article", "main"} | INLINE
# words in class, id or role that name page furniture
NOISE_NAMES = {
    "ad", "ads", "adv", "advert", "advertisement", "adverts", "advertorial", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "disqus",
    "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification",
    "pagination", "popup", "privacy", "promo", "promoted", "promotion", "recommended", "related", "replies", "reply", "respond",
    "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "subscription", "teaser",
    "toolbar", "topbar", "widget", "widgets",
}

# words that may stand beside them in a name
PLACE_NAMES = {
    "area", "bar", "block", "bottom", "box", "container", "content", "group", "head", "inner", "item", "left", "links", "list", "main", "outer", "page",
    "panel", "primary", "right", "secondary", "section", "site", "slot", "text", "top", "unit", "wrap", "wrapper",
}

_start = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z])")
# quotes count only behind an equals sign
_tag = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?>[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)>""")
_plain_tag = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_naming = re.compile(r"""\b(class|id|role|itemprop|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_name_parts = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    name: str
    key: str
    noise: bool
    named: int
    content: bool


@dataclass
class Piece:
    """A run of text or a tag: where it stands and what it says; `named` are elements around it whose names say furniture."""

    text: str
    keys: tuple[str, ...]
    noise: bool
    named: tuple[int, ...]
    content: bool
    breaks: bool


def _names_furniture(value: str, in_content: bool) -> bool:
    """Whether one of the names in a class, id or role consists of words for furniture and places."""
    for name in value.split():
        parts = {p.lower() for p in _name_parts.findall(name)}
        noise = NOISE_NAMES if in_content else NOISE_NAMES | {"header"}
        if parts & noise and parts <= noise | PLACE_NAMES:
            return True
    return False


def _element(name: str, attributes: str, in_content: bool, number: int) -> Element:
    content, noise, named, first = name in ("article", "main"), name in NOISE and not (name == "header" and in_content), False, ""
    for what, value in _naming.findall(attributes) if attributes else ():
        what, value = what.lower(), value.strip("\"'")
        if what in ("hidden", "aria-hidden"):
            noise |= value.lower() != "false"
        elif what == "style":
            noise |= "display:none" in value.replace(" ", "").lower()
        elif value == "articleBody" or what == "role" and value in ("main", "article"):
            content = True
        else:
            named |= what != "itemprop" and name not in TEXT and _names_furniture(value, in_content)
            first = first or (what == "class" and value.split(" ")[0])
    return Element(name, f"{name}.{first}" if first else name, noise and name not in ("html", "body"), number * named, content)


def _read(html: str) -> Iterator[Piece]:
    """The page's runs of text and tags in order; comments, scripts and styles are gone.

    Every character is looked at a fixed number of times, also where tags, quotes or comments stay open.
    """
    unfinished = html.find("<!--", html.rfind("-->") + 1)
    html = html[:unfinished] if unfinished >= 0 else html
    last = html.rfind(">") + 1
    stack: list[Element] = []
    keys, noise, named, content = (), False, (), False
    at, number, careful, endless = 0, 0, True, set()
    while True:
        found = _start.search(html, at, last) if at < last else None
        text = html[at : found.start()] if found else html[at:]
        if text:
            yield Piece(text, keys, noise, named, content, False)
        if not found:
            return
        if not found[0][-1].isalpha():
            at = html.index("-->" if found[0] == "<!--" else ">", found.start()) + (3 if found[0] == "<!--" else 1)
            continue
        tag = _tag.match(html, found.start(), last) if careful else None
        if tag is None:  # a quote stays open until the end
            careful, tag = False, _plain_tag.match(html, found.start(), last)
        at, closing, name, attributes = tag.end(), tag[1], tag[2].lower(), tag[3]
        if name in RAW and not closing:
            if name == "svg" and attributes.endswith("/"):
                continue
            end = None if name in endless else re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            if end or name in OPEN_ENDED:
                at = end.end() if end else len(html)
            else:
                endless.add(name)
            yield Piece("", keys, noise, named, content, name not in INLINE)
            continue
        if closing:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].name == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in EMPTY and not attributes.endswith("/"):
            if name not in INLINE:  # a new block ends an open paragraph
                depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].name not in INLINE), None)
                if depth is not None and stack[depth].name == "p":
                    del stack[depth:]
            number += 1
            element = _element(name, attributes, content, number)
            if name in ("article", "main") and not element.noise and noise and not content:
                stack = [e for e in stack if not e.noise]  # furniture that was never closed
            if len(stack) < DEEPEST:
                stack.append(element)
        keys = tuple(dict.fromkeys(e.key for e in stack if e.name not in INLINE or e.name == "a"))
        noise, named, content = any(e.noise for e in stack), tuple(e.named for e in stack if e.named), any(e.content for e in stack)
        yield Piece("", keys, noise, named, content, name not in INLINE)
        if name == "br":
            yield Piece(" ", keys, noise, named, content, False)


def pieces(html: str) -> list[Piece]:
    """The page's runs of text and tags, with noise set for all that is furniture.

    An element whose name alone says furniture isn't any if it holds half of the page's words or more.
    """
    parts = list(_read(html))
    words, total = defaultdict(int), 0
    for p in parts:
        if p.text and not p.noise:
            n = len(p.text.split())
            total += n
            for element in p.named:
                words[element] += n
    for p in parts:
        p.noise = p.noise or any(2 * words[e] < total for e in p.named)
    return parts


def best_region(scores: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous run with the highest positive sum; the first one of equals, (0, 0) if none."""
    best, bounds, total, start = 0.0, (0, 0), 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, bounds = total, (start, k + 1)
    return bounds


def extract(html: str | None, weights: dict[str, float]) -> str:
    """Main text of one page: blocks in page order, joined by line ends."""
    parts = pieces(html or "")
    scores = []
    for p in parts:
        if not p.text:
            scores.append(0.0 if not p.breaks else -FURNITURE_COST if p.noise else -TAG_COST)
        elif p.noise:
            scores.append(0.0)
        else:
            weight = weights.get("", 1.0) + sum(weights.get(k, 0.0) for k in p.keys)
            scores.append(min(1.0, max(-2.0, weight)) * len(p.text.split()))
    first, last = best_region(scores)
    blocks, block = [], []
    for p in parts[first:last]:
        if p.breaks:
            blocks.append("".join(block))
            block = []
        elif p.text and not p.noise:
            block.append(unescape(p.text))
    blocks.append("".join(block))
    return "\n".join(b for b in (" ".join(b.split()) for b in blocks) if b)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words inside and outside the content of labelled pages, by the elements around them."""
    inside, outside = defaultdict(int), defaultdict(int)
    for batch in batches:
        for html in batch.column("html").to_pylist():
            # furniture is left out anyway and says nothing about what is around it
            parts = [(p, len(p.text.split())) for p in pieces(html) if p.text and not p.noise]
            marked = sum(words for p, words in parts if p.content)
            # content elements with less than half of the words may be teasers
            if marked and 2 * marked >= sum(words for _, words in parts):
                for p, words in parts:
                    for key in ("", *p.keys):
                        (inside if p.content else outside)[key] += words
    keys = sorted({*inside, *outside})
    yield pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.string()), *(pa.array([x[k] for k in keys], pa.int64()) for x in (inside, outside))],
        ["key", "inside", "outside"],
    )


def learn_weights(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """What each element around a word says for main text (above 0) or against it, from labelled pages.

    These are log-likelihood ratios; the entry without a name holds the log odds of any word.

    About `sample_pages` pages are read, chosen by a hash of their html; the `MAX_KEYS` elements
    with the most words get a weight.
    """
    labelled = pages.select("html").filter(F.col("html").rlike("(?i)<article|<main|articleBody|role=.main"))
    share = min(1.0, sample_pages / max(1, labelled.count()))
    sample = labelled.filter(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000)
    found = (
        sample.mapInArrow(_places, "key string, inside long, outside long")
        .groupBy("key")
        .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
        .orderBy(F.desc(F.col("inside") + F.col("outside")), "key")
        .limit(MAX_KEYS)
        .collect()
    )
    odds = {r["key"]: float(np.log((r["inside"] + 1) / (r["outside"] + 1))) for r in found}
    return {key: value - odds[""] if key else value for key, value in odds.items()}


def _extract_all(weights: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 200):
                part = batch.slice(row, 200)
                texts = [extract(h, weights) for h in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return run


def main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of `pages`, which has page_id, url and html.

    White space inside a block becomes one space, character references are decoded, blocks are
    joined by one line end. Null or empty pages and pages without main text give an empty text.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract_all(learn_weights(rows, sample_pages)), "page_id long, url string, text string, n_chars long")


def page_texts(spark, table_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return main_text(spark.read.parquet(f"{table_dir}/pages.parquet"))
