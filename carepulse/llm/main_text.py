"""Main text of web pages.

A page becomes a flat list of text blocks. Each block is described by its word
count, its link density, those of the blocks before and after it, and whether
it lies in the article or in page furniture such as a menu or a comment list.
A decision tree trained on the small labelled table below tells article text
from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carepulse.llm.storage import open_table
from carepulse.llm.words import small_batches

# words, link density, words before, link density before, words after, link density after,
# in an article, in page furniture, is article text
LABELLED_BLOCKS = """
60 0.0 40 0.0 70 0.0 1 0 1
25 0.0 60 0.0 0 0.0 1 0 1
1 0.0 60 0.0 45 0.0 1 0 1
4 0.0 0 0.0 50 0.0 1 0 1
9 0.0 8 1.0 80 0.0 1 0 1
120 0.1 10 0.0 3 1.0 1 0 1
12 0.5 70 0.0 30 0.0 1 0 1
2 0.0 1 0.0 2 0.0 1 0 1
8 1.0 90 0.0 60 0.0 1 0 1
1 1.0 20 0.0 25 0.0 1 0 1
300 0.0 0 0.0 0 0.0 1 0 1
1 0.0 2 0.0 3 1.0 1 0 1
5 0.0 1 1.0 2 1.0 1 0 1
2 1.0 1 1.0 1 1.0 1 0 1
7 0.3 3 0.0 4 0.6 1 0 1
3 0.0 12 1.0 0 0.0 1 0 1
15 0.9 2 1.0 9 0.0 1 0 1
90 0.0 70 0.0 80 0.0 0 0 1
45 0.0 5 1.0 60 0.0 0 0 1
35 0.1 50 0.0 4 1.0 0 0 1
12 0.0 60 0.0 70 0.0 0 0 1
6 0.0 45 0.0 90 0.0 0 0 1
8 0.0 2 1.0 65 0.0 0 0 1
150 0.2 0 0.0 0 0.0 0 0 1
22 0.0 30 0.0 28 0.0 0 0 1
18 0.0 0 0.0 0 0.0 0 0 1
30 0.0 0 0.0 1 1.0 0 0 1
24 0.0 1 1.0 2 1.0 0 0 1
3 0.0 55 0.0 60 0.0 0 0 1
2 0.0 40 0.0 48 0.0 0 0 1
5 0.0 70 0.0 33 0.0 0 0 1
4 0.0 30 0.0 90 0.0 0 0 1
40 0.0 60 0.0 0 0.0 0 0 1
55 0.0 80 0.0 2 1.0 0 0 1
28 0.1 45 0.0 1 1.0 0 0 1
60 0.0 3 1.0 0 0.0 0 0 1
50 0.0 0 0.0 60 0.0 0 0 1
35 0.0 1 1.0 40 0.0 0 0 1
1 1.0 1 1.0 1 1.0 0 0 0
2 1.0 1 1.0 40 0.0 0 0 0
3 0.9 60 0.0 2 1.0 0 0 0
1 1.0 30 0.0 0 0.0 0 0 0
2 1.0 80 0.0 0 0.0 0 0 0
1 1.0 0 0.0 60 0.0 0 0 0
12 0.8 10 0.9 3 1.0 0 0 0
25 0.7 4 1.0 2 1.0 0 0 0
4 0.0 1 1.0 2 1.0 0 0 0
5 0.0 3 1.0 0 0.0 0 0 0
11 0.0 2 1.0 1 1.0 0 0 0
14 0.0 1 1.0 3 1.0 0 0 0
9 0.0 4 1.0 2 1.0 0 0 0
13 0.0 2 1.0 2 1.0 0 0 0
3 0.0 2 0.0 2 0.5 0 0 0
1 1.0 1 1.0 1 1.0 0 1 0
7 0.0 1 1.0 60 0.0 0 1 0
12 0.0 80 0.0 0 0.0 0 1 0
45 0.0 60 0.0 50 0.0 0 1 0
90 0.1 100 0.0 30 0.0 0 1 0
3 0.0 20 0.0 15 0.0 0 1 0
40 0.0 70 0.0 35 0.0 1 1 0
2 1.0 60 0.0 1 1.0 1 1 0
15 0.0 90 0.0 80 0.0 1 1 0
200 0.0 50 0.0 60 0.0 1 1 0
"""

_DROPPED = frozenset(
    "head script style template noscript iframe object svg canvas select textarea button form".split()
)
_RAW = frozenset("script style textarea title".split())
_FURNITURE = frozenset("nav footer aside menu dialog".split())
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo promoted related replies respond share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_HOLDERS = frozenset(
    "area bar block box button buttons container form icons inner item items links list posts section signup "
    "slot unit wrap wrapper".split()
)
"""Words that name a holder of furniture, as in share-buttons, but no subject."""
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ARTICLE = frozenset("article main".split())
_FURNITURE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.DOTALL
)
_TAG_START = re.compile(r"</?[A-Za-z]")
_PLAIN_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*+)([^>]*+)>", re.DOTALL)
"""Markup of a page that leaves a quote open: a tag ends at the next bracket, quoted or not."""
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none", re.IGNORECASE)
"""Finds all tags that may hide their content, and some that don't."""
_ATTRIBUTE = re.compile(r"([^\s\"'=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none")


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    in_article: bool
    in_furniture: bool


def _names_furniture(name: str, whole: bool) -> bool:
    """Whether a class or id names page furniture.

    With ``whole``, all its words must do so: in an article, names such as
    related-work or article-header tell what the text is about.
    """
    words = set(re.findall(r"[a-z]+", name))
    if not whole:
        return not _FURNITURE_NAMES.isdisjoint(words)
    return not _FURNITURE_NAMES.isdisjoint(words - {"header"}) and words <= _FURNITURE_NAMES | _HOLDERS


def _kind(tag: str, attributes: str, in_article: bool) -> str:
    """What an element holds: dropped content, furniture, an article, or nothing special."""
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes) if attributes else ():
        values.setdefault(name.lower(), "".join(value).lower())
    if tag in _DROPPED or "hidden" in values or _NOT_SHOWN.search(values.get("style", "")):
        return "dropped"
    if tag in _FURNITURE or tag == "header" and not in_article:
        return "furniture"
    if tag in ("html", "body"):
        return ""
    if tag in _ARTICLE:
        return "article"
    names = [*values.get("class", "").split(), *values.get("id", "").split()]
    whole = in_article or tag in _HEADINGS  # a heading's id is often made from its text
    if not _FURNITURE_ROLES.isdisjoint(values.get("role", "").split()) or any(_names_furniture(n, whole) for n in names):
        return "furniture"
    return ""


def text_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, with character references decoded and white space joined."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    counts = {"dropped": 0, "furniture": 0, "article": 0, "": 0}
    parts: list[str] = []
    linked: list[str] = []
    links = 0

    def add(text: str) -> None:
        if text and not counts["dropped"]:
            parts.append(text)
            if links:
                linked.append(text)

    def close() -> None:
        if parts:
            words = html.unescape("".join(parts)).split()
            if words:
                share = len(html.unescape(" ".join(linked)).split()) / len(words) if linked else 0.0
                blocks.append(
                    Block(" ".join(words), len(words), min(1.0, share), counts["article"] > 0, counts["furniture"] > 0)
                )
            parts.clear()
            linked.clear()

    at = look = 0
    markup, last_end = _MARKUP, page.rfind(">")
    open_tags: Counter[str] = Counter()
    while (start := page.find("<", max(at, look))) >= 0:
        look = start + 1
        if start > last_end and not page.startswith("<!--", start):
            continue  # no tag ends any more
        found = markup.match(page, start)
        if found is None and _TAG_START.match(page, start):
            # a quote is left open: from here on, so that it is looked for once, quotes mean nothing
            markup = _PLAIN_MARKUP
            found = markup.match(page, start)
        if found is None:
            continue
        add(page[at:start])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if found[1] else 1
        if tag in _INLINE and tag != "wbr":
            if not found[3]:
                continue
            if not _NAMES.search(found[3]) and not _HIDDEN.search(found[3]):
                continue
        if tag == "br":
            add(" ")
            continue
        if tag in _VOID:
            continue
        if found[1]:
            if open_tags[tag]:
                if tag not in _INLINE:
                    close()
                while stack:
                    name, kind = stack.pop()
                    open_tags[name] -= 1
                    counts[kind] -= 1
                    if name == tag:
                        break
            elif tag not in _INLINE:
                close()
            continue
        kind = _kind(tag, found[3], counts["article"] > 0)
        if tag not in _INLINE or kind:
            close()
        if tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "body":  # ends a head that was left open
            while stack and stack[-1][0] == "head":
                open_tags["head"] -= 1
                counts[stack.pop()[1]] -= 1
        if kind or tag not in ("p", "li", "td", "tr", "th", "dt", "dd", "option"):
            stack.append((tag, kind))
            open_tags[tag] += 1
            counts[kind] += 1
    add(page[at:])
    close()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row for each block, with the columns of the labelled table but the last."""
    own = np.array([(b.words, b.link_density) for b in blocks], dtype=float).reshape(-1, 2)
    none = np.zeros((1, 2))
    before, after = np.vstack([none, own[:-1]]), np.vstack([own[1:], none])
    place = np.array([(b.in_article, b.in_furniture) for b in blocks], dtype=float).reshape(-1, 2)
    return np.hstack([own, before[: len(own)], after[: len(own)], place])


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree: (column, limit, tree up to the limit, tree above it), or a label at its ends."""
    if depth == 0 or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    # of equally good columns the last wins: where a block lies says more than a word count
    for column in reversed(range(rows.shape[1])):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            left = labels[rows[:, column] <= limit]
            right = labels[rows[:, column] > limit]
            mixed = sum(len(x) * x.mean() * (1 - x.mean()) for x in (left, right))
            if mixed < best[0] - 1e-12:
                best = (mixed, column, limit)
    _, column, limit = best
    low = rows[:, column] <= limit
    if low.all() or not low.any():
        return bool(labels.mean() >= 0.5)
    return column, limit, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


@lru_cache(maxsize=1)
def block_tree() -> tuple | bool:
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def is_article_text(features: np.ndarray) -> bool:
    tree = block_tree()
    while not isinstance(tree, bool):
        column, limit, low, high = tree
        tree = low if features[column] <= limit else high
    return tree


def main_text(page: str | None) -> str:
    """Article text of a page, its blocks joined by single spaces; empty for null or no article."""
    blocks = text_blocks(page or "")
    keep = map(is_article_text, block_features(blocks))
    return " ".join(b.text for b, kept in zip(blocks, keep, strict=True) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for each row of ``pages`` (page_id, url, html).

    Each page is handled on its own, so repeated rows give repeated results
    and null ids or addresses are kept.
    """
    small_batches(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(open_table(spark, tables_dir, "pages"))
