"""Extract the main text of web pages with a maximum-scoring run of words and tags.

A page is read as a sequence of text pieces and tags.  Each word adds to the score and
each tag takes from it, by weights learned from pages that mark their content with
``<article>`` or ``<main>``; one linear scan finds the contiguous run with the highest
sum, and the text in it is the page's content.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Outside quotes no tag holds a ``<``, so one that never closes is not searched to the page's end.
PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|title)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+)>|<[!?][^<>]*>",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that never close, or whose end tag authors leave out.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
LOOSE = frozenset("p li dt dd tr td th option b i em strong span a font small u".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements, and words in class, id or role, that hold no content of the article.
SIDE_TAGS = frozenset("nav footer aside form button dialog menu head iframe object".split())
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs"
    " sidebar footer masthead cookie cookies consent notice alert popup modal newsletter subscribe signup login comment comments"
    " disqus replies reviews share sharing social related recommended widget contentinfo complementary search".split()
)
MARKED = frozenset(("article", "main"))
#: What turns even an ``<article>`` into something other than the page's own.
REPLY_WORDS = frozenset("ad ads advert comment comments promo related replies reply sponsored teaser".split())


def pieces(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """(tag, text, aside, marked) in page order: a tag with '' or '' with a text.

    ``aside`` is true within menus, adverts, forms, comments and the like, ``marked``
    within ``<article>`` or ``<main>``.
    """
    at, stack, aside, marked = 0, [], 0, 0
    for m in PIECE.finditer(page):
        if m.start() > at:
            yield "", page[at : m.start()], aside > 0, marked > 0
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if m[2]:
            if any(top == name for top, _ in stack):
                while stack:
                    top, side = stack.pop()
                    aside -= side
                    marked -= top in MARKED
                    if top == name:
                        break
        elif name not in VOID and not (name in LOOSE and not m[4].strip()):
            words = re.split(r"[^a-z]+", " ".join(filter(None, (x for g in NAMED.findall(m[4]) for x in g))).lower())
            against = REPLY_WORDS if name in MARKED else frozenset() if name in ("html", "body") else SIDE_WORDS
            side = name in SIDE_TAGS or (name == "header" and not marked) or not against.isdisjoint(words)
            stack.append((name, side))
            aside += side
            marked += name in MARKED
        yield ("/" if m[2] else "") + name, "", aside > 0, marked > 0
    if at < len(page):
        yield "", page[at:], aside > 0, marked > 0


def tag_counts(page: str) -> dict[tuple[str, bool], int]:
    """Tags and words (under '') of a marked page, by whether they are in its content; empty if unmarked."""
    counts: Counter = Counter()
    seen = False
    for tag, text, aside, marked in pieces(page):
        seen |= marked
        if tag.lstrip("/") not in MARKED:
            counts[tag.lstrip("/"), marked and not aside] += 1 if tag else len(text.split())
    return dict(counts) if seen else {}


def tag_weight(inside: int, outside: int) -> float:
    """What a tag adds to a run: never above 0; bounded, so that one link in a paragraph doesn't cut an article in two."""
    return -min(2.0, max(0.02, math.log((outside + 1) / (inside + 1))))


def learn_weights(pages: DataFrame, tags: int = 200) -> dict[str, float]:
    """Cost of each of the most frequent ``tags`` tag names; a word is worth 1.

    Counts cover all pages that mark their content.  A tag costs the more, the more often
    it stands outside the content; a tag found only inside costs next to nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                total.update(tag_counts(page or ""))
        rows = [(tag, inside, n) for (tag, inside), n in total.items()]
        tag, inside, n = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(tag, pa.string()), pa.array(inside, pa.bool_()), pa.array(n, pa.int64())], ["tag", "inside", "n"])

    sums = pages.select("html").mapInArrow(count, "tag string, inside boolean, n long").groupBy("tag").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")
    )
    weights = {}
    for row in sums.where("tag <> ''").orderBy(F.desc("n"), "tag").limit(tags).collect():
        weights[row.tag] = tag_weight(row.inside, row.n - row.inside)
    return weights


def main_text(page: str, weights: dict[str, float]) -> str:
    """The content's blocks, joined by one space; '' if the page has none.

    Where a page marks its content, words outside the mark count against a run and tags
    inside it cost next to nothing.  Words of asides within the content count nothing, as they
    are left out anyway.
    """
    best = total = 0.0
    start = first = last = 0
    parts = list(pieces(page))
    marks = any(marked for *_, marked in parts)
    for i, (tag, text, aside, marked) in enumerate(parts):
        if tag:
            total += -0.001 if marked else weights.get(tag.lstrip("/"), -0.5)
        else:
            total += len(text.split()) * (-1.0 if marked < marks else 0.0 if aside else 1.0)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    kept = []
    for tag, text, aside, _ in parts[first:last]:
        if tag:
            kept.append("" if tag.lstrip("/") in INLINE else " ")
        elif not aside:
            kept.append(html.unescape(text))
    return " ".join("".join(kept).split())


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Adds ``text`` to ``page_id`` and ``url``: each page's main text.

    A null or empty page, and one without words, gives ''.  Repeated pages are all kept.
    Without ``weights``, they are learned from ``pages`` first.
    """
    weights = learn_weights(pages) if weights is None else weights

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", weights) for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url string, text string")
