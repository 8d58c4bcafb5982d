"""The main text of web pages by two-pass block rules.

The first pass classifies every block by its own length, stop-word density
and link density.  The second gives the short and undecided ones the label of
the nearest decided blocks, looking first within the same part of the page.
The stop words are the most frequent words of the pages themselves, so the
rules hold in any language.

Tags and names are hints.  Parts declared as navigation, adverts, forms or
comments are boilerplate from the start.  Within an article, fewer stop words
and a shorter length are enough, and undecided or linked blocks go with the
text around them.  A class name alone never discards what holds the page's
main part or its only article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.words import STOP_WORDS, slices, split_words
from txnrisk.sources.storage import saved

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*'|["'])*)(?:>|\Z|(?=<))|<[!?][^>]*(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"(?:^|\s)(?:hidden|aria-hidden\s*=\s*[\"']?true)(?=[\s=\"'/]|$)|display\s*:\s*none", re.I)
#: Elements whose content is never text of the page.
_SKIPPED = {"script", "style", "template", "noscript", "title", "svg", "math", "iframe", "object", "select", "textarea", "canvas",
            "audio", "video"}
#: Elements that hold boilerplate.
_BOILERPLATE = {"nav", "footer", "aside", "form", "dialog", "menu", "button"}
#: Elements that hold the page's own text.
_ARTICLE = {"article", "main"}
#: Elements without an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stay within a block.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
_PARTS = {"div", "section", "ul", "ol", "table", "header", "body"} | _BOILERPLATE | _ARTICLE
#: Words in class, id and role names that declare a part as boilerplate.
_DECLARED = {"ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
             "cookie", "cookies", "consent", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
             "pagination", "popup", "promo", "promoted", "promotion", "related", "replies", "share", "sharing", "sidebar", "signup",
             "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "modal", "search", "login", "contentinfo",
             "complementary"}
#: Characters of a short block; characters of a long one; share of link characters.
SHORT, LONG, LINKS = 70, 200, 0.2
#: Share of stop words of text, and of likely text, as a part of their share in all pages.
STOP_HIGH, STOP_LOW = 0.5, 0.3
#: How many of the most frequent words are stop words.
FREQUENT = 300
_MARKUP = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[^>]*>|&[a-z#0-9]+;"
_WORD = re.compile(r"[^\W\d_]+")
#: The rest of a name that says how a part is laid out, not what it is: has-sidebar, page--no-banner.
_LAYOUT = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_][^\s\"']*")


@dataclass
class Block:
    text: str
    linked: int
    heading: bool
    part: int
    boilerplate: bool = False
    article: int = 0
    label: str = ""


@dataclass
class Part:
    """An element that holds blocks: ``forced`` is boilerplate by tag or hidden, ``named`` by class, id or role."""

    tag: str
    above: int
    forced: bool = False
    named: bool = False
    own_name: bool = False
    in_main: bool = False
    in_article: bool = False
    boilerplate: bool = False
    article: int = 0


def _settle(parts: list[Part]) -> None:
    """Set which parts are boilerplate, and the number of the article that each belongs to."""
    open_parts = [i for i, p in enumerate(parts) if not p.forced]
    mains = [i for i in open_parts if parts[i].tag == "main"]
    outer = [i for i in open_parts if parts[i].tag == "article" and not parts[parts[i].above].in_article]
    # Comments are often articles too, and say so in their own names.
    own = [i for i in outer if not parts[i].own_name] or ([] if mains else outer)
    cleared = {0}
    for i in mains + own * (len(own) == 1):
        above = parts[i].above
        while above not in cleared:
            parts[above].named = False
            cleared.add(above)
            above = parts[above].above
    articles = 0
    for part in parts[1:]:
        above = parts[part.above]
        part.boilerplate, part.article = above.boilerplate or part.forced or part.named, above.article
        if part.tag in _ARTICLE and not above.boilerplate:
            articles += 1
            part.article = articles


def blocks(page: str) -> list[Block]:
    """Cut a page into blocks of text with white space made single, in page order."""
    found: list[Block] = []
    parts, stack = [Part("", 0)], [0]
    text: list[str] = []
    links: list[str] = []
    heading = in_link = False

    def close() -> None:
        nonlocal text, links, heading
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append(Block(joined, len(" ".join(html.unescape("".join(links)).split())), heading, stack[-1]))
        text, links = [], []

    at, skipped = 0, ""
    while at < len(page):
        if skipped:
            end = re.compile(rf"</{re.escape(skipped)}(?=[\s/>])", re.I).search(page, at)
            if not end:
                break
            at, skipped = end.start(), ""
        tag = _TAG.search(page, at)
        piece = page[at:tag.start() if tag else len(page)]
        text.append(piece)
        if in_link:
            links.append(piece)
        if not tag:
            break
        at = tag.end()
        name, closing, attributes = (tag[2] or "").lower(), bool(tag[1]), tag[3] or ""
        if name in _SKIPPED:
            if not closing and not attributes.endswith("/"):
                skipped = name
        elif name == "a":
            in_link = not closing
        elif name == "br":
            text.append(" ")
        elif name and name not in _INLINE:
            close()
            heading = not closing and re.fullmatch(r"h[1-6]", name) is not None
            if name in _VOID:
                continue
            if closing:
                in_link = False
                for depth in range(len(stack) - 1, 0, -1):
                    if parts[stack[depth]].tag == name:
                        del stack[depth:]
                        break
            elif name in _PARTS or _NAMED.search(attributes):
                above = parts[stack[-1]]
                names = {w for m in _NAMED.findall(attributes) for w in re.findall(r"[a-z]+", _LAYOUT.sub("", m.lower()))}
                declared = bool(names & _DECLARED)
                forced = (above.forced or name in _BOILERPLATE or name == "header" and not (above.in_main or above.in_article)
                          or bool(_HIDDEN.search(attributes)))
                parts.append(Part(name, stack[-1], forced, declared and name not in _ARTICLE | {"body"}, declared,
                                  above.in_main or name == "main", above.in_article or name == "article"))
                stack.append(len(parts) - 1)
    close()
    _settle(parts)
    for b in found:
        b.boilerplate, b.article = parts[b.part].boilerplate, parts[b.part].article
    return found


def _nearest(labels: list[str], keys: list) -> list[tuple[str, str]]:
    """For each block, the labels of the nearest decided blocks with its key, before and after it; empty if there is none."""
    sides = []
    for order in (range(len(keys)), reversed(range(len(keys)))):
        last, side = {}, [""] * len(keys)
        for i in order:
            side[i] = last.get(keys[i], "")
            if labels[i] in ("good", "bad"):
                last[keys[i]] = labels[i]
        sides.append(side)
    return list(zip(*sides))


@dataclass(frozen=True)
class StopWords:
    """Frequent words, and their usual share of all words."""

    words: frozenset[str] = STOP_WORDS
    share: float = 0.6


def learn_stop_words(pages: DataFrame, most: int = FREQUENT) -> StopWords:
    """The ``most`` most frequent words of all pages, markup left out; the usual ones if the pages hold fewer than ten times as many words."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(batch.column("html"), "")), _MARKUP, " ")
            words = pc.utf8_trim(split_words(plain)[0], ".,;:?!\"'()")
            counts = words.filter(pc.match_substring_regex(words, r"^\p{L}+$")).value_counts()
            yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], names=["word", "n"])

    counts = saved(pages.select("html").mapInArrow(rows, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total < 10 * most:
        return StopWords()
    frequent = counts.orderBy(F.desc("n"), "word").limit(most).collect()
    return StopWords(frozenset(r.word for r in frequent), sum(r.n for r in frequent) / total)


def classify(found: list[Block], stop_words: StopWords = StopWords()) -> None:
    """Set every block's label to ``good`` or ``bad``."""
    high, low = STOP_HIGH * stop_words.share, STOP_LOW * stop_words.share
    chars, links, texts = Counter(), Counter(), set()
    for b in found:
        words = _WORD.findall(b.text.lower())
        stops = sum(w in stop_words.words for w in words) / max(1, len(words))
        linked = b.linked > LINKS * len(b.text)
        if b.boilerplate or linked and not b.article:
            b.label = "bad"
        elif linked:
            b.label = "near" if len(b.text) >= SHORT and stops >= low else "linked"
        elif len(b.text) < SHORT:
            b.label = "short"
        elif stops >= (low if b.article else high) and (b.article or len(b.text) > LONG):
            b.label = "good"
        else:
            b.label = "near" if stops >= low or b.article else "bad"
        if b.article and not b.boilerplate:
            chars[b.article] += len(b.text)
            links[b.article] += b.linked
            if b.label == "good":
                texts.add(b.article)
    if not any(b.label == "good" for b in found):  # a page of medium blocks only
        for b in found:
            if b.label == "near" and not b.article and b.linked <= LINKS * len(b.text):
                b.label = "good"
    # An article without a decided block is text unless most of it is links, as in a list of other pages.
    texts |= {a for a in chars if links[a] <= chars[a] / 2}
    first = [b.label for b in found]
    in_part, on_page = _nearest(first, [b.part for b in found]), _nearest(first, [0] * len(found))
    for i, b in enumerate(found):
        if first[i] in ("good", "bad"):
            continue
        if b.article in texts:
            b.label = "good"
            continue
        before, after = in_part[i] if any(in_part[i]) else on_page[i]
        around = {before, after} - {""}
        b.label = "good" if around == {"good"} or "good" in around and (first[i] == "near" or b.heading and after == "good") else "bad"


def main_text(page: str | None, stop_words: StopWords = StopWords()) -> str:
    found = blocks(page or "")
    classify(found, stop_words)
    return "\n\n".join(b.text for b in found if b.label == "good")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page, without the markup and boilerplate around it.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Returns ``page_id``, ``url`` and ``text``: the good blocks in
    page order with an empty line between them, their character references
    decoded and white space single.  The text is empty if a page is null,
    empty or has no article.  Repeated rows stay.
    """
    stop_words = learn_stop_words(pages)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = pa.array([main_text(page, stop_words) for page in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), texts],
                names=["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(rows, "page_id long, url string, text string"))
