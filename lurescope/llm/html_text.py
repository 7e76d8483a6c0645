"""The main text of web pages, found by scoring the page's tree.

Every block of text passes points for its length and commas to its container
and half of them to the container above.  Links discount a container's points.
The article or main element around the best container is the article.  Without
one it is the best container and those of its siblings that are not mostly links.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lurescope.llm.tables import corpus_table

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|math|iframe|object|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^'\">]|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.I | re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role|style|hidden|aria-hidden|itemprop)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end a block of text where they start and end.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that are never part of an article.
APART = frozenset("head nav footer aside button dialog menu label input".split())
#: Elements that a page's head may hold; any other one ends it.
HEAD = frozenset("base link meta title style script noscript template".split())
#: Elements that may be set apart for their class, id or role.  Headings, paragraphs and words in a line never are.
NAMED = frozenset("center dd details div dl fieldset form li ol section table td ul".split())
#: Words that name parts outside the article: advertising, ways around the site, notices and invitations.
PART_WORDS = frozenset(
    "ad ads advert advertisement adverts banner promo promoted promotion sponsor sponsored "
    "breadcrumb breadcrumbs complementary contentinfo footer masthead menu nav navbar navigation pagination search sidebar toolbar "
    "alert consent cookie cookies modal notice popup "
    "newsletter related share sharing signup social subscribe widget".split())
#: Words that name readers' texts, which may be longer than the article.
READERS_WORDS = frozenset("comment comments discussion disqus replies".split())
#: Words that say how a part looks or where it stands, not what it is about.
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons column container content form global group holder inner item items left links list "
    "main module outer page panel post posts region right row section site slot stories text thread title top unit wrap wrapper".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that mark the article, the surest with 2; a reader's comment may be an article element too.
HEADINGS = {"h1": 2, "main": 2, "article": 1}
#: An open element of the key's kind ends where one of these starts.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
             "option": {"option"}}


class _Node:
    __slots__ = ("tag", "above", "apart", "in_article", "words", "sure", "plain", "total", "heading", "score", "length", "linked")

    def __init__(self, tag: str, above: _Node | None, apart: bool, attributes: str = ""):
        self.tag, self.above, self.apart = tag, above, apart
        self.in_article = tag in ("article", "main") or above is not None and above.in_article
        #: Words by which the element may be no part of the article, and whether they say so without many links in it.
        self.words, self.sure = _part_words(tag, attributes, self.in_article)
        #: Its text without links, all its text, and the rank of the best mark of an article in it.
        self.plain, self.total, self.heading = 0, 0, 0
        self.score, self.length, self.linked = 0.0, 0, 0


def _is_apart(tag: str, attributes: str, above: _Node) -> bool:
    if tag in APART:
        return True
    if tag == "header":
        # The heading of an article belongs to it, the head of a page does not.
        node: _Node | None = above
        while node is not None and node.tag not in ("article", "main"):
            node = node.above
        return node is None
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
    return False


def _part_words(tag: str, attributes: str, in_article: bool) -> tuple[set[str], bool]:
    """The listed words in an element's names, and whether a name holds nothing else that tells what it is about.

    Ids inside an article are often made from its headings, so they are never sure.
    """
    if tag not in NAMED:
        return set(), False
    found, sure = ({"form"}, True) if tag == "form" else (set(), False)
    for kind, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        if kind.lower() in ("class", "id", "role"):
            for name in value.strip("\"'").split():
                words = {w.lower() for w in _WORD.findall(name) if len(w) > 1}
                listed = words & (PART_WORDS | READERS_WORDS)
                found |= listed
                sure |= bool(listed) and words <= listed | LAYOUT_WORDS and not (in_article and kind.lower() == "id")
    return found, sure


def _without_named_parts(blocks: list[tuple[_Node, str, int]]) -> list[tuple[_Node, str, int]]:
    """The blocks outside elements named as other parts, unless such an element holds most of the page's unlinked text.

    Where the name is not sure, most of the element's text must be links.  An element with most of the page's text is a wrapper around the whole page.  A long advertisement or readers' comments beside a short article are
    none, so it must hold a heading, main or article element too if the page has any.
    """
    whole = heading = 0
    for node, text, linked in blocks:
        whole += len(text) - linked
        inner: _Node | None = node
        rank = 0
        while inner is not None:
            rank = max(rank, HEADINGS.get(inner.tag, 0))
            if rank == 1 and inner.words & READERS_WORDS:
                rank = 0
            inner.plain += len(text) - linked
            inner.total += len(text)
            inner.heading = max(inner.heading, rank)
            inner = inner.above
        heading = max(heading, rank)

    def outside(node: _Node | None) -> bool:
        while node is not None:
            named = node.words and (node.sure or 2 * node.plain < node.total)
            if named and (2 * node.plain <= whole or not node.heading and (heading or node.words & READERS_WORDS)):
                return False
            node = node.above
        return True

    return [block for block in blocks if outside(block[0])]


def _blocks(page: str) -> list[tuple[_Node, str, int]]:
    """The page's blocks of text outside the parts set apart, with their element and the length of linked text."""
    node = _Node("html", None, False)
    found: list[tuple[_Node, str, int]] = []
    parts: list[str] = []
    links = linked = at = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                found.append((node, text, min(linked, len(text))))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not node.apart:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text) if links else 0

    for match in _TAG.finditer(page):
        add(page[at: match.start()])
        at = match.end()
        closing, tag = match[2], (match[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            end_block()
        if tag == "a":
            links = 0 if closing else 1
        if closing:
            inner: _Node | None = node
            while inner is not None and inner.tag != tag:
                inner = inner.above if tag in BLOCKS or inner.tag not in BLOCKS else None
            if inner is not None and inner.above is not None:
                node = inner.above
        elif tag in VOID:
            parts.append(" " if tag == "br" and not node.apart else "")
        elif tag not in ("html", "body") or node.above is None or node.tag == "head":
            if node.tag == "head" and tag not in HEAD:
                node = node.above or node
            inner = node
            while inner is not None and inner.above is not None:
                if tag in CLOSED_BY.get(inner.tag, ()):
                    node = inner.above
                    break
                inner = None if inner.tag in BLOCKS else inner.above
            node = _Node(tag, node, node.apart or _is_apart(tag, match[4], node), match[4])
    add(page[at:])
    end_block()
    return _without_named_parts(found)


def main_text(page: str) -> str:
    """The article of an HTML page: its blocks of text in order, one to a line, or an empty text."""
    blocks = _blocks(page)
    if not blocks:
        return ""
    containers: dict[int, _Node] = {}
    for node, text, linked in blocks:
        while node.above is not None and node.tag not in BLOCKS:
            node = node.above
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        inner, share = node if node.tag not in ("p", "li", "pre") and node.tag[:1] != "h" else node.above or node, 1.0
        while inner is not None:
            inner.length += len(text)
            inner.linked += linked
            if share > 0.2:
                inner.score += points * share
                containers[id(inner)] = inner
                share /= 2
            inner = inner.above

    def value(node: _Node) -> float:
        return node.score * (1 - node.linked / max(node.length, 1))

    best = max(containers.values(), key=value)
    # A long section may have more points than the article around it.
    around: _Node | None = best
    while around is not None and around.tag not in ("article", "main"):
        around = around.above
    best = around or best

    def kept(node: _Node, text: str, linked: int) -> bool:
        below = node
        while node is not None and node is not best:
            if node.above is best.above and node.above is not None:
                # A sibling with few links, be it text, a heading or a container.
                plain = below is node or node.tag in ("p", "h1", "h2", "h3", "header")
                return linked < 0.25 * len(text) if plain else node.linked < 0.25 * node.length
            below, node = node, node.above
        return node is best

    return "\n".join(text for node, text, linked in blocks if kept(node, text, linked))


def main_text_column(page: Column) -> Column:
    """``main_text`` of a column of pages; null pages have an empty text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return extract(page)


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of ``pages`` and its length in characters."""
    pages = corpus_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text_column(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
