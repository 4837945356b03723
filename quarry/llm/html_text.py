"""Main text of web pages by composite text density.

A page is parsed into a tree.  Every node gets a density: characters per tag, lowered for link text and
link tags.  The subtree whose children have the largest sum of densities holds the article; further
subtrees count as content if they are at least as dense as the sparsest node between that one and the
body, or if their children's sum reaches the density of a usual paragraph.  Parts that are marked as
something else (menus, adverts, forms, comments) are left out first.  Bare text beside blocks or line
breaks counts as a block of its own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset("address article aside blockquote body br center dd details dialog div dl dt fieldset"
                    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre"
                    " section summary table tbody td tfoot th thead tr ul".split())
# Elements that never hold the article's text.
_DROPPED = frozenset("script style template noscript head title nav footer aside button select"
                     " textarea iframe object svg canvas dialog menu".split())
# A new element of the first kind ends an open one of the second.
_ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th",
         "option": "option"}
# Words in class and id names of parts that are not the article.  A name counts if it has one of them and
# otherwise only words of the second kind: "site-footer" does, "has-sidebar" and "comments-open" do not.
_ASIDE = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|cookies?|consent|"
    r"notice|newsletter|subscri\w+|popup|modal|share|social|related|comments?|replies|respond|disqus|login|"
    r"signup|widget")
_NEUTRAL = frozenset("area bar bottom box button buttons container form google header icons inner item items left"
                     " links list main page post posts primary right secondary section site slot text the"
                     " thread title to top unit us wrap wrapper".split())
# Parts of these kinds may well be longer than the article.
_REPLIES = frozenset("comment comments replies respond disqus".split())
_LETTERS = re.compile(r"[^\W\d_]+")


class _Node:
    __slots__ = ("tag", "parent", "parts", "dropped", "marked", "chars", "tags", "link_chars", "link_tags",
                 "in_link", "block", "density", "total")

    def __init__(self, tag: str, parent: _Node | None, dropped: bool = False, marked: str = ""):
        self.tag, self.parent, self.dropped, self.marked = tag, parent, dropped, marked
        self.parts: list[str | _Node] = []


class _Tree(HTMLParser):
    """Builds the tree; end tags that authors may leave out are put in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("html", None)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if tag in _BLOCKS and tag != "br":
            self._close("p", stop=("button", "table"))
        if tag in _ENDS:
            for open_tag in _ENDS[tag].split():
                self._close(open_tag, stop=("ul", "ol", "dl", "table", "select"))
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        header = tag == "header" and not self._inside(("article", "main"))
        marked = tag if tag == "form" else "" if tag in ("article", "main") else _aside_word(names)
        node = _Node(tag, self.at, tag in _DROPPED or header, marked)
        self.at.parts.append(node)
        if tag not in _VOID:
            self.at = node

    def handle_endtag(self, tag: str) -> None:
        if tag not in _VOID:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)

    def _close(self, tag: str, stop: tuple = ()) -> None:
        node = self.at
        while node.parent and node.tag != tag and node.tag not in stop:
            node = node.parent
        if node.parent and node.tag == tag:
            self.at = node.parent

    def _inside(self, tags: tuple) -> bool:
        node = self.at
        while node.parent and node.tag not in tags:
            node = node.parent
        return node.tag in tags


def _aside_word(names: str) -> str:
    """The word by which one of the class and id names says that a part is not the article."""
    for name in names.split():
        words = [w for w in _LETTERS.findall(name) if w not in _NEUTRAL]
        if words and all(_ASIDE.fullmatch(w) for w in words):
            return words[0]
    return ""


def main_text(html: str | None) -> str:
    """The article's text: blocks in page order joined by one space, white space reduced to spaces."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _drop_marked(_kept_nodes(tree.root))
    _wrap_runs(_kept_nodes(tree.root))
    nodes = _kept_nodes(tree.root)
    _measure(nodes)
    return " ".join(_text(tree.root, _content(nodes)).split())


def _kept_nodes(root: _Node) -> list[_Node]:
    """All nodes outside dropped parts, parents before children."""
    nodes, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        nodes.append(node)
        waiting += [p for p in reversed(node.parts) if isinstance(p, _Node) and not p.dropped]
    return nodes


def _drop_marked(nodes: list[_Node]) -> None:
    """Drop the parts marked as something else, but none that the article lies in.

    These are the parts around the main element, the longest article element and the headline, and those
    with most of the text of that article element (else of the main element or page), unless they are replies.
    """
    if not any(n.marked for n in nodes):
        return
    _measure(nodes)
    plain = {n: n.chars - n.link_chars for n in nodes}
    main = next((n for n in nodes if n.tag == "main" and plain[n]), None)
    article = max((n for n in nodes if n.tag == "article" and plain[n]), key=plain.get, default=None)
    around = set()
    for node in (main, article, _headline(nodes)):
        while node and node not in around:
            around.add(node)
            node = node.parent
    whole = article or main or nodes[0]
    around.update(n for n in _kept_nodes(whole) if 2 * plain[n] > plain[whole] and n.marked not in _REPLIES)
    for node in nodes:
        node.dropped = bool(node.marked) and node not in around


def _wrap_runs(nodes: list[_Node]) -> None:
    """Put each run of text and inline elements that stands beside blocks into a nameless block."""
    for node in reversed(nodes):
        kids = [p for p in node.parts if isinstance(p, _Node)]
        node.block = node.tag in _BLOCKS or any(k.block for k in kids if not k.dropped)
        if not any(_is_block(k) for k in kids):
            continue
        parts: list[str | _Node] = []
        for is_block, run in groupby(node.parts, lambda p: isinstance(p, _Node) and _is_block(p)):
            run = list(run)
            if not is_block and any(isinstance(p, _Node) or p.strip() for p in run):
                block = _Node("", node)
                block.parts, block.block = run, True
                for part in run:
                    if isinstance(part, _Node):
                        part.parent = block
                run = [block]
            parts += run
        node.parts = parts


def _is_block(node: _Node) -> bool:
    return node.tag in _BLOCKS if node.dropped else node.block


def _measure(nodes: list[_Node]) -> None:
    """Set each node's density and the sum of its children's densities."""
    for node in nodes:
        node.in_link = node.tag == "a" or bool(node.parent and node.parent.in_link)
    for node in reversed(nodes):
        kids = [p for p in node.parts if isinstance(p, _Node) and not p.dropped]
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        node.chars = own + sum(k.chars for k in kids)
        node.tags = sum(k.tags + (k.tag not in ("", "br")) for k in kids)
        node.link_chars = node.chars if node.in_link else sum(k.link_chars for k in kids)
        node.link_tags = (node.tag == "a") + sum(k.link_tags for k in kids)
    page_chars, page_links = max(1, nodes[0].chars), nodes[0].link_chars
    for node in reversed(nodes):
        chars, tags, links = node.chars, max(1, node.tags), max(1, node.link_chars)
        plain = max(1, chars - node.link_chars)
        # Without links the base is e, so that pages and parts without any are compared as well.
        base = math.log(chars / plain * node.link_chars + page_links / page_chars * chars + math.e ** math.e)
        ratio = max(1.0, chars / links * tags / max(1, node.link_tags))
        node.density = chars / tags * math.log(ratio) / math.log(base)
        node.total = sum(p.density for p in node.parts if isinstance(p, _Node) and not p.dropped)


def _content(nodes: list[_Node]) -> set[_Node]:
    """The roots of the subtrees that hold the article."""
    best = max(nodes, key=lambda n: n.total)
    if not best.total:
        return {nodes[0]}  # text without tags
    dense = [p.density for p in best.parts if isinstance(p, _Node) and not p.dropped and p.density]
    usual, node = sum(dense) / len(dense), best
    while node and node.tag != "article":
        node = node.parent
    best = node or best  # an article element is whole, with its headline and short parts
    threshold, above, node = best.density, set(), best.parent
    while node:
        threshold = min(threshold, node.density)
        above.add(node)
        node = node.parent
    chosen = {best}
    for node in nodes:
        if node.parent in above and node not in above and node.block:
            if node.density >= threshold or node.total >= usual:
                chosen.add(node)
    headline = _headline(nodes)
    return chosen | {headline} if headline else chosen


def _headline(nodes: list[_Node]) -> _Node | None:
    """The first h1 element with text outside links; a site's name is mostly a link."""
    return next((n for n in nodes if n.tag == "h1" and n.chars > n.link_chars), None)


def _text(root: _Node, chosen: set[_Node]) -> str:
    """Text of the chosen subtrees without their dropped parts; blocks are set apart by a space."""
    out: list[str] = []
    waiting: list = [(root, root in chosen)]
    while waiting:
        part, inside = waiting.pop()
        if isinstance(part, str):
            if inside:
                out.append(part)
        elif not part.dropped:
            inside = inside or part in chosen
            block = part.tag in _BLOCKS
            waiting += [(" ", inside)] * block + [(p, inside) for p in reversed(part.parts)]
            waiting += [(" ", inside)] * block
    return "".join(out)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages (page_id, url, html)``.

    A null or empty page, and one without an article, gives an empty text.  Unclosed and stray tags are
    repaired as browsers do for paragraphs, list items and table cells.  Repeated rows and null ids are
    kept.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h) for h in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return (pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                         F.col("html").cast("string"))
            .mapInPandas(extract, "page_id bigint, url string, text string, n_chars bigint"))
