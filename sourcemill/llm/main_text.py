"""Main text of web pages.

A page becomes a flat list of text blocks. A small decision tree sorts each block into article or boilerplate by its
word count and link density, those of its neighbours, and the kind of element around it. The tree is trained at run time
on the labelled blocks below.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# No part of a tag runs over the start of another one outside quotes, so that broken markup costs no more than sound markup.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<hidden>script|style|title|noscript|template|textarea|select|button|svg|iframe|object)(?=[\s/>])[^<>]*(?:/>|>.*?(?:</(?P=hidden)\s*>|\Z))"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<attributes>(?>\"[^\"]*\"|'[^']*'|[^<>\"'])*+)>"
    r"|<(?P<broken>/?[a-z][a-z0-9:-]*+)[^<>]*>"
    r"|<[!?/][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role|hidden|aria-hidden|style|href)(?![\w-])(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.IGNORECASE)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where the next of their kind begins. A paragraph ends at any block.
SIBLINGS = {name: group for group in ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}) for name in group}
ARTICLE = {"article", "main"}
WHOLE_TEXT = {"body", *ARTICLE}  # their names tell of the page around them, such as has-sidebar or comments-open
BOILERPLATE = {"nav", "footer", "aside", "dialog", "menu"}
# Parts of class, id and role names that mark readers' comments, other things that are not the article, and what only is not
# where much of it is links.
COMMENT_NAMES = set("comment comments commentlist disqus reply replies respond".split())
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar widget footer masthead topbar cookie cookies consent gdpr notice notices alert popup modal overlay "
    "share sharing social newsletter subscribe subscription signup login pagination pager toolbar complementary contentinfo dialog".split()
)
LINK_LIST_NAMES = set("side related recommended search tags".split())
LINK_LIST = 0.3  # the share of its words that are links
# Names that tell what a container has beside the text, not what it is.
STATE_NAME = re.compile(r"(?<!\S)(?:(?:has|with|without|no)[-_]\S+|\S+[-_](?:open|closed))(?!\S)")

NEITHER, INSIDE_ARTICLE, INSIDE_BOILERPLATE = 0, 1, 2

FEATURES = "words link_density words_before density_before words_after density_after inside".split()
# Labelled blocks: the features above, then 1 for article text. ``inside`` is 1 in an article element, 2 in boilerplate.
LABELLED_BLOCKS = """
6 1.0 0 0.0 4 1.0 2 0
4 1.0 6 1.0 5 1.0 2 0
12 0.0 4 1.0 9 0.0 2 0
60 0.0 3 1.0 40 0.0 2 0
35 0.1 8 0.0 12 0.5 2 0
9 0.0 80 0.0 3 0.0 2 0
2 0.0 45 0.0 0 0.0 2 0
25 0.0 30 0.0 28 0.0 2 0
110 0.0 20 0.0 15 0.0 2 0
14 0.0 18 0.0 25 0.0 2 0
40 0.0 60 0.0 75 0.0 2 0
8 0.0 1 1.0 12 0.0 2 0
12 0.0 43 0.0 0 0.0 2 0
1 1.0 1 1.0 1 1.0 2 0
7 0.0 30 0.0 5 0.0 2 0
9 0.0 12 0.0 80 0.0 1 1
1 0.0 60 0.0 3 0.0 1 1
2 0.0 1 0.0 0 0.0 1 1
85 0.0 9 0.0 40 0.0 1 1
40 0.2 85 0.0 22 0.0 1 1
5 0.0 3 1.0 6 0.0 1 1
4 0.5 50 0.0 60 0.0 1 1
220 0.05 10 0.0 8 0.0 1 1
12 0.0 8 0.0 31 0.0 1 1
7 0.0 6 0.0 7 0.0 1 1
3 0.0 25 0.0 106 0.0 1 1
15 0.0 23 0.0 4 0.0 1 1
25 0.0 3 0.0 2 0.0 1 1
30 0.0 5 1.0 4 1.0 1 1
10 0.0 5 1.0 4 1.0 1 1
4 0.0 9 0.0 12 0.0 1 1
6 0.0 3 0.0 2 0.0 1 1
50 0.0 0 0.0 0 0.0 1 1
20 0.0 30 0.0 9 0.9 1 1
8 0.3 15 0.0 16 0.0 1 1
2 0.0 0 0.0 1 0.0 1 1
3 1.0 70 0.0 65 0.0 1 1
7 1.0 90 0.0 5 1.0 1 1
5 1.0 7 1.0 6 1.0 1 1
6 1.0 5 1.0 30 0.0 1 1
3 0.0 0 0.0 5 1.0 0 0
5 1.0 3 0.0 4 1.0 0 0
4 1.0 5 1.0 5 1.0 0 0
3 1.0 4 1.0 55 0.0 0 0
8 0.9 6 1.0 70 0.0 0 0
2 0.0 4 1.0 5 1.0 0 0
6 0.0 5 1.0 4 0.5 0 0
9 0.6 50 0.0 4 1.0 0 0
18 0.7 12 0.8 20 0.6 0 0
30 0.8 22 0.7 9 1.0 0 0
70 0.0 3 1.0 45 0.0 0 1
45 0.1 70 0.0 60 0.0 0 1
28 0.0 9 0.0 35 0.1 0 1
25 0.0 4 1.0 3 1.0 0 1
120 0.2 5 0.0 5 0.0 0 1
6 0.0 70 0.0 45 0.0 0 1
4 0.0 35 0.0 50 0.0 0 1
8 0.0 40 0.1 38 0.0 0 1
9 0.0 2 1.0 60 0.0 0 1
12 0.0 40 0.0 18 0.0 0 1
20 0.0 23 0.0 0 0.0 0 1
22 0.0 0 0.0 21 0.0 0 1
40 0.0 45 0.0 0 0.0 0 1
20 0.0 25 0.0 2 0.0 0 1
5 0.0 45 0.0 3 1.0 0 0
4 0.0 30 0.0 0 0.0 0 0
7 0.0 6 0.0 5 0.0 0 0
""".split("\n")


@dataclass
class Node:
    """A split of the decision tree, or a leaf where ``feature`` is -1."""

    feature: int
    limit: float
    article: bool
    low: Node | None = None
    high: Node | None = None


def impurity(labels: np.ndarray) -> float:
    share = labels.mean() if len(labels) else 0.0
    return len(labels) * share * (1 - share)


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node:
    """A decision tree by Gini impurity."""
    leaf = Node(-1, 0.0, bool(labels.mean() >= 0.5))
    if depth == 0 or labels.min() == labels.max():
        return leaf
    choices = []
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] < limit
            choices.append((impurity(labels[low]) + impurity(labels[~low]), feature, limit))
    if not choices:
        return leaf
    _, feature, limit = min(choices)
    low = rows[:, feature] < limit
    return Node(feature, float(limit), leaf.article, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1))


def trained_tree() -> Node:
    table = np.array([[float(x) for x in line.split()] for line in LABELLED_BLOCKS if line])
    return grow(table[:, :-1], table[:, -1])


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    element: int = 0
    inside: int = NEITHER


# What an element's name and attributes say about it.
PLAIN, SURELY_BOILERPLATE, AROUND_OR_BOILERPLATE, LINKS_OR_TEXT = range(4)


def look_of(name: str, attributes: str) -> int:
    if name in BOILERPLATE:
        return SURELY_BOILERPLATE
    looks = {AROUND_OR_BOILERPLATE} if name == "form" else {PLAIN}
    for attribute in ATTRIBUTE.finditer(attributes):
        key, value = attribute[1].lower(), (attribute[2] or attribute[3] or attribute[4] or "").lower()
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and re.search(r"display\s*:\s*none", value):
            return SURELY_BOILERPLATE
        if name not in WHOLE_TEXT and key in ("class", "id", "role"):
            parts = set(re.split(r"[^a-z]+", STATE_NAME.sub("", value)))
            if parts & COMMENT_NAMES:
                return SURELY_BOILERPLATE
            looks |= {look for names, look in ((BOILERPLATE_NAMES, AROUND_OR_BOILERPLATE), (LINK_LIST_NAMES, LINKS_OR_TEXT)) if parts & names}
    return AROUND_OR_BOILERPLATE if AROUND_OR_BOILERPLATE in looks else max(looks)


@dataclass
class Element:
    """A block element, with the words of all blocks in it."""

    name: str
    parent: int
    look: int
    in_article: bool
    inside: int = NEITHER
    words: int = 0
    links: float = 0.0
    article_words: int = 0


def settle(elements: list[Element], blocks: list[Block]) -> None:
    """Tell for each block whether it lies inside the article or inside boilerplate.

    A form, or an element with a name like "sidebar", is no boilerplate if it holds more than half of the article: it is the
    frame around the whole page. Elements come after those around them.
    """
    for block in blocks:
        element = elements[block.element]
        element.words += block.words
        element.links += block.words * block.link_density
        element.article_words += block.words * element.in_article
    for element in reversed(elements[1:]):
        around = elements[element.parent]
        around.words += element.words
        around.links += element.links
        around.article_words += element.article_words
    whole = elements[0]
    for element in elements[1:]:
        outer = elements[element.parent].inside
        part = element.article_words / whole.article_words if whole.article_words else element.words / max(1, whole.words)
        boilerplate = (
            outer == INSIDE_BOILERPLATE
            or element.look == SURELY_BOILERPLATE
            or element.look == AROUND_OR_BOILERPLATE and part <= 0.5
            or element.look == LINKS_OR_TEXT and element.links >= LINK_LIST * element.words
            or element.name == "header" and outer == NEITHER and part <= 0.5
        )
        element.inside = INSIDE_BOILERPLATE if boilerplate else INSIDE_ARTICLE if element.in_article else outer
    for block in blocks:
        block.inside = elements[block.element].inside


def text_blocks(page: str) -> list[Block]:
    """The page's text, cut at every element that is not inline. Unclosed elements end with the one around them."""
    blocks: list[Block] = []
    pieces: list[str] = []
    linked: list[str] = []
    elements = [Element("", 0, PLAIN, False)]
    opened = [0]
    names: Counter[str] = Counter()
    in_link = False

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            words = text.count(" ") + 1
            links = len(html.unescape("".join(linked)).split())
            blocks.append(Block(text, words, min(1.0, links / words), opened[-1]))
        pieces.clear()
        linked.clear()

    def close_element() -> str:
        name = elements[opened.pop()].name
        names[name] -= 1
        return name

    def add(text: str) -> None:
        pieces.append(text)
        if in_link:
            linked.append(text)

    at = 0
    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            add(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or tag["broken"] or "").lower()
        end, name = bool(tag["end"]) or name.startswith("/"), name.lstrip("/")
        if name == "a":
            in_link = not end and any(x[1].lower() == "href" for x in ATTRIBUTE.finditer(tag["attributes"] or ""))
            linked.append(" ")
        if not name or name in INLINE:
            continue
        close_block()
        in_link = False  # a link that is never closed ends with its block
        if name in VOID:
            continue
        if end:
            while names[name] and close_element() != name:
                pass
            continue
        if elements[opened[-1]].name in {"p", *SIBLINGS.get(name, ())}:
            close_element()
        around = elements[opened[-1]]
        elements.append(Element(name, opened[-1], look_of(name, tag["attributes"] or ""), around.in_article or name in ARTICLE))
        opened.append(len(elements) - 1)
        names[name] += 1
    add(page[at:])
    close_block()
    settle(elements, blocks)
    return blocks


def article_text(page: str | None, tree: Node) -> str:
    """The blocks that the tree takes for article text, in page order, joined by spaces."""
    blocks = text_blocks(page or "")
    edge = Block("", 0, 0.0)
    kept = []
    for before, block, after in zip([edge, *blocks], blocks, [*blocks[1:], edge]):
        row = (block.words, block.link_density, before.words, before.link_density, after.words, after.link_density, block.inside)
        node = tree
        while node.feature >= 0:
            node = node.low if row[node.feature] < node.limit else node.high
        if node.article:
            kept.append(block.text)
    return " ".join(kept)


def main_text(page: Column) -> Column:
    """The article text of each whole page: empty where there is none, and for NULL and empty pages."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tree = trained_tree()
        for batch in batches:
            yield pd.Series([article_text(x, tree) for x in batch], dtype=object)

    return extracted(page)
