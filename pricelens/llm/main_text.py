"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is read as a row of text blocks. A linear classifier gives each block a
cost for being left out or kept; neighbours, and more so those under one
element, pay for being treated differently. The cheapest labelling is a minimum
cut of that graph, found by max-flow.

Within an article only such marks of boilerplate speak against a block. On a
page without one, a block is judged by all the text of the element that it
stands in, so a short line or a link between paragraphs stays with them.

Forms and elements with telling names mark boilerplate, but not when they hold
the article itself or, on a page without one, nearly all of the text.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass
from html import unescape
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricelens.llm.columns import with_computed

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s<>/]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+>|[^<>]*+>)"""
    r"|<[!?][^<>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[a-z]+")

#: Elements that run within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
ARTICLE = frozenset(["article", "main"])
#: Elements whose names say nothing about the text in them.
WHOLE = frozenset(["html", "body", "main"])
BOILERPLATE = frozenset("nav header footer aside dialog menu button head".split())
#: Words in class, id or role that mark what surrounds an article.
MARKS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo promoted related"
    " replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)

# Weights of the classifier; positive values speak for the main text.
BASE, IN_ARTICLE, PER_WORD, MOST_WORDS, HEADING, LINKED, IN_BOILERPLATE = -60, 200, 5, 40, 40, -250, -900
NEXT_TO, SAME_PARENT = 20, 40


@dataclass
class Block:
    """Text between two block-level tags, and what surrounds it."""

    text: str
    parent: int
    in_article: bool
    in_boilerplate: bool
    heading: bool
    linked: int
    #: Number of the innermost form or marked element around the block; 0 if there is none.
    marked: int = 0

    @property
    def words(self) -> int:
        return self.text.count(" ") + 1


def _worth(words: int, size: int, linked: int, base: int = BASE) -> int:
    """How much text of so many words and characters, some of them in links, looks like main text."""
    return base + PER_WORD * min(words, MOST_WORDS) + LINKED * min(linked, size) // max(1, size)


def block_scores(blocks: list[Block]) -> list[int]:
    """How much each block looks like main text."""
    has_article = any(b.in_article and not b.in_boilerplate for b in blocks)
    totals: dict[int, list[int]] = {}
    for i, block in enumerate(blocks):
        total = totals.setdefault(i if has_article else block.parent, [0, 0, 0])
        if not block.in_boilerplate:
            for k, more in enumerate((block.words, len(block.text), block.linked)):
                total[k] += more
    # On a page of a few words, half of its largest part is enough.
    most = max((words for words, size, linked in totals.values() if 2 * linked < size), default=0)
    base = BASE if has_article else max(BASE, -PER_WORD * most // 2)

    def score(i: int, block: Block) -> int:
        if block.in_boilerplate:
            return IN_BOILERPLATE
        if block.in_article:
            return IN_ARTICLE
        return HEADING * block.heading + _worth(*totals[i if has_article else block.parent], base)

    return [score(i, block) for i, block in enumerate(blocks)]


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space joined."""
    blocks: list[Block] = []
    # Open elements: name, number, whether in an article, whether in boilerplate, the innermost marked element.
    stack: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]
    opened: Counter[str] = Counter()
    outside: dict[int, int] = {}  # for each marked element, the next one around it
    around: dict[str, int] = {}  # the marked element around the first element of each kind that holds an article
    parts: list[str] = []
    linked, link_depth, number, at = 0, 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            name, parent, article, boilerplate, marked = stack[-1]
            heading = len(name) == 2 and name[0] == "h" and name[1].isdigit()
            outer = stack[-2][1] if (name in SELF_CLOSING or heading) and len(stack) > 1 else parent
            blocks.append(Block(text, outer, article, boilerplate, heading, linked, marked))
        linked = 0

    for token in _TOKEN.finditer(html):
        before = html[at : token.start()]
        at = token.end()
        if before:
            parts.append(before)
            linked += len(before) * (link_depth > 0)
        if not token[3]:
            continue
        name, closing = token[3].lower(), bool(token[2])
        if name == "br":
            parts.append(" ")
        elif name in INLINE:
            if name == "a":
                link_depth = 0 if closing else 1
        else:
            close_block()
            link_depth = 0
            if closing:
                while opened[name]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == name:
                        break
            elif name not in VOID:
                if stack[-1][0] == name and name in SELF_CLOSING or stack[-1][0] == "p":
                    opened[stack.pop()[0]] -= 1
                number += 1
                marks = {w for m in _NAMES.findall(token[4]) for w in _PARTS.findall("".join(m).lower())}
                _, _, article, boilerplate, marked = stack[-1]
                # An article within another one is a comment on it, so its names count.
                plain = name in WHOLE or name == "article" and not opened["article"]
                if name == "form" or not plain and not MARKS.isdisjoint(marks):
                    outside[number] = marked
                    marked = number
                boilerplate = boilerplate or (name in BOILERPLATE and not (name == "header" and article))
                if name in ARTICLE and not boilerplate:
                    around.setdefault(name, marked)
                stack.append((name, number, article or name in ARTICLE, boilerplate, marked))
                opened[name] += 1
    parts.append(html[at:])
    close_block()
    wrappers = {0}
    for inner in around.values():
        while inner not in wrappers:
            wrappers.add(inner)
            inner = outside[inner]
    if not around:
        wrappers |= _page_wrappers(blocks, outside)
    hidden = {0: False}
    for mark, outer in outside.items():  # outer elements come first
        hidden[mark] = hidden[outer] or mark not in wrappers
    for block in blocks:
        block.in_boilerplate = block.in_boilerplate or hidden[block.marked]
    return blocks


def _page_wrappers(blocks: list[Block], outside: dict[int, int]) -> set[int]:
    """Marked elements around most of the text of a page, if nothing outside of marked elements looks like main text."""
    free = [b for b in blocks if not b.in_boilerplate]
    if any(HEADING * b.heading + _worth(b.words, len(b.text), b.linked) > 0 for b in free if not b.marked):
        return set()
    sizes: Counter[int] = Counter()
    for block in free:
        sizes[block.marked] += len(block.text)
    for mark in reversed(outside):
        if outside[mark]:
            sizes[outside[mark]] += sizes[mark]
    whole = sum(len(b.text) for b in free)
    return {n for n in outside if 2 * sizes[n] > whole}


def minimum_cut(scores: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Labels with the least cost: a node pays its score's size if its label is against it, an edge if its ends differ.

    Flow goes from nodes with positive scores to those with negative ones, in
    each pass along all the shortest ways that have room left.
    """
    room: list[dict[int, int]] = [{} for _ in scores]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0) + weight
        room[b][a] = room[b].get(a, 0) + weight
    others = [list(r) for r in room]
    supply = [max(s, 0) for s in scores]
    demand = [max(-s, 0) for s in scores]
    while True:
        starts = [i for i, s in enumerate(supply) if s > 0]
        level = dict.fromkeys(starts, 0)
        queue, open_end = deque(starts), False
        while queue:
            node = queue.popleft()
            open_end = open_end or demand[node] > 0
            for other, free in room[node].items():
                if free > 0 and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if not open_end:
            return [i in level for i in range(len(scores))]
        tried = [0] * len(scores)
        for start in starts:
            path = [start]
            while path and supply[start]:
                node = path[-1]
                if demand[node]:
                    steps = list(pairwise(path))
                    flow = min(supply[start], demand[node], *(room[a][b] for a, b in steps))
                    supply[start] -= flow
                    demand[node] -= flow
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] += flow
                    full = next((i for i, (a, b) in enumerate(steps) if not room[a][b]), None)
                    if full is not None:
                        del path[full + 1 :]
                elif tried[node] == len(others[node]):
                    path.pop()
                    if path:
                        tried[path[-1]] += 1
                else:
                    other = others[node][tried[node]]
                    if room[node][other] and level.get(other) == level[node] + 1:
                        path.append(other)
                    else:
                        tried[node] += 1


def main_text(html: str) -> str:
    """The blocks of the main text, one on each line."""
    blocks = read_blocks(html)
    edges = [(i, i + 1, SAME_PARENT if a.parent == b.parent else NEXT_TO) for i, (a, b) in enumerate(pairwise(blocks))]
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if last.get(block.parent, i - 1) < i - 1:
            edges.append((last[block.parent], i, NEXT_TO))
        last[block.parent] = i
    kept = minimum_cut(block_scores(blocks), edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def with_main_text(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replaces the column of pages by their main text; null and empty pages give an empty text."""
    return with_computed(
        df, html, text, T.StringType(), lambda pages: pa.array([main_text(p or "") for p in pages.to_pylist()], pa.string())
    )
