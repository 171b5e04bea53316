"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is a sequence of text blocks. A small linear classifier scores each block from its tags,
class names, links and wording; a positive score is the cost of calling it boilerplate, a
negative one that of calling it content. Blocks that follow each other and blocks of the same
DOM parent pay for getting different labels. The cheapest labelling is a minimum cut between
content and boilerplate, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from skyledger.llm.text import read_table

NEXT, SIBLING = 0.6, 0.8  # cost of a label change between neighbours, and within a parent

#: Classifier weights of an element for all text inside it.
TAGS = {"article": 4.0, "main": 2.0, "p": 0.5, "h1": 0.5, "h2": 0.3, "blockquote": 0.5, "pre": 0.5,
        "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "menu": -9.0, "dialog": -9.0,
        "button": -9.0, "select": -9.0, "label": -4.0, "header": -5.0}
#: Weights of words in an element's class, id and role.
CONTENT_WORDS = "article body content entry main post story text".split()
BOILERPLATE_WORDS = (
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer footer header login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo promotion related reply respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget").split()
WORDS = {**dict.fromkeys(CONTENT_WORDS, 1.5), **dict.fromkeys(BOILERPLATE_WORDS, -9.0)}
HIDDEN = -12.0

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu "
    "nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split())
#: Elements without content. A head counts as one: what it may hold has no text outside of
#: skipped elements, and any other element or text ends it, with or without an end tag.
VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
#: Elements that end when another of their group begins.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:(script|style|textarea|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|(noscript|template|svg)\b[^>]*>)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
#: Where elements end that are skipped only up to their end. A drawing also ends before an element
#: that can't stand in it; without an end tag, the others are passed over and the page goes on.
_ENDS = {
    "noscript": re.compile(r".*?</noscript\s*>", re.S | re.I),
    "template": re.compile(r".*?</template\s*>", re.S | re.I),
    "svg": re.compile(
        r"(?:[^<]++|<(foreignobject|desc|title)\b.*?</\1\s*>|<(?!/svg\b|/?(?:"
        + "|".join(sorted(BLOCKS | VOID)) + r"|b|code|em|i|span|strong)[\s/>]))*+(?:</svg\s*>)?",
        re.S | re.I)}
_HINTS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*.?true", re.I)
_PARTS = re.compile(r"[a-z]+")


def _weight(tag: str, attributes: str) -> float:
    weight = TAGS.get(tag, 0.0)
    if attributes:
        for found in _HINTS.findall(attributes):
            for word in _PARTS.findall("".join(found).lower()):
                weight += WORDS.get(word, 0.0)
        if _HIDDEN.search(attributes):
            weight += HIDDEN
    return weight


def text_blocks(page: str) -> list[tuple[str, float, int]]:
    """Each block's text, its score and the number of its parent element, in page order."""
    blocks: list[tuple[str, float, int]] = []
    stack = [("", 0.0, 0)]  # name, summed weight, number
    pieces: list[str] = []
    linked, in_link, elements, owner = 0, 0, 0, (0.0, 0)

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            words = text.count(" ") + 1
            score = (owner[0] - 1.0 - 3.0 * min(1.0, linked / len(text)) + min(2.0, words / 12)
                     + (0.5 if text[-1] in ".!?\"'" else 0.0) - (1.5 if text[0] == "©" else 0.0))
            blocks.append((text, score, owner[1]))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal owner, linked
        if text:
            if not pieces or not owner[1]:
                # A block belongs to the parent of the element that holds its text alone.
                owner = (stack[-1][1], stack[-2][2] if len(stack) > 1 else 0)
            pieces.append(text)
            linked += len(text) if in_link else 0

    at, endless = 0, set()
    while mark := _MARKUP.search(page, at):
        add(page[at:mark.start()])
        at = mark.end()
        tag = (mark[4] or "").lower()
        if not tag:
            skipped = (mark[2] or "").lower()
            if skipped and skipped not in endless and not (skipped == "svg" and mark[0][-2] == "/"):
                if end := _ENDS[skipped].match(page, at):
                    at = end.end()
                else:
                    endless.add(skipped)
            continue
        if tag == "br":
            pieces.append(" ")
        if tag in BLOCKS:
            close()
        if mark[3]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    in_link -= sum(name == "a" for name, _, _ in stack[depth:])
                    del stack[depth:]
                    break
        elif tag not in VOID and not mark[5].endswith("/"):
            if tag in BLOCKS:
                # Inline elements left open end with the block that held them.
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth][0] in BLOCKS:
                        if tag in ENDED_BY.get(stack[depth][0], ()):
                            in_link -= sum(name == "a" for name, _, _ in stack[depth:])
                            del stack[depth:]
                        break
            elements += 1
            stack.append((tag, stack[-1][1] + _weight(tag, mark[5]), elements))
            in_link += tag == "a"
    add(page[at:])
    close()
    return blocks


def cheapest_labels(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the content side. Positive scores are what it
    costs to give a node up, negative ones to keep it; edges cost when their ends differ."""
    n, (source, sink) = len(scores), (len(scores), len(scores) + 1)
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def link(a: int, b: int, there: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i, s in enumerate(scores):
        link(*((source, i) if s > 0 else (i, sink)), abs(s), 0.0)
    for a, b, cost in edges:
        link(a, b, cost, cost)
    while True:  # shortest augmenting paths, all of one length at a time
        level = [-1] * (n + 2)
        level[source], queue = 0, deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried, path, a = [0] * (n + 2), [], source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, a = [], source
            while tried[a] < len(out[a]):
                e = out[a][tried[a]]
                if room[e] > 1e-9 and level[to[e]] == level[a] + 1:
                    path.append(e)
                    a = to[e]
                    break
                tried[a] += 1
            else:
                if a == source:
                    break
                a = to[path.pop() ^ 1]
                tried[a] += 1


def main_text(page: str | None) -> str:
    """The content blocks of a page, one per line; empty for a page without any.

    Character references are decoded and white space inside a block becomes one space.
    Unclosed elements end where a browser would end them.
    """
    blocks = text_blocks(page or "")
    edges = [(i, i + 1, NEXT) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, (_, _, parent) in enumerate(blocks):
        if parent in last:
            edges.append((last[parent], i, SIBLING))
        last[parent] = i
    keep = cheapest_labels([score for _, score, _ in blocks], edges)
    return "\n".join(text for (text, _, _), kept in zip(blocks, keep) if kept)


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of the column ``html`` in ``text``; an input column of that
    name gives way."""
    return pages.drop("text").withColumn("text", _main_text(F.coalesce("html", F.lit(""))))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its main text and the number of characters in it."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
