"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into blocks of text at block-level tags. Each block is described
by its own and its neighbours' word counts and link densities and by the region
it stands in (page furniture such as menus, an article, or neither). A decision
tree, trained on the labelled blocks below, tells article text from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wonledger.functions.udfs import ship_package_with_udfs
from wonledger.sources.tables import read_table

#: Elements whose content is never text of the page: those that hold plain
#: characters up to their end tag, and those that hold elements.
RAW = frozenset("script style title textarea iframe".split())
HIDDEN = frozenset("template noscript svg select datalist button object option".split())
#: Elements that start and end a text block.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td
tfoot th thead tr ul""".split())
#: Elements that hold page furniture, and words in class or id that say the same.
FURNITURE = frozenset("nav footer aside form menu dialog search header".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"comments?|disqus|respon[ds]e?s?|replies|sidebar|widget|menu|nav\w*|breadcrumbs?|footer|header|masthead|"
    r"related|recommended|share|sharing|social|login|signup)(?:$|[\s_-])", re.I)
#: Words in class or id that tell what a page has, not what the element is.
_LAYOUT = re.compile(r"(?<![\w-])(?:has|with|without|no|hide|show)[_-][\w-]+", re.I)
#: Names of the part of an article that holds its headline.
_HEADLINE = re.compile(r"(?<![\w-])(?:entry|post|article|story)[_-]+header(?![\w-])", re.I)
_HEADER = re.compile(r"(?<![a-z])(?:header|masthead)(?![a-z])", re.I)
#: Names of furniture whose articles are not the page's own.
FOREIGN_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|comments?|disqus|respon[ds]e?s?|replies|related|recommended)(?:$|[\s_-])", re.I)
_CONTENT = frozenset(["article", "main"])
_ELEMENTS = BLOCKS - frozenset("p li dt dd tr td th hr tbody thead tfoot".split())
_VOID = frozenset(["hr"])

_TOKEN_PARTS = r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)({})>|<[!?/][^>]*>|(?P<text>[^<]+|<)"
_TOKEN = re.compile(_TOKEN_PARTS.format(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|(?P<unpaired>[^>]*)"), re.S)
#: Tags without regard to quotes, for pages where more than so many quotes never end.
_PLAIN_TOKEN, MAX_UNPAIRED = re.compile(_TOKEN_PARTS.format("[^>]*"), re.S), 50
_REST = re.compile(r"()()()(?P<text>.+)", re.S)
_RAW_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in RAW}
_NEXT = {name: re.compile(rf"<(/?){name}(?![\w-])", re.I) for name in HIDDEN}
#: Hidden elements that may stand in one of their own kind.
_NESTED = frozenset(["template", "svg", "object"])
_SELF_CLOSED = re.compile(r"(?:^|[\s\"']|(?:^|\s)[^\s=\"']+)/\Z")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Regions: page furniture, no sign either way, article.
FURNISHED, PLAIN, ARTICLE = -1, 0, 1


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    region: int


def _self_closed(attributes: str) -> bool:
    """Whether a tag ends itself; a slash may also end an unquoted value."""
    return attributes.endswith("/") and _SELF_CLOSED.search(attributes) is not None


def _tokens(page: str) -> Iterator[re.Match]:
    """Tags and texts of a page, without the content of raw elements. Takes time
    in proportion to the page's length, also where tags or quotes never end."""
    at, last, unpaired = 0, page.rfind(">") + 1, 0
    while at < last:
        pattern = _TOKEN if unpaired < MAX_UNPAIRED else _PLAIN_TOKEN
        for match in pattern.finditer(page, at, last):
            at = match.end()
            name = (match[2] or "").lower()
            if name not in RAW:
                yield match
            elif not match[1] and not _self_closed(match[3]):
                end = _RAW_END[name].search(page, at)
                if end is None:
                    return
                at = end.end()
                break
            if pattern is _TOKEN and match["unpaired"] is not None:
                unpaired += 1
                if unpaired == MAX_UNPAIRED:
                    break
        else:
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                return
    if at < len(page):
        yield _REST.match(page, at)


def _shown(page: str) -> Iterator[re.Match]:
    """Tags and texts outside hidden elements.

    A hidden element also ends with the element around it. One that has no end
    tag, and any drawing, ends at the next block of text.
    """
    around: Counter[str] = Counter()
    inside: Counter[str] = Counter()
    hidden, ends_at_block = "", False
    for match in _tokens(page):
        name = (match[2] or "").lower()
        if hidden:
            if not name:
                continue
            leaves = ends_at_block and name in BLOCKS and not inside["foreignobject"]
            if match[1] and inside[name]:
                inside[name] -= 1
                hidden = hidden if inside[hidden] else ""
                continue
            if not leaves and not (match[1] and around[name]):
                if not match[1] and not _self_closed(match[3]) and (name != hidden or name in _NESTED):
                    inside[name] += 1
                continue
            hidden = ""
        if name in HIDDEN:
            if not match[1] and not _self_closed(match[3]):
                following = _NEXT[name].search(page, match.end())
                ends_at_block = name == "svg" or following is None or not (following[1] or name in _NESTED)
                hidden, inside = name, Counter([name])
            continue
        if match[1]:
            around[name] = max(0, around[name] - 1)
        elif name:
            around[name] += 1
        yield match


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order; white space is collapsed."""
    out: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    # Name, region, and whether an article inside is the page's own.
    open_elements: list[tuple[str, int, bool]] = []
    opened: Counter[str] = Counter()
    in_link = False

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = len(text.split())
            links = len(" ".join(html.unescape("".join(linked)).split()).split())
            out.append(Block(text, words, min(1.0, links / words), open_elements[-1][1] if open_elements else PLAIN))
        parts.clear()
        linked.clear()

    for match in _shown(page or ""):
        text, name = match["text"], match[2]
        if text is not None:
            parts.append(text)
            if in_link:
                linked.append(text)
        elif name:
            name = name.lower()
            if name == "a":
                in_link = not match[1]
                linked.append(" ")
            elif name == "br":
                parts.append(" ")
            elif name in BLOCKS:
                close_block()
                if name not in _ELEMENTS or name in _VOID:
                    continue
                if match[1]:
                    closed = "" if opened[name] else name
                    while closed != name:
                        closed = open_elements.pop()[0]
                        opened[closed] -= 1
                elif not match[3].endswith("/"):
                    _, region, own = open_elements[-1] if open_elements else ("", PLAIN, True)
                    labels = _LAYOUT.sub(" ", " ".join("".join(m) for m in _NAMED.findall(match[3])))
                    labels = (_HEADER if region == ARTICLE else _HEADLINE).sub(" ", labels)
                    page_wide = name == "form" and all(n in ("html", "body") for n, _, _ in open_elements)
                    if name in _CONTENT and own:
                        region = ARTICLE
                    elif name in FURNITURE and not page_wide and not (name == "header" and (region == ARTICLE or _HEADLINE.search(match[3]))):
                        region, own = FURNISHED, own and name == "form"
                    elif name not in ("body", "html") and FURNITURE_NAMES.search(labels):
                        region, own = FURNISHED, own and not FOREIGN_NAMES.search(labels)
                    open_elements.append((name, region, own))
                    opened[name] += 1
    close_block()
    return out


#: Labelled blocks: words, link density, words and link density of the block
#: before and of the one after, region, and whether it is article text.
LABELLED = """
1 1.00 0 0.00 1 1.00 -1 0
2 1.00 1 1.00 1 1.00 -1 0
12 0.00 3 1.00 9 0.00 -1 0
40 0.00 1 1.00 9 0.00 -1 0
9 0.00 60 0.00 0 0.00 -1 0
25 0.10 80 0.00 30 0.05 -1 0
70 0.00 80 0.00 15 0.00 -1 0
5 0.00 2 1.00 70 0.00 -1 0
2 1.00 2 1.00 55 0.00 -1 0
14 0.00 50 0.00 60 0.00 -1 0
35 0.05 90 0.00 45 0.00 -1 0
120 0.00 60 0.00 80 0.00 -1 0
95 0.02 110 0.00 12 0.00 -1 0
18 0.20 4 0.00 100 0.00 -1 0
80 0.00 6 1.00 40 0.00 -1 0
8 0.00 12 0.00 60 0.00 1 1
9 0.00 6 0.00 4 0.00 1 1
2 0.00 3 0.00 5 0.00 1 1
28 0.00 5 0.00 7 0.00 1 1
14 0.10 3 0.00 2 1.00 1 1
5 0.00 2 1.00 3 0.00 1 1
1 0.00 45 0.00 60 0.00 1 1
60 0.02 8 0.00 45 0.00 1 1
4 0.00 30 0.00 9 0.00 1 1
90 0.10 60 0.00 3 0.00 1 1
6 1.00 60 0.00 50 0.00 1 1
3 0.50 70 0.00 12 0.00 1 1
4 1.00 15 0.00 2 0.00 1 1
2 1.00 0 0.00 9 0.00 1 1
7 0.90 3 1.00 4 1.00 1 1
55 0.00 10 0.00 70 0.00 0 1
75 0.05 55 0.00 8 0.00 0 1
30 0.00 40 0.00 45 0.00 0 1
22 0.00 6 0.00 60 0.00 0 1
7 0.00 50 0.00 60 0.00 0 1
6 0.00 2 1.00 50 0.00 0 1
5 0.00 45 0.00 35 0.00 0 1
48 0.00 4 0.00 6 0.00 0 1
38 0.00 2 1.00 3 1.00 0 1
15 0.00 15 0.00 15 0.00 0 1
14 0.00 3 0.00 16 0.00 0 1
12 0.00 2 1.00 18 0.00 0 1
16 0.00 14 0.00 3 1.00 0 1
13 0.05 17 0.00 0 0.00 0 1
17 0.00 0 0.00 0 0.00 0 1
2 0.00 0 0.00 15 0.00 0 1
4 0.00 2 1.00 14 0.00 0 1
6 0.00 16 0.00 15 0.00 0 1
2 1.00 2 1.00 60 0.00 0 0
3 1.00 40 0.00 50 0.00 0 0
2 1.00 3 1.00 2 1.00 0 0
4 0.80 2 1.00 5 1.00 0 0
8 0.90 55 0.00 6 1.00 0 0
3 0.00 2 1.00 2 1.00 0 0
5 0.00 4 1.00 3 0.00 0 0
4 0.00 3 0.00 3 1.00 0 0
20 0.70 8 1.00 9 1.00 0 0
6 0.00 5 0.50 0 0.00 0 0
"""


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5):
    """A decision tree by Gini impurity: a leaf is 0 or 1, a node (feature,
    border, below or equal, above)."""
    share = labels.mean()
    if depth == 0 or share in (0.0, 1.0):
        return int(share >= 0.5)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for border in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= border
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, border, low
    if best is None:
        return int(share >= 0.5)
    _, feature, border, low = best
    return feature, border, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


_TABLE = np.array([[float(x) for x in line.split()] for line in LABELLED.split("\n") if line])
TREE = grow_tree(_TABLE[:, :-1], _TABLE[:, -1])


def main_text(page: str | None) -> str:
    """Article text of a page, one line per block; empty if there is none."""
    found = blocks(page)
    edge = Block("", 0, 0.0, PLAIN)
    kept = []
    for before, block, after in zip([edge, *found], found, [*found[1:], edge]):
        row = (block.words, block.link_density, before.words, before.link_density, after.words, after.link_density, block.region)
        node = TREE
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url, text and n_chars. Null
    and empty pages have an empty text."""
    ship_package_with_udfs()

    @F.pandas_udf("string")
    def run(html_texts: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html_texts], dtype=object)

    return pages.select("page_id", "url", run(F.col("html").cast("string")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_table(spark, folder, "pages"))
