"""Main text of web pages from gradient-boosted trees over the nodes of the page.

A page becomes a tree of block elements. Each node is described by its marks (tag, class, id and
role), depth, subtree text density, link share and place among its siblings. Boosted trees say how
likely a node holds article text; decoding from the leaves up then keeps or drops whole subtrees,
so no block is kept inside a dropped one.

The trees learn from pages with an article element and from text that returns on many pages. Each
page is learned three times: as it is, without any telling names, so that such pages are read by
their structure, and without the article element, so that menus among its paragraphs are told by name.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyflow.llm.common import hashed_sample

#: At most this many pages, read whole, fit the trees.
FIT_PAGES = 1000

# Elements that begin a new block of text; others are part of a line.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section
summary table tbody td tfoot th thead tr ul""".split())
# Tags and attribute words of what surrounds or interrupts an article.
FURNITURE = frozenset("""nav header footer aside form menu dialog search button select ad ads advert adverts
advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer login
masthead modal navbar navigation newsletter notice notices notification pager pagination popup promo promoted related
reply replies respond share sharing sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar
widget alert complementary contentinfo hidden""".split())
# Words that leave the meaning of the others in a name as it is, as in ``comments-area``.
FILLERS = frozenset("""area bar block box buttons container content group inner items left links list outer page panel
posts right section site slot top unit wrap wrapper""".split())
# Tags and attribute words of the article itself.
ARTICLE = frozenset("article main articlebody entry post story".split())
# Tags and attribute words of parts that may outweigh the article without holding it.
ASIDES = frozenset("nav footer aside dialog menu search comment comments reply replies respond".split())
# Elements whose meaning HTML fixes: the trees learn from what they hold.
TEXT_ELEMENTS = frozenset("article main".split())
OTHER_ELEMENTS = frozenset("nav footer aside form dialog menu search".split())

#: Text that this many different pages of the sample share is not of the article.
RECURRING_PAGES = 3

# Elements without text of the article. Script and the like end with their own tag only, wherever that is;
# of the others, those that are closed at once or never do not hold what follows.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(svg|object|button|select)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<!/)>(?:(?!<\2\b).)*?</\2\s*>"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>", re.S | re.I)
_ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")
_ARTICLE_TAG = re.compile(r"</?(?:article|main)\b[^>]*>", re.I)
#: Inline elements whose text is never of the article; left open, they hold the text up to the next tag.
CONTROLS = frozenset("button select option svg object".split())
N_TOKENS = 1 << 16
N_FEATURES = 14


def mark_words(tag: str, attributes: str | None) -> set[str]:
    """The tag, the names in its class, id and role, and ``hidden`` if that is an attribute of its own.

    A name of several words stands for one of them if the others say nothing: ``comments-area`` is also
    ``comments``, but ``related-work`` is not ``related``.
    """
    words = {tag}
    for name, *values in _ATTRIBUTE.findall(attributes or ""):
        name = name.lower()
        if name in ("class", "id", "role"):
            for token in "".join(values).lower().split():
                parts = set(re.split("[-_]+", token)) - FILLERS
                words.add(token)
                if parts <= FURNITURE:
                    words |= parts
        elif name == "hidden":
            words.add(name)
    return words


def token_number(attributes: str | None, name: str) -> int:
    """The first name in an attribute, hashed to 1 and up; 0 if there is none."""
    for found, *values in _ATTRIBUTE.findall(attributes or ""):
        if found.lower() == name and (tokens := "".join(values).lower().split()):
            return 1 + zlib.crc32(tokens[0].encode()) % (N_TOKENS - 1)
    return 0


class Page:
    """Block elements of a page in document order, and its text blocks.

    With ``names`` off, tags and attributes say nothing but where blocks begin and end.
    """

    def __init__(self, source: str, names: bool = True):
        self.parent, self.depth, self.tokens = [-1], [0], [(0, 0)]
        self.blocks: list[tuple[int, str]] = []
        self.own, self.linked = [0], [0]
        tags, stack, parts, links, at = [""], [0], [], 0, 0
        words: list[set[str]] = [set()]
        muted = False

        def flush() -> None:
            text = "".join(parts)
            parts.clear()
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                self.blocks.append((stack[-1], text))
                self.own[stack[-1]] += len(text)

        def add_text(text: str) -> None:
            parts.append(text)
            if links:
                self.linked[stack[-1]] += len(text)

        for match in _TOKEN.finditer(source):
            if match.start() > at and not muted:
                add_text(source[at:match.start()])
            at = match.end()
            tag = match[4]
            muted = bool(tag) and not match[3] and tag.lower() in CONTROLS and not match[5].endswith("/")
            if not tag:
                continue
            tag = tag.lower()
            if tag in BLOCKS:
                flush()
                if match[3]:
                    for i in range(len(stack) - 1, 0, -1):
                        if tags[stack[i]] == tag:
                            del stack[i:]
                            break
                else:
                    # A paragraph ends where the next block begins, a list item at the next one.
                    if tags[stack[-1]] == "p" or tag == tags[stack[-1]] and tag in ("li", "dt", "dd", "tr", "td", "th"):
                        stack.pop()
                    words.append(mark_words(tag, match[5]) if names else set())
                    # A block without a class or id of its own has that of the block around it.
                    self.tokens.append(tuple(token_number(match[5], a) or up for a, up in zip(("class", "id"), self.tokens[stack[-1]]))
                                       if names and "=" in match[5] else self.tokens[stack[-1]])
                    self.parent.append(stack[-1])
                    self.depth.append(len(stack))
                    self.own.append(0)
                    self.linked.append(0)
                    tags.append(tag)
                    if tag != "hr":
                        stack.append(len(tags) - 1)
            elif tag == "a":
                links = 0 if match[3] else 1
            elif tag == "br":
                parts.append(" ")
        if not muted:
            add_text(source[at:])
        flush()
        self.tags = tags
        self.heads = self._summed([tag == "h1" for tag in tags])
        self.marks = self._marks(tags, words)

    def _marks(self, tags: list[str], words: list[set[str]]) -> list[tuple[int, int]]:
        """How many furniture and article marks each node has, with those of the nodes around it.

        Furniture words on what holds most of the article, such as a body of class ``no-sidebar``
        or a form around the whole page, say nothing about the text inside and do not count.
        """
        furniture = [not w.isdisjoint(FURNITURE) for w in words]
        article = [not w.isdisjoint(ARTICLE) for w in words]
        # A header with the heading and no links, or inside the article, is the article's own.
        links = self._summed(self.linked)
        inside = [False] * len(tags)
        for node in range(1, len(tags)):
            inside[node] = inside[self.parent[node]] or tags[node] in TEXT_ELEMENTS
            if tags[node] == "header" and (inside[node] or self.heads[node] and not links[node]):
                furniture[node] = not (words[node] - {"header"}).isdisjoint(FURNITURE)
        if any(furniture):
            wraps = self._holds_most(tags, words, [a and not f for a, f in zip(article, furniture)])
            furniture = [f and not w for f, w in zip(furniture, wraps)]
        marks = [(0, 0)]
        for node in range(1, len(tags)):
            up = marks[self.parent[node]]
            marks.append((up[0] + furniture[node], up[1] + article[node]))
        return marks

    def _summed(self, values: list[int]) -> list[int]:
        """The sum of ``values`` over the subtree of each node."""
        total = values[:]
        for node in range(len(total) - 1, 0, -1):
            total[self.parent[node]] += total[node]
        return total

    def _holds_most(self, tags: list[str], words: list[set[str]], article: list[bool]) -> list[bool]:
        """Whether each node holds most of the article element's text, or of the page's if none is marked."""
        n = len(tags)
        heads = self.heads
        # Links, and asides without the page's heading, do not make an article.
        aside = [False] * n
        for node in range(1, n):
            aside[node] = aside[self.parent[node]] or not heads[node] and tags[node] != "body" and not words[node].isdisjoint(ASIDES)
        plain = [0 if out else max(0, own - linked) for own, linked, out in zip(self.own, self.linked, aside)]
        total = self._summed(plain)
        centre = max((node for node in range(n) if article[node]), key=total.__getitem__, default=0)
        if 10 * total[centre] < total[0]:
            centre = 0
        inside = [centre == 0] * n
        for node in range(max(centre, 1), n):
            inside[node] = node == centre or inside[self.parent[node]]
        held = self._summed([p if i else 0 for p, i in zip(plain, inside)])
        return [2 * h > total[centre] for h in held]

    def _beside(self, chars: list[int], nodes: list[int], heads: list[int] | None) -> list[float]:
        """Share of the text around each node that its largest neighbour with blocks of its own holds.

        A node inside another has at least the other's share. With ``heads`` only neighbours with the heading count.
        """
        n = len(self.parent)
        first, second = [(0, -1)] * n, [0] * n
        for i in range(1, n):
            if nodes[i] > 1 and (heads is None or heads[i]):
                up = self.parent[i]
                if chars[i] > first[up][0]:
                    second[up], first[up] = first[up][0], (chars[i], i)
                elif chars[i] > second[up]:
                    second[up] = chars[i]
        share = [0.0] * n
        for i in range(1, n):
            up = self.parent[i]
            largest = second[up] if first[up][1] == i else first[up][0]
            share[i] = max(share[up], largest / max(chars[up], 1))
        return share

    def features(self) -> list[tuple[float, ...]]:
        """``N_FEATURES`` numbers for each node; the last two are the hashed names of its class and id."""
        n = len(self.parent)
        chars, links, nodes, children = self._summed(self.own), self._summed(self.linked), self._summed([1] * n), [0] * n
        for up in self.parent[1:]:
            children[up] += 1
        self.chars = chars
        beside, headed = self._beside(chars, nodes, None), self._beside(chars, nodes, self.heads)
        return [(min(m[0], 2), min(m[1], 2), m[0] - self.marks[max(up, 0)][0], depth, c, min(1.0, k / max(c, 1)), c / size,
                 children[max(up, 0)], c / max(chars[max(up, 0)], 1), size, b, h, *tokens)
                for m, up, depth, c, k, size, b, h, tokens in zip(
                    self.marks, self.parent, self.depth, chars, links, nodes, beside, headed, self.tokens)]

    def known_text(self, element: str, recurring: set[str]) -> list[bool] | None:
        """For each text block, whether it is of the article; nothing if the page does not tell.

        An ``element`` of the article says so, minus the menus, asides and forms in it. Without one, text
        in ``recurring`` is not of the article and the rest of the page is.
        """
        if element not in self.tags:
            known = [text not in recurring for _, text in self.blocks]
            return None if all(known) else known
        inside = [0] * len(self.parent)  # 1 in an article, -1 in what interrupts it
        for node in range(1, len(self.parent)):
            up, tag = inside[self.parent[node]], self.tags[node]
            inside[node] = -1 if up < 0 or up and tag in OTHER_ELEMENTS else 1 if up or tag == element else 0
        return [inside[node] > 0 for node, _ in self.blocks]

    def holding(self, chosen: list[bool]) -> np.ndarray:
        """For each node, whether it holds one of the ``chosen`` text blocks."""
        good = [False] * len(self.parent)
        for (node, _), keep in zip(self.blocks, chosen):
            while keep and node >= 0 and not good[node]:
                good[node] = True
                node = self.parent[node]
        return np.array(good)

    def text(self, odds: list[float]) -> str:
        """The blocks of the subtrees that are worth keeping, given each node's log odds."""
        n = len(self.parent)
        # A node is worth its own odds, if it holds text or speaks against itself, and its kept children.
        worth = [o if own or o < 0 else 0.0 for o, own in zip(odds, self.own)]
        for i in range(n - 1, 0, -1):
            if worth[i] > 0:
                worth[self.parent[i]] += worth[i]
        keep = [True] * n
        for i in range(1, n):
            keep[i] = keep[self.parent[i]] and worth[i] > 0
        return "\n\n".join(text for node, text in self.blocks if keep[node] and (node or odds[0] > 0))


class BoostedTrees:
    """Logistic gradient boosting of shallow trees with quantile cuts."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 20, levels: int = 3, rate: float = 0.4):
        seen = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, 25))) for f in range(x.shape[1])]
        cuts = [(values[1:] + values[:-1]) / 2 for values in seen]
        self.levels, self.trees = levels, []
        mean = np.clip(y.mean(), 0.001, 0.999)
        self.start = float(np.log(mean / (1 - mean)))
        odds = np.full(len(x), self.start)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-odds))
            slope, bend = y - p, p * (1 - p)
            feature, value, node = np.zeros(2 ** levels - 1, int), np.full(2 ** levels - 1, np.inf), np.zeros(len(x), int)
            for level in range(levels):
                for at in range(2 ** level - 1, 2 ** (level + 1) - 1):
                    rows = np.flatnonzero(node == at)
                    best = 1e-6
                    for f in range(x.shape[1] if len(rows) > 1 else 0):
                        place = np.searchsorted(cuts[f], x[rows, f])
                        g = np.cumsum(np.bincount(place, slope[rows], len(cuts[f]) + 1))
                        h = np.cumsum(np.bincount(place, bend[rows], len(cuts[f]) + 1))
                        gain = g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                        if gain[:-1].max(initial=0) > best:
                            best, feature[at], value[at] = gain[:-1].max(), f, cuts[f][gain[:-1].argmax()]
                inside = node >= 2 ** level - 1
                node[inside] = 2 * node[inside] + 1 + (x[inside, feature[node[inside]]] > value[node[inside]])
            leaf = node - (2 ** levels - 1)
            out = rate * np.bincount(leaf, slope, 2 ** levels) / (np.bincount(leaf, bend, 2 ** levels) + 1)
            self.trees.append((feature, value, out))
            odds += out[leaf]

    def odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, value, out in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(self.levels):
                node = 2 * node + 1 + (x[rows, feature[node]] > value[node])
            total += out[node - (2 ** self.levels - 1)]
        return total


class PageModel:
    """Boosted trees over node features, in which class and id names count by what they held in the sample."""

    def __init__(self, x: np.ndarray, y: np.ndarray, least: int = 20):
        self.weights = []
        for column in (-2, -1):
            tokens = x[:, column].astype(int)
            good, bad = (np.bincount(tokens[y == side], minlength=N_TOKENS) for side in (1, 0))
            weight = np.where(good + bad >= least, np.log((good + 1) / (bad + 1)), 0.0)
            weight[0] = 0.0
            self.weights.append(weight)
        self.trees = BoostedTrees(self._weighed(x), y)

    def _weighed(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x[:, :-2], *(w[x[:, c].astype(int)] for w, c in zip(self.weights, (-2, -1)))])

    def odds(self, x: np.ndarray) -> np.ndarray:
        return self.trees.odds(self._weighed(x))


def fit_trees(sources: list[str]) -> PageModel:
    """A model that tells article nodes from the rest. Without a page to learn from, it keeps everything."""
    sources = sources or [""]
    pages = [Page(s) for s in sources]
    different = {tuple(text for _, text in page.blocks) for page in pages}
    recurring = {text for text, n in Counter(text for blocks in different for text in set(blocks)).items() if n >= RECURRING_PAGES}
    element = "article" if any("article" in page.tags for page in pages) else "main"
    x, y = [], []
    for source, page in zip(sources, pages):
        known = page.known_text(element, recurring)
        if known is None:
            continue
        flat = Page(_ARTICLE_TAG.sub("", source))
        for version in (page, Page(source, names=False), *([flat] if len(flat.blocks) == len(page.blocks) else [])):
            rows = np.array(version.features(), float)
            held = np.array(version.chars) > 0
            x.append(rows[held])
            y.append(version.holding(known)[held])
    if not sum(map(len, x)):
        return PageModel(np.array(pages[0].features(), float), np.ones(len(pages[0].parent)))
    return PageModel(np.concatenate(x), np.concatenate(y).astype(float))


def extract_text(df: DataFrame, identity: str, source: str = "html") -> DataFrame:
    """``df`` with ``source`` replaced by ``text``, the main text of each whole page.

    Blocks keep their order, are joined by an empty line, and have character references decoded and
    white space reduced to single spaces. Null, empty and text-free pages give an empty text; broken
    markup is read as far as it goes. A column of ``df`` named ``text`` is replaced. The trees are
    fitted on at most ``FIT_PAGES`` pages, those with the lowest hash of ``identity``.
    """
    sample = hashed_sample(df.select(identity, source), identity, FIT_PAGES).select(source)
    trees = fit_trees([row[0] or "" for row in sample.collect()])
    kept = [c for c in df.columns if c not in (source, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            column = batch.column(source)
            for start in range(0, batch.num_rows, 500):
                pages = [Page(s.as_py() or "") for s in column[start:start + 500]]
                odds = trees.odds(np.array([row for page in pages for row in page.features()], float)).tolist()
                at = 0
                for page in pages:
                    n = len(page.parent)
                    texts.append(page.text(odds[at:at + n]))
                    at += n
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*kept).schema]
    return df.select(*kept, source).mapInArrow(extract, ", ".join([*fields, "text STRING"]))
