"""The main text of web pages, by boosted trees over the nodes of the document tree.

A page is read into its block elements.  Each gets features: how dense its subtree is in text, links and
punctuation, which words stand in its tag, class and id and in those above it, how deep it lies, and where
among its siblings and in the page.  Boosted trees then tell how likely an element is all article, all
something else, or both.  Decoding takes the most likely tree as a whole in which nothing inside a menu,
say, can be article again, and an element is mixed only below mixed ones.

The trees are learned from pages that ``example_pages`` lays out by common conventions, where what is
article is known.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import boosting

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
COMMENT = re.compile(r"<!--.*", re.S)
ATTRIBUTES = re.compile(r"""(?:class|id|role|data-part)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements whose content is never text to read, nor parsed as markup for the first four.
RAW = {"script", "style", "textarea", "title"}
HIDDEN = RAW | {"head", "noscript", "template", "select", "button", "svg", "iframe", "object", "canvas", "audio", "video", "datalist"}
VOID = {"br", "img", "hr", "meta", "link", "input", "area", "base", "col", "embed", "source", "track", "wbr"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
#: Elements that end an open one of the listed kinds, up to the nearest of the last set.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
TAGS = [{"article", "main"}, {"section"}, {"div"}, {"p"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl", "menu"}, {"li", "dt", "dd"}, {"table", "tbody", "tr", "td", "th"}, {"nav"}, {"aside"}, {"footer"}, {"header"}, {"form", "fieldset"}, {"blockquote", "pre", "figure"}]
#: Words in class and id names that tell what an element is for.
HINTS = [re.compile(x) for x in (
    r"article|content|post|entry|main|story|text|body",
    r"nav|menu|breadcrumb|pagination|toolbar",
    r"foot|copyright|legal",
    r"side|related|recommend|widget|rail",
    r"comment|repl(?:y|ies)|discuss|respon[ds]",
    r"(?:^|[\s_-])ads?(?:$|[\s_-])|advert|sponsor|promo|banner",
    r"cookie|notice|consent|alert|popup|modal|newsletter|subscri",
    r"form|login|search|signup",
    r"share|social|meta|byline|tags",
    r"head|masthead|logo|title",
)]
BITS = len(TAGS) + len(HINTS)
MIXED, ARTICLE, OTHER = range(3)
INTERRUPTION = math.log(0.1)


def parse(page: str) -> tuple[list[tuple[str, str, int]], list[list]]:
    """The block elements of a page (tag, attribute words, parent) and its runs of text (element, text, part of it in links)."""
    nodes, runs, stack = [("body", "", -1)], [], [("body", 0)]
    places: dict[str, list[int]] = defaultdict(list)  # where in the stack elements of each name are open
    nearest = lambda tags: max((places[t][-1] for t in tags if places[t]), default=0)
    piece: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(piece)).split())
        if text:
            runs.append([stack[-1][1], text, linked])
        piece.clear()
        linked = 0

    def leave(place: int) -> None:
        for tag, _ in stack[place:]:
            places[tag].pop()
        del stack[place:]

    links, hidden, at = 0, "", 0
    last_end = page.rfind(">")
    while at <= len(page):
        # behind the last ">" only a comment can still begin, and it hides all that follows
        found = TOKEN.search(page, at) if at <= last_end else COMMENT.search(page, at)
        start, end = found.span() if found else (len(page), len(page) + 1)
        if not hidden and start > at:
            piece.append(page[at:start])
            linked += (start - at) * (links > 0)
        at = end
        if not found or found.re is COMMENT or not found[2]:
            continue
        tag, closing = found[2].lower(), bool(found[1])
        if hidden:
            hidden = "" if tag == hidden and closing or hidden == "head" and tag in ("body", "nav", "main", "article", "div", "p") else hidden
            if hidden or closing:
                continue
        if tag in HIDDEN and not closing:
            if tag in RAW:
                close = re.compile(f"</{tag}[^>]*>", re.I).search(page, end)
                at = close.end() if close else len(page) + 1
            elif not found[3].endswith("/"):
                hidden = tag
            piece.append(" ")
        elif tag in INLINE:
            links = max(0, links + (-1 if closing else 1)) if tag == "a" else links
        elif tag in VOID or tag in ("html", "body"):
            piece.append(" ")
        elif closing:
            if places[tag]:
                flush()
                leave(places[tag][-1])
                links = 0
        else:
            flush()
            links = 0
            ends, until = ENDS.get(tag, ({"p"}, {"table", "td", "th"}))
            if nearest(ends) > nearest(until):
                leave(nearest(ends))
            words = " ".join(a.strip("\"'") for a in ATTRIBUTES.findall(found[3])).lower() if found[3] else ""
            nodes.append((tag, words, stack[-1][1]))
            places[tag].append(len(stack))
            stack.append((tag, len(nodes) - 1))
    flush()
    return nodes, runs


@lru_cache(maxsize=10_000)
def _purpose(tag: str, words: str) -> int:
    """A bit for the kind of the tag and for each hint in the attribute words."""
    bits = sum(1 << k for k, tags in enumerate(TAGS) if tag in tags)
    return bits | sum(1 << len(TAGS) + k for k, hint in enumerate(HINTS) if hint.search(words)) if words else bits


def features(pages: list[tuple[list[tuple[str, str, int]], list[list]]]) -> np.ndarray:
    """A row for each element of the parsed pages, one page after the other."""
    bits: list[int] = []
    rows: list[tuple] = []
    for nodes, runs in pages:
        n, total = len(nodes), 0
        own, above, depth, index, children = ([0] * n for _ in range(5))
        chars, linked, pieces, marks, elements, last = [0] * n, [0] * n, [0] * n, [0] * n, [1] * n, [0] * n
        first = [1 << 60] * n
        for i, (tag, words, p) in enumerate(nodes):
            own[i] = _purpose(tag, words)
            if i:
                above[i], depth[i], index[i] = above[p] | own[p], depth[p] + 1, children[p]
                children[p] += 1
        for node, text, in_links in runs:
            size = len(text)
            chars[node] += size
            linked[node] += min(in_links, size)
            pieces[node] += 1
            marks[node] += sum(map(text.count, ".,;:!?"))
            first[node] = min(first[node], total)
            total += size
            last[node] = total
        for i in range(n - 1, 0, -1):
            p = nodes[i][2]
            for column in (chars, linked, pieces, marks, elements):
                column[p] += column[i]
            first[p], last[p] = min(first[p], first[i]), max(last[p], last[i])
        bits += [o | a << BITS for o, a in zip(own, above)]
        siblings = [children[p] - k for (_, _, p), k in zip(nodes, index)]
        rows += zip(chars, linked, pieces, marks, elements, depth, index, siblings, children, first, last, [total] * n)
    flags = np.array(bits, np.int64)[:, None] >> np.arange(2 * BITS) & 1
    chars, linked, pieces, marks, elements, depth, index, siblings, children, first, last, total = np.array(rows, np.float64).reshape(-1, 12).T
    some, total = np.maximum(chars, 1), np.maximum(total, 1)
    shape = [np.log1p(chars), chars / total, linked / some, np.log1p(some / np.maximum(pieces, 1)), marks / some, elements / some, depth, index, siblings, children, np.minimum(first, total) / total, last / total]
    return np.concatenate([flags, np.stack(shape, 1)], 1)


def decode(parent: list[int], probability: np.ndarray) -> list[int]:
    """The most likely kinds of all elements together: below an article only article or other, below other only other.

    An element of another kind than the article around it costs extra, so only clear cases interrupt one.
    """
    mixed, article, other = np.log(probability + 1e-6).T.tolist()
    inside = [ARTICLE] * len(parent)
    free = [MIXED] * len(parent)
    for i in range(len(parent) - 1, 0, -1):
        p, a, o = parent[i], article[i], other[i]
        if o + INTERRUPTION > a:
            inside[i], a = OTHER, o + INTERRUPTION
        best = max(mixed[i], article[i], o)
        free[i] = OTHER if best == o else ARTICLE if best == article[i] else MIXED
        mixed[p] += best
        article[p] += a
        other[p] += o
    kind = [MIXED] * len(parent)
    kind[0] = max((mixed[0], MIXED), (article[0], ARTICLE), (other[0], OTHER))[1]
    for i in range(1, len(parent)):
        above = kind[parent[i]]
        kind[i] = free[i] if above == MIXED else inside[i] if above == ARTICLE else OTHER
    return kind


def example_pages(count: int, seed: int = 1) -> Iterator[str]:
    """Pages laid out at random by common conventions; ``data-part`` says where the article begins and where it's interrupted."""
    dice = random.Random(seed)
    pick = lambda *x: dice.choice(x)
    chance = lambda p: dice.random() < p
    word = lambda: "".join(pick(*"abdeghiklmnoprstuvz") + pick(*"aeiou") for _ in range(dice.randrange(1, 5)))
    sentence = lambda n: " ".join(word() for _ in range(dice.randrange(1, n))).capitalize() + pick(".", ".", ".", "!!", "")
    endless = lambda: " ".join([word()] * pick(1, 1, 20) + [word() for _ in range(dice.randrange(20, 400))])  # without an end mark
    prose = lambda n: endless() if n > 4 and chance(0.08) else " ".join(sentence(16) for _ in range(dice.randrange(1, n)))
    links = lambda n: "".join(f'<li><a href="/{word()}">{sentence(4)}</a></li>' for _ in range(dice.randrange(2, n)))

    other = "part-other"

    def element(tags: str, names: str, inner: str, part: str = "") -> str:
        tag, name = pick(*tags.split()), pick(*names.split())
        if part != other or tag in ("nav", "aside", "header", "footer"):  # a plain one could be anything
            name = pick(name, name, name, "")
        return f"<{tag}{pick(' class', ' id')}=\"{name} {part}\">{inner}</{tag}>" if name or part else f"<{tag}>{inner}</{tag}>"

    extras = [
        lambda: element("nav div ul", "nav menu main-menu navigation breadcrumbs", f"<ul>{links(12)}</ul>", other),
        lambda: element("aside div section", "sidebar related recommended widget", f"<h3>{sentence(4)}</h3><ul>{links(8)}</ul>" + pick("", f"<p>{prose(3)}</p>"), other),
        lambda: element("div aside section", "ad ads advert sponsored promo banner", pick("", "<p>") + prose(3), other),
        lambda: element("div section", "cookie-notice consent notice alert newsletter popup", f"<p>{prose(3)}</p>" + pick("", "<button>Ok</button>"), other),
        lambda: f'<form class="{pick("search", "login", "signup", "")} {other}"><label>{sentence(4)}</label><input><p>{sentence(9)}</p></form>',
        lambda: element("div ul", "share social tags meta", links(5), other),
    ]
    comments = lambda: element("section div ol", "comments comment-list replies discussion responses", "".join(element("div li article", "comment reply", f"<p>{prose(4)}</p>") for _ in range(dice.randrange(1, 8))), other)
    for _ in range(count):
        body = [f"<{(h := pick('h1', 'h1', 'h2'))}>{sentence(12)}</{h}>"] if chance(0.8) else []
        for _ in range(1 + int(math.log(1 - dice.random()) / math.log(pick(0.5, 0.85, 0.9)))):
            kind = dice.random()
            body.append(
                f"<p>{prose(9)}</p>" if kind < 0.7 else f"<p>{sentence(3)}</p>" if kind < 0.8 else f"<h2>{sentence(8)}</h2>" if kind < 0.88 else f"<ul>{''.join(f'<li>{sentence(12)}</li>' for _ in range(4))}</ul>" if kind < 0.93 else f"<blockquote><p>{prose(3)}</p></blockquote>" if kind < 0.96 else pick(*extras)()
            )
        if chance(0.25):
            body.append(comments())
        main = element("article article main div section", "article content post-content entry story main-text", "".join(body), "part-article")
        for _ in range(dice.randrange(0, 3)):
            main = element("div main section", "wrapper container page content row", pick("", *[e() for e in extras]) + main + pick("", extras[1]()))
        before = [pick(*extras)() for _ in range(dice.randrange(0, 4))] + [element("header div", "header masthead top", f"<h2>{sentence(4)}</h2>" + pick("", f"<p>{sentence(8)}</p>"), other)] * chance(0.5)
        after = [comments()] * chance(0.3) + [pick(*extras)() for _ in range(dice.randrange(0, 3))] + [element("footer footer div", "footer copyright site-footer", pick("", f"<ul>{links(6)}</ul>") + prose(3), other)] * chance(0.8)
        yield f"<html><head><title>{sentence(9)}</title></head><body>{''.join(before)}{main}{''.join(after)}</body></html>"


def learn(pages: int = 800, seed: int = 1) -> boosting.Trees:
    """Trees that tell mixed elements, article and everything else apart."""
    rows, labels = [], []
    for page in example_pages(pages, seed):
        nodes, runs = parse(page)
        part, holds = np.full(len(nodes), OTHER), np.zeros((len(nodes), 2), int)
        for i, (_, words, parent) in enumerate(nodes):
            part[i] = ARTICLE if "part-article" in words else OTHER if "part-other" in words or parent < 0 else part[parent]
        for node, text, _ in runs:
            holds[node, int(part[node] == ARTICLE)] += len(text)
        for i in range(len(nodes) - 1, 0, -1):
            holds[nodes[i][2]] += holds[i]
        # an article stays one with an advert inside; its parents are mixed
        label = np.where(part == ARTICLE, ARTICLE, np.where(holds[:, 1] > 0, MIXED, OTHER))
        rows.append(([(t, re.sub(r"part-\w+", "", w).strip(), p) for t, w, p in nodes], runs))
        labels.append(label)
    return boosting.fit(features(rows), np.concatenate(labels), 3)


def main_text(pages: DataFrame, trees: boosting.Trees | None = None, html_column: str = "html") -> DataFrame:
    """Add ``text``, the blocks of each page's article in page order with an empty line between, and ``n_chars``.

    White space within a block becomes one space, and character references their characters.  Null, empty
    and text-free pages give an empty text.  Columns of the same names are replaced, and the page's markup
    is left out.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees or learn())

    def extract(column: pd.Series) -> pd.Series:
        out = []
        for low in range(0, len(column), 200):
            parsed = [parse(page or "") for page in column.iloc[low : low + 200]]
            probability, at = shared.value.probabilities(features(parsed)), 0
            for nodes, runs in parsed:
                kind = decode([p for _, _, p in nodes], probability[at : at + len(nodes)])
                at += len(nodes)
                out.append("\n\n".join(text for node, text, _ in runs if kind[node] == ARTICLE))
        return pd.Series(out, dtype=object)

    kept = [c for c in pages.columns if c.lower() not in ("text", "n_chars", html_column.lower())]
    found = pages.select(*kept, F.pandas_udf(extract, "string")(F.col(html_column)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
