"""Main text of web pages by a tree-structured graphical model over their blocks.

A page is a tree of block elements. How likely a block is content depends on its parent's state and
on its element and names (a logistic model), and its own text speaks for one state or the other.
Messages passed from the leaves up and from the root down (the sum-product algorithm, exact on
trees) turn these potentials into the marginal chance of each block; the text of the blocks more
likely content than not is the main text. Both parts are trained on labelled pages: by default a bounded sample of those whose authors mark the
article and its surroundings with semantic elements.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as text.
HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title|textarea|select|svg|math|iframe|object)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)",
    re.S | re.I,
)
TAG = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[!?/][^>]*>)")
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr input link meta param source track".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p li dt dd tr td th option".split())
#: Elements and words in names that set their block apart, one feature each. Paragraphs and headings
#: stand in every part of a page; the blocks around them tell what they are.
ELEMENTS = tuple("article main nav header footer aside form button menu ul ol li table div section figure blockquote pre body html".split())
HINTS = tuple(frozenset(words.split()) for words in (
    "content article post story entry text body main",
    "nav navbar navigation menu breadcrumb breadcrumbs tabs pager pagination",
    "sponsor sponsors promo promos promoted promotion banner",
    "foot footer copyright legal contentinfo",
    "head header masthead logo",
    "side sidebar widget widgets related recommended recommendations popular share sharing social tag tags complementary",
    "cookie cookies consent notice alert modal popup newsletter subscribe login signup",
    "ad ads advert adverts advertisement advertisements adsbygoogle sponsored comment comments reply replies disqus",
))
#: Words that leave a name of the last hint's words as clear as it is: "comment-list", but not "comments-open".
NEUTRAL = frozenset(
    "area block body bottom box container content google inner item left list outer post right section slot thread top unit user wrap wrapper".split()
)
#: The words of a name, set apart by signs or by capitals.
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: Of a block's place: one for all, its element, its names. Of its text: any, long, mostly links, ended like a sentence.
N_PLACE, N_TEXT = 1 + len(ELEMENTS) + len(HINTS), 4
#: Elements by which a page labels its own blocks.
CONTENT_MARKS = frozenset(("article", "main"))
OTHER_MARKS = frozenset("nav header footer aside form button menu".split())
LABELLED_PAGES = 400


#: Blocks that by their element or name are no article text stay out whatever they hold: menus, forms, adverts, comments.
CERTAIN = -200
#: Other names only speak against their block; what is around it and in it can outweigh them.
DOUBTFUL = -3
#: Weights that training starts from and returns to where the labelled pages hold no case. The last
#: is what a parent that is content adds.
PRIOR = np.zeros(N_PLACE + 1)
PRIOR[0], PRIOR[-1] = -4, 8
PRIOR[[1 + ELEMENTS.index(e) for e in sorted(CONTENT_MARKS)]] = 12
PRIOR[[1 + ELEMENTS.index(e) for e in sorted(OTHER_MARKS)]] = CERTAIN
PRIOR[1 + len(ELEMENTS) + 1 : len(ELEMENTS) + len(HINTS)] = DOUBTFUL
PRIOR[len(ELEMENTS) + len(HINTS)] = CERTAIN
#: Chances of each feature of text in blocks that are content and in others, as they are on pages of
#: many kinds: long prose that ends like a sentence counts by itself. They weigh as much as this many labelled blocks.
TEXT_PRIOR = np.array([[1.0, 0.6, 0.01, 0.85], [1.0, 0.01, 0.5, 0.1]])
TEXT_PRIOR_BLOCKS = 20_000


class Block(NamedTuple):
    parent: int
    element: str
    names: str


class Model(NamedTuple):
    """Log odds: of a block's features of place, of a parent that is content, and of each feature of text, held or not."""

    place: list[float]
    inside: float
    held: list[float]
    lacking: list[float]


def parsed(page: str) -> tuple[list[Block], list[tuple[int, str]], list[int]]:
    """A page's blocks, parents first; its pieces of text in order, each with its block; and link characters by block."""
    page = HIDDEN.sub(" ", page)
    blocks, texts, linked = [Block(-1, "html", "")], [], [0]
    at, place, in_link = 0, 0, 0
    for tag in TAG.finditer(page):
        if tag.start() > place:
            texts.append((at, page[place : tag.start()]))
            linked[at] += in_link and tag.start() - place
        place = tag.end()
        name = (tag[2] or "").lower()
        if not name or name in INLINE:
            in_link = int(not tag[1]) if name == "a" else in_link
            continue
        texts.append((at, "\n"))  # the end of a block or line
        if name in EMPTY:
            continue
        if tag[1]:
            up = at
            while up > 0 and blocks[up].element != name:
                up = blocks[up].parent
            at = blocks[up].parent if up > 0 else at
            continue
        if blocks[at].element == name and name in PARAGRAPHS or blocks[at].element == "p":
            at = blocks[at].parent  # these end where the next one starts
        blocks.append(Block(at, name, " ".join(x.strip("\"'") for x in NAMES.findall(tag[3])) if tag[3] else ""))
        linked.append(0)
        at, in_link = len(blocks) - 1, 0
    if place < len(page):
        texts.append((at, page[place:]))
    return blocks, texts, linked


@lru_cache(maxsize=10_000)
def hints_of(names: str) -> tuple[int, ...]:
    """The numbers of the hints that a block's names give, by whole words."""
    found = set()
    for name in names.split():
        words = {word.lower() for word in NAME_WORDS.findall(name)}
        found.update(k for k, hint in enumerate(HINTS[:-1]) if words & hint)
        if words & HINTS[-1] and words <= HINTS[-1] | NEUTRAL:
            found.add(len(HINTS) - 1)
    return tuple(sorted(found))


def features(blocks: list[Block], texts: list[tuple[int, str]], linked: list[int]) -> list[tuple[list[int], list[bool]]]:
    """For each block, the numbers of the features of place that hold, and the features of its text, if any."""
    chars, ended = [0] * len(blocks), [False] * len(blocks)
    for at, text in texts:
        text = text.strip()
        if text:
            chars[at] += len(text)
            ended[at] = text[-1] in ".!?…。！？" or blocks[at].element in HEADINGS  # a heading needs no mark
    rows = []
    for i, block in enumerate(blocks):
        place = [0]
        if block.element in ELEMENTS:
            place.append(1 + ELEMENTS.index(block.element))
        if block.names:
            place += [1 + len(ELEMENTS) + k for k in hints_of(block.names)]
        rows.append((place, [True, chars[i] > 80, 2 * linked[i] > chars[i], ended[i]] if chars[i] else []))
    return rows


def _log_sum(odds: float, evidence: float) -> float:
    """log(1 - p + p * exp(evidence)) for the chance p with these log odds."""
    return _softplus(odds + evidence) - _softplus(odds)


def marginals(blocks: list[Block], rows: list[tuple[list[int], list[bool]]], model: Model) -> list[float]:
    """The log odds of each block being content, given the whole tree."""
    n = len(blocks)
    outside = [sum(model.place[k] for k in place) for place, _ in rows]
    below = [sum(a if held else b for held, a, b in zip(text, model.held, model.lacking, strict=False)) for _, text in rows]
    up = [0.0] * n
    for i in range(n - 1, 0, -1):  # children come after their parents
        up[i] = _log_sum(outside[i] + model.inside, below[i]) - _log_sum(outside[i], below[i])
        below[blocks[i].parent] += up[i]
    whole = [outside[0] + below[0]] + [0.0] * (n - 1)  # nothing around the page is content
    for i in range(1, n):
        around = whole[blocks[i].parent] - up[i]
        # The chance of content is the mean of those under either state of the parent.
        yes = _log_mean(around, -_softplus(-outside[i] - model.inside), -_softplus(-outside[i]))
        no = _log_mean(around, -_softplus(outside[i] + model.inside), -_softplus(outside[i]))
        whole[i] = yes - no + below[i]
    return whole


def _softplus(x: float) -> float:
    return max(x, 0.0) + math.log1p(math.exp(-abs(x)))


def _log_mean(odds: float, one: float, zero: float) -> float:
    """The log of the mean of exp(one) and exp(zero), weighted by the chance with these log odds."""
    a, b = one - _softplus(-odds), zero - _softplus(odds)
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def main_text(page: str | None, model: Model) -> str:
    """The text of a page's content blocks: references decoded, white space runs as one space."""
    if not page:
        return ""
    blocks, texts, linked = parsed(page)
    odds = marginals(blocks, features(blocks, texts, linked), model)
    return " ".join(html.unescape("".join(text for at, text in texts if odds[at] > 0)).split())


def labels_by_markup(page: str | None) -> tuple[list[Block], list[tuple], list[bool]] | None:
    """Blocks, features and labels of a page that marks its article; None for others."""
    blocks, texts, linked = parsed(page or "")
    if not any(b.element in CONTENT_MARKS for b in blocks):
        return None
    content = [False] * len(blocks)
    for i, block in enumerate(blocks):
        inside = i > 0 and content[block.parent]
        content[i] = block.element not in OTHER_MARKS and (inside or block.element in CONTENT_MARKS)
    return blocks, features(blocks, texts, linked), content


def trained(labelled: list[tuple[list[Block], list[tuple], list[bool]]], steps: int = 30, ridge: float = 1.0) -> Model:
    """The model of labelled pages: a logistic fit given the parent's label by Newton steps, and text features counted by label."""
    rows = [row for _, page, _ in labelled for row in page]
    x = np.zeros((len(rows), N_PLACE + 1))
    for i, (place, _) in enumerate(rows):
        x[i, place] = 1
    x[:, -1] = [i > 0 and labels[b.parent] for blocks, _, labels in labelled for i, b in enumerate(blocks)]
    y = np.array([label for _, _, page in labelled for label in page], float)
    weights = PRIOR.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * (weights - PRIOR)
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(PRIOR)), slope)
    # By label, whether the feature holds, and feature.
    counts = 1 + TEXT_PRIOR_BLOCKS * np.stack([1 - TEXT_PRIOR[::-1], TEXT_PRIOR[::-1]], axis=1)
    for (_, text), label in zip(rows, y.astype(int).tolist(), strict=True):
        if text:
            counts[label, np.array(text, int), np.arange(N_TEXT)] += 1
    share = np.log(counts / counts.sum(axis=1, keepdims=True))
    ratio = share[1] - share[0]
    ratio[:, 0] = 0  # having text at all speaks for neither
    return Model(weights[:-1].tolist(), float(weights[-1]), ratio[1].tolist(), ratio[0].tolist())


def fitted(pages: DataFrame, n_pages: int = LABELLED_PAGES) -> Model:
    """A model trained on up to ``n_pages`` pages of ``pages (html)`` that mark their article, picked by hash."""
    marked = pages.select("html", F.xxhash64("html").alias("hash")).filter(F.lower("html").rlike("<(article|main)[ >]"))
    # Of each of n_pages groups of hashes the smallest: only these pages themselves go to the driver.
    picked = [r["hash"] for r in marked.groupBy(F.pmod("hash", F.lit(n_pages))).agg(F.min("hash").alias("hash")).collect()]
    sample = marked.filter(F.col("hash").isin(picked)).dropDuplicates(["hash"]).orderBy("hash").collect()
    return trained([x for x in (labels_by_markup(r["html"]) for r in sample) if x])


def _extracting(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), model) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return run


def extracted(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of ``pages``.

    Null and empty pages, and pages without content, give an empty text. Repeated rows give equal
    results. Without any page that marks its article to learn from, the prior weights decide; pass a
    ``model`` trained elsewhere to have others.
    """
    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(_extracting(model or fitted(pages)), "page_id long, url string, text string, n_chars long")
