"""Main text of web pages from flat text blocks.

A page is cut into the blocks that its block-level tags delimit.  Each block is
described by its place (inside an article, inside a menu, advert or the like, or
neither), its word count and link density, and those of the blocks before and
after it.  A decision tree fitted on a small labelled table picks the blocks
that belong to the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Hand-labelled blocks: place (1 article, 0 neither, -1 side matter), words and
#: link density of the block, of the one before and of the one after; then 1 for main text.
LABELLED_BLOCKS = """
 1   9 0.0   0 0.0  80 0.0  1
 1   1 0.0  60 0.0  75 0.0  1
 1   3 0.0  12 0.0   2 0.0  1
 1  80 0.0   9 0.0  95 0.0  1
 1  45 0.1  80 0.0  70 0.2  1
 1 120 0.3  20 0.0   8 1.0  1
 1   2 0.0   6 1.0   0 0.0  1
 1  14 0.0   3 1.0   4 1.0  1
 1   6 1.0  90 0.0   5 1.0  1
 1   5 1.0   6 1.0   7 1.0  1
 1   4 1.0   5 1.0   0 0.0  1
 1  25 0.5  60 0.1  50 0.0  1
 0  70 0.0   4 0.0  85 0.0  1
 0  95 0.1  70 0.0  60 0.0  1
 0  40 0.0  90 0.1   3 1.0  1
 0  30 0.2  10 0.0  45 0.0  1
 0   8 0.0  95 0.0  70 0.0  1
 0   7 0.0  50 0.0  60 0.1  1
 0   9 0.0   5 1.0  80 0.0  1
 0   3 0.0   2 1.0  60 0.0  1
 0  12 0.0  75 0.0  90 0.0  1
 0   4 0.0  80 0.0   0 0.0  1
 0   6 0.0  45 0.1   3 1.0  1
 0   2 0.0  30 0.0   2 1.0  1
 0   3 1.0   2 1.0   3 1.0  0
 0   2 1.0   0 0.0   2 1.0  0
 0   4 1.0  70 0.0   3 1.0  0
 0   5 1.0   4 0.0  60 0.0  0
 0   6 0.0   3 1.0   2 1.0  0
 0   5 0.0   4 1.0   0 0.0  0
 0   4 0.0   6 0.0   3 1.0  0
 0   7 0.0   2 0.0   5 0.0  0
 0   3 0.0   0 0.0   2 1.0  0
 0   6 0.0  25 1.0  40 1.0  0
 0   5 0.0  35 1.0   0 0.0  0
 0   8 0.0  12 0.9  50 0.9  0
 0   6 0.0  25 0.0  40 0.0  1
 0   5 0.0  35 0.1   0 0.0  1
 0  30 0.9  12 1.0  10 1.0  0
 0  14 0.8  60 0.0   9 1.0  0
-1   4 1.0   0 0.0   5 1.0  0
-1   9 0.0   5 1.0   9 0.0  0
-1  60 0.0   8 0.0  70 0.0  0
-1  45 0.1  90 0.0   0 0.0  0
-1   1 0.0  80 0.0  80 0.0  0
-1 110 0.0  60 0.0  90 0.0  0
-1  12 0.0 120 0.0   0 0.0  0
-1   3 1.0  80 0.0   3 1.0  0
"""

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|select|iframe|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("article aside body details dialog div fieldset figure footer form header main menu nav ol section table td ul".split())
_SIDE = frozenset("aside dialog fieldset footer form header menu nav".split())
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: Words in the names of elements that hold side matter.
_SIDE_WORDS = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner breadcrumb breadcrumbs complementary contentinfo cookie cookies consent footer menu modal nav navbar navigation"
    " newsletter notice notices alert popup search share sharing sidebar social subscribe toolbar widget".split()
)
#: The same for what readers write and for other articles, where an ``article`` isn't the page's own.
_OTHER_WORDS = frozenset("comment comments disqus related replies".split())
#: A name that begins with one of these tells of a layout, not of its own contents.
_LAYOUT_WORDS = frozenset("has no with without is".split())


def side_matter(attributes: str) -> int:
    """-1 if the names in an element's attributes tell of side matter, -2 for readers' or other articles, else 0."""
    found = 0
    for match in _NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            words = re.split("[-_]+", name)
            if words[0] in _LAYOUT_WORDS:
                continue
            if not _OTHER_WORDS.isdisjoint(words):
                return -2
            if not _SIDE_WORDS.isdisjoint(words):
                found = -1
    return found


class Block(NamedTuple):
    place: int
    words: int
    linked: float
    text: str


def text_blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page in order, with references decoded and white space reduced."""
    blocks: list[Block] = []
    parts: list[str] = []
    opened: list[tuple[str, int]] = []
    linked = links = at = 0

    def close_block() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            blocks.append(Block(opened[-1][1] if opened else 0, len(words), min(1.0, linked / len(words)), " ".join(words)))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
            if links:
                linked += len(parts[-1].split())
        at = token.end()
        name = (token[3] or token[1] or "").lower()
        if name in _INLINE:
            if name == "a":
                links = 0 if token[2] else 1
            elif name == "br":
                parts.append(" ")
            continue
        if not name or token[1]:
            if token[1]:
                close_block()
            continue
        close_block()
        links = 0
        if name not in _CONTAINERS:
            continue
        if token[2]:
            for i in range(len(opened) - 1, -1, -1):
                if opened[i][0] == name:
                    del opened[i:]
                    break
        elif not token[4].endswith("/"):
            place = opened[-1][1] if opened else 0
            named = side_matter(token[4]) if name != "body" else 0
            if named:
                place = min(place, named)
            elif name in ("article", "main"):
                # A wrapper's name may tell of its layout, so the article in it still counts.
                place = 1 if place > -2 else place
            elif name in _SIDE and not (name == "header" and place > 0):
                place = -2
            opened.append((name, place))
    parts.append(page[at:])
    close_block()
    return blocks


def block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    sizes = [(0, 0.0), *((b.words, b.linked) for b in blocks), (0, 0.0)]
    return [(max(b.place, -1), *sizes[i + 1], *sizes[i], *sizes[i + 2]) for i, b in enumerate(blocks)]


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A decision tree as nested ``(feature, limit, at most, above)``; a leaf is True or False."""
    if depth == 0 or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            left = rows[:, feature] <= limit
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (left, ~left))
            best = min(best, (impurity, feature, float(limit)))
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    _, feature, limit = best
    left = rows[:, feature] <= limit
    return feature, limit, fit_tree(rows[left], labels[left], depth - 1), fit_tree(rows[~left], labels[~left], depth - 1)


def in_main_text(tree, features: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        feature, limit, low, high = tree
        tree = low if features[feature] <= limit else high
    return tree


def extract_main_text(pages: DataFrame, html_column: str = "html", labelled: str = LABELLED_BLOCKS) -> DataFrame:
    """``pages`` with the html replaced by ``text`` and its length ``n_chars``, row by row.

    Null and empty pages, and pages without an article, give an empty text.
    Unclosed tags, comments and scripts end with the page.  Nothing is cut off,
    and repeated rows give repeated results.
    """
    table = np.array([line.split() for line in labelled.strip().splitlines()], dtype=float)
    tree = fit_tree(table[:, :-1], table[:, -1])
    kept = [f for f in pages.schema.fields if f.name not in (html_column, "text", "n_chars")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch = whole.slice(i, 500)
                texts = []
                for page in batch.column(batch.num_columns - 1).to_pylist():
                    blocks = text_blocks(page or "")
                    texts.append("\n".join(b.text for b, f in zip(blocks, block_features(blocks), strict=True) if in_main_text(tree, f)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    names=[*(f.name for f in kept), "text", "n_chars"],
                )

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "text string, n_chars long"])
    return pages.select(*(f"`{f.name}`" for f in kept), html_column).mapInArrow(extract, schema)


def page_text_report(spark, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
