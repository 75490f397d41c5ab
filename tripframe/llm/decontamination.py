"""Benchmark items that leaked into training documents, copied or edited.

Runs of three words that are rare by the corpus's own word counts are seeds.  A
document that holds a seed of an item is aligned with that item around it
(Smith-Waterman over words), so changed, dropped and added words are tolerated.

The benchmark is the stated query set: it is read in blocks of bounded size, and
each block meets every document where that document is stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.llm.words import mix, word_hashes

#: Benchmark text, in bytes, that is sent to the executors at once.
BLOCK_BYTES = 16 << 20
SEED_WORDS = 3
#: A seed's words meet by chance at most once in so many places.
RARE = 1e-7
MATCH, CHANGE, GAP = 1.0, -0.5, 0.5


class Items(NamedTuple):
    ids: list
    words: np.ndarray
    first: np.ndarray  # each item's first word
    seeds: np.ndarray  # sorted hashes
    places: np.ndarray  # of each seed in words


def _runs(words: np.ndarray) -> np.ndarray:
    n = max(0, len(words) - SEED_WORDS + 1)
    out = np.zeros(n, np.uint64)
    for j in range(SEED_WORDS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[j : j + n])
    return out


def _word_chances(texts: DataFrame, known: np.ndarray) -> np.ndarray:
    """How large a share of all words in the corpus each known word is."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        total = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            own = word_hashes(batch.column(0), marks=False)[0]
            at = np.minimum(np.searchsorted(words, own), len(words) - 1)
            total[:-1] += np.bincount(at[words[at] == own], minlength=len(words))
            total[-1] += len(own)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["word", "n"])

    counts = np.zeros(len(known) + 1)
    # At most one row per word of the block.
    for word, n in texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return (counts[:-1] + 1) / (counts[-1] + 1)


def _prepare(rows: list, texts: DataFrame) -> Items:
    words, first = word_hashes(pa.array([r[1] for r in rows], pa.string()), marks=False)
    known, own = np.unique(words, return_inverse=True)
    chance = np.log(_word_chances(texts, known))[own] if len(known) else np.zeros(0)
    runs = _runs(words)
    weight = sum((chance[j : j + len(runs)] for j in range(SEED_WORDS)), np.zeros(len(runs)))
    chosen = []
    for a, b in zip(first[:-1], first[1:] - SEED_WORDS + 1, strict=True):
        if b > a:
            # An item of common words only is still found by the rarest quarter of its runs.
            chosen.append(a + np.flatnonzero(weight[a:b] <= max(np.log(RARE), np.quantile(weight[a:b], 0.25))))
    places = np.concatenate(chosen) if chosen else np.zeros(0, np.int64)
    order = np.argsort(runs[places], kind="stable")
    return Items([r[0] for r in rows], words, first, runs[places][order], places[order])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of two word sequences, and where it ends in ``passage``."""
    slope = np.arange(len(passage) + 1) * GAP
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        new = np.maximum(row - GAP, 0.0)
        np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, CHANGE), out=new[1:])
        row = np.maximum.accumulate(new + slope) - slope
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


def _matches(words: np.ndarray, items: Items, least: float) -> Iterator[tuple]:
    """``(item, score, first word, word after the last)`` for the items found in one document."""
    runs = _runs(words)
    low = np.searchsorted(items.seeds, runs, "left")
    high = np.searchsorted(items.seeds, runs, "right")
    hits = np.flatnonzero(high > low)
    if not len(hits):
        return
    many = high[hits] - low[hits]
    at = np.repeat(hits, many)
    place = items.places[np.repeat(low[hits], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
    item = np.searchsorted(items.first, place, "right") - 1
    size = items.first[item + 1] - items.first[item]
    start = at - (place - items.first[item])
    order = np.lexsort((start, item))
    best: dict = {}
    window = None
    for i in [*order, None]:
        spare = 0 if i is None else int(size[i]) // 4 + 2
        bounds = None if i is None else [int(item[i]), max(0, int(start[i]) - spare), min(len(words), int(start[i] + size[i]) + spare)]
        if window and bounds and bounds[0] == window[0] and bounds[1] <= window[2]:
            window[2] = max(window[2], bounds[2])
            continue
        if window:
            own = items.words[items.first[window[0]] : items.first[window[0] + 1]]
            score, end = align(own, words[window[1] : window[2]])
            if score / len(own) >= max(least, best.get(window[0], (0.0,))[0]):
                back = align(own[::-1], words[window[1] : window[1] + end][::-1])[1]
                best[window[0]] = (score / len(own), window[1] + end - back, window[1] + end)
        window = bounds
    for k, found in best.items():
        yield items.ids[k], *found


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", least: float = 0.35) -> DataFrame:
    """``key, item, score, start_word, end_word`` for every document that holds a benchmark item.

    ``score`` is the alignment's share of a perfect copy, 1 for a verbatim one;
    pairs under ``least`` don't count (chance alignments stay under 0.25).  Words are compared without ASCII
    punctuation and with A-Z in lower case.  If an item occurs more than once
    in a document, its best place is given.

    Null and empty texts match nothing, and neither do items of fewer than
    three words.  Repeated documents and items are each reported.
    """
    spark = docs.sparkSession
    kind, item_kind = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    rows = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    blocks = (rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("text", "item"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(tuple(_prepare([tuple(r) for r in own.collect()], docs.select(text))))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = Items(*shared.value)
            for batch in batches:
                words, first = word_hashes(batch.column(1), marks=False)
                out = [
                    (batch.column(0)[d].as_py(), *match)
                    for d in range(batch.num_rows)
                    for match in _matches(words[first[d] : first[d + 1]], items, least)
                ]
                columns = list(zip(*out, strict=True)) or [()] * 5
                types = (batch.schema.field(0).type, None, pa.float64(), pa.int64(), pa.int64())
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=["a", "b", "score", "start_word", "end_word"])

        found.append(docs.select(key, text).mapInArrow(search, f"a {kind}, b {item_kind}, score double, start_word long, end_word long"))
    return reduce(DataFrame.union, found).withColumnsRenamed({"a": key, "b": item})


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = find_leaks(docs, benchmark, key, **options).select(F.col(key).alias("_leaked")).distinct()
    return docs.join(leaked, docs[key] == leaked["_leaked"], "left_anti")


def leak_report(spark, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the alignment."""
    return find_leaks(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")))
