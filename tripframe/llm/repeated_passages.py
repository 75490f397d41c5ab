"""Near-duplicate passages of documents, found by compact windows.

A document is its sequence of shingles, runs of a few words.  Every run of
shingles has one of smallest hash.  All runs that share one such shingle form a compact window:
they lie between the nearest smaller hashes to its left and right, the bounds of
its subtree in the Cartesian tree of the hashes.  So a document needs about two
windows per run length instead of one signature per run.

Two similar passages differ in few places, so they have a run of some length in
common, and with it the shingle of smallest hash.  Windows of different documents
that share a smallest hash are joined, the texts around them are compared, and
passages with enough common shingles are reported.

At first each window meets only the first document of its hash.  Where three or
more documents have a hash and a window reaches beyond the passages found so
far, the contents of all its windows are compared.  Each stretch that is still
open gets one partner, not all pairs.  Large groups are split first: two similar
passages share one of their rarest shingles, so only windows that have such a
shingle in common meet.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripframe.llm.near_duplicates import sorted_groups
from tripframe.llm.storage import cut_lineage, stored
from tripframe.llm.words import mix, shingle_hashes, word_counts, word_hashes

WIDTH = 5
#: Words of the shingles whose hashes make the windows; longer ones recur less by chance, but make more windows.
ANCHOR = 12
#: How far a window reaches from its smallest hash, in least passage lengths.
REACH = 1
#: Windows of one hash that are compared at once; larger groups are split by rare shingles.
BLOCK = 250
#: Areas of one document that are cut from its text at once.
AREAS = 1000
#: Windows whose shared shingles are counted together.
BATCH = 4000


def _window_minima(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values."""
    step = 1
    while step * 2 <= size:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[: len(values) - (size - step)], values[size - step :]) if size > step else values


def compact_windows(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(centre, left, right)`` of every window of at least ``size`` values.

    The value at ``centre`` is the smallest (the leftmost of equal ones) from
    ``left`` to ``right``, and neither bound can be moved outwards.  A value of
    0 separates documents.
    """
    none = np.zeros(0, np.int64)
    if len(values) < size:
        return none, none, none
    # Only the minimum of some run of the given size can have a window that long.
    low = _window_minima(values, size, np.minimum)
    around = _window_minima(np.concatenate((np.zeros(size - 1, np.uint64), low, np.zeros(size - 1, np.uint64))), size, np.maximum)
    centre = np.flatnonzero((values == around) & (values > 0))
    own = values[centre]
    levels = [values]
    gaps = np.flatnonzero(values == 0)
    longest = int(np.diff(gaps).max()) if len(gaps) > 1 else len(values)
    while (1 << len(levels)) <= longest:
        step = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
    left, right = centre.copy(), centre.copy()
    for j in range(len(levels) - 1, -1, -1):
        step = 1 << j
        at = np.minimum(right + 1, len(levels[j]) - 1)
        right += step * ((right + step < len(values)) & (levels[j][at] >= own))
        at = np.maximum(left - step, 0)
        left -= step * ((left >= step) & (levels[j][np.minimum(at, len(levels[j]) - 1)] > own))
    keep = right - left + 1 >= size
    return centre[keep], left[keep], right[keep]


def common_run(size: int, similarity: float) -> int:
    """Shingles in a row that two similar passages of ``size`` shingles or more have in common at least.

    Each place where they part takes ``WIDTH - 1`` shingles or more from either
    side, so longer passages may part in more places.  Phrases that a passage
    repeats may take fewer.
    """
    lost = WIDTH - 1
    least, places = size, 0
    while similarity < 1:
        places += 1
        needed = max(size, ceil(lost * places * (1 + similarity) / (1 - similarity) - 1e-6))
        least = min(least, ceil((needed - lost * places) / (places + 1)))
        if needed > size:
            break
    return max(1, least)


def _windows(words: int, similarity: float):
    size = words - WIDTH + 1
    run = common_run(size, similarity) + WIDTH - 1
    anchor = min(ANCHOR, run)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch = whole.slice(i, 500)
                hashes, first = word_hashes(batch.column(1))
                shingles, begin, end = shingle_hashes(hashes, first, anchor)
                long = np.flatnonzero(np.diff(first) >= words)
                if not len(long):
                    continue
                lengths = end[long] - begin[long]
                starts = np.cumsum(lengths + 1) - lengths
                tokens = np.zeros(starts[-1] + lengths[-1] + 1, np.uint64)
                for s, d in zip(starts, long, strict=True):
                    tokens[s : s + end[d] - begin[d]] = shingles[begin[d] : end[d]] | np.uint64(1)
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tokens)))
                values = np.where(tokens > 0, mix(tokens) | np.uint64(1), np.uint64(0))
                centre, _, _ = compact_windows(values, run - anchor + 1)
                if not len(centre):
                    continue
                doc = np.searchsorted(starts, centre, "right") - 1
                # A stretch that repeats one phrase over and over has one window.
                chain = np.flatnonzero((np.diff(centre, prepend=-1) > anchor) | (np.diff(values[centre], prepend=np.uint64(0)) != 0) | (np.diff(doc, prepend=-1) != 0))
                until = centre[np.append(chain[1:], len(centre)) - 1]
                centre, doc = centre[chain], doc[chain]
                # Passages of the least length around the smallest hash decide; longer ones have others beside it.
                left, right = np.maximum(starts[doc], centre - REACH * size), np.minimum(starts[doc] + lengths[doc] - 1, until + REACH * size)
                # Where a document repeats a shingle, one of its places with equal surroundings does.
                around = sums[right + 1] - sums[left]
                order = np.lexsort((around, values[centre], doc))
                new = np.any([np.diff(x[order], prepend=~x[order[:1]]) != 0 for x in (doc, values[centre], around)], axis=0)
                centre, left, right, doc = (x[order[new]] for x in (centre, left, right, doc))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).take(pa.array(long[doc])) for c in (0, 2)),
                        pa.array(values[centre].view(np.int64)),
                        *(pa.array((x - starts[doc]).astype(np.int32)) for x in (left, right + anchor - WIDTH)),
                    ],
                    names=["id", "mark", "low", "first", "last"],
                )

    return cut


def _together(windows: list[dict]) -> list[list[int]]:
    """Areas of two documents where their common windows overlap in both."""
    areas: list[list[int]] = []
    for w in sorted(windows, key=lambda w: (w["first"], w["other_first"])):
        for area in reversed(areas):
            if w["first"] <= area[1] and w["other_first"] <= area[3] and w["other_last"] >= area[2]:
                area[1], area[2], area[3] = max(area[1], w["last"]), min(area[2], w["other_first"]), max(area[3], w["other_last"])
                break
        else:
            areas.append([w["first"], w["last"], w["other_first"], w["other_last"]])
    return areas


def common_passages(own: np.ndarray, other: np.ndarray, size: int, similarity: float) -> Iterator[tuple[int, int, int, int, float]]:
    """``(first, last, other first, other last, similarity)`` of the passages that two shingle sequences share.

    A stretch that is not similar enough as a whole is cut where the two
    sequences part the most, until its pieces are similar or too short.  A
    stretch below ``size`` is widened to it over shingles that differ, as an
    edit near the end of a passage hides the words beyond.
    """
    # Small numbers stand for the shingles, so that a set of them is a row of flags.
    distinct, number = np.unique(np.concatenate((own, other)), return_inverse=True)
    own, other = number[: len(own)], number[len(own) :]
    place = np.full(len(distinct), -1)
    place[other[::-1]] = np.arange(len(other))[::-1]
    shared = np.flatnonzero(place[own] >= 0)
    places = place[own[shared]]

    def flags(shingles: np.ndarray) -> np.ndarray:
        chosen = np.zeros(len(distinct), bool)
        chosen[shingles] = True
        return chosen

    parts = [(0, len(shared))]
    while parts:
        low, high = parts.pop()
        if high - low < similarity * size:
            continue
        first, last = int(shared[low]), int(shared[high - 1])
        mine = flags(own[first : last + 1])
        theirs = np.flatnonzero(mine[other])
        pieces = np.concatenate(([0], np.flatnonzero(np.diff(theirs) > 2 * WIDTH) + 1, [len(theirs)]))
        longest = int(np.diff(pieces).argmax())
        start, end = int(theirs[pieces[longest]]), int(theirs[pieces[longest + 1] - 1])
        if (missing := size - (last - first + 1)) > 0:
            before = min(missing, first, start)
            after = missing - before
            if max(last - len(own), end - len(other)) + after >= 0:
                continue
            first, last, start, end = first - before, last + after, start - before, end + after
            mine = flags(own[first : last + 1])
        facing = flags(other[start : end + 1])
        alike = int(np.count_nonzero(mine & facing)) / int(np.count_nonzero(mine | facing))
        if alike >= similarity:
            yield first, last, start, end, alike
            continue
        steps = np.diff(shared[low:high])
        breaks = steps - 1 + np.abs(np.diff(places[low:high]) - steps)
        cut = low + 1 + (int(breaks.argmax()) if breaks.any() else len(breaks) // 2)
        parts += [(low, cut), (cut, high)]


def _areas(margin: int):
    """One row for each area that two documents seem to share, with its shingle range in both, ``margin`` wider at each end."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (d, max(0, a - margin), b + margin, max(0, x - margin), y + margin)
                for d, windows in enumerate(batch.column(2).to_pylist())
                for a, b, x, y in _together(windows)
            ]
            rows, *bounds = zip(*found, strict=True) if found else [()] * 5
            ids = [batch.column(c).take(pa.array(rows, pa.int64())) for c in (0, 1)]
            yield pa.RecordBatch.from_arrays([*ids, *(pa.array(x, pa.int32()) for x in bounds)], names=["id", "other", "first", "last", "other_first", "other_last"])

    return place


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each area of a text, as they stand there."""
    for whole in batches:
        for i in range(0, whole.num_rows, 50):
            areas, passages = [], []
            for text, wanted in zip(*(whole.slice(i, 50).column(c).to_pylist() for c in (0, 1)), strict=True):
                spans = [m.span() for m in re.finditer(r"[^ \t-\r]+", text)]
                for area in wanted:
                    areas.append(area)
                    passages.append(text[spans[area["low"]][0] : spans[min(area["high"] + WIDTH, len(spans)) - 1][1]])
            if areas:
                rows = pa.array(areas, whole.schema.field(1).type.value_type)
                names = ["own", "id", "other", "first", "other_first"]
                yield pa.RecordBatch.from_arrays([*(rows.field(n) for n in names), pa.array(passages, pa.string())], names=[*names, "passage"])


def _verify(words: int, similarity: float):
    size = words - WIDTH + 1

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch = whole.slice(i, 500)
                (own, begin, end), (other, other_begin, other_end) = (shingle_hashes(*word_hashes(batch.column(c)), WIDTH) for c in (4, 5))
                out, rows = [], []
                for d, (a, c) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)):
                    for first, last, x, y, alike in common_passages(own[begin[d] : end[d]], other[other_begin[d] : other_end[d]], size, similarity):
                        out.append((a + first, a + last + WIDTH, c + x, c + y + WIDTH, alike))
                        rows.append(d)
                ids = [batch.column(c).take(pa.array(rows, pa.int64())) for c in (0, 1)]
                columns = list(zip(*out, strict=True)) or [()] * 5
                kinds = [pa.int64()] * 4 + [pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [*ids, *(pa.array(c, type=t) for c, t in zip(columns, kinds, strict=True))],
                    names=["id", "other", "start_word", "end_word", "other_start_word", "other_end_word", "similarity"],
                )

    return verify


def _half(shingles: np.ndarray) -> np.ndarray:
    """Half of each hash, which does where links are confirmed on the texts; the lowest bit is free for a flag."""
    return (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each window; their lowest bit tells whether they lie outside all passages found so far."""
    for whole in batches:
        for i in range(0, whole.num_rows, 50):
            batch = whole.slice(i, 50)
            shingles, begin, end = shingle_hashes(*word_hashes(batch.column(1)), WIDTH)
            rows, keys, parts = [], [], []
            for d, (windows, found) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)):
                own = _half(shingles[begin[d] : end[d]])
                for passage in found or ():
                    own[passage["start_word"] : passage["end_word"] - WIDTH + 1] &= ~np.uint32(1)
                for w in windows:
                    rows.append(d)
                    keys.append((w["low"], w["rare"], w["size"]))
                    parts.append(own[w["first"] : w["last"] + 1])
            if rows:
                ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)),
                        *(pa.array(x, pa.int64()) for x in zip(*keys, strict=True)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view(np.int32))),
                    ],
                    names=["id", "low", "rare", "size", "shingles"],
                )


def rarest(window: np.ndarray, common: np.ndarray, size: int, similarity: float) -> np.ndarray:
    """Shingles of which two similar passages share one, unless all that they share is ``common``.

    Of two passages, at most a fixed number of shingles is not in the other.  So
    the first shared one, in any order of all shingles, is among as many and one
    of either side.  Here common shingles come last, and then are left out.
    """
    apart = int((1 - similarity) / similarity * size + 1e-9) + 1
    distinct = np.unique(window)
    if len(distinct) == len(window) > size > apart:
        order = window | (np.isin(window, common).astype(np.uint64) << np.uint64(32))
        runs = np.lib.stride_tricks.sliding_window_view(order, size)
        distinct = np.unique(np.partition(runs, apart - 1, axis=1)[:, :apart]).astype(np.uint32)
    return distinct[~np.isin(distinct, common)]


def _split(size: int, similarity: float):
    """One row for each rare shingle of a document, with the stretch of its windows there.

    Windows overlap and share most of their shingles, so a row for each of them would repeat one many times.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 50):
                batch = whole.slice(i, 50)
                shingles, begin, end = shingle_hashes(*word_hashes(batch.column(1)), WIDTH)
                windows, parts = [], []
                for d, found in enumerate(batch.column(2).to_pylist()):
                    own = _half(shingles[begin[d] : end[d]])
                    for w in found:
                        parts.append(rarest(own[w["first"] : w["last"] + 1], np.array(w["common"], np.int32).view(np.uint32), size, similarity))
                        windows.append((d, w["first"], w["last"]))
                if any(map(len, parts)):
                    row, first, last = np.repeat(np.array(windows, np.int64), [len(x) for x in parts], axis=0).T
                    rare = np.concatenate(parts).astype(np.int64)
                    order = np.lexsort((first, rare, row))
                    row, rare, first, last = (x[order] for x in (row, rare, first, last))
                    apart = (np.diff(row) != 0) | (np.diff(rare) != 0) | (first[1:] > last[:-1])
                    start = np.concatenate(([0], np.flatnonzero(apart) + 1))
                    columns = [pa.array(rare[start]), *(pa.array(x.astype(np.int32)) for x in (first[start], np.maximum.reduceat(last, start)))]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row[start])), *columns], names=["id", "rare", "first", "last"])

    return split


def promising(groups: np.ndarray, lengths: np.ndarray, shingles: np.ndarray, size: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """``(alive, later)``: windows that can share a passage within their group, and those that can share an open one with an earlier window.

    Such a window has a run of ``size`` shingles of which enough are in other
    windows of the group.  As those may drop out too, this is repeated until none does.
    """
    least = ceil(similarity * size)
    n = len(lengths)
    window = np.repeat(np.arange(n), lengths)
    tokens = (groups[window].astype(np.uint64) << np.uint64(32)) | (shingles >> np.uint32(1))
    order = np.argsort(tokens, kind="stable")
    holder = window[order]
    new = np.flatnonzero(np.concatenate(([True], np.diff(tokens[order]) > 0)))
    number = np.empty(len(tokens), np.int64)
    number[order] = np.repeat(np.arange(len(new)), np.diff([*new, len(tokens)]))
    starts = np.arange(max(0, len(tokens) - size + 1))
    starts = starts[window[starts] == window[starts + size - 1]]

    def runs(chosen: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(chosen)))
        return starts[sums[starts + size] - sums[starts] >= least]

    alive, before = np.ones(n, bool), n + 1
    while alive.sum() < before:
        before = alive.sum()
        first = np.minimum.reduceat(np.where(alive[holder], holder, n), new)[number]
        last = np.maximum.reduceat(np.where(alive[holder], holder, -1), new)[number]
        alive &= np.bincount(window[runs(first < last)], minlength=n) > 0
    earlier = first < window
    dense = runs(earlier)
    free = np.concatenate(([0], np.cumsum(earlier & (shingles & np.uint32(1) > 0))))
    return alive, alive & (np.bincount(window[dense[free[dense + size] > free[dense]]], minlength=n) > 0)


def block_partners(ids: list, sides: np.ndarray, windows: list[np.ndarray], later: np.ndarray, size: int, similarity: float) -> Iterator[tuple[int, int]]:
    """``(window, earlier window)`` for each open stretch that one of the windows ``later`` shares with one of a smaller id.

    Windows are in order of their ids.  Those of the same side are not compared, unless it is side 2.
    """
    least = ceil(similarity * size)
    ends = np.cumsum([0, *map(len, windows)])
    every = np.concatenate(windows)
    tokens, number = np.unique(every >> np.uint32(1), return_inverse=True)
    n = len(windows)
    # For every shingle, the windows that hold it.
    held = np.unique(number * n + np.repeat(np.arange(n), np.diff(ends)))
    starts, holders = np.searchsorted(held, np.arange(len(tokens) + 1) * n), held % n

    def holding(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows that hold each of the shingles, and the place of that shingle."""
        counts = starts[shingles + 1] - starts[shingles]
        place = np.repeat(np.arange(len(shingles)), counts)
        return holders[(starts[shingles] - np.cumsum(counts) + counts)[place] + np.arange(len(place))], place

    for i in later:
        own = number[ends[i] : ends[i + 1]]
        free = (windows[i] & np.uint32(1)).astype(bool)
        shared = np.bincount(holding(np.unique(own[free]))[0], minlength=n) > 0
        shared[i:] = False
        if not shared.any():
            continue
        shared &= (sides != sides[i]) | (sides == 2)
        shared &= np.bincount(holding(np.unique(own))[0], minlength=n) >= least
        others = np.array([j for j in np.flatnonzero(shared) if ids[j] != ids[i]], np.int64)
        if not len(others):
            continue
        row = np.full(n, -1)
        row[others] = np.arange(len(others))
        common = np.zeros((len(others), len(own)), bool)
        held_by, at = holding(own)
        known = row[held_by] >= 0
        common[row[held_by[known]], at[known]] = True
        # Only runs of the least length with enough common shingles can belong to a passage.
        sums = np.pad(np.cumsum(common, axis=1), ((0, 0), (1, 0)))
        dense = sums[:, size:] - sums[:, :-size] >= least
        edges = np.zeros((len(others), len(own) + 1), np.int32)
        edges[:, : dense.shape[1]] += dense
        edges[:, size : size + dense.shape[1]] -= dense
        common &= np.cumsum(edges, axis=1)[:, :-1] > 0
        while (gain := (common & free).sum(axis=1)).any():
            best = int(gain.argmax())
            j = others[best]
            new = False
            for first, last, *_ in common_passages(own, number[ends[j] : ends[j + 1]], size, similarity):
                new |= bool((common[best] & free)[first : last + 1].any())
                free[first : last + 1] = False
            common[best] = False
            if new:
                yield i, int(j)


def _open_links(size: int, similarity: float):
    def links(blocks: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_tables(blocks).append_column("block", pa.array(np.repeat(np.arange(len(blocks)), [len(b) for b in blocks])))
        rows = rows.sort_by([("block", "ascending"), ("id", "ascending")]).combine_chunks()
        lists, sides, group = rows["shingles"].combine_chunks(), rows["side"].to_numpy(), rows["block"].to_numpy()
        flat, lengths = lists.flatten().to_numpy().view(np.uint32), lists.value_lengths().to_numpy()
        ends = np.concatenate(([0], np.cumsum(lengths)))
        alive, later = promising(group, lengths, flat, size, similarity)
        kept = np.flatnonzero(alive & np.isin(group, group[later]))
        for block in np.split(kept, np.flatnonzero(np.diff(group[kept])) + 1) if len(kept) else ():
            windows = [flat[ends[k] : ends[k + 1]] for k in block]
            found = list(block_partners(rows["id"].take(pa.array(block)).to_pylist(), sides[block], windows, np.flatnonzero(later[block]), size, similarity))
            if found:
                yield pa.RecordBatch.from_arrays([rows["id"].combine_chunks().take(pa.array(block[list(x)])) for x in zip(*found, strict=True)], names=["id", "other"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for block in sorted_groups(batches, 4):
            held.append(block)
            n += len(block)
            if n >= BATCH:
                yield from links(held)
                held, n = [], 0
        if held:
            yield from links(held)

    return compare


def _links_beyond(shared: DataFrame, found: DataFrame, texts: DataFrame, size: int, similarity: float) -> tuple[DataFrame, DataFrame]:
    """``(id, other)`` of documents that share more than the passages found so far tell, and the texts of all that may."""
    kind = texts.schema["id"].dataType.simpleString()
    passages = found.groupBy("id").agg(F.collect_set(F.struct("start_word", "end_word")).alias("found"))
    covered = F.exists("found", lambda p: (p.start_word <= F.col("first")) & (p.end_word >= F.col("last") + WIDTH))
    crowded = shared.where("size > 2 AND id > other.id").join(passages, "id", "left").where(~F.coalesce(covered, F.lit(False))).select("low").distinct()
    members = stored(shared.where("size > 2").join(crowded, "low", "left_semi"))
    # Few documents are left here, so their texts are set aside for the steps below.
    texts = stored(texts.join(members.select("id").distinct(), "id", "left_semi"))

    def contents(windows: DataFrame) -> DataFrame:
        wanted = windows.groupBy("id").agg(F.collect_list(F.struct("low", "rare", "size", "first", "last")).alias("windows")).join(passages, "id", "left")
        return texts.join(wanted, "id").select("id", "text", "windows", "found").mapInArrow(_contents, f"id {kind}, low long, rare long, size long, shingles array<int>")

    whole = F.lit(0).cast("long").alias("rare")
    large = members.where(F.col("size") > BLOCK)
    # What all windows of a large group have in common, its first document has too; that one has been compared with all others.
    common = contents(large.where("id = other.id AND first = other.first").select("id", "low", whole, "size", "first", "last")).groupBy("low").agg(F.first(F.transform("shingles", lambda x: x.bitwiseOR(F.lit(1)))).alias("common"))
    rare = (
        texts.join(large.join(common, "low").groupBy("id").agg(F.collect_list(F.struct("first", "last", "common")).alias("windows")), "id")
        .select("id", "text", "windows")
        .mapInArrow(_split(size, similarity), f"id {kind}, rare long, first int, last int")
    )
    rare = stored(rare)
    together = rare.groupBy("rare").agg(F.count("*").alias("size"), F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    windows = members.where(F.col("size") <= BLOCK).select("id", "low", whole, "size", "first", "last").union(rare.join(together, "rare").select("id", F.lit(0).cast("long"), "rare", "size", "first", "last"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.hash("id"), blocks)
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    dealt = contents(windows).select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
        "low", "rare", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", side.alias("side"), "shingles"
    )
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(tasks, "low", "rare", "i", "j").sortWithinPartitions("low", "rare", "i", "j")
    return cut_lineage(dealt.mapInArrow(_open_links(size, similarity), f"id {kind}, other {kind}").distinct()), texts


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(word_counts(batch.column(2)))], names=["id", "mark", "n"])


def _copies(marked: DataFrame, words: int) -> DataFrame:
    """One passage, the whole text, for each document whose text an earlier one has."""
    kind = marked.schema["id"].dataType.simpleString()
    counted = marked.select("id", "mark", "text").mapInArrow(_lengths, f"id {kind}, mark long, n long").where(F.col("n") >= words)
    # Equal texts are equally long, so only one side counts its words.
    first = marked.where("text IS NOT NULL").groupBy("mark").agg(F.min("id").alias("other"), F.countDistinct("id").alias("copies")).where("copies > 1").drop("copies")
    start = F.lit(0).cast("long")
    return counted.join(first, "mark").where("id > other").select("id", "other", start, "n", start, "n", F.lit(1.0))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``words`` words that a document shares with one of a smaller key.

    Returns ``key, first_<key>, start_word, end_word, first_start_word,
    first_end_word, similarity``; ends are exclusive and similarity is that of
    the shingle sets.  Of a passage that many documents share, each is given with
    one earlier document, and with others only where these share more of it.

    Null, empty and short texts share nothing, and rows with a null key are left
    out.  Repeated rows count as one document, whose passages are given once.
    """
    kind = docs.schema[key].dataType.simpleString()
    result = f"id {kind}, other {kind}, start_word long, end_word long, other_start_word long, other_end_word long, similarity double"
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    marked = texts.withColumn("mark", F.xxhash64("text"))
    windows = marked.mapInArrow(_windows(words, similarity), f"id {kind}, mark long, low long, first int, last int")
    # Of equal texts, only the first one's windows are compared.
    alike = Window.partitionBy("low")
    first_copy = F.min("id").over(alike.orderBy("mark").rangeBetween(Window.currentRow, Window.currentRow))
    windows = windows.withColumn("first_copy", first_copy).where("id = first_copy").drop("mark", "first_copy")
    # One pass over the windows, which are small rows, finds the first document of each hash.
    shared = stored(
        windows.select(
            "*", F.min(F.struct("id", "first", "last")).over(alike).alias("other"), F.max("id").over(alike).alias("most"), F.count("*").over(alike).alias("size")
        )
        .where("most > other.id")
        .drop("most")
    )
    pairs = (
        shared.where("id <> other.id")
        .groupBy("id", F.col("other.id").alias("other"))
        .agg(F.collect_list(F.struct("first", "last", F.col("other.first").alias("other_first"), F.col("other.last").alias("other_last"))).alias("windows"))
    )
    areas = stored(pairs.mapInArrow(_areas(ceil((1 - similarity) * words)), f"id {kind}, other {kind}, first int, last int, other_first int, other_last int"))
    # Both sides fetch their words in one join, and only the words inside the areas travel on.
    pair = ["id", "other", "first", "other_first"]
    own = areas.select("id", F.struct(F.lit(True).alias("own"), *pair, F.col("first").alias("low"), F.col("last").alias("high")).alias("area"))
    facing = areas.select(F.col("other").alias("id"), F.struct(F.lit(False).alias("own"), *pair, F.col("other_first").alias("low"), F.col("other_last").alias("high")).alias("area"))
    part = F.floor(F.row_number().over(Window.partitionBy("id").orderBy("area.low")) / AREAS)
    wanted = own.union(facing).withColumn("part", part).groupBy("id", "part").agg(F.collect_list("area").alias("areas"))
    found = (
        texts.join(wanted, "id")
        .select("text", "areas")
        .mapInArrow(_cut, f"own boolean, id {kind}, other {kind}, first int, other_first int, passage string")
        .groupBy(pair)
        .agg(F.max(F.when(F.col("own"), F.col("passage"))).alias("passage"), F.max(F.when(~F.col("own"), F.col("passage"))).alias("other_passage"))
        .select("id", "other", "first", "other_first", "passage", "other_passage")
        .mapInArrow(_verify(words, similarity), result)
    )
    found = stored(found.distinct())
    links, texts = _links_beyond(shared, found, texts, words - WIDTH + 1, similarity)
    whole = links.join(texts.toDF("id", "passage"), "id").join(texts.toDF("other", "other_passage"), "other")
    more = whole.select("id", "other", F.lit(0).alias("first"), F.lit(0).alias("other_first"), "passage", "other_passage").mapInArrow(_verify(words, similarity), result)
    found = found.join(links, ["id", "other"], "left_anti").union(more.distinct())
    found = found.union(_copies(marked, words))
    return found.withColumnsRenamed({"id": key, "other": f"first_{key}", "other_start_word": "first_start_word", "other_end_word": "first_end_word"})


def repeated_passage_report(spark, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with an earlier one."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
