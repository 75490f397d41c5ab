"""Removal of long byte strings that occur more than once in a corpus.

Sorting all suffixes of a corpus in one place doesn't scale, so passages that
can hold equal strings are brought together first, and suffixes are sorted in
small shards:

1. Every string of the wanted size is named after the smallest hash of the grams
   (shorter strings) in it.  Neighbouring strings mostly share their name, so a
   document falls into runs, each a passage with one name.  Equal strings have
   equal names.  Equal passages are folded into one.
2. Passages of one name go to one task, which cuts them into shards and builds
   each shard's Burrows-Wheeler transform.
3. The transforms are merged without sorting their suffixes again: an interleave
   of the shards is refined symbol by symbol, and the step at which two
   neighbours part tells the length of their common prefix.  Runs of neighbours
   that never part are the repeated strings.
4. A name with too many passages for one task is split by longer grams, down to
   the whole string, where equal strings have been folded already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.llm.near_duplicates import sorted_groups
from tripframe.llm.storage import stored
from tripframe.llm.words import mix

#: Bytes of text that are hashed at once, and of passages whose transforms are merged at once.
BLOCK, BATCH = 4 << 20, 1 << 20
#: Bytes of a shard of passages.
SHARD = 1 << 16
#: Passages of one name that one task compares.
CROWD = 1000

_FACTORS = np.random.default_rng(12).integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_RUN = "first long, last long, name long, content long, again boolean"


def _bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and the offset of each value; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8), at - at[0]


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes (8 or more) that start at each place."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    out = np.ndarray(len(data), "<u8", padded, strides=(1,)) * _FACTORS[0]
    out ^= out >> np.uint64(29)
    width, factor = 8, 1
    while width < size:
        step = min(width, size - width)
        out = out[: len(out) - step] * _FACTORS[factor % 16] + out[step:]
        out ^= out >> np.uint64(31)
        width, factor = width + step, factor + 1
    return out[: max(0, len(data) - size + 1)]


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` values in a row."""
    step = 1
    while step * 2 <= size:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (size - step)], values[size - step :]) if size > step else values


def passage_runs(data: np.ndarray, ends: np.ndarray, size: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(first, last, name, content, again)`` of the runs of strings with one name.

    Strings are given by their first byte and never cross ``ends``.  ``content``
    is a hash of the whole passage, and ``again`` tells that a string may repeat
    inside it.
    """
    grams = size - gram + 1
    for low in range(0, len(data) - size + 1, BLOCK):
        hashes = gram_hashes(data[low : low + BLOCK + size - 1], gram)
        names = _smallest(hashes, grams)
        place = np.arange(low, low + len(names))
        whole = place + size <= ends[np.searchsorted(ends, place, "right")]
        # A document's last strings would reach into the next one, so documents never share a run.
        edges = np.flatnonzero((names[1:] != names[:-1]) | ~whole[1:] | ~whole[:-1]) + 1
        first = np.concatenate(([0], edges))
        last = np.concatenate((edges, [len(names)])) - 1
        first, last = first[whole[first]], last[whole[first]]
        if len(long := np.flatnonzero(last - first >= grams)):
            # Only periodic text has such runs.
            cuts = [np.arange(first[i] + grams, last[i] + 1, grams) for i in long]
            first = np.sort(np.concatenate((first, *cuts)))
            last = np.sort(np.concatenate((last, *(c - 1 for c in cuts))))
        if not len(first):
            continue
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes))))
        ends_of_run = last + grams
        content = mix(sums[ends_of_run] - sums[first] + (last - first).astype(np.uint64)) ^ mix(hashes[first] * _FACTORS[3]) ^ mix(hashes[ends_of_run - 1] * _FACTORS[5])
        name = names[first]
        again = np.array([np.count_nonzero(hashes[a:b] == x) > 1 for a, b, x in zip(first, ends_of_run, name, strict=True)])
        yield first + low, last + low, name.view(np.int64), content.view(np.int64), again


def _runs(size: int, gram: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch = whole.slice(i, 500)
                data, offsets = _bytes(batch.column(2))
                for first, last, *rest in passage_runs(data, offsets[1:], size, gram):
                    row = np.searchsorted(offsets, first, "right") - 1
                    ids = [batch.column(c).take(pa.array(row)) for c in (0, 1)]
                    yield pa.RecordBatch.from_arrays(
                        [*ids, *map(pa.array, (first - offsets[row], last - offsets[row], *rest))], names=["id", "mark", "first", "last", "name", "content", "again"]
                    )

    return cut


def _order(values: np.ndarray) -> np.ndarray:
    """Stable order of small non-negative integers."""
    bits = max(1, int(len(values)).bit_length())
    return np.sort(values.astype(np.int64) << bits | np.arange(len(values))) & ((1 << bits) - 1)


def transform(symbols: np.ndarray, after: np.ndarray, before: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of a shard, and its suffixes in order of their first ``depth`` symbols at least.

    ``after`` and ``before`` lead from each suffix to the one that starts a symbol later or earlier.
    """
    rank, length = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while length < depth:
        rank = np.unique(rank * len(rank) + rank[after], return_inverse=True)[1].astype(np.int64)
        after, length = after[after], length * 2
    suffixes = _order(rank)
    return symbols[before[suffixes]], suffixes


def merge_transforms(shards: list[tuple[np.ndarray, np.ndarray]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of the shards in order, and how many symbols (``depth`` at most) each shares with the one before.

    At first the shards follow each other.  Every turn sorts the interleave by
    the symbols that precede its suffixes, which puts their predecessors in
    order by one symbol more.
    """
    symbols, suffixes = (np.concatenate(x) for x in zip(*shards, strict=True))
    interleave = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s) for s, _ in shards])
    common = np.full(len(symbols), depth)
    common[:1] = 0
    for turn in range(depth):
        merged = np.empty_like(symbols)
        merged[np.argsort(interleave, kind="stable")] = symbols
        order = _order(merged)
        interleave, merged = interleave[order], merged[order]
        group = np.cumsum(common < turn)[order] if turn else np.zeros(len(order), np.int64)
        parted = np.concatenate(([False], (merged[1:] != merged[:-1]) | (group[1:] != group[:-1])))
        common[parted & (common == depth)] = turn
    out = np.empty_like(suffixes)
    out[np.argsort(interleave, kind="stable")] = suffixes
    return out, common


def repeated_starts(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Places in ``data`` of the strings of ``size`` bytes that occur more than once; all values are at least that long.

    A symbol is a string of ``size / depth`` bytes.
    """
    step = max(d for d in range(1, min(64, size) + 1) if size % d == 0)
    depth = size // step
    hashes = gram_hashes(data, step) if step >= 8 else _short_grams(data, step)
    symbols = np.unique(hashes, return_inverse=True)[1].astype(np.int64)
    shards, start = [], 0
    sizes = np.diff(offsets)
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SHARD, "right")) - 1)
        # Each value is a ring for every remainder of its places, so that every suffix has one before and one after.
        value = np.repeat(np.arange(start, end), sizes[start:end] - step + 1)
        number = np.arange(len(value)) - np.repeat(np.cumsum(sizes[start:end] - step + 1) - (sizes[start:end] - step + 1), sizes[start:end] - step + 1)
        count = sizes[value] - step + 1
        base = np.arange(len(value)) - number
        after = base + np.where(number + step < count, number + step, number % step)
        before = np.empty_like(after)
        before[after] = np.arange(len(after))
        places = offsets[value] + number
        bwt, suffixes = transform(symbols[places], after, before, depth)
        shards.append((bwt, places[suffixes]))
        start = end
    suffixes, common = merge_transforms(shards, depth)
    whole = suffixes + size <= offsets[np.searchsorted(offsets, suffixes, "right")]
    # Of suffixes with equal strings, those that run over the end of their value don't count.
    group = np.cumsum(common < depth)[whole]
    return np.sort(suffixes[whole][np.bincount(group)[group] > 1])


def _short_grams(data: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(len(data) - size + 1, np.uint64)
    for i in range(size):
        out = out << np.uint64(8) | data[i : i + len(out)]
    return out


def _compare(size: int):
    """Ranges of strings in each passage that occur elsewhere among the passages of its name."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, room = [], 0
        for group in sorted_groups(batches, 1):
            held.append(group)
            room += group["body"].nbytes
            if room >= BATCH:
                yield ranges(pa.concat_tables(held))
                held, room = [], 0
        if held:
            yield ranges(pa.concat_tables(held))

    def ranges(passages: pa.Table) -> pa.RecordBatch:
        data, offsets = _bytes(passages["body"])
        places = repeated_starts(data, offsets, size)
        row = np.searchsorted(offsets, places, "right") - 1
        new = np.concatenate(([True], (np.diff(places) > 1) | (np.diff(row) > 0))) if len(places) else np.zeros(0, bool)
        first, last = np.flatnonzero(new), np.concatenate((np.flatnonzero(new)[1:], [len(places)]))[: int(new.sum())] - 1
        row = row[first]
        columns = [passages[c].combine_chunks().take(pa.array(row)) for c in ("name", "content")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(places[first] - offsets[row]), pa.array(places[last] - offsets[row])], names=["name", "content", "first", "last"])

    return compare


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, contents, sizes, bodies, held = [], [], [], [], 0
        for i in range(batch.num_rows):
            body = batch.column(0)[i].as_buffer()
            for part in batch.column(1)[i].as_py():
                names.append(part["name"])
                contents.append(part["content"])
                sizes.append(part["size"])
                bodies.append(body[part["start"] : part["end"]].to_pybytes())
                held += len(bodies[-1])
            if held > 8 << 20 or i == batch.num_rows - 1:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip((names, contents, sizes, bodies), kinds, strict=True)], names=["name", "content", "size", "body"]
                )
                names, contents, sizes, bodies, held = [], [], [], [], 0


def _repeated_ranges(values: DataFrame, size: int, gram: int, crowd: int) -> DataFrame:
    """``(id, mark, first, last)``: ranges of strings in ``values(id, mark, body)`` that occur more than once."""
    kind = values.schema["id"].dataType.simpleString()
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = stored(values.mapInArrow(_runs(size, gram), f"id {kind}, mark long, {_RUN}"))
    passages = runs.groupBy("name", "content").agg(
        F.count("*").alias("copies"), F.max("again").alias("again"), F.min(F.struct("mark", "first", "last", "id")).alias("one")
    )
    passages = stored(passages)
    whole = passages.where("copies > 1").select("name", "content", "copies", F.array(F.struct(F.lit(0).cast("long").alias("first"), F.lit(None).cast("long").alias("last"))).alias("ranges"))
    verdicts = whole
    if gram < size:
        sizes = passages.groupBy("name").agg(F.count("*").alias("size"), F.max("again").alias("any")).where("size > 1 OR any").drop("any")
        wanted = passages.join(sizes, "name")
        part = F.struct("name", "content", "size", F.col("one.first").alias("start"), (F.col("one.last") + size).alias("end"))
        wanted = wanted.groupBy(F.col("one.mark").alias("mark"), F.col("one.id").alias("id")).agg(F.collect_list(part).alias("parts"))
        own = values.withColumnsRenamed({"id": "own_id", "mark": "own_mark"})
        bodies = own.join(wanted, (F.col("own_mark") == F.col("mark")) & F.col("own_id").eqNullSafe(F.col("id"))).select("body", "parts")
        bodies = stored(bodies.mapInArrow(_slices, "name long, content long, size long, body binary"))
        few = bodies.where(F.col("size") <= crowd).select("name", "content", "body").repartition(tasks, "name").sortWithinPartitions("name")
        found = few.mapInArrow(_compare(size), "name long, content long, first long, last long")
        crowded = bodies.where(F.col("size") > crowd)
        if not crowded.isEmpty():
            longer = size if size - gram <= size // 4 else (gram + size) // 2
            deeper = _repeated_ranges(crowded.select(F.col("name").alias("id"), F.col("content").alias("mark"), "body"), size, longer, crowd)
            found = found.union(deeper.select(F.col("id").alias("name"), F.col("mark").alias("content"), "first", "last"))
        found = found.groupBy("name", "content").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
        single = passages.where("copies = 1").select("name", "content", "copies")
        verdicts = whole.union(single.join(found, ["name", "content"]))
    verdicts = stored(verdicts)
    # A passage with very many copies is sent to all tasks; there can be a thousand of them at most.
    often = runs.count() // 1000
    rare = runs.join(verdicts.where(F.col("copies") <= often).hint("shuffle_merge"), ["name", "content"])
    common = runs.join(F.broadcast(verdicts.where(F.col("copies") > often)), ["name", "content"])
    ranges = rare.unionByName(common).select("id", "mark", F.col("first").alias("start"), "last", F.explode("ranges").alias("range"))
    last = F.when(F.col("range.last").isNull(), F.col("last")).otherwise(F.col("start") + F.col("range.last"))
    return ranges.select("id", "mark", (F.col("start") + F.col("range.first")).alias("first"), last.alias("last"))


def _without(size: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                spans, kept, lengths = [], [], []
                for i in range(batch.num_rows):
                    body = batch.column(1)[i].as_py() or b""
                    own: list[list[int]] = []
                    for r in sorted(batch.column(2)[i].as_py() or [], key=lambda r: r["first"]):
                        if own and r["first"] <= own[-1][1]:
                            own[-1][1] = max(own[-1][1], r["last"] + size)
                        else:
                            own.append([r["first"], r["last"] + size])
                    cuts = [0, *(x for span in own for x in span), len(body)]
                    kept.append(b"".join(body[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
                    spans.append([{"start": a, "end": b} for a, b in own])
                    lengths.append(len(body))
                kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(lengths, pa.int64()), pa.array(spans, kinds), pa.array(kept, pa.binary())], names=["id", "n_bytes", "removed", "kept"]
                )

    return remove


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 400, gram: int | None = None, crowd: int = CROWD) -> DataFrame:
    """Each text as UTF-8 bytes without those covered by a string of ``size`` bytes that also starts elsewhere.

    Returns ``key, n_bytes, removed, kept``: the removed ranges ``(start, end)``
    and the bytes left, as binary since a range may cut a character.  All places
    of a repeated string are removed, the first one too, and strings are judged
    on the original texts.

    * Null texts count as empty; texts below ``size`` bytes stay as they are.
    * Strings never cross documents, but may overlap themselves in one.
    * Repeated rows are documents of their own, so long ones empty each other.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(F.col(key), F.col(text)).alias("mark"), F.col(text).cast("binary").alias("body"))
    found = _repeated_ranges(rows, size, gram or max(8, size * 8 // 25), crowd)
    found = found.groupBy(F.col("id").alias("own_id"), F.col("mark").alias("own_mark")).agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    joined = rows.join(found, (F.col("mark") == F.col("own_mark")) & F.col("id").eqNullSafe(F.col("own_id")), "left").select("id", "body", "ranges")
    return joined.mapInArrow(_without(size), f"id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", key)


def repeated_bytes_report(spark, data_dir: str) -> DataFrame:
    """Every document with the number of bytes and ranges that repeat in the corpus, and a checksum of the rest."""
    left = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
