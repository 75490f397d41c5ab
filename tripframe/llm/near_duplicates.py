"""Near-duplicate documents by b-bit MinHash.

1. Every document becomes the set of its distinct word shingles.  256 hash
   minima are taken of that set.  32 band keys are made of four minima each, and a
   sketch keeps the low four bits of every minimum.  Documents with equal sets are
   folded into one.
2. Sets that share a band key are candidates: each is paired with the smallest
   document of its band bucket.  Sketches are compared by bit counts, corrected
   for values that agree by chance, and hopeless pairs go.
3. The pairs left are confirmed on their full shingle sets and joined into
   components.
4. Band buckets that still hold more than one component are compared in full,
   in blocks across components, by sketches first and by full sets where those
   agree, so no link is lost to step 2's choice of one partner.  A block gives
   one link per document and component, not all pairs.

Two sets at similarity 0.8 share no band with probability 5e-8, and their
sketches estimate under 0.69 with a probability of 1e-5; more similar sets are missed less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.llm.graph import components
from tripframe.llm.storage import cut_lineage, stored
from tripframe.llm.words import mix, shingle_hashes, word_hashes

HASHES = 256
BANDS = 32
BAND_ROWS = 4
#: Bits kept of each minimum; two unequal minima agree in them once in 16 times.
BITS = 4
#: How far a sketch may estimate below the wanted similarity: over four standard deviations.
SLACK = 0.11
#: Members of each of the two groups of a band bucket that are compared in one block.
BLOCK = 500

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_LANES = 0x1111111111111111


def _minima(shingles: np.ndarray) -> np.ndarray:
    low = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(low, (short[i : i + 1024, None] * _FACTORS + _SHIFTS).min(axis=0), out=low)
    return low


def _signatures(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 2000):
                batch = whole.slice(i, 2000)
                shingles, begin, end = shingle_hashes(*word_hashes(batch.column(1)), width)
                n = batch.num_rows
                counts, prints = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
                low = np.zeros((n, HASHES), np.uint32)
                for d in range(n):
                    own = np.unique(shingles[begin[d] : end[d]])
                    counts[d] = len(own)
                    prints[d] = own.sum(dtype=np.uint64), mix(own ^ np.uint64(77)).sum(dtype=np.uint64)
                    if len(own):
                        low[d] = _minima(own)
                nibbles = (low & 15).astype(np.uint8)
                sketch = np.ascontiguousarray(nibbles[:, ::2] | nibbles[:, 1::2] << 4).view(np.int64)
                keys = np.zeros((n, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for row in range(BAND_ROWS):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + low[:, row : BANDS * BAND_ROWS : BAND_ROWS])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(counts),
                        *(pa.array(prints[:, j].view(np.int64)) for j in (0, 1)),
                        _lists(sketch),
                        _lists(keys.view(np.int64)),
                    ],
                    names=["id", "n_shingles", "print_a", "print_b", "sketch", "bands"],
                )

    return sign


def _lists(rows: np.ndarray) -> pa.Array:
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(rows.reshape(-1)))


def _similar(width: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                batch = whole.slice(i, 1000)
                left, right = (shingle_hashes(*word_hashes(batch.column(c)), width) for c in (2, 3))
                keep = np.zeros(batch.num_rows, dtype=bool)
                for d in range(batch.num_rows):
                    a, b = (np.unique(s[begin[d] : end[d]]) for s, begin, end in (left, right))
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep[d] = both > 0 and 100 * both >= percent * (len(a) + len(b) - both)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))

    return confirm


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each group; rows are sorted by their first ``keys`` columns, all of them integers."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = np.stack([batch.column(c).to_numpy() for c in range(keys)])
        cuts = (np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end == start:
                continue
            if held and tuple(values[:, start]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = tuple(values[:, start])
    if held:
        yield pa.Table.from_batches(held)


def _block_links(width: int, percent: int):
    """One confirmed link from a document to each other component of its block that it is similar to."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in sorted_groups(batches, 3):
            labels = np.unique(block["component"].to_numpy(), return_inverse=True)[1]
            # Members of small components come first, so that a large one is hardly ever walked through.
            order = np.argsort(np.bincount(labels)[labels], kind="stable")
            block, labels = block.take(pa.array(order)), labels[order]
            sides = block["side"].to_numpy()
            sketches = block["sketch"].combine_chunks().flatten().to_numpy().reshape(len(labels), -1)
            sets, found = None, []
            for i in range(len(labels) - 1):
                differ = sketches[i + 1 :] ^ sketches[i]
                differ |= differ >> 2
                differ |= differ >> 1
                agree = 1 - np.bitwise_count(differ & _LANES).sum(axis=1) / HASHES
                near = (agree - 2.0**-BITS) / (1 - 2.0**-BITS) >= percent / 100 - SLACK
                near &= (labels[i + 1 :] != labels[i]) & ((sides[i + 1 :] != sides[i]) | (sides[i] == 2))
                if not near.any():
                    continue
                sets = sets or _SetIndex(*shingle_hashes(*word_hashes(block["text"]), width))
                both = sets.common(i)[i + 1 :]
                close = i + 1 + np.flatnonzero(near & (both > 0) & (100 * both >= percent * (sets.sizes[i] + sets.sizes[i + 1 :] - both)))
                found += [(i, close[k]) for k in np.unique(labels[close], return_index=True)[1]]
            if found:
                yield pa.RecordBatch.from_arrays([block["node"].combine_chunks().take(pa.array(x)) for x in zip(*found, strict=True)], names=["a", "b"])

    return compare


def _cells(block: int):
    """The blocks ``(i, j, side)`` of a bucket that a member is compared in.

    Members of the largest component never meet each other, so they are dealt
    out once to each group of the others, and only the others are copied to
    every group.  Sides that differ are compared; side 2 also with itself.
    """
    in_largest = F.col("component") == F.col("largest.component")
    largest, others = (F.ceil(n / block).cast("int") for n in (F.col("largest.n"), F.col("size") - F.col("largest.n")))
    own = F.pmod(F.hash("node"), F.when(in_largest, largest).otherwise(others))

    def cell(i, j, side):
        return F.struct(i.alias("i"), j.alias("j"), side.cast("int").alias("side"))

    groups = F.sequence(F.lit(0), others - 1)
    met = F.transform(groups, lambda i: cell(i, own, F.lit(1)))
    meets = F.transform(F.sequence(F.lit(0), largest - 1), lambda j: cell(own, j, F.lit(0)))
    beside = F.transform(groups, lambda g: cell(F.least(g, own), largest + F.greatest(g, own), F.when(g == own, 2).when(own < g, 0).otherwise(1)))
    return F.when(in_largest, met).otherwise(F.concat(meets, beside))


class _SetIndex:
    """Shingle sets with, for every shingle, the sets that hold it."""

    def __init__(self, shingles: np.ndarray, begin: np.ndarray, end: np.ndarray):
        own = [np.unique(shingles[a:b]) for a, b in zip(begin, end, strict=True)]
        self.sizes = np.array([len(x) for x in own])
        self.ends = np.cumsum(self.sizes)
        self.shingle = np.unique(np.concatenate(own), return_inverse=True)[1]
        self.holders = np.repeat(np.arange(len(own)), self.sizes)[np.argsort(self.shingle, kind="stable")]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(self.shingle))))

    def common(self, i: int) -> np.ndarray:
        """How many shingles of set ``i`` each set has."""
        own = self.shingle[self.ends[i] - self.sizes[i] : self.ends[i]]
        return np.bincount(np.concatenate([self.holders[self.first[x] : self.first[x + 1]] for x in own]), minlength=len(self.sizes))


def _agreement(a: str, b: str):
    """Similarity estimated from two sketches: the share of equal low bits, less those equal by chance."""
    lanes = F.lit(_LANES)
    spread = F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))
    spread = F.transform(spread, lambda x: x.bitwiseOR(F.shiftright(x, 2)))
    spread = F.transform(spread, lambda x: F.bit_count(x.bitwiseOR(F.shiftright(x, 1)).bitwiseAND(lanes)).cast("long"))
    equal = 1 - F.aggregate(spread, F.lit(0).cast("long"), lambda s, x: s + x) / HASHES
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """One row per document: ``key, n_shingles, component_id, kept``.

    Words are compared with A-Z in lower case.  Documents are linked when
    ``100 * common shingles >= percent * all shingles`` of the two;
    ``component_id`` is the smallest key reachable over links, and ``kept``
    marks the document that bears it.

    * Null and blank texts have no shingles and stand alone.
    * Texts shorter than ``width`` words have one shingle, the whole text.
    * Rows that share a key count as one document; with a null key, a row
      stands alone and is kept.
    * Columns other than ``key`` and ``text`` are not read.
    """
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = cut_lineage(
        texts.mapInArrow(_signatures(width), f"id {kind}, n_shingles long, print_a long, print_b long, sketch array<long>, bands array<long>")
    )
    filled = signed.where("n_shingles > 0 AND id IS NOT NULL")
    sets = cut_lineage(
        filled.groupBy("print_a", "print_b").agg(F.min("id").alias("node"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands"))
    )
    rows = sets.select("node", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("node").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    members = cut_lineage(rows.join(shared, "band"))
    # Only candidates are compared, so all other texts are shuffled no further.
    texts = stored(texts.join(members.select(F.col("node").alias("id")).distinct(), "id", "left_semi"))
    sketches = sets.select("node", "sketch")
    least = percent / 100 - SLACK

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = cut_lineage(pairs)
        wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        own = texts.join(wanted, "id", "left_semi")
        sides = [own.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
        return cut_lineage(
            pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(_similar(width, percent), f"a {kind}, b {kind}")
        )

    pairs = members.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    pairs = (
        pairs.join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
        .where(_agreement("sketch_a", "sketch_b") >= least)
        .select("a", "b")
    )
    links = confirmed(pairs)
    found = cut_lineage(components(links))

    # Buckets whose members did not all meet: compare across components.
    placed = members.where("size > 2").join(found, "node", "left").withColumn("component", F.coalesce("component", "node")).select("band", "node", "component")
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    split = parts.groupBy("band").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("size")).where("size > largest.n")
    crossed = (
        placed.join(split, "band")
        .select("band", "node", "component", F.inline(_cells(block)))
        .join(sketches.join(texts.toDF("node", "text"), "node"), "node")
        .select("band", "i", "j", "node", "component", "side", "sketch", "text")
    )
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    crossed = crossed.repartition(tasks, "band", "i", "j").sortWithinPartitions("band", "i", "j")
    more = cut_lineage(crossed.mapInArrow(_block_links(width, percent), f"a {kind}, b {kind}").distinct())
    if not more.isEmpty():
        found = cut_lineage(components(links.union(more)))

    nodes = filled.select("id", "print_a", "print_b").join(sets.select("print_a", "print_b", "node"), ["print_a", "print_b"])
    placed = nodes.join(found, "node", "left").groupBy("id").agg(F.min(F.coalesce("component", "node")).alias("component_id"))
    return (
        signed.select("id", "n_shingles")
        .join(placed, "id", "left")
        .select(
            F.col("id").alias(key),
            "n_shingles",
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"),
        )
    )


def near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """Every document with its component of texts that share four fifths of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=2)


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the documents of which a near duplicate stays; all columns are kept."""
    extra = near_duplicates(docs, key, text, **options).where("NOT kept").select(F.col(key).alias("_extra")).distinct()
    return docs.join(extra, docs[key] == extra["_extra"], "left_anti")
