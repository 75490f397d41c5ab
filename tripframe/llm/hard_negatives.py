"""Hard negatives: rows of another label that an anchor likes nearly as much as its own kind.

Candidates are sorted along a Hilbert curve, so that similar vectors lie close
together, and written as Parquet blocks (row groups).  A zone map keeps the
smallest and largest value of each dimension in each block.  From these bounds
interval arithmetic gives the range of scores that an anchor can reach in a
block.  Anchors read only blocks that can change their best rows or that meet
one of their score windows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.llm.storage import cut_lineage, shared_dir

#: Rows per block.
BLOCK = 512
#: Anchors that go through the blocks together.
ANCHORS = 256
#: Zones read at a time.
ZONES = 4096
#: The curve runs through a cube of this many dimensions, with this many bits in each.
AXES, BITS = 9, 7


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell, a row of non-negative integers below ``2 ** bits``, on the Hilbert curve.

    From the largest halves down, the part of the curve in each half is turned so
    that its ends meet its neighbours'; a Gray code then numbers the parts.
    """
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        half, below = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            upper = (x[axis] & half) > 0
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    keys = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            keys = keys << 1 | (x[axis] >> level & 1)
    return keys


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors in steps of 1/256; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(256 * out)


def _on_curve(width: int):
    directions = np.random.default_rng(13).standard_normal((width, AXES))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(2), width)
            spread = rows @ directions / np.maximum(np.sqrt((rows**2).sum(axis=1, keepdims=True)), 1e-9)
            cells = np.clip((spread + 3) / 6 * (1 << BITS), 0, (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(cells, BITS))], names=[*batch.schema.names, "place"])

    return place


def _write_blocks(folder: str, width: int, size: int):
    """Writes each task's rows as one file of blocks, and returns its zone map."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path, writer, held, zones = f"{base}/{uuid.uuid4().hex}.parquet", None, [], []

        def blocks(last: bool) -> Iterator[pa.Table]:
            nonlocal held
            table = pa.Table.from_batches(held)
            for start in range(0, table.num_rows if last else table.num_rows - size + 1, size):
                yield table.slice(start, size)
            rest = 0 if last else table.num_rows % size
            held = table.slice(table.num_rows - rest).to_batches() if rest else []

        def store_blocks(last: bool) -> None:
            nonlocal writer
            for block in blocks(last):
                writer = writer or pq.ParquetWriter(path, block.schema, filesystem=store)
                writer.write_table(block, row_group_size=size)
                rows = _matrix(block["vector"], width)
                ids, labels = block["id"].to_numpy(), np.unique(block["label"].to_numpy())
                zones.append((path, len(zones), ids.min(), rows.min(axis=0), rows.max(axis=0), labels))

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= size:
                store_blocks(last=False)
        if held:
            store_blocks(last=True)
        if writer:
            writer.close()
        for i in range(0, len(zones), 1000):
            columns = zip(*zones[i : i + 1000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, _ZONE_TYPES, strict=True)], names=_ZONE_NAMES)

    return write


_ZONE_NAMES = ["path", "number", "least_id", "low", "high", "labels"]
_ZONE_TYPES = [pa.string(), pa.int32(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.list_(pa.int64())]


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; those that a long can't hold stop at its ends."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = [[sum(int(x) * int(y) for x, y in zip(u, v, strict=True)) for v in b] for u in a]
    return np.array([[max(-(2**63), min(2**63 - 1, x)) for x in row] for row in exact], np.int64).reshape(len(a), len(b))


class _Best:
    """The first ``k`` rows by score, then by id, that one search has met."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def may_change(self, high: float, least_id: int) -> bool:
        """Whether a block with these bounds can hold a row that belongs here."""
        return len(self.ids) < self.k or high > self.scores[-1] or (high == self.scores[-1] and least_id < self.ids[-1])

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(self.ids) == self.k:
            better = scores >= self.scores[-1]
            scores, ids = scores[better], ids[better]
        if len(ids):
            scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
            first = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[first], ids[first]


class _Blocks:
    """The stored blocks, read where their zones say that they matter."""

    def __init__(self, zones: str, width: int):
        self.width = width
        self.store, self.zones = fs.FileSystem.from_uri(zones)

    def search(self, anchors: np.ndarray, wanted) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """``(rows of anchors, scores, ids, labels)`` of each block that some anchor wants.

        ``wanted(low, high, zone)`` tells which anchors want a block in which
        their scores lie between ``low`` and ``high``.  Promising blocks come first.
        """
        positive, negative = np.maximum(anchors, 0), np.minimum(anchors, 0)
        slack = 1 + np.abs(anchors).sum(axis=1) * 1e-9
        files = [f.path for f in self.store.get_file_info(fs.FileSelector(self.zones)) if f.path.endswith(".parquet")]
        for file in sorted(files):
            for batch in pq.ParquetFile(file, filesystem=self.store).iter_batches(ZONES):
                low, high = (batch.column(c).flatten().to_numpy().reshape(-1, self.width) for c in ("low", "high"))
                most = positive @ high.T + negative @ low.T
                least = positive @ low.T + negative @ high.T
                exact = max(np.abs(most).max(initial=0), np.abs(least).max(initial=0)) < 2**52
                margin = 0 if exact else slack[:, None] * np.abs(np.stack((low, high))).max()
                most, least = most + margin, least - margin
                for z in np.argsort(-most.max(axis=0), kind="stable"):
                    zone = {name: batch.column(name)[int(z)].as_py() for name in ("path", "number", "least_id", "labels")}
                    rows = np.flatnonzero(wanted(least[:, z], most[:, z], zone))
                    if len(rows):
                        with pq.ParquetFile(zone["path"], filesystem=self.store) as blocks:
                            block = blocks.read_row_group(zone["number"], columns=["id", "label", "vector"])
                        yield rows, _scores(anchors[rows], _matrix(block["vector"], self.width)), block["id"].to_numpy(), block["label"].to_numpy()


def _mine(zones: str, width: int, positives: int, negatives: int, least_percent: int):
    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _Blocks(zones, width)
        for whole in batches:
            for start in range(0, whole.num_rows, ANCHORS):
                batch = whole.slice(start, ANCHORS)
                ids, labels, anchors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2), width)

                own = [_Best(positives) for _ in ids]

                def of_own_label(low, high, zone):
                    present = np.isin(labels, zone["labels"])
                    return np.array([p and b.may_change(h, zone["least_id"]) for p, b, h in zip(present, own, high, strict=True)])

                for rows, scores, others, kinds in blocks.search(anchors, of_own_label):
                    for row, score in zip(rows, scores, strict=True):
                        fit = (kinds == labels[row]) & (others != ids[row])
                        own[row].add(score[fit], others[fit])

                # Each positive opens a window of scores, which the anchor's negatives have to meet.
                windows = [[(int(s), int(p), _Best(negatives)) for s, p in zip(b.scores, b.ids, strict=True) if s >= 0] for b in own]

                def in_a_window(low, high, zone):
                    return np.array(
                        [
                            (len(zone["labels"]) > 1 or zone["labels"][0] != label)
                            and any(lo <= s and 100 * hi >= least_percent * s and w.may_change(hi, zone["least_id"]) for s, _, w in own_windows)
                            for label, own_windows, lo, hi in zip(labels, windows, low, high, strict=True)
                        ]
                    )

                for rows, scores, others, kinds in blocks.search(anchors, in_a_window):
                    for row, score in zip(rows, scores, strict=True):
                        order = np.flatnonzero((kinds != labels[row]) & (others != ids[row]))
                        order = order[np.argsort(score[order], kind="stable")]
                        ranked = score[order]
                        for top, _, best in windows[row]:
                            a, b = np.searchsorted(ranked, -(-least_percent * top // 100)), np.searchsorted(ranked, top, "right")
                            if a < b:
                                best.add(ranked[a:b], others[order[a:b]])

                found = [
                    (int(anchor), positive, rank, int(n), top, int(s))
                    for anchor, own_windows in zip(ids, windows, strict=True)
                    for top, positive, best in own_windows
                    for rank, (s, n) in enumerate(zip(best.scores, best.ids, strict=True), 1)
                ]
                columns = list(zip(*found, strict=True)) or [()] * 6
                kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 3]
                names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, kinds, strict=True)], names=names)

    return mine


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    block: int = BLOCK,
) -> DataFrame:
    """For each row where ``anchor`` holds and each of its positives, the best rows of other labels.

    A score is the inner product of two vectors in steps of 1/256.  An anchor's
    positives are the first ``positives`` other rows of its label by score, then
    by key.  For each of them come the first ``negatives`` rows of other labels
    that score between ``least_percent`` percent of it and its own score:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    * Rows with a null key, label or vector, or with a null or non-finite
      component, take no part.
    * Shorter vectors end in zeros.  Positives that score below 0 have no window.
    * Rows that share a key never pair.  Equal vectors are told apart by key.
    * Positives without a negative, and empty tables, give no rows.

    Every row is a candidate, and bounds only skip blocks that can't matter.
    """
    spark = vectors.sparkSession
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), anchor.alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & sound)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1

    kind = rows.schema["vector"].dataType.simpleString()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.mapInArrow(_on_curve(width), f"id long, label long, vector {kind}, anchor boolean, place long")
    folder = shared_dir(spark)
    folder = f"{folder if ':' in folder else 'file://' + folder}/candidates-{uuid.uuid4().hex}"
    sorted_rows = placed.select("id", "label", "vector", "place").repartitionByRange(tasks, "place", "id").sortWithinPartitions("place", "id")
    zones = sorted_rows.mapInArrow(
        _write_blocks(f"{folder}/blocks", width, block), "path string, number int, least_id long, low array<double>, high array<double>, labels array<long>"
    )
    zones.write.parquet(f"{folder}/zones")

    # Anchors that are close together go through the blocks together.
    anchors = cut_lineage(placed.where("anchor").select("id", "label", "vector", "place").repartitionByRange(tasks, "place", "id").sortWithinPartitions("place", "id"))
    return anchors.select("id", "label", "vector").mapInArrow(
        _mine(f"{folder}/zones", width, positives, negatives, least_percent),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )
