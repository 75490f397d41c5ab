"""Document quality by nearest-neighbour voting among latent-semantic vectors.

Texts become TF-IDF vectors of hashed word shapes and words, which a truncated
singular value decomposition of the labelled texts folds into a few dimensions.
Every document is compared with every labelled one by cosine, in blocks, and its
nearest neighbours vote for their labels in proportion to similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.llm.storage import held_out, labelled_sample
from tripframe.llm.words import mix, text_buffer, word_hashes

#: Labelled texts read per label; this bounds what every executor gets.
SAMPLE_PER_LABEL = 1500
TERMS = 1 << 13
DIMENSIONS = 48
NEIGHBOURS = 15


class QualityModel(NamedTuple):
    weights: np.ndarray  # inverse document frequency of each term
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled texts x dimensions, of length 1
    labels: np.ndarray
    share: float  # of label 1, the score where no neighbour votes


# Letters of one case, digits and bytes of other scripts look the same; symbols stay as they are.
_SHAPES = np.arange(256, dtype=np.uint32)
_SHAPES[97:123], _SHAPES[65:91], _SHAPES[48:58], _SHAPES[128:] = 97, 65, 48, 97
_SHAPES[[9, 10, 11, 12, 13]] = 32


def _terms(column: pa.Array) -> np.ndarray:
    """Term counts of each text: runs of three character shapes, and words that repeat the word before."""
    data, offsets = text_buffer(column)
    words, first = word_hashes(column)
    out = np.zeros((len(column), TERMS), np.float32)
    for i in range(len(column)):
        for start in range(offsets[i], offsets[i + 1], 1 << 20):
            shape = _SHAPES[data[start : min(offsets[i + 1], start + (1 << 20))]]
            runs = (shape[2:] + shape[1:-1] * np.uint32(257) + shape[:-2] * np.uint32(66049)) * np.uint32(0x9E3779B1) >> np.uint32(32 - 12)
            out[i] += np.bincount(runs, minlength=TERMS)[:TERMS]
        own = words[first[i] : first[i + 1]]
        if len(own):
            again = int((own[1:] == own[:-1]).sum())
            out[i, TERMS // 2] = again
            named = TERMS // 2 + 1 + (mix(own) % np.uint64(TERMS // 2 - 1)).astype(np.int64)
            out[i] += 0.2 * np.bincount(named, minlength=TERMS)
    return np.log1p(out)


def _folded(column: pa.Array, weights: np.ndarray, axes: np.ndarray) -> np.ndarray:
    rows = _terms(column) * weights
    rows = (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)) @ axes
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", per_label: int = SAMPLE_PER_LABEL
) -> QualityModel:
    """A model of at most about ``per_label`` texts of each label (0 or 1); rows without text or label are left out.

    The sample is drawn from the labels alone, and then only its texts are fetched.
    """
    labels = labels.select(key, label).where(F.col(label).isNotNull() & F.col(key).isNotNull())
    share = labels.agg(F.avg(F.col(label).cast("double"))).first()[0]
    sample = labelled_sample(labels, label, key, per_label)
    rows = docs.select(key, text).where(F.col(text).isNotNull()).join(F.broadcast(sample), key).select(text, label).toPandas()
    texts = pa.array(rows[text], pa.string())
    counts = np.concatenate([_terms(texts.slice(i, 500)) for i in range(0, len(texts), 500)]) if len(rows) else np.zeros((1, TERMS), np.float32)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    scaled = counts * weights
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-9)
    # Randomised decomposition: a few products with the matrix find its leading directions.
    basis = np.random.default_rng(3).standard_normal((TERMS, min(DIMENSIONS + 16, len(counts)))).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(scaled.T @ (scaled @ basis))[0]
    turn = np.linalg.svd(scaled @ basis, full_matrices=False)[2]
    axes = (basis @ turn.T)[:, :DIMENSIONS]
    vectors = scaled[: len(rows)] @ axes
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return QualityModel(weights, axes, vectors, rows[label].to_numpy(np.float32), 0.5 if share is None else float(share))


def vote(vectors: np.ndarray, model: QualityModel, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Share of label 1 among the nearest labelled texts, each counted by its similarity."""
    if not len(model.labels):
        return np.full(len(vectors), model.share)
    near = vectors @ model.vectors.T
    k = min(neighbours, near.shape[1])
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, best, axis=1), 0.0) ** 8
    total = weight.sum(axis=1)
    return np.where(total > 1e-12, (weight * model.labels[best]).sum(axis=1) / np.maximum(total, 1e-12), model.share)


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score, predicted`` for every row, from its whole text alone.

    Null and empty texts have no neighbours and score the share of label 1
    among the labelled texts.  Equal texts score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = QualityModel(*shared.value)
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch = whole.slice(i, 500)
                scores = vote(_folded(batch.column(1), known.weights, known.axes), known).astype(float)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=[key, "score", "predicted"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(score, f"`{key}` {kind}, score double, predicted int")


def quality_report(spark, data_dir: str) -> DataFrame:
    """Quality score of every document; labels of a third of them are held out from fitting."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    model = fit_quality_model(docs, labels.where(~held_out("doc_id")))
    return score_quality(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
