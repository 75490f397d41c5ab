"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  One linear classifier per bit, fitted on
hashed runs of one to three letters, tells the languages with a 1 there from
those with a 0.  A text goes to the codeword nearest to all classifier outputs,
where a classifier counts for a language as much as it was right on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.llm.storage import held_out, labelled_sample

#: Texts read per language to fit the classifiers; all of a rarer language.
SAMPLE_PER_LANGUAGE = 1000
BUCKETS = 1 << 15
#: Letters handled at once, which bounds memory for texts of any length.
BLOCK = 1 << 18
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    code: np.ndarray  # languages x bits, each -1 or 1
    weights: np.ndarray  # hashed letter runs x bits
    trust: np.ndarray  # languages x bits; each row sums to 1


_LETTERS = np.array([chr(i).isalpha() for i in range(0x30000)])


def _letter_runs(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of hashed letter runs (one to three letters a row) and the text that each stands in."""
    for i, text in enumerate(texts):
        for start in range(0, len(text or ""), BLOCK):
            codes = np.frombuffer(text[start : start + BLOCK].lower().encode("utf-32-le", "replace"), dtype=np.uint32)
            is_letter = _LETTERS[np.minimum(codes, len(_LETTERS) - 1)]
            codes = np.where(is_letter, codes, 0)
            codes = codes[is_letter | np.concatenate(([False], is_letter[:-1]))]
            if not codes.any():
                continue
            codes = np.concatenate((np.zeros(2, np.uint32), codes))
            one, two, three = codes[2:], codes[1:-1], codes[:-2]
            runs = np.stack((one, one + two * np.uint32(0x9E3779B1), one + two * np.uint32(0x85EBCA77) + three * np.uint32(0xC2B2AE3D)))
            runs = (runs * np.uint32(0x27D4EB2F)) >> np.uint32(32 - 15)
            yield i, (runs + np.arange(3, dtype=np.uint32)[:, None] * np.uint32(BUCKETS)).ravel()


def _outputs(texts: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean output of every bit's classifier, and the letter runs seen, per text."""
    total, seen = np.zeros((len(texts), weights.shape[1])), np.zeros(len(texts))
    for i, runs in _letter_runs(texts):
        counts = np.bincount(runs, minlength=len(weights)) if len(runs) > len(weights) else None
        total[i] += counts @ weights if counts is not None else weights[runs].sum(axis=0)
        seen[i] += len(runs)
    return total / np.maximum(seen, 1)[:, None], seen


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of -1 and 1.  Up to five languages use every way to split them, more a random choice of splits."""
    if n <= 5:
        splits = np.arange(1, max(2, 2 ** (n - 1)))
        bits = (splits[None, :] >> np.arange(n)[:, None]) & 1
    else:
        width = int(np.ceil(10 * np.log2(n)))
        options = np.random.default_rng(n).integers(0, 2, (200, n, width))
        apart = [(o[:, None] != o[None]).sum(axis=2)[np.triu_indices(n, 1)].min() for o in options]
        bits = options[int(np.argmax(apart))]
    return bits[:, bits.min(axis=0) != bits.max(axis=0)] * 2.0 - 1 if n > 1 else np.ones((1, 1))


def fit_language_model(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model fitted on at most about ``per_language`` texts of each label."""
    rows = labelled_sample(labelled.where(F.col(text).isNotNull()), label, key, per_language).select(label, text).toPandas()
    languages = sorted(rows[label].unique())
    if not languages:
        return LanguageModel([], np.ones((0, 1)), np.zeros((3 * BUCKETS, 1)), np.ones((0, 1)))
    counts = np.full((len(languages), 3 * BUCKETS), 0.05)
    for k, language in enumerate(languages):
        for _, runs in _letter_runs(list(rows[text][rows[label] == language])):
            counts[k] += np.bincount(runs, minlength=3 * BUCKETS)
    chance = counts / counts.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    ones, zeros = (np.maximum(code * sign, 0) for sign in (1, -1))
    weights = (np.log((ones / ones.sum(axis=0)).T @ chance) - np.log((zeros / np.maximum(zeros.sum(axis=0), 1)).T @ chance + 1e-300)).T if len(languages) > 1 else np.ones((3 * BUCKETS, 1))
    outputs, _ = _outputs(list(rows[text]), weights)
    weights = weights / np.maximum(np.abs(outputs).mean(axis=0), 1e-9)
    own = np.searchsorted(languages, rows[label])
    right = np.stack([((outputs[own == k] * code[k]) > 0).mean(axis=0) for k in range(len(languages))]) + 1e-3
    return LanguageModel(languages, code, weights.astype(np.float32), right / right.sum(axis=1, keepdims=True))


def decode(outputs: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Chance of each language: a small weighted loss between its codeword and the outputs makes it large."""
    margins = np.clip(outputs[:, None, :] * model.code, -3, 3)
    losses = (np.exp(-margins) * model.trust).sum(axis=2)
    near = np.exp(-4 * (losses - losses.min(axis=1, keepdims=True)))
    return near / near.sum(axis=1, keepdims=True)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", unsure: float = 0.6) -> DataFrame:
    """``key, lang_pred, score, ambiguous`` for every row.

    Only the text is looked at.  Null texts and texts without a letter give
    ``und`` with score 0; ``ambiguous`` marks scores under ``unsure``.
    Equal texts get equal answers, and rows are independent of each other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                batch = whole.slice(i, 1000)
                outputs, seen = _outputs(batch.column(1).to_pylist(), known.weights)
                if known.languages:
                    chances = decode(outputs, known)
                    best = chances.argmax(axis=1)
                    names = [known.languages[k] if n else UNKNOWN for k, n in zip(best, seen, strict=True)]
                    scores = np.where(seen > 0, chances.max(axis=1), 0.0)
                else:
                    names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(scores < unsure)], names=[key, "lang_pred", "score", "ambiguous"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double, ambiguous boolean")


def language_report(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from fitting."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out("doc_id")))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "ambiguous")
