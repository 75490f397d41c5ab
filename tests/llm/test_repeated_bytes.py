"""Removal of repeated byte strings against a plain list of all strings.  All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from tripframe.llm.repeated_bytes import remove_repeated_bytes, repeated_bytes_report, repeated_starts

SCHEMA = "doc_id long, text string, id string, mark long, body string"


def expected(texts, size):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(hash(b[i : i + size]) for b in bodies for i in range(len(b) - size + 1))
    out = []
    for body in bodies:
        covered = np.zeros(len(body) + 1, bool)
        for i in range(len(body) - size + 1):
            if seen[hash(body[i : i + size])] > 1:
                covered[i : i + size] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([False], covered)).astype(int)))
        kept = bytes(b for b, c in zip(body, covered, strict=False) if not c)
        out.append((len(body), [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2], strict=True)], kept))
    return out


def made_up_texts(seed):
    rng = random.Random(seed)

    def letters(n, of="abcdefgh"):
        return "".join(rng.choice(of) for _ in range(n))

    shared = letters(500)
    texts = [None, "", "x", "é" * 60, "ab" * 90, "ab" * 70 + "c", letters(300), "zz"]
    for _ in range(60):
        start = rng.randrange(400)
        texts.append(letters(rng.randrange(50)) + shared[start : start + rng.randrange(100)] + letters(rng.randrange(50), "üö€ab"))
    return texts + texts[10:30]


@pytest.mark.parametrize("crowd", [1000, 4])
def test_every_repeated_string_goes(spark, crowd):
    texts = made_up_texts(crowd)
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_bytes, [tuple(x) for x in r.removed], bytes(r.kept)) for r in remove_repeated_bytes(docs, size=40, crowd=crowd).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, 40)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    long = "".join(chr(97 + i * i % 23) for i in range(100))
    docs = spark.createDataFrame([(1, long, "", 1, ""), (1, long, "", 1, ""), (None, long + "!", "", 1, ""), (None, "short", "", 1, "")], SCHEMA)
    rows = sorted((r.doc_id or 0, r.n_bytes, bytes(r.kept)) for r in remove_repeated_bytes(docs, size=40).collect())
    assert rows == [(0, 5, b"short"), (0, 101, b"!"), (1, 100, b""), (1, 100, b"")]
    assert remove_repeated_bytes(docs.where("false")).collect() == []


def test_shards_find_what_one_list_finds():
    rng = np.random.default_rng(4)
    data = rng.integers(97, 99, 200_000, dtype=np.uint8)
    data[150_000:150_300] = data[20:320]
    data[[149_999, 150_300]] = 99
    assert repeated_starts(data, np.array([0, 70_000, 140_000, 200_000]), 100).tolist() == [*range(20, 221), *range(150_000, 150_201)]


def test_report_counts_what_was_removed(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()}
    want = dict(zip(texts, expected(texts.values(), 400), strict=True))
    for row in repeated_bytes_report(spark, data_dir).collect():
        n_bytes, spans, _ = want[row.doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (n_bytes, sum(b - a for a, b in spans), len(spans))
