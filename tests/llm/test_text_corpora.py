"""Text corpus operators against brute force, round trips and held-out accuracy.  All texts are made up for the tests."""

import base64
import hashlib
import io
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripframe.llm.decontamination import drop_leaks, find_leaks
from tripframe.llm.graph import components
from tripframe.llm.html_text import extract_main_text
from tripframe.llm.language_id import codewords, fit_language_model, identify_languages, language_report
from tripframe.llm.mixing import mix_sources, sample_copies, source_targets
from tripframe.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tripframe.llm.quality_classifier import fit_quality_model, quality_report, score_quality
from tripframe.llm.quality_rules import apply_quality_rules, keep_good_documents
from tripframe.llm.repeated_passages import _split, _windows, common_passages, common_run, compact_windows, promising, rarest, repeated_passages
from tripframe.llm.sharding import shard_report, shuffle_into_shards
from tripframe.llm.warc import read_archives, records_in_range, write_archives
from tripframe.llm.words import word_counts, word_hashes

SCHEMA = "doc_id long, text string, source string, id string, row string, shard int"
ODD_TEXTS = [None, "", " \n\t ", "word", "Ünïcode wörds\x0bhere", "a\x00b c", "same same same same same", "\n\n\n"]


def prose(seed: int, n: int, vocabulary: int = 3000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def table(spark, texts, sources=None):
    rows = [(i, t, sources[i] if sources else "s", "x", None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_word_hashes_follow_words():
    import pyarrow as pa

    texts = [*ODD_TEXTS, "one two", " one\ttwo ", "x" * 3_000_000 + " one"]
    hashes, first = word_hashes(pa.array(texts))
    assert word_counts(pa.array(texts)).tolist() == [len(words_of(text)) for text in texts]
    seen = {}
    for i, text in enumerate(texts):
        own = words_of(text)
        assert first[i + 1] - first[i] == len(own)
        for word, h in zip(own, hashes[first[i] : first[i + 1]], strict=True):
            assert seen.setdefault(word, h) == h
    assert len(set(seen.values())) == len(seen)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(50, i) for i in range(51, 60)] + [(7, 7), (60, 55)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(10, 31), 10), **dict.fromkeys(range(50, 61), 50)}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_brute_force(spark, width):
    texts = list(ODD_TEXTS)
    for group in range(12):
        base = prose(group, 60 + 20 * group)
        for copy in range(8):
            rng = random.Random(copy)
            texts.append(" ".join(w if rng.random() > 0.012 * copy else "edited" for w in base))
    texts += [texts[20], texts[20].upper()]
    sets = [(lambda w: {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())(words_of(t)) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = table(spark, texts)
    rows = near_duplicates(docs, width=width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}
    if width == 5:
        kept = drop_near_duplicates(docs)
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(label)


def test_near_duplicates_read_the_corpus_twice(spark):
    """Once to sign it and once for the texts of candidates."""
    texts = [" ".join(prose(i % 40, 60)) + f" {i}" * (i // 40) for i in range(80)]
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = near_duplicates(table(spark, texts).mapInArrow(count, SCHEMA)).collect()
    assert [r.component_id for r in sorted(rows)] == [*range(40)] * 2
    assert read.value == 2 * len(texts)


def test_quality_rules_count_and_judge(spark):
    good = " ".join(w if i % 4 else "the" for i, w in enumerate(prose(1, 200)))
    spam = " ".join(f"{w}###" for w in prose(2, 200))
    loop = " ".join(["again and again"] * 60)
    texts = [*ODD_TEXTS, good, spam, loop, good + "\nline one\nline one\n\n"]
    rows = {r.doc_id: r for r in apply_quality_rules(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(own, own[1:], own[2:], strict=False))
        inside = {i + k for i in range(len(own) - 2) if runs[tuple(own[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        want = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(own) < 50 or 100 * len(inside) > 50 * len(own))
    n = len(ODD_TEXTS)
    assert [i for i in rows if rows[i].kept] == [n, n + 3]
    kept = keep_good_documents(table(spark, texts))
    assert kept.columns == SCHEMA.replace(",", "").split()[::2] and {r.doc_id for r in kept.collect()} == {n, n + 3}
    assert apply_quality_rules(table(spark, [])).count() == 0


def test_language_model_on_held_out_texts(spark):
    alphabets = {"aa": "abcde", "bb": "cdefg", "cc": "ghijk", "dd": "klmno", "ee": "éèäaö", "ff": "pqrst"}
    rng = random.Random(1)
    rows = [(i, " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(20)), lang) for i, lang in enumerate(list(alphabets) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id % 5 = 0"))
    found = identify_languages(docs, model).join(docs, "doc_id").where("doc_id % 5 <> 0")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = identify_languages(table(spark, [*ODD_TEXTS, "123 !?"]), model).collect()
    assert [r.lang_pred == "und" for r in odd] == [not any(c.isalpha() for c in t or "") for t in [*ODD_TEXTS, "123 !?"]]
    assert all(0 <= r.score <= 1 for r in odd)
    assert identify_languages(docs, fit_language_model(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


@pytest.mark.parametrize("n", [2, 4, 9])
def test_codewords_differ(n):
    code = codewords(n)
    assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) >= 1


def test_quality_votes_on_held_out_texts(spark):
    rows = [(i, " ".join(w + "%%%" * (i % 4 == 0) for w in prose(i, 80)), int(i % 4 != 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality_model(docs, docs.where("doc_id % 3 = 0"))
    found = score_quality(docs, model).join(docs, "doc_id").where("doc_id % 3 <> 0")
    assert found.where("predicted = quality").count() >= 0.97 * found.count()
    assert all(0 <= r.score <= 1 for r in score_quality(table(spark, ODD_TEXTS), model).collect())


def test_main_text_leaves_side_matter_out(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class="wide">
    <header><h2>Site name</h2></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
    <div class="cookie-notice">We use cookies</div><!-- <p>hidden</p> -->
    <article><header><h1>Title &amp; more</h1></header><p>First <b>bold</b>\n text&nbsp;here &lt;p&gt; with a <a href="x>y">link</a> in it.<br>Next
    <div class="ad">Buy this now</div><p>Short.</p><form><p>Your mail address</p></form><p>1 < 2</p></article>
    <section id="comments"><p>A reader wrote this long comment about what the article says and more.</p></section>
    <aside><p>Sidebar text</p></aside><footer>&copy; someone"""
    rows = [(1, page, 5), (2, None, None), (3, "", 5), (4, "<nav><a>x</a></nav><script>unclosed", 5), (1, page, 5)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, n_chars int")).collect()
    want = "Title & more\nFirst bold text here <p> with a link in it. Next\nShort.\n1 < 2"
    assert sorted((r.page_id, r.text, r.n_chars) for r in got) == sorted([(1, want, len(want))] * 2 + [(i, "", 0) for i in (2, 3, 4)])


@pytest.mark.parametrize("split", [37, 500, 1 << 20])
def test_archives_round_trip_for_any_split(spark, scratch, split):
    pages = [None, "", "<p>é</p>", "x" * 50_000, "".join(map(chr, range(32, 2000))), "<p>é</p>", "\x1f\x8b\x08 WARC/1.1 \r\n\r\n"]
    df = spark.createDataFrame([(i, None if i % 2 else "http://a/b c", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    archives = write_archives(df.repartition(2), f"file://{scratch}").checkpoint()
    rows = {r.headers["WARC-Record-ID"]: r for r in read_archives(spark, archives, split).collect()}
    assert len(rows) == len(pages)
    for i, page in enumerate(pages):
        r, payload = rows[f"<urn:page:{i}>"], (page or "").encode()
        first = [p or "" for p in pages].index(page or "")
        assert r.headers["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.headers.get("WARC-Refers-To") == (None if first == i else f"<urn:page:{first}>")
        assert r.body.partition(b"\r\n\r\n")[2] == (payload if first == i else b"")


def test_damaged_archive_bytes_are_passed_over():
    from tripframe.llm.warc import MAGIC, _record

    records = [_record(i, None, b"page %d" % i, None, "2020-01-01T00:00:00Z") for i in range(3)]
    data = MAGIC + b"junk" + records[0] + b"noise" + records[1] + MAGIC + records[2]
    assert len(list(records_in_range(io.BytesIO(data), 0, len(data)))) == 3


def test_shards_hold_every_row_once(spark):
    docs = table(spark, [*ODD_TEXTS, *(f"text {i}" for i in range(90)), "copy", "copy"])
    rows = shuffle_into_shards(docs, shards=7, bucket_bytes=1000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(100))
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(x == list(range(len(x))) for x in slots.values()) and {len(x) for x in slots.values()} == {14, 15}
    assert [r.doc_id for r in sorted(rows, key=lambda r: (r.slot, r.shard))] != list(range(100))
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def test_shard_report_deals_out_whole_documents(spark, scratch):
    # 40 MB of text, more than one bucket holds.
    table(spark, [None, *(f"{i} " * 350_000 for i in range(10, 50))]).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    want = {(r.doc_id, r.shard, r.slot) for r in shuffle_into_shards(docs).select("doc_id", "shard", "slot").collect()}
    rows = shard_report(spark, scratch).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == want
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in enumerate([b"", *(b"%d " % i * 350_000 for i in range(10, 50))])}


def test_source_targets_fill_by_weight(spark):
    sizes = {"a": 100, "b": 1000, "c": 50, "d": 10, "é": 400, None: 0}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    order = ["a", "b", "c", "d", "é", None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left = {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in order if s not in target]
        level = left / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] > 2 * sizes[s]]
        if not over:
            break
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
    target |= {s: level * weight[s] for s in free}
    assert {r.source: r.target for r in rows} == pytest.approx(target)


def test_mix_comes_near_its_targets(spark):
    texts = [*ODD_TEXTS, *(" ".join(prose(i, 1 + i % 90)) for i in range(900))]
    docs = table(spark, texts, [None if i % 50 == 0 else f"s{i % 4 if i % 3 else 0}" for i in range(len(texts))])
    taken = sample_copies(docs, F.size(F.split("text", " ")))
    assert taken.count() == len(texts) and taken.where("copies > 2 OR copies < 0").count() == 0
    for r in taken.groupBy("row.source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 2 * 90
    mix = mix_sources(docs)
    assert mix.columns == docs.columns and mix.exceptAll(mix_sources(docs)).isEmpty()


def test_leaks_are_found_when_edited(spark):
    items = [" ".join(prose(100 + i, 40, 400)) for i in range(6)] + ["the of", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    edited = [w for i, w in enumerate(items[1].split()) if i % 9] + ["end"]
    hosts = [prose(200 + i, 300, 400) for i in range(5)]
    texts = [*ODD_TEXTS, " ".join(hosts[0] + items[0].split()), " ".join(edited + hosts[1]), " ".join(hosts[2]), items[2].upper().replace(" ", ", "), " ".join(hosts[3])]
    docs, n = table(spark, texts), len(ODD_TEXTS)
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(n, 0), (n + 1, 1), (n + 3, 2)}
    assert (found[n, 0].start_word, found[n, 0].end_word, found[n, 0].score) == (300, 340, 1.0)
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == {*range(n), n + 2, n + 4}
    assert find_leaks(docs, benchmark.limit(0)).isEmpty()


def test_compact_windows_match_brute_force():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 8):
        values = rng.integers(1, 40, 200).astype(np.uint64)
        values[[0, 60, 61, 140, 199]] = 0
        want = []
        for c in np.flatnonzero(values):
            left, right = c, c
            while values[left - 1] > values[c]:
                left -= 1
            while values[right + 1] >= values[c]:
                right += 1
            if right - left + 1 >= size:
                want.append((c, left, right))
        assert list(zip(*compact_windows(values, size), strict=True)) == want


def test_few_windows_meet_in_every_common_run():
    import pyarrow as pa

    def windows(texts):
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts), pa.array([0] * len(texts))], names=["id", "text", "mark"])
        return pa.Table.from_batches(_windows(50, 0.8)([batch])).to_pylist()

    run = common_run(46, 0.8) + 4
    assert (run, common_run(46, 1)) == (25, 46)
    shared = [prose(i, run, 10**6) for i in range(200)]
    lows = [{w["low"] for w in windows(beside([x], seed))} for seed in (3000, 5000) for x in shared]
    assert all(lows[i] & lows[200 + i] for i in range(200))
    assert len(windows([" ".join(prose(1, 10_000, 10**6))])) < 2000
    # Made-up text that repeats one word has a single window.
    assert len(windows(["again " * 500])) == 1


def test_common_passages_are_cut_out_where_they_moved():
    rng = np.random.default_rng(3)
    own, other = rng.integers(1, 2**62, (2, 300)).astype(np.uint64)
    other[30:90], other[200:260] = own[120:180], own[10:70]
    other[225:230] = other[:5]
    assert sorted(common_passages(own, other, 46, 0.8)) == [(10, 69, 200, 259, 55 / 65), (120, 179, 30, 89, 1.0)]


def test_repeated_passages_are_located(spark):
    passage = prose(1, 70)
    hosts = [prose(10 + i, 200) for i in range(6)]
    changed = [*passage[:35], "changed", *passage[36:]]
    texts = [*ODD_TEXTS, *(" ".join(h[:80] + p + h[80:]) for h, p in zip(hosts, [passage, passage, changed, passage[:30], [], passage], strict=True))]
    n = len(ODD_TEXTS)
    rows = repeated_passages(table(spark, texts)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in rows} == {(n + 1, n), (n + 2, n), (n + 5, n)}
    assert {(r.start_word, r.end_word, r.first_start_word, r.first_end_word) for r in rows} == {(80, 150, 80, 150)}


def beside(passages, seed):
    """Texts of 40 words, each passage and 40 more words, all different but for the passages."""
    return [" ".join(prose(seed + 2 * i, 40, 10**6) + p + prose(seed + 2 * i + 1, 40, 10**6)) for i, p in enumerate(passages)]


def test_barely_similar_passages_are_found(spark):
    passages = [prose(i, 50, 10**6) for i in range(400)]
    texts = beside(passages + [[*p[:25], "changed", *p[26:]] for p in passages], 1000)
    assert {(r.doc_id, r.first_doc_id) for r in repeated_passages(table(spark, texts)).collect()} == {(400 + i, i) for i in range(400)}


def test_passages_changed_near_an_end_are_found(spark):
    passages = [prose(i, 52, 10**6) for i in range(40)]
    changed = [[*p[:at], "changed", *p[at + 1 :]] for p, at in zip(passages, [2, 49] * 20, strict=True)]
    rows = repeated_passages(table(spark, beside(passages + changed, 1000))).collect()
    assert {(r.doc_id, r.first_doc_id) for r in rows} == {(40 + i, i) for i in range(40)}
    assert all(r.end_word - r.start_word >= 50 and r.similarity >= 0.8 for r in rows)


def test_passages_are_found_behind_a_shorter_common_part(spark):
    passages = [prose(i, 60, 10**6) for i in range(60)]
    texts = beside([p[8:52] for p in passages] + passages + passages, 1000)
    rows = repeated_passages(table(spark, texts)).collect()
    assert {(r.doc_id, r.first_doc_id, r.start_word, r.end_word) for r in rows} == {(120 + i, 60 + i, 40, 100) for i in range(60)}


def test_overlapping_windows_give_a_rare_shingle_once():
    passage = prose(1, 160, 10**6)
    text = " ".join(passage + prose(2, 200, 10**6) + passage)
    windows = [{"first": at, "last": at + 97, "common": [0]} for at in [*range(0, 57, 7), *range(360, 417, 7)]]
    batch = pa.RecordBatch.from_pylist([{"id": 5, "text": text, "windows": windows}])
    rows = [r for b in _split(46, 0.8)([batch]) for r in b.to_pylist()]
    # The two places of the passage lie too far apart to be one stretch.
    places = [[r for r in rows if (r["first"] < 200) == early] for early in (True, False)]
    assert [(min(r["first"] for r in p), max(r["last"] for r in p)) for p in places] == [(0, 153), (360, 513)]
    assert all(len({r["rare"] for r in p}) == len(p) for p in places)


def test_passages_around_a_very_common_phrase_are_found(spark):
    phrase = prose(5, 20, 10**6)
    passages = [prose(100 + i, 20, 10**6) + phrase + prose(600 + i, 20, 10**6) for i in range(300)]
    rows = repeated_passages(table(spark, beside(passages + passages, 2000))).collect()
    assert {(r.doc_id, r.first_doc_id, r.start_word, r.end_word) for r in rows} == {(300 + i, i, 40, 100) for i in range(300)}


def test_similar_windows_share_a_rare_shingle():
    rng = np.random.default_rng(2)
    common = rng.integers(1, 2**31, 15, dtype=np.uint32) * 2 + 1
    for _ in range(200):
        passage = np.concatenate((rng.integers(1, 2**31, 31, dtype=np.uint32) * 2 + 1, common))
        changed = passage.copy()
        changed[rng.choice(46, 5, replace=False)] = rng.integers(1, 2**31, 5, dtype=np.uint32) * 2 + 1
        sides = [np.concatenate([rng.integers(1, 2**31, 20, dtype=np.uint32) * 2 + 1, x, rng.integers(1, 2**31, 20, dtype=np.uint32) * 2 + 1]) for x in (passage, changed)]
        one, other = (rarest(x, common, 46, 0.8) for x in sides)
        assert len(np.intersect1d(one, other)) and not len(np.intersect1d(one, common))


def test_only_windows_with_an_open_common_run_are_compared():
    rng = np.random.default_rng(3)
    shared = rng.integers(1, 2**31, 10, dtype=np.uint32) * 2 + 1
    closed, alone = shared - 1, rng.integers(1, 2**31, 10, dtype=np.uint32) * 2 + 1
    windows = [shared, alone, shared, closed, shared]
    alive, later = promising(np.array([0, 0, 0, 0, 1]), np.full(5, 10), np.concatenate(windows).astype(np.uint32), 10, 0.8)
    assert alive.tolist() == [True, False, True, True, False]
    assert later.tolist() == [False, False, True, False, False]


def test_one_large_mixed_group_equals_brute_force(spark):
    base = prose(5, 60)
    texts = []
    for i in range(90):
        rng = random.Random(i)
        words = [f"x{i}_{j}" if rng.random() < rng.choice((0.02, 0.05, 0.09)) else w for j, w in enumerate(base)]
        texts.append(" ".join(words))
    sets = [set(zip(w, w[1:], strict=False)) for w in map(words_of, texts)]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert 3 < len(set(label)) < 80
    for block in (4, 500):
        rows = near_duplicates(table(spark, texts), width=2, block=block).collect()
        assert [r.component_id for r in sorted(rows)] == label


def test_held_out_labels_change_no_answer(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    hidden = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs.withColumn("lang", F.when(hidden, "xx").otherwise(F.col("lang"))).write.parquet(f"{scratch}/documents.parquet")
    labels.withColumn("quality", F.when(hidden, 1 - F.col("quality")).otherwise(F.col("quality"))).write.parquet(f"{scratch}/labels.parquet")
    for report in (language_report, quality_report):
        before, after = (sorted(map(tuple, report(spark, d).collect())) for d in (folder, scratch))
        assert before == after
        assert {row[1] for row in before} == {True, False}


def test_more_buckets_than_one_shuffle_fills(spark):
    docs = table(spark, [f"text {i}" for i in range(500)])
    rows = shuffle_into_shards(docs, shards=7, bucket_bytes=4000, most_buckets=3).collect()
    assert sorted(r.doc_id for r in rows) == list(range(500))
    assert sorted((r.slot, r.shard) for r in rows) == [(i // 7, i % 7) for i in range(500)]
    assert [r.doc_id for r in sorted(rows, key=lambda r: (r.slot, r.shard))] != list(range(500))


def test_clean_texts_in_other_languages_stay(spark):
    russian = " ".join(f"слово{i} и ещё{i}" for i in range(40)) + "."
    listed = " ".join(f"cheap{i} watches{i}" for i in range(60)) + " the end"
    kept = {r.doc_id for r in keep_good_documents(table(spark, [russian, listed])).collect()}
    assert kept == {0}


TEXT = "<p>" + " ".join(f"word{i}" for i in range(50)) + "</p><p>Short end.</p>"
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>Name</title><meta charset=utf-8><body>{MENU}<article>{TEXT}</article>",
        f'<div class="layout has-sidebar"><article>{TEXT}</article></div>',
        f'<div class="page sidebar-left"><main>{TEXT}</main><section id="comments"><article><p>I liked this.</p></article></section></div>',
        f'<div class="no-sidebar">{TEXT}</div>',
        f'<div data-id="share">{TEXT}</div>',
        f"<body>{MENU}<div>{TEXT}</div>{MENU}",
    ],
)
def test_main_text_of_ordinary_pages(spark, page):
    text = extract_main_text(spark.createDataFrame([(page,)], "html string")).first().text
    assert text == " ".join(f"word{i}" for i in range(50)) + "\nShort end."


def test_links_that_end_an_article_are_text(spark):
    page = f"<article>{TEXT}<ul><li><a href=1>First source</a><li><a href=2>Second source</a></ul></article><footer>Imprint</footer>"
    assert extract_main_text(spark.createDataFrame([(page,)], "html string")).first().text.endswith("Short end.\nFirst source\nSecond source")
