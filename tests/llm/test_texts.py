"""Operators on documents against brute force in plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from learnerlake.llm import lines, passages, quality, shards, simhash, suffixes, windows
from tests.llm.samples import WORD


def rows(frame, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in frame.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_line_dedup(docs, texts):
    keys = {i: [lower(x.strip(" \t\n\v\f\r")) for x in (t or "").split("\n")] for i, t in texts.items()}
    holders = defaultdict(set)
    for i, found in keys.items():
        for key in found:
            holders[key].add(i)
    expected = {}
    for i, text in texts.items():
        own = (text or "").split("\n")
        kept = [
            x for x, k in zip(own, keys[i], strict=True) if len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == i
        ]
        expected[i] = (len(own), len(own) - len(kept), "\n".join(kept))
    found = lines.dedup_lines(docs)
    assert rows(found, "n_lines", "n_dropped", "kept_text") == expected
    assert {"source", "n_words"} <= set(found.columns)
    assert sum(n for _, n, _ in expected.values()) > 20


def test_copied_passages(docs, texts):
    first, expected = {}, {}
    for i, text in sorted(texts.items()):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) != i:
                gone.update(range(k, k + 13))
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = passages.remove_copied_passages(docs, width=13)
    assert rows(found, "n_words", "n_removed", "kept_text") == expected


@pytest.mark.parametrize("bucket_bytes", [4_000_000, 5_000])
def test_copied_bytes(docs, texts, monkeypatch, bucket_bytes):
    monkeypatch.setattr(windows, "BUCKET_BYTES", bucket_bytes)
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if (window := data[k : k + 100]) in seen:
                gone[k : k + 100] = True
            seen.add(window)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[i] = (len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone]))
    found = rows(suffixes.remove_copied_bytes(docs), "n_bytes", "n_removed", "n_spans", "kept")
    assert {i: (*r[:3], bytes(r[3])) for i, r in found.items()} == expected


def test_equal_strings_and_ranks():
    data = np.frombuffer(b"abcdefghijabcdefghikabcdefghij", np.uint8)
    labels = windows.equal_strings(data, np.array([0, 10, 20, 0, 20]), np.array([10, 10, 10, 9, 9]))
    assert labels[0] == labels[2] and labels[3] == labels[4] and len(set(labels)) == 3
    assert windows.later(labels, np.array([5, 1, 5, 2, 1]), np.array([0, 0, 1, 0, 0])).tolist() == [0, 0, 1, 1, 0]


def test_quality_measures(docs, texts):
    expected = {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        seen, copies = set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                copies += line in seen
                seen.add(line)
        places = defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k : k + 8])].append(k)
        inside = {k + j for found in places.values() if len(found) > 1 for k in found for j in range(8)}
        failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected[i] = (len(words), sum(map(len, words)), symbols, copies, len(inside), failed)
    found = quality.quality_measures(docs)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert rows(found, *names) == expected
    kept = rows(found, "kept")
    assert all(kept[i][0] for i in range(120) if expected[i][0] >= 40)  # prose stays
    assert not kept[156][0]


def fingerprint(text):
    words = WORD.findall(lower(text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts):
    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if group[a] < group[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[b], changed = group[a], True
    found = rows(simhash.near_duplicates(docs), "fingerprint", "component_id")
    assert {i: (f % (1 << 64), c) for i, (f, c) in found.items()} == {i: (prints[i], group[i]) for i in texts}
    assert len(set(group.values())) < len(texts) - 20


def test_fingerprint_links_over_many_tiles(spark):
    rng = np.random.default_rng(3)
    points = rng.integers(-(1 << 63), 1 << 63, 600)
    near = points[:200] ^ (np.int64(1) << rng.integers(0, 60, 200)) ^ (np.int64(1) << rng.integers(0, 60, 200))
    every = np.unique(np.concatenate((points, near)))
    frame = spark.createDataFrame([(int(p),) for p in every], "fingerprint long")
    found = {frozenset((r["a"], r["b"])) for r in simhash.fingerprint_links(frame, 4, tile=20).collect()}
    expected = {
        frozenset((int(p), int(q))) for p in every for q in every[np.bitwise_count(every ^ p) <= 4] if p != q
    }
    assert found == expected  # each group is a pair here, so links and pairs agree


def test_shards_are_equal_in_size_and_gapless(docs, texts, monkeypatch):
    monkeypatch.setattr(shards, "RANGE_ROWS", 5)
    from pyspark.sql import functions as F

    records = docs.select("doc_id", F.xxhash64("text").alias("key"), shards.text_size("text").alias("size"))
    found = rows(shards.assign_shards(records, 4), "size", "shard", "slot")
    assert found.keys() == texts.keys()
    sizes, slots = Counter(), defaultdict(list)
    for size, shard, slot in found.values():
        sizes[shard] += size
        slots[shard].append(slot)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r[0] for r in found.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_written_shards_hold_every_document_once(docs, texts, scratch, spark):
    shards.write_shards(docs, 3, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert {r["doc_id"]: r["text"] for r in back.collect()} == texts
    assert back.select("shard").distinct().count() == 3


def test_empty_tables(empty):
    assert lines.dedup_lines(empty).count() == 0
    assert passages.remove_copied_passages(empty).count() == 0
    assert suffixes.remove_copied_bytes(empty).count() == 0
    assert quality.quality_measures(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert shards.assign_shards(empty.selectExpr("doc_id", "0L as key", "8L as size"), 3).count() == 0


def test_repeated_rows(spark, texts):
    twice = spark.createDataFrame([(1, texts[0]), (1, texts[0]), (2, texts[0])], "doc_id long, text string")
    found = passages.remove_copied_passages(twice).orderBy("doc_id").collect()
    assert [r["n_removed"] for r in found[:2]] == [0, 0]
    assert {r["component_id"] for r in simhash.near_duplicates(twice).collect()} == {1}
    assert lines.dedup_lines(twice).count() == 3
    digests = {hashlib.sha256(r["kept_text"].encode()).hexdigest() for r in found[:2]}
    assert len(digests) == 1


@pytest.mark.parametrize("remove", [passages.remove_copied_passages, suffixes.remove_copied_bytes])
def test_rows_that_share_an_id_keep_their_own_text(spark, remove):
    prose = lambda name: " ".join(f"{name}{k}" for k in range(40))
    rows = [(0, prose("a")), (1, prose("a")), (1, prose("b")), (None, prose("a")), (None, prose("c")), (2, None), (2, "")]
    rows += [(3, prose("d")), (3, prose("d")), (4, prose("b"))]
    found = remove(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = sorted((str(r["doc_id"]), r["n_removed"] > 0, r[1] > 0) for r in found.collect())
    assert kept == sorted([
        ("0", False, True), ("1", True, True), ("1", False, True), ("None", True, True), ("None", False, True),
        ("2", False, False), ("2", False, False), ("3", False, True), ("3", False, True), ("4", True, True),
    ])


def test_runs_are_parted_between_marks(monkeypatch):
    monkeypatch.setattr(windows, "WINDOWS", 10)
    rng = np.random.default_rng(4)
    mark, count = rng.integers(0, 30, 200), rng.integers(1, 9, 200)
    number = np.arange(200)
    parts = list(windows.parted(windows.Runs(number, number, count, mark, number, count, np.zeros(0, np.uint8))))
    assert sorted(np.concatenate([p.doc for p in parts]).tolist()) == number.tolist()
    assert sum(len(set(p.mark.tolist())) for p in parts) == len(set(mark.tolist()))
    assert all(p.count.sum() <= 10 or len(set(p.mark.tolist())) == 1 for p in parts)
