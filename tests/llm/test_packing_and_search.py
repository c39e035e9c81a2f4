"""Packing, benchmark passages, private data and URL rules."""

import os
import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from learnerlake.llm import decontaminate, packing, private, urls


def test_packed_ids_are_those_of_the_tokenizer(docs, texts, spark):
    extra = {
        900: "a  b   c \n  d  e  ",
        901: "it's <|endoftext|> we're  <|endoftext|>\x1c x\x85 y",
        902: " lead",
    }
    frame = docs.select("doc_id", "text").unionAll(
        spark.createDataFrame(list(extra.items()), "doc_id long, text string")
    )
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(frame, capacity=128).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 128
        pieces[r["doc_id"]].append((r["piece"], r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in (texts | extra).items():
        ids, start = [], 0
        for number, (piece, begin, part) in enumerate(sorted(pieces[i])):
            assert (piece, begin) == (number, start)
            ids += part
            start += len(part)
            assert number == 0 or len(part) == 128
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], i
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128


def test_packing_needs_few_sequences():
    lengths = np.array(random.Random(1).choices(range(1, 1025), k=20_000))
    sequence, _ = packing.pack(lengths, 1024)
    assert np.bincount(sequence, lengths).max() <= 1024
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 1024


def test_documents_of_different_partitions_share_sequences(spark):
    words = lambda n: spark.range(0, 40, numPartitions=1).selectExpr("id", f"'the{' the' * (n - 1)}' AS text")
    pieces = packing.pack_documents(words(5).unionAll(words(3)), capacity=10, doc_id="id").collect()
    assert sorted(p["length"] for p in pieces) == [4] * 40 + [6] * 40
    assert {p["sequence_id"] for p in pieces} == set(range(40))


def test_benchmark_passages_are_found_and_others_are_not(spark, monkeypatch):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeinorst", k=rng.randint(2, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    items = {k: prose(rng.randint(12, 60)).capitalize() for k in range(30)}
    held = {}
    for k, text in items.items():
        edited = list(text)
        for _ in range(len(text) // 40):  # a few changed characters
            edited[rng.randrange(len(edited))] = "x"
        held[k] = f"{prose(50)} {text}\n{prose(20)}"
        held[100 + k] = f"{prose(9)}\n\n{text.upper().replace(' ', '  ')}"
        held[200 + k] = f"{prose(30)} {''.join(edited)} {prose(30)}"
    clean = {300 + k: prose(200) + " " + items[k][: len(items[k]) // 3][:30] for k in range(30)} | {400: None, 401: ""}
    docs = spark.createDataFrame(list((held | clean).items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (98, ""), (99, None)], "item_id long, text string")
    for block in (4_000_000, 1_000):  # in one pass and in several
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        found = {r["doc_id"]: r["matches"] for r in decontaminate.with_matches(docs, benchmark).collect()}
        assert {i for i, m in found.items() if m} == held.keys()
        assert all(i % 100 in {m["item_id"] for m in found[i]} for i in held)
    match = next(m for m in found[3] if m["item_id"] == 3)
    assert held[3][match["start"] : match["end"]] == items[3]


def test_quotes_are_found_wherever_they_begin():
    rng = random.Random(8)
    texts = ["".join(rng.choices("aeinorst ", k=n)).strip().replace("  ", " x") for n in (80, 100, 140, 150, 400)]
    index = decontaminate.Index.of(list(enumerate(texts)), 40)
    filler = "".join(rng.choices("bcdfghjk ", k=300))
    for item, text in enumerate(texts):
        quotes = [text[i : i + 72] for i in range(len(text) - 71)] + [text[: len(text) * 9 // 10]]
        held = [f"{filler}{quote}{filler}".encode() for quote in quotes]
        bounds = np.cumsum([0, *map(len, held)])
        found = index.matches(np.frombuffer(b"".join(held), np.uint8), bounds)
        assert {(row, i) for row, i, *_ in found} == {(row, item) for row in range(len(held))}


def test_edits_close_together_are_borne():
    rng = random.Random(9)
    text = "".join(rng.choices("aeinorst", k=120))
    edited = text[:52] + "xx" + text[54:58] + "xx" + text[60:64] + "xxx" + text[67:]
    found = decontaminate.Index.of([(5, text)], 40).matches(np.frombuffer(edited.encode(), np.uint8), np.array([0, 120]))
    assert found == [(0, 5, 0, 120, 7)]


# The personal data and credentials below are invented for these tests.
PRIVATE = [
    "mail a.b+c@mail.example.com, a@b.c_d@e.f and x@@y.z, @q.r; bad@host",
    "hosts 1.2.3.4, 10.20.30.256, 001.002.003.0255.9 and 1.2.3.4.5.6.7.8",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112, 5500005555555559 0 and 1-2",
    "phones +1 (555) 010-9999 x, +49 30 1234567.89 y, +123, + 1 and +1+2 555 123 4567",
    'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" password=b9db9aa9a9fcc991 end',
    "9" * 5000, "ab" * 3000, None, "", "é😀 a@b.cd",
]


def test_private_data(spark):
    digits = lambda text: re.sub("[^0-9]", "", text)

    def luhn(text):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits(text)))]
        return 14 <= len(doubled) <= 19 and sum(x - 9 * (x > 9) for x in doubled) % 10 == 0

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) < 256 for x in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    rng = random.Random(3)
    numbers = ["".join(rng.choices("0123456789 -x", [4] * 10 + [3, 3, 1], k=4000)) for _ in range(5)]
    texts = [*PRIVATE, *numbers]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    found = {r["doc_id"]: r for r in private.find_private(frame).collect()}
    for i, text in enumerate(texts):
        expected = sorted(
            (m.start(), rank, m.end(), kind)
            for rank, (kind, pattern, valid) in enumerate(kinds)
            for m in re.finditer(pattern, text or "")
            if valid(m[0])
        )
        assert [tuple(s)[:4] for s in found[i]["base"]] == expected, text
        assert set(found[i]["base"]) <= set(found[i]["spans"])
    secrets = [s["value"] for s in found[4]["spans"] if s["kind"] == "secret"]
    assert secrets == ["24be64439e3e49cf46b2d7c90f3602a3d0b907ff", "b9db9aa9a9fcc991"]
    assert private.find_private(frame.limit(0)).count() == 0


def test_reliabilities_follow_the_labelers_that_agree():
    votes = {(1, 1, 1): 90, (0, 0, 0): 200, (1, 1, 0): 8, (0, 0, 1): 40, (1, 0, 1): 3, (0, 1, 0): 5}
    chance = private.reliabilities(votes)
    assert chance[1, 1, 0] > 0.5 > chance[0, 0, 1]


def test_url_rules(spark):
    rules = (
        urls.site_rule("com", "/", "allow"),
        urls.site_rule("example.com", "/en/", "block"),
        urls.site_rule("www.example.com", "/en/", "allow"),
        urls.site_rule("net", "/pre", "block"),
        *urls.UNWANTED,
    )
    cases = {
        "https://www.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/?q": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com/EN/#x": ("example.com", "/EN/", "com/", "allow"),
        "http://x.net/prefix": ("x.net", "/prefix", "net/pre", "block"),
        "http://free-bets.example.org/": ("free-bets.example.org", "/", None, "block"),
        "http://alphabets.example.org/": ("alphabets.example.org", "/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, "kept") for i, url in enumerate([*cases, *cases])]
    frame = spark.createDataFrame(rows, "page_id int, url string, verdict string")
    found = urls.judge_urls(frame, rules).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]], r["url"]


def test_many_url_rules_from_a_table(spark):
    number = F.col("id")
    listed = spark.range(100_000).select(
        F.concat(F.when(number % 3 == 0, "Shop.").otherwise(""), F.lit("site"), number % 70_000, F.lit(".example")).alias("host"),
        F.when(number % 2 == 0, F.concat(F.lit("/a+("), number % 5, F.lit("/"))).alias("path"),
        F.when(number % 7 == 0, "allow").otherwise("block").alias("verdict"),
    )
    listed = listed.unionByName(spark.createDataFrame([(None, "/", "block"), ("x.example", None, None)], "host string, path string, verdict string"))
    rules = {}
    for host, path, verdict in listed.collect():
        if None not in (host, verdict):
            key = (host.lower(), path or "")
            rules[key] = max(verdict, rules.get(key, ""))
    hosts = ["site{}.example", "shop.site{}.example", "a.shop.site{}.example", "notsite{}.example", "site{}.example.org"]
    paths = ["", "/", "/a+(2/x", "/a+(2", "/aa(4/"]
    given = [f"http://{host.format(k)}{path}" for k in range(0, 70_000, 997) for host in hosts for path in paths]
    pages = spark.createDataFrame([(url,) for url in given], "url string")
    found = urls.judge_urls(pages, urls.site_rules(listed)).collect()
    assert len(found) == len(given)
    for r in found:
        parts = r.host.split(".")
        fit = [
            (len(host + path), host + path, rules[host, path])
            for host in (".".join(parts[k:]) for k in range(len(parts)))
            for path in {r.path[:k] for k in range(len(r.path) + 1)}
            if (host, path) in rules
        ]
        assert (r.rule, r.verdict) == (max(fit)[1:] if fit else (None, "allow")), r.url
    assert {r.verdict for r in found} == {"allow", "block"} and {r.rule is None for r in found} == {True, False}


def test_private_data_in_a_text_full_of_it(spark):
    # Made up for the test: 60,000 host addresses, some out of range, between words of two scripts.
    pieces = [f"10.{k % 300}.0.{k % 250}" + (" ", " é𝄞 ", "\n")[k % 3] for k in range(60_000)]
    want, at = [], 0
    for k, piece in enumerate(pieces):
        if k % 300 < 256:
            want.append((at, at + len(piece.split()[0])))
        at += len(piece)
    found = private.find_private(spark.createDataFrame([(1, "".join(pieces))], "doc_id int, text string")).first()
    assert [(s.start, s.end) for s in found.base] == want == [(s.start, s.end) for s in found.spans]


def test_short_benchmark_items_are_found_whole(spark):
    items = [(1, "What is 2+2?"), (2, "Été  à Paris"), (3, ""), (4, None), (5, "x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = ["So: (what\nIS 2+2?) Four.", "été à paris", "été à parisien", "wwhat is 2+2?", "what is 2+", "", None, "an x", "axe", "what is 2+2?" * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [tuple(m) for m in r["matches"]] for r in decontaminate.with_matches(docs, benchmark).collect()}
    assert found[0] == [(1, 5, 17, 0)] and found[1] == [(2, 0, 11, 0)] and found[7] == [(5, 3, 4, 0)]
    assert found[9] == [(1, 0, 12, 0), (1, 12, 24, 0)]
    assert not any(found[k] for k in (2, 3, 4, 5, 6, 8))
