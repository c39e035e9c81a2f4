"""Mined phrases against brute force in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from learnerlake.llm import phrases


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute_force(rows, top, min_count, longest):
    words, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(found[k : k + size]) for k in range(len(found) - size + 1))
    result = []
    for lang, seen in counts.items():
        seen = {p: a for p, a in seen.items() if a >= min_count}
        replaced = {
            part for p, a in seen.items() if len(p) > 2 for part in (p[1:], p[:-1]) if seen[part] == a
        }
        ranked = []
        for phrase, a in seen.items():
            if len(phrase) > 1 and phrase not in replaced:
                cuts = []
                for k in range(1, len(phrase)):
                    l, r = seen[phrase[:k]], seen[phrase[k:]]
                    cuts.append((1000 * a * words[lang] // (l * r), k, l, r))
                score, _, l, r = min(cuts)
                ranked.append((-score, -a, " ".join(phrase).encode(), a, l, r))
        for rank, (score, _, phrase, a, l, r) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), a, l, r, words[lang], -score))
    return sorted(result)


def sample_rows():
    rng = random.Random(3)
    common = ["the", "of", "And", "à"]
    rare = [f"w{k}é" for k in range(60)]
    fixed = ["new york city", "bed AND breakfast", "of the", "ha ha ha ha ha ha", "a\tb  c d e f"]
    rows = []
    for k in range(900):
        parts = [rng.choice(common if rng.random() < 0.5 else rare) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 6)):
            parts.insert(rng.randint(0, len(parts)), rng.choice(fixed))
        rows.append((["en", "de", None][k % 3 if k % 7 else 0], "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for p in parts)))
    odd = [None, "", " ", ".,;", "x", "z" * 5000, "ab " * 3000, "\x00 \x00", "no break"]
    return rows + [("en", t) for t in odd] + [("", "only one")]


@pytest.mark.parametrize(("top", "first_words"), [(2000, 10), (12, 3), (3, 1)])
def test_mined_phrases(spark, monkeypatch, top, first_words):
    rows = sample_rows()
    monkeypatch.setattr(phrases, "FIRST_WORDS", first_words)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long").repartition(4)
    found = phrases.mine_phrases(docs, top=top, min_count=20, longest=5)
    expected = brute_force(rows, top, 20, 5)
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert len({r[0] for r in expected}) == 3


def test_words_are_the_same_in_small_parts(monkeypatch):
    rows = [t or "" for _, t in sample_rows()]
    data = np.frombuffer("".join(rows).encode(), np.uint8)
    bounds = np.append(0, np.cumsum([len(t.encode()) for t in rows]))
    whole = phrases.words_of(["en"] * len(rows), data, bounds)
    monkeypatch.setattr(phrases.tx, "CHUNK_BYTES", 100)
    parts = phrases.words_of(["en"] * len(rows), data, bounds)
    for name in ("start", "end", "key", "row"):
        assert np.array_equal(getattr(whole, name), getattr(parts, name)), name
    same = lambda w: w.piece[1:] == w.piece[:-1]
    assert np.array_equal(same(whole), same(parts))


def test_no_documents(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.mine_phrases(empty).collect() == []
