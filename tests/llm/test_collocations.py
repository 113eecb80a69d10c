"""Collocations against a plain count of all word sequences, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tonetide.llm import collocations
from tonetide.llm.collocations import PhraseTrie, add_up, find_collocations


def plain_collocations(rows, min_count, top):
    """The same result from Python counters and unbounded integers."""
    words, phrases = Counter(), {}
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            counts = phrases.setdefault(lang, Counter())
            for size in range(1, 5):
                counts.update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    expected = []
    for lang, counts in phrases.items():
        frequent = {p: n for p, n in counts.items() if n >= min_count and len(p) > 1}
        kept = []
        for phrase, a in frequent.items():
            longer = [n for p, n in frequent.items() if len(p) > len(phrase) and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))]
            if any(100 * n >= 80 * a for n in longer):
                continue
            cuts = [(2000000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(expected)


def made_up_rows():
    draw = random.Random(3)
    units = ["new york city", "Of The", "élan vital", "a b c d", "x x", "ÀB y"] + [f"w{i}" for i in range(12)]
    rows = [(lang, draw.choice([" ", ", ", "  ", "\t"]).join(draw.choices(units, k=draw.randint(1, 40)))) for lang in ("en", "fr", None, "und") for _ in range(60)]
    return rows + [("en", None), ("en", ""), (None, " .,"), ("de", "only once"), ("en", "x " * 5000), ("en", "x " * 5000)]


def test_equals_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *row, 1) for i, row in enumerate(rows)], "doc_id long, lang string, text string, n int").repartition(5)
    for min_count, top in ((5, 2000), (30, 4)):
        found = find_collocations(docs, min_count, top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, min_count, top)


def test_no_documents(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_bursting_containers_keep_all_counts(monkeypatch):
    monkeypatch.setattr(collocations, "BURST", 50)
    draw = np.random.default_rng(1)
    trie, added = PhraseTrie(), []
    for _ in range(40):
        phrases = draw.integers(1, 9, (100, 3)).astype(np.uint64) << np.uint64(40)
        phrases[draw.random(100) < 0.5, 0] = 1 << 40
        trie.add(phrases, np.ones(100, np.int64))
        added.append(phrases)
    assert trie.children and any(child.children for child in trie.children)
    taken = []
    while trie.size():
        taken.append(trie.largest().take())
    phrases, counts = add_up(*(np.concatenate(x) for x in zip(*taken)))
    expected = Counter(map(tuple, np.concatenate(added).tolist()))
    assert dict(zip(map(tuple, phrases.tolist()), counts.tolist())) == expected
