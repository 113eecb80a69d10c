"""Token alignment against a plain version, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tonetide.llm import token_alignment
from tonetide.llm.token_alignment import NOTHING, Tokens, align_and_count, align_documents, compose, fragment_of, with_link_counts, whole
from tonetide.llm.byte_bpe import byte_characters

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_groups(texts):
    """Groups of each text, token by token, from the whole text at once."""
    a, b = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    a.encode_special_tokens = True
    value = {c: i for i, c in enumerate(byte_characters())}
    for text in texts:
        encoded = a.encode(f" {text}", add_special_tokens=False) if text else None
        of_a = [(i, bytes(value[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)] if text else []
        of_b = []
        for i in b.encode(text or ""):
            piece = b.id_to_piece(i)
            of_b.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        groups, ends = [], [0, 0]
        if text and b"".join(x for _, x in of_b) == f" {text}".encode():
            rest = [list(reversed(of_a)), list(reversed(of_b))]
            while rest[0] or rest[1]:
                if not groups or ends[0] == ends[1]:
                    groups.append(([], []))
                side = 0 if ends[0] <= ends[1] and rest[0] else 1
                i, data = rest[side].pop()
                groups[-1][side].append(i)
                ends[side] += len(data)
        yield groups


def made_up_texts():
    draw = random.Random(2)
    words = ["the", "walking", "naïve", "Grüße,", "日本語テスト", "12345", "it's", "x\ty", "end.\nNew", "<|endoftext|>", "<s>", "don't!", "🙂🙃", "ssss" * 9]
    texts = [draw.choice([" ", "  ", " \n"]).join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(60)]
    long = [" ".join(draw.choices(words, k=900)), "ab" * 3000, "日本" * 900 + " end", "word " * 700]
    return [None, "", " ", "  a", "a ", "\n", "\0", "with ▁ inside", "▁" + " long" * 800, *texts, *long, texts[0], texts[0]]


def test_equals_plain_alignment(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    groups = list(plain_groups(texts))
    links = [Counter((i, j) for a, b in own for i in a for j in b) for own in groups]
    held = Counter(pair for own in links for pair in own)
    highest = Counter()
    for (i, _), n in held.items():
        highest[i] = max(highest[i], n)
    expected = {}
    for doc_id, (own, linked) in enumerate(zip(groups, links)):
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in own)
        best = sum(n for pair, n in linked.items() if held[pair] == highest[pair[0]])
        sizes = (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), linked.total())
        digest = hashlib.sha256(text.encode()).hexdigest() if own else ""
        expected[doc_id] = (*sizes, digest, best, sum(n * held[pair] for pair, n in linked.items()))
    for chunk in (64 << 10, 50):
        apart = with_link_counts(align_documents(docs, BYTE_FILE, PIECE_FILE, chunk))
        for found in (apart, align_and_count(docs, BYTE_FILE, PIECE_FILE, chunk)):
            assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
            assert {row[0]: tuple(row[1:]) for row in found.collect()} == expected
    assert with_link_counts(align_documents(docs.limit(0), BYTE_FILE, PIECE_FILE)).count() == 0


def test_texts_are_aligned_and_counted_in_one_python_process_at_a_time(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(token_alignment, "_with_counts", lambda bundles: plans.append(bundles._jdf.queryExecution().optimizedPlan().toString()))
    align_and_count(spark.createDataFrame([(1, "one two")], "doc_id long, text string"), BYTE_FILE, PIECE_FILE)
    short = plans[0].split("MapInArrow finish")[0]
    assert short.count("MapInArrow") == 1


@pytest.mark.parametrize("seed", range(20))
def test_fragments_compose_in_any_grouping(seed):
    draw = np.random.default_rng(seed)
    size = 60
    both = [np.append(np.flatnonzero(draw.random(size - 1) < share) + 1, size) for share in (0.4, 0.2)]
    both = [Tokens(draw.integers(0, 9, len(ends)), ends) for ends in both]

    def part(start, end):
        inside = [(t.ends > start) & (t.ends <= end) for t in both]
        return fragment_of(*(Tokens(t.ids[kept], t.ends[kept]) for t, kept in zip(both, inside)))

    def same(x, y):
        return str(whole(x)) == str(whole(y)) and list(map(list, x.suffix)) == list(map(list, y.suffix))

    cuts = [0, *sorted(draw.choice(np.arange(1, size), 5, replace=False).tolist()), size]
    parts = [part(a, b) for a, b in zip(cuts, cuts[1:])]
    full = part(0, size)
    assert same(compose(parts), full)
    assert same(compose([compose(parts[:2]), NOTHING, compose([parts[2], compose(parts[3:])])]), full)
