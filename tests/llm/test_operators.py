"""Training-data operators against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tonetide.llm import decontaminate, languages, licenses, minhash, ngram_join, quality, suffix_dedup, token_files, vector_search, warc, word_bpe
from tonetide.llm.components import connected_components

DOCS = "doc_id long, text string, ids string, score string"


def made_up_texts() -> list[str | None]:
    """Random word sequences, copies with a few changed words, shared passages, and odd rows."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 6))) for _ in range(400)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    texts: list[str | None] = [None, "", " \n\t", "One", "one", "a b c d", "A  b\tc D", "a b c e", "ñ" * 300, "x y " * 400]
    for _ in range(25):
        words = draw.choices(vocabulary, k=draw.randint(5, 120))
        texts.append(" ".join(words))
        for _ in range(draw.randint(0, 3)):
            copy = list(words)
            copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [f"{' '.join(draw.choices(vocabulary, k=30))} {passage} {' '.join(draw.choices(vocabulary, k=9))}" for _ in range(6)]
    return texts + [texts[20], "Σίσυφος <|endoftext|> it's 12½ 日本語 \x1c\x85 end", " ".join(vocabulary * 60)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids 0, 3, 6, ... and columns whose names the operators also use."""
    return spark.createDataFrame([(3 * i, t, "own", "own") for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_word_tokens_match_the_library(docs, nothing, texts):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = by_id(word_bpe.decode_ids(word_bpe.encode_texts(docs, path), path))
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert found[3 * i]["ids"] == expected
        assert found[3 * i]["decoded"] == library.decode(expected, skip_special_tokens=False)
    assert word_bpe.encode_texts(nothing, path).count() == 0


def test_encoding_and_decoding_share_one_python_process_per_task(spark, docs):
    path = tokenizer("word_bpe_49k.json")
    decoded = word_bpe.decode_ids(word_bpe.encode_texts(docs, path), path)
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    ids = spark.createDataFrame([(1, None), (2, []), (3, [0, 0])], "doc_id long, ids array<int>")
    first = Tokenizer.from_file(path).id_to_token(0)
    assert [row["decoded"] for row in word_bpe.decode_ids(ids, path).orderBy("doc_id").collect()] == ["", "", f"{first} {first}"]


def test_token_files_keep_order_and_places(spark, docs, nothing, texts):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    folder = tempfile.mkdtemp()
    token_files.write_token_files(docs, tokenizer("byte_bpe_50k.json"), f"{folder}/tokens")
    found, start = by_id(token_files.with_checksums(token_files.read_token_files(spark, f"{folder}/tokens"))), 0
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(found[3 * i]) == (3 * i, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    token_files.write_token_files(nothing, tokenizer("byte_bpe_50k.json"), f"{folder}/none")
    assert token_files.read_token_files(spark, f"{folder}/none").count() == 0


def test_archives_return_every_page_and_its_first_copy(spark):
    pages = [(5, "http://a", "same"), (2, None, "same"), (9, "http://b\nc", None), (7, "u", ""), (4, "ü", "x" * 3_000_000), (1, "u", "é\r\n\r\nz")]
    folder = f"{tempfile.mkdtemp()}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = by_id(warc.read_archives(spark, folder), "page_id")
    first: dict[bytes, int] = {}
    for page, _, html in sorted(pages):
        payload = (html or "").encode()
        original = first.get(payload)
        first.setdefault(payload, page)
        row = found[page]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["payload_bytes"], row["refers_to"]) == (len(payload), original)
        assert row["record_type"] == ("response" if original is None else "revisit")
        assert row["payload"] == (payload if original is None else None)


def test_a_damaged_record_is_refused():
    member = next(warc.members(io.BytesIO(warc.record(1, "u", b"payload", None))))
    with pytest.raises(ValueError, match="digest"):
        warc.parse(member.replace(b"payload", b"paylaod"))


def shingles(text: str | None, size: int = 5) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}


def linked_groups(sets: list[set], percent: int) -> list[int]:
    """Position of the first member of each set's group, from all pairs."""
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def test_similar_documents_match_all_pairs(docs, nothing, texts):
    sets = [shingles(t) for t in texts]
    group = linked_groups(sets, 75)
    found = by_id(ngram_join.link_similar(docs))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in found.items()} == {3 * i: (len(s), 3 * group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(group) - 10
    assert ngram_join.link_similar(nothing).count() == 0


def test_near_duplicates_match_all_pairs(docs, nothing, texts):
    sets = [shingles(t, 2) for t in texts]
    group = linked_groups(sets, 80)
    found = by_id(minhash.link_near_duplicates(docs))
    expected = {3 * i: (len(s), 3 * group[i], group[i] == i) for i, s in enumerate(sets)}
    assert {k: (r["n_shingles"], r["component_id"], r["kept"]) for k, r in found.items()} == expected
    assert len(set(group)) < len(group) - 10
    assert minhash.link_near_duplicates(nothing).count() == 0


def test_near_duplicates_share_a_band_and_have_close_sketches():
    draw = np.random.default_rng(8)
    for size in [5, 10, 45, 180, 900]:
        for _ in range(60):
            whole = draw.integers(0, 1 << 63, size).astype(np.uint64)
            lost = size // 10
            rows = np.concatenate([whole[lost:], whole[: size - lost]])
            a, b = minhash.samples(rows, np.array([0, size - lost, 2 * (size - lost)]))
            assert (minhash.band_keys(np.array([a]))[0] == minhash.band_keys(np.array([b]))[0]).any()
            assert np.bitwise_count((minhash.odd_sketch(a) ^ minhash.odd_sketch(b)).view(np.uint64)).sum() <= minhash.MOST_BITS


def test_long_distinct_texts_of_a_group_are_told_apart_by_sketches():
    draw = np.random.default_rng(4)
    a, b = (np.unique(draw.integers(0, 1 << 63, size).astype(np.uint64)) for size in (5000, 6000))
    differing = np.bitwise_count((ngram_join.parity_sketch(a) ^ ngram_join.parity_sketch(b)).view(np.uint64)).sum()
    assert not ngram_join.RULE.may_link(differing, len(a) + len(b))


def test_sketches_tell_apart_most_sets_that_are_somewhat_less_similar():
    draw = np.random.default_rng(6)
    left = 0
    for _ in range(200):
        whole = draw.integers(0, 1 << 63, 172).astype(np.uint64)
        # 120 of 172 shingles are shared, a similarity of 0.70.
        a, b = (ngram_join.fine_sketch(np.unique(part)) for part in (whole[:146], whole[26:]))
        left += bool(ngram_join.RULE.may_link(np.bitwise_count((a ^ b).view(np.uint64)).sum(), 292))
    assert left < 20


def test_parity_of_whole_sets_rules_out_pairs_just_below_the_bound():
    draw = np.random.default_rng(4)
    for size in (60, 500, 20_000):
        items = draw.integers(0, 1 << 62, 2 * size).astype(np.uint64)
        for similarity, linked in ((0.8, True), (0.85, True), (0.7, False)):
            shared = round(2 * size * similarity / (1 + similarity) + 0.5)
            a, b = items[:size], items[size - shared : 2 * size - shared]
            differing = np.bitwise_count((minhash.set_parity(a) ^ minhash.set_parity(b)).view(np.uint64)).sum()
            assert minhash.RULE.may_link(int(differing), 2 * size) == linked


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(3)
    frequencies = draw.integers(0, 50, ngram_join.SLOTS)
    for size in [1, 2, 3, 4, 5, 7, 11, 12, 16, 40, 63, 64, 200, 900]:
        for _ in range(40):
            whole = np.unique(draw.integers(0, 1 << 63, size).astype(np.uint64))
            lost = draw.integers(0, len(whole) // 4 + 1)
            a, b = np.delete(whole, range(lost // 2)), np.delete(whole, range(len(whole) - (lost - lost // 2), len(whole)))
            both = len(np.intersect1d(a, b))
            if 4 * both >= 3 * (len(a) + len(b) - both):
                assert np.intersect1d(ngram_join.signatures(a, frequencies), ngram_join.signatures(b, frequencies)).size


def test_components_of_chains_and_repeated_links(spark):
    links = [(i + 1, i) for i in range(1, 40)] + [(100, 102), (102, 101), (100, 102), (7, 7), (None, 3)]
    found = by_id(connected_components(spark.createDataFrame(links, "a long, b long")), "id")
    assert {k: r["component"] for k, r in found.items()} == {i: 1 for i in range(1, 41)} | {i: 100 for i in (100, 101, 102)}


def test_repeated_passages_match_all_substrings(docs, nothing, texts):
    found, seen = by_id(suffix_dedup.removal_report(docs)), set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(part)
        left = bytes(c for c, g in zip(data, gone) if not g)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        assert tuple(found[3 * i]) == (3 * i, len(data), sum(gone), spans, hashlib.sha256(left).hexdigest())
    assert suffix_dedup.without_repeats(docs).columns == docs.columns
    assert suffix_dedup.removal_report(nothing).count() == 0


def test_a_passage_in_a_third_of_all_documents_stays_once(spark):
    draw = random.Random(6)
    passage = " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(40))
    texts = [f"{draw.random()} {passage if i % 3 == 0 else draw.random()} {draw.random()}" for i in range(600)]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], "doc_id long, text string, spans string, _spans string").repartition(4)
    left = by_id(suffix_dedup.without_repeats(docs))
    for i, text in enumerate(texts):
        kept = left[i]["text"]
        assert left[i]["spans"] == left[i]["_spans"] == "own"
        assert kept == text if i == 0 or i % 3 else passage[2:-2] not in kept and kept[:10] == text[:10] and kept[-10:] == text[-10:]


def test_only_the_earliest_of_equal_suffixes_is_exchanged():
    suffixes = [b"ab", b"c", b"ab", b"ab", b"abc"]
    first, later = suffix_dedup.earliest_of_equal(suffixes, np.array([5, 1, 2, 2, 9]), np.array([0, 0, 7, 3, 0]))
    assert (first.tolist(), later.tolist()) == ([1, 3, 4], [0, 2])


def test_merged_runs_equal_a_sort():
    draw = random.Random(1)
    parts = [[bytes(draw.choices(b"ab", k=draw.randint(1, 9))) for _ in range(draw.randint(1, 60))] for _ in range(5)]
    runs = [suffix_dedup.front_coded(p, np.arange(len(p)), np.full(len(p), i)) for i, p in enumerate(parts)]
    merged = list(suffix_dedup.merge_runs(runs))
    assert [m[1] for m in merged] == sorted(s for p in parts for s in p)
    for before, (shared, suffix, _, _) in zip(merged, merged[1:]):
        assert shared == len(os.path.commonprefix([before[1], suffix]))


def test_benchmark_passages_are_found_with_replaced_words(spark, nothing):
    words = [f"word{i}" for i in range(40)]
    changed = [w if i % 9 else "other" for i, w in enumerate(words)]
    rows = [(1, "before " + " ".join(words) + " after"), (2, "Start, " + "; ".join(changed)), (3, " ".join(reversed(words))), (4, None), (5, " ".join(words[:9]))]
    texts = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(words)), (7, " ".join(words)), (8, None), (None, "x")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["first_word"]): r["share"] for r in decontaminate.contaminated(texts, benchmark).collect()}
    assert found == {(1, 7, 1): 1.0, (2, 7, 1): 35 / 40}
    assert decontaminate.contaminated(nothing, benchmark).count() == 0


def test_parts_and_shifted_copies_of_benchmark_passages_are_found(spark):
    # Made-up passages of 40 and 18 words; the text around their copies shares no word with them.
    long, short = ([f"{name}{i}" for i in range(n)] for name, n in (("long", 40), ("short", 18)))
    around = [f"around{i}" for i in range(30)]
    copies = {
        1: around + long[:26] + around,
        2: around + long[:20] + long[21:] + around,
        3: short[:9] + short[10:] + around,
        4: around + short[:9] + ["added"] + short[9:],
        5: around + long[15:28],
        6: around + long[:9] + around,
    }
    texts = spark.createDataFrame([(i, " ".join(c)) for i, c in copies.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(long)), (8, " ".join(short))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["matched_words"] for r in decontaminate.contaminated(texts, benchmark).collect()}
    assert found == {(1, 7): 26, (2, 7): 39, (3, 8): 17, (4, 8): 18, (5, 7): 13}


def test_short_benchmark_passages_are_found_wherever_words_are_replaced(spark):
    # One made-up passage of 15 words, with every choice of 4 of them replaced.
    passage = [f"word{i}" for i in range(15)]
    copies = [" ".join("other" if i in gone else w for i, w in enumerate(passage)) for gone in itertools.combinations(range(15), 4)]
    texts = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string")
    found = decontaminate.contaminated(texts, benchmark).collect()
    assert len(found) == len(copies) and {r["matched_words"] for r in found} == {11}


def test_licence_phrases_and_changed_notices(spark, nothing):
    notice = "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software"
    rows = [(1, "x Under the MIT License, under the mit license"), (2, notice), (3, "CC-BY-NC apache license version 2"), (4, None), (5, "under the mit")]
    found = by_id(licenses.license_report(spark.createDataFrame(rows, "doc_id long, text string")))
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels"]
    assert [found[1][c] for c in columns] == [9, 2, 1, 5, "mit", "mit"]
    assert [found[2][c] for c in columns] == [17, 0, None, None, "", "mit"]
    assert [found[3][c] for c in columns] == [7, 2, 0, 3, "apache-2,cc-by-nc", "apache-2,cc-by-nc"]
    assert [found[4][c] for c in columns] == [0, 0, None, None, "", ""]
    assert found[5]["labels"] == ""
    assert licenses.license_report(nothing).count() == 0


def test_short_licence_statements_have_labels(spark):
    rows = [
        (1, "This work is licensed under the GNU General Public License, version 3."),
        (2, "x\nAll rights reserved."),
        (3, "SPDX-License-Identifier: Apache-2.0"),
        (4, "Licensed under the GNU Lesser General Public License"),
        (5, "all the rights are reserved by the general public"),
    ]
    found = by_id(licenses.license_report(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["labels"] for i in range(1, 6)] == ["gpl", "proprietary", "apache-2", "", ""]
    assert {(r["n_base"], r["base_labels"]) for r in found.values()} == {(0, "")}


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in draw.normal(size=6).round(1)]) for i in range(300)] + [(400, [float("nan")] * 6), (500, None), (600, [1.0, None])]
    vectors += [(700 + i, vectors[0][1]) for i in range(30)]
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(3)
    found = vector_search.top_k(rows, F.col("vec_id") % 50 == 0, k=7).collect()
    usable = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors if v and None not in v and np.isfinite(v).all()}
    expected = []
    for query in (i for i in usable if i % 50 == 0):
        best = sorted((-int(v @ usable[query]), i) for i, v in usable.items() if i != query)[:7]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert vector_search.top_k(rows.limit(0), F.lit(True)).count() == 0


def test_languages_and_quality_on_held_out_rows(spark, data_dir, nothing):
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    model = languages.fit_languages(docs.where(~held_out))
    right = languages.predict_languages(docs.where(held_out & (F.length("text") > 20)), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = languages.predict_languages(spark.createDataFrame([(1, None), (2, "12 !!"), (3, "é")], "doc_id long, text string"), model)
    assert [r["lang_pred"] == "und" for r in odd.orderBy("doc_id").collect()] == [True, True, False]
    ranking = quality.fit_quality(docs, labels.where(~held_out))
    scored = quality.score_quality(docs.where(held_out), ranking).join(labels.where("quality IS NOT NULL"), "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    assert quality.good_documents(docs, ranking).columns == docs.columns
    assert languages.predict_languages(nothing, languages.fit_languages(nothing.withColumn("lang", F.lit("en")))).count() == 0
    assert quality.score_quality(nothing, quality.fit_quality(nothing, labels.limit(0))).count() == 0


def test_quality_is_learned_from_every_labelled_text(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat(repeat('Word ', 1 + id % 7), id, if(id % 10 = 0, ' ## $$', '')) AS text")
    model = quality.fit_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 10 > 0) AS quality"))
    raw = [row["text"].encode() for row in docs.collect()]
    features = quality.text_features(np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum([len(r) for r in raw])))
    assert np.allclose(model.mean, features.mean(axis=0), rtol=1e-9, atol=1e-12)
    assert (model.strengths(features) < model.cut).sum() == 3000


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
