"""Tokens, topic matching, criterion words and lexicon scores of texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fixtures import KEYWORDS, comments, lexicon
from tonetide.functions.text import is_blank, is_removed, tokenize, word_share
from tonetide.operators.comments import keyword_filter
from tonetide.operators.lexicon import criterion_words, lexicon_normalized, validate_criterion
from tonetide.operators.scoring import score_texts

TOKEN_CASES = [
    ("LUNA isn't bad. Bad, bad.", "luna is n't bad . bad , bad ."),
    ("Lost $1,000.50... cannot sell", "lost $ 1,000.50 ... can not sell"),
    ("the U.S. sell-off", "the u.s . sell-off"),
    ("don’t panic", "don ’ t panic"),
    ('"fraud" (maybe)', '" fraud " ( maybe )'),
    ("gonna HODL now", "gon na hodl now"),
    ("", ""),
    ("     ", ""),
    (None, ""),
]


def test_tokens(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "t string")
    got = [r[0] for r in df.select(tokenize("t")).collect()]
    assert got == [e.split() for _, e in TOKEN_CASES]


def test_keyword_filter_semantics(spark):
    rows = [("Mediterranean cruise",), ("TERRA up",), ("LUNA",), ("bitcoin",), (None,), ("ÉCLAIR",)]
    df = spark.createDataFrame(rows, "t string")
    kept = {r[0] for r in keyword_filter(df, "t", KEYWORDS).collect()}
    assert kept == {"Mediterranean cruise", "TERRA up", "LUNA"}
    # Unicode case folding: a lower-case accented fragment matches upper-case text.
    assert keyword_filter(df, "t", ["éclair"]).count() == 1
    # Fragments are regular expressions, used as given.
    assert keyword_filter(df, "t", ["^bit"]).count() == 1
    # No keywords keeps every non-null text.
    assert keyword_filter(df, "t", []).count() == 5


def test_keyword_case_law(spark):
    df = comments(spark)
    a = sorted(r[0] for r in keyword_filter(df, "comment_text", ["TeRrA", "LUNA"]).select("comment_text").collect())
    b = sorted(r[0] for r in keyword_filter(df, "comment_text", ["terra", "luna"]).select("comment_text").collect())
    assert a == b and len(a) == 5


def test_validate_criterion():
    assert validate_criterion("Negative") == "negative"
    for bad in ("negative", "NEGATIVE", "Strong_Modal", ""):
        with pytest.raises(ValueError):
            validate_criterion(bad)


def test_criterion_words(spark):
    got = {r[0] for r in criterion_words(lexicon(spark), "Negative").collect()}
    # TOTAL is flagged -2020 (removed) and must not count; BAD and bad collapse.
    assert got == {"fraud", "loss", "bad", "lawsuit"}
    assert {r[0] for r in criterion_words(lexicon(spark), "Litigious").collect()} == {"lawsuit"}


def test_scores_by_hand(spark):
    scored = score_texts(comments(spark), "comment_text", lexicon(spark), "Negative")
    got = {r["comment_text"]: r["score"] for r in scored.collect()}
    assert got["Terra is a fraud, a total loss!"] == pytest.approx(2 / 9)
    assert got["LUNA isn't bad. Bad, bad."] == pytest.approx(3 / 9)
    assert got["Mediterranean gain"] == 0.0
    assert got["bitcoin loss"] == pytest.approx(0.5)
    assert got[None] == 0.0
    assert got["luna may face a lawsuit"] == pytest.approx(1 / 5)


def test_scores_lie_in_unit_interval(spark, odd):
    df = spark.read.parquet(f"{odd}/forum_comments.parquet")
    lex = spark.read.parquet(f"{odd}/finance_lexicon.parquet")
    scored = score_texts(df, "comment_text", lex, "Negative")
    lo, hi, n = scored.agg(F.min("score"), F.max("score"), F.count("score")).first()
    assert n == df.count() and 0.0 <= lo <= hi <= 1.0


def test_word_share_large_set_equals_join(spark):
    """Inlined word sets and the join used beyond the inline bound give the same scores."""
    df = comments(spark)
    inline = score_texts(df, "comment_text", lexicon(spark), "Negative")
    joined = score_texts(df, "comment_text", lexicon(spark), "Negative", max_inline_words=0)
    a = sorted((r[0], r[1]) for r in inline.select("comment_text", "score").collect() if r[0])
    b = sorted((r[0], r[1]) for r in joined.select("comment_text", "score").collect() if r[0])
    assert a == b
    assert joined.count() == df.count()


def test_word_share_empty_words(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],)], "t array<string>")
    assert [r[0] for r in df.select(word_share(F.col("t"), [])).collect()] == [0.0, 0.0]


def test_blank_and_removed(spark):
    rows = [(None,), ("",), ("  ",), (" [deleted] ",), ("[removed]",), ("text",)]
    df = spark.createDataFrame(rows, "t string")
    got = [(r[0], r[1]) for r in df.select(is_blank("t"), is_removed("t")).collect()]
    assert got == [(True, False), (True, False), (True, False), (False, True), (False, True), (False, False)]


def test_lexicon_normalized_merges_case_and_space(spark):
    rows = [("LOSS", 2009, 0, 0, 0), ("loss ", 0, 2009, 0, 0), ("GAIN", 0, -2020, 0, 0)]
    lex = spark.createDataFrame(rows, "word string, negative int, positive int, uncertainty int, litigious int")
    for c in ("strong_modal", "weak_modal", "constraining"):
        lex = lex.withColumn(c, F.lit(0))
    got = {r["word"]: r for r in lexicon_normalized(lex).collect()}
    assert set(got) == {"loss", "gain"}
    assert got["loss"]["n_rows"] == 2 and got["loss"]["in_negative"] and got["loss"]["in_positive"]
    assert not got["gain"]["in_positive"]


def test_criteria_word_lists_in_one_job(spark):
    from tonetide.operators.lexicon import criteria_word_lists

    lists = criteria_word_lists(lexicon(spark), ["Negative", "Positive", "Litigious", "Uncertainty"])
    assert sorted(lists["Negative"]) == ["bad", "fraud", "lawsuit", "loss"]
    assert lists["Positive"] == ["gain"] and lists["Litigious"] == ["lawsuit"] and lists["Uncertainty"] == ["may"]
    capped = criteria_word_lists(lexicon(spark), ["Negative", "Positive"], max_words=2)
    assert capped["Negative"] is None and capped["Positive"] == ["gain"]
    with pytest.raises(ValueError):
        criteria_word_lists(lexicon(spark), ["Negative", "bogus"])


def test_token_rules_equal_their_plain_forms(spark):
    plain = [
        (r'(\.{2,}|--|[;@#$%&?!*()\[\]{}<>"«»“”‘’„])', " $1 "),
        (r"([:,])([^0-9])", " $1 $2"),
        (r"([^.])\.('?)\s", "$1 . $2 "),
        (r"([^'\s])(n't|'ll|'re|'ve|'s|'m|'d|')\s", "$1 $2 "),
        (r"\b(?:(can)(not)|(gon|wan)(na)|(got)(ta)|(gim|lem)(me))\b", " $1$3$5$7 $2$4$6$8 "),
    ]
    # Random strings of difficult parts, made up for the test.
    parts = ["'", "n't", "'s", "'ll", " ", " ", "  ", ".", "..", ",", ":", "a", "n", "Cannot", "gonna", "é", "“", "7", "--", "\n", "\u00a0", "\x85", "!"]
    draw = random.Random(3)
    df = spark.createDataFrame([("".join(draw.choices(parts, k=draw.randrange(14))),) for _ in range(5000)], "text string")
    expected = F.concat(F.lower("text"), F.lit(" "))
    for pattern, replacement in plain:
        expected = F.regexp_replace(expected, F.lit(pattern), F.lit(replacement))
    expected = F.regexp_extract_all(expected, F.lit(r"[^\s\p{Z}]+"), F.lit(0))
    assert df.where(~expected.eqNullSafe(tokenize("text"))).collect() == []
