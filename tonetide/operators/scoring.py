"""Lexicon tone scores of texts and of lists of texts.

A score is the share of a text's tokens that are criterion words. When the
criterion's word set is small enough (checked on the cluster first) it is
inlined as a hashed set lookup in the scoring expression: no shuffle, no
Python. A larger word set is joined to the exploded tokens instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonetide.functions.text import tokenize, word_share_of, word_shares_of
from tonetide.operators.lexicon import (
    MAX_INLINE_WORDS,
    criteria_word_lists,
    criterion_words,
    validate_criterion,
    word_list,
)


def score_column_name(criterion: str) -> str:
    return f"{validate_criterion(criterion)}_score"


def _share_by_join(df: DataFrame, tokens_col: str, words: DataFrame, out_col: str) -> DataFrame:
    """Exact score for word sets too large to inline.

    A score depends only on the tokens, so hits are counted once per distinct
    token array and joined back on it; nothing numbers the rows.
    """
    key, hit = "__tonetide_tokens_key", "__tonetide_hits"
    distinct = df.select(F.col(tokens_col).alias(key)).where(F.size(key) > 0).distinct()
    hits = (
        distinct.select(key, F.explode(key).alias("word"))
        .join(words.select("word").distinct(), "word", "left_semi")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(hit))
    )
    share = F.coalesce(F.try_divide(F.col(hit).cast("double"), F.size(F.col(tokens_col)).cast("double")), F.lit(0.0))
    return df.join(hits, F.col(tokens_col) == F.col(key), "left").withColumn(out_col, share).drop(key, hit)


def with_tokens(df: DataFrame, text_col: str, tokens_col: str = "tokens") -> DataFrame:
    """Add the token array of a text column (computed once, reused by every score)."""
    return df.withColumn(tokens_col, tokenize(F.col(text_col)))


def with_scores(
    df: DataFrame,
    tokens_col: str,
    lexicon: DataFrame,
    criteria: Sequence[str] = ("Negative",),
    out_cols: Sequence[str] | None = None,
    max_inline_words: int = MAX_INLINE_WORDS,
) -> DataFrame:
    """Add one score column per criterion to a frame that already has tokens."""
    names = list(out_cols) if out_cols is not None else [score_column_name(c) for c in criteria]
    if len(criteria) > 1:
        lists = criteria_word_lists(lexicon, criteria, max_words=max_inline_words)
    else:
        lists = {c: word_list(criterion_words(lexicon, c), max_inline_words) for c in criteria}
    for criterion, name in zip(criteria, names):
        words = lists[criterion]
        if words is not None:
            df = df.withColumn(name, word_share_of(tokens_col, words))
        else:
            df = _share_by_join(df, tokens_col, criterion_words(lexicon, criterion), name)
    return df


def score_texts(
    df: DataFrame,
    text_col: str,
    lexicon: DataFrame,
    criterion: str = "Negative",
    out_col: str = "score",
    max_inline_words: int = MAX_INLINE_WORDS,
) -> DataFrame:
    """Add the tone score of ``text_col`` under one criterion as ``out_col``.

    Null, empty and blank texts score 0.0. Every occurrence of a criterion
    word counts; repeated lexicon rows do not double it.
    """
    validate_criterion(criterion)
    tok = "__tonetide_tokens"
    scored = with_scores(with_tokens(df, text_col, tok), tok, lexicon, [criterion], [out_col], max_inline_words)
    return scored.drop(tok)


def score_lists(
    df: DataFrame,
    list_col: str,
    lexicon: DataFrame,
    criterion: str = "Negative",
    out_col: str = "scores",
    max_inline_words: int = MAX_INLINE_WORDS,
) -> DataFrame:
    """Add the score of every element of an array-of-text column, keeping order."""
    words_df = criterion_words(lexicon, criterion)
    words = word_list(words_df, max_inline_words)
    if words is not None:
        toks = "__tonetide_token_lists"
        with_toks = df.withColumn(toks, F.transform(F.col(list_col), lambda h: tokenize(h)))
        return with_toks.withColumn(out_col, word_shares_of(toks, words)).drop(toks)
    # Scores depend only on the list, so each distinct list is scored once and joined back.
    key = "__tonetide_list"
    items = df.select(F.col(list_col).alias(key)).where(F.size(key) > 0).distinct().select(key, F.posexplode(key).alias("__pos", "__text"))
    items = _share_by_join(with_tokens(items, "__text", "__tok"), "__tok", words_df, "__s")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("__pos", "__s"))), lambda e: e["__s"])
    per_list = items.groupBy(key).agg(in_order.alias("__scores"))
    out = df.join(per_list, F.col(list_col) == F.col(key), "left")
    return out.withColumn(out_col, F.coalesce(F.col("__scores"), F.array().cast("array<double>"))).drop(key, "__scores")
