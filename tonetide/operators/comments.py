"""Forum comments: topic filter, latest snapshots, comment days and per-comment scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonetide.functions.dates import to_day
from tonetide.functions.text import mentions_any, tokenize
from tonetide.operators.scoring import score_column_name, with_scores, with_tokens

# Default topic keywords: regex fragments naming the most discussed asset.
DEFAULT_KEYWORDS: tuple[str, ...] = ("dail", "dailom")

COMMENT_COLUMNS: tuple[str, ...] = (
    "comment_id",
    "post_id",
    "board",
    "post_title",
    "author",
    "comment_text",
    "comment_time",
    "score",
    "scraped_at",
)


def keyword_filter(df: DataFrame, text_col: str = "comment_text", keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Rows whose text matches any keyword fragment, ignoring case.

    Substrings count, fragments are not escaped, null text is dropped and an
    empty keyword list keeps every non-null text. Rows are otherwise kept as
    they are, repeats included.
    """
    return df.where(mentions_any(F.col(text_col), keywords))


def latest_snapshots(df: DataFrame, key: str = "comment_id", order: str = "scraped_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Ties on (key, order) must be exact copies. The winner is taken with a
    mergeable ``max`` over a struct led by ``order``, so each partition
    pre-reduces its rows before the shuffle and one key holding a large share
    of the rows never lands whole in one task. The result does not depend on
    input order.
    """
    others = [c for c in df.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in others])).alias("__best")
    reduced = df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    return reduced.select(*[F.col(key) if c == key else F.col(f"__best.{c}").alias(c) for c in df.columns])


def comment_days(df: DataFrame, time_col: str = "comment_time", out_col: str = "comment_date") -> DataFrame:
    """Add the wall-clock calendar date of each comment (null time gives null)."""
    return df.withColumn(out_col, to_day(F.col(time_col)))


def tokenized_comments(df: DataFrame, text_col: str = "comment_text") -> DataFrame:
    """comment_id, scraped_at, tokens and n_tokens of every row, copies included."""
    toks = df.select("comment_id", "scraped_at", tokenize(F.col(text_col)).alias("tokens"))
    return toks.withColumn("n_tokens", F.size("tokens"))


def scored_comments(
    df: DataFrame,
    lexicon: DataFrame,
    criteria: Sequence[str] = ("Negative",),
    text_col: str = "comment_text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``<criterion>_score`` columns (and ``comment_date``) to comment rows.

    Tokens are computed once and shared by all criteria.
    """
    base = df if keep is None else df.select(*keep)
    tok = "__tonetide_tokens"
    scored = with_scores(with_tokens(base, text_col, tok), tok, lexicon, criteria)
    return comment_days(scored.drop(tok))


def score_comments(df: DataFrame, lexicon: DataFrame, criterion: str = "Negative") -> DataFrame:
    """comment_id, scraped_at, comment_time and the tone score of each row."""
    keep = ["comment_id", "scraped_at", "comment_time", "comment_text"]
    scored = scored_comments(df, lexicon, [criterion], keep=keep)
    return scored.select("comment_id", "scraped_at", "comment_time", F.col(score_column_name(criterion)).alias("score"))


def latest_scored(
    df: DataFrame,
    lexicon: DataFrame,
    keep: Sequence[str],
    criterion: str = "Negative",
    text_col: str = "comment_text",
    only: Column | None = None,
) -> DataFrame:
    """The latest scrape of each comment, with ``keep`` columns, its tone score and comment_date.

    Equal to scoring :func:`latest_snapshots` rows, but each scrape is scored
    where it is read and only the narrow columns (ids, times, ``keep`` and
    the score) are shuffled to pick the latest one; the text never crosses
    the network. With ``only``, just the rows meeting it are tokenized and
    the others score null, so a selective condition saves the tokenizing.
    """
    cols = list(dict.fromkeys(["comment_id", "scraped_at", *keep, text_col]))
    rows = df.select(*cols)
    tok = "__tonetide_tokens"
    name = score_column_name(criterion)
    tokens = tokenize(F.col(text_col))
    rows = rows.withColumn(tok, tokens if only is None else F.when(only, tokens))
    scored = with_scores(rows, tok, lexicon, [criterion])
    if only is not None:
        scored = scored.withColumn(name, F.when(only, F.col(name)))
    narrow = scored.drop(tok, *([] if text_col in keep else [text_col]))
    return comment_days(latest_snapshots(narrow))
