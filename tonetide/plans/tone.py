"""Comment tone jobs: the topic filter, per-comment scores and daily tone beside prices.

The flagship is :func:`daily_tone_and_price`: how negative were on-topic
comments each day, and what was the asset's quoted price that day. Its plan is
scan, keyword filter, tokenize and score (all JVM expressions), partial
aggregate, one shuffle on the day, and a join to the (small) price rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tonetide.functions.text import in_words, is_blank, is_removed, mentions_any, tokenize
from tonetide.operators.comments import (
    COMMENT_COLUMNS,
    DEFAULT_KEYWORDS,
    comment_days,
    keyword_filter,
    latest_scored,
    latest_snapshots,
    score_comments as score_comment_rows,
    scored_comments,
    tokenized_comments,
)
from tonetide.operators.daily import daily_sentiment, join_prices
from tonetide.operators.frames import date_window
from tonetide.operators.lexicon import CRITERIA, criterion_words as lexicon_criterion_words
from tonetide.operators.lexicon import lexicon_normalized as merge_lexicon
from tonetide.operators.lexicon import validate_criterion, word_list
from tonetide.operators.prices import clean_price_quotes
from tonetide.operators.scoring import score_column_name
from tonetide.plans import common

#: The asset under study: its ticker, and fragments that comments about it contain.
DEFAULT_SYMBOL = "NENO"
ASSET_KEYWORDS = ("neno", "nenou")
DEFAULT_WINDOW = ("2024-03-01", "2024-06-30")


def filter_topic_comments(
    spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS, output: str | None = None
) -> DataFrame:
    """Forum comments whose text mentions any topic keyword, saved as a table (in the folder ``output``, if given)."""
    kept = keyword_filter(common.comments(spark, tables_dir), "comment_text", keywords)
    return common.saved(kept.select(*COMMENT_COLUMNS), "filter_topic_comments", output)


def comment_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """comment_id, scraped_at and the wall-clock date of every comment row."""
    df = common.comments(spark, tables_dir).select("comment_id", "scraped_at", "comment_time")
    return comment_days(df).select("comment_id", "scraped_at", "comment_date")


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word and punctuation tokens of every comment row."""
    return tokenized_comments(common.comments(spark, tables_dir))


def criterion_words(spark: SparkSession, tables_dir: str, criterion: str = "Negative") -> DataFrame:
    """The lower-case words that count for one tone criterion."""
    return lexicon_criterion_words(common.lexicon(spark, tables_dir), criterion)


def lexicon_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trimmed, lower-case word with all category flags merged."""
    return merge_lexicon(common.lexicon(spark, tables_dir))


def score_comments(spark: SparkSession, tables_dir: str, criterion: str = "Negative") -> DataFrame:
    """Tone score of every comment row under one criterion."""
    validate_criterion(criterion)
    return score_comment_rows(common.comments(spark, tables_dir), common.lexicon(spark, tables_dir), criterion)


def latest_comment_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per comment: its latest scrape."""
    return latest_snapshots(common.comments(spark, tables_dir).select(*COMMENT_COLUMNS))


def symbol_prices(quotes: DataFrame, symbol: str) -> DataFrame:
    """Typed (date, price) quote rows of one asset."""
    return clean_price_quotes(quotes.where(F.col("symbol") == symbol)).select("date", "price")


def daily_tone_frame(
    comments: DataFrame,
    lexicon: DataFrame,
    quotes: DataFrame,
    keywords: Sequence[str] = ASSET_KEYWORDS,
    criterion: str = "Negative",
    symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """Daily mean tone of on-topic comments left-joined to the asset's quotes."""
    flag = validate_criterion(criterion)
    on_topic = keyword_filter(comments.select("comment_text", "comment_time"), "comment_text", keywords)
    scored = scored_comments(on_topic, lexicon, [criterion])
    out_col = f"avg_{flag}_score"
    daily = daily_sentiment(scored, [score_column_name(criterion)], [out_col])
    return join_prices(daily, symbol_prices(quotes, symbol))


def daily_tone_and_price(
    spark: SparkSession,
    tables_dir: str,
    keywords: Sequence[str] = ASSET_KEYWORDS,
    criterion: str = "Negative",
    symbol: str = DEFAULT_SYMBOL,
    output: str | None = None,
) -> DataFrame:
    """The flagship job: daily tone of on-topic comments beside that day's price.

    The criterion is checked before any comment is read. The result is saved
    as a table (in the folder ``output``, if given) and returned as read back.
    """
    validate_criterion(criterion)
    frame = daily_tone_frame(
        common.comments(spark, tables_dir),
        common.lexicon(spark, tables_dir),
        common.quotes(spark, tables_dir),
        keywords,
        criterion,
        symbol,
    )
    return common.saved(frame, "daily_tone_and_price", output)


def daily_tone_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship daily result, counting each comment once in its latest scrape.

    Topic and tone are found where each scrape is read; only ids, times, the
    topic flag and the score are shuffled to keep each comment's latest
    scrape.
    """
    on_topic = mentions_any(F.col("comment_text"), ASSET_KEYWORDS)
    rows = common.comments(spark, tables_dir).withColumn("__on_topic", on_topic)
    current = latest_scored(rows, common.lexicon(spark, tables_dir), ["comment_time", "__on_topic"], only=F.col("__on_topic"))
    daily = daily_sentiment(current.where(F.col("__on_topic")), ["negative_score"], ["avg_negative_score"])
    return join_prices(daily, symbol_prices(common.quotes(spark, tables_dir), DEFAULT_SYMBOL))


def daily_tone_partitioned_write(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The flagship daily result written partitioned by month, read back."""
    frame = daily_tone_frame(
        common.comments(spark, tables_dir), common.lexicon(spark, tables_dir), common.quotes(spark, tables_dir)
    )
    with_month = frame.withColumn("month", F.trunc("comment_date", "month"))
    back = common.saved(with_month, "daily_tone_by_month", output, partition_by=["month"])
    return back.select("comment_date", "avg_negative_score", "date", "price", F.col("month").cast("date"))


def tone_in_window(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_WINDOW[0],
    end: str = DEFAULT_WINDOW[1],
    keywords: Sequence[str] = ASSET_KEYWORDS,
    criterion: str = "Negative",
    symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """The flagship daily rows with comment_date in [start, end]."""
    frame = daily_tone_frame(
        common.comments(spark, tables_dir),
        common.lexicon(spark, tables_dir),
        common.quotes(spark, tables_dir),
        keywords,
        criterion,
        symbol,
    )
    return date_window(frame, "comment_date", start, end)


def daily_tone_all_criteria_frame(
    comments: DataFrame, lexicon: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    on_topic = keyword_filter(comments.select("comment_text", "comment_time"), "comment_text", keywords)
    scored = scored_comments(on_topic, lexicon, CRITERIA)
    outs = [f"avg_{c.lower()}_score" for c in CRITERIA]
    return daily_sentiment(scored, [score_column_name(c) for c in CRITERIA], outs, count_col="n_comments")


def daily_tone_all_criteria(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Daily comment count and mean tone under all four criteria, tokenizing once."""
    return daily_tone_all_criteria_frame(common.comments(spark, tables_dir), common.lexicon(spark, tables_dir), keywords)


def topic_share_frame(comments: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    rows = comment_days(comments.select("comment_text", "comment_time")).where(F.col("comment_date").isNotNull())
    on_topic = mentions_any(F.col("comment_text"), keywords)
    agg = rows.groupBy("comment_date").agg(
        F.count(F.lit(1)).alias("n_comments"), F.count(F.when(on_topic, F.lit(1))).alias("n_topic")
    )
    return agg.withColumn("share", F.col("n_topic") / F.col("n_comments"))


def topic_share_by_day(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Share of each day's comments that mention the topic."""
    return topic_share_frame(common.comments(spark, tables_dir), keywords)


def comment_volume_spikes(
    spark: SparkSession,
    tables_dir: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    factor: float = 3.0,
    window_days: int = 28,
) -> DataFrame:
    """Days whose on-topic comment count exceeds ``factor`` times the trailing mean.

    The baseline is the mean over the previous ``window_days`` calendar days,
    absent days counting 0, and exists only once a full window of history is
    available. Each day's count is copied to the windows that contain it, so
    the baseline is a plain grouped sum.
    """
    counts = topic_share_frame(common.comments(spark, tables_dir), keywords).select("comment_date", "n_topic")
    # One row a day, used three times below: saved, so that the comments are read once.
    counts = common.staged(counts, "topic_counts_by_day")
    first_date = counts.agg(F.min("comment_date")).first()[0]
    if first_date is None:
        return counts.select(
            "comment_date", "n_topic", F.lit(None).cast("double").alias("baseline"), F.lit(None).cast("double").alias("ratio")
        ).limit(0)
    offsets = F.sequence(F.lit(1), F.lit(window_days))
    spread_rows = counts.select(
        F.explode(F.transform(offsets, lambda k: F.date_add(F.col("comment_date"), k))).alias("comment_date"),
        F.col("n_topic").alias("__n"),
    )
    sums = spread_rows.groupBy("comment_date").agg(F.sum("__n").alias("__sum"))
    joined = counts.join(sums, "comment_date", "left")
    eligible = joined.where(F.date_sub(F.col("comment_date"), window_days) >= F.lit(first_date))
    base = eligible.withColumn("baseline", F.coalesce(F.col("__sum"), F.lit(0)).cast("double") / window_days)
    spikes = base.where((F.col("n_topic") > F.lit(factor) * F.col("baseline")) & (F.col("n_topic") > 0))
    return spikes.select(
        "comment_date",
        "n_topic",
        "baseline",
        F.when(F.col("baseline") != 0, F.col("n_topic") / F.col("baseline")).alias("ratio"),
    )


def top_tone_words_by_day(
    spark: SparkSession,
    tables_dir: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    criterion: str = "Negative",
    k: int = 10,
) -> DataFrame:
    """The ``k`` criterion words used most often in on-topic comments each day."""
    lex = common.lexicon(spark, tables_dir)
    words = word_list(lexicon_criterion_words(lex, criterion))
    on_topic = keyword_filter(common.comments(spark, tables_dir).select("comment_text", "comment_time"), "comment_text", keywords)
    rows = comment_days(on_topic).where(F.col("comment_date").isNotNull())
    toks = rows.select("comment_date", F.explode(tokenize(F.col("comment_text"))).alias("word"))
    if words is not None:
        hits = toks.where(F.expr(in_words("word", words)))
    else:
        hits = toks.join(lexicon_criterion_words(lex, criterion), "word", "left_semi")
    counts = hits.groupBy("comment_date", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("comment_date").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("comment_date", "rank", "word", "occurrences")


def lexicon_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and comment counts of every criterion word over all comments.

    Each row's tokens are exploded once and kept when they are criterion
    words (a hashed lookup in the size-checked vocabulary, or a semi-join
    beyond the inline bound); hits are counted per row and word, then per
    word with map-side partial aggregation. Words with no occurrence get
    zeros.
    """
    lex = common.lexicon(spark, tables_dir)
    # (criterion, word) pairs of all four criteria in one pass over the word list.
    flags = F.array(*[F.when(F.col(c.lower()) > 0, F.lit(c.lower())) for c in CRITERIA])
    crit_words = (
        lex.select(F.lower(F.col("word")).alias("word"), F.explode(F.filter(flags, lambda f: f.isNotNull())).alias("criterion"))
        .where(F.col("word").isNotNull())
        .distinct()
    )
    rows = common.comments(spark, tables_dir).select(
        F.monotonically_increasing_id().alias("__row"), tokenize(F.col("comment_text")).alias("tokens")
    )
    vocab = crit_words.select("word").distinct()
    # One explode of the tokens: hits per (comment row, word), then per word
    # the summed hits (every occurrence) and the number of rows holding it.
    # All tokens of a row sit in one partition, so the first count is
    # complete before its shuffle.
    words = word_list(vocab)
    exploded = rows.select("__row", F.explode("tokens").alias("word"))
    if words is not None:
        # A hashed lookup in the size-checked word set: no join, so a very
        # common token is never shuffled on its own to one task.
        hits = exploded.where(F.expr(in_words("word", words)))
    else:
        hits = exploded.join(vocab, "word", "left_semi")
    per_row = hits.groupBy("__row", "word").agg(F.count(F.lit(1)).alias("__n"))
    per_word = per_row.groupBy("word").agg(
        F.sum("__n").alias("occurrences"), F.count(F.lit(1)).alias("n_comments")
    )
    out = crit_words.join(per_word, "word", "left")
    return out.select(
        "criterion",
        "word",
        F.coalesce(F.col("occurrences"), F.lit(0)).cast("bigint").alias("occurrences"),
        F.coalesce(F.col("n_comments"), F.lit(0)).cast("bigint").alias("n_comments"),
    )


def daily_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily token volume and the share of empty or removed comment texts."""
    rows = comment_days(common.comments(spark, tables_dir).select("comment_text", "comment_time"))
    rows = rows.where(F.col("comment_date").isNotNull())
    agg = rows.groupBy("comment_date").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.sum(F.size(tokenize(F.col("comment_text")))).cast("bigint").alias("n_tokens"),
        F.count(F.when(is_blank("comment_text"), F.lit(1))).alias("n_empty"),
        F.count(F.when(is_removed("comment_text"), F.lit(1))).alias("n_removed"),
    )
    return agg.select(
        "comment_date",
        "n_comments",
        "n_tokens",
        (F.col("n_tokens") / F.col("n_comments")).alias("mean_tokens"),
        "n_empty",
        "n_removed",
    )


__all__ = [
    "DEFAULT_SYMBOL",
    "DEFAULT_WINDOW",
    "comment_days_job",
    "comment_volume_spikes",
    "criterion_words",
    "daily_text_profile",
    "daily_tone_all_criteria",
    "daily_tone_and_price",
    "daily_tone_deduped",
    "daily_tone_frame",
    "daily_tone_partitioned_write",
    "filter_topic_comments",
    "latest_comment_snapshots",
    "lexicon_normalized",
    "lexicon_word_hits",
    "score_comments",
    "tokenize_text",
    "tone_in_window",
    "top_tone_words_by_day",
    "topic_share_by_day",
]


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# input tables registered as views under their own names. Tests compare the
# Spark jobs with these.

# Token array of a text column, written for the placeholder TEXT.
TOKENS_SQL = r"""regexp_extract_all(
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    lower(coalesce(TEXT, '')) || ' ',
    '(\.{2,}|--|[;@#$%&?!*()\[\]{}<>"«»“”‘’„])', ' \1 ', 'g'),
    '([:,])([^0-9])', ' \1 \2', 'g'),
    '([^.])\.(''?)\s', '\1 . \2 ', 'g'),
    '([^''\s])(n''t|''ll|''re|''ve|''s|''m|''d|'')\s', '\1 \2 ', 'g'),
    '\b(?:(can)(not)|(gon|wan)(na)|(got)(ta)|(gim|lem)(me))\b', ' \1\3\5\7 \2\4\6\8 ', 'g'),
  '[^\s\p{Z}]+')"""

TOKENIZE_TEXT_SQL = f"""
SELECT comment_id, scraped_at, tokens, len(tokens)::INTEGER AS n_tokens
FROM (SELECT comment_id, scraped_at, {TOKENS_SQL.replace('TEXT', 'comment_text')} AS tokens FROM forum_comments)
"""

CRITERION_WORDS_SQL = "SELECT DISTINCT lower(word) AS word FROM finance_lexicon WHERE negative > 0"

SCORE_COMMENTS_SQL = f"""
WITH t AS (
  SELECT comment_id, scraped_at, comment_time, {TOKENS_SQL.replace('TEXT', 'comment_text')} AS tokens,
         (SELECT list(DISTINCT lower(word)) FROM finance_lexicon WHERE negative > 0) AS words
  FROM forum_comments)
SELECT comment_id, scraped_at, comment_time,
       CASE WHEN len(tokens) = 0 THEN 0.0
            ELSE len(list_filter(tokens, lambda x: list_contains(words, x)))::DOUBLE / len(tokens) END AS score
FROM t
"""

FILTER_TOPIC_COMMENTS_SQL = """
SELECT * FROM forum_comments WHERE comment_text IS NOT NULL AND regexp_matches(comment_text, '(?i)(?:dail|dailom)')
"""

ASSET_COMMENTS_SQL = """
SELECT * FROM forum_comments WHERE comment_text IS NOT NULL AND regexp_matches(comment_text, '(?i)(?:neno|nenou)')
"""

LATEST_COMMENT_SNAPSHOTS_SQL = """
SELECT DISTINCT ON (comment_id) * FROM forum_comments ORDER BY comment_id, scraped_at DESC
"""

COMMENT_DAYS_SQL = "SELECT comment_id, scraped_at, CAST(comment_time AS DATE) AS comment_date FROM forum_comments"

# Typed (date, price) quotes of the default asset.
_ASSET_PRICES_SQL = r"""
SELECT CAST(substr(regexp_replace(replace(date, '"', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 1, 10) AS DATE) AS date,
       TRY_CAST(nullif(regexp_replace(replace(price, '"', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS DOUBLE) AS price
FROM price_quotes WHERE symbol = 'NENO'
"""


def scored_rows_sql(source: str, criteria: tuple[str, ...] = ("negative",)) -> str:
    """Per-row scores of ``source`` rows (with comment_text, comment_time) for each criterion."""
    words = ", ".join(
        f"(SELECT list(DISTINCT lower(word)) FROM finance_lexicon WHERE {c} > 0) AS w_{c}" for c in criteria
    )
    scores = ", ".join(
        f"CASE WHEN len(tokens) = 0 THEN 0.0 ELSE len(list_filter(tokens, lambda x: list_contains(w_{c}, x)))::DOUBLE / len(tokens) END AS {c}_score"
        for c in criteria
    )
    return f"""
SELECT s.*, {scores} FROM (
  SELECT src.*, CAST(comment_time AS DATE) AS comment_date, {TOKENS_SQL.replace('TEXT', 'comment_text')} AS tokens, {words}
  FROM ({source}) src) s
"""


DAILY_TONE_AND_PRICE_SQL = f"""
WITH d AS (
  SELECT comment_date, avg(negative_score) AS avg_negative_score
  FROM ({scored_rows_sql(ASSET_COMMENTS_SQL)}) WHERE comment_date IS NOT NULL GROUP BY comment_date)
SELECT d.comment_date, d.avg_negative_score, p.date, p.price
FROM d LEFT JOIN ({_ASSET_PRICES_SQL}) p ON d.comment_date = p.date
"""

DAILY_TONE_DEDUPED_SQL = f"""
WITH d AS (
  SELECT comment_date, avg(negative_score) AS avg_negative_score
  FROM ({scored_rows_sql(f"SELECT * FROM ({LATEST_COMMENT_SNAPSHOTS_SQL}) WHERE comment_text IS NOT NULL AND regexp_matches(comment_text, '(?i)(?:neno|nenou)')")})
  WHERE comment_date IS NOT NULL GROUP BY comment_date)
SELECT d.comment_date, d.avg_negative_score, p.date, p.price
FROM d LEFT JOIN ({_ASSET_PRICES_SQL}) p ON d.comment_date = p.date
"""

TONE_IN_WINDOW_SQL = f"""
SELECT * FROM ({DAILY_TONE_AND_PRICE_SQL}) WHERE comment_date BETWEEN DATE '2024-03-01' AND DATE '2024-06-30'
"""

DAILY_TONE_PARTITIONED_WRITE_SQL = f"""
SELECT *, CAST(date_trunc('month', comment_date) AS DATE) AS month FROM ({DAILY_TONE_AND_PRICE_SQL})
"""

DAILY_TONE_ALL_CRITERIA_SQL = f"""
SELECT comment_date, count(*) AS n_comments, avg(negative_score) AS avg_negative_score,
       avg(positive_score) AS avg_positive_score, avg(uncertainty_score) AS avg_uncertainty_score,
       avg(litigious_score) AS avg_litigious_score
FROM ({scored_rows_sql(FILTER_TOPIC_COMMENTS_SQL, ("negative", "positive", "uncertainty", "litigious"))})
WHERE comment_date IS NOT NULL GROUP BY comment_date
"""

TOPIC_SHARE_BY_DAY_SQL = """
SELECT CAST(comment_time AS DATE) AS comment_date, count(*) AS n_comments,
       count(*) FILTER (WHERE comment_text IS NOT NULL AND regexp_matches(comment_text, '(?i)(?:dail|dailom)')) AS n_topic,
       n_topic / n_comments AS share
FROM forum_comments WHERE comment_time IS NOT NULL GROUP BY 1
"""

LEXICON_NORMALIZED_SQL = r"""
SELECT lower(regexp_replace(word, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS word, count(*) AS n_rows,
       bool_or(negative > 0) AS in_negative, bool_or(positive > 0) AS in_positive,
       bool_or(uncertainty > 0) AS in_uncertainty, bool_or(litigious > 0) AS in_litigious,
       bool_or(strong_modal > 0) AS in_strong_modal, bool_or(weak_modal > 0) AS in_weak_modal,
       bool_or(constraining > 0) AS in_constraining
FROM finance_lexicon WHERE word IS NOT NULL GROUP BY 1
"""

DAILY_TEXT_PROFILE_SQL = f"""
SELECT CAST(comment_time AS DATE) AS comment_date, count(*) AS n_comments,
       sum(len({TOKENS_SQL.replace('TEXT', 'comment_text')}))::BIGINT AS n_tokens,
       n_tokens / n_comments AS mean_tokens,
       count(*) FILTER (WHERE comment_text IS NULL OR regexp_matches(comment_text, '^[\\s\\p{{Z}}]*$')) AS n_empty,
       count(*) FILTER (WHERE regexp_replace(comment_text, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') IN ('[deleted]', '[removed]')) AS n_removed
FROM forum_comments WHERE comment_time IS NOT NULL GROUP BY 1
"""

COMMENT_VOLUME_SPIKES_SQL = f"""
WITH c AS (SELECT comment_date, n_topic FROM ({TOPIC_SHARE_BY_DAY_SQL})),
b AS (SELECT c.comment_date, c.n_topic,
             (SELECT coalesce(sum(p.n_topic), 0) FROM c p
              WHERE p.comment_date BETWEEN c.comment_date - INTERVAL 28 DAY AND c.comment_date - INTERVAL 1 DAY) / 28.0 AS baseline
      FROM c WHERE c.comment_date - INTERVAL 28 DAY >= (SELECT min(comment_date) FROM c))
SELECT comment_date, n_topic, baseline, CASE WHEN baseline <> 0 THEN n_topic / baseline END AS ratio
FROM b WHERE n_topic > 3 * baseline AND n_topic > 0
"""

TOP_TONE_WORDS_BY_DAY_SQL = f"""
WITH k AS ({scored_rows_sql(FILTER_TOPIC_COMMENTS_SQL)}),
t AS (SELECT comment_date, unnest(tokens) AS word FROM k WHERE comment_date IS NOT NULL),
h AS (SELECT comment_date, word, count(*) AS occurrences FROM t
      WHERE word IN (SELECT lower(word) FROM finance_lexicon WHERE negative > 0) GROUP BY 1, 2)
SELECT comment_date, rank::INTEGER AS rank, word, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY comment_date ORDER BY occurrences DESC, word) AS rank FROM h)
WHERE rank <= 10
"""

LEXICON_WORD_HITS_SQL = f"""
WITH w AS (
  SELECT DISTINCT 'negative' AS criterion, lower(word) AS word FROM finance_lexicon WHERE negative > 0
  UNION SELECT DISTINCT 'positive', lower(word) FROM finance_lexicon WHERE positive > 0
  UNION SELECT DISTINCT 'uncertainty', lower(word) FROM finance_lexicon WHERE uncertainty > 0
  UNION SELECT DISTINCT 'litigious', lower(word) FROM finance_lexicon WHERE litigious > 0),
r AS (SELECT row_number() OVER () AS rid, {TOKENS_SQL.replace('TEXT', 'comment_text')} AS tokens FROM forum_comments),
t AS (SELECT rid, unnest(tokens) AS word FROM r),
h AS (SELECT word, count(*) AS occurrences, count(DISTINCT rid) AS n_comments FROM t GROUP BY word)
SELECT w.criterion, w.word, coalesce(h.occurrences, 0) AS occurrences, coalesce(h.n_comments, 0) AS n_comments
FROM w LEFT JOIN h USING (word)
"""
