"""Activity jobs over comment snapshots: threads, boards, authors, hours and scrape lag.

Each groups by its own key after scoring; partial aggregation before the
shuffle keeps a very large group (the daily discussion thread holds about a
tenth of all comments) from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.functions.text import tokenize
from tonetide.operators.comments import comment_days, latest_scored, latest_snapshots
from tonetide.plans import common
from tonetide.plans.tone import LATEST_COMMENT_SNAPSHOTS_SQL, scored_rows_sql

DELETED = "[deleted]"
DAILY_THREAD = 5000000000001


def scored_snapshots(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    """Current comment snapshots with ``keep`` columns, negative_score and comment_date."""
    return latest_scored(common.comments(spark, tables_dir), common.lexicon(spark, tables_dir), keep)


def _author_or_null():
    return F.when(F.col("author") != DELETED, F.col("author"))


def thread_tone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, authors, time span and mean negative tone of every thread."""
    rows = scored_snapshots(spark, tables_dir, ["post_id", "board", "post_title", "author", "comment_time"])
    latest = F.max(F.struct("scraped_at", "comment_id", "board", "post_title")).alias("__latest")
    agg = rows.groupBy("post_id").agg(
        latest,
        F.count(F.lit(1)).alias("n_comments"),
        F.countDistinct(_author_or_null()).alias("n_authors"),
        F.min("comment_time").alias("first_time"),
        F.max("comment_time").alias("last_time"),
        F.avg("negative_score").alias("avg_negative_score"),
    )
    return agg.select(
        "post_id",
        F.col("__latest.board").alias("board"),
        F.col("__latest.post_title").alias("post_title"),
        "n_comments",
        "n_authors",
        "first_time",
        "last_time",
        "avg_negative_score",
    )


def board_daily_tone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily comment count and mean negative tone per board."""
    rows = scored_snapshots(spark, tables_dir, ["board", "comment_time"]).where(F.col("comment_date").isNotNull())
    return rows.groupBy("board", "comment_date").agg(
        F.count(F.lit(1)).alias("n_comments"), F.avg("negative_score").alias("avg_negative_score")
    )


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: comments, threads, active days, total votes and mean negative tone."""
    rows = scored_snapshots(spark, tables_dir, ["author", "post_id", "comment_time", "score"])
    rows = rows.where(F.col("author") != DELETED)
    return rows.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.countDistinct("post_id").alias("n_threads"),
        F.countDistinct("comment_date").alias("n_days"),
        F.sum("score").cast("bigint").alias("total_score"),
        F.avg("negative_score").alias("avg_negative_score"),
    )


def hot_thread_hourly_tone(spark: SparkSession, tables_dir: str, post_id: int = DAILY_THREAD) -> DataFrame:
    """Hour-by-hour comments, authors and negative tone of one thread."""
    in_thread = F.col("post_id") == post_id
    current = latest_scored(
        common.comments(spark, tables_dir),
        common.lexicon(spark, tables_dir),
        ["post_id", "author", "comment_time"],
        only=in_thread,
    )
    rows = current.where(in_thread & F.col("comment_time").isNotNull())
    # Arithmetic on wall-clock times never passes through the session's time zone.
    hour = F.expr("comment_time - make_dt_interval(0, 0, extract(MINUTE FROM comment_time), extract(SECOND FROM comment_time))")
    return rows.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.countDistinct(_author_or_null()).alias("n_authors"),
        F.avg("negative_score").alias("avg_negative_score"),
    )


def scrape_lag_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each comment was first scraped, summarised per comment day."""
    rows = common.comments(spark, tables_dir).select("comment_id", "comment_time", "scraped_at")
    first = rows.groupBy("comment_id").agg(F.min(F.struct("scraped_at", "comment_time")).alias("__first"))
    per_id = first.select(
        "comment_id", F.col("__first.scraped_at").alias("first_scraped"), F.col("__first.comment_time").alias("comment_time")
    ).where(F.col("comment_time").isNotNull())
    per_id = comment_days(per_id.withColumn("__lag", F.col("first_scraped") - F.col("comment_time")))
    seconds = "((extract(DAY FROM __lag) * 24 + extract(HOUR FROM __lag)) * 60 + extract(MINUTE FROM __lag)) * 60 + extract(SECOND FROM __lag)"
    per_id = per_id.withColumn("__lag_us", F.expr(f"cast(1000000 * ({seconds}) AS bigint)"))
    day_us = 86_400_000_000
    return per_id.groupBy("comment_date").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.count(F.when(F.col("__lag_us") > day_us, F.lit(1))).alias("n_late_1d"),
        F.count(F.when(F.col("__lag_us") > 7 * day_us, F.lit(1))).alias("n_late_7d"),
        (F.max("__lag_us") / 3_600_000_000.0).alias("max_lag_hours"),
    )


def approx_daily_distinct_authors(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per board and day, with exact row counts.

    With ``rsd`` 0.02 each sketch has 4,096 registers (about 3 KB), so every
    map task ships a small fixed-size state per board and day whatever the
    number of authors, and the estimate stays within 5% for well over 95% of
    groups (small groups are counted almost exactly).
    """
    rows = comment_days(common.comments(spark, tables_dir).select("board", "author", "comment_time"))
    rows = rows.where(F.col("comment_date").isNotNull())
    agg = rows.groupBy("board", "comment_date").agg(
        F.approx_count_distinct(_author_or_null(), rsd).alias("approx_authors"),
        F.count(F.when(_author_or_null().isNotNull(), F.lit(1))).alias("__counted"),
        F.count(F.lit(1)).alias("n_comments"),
    )
    kept = agg.where(F.col("__counted") > 0)
    return kept.select(
        "board", "comment_date", F.greatest(F.col("approx_authors"), F.lit(1)).cast("bigint").alias("approx_authors"), "n_comments"
    )


def approx_comment_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 90th percentile of vote scores per day (mergeable sketches).

    A quantile summary with ``accuracy`` 1,000 places each value within 0.1%
    of the day's count from its exact rank, ten times inside a 1% bound, and
    stays small however many comments a day has.
    """
    narrow = common.comments(spark, tables_dir).select("comment_id", "scraped_at", "score", "comment_time")
    rows = comment_days(latest_snapshots(narrow).select("score", "comment_time")).where(F.col("comment_date").isNotNull())
    agg = rows.groupBy("comment_date").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("__q"),
    )
    return agg.select(
        "comment_date", "n_comments", F.col("__q")[0].cast("int").alias("p50"), F.col("__q")[1].cast("int").alias("p90")
    )


def approx_frequent_tokens(spark: SparkSession, tables_dir: str, s: float = 0.001) -> DataFrame:
    """Tokens making up at least a share ``s`` of all comment tokens, with their counts.

    Counts are exact (map-side combined, so a very frequent token costs one
    partial row per partition), which meets every approximate bound.
    """
    rows = common.comments(spark, tables_dir).select(F.explode(tokenize(F.col("comment_text"))).alias("token"))
    counts = rows.groupBy("token").agg(F.count(F.lit(1)).alias("approx_count"))
    staged = common.staged(counts, "token_counts")
    total = staged.agg(F.sum("approx_count")).first()[0] or 0
    return staged.where(F.col("approx_count") >= F.lit(s * total))


# Reference SQL (DuckDB dialect) for the jobs above, over the input tables
# registered as views under their own names.

_SCORED_SNAPSHOTS_SQL = scored_rows_sql(LATEST_COMMENT_SNAPSHOTS_SQL)

THREAD_TONE_SQL = f"""
SELECT post_id, arg_max_null(board, (scraped_at, comment_id)) AS board, arg_max_null(post_title, (scraped_at, comment_id)) AS post_title,
       count(*) AS n_comments, count(DISTINCT author) FILTER (WHERE author <> '[deleted]') AS n_authors,
       min(comment_time) AS first_time, max(comment_time) AS last_time, avg(negative_score) AS avg_negative_score
FROM ({_SCORED_SNAPSHOTS_SQL}) GROUP BY post_id
"""

BOARD_DAILY_TONE_SQL = f"""
SELECT board, comment_date, count(*) AS n_comments, avg(negative_score) AS avg_negative_score
FROM ({_SCORED_SNAPSHOTS_SQL}) WHERE comment_date IS NOT NULL GROUP BY board, comment_date
"""

AUTHOR_ACTIVITY_SQL = f"""
SELECT author, count(*) AS n_comments, count(DISTINCT post_id) AS n_threads, count(DISTINCT comment_date) AS n_days,
       sum(score)::BIGINT AS total_score, avg(negative_score) AS avg_negative_score
FROM ({_SCORED_SNAPSHOTS_SQL}) WHERE author <> '[deleted]' GROUP BY author
"""

HOT_THREAD_HOURLY_TONE_SQL = f"""
SELECT date_trunc('hour', comment_time) AS hour_start, count(*) AS n_comments,
       count(DISTINCT author) FILTER (WHERE author <> '[deleted]') AS n_authors, avg(negative_score) AS avg_negative_score
FROM ({_SCORED_SNAPSHOTS_SQL}) WHERE post_id = 5000000000001 AND comment_time IS NOT NULL GROUP BY 1
"""

SCRAPE_LAG_BY_DAY_SQL = """
WITH f AS (SELECT comment_id, min(scraped_at) AS first_scraped, arg_min_null(comment_time, scraped_at) AS comment_time
           FROM forum_comments GROUP BY comment_id),
l AS (SELECT CAST(comment_time AS DATE) AS comment_date, epoch_us(first_scraped) - epoch_us(comment_time) AS lag_us
      FROM f WHERE comment_time IS NOT NULL)
SELECT comment_date, count(*) AS n_comments, count(*) FILTER (WHERE lag_us > 86400000000) AS n_late_1d,
       count(*) FILTER (WHERE lag_us > 7 * 86400000000) AS n_late_7d, max(lag_us) / 3600000000.0 AS max_lag_hours
FROM l GROUP BY comment_date
"""
