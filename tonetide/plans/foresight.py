"""What tone told about prices at the time: tone as known then, what a portfolio would have earned, and which words led.

All of these jobs keep what was known on a day apart from what was learned later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonetide.functions.dates import to_day
from tonetide.functions.text import tokenize
from tonetide.operators.causality import granger_test, with_lags
from tonetide.operators.comments import latest_snapshots, scored_comments
from tonetide.operators.lexicon import criterion_words
from tonetide.operators.mentions import asset_symbols, with_mention_lists
from tonetide.operators.prices import bar_returns
from tonetide.plans import common
from tonetide.plans.assets import RETURNS_SQL, mentions_frame
from tonetide.plans.tone import TOKENS_SQL, scored_rows_sql


def daily_tone_as_known(spark: SparkSession, tables_dir: str, delay: int = 0) -> DataFrame:
    """Daily negative tone per asset as known when the day ended, beside what later scrapes made of it.

    A scrape counts as known if it was taken before the end of the comment's day, or up to ``delay`` days after. ``n_known`` and ``avg_known``
    are over each comment's latest known scrape, ``n_final`` and ``avg_final`` over its latest scrape of all. Comments are
    scored where they are read; only ids, times, scores and tickers are shuffled.
    """
    rows = common.comments(spark, tables_dir).select("comment_id", "scraped_at", "comment_time", "comment_text")
    scored = scored_comments(rows, common.lexicon(spark, tables_dir), ["Negative"])
    scored = with_mention_lists(scored, "comment_text", asset_symbols(common.bars(spark, tables_dir)))
    in_time = F.col("scraped_at") < F.date_add("comment_date", 1 + delay).cast("timestamp_ntz")
    scrape = F.struct("scraped_at", "negative_score", "symbols")
    per_day = scored.groupBy("comment_id", "comment_date").agg(F.max(F.when(in_time, scrape)).alias("known"), F.max(scrape).alias("last"))
    per_day = common.staged(per_day, "scrapes_by_day")
    last = F.max(F.struct("last.scraped_at", "comment_date", "last.negative_score", "last.symbols")).alias("last")
    final = per_day.groupBy("comment_id").agg(last).select("last.*")

    def daily(df: DataFrame, name: str) -> DataFrame:
        named = df.where("comment_date IS NOT NULL").select("comment_date", "negative_score", F.explode("symbols").alias("symbol"))
        return named.groupBy("symbol", "comment_date").agg(F.count("*").alias(f"n_{name}"), F.avg("negative_score").alias(f"avg_{name}"))

    known = daily(per_day.select("comment_date", "known.negative_score", "known.symbols"), "known")
    both = known.join(daily(final, "final"), ["symbol", "comment_date"], "full")
    counts = {f"n_{name}": F.coalesce(f"n_{name}", F.lit(0)).cast("long") for name in ("known", "final")}
    return both.withColumns(counts).select("symbol", "comment_date", "n_known", "avg_known", "n_final", "avg_final")


def tone_portfolio_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return, wealth and drawdown of holding calmly discussed assets against negatively discussed ones.

    An asset's weight is how far its tone, as known that day, lies below the mean of the day's assets, with all weights
    scaled to a sum of 1 in size. ``wealth`` multiplies up over the days; there is one row for each day, so
    that running product stays as small as the calendar.
    """
    tone = daily_tone_as_known(spark, tables_dir).where("avg_known IS NOT NULL").select("symbol", F.col("comment_date").alias("date"), "avg_known")
    returns = bar_returns(common.bars(spark, tables_dir)).where("ret_next IS NOT NULL").select("symbol", "date", "ret_next")
    assets = common.staged(tone.join(returns, ["symbol", "date"]), "known_tone_and_returns")
    means = assets.groupBy("date").agg(F.avg("avg_known").alias("mean"), (F.max("avg_known") - F.min("avg_known")).alias("range"))
    below = assets.join(means, "date").withColumn("below", F.col("mean") - F.col("avg_known"))
    weighted = F.sum(F.col("below") * F.col("ret_next")) / F.sum(F.abs("below"))
    days = below.groupBy("date").agg(
        F.count("*").alias("n_assets"), F.when(F.max("range") <= 1e-12, F.lit(0.0)).otherwise(weighted).alias("day_return")
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    wealth = days.where("n_assets >= 2").withColumn("wealth", F.product(1 + F.col("day_return")).over(so_far))
    return wealth.withColumn("drawdown", F.col("wealth") / F.greatest(F.lit(1.0), F.max("wealth").over(so_far)) - 1)


def tone_return_causality(spark: SparkSession, tables_dir: str, lags: int = 2) -> DataFrame:
    """Per asset, whether past tone helps to predict returns beyond past returns, and the reverse (Granger test)."""
    tone = mentions_frame(spark, tables_dir).select("symbol", F.col("comment_date").alias("date"), F.col("avg_negative_score").alias("tone"))
    returns = bar_returns(common.bars(spark, tables_dir)).select("symbol", "date", F.col("ret_same").alias("ret"))
    lagged = common.staged(with_lags(tone.join(returns, ["symbol", "date"]), "symbol", "date", ["ret", "tone"], lags), "tone_and_return_lags")
    tests = [("tone_to_return", "ret", "tone"), ("return_to_tone", "tone", "ret")]
    leads, follows = (
        granger_test(lagged, ["symbol"], y, x, lags).select("symbol", F.lit(direction).alias("direction"), "n", "f_value", "p_value")
        for direction, y, x in tests
    )
    return leads.union(follows)


def comment_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``symbol, date, ret_next, tokens`` for each current comment and asset it names whose next-day return is known."""
    rows = common.comments(spark, tables_dir).select("comment_id", "scraped_at", "comment_time", "comment_text")
    named = with_mention_lists(rows, "comment_text", asset_symbols(common.bars(spark, tables_dir)))
    # Texts that name no asset need not travel.
    named = named.withColumn("comment_text", F.when(F.size("symbols") > 0, F.col("comment_text")))
    current = latest_snapshots(named).where("comment_time IS NOT NULL AND size(symbols) > 0")
    returns = bar_returns(common.bars(spark, tables_dir)).where("ret_next IS NOT NULL")
    by_day = returns.groupBy("date").agg(F.collect_list(F.struct("symbol", "ret_next")).alias("returns"))
    # Each text travels and is cut into tokens once, however many assets it names.
    dated = current.select("symbols", to_day(F.col("comment_time")).alias("date"), "comment_text").join(by_day, "date")
    named = F.filter("returns", lambda r: F.array_contains("symbols", r["symbol"])).alias("named")
    cut = dated.select("date", named, tokenize(F.col("comment_text")).alias("tokens"))
    return cut.select("date", "tokens", F.explode("named").alias("r")).select("r.symbol", "date", "r.ret_next", "tokens")


def word_returns(pairs: DataFrame) -> DataFrame:
    """``word, n_pairs, n_asset_days, total`` over the rows of :func:`comment_returns` whose comment holds the word.

    A group for every word, asset and day would fill a task's memory. Instead, 64 assets share a group, which has one
    bit for each of them. Assets are numbered from the most discussed one, so that most comments fall into the first groups.
    """
    by_use = Window.orderBy(F.desc("count"), "symbol")
    numbers = pairs.groupBy("symbol").count().select("symbol", (F.row_number().over(by_use) - 1).alias("number"))
    numbered = pairs.join(F.broadcast(numbers), "symbol")
    asset = F.expr("number div 64").alias("block"), F.expr("shiftleft(1L, number % 64)").alias("asset")
    used = numbered.select("date", *asset, "ret_next", F.explode(F.array_distinct("tokens")).alias("word"))
    daily = used.groupBy("word", "date", "block").agg(F.count("*").alias("n"), F.sum("ret_next").alias("total"), F.bit_or("asset").alias("assets"))
    return daily.groupBy("word").agg(
        F.sum("n").alias("n_pairs"), F.sum(F.bit_count("assets")).alias("n_asset_days"), F.sum("total").alias("total")
    )


def words_before_price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word used about an asset, the mean return of the next day, with and without the word.

    Words are first counted per day, so a word in every comment is spread over many tasks. What
    followed other comments comes from the totals less the word's own share.
    """
    pairs = common.staged(comment_returns(spark, tables_dir), "comment_returns")
    n_all, sum_all = pairs.agg(F.count("*"), F.sum("ret_next")).first()
    words = word_returns(pairs)
    others = F.lit(n_all) - F.col("n_pairs")
    listed = criterion_words(common.lexicon(spark, tables_dir)).withColumn("listed", F.lit(True))
    return words.join(listed, "word", "left").select(
        "word",
        "n_pairs",
        "n_asset_days",
        (F.col("total") / F.col("n_pairs")).alias("mean_return"),
        F.when(others > 0, (F.lit(sum_all or 0.0) - F.col("total")) / others).alias("other_return"),
        F.coalesce("listed", F.lit(False)).alias("in_word_list"),
    )


# Reference SQL (DuckDB dialect) for the jobs above, over the input tables
# registered as views under their own names.

DAILY_TONE_AS_KNOWN_SQL = f"""
WITH c AS ({scored_rows_sql("SELECT DISTINCT comment_id, scraped_at, comment_text, comment_time FROM forum_comments")}),
s AS (SELECT DISTINCT symbol FROM daily_bars WHERE symbol IS NOT NULL),
k AS (SELECT * FROM c WHERE comment_date IS NOT NULL AND scraped_at < comment_date + INTERVAL 1 DAY
      QUALIFY row_number() OVER (PARTITION BY comment_id, comment_date ORDER BY scraped_at DESC) = 1),
f AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY scraped_at DESC) = 1),
m AS (SELECT symbol, comment_date, true AS known, negative_score FROM k JOIN s ON strpos(lower(comment_text), lower(symbol)) > 0
      UNION ALL
      SELECT symbol, comment_date, false, negative_score FROM f JOIN s ON strpos(lower(comment_text), lower(symbol)) > 0
      WHERE comment_date IS NOT NULL)
SELECT symbol, comment_date, count(*) FILTER (WHERE known) AS n_known, avg(negative_score) FILTER (WHERE known) AS avg_known,
       count(*) FILTER (WHERE NOT known) AS n_final, avg(negative_score) FILTER (WHERE NOT known) AS avg_final
FROM m GROUP BY symbol, comment_date
"""

TONE_PORTFOLIO_BACKTEST_SQL = f"""
WITH a AS (SELECT t.comment_date AS date, t.avg_known AS tone, r.ret_next,
                  avg(t.avg_known) OVER d AS mean, max(t.avg_known) OVER d - min(t.avg_known) OVER d AS width
           FROM ({DAILY_TONE_AS_KNOWN_SQL}) t JOIN ({RETURNS_SQL}) r ON r.symbol = t.symbol AND r.date = t.comment_date
           WHERE t.avg_known IS NOT NULL AND r.ret_next IS NOT NULL WINDOW d AS (PARTITION BY t.comment_date)),
days AS (SELECT date, count(*) AS n_assets,
                CASE WHEN max(width) <= 1e-12 THEN 0.0 ELSE sum((mean - tone) * ret_next) / sum(abs(mean - tone)) END AS day_return
         FROM a GROUP BY date HAVING count(*) >= 2),
w AS (SELECT *, product(1 + day_return) OVER (ORDER BY date) AS wealth FROM days)
SELECT *, wealth / greatest(1.0, max(wealth) OVER (ORDER BY date)) - 1 AS drawdown FROM w
"""

WORDS_BEFORE_PRICE_MOVES_SQL = f"""
WITH c AS (SELECT comment_id, comment_text, CAST(comment_time AS DATE) AS date, {TOKENS_SQL.replace('TEXT', 'comment_text')} AS tokens
           FROM (SELECT DISTINCT comment_id, scraped_at, comment_text, comment_time FROM forum_comments)
           QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY scraped_at DESC) = 1),
p AS (SELECT r.symbol, r.date, r.ret_next, c.tokens FROM c JOIN ({RETURNS_SQL}) r
        ON r.date = c.date AND r.ret_next IS NOT NULL AND strpos(lower(c.comment_text), lower(r.symbol)) > 0),
t AS (SELECT count(*) AS n, sum(ret_next) AS total FROM p),
w AS (SELECT word, count(*) AS n_pairs, count(DISTINCT (symbol, date)) AS n_asset_days, sum(ret_next) AS total
      FROM (SELECT symbol, date, ret_next, unnest(list_distinct(tokens)) AS word FROM p) GROUP BY word)
SELECT word, n_pairs, n_asset_days, w.total / n_pairs AS mean_return,
       CASE WHEN t.n > n_pairs THEN (t.total - w.total) / (t.n - n_pairs) END AS other_return,
       word IN (SELECT lower(word) FROM finance_lexicon WHERE negative > 0) AS in_word_list
FROM w, t
"""
