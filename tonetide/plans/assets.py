"""Per-asset jobs: comment mentions, returns around them, and tone-price panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.operators import prices as price_ops
from tonetide.operators.comments import comment_days, scored_comments
from tonetide.operators.mentions import asset_symbols, with_mentions
from tonetide.operators.prices import trailing_days
from tonetide.operators.regression import ols_fit, with_inference
from tonetide.functions.stats import t_two_sided_p
from tonetide.plans import common
from tonetide.plans.headlines import headline_tone_frame
from tonetide.plans.prices import CLEAN_PRICE_QUOTES_SQL
from tonetide.plans.tone import scored_rows_sql


def mentions_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """symbol, comment_date, n_comments and avg_negative_score of mentioning comments."""
    rows = common.comments(spark, tables_dir).select("comment_text", "comment_time")
    rows = rows.where(F.col("comment_text").isNotNull() & F.col("comment_time").isNotNull())
    symbols = asset_symbols(common.bars(spark, tables_dir))
    scored = scored_comments(rows, common.lexicon(spark, tables_dir), ["Negative"])
    mentioned = with_mentions(scored, "comment_text", symbols)
    return mentioned.groupBy("symbol", "comment_date").agg(
        F.count(F.lit(1)).alias("n_comments"), F.avg("negative_score").alias("avg_negative_score")
    )


def asset_mentions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count and mean negative tone of comments naming each asset's ticker."""
    return mentions_frame(spark, tables_dir)


def daily_tone_and_price_by_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship for every asset at once: daily mention tone beside that day's quoted price.

    Each asset's comments are those naming its ticker (as in
    :func:`asset_mentions_daily`); each (asset, day) row is left-joined to
    the asset's typed quotes on (symbol, date) the way the flagship joins one
    asset's quotes: a day without a quote gets null date and price, and a day
    quoted twice gives two rows. Both sides are bounded by assets times days.
    """
    mentions = mentions_frame(spark, tables_dir)
    quotes = price_ops.clean_price_quotes(common.quotes(spark, tables_dir)).select("symbol", "date", "price")
    m, q = mentions.alias("m"), quotes.alias("q")
    cond = (F.col("m.symbol") == F.col("q.symbol")) & (F.col("m.comment_date") == F.col("q.date"))
    return m.join(q, cond, "left").select(
        "m.symbol", "m.comment_date", "m.n_comments", "m.avg_negative_score", "q.date", "q.price"
    )


def board_asset_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each board's daily comments that name each asset, to see where attention comes from.

    Over comment rows with a comment time, copies included. The denominator
    counts every such row of the board and day (null text names nothing);
    the numerator counts those whose text contains the ticker, ignoring case.
    Both are grouped counts with map-side partial aggregation, joined on
    (board, day), which is bounded by boards times days.
    """
    rows = comment_days(common.comments(spark, tables_dir).select("board", "comment_text", "comment_time"))
    rows = rows.where(F.col("comment_date").isNotNull())
    totals = rows.groupBy("board", "comment_date").agg(F.count(F.lit(1)).alias("n_comments"))
    symbols = asset_symbols(common.bars(spark, tables_dir))
    named = with_mentions(rows.select("board", "comment_date", "comment_text"), "comment_text", symbols)
    counts = named.groupBy("board", "comment_date", "symbol").agg(F.count(F.lit(1)).alias("n_mentions"))
    out = counts.join(totals, ["board", "comment_date"], "inner")
    return out.select(
        "board", "comment_date", "symbol", "n_mentions", "n_comments", (F.col("n_mentions") / F.col("n_comments")).alias("share")
    )


def tone_returns_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    mentions = mentions_frame(spark, tables_dir)
    rets = price_ops.bar_returns(common.bars(spark, tables_dir)).withColumnRenamed("date", "comment_date")
    out = mentions.join(rets, ["symbol", "comment_date"], "left")
    return out.select("symbol", "comment_date", "n_comments", "avg_negative_score", "close", "ret_same", "ret_next")


def tone_vs_next_day_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset-day's mention tone beside its same-day and next-day returns."""
    return tone_returns_frame(spark, tables_dir)


def trailing_correlation(rows: DataFrame, day: str, x: str, y: str, w: int) -> DataFrame:
    """``symbol``, ``day``, ``n`` and ``corr``: Pearson correlation over each row's last ``w`` calendar days.

    Rows are copied to the windows that contain them and grouped by window
    end, so no window spans a whole asset history in one task. With fewer than
    three rows or a constant side the correlation is null.
    """
    agg = trailing_days(rows.select("symbol", day, x, y), day, w).groupBy("symbol", F.col("__end").alias(day)).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("__cov"),
        (F.var_pop(x) * F.var_pop(y)).alias("__var"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("__varies"),
    )
    corr = F.when((F.col("n") >= 3) & F.col("__varies") & (F.col("__var") > 0), F.col("__cov") / F.sqrt("__var"))
    # Rounding may carry a perfect correlation just beyond 1.
    return agg.select("symbol", day, "n", F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr).alias("corr"))


def rolling_tone_return_correlation(spark: SparkSession, tables_dir: str, w: int = 30) -> DataFrame:
    """Pearson correlation of tone and next-day return over trailing ``w`` calendar days."""
    rows = tone_returns_frame(spark, tables_dir).where(F.col("ret_next").isNotNull())
    found = trailing_correlation(rows, "comment_date", "avg_negative_score", "ret_next", w)
    return rows.select("symbol", "comment_date").join(found, ["symbol", "comment_date"])


def headline_comment_tone_agreement(spark: SparkSession, tables_dir: str, w: int = 30) -> DataFrame:
    """Comment tone beside headline tone per asset and day, with their correlation over ``w`` calendar days."""
    mentions = mentions_frame(spark, tables_dir).withColumnRenamed("comment_date", "date")
    news = headline_tone_frame(spark, tables_dir).withColumnRenamed("day", "date")
    columns = ["symbol", "date", "n_comments", "avg_negative_score", "n_headlines", "avg_negativity_score"]
    both = common.staged(mentions.join(news, ["symbol", "date"]).select(*columns), "tone_agreement")
    found = trailing_correlation(both, "date", "avg_negative_score", "avg_negativity_score", w)
    return both.join(found.withColumnRenamed("n", "n_days"), ["symbol", "date"])


def tone_return_lead_lag(spark: SparkSession, tables_dir: str, max_lag: int = 5) -> DataFrame:
    """Per asset and lag k in [-max_lag, max_lag]: correlation of day d's mention tone with the return on d + k.

    Returns are close-to-close over calendar neighbours (``ret_same`` of the
    bar series); positive k asks whether tone leads price, negative k whether
    it follows. Each tone row is copied once per lag and equi-joined to the
    returns on (symbol, day), so the work is bounded by assets times days
    times lags. ``n`` counts the pairs; ``corr`` is null with fewer than
    three pairs or a constant side.
    """
    tone = mentions_frame(spark, tables_dir).select("symbol", F.col("comment_date").alias("__day"), "avg_negative_score")
    lags = F.sequence(F.lit(-max_lag), F.lit(max_lag))
    shifted = tone.select("symbol", "__day", "avg_negative_score", F.explode(lags).alias("lag"))
    shifted = shifted.withColumn("date", F.date_add(F.col("__day"), F.col("lag")))
    rets = price_ops.bar_returns(common.bars(spark, tables_dir)).where(F.col("ret_same").isNotNull())
    pairs = shifted.join(rets.select("symbol", "date", "ret_same"), ["symbol", "date"], "inner")
    x, y = F.col("avg_negative_score"), F.col("ret_same")
    agg = pairs.groupBy("symbol", F.col("lag").cast("int").alias("lag")).agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("__cov"), F.var_pop(x).alias("__vx"), F.var_pop(y).alias("__vy")
    )
    defined = (F.col("n") >= 3) & (F.col("__vx") > 0) & (F.col("__vy") > 0)
    corr = F.when(defined, F.col("__cov") / F.sqrt(F.col("__vx") * F.col("__vy")))
    corr = F.when(corr > 1.0, F.lit(1.0)).when(corr < -1.0, F.lit(-1.0)).otherwise(corr)
    return agg.select("symbol", "lag", "n", corr.alias("corr"))


def drop_event_days(spark: SparkSession, tables_dir: str, drop: float, h: int, day_col: str) -> DataFrame:
    """(symbol, offset, ``day_col``) for every day within ``h`` days of a close-to-close drop of ``drop`` or worse.

    Events come from the bar series with exact repeats collapsed and calendar
    neighbours only; each event is copied once per offset, so the rows are
    bounded by events times (2h + 1).
    """
    rets = price_ops.bar_returns(common.bars(spark, tables_dir))
    events = rets.where(F.col("ret_same") <= drop).select("symbol", F.col("date").alias("__event"))
    offsets = F.sequence(F.lit(-h), F.lit(h))
    around = events.select("symbol", "__event", F.explode(offsets).alias("offset"))
    return around.select("symbol", "offset", F.date_add(F.col("__event"), F.col("offset")).alias(day_col))


def tone_event_window(spark: SparkSession, tables_dir: str, drop: float = -0.2, h: int = 5) -> DataFrame:
    """Mean mention tone at each day offset around an asset's sharp price drops."""
    around = drop_event_days(spark, tables_dir, drop, h, "comment_date")
    mentions = mentions_frame(spark, tables_dir).select("symbol", "comment_date", "avg_negative_score")
    hit = around.join(mentions, ["symbol", "comment_date"], "inner")
    return hit.groupBy("symbol", F.col("offset").cast("int").alias("offset")).agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("avg_negative_score").alias("avg_negative_score")
    )


def headline_tone_event_window(spark: SparkSession, tables_dir: str, drop: float = -0.2, h: int = 5) -> DataFrame:
    """Mean headline tone at each day offset around an asset's sharp price drops.

    The news-side twin of :func:`tone_event_window`: for each drop event and
    offset, the asset's headline tone of that day (mean over its headlines)
    if it has headlines; one row per asset and offset with the events that
    contribute and the plain mean of their daily headline tone.
    """
    around = drop_event_days(spark, tables_dir, drop, h, "day")
    news = headline_tone_frame(spark, tables_dir).select("symbol", "day", "avg_negativity_score")
    hit = around.join(news, ["symbol", "day"], "inner")
    return hit.groupBy("symbol", F.col("offset").cast("int").alias("offset")).agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("avg_negativity_score").alias("avg_negativity_score")
    )


def weekly_tone_and_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly (Monday-start) mention tone and close-to-close return per asset."""
    mentions = mentions_frame(spark, tables_dir).withColumn("week_start", F.date_trunc("week", "comment_date").cast("date"))
    tone = mentions.groupBy("symbol", "week_start").agg(
        F.sum("n_comments").cast("bigint").alias("n_comments"),
        (F.sum(F.col("avg_negative_score") * F.col("n_comments")) / F.sum("n_comments")).alias("avg_negative_score"),
    )
    bars = price_ops.distinct_bars(common.bars(spark, tables_dir))
    weekly = bars.withColumn("week_start", F.date_trunc("week", "date").cast("date")).groupBy("symbol", "week_start").agg(
        F.max_by("close", "date").alias("__last")
    )
    prev = weekly.select("symbol", F.date_add("week_start", 7).alias("week_start"), F.col("__last").alias("__prev"))
    closes = weekly.join(prev, ["symbol", "week_start"], "left")
    ret = closes.select("symbol", "week_start", (F.try_divide(F.col("__last"), F.col("__prev")) - 1).alias("week_return"))
    return tone.join(ret, ["symbol", "week_start"], "left").select(
        "symbol", "week_start", "n_comments", "avg_negative_score", "week_return"
    )


def headline_tone_vs_next_day_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset-day's headline tone beside its same-day and next-day close-to-close returns.

    The news-side twin of :func:`tone_vs_next_day_return`: one row per asset
    and day with at least one headline (the day is the calendar date at the
    start of ``begins_at``), with the close of that day and the returns to it
    and from it, calendar neighbours only. Both sides hold one row per asset
    and day, so the join is bounded by assets times days.
    """
    news = headline_tone_frame(spark, tables_dir).where(F.col("day").isNotNull())
    rets = price_ops.bar_returns(common.bars(spark, tables_dir)).withColumnRenamed("date", "day")
    out = news.join(rets, ["symbol", "day"], "left")
    return out.select("symbol", "day", "n_headlines", "avg_negativity_score", "close", "ret_same", "ret_next")


def news_comments_price_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per asset and day with comment tone, headline tone and the close."""
    mentions = mentions_frame(spark, tables_dir).withColumnRenamed("comment_date", "date")
    news = headline_tone_frame(spark, tables_dir).withColumnRenamed("day", "date")
    panel = mentions.join(news, ["symbol", "date"], "full_outer")
    closes = price_ops.distinct_bars(common.bars(spark, tables_dir)).select("symbol", "date", "close")
    out = panel.join(closes, ["symbol", "date"], "left")
    return out.select(
        "symbol", "date", "n_comments", "avg_negative_score", "n_headlines", "avg_negativity_score", "close"
    )


def tone_price_fit_by_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset, least squares of the close on daily mention tone."""
    mentions = mentions_frame(spark, tables_dir).withColumnRenamed("comment_date", "date")
    closes = price_ops.distinct_bars(common.bars(spark, tables_dir)).select("symbol", "date", "close")
    pairs = mentions.join(closes, ["symbol", "date"], "inner")
    m = with_inference(ols_fit(pairs, "close", "avg_negative_score", by=["symbol"]))
    ok = (F.col("n") > 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    return m.select(
        "symbol",
        "n",
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.lit(1.0) - F.col("sse") / F.col("syy")).alias("r_squared"),
        F.when(ok, t_two_sided_p(F.col("t_slope"), F.col("df_resid"))).alias("slope_p_value"),
    )


# Reference SQL (DuckDB dialect) for the jobs above, over the input tables
# registered as views under their own names.

ASSET_MENTIONS_DAILY_SQL = f"""
WITH s AS (SELECT DISTINCT symbol FROM daily_bars WHERE symbol IS NOT NULL),
c AS ({scored_rows_sql("SELECT comment_text, comment_time FROM forum_comments WHERE comment_text IS NOT NULL AND comment_time IS NOT NULL")})
SELECT s.symbol, c.comment_date, count(*) AS n_comments, avg(c.negative_score) AS avg_negative_score
FROM c JOIN s ON strpos(lower(c.comment_text), lower(s.symbol)) > 0
GROUP BY s.symbol, c.comment_date
"""

DAILY_TONE_AND_PRICE_BY_ASSET_SQL = f"""
WITH m AS ({ASSET_MENTIONS_DAILY_SQL}),
q AS (SELECT symbol, date, price FROM ({CLEAN_PRICE_QUOTES_SQL}))
SELECT m.symbol, m.comment_date, m.n_comments, m.avg_negative_score, q.date, q.price
FROM m LEFT JOIN q ON q.symbol = m.symbol AND q.date = m.comment_date
"""

TONE_RETURN_LEAD_LAG_SQL_TEMPLATE = """
WITH t AS (SELECT symbol, comment_date, avg_negative_score FROM ({mentions})),
r AS (SELECT symbol, date, ret_same FROM ({returns}) WHERE ret_same IS NOT NULL),
s AS (SELECT symbol, comment_date, avg_negative_score, unnest(range(-5, 6)) AS lag FROM t),
p AS (SELECT s.symbol, s.lag, s.avg_negative_score AS x, r.ret_same AS y
      FROM s JOIN r ON r.symbol = s.symbol AND r.date = s.comment_date + CAST(s.lag AS INTEGER))
SELECT symbol, CAST(lag AS INTEGER) AS lag, count(*) AS n,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN greatest(-1.0, least(1.0, covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)))) END AS corr
FROM p GROUP BY symbol, lag
"""

BOARD_ASSET_SHARE_DAILY_SQL = """
WITH c AS (SELECT board, CAST(comment_time AS DATE) AS comment_date, comment_text FROM forum_comments
           WHERE comment_time IS NOT NULL),
t AS (SELECT board, comment_date, count(*) AS n_comments FROM c GROUP BY 1, 2),
s AS (SELECT DISTINCT symbol FROM daily_bars WHERE symbol IS NOT NULL),
m AS (SELECT c.board, c.comment_date, s.symbol, count(*) AS n_mentions
      FROM c JOIN s ON strpos(lower(c.comment_text), lower(s.symbol)) > 0 GROUP BY 1, 2, 3)
SELECT m.board, m.comment_date, m.symbol, m.n_mentions, t.n_comments, m.n_mentions / t.n_comments AS share
FROM m JOIN t USING (board, comment_date)
"""

RETURNS_SQL = """
WITH b AS (SELECT DISTINCT symbol, date, close FROM daily_bars)
SELECT b.symbol, b.date, b.close, b.close / p.close - 1 AS ret_same, n.close / b.close - 1 AS ret_next
FROM b LEFT JOIN b p ON p.symbol = b.symbol AND p.date = b.date - INTERVAL 1 DAY
       LEFT JOIN b n ON n.symbol = b.symbol AND n.date = b.date + INTERVAL 1 DAY
"""

TONE_VS_NEXT_DAY_RETURN_SQL = f"""
SELECT m.symbol, m.comment_date, m.n_comments, m.avg_negative_score, r.close, r.ret_same, r.ret_next
FROM ({ASSET_MENTIONS_DAILY_SQL}) m LEFT JOIN ({RETURNS_SQL}) r ON r.symbol = m.symbol AND r.date = m.comment_date
"""

ROLLING_TONE_RETURN_CORRELATION_SQL = f"""
WITH t AS (SELECT * FROM ({TONE_VS_NEXT_DAY_RETURN_SQL}) WHERE ret_next IS NOT NULL)
SELECT a.symbol, a.comment_date, count(*) AS n,
       CASE WHEN count(*) >= 3 AND var_pop(b.avg_negative_score) > 0 AND var_pop(b.ret_next) > 0
            THEN greatest(-1.0, least(1.0, covar_pop(b.avg_negative_score, b.ret_next)
                 / sqrt(var_pop(b.avg_negative_score) * var_pop(b.ret_next)))) END AS corr
FROM t a JOIN t b ON b.symbol = a.symbol AND b.comment_date BETWEEN a.comment_date - INTERVAL 29 DAY AND a.comment_date
GROUP BY a.symbol, a.comment_date
"""

TONE_EVENT_WINDOW_SQL = f"""
WITH e AS (SELECT symbol, date FROM ({RETURNS_SQL}) WHERE ret_same <= -0.2),
m AS ({ASSET_MENTIONS_DAILY_SQL})
SELECT e.symbol, (m.comment_date - e.date)::INTEGER AS offset, count(*) AS n_events, avg(m.avg_negative_score) AS avg_negative_score
FROM e JOIN m ON m.symbol = e.symbol AND m.comment_date BETWEEN e.date - INTERVAL 5 DAY AND e.date + INTERVAL 5 DAY
GROUP BY 1, 2
"""

WEEKLY_TONE_AND_RETURN_SQL = f"""
WITH m AS (SELECT symbol, CAST(date_trunc('week', comment_date) AS DATE) AS week_start, n_comments, avg_negative_score
           FROM ({ASSET_MENTIONS_DAILY_SQL})),
t AS (SELECT symbol, week_start, sum(n_comments)::BIGINT AS n_comments,
             sum(avg_negative_score * n_comments) / sum(n_comments) AS avg_negative_score FROM m GROUP BY 1, 2),
w AS (SELECT symbol, CAST(date_trunc('week', date) AS DATE) AS week_start, arg_max(close, date) AS last_close
      FROM (SELECT DISTINCT * FROM daily_bars) GROUP BY 1, 2)
SELECT t.symbol, t.week_start, t.n_comments, t.avg_negative_score, w.last_close / p.last_close - 1 AS week_return
FROM t LEFT JOIN w ON w.symbol = t.symbol AND w.week_start = t.week_start
       LEFT JOIN w p ON p.symbol = t.symbol AND p.week_start = t.week_start - INTERVAL 7 DAY
"""

TONE_PRICE_FIT_BY_ASSET_SQL = f"""
WITH p AS (SELECT m.symbol, m.avg_negative_score AS x, b.close AS y
           FROM ({ASSET_MENTIONS_DAILY_SQL}) m JOIN (SELECT DISTINCT symbol, date, close FROM daily_bars) b
             ON b.symbol = m.symbol AND b.date = m.comment_date),
f AS (SELECT symbol, count(*) AS n, regr_intercept(y, x) AS a, regr_slope(y, x) AS b,
             regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy FROM p GROUP BY symbol)
SELECT symbol, n,
       CASE WHEN n > 2 AND sxx > 0 AND syy > 0 THEN a END AS intercept,
       CASE WHEN n > 2 AND sxx > 0 AND syy > 0 THEN b END AS slope,
       CASE WHEN n > 2 AND sxx > 0 AND syy > 0 THEN 1 - greatest(syy - b * sxy, 0) / syy END AS r_squared
FROM f
"""

# Lead-lag correlations of tone and returns, lags -5 to +5.
TONE_RETURN_LEAD_LAG_SQL = TONE_RETURN_LEAD_LAG_SQL_TEMPLATE.format(mentions=ASSET_MENTIONS_DAILY_SQL, returns=RETURNS_SQL)
