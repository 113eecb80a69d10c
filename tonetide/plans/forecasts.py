"""Does tone foretell returns? Forecasts made day by day, a fit over all assets, breaks, and models learned from text.

Tables with a row for each asset and day are as small as the calendar for any one asset, so
ordered windows over an asset's days never hold many rows.
"""

from __future__ import annotations

import datetime

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonetide.operators.comments import scored_comments
from tonetide.operators.mentions import asset_symbols, with_mention_lists
from tonetide.operators.panel import two_way_residuals
from tonetide.operators.prices import bar_returns, distinct_bars
from tonetide.operators.scoring import with_scores
from tonetide.plans import common
from tonetide.plans.assets import ASSET_MENTIONS_DAILY_SQL, RETURNS_SQL, mentions_frame, tone_returns_frame
from tonetide.plans.foresight import DAILY_TONE_AS_KNOWN_SQL, comment_returns, daily_tone_as_known
from tonetide.plans.tone import scored_rows_sql

#: Differences up to this size are rounding.
ROUNDING = 1e-12


def walk_forward_return_forecast(spark: SparkSession, tables_dir: str, min_days: int = 30) -> DataFrame:
    """Forecast each asset's next-day return from tone, fitted anew each day to what was known by then.

    ``baseline`` is the mean of the past returns, also used as forecast while past tone is constant. ``skill`` tells how
    much smaller the squared errors of all forecasts so far are than those of the baseline.
    """
    tone = daily_tone_as_known(spark, tables_dir).where("avg_known IS NOT NULL").select("symbol", F.col("comment_date").alias("date"), F.col("avg_known").alias("x"))
    returns = bar_returns(common.bars(spark, tables_dir)).select("symbol", "date", F.col("ret_next").alias("actual"))
    days = tone.join(returns, ["symbol", "date"], "left")
    past = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    x = F.when(F.col("actual").isNotNull(), F.col("x"))
    fitted = days.select(
        "*",
        F.count("actual").over(past).alias("n_past"),
        F.avg("actual").over(past).alias("baseline"),
        F.avg(x).over(past).alias("mean_x"),
        F.regr_slope("actual", "x").over(past).alias("slope"),
        (F.max(x).over(past) - F.min(x).over(past) > ROUNDING).alias("varies"),
    ).where(F.col("n_past") >= min_days)
    forecast = F.col("baseline") + F.when(F.col("varies"), F.col("slope") * (F.col("x") - F.col("mean_x"))).otherwise(0.0)
    so_far = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    errors = [F.sum((F.col("actual") - F.col(c)) ** 2).over(so_far) for c in ("forecast", "baseline")]
    return fitted.withColumn("forecast", forecast).select(
        "symbol", "date", "n_past", "forecast", "baseline", "actual", F.when(errors[1] > 0, 1 - errors[0] / errors[1]).alias("skill")
    )


def tone_return_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One slope of returns on tone for all assets, apart from each asset's own level and market-wide days.

    A row for the same day's return and one for the next day's. The errors allow for related rows of one asset, or of one day.
    """
    tone = tone_returns_frame(spark, tables_dir)
    outcomes = F.explode(F.create_map(F.lit("same_day"), F.col("ret_same"), F.lit("next_day"), F.col("ret_next"))).alias("outcome", "y")
    rows = tone.select("symbol", "comment_date", F.col("avg_negative_score").alias("x"), outcomes).where("y IS NOT NULL")
    rows = common.staged(rows, "tone_return_panel")
    left = two_way_residuals(rows, ["outcome", "symbol"], ["outcome", "comment_date"], ["x", "y"])
    left = common.staged(left.select("outcome", "symbol", "comment_date", (F.col("x") * F.col("y")).alias("xy"), (F.col("x") ** 2).alias("xx")), "panel_residuals")
    sizes = rows.groupBy("outcome").agg(
        F.count("*").alias("n"), F.count_distinct("symbol").alias("n_assets"), F.count_distinct("comment_date").alias("n_days"), F.sum(F.col("x") ** 2).alias("scale")
    )
    sums = left.groupBy("outcome").agg(F.sum("xy").alias("all_xy"), F.sum("xx").alias("all_xx")).join(sizes, "outcome")
    fits = sums.withColumn("slope", F.when(F.col("all_xx") > 1e-18 * F.col("scale"), F.col("all_xy") / F.col("all_xx")))
    for name, group in (("se_by_asset", "symbol"), ("se_by_day", "comment_date")):
        groups = left.groupBy("outcome", group).agg(F.sum("xy").alias("xy"), F.sum("xx").alias("xx"))
        spread = groups.join(fits.select("outcome", "slope", "all_xx"), "outcome").groupBy("outcome").agg(
            (F.sqrt(F.sum((F.col("xy") - F.col("slope") * F.col("xx")) ** 2)) / F.max("all_xx")).alias(name)
        )
        fits = fits.join(spread, "outcome")
    both = spark.createDataFrame([("same_day",), ("next_day",)], "outcome string").join(fits, "outcome", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n", "n_assets", "n_days")]
    return both.select("outcome", *counts, "slope", "se_by_asset", "se_by_day")


def _line_through(side: Window) -> tuple[Column, Column]:
    """Squared residuals and slope of the close on tone within a window; constant tone leaves the mean and no slope."""
    varies = F.max("score").over(side) - F.min("score").over(side) > ROUNDING
    sxx, syy, sxy = (f("close", "score").over(side) for f in (F.regr_sxx, F.regr_syy, F.regr_sxy))
    return F.greatest(syy - F.when(varies, sxy * sxy / sxx).otherwise(0.0), F.lit(0.0)), F.when(varies, sxy / sxx)


def tone_price_break_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each asset's line of price on tone broke: two lines, before it and from it on, fit best.

    Each side holds at least three days and 15% of them. ``f_value`` compares both lines with a single one.
    """
    tone = mentions_frame(spark, tables_dir).select("symbol", F.col("comment_date").alias("date"), F.col("avg_negative_score").alias("score"))
    pairs = tone.join(distinct_bars(common.bars(spark, tables_dir)).select("symbol", "date", "close"), ["symbol", "date"]).where("close IS NOT NULL")
    asset = Window.partitionBy("symbol")
    # The later side is summed from the last day backwards, so both sides grow by one row at a time.
    before = asset.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    after = asset.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    (sse_before, slope_before), (sse_after, slope_after), (sse_all, _) = (_line_through(side) for side in (before, after, asset))
    splits = pairs.select(
        "symbol",
        "date",
        F.count("*").over(asset).alias("n"),
        F.count("*").over(before).alias("n_before"),
        sse_all.alias("one_line"),
        (sse_before + sse_after).alias("two_lines"),
        F.regr_syy("close", "score").over(asset).alias("spread"),
        slope_before.alias("slope_before"),
        slope_after.alias("slope_after"),
    )
    allowed = F.least("n_before", F.col("n") - F.col("n_before"))
    # As a share of the price's spread, equal fits are equal whatever the currency.
    share = F.coalesce(F.round(F.try_divide(F.col("two_lines"), F.col("spread")), 12), F.lit(0.0))
    ranked = splits.where((allowed >= 3) & (100 * allowed >= 15 * F.col("n"))).withColumn("share", share)
    best = ranked.groupBy("symbol").agg(F.min_by(F.struct(*ranked.columns[1:]), F.struct("share", "date")).alias("best")).select("symbol", "best.*")
    f_value = ((F.col("one_line") - F.col("two_lines")) / 2) / (F.col("two_lines") / (F.col("n") - 4))
    return best.select(
        "symbol", "n", F.col("date").alias("break_date"), "n_before", "slope_before", "slope_after", F.when(F.col("share") > 0, f_value).alias("f_value")
    )


def record_weighted_tone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily tone per asset in which authors count by how often their earlier views foresaw the price.

    An author's view is the mean negative tone of their comments about an asset on a day, as known when the day ended. It was right
    if the price then moved against how far it lay above the day's mean view. The weight is the share of right views before
    the day, with one right and one wrong view added.
    """
    rows = common.comments(spark, tables_dir).select("comment_id", "scraped_at", "comment_time", "comment_text", "author")
    scored = scored_comments(rows, common.lexicon(spark, tables_dir), ["Negative"])
    scored = with_mention_lists(scored, "comment_text", asset_symbols(common.bars(spark, tables_dir)))
    in_time = scored.where(F.col("scraped_at") < F.date_add("comment_date", 1).cast("timestamp_ntz"))
    known = in_time.groupBy("comment_id", F.col("comment_date").alias("date")).agg(F.max(F.struct("scraped_at", "author", "negative_score", "symbols")).alias("k"))
    named = known.where("k.author <> '[deleted]'").select("date", "k.author", "k.negative_score", F.explode("k.symbols").alias("symbol"))
    views = common.staged(named.groupBy("symbol", "date", "author").agg(F.avg("negative_score").alias("view")), "author_views")
    means = views.groupBy("symbol", "date").agg(F.avg("view").alias("mean_view"))
    returns = bar_returns(common.bars(spark, tables_dir)).where("ret_next <> 0").select("symbol", "date", "ret_next")
    lean = F.col("view") - F.col("mean_view")
    judged = F.coalesce((F.abs(lean) > ROUNDING) & F.col("ret_next").isNotNull(), F.lit(False))
    judgements = views.join(means, ["symbol", "date"]).join(returns, ["symbol", "date"], "left").groupBy("author", "date").agg(
        F.count_if(judged).alias("judged"), F.count_if(judged & (F.signum(lean) == -F.signum("ret_next"))).alias("right")
    )
    earlier = Window.partitionBy("author").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    records = judgements.select("author", "date", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("judged", "right")))
    weighted = views.join(records, ["author", "date"]).withColumn("weight", (F.col("right") + 1) / (F.col("judged") + 2))
    return weighted.groupBy("symbol", "date").agg(
        F.count("*").alias("n_authors"),
        F.sum("judged").alias("n_judged"),
        F.avg("view").alias("mean_score"),
        (F.sum(F.col("weight") * F.col("view")) / F.sum("weight")).alias("weighted_score"),
    )


def learned_return_tone(spark: SparkSession, tables_dir: str, features: int = 1 << 16, penalty: float = 1.0) -> DataFrame:
    """Learn from comments which words foretell an asset's next-day return, and test that on later days against the word list.

    A linear model with a squared penalty is fitted to the words of all comments of the first half of the calendar; words share
    ``features`` hashed columns. Its predictions and the word-list tone are averaged per asset and day, turned into forecasts by a line
    fitted to the third quarter, and tested on the last. One row for each tone: ``n_days`` tested asset-days, the correlation of
    forecast and return, how often the direction was right, and ``skill``, by how much the squared error is below that
    of a constant forecast. No rows without days in each part.
    """
    pairs = common.staged(comment_returns(spark, tables_dir), "comment_returns")
    first, last = pairs.agg(F.min("date"), F.max("date")).first()
    if first is None:
        first = last = datetime.date(1970, 1, 1)
    days = (last - first).days + 1
    part = F.greatest(F.floor(4 * F.date_diff("date", F.lit(first)) / days).cast("int") - 1, F.lit(0))
    scored = with_scores(pairs, "tokens", common.lexicon(spark, tables_dir), ["Negative"]).withColumn("part", part)
    hashed = HashingTF(inputCol="tokens", outputCol="words", numFeatures=features, binary=True).transform(scored)
    # The fit reads its rows several times, and the tokens are hashed only once.
    hashed = common.staged(hashed.select("symbol", "date", "part", "ret_next", "negative_score", "words"), "hashed_comments")
    learnable = hashed.where("part = 0")
    if learnable.isEmpty():
        predicted = hashed.withColumn("learned", F.lit(0.0))
    else:
        regression = LinearRegression(featuresCol="words", labelCol="ret_next", predictionCol="learned", regParam=penalty, solver="l-bfgs", maxIter=50)
        predicted = regression.fit(learnable).transform(hashed)
    daily = predicted.where("part > 0").groupBy("symbol", "date", "part", "ret_next").agg(F.avg("learned").alias("learned"), F.avg("negative_score").alias("listed"))
    tones = F.explode(F.create_map(F.lit("learned"), F.col("learned"), F.lit("word_list"), F.col("listed"))).alias("tone", "x")
    daily = common.staged(daily.select("part", "ret_next", tones), "learned_and_listed_tone")
    lines = daily.where("part = 1").groupBy("tone").agg(
        F.regr_slope("ret_next", "x").alias("slope"), F.avg("x").alias("mean_x"), F.avg("ret_next").alias("mean_return")
    )
    forecast = F.col("mean_return") + F.coalesce("slope", F.lit(0.0)) * (F.col("x") - F.col("mean_x"))
    tested = daily.where("part = 2").join(lines, "tone").withColumn("forecast", forecast)
    errors = [F.sum((F.col("ret_next") - F.col(c)) ** 2) for c in ("forecast", "mean_return")]
    related = F.covar_pop("forecast", "ret_next"), F.stddev_pop("forecast") * F.stddev_pop("ret_next")
    return tested.groupBy("tone").agg(
        F.count("*").alias("n_days"),
        F.try_divide(*related).alias("correlation"),
        F.avg((F.signum("forecast") == F.signum("ret_next")).cast("int")).alias("right_direction"),
        (1 - F.try_divide(*errors)).alias("skill"),
    )


# Reference SQL (DuckDB dialect) for the jobs above, over the input tables
# registered as views under their own names.

WALK_FORWARD_RETURN_FORECAST_SQL = f"""
WITH t AS (SELECT k.symbol, k.comment_date AS date, k.avg_known AS x, r.ret_next AS y
           FROM ({DAILY_TONE_AS_KNOWN_SQL}) k LEFT JOIN ({RETURNS_SQL}) r ON r.symbol = k.symbol AND r.date = k.comment_date
           WHERE k.avg_known IS NOT NULL),
f AS (SELECT t.symbol, t.date, t.y AS actual, count(*) AS n_past, avg(p.y) AS baseline,
             CASE WHEN max(p.x) - min(p.x) > 1e-12 THEN regr_intercept(p.y, p.x) + regr_slope(p.y, p.x) * any_value(t.x)
                  ELSE avg(p.y) END AS forecast
      FROM t JOIN t p ON p.symbol = t.symbol AND p.date < t.date AND p.y IS NOT NULL
      GROUP BY t.symbol, t.date, t.y HAVING count(*) >= 30)
SELECT symbol, date, n_past, forecast, baseline, actual,
       1 - sum((actual - forecast) ** 2) OVER w / nullif(sum((actual - baseline) ** 2) OVER w, 0) AS skill
FROM f WINDOW w AS (PARTITION BY symbol ORDER BY date)
"""

TONE_PRICE_BREAK_DATE_SQL = f"""
WITH p AS (SELECT m.symbol, b.date, m.avg_negative_score AS x, b.close AS y
           FROM ({ASSET_MENTIONS_DAILY_SQL}) m JOIN (SELECT DISTINCT symbol, date, close FROM daily_bars) b
             ON b.symbol = m.symbol AND b.date = m.comment_date),
s AS (SELECT d.symbol, d.date, p.date >= d.date AS later, count(*) AS n, regr_syy(p.y, p.x) AS syy,
             CASE WHEN max(p.x) - min(p.x) > 1e-12 THEN regr_slope(p.y, p.x) END AS slope,
             regr_syy(p.y, p.x) - coalesce(CASE WHEN max(p.x) - min(p.x) > 1e-12 THEN regr_sxy(p.y, p.x) ** 2 / regr_sxx(p.y, p.x) END, 0) AS sse
      FROM p d JOIN p ON p.symbol = d.symbol GROUP BY ALL),
o AS (SELECT symbol, count(*) AS n, regr_syy(y, x) AS syy,
             regr_syy(y, x) - coalesce(CASE WHEN max(x) - min(x) > 1e-12 THEN regr_sxy(y, x) ** 2 / regr_sxx(y, x) END, 0) AS sse
      FROM p GROUP BY symbol),
c AS (SELECT o.symbol, o.n, a.date AS break_date, a.n AS n_before, a.slope AS slope_before, b.slope AS slope_after,
             o.sse AS sse0, a.sse + b.sse AS sse1, coalesce(round((a.sse + b.sse) / nullif(o.syy, 0), 12), 0) AS share
      FROM o JOIN s a ON a.symbol = o.symbol AND NOT a.later JOIN s b ON b.symbol = o.symbol AND b.date = a.date AND b.later
      WHERE least(a.n, b.n) >= 3 AND 100 * least(a.n, b.n) >= 15 * o.n)
SELECT symbol, n, break_date, n_before, slope_before, slope_after,
       CASE WHEN share > 0 THEN (sse0 - sse1) / 2 / (sse1 / (n - 4)) END AS f_value
FROM c QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY share, break_date) = 1
"""

RECORD_WEIGHTED_TONE_SQL = f"""
WITH c AS ({scored_rows_sql("SELECT DISTINCT comment_id, scraped_at, comment_text, comment_time, author FROM forum_comments")}),
k AS (SELECT * FROM c WHERE comment_date IS NOT NULL AND scraped_at < comment_date + INTERVAL 1 DAY
      QUALIFY row_number() OVER (PARTITION BY comment_id, comment_date ORDER BY scraped_at DESC) = 1),
v AS (SELECT s.symbol, comment_date AS date, author, avg(negative_score) AS view
      FROM k JOIN (SELECT DISTINCT symbol FROM daily_bars) s ON strpos(lower(comment_text), lower(s.symbol)) > 0
      WHERE author <> '[deleted]' GROUP BY ALL),
l AS (SELECT *, view - avg(view) OVER (PARTITION BY symbol, date) AS lean FROM v),
j AS (SELECT l.author, l.date, lean * r.ret_next < 0 AS hit FROM l JOIN ({RETURNS_SQL}) r ON r.symbol = l.symbol AND r.date = l.date
      WHERE abs(lean) > 1e-12 AND r.ret_next <> 0),
w AS (SELECT v.symbol, v.date, v.author, any_value(v.view) AS view, count(j.hit) AS judged, count(*) FILTER (WHERE j.hit) AS hits
      FROM v LEFT JOIN j ON j.author = v.author AND j.date < v.date GROUP BY v.symbol, v.date, v.author)
SELECT symbol, date, count(*) AS n_authors, sum(judged)::BIGINT AS n_judged, avg(view) AS mean_score,
       sum((hits + 1) / (judged + 2) * view) / sum((hits + 1) / (judged + 2)) AS weighted_score
FROM w GROUP BY symbol, date
"""
