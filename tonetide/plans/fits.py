"""Regression jobs: price on daily comment tone over a date window.

The daily rows are first written to a stage table under the shared folder,
so the text is scored once even though the fit and the predictions both read
the rows, and a lost executor never forces the scoring to run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.operators.frames import date_window
from tonetide.operators.lexicon import validate_criterion
from tonetide.operators.prices import trailing_days
from tonetide.operators.regression import (
    fitted_in_window,
    multi_ols,
    ols_coefficients,
    ols_diagnostics,
    ols_fit,
    ols_fit_stats,
)
from tonetide.plans import common
from tonetide.plans.tone import (
    ASSET_KEYWORDS,
    DAILY_TONE_AND_PRICE_SQL,
    DEFAULT_SYMBOL,
    DEFAULT_WINDOW,
    daily_tone_all_criteria_frame,
    daily_tone_frame,
    symbol_prices,
    tone_in_window,
)

Y = "price"


def window_rows(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_WINDOW[0],
    end: str = DEFAULT_WINDOW[1],
    keywords: Sequence[str] = ASSET_KEYWORDS,
    criterion: str = "Negative",
    symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """The flagship daily rows in [start, end], staged once for the fit and its uses."""
    return common.staged(tone_in_window(spark, tables_dir, start, end, keywords, criterion, symbol), "tone_window_rows")


def tone_column(criterion: str) -> str:
    """Name of the daily tone under a criterion."""
    return f"avg_{validate_criterion(criterion)}_score"


def tone_price_fit(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_WINDOW[0],
    end: str = DEFAULT_WINDOW[1],
    keywords: Sequence[str] = ASSET_KEYWORDS,
    criterion: str = "Negative",
    symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """One model row: n, intercept, slope, means and centred sums of the tone fit."""
    fit = ols_fit(window_rows(spark, tables_dir, start, end, keywords, criterion, symbol), Y, tone_column(criterion))
    return fit.select("n", "intercept", "slope", "mean_x", "mean_y", "sxx", "syy", "sxy")


def tone_price_coefficients(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_WINDOW[0],
    end: str = DEFAULT_WINDOW[1],
    keywords: Sequence[str] = ASSET_KEYWORDS,
    criterion: str = "Negative",
    symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """Estimate, standard error, t, p and 95% interval for intercept and slope."""
    return ols_coefficients(window_rows(spark, tables_dir, start, end, keywords, criterion, symbol), Y, tone_column(criterion))


def tone_price_fit_stats(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_WINDOW[0],
    end: str = DEFAULT_WINDOW[1],
    keywords: Sequence[str] = ASSET_KEYWORDS,
    criterion: str = "Negative",
    symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """R squared, F test, likelihood and information criteria of the tone fit."""
    return ols_fit_stats(window_rows(spark, tables_dir, start, end, keywords, criterion, symbol), Y, tone_column(criterion))


def tone_price_diagnostics(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_WINDOW[0],
    end: str = DEFAULT_WINDOW[1],
    keywords: Sequence[str] = ASSET_KEYWORDS,
    criterion: str = "Negative",
    symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """Residual diagnostics of the tone fit, residuals in date order."""
    return ols_diagnostics(window_rows(spark, tables_dir, start, end, keywords, criterion, symbol), Y, tone_column(criterion), "comment_date")


def regress_price_on_tone(
    spark: SparkSession,
    tables_dir: str,
    start: str = DEFAULT_WINDOW[0],
    end: str = DEFAULT_WINDOW[1],
    keywords: Sequence[str] = ASSET_KEYWORDS,
    criterion: str = "Negative",
    symbol: str = DEFAULT_SYMBOL,
    output: str | None = None,
) -> DataFrame:
    """In-sample fitted price for every day in the window, saved as a table (in the folder ``output``, if given)."""
    rows = window_rows(spark, tables_dir, start, end, keywords, criterion, symbol)
    return common.saved(predictions(rows, criterion), "regression_predictions", output)


def predictions(rows: DataFrame, criterion: str = "Negative") -> DataFrame:
    """Daily rows with the price that a fit over all of them gives for their tone."""
    tone = tone_column(criterion)
    return fitted_in_window(rows, Y, tone, "comment_date", out_col="predicted_price").select("comment_date", tone, Y, "predicted_price")


def rolling_tone_price_fit(
    spark: SparkSession,
    tables_dir: str,
    w: int = 90,
    keywords: Sequence[str] = ASSET_KEYWORDS,
    criterion: str = "Negative",
    symbol: str = DEFAULT_SYMBOL,
) -> DataFrame:
    """Least squares over each trailing ``w``-day window, one row per day with a price.

    Each row is copied to the windows that contain it and the fits are plain
    grouped ``regr_*`` aggregates by window end.
    """
    tone = tone_column(criterion)
    frame = daily_tone_frame(
        common.comments(spark, tables_dir),
        common.lexicon(spark, tables_dir),
        common.quotes(spark, tables_dir),
        keywords,
        criterion,
        symbol,
    )
    rows = common.staged(frame.where(F.col(Y).isNotNull()).select("comment_date", tone, Y), "rolling_fit_rows")
    spread_rows = trailing_days(rows, "comment_date", w)
    fits = ols_fit(spread_rows.withColumnRenamed("comment_date", "__day").withColumnRenamed("__end", "comment_date"), Y, tone, by=["comment_date"])
    days = rows.select("comment_date").distinct()
    out = days.join(fits, "comment_date", "inner")
    sse = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    return out.select(
        "comment_date",
        "n",
        "intercept",
        "slope",
        F.when(F.col("slope").isNotNull() & (F.col("syy") > 0), F.lit(1.0) - sse / F.col("syy")).alias("r_squared"),
    )


def multi_criterion_price_fit(
    spark: SparkSession,
    tables_dir: str,
    symbol: str = DEFAULT_SYMBOL,
    start: str = DEFAULT_WINDOW[0],
    end: str = DEFAULT_WINDOW[1],
    keywords: Sequence[str] = ASSET_KEYWORDS,
) -> DataFrame:
    """Price on all four daily tone averages plus an intercept, one row per term."""
    daily = daily_tone_all_criteria_frame(common.comments(spark, tables_dir), common.lexicon(spark, tables_dir), keywords)
    prices = symbol_prices(common.quotes(spark, tables_dir), symbol)
    joined = daily.join(prices, daily["comment_date"] == prices["date"], "inner")
    rows = date_window(joined.where(F.col("price").isNotNull()), "comment_date", start, end)
    xs = ["avg_negative_score", "avg_positive_score", "avg_uncertainty_score", "avg_litigious_score"]
    staged = common.staged(rows.select("comment_date", "price", *xs), "multi_fit_rows")
    return multi_ols(staged, "price", xs, ["intercept", "negative", "positive", "uncertainty", "litigious"])


# Reference SQL (DuckDB dialect) for the jobs above, over the input tables
# registered as views under their own names. DuckDB has no Student t
# distribution, so p-values and intervals are checked by unit tests instead.

_WINDOW_ROWS_SQL = f"SELECT * FROM ({DAILY_TONE_AND_PRICE_SQL}) WHERE comment_date BETWEEN DATE '2024-03-01' AND DATE '2024-06-30'"

_FIT_SQL = f"""
SELECT count(*) AS n, avg(avg_negative_score) AS mean_x, avg(price) AS mean_y,
       coalesce(regr_sxx(price, avg_negative_score), 0) AS sxx, coalesce(regr_syy(price, avg_negative_score), 0) AS syy,
       coalesce(regr_sxy(price, avg_negative_score), 0) AS sxy
FROM ({_WINDOW_ROWS_SQL}) WHERE price IS NOT NULL AND avg_negative_score IS NOT NULL
"""

TONE_PRICE_FIT_SQL = f"""
SELECT n, CASE WHEN n >= 2 AND sxx > 0 THEN mean_y - sxy / sxx * mean_x END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope, mean_x, mean_y, sxx, syy, sxy
FROM ({_FIT_SQL})
"""

REGRESS_PRICE_ON_TONE_SQL = f"""
WITH f AS ({TONE_PRICE_FIT_SQL})
SELECT w.comment_date, w.avg_negative_score, w.price,
       (SELECT intercept FROM f) + (SELECT slope FROM f) * w.avg_negative_score AS predicted_price
FROM ({_WINDOW_ROWS_SQL}) w
"""

TONE_PRICE_FIT_STATS_SQL = f"""
WITH f AS ({TONE_PRICE_FIT_SQL}),
s AS (SELECT *, greatest(syy - slope * sxy, 0) AS sse FROM f),
ok AS (SELECT *, n > 2 AND sxx > 0 AND syy > 0 AND sse > 0 AS good FROM s)
SELECT n, 1 AS df_model, n - 2 AS df_resid,
       CASE WHEN good THEN 1 - sse / syy END AS r_squared,
       CASE WHEN good THEN 1 - (sse / syy) * (n - 1) / (n - 2) END AS adj_r_squared,
       CASE WHEN good THEN slope * slope / (sse / (n - 2) / sxx) END AS f_value,
       CASE WHEN good THEN -n / 2 * (ln(2 * pi()) + ln(sse / n) + 1) END AS log_likelihood,
       CASE WHEN good THEN 4 + n * (ln(2 * pi()) + ln(sse / n) + 1) END AS aic,
       CASE WHEN good THEN 2 * ln(n) + n * (ln(2 * pi()) + ln(sse / n) + 1) END AS bic
FROM ok
"""

ROLLING_TONE_PRICE_FIT_SQL = f"""
WITH r AS (SELECT comment_date, avg_negative_score AS x, price AS y FROM ({DAILY_TONE_AND_PRICE_SQL}) WHERE price IS NOT NULL),
d AS (SELECT DISTINCT comment_date FROM r),
f AS (SELECT d.comment_date, count(*) AS n, regr_sxx(r.y, r.x) AS sxx, regr_syy(r.y, r.x) AS syy, regr_sxy(r.y, r.x) AS sxy,
             avg(r.x) AS mx, avg(r.y) AS my
      FROM d JOIN r ON r.comment_date BETWEEN d.comment_date - INTERVAL 89 DAY AND d.comment_date GROUP BY d.comment_date)
SELECT comment_date, n,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - sxy / sxx * mx END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN 1 - greatest(syy - sxy / sxx * sxy, 0) / syy END AS r_squared
FROM f
"""
