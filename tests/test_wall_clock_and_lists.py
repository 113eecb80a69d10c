"""Results that must not depend on list sizes or on the session's time zone."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tonetide.operators.mentions import asset_symbols, with_mentions
from tonetide.operators.prices import decimal_number
from tonetide.plans import activity, assets, common, fits


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_many_tickers_match_alike(spark, sf0001):
    comments, symbols = common.comments(spark, sf0001).select("comment_id", "comment_text"), asset_symbols(common.bars(spark, sf0001))
    few = with_mentions(comments, "comment_text", symbols)
    assert few.count() > 0
    assert same_rows(few, with_mentions(comments, "comment_text", symbols, max_inline=0))


def test_hours_and_lags_ignore_the_session_zone(spark, sf0001):
    before, results = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            hours = activity.hot_thread_hourly_tone(spark, sf0001).select(F.col("hour_start").cast("string"), "n_comments")
            lags = activity.scrape_lag_by_day(spark, sf0001)
            results.append([sorted(map(tuple, df.collect())) for df in (hours, lags.select([F.col(c).cast("string") for c in lags.columns]))])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]


def test_only_decimal_numbers_are_numbers(spark):
    rows = [("1.5", 1.5), ("-2e3", -2000.0), (".5", 0.5), ("NaN", None), ("Infinity", None), ("12d", None), ("", None), (None, None)]
    found = spark.createDataFrame(rows, "t string, expected double").select(decimal_number(F.col("t")).alias("v"), "expected").collect()
    assert all(r["v"] == r["expected"] for r in found)


def test_headline_and_comment_tone_agreement(spark, sf001):
    found = assets.headline_comment_tone_agreement(spark, sf001).toPandas()
    found["date"] = pd.to_datetime(found["date"])
    assert len(found) and found["corr"].notna().any()
    for row in found.sample(40, random_state=1).itertuples():
        days = found[(found.symbol == row.symbol) & (found.date <= row.date) & (found.date > row.date - pd.Timedelta(days=30))]
        assert row.n_days == len(days)
        expected = days.avg_negative_score.corr(days.avg_negativity_score) if len(days) > 2 else None
        if days.avg_negative_score.nunique() > 1 and days.avg_negativity_score.nunique() > 1 and len(days) > 2:
            assert abs(row.corr - expected) < 1e-6
        else:
            assert pd.isna(row.corr)


def test_regression_uses_days_with_prices(spark, sf001):
    rows = fits.window_rows(spark, sf001).where("price IS NOT NULL").toPandas()
    fit = fits.tone_price_fit(spark, sf001).first()
    assert fit["n"] == len(rows) > 20
    slope = rows.avg_negative_score.cov(rows.price) / rows.avg_negative_score.var()
    assert abs(fit["slope"] - slope) < 1e-6 * max(1, abs(slope))
