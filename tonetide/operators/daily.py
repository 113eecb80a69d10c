"""Daily measures: mean tone per day and the join of daily tone to prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_sentiment(
    scored: DataFrame,
    score_cols: Sequence[str],
    out_cols: Sequence[str],
    day_col: str = "comment_date",
    by: Sequence[str] = (),
    count_col: str | None = None,
) -> DataFrame:
    """Plain mean of per-comment scores per day (and per ``by`` key).

    Rows without a day form no group. The mean is over comments, not over
    tokens. Partial aggregation runs before the shuffle, so a very busy day
    costs no more shuffle than a quiet one.
    """
    aggs = [F.avg(F.col(s)).alias(o) for s, o in zip(score_cols, out_cols)]
    if count_col:
        aggs = [F.count(F.lit(1)).alias(count_col), *aggs]
    return scored.where(F.col(day_col).isNotNull()).groupBy(*by, day_col).agg(*aggs)


def join_prices(
    daily: DataFrame,
    prices: DataFrame,
    left_on: str = "comment_date",
    right_on: str = "date",
    by: Sequence[str] = (),
) -> DataFrame:
    """Left equi-join of daily rows to price rows on the calendar date.

    Both key columns are kept. A day without a price gets nulls, a repeated
    price date repeats the day, and days without comments are absent.
    """
    cond = F.col(f"d.{left_on}") == F.col(f"p.{right_on}")
    for key in by:
        cond = cond & (F.col(f"d.{key}") == F.col(f"p.{key}"))
    price_cols = [F.col(f"p.{c}") for c in prices.columns if c not in by]
    return daily.alias("d").join(prices.alias("p"), cond, "left").select("d.*", *price_cols)
