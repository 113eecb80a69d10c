"""Jobs without reference SQL, checked against brute-force pandas versions on small tables."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

from tonetide.plans import assets, fits, tone


def _returns_by_hand(bars: pd.DataFrame) -> dict:
    """Close and calendar-neighbour returns per (symbol, day), from bars with exact copies dropped."""
    bars = bars.drop_duplicates()
    close = {(r.symbol, r.date): r.close for r in bars.itertuples()}
    out = {}
    for (sym, day), c in close.items():
        prev = close.get((sym, day - dt.timedelta(days=1)))
        nxt = close.get((sym, day + dt.timedelta(days=1)))
        out[(sym, day)] = (c, None if prev is None else c / prev - 1, None if nxt is None else nxt / c - 1)
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def _t_two_sided_p(t: float, df: int) -> float:
    """Two-sided Student t p-value by numerical integration of the density (test helper)."""
    import numpy as np

    x = np.linspace(0.0, abs(t), 200_001)
    log_c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    pdf = np.exp(log_c - (df + 1) / 2 * np.log1p(x * x / df))
    return 1.0 - 2.0 * float(np.trapezoid(pdf, x))


def test_tone_price_fit_by_asset_matches_numpy(spark, sf001):
    import numpy as np

    from tonetide.plans.assets import asset_mentions_daily

    got = {r["symbol"]: r for r in assets.tone_price_fit_by_asset(spark, sf001).collect()}
    mentions = asset_mentions_daily(spark, sf001).toPandas()
    bars = spark.read.parquet(f"{sf001}/daily_bars.parquet").toPandas().drop_duplicates()
    pairs = mentions.merge(bars, left_on=["symbol", "comment_date"], right_on=["symbol", "date"])
    assert set(got) == set(pairs["symbol"])
    checked = 0
    for sym, g in pairs.groupby("symbol"):
        x, y = g["avg_negative_score"].to_numpy(), g["close"].to_numpy()
        r = got[sym]
        assert r["n"] == len(g)
        if len(g) <= 2 or np.ptp(x) == 0 or np.ptp(y) == 0:
            assert r["slope"] is None and r["r_squared"] is None
            continue
        b, a = np.polyfit(x, y, 1)
        resid = y - (a + b * x)
        r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
        assert math.isclose(r["slope"], b, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r["intercept"], a, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r["r_squared"], r2, rel_tol=1e-6, abs_tol=1e-9)
        se = math.sqrt(resid @ resid / (len(g) - 2) / ((x - x.mean()) @ (x - x.mean())))
        assert math.isclose(r["slope_p_value"], _t_two_sided_p(b / se, len(g) - 2), abs_tol=1e-6)
        checked += 1
    assert checked > 0


def test_multi_criterion_price_fit_matches_numpy(spark, sf001):
    import numpy as np

    got = {r["term"]: r for r in fits.multi_criterion_price_fit(spark, sf001).collect()}
    daily = tone.daily_tone_all_criteria(spark, sf001, tone.ASSET_KEYWORDS).toPandas()
    prices = tone.symbol_prices(spark.read.parquet(f"{sf001}/price_quotes.parquet"), tone.DEFAULT_SYMBOL).toPandas()
    start, end = map(dt.date.fromisoformat, tone.DEFAULT_WINDOW)
    rows = daily.merge(prices.dropna(), left_on="comment_date", right_on="date")
    rows = rows[(rows["comment_date"] >= start) & (rows["comment_date"] <= end)]
    terms = ["negative", "positive", "uncertainty", "litigious"]
    design = np.column_stack([np.ones(len(rows)), *(rows[f"avg_{t}_score"] for t in terms)]).astype(float)
    y = rows["price"].to_numpy(float)
    beta, _, rank, _ = np.linalg.lstsq(design, y, rcond=None)
    assert rank == 5 and len(rows) > 5
    resid = y - design @ beta
    errors = np.sqrt(np.diag(resid @ resid / (len(rows) - 5) * np.linalg.inv(design.T @ design)))
    assert set(got) == {"intercept", *terms}
    for term, estimate, error in zip(["intercept", *terms], beta, errors):
        assert math.isclose(got[term]["estimate"], estimate, rel_tol=1e-6)
        assert math.isclose(got[term]["std_error"], error, rel_tol=1e-6)
