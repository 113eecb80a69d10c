"""Daily tone beside prices, and least squares with its statistics."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import KEYWORDS, comments, lexicon, quotes
from tonetide.operators.regression import (
    multi_ols,
    ols_coefficients,
    ols_diagnostics,
    ols_fit,
    ols_fit_stats,
    ols_predict,
)
from tonetide.plans.tone import daily_tone_frame

D = dt.date


def _daily(spark, extra_quotes=()):
    out = daily_tone_frame(comments(spark), lexicon(spark), quotes(spark, extra_quotes), KEYWORDS, "Negative", "X")
    return sorted(
        (r["comment_date"], round(r["avg_negative_score"], 6), r["date"], r["price"]) for r in out.collect()
    )


def test_daily_tone_by_hand(spark):
    assert _daily(spark) == [
        (D(2022, 5, 8), 0.277778, D(2022, 5, 8), 64.0),
        (D(2022, 5, 9), 0.0, D(2022, 5, 9), 30.0),
        (D(2022, 5, 10), 0.2, None, None),
    ]


def test_repeated_price_day_repeats_rows(spark):
    rows = _daily(spark, [("X", "2022-05-08", "65.0")])
    assert len(rows) == 4
    assert sorted(r[3] for r in rows if r[0] == D(2022, 5, 8)) == [64.0, 65.0]


def test_daily_tone_rejects_bad_criterion(spark):
    with pytest.raises(ValueError):
        daily_tone_frame(comments(spark), lexicon(spark), quotes(spark), KEYWORDS, "negative", "X")


def test_wall_clock_day_ignores_session_zone(spark):
    from tonetide.functions.dates import to_day

    df = spark.createDataFrame([("2022-05-09T23:30:00-05:00",)], "t string")
    assert df.select(to_day("t")).first()[0] == D(2022, 5, 9)


X = [0.0, 0.1, 0.2, 0.3, 0.4]
Y = [10.0, 9.0, 6.0, 5.0, 1.0]


def _frame(spark, xs=X, ys=Y, key=None):
    rows = [(key, D(2024, 1, 1) + dt.timedelta(days=i), x, y) for i, (x, y) in enumerate(zip(xs, ys))]
    return spark.createDataFrame(rows, "k string, d date, x double, y double")


def test_coefficients_by_hand(spark):
    got = {r["term"]: r for r in ols_coefficients(_frame(spark), "y", "x").collect()}
    assert got["intercept"]["estimate"] == pytest.approx(10.6)
    assert got["intercept"]["std_error"] == pytest.approx(0.692820, abs=1e-6)
    assert got["intercept"]["t_value"] == pytest.approx(15.299782, abs=1e-6)
    assert got["intercept"]["p_value"] == pytest.approx(0.000606, abs=1e-6)
    assert got["x"]["estimate"] == pytest.approx(-22.0)
    assert got["x"]["std_error"] == pytest.approx(2.828427, abs=1e-6)
    assert got["x"]["t_value"] == pytest.approx(-7.778175, abs=1e-6)
    assert got["x"]["p_value"] == pytest.approx(0.004422, abs=1e-6)
    # 97.5% quantile of Student t with 3 degrees of freedom.
    tcrit = 3.182446305284263
    assert got["x"]["ci_low"] == pytest.approx(-22.0 - tcrit * 2.828427, abs=1e-5)
    assert got["x"]["ci_high"] == pytest.approx(-22.0 + tcrit * 2.828427, abs=1e-5)


def test_fit_stats_by_hand(spark):
    r = ols_fit_stats(_frame(spark), "y", "x").first()
    assert (r["n"], r["df_model"], r["df_resid"]) == (5, 1, 3)
    assert r["r_squared"] == pytest.approx(0.952756, abs=1e-6)
    assert r["adj_r_squared"] == pytest.approx(0.937008, abs=1e-6)
    assert r["f_value"] == pytest.approx(60.5)
    assert r["f_p_value"] == pytest.approx(0.004422, abs=1e-6)
    assert r["log_likelihood"] == pytest.approx(-5.259770, abs=1e-6)
    assert r["aic"] == pytest.approx(14.519539, abs=1e-6)
    assert r["bic"] == pytest.approx(13.738415, abs=1e-6)


def test_diagnostics_by_hand(spark):
    r = ols_diagnostics(_frame(spark), "y", "x", "d").first()
    assert r["durbin_watson"] == pytest.approx(2.816667, abs=1e-6)
    assert r["skew"] == pytest.approx(0.288675, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(1.45, abs=1e-6)
    assert r["jarque_bera"] == pytest.approx(0.569965, abs=1e-6)
    assert r["jarque_bera_p"] == pytest.approx(math.exp(-0.569965 / 2), abs=1e-6)
    assert r["condition_number"] == pytest.approx(7.359452, abs=1e-6)
    assert r["omnibus"] is None and r["omnibus_p"] is None


def _omnibus(e):
    """D'Agostino-Pearson K^2 from population moments, written out in NumPy."""
    n = len(e)
    c = e - e.mean()
    m2, m3, m4 = (c**2).mean(), (c**3).mean(), (c**4).mean()
    s, k = m3 / m2**1.5, m4 / m2**2
    y = s * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    b2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = math.sqrt(2 * (b2 - 1)) - 1
    z1 = math.asinh(y / math.sqrt(2 / (w2 - 1))) / math.sqrt(math.log(math.sqrt(w2)))
    ek = 3.0 * (n - 1) / (n + 1)
    vk = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    xk = (k - ek) / math.sqrt(vk)
    rb = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / rb * (2 / rb + math.sqrt(1 + 4 / rb**2))
    t = (1 - 2 / a) / (1 + xk * math.sqrt(2 / (a - 4)))
    z2 = (1 - 2 / (9 * a) - math.copysign(abs(t) ** (1 / 3), t)) / math.sqrt(2 / (9 * a))
    return s, k, z1 * z1 + z2 * z2


def test_diagnostics_match_numpy(spark):
    rng = np.random.default_rng(7)
    xs = rng.normal(size=40)
    ys = 3.0 - 2.0 * xs + rng.standard_t(5, size=40)
    r = ols_diagnostics(_frame(spark, xs.tolist(), ys.tolist()), "y", "x", "d").first()
    b, a = np.polyfit(xs, ys, 1)
    e = ys - (a + b * xs)
    s, k, omni = _omnibus(e)
    assert r["skew"] == pytest.approx(s, rel=1e-9)
    assert r["kurtosis"] == pytest.approx(k, rel=1e-9)
    assert r["omnibus"] == pytest.approx(omni, rel=1e-7)
    assert r["omnibus_p"] == pytest.approx(math.exp(-omni / 2), rel=1e-7)
    assert r["durbin_watson"] == pytest.approx(float(np.sum(np.diff(e) ** 2) / np.sum(e**2)), rel=1e-9)
    eig = np.linalg.eigvalsh(np.array([[40, xs.sum()], [xs.sum(), (xs**2).sum()]]))
    assert r["condition_number"] == pytest.approx(math.sqrt(eig.max() / eig.min()), rel=1e-9)


def test_predictions_and_null_price(spark):
    df = _frame(spark).unionByName(
        spark.createDataFrame([(None, D(2024, 1, 9), 0.5, None)], "k string, d date, x double, y double")
    )
    model = ols_fit(df, "y", "x")
    pred = ols_predict(df, model, "x", out_col="p").orderBy("d").collect()
    assert [round(r["p"], 6) for r in pred] == [10.6, 8.4, 6.2, 4.0, 1.8, -0.4]
    assert model.first()["n"] == 5


def test_degenerate_fits_are_null(spark):
    const_x = ols_coefficients(_frame(spark, [1.0] * 5, Y), "y", "x").collect()
    assert all(r["estimate"] is None and r["p_value"] is None for r in const_x)
    two = ols_fit_stats(_frame(spark, X[:2], Y[:2]), "y", "x").first()
    assert two["n"] == 2 and two["r_squared"] is None and two["f_value"] is None
    none = ols_fit(_frame(spark).where(F.lit(False)), "y", "x").first()
    assert none["n"] == 0 and none["slope"] is None
    perfect = ols_fit_stats(_frame(spark, X, [2.0 * x for x in X]), "y", "x").first()
    assert perfect["r_squared"] is None and perfect["log_likelihood"] is None


def test_fits_by_key_match_single_fits(spark):
    a = _frame(spark, key="a")
    b = _frame(spark, X, [y * 2 + 1 for y in Y], key="b")
    both = ols_coefficients(a.unionByName(b), "y", "x", by=["k"])
    got = {(r["k"], r["term"]): r["estimate"] for r in both.collect()}
    assert got[("a", "x")] == pytest.approx(-22.0)
    assert got[("b", "x")] == pytest.approx(-44.0)
    assert got[("b", "intercept")] == pytest.approx(22.2)
    diag = ols_diagnostics(a.unionByName(b), "y", "x", "d", by=["k"]).collect()
    assert len(diag) == 2 and all(r["durbin_watson"] == pytest.approx(2.816667, abs=1e-6) for r in diag)


def test_multiple_regression_matches_numpy(spark):
    rng = np.random.default_rng(3)
    n = 60
    xs = rng.normal(size=(n, 3))
    y = 1.5 + xs @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.3, size=n)
    rows = [(float(y[i]), *map(float, xs[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "y double, a double, b double, c double")
    got = {r["term"]: r for r in multi_ols(df, "y", ["a", "b", "c"]).collect()}
    design = np.column_stack([np.ones(n), xs])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ beta
    cov = resid @ resid / (n - 4) * np.linalg.inv(design.T @ design)
    for i, term in enumerate(["intercept", "a", "b", "c"]):
        assert got[term]["estimate"] == pytest.approx(beta[i], rel=1e-8)
        assert got[term]["std_error"] == pytest.approx(math.sqrt(cov[i, i]), rel=1e-8)


def test_multiple_regression_rank_deficient_is_null(spark):
    rows = [(float(i), float(i), 2.0 * i) for i in range(10)]
    df = spark.createDataFrame(rows, "y double, a double, b double")
    got = multi_ols(df, "y", ["a", "b"]).collect()
    assert len(got) == 3 and all(r["estimate"] is None and r["std_error"] is None for r in got)


@pytest.mark.parametrize("n", [0, 1, 2, 3])
def test_small_fits_give_nulls_not_errors(spark, n):
    df = _frame(spark, X[:n], Y[:n]) if n else _frame(spark).where(F.lit(False))
    diag = ols_diagnostics(df, "y", "x", "d").collect()
    assert len(diag) == 1 and diag[0]["omnibus"] is None
    stats = ols_fit_stats(df, "y", "x").first()
    coef = ols_coefficients(df, "y", "x").collect()
    assert stats["n"] == n and len(coef) == 2
    if n <= 2:
        assert diag[0]["durbin_watson"] is None and stats["r_squared"] is None
        assert all(r["p_value"] is None and r["ci_low"] is None for r in coef)
    else:
        assert diag[0]["durbin_watson"] == pytest.approx(3.0)
        assert all(r["p_value"] is not None for r in coef)
