"""Least squares of a price on tone, as distributed aggregates.

One regressor has a closed form, so a fit is one pass of mergeable
``regr_*`` aggregates (one row per model and ``by`` key); nothing is solved on
the driver. Coefficient tables, fit statistics, residual diagnostics and
predictions are expressions over that model row, broadcast back where rows
need it (one row per model, so its size is bounded by the number of keys).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tonetide.functions.stats import t_critical, t_two_sided_p
from tonetide.operators.frames import date_window


def complete_pairs(df: DataFrame, y: str, x: str) -> DataFrame:
    return df.where(F.col(y).isNotNull() & F.col(x).isNotNull())


def ols_fit(df: DataFrame, y: str, x: str, by: Sequence[str] = ()) -> DataFrame:
    """One model row per ``by`` key: n, intercept, slope, means and centred sums.

    Only complete (x, y) pairs are used. With n < 2 or a constant x the
    coefficients are null; with no rows the means are null and sums 0.
    """
    pairs = complete_pairs(df, y, x)
    yc, xc = F.col(y), F.col(x)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept(yc, xc).alias("intercept"),
        F.regr_slope(yc, xc).alias("slope"),
        F.avg(xc).alias("mean_x"),
        F.avg(yc).alias("mean_y"),
        F.coalesce(F.regr_sxx(yc, xc), F.lit(0.0)).alias("sxx"),
        F.coalesce(F.regr_syy(yc, xc), F.lit(0.0)).alias("syy"),
        F.coalesce(F.regr_sxy(yc, xc), F.lit(0.0)).alias("sxy"),
        F.sum(xc).alias("sum_x"),
        F.sum(xc * xc).alias("sum_x2"),
    ]
    fit = pairs.groupBy(*by).agg(*aggs) if by else pairs.agg(*aggs)
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    return fit.withColumn("intercept", F.when(ok, F.col("intercept"))).withColumn(
        "slope", F.when(ok, F.col("slope"))
    )


def _sse() -> Column:
    return F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))


def with_inference(model: DataFrame) -> DataFrame:
    """Add df_resid, sse, s2, standard errors, t values and slope p-value to model rows."""
    df_resid = F.col("n") - 2
    defined = (F.col("n") > 2) & (F.col("sxx") > 0) & F.col("slope").isNotNull()
    m = model.withColumn("df_resid", df_resid.cast("bigint"))
    m = m.withColumn("sse", F.when(F.col("slope").isNotNull(), _sse()))
    m = m.withColumn("s2", F.when(defined, F.col("sse") / F.col("df_resid")))
    m = m.withColumn("se_slope", F.sqrt(F.col("s2") / F.col("sxx")))
    m = m.withColumn(
        "se_intercept",
        F.sqrt(F.col("s2") * (F.lit(1.0) / F.col("n") + F.col("mean_x") * F.col("mean_x") / F.col("sxx"))),
    )
    m = m.withColumn("t_slope", F.when(F.col("se_slope") > 0, F.col("slope") / F.col("se_slope")))
    m = m.withColumn("t_intercept", F.when(F.col("se_intercept") > 0, F.col("intercept") / F.col("se_intercept")))
    return m


def ols_coefficients(df: DataFrame, y: str, x: str, by: Sequence[str] = (), level: float = 0.95) -> DataFrame:
    """Per term ('intercept', 'x'): estimate, std_error, t_value, p_value, ci_low, ci_high.

    A perfect fit has standard errors of 0 and intervals of no width, but no t and p values.
    """
    m = with_inference(ols_fit(df, y, x, by))
    m = m.withColumn("__tcrit", t_critical(F.col("df_resid"), 1.0 - (1.0 - level) / 2.0))
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("estimate"),
                 F.col("se_intercept").alias("std_error"), F.col("t_intercept").alias("t_value")),
        F.struct(F.lit("x").alias("term"), F.col("slope").alias("estimate"),
                 F.col("se_slope").alias("std_error"), F.col("t_slope").alias("t_value")),
    )
    rows = m.select(*by, "df_resid", "__tcrit", F.inline(terms))
    rows = rows.withColumn("p_value", t_two_sided_p(F.col("t_value"), F.col("df_resid")))
    half = F.col("__tcrit") * F.col("std_error")
    return rows.select(
        *by,
        "term",
        "estimate",
        "std_error",
        "t_value",
        F.when(F.col("t_value").isNotNull(), F.col("p_value")).alias("p_value"),
        (F.col("estimate") - half).alias("ci_low"),
        (F.col("estimate") + half).alias("ci_high"),
    )


def ols_fit_stats(df: DataFrame, y: str, x: str, by: Sequence[str] = ()) -> DataFrame:
    """n, degrees of freedom, R squared (plain and adjusted), F and its p, likelihood, AIC, BIC."""
    m = with_inference(ols_fit(df, y, x, by))
    n = F.col("n")
    ok = (n > 2) & (F.col("sxx") > 0) & (F.col("syy") > 0) & (F.col("sse") > 0)
    r2 = F.lit(1.0) - F.col("sse") / F.col("syy")
    ll = -n / 2.0 * (F.lit(math.log(2 * math.pi)) + F.log(F.col("sse") / n) + F.lit(1.0))
    m = m.withColumn("r_squared", F.when(ok, r2))
    m = m.withColumn("log_likelihood", F.when(ok, ll))
    m = m.withColumn("f_value", F.when(ok, F.col("t_slope") * F.col("t_slope")))
    m = m.withColumn("f_p_value", F.when(ok, t_two_sided_p(F.col("t_slope"), F.col("df_resid"))))
    return m.select(
        *by,
        "n",
        F.lit(1).cast("int").alias("df_model"),
        "df_resid",
        "r_squared",
        F.when(ok, F.lit(1.0) - (F.lit(1.0) - F.col("r_squared")) * (n - 1) / F.col("df_resid")).alias("adj_r_squared"),
        "f_value",
        "f_p_value",
        "log_likelihood",
        (F.lit(4.0) - 2 * F.col("log_likelihood")).alias("aic"),
        (F.lit(2.0) * F.log(n.cast("double")) - 2 * F.col("log_likelihood")).alias("bic"),
    )


def ols_predict(df: DataFrame, model: DataFrame, x: str, by: Sequence[str] = (), out_col: str = "predicted") -> DataFrame:
    """Rows of ``df`` with ``intercept + slope * x``.

    With ``by`` keys the model rows (one per series) are equi-joined on the
    keys and Spark decides at run time whether they are small enough to
    broadcast. A single model is one row; its two numbers become literals.
    """
    if by:
        coef = model.select(*by, F.col("intercept").alias("__a"), F.col("slope").alias("__b"))
        joined = df.join(coef, list(by), "left")
        return joined.withColumn(out_col, F.col("__a") + F.col("__b") * F.col(x)).drop("__a", "__b")
    row = model.select("intercept", "slope").first()
    a = row["intercept"] if row is not None else None
    b = row["slope"] if row is not None else None
    if a is None or b is None:
        return df.withColumn(out_col, F.lit(None).cast("double"))
    return df.withColumn(out_col, F.lit(float(a)) + F.lit(float(b)) * F.col(x))


def fitted_in_window(
    daily: DataFrame,
    y: str,
    x: str,
    day_col: str,
    start: str | None = None,
    end: str | None = None,
    by: Sequence[str] = (),
    out_col: str = "predicted",
) -> DataFrame:
    """In-sample fitted ``y`` for each row in the date window [start, end].

    The fit uses the window's complete (x, y) pairs; every row of the window,
    a missing ``y`` included, gets its fitted value.
    """
    rows = daily if start is None or end is None else date_window(daily, day_col, start, end)
    return ols_predict(rows, ols_fit(rows, y, x, by), x, by, out_col)


def residuals(df: DataFrame, y: str, x: str, by: Sequence[str] = ()) -> DataFrame:
    """Complete pairs with ``resid = y - (intercept + slope * x)``."""
    pairs = complete_pairs(df, y, x)
    model = ols_fit(df, y, x, by)
    pred = ols_predict(pairs, model, x, by, "__fitted")
    return pred.withColumn("resid", F.col(y) - F.col("__fitted")).drop("__fitted")


def ols_diagnostics(df: DataFrame, y: str, x: str, order_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Durbin-Watson, residual skew and kurtosis, Jarque-Bera, omnibus and condition number.

    Successive differences follow ``order_col``, then ``y``, within each ``by`` series.
    The series are daily model inputs, one row per day and key, so a series
    is bounded by the calendar.
    """
    res = residuals(df, y, x, by)
    w = (Window.partitionBy(*by) if by else Window).orderBy(order_col, y)
    res = res.withColumn("__d", F.col("resid") - F.lag("resid").over(w))
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("__d") * F.col("__d")).alias("__sdd"),
        F.sum(F.col("resid") * F.col("resid")).alias("__sse"),
        F.skewness("resid").alias("skew"),
        (F.kurtosis("resid") + 3.0).alias("kurtosis"),
        F.sum(F.col(x)).alias("__sx"),
        F.sum(F.col(x) * F.col(x)).alias("__sxx"),
    ]
    d = res.groupBy(*by).agg(*aggs) if by else res.agg(*aggs)
    # Each intermediate is its own named column, so the optimizer keeps the
    # steps apart instead of inlining every formula into every later use
    # (which would grow one generated method past the JVM's size limit).
    steps = [
        ("__nd", F.col("n").cast("double")),
        ("__ok", (F.col("n") > 2) & (F.col("__sse") > 0)),
        # The omnibus needs n >= 8; below that its count is null, so every
        # later step is null rather than a division by zero.
        ("__n8", F.when(F.col("n") >= 8, F.col("__nd"))),
        ("__jb", F.col("__nd") / 6.0 * (F.col("skew") ** 2 + (F.col("kurtosis") - 3.0) ** 2 / 4.0)),
        # D'Agostino-Pearson omnibus: skewness z-score ...
        ("__y", F.col("skew") * F.sqrt((F.col("__n8") + 1) * (F.col("__n8") + 3) / (6.0 * (F.col("__n8") - 2)))),
        (
            "__beta2",
            3.0 * (F.col("__n8") ** 2 + 27 * F.col("__n8") - 70) * (F.col("__n8") + 1) * (F.col("__n8") + 3)
            / ((F.col("__n8") - 2) * (F.col("__n8") + 5) * (F.col("__n8") + 7) * (F.col("__n8") + 9)),
        ),
        ("__w2", F.sqrt(2.0 * (F.col("__beta2") - 1)) - 1),
        ("__ya", F.col("__y") / F.sqrt(F.lit(2.0) / (F.col("__w2") - 1))),
        ("__z1", F.asinh(F.col("__ya")) / F.sqrt(F.log(F.sqrt(F.col("__w2"))))),
        # ... and kurtosis z-score.
        (
            "__xk",
            (F.col("kurtosis") - 3.0 * (F.col("__n8") - 1) / (F.col("__n8") + 1))
            / F.sqrt(
                24.0 * F.col("__n8") * (F.col("__n8") - 2) * (F.col("__n8") - 3)
                / ((F.col("__n8") + 1) ** 2 * (F.col("__n8") + 3) * (F.col("__n8") + 5))
            ),
        ),
        (
            "__rb1",
            6.0 * (F.col("__n8") ** 2 - 5 * F.col("__n8") + 2) / ((F.col("__n8") + 7) * (F.col("__n8") + 9))
            * F.sqrt(6.0 * (F.col("__n8") + 3) * (F.col("__n8") + 5) / (F.col("__n8") * (F.col("__n8") - 2) * (F.col("__n8") - 3))),
        ),
        ("__a", 6.0 + 8.0 / F.col("__rb1") * (2.0 / F.col("__rb1") + F.sqrt(1 + 4.0 / F.col("__rb1") ** 2))),
        ("__term", F.try_divide(1 - 2.0 / F.col("__a"), 1 + F.col("__xk") * F.sqrt(2.0 / (F.col("__a") - 4)))),
        (
            "__z2",
            (1 - 2.0 / (9 * F.col("__a")) - F.signum(F.col("__term")) * F.pow(F.abs(F.col("__term")), 1.0 / 3.0))
            / F.sqrt(2.0 / (9 * F.col("__a"))),
        ),
        ("__omni", F.col("__z1") ** 2 + F.col("__z2") ** 2),
        # Eigenvalues of the 2 x 2 cross-product matrix [[n, sum x], [sum x, sum x^2]].
        ("__tr", F.col("__nd") + F.col("__sxx")),
        ("__disc", F.sqrt(F.greatest(F.col("__tr") ** 2 - 4 * (F.col("__nd") * F.col("__sxx") - F.col("__sx") ** 2), F.lit(0.0)))),
        ("__lmax", (F.col("__tr") + F.col("__disc")) / 2.0),
        ("__lmin", (F.col("__tr") - F.col("__disc")) / 2.0),
    ]
    for name, expr in steps:
        d = d.withColumn(name, expr)
    ok = F.col("__ok")
    big = ok & (F.col("n") >= 8)
    return d.select(
        *by,
        F.when(ok, F.col("__sdd") / F.col("__sse")).alias("durbin_watson"),
        F.when(ok, F.col("skew")).alias("skew"),
        F.when(ok, F.col("kurtosis")).alias("kurtosis"),
        F.when(ok, F.col("__jb")).alias("jarque_bera"),
        F.when(ok, F.exp(-F.col("__jb") / 2.0)).alias("jarque_bera_p"),
        F.when(big, F.col("__omni")).alias("omnibus"),
        F.when(big, F.exp(-F.col("__omni") / 2.0)).alias("omnibus_p"),
        F.when((F.col("n") > 0) & (F.col("__lmin") > 0), F.sqrt(F.col("__lmax") / F.col("__lmin"))).alias("condition_number"),
    )


def multi_ols(df: DataFrame, y: str, xs: Sequence[str], terms: Sequence[str] | None = None) -> DataFrame:
    """Multiple regression with intercept: one row per term with estimate and std_error.

    Means, then centred cross-products, are distributed aggregates over the
    rows; the small (k x k) system is solved in one Arrow batch per model.
    A design that is not of full rank gives null estimates and errors.
    """
    names = list(terms) if terms is not None else ["intercept", *xs]
    cols = [y, *xs]
    rows = df.where(F.col(y).isNotNull()).select(*[F.col(c).cast("double").alias(c) for c in cols])
    rows = rows.where(F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 0)
    prods = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            # Centred cross-product = n * population covariance; Spark's
            # covariance aggregate is a stable, mergeable one-pass update.
            prods.append((F.covar_pop(a, b) * F.count(F.lit(1))).alias(f"__p_{a}__{b}"))
    sums = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{c}") for c in cols], *prods)
    k = len(xs)
    pair_names = [f"__p_{a}__{b}" for i, a in enumerate(cols) for b in cols[i:]]
    schema = "term string, estimate double, std_error double"

    def solve(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            for _, r in pdf.iterrows():
                n = int(r["n"]) if pd.notna(r["n"]) else 0
                idx = {}
                pos = 0
                for i, a in enumerate(cols):
                    for b in cols[i:]:
                        idx[(a, b)] = idx[(b, a)] = pair_names[pos]
                        pos += 1
                est = [None] * (k + 1)
                se = [None] * (k + 1)
                if n > 0:
                    sxx = np.array([[r[idx[(a, b)]] for b in xs] for a in xs], dtype=float)
                    sxy = np.array([r[idx[(a, y)]] for a in xs], dtype=float)
                    syy = float(r[idx[(y, y)]])
                    full = n > k and np.all(np.isfinite(sxx)) and np.linalg.matrix_rank(sxx) == k
                    if full:
                        inv = np.linalg.inv(sxx)
                        beta = inv @ sxy
                        mx = np.array([r[f"m_{c}"] for c in xs], dtype=float)
                        b0 = float(r[f"m_{y}"]) - float(mx @ beta)
                        sse = max(syy - float(beta @ sxy), 0.0)
                        dof = n - (k + 1)
                        est = [b0, *[float(v) for v in beta]]
                        if dof > 0:
                            s2 = sse / dof
                            var_b = s2 * np.diag(inv)
                            var_0 = s2 * (1.0 / n + float(mx @ inv @ mx))
                            se = [float(np.sqrt(var_0)), *[float(np.sqrt(v)) for v in var_b]]
                yield pd.DataFrame({"term": names, "estimate": est, "std_error": se}).astype(
                    {"estimate": "float64", "std_error": "float64"}
                )

    return sums.mapInPandas(solve, schema)
