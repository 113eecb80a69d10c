"""Tail probabilities and quantiles of Student t and F for model rows.

These run as an Arrow-batched pandas UDF over one row per fitted model, which
is tiny next to the aggregates that produce it. The incomplete beta function
is evaluated by its continued fraction (modified Lentz method).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def tail_functions():
    """Two-sided t probability, t quantile and upper F probability, built in a closure so workers need no package import."""
    import math

    def betacf(a: float, b: float, x: float) -> float:
        tiny = 1e-300
        qab, qap, qam = a + b, a + 1.0, a - 1.0
        c = 1.0
        d = 1.0 - qab * x / qap
        d = 1.0 / (d if abs(d) > tiny else tiny)
        h = d
        for m in range(1, 500):
            m2 = 2 * m
            aa = m * (b - m) * x / ((qam + m2) * (a + m2))
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + aa / c
            c = c if abs(c) > tiny else tiny
            h *= d * c
            aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + aa / c
            c = c if abs(c) > tiny else tiny
            delta = d * c
            h *= delta
            if abs(delta - 1.0) < 1e-16:
                break
        return h

    def betainc(a: float, b: float, x: float) -> float:
        if x <= 0.0:
            return 0.0
        if x >= 1.0:
            return 1.0
        log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
        front = math.exp(log_front)
        if x < (a + 1.0) / (a + b + 2.0):
            return front * betacf(a, b, x) / a
        return 1.0 - front * betacf(b, a, 1.0 - x) / b

    def two_sided_p(t: float, df: float) -> float:
        if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
            return float("nan")
        if math.isinf(t):
            return 0.0
        return betainc(df / 2.0, 0.5, df / (df + t * t))

    def t_quantile(q: float, df: float) -> float:
        """Upper quantile: t with P(T <= t) = q, for 0.5 < q < 1."""
        if df is None or math.isnan(df) or df <= 0:
            return float("nan")
        target = 2.0 * (1.0 - q)
        lo, hi = 0.0, 1.0
        while two_sided_p(hi, df) > target:
            hi *= 2.0
            if hi > 1e12:
                return float("inf")
        for _ in range(200):
            mid = 0.5 * (lo + hi)
            if two_sided_p(mid, df) > target:
                lo = mid
            else:
                hi = mid
            if hi - lo <= 1e-15 * max(1.0, hi):
                break
        return 0.5 * (lo + hi)

    def f_upper_p(f: float, df1: float, df2: float) -> float:
        return betainc(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * f))

    return two_sided_p, t_quantile, f_upper_p


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of a t statistic with ``df`` degrees of freedom (null if undefined)."""
    two_sided_p, _, _ = tail_functions()

    @F.pandas_udf(DoubleType())
    def p_udf(ts: pd.Series, dfs: pd.Series) -> pd.Series:
        out = [two_sided_p(float(a), float(b)) if pd.notna(a) and pd.notna(b) else float("nan") for a, b in zip(ts, dfs)]
        return pd.Series(out, dtype="float64")

    value = p_udf(t.cast("double"), df.cast("double"))
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), F.nanvl(value, F.lit(None).cast("double")))


def t_critical(df: Column, q: float = 0.975) -> Column:
    """The ``q`` quantile of Student t with ``df`` degrees of freedom (null if undefined)."""
    _, t_quantile, _ = tail_functions()

    @F.pandas_udf(DoubleType())
    def q_udf(dfs: pd.Series) -> pd.Series:
        return pd.Series([t_quantile(q, float(b)) if pd.notna(b) else float("nan") for b in dfs], dtype="float64")

    value = q_udf(df.cast("double"))
    return F.when(df.isNotNull() & (df > 0), F.nanvl(value, F.lit(None).cast("double")))
