"""Does the past of one series help to predict another beyond that one's own past?

For every group, a series is fitted on its own lags and then on the lags of both. Each fit needs only
the sums of products of its columns, which Spark aggregates; one small system is solved for each group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonetide.functions.stats import tail_functions


def with_lags(df: DataFrame, by: str, day: str, columns: Sequence[str], lags: int) -> DataFrame:
    """``by``, ``day`` and ``<column>_<k>``, the value ``k`` days before, where all are present for 0 to ``lags``.

    Each row is copied to the days that it is a lag of, so no task holds a whole series.
    """
    whole = df.dropna(subset=[by, day, *columns])
    copies = whole.select(by, F.explode(F.sequence(F.lit(0), F.lit(lags))).alias("k"), day, *columns).withColumn(day, F.date_add(day, F.col("k")))
    values = [F.max(F.when(F.col("k") == k, F.col(c))).alias(f"{c}_{k}") for c in columns for k in range(lags + 1)]
    return copies.groupBy(by, day).agg(F.count_distinct("k").alias("n_lags"), *values).where(F.col("n_lags") == lags + 1).drop("n_lags")


def granger_test(lagged: DataFrame, by: Sequence[str], y: str, x: str, lags: int) -> DataFrame:
    """``n``, ``f_value`` and ``p_value`` for each group: do the lags of ``x`` add to those of ``y``?

    ``lagged`` has columns as :func:`with_lags` names them. Both values are null with too few rows, lags that are
    constant or depend on each other, or a perfect fit.
    """
    columns = [f"{y}_0", *(f"{y}_{k}" for k in range(1, lags + 1)), *(f"{x}_{k}" for k in range(1, lags + 1))]
    size = len(columns)
    products = [F.covar_pop(columns[i], columns[j]).alias(f"c_{i}_{j}") for i in range(size) for j in range(i, size)]
    sums = lagged.groupBy(*by).agg(F.count("*").alias("n"), *products, *(F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)))
    _, _, f_upper_p = tail_functions()

    def solve(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import numpy as np

        def test(row: pd.Series) -> tuple[float | None, float | None]:
            n = int(row["n"])
            spread = np.array([[row[f"c_{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)], float)
            means, deviations = np.array([row[f"m_{i}"] for i in range(size)], float), np.sqrt(np.diag(spread))
            if n <= 2 * lags + 1 or (deviations <= 1e-10 * np.abs(means)).any():
                return None, None
            # Correlations, so that columns of any scale are judged alike.
            related = spread / np.outer(deviations, deviations)
            if np.linalg.eigvalsh(related[1:, 1:])[0] < 1e-10:
                return None, None
            short, full = (1 - related[0, 1:k] @ np.linalg.solve(related[1:k, 1:k], related[0, 1:k]) for k in (lags + 1, size))
            if full < 1e-12:
                return None, None
            freedom = n - 2 * lags - 1
            f_value = max(short - full, 0.0) / lags / (full / freedom)
            return f_value, f_upper_p(f_value, lags, freedom)

        for table in batches:
            found = pd.DataFrame([test(row) for _, row in table.iterrows()], columns=["f_value", "p_value"], dtype=float)
            yield pd.concat([table[[*by, "n"]].reset_index(drop=True), found], axis=1)

    schema = sums.select(*by, "n").schema.add("f_value", "double").add("p_value", "double")
    found = sums.mapInPandas(solve, schema)
    return found.select(*by, "n", *(F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("f_value", "p_value")))
