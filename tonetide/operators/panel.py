"""Least squares with one free constant for each unit and each day of a panel.

Constants of units are taken out by their means. Those of days follow from a system of equations as long as the
calendar, solved by conjugate gradients: Spark applies the system to the panel's rows, however many
there are, and only one value for each day reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of the first residual at which the solution counts as exact.
TOLERANCE = 1e-13


def _less_unit_means(rows: DataFrame, units: Sequence[str], columns: Sequence[str]) -> DataFrame:
    means = rows.groupBy(*units).agg(*(F.avg(c).alias(f"mean_{c}") for c in columns))
    return rows.join(means, list(units)).withColumns({c: F.col(c) - F.col(f"mean_{c}") for c in columns}).drop(*(f"mean_{c}" for c in columns))


def two_way_residuals(rows: DataFrame, units: Sequence[str], days: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``rows`` with each of ``columns`` replaced by what constants for units and days leave of it.

    ``rows`` is read many times and should be a stored table without nulls. Columns that ``units`` and ``days`` share split
    the panel into parts with constants of their own.
    """
    spark = rows.sparkSession
    sums = [F.sum(c).alias(c) for c in columns]
    start = _less_unit_means(rows, units, columns).groupBy(*days).agg(F.count("*").alias("n"), *sums).toPandas()
    if start.empty:
        return rows
    calendar = start[list(days)]
    keys = {key: i for i, key in enumerate(calendar.itertuples(index=False, name=None))}
    schema = rows.select(*days, *(F.col(c).cast("double") for c in columns)).schema

    def by_day(values: np.ndarray) -> DataFrame:
        return F.broadcast(spark.createDataFrame([(*key, *values[i].tolist()) for key, i in keys.items()], schema))

    def apply(values: np.ndarray) -> np.ndarray:
        spread = rows.select(*dict.fromkeys([*units, *days])).join(by_day(values), list(days))
        found = np.zeros_like(values)
        for row in _less_unit_means(spread, units, columns).groupBy(*days).agg(*sums).collect():
            found[keys[tuple(row[d] for d in days)]] = [row[c] for c in columns]
        return found

    counts = start["n"].to_numpy(float)[:, None]
    left = start[list(columns)].to_numpy(float)
    solved, step = np.zeros_like(left), left / counts
    size = first = (left * left / counts).sum(axis=0)
    for _ in range(len(left)):
        active = size > TOLERANCE**2 * first
        if not active.any():
            break
        image = apply(step)
        curve = (step * image).sum(axis=0)
        length = np.where(active & (curve > 0), size / np.where(curve > 0, curve, 1), 0)
        solved, left = solved + length * step, left - length * image
        before, size = size, (left * left / counts).sum(axis=0)
        step = left / counts + np.where(active, size / np.where(before > 0, before, 1), 0) * step
    effects = by_day(solved).withColumnsRenamed({c: f"effect_{c}" for c in columns})
    less = rows.join(effects, list(days)).withColumns({c: F.col(c) - F.col(f"effect_{c}") for c in columns})
    return _less_unit_means(less.drop(*(f"effect_{c}" for c in columns)), units, columns)
