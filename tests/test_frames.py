"""Date windows, renames, defaults for missing values and date order."""

from __future__ import annotations

import datetime as dt

from tonetide.operators.frames import date_window, fill_missing, project_rename, sort_by_date
from tonetide.operators.regression import fitted_in_window

D = dt.date


def _days(spark):
    rows = [(D(2022, 1, 1) + dt.timedelta(days=i), float(i), 10.0 - i if i != 3 else None) for i in range(0, 200, 1)]
    return spark.createDataFrame(rows, "d date, x double, y double")


def test_date_window_is_inclusive(spark):
    got = date_window(_days(spark), "d", "2022-01-01", "2022-05-15").agg({"d": "min"}).first()[0]
    assert got == D(2022, 1, 1)
    kept = date_window(_days(spark), "d", "2022-01-01", "2022-05-15")
    assert kept.count() == 135
    assert sorted(r[0] for r in kept.select("d").collect())[-1] == D(2022, 5, 15)


def test_date_window_on_timestamps_uses_wall_clock_day(spark):
    rows = [(dt.datetime(2022, 5, 15, 23, 59, 59),), (dt.datetime(2022, 5, 16, 0, 0, 0),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    assert date_window(df, "t", "2022-05-01", "2022-05-15").count() == 1


def test_project_rename(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], ["Comment Date", "b", "c"])
    out = project_rename(df, {"c": "price", "Comment Date": "comment_date"})
    assert out.columns == ["price", "comment_date"] and tuple(out.first()) == (2.0, 1)


def test_fill_missing(spark):
    df = spark.createDataFrame([(None, None, None), ("x", ["a"], 1)], "t string, l array<string>, n int")
    assert [tuple(r) for r in fill_missing(df).collect()] == [("", [], None), ("x", ["a"], 1)]
    assert fill_missing(df, {"n": 0}).first()["n"] == 0


def test_sort_by_date(spark):
    rows = [("B", D(2024, 1, 3)), ("A", D(2024, 1, 2)), ("B", D(2024, 1, 1)), ("A", D(2024, 1, 1))]
    df = spark.createDataFrame(rows, "symbol string, date date")
    assert [r["date"].day for r in sort_by_date(df).collect()] == [1, 1, 2, 3]
    by = [(r["symbol"], r["date"].day) for r in sort_by_date(df, by=["symbol"]).collect()]
    assert by == [("A", 1), ("A", 2), ("B", 1), ("B", 3)]


def test_fitted_in_window_predicts_every_row(spark):
    out = fitted_in_window(_days(spark), "y", "x", "d", "2022-01-01", "2022-01-10", out_col="p")
    rows = sorted((r["x"], r["p"]) for r in out.collect())
    assert len(rows) == 10
    # y = 10 - x exactly on the complete pairs; the row with a missing y is predicted too.
    assert all(abs(p - (10.0 - x)) < 1e-9 for x, p in rows)


def test_spread_widens_only_narrow_scans(spark):
    from tonetide.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(100).repartition(cores * 2)
    assert spread(wide) is wide
    assert sorted(r[0] for r in spread(narrow).collect()) == list(range(100))
