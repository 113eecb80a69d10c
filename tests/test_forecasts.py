"""Panel fits, models learned from text, and withdrawn content, on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonetide.operators.panel import two_way_residuals
from tonetide.plans import forecasts
from tonetide.plans.assets import tone_vs_next_day_return
from tonetide.plans.snapshots import without_withdrawn
from tonetide.sources.tables import fresh_path

DAY = dt.date(2024, 1, 1)


def dummies(keys):
    return (np.array(keys)[:, None] == np.unique(keys)).astype(float)


def test_residuals_of_an_unbalanced_panel_match_least_squares(spark):
    draw = np.random.default_rng(3)
    cells = [(part, unit, day) for part in "pq" for unit in range(6) for day in range(15) if draw.random() < 0.4]
    rows = [(*cell, float(x), float(100 * y)) for cell, (x, y) in zip(cells, draw.random((len(cells), 2)))]
    df = spark.createDataFrame(rows, "part string, unit int, day int, x double, y double").cache()
    found = {tuple(r[c] for c in ("part", "unit", "day")): (r["x"], r["y"]) for r in two_way_residuals(df, ["part", "unit"], ["part", "day"], ["x", "y"]).collect()}
    assert len(found) == len(rows)
    for part in "pq":
        own = [r for r in rows if r[0] == part]
        constants = np.hstack([dummies([r[1] for r in own]), dummies([r[2] for r in own])])
        values = np.array([r[3:] for r in own])
        left = values - constants @ np.linalg.lstsq(constants, values, rcond=None)[0]
        assert np.allclose([found[r[:3]] for r in own], left, atol=1e-8)
    assert two_way_residuals(df.limit(0), ["part", "unit"], ["part", "day"], ["x", "y"]).count() == 0


def test_panel_slope_and_errors_match_numpy(spark, sf0001):
    found = {r["outcome"]: r for r in forecasts.tone_return_panel(spark, sf0001).collect()}
    rows = tone_vs_next_day_return(spark, sf0001).toPandas()
    for outcome, column in (("same_day", "ret_same"), ("next_day", "ret_next")):
        own = rows.dropna(subset=[column])
        constants = np.hstack([dummies(own["symbol"].tolist()), dummies(own["comment_date"].tolist())])
        values = own[["avg_negative_score", column]].to_numpy(float)
        u, y = (values - constants @ np.linalg.lstsq(constants, values, rcond=None)[0]).T
        slope = u @ y / (u @ u)
        result = found[outcome]
        assert (result["n"], result["n_assets"], result["n_days"]) == (len(own), own["symbol"].nunique(), own["comment_date"].nunique())
        assert result["slope"] == pytest.approx(slope, rel=1e-6)
        for name, key in (("se_by_asset", "symbol"), ("se_by_day", "comment_date")):
            sums = own.assign(ue=u * (y - slope * u)).groupby(key)["ue"].sum()
            assert result[name] == pytest.approx(np.sqrt((sums**2).sum()) / (u @ u), rel=1e-6)


def market(spark, comments, days: int, returns):
    """A folder with made-up comments, a word list, and bars of one asset whose price follows ``returns``."""
    folder = fresh_path(spark, "market")
    closes = np.cumprod([1.0, *(1 + r for r in returns)])
    bars = [("AAA", DAY + dt.timedelta(i), float(c)) for i, c in enumerate(closes[:days])]
    tables = {
        "forum_comments": spark.createDataFrame(comments, "comment_id long, scraped_at timestamp_ntz, comment_time timestamp_ntz, comment_text string, author string"),
        "finance_lexicon": spark.createDataFrame([("BAD", 2009)], "word string, negative int"),
        "daily_bars": spark.createDataFrame(bars, "symbol string, date date, close double"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_word_that_foretells_returns_is_learned(spark):
    draw = np.random.default_rng(8)
    rises = draw.random(81) < 0.5
    comments = []
    for day, rise in enumerate(rises[:80]):
        noon = dt.datetime.combine(DAY + dt.timedelta(day), dt.time(12))
        for _ in range(3):
            text = f"aaa {'lift' if rise else 'calm'} {draw.choice(['bad', 'one', 'two'])}"
            comments.append((len(comments), noon, noon, text, "someone"))
    folder = market(spark, comments, 81, np.where(rises, 0.03, -0.02))
    found = {r["tone"]: r for r in forecasts.learned_return_tone(spark, folder).collect()}
    assert found["learned"]["n_days"] == found["word_list"]["n_days"] == 20
    assert found["learned"]["correlation"] > 0.9 and found["learned"]["right_direction"] == 1.0 and found["learned"]["skill"] > 0.8
    assert abs(found["word_list"]["correlation"]) < 0.6
    assert forecasts.learned_return_tone(spark, market(spark, [], 2, [0.1, 0.1])).count() == 0


def test_later_scrapes_and_prices_leave_earlier_forecasts_alone(spark):
    draw = np.random.default_rng(9)
    returns, comments = draw.normal(0, 0.02, 60), []
    for day in range(50):
        noon = dt.datetime.combine(DAY + dt.timedelta(day), dt.time(12))
        comments += [(2 * day + i, noon, noon, "aaa bad" if draw.random() < 0.5 else "aaa fine day", f"author{i}") for i in range(2)]
    changed = [*comments, *((i, dt.datetime(2024, 5, 1), t, "aaa bad bad", a) for i, _, t, _, a in comments)]
    later = np.append(returns[:40], returns[40:] + 0.5)
    for job, columns in ((forecasts.walk_forward_return_forecast, ["n_past", "forecast"]), (forecasts.record_weighted_tone, ["n_judged", "weighted_score"])):
        before, after = (
            {r["date"]: tuple(r[c] for c in columns) for r in job(spark, market(spark, rows, 60, prices)).collect() if r["date"] <= DAY + dt.timedelta(40)}
            for rows, prices in ((comments, returns), (changed, later))
        )
        assert before and before == after


def test_withdrawn_text_and_authors_leave_every_scrape(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        (1, early, "made-up secret", "ann"),
        (1, early, None, "ann"),
        (1, late, " [removed] ", "ann"),
        (2, early, "kept", "bob"),
        (2, late, "kept, edited", "[deleted]"),
        (3, early, "[deleted]", "[deleted]"),
        (3, late, "back again", "cyd"),
        (4, late, None, "dan"),
    ]
    df = spark.createDataFrame(rows, "comment_id long, scraped_at timestamp_ntz, comment_text string, author string")
    once = without_withdrawn(df)
    gone = " [removed] "
    assert sorted((r["comment_id"], r["comment_text"] or "", r["author"]) for r in once.collect()) == sorted(
        [(1, gone, "ann")] * 3 + [(2, "kept", "[deleted]"), (2, "kept, edited", "[deleted]"), (3, "[deleted]", "[deleted]"), (3, "back again", "cyd"), (4, "", "dan")]
    )
    assert without_withdrawn(once).exceptAll(once).count() == once.exceptAll(without_withdrawn(once)).count() == 0
    assert without_withdrawn(df.where(F.lit(False))).count() == 0
