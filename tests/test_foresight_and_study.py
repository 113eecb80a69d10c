"""Tone as known at the time, Granger tests, replaced outputs and single malformed days, on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonetide.functions.stats import tail_functions
from tonetide.operators.causality import granger_test, with_lags
from tonetide.operators.mentions import with_mention_lists
from tonetide.operators.prices import SERIES_KEY, ohlcv_from_json, rejected_payloads
from tonetide.operators.regression import ols_coefficients, ols_diagnostics
from tonetide.plans import foresight
from tonetide.plans.study import tone_study
from tonetide.sources.outputs import current_table, replace_tables
from tonetide.sources.tables import fresh_path, sink_csv

DAY = dt.date(2024, 5, 1)


def test_late_scrapes_change_only_the_final_tone(spark):
    folder = fresh_path(spark, "late-scrapes")
    lexicon = spark.createDataFrame([("BAD", 2009)], "word string, negative int")
    bars = spark.createDataFrame([("AAA", DAY, 1.0), ("BBB", DAY, 1.0)], "symbol string, date date, close double")
    noon, late = dt.datetime(2024, 5, 1, 12), dt.datetime(2024, 5, 2)
    rows = [
        (1, noon, noon, "aaa bad"),
        (1, late, noon, "aaa and bbb"),
        (2, noon, noon, "aaa fine"),
        (2, noon, noon, "aaa fine"),
        (3, late, noon, "bbb bad"),
        (4, noon, noon, "$AAA"),
        (4, late, noon, None),
        (5, noon, None, "aaa"),
    ]
    comments = spark.createDataFrame(rows, "comment_id long, scraped_at timestamp_ntz, comment_time timestamp_ntz, comment_text string")
    for name, df in {"forum_comments": comments, "finance_lexicon": lexicon, "daily_bars": bars}.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    found = {r["symbol"]: tuple(r)[2:] for r in foresight.daily_tone_as_known(spark, folder).collect()}
    assert found == {"AAA": (3, pytest.approx(0.5 / 3), 2, 0.0), "BBB": (0, None, 2, 0.25)}
    later = {r["symbol"]: r["n_known"] for r in foresight.daily_tone_as_known(spark, folder, delay=1).collect()}
    assert later == {"AAA": 2, "BBB": 2}


def test_mention_lists_are_alike_for_lists_of_any_size(spark):
    df = spark.createDataFrame([(1, "Xa yb"), (2, None), (3, ""), (4, "nothing"), (5, "Xa yb")], "id int, text string")
    symbols = spark.createDataFrame([("XA",), ("YB",), ("zz",)], "symbol string")
    expected = {1: ["XA", "YB"], 2: [], 3: [], 4: [], 5: ["XA", "YB"]}
    for limit in (10, 1):
        assert {r["id"]: r["symbols"] for r in with_mention_lists(df, "text", symbols, limit).collect()} == expected
    assert with_mention_lists(df, "text", symbols.limit(0)).first()["symbols"] == []


def test_words_count_each_asset_and_day_once(spark):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    # More assets than one number has bits, each discussed twice on the first day and half of them once on the second.
    rows = [(f"S{i}", first, 0.5, ["all", "all", f"w{i}"]) for i in range(130)] + [(f"S{i}", first, 0.5, ["all"]) for i in range(130)]
    rows += [(f"S{i}", second, -0.5, ["all", None]) for i in range(65)] + [("S1", second, -0.5, [])]
    pairs = spark.createDataFrame(rows, "symbol string, date date, ret_next double, tokens array<string>")
    found = {r["word"]: tuple(r)[1:] for r in foresight.word_returns(pairs).collect()}
    assert found == {"all": (325, 195, 97.5), None: (65, 65, -32.5)} | {f"w{i}": (1, 1, 0.5) for i in range(130)}
    assert foresight.word_returns(pairs.where("false")).count() == 0


def plain_granger(y, x, lags):
    days = range(lags, len(y))
    own = np.array([[1, *(y[d - k] for k in range(1, lags + 1))] for d in days])
    both = np.column_stack([own, [[x[d - k] for k in range(1, lags + 1)] for d in days]])
    target = y[lags:]
    short, full = (np.sum((target - m @ np.linalg.lstsq(m, target, rcond=None)[0]) ** 2) for m in (own, both))
    return (short - full) / lags / (full / (len(target) - 2 * lags - 1))


def test_granger_test_matches_least_squares(spark):
    draw = np.random.default_rng(7)
    tone = draw.random(80)
    ret = 0.02 * draw.standard_normal(80) + 0.05 * np.roll(tone, 1)
    series = {"A": (ret, tone), "flat": (ret, np.full(80, 0.1)), "few": (ret[:6], tone[:6])}
    rows = [(s, DAY + dt.timedelta(d), float(a), float(b)) for s, (r, t) in series.items() for d, (a, b) in enumerate(zip(r, t))]
    rows += [("gap", DAY, 0.1, 0.2), ("gap", DAY + dt.timedelta(2), 0.1, 0.2)]
    df = spark.createDataFrame(rows, "symbol string, date date, ret double, tone double")
    for lags in (1, 2):
        lagged = with_lags(df, "symbol", "date", ["ret", "tone"], lags)
        found = {r["symbol"]: r for r in granger_test(lagged, ["symbol"], "ret", "tone", lags).collect()}
        assert found["A"]["n"] == 80 - lags and found["A"]["f_value"] == pytest.approx(plain_granger(ret, tone, lags), rel=1e-6)
        assert 0 <= found["A"]["p_value"] < 0.01
        assert found["flat"]["f_value"] is None and found["flat"]["p_value"] is None
        assert "gap" not in found
    assert found["few"]["f_value"] is None


def test_upper_f_probabilities():
    upper = tail_functions()[2]
    # With two numerator degrees of freedom the tail has a closed form.
    for f, freedom in ((0.5, 10), (3.0, 7), (20.0, 100)):
        assert upper(f, 2, freedom) == pytest.approx((1 + 2 * f / freedom) ** (-freedom / 2), rel=1e-10)
    assert upper(0.0, 2, 5) == 1.0


def test_a_constant_price_has_errors_of_zero(spark):
    df = spark.createDataFrame([(float(i), 5.0) for i in range(6)], "x double, y double")
    slope = ols_coefficients(df, "y", "x").where("term = 'x'").first()
    assert tuple(slope)[1:] == (0.0, 0.0, None, None, 0.0, 0.0)


def test_durbin_watson_does_not_depend_on_row_order(spark):
    rows = [(DAY, 0.1, 5.0), (DAY, 0.1, 1.0), (DAY, 0.1, 3.0), (DAY + dt.timedelta(1), 0.4, 2.0), (DAY + dt.timedelta(2), 0.3, 4.0)]
    found = set()
    for order in (rows, rows[::-1], [rows[i] for i in (2, 0, 4, 1, 3)]):
        df = spark.createDataFrame(order, "day date, x double, y double").coalesce(1)
        found.add(round(ols_diagnostics(df, "y", "x", "day").first()["durbin_watson"], 9))
    assert len(found) == 1


def test_one_malformed_day_leaves_the_others(spark):
    day = '{"1. open": "1", "4. close": " 2.5 "}'
    series = f'{{"{SERIES_KEY}": {{"2024-01-01": {day}, "2024-01-02": %s}}}}'
    # Deliberately malformed responses, made up for the test.
    bodies = [series % x for x in (day, "null", '"text"', "7", "[]", '{"1. open": 3, "4. close": "x"}')]
    bad = [bodies[0] + " trailing", bodies[0] + ", {}", bodies[0] + ", null", bodies[0][:-3], f'{{"{SERIES_KEY}": "text"}}', f'{{"{SERIES_KEY}": null}}', "[]", "", "7", None, "<html>"]
    df = spark.createDataFrame([(i, "AAA", "USD", 200, b) for i, b in enumerate(bodies + bad)], "payload_id long, symbol string, market string, http_status int, body string")
    bars = {(r["payload_id"], r["date"].day): (r["open"], r["close"]) for r in ohlcv_from_json(df).collect()}
    assert len(bars) == 2 * len(bodies)
    assert all(bars[i, 1] == (1.0, 2.5) for i in range(len(bodies)))
    assert [bars[i, 2] for i in range(len(bodies))] == [(1.0, 2.5), *[(None, None)] * 4, (3.0, None)]
    assert sorted(r["payload_id"] for r in rejected_payloads(df).collect()) == list(range(len(bodies), len(bodies + bad)))


def test_a_second_run_replaces_both_tables(spark):
    output = fresh_path(spark, "chosen-folder")
    first, second = spark.range(3), spark.range(5, 7)
    replace_tables(output, {"a": first, "b": first})
    with pytest.raises(Exception):
        replace_tables(output, {"a": second, "b": second.select(F.raise_error(F.lit("made-up failure")).alias("id"))})
    assert current_table(spark, output, "a").count() == 3
    back = replace_tables(output, {"a": second, "b": second.limit(0)})
    assert back["b"].count() == 0
    assert sorted(r["id"] for r in current_table(spark, output, "a").collect()) == [5, 6]
    with pytest.raises(ValueError):
        current_table(spark, fresh_path(spark, "empty"), "a")


def test_study_from_files(spark):
    words, prices, output = (fresh_path(spark, name) for name in ("words", "prices", "study"))
    flags = "Word string, Negative int, Positive int, Uncertainty int, Litigious int"
    sink_csv(spark.createDataFrame([("BAD", 2009, 0, 0, 0), ("good", -2020, 2009, 0, 0)], flags), words)
    days = [DAY + dt.timedelta(i) for i in range(4)]
    sink_csv(spark.createDataFrame([(f'"""{d}"""', p) for d, p in zip(days, ['"10"', "8", "", "6"])], "Date string, Price string"), prices)
    texts = ["neno", "neno bad", "neno bad", "NENO bad bad"]
    comments = spark.createDataFrame([(t, dt.datetime.combine(d, dt.time(9))) for t, d in zip(texts, days)], "comment_text string, comment_time timestamp_ntz")
    for _ in range(2):
        found = tone_study(comments, words, prices, output, start="2024-05-01", end="2024-05-31")
        assert [r["price"] for r in sorted(found.collect())] == [10.0, 8.0, None, 6.0]
        assert found.where("predicted_price IS NULL").count() == 0
    with pytest.raises(ValueError):
        tone_study(comments, words, prices, output, criterion="negative")
    assert current_table(spark, output, "daily").count() == current_table(spark, output, "predictions").count() == 4
