"""Headline lists, price payloads, quoted exports and CSV round trips."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from fixtures import lexicon
from tonetide.operators.prices import (
    clean_price_quotes,
    current_bars,
    first_rows,
    ohlcv_from_json,
    rejected_payloads,
    strip_quotes,
)
from tonetide.sources.tables import scan_csv, sink_csv

# Made-up headline lists written as Python literals, including malformed ones.
LIST_CASES = [
    ("['fraud loss', 'gain']", ["fraud loss", "gain"]),
    ("[\"it's bad\", '']", ["it's bad", ""]),
    ("['bad\\xa0day',]", ["bad\xa0day"]),
    ("['rocket \\U0001f680', \"x\"]", ["rocket \U0001f680", "x"]),
    ("[1, -2.50, 'a']", ["1", "-2.50", "a"]),
    ("[]", []),
    ("  [ ]", []),
    (None, []),
    ("", []),
    ("[oops", []),
    ("'abc'", []),
    ("('a', 'b')", []),
    ("['a', None]", []),
    ("{'a': 1}", []),
    ('["raw ünïcode 🙂", "two, with comma"]', ["raw ünïcode 🙂", "two, with comma"]),
]


def _batches(spark):
    rows = [
        (1, "2024-05-12T06:00:00Z", "AAA", "['fraud loss', 'gain']"),
        (2, "2024-05-12T12:00:00+00:00", "AAA", "[\"it's bad\", '']"),
        (3, "2024-05-13", "BBB", "['bad\\xa0day',]"),
        (4, "2024-05-13T00:00:00Z", "BBB", "[]"),
        (5, "2024-05-13T06:00:00Z", "BBB", None),
        (6, "2024-05-13T12:00:00Z", "BBB", "[oops"),
        (7, "2024-05-13T18:00:00Z", "BBB", "'abc'"),
    ]
    return spark.createDataFrame(rows, "batch_id bigint, begins_at string, symbol string, articles string")


SERIES = "Time Series (Digital Currency Daily)"


def _payloads(spark):
    good = {
        "Meta Data": {"1. Information": "made-up test response"},
        SERIES: {
            "2024-01-02": {"1. open": "11", "2. high": "13", "3. low": "10", "4. close": "12", "5. volume": "7.5"},
            "2024-01-01": {"1. open": "10", "2. high": "12", "3. low": "9", "4. close": "11", "5. volume": "5"},
        },
    }
    later = {SERIES: {"2024-01-02": {"1. open": "11", "2. high": "14", "3. low": "10", "4. close": "13.5"}}}
    rows = [
        (1, "AAA", "USD", dt.datetime(2024, 1, 2, 9), 200, json.dumps(good)),
        (2, "AAA", "USD", dt.datetime(2024, 1, 3, 9), 200, json.dumps(later)),
        (3, "AAA", "USD", dt.datetime(2024, 1, 3, 9), 200, '{"Information": "limit"}'),
        (4, "BBB", "EUR", dt.datetime(2024, 1, 3, 9), 500, "junk"),
        (5, "BBB", "EUR", dt.datetime(2024, 1, 3, 9), 200, None),
        (6, "BBB", "EUR", dt.datetime(2024, 1, 3, 9), 200, '{"Time Series (Digital Currency Daily)": {"2024-'),
    ]
    schema = "payload_id bigint, symbol string, market string, fetched_at timestamp_ntz, http_status int, body string"
    return spark.createDataFrame(rows, schema)


def test_payload_ingest_and_rejects(spark):
    p = _payloads(spark)
    bars = sorted((r["payload_id"], str(r["date"]), r["close"], r["volume"]) for r in ohlcv_from_json(p).collect())
    assert bars == [(1, "2024-01-01", 11.0, 5.0), (1, "2024-01-02", 12.0, 7.5), (2, "2024-01-02", 13.5, None)]
    assert sorted(r["payload_id"] for r in rejected_payloads(p).collect()) == [3, 4, 5, 6]


def test_latest_response_wins(spark):
    cand = ohlcv_from_json(_payloads(spark), keep=("payload_id", "symbol", "market", "fetched_at"))
    got = {str(r["date"]): (r["payload_id"], r["close"], r["volume"]) for r in current_bars(cand).collect()}
    assert got == {"2024-01-01": (1, 11.0, 5.0), "2024-01-02": (2, 13.5, None)}


def test_first_rows_keeps_repeats(spark):
    rows = [("A", dt.date(2024, 1, d)) for d in (5, 1, 1, 3, 2, 4, 6)]
    df = spark.createDataFrame(rows, "symbol string, date date")
    got = [(r["position"], r["date"].day) for r in first_rows(df, ["date"], 5).orderBy("position").collect()]
    assert got == [(1, 1), (2, 1), (3, 2), (4, 3), (5, 4)]


def test_strip_and_clean_quotes(spark):
    rows = [('"""2022-05-08"""', '"""64.50"""', 'a "b", c'), ("2022-05-09", "", "plain"), (None, None, None)]
    df = spark.createDataFrame(rows, ['`"Date"`'.strip("`"), '"Price"', "Note"])
    out = strip_quotes(df)
    assert out.columns == ["Date", "Price", "Note"]
    assert [tuple(r) for r in out.collect()] == [("2022-05-08", "64.50", "a b, c"), ("2022-05-09", "", "plain"), (None, None, None)]
    q = spark.createDataFrame(
        [("X", '"2024-05-12"', '" 1.5e2 "', "e"), ("X", "2024-05-13 00:00:00", "", "e"), ("X", "2024-05-14T00:00:00Z", "7", "e")],
        "symbol string, date string, price string, export_name string",
    )
    assert [(str(r["date"]), r["price"]) for r in clean_price_quotes(q).collect()] == [
        ("2024-05-12", 150.0),
        ("2024-05-13", None),
        ("2024-05-14", 7.0),
    ]


def test_csv_round_trip_keeps_text(spark):
    # Invented cells with quotes, commas, line breaks, padding and emoji.
    texts = ['plain', 'a "quoted", comma', "two\nlines", "  padded\xa0 ", "emoji 🚀", ""]
    rows = [(i, t, [float(i), 0.5]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id bigint, t string, s array<double>")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    sink_csv(df, path)
    back = scan_csv(spark, path, schema="id bigint, t string, s string", multi_line=True)
    got = {r["id"]: (r["t"], r["s"]) for r in back.collect()}
    for i, t in enumerate(texts):
        assert got[i][0] == t
        assert json.loads(got[i][1]) == [float(i), 0.5]


def test_csv_partitioned_files_are_sorted(spark):
    rows = [("B", dt.date(2024, 1, d), float(d)) for d in (3, 1, 2)] + [("A", dt.date(2024, 1, 1), 1.0)]
    df = spark.createDataFrame(rows, "symbol string, date date, close double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "bars")
    sink_csv(df, path, partition_by=["symbol"], sort_within=["date"])
    assert sorted(d for d in os.listdir(path) if d.startswith("symbol=")) == ["symbol=A", "symbol=B"]
    lines = []
    for f in sorted(os.listdir(os.path.join(path, "symbol=B"))):
        if f.endswith(".csv"):
            with open(os.path.join(path, "symbol=B", f)) as fh:
                lines += [ln.strip() for ln in fh if not ln.startswith("date")]
    assert [ln.split(",")[0] for ln in lines] == ["2024-01-01", "2024-01-02", "2024-01-03"]
