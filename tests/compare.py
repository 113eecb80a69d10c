"""Compare a Spark result with DuckDB reference SQL as multisets of rounded rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("forum_comments", "finance_lexicon", "price_quotes", "daily_bars", "api_payloads", "news_headlines")


def tables_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c], 6) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i], 6) for i in idx) for r in rel.fetchall()]


def diff(spark_rows, duck_rows, limit: int = 5):
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return only_spark, only_duck


def assert_same(df, con, sql, columns=None):
    """Columns default to those of the Spark result that the SQL also returns."""
    sql_cols = con.sql(sql).columns
    cols = columns or [c for c in df.columns if c in sql_cols]
    s_rows = rows_of_spark(df, cols)
    d_rows = rows_of_duck(con, sql, cols)
    only_s, only_d = diff(s_rows, d_rows)
    assert not only_s and not only_d, f"spark-only {only_s}\nreference-only {only_d}\n({len(s_rows)} vs {len(d_rows)} rows)"
