"""Approximate jobs against exact counts, and streams against their batch results."""

from __future__ import annotations

import math
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import duck
from tonetide.plans import activity, prices, tone
from tonetide.streaming import jobs as streams

TABLES = ("forum_comments", "finance_lexicon", "news_headlines", "api_payloads", "daily_bars")


def test_distinct_authors_within_bound(spark, sf001):
    got = {(r["board"], r["comment_date"]): r for r in activity.approx_daily_distinct_authors(spark, sf001).collect()}
    con = duck(sf001)
    exact = con.sql(
        """SELECT board, CAST(comment_time AS DATE) AS d,
                  count(DISTINCT author) FILTER (WHERE author <> '[deleted]') AS a, count(*) AS n
           FROM forum_comments WHERE comment_time IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    expected = {(b, d): (a, n) for b, d, a, n in exact if a > 0}
    assert set(got) == set(expected)
    close = sum(abs(got[k]["approx_authors"] - a) <= 0.05 * a for k, (a, _) in expected.items())
    assert close >= 0.95 * len(expected)
    assert all(got[k]["n_comments"] == n and got[k]["approx_authors"] >= 1 for k, (_, n) in expected.items())


def test_score_quantiles_within_rank_bound(spark, sf001):
    got = activity.approx_comment_score_quantiles(spark, sf001).collect()
    con = duck(sf001)
    rows = con.sql(
        f"""SELECT CAST(comment_time AS DATE), score FROM ({tone.LATEST_COMMENT_SNAPSHOTS_SQL})
            WHERE comment_time IS NOT NULL"""
    ).fetchall()
    by_day = defaultdict(list)
    for d, s in rows:
        by_day[d].append(s)
    assert {r["comment_date"] for r in got} == set(by_day)
    for r in got:
        scores = sorted(by_day[r["comment_date"]])
        n = len(scores)
        assert r["n_comments"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            first = scores.index(v) + 1
            last = n - scores[::-1].index(v)
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_frequent_tokens_within_bound(spark, sf001):
    s = 0.001
    got = {r["token"]: r["approx_count"] for r in activity.approx_frequent_tokens(spark, sf001, s).collect()}
    con = duck(sf001)
    tokens = con.sql(f"SELECT unnest({tone.TOKENS_SQL.replace('TEXT', 'comment_text')}) FROM forum_comments").fetchall()
    exact = Counter(t for (t,) in tokens)
    total = sum(exact.values())
    for tok, c in exact.items():
        if c >= s * total:
            assert tok in got
    for tok, c in got.items():
        assert exact[tok] >= 0.9 * s * total
        assert exact[tok] - 0.1 * s * total <= c <= exact[tok]


def _split_tables(spark, src_dir: str, parts: int) -> str:
    """Copy the tables into a new folder, each table split into ``parts`` files, to feed streams."""
    out = tempfile.mkdtemp(prefix="stream-input-")
    for name in TABLES:
        df = spark.read.parquet(f"{src_dir}/{name}.parquet")
        df.repartition(parts).write.parquet(f"{out}/{name}.parquet")
    return out


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def split_odd(spark, odd):
    return _split_tables(spark, odd, 4)


def test_stream_daily_tone_equals_batch(spark, split_odd):
    got = streams.stream_daily_tone(spark, split_odd, max_files=1)
    want = tone.daily_tone_all_criteria(spark, split_odd).select("comment_date", "n_comments", "avg_negative_score")
    assert _rows(got) == _rows(want)


def test_stream_price_payloads_equals_batch(spark, split_odd):
    work = tempfile.mkdtemp(prefix="stream-work-")
    got = streams.stream_price_payloads(spark, split_odd, work_dir=work, max_files=1)
    assert _rows(got) == _rows(prices.current_bars_from_payloads(spark, split_odd), got.columns)
    quarantined = streams.stream_quarantine(spark, work)
    assert _rows(quarantined) == _rows(prices.rejected_price_payloads(spark, split_odd), quarantined.columns)


def test_stream_snapshots_restart_and_replay(spark, odd):
    """Stop after half the files, add the rest, resume, then run again with nothing new."""
    src = spark.read.parquet(f"{odd}/forum_comments.parquet")
    folder = tempfile.mkdtemp(prefix="stream-restart-")
    table = f"{folder}/forum_comments.parquet"
    halves = src.randomSplit([0.5, 0.5], seed=11)
    halves[0].repartition(2).write.parquet(table)
    for name in ("finance_lexicon",):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    work = tempfile.mkdtemp(prefix="stream-work-")
    first = streams.stream_comment_snapshots(spark, folder, work_dir=work, max_files=1)
    assert _rows(first) == _rows(tone.latest_comment_snapshots(spark, folder))
    halves[1].repartition(2).write.mode("append").parquet(table)
    resumed = streams.stream_comment_snapshots(spark, folder, work_dir=work, max_files=1)
    want = _rows(tone.latest_comment_snapshots(spark, odd))
    assert _rows(resumed) == want
    again = streams.stream_comment_snapshots(spark, folder, work_dir=work, max_files=1)
    assert _rows(again) == want


def test_stream_daily_tone_restart_counts_once(spark, odd):
    src = spark.read.parquet(f"{odd}/forum_comments.parquet")
    folder = tempfile.mkdtemp(prefix="stream-restart-")
    table = f"{folder}/forum_comments.parquet"
    spark.read.parquet(f"{odd}/finance_lexicon.parquet").write.parquet(f"{folder}/finance_lexicon.parquet")
    parts = src.randomSplit([0.3, 0.7], seed=5)
    parts[0].write.parquet(table)
    work = tempfile.mkdtemp(prefix="stream-work-")
    streams.stream_daily_tone(spark, folder, keywords=["the"], work_dir=work)
    parts[1].repartition(3).write.mode("append").parquet(table)
    got = streams.stream_daily_tone(spark, folder, keywords=["the"], work_dir=work, max_files=1)
    want = tone.daily_tone_all_criteria(spark, odd, keywords=["the"]).select("comment_date", "n_comments", "avg_negative_score")
    assert _rows(got) == _rows(want)
    assert got.agg(F.sum("n_comments")).first()[0] > 0


def test_watermarked_hours_never_exceed_exact(spark, split_odd):
    got = streams.stream_hourly_activity_watermarked(spark, split_odd, max_files=1)
    exact = (
        spark.read.parquet(f"{split_odd}/forum_comments.parquet")
        .where(F.col("comment_time").isNotNull())
        .groupBy("board", F.date_trunc("hour", "comment_time").cast("timestamp_ntz").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    joined = got.join(exact, ["board", "hour_start"], "left").collect()
    assert joined and all(r["exact"] is not None and r["n_comments"] <= r["exact"] for r in joined)
    assert got.groupBy("board", "hour_start").count().where("count > 1").count() == 0


def test_stream_board_daily_tone_restart_replaces_rescrapes(spark, odd):
    """Half the scrapes, then the rest after a restart: later scrapes replace earlier ones."""
    src = spark.read.parquet(f"{odd}/forum_comments.parquet")
    folder = tempfile.mkdtemp(prefix="stream-restart-")
    table = f"{folder}/forum_comments.parquet"
    spark.read.parquet(f"{odd}/finance_lexicon.parquet").write.parquet(f"{folder}/finance_lexicon.parquet")
    early = src.where(F.col("scraped_at") < F.lit("2024-07-01").cast("timestamp_ntz"))
    late = src.where(F.col("scraped_at") >= F.lit("2024-07-01").cast("timestamp_ntz"))
    late.repartition(2).write.parquet(table)
    work = tempfile.mkdtemp(prefix="stream-work-")
    streams.stream_board_daily_tone(spark, folder, work_dir=work, max_files=1)
    early.repartition(3).write.mode("append").parquet(table)
    got = streams.stream_board_daily_tone(spark, folder, work_dir=work, max_files=1)
    assert _rows(got) == _rows(activity.board_daily_tone(spark, odd), got.columns)


def test_stream_asset_mentions_equals_batch(spark, split_odd):
    from tonetide.plans import assets

    got = streams.stream_asset_mentions_daily(spark, split_odd, max_files=1)
    want = assets.asset_mentions_daily(spark, split_odd)
    assert _rows(got) == _rows(want, got.columns)
