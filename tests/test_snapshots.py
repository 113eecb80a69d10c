"""Snapshot merges: latest scrape wins, whatever the batch split, order or replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tonetide.operators.comments import latest_snapshots
from tonetide.operators.snapshots import latest_version, merge_comments, merge_version, read_all_versions, read_version, write_version
from tonetide.streaming import jobs

T = dt.datetime
SCHEMA = "comment_id bigint, comment_text string, score int, scraped_at timestamp_ntz"
# Made-up scrapes: comment 1 is scraped three times, comment 2 has an exact reloaded copy.
ROWS = [
    (1, "first", 1, T(2024, 1, 1)),
    (1, "edited EDIT: typo", 5, T(2024, 3, 1)),
    (1, "[removed]", 7, T(2024, 8, 1)),
    (2, "hello", 0, T(2024, 2, 1)),
    (2, "hello", 0, T(2024, 2, 1)),
    (3, None, -2, T(2024, 9, 1)),
]


def _rows(df):
    return sorted(tuple(r) for r in df.select("comment_id", "comment_text", "score", "scraped_at").collect())


def test_latest_snapshot_per_comment(spark):
    got = _rows(latest_snapshots(spark.createDataFrame(ROWS, SCHEMA)))
    assert got == [(1, "[removed]", 7, T(2024, 8, 1)), (2, "hello", 0, T(2024, 2, 1)), (3, None, -2, T(2024, 9, 1))]


def test_merge_order_and_replay_do_not_matter(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    want = _rows(latest_snapshots(df))
    early = df.where(F.col("scraped_at") < F.lit("2024-07-01").cast("timestamp_ntz"))
    late = df.where(F.col("scraped_at") >= F.lit("2024-07-01").cast("timestamp_ntz"))
    forward = merge_comments(merge_comments(None, early), late)
    backward = merge_comments(merge_comments(None, late), early)
    replayed = merge_comments(forward, late)
    assert _rows(forward) == _rows(backward) == _rows(replayed) == want


def test_a_repeated_merge_writes_no_rows(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_version(latest_snapshots(df.where("score < 7")), root, 0)
    for version in range(3):
        merge_version(spark, root, version, df, df.schema)
        assert _rows(read_version(spark, root, version + 1, SCHEMA)) == _rows(latest_snapshots(df))
    assert latest_version(spark, root) == 3
    assert len([name for name in os.listdir(root) if name.startswith("rows-")]) == 2


def test_write_once_keeps_a_finished_version(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert latest_version(spark, root) is None
    write_version(df, root, 1)
    write_version(df.limit(1), root, 1)
    assert read_version(spark, root, 1, SCHEMA).count() == len(ROWS)


def test_an_interrupted_write_leaves_no_rows_behind(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")
    df = spark.createDataFrame(ROWS, SCHEMA)
    # As if a write had stopped after moving its files and before its version was entered as finished.
    df.write.parquet(f"{root}/rows-0-interrupted")
    assert latest_version(spark, root) is None
    write_version(df, root, 0)
    assert read_version(spark, root, 0, SCHEMA).count() == len(ROWS)
    assert read_all_versions(spark, root, SCHEMA).count() == len(ROWS)


def test_a_version_without_rows_is_found(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="versions-"), "t")
    write_version(spark.createDataFrame([], SCHEMA), root, 0)
    assert latest_version(spark, root) == 0
    assert read_version(spark, root, 0, SCHEMA).count() == 0


def test_streams_over_tables_without_usable_rows(spark, odd):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("forum_comments", "finance_lexicon", "api_payloads"):
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        if name == "forum_comments":
            table = table.limit(0)
        if name == "api_payloads":
            table = table.withColumn("body", F.lit("<html>busy</html>"))
        table.write.parquet(f"{folder}/{name}.parquet")
    assert jobs.stream_price_payloads(spark, folder, runs=1).count() == 0
    assert jobs.stream_comment_snapshots(spark, folder, runs=1).count() == 0
    assert jobs.stream_board_daily_tone(spark, folder, runs=1).count() == 0


def test_merge_batch_matches_null_keys_like_grouping(spark):
    from tonetide.operators.snapshots import keep_latest, merge_batch

    schema = "symbol string, date date, fetched_at timestamp_ntz, close double"
    stored = spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), T(2024, 1, 2), 1.0), ("A", None, T(2024, 1, 2), 2.0), ("B", dt.date(2024, 1, 1), T(2024, 1, 2), 3.0)],
        schema,
    )
    batch = spark.createDataFrame([("A", None, T(2024, 1, 5), 9.0), ("A", dt.date(2024, 1, 1), T(2024, 1, 1), 0.5)], schema)
    reducer = keep_latest(["symbol", "date"], ["fetched_at"])
    def ordered(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], r[1] is not None, r[1] or dt.date.min))

    got = ordered(merge_batch(reducer(stored), batch, reducer, ["symbol", "date"]))
    want = ordered(reducer(stored.unionByName(batch)))
    assert got == want and len(got) == 3
