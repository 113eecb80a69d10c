"""Structured Streaming jobs: tables that stay current while rows arrive.

Every job reads its input table as a stream of appended files, keeps its
progress in a checkpoint folder under the shared work area, and writes
results idempotently per micro-batch, so a stop and restart (even one that
replays the last batch) neither loses nor double-counts a row.

Pass the same ``work_dir`` to resume a job; by default each call starts a
fresh run under ``spark.checkpoint.dir``. Each call performs ``runs``
scheduled runs (``availableNow`` triggers); every run after the first is a
restart from the saved progress, as when the job is scheduled repeatedly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.operators.comments import (
    COMMENT_COLUMNS,
    DEFAULT_KEYWORDS,
    keyword_filter,
    latest_scored,
    latest_snapshots,
    scored_comments,
)
from tonetide.operators.headlines import scored_batches
from tonetide.operators.mentions import asset_symbols, with_mentions
from tonetide.operators.prices import PRICE_COLUMNS, ohlcv_from_json, rejected_payloads
from tonetide.operators.snapshots import keep_latest, latest_version, merge_batch, merge_version
from tonetide.operators.snapshots import read_all_versions, read_version, write_version
from tonetide.plans import common
from tonetide.plans.headlines import BATCH_COLUMNS
from tonetide.sources.tables import fresh_path, read_table


def table_glob(tables_dir: str, name: str) -> str:
    """A path pattern matching the table ``<name>.parquet`` whether it is one file or a folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of appended files, with its schema fixed up front."""
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_glob(tables_dir, name))


def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir.rstrip("/") if work_dir else fresh_path(spark, name)


def _run(make_writer, checkpoint: str, path: str | None = None, runs: int = 1) -> None:
    """Process everything available now, then stop; repeat ``runs`` times from the saved progress.

    ``make_writer`` builds a fresh ``DataStreamWriter`` for each run, so each
    run is a new query that resumes from the checkpoint.
    """
    for _ in range(max(1, runs)):
        w = make_writer().option("checkpointLocation", checkpoint).trigger(availableNow=True)
        q = w.start(path) if path else w.start()
        q.awaitTermination()


# Daily tone --------------------------------------------------------------


def daily_tone_updates(comments: DataFrame, lexicon: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Streaming aggregate: per comment day, on-topic row count and summed negative score.

    No watermark: rows months late still count, and the state is one row per
    calendar day.
    """
    on_topic = keyword_filter(comments.select("comment_text", "comment_time"), "comment_text", keywords)
    scored = scored_comments(on_topic, lexicon, ["Negative"]).where(F.col("comment_date").isNotNull())
    return scored.groupBy("comment_date").agg(
        F.count(F.lit(1)).alias("n_comments"), F.sum("negative_score").alias("sum_negative_score")
    )


def stream_daily_tone(
    spark: SparkSession,
    tables_dir: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    work_dir: str | None = None,
    max_files: int | None = None,
    runs: int = 2,
) -> DataFrame:
    """Daily tone of on-topic comments kept current from a stream of comment rows.

    Each micro-batch writes the whole (calendar-sized) daily table as version
    ``batch_id``; a replayed batch finds that version written and keeps it.
    """
    work = _work(spark, "stream_daily_tone", work_dir)
    lexicon = common.lexicon(spark, tables_dir)
    root = f"{work}/daily"

    def save(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, root, batch_id)

    def writer():
        updates = daily_tone_updates(stream_table(spark, tables_dir, "forum_comments", max_files), lexicon, keywords)
        return updates.writeStream.outputMode("complete").foreachBatch(save)

    _run(writer, f"{work}/checkpoint", runs=runs)
    version = latest_version(spark, root)
    schema = "comment_date date, n_comments bigint, sum_negative_score double"
    if version is None:
        return spark.createDataFrame([], schema).select("comment_date", "n_comments", F.col("sum_negative_score").alias("avg_negative_score"))
    daily = read_version(spark, root, version, schema)
    return daily.select("comment_date", "n_comments", (F.col("sum_negative_score") / F.col("n_comments")).alias("avg_negative_score"))


# Comment snapshots -------------------------------------------------------


def stream_comment_snapshots(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None, runs: int = 2
) -> DataFrame:
    """The latest snapshot of each comment, merged from a stream of scrapes.

    Micro-batch ``b`` merges its rows into version ``b`` of the snapshot
    table and writes version ``b + 1``; a replay finds that version written
    and keeps it.
    """
    work = _work(spark, "stream_comment_snapshots", work_dir)
    source = stream_table(spark, tables_dir, "forum_comments", max_files).select(*COMMENT_COLUMNS)
    schema = source.schema
    root = f"{work}/snapshots"
    write_version(spark.createDataFrame([], schema), root, 0)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_version(spark, root, batch_id, batch, schema)

    def writer():
        return stream_table(spark, tables_dir, "forum_comments", max_files).select(*COMMENT_COLUMNS).writeStream.foreachBatch(merge)

    _run(writer, f"{work}/checkpoint", runs=runs)
    return read_version(spark, root, latest_version(spark, root), schema)


# Headline scores ---------------------------------------------------------


def stream_headline_scores(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None, runs: int = 2
) -> DataFrame:
    """Score news batches as they arrive and append them to the scored table.

    The Parquet file sink commits each micro-batch exactly once through its
    own log, so a restart neither loses nor repeats rows.
    """
    work = _work(spark, "stream_headline_scores", work_dir)
    lexicon = common.lexicon(spark, tables_dir)
    out = f"{work}/scored"

    def writer():
        source = stream_table(spark, tables_dir, "news_headlines", max_files)
        scored = scored_batches(source, lexicon, "Negative").select(*BATCH_COLUMNS)
        return scored.writeStream.format("parquet").outputMode("append")

    _run(writer, f"{work}/checkpoint", out, runs=runs)
    return spark.read.parquet(out).select(*BATCH_COLUMNS)


# Asset mentions ----------------------------------------------------------


def stream_asset_mentions_daily(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    max_files: int | None = None,
    runs: int = 2,
) -> DataFrame:
    """Daily count and mean negative tone of comments naming each asset, kept current from a stream.

    Every arriving row with text and a comment time counts (copies too), as
    in the batch job. The state is a count and a score sum per (asset, day),
    bounded by assets times days, with no watermark so that rows months late
    still count. The tickers are the distinct symbols of the daily bars,
    fetched once with a size check. Each micro-batch writes the whole daily
    table as version ``batch_id``; a replay finds it written.
    """
    work = _work(spark, "stream_asset_mentions_daily", work_dir)
    lexicon = common.lexicon(spark, tables_dir)
    symbols = asset_symbols(read_table(spark, tables_dir, "daily_bars"))
    root = f"{work}/daily"
    schema = "symbol string, comment_date date, n_comments bigint, sum_negative_score double"

    def save(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, root, batch_id)

    def writer():
        rows = stream_table(spark, tables_dir, "forum_comments", max_files).select("comment_text", "comment_time")
        rows = rows.where(F.col("comment_text").isNotNull() & F.col("comment_time").isNotNull())
        mentioned = with_mentions(scored_comments(rows, lexicon, ["Negative"]), "comment_text", symbols)
        agg = mentioned.groupBy("symbol", "comment_date").agg(
            F.count(F.lit(1)).alias("n_comments"), F.sum("negative_score").alias("sum_negative_score")
        )
        return agg.writeStream.outputMode("complete").foreachBatch(save)

    _run(writer, f"{work}/checkpoint", runs=runs)
    version = latest_version(spark, root)
    daily = spark.createDataFrame([], schema) if version is None else read_version(spark, root, version, schema)
    return daily.select(
        "symbol", "comment_date", "n_comments", (F.col("sum_negative_score") / F.col("n_comments")).alias("avg_negative_score")
    )


# Board daily tone over current snapshots ---------------------------------


def stream_board_daily_tone(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    max_files: int | None = None,
    runs: int = 2,
) -> DataFrame:
    """Daily comment count and mean negative tone per board, each comment counted once in its latest scrape.

    A later scrape of a comment replaces its earlier contribution, whenever
    it arrives. Each micro-batch ``b``:

    1. scores its rows where they are read and writes only narrow columns
       (ids, board, times, score), never the text, once for the later steps;
    2. merges them by comment_id into version ``b`` of a narrow snapshot
       table, writing version ``b + 1``;
    3. recomputes only the (board, day) groups that the batch touches, in
       the new snapshots and in the rows they replaced, and merges those
       groups into version ``b`` of the daily table, writing ``b + 1``.

    Untouched snapshot rows and groups pass through the anti-joins of the
    merges without being shuffled. A replayed batch finds its versions
    written and keeps them.
    """
    work = _work(spark, "stream_board_daily_tone", work_dir)
    lexicon = common.lexicon(spark, tables_dir)
    snap_root, daily_root = f"{work}/snapshots", f"{work}/daily"
    snap_schema = "comment_id bigint, scraped_at timestamp_ntz, board string, comment_time timestamp_ntz, negative_score double, comment_date date"
    daily_schema = "board string, comment_date date, n_comments bigint, avg_negative_score double"
    write_version(spark.createDataFrame([], snap_schema), snap_root, 0)
    write_version(spark.createDataFrame([], daily_schema), daily_root, 0)
    group = ["board", "comment_date"]
    snap_columns = ["comment_id", "scraped_at", "board", "comment_time", "negative_score", "comment_date"]

    def update(batch: DataFrame, batch_id: int) -> None:
        # The scored batch is used three times below; writing it once (narrow,
        # no text) keeps the batch from being tokenized again for each use.
        write_version(latest_scored(batch, lexicon, ["board", "comment_time"]).select(*snap_columns), f"{work}/scored", batch_id)
        scored = read_version(spark, f"{work}/scored", batch_id, snap_schema)
        current = read_version(spark, snap_root, batch_id, snap_schema)
        merged = merge_batch(current, scored, latest_snapshots, ["comment_id"])
        write_version(merged, snap_root, batch_id + 1)
        snapshots = read_version(spark, snap_root, batch_id + 1, snap_schema)
        # Groups whose rows may have changed: those of the batch and of the stored rows it replaces.
        keys = scored.select("comment_id").distinct()
        replaced = current.join(keys, "comment_id", "left_semi").select(*group)
        touched = scored.select(*group).unionByName(replaced).distinct()
        fresh = (
            snapshots.where(F.col("comment_date").isNotNull())
            .join(touched, group, "left_semi")
            .groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n_comments"), F.avg("negative_score").alias("avg_negative_score"))
        )
        daily = read_version(spark, daily_root, batch_id, daily_schema)
        untouched = daily.alias("d").join(
            touched.alias("t"),
            (F.col("d.board").eqNullSafe(F.col("t.board"))) & (F.col("d.comment_date").eqNullSafe(F.col("t.comment_date"))),
            "left_anti",
        )
        write_version(untouched.unionByName(fresh.select(*untouched.columns)), daily_root, batch_id + 1)

    def writer():
        rows = stream_table(spark, tables_dir, "forum_comments", max_files)
        return rows.select("comment_id", "scraped_at", "board", "comment_time", "comment_text").writeStream.foreachBatch(update)

    _run(writer, f"{work}/checkpoint", runs=runs)
    return read_version(spark, daily_root, latest_version(spark, daily_root), daily_schema)


# Price payloads ----------------------------------------------------------

BAR_KEY = ("symbol", "market", "date")


def stream_price_payloads(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None, runs: int = 2
) -> DataFrame:
    """Upsert bars from API responses as they arrive; quarantine rejected responses.

    The bar table keeps fetched_at and payload_id so that the latest response
    wins whatever the arrival order. Rejected responses of batch ``b`` are
    written to their own folder, which a replay keeps as it is.
    """
    work = _work(spark, "stream_price_payloads", work_dir)
    bars_root = f"{work}/bars"
    quarantine = f"{work}/quarantine"
    bar_schema = (
        "symbol string, market string, date date, fetched_at timestamp_ntz, payload_id bigint, "
        + ", ".join(f"{c} double" for c in PRICE_COLUMNS)
    )
    write_version(spark.createDataFrame([], bar_schema), bars_root, 0)
    reducer = keep_latest(BAR_KEY, ("fetched_at", "payload_id"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_version(rejected_payloads(batch), quarantine, batch_id)
        bars = ohlcv_from_json(batch, keep=("payload_id", "symbol", "market", "fetched_at"))
        current = read_version(spark, bars_root, batch_id, bar_schema)
        write_version(merge_batch(current, bars.select(*current.columns), reducer, BAR_KEY), bars_root, batch_id + 1)

    def writer():
        return stream_table(spark, tables_dir, "api_payloads", max_files).writeStream.foreachBatch(upsert)

    _run(writer, f"{work}/checkpoint", runs=runs)
    final = read_version(spark, bars_root, latest_version(spark, bars_root), bar_schema)
    return final.select(*BAR_KEY, *PRICE_COLUMNS, "payload_id")


def stream_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """Rejected responses collected by :func:`stream_price_payloads` under ``work_dir``."""
    schema = "payload_id bigint, symbol string, http_status int, body string"
    return read_all_versions(spark, f"{work_dir.rstrip('/')}/quarantine", schema)


# Hourly activity with a lateness bound -----------------------------------


def stream_hourly_activity_watermarked(
    spark: SparkSession,
    tables_dir: str,
    lateness: str = "6 hours",
    work_dir: str | None = None,
    max_files: int | None = None,
    runs: int = 2,
) -> DataFrame:
    """Hourly comment counts per board; an hour closes once the stream passes it by ``lateness``.

    Rows arriving after their hour has closed are dropped, which bounds the
    state to the open hours. Closed hours are appended once each.
    """
    work = _work(spark, "stream_hourly_activity", work_dir)
    out = f"{work}/hourly"

    def writer():
        source = stream_table(spark, tables_dir, "forum_comments", max_files).select("board", "comment_time")
        timed = source.where(F.col("comment_time").isNotNull()).withColumn("__t", F.col("comment_time").cast("timestamp"))
        hourly = (
            timed.withWatermark("__t", lateness)
            .groupBy("board", F.window("__t", "1 hour").alias("__w"))
            .agg(F.count(F.lit(1)).alias("n_comments"))
            .select("board", F.col("__w.start").cast("timestamp_ntz").alias("hour_start"), "n_comments")
        )
        return hourly.writeStream.format("parquet").outputMode("append")

    _run(writer, f"{work}/checkpoint", out, runs=runs)
    return spark.read.parquet(out)
