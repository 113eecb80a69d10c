"""Stored comments: a snapshot table kept current by merging scrape batches, and the removal of withdrawn content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.functions.text import is_removed
from tonetide.operators.comments import COMMENT_COLUMNS, latest_snapshots
from tonetide.operators.snapshots import merge_version, read_version, write_version
from tonetide.plans import common
from tonetide.sources.tables import fresh_path, scan_table, sink_table

DEFAULT_CUTOFF = "2024-07-01"


def upsert_comment_snapshots(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build the snapshot table from scrapes before ``cutoff``, then merge the later ones into it.

    The later scrapes are merged by comment_id (a later scrape replaces the stored
    row), and merged a second time to show that a re-run changes nothing. The
    returned table is the final version.
    """
    rows = common.comments(spark, tables_dir).select(*COMMENT_COLUMNS)
    root = fresh_path(spark, "comment_snapshots")
    limit = F.lit(cutoff).cast("timestamp_ntz")
    write_version(latest_snapshots(rows.where(F.col("scraped_at") < limit)), root, 0)
    later = rows.where(F.col("scraped_at") >= limit)
    for version in (0, 1):
        merge_version(spark, root, version, later, rows.schema)
    return read_version(spark, root, 2, rows.schema)


def without_withdrawn(rows: DataFrame) -> DataFrame:
    """All scrapes, with text and author replaced where the comment's latest scrape shows them as deleted or removed.

    Only comments with something withdrawn are joined back to the scrapes.
    """
    current = latest_snapshots(rows.select("comment_id", "scraped_at", "comment_text", "author"))
    text, author = F.when(is_removed("comment_text"), F.col("comment_text")), F.when(F.col("author") == "[deleted]", F.col("author"))
    withdrawn = current.select("comment_id", text.alias("__text"), author.alias("__author")).where("__text IS NOT NULL OR __author IS NOT NULL")
    purged = {"comment_text": F.coalesce("__text", "comment_text"), "author": F.coalesce("__author", "author")}
    return rows.join(withdrawn, "comment_id", "left").withColumns(purged).select(*rows.columns)


def purge_withdrawn_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the scrapes, then replace the stored table by one without content that was withdrawn later.

    The purged rows are complete in a table of their own before the stored files, made by this run, are
    overwritten, so an interrupted run loses nothing.
    """
    stored = fresh_path(spark, "stored_comments")
    sink_table(common.comments(spark, tables_dir).select(*COMMENT_COLUMNS), stored)
    rows = scan_table(spark, stored)
    purged = common.staged(without_withdrawn(rows), "purged_comments")
    sink_table(purged, stored, mode="overwrite")
    return scan_table(spark, stored, rows.schema)


# Reference SQL (DuckDB dialect) over the input tables registered as views under their own names.
PURGE_WITHDRAWN_COMMENTS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (comment_id) comment_id, comment_text, author FROM forum_comments ORDER BY comment_id, scraped_at DESC),
w AS (SELECT *, coalesce(regexp_replace(comment_text, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('[deleted]', '[removed]'), false) AS gone FROM l)
SELECT f.* REPLACE (CASE WHEN w.gone THEN w.comment_text ELSE f.comment_text END AS comment_text,
                    CASE WHEN w.author = '[deleted]' THEN w.author ELSE f.author END AS author)
FROM forum_comments f LEFT JOIN w USING (comment_id)
"""
