"""Keyed snapshot tables kept current by merging batches (copy-on-write versions).

Each version of a table is a complete copy in a folder of its own, or shares that
of the version before if nothing changed. Merging a
batch reads version n, keeps the latest row per key over the stored rows and
the batch, and writes version n + 1. The merge is a mergeable max per key, so
it is idempotent (merging a batch twice changes nothing) and independent of
batch order.

Every attempt to write a version takes a new folder, which is entered in the
table's list of finished versions only once it is complete. Readers follow that
list, so what an interrupted attempt left behind is never read or added to, and
a version without rows is a version like any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.operators.comments import latest_snapshots
from tonetide.sources.tables import fresh_path, scan_table, sink_table


def _finished(spark: SparkSession, root: str) -> DataFrame:
    """``version`` and ``folder`` of every finished write under ``root``."""
    schema = "version bigint, folder string"
    try:
        return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/finished")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _folders(spark: SparkSession, root: str, which: Column) -> list[str]:
    """One finished folder for each chosen version, oldest first."""
    rows = _finished(spark, root).where(which).groupBy("version").agg(F.min("folder").alias("folder")).collect()
    return [f"{root.rstrip('/')}/{row['folder']}" for row in sorted(rows)]


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write one complete version, unless a finished one is there.

    A replayed micro-batch or merge computes exactly the rows already written, so
    a finished version is kept as it is.
    """
    spark = df.sparkSession
    if _folders(spark, root, F.col("version") == version):
        return
    folder = f"rows-{version}-{uuid.uuid4().hex}"
    df.write.parquet(f"{root.rstrip('/')}/{folder}")
    _enter(spark, root, version, folder)


def _enter(spark: SparkSession, root: str, version: int, folder: str) -> None:
    """Add a complete folder to the list of finished versions."""
    entry = spark.range(1, numPartitions=1).select(F.lit(version).cast("bigint").alias("version"), F.lit(folder).alias("folder"))
    entry.write.mode("append").parquet(f"{root.rstrip('/')}/finished")


def read_version(spark: SparkSession, root: str, version: int, schema) -> DataFrame:
    """Rows of a finished version."""
    folders = _folders(spark, root, F.col("version") == version)
    if not folders:
        raise ValueError(f"{root} has no finished version {version}")
    return spark.read.schema(schema).parquet(folders[0])


def read_all_versions(spark: SparkSession, root: str, schema) -> DataFrame:
    """Rows of all finished versions together, for tables that hold one batch in each."""
    folders = _folders(spark, root, F.lit(True))
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest finished version under ``root``, or None when the table has none yet."""
    return _finished(spark, root).agg(F.max("version")).first()[0]


def keep_latest(key: Sequence[str], order: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """A reducer keeping, per key, the row with the greatest ``order`` values."""

    def reduce(df: DataFrame) -> DataFrame:
        others = [c for c in df.columns if c not in (*key, *order)]
        best = F.max(F.struct(*[F.col(c) for c in (*order, *others)])).alias("__best")
        reduced = df.groupBy(*key).agg(best)
        return reduced.select(*[F.col(c) if c in key else F.col(f"__best.{c}").alias(c) for c in df.columns])

    return reduce


def merge_batch(
    current: DataFrame | None,
    batch: DataFrame,
    reducer: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
) -> DataFrame:
    """Stored rows and a new batch, reduced to one row per key.

    Only keys present in the batch can change, so the stored rows of other
    keys pass through untouched (an anti-join on the batch's keys) and only
    the rest is shuffled and reduced. When the batch's key set is small,
    adaptive execution broadcasts it (its size is measured at run time), so
    the stored table is read and written but never shuffled. Keys are
    compared null-safely, as grouping compares them.
    """
    if current is None:
        return reducer(batch)
    batch = batch.select(*current.columns)
    keys = batch.select(*[F.col(k).alias(f"__k_{k}") for k in key]).distinct()
    cond = None
    for k in key:
        part = F.col(k).eqNullSafe(F.col(f"__k_{k}"))
        cond = part if cond is None else cond & part
    untouched = current.join(keys, cond, "left_anti")
    touched = current.join(keys, cond, "left_semi")
    return untouched.unionByName(reducer(touched.unionByName(batch)))


def changed_comments(current: DataFrame, batch: DataFrame) -> DataFrame:
    """``comment_id`` of the comments that a batch adds to the stored ones or has a later scrape of."""
    latest = batch.where("comment_id IS NOT NULL").groupBy("comment_id").agg(F.max("scraped_at").alias("__latest"))
    stored = current.select("comment_id", F.col("scraped_at").alias("__stored"))
    later = F.coalesce(F.col("__stored") < F.col("__latest"), F.col("__stored").isNull())
    return latest.join(stored, "comment_id", "left").where(later).select("comment_id")


def merge_comments(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Insert unseen comments; replace a stored one only by a later scrape.

    Which comments change is found from ids and times alone. Their ids are written first, so that Spark knows
    how many there are: a few are sent to the stored rows, which then need no shuffle. If nothing
    changes, the result is ``current`` itself.
    """
    if current is None:
        return latest_snapshots(batch)
    path = fresh_path(current.sparkSession, "changed_comments")
    sink_table(changed_comments(current, batch), path)
    changed = scan_table(current.sparkSession, path, "comment_id bigint")
    if changed.isEmpty():
        return current
    incoming = batch.select(*current.columns).join(changed, "comment_id", "left_semi")
    return current.join(changed, "comment_id", "left_anti").unionByName(latest_snapshots(incoming))


def merge_version(spark: SparkSession, root: str, version: int, batch: DataFrame, schema) -> None:
    """Merge comments into a stored version and make the result the next one, unless that is finished.

    If the batch changes nothing, both versions share one folder and no row is written again.
    """
    if _folders(spark, root, F.col("version") == version + 1):
        return
    current = read_version(spark, root, version, schema)
    merged = merge_comments(current, batch)
    if merged is current:
        _enter(spark, root, version + 1, _folders(spark, root, F.col("version") == version)[0].rsplit("/", 1)[1])
    else:
        write_version(merged, root, version + 1)
