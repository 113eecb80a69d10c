"""Reading and writing tables: Parquet stages, quoted CSV, and a shared scratch area.

Stage outputs are written under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder, so
they survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

TABLE_NAMES: tuple[str, ...] = (
    "forum_comments",
    "finance_lexicon",
    "price_quotes",
    "daily_bars",
    "api_payloads",
    "news_headlines",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A Parquet row group is never split, so a small file with one large row
    group is read by one task (even when Spark plans several byte ranges for
    it) and text scoring would run on one core. Spark pushes later filters
    and column pruning below this repartition, so only the needed columns of
    the kept rows move. A large table scans in far more partitions than
    there are cores and passes through unchanged.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stage tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tonetide-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/tonetide-runs/{name}-{uuid.uuid4().hex}"


def scan_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Load a stage table written by :func:`sink_table`, optionally with its known schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def sink_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Save a stage result as Parquet, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read headed, comma-separated CSV whose quotes are doubled inside fields.

    Without a schema every column is read as text, keeping values such as
    ``1.50`` spelled as written. An empty unquoted field is null and a quoted
    empty field (``""``, as :func:`sink_csv` writes an empty string) is
    empty text. ``multi_line`` allows newlines inside quoted fields but makes
    each file one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        # Spark's default null marker is the empty string, which would turn a
        # quoted "" into null; a lone NUL character never occurs as a field.
        .option("nullValue", "\u0000")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def text_cells(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text, so that CSV can hold them."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def sink_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write headed CSV with doubled quotes and no trimming.

    List cells are written as JSON text. ``partition_by`` gives one folder per
    value (one per symbol for prices); ``sort_within`` orders the rows of each
    file.
    """
    out = text_cells(df)
    keys = [F.col(c) for c in [*partition_by, *sort_within]]
    if keys:
        # Range partitioning on (folder, order) keys keeps every file sorted and
        # splits a very large folder over several tasks instead of one.
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = (
        out.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
