"""Shared loading and staging for the jobs in this package.

Every job takes the folder that holds the input tables and reads them as
``<folder>/<name>.parquet``. Jobs that save a stage write it to a fresh path
under the cluster's shared folder and return the table read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonetide.sources.outputs import replace_tables
from tonetide.sources.tables import fresh_path, read_table, scan_table, sink_table, spread


def comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """forum_comments, spread over the cores when the scan is a single split."""
    return spread(read_table(spark, tables_dir, "forum_comments"))


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "finance_lexicon")


def quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_quotes")


def bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_bars")


def payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_payloads")


def headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "news_headlines"))


def saved(df: DataFrame, name: str, output: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Save a job's result and return it as read back.

    With ``output`` it becomes the current table ``name`` of that folder, in place of an earlier
    one; otherwise it goes to a new table under the shared folder.
    """
    if output is None:
        return staged(df, name, partition_by)
    return replace_tables(output, {name: df}, partition_by)[name]


def staged(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new table under the shared folder and read it back.

    The path is created by this call, so overwriting it removes nothing else.
    Reading the table back also cuts the lineage for later steps. The table is
    read with the schema it was written with (partition columns last), so an
    empty result, which leaves no data files to infer a schema from, still
    reads back as an empty table.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    sink_table(df, path, partition_by=partition_by, mode="overwrite")
    fields = [f for f in df.schema.fields if f.name not in partition_by]
    fields += [df.schema[c] for c in partition_by]
    return scan_table(spark, path, StructType(fields))
