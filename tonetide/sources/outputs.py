"""Results in a folder of the user's choice, which a later run replaces as a whole.

Each run writes its tables to new folders and enters itself in the list of finished runs once
all of them are complete. Readers take the latest finished run. So a second run replaces the
tables of the first, a failed run changes nothing, and no file of the folder is ever removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonetide.sources.tables import scan_table, sink_table


def _latest_run(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Number and name of the latest finished run; 0 and None if there is none."""
    try:
        runs = spark.read.schema("number bigint, run string").parquet(f"{folder}/finished")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return 0, None
        raise
    last = runs.agg(F.max(F.struct("number", "run")).alias("last")).first()["last"]
    return (last["number"], last["run"]) if last else (0, None)


def replace_tables(
    folder: str, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Save tables under their names as the current ones of ``folder``, all at once, and read them back."""
    folder = folder.rstrip("/")
    spark = next(iter(tables.values())).sparkSession
    run = uuid.uuid4().hex
    for name, df in tables.items():
        sink_table(df, f"{folder}/{name}-{run}", partition_by)
    number = _latest_run(spark, folder)[0] + 1
    entry = spark.range(1, numPartitions=1).select(F.lit(number).cast("bigint").alias("number"), F.lit(run).alias("run"))
    sink_table(entry, f"{folder}/finished", mode="append")
    back = {}
    for name, df in tables.items():
        fields = [f for f in df.schema.fields if f.name not in partition_by] + [df.schema[c] for c in partition_by]
        back[name] = scan_table(spark, f"{folder}/{name}-{run}", StructType(fields))
    return back


def current_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table of that name from the latest finished run."""
    folder = folder.rstrip("/")
    run = _latest_run(spark, folder)[1]
    if run is None:
        raise ValueError(f"{folder} holds no finished run")
    return scan_table(spark, f"{folder}/{name}-{run}")
