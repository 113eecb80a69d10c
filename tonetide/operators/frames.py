"""Small whole-frame steps shared by the jobs: date windows, renames, defaults and date order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


def date_window(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Rows whose date in ``col`` lies in [start, end], both ends included.

    ``start`` and ``end`` are ISO dates. The comparison is on calendar dates,
    so a timestamp column counts by its wall-clock day. The condition is a
    plain range predicate, which Spark pushes into a Parquet scan when the
    column is stored.
    """
    day = F.col(col).cast("date")
    return df.where(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping``, in its order, renamed to its values."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def fill_missing(df: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Replace nulls by defaults: text becomes '' and a list of text becomes [] unless ``defaults`` says otherwise.

    ``defaults`` maps column names to values; without it every string column
    gets '' and every array-of-string column an empty array.
    """
    if defaults is None:
        defaults = {}
        for field in df.schema.fields:
            if isinstance(field.dataType, StringType):
                defaults[field.name] = ""
            elif isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, StringType):
                defaults[field.name] = []
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.name in defaults:
            value = defaults[field.name]
            fill = F.array().cast(field.dataType) if value == [] else F.lit(value).cast(field.dataType)
            c = F.coalesce(c, fill)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def sort_by_date(df: DataFrame, col: str = "date", by: Sequence[str] = (), within_partitions: bool = False) -> DataFrame:
    """Rows oldest first (within each ``by`` series when given).

    A global order is a range-partitioned sort. ``within_partitions`` only
    sorts each partition, which is all a writer needs after it has been
    partitioned by the series keys, and adds no shuffle.
    """
    keys = [*[F.col(k) for k in by], F.col(col).asc()]
    return df.sortWithinPartitions(*keys) if within_partitions else df.orderBy(*keys)
