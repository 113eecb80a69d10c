"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonetide.sources.tables import fresh_path, scan_table, sink_table


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, which also ends its lineage."""
    path = fresh_path(df.sparkSession, name)
    sink_table(df, path)
    return scan_table(df.sparkSession, path, df.schema)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Links may repeat, point either way, or join an id to itself; null ends are left
    out. Each step only replaces links, so memory stays bounded however large a
    component is, and the number of steps grows with the logarithm of its length.
    """
    known = links.where("a IS NOT NULL AND b IS NOT NULL")
    edges = stage(known.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
        # Larger neighbours move to the smallest neighbour.
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v >= u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Smaller neighbours, and the id itself, move to the smallest one.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stage(small.distinct(), "small-star")
    return edges.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))
