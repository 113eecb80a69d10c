"""Add columns computed from blocks of whole texts, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from tonetide.llm.blocks import Block, blocks


#: Texts sent to a task's Python process at once; larger batches only take more memory.
BATCH_BYTES = 2 << 20


def in_small_batches(df: DataFrame) -> DataFrame:
    """The same rows, with the session set to send texts to Python in batches of bounded size."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def map_blocks(
    df: DataFrame,
    text: str,
    added: dict[str, DataType],
    compute: Callable[[Block], Sequence[pa.Array]],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Keep the rows and add one computed column per entry of ``added``.

    An existing column of the same name is replaced. ``compute`` gets a block of
    whole texts and returns one array per added column, a value for each row. It
    still sees the columns named in ``drop``.
    """
    kept = [f for f in df.schema.fields if f.name not in added and f.name not in drop]
    names = [*(f.name for f in kept), *added]
    schema = StructType([*kept, *(StructField(name, kind) for name, kind in added.items())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            same = [block.rows.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*same, *compute(block)], names)

    needed = df.select(*dict.fromkeys([*(f.name for f in kept), text, *drop]))
    return in_small_batches(needed).mapInArrow(run, schema)
