"""Token ids of a corpus as Parquet files that can be read in part.

The corpus is written in document order. Each row holds one document: its id,
the file part it lies in, where its ids begin within that part, their number,
and the ids as a list column. Small values are delta- or dictionary-encoded,
row groups are sized for selective reads, and page indexes let readers skip to
the pages of some documents. A reader that wants only ``n_tokens`` never touches
the ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonetide.llm.arrow_columns import in_small_batches
from tonetide.llm.blocks import blocks
from tonetide.llm.byte_bpe import byte_encoding
from tonetide.llm.word_bpe import read_rules

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode every whole text and write the ids to a new folder, in ascending ``doc_id`` order.

    ``end_id`` is appended to every document. A null text counts as empty, so its
    ids are just the end id. Rows without a ``doc_id`` are refused by the reader's
    schema and must be dropped before. Repeated ids stay as separate rows.
    """
    rules = read_rules(tokenizer)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for block in blocks(batches, "text"):
            data, ends = block.data.tobytes(), block.offsets.tolist()
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
            found = [byte_encoding(rules).encode_to_numpy(text, allowed_special="all") for text in texts]
            counts = np.array([len(ids) + 1 for ids in found])
            offsets = np.append(0, np.cumsum(counts))
            flat = np.full(offsets[-1], end_id, np.int32)
            for ids, start in zip(found, offsets.tolist()):
                flat[start : start + len(ids)] = ids
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))
            starts = written + offsets[:-1]
            written += int(offsets[-1])
            columns = [block.rows.column("doc_id"), pa.array(np.full(len(found), part, np.int32)), pa.array(starts), pa.array(counts), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "part_start", "n_tokens", "ids"])

    # Texts are sorted before they are encoded, so that each is encoded only once.
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        in_small_batches(ordered).mapInArrow(encode, SCHEMA)
        .write.option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", True)
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder with ``start``, the number of ids before each in the whole corpus."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    # One row for each part of the folder, so no more than the tasks that wrote it.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def with_checksums(rows: DataFrame) -> DataFrame:
    """Replace the ids by their CRC-32 as little-endian unsigned 32-bit integers."""

    def checksum(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            flat, offsets = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            offsets = offsets - offsets[0]
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(offsets, offsets[1:])]
            same = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*same, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return in_small_batches(rows.select("doc_id", "start", "n_tokens", "ids")).mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
