"""Link documents whose word-shingle sets are similar, by partitioned-and-enumerated signatures.

Two sets with Jaccard similarity of at least ``3/4`` differ in at most a third of
the smaller one's shingles. The shingle domain is cut into more parts than that, so
some non-empty part holds the same shingles in both sets. Each set is given one
signature for each of its parts, a hash of the shingles within it. Sets of about
equal size use the same number of parts; a set near the upper end of its size band
also gets the signatures of the next band.

With ``d`` differences possible, two sets share a signature even among their ``d + 1``
rarest ones, so the others are left out: passages that many documents share do not
make candidates of them all. Rarity comes from a sketch of fixed size over all
shingles; any fixed order keeps the join exact. A set whose shingles fall into ``d``
parts or fewer gets single shingles as signatures besides, which finds its partners
of the same kind.

Candidates are then compared within their groups and verified on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tonetide.llm.arrow_columns import in_small_batches, map_blocks
from tonetide.llm.blocks import Block, blocks, list_column, mix
from tonetide.llm.components import stage
from tonetide.llm.similar_groups import Rule, link_members, parity_bits, set_id, shared_groups, shingle_rows, shingle_sets

GRAM = 5
#: Slots of the shingle sketch, and how many of them travel in one row.
SLOTS, SLOTS_PER_ROW = 1 << 17, 1 << 10
BAND_RATIO = 4
#: Bits of a fine sketch, unless a set has more shingles.
FINE_BITS = 2048
RULE = Rule(words=GRAM, percent=75)


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """Shingles of the whole corpus counted in ``SLOTS`` slots, whatever its size."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for block in blocks(batches, "text"):
            grams, _ = shingle_rows(block.data, block.offsets, GRAM)
            total += np.bincount((grams % np.uint64(SLOTS)).view(np.int64), minlength=SLOTS)
        rows = [part.tobytes() for part in total.reshape(-1, SLOTS_PER_ROW)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())], ["slots", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row, np.int64) for row in table.column("counts").to_pylist())
        return pa.table({"slots": table.column("slots")[:1].cast(pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "slots int, counts binary"
    rows = in_small_batches(docs.select("text")).mapInArrow(count, schema).groupBy("slots").applyInArrow(add, schema).orderBy("slots").collect()
    return np.concatenate([np.frombuffer(row["counts"], np.int64) for row in rows]) if rows else np.zeros(SLOTS, np.int64)


def _rarest(signatures: np.ndarray, frequency: np.ndarray, kept: int) -> np.ndarray:
    return signatures[np.lexsort((signatures, frequency))[:kept]]


def signatures(shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Signatures of one set; two sets with a similarity of 3/4 or more share at least one."""
    size = len(shingles)
    if not size:
        return np.zeros(0, np.uint64)
    differences = size // 3
    often = frequencies[(shingles % np.uint64(SLOTS)).view(np.int64)]
    found, thin = [], False
    bands = {int(np.log(n + 0.5) / np.log(BAND_RATIO)) for n in (size, size * 4 // 3)}
    for band in bands:
        parts = np.uint64(2 * (BAND_RATIO ** (band + 1) // 3 + 1))
        part = mix(shingles) % parts
        order = np.argsort(part, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(part[order].view(np.int64)) != 0))
        own = np.add.reduceat(mix(shingles[order] + np.uint64(band + 1)), first)
        found.append(_rarest(mix(own), np.minimum.reduceat(often[order], first), differences + 1))
        thin |= len(first) <= differences
    if thin:
        found.append(_rarest(shingles, often, differences + 1))
    return np.concatenate(found)


def set_profiles(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets, null for empty ones), ``parity`` and ``fine`` of every row."""

    def profile(block: Block) -> list[pa.Array]:
        sets = shingle_sets(block.data, block.offsets, GRAM)
        sketches = [pa.array([sketch(s) for s in sets], pa.list_(pa.int64())) for sketch in (parity_sketch, fine_sketch)]
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) for s in sets], pa.int64()), *sketches]

    kinds = {"n_shingles": LongType(), "set_id": LongType(), "parity": ArrayType(LongType()), "fine": ArrayType(LongType())}
    return map_blocks(docs.select("doc_id", "text"), "text", kinds, profile, drop=["text"])


def shared_signatures(docs: DataFrame) -> DataFrame:
    """``signature, set_id`` of all signatures that different sets share."""
    frequencies = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs))

    def sign(block: Block) -> list[pa.Array]:
        sets = shingle_sets(block.data, block.offsets, GRAM)
        found = [signatures(s, frequencies.value) for s in sets]
        ends = np.append(0, np.cumsum([len(f) for f in found]))
        flat = np.concatenate(found).view(np.int64)
        return [pa.array([set_id(s) for s in sets], pa.int64()), list_column(flat, ends)]

    rows = map_blocks(docs.select("text"), "text", {"set_id": LongType(), "signatures": ArrayType(LongType())}, sign, drop=["text"])
    return shared_groups(rows.select("set_id", F.explode("signatures").alias("signature")))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity bits of a set, about one for each shingle, so that large sets can be told apart too."""
    return parity_bits(shingles, max(64, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else 64)


def fine_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity bits with up to 16 for each shingle of a usual text, so that few differences share a bit and hide each other."""
    bits = 1 << max(len(shingles) - 1, 0).bit_length()
    return parity_bits(shingles, max(64, bits, min(8 * bits, FINE_BITS)))


def link_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable by links. Texts without words
    are linked with nothing. Rows that share a ``doc_id`` keep a row each and count as linked. Rows without
    a ``doc_id`` belong to a group only through others that have one.
    """
    return link_members(docs, stage(set_profiles(docs), "profiles"), shared_signatures(docs), RULE)
