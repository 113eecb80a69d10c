"""Connect similar documents that stand together in candidate groups.

A search for similar texts first puts documents into groups, such that similar ones
share a group. This module does the rest: it compares members of a group and returns
the connected components. All members first meet a few leading ones, and pairs already in
one component need no comparison. What is left is compared in blocks by parity sketches,
which rule out nearly every pair that is not similar. Pairs that remain are verified on
their full sets of word shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tonetide.llm.arrow_columns import map_blocks
from tonetide.llm.blocks import Block, find_words, gram_hashes, list_column, mix, word_hashes
from tonetide.llm.components import connected_components, stage

#: Leading members of a group that all others are compared with.
PIVOTS = 8
#: Members of a group that are compared with each other, or with another block, at once.
BLOCK = 1000

IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False


class Rule(NamedTuple):
    """When two documents are similar, and how their sketches rule that out.

    A sketch ends with the parity bits of the whole set, which prove that too many shingles differ. The first
    ``sampled`` values may hold an odd sketch of samples; documents that differ in more than ``most_bits`` bits
    of it are not compared further.
    """

    words: int
    percent: int
    sampled: int = 0
    most_bits: int = 0

    def may_link(self, differing: Any, size: Any) -> Any:
        """Whether sets with ``size`` shingles together can be similar if ``differing`` parity bits differ; columns or arrays."""
        return (100 + self.percent) * differing <= (100 - self.percent) * size


def shingle_rows(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``size`` words, repeats included, with row offsets; short texts are one shingle."""
    words = find_words(data, offsets, IS_WORD)
    hashes = word_hashes(data, words)
    counts = np.diff(words.offsets)
    sizes = np.where(counts < size, np.minimum(counts, 1), counts - size + 1)
    ends = np.append(0, np.cumsum(sizes))
    at = np.repeat(words.offsets[:-1] - ends[:-1], sizes) + np.arange(ends[-1])
    grams = np.append(gram_hashes(hashes, size), np.zeros(size, np.uint64))[at]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[words.offsets[row] : words.offsets[row + 1]]
        grams[ends[row]] = gram_hashes(own, len(own))[0] + np.uint64(len(own))
    return grams, ends


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    grams, ends = shingle_rows(data, offsets, size)
    return [np.unique(grams[a:b]) for a, b in zip(ends, ends[1:])]


def set_id(shingles: np.ndarray) -> int | None:
    """One hash for a whole set; None for an empty one."""
    return int(mix(mix(shingles ^ np.uint64(len(shingles))).sum(keepdims=True)).view(np.int64)[0]) if len(shingles) else None


def parity_bits(items: np.ndarray, bits: int) -> np.ndarray:
    """One bit for each of ``bits`` slots: whether an odd number of the items fall into it.

    Two sets differ in at least as many items as their sketches differ in bits.
    """
    slot = (mix(items + np.uint64(99)) % np.uint64(bits)).view(np.int64)
    return np.packbits((np.bincount(slot, minlength=bits) % 2).astype(bool)).view(np.int64)


def _folded(parity: Column, other: Column) -> Column:
    """A sketch brought to the length of one half as long, if the other is."""
    half = F.size(parity) / 2
    left, right = F.slice(parity, F.lit(1), half.cast("int")), F.slice(parity, (half + 1).cast("int"), half.cast("int"))
    return F.when(F.size(parity) > F.size(other), F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))).otherwise(parity)


def differing_bits(a: Column, b: Column) -> Column:
    """Bits in which two sketches differ, whose lengths are equal or differ by a factor of two."""
    bits = F.zip_with(_folded(a, b), _folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _first(values: Column, count: int) -> Column:
    return F.slice(values, 1, count)


def _after(values: Column, count: int) -> Column:
    return F.slice(values, F.lit(count + 1), F.size(values)) if count else values


def shared_groups(rows: DataFrame) -> DataFrame:
    """``signature, set_id`` of the groups that hold different sets, from a row for each signature of a set.

    Similar sets share many signatures. Groups with the same members become one, named by a hash of them.
    """
    group = Window.partitionBy("signature")
    members = F.sum(F.xxhash64("set_id").bitwiseAND(F.lit(0xFFFFFFFF))).over(group)
    named = rows.select("set_id", F.min("set_id").over(group).alias("least"), F.max("set_id").over(group).alias("most"), members.alias("members"))
    return named.where("least < most").select(F.xxhash64("least", "most", "members").alias("signature"), "set_id").distinct()


def similar_pairs(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, rule: Rule) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose documents are similar.

    ``sketches`` has ``id``, ``size`` and ``parity``. Most other pairs are dropped by their
    sketches, and full sets are made only for the documents of those left.
    """
    brief = [sketches.select(*(F.col(c).alias(f"{c}_{end}") for c in ("id", "size", "parity"))) for end in "ab"]
    both = pairs.join(brief[0], F.col("a") == F.col("id_a")).join(brief[1], F.col("b") == F.col("id_b"))
    sampled, parity = ([part(F.col(f"parity_{end}"), rule.sampled) for end in "ab"] for part in (_first, _after))
    if rule.sampled:
        both = both.where(differing_bits(*sampled) <= rule.most_bits)
    near = stage(both.where(rule.may_link(differing_bits(*parity), F.col("size_a") + F.col("size_b"))).select("a", "b"), "near-pairs")
    # Once written, the ids are known to be few, and Spark sends them to the texts instead of shuffling those.
    wanted = stage(near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near-ids")

    def shingles(block: Block) -> list[pa.Array]:
        sets = shingle_sets(block.data, block.offsets, rule.words)
        return [list_column(np.concatenate(sets).view(np.int64), np.append(0, np.cumsum([len(s) for s in sets])))]

    texts = docs.select("doc_id", "text").join(wanted, "doc_id")
    sets = stage(map_blocks(texts, "text", {"shingles": ArrayType(LongType())}, shingles, drop=["text"]), "sets")
    left, right = sets.toDF("a", "of_a"), sets.toDF("b", "of_b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    verified = 100 * shared >= rule.percent * (F.size("of_a") + F.size("of_b") - shared)
    return near.join(left, "a").join(right, "b").where(verified).select("a", "b")


def link_members(docs: DataFrame, profiles: DataFrame, shared: DataFrame, rule: Rule) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``profiles``.

    ``profiles`` has ``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets, null for
    empty ones) and ``parity``, and may have longer sketches, ``fine``, for the comparison of whole groups;
    ``shared`` has ``signature`` and ``set_id``. ``component_id`` is the
    smallest ``doc_id`` reachable by links. Rows that share a ``doc_id`` count as linked, and rows without one
    belong to a group only through others that have one.
    """
    size_fits = f"100 * least(size, other_size) >= {rule.percent} * greatest(size, other_size)"
    # Equal sets are one node, named by its smallest document.
    nodes = profiles.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.min("n_shingles").alias("size")
    )
    shared = stage(shared.join(nodes, "set_id").select("signature", "id", "size"), "signatures")
    members = shared.select("id").distinct()
    kinds = [c for c in ("parity", "fine") if c in profiles.columns]
    sketches = profiles.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), *kinds).join(members, "id")
    sketches = stage(sketches, "sketches")

    # First each set meets the group leader with which it shares most groups.
    leaders = shared.groupBy("signature").agg(F.min(F.struct("id", "size")).alias("leader"))
    leaders = leaders.select("signature", F.col("leader.id").alias("other_id"), F.col("leader.size").alias("other_size"))
    met = shared.join(leaders, "signature").where("id > other_id").where(size_fits)
    often = met.groupBy("id", "other_id").count()
    first = often.groupBy(F.col("id").alias("a")).agg(F.max_by("other_id", "count").alias("b"))
    links = stage(similar_pairs(first, sketches, docs, rule), "pairs")
    components = stage(connected_components(links), "components")

    # Then members of groups that are still apart meet some leading members, and the rest each other.
    for pairs_of in (_pairs_with_leaders, _pairs_between_blocks):
        apart = stage(_apart(shared, components), "apart")
        if apart.isEmpty():
            break
        links = stage(links.union(similar_pairs(pairs_of(apart, sketches, rule, size_fits), sketches, docs, rule)), "pairs")
        components = stage(connected_components(links), "components")
        shared = apart.where(F.col("place") > PIVOTS).select("signature", "id", "size")

    named = nodes.join(components, "id", "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    return profiles.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _apart(shared: DataFrame, components: DataFrame) -> DataFrame:
    """Members of groups that span several components, numbered within their group."""
    group = Window.partitionBy("signature")
    return (
        shared.join(components, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .withColumn("least", F.min("component").over(group))
        .withColumn("most", F.max("component").over(group))
        .where("least < most")
        .withColumn("place", F.row_number().over(group.orderBy("id")))
        .select("signature", "id", "size", "component", "place")
    )


def _pairs_with_leaders(apart: DataFrame, sketches: DataFrame, rule: Rule, size_fits: str) -> DataFrame:
    """Pairs of each member with the first ones of its groups, unless sizes or components rule them out."""
    leaders = apart.where(F.col("place") <= PIVOTS).select("signature", *(F.col(c).alias(f"other_{c}") for c in ("id", "size", "component")))
    pairs = apart.join(leaders, "signature").where("id > other_id AND component <> other_component").where(size_fits)
    return pairs.select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct()


def _pairs_between_blocks(apart: DataFrame, sketches: DataFrame, rule: Rule, size_fits: str) -> DataFrame:
    """All pairs of different components within a group that sizes and parity sketches do not rule out.

    Members of a block have sketches of one length.
    """
    numbers = ["id", "size", "component"]
    # Where the parity bits of the whole set begin.
    start = len(numbers) + rule.sampled

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        parity = table.column("parity").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        values = np.column_stack([*(table.column(c).to_numpy() for c in numbers), parity])
        return pa.table({"signature": [key[0].as_py()], "width": [key[1].as_py()], "block": [key[2].as_py()], "members": pa.array([values.tobytes()], pa.binary())})

    def folded(parity: np.ndarray, width: int) -> np.ndarray:
        while parity.shape[1] > width:
            half = parity.shape[1] // 2
            parity = parity[:, :half] ^ parity[:, half:]
        return parity

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, width, other_width in zip(*(batch.column(c).to_pylist() for c in ("members", "others", "width", "other_width"))):
                a = np.frombuffer(left, np.int64).reshape(-1, start + width)
                b = np.frombuffer(right, np.int64).reshape(-1, start + other_width)
                # Folded sketches rule out most pairs at less cost, and the full ones nearly all others.
                full = min(width, other_width)
                of_a, of_b = ([folded(x[:, start:], bits) for bits in (max(full // 8, 1), full)] for x in (a, b))
                for row, *own in zip(a, *of_a):
                    fits = 100 * np.minimum(row[1], b[:, 1]) >= rule.percent * np.maximum(row[1], b[:, 1])
                    near = np.flatnonzero(fits & (row[0] > b[:, 0]) & (row[2] != b[:, 2]))
                    if rule.sampled:
                        samples = b[near, len(numbers) : start] ^ row[len(numbers) : start]
                        near = near[np.bitwise_count(samples.view(np.uint64)).sum(axis=1, dtype=np.int64) <= rule.most_bits]
                    for sketch, others in zip(own, of_b):
                        differing = np.bitwise_count((others[near] ^ sketch).view(np.uint64)).sum(axis=1, dtype=np.int64)
                        near = near[rule.may_link(differing, row[1] + b[near, 1])]
                    if len(near):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), row[0])), pa.array(b[near, 0])], ["a", "b"])

    finest = F.col("fine" if "fine" in sketches.columns else "parity")
    sketched = apart.join(sketches.select("id", finest.alias("parity"), (F.size(finest) - rule.sampled).alias("width")), "id")
    sketched = sketched.withColumn("block", F.floor(F.col("place") / BLOCK))
    packed = sketched.groupBy("signature", "width", "block").applyInArrow(pack, "signature long, width long, block long, members binary")
    blocks_of = stage(packed, "blocks")
    others = blocks_of.toDF("signature", "other_width", "other_block", "others")
    # Each pair is kept where its larger id comes first, so blocks meet in both orders.
    both = blocks_of.join(others, "signature").where("width <= 2 * other_width AND other_width <= 2 * width")
    return both.select("members", "others", "width", "other_width").mapInArrow(compare, "a long, b long").distinct()
