"""Remove long passages that stand earlier in the corpus, by a distributed merge sort of suffixes.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a
document with a smaller id, or sooner in the same one. Sorting every suffix would
multiply the corpus, so suffixes are taken at anchors that the text itself fixes: the
least hash of all short grams within a string picks one, and equal strings pick the
same. Suffixes whose anchor gram stands only once drop out first.

The others are sorted in each task, cut to the bytes that their strings span. Of equal
ones in a task only the earliest goes on, and the rest are removed. They are exchanged as front-coded runs: each suffix without the prefix it shares with the one
before. A loser tree combines the runs. It knows how much each contender shares with
the last winner and compares only what lies beyond. Equal suffixes then stand together,
and only different ones around the edges of a repeat are compared string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from tonetide.llm.arrow_columns import in_small_batches, map_blocks
from tonetide.llm.blocks import Block, blocks, hash_prefixes, hash_ranges, list_column
from tonetide.llm.components import stage

LENGTH = 100
GRAM = 32
#: Suffixes sorted into one run, and suffixes expected in one bucket of the exchange.
RUN, BUCKET = 100_000, 20_000
_PLACE_BITS = np.uint64(28)


class Anchors(NamedTuple):
    """Anchor grams of a block, and the first and last start of the strings that picked each."""

    grams: np.ndarray
    first: np.ndarray
    last: np.ndarray


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> Anchors:
    """Anchors of all strings of ``length`` bytes that lie within one document."""
    window = length - GRAM + 1
    if len(data) < length:
        return Anchors(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    places = np.arange(len(data) - GRAM + 1)
    grams = hash_ranges(hash_prefixes(data), places, places + GRAM)
    keys = np.full(-(-len(grams) // window) * window, np.iinfo(np.uint64).max)
    keys[: len(grams)] = grams >> _PLACE_BITS << _PLACE_BITS | places.astype(np.uint64)
    # Least key of every window: from its start to the end of a row, and from the next row's start on.
    rows = keys.reshape(-1, window)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    least = np.minimum(behind[:starts], ahead[window - 1 : window - 1 + starts])
    picked = (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    fits = np.zeros(starts + 1, np.int64)
    sizes = np.diff(offsets)
    long = sizes >= length
    np.add.at(fits, offsets[:-1][long], 1)
    np.add.at(fits, offsets[1:][long] - length + 1, -1)
    valid = np.flatnonzero(np.cumsum(fits[:-1]) > 0)
    if not len(valid):
        return Anchors(np.zeros(0, np.uint64), valid, valid)
    new = np.append(True, (np.diff(valid) > 1) | (np.diff(picked[valid]) != 0))
    first = valid[new]
    last = valid[np.append(np.flatnonzero(new)[1:], len(valid)) - 1]
    return Anchors(grams[picked[first]], first, last)


def repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and the anchor grams in it that stand more than once in the corpus.

    A gram that a block of texts holds several times is known to repeat. Only its first place is
    counted with those of other blocks, so that a very common passage does not meet in one task.
    """

    def anchors(block: Block) -> list[pa.Array]:
        grams = find_anchors(block.data, block.offsets, length)
        _, first, of, counts = np.unique(grams.grams, return_index=True, return_inverse=True, return_counts=True)
        # 0: may be the only one; 1: first of several; more: a further one, by its place.
        kinds = np.where(counts[of] > 1, np.arange(len(of)) + 2, 0)
        kinds[first[counts > 1]] = 1
        ends = np.searchsorted(grams.first, block.offsets)
        return [list_column(grams.grams.view(np.int64), ends), list_column(kinds, ends)]

    rows = map_blocks(docs, "text", {"grams": ArrayType(LongType()), "kinds": ArrayType(LongType())}, anchors, drop=["text"])
    found = rows.select("doc_id", F.explode(F.arrays_zip("grams", "kinds")).alias("x")).select("doc_id", F.col("x.grams").alias("gram"), F.col("x.kinds").alias("kind"))
    together = Window.partitionBy("gram", F.when(F.col("kind") > 1, F.col("kind")))
    counted = found.withColumn("n", F.count("*").over(together))
    return counted.where("n > 1 OR kind > 0").groupBy("doc_id").agg(F.collect_set("gram").alias("grams"))


class Run(NamedTuple):
    """Sorted suffixes, each as the length shared with the one before and its remaining bytes."""

    shared: np.ndarray
    sizes: np.ndarray
    tails: bytes
    doc_ids: np.ndarray
    starts: np.ndarray


def earliest_of_equal(suffixes: list[bytes], doc_ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the earliest copy of every suffix, and of all later copies."""
    seen: set[bytes] = set()
    later = np.zeros(len(suffixes), bool)
    for i in np.lexsort((starts, doc_ids)).tolist():
        later[i] = suffixes[i] in seen
        seen.add(suffixes[i])
    return np.flatnonzero(~later), np.flatnonzero(later)


def front_coded(suffixes: list[bytes], doc_ids: np.ndarray, starts: np.ndarray) -> Run:
    """Sort suffixes and leave out the prefixes they share."""
    order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64)
    sizes = np.array([len(s) for s in suffixes], np.int32)[order]
    width = int(sizes.max())
    table = np.frombuffer(b"".join(suffixes[i].ljust(width, b"\0") for i in order), np.uint8).reshape(-1, width)
    differ = np.column_stack([table[1:] != table[:-1], np.ones(len(table) - 1, bool)]).argmax(axis=1)
    shared = np.append(0, np.minimum(differ, np.minimum(sizes[1:], sizes[:-1]))).astype(np.int32)
    column = np.arange(width)
    kept = (column >= shared[:, None]) & (column < sizes[:, None])
    return Run(shared, sizes, table[kept].tobytes(), doc_ids[order], starts[order])


def _read(run: Run) -> Iterator[tuple[int, bytes, int, int]]:
    before, at = b"", 0
    for shared, size, doc_id, start in zip(*(x.tolist() for x in (run.shared, run.sizes, run.doc_ids, run.starts))):
        before = before[:shared] + run.tails[at : at + size - shared]
        at += size - shared
        yield shared, before, doc_id, start


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known to agree."""
    end = min(len(a), len(b))
    x, y = a[known:end], b[known:end]
    if x == y:
        return end
    return end - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8


def merge_runs(runs: list[Run]) -> Iterator[tuple[int, bytes, int, int]]:
    """All suffixes in order, each with the length it shares with the one before.

    A loser tree: every inner node keeps the loser of its match and how much that
    one shares with the winner. Of two contenders, the one that shares more with
    the last winner comes first; only equals are compared, from there on.
    """
    width = 1 << max(len(runs) - 1, 0).bit_length()
    readers = [_read(run) for run in runs] + [iter(())] * (width - len(runs))
    ended = (-1, b"", 0, 0)
    heads = [next(reader, ended) for reader in readers]
    shares = [head[0] for head in heads]
    losers = [0] * width

    def match(a: int, b: int) -> tuple[int, int]:
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        if shares[a] < 0:
            return a, b
        x, y = heads[a][1], heads[b][1]
        both = common_prefix(x, y, shares[a])
        winner, loser = (a, b) if x[both : both + 1] <= y[both : both + 1] else (b, a)
        shares[loser] = both
        return winner, loser

    level = list(range(width))
    node = width
    while len(level) > 1:
        node //= 2
        played = [match(a, b) for a, b in zip(level[::2], level[1::2])]
        losers[node : node + len(played)] = [loser for _, loser in played]
        level = [winner for winner, _ in played]
    winner = level[0]
    while shares[winner] >= 0:
        yield shares[winner], *heads[winner][1:]
        heads[winner] = next(readers[winner], ended)
        shares[winner] = heads[winner][0]
        node = (winner + width) // 2
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2


def repeats_in(runs: list[Run], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of every string that also starts earlier, among the suffixes of some runs."""
    distinct, owners, copies = [], [], []
    for shared, suffix, doc_id, start in merge_runs(runs):
        place = (doc_id, start)
        if distinct and shared == len(suffix) == len(distinct[-1]):
            owners[-1], later = min(owners[-1], place), max(owners[-1], place)
            copies.append((*later, len(suffix)))
        else:
            distinct.append(suffix)
            owners.append(place)

    def strings(places: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = sizes - length + 1
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(places[:, 0], counts), np.repeat(places[:, 1], counts) + within, within

    sizes = np.array([len(s) for s in distinct], np.int64)
    doc_ids, starts, within = strings(np.array(owners, np.int64).reshape(-1, 2), sizes)
    at = np.repeat(np.cumsum(sizes) - sizes, sizes - length + 1) + within
    hashes = hash_ranges(hash_prefixes(np.frombuffer(b"".join(distinct), np.uint8)), at, at + length)
    order = np.lexsort((starts, doc_ids, hashes))
    again = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
    copied = np.array(copies, np.int64).reshape(-1, 3)
    more_ids, more_starts, _ = strings(copied[:, :2], copied[:, 2])
    return np.append(doc_ids[again], more_ids), np.append(starts[again], more_starts)


_RUN_SCHEMA = "bucket long, shared binary, sizes binary, tails binary, doc_ids binary, starts binary"
_RUN_TYPES = (np.int32, np.int32, None, np.int64, np.int64)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and ``spans``, a list of ``(start, end)`` byte ranges to remove; documents without any are left out.

    ``docs`` has ``doc_id`` and ``text``. Spans may overlap. Null and short texts have none.
    Rows with a null id are not compared.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    repeated = stage(repeated_anchors(texts, length), "anchors")
    total = repeated.agg(F.sum(F.size("grams"))).first()[0] or 0
    buckets = np.uint64(total // BUCKET + 1)

    def exchanged(bucket: int, run: Run) -> pa.RecordBatch:
        binary = [x if isinstance(x, bytes) else x.tobytes() for x in run]
        columns = [pa.array([bucket]), *(pa.array([x], pa.binary()) for x in binary)]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "shared", "sizes", "tails", "doc_ids", "starts"])

    def sort_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes, parts = [], []

        def finished() -> Iterator[pa.RecordBatch]:
            bucket, doc_ids, starts = (np.concatenate(x) for x in zip(*parts))
            first, later = earliest_of_equal(suffixes, doc_ids, starts)
            if len(later):
                # Spans to remove need no merge; buckets below 0 carry them past it, spread over many groups.
                sizes = np.array([len(suffixes[i]) for i in later], np.int32)
                yield exchanged(-1 - int(doc_ids[later[0]]) % int(buckets), Run(sizes[:0], sizes, b"", doc_ids[later], starts[later]))
            order = first[np.argsort(bucket[first], kind="stable")]
            cuts = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)).tolist() + [len(order)]
            for a, b in zip(cuts, cuts[1:]):
                own = order[a:b]
                run = front_coded([suffixes[i] for i in own], doc_ids[own], starts[own])
                yield exchanged(int(bucket[own[0]]), run)

        for block in blocks(batches, "text"):
            found = find_anchors(block.data, block.offsets, length)
            row = np.searchsorted(block.offsets, found.first, side="right") - 1
            known = block.rows.column("grams").flatten().to_numpy().view(np.uint64)
            kept = np.flatnonzero(np.isin(found.grams, known))
            data = block.data.tobytes()
            suffixes += [data[a : b + length] for a, b in zip(found.first[kept].tolist(), found.last[kept].tolist())]
            ids = block.rows.column("doc_id").to_numpy()[row[kept]]
            parts.append(((found.grams[kept] % buckets).astype(np.int64), ids, found.first[kept] - block.offsets[row[kept]]))
            if len(suffixes) >= RUN:
                yield from finished()
                suffixes, parts = [], []
        if suffixes:
            yield from finished()

    def combine(table: pa.Table) -> pa.Table:
        runs = []
        for row in table.select(["shared", "sizes", "tails", "doc_ids", "starts"]).to_pylist():
            runs.append(Run(*(x if kind is None else np.frombuffer(x, kind) for x, kind in zip(row.values(), _RUN_TYPES))))
        if table.column("bucket")[0].as_py() < 0:
            doc_ids, starts, sizes = (np.concatenate([getattr(run, name) for run in runs]) for name in ("doc_ids", "starts", "sizes"))
            return pa.table({"doc_id": doc_ids, "start": starts, "end": starts + sizes})
        doc_ids, starts = repeats_in(runs, length)
        pa.default_memory_pool().release_unused()
        order = np.lexsort((starts, doc_ids))
        doc_ids, starts = doc_ids[order], starts[order]
        new = np.append(True, (np.diff(doc_ids) != 0) | (np.diff(starts) > length))[: len(starts)]
        last = np.append(np.flatnonzero(new)[1:], len(starts))[: new.sum()] - 1
        return pa.table({"doc_id": doc_ids[new], "start": starts[new], "end": starts[last] + length})

    runs = in_small_batches(texts.join(repeated, "doc_id")).mapInArrow(sort_runs, _RUN_SCHEMA)
    spans = runs.groupBy("bucket").applyInArrow(combine, "doc_id long, start long, end long")
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _kept(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of a block stay, and in how many runs each text loses bytes."""
    spans = block.rows.column("spans")
    counts = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = spans.flatten()
    base = np.repeat(block.offsets[:-1], counts)
    change = np.zeros(len(block.data) + 1, np.int64)
    np.add.at(change, base + flat.field("start").to_numpy(), 1)
    np.add.at(change, base + flat.field("end").to_numpy(), -1)
    removed = np.cumsum(change[:-1]) > 0
    begins = removed & ~np.append(False, removed[:-1])[: len(removed)]
    begins[block.offsets[:-1][np.diff(block.offsets) > 0]] = removed[block.offsets[:-1][np.diff(block.offsets) > 0]]
    return ~removed, np.diff(np.append(0, np.cumsum(begins))[block.offsets])


def removal_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the SHA-256 of the remaining bytes, for every row."""

    def report(block: Block) -> list[pa.Array]:
        kept, spans = _kept(block)
        ends = block.offsets
        left = np.diff(np.append(0, np.cumsum(kept))[ends])
        digests = [hashlib.sha256(block.data[a:b][kept[a:b]].tobytes()).hexdigest() for a, b in zip(ends, ends[1:])]
        return [pa.array(np.diff(ends)), pa.array(np.diff(ends) - left), pa.array(spans.astype(np.int64)), pa.array(digests)]

    rows = docs.select("doc_id", "text").join(repeated_spans(docs, length), "doc_id", "left")
    kinds = {"n_bytes": LongType(), "n_removed": LongType(), "n_spans": LongType(), "kept_sha256": StringType()}
    return map_blocks(rows, "text", kinds, report, drop=["text", "spans"])


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The same rows with repeated passages cut out of ``text``; characters that a cut would split stay whole."""
    name = "spans"
    while name in docs.columns:
        name += "_"
    spans = repeated_spans(docs, length).withColumnRenamed("spans", name)

    def cut(block: Block) -> list[pa.Array]:
        rows = block.rows.rename_columns(["own" if n == "spans" != name else "spans" if n == name else n for n in block.rows.schema.names])
        kept, _ = _kept(block._replace(rows=rows))
        inner = (block.data & 0xC0) == 0x80
        lead = np.maximum.accumulate(np.where(inner, 0, np.arange(len(kept)))) if len(kept) else np.zeros(0, np.int64)
        whole = np.zeros(len(kept), bool)
        whole[lead[kept]] = True
        kept = whole[lead]
        ends = block.offsets.tolist()
        texts = [block.data[a:b][kept[a:b]].tobytes().decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
        return [pa.array(texts, pa.string(), mask=block.rows.column("text").is_null().to_numpy(zero_copy_only=False))]

    joined = docs.join(spans, "doc_id", "left")
    return map_blocks(joined, "text", {"text": StringType()}, cut, drop=[name]).select(*docs.columns)
