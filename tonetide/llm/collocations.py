"""Find phrases that a language uses as units, by counting word sequences in burst tries.

Every task counts phrases in a shallow trie. Its upper nodes branch on the ids of a
phrase's first words; below them hash containers hold whole phrases with their counts.
A container that grows too large bursts into a node with smaller containers. When the
trie fills its share of memory, its largest subtree leaves as sorted runs, one for each
prefix partition, and the runs of a partition are merged after the shuffle.

A phrase is never more frequent than its parts. So words are counted first, then pairs of
frequent words, then longer phrases of frequent pairs. The tasks know what is frequent
from a bitmap of fixed size: a phrase let through by chance is counted and dropped later.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonetide.llm.arrow_columns import in_small_batches
from tonetide.llm.blocks import Block, blocks, find_words, list_column, mix, word_hashes
from tonetide.llm.components import stage

MIN_COUNT = 30
LONGEST = 4
TOP = 2000
#: A phrase goes if a longer one that holds it is at least this share as frequent, in percent.
COVERED = 80
#: Phrases in a container before it bursts, and in a task's trie before a subtree is written out.
BURST, HELD = 200_000, 2_000_000
FANOUT, DEPTH = 16, 2
#: Words of the corpus for each prefix partition.
PARTITION_WORDS = 500_000
#: Bits of the bitmap of frequent phrases.
BITS = 1 << 26

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_IS_WORD = ~_BREAKS
_IS_WORD[list(b" \t")] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Sequence(NamedTuple):
    """Words of a block in order: their ids, which differ between languages, and the piece each stands in."""

    ids: np.ndarray
    pieces: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def read_words(block: Block) -> Sequence:
    """Words of every text; phrases never cross from one piece to the next."""
    words = find_words(block.data, block.offsets, _IS_WORD)
    rows = np.repeat(np.arange(len(block.offsets) - 1), np.diff(words.offsets))
    langs = block.rows.column("lang").dictionary_encode()
    salts = [int.from_bytes(hashlib.blake2b(str(lang).encode(), digest_size=8).digest()) for lang in langs.dictionary]
    salt = np.array([*salts, 0], np.uint64)[langs.indices.to_numpy(zero_copy_only=False)]
    ids = np.maximum(mix(word_hashes(block.data, words) ^ salt[rows]), np.uint64(1))
    pieces = np.cumsum(_BREAKS[block.data])[words.starts] + rows
    return Sequence(ids, pieces, words.starts, words.ends, rows)


def phrase_keys(phrases: np.ndarray) -> np.ndarray:
    """One hash for each row of word ids; places after the last word hold 0 and do not count."""
    key = np.zeros(len(phrases), np.uint64)
    for column in phrases.T:
        key = np.where(column == 0, key, mix(key + column))
    return key


def add_up(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases in key order with their total counts. Runs that are in key order already merge quickly."""
    if not len(phrases):
        return phrases, counts
    keys = phrase_keys(phrases)
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    return phrases[order[first]], np.add.reduceat(counts[order], first)


class PhraseTrie:
    """A node: a hash container of phrases, or, once that has burst, a child for each branch of the next word."""

    def __init__(self, depth: int = 0):
        self.depth = depth
        self.children: list[PhraseTrie] = []
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.held, self.limit = 0, BURST

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        if self.children:
            branches = (phrases[:, self.depth] >> np.uint64(40)) % np.uint64(FANOUT)
            order = np.argsort(branches, kind="stable")
            cuts = np.searchsorted(branches[order], np.arange(FANOUT + 1))
            for child, a, b in zip(self.children, cuts, cuts[1:]):
                if b > a:
                    child.add(phrases[order[a:b]], counts[order[a:b]])
            return
        self.parts.append((phrases, counts))
        self.held += len(phrases)
        if self.held > self.limit:
            phrases, counts = self.take()
            if len(phrases) > BURST // 2 and self.depth < DEPTH:
                self.children = [PhraseTrie(self.depth + 1) for _ in range(FANOUT)]
                self.add(phrases, counts)
            else:
                self.parts, self.held, self.limit = [(phrases, counts)], len(phrases), max(BURST, 2 * len(phrases))

    def size(self) -> int:
        return self.held + sum(child.size() for child in self.children)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """Empty the whole subtree and return its phrases and counts."""
        parts = self.parts + [child.take() for child in self.children if child.size()]
        self.parts, self.held, self.children = [], 0, []
        return add_up(np.concatenate([p for p, _ in parts]), np.concatenate([c for _, c in parts]))

    def largest(self) -> PhraseTrie:
        return max(self.children, key=PhraseTrie.size, default=self)


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte ranges as a string column, A-Z in lower case."""
    sizes = ends - starts
    offsets = np.append(0, np.cumsum(sizes))
    at = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_LOWER[data[at]])])


def frequent_words(docs: DataFrame, min_count: int) -> DataFrame:
    """``id, lang, word, n, slot`` of every word that occurs so often in its language.

    A row with an empty word holds the number of all words of the language.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", max_bytes=2 << 20):
            words = read_words(block)
            langs = block.rows.column("lang")
            ids, first, n = np.unique(words.ids, return_index=True, return_counts=True)
            texts = _slices(block.data, words.starts[first], words.ends[first])
            columns = [pa.array(ids.view(np.int64)), langs.take(pa.array(words.rows[first])), texts, pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang", "word", "n"])
            per_row = np.bincount(words.rows, minlength=len(langs))
            zeros = pa.array(np.zeros(len(langs), np.int64))
            yield pa.RecordBatch.from_arrays([zeros, langs, pa.array([""] * len(langs)), pa.array(per_row)], ["id", "lang", "word", "n"])

    counted = docs.mapInArrow(count, "id long, lang string, word string, n long").groupBy("id", "lang", "word").agg(F.sum("n").alias("n"))
    kept = counted.where((F.col("n") >= min_count) | (F.col("word") == ""))

    def with_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy().view(np.uint64)
            yield batch.append_column("slot", pa.array((phrase_keys(ids[:, None]) % np.uint64(BITS)).astype(np.int64)))

    return kept.mapInArrow(with_slots, "id long, lang string, word string, n long, slot long")


def bitmap(frequent: DataFrame) -> np.ndarray:
    """Bits of all values of ``slot``. Its size is fixed, so it can be sent to every task."""
    packed = frequent.groupBy(F.floor(F.col("slot") / 64).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits"))
    table = packed.toArrow()
    found = np.zeros(BITS // 64, np.int64)
    found[table.column("at").to_numpy()] = table.column("bits").to_numpy()
    return found.view(np.uint64)


def find_phrases(words: Sequence, size: int, known: np.ndarray, known_size: int) -> np.ndarray:
    """Word ids of all phrases of ``size`` words, but those with a part of ``known_size`` words that is not in the bitmap."""
    starts = len(words.ids) - size + 1
    if starts <= 0:
        return np.zeros((0, LONGEST), np.uint64)
    parts = len(words.ids) - known_size + 1
    slots = phrase_keys(np.column_stack([words.ids[i : i + parts] for i in range(known_size)])) % np.uint64(BITS)
    frequent = (known[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0
    fits = words.pieces[:starts] == words.pieces[size - 1 :]
    for i in range(size - known_size + 1):
        fits &= frequent[i : i + starts]
    at = np.flatnonzero(fits)
    phrases = np.zeros((len(at), LONGEST), np.uint64)
    for i in range(size):
        phrases[:, i] = words.ids[at + i]
    return phrases


def frequent_phrases(docs: DataFrame, sizes: tuple[int, ...], known: DataFrame, known_size: int, min_count: int, partitions: int) -> DataFrame:
    """``words`` (their ids), ``n`` and ``slot`` of all phrases of these sizes that occur so often."""
    bits = docs.sparkSession.sparkContext.broadcast(bitmap(known))
    width = max(sizes)

    def runs(subtree: PhraseTrie) -> Iterator[pa.RecordBatch]:
        phrases, counts = subtree.take()
        partition = (phrase_keys(phrases[:, :2]) % np.uint64(partitions)).astype(np.int64)
        order = np.argsort(partition, kind="stable")
        cuts = np.flatnonzero(np.append(True, np.diff(partition[order]) != 0)).tolist() + [len(order)]
        for a, b in zip(cuts, cuts[1:]):
            own = order[a:b]
            columns = [pa.array([int(partition[own[0]])]), *(pa.array([x.tobytes()], pa.binary()) for x in (phrases[own], counts[own]))]
            yield pa.RecordBatch.from_arrays(columns, ["partition", "phrases", "counts"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for block in blocks(batches, "text"):
            words = read_words(block)
            for size in sizes:
                phrases = find_phrases(words, size, bits.value, known_size)[:, :width]
                trie.add(phrases, np.ones(len(phrases), np.int64))
            while trie.size() > HELD:
                yield from runs(trie.largest())
        if trie.size():
            yield from runs(trie)

    def merge(table: pa.Table) -> pa.Table:
        phrases = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in table.column("phrases")]).reshape(-1, width)
        phrases, counts = add_up(phrases, np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table.column("counts")]))
        phrases, counts = phrases[counts >= min_count], counts[counts >= min_count]
        used = phrases != 0
        words = list_column(phrases[used].view(np.int64), np.append(0, np.cumsum(used.sum(axis=1))))
        return pa.table({"words": words, "n": counts, "slot": (phrase_keys(phrases) % np.uint64(BITS)).astype(np.int64)})

    counted = docs.mapInArrow(count, "partition long, phrases binary, counts binary")
    return counted.groupBy("partition").applyInArrow(merge, "words array<long>, n long, slot long")


def find_collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of two to four words of each language.

    ``docs`` has ``lang`` and ``text``; a null language counts as ``und`` and a null text as
    empty. Repeated rows count each time. ``a`` is how often the phrase occurs, ``n`` the number of the
    language's words. A phrase is cut in two where that gives the lowest score,
    ``2000000 * a / (l + r)`` rounded down, with ``l`` and ``r`` the counts of both parts. Phrases that mostly
    occur within a longer one are left out.
    """
    docs = in_small_batches(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"))
    words = stage(frequent_words(docs, min_count), "frequent-words")
    totals = words.where("word = ''").select("lang", F.col("n").alias("total"))
    words = words.where("word <> ''")
    partitions = (totals.agg(F.sum("total")).first()[0] or 0) // PARTITION_WORDS + 1
    pairs = stage(frequent_phrases(docs, (2,), words, 1, min_count, partitions), "frequent-pairs")
    longer = stage(frequent_phrases(docs, tuple(range(3, LONGEST + 1)), pairs, 2, min_count, partitions), "frequent-phrases")
    phrases = pairs.union(longer).select("words", F.col("n").alias("a"))

    # What the parts of each phrase count, for every place where it can be cut.
    counts = phrases.union(words.select(F.array("id"), "n"))
    left, right = counts.toDF("first", "l"), counts.toDF("rest", "r")
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("slice(words, 1, k)"), "rest": F.expr("slice(words, k + 1, size(words))")})
    exact = F.expr("2000000 * cast(a AS decimal(19, 0)) div (cast(l AS decimal(19, 0)) + r)").alias("score")
    scored = cuts.join(left, "first").join(right, "rest").select("words", "a", "k", "l", "r", exact)
    best = scored.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # The most frequent longer phrase around each phrase.
    inner = "flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))"
    covers = phrases.where("size(words) > 2").select("a", F.explode(F.expr(inner)).alias("words"))
    covers = covers.groupBy("words").agg(F.max("a").alias("around"))
    kept = best.join(covers, "words", "left").where(f"around IS NULL OR 100 * cast(around AS decimal(19, 0)) < {COVERED} * cast(a AS decimal(19, 0))")

    spelled = kept.select("words", "a", "cut", F.posexplode("words").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
    texts = spelled.groupBy("words", "a", "cut", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelling"))
    named = texts.select("lang", F.array_join("spelling.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")

    # The best of each share of a language first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    leading = named.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
