"""Align the tokens of two tokenizers and count which tokens stand for the same text.

Both tokenizers cut the same bytes, a space and the text. Where tokens of both end, the text
is cut into groups, and all pairs of tokens within a group are links. Links are counted over the corpus,
and each document learns how usual its own links are.

The groups of a byte range form a fragment: an open prefix up to the first shared end,
closed groups, and an open suffix. Fragments of neighbouring ranges compose, in any grouping, so long
documents are cut into chunks that many tasks tokenize, and a tree of small reductions joins them.
Short documents are one chunk; their words are aligned once for each distinct word.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonetide.llm.arrow_columns import BATCH_BYTES, in_small_batches
from tonetide.llm.blocks import blocks, list_column
from tonetide.llm.byte_bpe import byte_encoding
from tonetide.llm.components import stage
from tonetide.llm.word_bpe import read_rules

#: Texts of more bytes are cut into chunks of about this size.
CHUNK = 64 << 10
#: Fragments joined by one step of the reduction.
ARITY = 16
#: Distinct words a task remembers before it starts anew; bounds memory, not results.
REMEMBERED_WORDS = 150_000

#: Neither tokenizer has a token across a single space between other characters.
_CUT = re.compile(r"(?<=\S)(?= \S)")
_UNUSUAL_SPACE = re.compile(r"\s\s|\s\Z|\0")

Batches = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Tokens(NamedTuple):
    """Ids of consecutive tokens and the byte offsets where they end."""

    ids: np.ndarray
    ends: np.ndarray


class Groups(NamedTuple):
    """Closed groups: their ids as text, their sizes, and how often each pair of ids is linked."""

    text: str
    n_a: int
    n_b: int
    n_groups: int
    pairs: np.ndarray
    times: np.ndarray


class Fragment(NamedTuple):
    """Groups of a byte range. Without a shared end in it there are none, and all tokens are in the prefix."""

    prefix: tuple[list[int], list[int]]
    groups: Groups | None
    suffix: tuple[list[int], list[int]]


NO_GROUPS = Groups("", 0, 0, 0, np.zeros(0, np.int64), np.zeros(0, np.int64))
NOTHING = Fragment(([], []), None, ([], []))


def count_pairs(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in order, and their total times."""
    if not len(pairs):
        return pairs, times
    order = np.argsort(pairs, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(pairs[order]) != 0))
    return pairs[order[first]], np.add.reduceat(times[order], first)


def shared_ends(a: Tokens, b: Tokens) -> np.ndarray:
    """Offsets where tokens of both end."""
    if not len(b.ends):
        return b.ends
    return a.ends[b.ends[np.minimum(np.searchsorted(b.ends, a.ends), len(b.ends) - 1)] == a.ends]


def align(a: Tokens, b: Tokens, cuts: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Groups of each part of a text, whose parts end at ``cuts``, where tokens of both end.

    Returns the parts' groups as text, their counts of A tokens, B tokens and groups, all linked
    pairs, and where each part's pairs end.
    """
    shared = shared_ends(a, b)
    group_a, group_b = np.searchsorted(shared, a.ends), np.searchsorted(shared, b.ends)
    first_a, first_b = (np.searchsorted(g, np.arange(len(shared) + 1)) for g in (group_a, group_b))
    in_a, in_b = np.diff(first_a), np.diff(first_b)
    links = np.append(0, np.cumsum(in_a * in_b))
    group = np.repeat(np.arange(len(shared)), in_a * in_b)
    place = np.arange(links[-1]) - links[group]
    pairs = a.ids[first_a[group] + place // in_b[group]] << 32 | b.ids[first_b[group] + place % in_b[group]]

    # Both kinds of tokens in the order of the output, each with the mark that follows it.
    names = np.empty(len(a.ids) + len(b.ids), object)
    last_a, last_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
    last_a[first_a[1:] - 1], last_b[first_b[1:] - 1] = 1, 2
    spelled = _spelled(int(max(a.ids.max(initial=0), b.ids.max(initial=0))) // 10_000 * 10_000 + 10_000)
    names[np.arange(len(a.ids)) + first_b[group_a]] = spelled[last_a, a.ids]
    names[np.arange(len(b.ids)) + first_a[group_b + 1]] = spelled[last_b, b.ids]
    of_cut = np.searchsorted(shared, cuts) + 1
    ends = (first_a[of_cut] + first_b[of_cut]).tolist()
    names = names.tolist()
    texts = ["".join(names[i:j]) for i, j in zip([0, *ends], ends)]
    counts = np.diff(np.column_stack([first_a[of_cut], first_b[of_cut], of_cut]), axis=0, prepend=0)
    return texts, counts, pairs, links[of_cut]


@lru_cache(maxsize=4)
def _spelled(size: int) -> np.ndarray:
    """Decimal ids below ``size``, followed by a comma, a bar or a semicolon."""
    return np.array([[f"{i}{mark}" for i in range(size)] for mark in ",|;"], object)


def fragment_of(a: Tokens, b: Tokens) -> Fragment:
    """The fragment of the tokens that end within a byte range."""
    shared = shared_ends(a, b)
    if not len(shared):
        return Fragment((a.ids.tolist(), b.ids.tolist()), None, ([], []))
    cuts = [np.searchsorted(t.ends, shared[[0, -1]], side="right") for t in (a, b)]
    prefix, suffix = ([t.ids[:i].tolist() for t, (i, _) in zip((a, b), cuts)], [t.ids[j:].tolist() for t, (_, j) in zip((a, b), cuts)])
    groups = NO_GROUPS
    if len(shared) > 1:
        inner = [Tokens(t.ids[i:j], t.ends[i:j]) for t, (i, j) in zip((a, b), cuts)]
        texts, counts, pairs, _ = align(*inner, shared[-1:])
        groups = Groups(texts[0], *counts[0].tolist(), *count_pairs(pairs, np.ones(len(pairs), np.int64)))
    return Fragment(tuple(prefix), groups, tuple(suffix))


def join_groups(parts: list[Groups]) -> Groups:
    pairs, times = count_pairs(np.concatenate([p.pairs for p in parts]), np.concatenate([p.times for p in parts]))
    return Groups("".join(p.text for p in parts), *(sum(p[i] for p in parts) for i in (1, 2, 3)), pairs, times)


def one_group(a: list[int], b: list[int]) -> Groups:
    """A group from tokens whose last ones end together; no tokens make no group."""
    if not a and not b:
        return NO_GROUPS
    ends = [np.append(np.arange(len(ids) - 1) * 2 + side, 1 << 40) for side, ids in enumerate((a, b))]
    texts, counts, pairs, _ = align(Tokens(np.array(a, np.int64), ends[0]), Tokens(np.array(b, np.int64), ends[1]), np.array([1 << 40]))
    return Groups(texts[0], *counts[0].tolist(), *count_pairs(pairs, np.ones(len(pairs), np.int64)))


def compose(fragments: Iterable[Fragment]) -> Fragment:
    """The fragment of neighbouring byte ranges, from those of each; associative, with ``NOTHING`` as neutral element."""
    prefix, groups, suffix = ([], []), [], ([], [])
    for part in fragments:
        side = suffix if groups else prefix
        side[0].extend(part.prefix[0])
        side[1].extend(part.prefix[1])
        if part.groups is not None:
            groups += [one_group(*suffix), part.groups] if groups else [part.groups]
            suffix = (list(part.suffix[0]), list(part.suffix[1]))
    return Fragment(prefix, join_groups(groups) if groups else None, suffix)


def whole(fragment: Fragment) -> Groups:
    """Groups of a whole text: it begins and ends at shared ends, so the prefix is its first group."""
    return join_groups([one_group(*fragment.prefix), fragment.groups or NO_GROUPS])


class TokenizerPair:
    """Both tokenizers, and the words aligned so far."""

    def __init__(self, rules: str, model: bytes):
        self.a = byte_encoding(rules)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size_a = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.size_b = np.array([len(x) for x in self.bytes_b])
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.texts: list[str] = []
        self.counts, self.pairs, self.bounds = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def tokens(self, text: str) -> tuple[Tokens, Tokens] | None:
        """Tokens of both for a text that begins with a space; None if B does not give back its bytes."""
        a = np.array(self.a.encode_ordinary(text), np.int64)
        b = self.b.encode(text[1:])
        if b"".join(map(self.bytes_b.__getitem__, b)) != text.encode():
            return None
        b = np.array(b, np.int64)
        return Tokens(a, np.cumsum(self.size_a[a])), Tokens(b, np.cumsum(self.size_b[b]))

    def learn(self, words: list[str]) -> None:
        """Align words that are not known yet, many at once where their borders allow it."""
        plain = [w for w in words if w[1:2].strip() and w[-1].strip()]
        batches = [plain[i : i + 5000] for i in range(0, len(plain), 5000)] + [[w] for w in set(words).difference(plain)]
        while batches:
            batch = batches.pop()
            both = self.tokens("".join(batch))
            if both:
                texts, counts, pairs, ends = align(*both, np.cumsum([len(w.encode()) for w in batch]))
            elif len(batch) > 1:
                batches += [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
                continue
            else:  # No groups mark a word whose bytes B changes.
                texts, counts, pairs, ends = [""], np.zeros((1, 3), np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)
            self.index.update(zip(batch, range(len(self.texts), len(self.texts) + len(batch))))
            self.texts += texts
            self.parts.append((counts, pairs, ends))

    def align_texts(self, texts: list[str]) -> Iterator[Groups]:
        """Groups of each text; texts that do not keep their bytes have none."""
        if len(self.index) > REMEMBERED_WORDS:
            self.forget()
        words = []
        for text in texts:
            usual = " " + text if text else ""
            words.append(_CUT.split(usual) if _UNUSUAL_SPACE.search(usual) else usual.replace(" ", "\0 ").split("\0")[1:])
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.learn(list(set(chain.from_iterable(words)).difference(self.index, [""])))
        if self.parts:
            counts, pairs, ends = zip(*self.parts)
            before = np.cumsum([self.bounds[-1], *(len(p) for p in pairs)])
            self.counts = np.concatenate([self.counts, *counts])
            self.pairs = np.concatenate([self.pairs, *pairs])
            self.bounds = np.concatenate([self.bounds, *(e + start for e, start in zip(ends, before))])
        for own in words:
            at = np.fromiter(map(self.index.__getitem__, filter(None, own)), np.int64)
            counts = self.counts[at]
            if not len(at) or not counts[:, 2].all():
                yield NO_GROUPS
                continue
            sizes = self.bounds[at + 1] - self.bounds[at]
            ends = np.cumsum(sizes)
            pairs = self.pairs[np.repeat(self.bounds[at] - ends + sizes, sizes) + np.arange(ends[-1])]
            text = "".join(map(self.texts.__getitem__, at.tolist()))
            yield Groups(text, *counts.sum(axis=0).tolist(), *count_pairs(pairs, np.ones(len(pairs), np.int64)))


@lru_cache(maxsize=2)
def _loaded(rules: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(rules, model)


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def _aligned_rows(doc_ids: pa.Array, found: list[Groups]) -> pa.RecordBatch:
    digests = [hashlib.sha256(g.text[:-1].encode()).hexdigest() if g.text else "" for g in found]
    ends = np.append(0, np.cumsum([len(g.pairs) for g in found]))
    lists = [list_column(np.concatenate([getattr(g, name) for g in found]), ends) for name in ("pairs", "times")]
    numbers = [pa.array(x, pa.int64()) for x in zip(*((g.n_a, g.n_b, g.n_groups, int(g.times.sum())) for g in found))]
    return pa.RecordBatch.from_arrays([doc_ids, *numbers, pa.array(digests), *lists], [c.split()[0] for c in _ALIGNED.split(", ")])


def chunks_of(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Byte ranges of a space and the text: each with the words it touches, the bytes of these before it, and its length.

    A range without a border between words is joined to the next.
    """
    data = f" {text}".encode()
    borders = np.append(0, np.cumsum([len(w.encode()) for w in _CUT.split(f" {text}")]))
    start = 0
    while start < len(data):
        first = int(borders[np.searchsorted(borders, start, side="right") - 1])
        end = min(max(start + size, int(borders[min(np.searchsorted(borders, start, side="right"), len(borders) - 1)])), len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        last = int(borders[np.searchsorted(borders, end)])
        yield data[first:last].decode(), start - first, end - start
        start = end


_FRAGMENT = (
    "text_id long, doc_id long, part long, exact boolean, prefix_a array<int>, prefix_b array<int>, suffix_a array<int>, suffix_b array<int>, "
    "closed boolean, groups string, n_a long, n_b long, n_groups long, pairs array<long>, times array<long>"
)


def _fragment_row(keys: dict, exact: bool, part: Fragment) -> dict:
    groups = part.groups or NO_GROUPS
    ends = {"prefix_a": part.prefix[0], "prefix_b": part.prefix[1], "suffix_a": part.suffix[0], "suffix_b": part.suffix[1]}
    sizes = {"n_a": groups.n_a, "n_b": groups.n_b, "n_groups": groups.n_groups, "pairs": groups.pairs, "times": groups.times}
    return keys | {"exact": exact} | ends | {"closed": part.groups is not None, "groups": groups.text} | sizes


def _read_fragment(row: dict) -> Fragment:
    lists = (np.array(row[name], np.int64) for name in ("pairs", "times"))
    groups = Groups(row["groups"], row["n_a"], row["n_b"], row["n_groups"], *lists) if row["closed"] else None
    return Fragment((row["prefix_a"], row["prefix_b"]), groups, (row["suffix_a"], row["suffix_b"]))


def align_long_texts(docs: DataFrame, rules: str, model: bytes, chunk: int, then: Batches, schema: str) -> DataFrame:
    """Groups of each text, from fragments that are tokenized and composed by many tasks; ``then`` is applied to them."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text_id = secrets.randbits(63)
                for part, (words, skipped, size) in enumerate(chunks_of(text.as_py(), chunk)):
                    yield pa.RecordBatch.from_pylist([{"text_id": text_id, "doc_id": doc_id, "part": part, "words": words, "skipped": skipped, "size": size}])

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            both = _loaded(rules, model).tokens(row["words"])
            keys = {name: row[name] for name in ("text_id", "doc_id", "part")}
            found = NOTHING
            if both:
                inside = [(t.ends > row["skipped"]) & (t.ends <= row["skipped"] + row["size"]) for t in both]
                found = fragment_of(*(Tokens(t.ids[kept], t.ends[kept]) for t, kept in zip(both, inside)))
            yield pa.RecordBatch.from_pylist([_fragment_row(keys, both is not None, found)], fragment_schema)

    def reduce(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["part"])
        keys = {"text_id": rows[0]["text_id"], "doc_id": rows[0]["doc_id"], "part": rows[0]["part"] // ARITY}
        return pa.Table.from_pylist([_fragment_row(keys, all(row["exact"] for row in rows), compose(map(_read_fragment, rows)))], fragment_schema)

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        yield from then(
            _aligned_rows(pa.array([row["doc_id"]], pa.int64()), [whole(_read_fragment(row)) if row["exact"] else NO_GROUPS]) for row in rows
        )

    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
    fragment_schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in _FRAGMENT.split(", "))])
    # Written, because the random text ids must not change when a task runs again.
    chunks = stage(docs.mapInArrow(cut, "text_id long, doc_id long, part long, words string, skipped long, size long"), "chunks")
    last = chunks.agg(F.max("part")).first()[0] or 0
    fragments = chunks.repartition("text_id", "part").mapInArrow(tokenize, _FRAGMENT)
    while last:
        fragments = fragments.groupBy("text_id", F.floor(F.col("part") / ARITY)).applyInArrow(reduce, _FRAGMENT)
        last //= ARITY
    return fragments.mapInArrow(finish, schema)


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, chunk: int = CHUNK) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times`` of every row of ``docs`` (``doc_id``, ``text``).

    The tokenizers are a byte-level BPE file (A) and a sentence-piece model (B) that adds a space before
    the text. ``pairs`` holds each linked pair of ids once, A's in the upper half, and ``times`` how often.
    Null and empty texts, and texts whose bytes B does not give back, have no tokens.
    """
    return _align(docs, byte_tokenizer, piece_tokenizer, chunk, iter, _ALIGNED)


def _align(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, chunk: int, then: Batches, schema: str) -> DataFrame:
    """Aligned documents after ``then``, which runs in the process that aligns them."""
    rules = read_rules(byte_tokenizer)
    with open(piece_tokenizer, "rb") as file:
        model = file.read()

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, ends = block.data.tobytes(), block.offsets.tolist()
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
            yield _aligned_rows(block.rows.column("doc_id"), list(_loaded(rules, model).align_texts(texts)))

    def align_short(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from then(aligned(batches))

    rows = in_small_batches(docs.select(F.col("doc_id").cast("long"), "text"))
    is_long = F.coalesce(F.octet_length("text") > chunk, F.lit(False))
    return rows.where(~is_long).mapInArrow(align_short, schema).union(align_long_texts(rows.where(is_long), rules, model, chunk, then, schema))


_NUMBERS = [c.split()[0] for c in _ALIGNED.split(", ")][:-2]
_BUNDLES = "bundle long, pairs array<long>, held array<long>, rows binary, times binary"


def _bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aligned documents packed by the bundle, with each pair that it holds once and the number of its documents with that pair."""
    for batch in _gathered(batches):
        lists, times = batch.column("pairs"), batch.column("times").flatten()
        pairs, places, held = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        own = list_column(places.astype(np.int32), np.append(0, np.cumsum(lists.value_lengths().to_numpy())))
        rows = pa.RecordBatch.from_arrays([*(batch.column(c) for c in _NUMBERS), own], [*_NUMBERS, "places"])
        with pa.BufferOutputStream() as out:
            with pa.ipc.new_stream(out, rows.schema) as writer:
                writer.write_batch(rows)
            packed = out.getvalue().to_pybytes()
        columns = [pa.array([secrets.randbits(63)]), pa.array([pairs]), pa.array([held]), pa.array([packed]), pa.array([times.to_numpy().astype(np.int32).tobytes()])]
        yield pa.RecordBatch.from_arrays(columns, ["bundle", "pairs", "held", "rows", "times"])


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES``."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= BATCH_BYTES:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def align_and_count(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, chunk: int = CHUNK) -> DataFrame:
    """What :func:`with_link_counts` gives for :func:`align_documents`, with half as many Python processes at a time."""
    return _with_counts(_align(docs, byte_tokenizer, piece_tokenizer, chunk, _bundles, _BUNDLES))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_best`` and ``count_sum``.

    A pair's count is the number of documents in which it is linked. ``count_sum`` adds it up over a document's
    links; ``n_best`` are the links whose count is the highest of their A id. Documents travel in bundles, so
    that a pair is looked up once for each bundle and no task needs the counts of the whole corpus.
    """
    return _with_counts(in_small_batches(aligned).mapInArrow(_bundles, _BUNDLES))


def _with_counts(bundles: DataFrame) -> DataFrame:
    """Documents of all bundles with ``n_best`` and ``count_sum``."""

    def add_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundled in chain.from_iterable(batch.to_pylist() for batch in batches):
            rows = pa.ipc.open_stream(bundled["rows"]).read_all().combine_chunks().to_batches()[0]
            at = np.array(bundled["at"], np.int64)
            counts, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
            counts[at], best[at] = bundled["n"], bundled["best"]
            lists, times = rows.column("places"), np.frombuffer(bundled["times"], np.int32)
            places, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            sums = [np.diff(np.append(0, np.cumsum(times * values[places]))[ends]) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in _NUMBERS), *map(pa.array, sums)], [*_NUMBERS, "n_best", "count_sum"])

    bundles = stage(bundles, "bundles")
    held = bundles.select(F.explode(F.arrays_zip("pairs", "held")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.held").alias("n"))
    held = stage(held.withColumn("a", F.shiftright("pair", 32)), "link-counts")
    highest = held.groupBy("a").agg(F.max("n").alias("highest"))
    counts = held.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).cast("int").alias("best"))
    wanted = bundles.select("bundle", F.posexplode("pairs").alias("at", "pair")).join(counts, "pair")
    looked_up = wanted.groupBy("bundle").agg(F.collect_list(F.struct("at", "n", "best")).alias("found"))
    empty = F.array().cast("array<long>")
    joined = bundles.select("bundle", "rows", "times").join(looked_up, "bundle", "left")
    joined = joined.select("rows", "times", *(F.coalesce(F.col(f"found.{c}").cast("array<long>"), empty).alias(c) for c in ("at", "n", "best")))
    return joined.mapInArrow(add_counts, _ALIGNED.replace("pairs array<long>, times array<long>", "n_best long, count_sum long"))
