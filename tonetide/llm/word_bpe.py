"""Byte-pair encoding of whole texts by batched merge rounds, and decoding.

The vocabulary is a public tokenizer file with word ends (``</w>``). Texts are
normalized and cut at white space in each task; every distinct piece is encoded once.
The symbols of all new words lie in one flat array. In each merge round the
lowest-ranked pair of every word is found by binary search over the sorted pair
keys and merged, until no word has a pair left.

Null texts count as empty and have no tokens. Columns of the input other than
the text pass through unless an output column has their name, which then wins.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from tonetide.llm.arrow_columns import map_blocks
from tonetide.llm.blocks import Block
from tonetide.llm.byte_bpe import byte_characters

#: Distinct pieces a task remembers before it starts anew; bounds memory, not results.
REMEMBERED_PIECES = 100_000

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = regex.compile(f"[{_SPACE}]+")
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")


class WordBpe:
    """Vocabulary, merge table and the text pieces encoded so far."""

    def __init__(self, rules: str):
        spec = json.loads(rules)
        vocab = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars], np.int64)
        self.final = np.array([vocab[c + end] for c in chars], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.products = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = left << 32 | right
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        # A product that an earlier merge already uses must be formed one place at a time.
        first_use = np.full(max(vocab.values()) + 1, len(pairs))
        np.minimum.at(first_use, left, np.arange(len(pairs)))
        np.minimum.at(first_use, right, np.arange(len(pairs)))
        self.one_by_one = first_use[self.products] < np.arange(len(pairs))
        parts = [regex.escape(t) for t in self.special]
        self.cut = regex.compile(f"({'|'.join(parts)})") if parts else None
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.flat = np.zeros(0, np.int32)
        self.bounds = np.zeros(1, np.int64)
        self._append(list(self.special), np.array(list(self.special.values()), np.int32), np.arange(len(self.special)))

    def _append(self, pieces: list[str], ids: np.ndarray, piece_of: np.ndarray) -> None:
        self.index.update(zip(pieces, range(len(self.index), len(self.index) + len(pieces))))
        ends = np.cumsum(np.bincount(piece_of, minlength=len(pieces)))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + ends])
        self.flat = np.concatenate([self.flat, ids.astype(np.int32)])

    def pieces(self, text: str) -> list[str]:
        """Parts between white space, with special tokens kept whole."""
        if self.cut is None or "<|" not in text:
            return split(text)
        found = []
        for part in self.cut.split(text):
            found += [part] if part in self.special else split(part)
        return found

    def merge(self, symbols: np.ndarray, word_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair of any word is in the table; both arrays are flat, words in order."""
        done = []
        while len(symbols):
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.where((self.keys[at] == pair) & (word_of[:-1] == word_of[1:]), self.ranks[at], len(self.keys))
            rank = np.append(rank, len(self.keys))
            first = np.flatnonzero(np.append(True, word_of[1:] != word_of[:-1]))
            sizes = np.diff(np.append(first, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), sizes)
            active = lowest < len(self.keys)
            done.append((symbols[~active], word_of[~active]))
            chosen = np.flatnonzero((rank == lowest) & active)
            new_word = np.append(True, word_of[chosen[1:]] != word_of[chosen[:-1]]) if len(chosen) else np.zeros(0, bool)
            chosen = chosen[new_word | ~self.one_by_one[rank[chosen]]]
            # Of places that overlap, as in "aaa", every second one merges, from the left.
            joined = np.append(False, np.diff(chosen) == 1)
            runs = np.arange(len(chosen)) - np.maximum.accumulate(np.where(joined, 0, np.arange(len(chosen))))
            chosen = chosen[runs % 2 == 0]
            symbols = symbols.copy()
            symbols[chosen] = self.products[rank[chosen]]
            active[chosen + 1] = False
            symbols, word_of = symbols[active], word_of[active]
        if not done:
            return symbols, word_of
        symbols, word_of = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word_of, kind="stable")
        return symbols[order], word_of[order]

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text's ids begin."""
        found = [self.pieces(t) for t in texts]
        if len(self.index) > REMEMBERED_PIECES:
            self.forget()
        flat = list(chain.from_iterable(found))
        fresh = list(set(flat).difference(self.index))
        if fresh:
            words = [_WORDS.findall(p) for p in fresh]
            raw = [w.encode() for piece in words for w in piece]
            data = np.frombuffer(b"".join(raw), np.uint8)
            sizes = np.array([len(r) for r in raw])
            symbols = self.inner[data]
            last = np.cumsum(sizes) - 1
            symbols[last] = self.final[data[last]]
            ids, word_of = self.merge(symbols, np.repeat(np.arange(len(raw)), sizes))
            self._append(fresh, ids, np.repeat(np.arange(len(fresh)), [len(w) for w in words])[word_of])
        counts = np.array([len(pieces) for pieces in found], np.int64)
        at = np.fromiter(map(self.index.__getitem__, flat), np.int64, len(flat))
        sizes = self.bounds[at + 1] - self.bounds[at]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.flat[np.repeat(self.bounds[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.append(0, np.cumsum(counts))]


def split(text: str) -> list[str]:
    """Compose characters, lower-case them one by one, and cut at white space."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    text = text.lower()
    # str.split also cuts at four control characters that are no white space here.
    return [p for p in _SPACES.split(text) if p] if _SEPARATORS.search(text) else text.split()


@lru_cache(maxsize=2)
def _loaded(rules: str) -> WordBpe:
    return WordBpe(rules)


def read_rules(path: str) -> str:
    """Read a tokenizer file once, so that tasks need no copy of it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokens_by_id(rules: str) -> list[str]:
    """The text of every token, word ends included; ids without a token have an empty one."""
    spec = json.loads(rules)
    texts = {i: token for token, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [texts.get(i, "") for i in range(max(texts) + 1)]


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace each whole text by its token ids, without added special tokens.

    ``tokenizer`` is the path of the vocabulary file. Special tokens written in a
    text are encoded as such.
    """
    rules = read_rules(tokenizer)

    def encode(block: Block) -> Iterator[pa.Array]:
        ends = block.offsets.tolist()
        data = block.data.tobytes()
        values, offsets = _loaded(rules).encode(data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:]))
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))]

    return map_blocks(docs, text, {ids: ArrayType(IntegerType())}, encode, drop=[text])


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of each row's token ids: the tokens, word ends included, joined by spaces.

    The vocabulary has no decoder of its own, so this is what its library returns
    too. Null or empty ids give an empty text.

    Spark's own expressions look the tokens up. Another Python process for that would
    run beside the one that encodes, and both would come to hold the vocabulary.
    """
    # No token holds a line break: the vocabulary writes such bytes as other characters.
    tokens = F.split(F.lit("\n".join(tokens_by_id(read_rules(tokenizer)))), "\n")
    words = F.transform(ids, lambda i: tokens[i])
    return encoded.drop(text).withColumn(text, F.coalesce(F.array_join(words, " "), F.lit("")))


def token_digests(encoded: DataFrame, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Token count and SHA-256 digests of the ids (decimal, one space between) and of the decoded text."""
    return encoded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col(ids).cast(ArrayType(StringType())), " "), 256).alias("ids_sha256"),
        F.sha2(F.col(decoded), 256).alias("decoded_sha256"),
    )
