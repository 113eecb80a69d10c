"""Byte-level byte-pair encoding with a public vocabulary file."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

#: Where texts are cut before bytes are merged, as byte-level vocabularies of this kind expect. Runs that end where their
#: characters do are matched without steps back, which cuts alike and takes less time.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


@lru_cache(maxsize=2)
def byte_encoding(rules: str) -> tiktoken.Encoding:
    """Encoder for the text of a vocabulary file whose ids are in merge order; added tokens are special."""
    spec = json.loads(rules)
    value = {c: i for i, c in enumerate(byte_characters())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(value[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
