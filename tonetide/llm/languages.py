"""Language of each text by the nearest of several centroids per language.

Texts become TF-IDF vectors of single bytes and hashed three-byte sequences,
scaled to length one. The vectors of each language's training texts are clustered,
and a text gets the language of the centroid with the highest cosine. A text
farther from its centroid than nearly all training texts were is marked as not
accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType

from tonetide.llm.arrow_columns import map_blocks
from tonetide.llm.blocks import Block

DIMENSIONS = 2048
CENTROIDS = 3
#: Training texts taken per language, about; all their vectors fit in some tens of MB.
SAMPLE_PER_LANGUAGE = 1000
#: Share of a centroid's own training texts that lie beyond its radius.
REJECTED_SHARE = 0.01
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True


def spelling(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts without digits, signs and repeated spaces, with basic and accented Latin letters in lower case."""
    low = _LOWER[data]
    low[1:][(low[:-1] == 0xC3) & (low[1:] >= 0x80) & (low[1:] <= 0x9E)] += 32
    kept = _LETTERS[data] | (data >= 128)
    space = ~kept & (data <= 32)
    kept |= space & ~np.append(False, space[:-1])
    return low[kept], np.append(0, np.cumsum(kept))[offsets]


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of single bytes and hashed three-byte sequences, one row for each text."""
    data, offsets = spelling(data, offsets)
    n, low = len(offsets) - 1, data.astype(np.int64)
    rows = np.repeat(np.arange(n) * DIMENSIONS, np.diff(offsets))
    counts = np.bincount(rows + low, minlength=n * DIMENSIONS)
    if len(low) > 2:
        grams = ((low[:-2] * 961 + low[1:-1]) * 961 + low[2:]) % 1_000_003 % (DIMENSIONS - 256) + 256
        within = rows[:-2] == rows[2:]
        counts += np.bincount(rows[:-2][within] + grams[within], minlength=n * DIMENSIONS)
    return counts.reshape(n, DIMENSIONS).astype(np.float32)


def _pieces(block: Block, rows: int = 256) -> Iterator[np.ndarray]:
    for start in range(0, len(block.offsets) - 1, rows):
        cut = block.offsets[start : start + rows + 1]
        yield gram_counts(block.data[cut[0] : cut[-1]], cut - cut[0])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class Languages:
    """Centroids fitted to counted training texts."""

    def __init__(self, counts: np.ndarray, names: list[str]):
        self.idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        vectors = self.vectors(counts)
        centroids, radii, self.names = [], [], []
        for name in sorted(set(names)):
            own = vectors[np.array(names) == name]
            found = cluster(own, CENTROIDS)
            nearest = own @ found.T
            for i, centroid in enumerate(found):
                members = nearest[nearest.argmax(axis=1) == i, i]
                if len(members):
                    centroids.append(centroid)
                    radii.append(np.quantile(members, REJECTED_SHARE))
                    self.names.append(name)
        self.centroids = np.array(centroids, np.float32).reshape(-1, DIMENSIONS)
        self.radii = np.array(radii)

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cosines = self.vectors(counts) @ self.centroids.T
        return cosines.argmax(axis=1), cosines.max(axis=1)


def cluster(vectors: np.ndarray, k: int, steps: int = 10) -> np.ndarray:
    """Spherical k-means, started from vectors that are far from each other."""
    chosen = [0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(steps):
        near = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.array([vectors[near == i].sum(axis=0) if (near == i).any() else c for i, c in enumerate(centroids)]))
    return centroids


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Languages:
    """Fit centroids to about ``per_language`` texts of each non-null ``lang``, chosen by a hash of the id."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").count().collect()
    share = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col("lang") == row["lang"], per_language / row["count"]).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def count(block: Block) -> list[pa.Array]:
        return [pa.array([row.astype(np.float16).tobytes() for part in _pieces(block) for row in part], pa.binary())]

    rows = map_blocks(chosen, "text", {"counts": BinaryType()}, count, drop=["text", "doc_id"]).toArrow()
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float16).reshape(-1, DIMENSIONS)
    return Languages(np.nan_to_num(counts.astype(np.float32), posinf=65504), rows["lang"].to_pylist())


def predict_languages(docs: DataFrame, model: Languages) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted`` to every row.

    Texts that are null or have no letter get ``und`` and score 0, as does every
    text if the model has seen no language. Ties go to the first language by name.
    """

    def predict(block: Block) -> list[pa.Array]:
        if not model.names:
            n = block.rows.num_rows
            return [pa.array([UNKNOWN] * n), pa.array(np.zeros(n)), pa.array(np.zeros(n, bool))]
        found = [model.nearest(part) for part in _pieces(block)]
        nearest, cosine = (np.concatenate(x) for x in zip(*found))
        spelled = has_letter(block.data, block.offsets)
        names = [model.names[i] if ok else UNKNOWN for i, ok in zip(nearest, spelled)]
        accepted = spelled & (cosine >= model.radii[nearest])
        return [pa.array(names), pa.array(np.where(spelled, np.clip(cosine, 0, 1), 0).astype(float)), pa.array(accepted)]

    return map_blocks(docs, "text", {"lang_pred": StringType(), "score": DoubleType(), "accepted": BooleanType()}, predict, drop=["text"])


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    found = np.diff(np.append(0, np.cumsum(_LETTERS[data]))[offsets]) > 0
    for row in np.flatnonzero(~found):
        text = data[offsets[row] : offsets[row + 1]].tobytes().decode("utf-8", "replace")
        found[row] = any(c.isalpha() for c in text)
    return found
