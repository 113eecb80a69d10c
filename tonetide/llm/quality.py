"""Document quality learned from pairs: Bradley-Terry ranking over text features.

A labelled good text is preferred to a labelled bad one. Weights are fitted by
logistic loss on the difference of the two texts' features, so that a text's
strength is a weighted sum. Every labelled text meets some of the other kind. The strength below which the bad share of the training
texts lies becomes the cut; scores are on a scale from 0 to 1 with the cut at
``ACCEPT``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from tonetide.llm.arrow_columns import in_small_batches, map_blocks
from tonetide.llm.blocks import Block, find_words, positions_in_rows, word_hashes
from tonetide.llm.components import stage

ACCEPT = 0.3
#: Scaled features are kept within this distance of their mean.
FARTHEST = 8
#: Labelled texts that are compared with each other in one group, about; how many of each kind a group has at least, about;
#: and how many texts of the other kind each text meets there.
GROUP_TEXTS, ENOUGH, OPPONENTS = 2000, 50, 4
#: Bins in which strengths are counted at once.
BINS = 1 << 12

_NOT_SPACE = np.ones(256, bool)
_NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
_LINE = np.ones(256, bool)
_LINE[10] = False


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256)
    for first, last in ranges:
        table[first : last + 1] = 1
    return table


_CLASSES = [
    _bytes((65, 90)),  # capitals
    _bytes((48, 57)),  # digits
    _bytes((128, 255)),  # other scripts and accents
    _bytes((33, 33), (35, 38), (42, 43), (60, 64), (91, 96), (123, 126)),  # symbols
    _bytes((44, 44), (46, 46), (58, 59), (63, 63)),  # sentence marks
    _bytes((0, 8), (14, 31), (127, 127)),  # control characters
    _bytes((10, 10)),  # line ends
]


def _distinct_share(data: np.ndarray, offsets: np.ndarray, is_part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parts of each text, and the share of them that are distinct."""
    parts = find_words(data, offsets, is_part)
    rows, _ = positions_in_rows(parts.offsets)
    hashes = word_hashes(data, parts)
    order = np.lexsort((hashes, rows))
    new = np.append(True, (np.diff(rows[order]) != 0) | (np.diff(hashes[order].view(np.int64)) != 0))[: len(rows)]
    counts = np.diff(parts.offsets)
    return counts, np.bincount(rows[order][new], minlength=len(counts)) / np.maximum(counts, 1)


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of byte classes, repetition of words and lines, and lengths; one row for each text."""
    sizes = np.diff(offsets)
    some = np.maximum(sizes, 1)
    shares = [np.diff(np.append(0, np.cumsum(table[data]))[offsets]) / some for table in _CLASSES]
    words, distinct_words = _distinct_share(data, offsets, _NOT_SPACE)
    lines, distinct_lines = _distinct_share(data, offsets, _LINE)
    word_length = sizes / np.maximum(words, 1)
    # Long texts repeat words anyway: compare with the usual growth of the vocabulary.
    variety = np.log(np.maximum(distinct_words * words, 1)) - 0.75 * np.log(np.maximum(words, 1))
    columns = [*shares, np.sqrt(shares[3]), np.sqrt(shares[0]), distinct_words, distinct_lines, variety]
    columns += [np.log1p(words), np.log1p(words / np.maximum(lines, 1)), np.minimum(word_length, 40), (sizes == 0) * 1.0]
    return np.column_stack(columns)


class QualityModel(NamedTuple):
    """Feature weights, their scaling, and the cut between rejected and accepted strengths."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return self.scaled(features) @ self.weights

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -FARTHEST, FARTHEST)

    def scores(self, features: np.ndarray) -> np.ndarray:
        above = self.strengths(features) - self.cut
        return 1 / (1 + (1 - ACCEPT) / ACCEPT * np.exp(-np.clip(above, -30, 30)))


def _total(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum over all rows of what ``measure`` makes of a batch; each task sends its own sum."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [measure(batch) for batch in batches if batch.num_rows]
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(sums, axis=0, dtype=float).tobytes()], pa.binary())], ["total"])

    return np.sum([np.frombuffer(row["total"]) for row in in_small_batches(rows).mapInArrow(add, "total binary").collect()], axis=0)


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _meetings(texts: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``good`` and ``bad`` features of small groups of texts that are compared with each other.

    Every text is in a group. Those of a rare kind are in several, so that no group lacks them.
    """
    groups = -(-sum(counts.values()) // GROUP_TEXTS)
    copies = F.when(F.col("quality") == 1, min(groups, -(-ENOUGH * groups // counts[1]))).otherwise(min(groups, -(-ENOUGH * groups // counts[0])))
    place = F.explode(F.sequence(F.lit(1), copies)).alias("copy")
    dealt = texts.select("*", place).withColumn("group", F.pmod(F.pmod(F.xxhash64("doc_id"), F.lit(groups)) + F.col("copy"), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id").combine_chunks()
        features, quality = _matrix(table["features"].combine_chunks()), table["quality"].to_numpy()
        return pa.table({name: pa.array([features[quality == kind].tobytes()], pa.binary()) for name, kind in (("good", 1), ("bad", 0))})

    return dealt.groupBy("group").applyInArrow(pack, "good binary, bad binary")


def _fit_weights(meetings: DataFrame, model: QualityModel, steps: int = 25) -> QualityModel:
    """Newton steps on the penalized logistic loss over all meetings."""
    width = len(model.weights)
    for _ in range(steps):

        def slopes(batch: pa.RecordBatch) -> np.ndarray:
            total = np.zeros(width * width + width + 1)
            for row in batch.to_pylist():
                good, bad = (model.scaled(np.frombuffer(row[kind]).reshape(-1, width)) for kind in ("good", "bad"))
                if not len(good) or not len(bad):
                    continue
                turn = np.arange(max(len(good), len(bad)))
                for shift in range(OPPONENTS):
                    difference = good[turn % len(good)] - bad[(turn + shift) % len(bad)]
                    lost = 1 / (1 + np.exp(np.clip(difference @ model.weights, -30, 30)))
                    curve = (difference * (lost * (1 - lost))[:, None]).T @ difference
                    total += np.concatenate([curve.ravel(), difference.T @ lost, [len(turn)]])
            return total

        total = _total(meetings, slopes)
        curve, slope = (total[:-1] / total[-1])[: width * width].reshape(width, width), total[width * width : -1] / total[-1]
        move = np.linalg.solve(curve + 1e-3 * np.eye(width), slope - 1e-3 * model.weights)
        model = model._replace(weights=model.weights + move)
        if np.abs(move).max() < 1e-8:
            break
    return model


def _cut(texts: DataFrame, model: QualityModel, bad: int, count: int) -> float:
    """The strength between the ``bad`` weakest texts and the others, found by counting all texts in ever finer bins."""
    low, high = (side * FARTHEST * float(np.abs(model.weights).sum()) for side in (-1.001, 1.001))
    for _ in range(3):
        edges = np.linspace(low, high, BINS + 1)

        def tally(batch: pa.RecordBatch) -> np.ndarray:
            bins = np.searchsorted(edges, model.strengths(_matrix(batch.column("features"))), side="right")
            return np.bincount(bins, minlength=BINS + 2)

        up_to = np.cumsum(_total(texts.select("features"), tally))
        # Bin i lies between edges i - 1 and i.
        last_bad, first_good = np.searchsorted(up_to, [bad, bad + 1])
        low, high = edges[max(last_bad - 1, 0)], edges[min(first_good, BINS)]
        if high - low < 1e-9:
            break
    return float(low + (high - low) * (1 - bad / count))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit to all labelled texts.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are left out).
    With labels of one kind only, every text gets that label.
    """

    def measure(block: Block) -> list[pa.Array]:
        return [pa.array(list(text_features(block.data, block.offsets)), pa.list_(pa.float64()))]

    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    # Texts are measured where they are read, so that only their features meet the labels.
    measured = map_blocks(docs.select("doc_id", "text"), "text", {"features": ArrayType(DoubleType())}, measure, drop=["text"])
    texts = stage(measured.join(known, "doc_id"), "labelled-texts")
    counts = {row["quality"]: row["count"] for row in texts.groupBy("quality").count().collect()}
    width = text_features(np.zeros(0, np.uint8), np.zeros(1, np.int64)).shape[1]
    if len(counts) < 2:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 1.0 if 0 in counts else -1.0)

    count = sum(counts.values())
    mean = _total(texts.select("features"), lambda batch: _matrix(batch.column("features")).sum(axis=0)) / count
    spread = _total(texts.select("features"), lambda batch: ((_matrix(batch.column("features")) - mean) ** 2).sum(axis=0)) / count
    model = QualityModel(mean, np.sqrt(spread) + 1e-6, np.zeros(width), 0.0)
    model = _fit_weights(stage(_meetings(texts, counts), "meetings"), model)
    return model._replace(cut=_cut(texts, model, counts[0], count))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``ACCEPT`` on) to every row.

    Null texts count as empty; empty texts have a score too. The scored column
    ``text`` stays.
    """

    def score(block: Block) -> list[pa.Array]:
        scores = model.scores(text_features(block.data, block.offsets))
        return [pa.array(scores), pa.array((scores >= ACCEPT).astype(np.int32))]

    return map_blocks(docs, "text", {"score": DoubleType(), "predicted": IntegerType()}, score)


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Rows whose text the model accepts, with all their columns."""
    mark = "_" + "_".join(docs.columns)  # no column has this name

    def accept(block: Block) -> list[pa.Array]:
        return [pa.array((model.scores(text_features(block.data, block.offsets)) >= ACCEPT).astype(np.int32))]

    return map_blocks(docs, "text", {mark: IntegerType()}, accept).where(F.col(f"`{mark}`") == 1).select(*docs.columns)
