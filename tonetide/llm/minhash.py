"""Link near-duplicate documents by MinHash bands and odd sketches.

Each text's set of word pairs is sampled by ``SAMPLES`` MinHash functions: two sets agree in
a sample as often as their Jaccard similarity. Samples are joined to bands, and documents that
agree in a whole band become candidates. Two documents at the least similarity, 0.8, share
none of the bands in 5 of a billion cases.

The samples are also folded into an odd sketch, a bitmap that holds for each slot whether an odd
number of samples fell into it. The bits in which two sketches differ show how many samples
differ, most precisely for high similarities, and rule out most other candidates. A second
bitmap, folded from all word pairs and growing with their number, rules out nearly all that lie just below
the least similarity. Those left are confirmed on their full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tonetide.llm.arrow_columns import map_blocks
from tonetide.llm.blocks import Block, list_column, mix
from tonetide.llm.components import stage
from tonetide.llm.similar_groups import Rule, link_members, parity_bits, set_id, shared_groups, shingle_rows

GRAM = 2
#: Samples of a band and bands of a document.
ROWS, BANDS = 5, 48
SAMPLES = ROWS * BANDS
SKETCH_BITS = 1024
#: At a similarity of 0.8, sketches differ in 88 bits on average, with a deviation of 12; more than this
#: many come up in one of 10 million cases.
MOST_BITS = 152
RULE = Rule(words=GRAM, percent=80, sampled=SKETCH_BITS // 64, most_bits=MOST_BITS)

_MULTIPLIERS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def samples(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """MinHash samples of each row of shingles, given by row offsets; repeats change nothing, empty rows hold 0."""
    found = np.zeros((len(ends) - 1, SAMPLES), np.uint64)
    filled = np.flatnonzero(np.diff(ends))
    if len(filled):
        for i, multiplier in enumerate(_MULTIPLIERS):
            found[filled, i] = np.minimum.reduceat(shingles * multiplier, ends[filled])
    return found


def band_keys(sampled: np.ndarray) -> np.ndarray:
    """One hash for each band of each row of samples."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sampled), 1))
    for i in range(ROWS):
        keys = mix(keys + sampled[:, i::ROWS])
    return keys


def odd_sketch(sampled: np.ndarray) -> np.ndarray:
    """The samples of one document as a parity bitmap; each sample counts with its number."""
    return parity_bits(mix(sampled) + np.arange(SAMPLES, dtype=np.uint64), SKETCH_BITS)


def set_parity(shingles: np.ndarray) -> np.ndarray:
    """Parity bits of a whole set, two to four for each shingle, so that few differences share a bit."""
    return parity_bits(shingles, max(64, 2 << (len(shingles) - 1).bit_length()) if len(shingles) else 64)


def document_profiles(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id``, ``parity`` (the odd sketch, then the whole set's) and ``bands`` of every row."""

    def profile(block: Block) -> list[pa.Array]:
        shingles, ends = shingle_rows(block.data, block.offsets, GRAM)
        sets = [np.unique(shingles[a:b]) for a, b in zip(ends, ends[1:])]
        sampled = samples(shingles, ends)
        bands = list_column(band_keys(sampled).view(np.int64).ravel(), np.arange(len(sets) + 1) * BANDS)
        parity = pa.array([np.append(odd_sketch(s), set_parity(own)) for s, own in zip(sampled, sets)], pa.list_(pa.int64()))
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) for s in sets], pa.int64()), parity, bands]

    kinds = {"n_shingles": LongType(), "set_id": LongType(), "parity": ArrayType(LongType()), "bands": ArrayType(LongType())}
    return map_blocks(docs.select("doc_id", "text"), "text", kinds, profile, drop=["text"])


def link_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents link when their sets of two-word shingles have a Jaccard similarity of 0.8 or more.
    ``component_id`` is the smallest ``doc_id`` reachable by links, and ``kept`` marks the document of that id.
    Null texts and texts without words are linked with nothing. Rows that share a ``doc_id`` keep a row each and
    count as linked; rows without one are kept only if they are linked with nothing.
    """
    profiles = stage(document_profiles(docs), "profiles")
    bands = profiles.where("set_id IS NOT NULL").select("set_id", F.explode("bands").alias("signature"))
    linked = link_members(docs, profiles.drop("bands"), shared_groups(bands), RULE)
    return linked.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
