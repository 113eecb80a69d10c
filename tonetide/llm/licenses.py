"""Find licence statements by diagonal voting of word k-grams.

Every rolling k-gram of every text is joined to the positions of the same k-gram
in the templates. A hit at word ``p`` of the text and ``t`` of the template lies
on diagonal ``p - t``; an unbroken copy puts all its hits on one diagonal, and an
inserted or missing word moves the rest to a neighbouring one. Diagonals close to
each other are merged, and a span counts if the template words that its k-grams
cover reach the required share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tonetide.llm.arrow_columns import map_blocks
from tonetide.llm.blocks import Block, find_words, gram_hashes, list_column, word_hashes

GRAM = 3
MIN_COVERED = 0.75

#: Short phrases that name a licence by themselves; every place where all their words stand counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Short statements of a licence, found where all their words stand. "All rights reserved"
#: may also stand above an open licence; a text then has both labels.
STATEMENTS = {
    "the mit license": "mit",
    "spdx license identifier mit": "mit",
    "apache license 2 0": "apache-2",
    "apache 2 0 license": "apache-2",
    "spdx license identifier apache 2 0": "apache-2",
    "under the bsd license": "bsd",
    "bsd 2 clause license": "bsd",
    "bsd 3 clause license": "bsd",
    "gnu general public license": "gpl",
    "under the gpl": "gpl",
    "under the gnu gpl": "gpl",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "all rights reserved": "proprietary",
}

#: Opening sentences of common licence notices, found also when some words differ.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "this work is licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved no part of this publication may be reproduced": "proprietary",
}

#: Digits, letters and all bytes of other characters make words.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and the k-grams of each text as one array with row offsets."""
    words = find_words(data, offsets, IS_WORD)
    grams = gram_hashes(word_hashes(data, words), GRAM).view(np.int64)
    counts = np.diff(words.offsets)
    sizes = np.maximum(counts - GRAM + 1, 0)
    ends = np.append(0, np.cumsum(sizes))
    return counts, grams[np.repeat(words.offsets[:-1] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def template_positions(docs: DataFrame) -> DataFrame:
    """Rows ``(gram, at, template, label, template_words, is_phrase, is_short)`` of all templates: a few hundred at most."""
    rows = []
    for template, (text, label) in enumerate([*PHRASES.items(), *STATEMENTS.items(), *NOTICES.items()]):
        data = np.frombuffer(text.encode(), np.uint8)
        counts, grams, _ = _grams(data, np.array([0, len(data)]))
        kind = (text in PHRASES, text not in NOTICES)
        rows += [(g, at, template, label, int(counts[0]), *kind) for at, g in enumerate(grams.tolist())]
    schema = "gram long, at int, template int, label string, template_words int, is_phrase boolean, is_short boolean"
    return docs.sparkSession.createDataFrame(rows, schema)


def license_spans(docs: DataFrame, min_covered: float = MIN_COVERED) -> DataFrame:
    """Verified spans: ``doc_id, label, is_phrase, first_word, end_word, covered``.

    Words are counted from 0. ``covered`` is the share of the template's words found
    in order; a phrase or short statement must be complete. Null and empty texts have no spans; rows that
    share a ``doc_id`` are searched one by one.
    """

    def grams(block: Block) -> list[pa.Array]:
        _, values, offsets = _grams(block.data, block.offsets)
        return [list_column(values, offsets)]

    rolling = map_blocks(docs.select("doc_id", "text"), "text", {"grams": ArrayType(LongType())}, grams, drop=["text"])
    hits = rolling.select("doc_id", F.posexplode("grams").alias("place", "gram")).join(
        F.broadcast(template_positions(docs)), "gram"
    )
    kind = ["doc_id", "template", "label", "template_words", "is_phrase", "is_short"]
    votes = hits.groupBy(*kind, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.collect_set("at").alias("found")
    )
    # Short templates stay on their own diagonal; longer notices may shift by one word in eight.
    near = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    new_span = F.col("diagonal") - F.lag("diagonal").over(near) > F.floor(F.col("template_words") / 8)
    spans = (
        votes.withColumn("new", F.coalesce(new_span, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(near))
        .groupBy(*kind, "span")
        .agg(F.min("first").alias("first_word"), (F.max("last") + GRAM).alias("end_word"), F.flatten(F.collect_list("found")).alias("found"))
    )
    words = F.array_distinct(F.flatten(F.transform("found", lambda at: F.sequence(at, at + (GRAM - 1)))))
    covered = F.size(words) / F.col("template_words")
    return spans.select("doc_id", "label", "is_phrase", "first_word", "end_word", covered.alias("covered")).where(
        F.when(F.col("is_short"), F.col("covered") == 1).otherwise(F.col("covered") >= min_covered)
    )


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of words, licence phrases and labels, and the best coverage as ``score``."""

    def count(block: Block) -> list[pa.Array]:
        return [pa.array(np.diff(find_words(block.data, block.offsets, IS_WORD).offsets), pa.int64())]

    counts = map_blocks(docs.select("doc_id", "text"), "text", {"n_words": LongType()}, count, drop=["text"])
    place = F.when(F.col("is_phrase"), F.col("first_word").cast("long"))
    found = license_spans(docs).groupBy("doc_id").agg(
        F.count(place).alias("n_base"),
        F.min(place).alias("first_word"),
        F.max(place).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("is_phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("covered").alias("score"),
    )
    return counts.join(found, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
