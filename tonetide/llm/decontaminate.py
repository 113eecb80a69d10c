"""Find benchmark passages in training texts, also where some words were replaced.

Spaced seeds: a window of some words is hashed only at the places that a mask
marks, so words at the other places may differ. Hashes of all benchmark windows are
joined to those of all training windows. A hit fixes about where the passage would
stand in the text. The two are then compared there: as a whole, where words may also be
missing or added, and stretch by stretch, which finds parts of long passages. Everything runs as built-in
DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonetide.llm.components import stage

#: Places of a window that count, for each mask. A replaced word spoils a mask only where it is marked.
#: Wherever 4 of 15 words are replaced, one of these masks still fits between them.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 6, 7), (0, 1, 4, 5, 6), (0, 1, 8, 10, 11))
#: Share of a passage's words that must be found about their places, and the fewest words a match needs.
MIN_SHARE = 0.7
MIN_WORDS = 8
#: Words of a stretch that counts by itself, if the same share of them agrees.
STRETCH = 13

#: Words are runs of letters, digits and characters beyond ASCII, in lower case.
SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"


def words(text: Column) -> Column:
    """Lower-case words of a text; null and empty texts have none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def _seeds(texts: DataFrame, key: str) -> DataFrame:
    """Rows ``key, at, seed`` for every window of every text, under each mask."""
    hashes = texts.select(key, F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    # An outer explode: for others the optimizer adds a filter that splits every text once more.
    places = hashes.select(key, "hashes", F.explode_outer(F.sequence(F.lit(0), F.size("hashes"))).alias("at"))
    seeds = []
    for number, mask in enumerate(MASKS):
        marked = F.xxhash64(F.lit(number), *(F.get("hashes", F.col("at") + p) for p in mask))
        seeds.append(F.when(F.col("at") + mask[-1] < F.size("hashes"), marked))
    return places.select(key, "at", F.explode(F.array(*seeds)).alias("seed")).where("seed IS NOT NULL")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _agrees(place: Column, shift: Column) -> Column:
    """Whether a word of ``passage`` stands in ``part``, so many words off its place."""
    return F.coalesce(F.get("passage", place) == F.get("part", F.col("lead") + place + shift), F.lit(False))


def _near(place: Column) -> Column:
    """Whether a word stands at its place, or beside one of its neighbours up to ``spare`` words off."""

    def paired(shift: Column) -> Column:
        return _agrees(place, shift) & (_agrees(place - 1, shift) | _agrees(place + 1, shift))

    return _agrees(place, F.lit(0)) | F.exists(F.sequence(-F.col("spare"), F.col("spare")), paired)


def _has_stretch(same: Column, min_share: float) -> Column:
    """Whether ``STRETCH`` or more consecutive places agree to the required share."""

    def add(sums: Column, agrees: Column) -> Column:
        return F.concat(sums, F.array(F.element_at(sums, -1) + agrees.cast("double") - min_share))

    def rises(sums: Column) -> Column:
        ends = F.slice(F.sequence(F.lit(0), F.size(sums)), STRETCH + 1, F.greatest(F.size(sums) - STRETCH, F.lit(0)))
        return F.exists(ends, lambda end: F.get(sums, end) + 1e-9 >= F.array_min(F.slice(sums, 1, end - STRETCH + 1)))

    return _with(F.aggregate(same, F.array(F.lit(0.0)), add), rises)


def contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Verified overlaps: ``doc_id, item_id, first_word, matched_words, share``, one row for each pair.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    ``share`` is the part of the passage's words found about their places in the document; it may
    be below ``min_share`` if a stretch of ``STRETCH`` words agrees to that share.
    Passages shorter than ``MIN_WORDS`` words cannot be found. Rows with a null
    id are left out, and repeated rows give the same result as one.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", "text").distinct()
    seeds = _seeds(items, "item_id").select("item_id", F.col("at").alias("item_at"), "seed").distinct()
    # Spark sends the benchmark's seeds to all tasks while they are small, and shuffles beyond that.
    hits = _seeds(docs.where("doc_id IS NOT NULL"), "doc_id").join(seeds, "seed")
    aligned = hits.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("first_word")).agg(F.count("*").alias("hits"))
    # The hits are few against the texts; once written, their size tells Spark whether to broadcast them.
    aligned = stage(aligned, "seed-hits")
    # Only texts with hits take part in the join.
    wanted = stage(aligned.select("doc_id").distinct(), "hit-documents")
    texts = docs.select("doc_id", F.col("text").alias("document")).join(wanted, "doc_id")
    both = aligned.join(items, "item_id").join(texts, "doc_id")
    both = both.select("doc_id", "item_id", "first_word", words(F.col("text")).alias("passage"), words(F.col("document")).alias("words"))
    # One word in eight may be missing or added, so the text is read that much further on both sides.
    both = both.withColumn("spare", F.floor(F.size("passage") / 8).cast("int") + 1)
    begin = F.greatest(F.col("first_word") - F.col("spare"), F.lit(0))
    part = F.slice("words", begin + 1, F.col("first_word") + F.size("passage") + F.col("spare") - begin)
    both = both.select("doc_id", "item_id", "first_word", "spare", "passage", part.alias("part"), (F.col("first_word") - begin).alias("lead"))
    # Written, because the optimizer would otherwise split the texts again for every word compared.
    both = stage(both, "passages")
    places = F.sequence(F.lit(0), F.size("passage") - 1)
    same = F.transform(places, lambda place: _agrees(place, F.lit(0)))
    found = both.select(
        "doc_id",
        "item_id",
        "first_word",
        F.size(F.filter(places, _near)).alias("matched_words"),
        (F.size(F.filter(places, _near)) / F.size("passage")).alias("share"),
        F.size(F.filter(same, lambda agrees: agrees)).alias("in_place"),
        _has_stretch(same, min_share).alias("has_stretch"),
    )
    kept = found.where(((F.col("share") >= min_share) & (F.col("matched_words") >= MIN_WORDS)) | F.col("has_stretch"))
    best = F.max_by(F.struct("first_word", "matched_words", "share"), F.struct("share", "in_place", -F.col("first_word"))).alias("best")
    return kept.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
