"""Finance word list: criterion validation, criterion words and a merged word table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# The four tone criteria a score can be computed for, as users spell them.
CRITERIA: tuple[str, ...] = ("Negative", "Positive", "Uncertainty", "Litigious")

# Every category flag column of the word list.
CATEGORIES: tuple[str, ...] = (
    "negative",
    "positive",
    "uncertainty",
    "litigious",
    "strong_modal",
    "weak_modal",
    "constraining",
)

# Above this many distinct criterion words the word set is not inlined into
# the scoring expression; scoring then joins tokens to the word table instead.
MAX_INLINE_WORDS = 200_000


def validate_criterion(criterion: str) -> str:
    """Return the flag column for a criterion, or raise ``ValueError``.

    Only the exact spellings in :data:`CRITERIA` are accepted.
    """
    if criterion not in CRITERIA:
        raise ValueError(f"Criterion must be one of {list(CRITERIA)}, got {criterion!r}")
    return criterion.lower()


def criterion_words(lexicon: DataFrame, criterion: str = "Negative", word_col: str = "word") -> DataFrame:
    """Distinct lower-cased words whose flag for the criterion is above 0.

    Zero flags and negative ones (a word removed from the category) do not
    count. Lower-casing is the only change, so a trailing space keeps a word
    distinct.
    """
    flag = validate_criterion(criterion)
    return (
        lexicon.where(F.col(flag) > 0)
        .select(F.lower(F.col(word_col)).alias("word"))
        .where(F.col("word").isNotNull())
        .distinct()
    )


def word_list(words: DataFrame, max_words: int = MAX_INLINE_WORDS) -> list[str] | None:
    """The words as a Python list when there are at most ``max_words``.

    The size is checked on the cluster before anything reaches the driver;
    ``None`` means the set is too large to inline.
    """
    capped = words.select("word").limit(max_words + 1)
    rows = capped.collect() if max_words >= 0 else []
    if len(rows) > max_words:
        return None
    return [r["word"] for r in rows]


def lexicon_normalized(lexicon: DataFrame, word_col: str = "word") -> DataFrame:
    """One row per trimmed, lower-cased word with its category flags merged.

    ``n_rows`` counts the lexicon rows mapping to the word (repeats included);
    ``in_<category>`` is true when any of them flags the category above 0.
    """
    key = F.lower(F.regexp_replace(F.col(word_col), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.coalesce(F.max(F.col(c) > 0), F.lit(False)).alias(f"in_{c}") for c in CATEGORIES]
    return lexicon.where(F.col(word_col).isNotNull()).groupBy(key.alias("word")).agg(*aggs)


def criteria_word_lists(
    lexicon: DataFrame, criteria: Sequence[str], word_col: str = "word", max_words: int = MAX_INLINE_WORDS
) -> dict[str, list[str] | None]:
    """Criterion words of several criteria, fetched in one size-checked job.

    Returns, per criterion, its distinct lower-case words (as
    :func:`criterion_words` gives them), or None when there are more than
    ``max_words`` and the list should not be inlined. At most
    ``max_words + 1`` rows per criterion reach the driver.
    """
    flags = [validate_criterion(c) for c in criteria]
    pairs = None
    for criterion, flag in zip(criteria, flags):
        part = lexicon.where(F.col(flag) > 0).select(
            F.lit(criterion).alias("criterion"), F.lower(F.col(word_col)).alias("word")
        )
        pairs = part if pairs is None else pairs.unionByName(part)
    ranked = pairs.where(F.col("word").isNotNull()).distinct()
    w = Window.partitionBy("criterion").orderBy("word")
    capped = ranked.withColumn("__n", F.row_number().over(w)).where(F.col("__n") <= max_words + 1)
    lists: dict[str, list[str]] = {c: [] for c in criteria}
    for row in capped.select("criterion", "word").collect():
        lists[row["criterion"]].append(row["word"])
    return {c: (None if len(ws) > max_words else ws) for c, ws in lists.items()}
