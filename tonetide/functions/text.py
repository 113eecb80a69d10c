"""Column functions for comment text: tokens, topic matching and lexicon shares.

Everything here builds JVM-side expressions (regular expressions and array
lambdas), so scoring a comment never leaves Spark's executors and needs no
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokenizer rules in the Penn Treebank style, applied in this order to the
# lower-cased text with one space appended. Each pair is (pattern, replacement).
# Patterns first look at a single character, which rules out most places quickly.
TOKEN_RULES: tuple[tuple[str, str], ...] = (
    (r'(?![a-z ])(\.{2,}|--|[;@#$%&?!*()\[\]{}<>"«»“”‘’„])', " $1 "),
    (r"([:,])([^0-9])", " $1 $2"),
    (r"([^.])\.('?)\s", "$1 . $2 "),
    (r"(?=['n])(?<=[^'\s])(n't|'(?:ll|re|ve|s|m|d|))\s", " $1 "),
    (r"(?=[cgwl])\b(?:(can)(not)|(gon|wan)(na)|(got)(ta)|(gim|lem)(me))\b", " $1$3$5$7 $2$4$6$8 "),
)

# A token is a maximal run of characters that are neither white space nor a
# Unicode separator (which covers non-breaking spaces). Visible ASCII is tested first.
TOKEN_PATTERN = r"[!-~[^\s\p{Z}]]+"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Lower-case word and punctuation tokens of a text column.

    Null, empty and blank text give an empty array, so the token count is
    always defined and is the denominator of every tone score.
    """

    def cut(t: Column) -> Column:
        for pattern, replacement in TOKEN_RULES:
            t = F.regexp_replace(t, F.lit(pattern), F.lit(replacement))
        return F.regexp_extract_all(t, F.lit(TOKEN_PATTERN), F.lit(0))

    # Within an array lambda the rules stay out of the code generated for a stage, which would run far slower with all of them.
    lowered = F.concat(F.lower(F.coalesce(_as_col(text), F.lit(""))), F.lit(" "))
    return F.transform(F.array(lowered), cut)[0]


def keyword_pattern(keywords: Iterable[str]) -> str | None:
    """One case-insensitive (Unicode folding) alternation of regex fragments.

    Fragments are used as given, not escaped. ``None`` means "no keywords",
    which keeps every non-null text.
    """
    parts = list(keywords)
    if not parts:
        return None
    return "(?iu)(?:" + "|".join(parts) + ")"


def mentions_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """True when the text matches any keyword fragment anywhere; null text is false."""
    c = _as_col(text)
    pattern = keyword_pattern(keywords)
    if pattern is None:
        return c.isNotNull()
    return c.isNotNull() & c.rlike(pattern)


def sql_text(value: str) -> str:
    """A Spark SQL constant for a string, whatever characters it holds.

    Plain text is quoted as is; text with a quote, a backslash or a control
    character is written as UTF-8 hex, which no string-escaping setting of
    the session can change.
    """
    if any(ch in value for ch in "'\\") or any(ord(ch) < 32 for ch in value):
        return f"CAST(X'{value.encode('utf-8').hex()}' AS STRING)"
    return f"'{value}'"


def in_words(var: str, words: Sequence[str]) -> str:
    """SQL predicate: ``var`` is one of ``words`` (false for no words).

    The whole set is one expression string, so building it costs a single
    call into the JVM however many words there are, and the optimizer turns
    the list into a hashed set lookup.
    """
    word_list = sorted(set(words))
    if not word_list:
        return "false"
    return f"{var} IN ({', '.join(sql_text(w) for w in word_list)})"


def word_share_of(tokens_col: str, words: Sequence[str]) -> Column:
    """Share of the tokens in the array column named ``tokens_col`` that are in ``words``.

    Every occurrence counts; an empty token array scores 0.0.
    """
    hits = f"size(filter(`{tokens_col}`, __w -> {in_words('__w', words)}))"
    return F.expr(f"coalesce(try_divide(CAST({hits} AS DOUBLE), CAST(size(`{tokens_col}`) AS DOUBLE)), 0D)")


def word_shares_of(token_lists_col: str, words: Sequence[str]) -> Column:
    """For a column holding an array of token arrays, the share of each, in order."""
    hits = f"size(filter(__t, __w -> {in_words('__w', words)}))"
    share = f"coalesce(try_divide(CAST({hits} AS DOUBLE), CAST(size(__t) AS DOUBLE)), 0D)"
    return F.expr(f"transform(`{token_lists_col}`, __t -> {share})")


def word_share(tokens: Column, words: Sequence[str]) -> Column:
    """Share of tokens equal to one of ``words``, every occurrence counting.

    An empty token array scores 0.0. A long word list becomes a hashed set
    lookup inside the array lambda, so the cost per token is constant. For a
    long list over a named column, :func:`word_share_of` is cheaper to build.
    """
    word_list = sorted(set(words))
    if word_list:
        hits = F.size(F.filter(tokens, lambda w: w.isin(word_list)))
    else:
        hits = F.lit(0)
    return F.coalesce(F.try_divide(hits.cast("double"), F.size(tokens).cast("double")), F.lit(0.0))


def is_blank(text: Column | str) -> Column:
    """Null text, or text made only of white space (Unicode spaces included)."""
    c = _as_col(text)
    return c.isNull() | c.rlike(r"^[\s\p{Z}]*$")


def is_removed(text: Column | str) -> Column:
    """Text that, trimmed of white space, is exactly '[deleted]' or '[removed]'."""
    c = _as_col(text)
    trimmed = F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return c.isNotNull() & trimmed.isin("[deleted]", "[removed]")
