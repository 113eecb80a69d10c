"""Which assets a comment mentions: its text contains the ticker, ignoring case."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonetide.functions.text import sql_text

# Above this many distinct tickers the list is not inlined into the matching
# expression; matching then equi-joins text substrings to the tickers.
MAX_INLINE_SYMBOLS = 20_000


def asset_symbols(bars: DataFrame) -> DataFrame:
    """Distinct tickers of the bar table."""
    return bars.select("symbol").where(F.col("symbol").isNotNull()).distinct()


def _inline_matches(df: DataFrame, text_col: str, symbols: list[str]) -> DataFrame:
    """Test each ticker against the text lower-cased once per row, not once per ticker.

    The ticker array feeds ``explode`` directly: were it a projected column,
    the optimizer would fold the lower-cased text (used once in the
    expression) back into the lambda and lower-case it again per ticker.
    """
    low = "__mention_text"
    lowered = df.withColumn(low, F.lower(F.col(text_col)))
    if not symbols:
        return lowered.withColumn("symbol", F.lit(None).cast("string")).where(F.lit(False)).drop(low)
    # Ticker and its lower-case form, as one array literal built in a single call.
    pairs = ", ".join(f"named_struct('s', {sql_text(s)}, 'l', {sql_text(s.lower())})" for s in sorted(symbols))
    hits = F.expr(f"transform(filter(array({pairs}), __c -> instr(`{low}`, __c.l) > 0), __c -> __c.s)")
    return lowered.withColumn("symbol", F.explode(hits)).drop(low)


def _joined_matches(df: DataFrame, text_col: str, symbols: DataFrame) -> DataFrame:
    """Exact matching for very many tickers: every substring of each ticker length is joined.

    Mentions depend only on the text, so each distinct text is matched once and
    joined back on it; nothing numbers the rows.
    """
    key = "__mention_key"
    low = F.lower(F.col(key))
    texts = df.select(F.col(text_col).alias(key)).distinct()
    names = symbols.select("symbol", F.lower("symbol").alias("__part"))
    lengths = [r[0] for r in names.select(F.length("__part")).distinct().collect()]
    sizes = F.array(*[F.lit(n) for n in lengths]).cast("array<int>")
    fitting = F.filter(sizes, lambda n: n <= F.length(low))
    parts = F.flatten(F.transform(fitting, lambda n: F.transform(F.sequence(F.lit(1), F.length(low) - n + 1), lambda i: F.substring(low, i, n))))
    found = texts.select(key, F.explode(F.array_distinct(parts)).alias("__part")).join(names, "__part").select(key, "symbol")
    return df.join(found, F.col(text_col) == F.col(key)).drop(key)


def with_mention_lists(df: DataFrame, text_col: str, symbols: DataFrame, max_inline: int = MAX_INLINE_SYMBOLS) -> DataFrame:
    """Every input row with its mentioned tickers as an array column ``symbols``; null text mentions nothing."""
    names = [row["symbol"] for row in symbols.select("symbol").limit(max_inline + 1).collect()]
    nothing = F.array().cast("array<string>")
    if not names:
        return df.withColumn("symbols", nothing)
    if len(names) > max_inline:
        key = "__mention_text_key"
        texts = df.select(F.col(text_col).alias(key)).where(F.col(key).isNotNull()).distinct()
        found = _joined_matches(texts, key, symbols).groupBy(key).agg(F.sort_array(F.collect_set("symbol")).alias("symbols"))
        joined = df.join(found, F.col(text_col) == F.col(key), "left").drop(key)
        return joined.withColumn("symbols", F.coalesce("symbols", nothing))
    pairs = ", ".join(f"named_struct('s', {sql_text(s)}, 'l', {sql_text(s.lower())})" for s in sorted(names))
    # The outer lambda binds the lower-cased text once for all tickers.
    hits = f"transform(array(lower(`{text_col}`)), t -> transform(filter(array({pairs}), c -> contains(t, c.l)), c -> c.s))[0]"
    return df.withColumn("symbols", F.coalesce(F.expr(hits), nothing))


def with_mentions(df: DataFrame, text_col: str, symbols: DataFrame, max_inline: int = MAX_INLINE_SYMBOLS) -> DataFrame:
    """One row per (input row, mentioned ticker) in a ``symbol`` column.

    The ticker list is size-checked on the cluster before it is inlined as a
    literal array; beyond the bound an exact substring join is used instead.
    Rows with null text mention nothing.
    """
    rows = symbols.select("symbol").limit(max_inline + 1).collect()
    kept = df.where(F.col(text_col).isNotNull())
    if len(rows) <= max_inline:
        return _inline_matches(kept, text_col, [r["symbol"] for r in rows])
    return _joined_matches(kept, text_col, symbols)
