"""Price data: the quoted text export, stored API responses and daily bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tonetide.functions.dates import leading_date

# Key of the daily series object in a price API response, and the names of
# its five per-day fields, in order: open, high, low, close, volume.
SERIES_KEY = "Time Series (Digital Currency Daily)"
BAR_FIELDS: tuple[tuple[str, str], ...] = (
    ("open", "1. open"),
    ("high", "2. high"),
    ("low", "3. low"),
    ("close", "4. close"),
    ("volume", "5. volume"),
)
PRICE_COLUMNS: tuple[str, ...] = ("open", "high", "low", "close", "volume")

_WS = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_quotes(df: DataFrame) -> DataFrame:
    """Every cell as text with every double quote removed; names lose theirs too.

    Nothing else changes: no trimming and no number reformatting. Nulls stay
    null and empty strings stay empty.
    """
    return df.select(
        *[F.translate(F.col(f"`{c}`").cast("string"), '"', "").alias(c.replace('"', "")) for c in df.columns]
    )


def clean_price_quotes(quotes: DataFrame) -> DataFrame:
    """Typed daily prices from the quoted text export, one row per input row.

    Quotes and surrounding white space are removed; the date is the leading
    YYYY-MM-DD (an unreadable date is an error) and the price is read as a
    decimal number, exponent form allowed, with empty text giving null.
    """
    def clean(c: str):
        return F.regexp_replace(F.translate(F.col(c), '"', ""), _WS, "")

    return quotes.select(
        F.col("symbol"),
        leading_date(clean("date")).alias("date"),
        decimal_number(clean("price")).alias("price"),
        F.col("export_name"),
    )


def decimal_number(text: Column) -> Column:
    """Text as a double if it is a decimal number, exponent form allowed; else null (``NaN`` and ``12d`` too)."""
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def with_series(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``__series``: the daily series as a map from day to any JSON value, or null when absent.

    A body that is null, not exactly one valid JSON value (truncated text, HTML and text after
    the object included), not an object, or an object without a series object gives null. One
    malformed day leaves the others as they are.
    """
    # As the only element of a list, a body with anything after its first value is invalid or has a second element.
    parsed = payloads.withColumn("__json", F.try_parse_json(F.concat(F.lit("["), F.col(body_col), F.lit("]"))))
    series = F.try_variant_get("__json", f'$[0]["{SERIES_KEY}"]', "variant")
    one_object = F.try_variant_get("__json", "$[1]", "variant").isNull() & F.schema_of_variant(series).startswith("OBJECT")
    return parsed.withColumn("__series", F.when(one_object, series.try_cast("map<string, variant>"))).drop("__json")


def ohlcv_from_json(payloads: DataFrame, keep: Sequence[str] = ("payload_id", "symbol", "market")) -> DataFrame:
    """One bar row per stored response and day of its daily series.

    Each of the five fields is read as a decimal number; a missing, empty or
    non-numeric field gives null for that column only, and a day that is no object has only nulls.
    Overlapping days of different responses all stay.
    """
    parsed = with_series(payloads).where(F.col("__series").isNotNull())
    entries = parsed.select(*keep, F.explode("__series").alias("__day", "__fields"))
    values = [
        decimal_number(F.regexp_replace(F.try_variant_get("__fields", f'$["{src}"]', "string"), _WS, "")).alias(name)
        for name, src in BAR_FIELDS
    ]
    return entries.select(*keep, F.col("__day").try_cast("date").alias("date"), *values)


def rejected_payloads(payloads: DataFrame, keep: Sequence[str] = ("payload_id", "symbol", "http_status", "body")) -> DataFrame:
    """Stored responses without a daily series; they yield no bars."""
    return with_series(payloads).where(F.col("__series").isNull()).select(*keep)


def current_bars(bars: DataFrame, keys: Sequence[str] = ("symbol", "market", "date")) -> DataFrame:
    """One bar per key from overlapping responses, the latest response winning.

    ``bars`` needs ``fetched_at`` and ``payload_id``; the greatest fetched_at
    wins, ties by greater payload_id, and its fields are taken as they are,
    nulls included. The reduction is a mergeable max, so it pre-aggregates
    before the shuffle.
    """
    best = F.max(
        F.struct(
            F.col("fetched_at"),
            F.col("payload_id"),
            *[F.col(c) for c in PRICE_COLUMNS],
        )
    ).alias("__best")
    reduced = bars.groupBy(*keys).agg(best)
    return reduced.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in PRICE_COLUMNS], F.col("__best.payload_id").alias("payload_id"))


def distinct_bars(bars: DataFrame) -> DataFrame:
    """Daily bars with exact repeats collapsed (rows equal in symbol and date are copies)."""
    return bars.dropDuplicates(["symbol", "date"])


def first_rows(df: DataFrame, order_cols: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in order, numbered from 1 as ``position``.

    Spark plans ``orderBy().limit()`` as a distributed top-n: each partition
    keeps its own best n rows before a single small merge.
    """
    top = df.orderBy(*[F.col(c) for c in order_cols]).limit(n)
    w = Window.orderBy(*[F.col(c) for c in order_cols])
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def with_neighbour_closes(bars: DataFrame) -> DataFrame:
    """Add ``prev_close`` and ``next_close``: closes on the calendar day before and after.

    Neighbours are found by equi-joins on (symbol, day +/- 1), so a symbol with
    a long history is spread over many tasks and a missing day gives null.
    """
    b = distinct_bars(bars).select("symbol", "date", "close")
    prev = b.select("symbol", F.date_add("date", 1).alias("date"), F.col("close").alias("prev_close"))
    nxt = b.select("symbol", F.date_sub("date", 1).alias("date"), F.col("close").alias("next_close"))
    return b.join(prev, ["symbol", "date"], "left").join(nxt, ["symbol", "date"], "left")


def bar_returns(bars: DataFrame) -> DataFrame:
    """symbol, date, close, ret_same and ret_next close-to-close returns."""
    b = with_neighbour_closes(bars)
    return b.select(
        "symbol",
        "date",
        "close",
        F.try_divide(F.col("close"), F.col("prev_close")) - 1,
        F.try_divide(F.col("next_close"), F.col("close")) - 1,
    ).toDF("symbol", "date", "close", "ret_same", "ret_next")


def trailing_days(df: DataFrame, day_col: str, width: int, out_col: str = "__end") -> DataFrame:
    """Copy each row to every day of the ``width``-day windows that contain it.

    A row on day t belongs to the windows ending on t .. t + width - 1.
    Grouping the copies by window end then gives trailing-window aggregates
    with ordinary partial aggregation, with no single-partition window.
    """
    offsets = F.sequence(F.lit(0), F.lit(width - 1))
    return df.withColumn(out_col, F.explode(F.transform(offsets, lambda k: F.date_add(F.col(day_col), k))))


def rolling_volatility(bars: DataFrame, width: int = 30) -> DataFrame:
    """Sample standard deviation of daily log returns over trailing calendar windows.

    A log return exists on day d when bars exist on d and d - 1. For each such
    day the window is [d - width + 1, d]; volatility is null when n < 2.
    """
    b = with_neighbour_closes(bars)
    rets = b.where(F.col("prev_close").isNotNull()).select(
        "symbol", "date", F.log(F.try_divide(F.col("close"), F.col("prev_close"))).alias("log_return")
    )
    spread_rows = trailing_days(rets, "date", width)
    agg = spread_rows.groupBy("symbol", F.col("__end").alias("date")).agg(
        F.count(F.col("log_return")).alias("n"), F.stddev_samp("log_return").alias("__sd")
    )
    out = rets.join(agg, ["symbol", "date"], "inner")
    return out.select(
        "symbol", "date", "log_return", "n", F.when(F.col("n") >= 2, F.col("__sd")).alias("volatility")
    )


def bar_quality_issues(bars: DataFrame) -> DataFrame:
    """One row per bar and broken rule, with the number of copies of its symbol-day.

    Rules: duplicate, high_below, low_above, non_positive, negative_volume and
    gap (a bar two days back but none on the previous day).
    """
    counts = bars.groupBy("symbol", "date").agg(F.count(F.lit(1)).alias("n_copies"))
    days = counts.select("symbol", "date")
    prev = days.select("symbol", F.date_add("date", 1).alias("date"), F.lit(True).alias("__has_prev"))
    prev2 = days.select("symbol", F.date_add("date", 2).alias("date"), F.lit(True).alias("__has_prev2"))
    flags = counts.join(prev, ["symbol", "date"], "left").join(prev2, ["symbol", "date"], "left")
    gap = F.col("__has_prev2").isNotNull() & F.col("__has_prev").isNull()
    per_day = flags.select("symbol", "date", "n_copies", gap.alias("__gap"))
    rows = bars.join(per_day, ["symbol", "date"], "inner")
    rules = F.array(
        F.when(F.col("n_copies") > 1, F.lit("duplicate")),
        F.when(F.col("high") < F.greatest("open", "close", "low"), F.lit("high_below")),
        F.when(F.col("low") > F.least("open", "close"), F.lit("low_above")),
        F.when(
            (F.col("open") <= 0) | (F.col("high") <= 0) | (F.col("low") <= 0) | (F.col("close") <= 0),
            F.lit("non_positive"),
        ),
        F.when(F.col("volume") < 0, F.lit("negative_volume")),
        F.when(F.col("__gap"), F.lit("gap")),
    )
    exploded = rows.select("symbol", "date", "n_copies", F.explode(rules).alias("rule"))
    return exploded.where(F.col("rule").isNotNull()).select("symbol", "date", "rule", "n_copies")


def reconcile(quotes: DataFrame, bars: DataFrame, tol: float = 0.02) -> DataFrame:
    """Full outer match of typed quote prices and bar closes on symbol and date."""
    q = quotes.where(F.col("price").isNotNull()).select("symbol", "date", F.col("price").alias("quote_price"))
    b = distinct_bars(bars).select("symbol", "date", "close")
    m = q.join(b, ["symbol", "date"], "full_outer")
    rel = F.try_divide(F.abs(F.col("quote_price") - F.col("close")), F.col("close"))
    both = F.col("quote_price").isNotNull() & F.col("close").isNotNull()
    status = (
        F.when(F.col("close").isNull(), F.lit("quote_only"))
        .when(F.col("quote_price").isNull(), F.lit("bar_only"))
        .when(F.col("rel_diff") <= tol, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    out = m.withColumn("rel_diff", F.when(both, rel))
    return out.withColumn("status", status).select("symbol", "date", "quote_price", "close", "rel_diff", "status")
