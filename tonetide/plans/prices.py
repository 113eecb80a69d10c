"""Price jobs: the quoted export, stored API responses and the daily bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.operators import prices as ops
from tonetide.plans import common
from tonetide.sources.tables import fresh_path, scan_csv, sink_csv

BAR_SCHEMA = "date date, open double, high double, low double, close double, volume double, symbol string"
BAR_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume")
#: Where a day's price can come from, and the column that holds it.
PRICE_SOURCES = {"quote": "quote_price", "bar": "bar_close", "api": "api_close"}


def clean_price_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every cell of the quoted export as text with its double quotes removed, saved as a table (in the folder ``output``, if given)."""
    return common.saved(ops.strip_quotes(common.quotes(spark, tables_dir)), "clean_price_export", output)


def clean_price_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (symbol, date, price, export_name) rows of the quoted export."""
    return ops.clean_price_quotes(common.quotes(spark, tables_dir))


def ingest_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ohlcv_from_json(common.payloads(spark, tables_dir))


def ingest_price_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per stored response and day of its series.

    Rejected responses are reported to their own table, and the bars are
    written as headed CSV, one folder per symbol, oldest day first.
    """
    payloads = common.payloads(spark, tables_dir)
    bars = common.staged(ops.ohlcv_from_json(payloads), "ingested_bars")
    common.staged(ops.rejected_payloads(payloads), "rejected_payloads")
    sink_csv(bars, fresh_path(spark, "ingested_bars_csv"), partition_by=["symbol"], sort_within=["date"], mode="overwrite")
    return bars


def rejected_price_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored responses that carry no price series."""
    return ops.rejected_payloads(common.payloads(spark, tables_dir))


def current_bars_frame(payloads: DataFrame) -> DataFrame:
    candidates = ops.ohlcv_from_json(payloads, keep=("payload_id", "symbol", "market", "fetched_at"))
    return ops.current_bars(candidates)


def current_bars_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per asset, currency and day, the latest response winning.

    The merged bar table and the quarantine of rejected responses are both
    written under the shared folder.
    """
    payloads = common.payloads(spark, tables_dir)
    common.staged(ops.rejected_payloads(payloads), "quarantined_payloads")
    return common.staged(current_bars_frame(payloads), "current_bars")


def payload_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset and currency: responses, rejections, covered days and missing days."""
    payloads = common.payloads(spark, tables_dir)
    flagged = ops.with_series(payloads).select("symbol", "market", F.col("__series").isNull().alias("__rejected"))
    counts = flagged.groupBy("symbol", "market").agg(
        F.count(F.lit(1)).alias("n_payloads"), F.count(F.when(F.col("__rejected"), F.lit(1))).alias("n_rejected")
    )
    days = current_bars_frame(payloads).groupBy("symbol", "market").agg(
        F.countDistinct("date").alias("n_days"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    out = counts.join(days, ["symbol", "market"], "left")
    span = F.datediff(F.col("last_date"), F.col("first_date")) + 1
    return out.select(
        "symbol",
        "market",
        "n_payloads",
        "n_rejected",
        F.coalesce(F.col("n_days"), F.lit(0)).cast("bigint").alias("n_days"),
        "first_date",
        "last_date",
        F.coalesce(span - F.col("n_days"), F.lit(0)).cast("bigint").alias("n_missing_days"),
    )


def first_bar_days(spark: SparkSession, tables_dir: str, symbol: str = "NENO", n: int = 5) -> DataFrame:
    """The first ``n`` daily bars of one asset, numbered by position."""
    rows = common.bars(spark, tables_dir).where(F.col("symbol") == symbol)
    top = ops.first_rows(rows, ["date"], n)
    return top.select("position", *BAR_COLUMNS)


def bar_quality_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars that break price rules, one row per bar and rule."""
    return ops.bar_quality_issues(common.bars(spark, tables_dir))


def reconcile_quotes_with_bars(spark: SparkSession, tables_dir: str, tol: float = 0.02) -> DataFrame:
    """Exported prices against stored bar closes per asset and day."""
    quotes = ops.clean_price_quotes(common.quotes(spark, tables_dir))
    return ops.reconcile(quotes, common.bars(spark, tables_dir), tol)


def consolidated_daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One agreed price per asset and day: the median of what exports, stored bars and API responses say.

    An export that quotes a day several times counts with the median of its
    distinct prices. All sources meet in one grouping on asset and day, so a day
    missing in one of them is kept and a repeated row changes nothing.
    """
    quotes = ops.clean_price_quotes(common.quotes(spark, tables_dir)).select("symbol", "date", F.lit("quote").alias("source"), "price")
    bars = common.bars(spark, tables_dir).select("symbol", "date", F.lit("bar"), "close")
    responses = current_bars_frame(common.payloads(spark, tables_dir).where(F.col("market") == "USD"))
    rows = quotes.union(bars).union(responses.select("symbol", "date", F.lit("api"), "close"))
    per_source = [F.median(F.when(F.col("source") == s, F.col("price"))).alias(c) for s, c in PRICE_SOURCES.items()]
    days = rows.where(F.col("price").isNotNull() & F.col("date").isNotNull()).distinct().groupBy("symbol", "date").agg(*per_source)
    known = days.withColumn("known", F.array_sort(F.array_compact(F.array(*PRICE_SOURCES.values())))).withColumn("n_sources", F.size("known"))
    middle = [F.get("known", F.floor((F.col("n_sources") - i) / 2).cast("int")) for i in (1, 0)]
    priced = known.withColumn("price", (middle[0] + middle[1]) / 2)
    spread = F.try_divide(F.array_max("known") - F.array_min("known"), F.col("price"))
    return priced.select("symbol", "date", *PRICE_SOURCES.values(), "price", "n_sources", spread.alias("spread"))


def bars_round_trip_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bars as headed CSV, one folder per symbol in date order, and read them back."""
    path = fresh_path(spark, "bars_round_trip")
    sink_csv(common.bars(spark, tables_dir), path, partition_by=["symbol"], sort_within=["date"], mode="overwrite")
    back = scan_csv(spark, path, schema=BAR_SCHEMA)
    return back.select(*BAR_COLUMNS)


def rolling_price_volatility(spark: SparkSession, tables_dir: str, w: int = 30) -> DataFrame:
    """Trailing ``w``-day sample volatility of daily log returns per asset."""
    return ops.rolling_volatility(common.bars(spark, tables_dir), w)


# Reference SQL (DuckDB dialect) for the jobs above, over the input tables
# registered as views under their own names.

CLEAN_PRICE_EXPORT_SQL = """
SELECT replace(symbol, '"', '') AS symbol, replace(date, '"', '') AS date, replace(price, '"', '') AS price,
       replace(market_cap, '"', '') AS market_cap, replace(volume_24h, '"', '') AS volume_24h,
       replace(export_name, '"', '') AS export_name
FROM price_quotes
"""

CLEAN_PRICE_QUOTES_SQL = r"""
SELECT symbol, CAST(substr(regexp_replace(replace(date, '"', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 1, 10) AS DATE) AS date,
       TRY_CAST(nullif(regexp_replace(replace(price, '"', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS DOUBLE) AS price,
       export_name
FROM price_quotes
"""

_DISTINCT_BARS_SQL = "SELECT DISTINCT * FROM daily_bars"

FIRST_BAR_DAYS_SQL = """
SELECT row_number() OVER (ORDER BY date)::INTEGER AS position, symbol, date, open, high, low, close, volume
FROM daily_bars WHERE symbol = 'NENO' ORDER BY date LIMIT 5
"""

BAR_QUALITY_ISSUES_SQL = """
WITH c AS (SELECT symbol, date, count(*) AS n_copies FROM daily_bars GROUP BY symbol, date),
g AS (SELECT c.symbol, c.date, c.n_copies,
             EXISTS (SELECT 1 FROM c p2 WHERE p2.symbol = c.symbol AND p2.date = c.date - INTERVAL 2 DAY)
             AND NOT EXISTS (SELECT 1 FROM c p1 WHERE p1.symbol = c.symbol AND p1.date = c.date - INTERVAL 1 DAY) AS gap
      FROM c),
b AS (SELECT d.*, g.n_copies, g.gap FROM daily_bars d JOIN g USING (symbol, date)),
r AS (
  SELECT symbol, date, 'duplicate' AS rule, n_copies FROM b WHERE n_copies > 1
  UNION ALL SELECT symbol, date, 'high_below', n_copies FROM b WHERE high < greatest(open, close, low)
  UNION ALL SELECT symbol, date, 'low_above', n_copies FROM b WHERE low > least(open, close)
  UNION ALL SELECT symbol, date, 'non_positive', n_copies FROM b WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
  UNION ALL SELECT symbol, date, 'negative_volume', n_copies FROM b WHERE volume < 0
  UNION ALL SELECT symbol, date, 'gap', n_copies FROM b WHERE gap)
SELECT * FROM r
"""

RECONCILE_QUOTES_WITH_BARS_SQL = f"""
WITH q AS (SELECT symbol, date, price AS quote_price FROM ({CLEAN_PRICE_QUOTES_SQL}) WHERE price IS NOT NULL),
b AS (SELECT symbol, date, close FROM ({_DISTINCT_BARS_SQL})),
m AS (SELECT coalesce(q.symbol, b.symbol) AS symbol, coalesce(q.date, b.date) AS date, quote_price, close
      FROM q FULL OUTER JOIN b ON q.symbol = b.symbol AND q.date = b.date)
SELECT symbol, date, quote_price, close,
       CASE WHEN quote_price IS NOT NULL AND close IS NOT NULL AND close <> 0 THEN abs(quote_price - close) / close END AS rel_diff,
       CASE WHEN close IS NULL THEN 'quote_only' WHEN quote_price IS NULL THEN 'bar_only'
            WHEN abs(quote_price - close) / close <= 0.02 THEN 'match' ELSE 'mismatch' END AS status
FROM m
"""

BARS_ROUND_TRIP_CSV_SQL = "SELECT symbol, date, open, high, low, close, volume FROM daily_bars"

ROLLING_PRICE_VOLATILITY_SQL = """
WITH b AS (SELECT DISTINCT symbol, date, close FROM daily_bars),
r AS (SELECT b.symbol, b.date, ln(b.close / p.close) AS log_return
      FROM b JOIN b p ON p.symbol = b.symbol AND p.date = b.date - INTERVAL 1 DAY)
SELECT r.symbol, r.date, r.log_return, count(w.log_return) AS n,
       CASE WHEN count(w.log_return) >= 2 THEN stddev_samp(w.log_return) END AS volatility
FROM r JOIN r w ON w.symbol = r.symbol AND w.date BETWEEN r.date - INTERVAL 29 DAY AND r.date
GROUP BY r.symbol, r.date, r.log_return
"""

# Payload bodies whose daily series is a JSON object, with that object.
_SERIES_SQL = """
SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                 AND json_type(json_extract(body, '$."Time Series (Digital Currency Daily)"')) = 'OBJECT'
               THEN json_extract(body, '$."Time Series (Digital Currency Daily)"') END AS series
FROM api_payloads
"""

REJECTED_PRICE_PAYLOADS_SQL = f"SELECT payload_id, symbol, http_status, body FROM ({_SERIES_SQL}) WHERE series IS NULL"


def _field_sql(key: str) -> str:
    return f"""TRY_CAST(nullif(trim(json_extract_string(series, '$."' || k || '"."{key}"')), '') AS DOUBLE)"""


INGEST_PRICE_PAYLOADS_SQL = f"""
SELECT payload_id, symbol, market, TRY_CAST(k AS DATE) AS date,
       {_field_sql('1. open')} AS open, {_field_sql('2. high')} AS high, {_field_sql('3. low')} AS low,
       {_field_sql('4. close')} AS close, {_field_sql('5. volume')} AS volume, fetched_at
FROM (SELECT *, unnest(json_keys(series)) AS k FROM ({_SERIES_SQL}) WHERE series IS NOT NULL)
"""

CURRENT_BARS_FROM_PAYLOADS_SQL = f"""
SELECT symbol, market, date, open, high, low, close, volume, payload_id
FROM ({INGEST_PRICE_PAYLOADS_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol, market, date ORDER BY fetched_at DESC, payload_id DESC) = 1
"""

CONSOLIDATED_DAILY_PRICES_SQL = f"""
WITH q AS (SELECT symbol, date, median(DISTINCT price) AS quote_price FROM ({CLEAN_PRICE_QUOTES_SQL}) WHERE price IS NOT NULL GROUP BY ALL),
b AS (SELECT DISTINCT symbol, date, close AS bar_close FROM daily_bars WHERE close IS NOT NULL),
a AS (SELECT symbol, date, close AS api_close FROM ({CURRENT_BARS_FROM_PAYLOADS_SQL})
      WHERE market = 'USD' AND close IS NOT NULL AND date IS NOT NULL),
d AS (SELECT * FROM q FULL JOIN b USING (symbol, date) FULL JOIN a USING (symbol, date)),
p AS (SELECT *, (SELECT median(x) FROM unnest([quote_price, bar_close, api_close]) t(x)) AS price FROM d)
SELECT symbol, date, quote_price, bar_close, api_close, price,
       ((quote_price IS NOT NULL)::INTEGER + (bar_close IS NOT NULL)::INTEGER + (api_close IS NOT NULL)::INTEGER) AS n_sources,
       CASE WHEN price <> 0 THEN (greatest(quote_price, bar_close, api_close) - least(quote_price, bar_close, api_close)) / price END AS spread
FROM p
"""

PAYLOAD_COVERAGE_SQL = f"""
WITH c AS (SELECT symbol, market, count(*) AS n_payloads, count(*) FILTER (WHERE series IS NULL) AS n_rejected
           FROM ({_SERIES_SQL}) GROUP BY symbol, market),
d AS (SELECT symbol, market, count(DISTINCT date) AS n_days, min(date) AS first_date, max(date) AS last_date
      FROM ({CURRENT_BARS_FROM_PAYLOADS_SQL}) GROUP BY symbol, market)
SELECT c.symbol, c.market, n_payloads, n_rejected, coalesce(n_days, 0) AS n_days, first_date, last_date,
       coalesce(datediff('day', first_date, last_date) + 1 - n_days, 0) AS n_missing_days
FROM c LEFT JOIN d USING (symbol, market)
"""
