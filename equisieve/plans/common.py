"""Shared inputs of the jobs: table loading and the daily history derived from landed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equisieve.operators.bars import landed_daily_bars
from equisieve.session import ensure_utc
from equisieve.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated daily history (one bar per market, symbol, day) from ``vendor_bars``."""
    return landed_daily_bars(load(spark, data_dir, "vendor_bars"))


# DuckDB statements that state, independently of the Spark plans, what the
# daily history holds. ``DAILY_BARS_CTES`` defines the views ``landed`` (every
# vendor row with its parsed time and instrument), ``winners`` (the latest
# landed row per instrument and day) and ``bars`` (the history rows). Query
# statements elsewhere start with ``WITH {DAILY_BARS_CTES}, ...``.
# Times are turned into naive UTC explicitly, so the statements do not depend
# on the DuckDB session time zone.
ISO_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"
ISO_NAIVE_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"
ISO_ZONED_RE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def iso_utc_sql(text: str) -> str:
    """DuckDB expression: an ISO date or date-time string as naive UTC, else NULL."""
    s = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({s}, '{ISO_DATE_RE}') THEN CAST(TRY_CAST({s} AS DATE) AS TIMESTAMP) "
        f"WHEN regexp_matches({s}, '{ISO_NAIVE_RE}') THEN TRY_CAST(replace({s}, 'T', ' ') AS TIMESTAMP) "
        f"WHEN regexp_matches({s}, '{ISO_ZONED_RE}') THEN timezone('UTC', TRY_CAST({s} AS TIMESTAMPTZ)) END"
    )


def nan_null_sql(col: str) -> str:
    """DuckDB expression: NULL for NaN. Tested as text, since some stored NaN bit
    patterns are not caught by ``isnan``."""
    return f"CASE WHEN lower(CAST({col} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {col} END"


MARKET_OF_SYMBOL_SQL = (
    "CASE WHEN symbol LIKE '%.HK' THEN 'HK' WHEN regexp_matches(symbol, '\\.(SS|SZ)$') THEN 'CN' "
    "WHEN regexp_matches(symbol, '\\.(DE|PA|AS|MI)$') THEN 'EU' ELSE 'US' END"
)
CURRENCY_OF_MARKET_SQL = (
    "CASE market WHEN 'US' THEN 'USD' WHEN 'HK' THEN 'HKD' WHEN 'CN' THEN 'CNY' WHEN 'EU' THEN 'EUR' "
    "WHEN 'JP' THEN 'JPY' ELSE 'UNKNOWN' END"
)

DAILY_BARS_CTES = f"""
landed AS (
  SELECT *, {iso_utc_sql('time_key')} AS ts,
         upper(regexp_replace(code, '^\\s+|\\s+$', '', 'g')) AS _code,
         timezone('UTC', landed_at) AS landed_utc
  FROM vendor_bars
),
landed_rows AS (
  SELECT *, CAST(ts AS DATE) AS day,
         CASE WHEN regexp_matches(_code, '^HK\\.\\d{{5}}$')
              THEN regexp_replace(substr(_code, 4), '^0', '') || '.HK' ELSE _code END AS symbol
  FROM landed
),
usable AS (
  SELECT * FROM landed_rows
  WHERE upper(timeframe) = '1D' AND ts IS NOT NULL AND isodow(day) <= 5
),
winners AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY landed_utc DESC, batch_id DESC) AS _rn
    FROM usable
  ) WHERE _rn = 1
),
bars AS (
  SELECT market, symbol, CAST(day AS TIMESTAMP) AS ts_utc, day, '1D' AS timeframe, 'forward' AS adjustment,
         {CURRENCY_OF_MARKET_SQL} AS currency,
         open, high, low, close, volume, turnover, source, landed_utc AS landed_at, batch_id
  FROM (
    SELECT {MARKET_OF_SYMBOL_SQL} AS market, symbol, day,
           {nan_null_sql('open')} AS open, {nan_null_sql('high')} AS high, {nan_null_sql('low')} AS low,
           {nan_null_sql('close')} AS close, CAST(volume AS DOUBLE) AS volume, {nan_null_sql('turnover')} AS turnover,
           source, landed_utc, batch_id
    FROM winners
  )
)"""

# Per-bar features in day order, the shared input of the research statements.
FEATURES_CTES = DAILY_BARS_CTES + """,
with_ret AS (
  SELECT *, CASE WHEN lag(close) OVER s IS NULL OR lag(close) OVER s = 0 OR close IS NULL THEN NULL
                 ELSE close / lag(close) OVER s - 1 END AS ret_1d,
         row_number() OVER (PARTITION BY market, symbol ORDER BY day DESC) AS _age
  FROM bars WINDOW s AS (PARTITION BY market, symbol ORDER BY day)
),
feat AS (
  SELECT *,
    CASE WHEN count(close) OVER w3 = 3 AND avg(close) OVER w3 <> 0 THEN close / avg(close) OVER w3 - 1 END AS sma_3_gap,
    CASE WHEN count(ret_1d) OVER w3 = 3 THEN stddev_samp(ret_1d) OVER w3 END AS volatility_3
  FROM with_ret WINDOW w3 AS (PARTITION BY market, symbol ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
latest AS (SELECT * FROM feat WHERE _age = 1)"""
