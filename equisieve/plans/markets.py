"""Market-wide jobs: quality figures, breadth, plate returns, distributions, screens, prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisieve.operators import analytics as A
from equisieve.operators import prices as P
from equisieve.operators import quality as Q
from equisieve.operators import screen_specs
from equisieve.operators import screens as SC
from equisieve.operators.universe import watchlist_tags
from equisieve.plans.common import DAILY_BARS_CTES, FEATURES_CTES, daily_bars, load, nan_null_sql

AS_OF = "2026-02-27"
# The shipped screen: 30 < MA(7) < 50 on daily bars.
MA7_BETWEEN_30_AND_50 = [
    {"type": "custom_indicator", "stock_field1": "MA", "stock_field1_para": [7], "stock_field2": "VALUE",
     "relative_position": "MORE", "value": 30, "ktype": "K_DAY", "is_no_filter": False},
    {"type": "custom_indicator", "stock_field1": "MA", "stock_field1_para": [7], "stock_field2": "VALUE",
     "relative_position": "LESS", "value": 50, "ktype": "K_DAY", "is_no_filter": False},
]

# Steady, fairly priced companies on the rise, cheapest first.
RISING_AT_FAIR_PRICE = [
    {"type": "simple", "stock_field": "CUR_PRICE", "filter_min": 1},
    {"type": "accumulate", "stock_field": "CHANGE_RATE", "days": 5, "filter_min": -0.05},
    {"type": "financial", "stock_field": "PE_RATIO", "quarter": "ANNUAL", "filter_min": 0, "filter_max": 30, "sort": "ASCEND"},
    {"type": "pattern", "stock_field": "MA_ALIGNMENT_LONG", "ktype": "K_DAY", "consecutive_period": 2},
    {"type": "custom_indicator", "stock_field1": "MA", "stock_field1_para": [4], "relative_position": "MORE",
     "stock_field2": "MA", "stock_field2_para": [8], "ktype": "K_WEEK"},
]


def tag_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy processed bars with quality flags appended."""
    legacy = load(spark, data_dir, "legacy_processed")
    tagged = Q.tag_quality(legacy.select(
        "ts_utc", "symbol", "market", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ["open", "high", "low", "close", "volume"]]
    ))
    return tagged


def tagged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.tag_quality(daily_bars(spark, data_dir))


def quality_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each quality flag over the stored bars."""
    return Q.flag_counts(tagged_bars(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, flagged rows, flagged share and delayed quote snapshots."""
    return Q.quality_summary(tagged_bars(spark, data_dir), load(spark, data_dir, "quote_snaps"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advancers, decliners and unchanged bars per market and day."""
    return A.market_breadth(daily_bars(spark, data_dir))


def plate_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted daily return of each sector plate."""
    return A.plate_returns(daily_bars(spark, data_dir), load(spark, data_dir, "plates"))


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of daily returns per market."""
    return A.return_quantiles(daily_bars(spark, data_dir))


def active_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of instruments with a bar, per market and month."""
    return A.active_symbols(daily_bars(spark, data_dir))


def screen_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose close on the judged bar lies in [5, 50]."""
    hits = SC.screen_simple(daily_bars(spark, data_dir), AS_OF, 5.0, 50.0)
    return hits.select("market", "symbol", "day", "close")


def screen_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series that traded at least 1,000,000 shares over their last 5 bars."""
    hits = SC.screen_accumulate(daily_bars(spark, data_dir), AS_OF, days=5, low=1_000_000.0)
    return hits.select("market", "symbol", "day", F.col("acc_value").alias("acc_volume"))


def screen_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose latest public annual P/E lies in [0, 15]."""
    hits = SC.screen_financial(load(spark, data_dir, "fundamentals"), "pe_ratio", "ANNUAL", AS_OF, 0.0, 15.0)
    return hits.select("market", "symbol", "fiscal_year", "report_date", "value")


def screen_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with MA(5) > MA(10) > MA(20) on each of their last 3 bars."""
    hits = SC.screen_pattern(daily_bars(spark, data_dir), AS_OF, (5, 10, 20), 3)
    return hits.select("market", "symbol", "day", "ma_5", "ma_10", "ma_20")


def screen_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series passing the shipped screen 30 < MA(7) < 50."""
    hits = SC.screen_indicator(daily_bars(spark, data_dir), MA7_BETWEEN_30_AND_50, AS_OF)
    return hits.select("market", "symbol", "day", "ma_7")


def screen_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped screen run over HK, capped at 40,000 hits, as a universe."""
    return SC.screen_universe(daily_bars(spark, data_dir), MA7_BETWEEN_30_AND_50, market="HK", cap=40000, as_of=AS_OF)


def screen_mixed_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hong Kong series that pass a spec of all five filter types, by price to earnings."""
    bars = daily_bars(spark, data_dir).where(F.col("market") == "HK")
    hits = screen_specs.screen_by_spec(bars, load(spark, data_dir, "fundamentals"), RISING_AT_FAIR_PRICE, AS_OF)
    return hits.select("position", "market", "symbol", "day", "close", "change_5", "pe_ratio")


def liquidity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liquid series by 20-bar turnover and volume, price band and watchlist tags."""
    tags = watchlist_tags(load(spark, data_dir, "watchlist"))
    kept = SC.liquidity_rules(daily_bars(spark, data_dir), tags, AS_OF)
    return kept.select("market", "symbol", "avg_turnover", "avg_volume", "close", "preferred")


def adjust_prices(spark: SparkSession, data_dir: str, mode: str = "forward") -> DataFrame:
    """Stored prices forward-adjusted for splits and dividends."""
    factors = P.adjustment_factors(load(spark, data_dir, "corp_actions"))
    return P.adjust_prices(daily_bars(spark, data_dir), factors, mode)


def resample_bars(spark: SparkSession, data_dir: str, timeframe: str = "1W") -> DataFrame:
    """Weekly bars per series from the stored daily bars."""
    return P.resample_bars(daily_bars(spark, data_dir), timeframe)


def adjust_prices_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored prices with the oldest as traded and later ones scaled for the actions since."""
    return adjust_prices(spark, data_dir, "backward")


def resample_bars_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month bars per series from the stored daily bars."""
    return resample_bars(spark, data_dir, "1M")


# DuckDB statements of what the market-wide queries return, used by the tests.

_FLAGS_SQL = """nullif(concat_ws(';',
    CASE WHEN ((CASE WHEN open IS NULL THEN 1 ELSE 0 END) + (CASE WHEN high IS NULL THEN 1 ELSE 0 END)
             + (CASE WHEN low IS NULL THEN 1 ELSE 0 END) + (CASE WHEN close IS NULL THEN 1 ELSE 0 END)
             + (CASE WHEN volume IS NULL THEN 1 ELSE 0 END)) / 5.0 > 0.1 THEN 'missing_ratio_exceeded' END,
    CASE WHEN high IS NOT NULL AND low IS NOT NULL AND high < low THEN 'invalid_ohlc' END), '')"""
FLAGS_SQL = f"coalesce({_FLAGS_SQL}, '')"

TAG_QUALITY_SQL = f"""SELECT ts_utc, symbol, market, open, high, low, close, volume, {FLAGS_SQL} AS quality_flags FROM (
  SELECT timezone('UTC', ts_utc) AS ts_utc, symbol, market, {nan_null_sql('open')} AS open, {nan_null_sql('high')} AS high,
         {nan_null_sql('low')} AS low, {nan_null_sql('close')} AS close, {nan_null_sql('volume')} AS volume
  FROM legacy_processed
)"""

QUALITY_FLAG_COUNTS_SQL = f"""WITH {DAILY_BARS_CTES},
pieces AS (SELECT trim(unnest(string_split({FLAGS_SQL}, ';'))) AS flag FROM bars)
SELECT flag, count(*) AS count FROM pieces WHERE flag <> '' GROUP BY flag"""

QUALITY_SUMMARY_SQL = f"""WITH {DAILY_BARS_CTES},
b AS (SELECT count(*) AS total_rows, count(*) FILTER (WHERE {FLAGS_SQL} <> '') AS flagged_rows FROM bars)
SELECT total_rows, flagged_rows, CASE WHEN total_rows = 0 THEN 0.0 ELSE flagged_rows / total_rows END AS missing_ratio,
       (SELECT count(*) FROM quote_snaps WHERE delayed) AS delayed_quotes
FROM b"""

MARKET_BREADTH_SQL = f"""WITH {FEATURES_CTES}
SELECT market, day, count(*) FILTER (WHERE ret_1d > 0) AS advancers, count(*) FILTER (WHERE ret_1d < 0) AS decliners,
       count(*) FILTER (WHERE ret_1d = 0) AS unchanged, count(*) FILTER (WHERE ret_1d IS NULL) AS no_return, count(*) AS total
FROM with_ret GROUP BY market, day"""

PLATE_RETURNS_SQL = f"""WITH {FEATURES_CTES},
members AS (SELECT DISTINCT plate_code, market, symbol FROM plates)
SELECT m.plate_code, r.day, count(*) AS members, avg(r.ret_1d) AS avg_ret
FROM with_ret r JOIN members m ON r.market = m.market AND r.symbol = m.symbol
WHERE r.ret_1d IS NOT NULL GROUP BY m.plate_code, r.day"""

# Bars up to the as-of date with the screen indicators, and the judged (last) bar per series.
_JUDGED_CTES = f"""{DAILY_BARS_CTES},
upto AS (
  SELECT *,
    row_number() OVER (PARTITION BY market, symbol ORDER BY day DESC) AS _age,
    CASE WHEN count(volume) OVER w5 > 0 THEN sum(volume) OVER w5 END AS acc_volume,
    CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS ma_5,
    CASE WHEN count(close) OVER w7 = 7 THEN avg(close) OVER w7 END AS ma_7,
    CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS ma_10,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma_20,
    avg(close * volume) OVER w20 AS avg_turnover, avg(volume) OVER w20 AS avg_volume
  FROM bars WHERE day <= DATE '{AS_OF}'
  WINDOW s AS (PARTITION BY market, symbol ORDER BY day),
         w5 AS (s ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), w7 AS (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w10 AS (s ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), w20 AS (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
stacked AS (
  SELECT *, coalesce(ma_5 > ma_10 AND ma_10 > ma_20, false) AS rising FROM upto
),
held AS (
  SELECT *, count(*) FILTER (WHERE rising) OVER (PARTITION BY market, symbol ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS held
  FROM stacked
),
judged AS (SELECT * FROM held WHERE _age = 1)"""

SCREEN_SIMPLE_SQL = f"""WITH {_JUDGED_CTES}
SELECT market, symbol, day, close FROM judged WHERE close IS NOT NULL AND close >= 5 AND close <= 50"""
SCREEN_ACCUMULATE_SQL = f"""WITH {_JUDGED_CTES}
SELECT market, symbol, day, acc_volume FROM judged WHERE acc_volume >= 1000000"""
SCREEN_PATTERN_SQL = f"""WITH {_JUDGED_CTES}
SELECT market, symbol, day, ma_5, ma_10, ma_20 FROM judged WHERE held = 3"""
SCREEN_INDICATOR_SQL = f"""WITH {_JUDGED_CTES}
SELECT market, symbol, day, ma_7 FROM judged WHERE ma_7 > 30 AND ma_7 < 50"""
SCREEN_UNIVERSE_SQL = f"""WITH {_JUDGED_CTES},
hits AS (SELECT symbol, market, ma_7 FROM judged WHERE market = 'HK' AND ma_7 > 30 AND ma_7 < 50),
numbered AS (SELECT *, row_number() OVER (ORDER BY ma_7 DESC, symbol) AS pos, count(*) OVER () AS all_count FROM hits)
SELECT symbol, market, 'HKD' AS currency, 'screen_filter' AS tags, ma_7, all_count, all_count > 40000 AS truncated
FROM numbered WHERE pos <= 40000"""

SCREEN_FINANCIAL_SQL = f"""SELECT market, symbol, fiscal_year, report_date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY market, symbol ORDER BY report_date DESC, report_id DESC) AS rn
  FROM fundamentals WHERE field = 'pe_ratio' AND quarter = 'ANNUAL' AND report_date <= DATE '{AS_OF}'
) WHERE rn = 1 AND value IS NOT NULL AND value >= 0 AND value <= 15"""

SCREEN_MIXED_SPEC_SQL = f"""WITH {DAILY_BARS_CTES},
daily AS (
  SELECT *, row_number() OVER (PARTITION BY market, symbol ORDER BY day DESC) AS age,
    round(close / nullif(lag(close, 5) OVER s, 0) - 1, 10) AS change_5,
    CASE WHEN count(close) OVER w5 = 5 THEN round(avg(close) OVER w5, 10) END AS ma_5,
    CASE WHEN count(close) OVER w10 = 10 THEN round(avg(close) OVER w10, 10) END AS ma_10,
    CASE WHEN count(close) OVER w20 = 20 THEN round(avg(close) OVER w20, 10) END AS ma_20
  FROM bars WHERE market = 'HK' AND day <= DATE '{AS_OF}'
  WINDOW s AS (PARTITION BY market, symbol ORDER BY day),
         w5 AS (s ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), w10 AS (s ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w20 AS (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
rising AS (SELECT symbol FROM daily WHERE age <= 2 AND ma_5 > ma_10 AND ma_10 > ma_20 GROUP BY symbol HAVING count(*) = 2),
weeks AS (SELECT symbol, date_trunc('week', day) AS week, arg_max_null(close, day) AS close FROM daily GROUP BY ALL),
weekly AS (
  SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY week DESC) AS age,
    CASE WHEN count(close) OVER w4 = 4 THEN round(avg(close) OVER w4, 10) END AS ma_4,
    CASE WHEN count(close) OVER w8 = 8 THEN round(avg(close) OVER w8, 10) END AS ma_8
  FROM weeks WINDOW w4 AS (PARTITION BY symbol ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
                    w8 AS (PARTITION BY symbol ORDER BY week ROWS BETWEEN 7 PRECEDING AND CURRENT ROW)
),
reports AS (
  SELECT symbol, value, row_number() OVER (PARTITION BY symbol ORDER BY report_date DESC, report_id DESC) AS age
  FROM fundamentals WHERE market = 'HK' AND field = 'pe_ratio' AND quarter = 'ANNUAL' AND report_date <= DATE '{AS_OF}'
)
SELECT CAST(row_number() OVER (ORDER BY r.value, d.symbol) AS INTEGER) AS position, d.market, d.symbol, d.day, d.close, d.change_5, r.value AS pe_ratio
FROM daily d JOIN reports r ON r.symbol = d.symbol AND r.age = 1
WHERE d.age = 1 AND d.close >= 1 AND d.change_5 >= -0.05 AND r.value BETWEEN 0 AND 30
  AND d.symbol IN (SELECT symbol FROM rising) AND d.symbol IN (SELECT symbol FROM weekly WHERE age = 1 AND ma_4 > ma_8)"""

LIQUIDITY_RULES_SQL = f"""WITH {_JUDGED_CTES},
tags AS (
  SELECT upper(regexp_replace(market, '^\\s+|\\s+$', '', 'g')) AS market, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
         regexp_replace(unnest(string_split(tags, ';')), '^\\s+|\\s+$', '', 'g') AS tag
  FROM watchlist WHERE tags IS NOT NULL
),
per AS (
  SELECT market, symbol, bool_or(tag = 'exclude_st') AS excluded, bool_or(tag IN ('core', 'growth')) AS preferred
  FROM tags GROUP BY market, symbol
)
SELECT j.market, j.symbol, j.avg_turnover, j.avg_volume, j.close, coalesce(p.preferred, false) AS preferred
FROM judged j LEFT JOIN per p ON j.market = p.market AND j.symbol = p.symbol
WHERE j.avg_turnover >= 10000000 AND j.avg_volume >= 100000 AND j.close BETWEEN 1 AND 1000 AND NOT coalesce(p.excluded, false)"""

ADJUST_PRICES_SQL = f"""WITH {DAILY_BARS_CTES},
factors AS (SELECT DISTINCT market, symbol, ex_date, factor, kind FROM corp_actions WHERE {nan_null_sql('factor')} IS NOT NULL),
scale AS (
  SELECT b.market, b.symbol, b.ts_utc, b.open, b.high, b.low, b.close,
         coalesce((SELECT product(f.factor) FROM factors f WHERE f.market = b.market AND f.symbol = b.symbol AND f.ex_date > b.day), 1.0) AS s
  FROM bars b
)
SELECT market, symbol, ts_utc, 'forward' AS adjustment, open * s AS open, high * s AS high, low * s AS low, close * s AS close
FROM scale"""

ADJUST_PRICES_BACKWARD_SQL = f"""WITH {DAILY_BARS_CTES},
factors AS (SELECT DISTINCT market, symbol, ex_date, factor, kind FROM corp_actions WHERE {nan_null_sql('factor')} IS NOT NULL),
scale AS (
  SELECT b.*, nullif(coalesce((SELECT product(f.factor) FROM factors f WHERE f.market = b.market AND f.symbol = b.symbol AND f.ex_date <= b.day), 1.0), 0) AS s
  FROM bars b
)
SELECT market, symbol, ts_utc, 'backward' AS adjustment, open / s AS open, high / s AS high, low / s AS low, close / s AS close
FROM scale"""

RESAMPLE_BARS_MONTHLY_SQL = f"""WITH {DAILY_BARS_CTES}
SELECT market, symbol, '1M' AS timeframe, CAST(date_trunc('month', day) AS TIMESTAMP) AS ts_utc,
       arg_min_null(open, day) AS open, max(high) AS high, min(low) AS low, arg_max_null(close, day) AS close,
       sum(volume) AS volume, sum(turnover) AS turnover, count(*) AS bars
FROM bars GROUP BY market, symbol, date_trunc('month', day)"""

RESAMPLE_BARS_SQL = f"""WITH {DAILY_BARS_CTES}
SELECT market, symbol, '1W' AS timeframe, CAST(date_trunc('week', day) AS TIMESTAMP) AS ts_utc,
       arg_min_null(open, day) AS open, max(high) AS high, min(low) AS low, arg_max_null(close, day) AS close,
       sum(volume) AS volume, sum(turnover) AS turnover, count(*) AS bars
FROM bars GROUP BY market, symbol, date_trunc('week', day)"""
