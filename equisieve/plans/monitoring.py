"""Monitoring jobs: unusual quotes, the broker's quota day by day, and trading days that data lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisieve.functions.symbols import ticker_of_broker_code
from equisieve.operators import attempts, moves, trading_days
from equisieve.operators.quotes import priced_quotes
from equisieve.plans.common import DAILY_BARS_CTES, FEATURES_CTES, daily_bars, load, nan_null_sql
from equisieve.plans.operations import INGEST_QUOTE_SNAPSHOTS_SQL, QUOTE_TIME_SQL
from equisieve.session import stage


def quote_move_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quote's move since the last close, ranked among all earlier daily returns of its market."""
    quotes = priced_quotes(load(spark, data_dir, "quote_snaps")).withColumn("symbol", ticker_of_broker_code(F.col("code")))
    bars = daily_bars(spark, data_dir)
    return moves.move_ranks(quotes, bars, moves.return_sketches(bars))


def quota_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The broker's history quota on every day of the fetch log, with its warnings."""
    return attempts.quota_history(load(spark, data_dir, "fetch_attempts"), load(spark, data_dir, "watchlist"))


def _calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(trading_days.trading_calendar(daily_bars(spark, data_dir)), "trading-calendar")


def closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekdays on which each market seems to have been closed."""
    return _calendar(spark, data_dir).where("closed").select("market", "day")


def trading_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the runs of trading days without a bar; the inferred calendar is left as a table."""
    return trading_days.trading_day_gaps(daily_bars(spark, data_dir), _calendar(spark, data_dir))


# DuckDB statements of what the jobs return, used by the tests.

# The exact shares; those of the job may differ from them by up to 0.01.
QUOTE_MOVE_RANKS_SQL = f"""WITH {FEATURES_CTES},
returns AS (SELECT market, day, round(ret_1d, 10) AS ret FROM with_ret WHERE ret_1d IS NOT NULL),
quotes AS (
  SELECT q.snap_id, q.ts_utc, q.last,
    CASE WHEN regexp_matches(q.code, '^HK\\.\\d{{5}}$') THEN regexp_replace(substr(q.code, 4), '^0', '') || '.HK'
         WHEN q.code LIKE 'US.%' THEN substr(q.code, 4)
         WHEN q.code LIKE 'SH.%' THEN substr(q.code, 4) || '.SS'
         WHEN regexp_matches(q.code, '^(SZ|DE|PA|AS|MI)\\.') THEN substr(q.code, 4) || '.' || left(q.code, 2)
         ELSE q.code END AS symbol
  FROM ({INGEST_QUOTE_SNAPSHOTS_SQL}) q JOIN quote_snaps s USING (snap_id)
  WHERE {QUOTE_TIME_SQL.replace('update_time', 's.update_time')} IS NOT NULL AND q.last IS NOT NULL
),
moves AS (
  SELECT q.snap_id, q.ts_utc, b.market, q.symbol, round(q.last / b.close - 1, 10) AS move
  FROM quotes q JOIN bars b ON b.symbol = q.symbol AND b.day < CAST(q.ts_utc AS DATE)
  QUALIFY row_number() OVER (PARTITION BY q.snap_id ORDER BY b.day DESC) = 1 AND b.close <> 0
)
SELECT m.snap_id, m.ts_utc, m.market, m.symbol, m.move, count(r.ret) AS n,
       count(r.ret) FILTER (WHERE r.ret <= m.move) / nullif(count(r.ret), 0) AS p
FROM moves m LEFT JOIN returns r ON r.market = m.market AND r.day < CAST(m.ts_utc AS DATE) GROUP BY ALL"""

QUOTA_HISTORY_SQL = """WITH days AS (
  SELECT CAST(unnest(generate_series(CAST(min(window_end) AS TIMESTAMP), CAST(max(window_end) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM fetch_attempts
),
used AS (
  SELECT DISTINCT d.day, f.market, f.symbol FROM days d
  JOIN fetch_attempts f ON f.window_end > d.day - INTERVAL 30 DAY AND f.window_end <= d.day
  WHERE f.provider = 'brokergw' AND f.rows_fetched > 0
),
requested AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol FROM watchlist
  WHERE upper(regexp_replace(market, '^\\s+|\\s+$', '', 'g')) = 'HK' AND symbol IS NOT NULL
    AND regexp_replace(symbol, '^\\s+|\\s+$', '', 'g') <> ''
),
totals AS (
  SELECT day, (SELECT count(*) FROM used u WHERE u.day = d.day) AS used_quota,
         (SELECT count(*) FROM requested) - (SELECT count(DISTINCT u.symbol) FROM used u JOIN requested r ON r.symbol = u.symbol WHERE u.day = d.day) AS new_codes
  FROM days d
),
left_over AS (SELECT *, greatest(1000 - used_quota, 0) AS remain_quota FROM totals)
SELECT day, used_quota, remain_quota, used_quota / (used_quota + remain_quota) AS used_ratio, new_codes,
       remain_quota <= 100 AS warn_low, used_quota >= 1000 AS warn_budget, new_codes > remain_quota AS warn_insufficient
FROM left_over"""

_CALENDAR_CTES = f"""{DAILY_BARS_CTES},
spans AS (SELECT market, symbol, min(day) AS lo, max(day) AS hi FROM bars GROUP BY market, symbol),
weekdays AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series((SELECT CAST(min(day) AS TIMESTAMP) FROM bars), (SELECT CAST(max(day) AS TIMESTAMP) FROM bars), INTERVAL 1 DAY) g(d) WHERE isodow(d) <= 5
),
judged AS (
  SELECT s.market, w.day, count(*) >= 10 AND 10 * count(b.symbol) <= count(*) AS closed
  FROM spans s JOIN weekdays w ON w.day BETWEEN s.lo AND s.hi
  LEFT JOIN bars b ON b.market = s.market AND b.symbol = s.symbol AND b.day = w.day GROUP BY s.market, w.day
)"""

CLOSED_DAYS_SQL = f"WITH {_CALENDAR_CTES} SELECT market, day FROM judged WHERE closed"

TRADING_DAY_GAPS_SQL = f"""WITH {_CALENDAR_CTES},
expected AS (
  SELECT s.market, s.symbol, j.day, b.day IS NULL AS missed, row_number() OVER (PARTITION BY s.market, s.symbol ORDER BY j.day) AS place
  FROM spans s JOIN judged j ON j.market = s.market AND j.day BETWEEN s.lo AND s.hi AND NOT j.closed
  LEFT JOIN bars b ON b.market = s.market AND b.symbol = s.symbol AND b.day = j.day
),
runs AS (
  SELECT market, symbol, min(day) AS start_date, max(day) AS end_date, count(*) AS missing_days FROM (
    SELECT *, place - row_number() OVER (PARTITION BY market, symbol ORDER BY day) AS run FROM expected WHERE missed
  ) GROUP BY market, symbol, run
)
SELECT *, (SELECT count(*) FROM judged j WHERE j.market = r.market AND j.closed AND j.day BETWEEN r.start_date AND r.end_date) AS closed_days
FROM runs r"""
