"""History jobs: landed vendor bars into the partitioned store, scans, dedupe, coverage, gaps."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisieve.functions.markets import market_from_ticker
from equisieve.functions.symbols import to_suffix_ticker
from equisieve.functions.text import upper_strip
from equisieve.operators import bars as B
from equisieve.operators import coverage as C
from equisieve.operators import versions as V
from equisieve.operators.universe import instruments
from equisieve.plans.common import DAILY_BARS_CTES, MARKET_OF_SYMBOL_SQL, daily_bars, load, nan_null_sql
from equisieve.plans.universe import UNIVERSE_SQL_CTE, ticker_sql
from equisieve.session import ensure_utc, new_run_dir
from equisieve.sources import store as S
from equisieve.sources.coverage import upsert_with_coverage

# Defaults of the daily history: the range reports look at and the sync's "today".
GAP_START, GAP_END = "2025-01-01", "2026-02-27"
REPAIR_WINDOW_DAYS = 30
TODAY = "2026-02-27"


@dataclass
class SyncReport:
    store: str
    touched_partitions: list
    quarantined_rows: int
    sync_id: str


def sync_landed_bars(spark: SparkSession, vendor_bars: DataFrame, store: str) -> SyncReport:
    """Merge landed vendor replies into the history store and refresh coverage.

    Unusable rows are appended to ``<store>/quarantine`` with their reason,
    in a partition of their own sync, so the count reported for this sync
    reads only that partition however long the log grows. The bar upsert
    rewrites only touched (market, year, month) partitions, and coverage reads
    only those again.
    """
    ensure_utc(spark)
    sync_id = uuid.uuid4().hex[:16]
    quarantine = B.quarantined_rows(vendor_bars).withColumn("sync_id", F.lit(sync_id))
    S.append_log(quarantine, f"{store}/quarantine", partition_by=["sync_id"])
    quarantined = 0
    if S.path_exists(spark, f"{store}/quarantine"):
        log = spark.read.schema(quarantine.schema).parquet(f"{store}/quarantine")
        quarantined = log.where(F.col("sync_id") == sync_id).count()
    touched = upsert_with_coverage(B.landed_daily_bars(vendor_bars), store)
    return SyncReport(store, touched, quarantined, sync_id)


def stored_daily_bars(spark: SparkSession, store: str) -> DataFrame:
    """Stored bars with their ``day``, in the shape the research jobs use."""
    return S.read_bars(spark, store).withColumn("day", F.to_date("ts_utc"))


def sync_history_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the landed vendor bars into a fresh history store and return the stored history."""
    store = new_run_dir(spark, "history")
    sync_landed_bars(spark, load(spark, data_dir, "vendor_bars"), store)
    return S.read_bars(spark, store).select(*B.HISTORY_COLUMNS)


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed vendor rows the history job cannot use, with the first failing reason."""
    return B.quarantined_rows(load(spark, data_dir, "vendor_bars"))


def dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per key across the live history and the legacy processed table."""
    live = daily_bars(spark, data_dir).select(
        "market", "symbol", "ts_utc", "open", "high", "low", "close", "volume", "source", F.col("landed_at").alias("arrival")
    )
    legacy = B.conform_legacy_processed(load(spark, data_dir, "legacy_processed")).drop("day")
    return B.dedupe_bars(live.unionByName(legacy)).select(
        "market", "symbol", "ts_utc", "open", "high", "low", "close", "volume", "source"
    )


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored series: first and last day, bar count, latest provider, gap flag."""
    return C.coverage(daily_bars(spark, data_dir))


def has_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of the legacy processed table whose days skip weekdays."""
    legacy = load(spark, data_dir, "legacy_processed")
    days = legacy.select(upper_strip("market").alias("market"), "symbol", F.to_date("ts_utc").alias("day"))
    return C.has_gaps(days)


def missing_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays from 2025-01-01 to 2026-02-27 with no stored bar, per series."""
    return C.missing_business_days(daily_bars(spark, data_dir), GAP_START, GAP_END)


def gap_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing weekdays from 2025-01-01 to 2026-02-27, per series."""
    return C.gap_windows(daily_bars(spark, data_dir), GAP_START, GAP_END)


def repair_and_gap_windows(bars: DataFrame, gap_start: str, gap_end: str, today: str, repair_days: int) -> DataFrame:
    """Gap windows (gap_fill) plus one repair window from each series' last day (repair_only)."""
    gaps = C.gap_windows(bars, gap_start, gap_end).select(
        "market", "symbol", "start_date", "end_date", F.lit("gap_fill").alias("reason")
    )
    last = bars.groupBy("market", "symbol").agg(F.max("day").alias("_m"))
    repair = last.select(
        "market", "symbol", F.date_sub("_m", repair_days).alias("start_date"),
        F.lit(today).cast("date").alias("end_date"), F.lit("repair_only").alias("reason"),
    )
    return gaps.unionByName(repair)


def merge_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' gap and repair windows merged, with their reasons joined."""
    windows = repair_and_gap_windows(daily_bars(spark, data_dir), GAP_START, GAP_END, TODAY, REPAIR_WINDOW_DAYS)
    return C.merge_windows(windows)


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the stored bars lag behind 2026-03-01, in weekdays."""
    return C.freshness(daily_bars(spark, data_dir), "2026-03-01")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor: parsable rows, rows landed more than a week late, and the worst delay."""
    from equisieve.operators.analytics import late_arrivals as late

    return late(B.parsed_vendor_rows(load(spark, data_dir, "vendor_bars")))


def vendor_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument-days where the broker's and the web vendor's latest closes differ by more than 0.5%."""
    from equisieve.operators.analytics import vendor_disagreement as disagree

    rows = B.usable_daily_rows(load(spark, data_dir, "vendor_bars"))
    out = disagree(rows).withColumn("market", market_from_ticker(F.col("symbol")))
    return out.select("market", "symbol", F.to_timestamp("day").alias("ts_utc"), "broker_close", "web_close", "rel_diff")


def refresh_coverage_after_batch(spark: SparkSession, data_dir: str, cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """Coverage as of a cutoff, refreshed for the series a later batch touched, via a staged rewrite."""
    ensure_utc(spark)
    vendor = load(spark, data_dir, "vendor_bars")
    cut = F.lit(cutoff).cast("timestamp")
    store = new_run_dir(spark, "coverage")
    early = B.landed_daily_bars(vendor.where(F.col("landed_at") < cut))
    S.write_coverage(C.coverage(early, extra=(F.max("landed_at").alias("last_synced_at"),)), store)
    touched = B.usable_daily_rows(vendor.where(F.col("landed_at") >= cut)).select(market_from_ticker(F.col("symbol")).alias("market"), "symbol")
    S.write_coverage(C.refreshed_coverage(S.read_coverage(spark, store), B.landed_daily_bars(vendor), touched), store)
    return S.read_coverage(spark, store).select(
        "market", "symbol", "min_date", "max_date", "row_count", "has_gaps", "last_synced_at"
    )


def bars_snapshot(spark: SparkSession, data_dir: str, run_id: str = "run-00-00001", start: str = "2025-06-01", end: str = "2026-02-27") -> DataFrame:
    """The bars a sync run hands to research: its instruments' bars in [start, end]."""
    attempts = load(spark, data_dir, "fetch_attempts").where(F.col("run_id") == run_id).select("market", "symbol").distinct()
    bars = daily_bars(spark, data_dir).where(
        (F.col("day") >= F.lit(start).cast("date")) & (F.col("day") <= F.lit(end).cast("date"))
    )
    return bars.join(attempts, ["market", "symbol"], "left_semi").select(
        "market", "symbol", "ts_utc", "open", "high", "low", "close", "volume", "source"
    )


def universe_bars(spark: SparkSession, data_dir: str, start: str = GAP_START, end: str = GAP_END) -> DataFrame:
    """Stored bars of every watchlist instrument over [start, end].

    Each instrument is looked up by its web ticker; a semi join never repeats
    a bar when several watchlist lines name the same instrument.
    """
    universe = instruments(load(spark, data_dir, "watchlist"))
    keys = universe.select("market", to_suffix_ticker(F.col("symbol"), F.col("market")).alias("symbol")).distinct()
    bars = daily_bars(spark, data_dir).where(
        (F.col("day") >= F.lit(start).cast("date")) & (F.col("day") <= F.lit(end).cast("date"))
    )
    return bars.join(keys, ["market", "symbol"], "left_semi").select("market", "symbol", "ts_utc", "close", "volume", "source")



def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every landed daily bar, with the time during which the history showed it."""
    return V.bar_versions(load(spark, data_dir, "vendor_bars"))


# DuckDB statements of what the history queries return, used by the tests.
# Weekday counts here enumerate the calendar, independently of the closed
# form the Spark plans use.


def _weekdays_sql(start: str, end: str) -> str:
    return (
        f"(SELECT count(*) FROM generate_series(CAST({start} AS TIMESTAMP), CAST({end} AS TIMESTAMP), INTERVAL 1 DAY) g(d) "
        f"WHERE isodow(d) <= 5)"
    )


SYNC_HISTORY_FROM_LANDING_SQL = f"""WITH {DAILY_BARS_CTES}
SELECT market, symbol, ts_utc, timeframe, adjustment, currency, open, high, low, close, volume, turnover, source FROM bars"""

QUARANTINE_BAD_BARS_SQL = f"""WITH {DAILY_BARS_CTES}
SELECT batch_id, source, code, time_key, landed_utc AS landed_at, reason FROM (
  SELECT *, CASE WHEN timeframe IS NULL OR upper(timeframe) <> '1D' THEN 'bad_timeframe'
                 WHEN ts IS NULL THEN 'bad_time' WHEN isodow(day) > 5 THEN 'weekend' END AS reason
  FROM landed_rows
) WHERE reason IS NOT NULL"""

_COVERAGE_COLUMNS = f"""min(day) AS min_date, max(day) AS max_date, count(*) AS row_count,
    arg_max_null(source, day) AS provider"""

COVERAGE_SQL = f"""WITH {DAILY_BARS_CTES},
agg AS (SELECT market, symbol, {_COVERAGE_COLUMNS} FROM bars GROUP BY market, symbol)
SELECT 'history_bars' AS dataset, '1D' AS timeframe, 'forward' AS adjustment, market, symbol, provider, min_date, max_date,
       row_count, row_count <> {_weekdays_sql('min_date', 'max_date')} AS has_gaps, CAST(1 AS INTEGER) AS schema_version
FROM agg"""

HAS_GAPS_SQL = f"""WITH days AS (
  SELECT DISTINCT upper(regexp_replace(market, '^\\s+|\\s+$', '', 'g')) AS market, symbol,
         CAST(timezone('UTC', ts_utc) AS DATE) AS day
  FROM legacy_processed WHERE ts_utc IS NOT NULL
),
per AS (
  SELECT market, symbol, min(day) AS lo, max(day) AS hi, count(*) AS n, count(*) FILTER (WHERE isodow(day) > 5) AS weekend
  FROM days GROUP BY market, symbol
)
SELECT market, symbol, n > 1 AND (weekend > 0 OR n <> {_weekdays_sql('lo', 'hi')}) AS has_gaps FROM per"""

_MISSING_DAYS_CTES = f"""{DAILY_BARS_CTES},
series AS (SELECT DISTINCT market, symbol FROM bars),
calendar AS (
  SELECT CAST(d AS DATE) AS day, row_number() OVER (ORDER BY d) AS ordinal
  FROM generate_series(TIMESTAMP '{GAP_START}', TIMESTAMP '{GAP_END}', INTERVAL 1 DAY) g(d) WHERE isodow(d) <= 5
),
missing AS (
  SELECT s.market, s.symbol, c.day, c.ordinal FROM series s CROSS JOIN calendar c
  WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.market = s.market AND b.symbol = s.symbol AND b.day = c.day)
),
gaps AS (
  SELECT market, symbol, min(day) AS start_date, max(day) AS end_date, count(*) AS missing_days FROM (
    SELECT *, ordinal - row_number() OVER (PARTITION BY market, symbol ORDER BY day) AS island FROM missing
  ) GROUP BY market, symbol, island
)"""

MISSING_BUSINESS_DAYS_SQL = f"WITH {_MISSING_DAYS_CTES} SELECT market, symbol, day FROM missing"
GAP_WINDOWS_SQL = f"WITH {_MISSING_DAYS_CTES} SELECT market, symbol, start_date, end_date, missing_days FROM gaps"

# From ``windows`` (market, symbol, start_date, end_date, reason) to ``merged`` ones.
MERGED_WINDOWS_CTES = """ordered AS (
  SELECT *, row_number() OVER w AS pos, max(end_date) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run_end
  FROM windows WINDOW w AS (PARTITION BY market, symbol ORDER BY start_date, end_date, reason)
),
grouped AS (
  SELECT *, sum(CASE WHEN run_end IS NULL OR start_date > run_end + INTERVAL 1 DAY THEN 1 ELSE 0 END)
              OVER (PARTITION BY market, symbol ORDER BY pos) AS grp
  FROM ordered
),
reasons AS (SELECT market, symbol, grp, reason, min(pos) AS first_pos FROM grouped GROUP BY ALL),
merged AS (
  SELECT g.market, g.symbol, g.grp, min(start_date) AS start_date, max(end_date) AS end_date,
         (SELECT string_agg(r.reason, '+' ORDER BY r.first_pos) FROM reasons r
          WHERE r.market = g.market AND r.symbol = g.symbol AND r.grp = g.grp) AS reasons
  FROM grouped g GROUP BY g.market, g.symbol, g.grp
)"""

MERGE_WINDOWS_SQL = f"""WITH {_MISSING_DAYS_CTES},
windows AS (
  SELECT market, symbol, start_date, end_date, 'gap_fill' AS reason FROM gaps
  UNION ALL
  SELECT market, symbol, CAST(max(day) - INTERVAL 30 DAY AS DATE), DATE '{TODAY}', 'repair_only' FROM bars GROUP BY market, symbol
),
{MERGED_WINDOWS_CTES}
SELECT market, symbol, start_date, end_date, reasons FROM merged WHERE start_date <= end_date"""

FRESHNESS_SQL = f"""WITH {DAILY_BARS_CTES},
agg AS (SELECT min(day) AS min_date, max(day) AS max_date FROM bars)
SELECT min_date, max_date,
  CAST(CASE WHEN max_date IS NULL THEN NULL WHEN max_date >= DATE '2026-03-01' THEN 0
       ELSE {_weekdays_sql("max_date + INTERVAL 1 DAY", "DATE '2026-03-01'")} END AS BIGINT) AS lag_trading_days
FROM agg"""

LATE_ARRIVALS_SQL = f"""WITH {DAILY_BARS_CTES},
delays AS (SELECT source, datediff('day', day, CAST(landed_utc AS DATE)) AS delay FROM landed_rows WHERE ts IS NOT NULL)
SELECT source, count(*) AS rows, count(*) FILTER (WHERE delay > 7) AS late_rows, CAST(max(delay) AS BIGINT) AS max_delay_days
FROM delays GROUP BY source"""

VENDOR_DISAGREEMENT_SQL = f"""WITH {DAILY_BARS_CTES},
per_source AS (
  SELECT * FROM (
    SELECT symbol, day, source, {nan_null_sql('close')} AS close,
           row_number() OVER (PARTITION BY source, symbol, day ORDER BY landed_utc DESC, batch_id DESC) AS rn
    FROM usable
  ) WHERE rn = 1
),
pairs AS (
  SELECT b.symbol, b.day, b.close AS broker_close, w.close AS web_close
  FROM per_source b JOIN per_source w ON b.symbol = w.symbol AND b.day = w.day
  WHERE b.source = 'brokergw' AND w.source = 'webquotes' AND b.close IS NOT NULL AND w.close IS NOT NULL
)
SELECT {MARKET_OF_SYMBOL_SQL} AS market, symbol, CAST(day AS TIMESTAMP) AS ts_utc, broker_close, web_close,
       abs(broker_close - web_close) / greatest(abs(broker_close), abs(web_close)) AS rel_diff
FROM pairs
WHERE greatest(abs(broker_close), abs(web_close)) > 0
  AND abs(broker_close - web_close) / greatest(abs(broker_close), abs(web_close)) > 0.005"""

DEDUPE_BARS_SQL = f"""WITH {DAILY_BARS_CTES},
candidates AS (
  SELECT market, symbol, ts_utc, open, high, low, close, volume, source, landed_at AS arrival FROM bars
  UNION ALL
  SELECT upper(regexp_replace(market, '^\\s+|\\s+$', '', 'g')), symbol, date_trunc('day', timezone('UTC', ts_utc)),
         {nan_null_sql('open')}, {nan_null_sql('high')}, {nan_null_sql('low')}, {nan_null_sql('close')},
         {nan_null_sql('volume')}, 'legacy_processed', TIMESTAMP '1970-01-01 00:00:00'
  FROM legacy_processed WHERE ts_utc IS NOT NULL AND isodow(timezone('UTC', ts_utc)) <= 5
)
SELECT market, symbol, ts_utc, open, high, low, close, volume, source FROM (
  SELECT *, row_number() OVER (PARTITION BY market, symbol, ts_utc
    ORDER BY CASE WHEN starts_with(coalesce(source, ''), 'legacy_') THEN 0 ELSE 1 END DESC, arrival DESC, close DESC NULLS LAST) AS rn
  FROM candidates
) WHERE rn = 1"""

REFRESH_COVERAGE_SQL = f"""WITH {DAILY_BARS_CTES},
early_winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY landed_utc DESC, batch_id DESC) AS rn
    FROM usable WHERE landed_utc < TIMESTAMP '2026-01-01 00:00:00'
  ) WHERE rn = 1
),
early AS (
  SELECT {MARKET_OF_SYMBOL_SQL} AS market, symbol, day, source, landed_utc FROM early_winners
),
old AS (
  SELECT market, symbol, {_COVERAGE_COLUMNS}, max(landed_utc) AS last_synced_at FROM early GROUP BY market, symbol
),
fresh AS (
  SELECT market, symbol, {_COVERAGE_COLUMNS}, max(landed_at) AS last_synced_at FROM bars GROUP BY market, symbol
),
touched AS (
  SELECT DISTINCT symbol FROM usable WHERE landed_utc >= TIMESTAMP '2026-01-01 00:00:00'
),
result AS (
  SELECT * FROM old WHERE symbol NOT IN (SELECT symbol FROM touched)
  UNION ALL
  SELECT * FROM fresh WHERE symbol IN (SELECT symbol FROM touched)
)
SELECT market, symbol, min_date, max_date, row_count, row_count <> {_weekdays_sql('min_date', 'max_date')} AS has_gaps,
       last_synced_at
FROM result"""

BARS_SNAPSHOT_SQL = f"""WITH {DAILY_BARS_CTES}
SELECT market, symbol, ts_utc, open, high, low, close, volume, source FROM bars
WHERE day BETWEEN DATE '2025-06-01' AND DATE '2026-02-27'
  AND (market, symbol) IN (SELECT DISTINCT market, symbol FROM fetch_attempts WHERE run_id = 'run-00-00001')"""

UNIVERSE_BARS_SQL = f"""WITH {DAILY_BARS_CTES}, {UNIVERSE_SQL_CTE},
tickers AS (SELECT DISTINCT market, {ticker_sql('symbol', 'market')} AS ticker FROM universe)
SELECT market, symbol, ts_utc, close, volume, source FROM bars
WHERE day BETWEEN DATE '{GAP_START}' AND DATE '{GAP_END}' AND (market, symbol) IN (SELECT market, ticker FROM tickers)"""

BAR_VERSIONS_SQL = f"""WITH {DAILY_BARS_CTES},
landings AS (
  SELECT {MARKET_OF_SYMBOL_SQL} AS market, symbol, CAST(day AS TIMESTAMP) AS ts_utc, landed_utc,
         {nan_null_sql('open')} AS open, {nan_null_sql('high')} AS high, {nan_null_sql('low')} AS low,
         {nan_null_sql('close')} AS close, CAST(volume AS DOUBLE) AS volume, {nan_null_sql('turnover')} AS turnover, source
  FROM usable QUALIFY row_number() OVER (PARTITION BY symbol, day, landed_utc ORDER BY batch_id DESC) = 1
),
shown AS (SELECT *, {{'o': open, 'h': high, 'l': low, 'c': close, 'v': volume, 't': turnover, 's': source}} AS shows FROM landings),
changes AS (
  SELECT * FROM shown
  QUALIFY shows IS DISTINCT FROM lag(shows) OVER (PARTITION BY symbol, ts_utc ORDER BY landed_utc)
)
SELECT market, symbol, ts_utc, CAST(row_number() OVER bar AS INTEGER) AS version, landed_utc AS valid_from,
       lead(landed_utc) OVER bar AS valid_to, open, high, low, close, volume, turnover, source
FROM changes WINDOW bar AS (PARTITION BY symbol, ts_utc ORDER BY landed_utc)"""
