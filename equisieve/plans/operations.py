"""Operational jobs: fetch attempts, failover, provider health, quotes, backfill planning,
fetch results and the legacy cache migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equisieve.functions.markets import default_currency
from equisieve.functions.symbols import to_suffix_ticker
from equisieve.functions.text import nan_to_null, upper_strip
from equisieve.operators import attempts as AT
from equisieve.operators import coverage as C
from equisieve.operators import quotes as QT
from equisieve.operators import routing as RT
from equisieve.operators.bars import landed_daily_bars, latest_landed
from equisieve.operators.universe import instruments, with_store_symbol
from equisieve.plans.common import DAILY_BARS_CTES, MARKET_OF_SYMBOL_SQL, daily_bars, iso_utc_sql, load, nan_null_sql
from equisieve.plans.history import MERGED_WINDOWS_CTES
from equisieve.plans.universe import ROUTE_PROVIDERS_SQL, ticker_sql
from equisieve.session import ensure_utc, new_run_dir, stage
from equisieve.sources import store as S

BOOTSTRAP_START = "2018-01-01"
TODAY = "2026-02-27"
REPAIR_WINDOW_DAYS = 30
MAX_GAP_DAYS_BEFORE_FULL_RESYNC = 365
QUOTE_NOW = "2026-03-01 00:00:00"
RUN_ID = "run-00-00001"


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fetch attempt's error class and retryable flag."""
    return AT.classify_errors(load(spark, data_dir, "fetch_attempts"))


def failover_decisions(attempts: DataFrame, log_path: str) -> DataFrame:
    """Keep each instrument's attempts up to the failover decision and append them to the sync-run log."""
    kept = AT.failover_log(attempts)
    S.append_log(kept, log_path, partition_by=["run_id"])
    return kept


def failover_attempt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit trail of attempts up to each failover decision, appended to a fresh sync-run log."""
    log_path = new_run_dir(spark, "sync_runs")
    failover_decisions(load(spark, data_dir, "fetch_attempts"), log_path)
    logged = spark.read.parquet(log_path)
    return logged.select(
        "attempt_id", "run_id", "market", "symbol", "provider", "position", "status", "error_class", "retryable", "terminal"
    )


def source_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars every sync run delivers: the successful provider's, filled up from the stored history."""
    vendor_bars = load(spark, data_dir, "vendor_bars")
    log = AT.failover_log(load(spark, data_dir, "fetch_attempts"))
    fetched = landed_daily_bars(vendor_bars, per_source=True)
    bars = AT.delivered_bars(log, fetched, latest_landed(fetched, ["symbol", "day"]))
    return bars.select("run_id", "market", "symbol", "ts_utc", "open", "high", "low", "close", "volume", "turnover", "source", "origin")


def provider_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and provider: instruments, rows served, errors by class and a status."""
    return AT.provider_status(load(spark, data_dir, "fetch_attempts"))


def provider_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: how long fetches take (approximate median and 95th percentile), how many
    never finished and what share failed, from the fetch attempt log."""
    return AT.provider_latency(load(spark, data_dir, "fetch_attempts"))


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sync run, the minimum-success and empty-primary gates."""
    return AT.quality_gates(load(spark, data_dir, "fetch_attempts"), 1, False)


def quota_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The broker's history quota against the HK codes of the watchlist, with warnings."""
    return AT.quota_preflight(load(spark, data_dir, "fetch_attempts"), load(spark, data_dir, "watchlist"), TODAY, 1000, 100)


def merge_health(probes: DataFrame, table: str) -> None:
    """Merge new probes into the health table, keeping the latest per provider.

    The merged table is a new version beside the old one, so readers always see a whole table.
    """
    before = S.newest_version(probes.sparkSession, table)
    merged = probes if before is None else probes.sparkSession.read.schema(probes.schema).parquet(before).unionByName(probes)
    S.publish_version(AT.latest_health(merged), table)


def provider_health_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest health probe per provider, merged into a fresh health table."""
    table = new_run_dir(spark, "provider_health")
    merge_health(load(spark, data_dir, "health_probes"), table)
    return spark.read.parquet(S.newest_version(spark, table)).select(
        "provider", "probe_id", "supports_history_bars", "available", "requires_network", "notes", "checked_at"
    )


def ingest_quote_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote snapshots in the quote schema, market and currency resolved from the code."""
    return QT.normalize_quotes(load(spark, data_dir, "quote_snaps"), QUOTE_NOW)


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest whole bar per instrument of the legacy processed table, nulls kept."""
    legacy = load(spark, data_dir, "legacy_processed").where(F.col("ts_utc").isNotNull())
    rows = legacy.select(
        upper_strip("market").alias("market"), "symbol", "ts_utc", "currency",
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close", "volume", "turnover"]],
    )
    w = Window.partitionBy("market", "symbol").orderBy(
        F.col("ts_utc").desc(), F.col("close").desc_nulls_last(), F.col("volume").desc_nulls_last()
    )
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _routed_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    universe = instruments(load(spark, data_dir, "watchlist"))
    routed = RT.route_providers(universe, load(spark, data_dir, "provider_routes"))
    return with_store_symbol(routed)


def plan_backfill(
    assignments: DataFrame,
    bars: DataFrame,
    start: str | None = None,
    end: str = TODAY,
    bootstrap: str = BOOTSTRAP_START,
    repair_days: int = REPAIR_WINDOW_DAYS,
    max_gap_days: int = MAX_GAP_DAYS_BEFORE_FULL_RESYNC,
    force_refresh: bool = False,
    append_from_start: bool = True,
) -> DataFrame:
    """The windows each routed instrument's next sync must fetch, with reasons.

    ``assignments`` has (symbol, market, store_symbol, provider, fallback_providers);
    ``bars`` the stored daily bars. Gaps are runs of missing weekdays between
    the requested start and the last stored day. Windows are merged when they
    overlap or touch (calendar days) and their reasons joined.
    ``append_from_start`` keeps the whole requested range on an append; off,
    the append starts inside the repair window.
    """
    rs = max(start or bootstrap, bootstrap)
    R = max(repair_days, 0)
    cov = bars.groupBy("market", "symbol").agg(F.max("day").alias("_m"))
    gaps = C.gap_windows(bars, rs, end).join(cov, ["market", "symbol"]).where(
        F.col("start_date") <= F.least(F.col("_m"), F.lit(end).cast("date"))
    ).withColumn("end_date", F.least("end_date", "_m", F.lit(end).cast("date")))
    gap_days = gaps.groupBy("market", "symbol").agg(F.sum("missing_days").alias("_missing"))
    a = assignments.select(
        "symbol", "market", F.col("store_symbol"),
        F.concat(F.array("provider"), F.col("fallback_providers")).alias("providers"),
    )
    keyed = a.join(cov.withColumnRenamed("symbol", "store_symbol"), ["market", "store_symbol"], "left").join(
        gap_days.withColumnRenamed("symbol", "store_symbol"), ["market", "store_symbol"], "left"
    )
    lo, hi = F.lit(rs).cast("date"), F.lit(end).cast("date")
    m = F.col("_m")
    case = (
        F.when(F.lit(force_refresh), "force_refresh")
        .when(m.isNull(), "bootstrap")
        .when(F.coalesce(F.col("_missing"), F.lit(0)) > max_gap_days, "full_resync_due_to_gaps")
        .when(m >= hi, "repair_only")
        .otherwise("repair_and_append")
    )
    keyed = keyed.withColumn("_case", case)
    tail_start = (
        F.when(F.col("_case") == "repair_only", F.greatest(F.date_sub(m, R), lo))
        .when(F.col("_case") == "repair_and_append", F.least(F.date_add(m, 1 - R), lo) if append_from_start else F.greatest(F.date_add(m, 1 - R), lo))
        .otherwise(lo)
    )
    main = keyed.select("symbol", "market", "store_symbol", "providers", tail_start.alias("start_date"), hi.alias("end_date"), F.col("_case").alias("reason"))
    incremental = keyed.where(F.col("_case").isin("repair_only", "repair_and_append")).select("symbol", "market", "store_symbol", "providers")
    gap_rows = incremental.join(gaps.withColumnRenamed("symbol", "store_symbol"), ["market", "store_symbol"]).select(
        "symbol", "market", "store_symbol", "providers", "start_date", "end_date", F.lit("gap_fill").alias("reason")
    )
    windows = main.unionByName(gap_rows)
    merged = C.merge_windows(windows, keys=["market", "symbol"])
    meta = a.select("symbol", "market", "providers")
    return merged.join(meta, ["market", "symbol"]).select(
        "symbol", "market", default_currency(F.col("market")).alias("currency"),
        F.lit("1D").alias("timeframe"), F.lit("forward").alias("adjustment"),
        lo.alias("requested_start"), hi.alias("requested_end"), "providers",
        "start_date", "end_date", F.col("reasons").alias("reason"),
    )


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows the next sync must fetch for each routed watchlist instrument, with reasons."""
    return plan_backfill(_routed_universe(spark, data_dir), daily_bars(spark, data_dir))


def backfill_plan_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged windows of each routed instrument's next sync, with bars found by its web ticker."""
    routed = RT.route_providers(instruments(load(spark, data_dir, "watchlist")), load(spark, data_dir, "provider_routes"))
    routed = routed.withColumn("store_symbol", to_suffix_ticker(F.col("symbol"), F.col("market")))
    plan = plan_backfill(routed, daily_bars(spark, data_dir))
    return plan.select("market", "symbol", "requested_start", "requested_end", "start_date", "end_date", F.col("reason").alias("reasons"))


def fetch_results(
    spark: SparkSession, data_dir: str, run_id: str = RUN_ID, bars: DataFrame | None = None, universe: DataFrame | None = None,
) -> DataFrame:
    """One status row per instrument of ``universe`` (the watchlist when None) for a run: served provider, outcome, error, latest bar.

    Status precedence: success, failed, skipped (unroutable), assigned (routed,
    not attempted), pending. The error is the last one logged, even when a
    fallback later succeeded. ``bars`` are the stored daily bars to report
    from (derived from the landed rows when None).
    """
    universe = instruments(load(spark, data_dir, "watchlist")) if universe is None else universe
    routes = load(spark, data_dir, "provider_routes")
    resolved = with_store_symbol(RT.resolve_routes(universe, routes))
    log = AT.failover_log(load(spark, data_dir, "fetch_attempts").where(F.col("run_id") == run_id))
    outcome = log.groupBy("market", F.col("symbol").alias("store_symbol")).agg(
        F.count_if(F.col("status") == "success").alias("_ok"),
        F.count("*").alias("_tried"),
        F.max_by(F.when(F.col("status") == "success", F.col("provider")), F.when(F.col("status") == "success", F.col("position"))).alias("final_provider"),
        F.max_by(F.struct("error_type", "error_message"), F.when(F.col("error_type").isNotNull(), F.struct("position", "attempt_id"))).alias("_err"),
    )
    # Row count and latest bar per series in one aggregate, combined map-side.
    bars = daily_bars(spark, data_dir) if bars is None else bars
    latest = bars.groupBy("market", F.col("symbol").alias("store_symbol")).agg(
        F.count("*").alias("rows"),
        F.max_by(F.struct(F.col("ts_utc").alias("latest_bar_ts_utc"), "open", "close", "high", "low", "turnover"), "day").alias("_bar"),
    ).select("market", "store_symbol", "rows", "_bar.*")
    joined = resolved.join(outcome, ["market", "store_symbol"], "left").join(latest, ["market", "store_symbol"], "left")
    status = (
        F.when(F.col("_ok") > 0, "success")
        .when(F.col("_tried") > 0, "failed")
        .when(F.col("reason").isNotNull(), "skipped")
        .when(F.size("eligible") > 0, "assigned")
        .otherwise("pending")
    )
    return joined.select(
        "symbol", "market", default_currency(F.col("market")).alias("currency"),
        F.col("eligible")[0].alias("route_provider"), "final_provider", status.alias("status"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "latest_bar_ts_utc",
        "open", "close", "high", "low", "turnover",
        F.coalesce("_err.error_type", F.when(status == "skipped", "routing")).alias("error_type"),
        F.when(status == "skipped", F.col("reason")).otherwise(F.col("_err.error_message")).alias("error_message"),
    )


def instrument_outcomes(spark: SparkSession, data_dir: str, run_id: str = RUN_ID) -> DataFrame:
    """Per watchlist instrument, how one run ended: who served it, why it failed or was skipped, its latest bar.

    Instruments meet attempts and bars by market and web ticker. Only bars inside the window of
    the terminal attempt count as served; the error is that of the last failed attempt, even
    when a later one succeeded.
    """
    resolved = RT.resolve_routes(instruments(load(spark, data_dir, "watchlist")), load(spark, data_dir, "provider_routes"))
    resolved = resolved.withColumn("ticker", to_suffix_ticker(F.col("symbol"), F.col("market")))
    series = ["market", "ticker"]
    attempts = load(spark, data_dir, "fetch_attempts").where(F.col("run_id") == run_id)
    log = stage(AT.failover_log(attempts).withColumnRenamed("symbol", "ticker"), "run-attempts")
    terminal = log.where("terminal").select(*series, F.col("provider").alias("final_provider"), F.col("status").alias("ended"), "window_start", "window_end")
    errors = log.where("status = 'failed'").groupBy(*series).agg(
        F.max_by(F.struct("error_class", "error_message"), F.struct("position", "attempt_id")).alias("error")
    )
    bars = daily_bars(spark, data_dir).withColumnRenamed("symbol", "ticker").join(terminal, series)
    served = bars.where(F.col("day").between(F.col("window_start"), F.col("window_end"))).groupBy(*series).agg(
        F.count("*").alias("served"),
        F.max_by(F.struct(F.col("ts_utc").alias("latest_bar_ts_utc"), "open", "high", "low", "close", "turnover"), "day").alias("bar"),
    )
    joined = resolved.join(terminal, series, "left").join(errors, series, "left").join(served, series, "left")
    skipped = F.col("reason").isNotNull()
    status = F.coalesce("ended", F.when(skipped, "skipped").otherwise("assigned"))
    return joined.select(
        "symbol", "market", F.when(~skipped, F.col("eligible")[0]).alias("route_provider"), "final_provider", status.alias("status"),
        F.when(F.col("ended") == "success", F.coalesce("served", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows"),
        "bar.latest_bar_ts_utc", "bar.open", "bar.high", "bar.low", "bar.close", "bar.turnover",
        F.when(status == "skipped", "routing").otherwise(F.col("error.error_class")).alias("error_type"),
        F.when(status == "skipped", F.col("reason")).otherwise(F.col("error.error_message")).alias("error_message"),
    )


# DuckDB statements of what the operational queries return, used by the tests.

_MSG = "lower(coalesce(error_message, ''))"
_RETRY_BY_MESSAGE = " OR ".join(f"{_MSG} LIKE '%{m}%'" for m in ["empty_response", "timeout", "temporar", "rate"])


def _error_class_sql(other: str = "error_type") -> str:
    return (
        f"CASE WHEN {_MSG} LIKE '%permission%' OR {_MSG} LIKE '%权限%' THEN 'PermissionDenied' "
        f"WHEN {_MSG} LIKE '%rate%' OR {_MSG} LIKE '%频率%' OR {_MSG} LIKE '%too many%' THEN 'RateLimited' ELSE {other} END"
    )


def _retryable_sql(cls: str, always: str) -> str:
    return (
        f"CASE WHEN {cls} IN {always} THEN true "
        f"WHEN {cls} IN ('PermissionDenied', 'NotSupported', 'ValueError') THEN false ELSE ({_RETRY_BY_MESSAGE}) END"
    )


CLASSIFY_ERRORS_SQL = f"""SELECT attempt_id,
  CASE WHEN error_type IS NULL AND error_message IS NULL THEN NULL ELSE cls END AS error_class,
  CASE WHEN error_type IS NULL AND error_message IS NULL THEN NULL
       ELSE {_retryable_sql('cls', "('RateLimited', 'TimeoutError', 'ConnectionError')")} END AS retryable
FROM (SELECT *, {_error_class_sql()} AS cls FROM fetch_attempts)"""

FAILOVER_ATTEMPT_LOG_SQL = f"""WITH classified AS (
  SELECT *, error_type IS NULL AS ok, CASE WHEN error_type IS NOT NULL THEN {_error_class_sql()} END AS cls
  FROM fetch_attempts
),
judged AS (
  SELECT *, CASE WHEN NOT ok THEN {_retryable_sql('cls', "('RateLimited', 'TimeoutError', 'ConnectionError', 'ProviderNotRegistered')")} END AS retry
  FROM classified
),
ordered AS (
  SELECT *, ok OR NOT retry AS stop,
    coalesce(sum(CASE WHEN ok OR NOT retry THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stops_before,
    lead(attempt_id) OVER w IS NULL AS last
  FROM judged WINDOW w AS (PARTITION BY run_id, market, symbol ORDER BY position, attempt_id)
)
SELECT attempt_id, run_id, market, symbol, provider, position, CASE WHEN ok THEN 'success' ELSE 'failed' END AS status,
       cls AS error_class, retry AS retryable, stop OR last AS terminal
FROM ordered WHERE stops_before = 0"""

SOURCE_FAILOVER_SQL = f"""WITH {DAILY_BARS_CTES},
decided AS (
  SELECT l.run_id, l.market, l.symbol, l.provider, l.status, a.window_start, a.window_end
  FROM ({FAILOVER_ATTEMPT_LOG_SQL}) l JOIN fetch_attempts a USING (attempt_id) WHERE l.terminal
),
by_source AS (
  SELECT {MARKET_OF_SYMBOL_SQL} AS market, * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source, symbol, day ORDER BY landed_utc DESC, batch_id DESC) AS _rn FROM usable
  ) WHERE _rn = 1
),
offered AS (
  SELECT d.run_id, d.market, d.symbol, CAST(f.day AS TIMESTAMP) AS ts_utc, {nan_null_sql('f.open')} AS open, {nan_null_sql('f.high')} AS high,
         {nan_null_sql('f.low')} AS low, {nan_null_sql('f.close')} AS close, CAST(f.volume AS DOUBLE) AS volume,
         {nan_null_sql('f.turnover')} AS turnover, f.source, 'fetched' AS origin
  FROM decided d JOIN by_source f ON f.market = d.market AND f.symbol = d.symbol AND f.source = d.provider
   AND f.day BETWEEN d.window_start AND d.window_end WHERE d.status = 'success'
  UNION ALL
  SELECT d.run_id, d.market, d.symbol, b.ts_utc, b.open, b.high, b.low, b.close, b.volume, b.turnover, b.source, 'stored'
  FROM decided d JOIN bars b ON b.market = d.market AND b.symbol = d.symbol AND b.day BETWEEN d.window_start AND d.window_end
)
SELECT * FROM offered QUALIFY row_number() OVER (PARTITION BY run_id, market, symbol, ts_utc ORDER BY origin) = 1"""

BACKFILL_PLAN_WINDOWS_SQL = f"""WITH {DAILY_BARS_CTES},
routed AS (SELECT market, symbol, {ticker_sql('symbol', 'market')} AS ticker FROM ({ROUTE_PROVIDERS_SQL})),
known AS (
  SELECT r.*, (SELECT max(day) FROM bars b WHERE b.market = r.market AND b.symbol = r.ticker) AS m, DATE '{BOOTSTRAP_START}' AS lo, DATE '{TODAY}' AS hi
  FROM routed r
),
calendar AS (
  SELECT CAST(d AS DATE) AS day, row_number() OVER (ORDER BY d) AS ordinal
  FROM generate_series(TIMESTAMP '{BOOTSTRAP_START}', TIMESTAMP '{TODAY}', INTERVAL 1 DAY) g(d) WHERE isodow(d) <= 5
),
missing AS (
  SELECT k.market, k.symbol, c.day, c.ordinal FROM known k JOIN calendar c ON c.day <= least(k.m, k.hi)
  WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.market = k.market AND b.symbol = k.ticker AND b.day = c.day)
),
gaps AS (
  SELECT market, symbol, min(day) AS start_date, max(day) AS end_date FROM (
    SELECT *, ordinal - row_number() OVER (PARTITION BY market, symbol ORDER BY day) AS island FROM missing
  ) GROUP BY market, symbol, island
),
cases AS (
  SELECT *, CASE WHEN m IS NULL THEN 'bootstrap'
                 WHEN (SELECT count(*) FROM missing x WHERE x.market = k.market AND x.symbol = k.symbol) > {MAX_GAP_DAYS_BEFORE_FULL_RESYNC} THEN 'full_resync_due_to_gaps'
                 WHEN m >= hi THEN 'repair_only' ELSE 'repair_and_append' END AS reason
  FROM known k
),
windows AS (
  SELECT market, symbol, CASE reason WHEN 'repair_only' THEN greatest(CAST(m - INTERVAL 30 DAY AS DATE), lo)
                                     WHEN 'repair_and_append' THEN least(CAST(m - INTERVAL 29 DAY AS DATE), lo) ELSE lo END AS start_date,
         hi AS end_date, reason FROM cases
  UNION ALL
  SELECT g.market, g.symbol, g.start_date, g.end_date, 'gap_fill' FROM gaps g JOIN cases c USING (market, symbol) WHERE c.reason LIKE 'repair%'
),
{MERGED_WINDOWS_CTES}
SELECT market, symbol, DATE '{BOOTSTRAP_START}' AS requested_start, DATE '{TODAY}' AS requested_end, start_date, end_date, reasons
FROM merged WHERE start_date <= end_date"""

PROVIDER_STATUS_SQL = f"""SELECT run_id, provider, count(DISTINCT (market, symbol)) AS symbols,
  CAST(coalesce(sum(rows_fetched) FILTER (WHERE error_type IS NULL), 0) AS BIGINT) AS rows,
  count(*) FILTER (WHERE error_type IS NOT NULL AND cls = 'PermissionDenied') AS permission_errors,
  count(*) FILTER (WHERE error_type IS NOT NULL AND cls = 'RateLimited') AS rate_errors,
  count(*) FILTER (WHERE error_type IS NOT NULL AND cls = 'other') AS other_errors,
  CASE WHEN count(*) FILTER (WHERE error_type IS NULL) = 0 THEN 'error'
       WHEN count(*) FILTER (WHERE error_type IS NOT NULL) > 0 THEN 'partial' ELSE 'ok' END AS status
FROM (SELECT *, {_error_class_sql("'other'")} AS cls FROM fetch_attempts)
GROUP BY run_id, provider"""

QUALITY_GATES_SQL = """SELECT run_id, success_symbols, primary_empty, success_symbols >= 1 AND (NOT false OR NOT primary_empty) AS passed
FROM (
  SELECT run_id, count(DISTINCT (market, symbol)) FILTER (WHERE error_type IS NULL) AS success_symbols,
         count(*) FILTER (WHERE position = 0 AND rows_fetched > 0) = 0 AS primary_empty
  FROM fetch_attempts GROUP BY run_id
)"""

QUOTA_PREFLIGHT_SQL = f"""WITH used AS (
  SELECT DISTINCT market, symbol FROM fetch_attempts
  WHERE provider = 'brokergw' AND rows_fetched > 0
    AND window_end > DATE '{TODAY}' - INTERVAL 30 DAY AND window_end <= DATE '{TODAY}'
),
requested AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol FROM watchlist
  WHERE upper(regexp_replace(market, '^\\s+|\\s+$', '', 'g')) = 'HK' AND symbol IS NOT NULL
    AND regexp_replace(symbol, '^\\s+|\\s+$', '', 'g') <> ''
),
totals AS (
  SELECT (SELECT count(*) FROM used) AS used_quota,
         (SELECT count(*) FROM requested WHERE symbol NOT IN (SELECT symbol FROM used)) AS new_codes
)
SELECT CAST(used_quota AS BIGINT) AS used_quota, CAST(greatest(1000 - used_quota, 0) AS BIGINT) AS remain_quota,
  CASE WHEN used_quota + greatest(1000 - used_quota, 0) = 0 THEN 0.0
       ELSE used_quota / (used_quota + greatest(1000 - used_quota, 0)) END AS used_ratio,
  CAST(new_codes AS BIGINT) AS new_codes, greatest(1000 - used_quota, 0) <= 100 AS warn_low, used_quota >= 1000 AS warn_budget,
  new_codes > greatest(1000 - used_quota, 0) AS warn_insufficient
FROM totals"""

PROVIDER_HEALTH_LATEST_SQL = """SELECT provider, probe_id, supports_history_bars, available, requires_network, notes,
  timezone('UTC', checked_at) AS checked_at
FROM (SELECT *, row_number() OVER (PARTITION BY provider ORDER BY checked_at DESC, probe_id DESC) AS rn FROM health_probes)
WHERE rn = 1"""

_QUOTE_TIME_TEXT = "regexp_replace(update_time, '^\\s+|\\s+$', '', 'g')"
QUOTE_TIME_SQL = (
    f"CASE WHEN regexp_matches({_QUOTE_TIME_TEXT}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?$') "
    f"THEN timezone('UTC', TRY_CAST({_QUOTE_TIME_TEXT} || '+08:00' AS TIMESTAMPTZ)) ELSE {iso_utc_sql('update_time')} END"
)
QUOTE_CODE_SQL = "upper(regexp_replace(code, '^\\s+|\\s+$', '', 'g'))"

INGEST_QUOTE_SNAPSHOTS_SQL = f"""WITH q AS (
  SELECT *, CASE WHEN regexp_matches({QUOTE_CODE_SQL}, '^\\d{{5}}$') THEN 'HK.' || {QUOTE_CODE_SQL} ELSE {QUOTE_CODE_SQL} END AS c,
         {QUOTE_TIME_SQL} AS t
  FROM quote_snaps
),
m AS (
  SELECT *, CASE WHEN strpos(c, '.') = 0 THEN 'UNKNOWN' ELSE CASE split_part(c, '.', 1)
      WHEN 'US' THEN 'US' WHEN 'HK' THEN 'HK' WHEN 'SH' THEN 'CN' WHEN 'SZ' THEN 'CN'
      WHEN 'DE' THEN 'EU' WHEN 'PA' THEN 'EU' WHEN 'AS' THEN 'EU' WHEN 'MI' THEN 'EU' ELSE 'UNKNOWN' END END AS market
  FROM q
)
SELECT snap_id, coalesce(t, TIMESTAMP '{QUOTE_NOW}') AS ts_utc, c AS code, market,
  CASE market WHEN 'US' THEN 'USD' WHEN 'HK' THEN 'HKD' WHEN 'CN' THEN 'CNY' WHEN 'EU' THEN 'EUR' ELSE 'UNKNOWN' END AS currency,
  {nan_null_sql('bid_price')} AS bid, {nan_null_sql('ask_price')} AS ask, {nan_null_sql('last_price')} AS last, source, '' AS quality_flags
FROM m"""

LATEST_BAR_SQL = f"""SELECT market, symbol, ts_utc, currency, open, high, low, close, volume, turnover FROM (
  SELECT *, row_number() OVER (PARTITION BY market, symbol ORDER BY ts_utc DESC, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM (
    SELECT upper(regexp_replace(market, '^\\s+|\\s+$', '', 'g')) AS market, symbol, timezone('UTC', ts_utc) AS ts_utc, currency,
           {nan_null_sql('open')} AS open, {nan_null_sql('high')} AS high, {nan_null_sql('low')} AS low,
           {nan_null_sql('close')} AS close, {nan_null_sql('volume')} AS volume, {nan_null_sql('turnover')} AS turnover
    FROM legacy_processed WHERE ts_utc IS NOT NULL
  )
) WHERE rn = 1"""
