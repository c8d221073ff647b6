"""Old bar caches: raw bars of every shape in one schema, and their move into the history store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisieve.functions.markets import default_currency, market_from_ticker
from equisieve.operators import legacy as L
from equisieve.operators.bars import parsed_vendor_rows
from equisieve.operators.normalize import BAR_NUMBERS, normalize_bars
from equisieve.plans.common import CURRENCY_OF_MARKET_SQL, DAILY_BARS_CTES, MARKET_OF_SYMBOL_SQL, iso_utc_sql, load, nan_null_sql
from equisieve.session import ensure_utc, new_run_dir, stage
from equisieve.sources.coverage import upsert_with_coverage

PROCESSED_PATH = "processed/bars.parquet"


def cached_bars(files: DataFrame, processed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The bars of seen cache files and of the old processed table, in the bar schema."""
    return normalize_bars(L.json_records(files, keep=keep), "", keep=keep).unionByName(normalize_bars(processed, L.PROCESSED, keep=keep))


def normalized_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed vendor rows, old JSON records and the old processed table, all in the bar schema, repeats kept."""
    vendor = parsed_vendor_rows(load(spark, data_dir, "vendor_bars")).withColumn("market", market_from_ticker(F.col("symbol")))
    vendor = vendor.select(F.col("ts").alias("ts_utc"), "symbol", "market", default_currency(F.col("market")).alias("currency"), "timeframe", *BAR_NUMBERS, "source")
    seen = L.seen_files(load(spark, data_dir, "legacy_files"))
    return normalize_bars(vendor, "").unionByName(cached_bars(seen, load(spark, data_dir, "legacy_processed")))


def migrate_legacy(spark: SparkSession, files: DataFrame, processed: DataFrame, store: str) -> DataFrame:
    """Move cached bars (JSON record files, then the processed table) into the history store.

    Unreadable files contribute nothing. The migrated bars are upserted (live
    sources beat ``legacy_`` ones), coverage is refreshed for the touched
    series, and a one-row report is returned: files seen, bars before
    deduplication and series touched.
    """
    ensure_utc(spark)
    seen = L.seen_files(files)
    bars = L.stored_bars(cached_bars(seen, processed))
    upsert_with_coverage(bars, store)
    file_side = seen.select(F.lit(1).alias("_file"), F.lit(0).alias("_bar"), F.lit(None).cast("string").alias("_series"))
    bar_side = bars.select(
        F.lit(0).alias("_file"), F.lit(1).alias("_bar"),
        F.concat_ws("\u0001", "market", "symbol", "timeframe", F.lit("forward")).alias("_series"),
    )
    return file_side.unionByName(bar_side).agg(
        F.coalesce(F.sum("_file"), F.lit(0)).cast("long").alias("files_seen"),
        F.coalesce(F.sum("_bar"), F.lit(0)).cast("long").alias("rows_before_dedupe"),
        F.count_distinct("_series").alias("series_touched"),
    )


def migrate_legacy_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy cache tables into a fresh history store and report the counts."""
    store = new_run_dir(spark, "migrated_history")
    return migrate_legacy(spark, load(spark, data_dir, "legacy_files"), load(spark, data_dir, "legacy_processed"), store)


def import_cache_folder(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Move the cache folder ``root`` into the history store and report what each file held.

    Files are ``raw/<vendor>/bars*.json`` and the table ``processed/bars.parquet``; either may be
    missing. One row per file: its path below ``root``, the source its bars are stored under,
    whether it could be read, and its bars (repeats counted) with their first and last day.
    """
    ensure_utc(spark)
    files = stage(L.with_records(L.seen_files(L.read_cache_folder(spark, root))).select("path", "folder", "body", F.col("records").isNotNull().alias("readable")), "cache-files")
    report = files.select("path", F.concat(F.lit("legacy_"), "folder").alias("source"), "readable")
    bars = normalize_bars(L.json_records(files.where("readable"), keep=("path",)), "", keep=("path",))
    if L.file_sizes(spark, f"{root}/{PROCESSED_PATH}"):
        processed = L.read_processed_table(spark, f"{root}/{PROCESSED_PATH}", "processed-bars")
        report = report.unionByName(spark.createDataFrame([(PROCESSED_PATH, L.PROCESSED, processed is not None)], report.schema))
        if processed is not None:
            bars = bars.unionByName(normalize_bars(processed.withColumn("path", F.lit(PROCESSED_PATH)), L.PROCESSED, keep=("path",)))
    bars = stage(L.stored_bars(bars), "cached-bars")
    upsert_with_coverage(bars.drop("path"), store)
    held = bars.groupBy("path").agg(F.count("*").alias("bars"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return report.join(held, "path", "left").select("path", "source", "readable", F.coalesce("bars", F.lit(0)).cast("long").alias("bars"), "first_day", "last_day")


# DuckDB statements of what the jobs return, used by the tests.

SEEN_FILES_CTES = """seen AS (
  SELECT path, body, regexp_extract(path, '^raw/([^/]+)/bars[^/]*\\.json$', 1) AS folder FROM legacy_files
  WHERE regexp_matches(path, '^raw/[^/]+/bars[^/]*\\.json$')
),
arrays AS (
  SELECT path, folder, CAST(body AS JSON) AS doc FROM seen WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
),
objects AS (
  SELECT path, folder, rec FROM (SELECT path, folder, unnest(json_extract(doc, '$[*]')) AS rec FROM arrays) WHERE json_type(rec) = 'OBJECT'
)"""

MIGRATE_LEGACY_CACHE_SQL = f"""WITH {SEEN_FILES_CTES},
records AS (
  SELECT {iso_utc_sql("rec->>'timestamp'")} AS ts, rec->>'symbol' AS symbol, rec->>'market' AS market,
         coalesce(rec->>'timeframe', '1D') AS timeframe
  FROM objects
  UNION ALL
  SELECT timezone('UTC', ts_utc), symbol, market, coalesce(timeframe, '1D') FROM legacy_processed
),
kept AS (
  SELECT * FROM records
  WHERE ts IS NOT NULL AND (upper(timeframe) <> '1D' OR isodow(ts) <= 5)
)
SELECT (SELECT count(*) FROM seen) AS files_seen, (SELECT count(*) FROM kept) AS rows_before_dedupe,
       (SELECT count(*) FROM (SELECT DISTINCT upper(regexp_replace(market, '^\\s+|\\s+$', '', 'g')), symbol, timeframe FROM kept))
         AS series_touched"""

_NUMBERS_OF_RECORD = ", ".join(nan_null_sql(f"TRY_CAST(rec->>'{c}' AS DOUBLE)") + f" AS {c}" for c in ["open", "high", "low", "close", "volume"])
_NUMBERS = ", ".join(f"{nan_null_sql(f'CAST({c} AS DOUBLE)')} AS {c}" for c in BAR_NUMBERS)

NORMALIZED_BARS_SQL = f"""WITH {DAILY_BARS_CTES}, {SEEN_FILES_CTES},
raw AS (
  SELECT ts, symbol, market, {CURRENCY_OF_MARKET_SQL} AS currency, timeframe, {_NUMBERS}, source
  FROM (SELECT *, {MARKET_OF_SYMBOL_SQL} AS market FROM landed_rows)
  UNION ALL
  SELECT {iso_utc_sql("rec->>'timestamp'")}, rec->>'symbol', rec->>'market', rec->>'currency', rec->>'timeframe', {_NUMBERS_OF_RECORD}, NULL,
         coalesce(nullif(rec->>'source', ''), 'legacy_' || folder)
  FROM objects
  UNION ALL
  SELECT timezone('UTC', ts_utc), symbol, market, currency, timeframe, {_NUMBERS}, 'legacy_processed' FROM legacy_processed
)
SELECT CASE WHEN upper(coalesce(timeframe, '1D')) = '1D' THEN date_trunc('day', ts) ELSE ts END AS ts_utc,
       coalesce(symbol, 'UNKNOWN') AS symbol, upper(coalesce(market, 'UNKNOWN')) AS market, upper(coalesce(currency, 'UNKNOWN')) AS currency,
       coalesce(timeframe, '1D') AS timeframe, 'forward' AS adjustment, open, high, low, close, volume, turnover, source, '' AS quality_flags
FROM raw WHERE ts IS NULL OR upper(coalesce(timeframe, '1D')) <> '1D' OR isodow(ts) <= 5"""
