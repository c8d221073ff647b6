"""The daily screening run end to end, its summary row and its published output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisieve.functions.calendar import weekdays_between
from equisieve.operators import attempts as AT
from equisieve.operators import coverage as C
from equisieve.operators.bars import landed_daily_bars
from equisieve.operators.forecast import forecast_returns
from equisieve.operators import features as FE
from equisieve.operators import quality as Q
from equisieve.operators import routing as RT
from equisieve.operators import selection as SEL
from equisieve.operators import screens as SC
from equisieve.operators.universe import instruments, with_store_symbol
from equisieve.plans.common import daily_bars, load
from equisieve.plans.history import FRESHNESS_SQL, SYNC_HISTORY_FROM_LANDING_SQL, stored_daily_bars, sync_landed_bars
from equisieve.plans.markets import AS_OF, MA7_BETWEEN_30_AND_50
from equisieve.plans.operations import RUN_ID, fetch_results
from equisieve.plans.research import LATEST_FEATURES_SQL, TOP_CANDIDATES_SQL
from equisieve.plans.universe import ROUTE_PROVIDERS_SQL, ROUTE_REJECTIONS_SQL, universe_from_sources
from equisieve.session import ensure_utc, new_run_dir, stage

REFERENCE_DATE = "2026-03-01"


def research_candidates(
    bars: DataFrame, rules: SEL.HardFilters = SEL.HardFilters(), top_n: int = 20, forecasts: bool = False,
) -> DataFrame:
    """Quality tags, features, filters, scores and the top candidates of a set of bars.

    With ``forecasts`` the log-linear trend forecast is attached before the
    filters; without it (the default) every forecast is 0.
    """
    tagged = Q.tag_quality(bars)
    model = forecast_returns(bars) if forecasts else None
    features = SEL.with_forecast(FE.latest_features(tagged), model)
    return SEL.top_candidates(features, rules, None, top_n)


def daily_screening_run(
    spark: SparkSession, data_dir: str, store: str | None = None, run_dir: str | None = None, source: str = "watchlist",
    forecasts: bool = False, run_id: str = RUN_ID,
) -> DataFrame:
    """One whole run: route the watchlist, sync the landed bars into the history store, tag
    quality, compute features, filter, score, write the run's report tables and return the
    top candidates among routed instruments.

    ``store`` is the history store to merge into (a fresh one when None);
    ``run_dir`` receives the report tables: candidates, quality summary, flag
    counts, freshness, routing rejections and fetch results. ``source`` picks
    the universe: the watchlist or a named spec or screen list; ``forecasts``
    switches the return forecast on. Research sees the history with the days that the
    run fetched itself as the provider that served it delivered them, after failover. Fetch
    results are those of this universe and of the attempts logged under ``run_id``.
    """
    ensure_utc(spark)
    store = store or new_run_dir(spark, "run_history")
    run_dir = run_dir or new_run_dir(spark, "run_reports")
    landed = load(spark, data_dir, "vendor_bars")
    sync_landed_bars(spark, landed, store)
    universe = universe_from_sources(spark, data_dir, source).select("symbol", "market").where(F.col("market").isNotNull()).distinct()
    routes = load(spark, data_dir, "provider_routes")
    routed = RT.route_providers(universe, routes)
    keys = stage(with_store_symbol(routed).select("market", F.col("store_symbol").alias("symbol")).distinct(), "run-keys")
    stored = stored_daily_bars(spark, store).join(keys, ["market", "symbol"], "left_semi")
    log = stage(AT.failover_log(load(spark, data_dir, "fetch_attempts").where(F.col("run_id") == run_id)), "run-log")
    # Of all that ever landed, only the days that the run's providers served are put in order again.
    served = log.where("terminal AND status = 'success'").select("symbol", F.col("provider").alias("source"), "window_start", "window_end")
    fetched = landed_daily_bars(landed, per_source=True, windows=served)
    delivered = AT.delivered_bars(log, fetched, stored.join(log, ["market", "symbol"], "left_semi"))
    # The tags, features and reports below all start from these bars.
    bars = stage(AT.with_fetched_bars(stored, delivered), "run-bars")
    columns = ["rank", "symbol", "market", "currency", "score", "forecast_return_5d", "ret_1d", "volatility_3", "close", "volume", "day"]
    top = research_candidates(bars, forecasts=forecasts).select(*columns)
    tagged = Q.tag_quality(bars)
    publish({
        "candidates": (top, "parquet"),
        "quality_summary": (Q.quality_summary(tagged, load(spark, data_dir, "quote_snaps")), "json"),
        "quality_flag_counts": (Q.flag_counts(tagged), "json"),
        "freshness": (C.freshness(bars, REFERENCE_DATE), "json"),
        "route_rejections": (RT.route_rejections(universe, routes), "json"),
        "fetch_results": (fetch_results(spark, data_dir, run_id, stored_daily_bars(spark, store), universe), "csv"),
    }, run_dir, listing=False)
    return spark.read.parquet(f"{run_dir}/candidates").select(*columns)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of run counts (universe, routed, bars, quotes, features, candidates) and freshness.

    The daily bars are derived once: a per-series table (its latest features,
    bar count and first and last day, one row per instrument) is staged, and
    bar counts, dates, feature rows and candidates all come from it. Every
    count comes from a tagged union and one aggregate, so no one-row tables
    are joined.
    """
    universe = instruments(load(spark, data_dir, "watchlist"))
    routes = load(spark, data_dir, "provider_routes")
    resolved = RT.resolve_routes(universe, routes)
    per_series = stage(SEL.with_forecast(FE.latest_features_with_totals(daily_bars(spark, data_dir)), None), "run-series")
    candidates = SEL.top_candidates(per_series)
    quotes = load(spark, data_dir, "quote_snaps")
    null_day = F.lit(None).cast("date")

    def side(df: DataFrame, kind: str, day=null_day, flag=F.lit(1)) -> DataFrame:
        return df.select(F.lit(kind).alias("_k"), flag.alias("_x"), day.alias("_d"))

    parts = (
        side(resolved, "universe")
        .unionByName(side(resolved, "routed", flag=F.when(F.col("reason").isNull(), 1).otherwise(0)))
        .unionByName(side(per_series, "bars", day=F.col("first_day"), flag=F.col("series_bars")))
        .unionByName(side(per_series, "bars", day=F.col("day"), flag=F.lit(0)))
        .unionByName(side(quotes, "quotes"))
        .unionByName(side(per_series, "features"))
        .unionByName(side(candidates, "candidates"))
    )

    def total(kind: str):
        return F.coalesce(F.sum(F.when(F.col("_k") == kind, F.col("_x"))), F.lit(0)).cast("long").alias(f"_{kind}")

    agg = parts.agg(
        *[total(k) for k in ["universe", "routed", "bars", "quotes", "features", "candidates"]],
        F.min("_d").alias("min_date"), F.max("_d").alias("max_date"),
    )
    ref = F.lit(REFERENCE_DATE).cast("date")
    lag = F.when(F.col("max_date").isNull(), F.lit(None)).when(F.col("max_date") >= ref, F.lit(0)).otherwise(
        weekdays_between(F.date_add("max_date", 1), ref)
    )
    return agg.select(
        F.col("_universe").alias("universe_size"), F.col("_routed").alias("routed"), F.col("_bars").alias("bar_rows"),
        F.col("_quotes").alias("quote_rows"), F.col("_features").alias("feature_rows"), F.col("_candidates").alias("candidate_rows"),
        "min_date", "max_date", lag.cast("long").alias("lag_trading_days"),
    )


def publish(outputs: dict[str, tuple[DataFrame, str]], run_dir: str, listing: bool = True) -> DataFrame | None:
    """Write each named table in its format under ``run_dir``.

    ``outputs`` maps a table name to (DataFrame, format). With ``listing`` the
    result lists one row per table with the row count read back from the
    written files; without it nothing is read back and None is returned.
    """
    spark = next(iter(outputs.values()))[0].sparkSession
    written = None
    for name, (df, fmt) in outputs.items():
        path = f"{run_dir}/{name}"
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(path)
        elif fmt == "json":
            writer.json(path)
        else:
            writer.parquet(path)
        if not listing:
            continue
        reader = spark.read.schema(df.schema)
        back = reader.option("header", True).csv(path) if fmt == "csv" else reader.json(path) if fmt == "json" else reader.parquet(path)
        counted = back.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table"), F.lit(fmt).alias("format"), F.lit(path).alias("path"), "rows"
        )
        written = counted if written is None else written.unionByName(counted)
    return written


def publish_run_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one run's tables (bars snapshot, candidates, fetch results, latest bars, screen
    hits, diagnostics) into a fresh run folder and list them."""
    ensure_utc(spark)
    run_dir = new_run_dir(spark, "run_outputs")
    # Every table below is made from the history, so it is derived from the landed rows once.
    bars = stage(daily_bars(spark, data_dir), "run-bars")
    universe = instruments(load(spark, data_dir, "watchlist"))
    # The instrument keys are written once: a plain table keeps Spark from copying the
    # whole crosswalk into filters it infers for the semi join below.
    keys = stage(with_store_symbol(universe).select("market", F.col("store_symbol").alias("symbol")).distinct(), "run-keys")
    snapshot = bars.join(keys, ["market", "symbol"], "left_semi")
    features = SEL.with_forecast(FE.latest_features(snapshot), None)
    candidates = SEL.top_candidates(features)
    latest = FE.last_per_series(snapshot).select("market", "symbol", "ts_utc", "open", "high", "low", "close", "volume", "turnover", "source")
    hits = SC.screen_universe(bars, MA7_BETWEEN_30_AND_50, market="HK", as_of=AS_OF)
    diagnostics = Q.quality_summary(Q.tag_quality(snapshot), load(spark, data_dir, "quote_snaps"))
    outputs = {
        "bars_snapshot": (snapshot.select("market", "symbol", "ts_utc", "timeframe", "adjustment", "currency", "open", "high", "low", "close", "volume", "turnover", "source"), "parquet"),
        "candidates": (candidates.select("rank", "symbol", "market", "currency", "score", "forecast_return_5d", "ret_1d", "close", "volume"), "csv"),
        "fetch_results": (fetch_results(spark, data_dir, bars=bars), "csv"),
        "latest_bars": (latest, "csv"),
        "screen_hits": (hits, "csv"),
        "diagnostics": (diagnostics, "json"),
    }
    return publish(outputs, run_dir)


# DuckDB statement of the run summary, built from the statements of the queries it counts.
RUN_SUMMARY_SQL = f"""SELECT
  (SELECT count(*) FROM ({ROUTE_PROVIDERS_SQL})) + (SELECT count(*) FROM ({ROUTE_REJECTIONS_SQL})) AS universe_size,
  (SELECT count(*) FROM ({ROUTE_PROVIDERS_SQL})) AS routed,
  (SELECT count(*) FROM ({SYNC_HISTORY_FROM_LANDING_SQL})) AS bar_rows,
  (SELECT count(*) FROM quote_snaps) AS quote_rows,
  (SELECT count(*) FROM ({LATEST_FEATURES_SQL})) AS feature_rows,
  (SELECT count(*) FROM ({TOP_CANDIDATES_SQL})) AS candidate_rows,
  f.min_date, f.max_date, f.lag_trading_days
FROM ({FRESHNESS_SQL}) f"""
