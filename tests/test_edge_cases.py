"""Small hand-built inputs with known answers: symbol mapping, routing, backfill,
failover and landing cases, plus worked edge cases of the feature, rank, gap and
window rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from equisieve.operators import bars as B
from equisieve.operators import coverage as C
from equisieve.operators import features as FE
from equisieve.operators import legacy as L
from equisieve.operators import routing as RT
from equisieve.operators import screens as SC
from equisieve.operators import universe as U
from equisieve.operators.normalize import normalize_bars
from equisieve.operators.ranking import RankSpec, global_row_number, percentile_ranks
from equisieve.plans.operations import plan_backfill

D = dt.date


def _bars(spark, closes, start=D(2026, 2, 16)):
    """Daily bars on consecutive weekdays from ``start`` for one HK series."""
    days, d = [], start
    while len(days) < len(closes):
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    rows = [("HK", "0700.HK", day, c) for day, c in zip(days, closes)]
    return spark.createDataFrame(rows, "market string, symbol string, day date, close double")


def test_features_on_four_closes(spark):
    out = FE.with_features(_bars(spark, [100.0, 110.0, 99.0, 108.9])).orderBy("day").collect()
    last = out[-1]
    assert last["ret_1d"] == pytest.approx(0.1)
    assert last["sma_3_gap"] == pytest.approx(0.027682, abs=1e-6)
    assert last["volatility_3"] == pytest.approx(0.115470, abs=1e-6)
    assert out[0]["ret_1d"] is None and out[1]["sma_3_gap"] is None


def test_volatility_needs_four_bars(spark):
    out = FE.with_features(_bars(spark, [100.0, 110.0, 99.0])).orderBy("day").collect()
    assert out[-1]["volatility_3"] is None


def test_zero_or_null_previous_close_gives_null_return(spark):
    out = FE.with_ret_1d(_bars(spark, [0.0, 10.0, None, 12.0])).orderBy("day").collect()
    assert [r["ret_1d"] for r in out] == [None, None, None, None]


def test_latest_features_ignore_input_order(spark):
    bars = _bars(spark, [100.0, 110.0, 99.0, 108.9, 120.0])
    a = FE.latest_features(bars.withColumn("ts_utc", F.to_timestamp("day")).withColumn("currency", F.lit("HKD"))
                           .withColumn("volume", F.lit(1.0)).withColumn("turnover", F.lit(None).cast("double")))
    b = FE.latest_features(bars.orderBy(F.desc("day")).repartition(3).withColumn("ts_utc", F.to_timestamp("day"))
                           .withColumn("currency", F.lit("HKD")).withColumn("volume", F.lit(1.0))
                           .withColumn("turnover", F.lit(None).cast("double")))
    assert a.collect() == b.collect()


def test_percentile_with_ties_and_null(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([10.0, 20.0, 20.0, 30.0, None])], "k int, v double")
    out = percentile_ranks(df, ["k"], [RankSpec("p", "v"), RankSpec("d", "v", descending=True)], partitions=3)
    got = {r["k"]: (r["p"], r["d"]) for r in out.collect()}
    assert [got[i][0] for i in range(5)] == pytest.approx([0.25, 0.625, 0.625, 1.0, 0.0])
    assert [1 - got[i][0] for i in range(5)] == pytest.approx([0.75, 0.375, 0.375, 0.0, 1.0])
    assert [got[i][1] for i in range(5)] == pytest.approx([1.0, 0.625, 0.625, 0.25, 0.0])


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(m, s) for m in ["US", "HK", "CN"] for s in ["b", "a", "c"]], "market string, symbol string")
    out = global_row_number(df, [F.col("market"), F.col("symbol")], "rank", partitions=4, total="n").orderBy("rank").collect()
    assert [r["rank"] for r in out] == list(range(1, 10))
    assert [(r["market"], r["symbol"]) for r in out] == sorted((r["market"], r["symbol"]) for r in out)
    assert {r["n"] for r in out} == {9}


def test_gap_windows_join_friday_and_monday(spark):
    bars = spark.createDataFrame([("HK", "A", D(2026, 2, 16)), ("HK", "A", D(2026, 2, 19)), ("HK", "A", D(2026, 2, 24))],
                                 "market string, symbol string, day date")
    out = C.gap_windows(bars, "2026-02-16", "2026-02-24").orderBy("start_date").collect()
    assert [(r["start_date"], r["end_date"], r["missing_days"]) for r in out] == [
        (D(2026, 2, 17), D(2026, 2, 18), 2), (D(2026, 2, 20), D(2026, 2, 23), 2)]
    days = C.missing_business_days(bars, "2026-02-16", "2026-02-24").orderBy("day").collect()
    assert [r["day"] for r in days] == [D(2026, 2, 17), D(2026, 2, 18), D(2026, 2, 20), D(2026, 2, 23)]
    assert C.gap_windows(bars, "2026-02-24", "2026-02-16").count() == 0


def test_merge_windows(spark):
    rows = [("HK", "A", D(2026, 2, 17), D(2026, 2, 18), "gap_fill"), ("HK", "A", D(2026, 2, 19), D(2026, 2, 24), "repair_only"),
            ("HK", "B", D(2026, 2, 16), D(2026, 2, 20), "gap_fill"), ("HK", "B", D(2026, 2, 23), D(2026, 2, 24), "gap_fill")]
    w = spark.createDataFrame(rows, "market string, symbol string, start_date date, end_date date, reason string")
    out = C.merge_windows(w).orderBy("symbol", "start_date").collect()
    assert [(r["symbol"], r["start_date"], r["end_date"], r["reasons"]) for r in out] == [
        ("A", D(2026, 2, 17), D(2026, 2, 24), "gap_fill+repair_only"),
        ("B", D(2026, 2, 16), D(2026, 2, 20), "gap_fill"), ("B", D(2026, 2, 23), D(2026, 2, 24), "gap_fill")]


def test_live_source_beats_later_legacy(spark):
    ts = dt.datetime(2026, 2, 16)
    rows = [("HK", "A", ts, "yahoo", dt.datetime(2026, 1, 1), 100.0), ("HK", "A", ts, "legacy_futu", dt.datetime(2026, 3, 1), 90.0)]
    df = spark.createDataFrame(rows, "market string, symbol string, ts_utc timestamp, source string, arrival timestamp, close double")
    out = B.dedupe_bars(df).collect()
    assert [(r["source"], r["close"]) for r in out] == [("yahoo", 100.0)]


def test_freshness_lag(spark):
    bars = spark.createDataFrame([(D(2026, 2, 20),), (D(2026, 2, 27),)], "day date")
    assert C.freshness(bars, "2026-03-01").first()["lag_trading_days"] == 0
    assert C.freshness(bars, "2026-03-03").first()["lag_trading_days"] == 2
    empty = C.freshness(bars.where(F.lit(False)), "2026-03-03").first()
    assert empty["max_date"] is None and empty["lag_trading_days"] is None


def test_weekday_count_matches_enumeration(spark):
    from equisieve.functions.calendar import weekdays_between
    pairs = [(D(2025, 12, 1) + dt.timedelta(days=a), D(2025, 12, 1) + dt.timedelta(days=a + n)) for a in range(0, 14) for n in range(-2, 20)]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = df.select("a", "b", weekdays_between(F.col("a"), F.col("b")).alias("n")).collect()
    for r in got:
        expect = sum(1 for k in range((r["b"] - r["a"]).days + 1) if (r["a"] + dt.timedelta(days=k)).weekday() < 5)
        assert r["n"] == max(expect, 0)


def test_screen_hits_keep_first_per_code(spark):
    rows = [(1, "screen_a", 0, "HK.00700", None), (2, "screen_a", 1, "HK.09988", None), (3, "screen_a", 2, "HK.00700", None),
            (4, "screen_a", 3, "  ", None), (5, "screen_a", 4, None, None)]
    codes = spark.createDataFrame(rows, "entry_id bigint, list_name string, position int, code string, name string")
    out = U.dedupe_universe(codes).orderBy("entry_id").collect()
    assert [(r["symbol"], r["market"], r["currency"]) for r in out] == [("0700.HK", "HK", "HKD"), ("9988.HK", "HK", "HKD")]
    assert codes.where(F.col("list_name").startswith("screen_")).count() == 5


def test_symbol_specs(spark):
    rows = [(1, "cli_a", 0, "US.AAPL", None), (2, "cli_a", 1, "HK.00700:HKD", None), (3, "cli_a", 2, "AAPL", None),
            (4, "cli_a", 3, "  ", None), (5, "cli_a", 4, "hk.9988:", None), (6, "cli_a", 5, ".X", None)]
    codes = spark.createDataFrame(rows, "entry_id bigint, list_name string, position int, code string, name string")
    good = {r["entry_id"]: (r["symbol"], r["market"], r["currency"], r["tags"]) for r in U.symbol_spec_universe(codes).collect()}
    assert good == {1: ("AAPL", "US", "USD", "cli_input"), 2: ("00700", "HK", "HKD", "cli_input"), 5: ("9988", "HK", "HKD", "cli_input")}
    assert sorted(r["entry_id"] for r in U.malformed_specs(codes).collect()) == [3, 6]


ROUTES_SCHEMA = ("provider string, kind string, enabled boolean, allowed_markets array<string>, datasets array<string>, "
                 "dataset string, market string, position int")


def _routes(spark):
    rows = [
        ("brokergw", "broker", True, ["HK"], [], "history_bars", "HK", 0),
        ("webquotes", "web", True, [], ["history_bars"], "history_bars", "HK", 1),
        ("webquotes", "web", True, [], ["history_bars"], "history_bars", "US", 0),
        ("jp_files", None, None, None, None, "history_bars", "JP", 0),
        ("brokergw", "broker", True, ["HK"], [], "history_bars", "CN", 0),
    ]
    return spark.createDataFrame(rows, ROUTES_SCHEMA)


def test_routing_first_eligible_with_fallbacks(spark):
    universe = spark.createDataFrame([("AAPL", "US"), ("0700.HK", "HK"), ("7203", "JP"), ("600519", "CN"), ("SAP", "EU")],
                                     "symbol string, market string")
    routed = {r["symbol"]: (r["provider"], r["fallback_providers"]) for r in RT.route_providers(universe, _routes(spark)).collect()}
    assert routed == {"AAPL": ("webquotes", []), "0700.HK": ("brokergw", ["webquotes"])}
    skipped = {r["symbol"]: (r["reason"], r["rejections"]) for r in RT.route_rejections(universe, _routes(spark)).collect()}
    assert skipped == {"7203": ("no_eligible_provider", ["jp_files:not_configured"]),
                       "600519": ("no_eligible_provider", ["brokergw:market_not_allowed"]),
                       "SAP": ("no_route_for_market", [])}


def test_routing_allowed_markets_filter(spark):
    universe = spark.createDataFrame([("AAPL", "US"), ("0700.HK", "HK")], "symbol string, market string")
    out = RT.route_rejections(universe, _routes(spark), allowed_markets=("HK",)).collect()
    assert [(r["symbol"], r["reason"]) for r in out] == [("AAPL", "filtered_by_allowed_market")]


def _assignment(spark):
    return spark.createDataFrame([("AAA", "US", "AAA", "webquotes", [])],
                                 "symbol string, market string, store_symbol string, provider string, fallback_providers array<string>")


def test_backfill_bootstrap_starts_at_floor(spark):
    empty = spark.createDataFrame([], "market string, symbol string, day date")
    out = plan_backfill(_assignment(spark), empty, start="2016-01-01", end="2018-01-10", bootstrap="2018-01-01").collect()
    assert [(r["start_date"], r["end_date"], r["reason"]) for r in out] == [(D(2018, 1, 1), D(2018, 1, 10), "bootstrap")]


def test_backfill_repair_and_append(spark):
    stored = spark.createDataFrame([("US", "AAA", D(2026, 2, d)) for d in (20, 23, 24)], "market string, symbol string, day date")
    out = plan_backfill(_assignment(spark), stored, start="2026-02-22", end="2026-02-28", repair_days=3).collect()
    assert [(r["start_date"], r["end_date"], r["reason"]) for r in out] == [(D(2026, 2, 22), D(2026, 2, 28), "repair_and_append")]


def test_backfill_full_resync_and_gap_fill(spark):
    stored = spark.createDataFrame([("US", "AAA", D(2026, 2, d)) for d in (2, 3, 20, 23, 24)], "market string, symbol string, day date")
    out = plan_backfill(_assignment(spark), stored, start="2026-02-02", end="2026-02-24", repair_days=2).orderBy("start_date").collect()
    assert [(r["start_date"], r["end_date"], r["reason"]) for r in out] == [
        (D(2026, 2, 4), D(2026, 2, 19), "gap_fill"), (D(2026, 2, 22), D(2026, 2, 24), "repair_only")]
    out = plan_backfill(_assignment(spark), stored, start="2026-02-02", end="2026-02-24", max_gap_days=5).collect()
    assert [r["reason"] for r in out] == ["full_resync_due_to_gaps"]


ATTEMPTS_SCHEMA = ("attempt_id bigint, run_id string, symbol string, market string, provider string, position int, "
                   "window_start date, window_end date, rows_fetched bigint, error_type string, error_message string, "
                   "started_at timestamp, finished_at timestamp")


def _attempt(i, pos, provider, rows, etype, msg):
    t = dt.datetime(2026, 2, 27, 1, 0, i)
    return (i, "r1", "0700.HK", "HK", provider, pos, D(2026, 2, 1), D(2026, 2, 27), rows, etype, msg, t, t)


def test_screen_spec_must_not_be_empty(spark):
    with pytest.raises(ValueError):
        SC.screen_universe(_bars(spark, [1.0]), [], market="HK")
    with pytest.raises(ValueError):
        SC.indicator_predicates([{"type": "custom_pattern"}])


VENDOR_SCHEMA = ("batch_id string, source string, code string, time_key string, timeframe string, open double, high double, "
                 "low double, close double, volume bigint, turnover double, landed_at timestamp")


def test_landed_bars_normalise_time_and_drop_weekends(spark):
    land = dt.datetime(2025, 1, 6)
    rows = [("b1", "webquotes", "aapl", "2025-01-01T00:00:00Z", "1D", 1.0, 2.0, 0.5, 1.5, 100, None, land),
            ("b1", "webquotes", "AAPL", "2025-01-03", "1d", 1.0, 2.0, 0.5, 1.6, 100, None, land),
            ("b1", "webquotes", "AAPL", "2025-01-04", "1D", 1.0, 2.0, 0.5, 1.7, 100, None, land),
            ("b2", "brokergw", "HK.00700", "2025-01-03 00:00:00", "1D", 1.0, 2.0, 0.5, float("nan"), 5, 7.0, land),
            ("b3", "webquotes", "AAPL", "20250103", "1D", 1.0, 2.0, 0.5, 1.6, 100, None, land),
            ("b3", "webquotes", "AAPL", "2025/01/03", "1D", 1.0, 2.0, 0.5, 1.6, 100, None, land)]
    vb = spark.createDataFrame(rows, VENDOR_SCHEMA)
    bars = {(r["symbol"], r["ts_utc"]): r for r in B.landed_daily_bars(vb).collect()}
    assert set(bars) == {("AAPL", dt.datetime(2025, 1, 1)), ("AAPL", dt.datetime(2025, 1, 3)), ("0700.HK", dt.datetime(2025, 1, 3))}
    assert bars[("0700.HK", dt.datetime(2025, 1, 3))]["close"] is None
    assert bars[("AAPL", dt.datetime(2025, 1, 1))]["market"] == "US"
    reasons = sorted(r["reason"] for r in B.quarantined_rows(vb).collect())
    assert reasons == ["bad_time", "bad_time", "weekend"]


def test_later_landing_wins_whole_row(spark):
    rows = [("b1", "webquotes", "AAPL", "2025-01-03", "1D", 1.0, 2.0, 0.5, 1.6, 100, None, dt.datetime(2025, 1, 4)),
            ("b2", "webquotes", "AAPL", "2025-01-03", "1D", None, None, None, 1.9, None, None, dt.datetime(2025, 2, 4))]
    out = B.landed_daily_bars(spark.createDataFrame(rows, VENDOR_SCHEMA)).collect()
    assert [(r["close"], r["open"], r["volume"]) for r in out] == [(1.9, None, None)]


def test_legacy_json_file_becomes_bars(spark):
    body = '[{"timestamp": "2025-01-03T00:00:00Z", "symbol": "0700.HK", "market": "hk", "currency": "HKD", "timeframe": "1D", ' \
           '"open": 1, "high": 2, "low": 0.5, "close": 1.5, "volume": "n/a"}]'
    files = spark.createDataFrame([(1, "raw/futu/bars.json", body), (2, "raw/futu/extra/bars.json", body),
                                   (3, "raw/yahoo/bars_1.json", "[{\"timestamp\": ")], "file_id bigint, path string, body string")
    seen = L.seen_files(files)
    assert seen.count() == 2
    bars = L.stored_bars(normalize_bars(L.json_records(seen), "")).collect()
    assert [(r["source"], r["market"], r["volume"]) for r in bars] == [("legacy_futu", "HK", None)]


def test_normalize_bars_defaults_and_time(spark):
    raw = spark.createDataFrame(
        [("2025-01-01T00:00:00Z", "AAPL", "US", "USD", "1D", 100, 101, 99, 100.5, 100000, 10050000),
         ("2025-01-03", "AAPL", "US", "USD", "1d", 1, 1, 1, 1.0, 1, None),
         ("2025-01-04", "AAPL", "US", "USD", "1D", 1, 1, 1, 1.0, 1, None),
         ("bad", "AAPL", "US", "USD", "60M", 1, 1, 1, 1.0, 1, None)],
        "timestamp string, symbol string, market string, currency string, timeframe string, open long, high long, "
        "low long, close double, volume long, turnover long")
    out = normalize_bars(raw, "yahoo").orderBy("ts_utc").collect()
    assert [r["ts_utc"] for r in out] == [None, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 3)]
    first = out[1]
    assert (first["adjustment"], first["source"], first["turnover"], first["quality_flags"]) == ("forward", "yahoo", 10050000.0, "")
    assert out[0]["timeframe"] == "60M"


def test_stored_bars_get_defaults(spark):
    raw = spark.createDataFrame([(dt.datetime(2025, 1, 3, 8), "AAPL", " us ", None, 1.0)],
                                "ts_utc timestamp, symbol string, market string, currency string, close double")
    row = normalize_bars(raw, "").first()
    assert (row["ts_utc"], row["market"], row["currency"], row["timeframe"], row["adjustment"]) == (
        dt.datetime(2025, 1, 3), "US", "UNKNOWN", "1D", "forward")


def test_resample_minutes_and_weeks(spark):
    from equisieve.operators.prices import resample_bars
    ticks = spark.createDataFrame(
        [("HK", "A", dt.datetime(2026, 2, 16, 9, m), float(p), float(p), float(p), float(p), 10.0, None)
         for m, p in [(0, 5), (7, 9), (14, 3), (15, 4), (29, 6)]],
        "market string, symbol string, ts_utc timestamp, open double, high double, low double, close double, volume double, turnover double")
    out = [(r["ts_utc"].minute, r["open"], r["high"], r["low"], r["close"], r["volume"], r["bars"])
           for r in resample_bars(ticks, "15M").orderBy("ts_utc").collect()]
    assert out == [(0, 5.0, 9.0, 3.0, 3.0, 30.0, 3), (15, 4.0, 6.0, 4.0, 6.0, 20.0, 2)]
    week = resample_bars(ticks, "1W").first()
    assert (week["ts_utc"], week["open"], week["close"], week["bars"]) == (dt.datetime(2026, 2, 16), 5.0, 6.0, 5)
    with pytest.raises(ValueError):
        resample_bars(ticks, "2H")


def test_watchlist_csv_keeps_zeros_and_requires_columns(spark, scratch):
    import uuid

    from equisieve.sources.tables import read_watchlist_csv
    folder = f"{scratch}/watchlist-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([("00700", " hk ", "hkd", "core;growth", "x"), ("\tAAPL ", "US", None, None, "y")],
                          "symbol string, market string, currency string, tags string, note string") \
        .coalesce(1).write.option("header", True).csv(folder)
    rows = sorted(tuple(r) for r in U.clean_watchlist(read_watchlist_csv(spark, folder)).collect())
    assert rows == [("00700", "HK", "HKD", "core;growth"), ("AAPL", "US", None, None)]
    with pytest.raises(ValueError):
        U.clean_watchlist(read_watchlist_csv(spark, folder).drop("tags"))


def test_adjust_prices_modes(spark):
    from equisieve.operators.prices import adjust_prices
    bars = spark.createDataFrame(
        [("HK", "A", dt.datetime(2026, 2, d), D(2026, 2, d), 10.0, 12.0, 8.0, 10.0) for d in (16, 17, 18)],
        "market string, symbol string, ts_utc timestamp, day date, open double, high double, low double, close double")
    factors = spark.createDataFrame([("HK", "A", D(2026, 2, 17), 0.5), ("HK", "A", D(2026, 2, 18), 0.8), ("HK", "B", D(2026, 2, 17), 0.1)],
                                    "market string, symbol string, ex_date date, factor double")
    fwd = [r["close"] for r in adjust_prices(bars, factors, "forward").orderBy("ts_utc").collect()]
    back = [r["close"] for r in adjust_prices(bars, factors, "backward").orderBy("ts_utc").collect()]
    none = [r["close"] for r in adjust_prices(bars, factors, "none").orderBy("ts_utc").collect()]
    assert fwd == pytest.approx([4.0, 8.0, 10.0])
    assert back == pytest.approx([10.0, 20.0, 25.0])
    assert none == [10.0, 10.0, 10.0]
    with pytest.raises(ValueError):
        adjust_prices(bars, factors, "sideways")


def test_forecast_is_least_squares_on_log_close(spark):
    import numpy as np

    from equisieve.operators.forecast import forecast_returns
    closes = [10.0, 10.5, None, 11.2, 0.0, 11.9] + [12.0 + 0.1 * k for k in range(20)]
    bars = _bars(spark, closes)
    got = forecast_returns(bars).first()["forecast_return_5d"]
    last = closes[-20:]
    xs = [i + 1 for i, c in enumerate(last) if c is not None and c > 0]
    ys = [np.log(c) for c in last if c is not None and c > 0]
    slope = np.polyfit(xs, ys, 1)[0]
    assert got == pytest.approx(np.exp(5 * slope) - 1, rel=1e-9)
    assert forecast_returns(_bars(spark, [10.0, 11.0])).count() == 0


def test_fetch_results_statuses(spark, scratch):
    import uuid

    from equisieve.plans.operations import fetch_results
    from equisieve.sources.tables import SCHEMAS

    folder = f"{scratch}/tables-{uuid.uuid4().hex[:8]}"

    def put(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")

    put("watchlist", [("0700.HK", "HK", "HKD", None), ("AAPL", "US", "USD", None), ("7203", "JP", "JPY", None), ("MSFT", "US", "USD", None)])
    put("provider_routes", [
        ("brokergw", "broker", True, ["HK"], [], "history_bars", "HK", 0),
        ("webquotes", "web", True, [], [], "history_bars", "HK", 1),
        ("webquotes", "web", True, [], [], "history_bars", "US", 0),
    ])
    t = dt.datetime(2026, 2, 27, 1)
    put("fetch_attempts", [
        (1, "run-1", "0700.HK", "HK", "brokergw", 0, D(2026, 2, 1), D(2026, 2, 27), 0, "RuntimeError", "rate limit hit", t, t),
        (2, "run-1", "0700.HK", "HK", "webquotes", 1, D(2026, 2, 1), D(2026, 2, 27), 2, None, None, t, t),
        (3, "run-1", "AAPL", "US", "webquotes", 0, D(2026, 2, 1), D(2026, 2, 27), 0, "PermissionDenied", "no permission", t, t),
    ])
    land = dt.datetime(2026, 2, 27, 2)
    put("vendor_bars", [
        ("b1", "webquotes", "0700.HK", "2026-02-26", "1D", 1.0, 2.0, 0.5, 1.5, 10, None, land),
        ("b1", "webquotes", "0700.HK", "2026-02-27", "1D", 1.0, 2.0, 0.5, 1.7, 10, None, land),
    ])
    out = {r["symbol"]: r for r in fetch_results(spark, folder, run_id="run-1").collect()}
    assert {s: out[s]["status"] for s in out} == {"0700.HK": "success", "AAPL": "failed", "7203": "skipped", "MSFT": "assigned"}
    hk = out["0700.HK"]
    assert (hk["route_provider"], hk["final_provider"], hk["rows"], hk["close"]) == ("brokergw", "webquotes", 2, 1.7)
    assert hk["error_type"] == "RuntimeError"
    assert out["AAPL"]["final_provider"] is None and out["7203"]["route_provider"] is None
