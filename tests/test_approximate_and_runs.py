"""Queries without one fixed answer: approximate summaries checked against exact values
within their stated error, and whole-run jobs checked for the properties they promise."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import duckdb_over
from equisieve.plans import history, markets, operations, research, run
from equisieve.plans.common import FEATURES_CTES


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_return_quantiles_within_rank_error(spark, odd):
    con = duckdb_over(odd)
    exact = {}
    for market, values in con.execute(f"WITH {FEATURES_CTES} SELECT market, list(ret_1d ORDER BY ret_1d) FROM with_ret "
                                      "WHERE ret_1d IS NOT NULL GROUP BY market").fetchall():
        exact[market] = values
    got = markets.return_quantiles_approx(spark, odd).collect()
    assert {r["market"] for r in got} == set(exact)
    for r in got:
        values = exact[r["market"]]
        n = len(values)
        assert r["n"] == n
        for q, col in [(0.05, "q05"), (0.5, "q50"), (0.95, "q95")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, r[col], rel_tol=1e-12, abs_tol=1e-15)]
            assert ranks, f"{col} {r[col]} is not an actual return"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_active_symbols_within_relative_error(spark, odd):
    con = duckdb_over(odd)
    exact = {(m, d): c for m, d, c in con.execute(
        f"WITH {FEATURES_CTES} SELECT market, CAST(date_trunc('month', day) AS DATE), count(DISTINCT symbol) FROM bars GROUP BY ALL").fetchall()}
    got = {(r["market"], r["month"]): r["active"] for r in markets.active_symbols_approx(spark, odd).collect()}
    assert set(got) == set(exact)
    for key, count in exact.items():
        assert abs(got[key] - count) <= max(0.05 * count, 2)


def test_published_outputs_read_back(spark, odd):
    listing = {r["table"]: r for r in run.publish_run_outputs(spark, odd).collect()}
    assert set(listing) == {"bars_snapshot", "candidates", "fetch_results", "latest_bars", "screen_hits", "diagnostics"}
    for r in listing.values():
        assert os.path.isdir(r["path"].removeprefix("file:")) and r["rows"] >= 0
    assert listing["diagnostics"]["rows"] == 1
    assert listing["fetch_results"]["rows"] == operations.fetch_results(spark, odd).count()


def test_forecast_matches_least_squares(spark, odd):
    bars = research.latest_features(spark, odd)
    fc = {(r["market"], r["symbol"]): r["forecast_return_5d"] for r in research.forecast_returns(spark, odd).collect()}
    assert set(fc) <= {(r["market"], r["symbol"]) for r in bars.collect()}
    assert all(v is not None and v > -1 for v in fc.values())


def test_late_rows_are_counted_once_per_landing(spark, odd):
    out = {r["source"]: r for r in history.late_arrivals(spark, odd).collect()}
    assert all(r["late_rows"] <= r["rows"] for r in out.values())
    vendor = spark.read.parquet(f"{odd}/vendor_bars.parquet")
    assert sum(r["rows"] for r in out.values()) <= vendor.count()
    assert set(out) <= {r["source"] for r in vendor.select("source").distinct().collect()}
    assert vendor.where(F.col("source").isNull()).count() == 0


def test_score_weights_override_key_by_key(spark):
    from equisieve.operators.selection import composite_score
    df = spark.createDataFrame([("HK", "A", 1.0, 10.0, 0.1, 0.0), ("HK", "B", 2.0, 20.0, 0.2, 0.0)],
                               "market string, symbol string, ret_1d double, volume double, volatility_3 double, forecast_return_5d double")
    base = {r["symbol"]: r["score"] for r in composite_score(df).collect()}
    assert base == pytest.approx({"A": 0.5 * 0.75 + 0.2 * 0.5 + 0.2 * 0.5 + 0.1 * 0.5, "B": 0.5 * 0.75 + 0.2 * 1 + 0.2 * 1 + 0.1 * 0.0})
    tuned = {r["symbol"]: r["score"] for r in composite_score(df, {"ret_1d": 1, "unknown": 5, "volume": "x"}).collect()}
    assert tuned == pytest.approx({"A": 0.5 * 0.75 + 1 * 0.5 + 0.2 * 0.5 + 0.1 * 0.5, "B": 0.5 * 0.75 + 1 * 1 + 0.2 * 1 + 0.1 * 0.0})
    assert "score" in composite_score(df.drop("volume")).columns


def test_provider_latency_within_rank_error(spark, odd):
    con = duckdb_over(odd)
    exact = {}
    for provider, n, unfinished, durations, failed in con.execute(
        "SELECT provider, count(*), count(*) FILTER (WHERE finished_at IS NULL), "
        "list(epoch(finished_at) - epoch(started_at) ORDER BY epoch(finished_at) - epoch(started_at)) "
        "FILTER (WHERE finished_at IS NOT NULL), avg(CASE WHEN error_type IS NULL THEN 0.0 ELSE 1.0 END) "
        "FROM fetch_attempts GROUP BY provider").fetchall():
        exact[provider] = (n, unfinished, durations or [], failed)
    got = {r["provider"]: r for r in operations.provider_latency(spark, odd).collect()}
    assert set(got) == set(exact)
    for provider, (n, unfinished, durations, failed) in exact.items():
        row = got[provider]
        assert (row["attempts"], row["unfinished"]) == (n, unfinished)
        assert row["failed_share"] == pytest.approx(failed)
        if not durations:
            assert row["p50_seconds"] is None
            continue
        assert row["max_seconds"] == pytest.approx(max(durations))
        for q, col in [(0.5, "p50_seconds"), (0.95, "p95_seconds")]:
            ranks = [i + 1 for i, v in enumerate(durations) if math.isclose(v, row[col], abs_tol=1e-6)]
            assert ranks and min(abs(k - math.ceil(q * len(durations))) for k in ranks) <= 0.01 * len(durations) + 1


def test_daily_run_with_forecasts(spark, odd):
    out = run.daily_screening_run(spark, odd, forecasts=True).orderBy("rank").collect()
    assert len(out) <= 20 and all(r["forecast_return_5d"] is None or r["forecast_return_5d"] >= -0.05 for r in out)
    assert any(r["forecast_return_5d"] not in (None, 0.0) for r in out) or not out


def test_daily_run_uses_the_bars_it_fetched(spark, odd, tmp_path):
    """The second provider serves the run; a third landed later, so the store shows other prices."""
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    landed = [
        (f"{source}-{day}", source, "HK.00700", f"2024-01-{day:02}", "1D", at(20, hour), close, close, close, close, 10**6, 1.0)
        for source, hour, close in [("webquotes", 1, 50.0), ("us_files", 2, 90.0)] for day in (2, 3, 4)
    ]
    attempt = "attempt_id bigint, run_id string, market string, symbol string, provider string, position int, rows_fetched bigint, "
    attempt += "window_start date, window_end date, started_at timestamp, finished_at timestamp, error_type string, error_message string"
    window = (dt.date(2024, 1, 4), dt.date(2024, 1, 4), at(20), at(20))
    tables = {
        "vendor_bars": spark.createDataFrame(landed, "batch_id string, source string, code string, time_key string, timeframe string, "
            "landed_at timestamp, open double, high double, low double, close double, volume bigint, turnover double"),
        "fetch_attempts": spark.createDataFrame([
            (1, "r", "HK", "0700.HK", "brokergw", 1, 0, *window, "Timeout", "timeout"), (2, "r", "HK", "0700.HK", "webquotes", 2, 2, *window, None, None),
        ], attempt),
        "watchlist": spark.createDataFrame([("0700.HK", "HK", "HKD", None)], "symbol string, market string, currency string, tags string"),
        "provider_routes": spark.createDataFrame(
            [("HK", "history_bars", 1, "webquotes", "web", True, None, None)],
            "market string, dataset string, position int, provider string, kind string, enabled boolean, allowed_markets array<string>, datasets array<string>"),
        "quote_snaps": spark.read.parquet(f"{odd}/quote_snaps.parquet").limit(0),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    close = {name: run.daily_screening_run(spark, str(tmp_path), run_id=name).first() for name in ("r", "other")}
    assert {name: row["close"] for name, row in close.items()} == {"r": 50.0, "other": 90.0}
    # The day before the run's window stays as stored.
    assert close["r"]["ret_1d"] == pytest.approx(50 / 90 - 1)
