"""Plan shape: no Python in the hot path, pruning reaches the scan, top-k stays distributed."""

from __future__ import annotations

import pytest

from equisieve.plans import history, markets, operations, research

QUERIES = [
    research.top_candidates, research.latest_features, research.forecast_returns, history.coverage, history.gap_windows,
    history.merge_windows, history.vendor_disagreement, history.dedupe_bars, markets.screen_universe, markets.adjust_prices,
    markets.resample_bars, markets.plate_returns, operations.failover_attempt_log, operations.backfill_plan,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_udf(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(research.latest_features(spark, f"{data_root}/sf0.001"))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema.startswith("struct<")
    for pruned in ("open:", "high:", "low:"):
        assert pruned not in read_schema


def test_top_candidates_is_a_distributed_top_k(spark, data_root):
    assert "TakeOrderedAndProject" in _plan(research.top_candidates(spark, f"{data_root}/sf0.001"))


def test_series_windows_are_partitioned(spark, data_root):
    plan = _plan(research.latest_features(spark, f"{data_root}/sf0.001"))
    assert "SinglePartition" not in plan


def test_landing_dedupe_limits_rows_before_the_shuffle(spark, data_root):
    plan = _plan(research.latest_features(spark, f"{data_root}/sf0.001"))
    limits = [line for line in plan.split("\n") if "WindowGroupLimit" in line]
    assert any("Partial" in line for line in limits) and any("Final" in line for line in limits)


@pytest.mark.parametrize("query", [history.vendor_disagreement, history.coverage, markets.resample_bars, markets.return_quantiles_approx])
def test_hot_keys_are_combined_map_side(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    assert "partial_" in plan


def test_hot_code_is_deduplicated_exactly(spark):
    """One code holds far more than a third of the rows, landed again and again for
    the same days; the result still holds one bar per day, the latest landing."""
    import datetime as dt

    from equisieve.operators.bars import landed_daily_bars
    schema = ("batch_id string, source string, code string, time_key string, timeframe string, open double, high double, "
              "low double, close double, volume bigint, turnover double, landed_at timestamp")
    rows = [(f"b{k}", "brokergw", "HK.09001", f"2026-02-{16 + d:02d}", "1D", 1.0, 1.0, 1.0, float(k), 1, None,
             dt.datetime(2026, 3, 1) + dt.timedelta(minutes=k)) for k in range(3000) for d in range(5)]
    rows += [("c1", "webquotes", f"C{i}", "2026-02-16", "1D", 1.0, 1.0, 1.0, 1.0, 1, None, dt.datetime(2026, 3, 1)) for i in range(50)]
    df = spark.createDataFrame(rows, schema).repartition(8)
    out = landed_daily_bars(df)
    hot = sorted((r["ts_utc"].day, r["close"]) for r in out.where("symbol = '9001.HK'").collect())
    assert hot == [(16 + d, 2999.0) for d in range(5)]
    assert out.count() == 55


def test_broadcast_only_within_the_row_limit(spark):
    from equisieve.session import broadcast_if_small
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    hinted = big.join(broadcast_if_small(small, 10, limit=100), "k")._jdf.queryExecution().optimizedPlan().toString()
    plain = big.join(broadcast_if_small(small, 10, limit=5), "k")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in hinted.lower() and "broadcast" not in plain.lower()


def test_provider_latency_combines_map_side(spark, data_root):
    assert "partial_" in _plan(operations.provider_latency(spark, f"{data_root}/sf0.001"))


def test_landed_times_are_parsed_once(spark):
    """The parsed time is used by filters and columns alike; none of them parses the text again."""
    from equisieve.operators.bars import quarantined_rows, usable_daily_rows
    landed = spark.sql("SELECT 'b' AS batch_id, 'web' AS source, 'AB' AS code, '2026-02-16' AS time_key, '1D' AS timeframe, now() AS landed_at FROM range(3)")
    for rows in (usable_daily_rows(landed), quarantined_rows(landed)):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("try_cast(") <= 1


def test_landed_bars_of_fetch_windows(spark):
    """Only the days that a source was asked for are ordered by arrival, whatever else has landed."""
    from equisieve.operators.bars import landed_daily_bars
    landed = spark.sql("""SELECT 'b' AS batch_id, source, 'HK.00700' AS code, day AS time_key, '1D' AS timeframe, 1D AS open, 1D AS high, 1D AS low, 1D AS close,
        1L AS volume, 1D AS turnover, TIMESTAMP'2026-03-01' AS landed_at FROM VALUES ('web'), ('broker') AS s(source), VALUES ('2026-02-16'), ('2026-02-17'), ('2026-02-18') AS d(day)""")
    windows = spark.sql("SELECT '0700.HK' AS symbol, 'web' AS source, DATE'2026-02-17' AS window_start, DATE'2026-02-18' AS window_end")
    out = landed_daily_bars(landed, per_source=True, windows=windows)
    assert sorted((r["source"], str(r["day"])) for r in out.collect()) == [("web", "2026-02-17"), ("web", "2026-02-18")]
