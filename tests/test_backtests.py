"""Past selections, forecasts and fundamentals must use nothing that came later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from equisieve.operators import backtest, features, selection
from equisieve.operators.forecast import forecast_returns, forecasts_at_every_bar
from equisieve.operators.fundamentals import with_reports_as_of
from equisieve.plans.common import daily_bars
from equisieve.session import stage


@pytest.fixture(scope="module")
def bars(spark, data_root):
    return stage(daily_bars(spark, f"{data_root}/odd"), "backtest-bars")


def _picks(ranked, last_day):
    rows = ranked.where((F.col("day") <= F.lit(last_day)) & (F.col("rank") <= 20))
    return sorted(tuple(r) for r in rows.select("day", "rank", "market", "symbol", "score").collect())


def test_later_bars_never_change_earlier_picks(bars):
    day = dt.date(2024, 6, 3)
    seen_then = backtest.ranked_days(bars.where(F.col("day") <= F.lit(day)))
    picks = _picks(seen_then, day)
    assert picks and picks == _picks(backtest.ranked_days(bars), day)


def test_last_day_ranks_as_the_live_selection(bars):
    """When every series ends on one day, that day's ranking is the one the live job gives."""
    day = bars.agg(F.max("day")).first()[0]
    current = bars.join(bars.where(F.col("day") == F.lit(day)).select("market", "symbol"), ["market", "symbol"], "left_semi")
    live = selection.top_candidates(selection.with_forecast(features.latest_features(current), None))
    expected = [tuple(r) for r in live.orderBy("rank").select("rank", "symbol", "score").collect()]
    replayed = backtest.ranked_days(current).where((F.col("day") == F.lit(day)) & (F.col("rank") <= 20))
    assert [tuple(r) for r in replayed.orderBy("rank").select("rank", "symbol", "score").collect()] == expected


def test_forecast_at_a_bar_equals_a_fit_of_the_bars_up_to_it(bars):
    sliding = forecasts_at_every_bar(bars)
    for day in (dt.date(2018, 1, 5), dt.date(2021, 3, 12), dt.date(2025, 11, 28)):
        on_day = bars.where(F.col("day") == F.lit(day)).select("market", "symbol")
        fitted = forecast_returns(bars.where(F.col("day") <= F.lit(day))).join(on_day, ["market", "symbol"], "left_semi")
        expected = {(r.market, r.symbol): r.forecast_return_5d for r in fitted.collect()}
        found = sliding.where((F.col("day") == F.lit(day)) & F.col("forecast_return_5d").isNotNull()).collect()
        assert {(r.market, r.symbol): pytest.approx(r.forecast_return_5d, rel=1e-9, abs=1e-12) for r in found} == expected


def test_forecast_counts_bars_without_a_price(spark):
    rows = [("US", "A", dt.date(2024, 1, d), close) for d, close in [(1, 10.0), (2, None), (3, 0.0), (4, 20.0), (5, 40.0)]]
    found = forecasts_at_every_bar(spark.createDataFrame(rows, "market string, symbol string, day date, close double"))
    values = [r.forecast_return_5d for r in found.orderBy("day").collect()]
    assert values[:4] == [None] * 4 and values[4] > 0


REPORTS = "market string, symbol string, report_date date, report_id bigint, field string, value double"


def _as_of(spark, reports, days):
    rows = spark.createDataFrame([("US", "A", d, 1.0) for d in days], "market string, symbol string, day date, close double")
    found = with_reports_as_of(rows, spark.createDataFrame(reports, REPORTS), ["eps", "roe"])
    return [(r.eps, r.roe, r.close) for r in found.orderBy("day").collect()]


def test_reports_count_from_their_own_date(spark):
    d = lambda day: dt.date(2024, 3, day)
    reports = [
        ("US", "A", d(5), 1, "eps", 1.0), ("US", "A", d(10), 7, "eps", 2.0), ("US", "A", d(10), 6, "eps", 9.0),
        ("US", "A", d(15), 2, "eps", None), ("US", "A", d(20), 3, "eps", float("nan")), ("US", "A", d(25), 4, "eps", 3.0),
        ("US", "A", d(12), 5, "roe", 0.5), ("US", "A", d(12), 8, "sales", 4.0), ("US", "B", d(1), 9, "roe", 8.0),
    ]
    found = _as_of(spark, reports, [d(4), d(5), d(9), d(10), d(15), d(21), d(25)])
    assert [f[0] for f in found] == [None, 1.0, 1.0, 2.0, None, None, 3.0]
    assert [f[1] for f in found] == [None, None, None, None, 0.5, 0.5, 0.5]
    assert _as_of(spark, [], [d(4)]) == [(None, None, 1.0)]


def test_rank_correlation_of_a_day(spark):
    """Volume orders four series as their next returns do, apart from one swap and one tie."""
    day = lambda n: dt.date(2024, 1, n)
    rows = [
        ("US", s, day(n), 100.0 if n < 6 else 100.0 + gain, float(volume))
        for s, volume, gain in [("A", 1, 1.0), ("B", 3, 2.0), ("C", 2, 3.0), ("D", 4, 4.0), ("E", 4, 4.0)] for n in range(1, 7)
    ]
    bars = spark.createDataFrame(rows, "market string, symbol string, day date, close double, volume double")
    found = backtest.daily_rank_correlations(bars).collect()
    # Ranks 1, 3, 2, 4.5, 4.5 against 1, 2, 3, 4.5, 4.5. No other factor varies on the first day.
    assert [(r.day, r.factor, r.cases, r.ic) for r in found] == [(day(1), "volume", 5, pytest.approx(8.5 / 9.5, abs=1e-10))]
    assert backtest.monthly_evidence(backtest.daily_rank_correlations(bars.limit(0))).count() == 0
