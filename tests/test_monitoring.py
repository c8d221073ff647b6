"""Unusual quotes, the quota day by day, and trading days told apart from holidays."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import duckdb_over

from equisieve.operators import moves, trading_days
from equisieve.plans import monitoring
from equisieve.plans.common import daily_bars

BARS = "market string, symbol string, day date"
LOG = "symbol string, market string, provider string, rows_fetched long, window_end date"


def _weekdays(start: dt.date, end: dt.date) -> list[dt.date]:
    return [d for d in (start + dt.timedelta(i) for i in range((end - start).days + 1)) if d.weekday() < 5]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quote_ranks_are_near_the_exact_ones(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = {r[0]: r[1:] for r in duckdb_over(folder).execute(monitoring.QUOTE_MOVE_RANKS_SQL).fetchall()}
    found = {r[0]: tuple(r[1:]) for r in monitoring.quote_move_ranks(spark, folder).collect()}
    assert {k: v[:5] for k, v in found.items()} == {k: v[:5] for k, v in exact.items()}
    assert all(abs(found[k][5] - p) <= 0.01 if (p := exact[k][5]) is not None else found[k][5] is None for k in exact)


def test_history_holds_earlier_days_only(spark, data_root):
    """A later day's sketch, added to the stored ones, changes nothing for the days before it."""
    sketches = moves.return_sketches(daily_bars(spark, f"{data_root}/sf0.001"))
    days = spark.createDataFrame([("HK", dt.date(2024, 5, 6)), ("HK", dt.date(1999, 1, 1)), ("XX", dt.date(2024, 5, 6))], "market string, day date")
    whole = {tuple(r)[:2]: (r.n, r.cuts) for r in moves.returns_before(sketches, days).collect()}
    before = {tuple(r)[:2]: (r.n, r.cuts) for r in moves.returns_before(sketches.where("day < '2024-05-06'"), days).collect()}
    assert whole == before and whole["HK", dt.date(2024, 5, 6)][0] > 0
    assert whole["HK", dt.date(1999, 1, 1)] == whole["XX", dt.date(2024, 5, 6)] == (0, None)


def _gaps(spark, rows):
    bars = spark.createDataFrame(rows, BARS)
    calendar = trading_days.trading_calendar(bars)
    closed = sorted((r.market, r.day) for r in calendar.where("closed").collect())
    return closed, sorted(tuple(r)[1:] for r in trading_days.trading_day_gaps(bars, calendar).collect())


def test_holidays_are_not_gaps(spark):
    """Twelve series without bars on a Friday; one of them also lacks the days around it."""
    d = lambda day: dt.date(2024, 3, day)
    friday, days = d(8), _weekdays(d(1), d(20))
    rows = [("HK", f"S{i}", day) for i in range(12) for day in days if day != friday]
    rows = [r for r in rows if not (r[1] == "S3" and r[2] in (d(7), d(11), d(12)))]
    closed, gaps = _gaps(spark, rows)
    assert closed == [("HK", friday)]
    assert gaps == [("S3", d(7), d(12), 3, 1)]


def test_bars_on_closed_days_bound_a_span_but_break_no_run(spark):
    d = lambda day: dt.date(2024, 3, day)
    days = _weekdays(d(1), d(22))
    rows = [("HK", f"S{i}", day) for i in range(30) for day in days if day not in (d(6), d(13), d(20))]
    # These three trade on closed days: one begins and ends there, one has a bar inside its gap.
    rows += [("HK", "A", d(6)), ("HK", "A", d(8)), ("HK", "A", d(13)), ("HK", "B", d(11)), ("HK", "B", d(13)), ("HK", "B", d(15)), ("HK", "C", d(20))]
    rows += [("US", "A", d(1)), ("US", "A", d(6))]
    closed, gaps = _gaps(spark, rows)
    assert closed == [("HK", d(6)), ("HK", d(13)), ("HK", d(20))]
    assert gaps == [("A", d(4), d(5), 2, 0), ("A", d(7), d(7), 1, 0), ("A", d(11), d(12), 2, 0), ("B", d(12), d(14), 2, 1)]
