"""Specs that mix filter types, on price series made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from equisieve.operators.screen_specs import screen_by_spec
from equisieve.plans.markets import RISING_AT_FAIR_PRICE

REPORTS = "market string, symbol string, field string, quarter string, report_date date, report_id long, fiscal_year int, value double"


@pytest.fixture(scope="module")
def tables(spark):
    days = [d for i in range(80) if (d := dt.date(2025, 1, 6) + dt.timedelta(i)).weekday() < 5]
    closes = {
        "RISING": [10.0 + i for i in range(len(days))],
        "CHEAP": [20.0 + i for i in range(len(days))],
        "FALLING": [90.0 - i for i in range(len(days))],
        "DEAR": [10.0 + i for i in range(len(days))],
        "UNREPORTED": [10.0 + i for i in range(len(days))],
        "SHORT": [10.0 + i for i in range(6)],
        "NO_PRICE": [*[10.0 + i for i in range(len(days) - 1)], None],
    }
    rows = [("HK", s, d, dt.datetime(d.year, d.month, d.day), c, c, c, c, 1.0, 1.0) for s, values in closes.items() for d, c in zip(days, values)]
    kinds = "market string, symbol string, day date, ts_utc timestamp, open double, high double, low double, close double, volume double, turnover double"
    earnings = {"RISING": 12.0, "CHEAP": 5.0, "FALLING": 5.0, "DEAR": 45.0, "SHORT": 5.0, "NO_PRICE": 5.0}
    reports = [("HK", s, "pe_ratio", "ANNUAL", dt.date(2025, 1, 1), 1, 2024, v) for s, v in earnings.items()]
    return spark.createDataFrame(rows, kinds), spark.createDataFrame(reports, REPORTS)


def test_all_filters_must_hold_in_any_order(tables):
    for seed in range(2):
        spec = random.Random(seed).sample(RISING_AT_FAIR_PRICE, len(RISING_AT_FAIR_PRICE))
        found = {r.position: r.symbol for r in screen_by_spec(*tables, spec).collect()}
        assert found == {1: "CHEAP", 2: "RISING"}


def test_a_filter_can_only_add_its_value(tables):
    spec = [{"type": "simple", "stock_field": "CUR_PRICE", "filter_min": 60},
            {"type": "financial", "stock_field": "PE_RATIO", "filter_max": 1, "is_no_filter": True, "sort": "DESCEND"}]
    found = [(r.symbol, r.pe_ratio) for r in screen_by_spec(*tables, spec).orderBy("position").collect()]
    assert found == [("DEAR", 45.0), ("RISING", 12.0), ("CHEAP", 5.0), ("UNREPORTED", None)]


@pytest.mark.parametrize("spec", [
    [], [{"type": "rumour"}], [{}], [{"type": "simple", "stock_field": "MOOD"}],
    [{"type": "pattern", "stock_field": "MA_ALIGNMENT_LONG", "ktype": "K_CENTURY"}],
    [{"type": "pattern", "stock_field": "MA_ALIGNMENT_LONG", "sort": "ASCEND"}],
])
def test_specs_that_cannot_be_answered_are_errors(tables, spec):
    with pytest.raises(ValueError):
        screen_by_spec(*tables, spec)
