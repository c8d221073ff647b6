"""Versions of bars must give back the history of any past moment."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from equisieve.operators.bars import landed_daily_bars
from equisieve.operators.versions import VALUE_COLUMNS, bar_versions, history_as_of
from equisieve.plans.common import load
from equisieve.session import stage

LANDED = (
    "batch_id string, source string, code string, time_key string, timeframe string, landed_at timestamp, "
    "open double, high double, low double, close double, volume bigint, turnover double"
)


def _landed(spark, rows):
    """Rows of one bar, given by landing time, batch and close."""
    full = [(b, "s", "HK.00700", "2024-01-02", "1D", at, 1.0, 1.0, 1.0, close, 5, None) for at, b, close in rows]
    return spark.createDataFrame(full, LANDED)


def test_only_changes_begin_versions(spark):
    at = lambda month, day: dt.datetime(2024, month, day)
    rows = [
        (at(1, 3), "a", 10.0), (at(1, 4), "b", 10.0), (at(2, 1), "c", 10.0), (at(2, 1), "c", 10.0),
        (at(2, 2), "e", 11.0), (at(2, 2), "d", 10.0), (at(3, 1), "f", 10.0), (at(3, 2), "g", float("nan")),
        (at(4, 1), "h", None), (at(4, 2), "i", 10.0), (None, "j", 12.0),
    ]
    for given in (rows, rows[::-1]):
        found = bar_versions(_landed(spark, given)).orderBy("version").collect()
        assert [(r.version, r.close, r.valid_from, r.valid_to) for r in found] == [
            (1, 10.0, at(1, 3), at(2, 2)), (2, 11.0, at(2, 2), at(3, 1)), (3, 10.0, at(3, 1), at(3, 2)),
            (4, None, at(3, 2), at(4, 2)), (5, 10.0, at(4, 2), None),
        ]
        assert {(r.market, r.symbol) for r in found} == {("HK", "0700.HK")}
    assert bar_versions(_landed(spark, [])).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.3, 0.8, 1.0])
def test_history_as_it_stood(spark, data_root, share):
    landed = load(spark, f"{data_root}/odd", "vendor_bars")
    moment = landed.select(F.timestamp_seconds(F.percentile(F.unix_timestamp("landed_at"), share).cast("long"))).first()[0]
    columns = ["market", "symbol", "ts_utc", *VALUE_COLUMNS]
    then = stage(landed_daily_bars(landed.where(F.col("landed_at") <= F.lit(moment))).select(*columns), "history-then")
    shown = stage(history_as_of(bar_versions(landed), moment), "history-shown")
    assert then.count() > 0
    assert then.exceptAll(shown).count() == 0 and shown.exceptAll(then).count() == 0
