"""Each instrument must be told the first thing that stops it."""

from __future__ import annotations

import datetime as dt

from equisieve.operators.selection import screening_outcomes

FEATURES = "market string, symbol string, day date, close double, volume double, ret_1d double, volatility_3 double"


def test_first_obstacle_is_named(spark):
    day = dt.date(2024, 1, 2)
    series = [
        ("US", "A", 50.0, 1e6, 0.1, 0.1), ("HK", "LOW", 1.0, 5.0, 0.1, 0.9), ("HK", "NOPRICE", None, 1e6, 0.1, 0.1),
        ("HK", "THIN", 50.0, 5.0, 0.1, 0.9), ("HK", "WILD", 50.0, 1e6, 0.1, 0.9), ("HK", "BEST", 50.0, 3e6, 0.3, None),
        ("HK", "UNASKED", 50.0, 2e6, 0.2, 0.1), ("HK", "LAST", 50.0, 1e6, 0.1, 0.1),
    ]
    features = spark.createDataFrame([(m, s, day, *rest) for m, s, *rest in series], FEATURES)
    asked = [(s, m, s, None) for m, s, *_ in series if s != "UNASKED"]
    asked += [("best", "HK", "BEST", None), ("GONE", "HK", "GONE", None), ("BEST", "JP", "BEST", "no_route_for_market")]
    routed = spark.createDataFrame(asked, "symbol string, market string, ticker string, reason string")
    found = {(r.market, r.symbol): (r.outcome, r.position) for r in screening_outcomes(routed, features, top_n=2).collect()}
    assert found == {
        ("US", "A"): ("market", None), ("HK", "LOW"): ("close", None), ("HK", "NOPRICE"): ("close", None),
        ("HK", "THIN"): ("volume", None), ("HK", "WILD"): ("volatility", None), ("HK", "BEST"): ("picked", 1),
        ("HK", "best"): ("picked", 1), ("HK", "LAST"): ("not_in_top", 3), ("HK", "GONE"): ("no_bars", None),
        ("JP", "BEST"): ("unrouted", None),
    }
