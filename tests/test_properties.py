"""Properties checked against brute-force Python over many random series at once:
missing days and gap runs, window merging, percentile ranks, global numbering and
the per-day landing dedupe. Each example is one Spark job over all its series."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from equisieve.operators import bars as B
from equisieve.operators import coverage as C
from equisieve.operators.ranking import RankSpec, global_row_number, percentile_ranks

BASE = dt.date(2026, 1, 1)
SETTINGS = settings(max_examples=4, deadline=None, derandomize=True, database=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _weekdays(a: dt.date, b: dt.date) -> list[dt.date]:
    return [a + dt.timedelta(days=k) for k in range((b - a).days + 1) if (a + dt.timedelta(days=k)).weekday() < 5]


series_days = st.lists(st.sets(st.integers(0, 70), min_size=1, max_size=30), min_size=1, max_size=25)


@SETTINGS
@given(series=series_days, lo=st.integers(0, 40), span=st.integers(0, 40))
def test_gaps_and_stored_days_partition_the_weekdays(spark, series, lo, span):
    start, end = BASE + dt.timedelta(days=lo), BASE + dt.timedelta(days=lo + span)
    rows = [("US", f"S{i}", BASE + dt.timedelta(days=d)) for i, days in enumerate(series) for d in days]
    bars = spark.createDataFrame(rows, "market string, symbol string, day date")
    got_days = {(r["symbol"], r["day"]) for r in C.missing_business_days(bars, str(start), str(end)).collect()}
    got_runs = {(r["symbol"], r["start_date"], r["end_date"], r["missing_days"]) for r in C.gap_windows(bars, str(start), str(end)).collect()}
    want_days, want_runs = set(), set()
    for i, days in enumerate(series):
        stored = {BASE + dt.timedelta(days=d) for d in days}
        missing = [d for d in _weekdays(start, end) if d not in stored]
        want_days |= {(f"S{i}", d) for d in missing}
        run: list[dt.date] = []
        for d in missing + [None]:
            if run and (d is None or _weekdays(run[-1], d)[1:] != [d]):
                want_runs.add((f"S{i}", run[0], run[-1], len(run)))
                run = []
            if d is not None:
                run.append(d)
    assert got_days == want_days
    assert got_runs == want_runs


window = st.tuples(st.integers(0, 60), st.integers(-3, 12), st.sampled_from(["gap_fill", "repair_only", "bootstrap"]))


@SETTINGS
@given(series=st.lists(st.lists(window, min_size=1, max_size=8), min_size=1, max_size=20))
def test_merge_windows_matches_a_sequential_merge(spark, series):
    rows = [("US", f"S{i}", BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + n), r)
            for i, ws in enumerate(series) for s, n, r in ws]
    df = spark.createDataFrame(rows, "market string, symbol string, start_date date, end_date date, reason string")
    got = {(r["symbol"], r["start_date"], r["end_date"], r["reasons"]) for r in C.merge_windows(df).collect()}
    want = set()
    for i, ws in enumerate(series):
        items = sorted((BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + n), r) for s, n, r in ws)
        merged: list[list] = []
        for s, e, r in items:
            if merged and s <= merged[-1][1] + dt.timedelta(days=1):
                merged[-1][1] = max(merged[-1][1], e)
                if r not in merged[-1][2]:
                    merged[-1][2].append(r)
            else:
                merged.append([s, e, [r]])
        want |= {(f"S{i}", s, e, "+".join(rs)) for s, e, rs in merged if s <= e}
    assert got == want


values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=1, max_size=60)


@SETTINGS
@given(vals=values, parts=st.integers(1, 5))
def test_percentile_ranks_match_average_rank(spark, vals, parts):
    df = spark.createDataFrame(list(enumerate(vals)), "k int, v double")
    got = {r["k"]: r["p"] for r in percentile_ranks(df, ["k"], [RankSpec("p", "v")], partitions=parts).collect()}
    present = sorted(v for v in vals if v is not None)
    for k, v in enumerate(vals):
        if v is None:
            assert got[k] == 0.0
        else:
            below, ties = sum(1 for x in present if x < v), present.count(v)
            assert abs(got[k] - (below + (ties + 1) / 2) / len(present)) < 1e-12


@SETTINGS
@given(keys=st.lists(st.tuples(st.sampled_from(["CN", "EU", "HK", "US"]), st.integers(0, 500)), min_size=1, max_size=80, unique=True),
       parts=st.integers(1, 6))
def test_global_row_number_matches_sorted_position(spark, keys, parts):
    df = spark.createDataFrame(keys, "market string, n int")
    got = [(r["market"], r["n"]) for r in global_row_number(df, [F.col("market"), F.col("n")], "rank", partitions=parts).orderBy("rank").collect()]
    assert got == sorted(keys)


landing = st.tuples(st.sampled_from(["AAPL", "HK.00700", "600519.SS"]), st.integers(0, 9), st.integers(0, 5), st.integers(0, 3))


@SETTINGS
@given(rows=st.lists(landing, min_size=1, max_size=60))
def test_landed_dedupe_keeps_the_latest_arrival(spark, rows):
    schema = ("batch_id string, source string, code string, time_key string, timeframe string, open double, high double, "
              "low double, close double, volume bigint, turnover double, landed_at timestamp")
    data = []
    for i, (code, day, landed, batch) in enumerate(rows):
        d = BASE + dt.timedelta(days=day)
        data.append((f"b{batch}", "webquotes", code, str(d), "1D", 1.0, 1.0, 1.0, float(i), 1, None,
                     dt.datetime(2026, 2, 1) + dt.timedelta(hours=landed)))
    got = {(r["symbol"], r["ts_utc"].date()): r["close"] for r in B.landed_daily_bars(spark.createDataFrame(data, schema)).collect()}
    symbol = {"AAPL": "AAPL", "HK.00700": "0700.HK", "600519.SS": "600519.SS"}
    best: dict = {}
    for r in data:
        d = dt.date.fromisoformat(r[3])
        if d.weekday() >= 5:
            continue
        key = (symbol[r[2]], d)
        order = (r[11], r[0])
        if key not in best or order > best[key][0]:
            best[key] = (order, {r[8]})
        elif order == best[key][0]:
            best[key][1].add(r[8])
    assert set(got) == set(best)
    for key, (_, closes) in best.items():
        assert got[key] in closes


def _brute_backfill(stored: set, start: dt.date, end: dt.date, floor: dt.date, repair: int, limit: int) -> set:
    rs, re, r = max(start, floor), end, max(repair, 0)
    if not stored:
        return {(rs, re, "bootstrap")} if rs <= re else set()
    m = max(stored)
    missing = [d for d in _weekdays(rs, min(m, re)) if d not in stored]
    if len(missing) > limit:
        return {(rs, re, "full_resync_due_to_gaps")} if rs <= re else set()
    windows = []
    run: list = []
    for d in missing + [None]:
        if run and (d is None or _weekdays(run[-1], d)[1:] != [d]):
            windows.append((run[0], run[-1], "gap_fill"))
            run = []
        if d is not None:
            run.append(d)
    if m >= re:
        windows.append((max(m - dt.timedelta(days=r), rs), re, "repair_only"))
    else:
        windows.append((min(m - dt.timedelta(days=r - 1), rs), re, "repair_and_append"))
    merged: list = []
    for s, e, why in sorted(windows):
        if merged and s <= merged[-1][1] + dt.timedelta(days=1):
            merged[-1][1] = max(merged[-1][1], e)
            if why not in merged[-1][2]:
                merged[-1][2].append(why)
        else:
            merged.append([s, e, [why]])
    return {(s, e, "+".join(w)) for s, e, w in merged if s <= e}


@SETTINGS
@given(series=st.lists(st.sets(st.integers(0, 90), max_size=40), min_size=1, max_size=15),
       start=st.integers(-10, 60), span=st.integers(0, 80), repair=st.integers(-1, 20), limit=st.integers(0, 30))
def test_backfill_plan_matches_the_window_rules(spark, series, start, span, repair, limit):
    from equisieve.plans.operations import plan_backfill

    floor = BASE + dt.timedelta(days=5)
    lo, hi = BASE + dt.timedelta(days=start), BASE + dt.timedelta(days=start + span)
    names = [f"S{i}" for i in range(len(series))]
    assignments = spark.createDataFrame([(n, "US", n, "webquotes", []) for n in names],
                                        "symbol string, market string, store_symbol string, provider string, fallback_providers array<string>")
    rows = [("US", f"S{i}", BASE + dt.timedelta(days=d)) for i, days in enumerate(series) for d in days
            if (BASE + dt.timedelta(days=d)).weekday() < 5]
    bars = spark.createDataFrame(rows, "market string, symbol string, day date")
    out = plan_backfill(assignments, bars, start=str(lo), end=str(hi), bootstrap=str(floor), repair_days=repair, max_gap_days=limit)
    got = {}
    for r in out.collect():
        got.setdefault(r["symbol"], set()).add((r["start_date"], r["end_date"], r["reason"]))
    for i, days in enumerate(series):
        stored = {BASE + dt.timedelta(days=d) for d in days if (BASE + dt.timedelta(days=d)).weekday() < 5}
        assert got.get(f"S{i}", set()) == _brute_backfill(stored, lo, hi, floor, repair, limit), f"S{i}"


def _pad5(x: str) -> str:
    return x if len(x) >= 5 else "0" * (5 - len(x)) + x


def _digits_only(x: str) -> bool:
    return x != "" and all(c in "0123456789" for c in x)


def _broker(symbol: str, market: str) -> str:
    s, m = symbol.strip(" \t"), market.strip(" \t").upper()
    if s == "" or s.startswith(m + "."):
        return s
    if "." not in s:
        return "HK." + _pad5(s) if m == "HK" and _digits_only(s) else f"{m}.{s}"
    left, right = s.split(".", 1)
    left, right = left.strip(" \t"), right.strip(" \t").upper()
    if m == "HK":
        return "HK." + _pad5(left if _digits_only(left) else right)
    if m == "CN":
        return ("SH" if right in ("SS", "SH") else "SZ" if right == "SZ" else right) + "." + left
    if m == "US":
        return "US." + left
    if m == "EU":
        return f"{right}.{left}"
    return f"{m}.{left}"


def _ticker(symbol: str, market: str) -> str:
    s, m = symbol.strip(" \t").upper(), market.strip(" \t").upper()
    if m == "US":
        return s[3:] if s.startswith("US.") else s
    if m == "HK":
        digits = "".join(c for c in s if c in "0123456789")
        if digits:
            return (digits if len(digits) >= 4 else "0" * (4 - len(digits)) + digits) + ".HK"
        return s if s.endswith(".HK") else s + ".HK"
    if m == "CN":
        left, right = (s.split(".", 1) + [""])[:2]
        if right in ("SS", "SH"):
            return left + ".SS"
        if right == "SZ":
            return left + ".SZ"
        if left.startswith("6"):
            return left + ".SS"
        if left.startswith(("0", "3")):
            return left + ".SZ"
    return s


def _from_broker(code: str) -> tuple[str, str]:
    t = code.strip(" \t").upper()
    if "." not in t:
        return "", t
    left, right = t.split(".", 1)
    market = "CN" if left in ("SH", "SZ") else left
    if left == "HK":
        digits = "".join(c for c in right if c in "0123456789")
        if not digits:
            return market, t
        return market, (digits[1:] if len(digits) == 5 and digits.startswith("0") else digits) + ".HK"
    if left in ("SH", "SS"):
        return market, right + ".SS"
    if left == "SZ":
        return market, right + ".SZ"
    return market, right


symbols = st.text(alphabet="0123456789ABHKSZDEUahksz. \t", max_size=9)
markets = st.sampled_from(["HK", "CN", "US", "EU", "JP", "hk", " cn ", "\tUS"])
