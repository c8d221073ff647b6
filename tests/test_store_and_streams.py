"""The history store and the two streams: merges keep one bar per key, reruns change
nothing, untouched series survive, and a restarted stream neither drops nor doubles rows."""

from __future__ import annotations

import datetime as dt
import threading
import uuid


from equisieve.plans.history import sync_landed_bars
from equisieve.streaming.bars import start_bars_upsert, stream_state
from equisieve.streaming.quotes import run_quotes_latest

VENDOR_SCHEMA = ("batch_id string, source string, code string, time_key string, timeframe string, open double, high double, "
                 "low double, close double, volume bigint, turnover double, landed_at timestamp")
BARS_SCHEMA = "market string, symbol string, ts_utc timestamp, currency string, close double, source string, landed_at timestamp"


def _folder(scratch: str, label: str) -> str:
    return f"{scratch}/{label}-{uuid.uuid4().hex[:8]}"


def _landed(spark, code, day, close, landed):
    return spark.createDataFrame([("b-" + landed.isoformat(), "webquotes", code, day, "1D", close, close, close, close, 10, None, landed)],
                                 VENDOR_SCHEMA)


def test_bars_stream_restart_neither_drops_nor_doubles(spark, scratch):
    landing, store, ckpt = _folder(scratch, "landing"), _folder(scratch, "store"), _folder(scratch, "ckpt")
    _landed(spark, "AAPL", "2026-02-16", 1.0, dt.datetime(2026, 2, 17)).write.mode("append").parquet(landing)
    _landed(spark, "AAPL", "2026-02-17", 2.0, dt.datetime(2026, 2, 18)).write.mode("append").parquet(landing)
    start_bars_upsert(spark, landing, store, ckpt, max_files_per_trigger=1).awaitTermination()
    first = sorted(tuple(r) for r in stream_state(spark, store).collect())
    start_bars_upsert(spark, landing, store, ckpt, max_files_per_trigger=1).awaitTermination()
    assert sorted(tuple(r) for r in stream_state(spark, store).collect()) == first
    # A correction landed weeks late replaces the earlier bar; no watermark drops it.
    _landed(spark, "AAPL", "2026-02-16", 9.0, dt.datetime(2026, 3, 30)).write.mode("append").parquet(landing)
    start_bars_upsert(spark, landing, store, ckpt, max_files_per_trigger=1).awaitTermination()
    closes = sorted((r["ts_utc"].day, r["close"]) for r in stream_state(spark, store).collect())
    assert closes == [(16, 9.0), (17, 2.0)]


def test_quotes_stream_keeps_latest_per_code(spark, scratch):
    landing, table, ckpt = _folder(scratch, "landing"), _folder(scratch, "latest"), _folder(scratch, "ckpt")
    schema = "snap_id bigint, code string, update_time string, bid_price double, ask_price double, last_price double, delayed boolean, source string"
    rows = [(1, "HK.00700", "2026-02-27 10:00:00", 10.0, 10.2, 10.1, False, "brokergw"),
            (2, " hk.00700 ", "2026-02-27T02:00:00Z", 10.3, 10.1, 10.2, None, "brokergw"),
            (3, "HK.00700", "", 1.0, 1.0, 1.0, False, "brokergw"),
            (4, "US.AAPL", "2026-02-27 09:00:00", None, 5.0, float("nan"), True, "brokergw")]
    for r in rows:
        spark.createDataFrame([r], schema).write.mode("append").parquet(landing)
    out = {r["code"]: r for r in run_quotes_latest(spark, landing, table, ckpt, max_files_per_trigger=1).collect()}
    assert out["HK.00700"]["snap_id"] == 2 and out["HK.00700"]["crossed"] is True
    assert out["US.AAPL"]["spread"] is None and out["US.AAPL"]["last"] is None
    again = {r["code"]: r["snap_id"] for r in run_quotes_latest(spark, landing, table, ckpt, max_files_per_trigger=1).collect()}
    assert again == {"HK.00700": 2, "US.AAPL": 4}


def test_sync_reports_only_its_own_quarantine(spark, scratch):
    store = _folder(scratch, "store")
    bad = spark.createDataFrame([("b1", "webquotes", "AAPL", "2026/02/16", "1D", 1.0, 1.0, 1.0, 1.0, 1, None, dt.datetime(2026, 2, 17))],
                                VENDOR_SCHEMA)
    assert sync_landed_bars(spark, bad, store).quarantined_rows == 1
    assert sync_landed_bars(spark, bad.union(bad), store).quarantined_rows == 2
    assert spark.read.parquet(f"{store}/quarantine").count() == 3
