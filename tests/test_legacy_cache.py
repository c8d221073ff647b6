"""An old cache folder as other programs left it, imported into the history store."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from pathlib import Path

import pandas as pd
import pytest

from equisieve.operators import legacy as L
from equisieve.plans.legacy_cache import import_cache_folder


@pytest.fixture
def folder(scratch) -> Path:
    return Path(scratch, f"cache-{uuid.uuid4().hex[:8]}")


def _record(day: str, close, **more) -> dict:
    return {"timestamp": day, "symbol": "0700.HK", "market": "hk", "currency": "HKD", "timeframe": "1D", "close": close, **more}


def test_unreadable_table_and_empty_folder(spark, folder):
    assert import_cache_folder(spark, str(folder), f"{folder}-store").collect() == []
    (folder / "processed").mkdir(parents=True)
    (folder / "processed" / "bars.parquet").write_bytes(b"no Parquet file")
    assert [tuple(r) for r in import_cache_folder(spark, str(folder), f"{folder}-store").collect()] == [("processed/bars.parquet", "legacy_processed", False, 0, None, None)]


def test_only_arrays_of_objects_are_read(spark):
    record = '{"symbol": "A"}'
    bodies = {"[]": 0, f"[{record}]": 1, f" [{record}, {record}]\n": 2, record: None, "": None, "[5]": None, "[null]": None, f"[{record}, 5]": None,
              f"[{record}] more": None, f'[{record}],"x":1': None, f'[{record}],"records":[]': None, f"[{record}": None, f"[[{record}]]": None}
    files = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = {r.body: None if r.records is None else len(r.records) for r in L.with_records(files).collect()}
    assert found == bodies
