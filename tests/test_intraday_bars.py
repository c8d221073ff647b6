"""Minute and hourly bars from a stream that stops, repeats a batch and gets late quotes."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from pathlib import Path

import pytest

from equisieve.operators.intraday import finished_bars, partial_bars
from equisieve.operators.quotes import priced_quotes
from equisieve.streaming import intraday

SNAPS = "snap_id bigint, code string, update_time string, bid_price double, ask_price double, last_price double, delayed boolean, source string"


@pytest.fixture
def folders(scratch):
    root = f"{scratch}/intraday-{uuid.uuid4().hex[:8]}"
    return f"{root}/landing", f"{root}/bars", f"{root}/checkpoint"


def _rows(table):
    return sorted(tuple(r) for r in table.collect())


def _snaps(spark, numbers):
    rows = []
    for i in numbers:
        at = random.Random(i)
        time = dt.datetime(2026, 2, 26, 23, 50) + dt.timedelta(seconds=at.randrange(1500))
        rows.append((i, at.choice(["HK.00700", "00700", "US.A"]), f"{time}Z", None, None, float(at.randrange(9)), True, "brokergw"))
    return spark.createDataFrame(rows, SNAPS)


def test_restart_repeated_batch_and_late_quotes(spark, folders):
    landing, table, checkpoint = folders
    whole = lambda n: _rows(finished_bars(partial_bars(priced_quotes(_snaps(spark, range(n))))))
    for start in (0, 100, 200):
        _snaps(spark, range(start, start + 100)).coalesce(1).write.mode("append").parquet(landing)
    assert _rows(intraday.run_intraday_bars(spark, *folders, max_files_per_trigger=1)) == whole(300)
    # As after a stop between a batch's write and its commit: the batch runs again.
    last = max(Path(checkpoint, "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    assert _rows(intraday.run_intraday_bars(spark, *folders, max_files_per_trigger=1)) == whole(300)
    intraday.merge_parts(spark, table)
    assert _rows(intraday.intraday_bars(spark, table)) == whole(300)
    _snaps(spark, range(300, 400)).coalesce(1).write.mode("append").parquet(landing)
    assert _rows(intraday.run_intraday_bars(spark, *folders)) == whole(400)
    intraday.merge_parts(spark, table)
    intraday.merge_parts(spark, table)
    assert _rows(intraday.intraday_bars(spark, table)) == whole(400)
    one_day = intraday.intraday_bars(spark, table, start="2026-02-27", end="2026-02-27")
    assert _rows(one_day) == [r for r in whole(400) if r[2].day == 27]


def test_open_and_close_follow_time_then_id(spark):
    time = "2026-02-26 10:00:30"
    rows = [(5, "US.A", time, None, None, 5.0, None, "b"), (3, "US.A", time, None, None, 3.0, None, "b"), (9, "us.a ", "2026-02-26 10:00:31", None, None, 4.0, None, "b"),
            (1, "US.A", None, None, None, 99.0, None, "b"), (2, "US.A", time, None, None, float("nan"), None, "b")]
    bars = _rows(finished_bars(partial_bars(priced_quotes(spark.createDataFrame(rows, SNAPS)))))
    assert bars == [("US.A", "1M_BAR", dt.datetime(2026, 2, 26, 2, 0), 3.0, 5.0, 3.0, 4.0, 3), ("US.A", "60M", dt.datetime(2026, 2, 26, 2, 0), 3.0, 5.0, 3.0, 4.0, 3)]


def test_nothing_landed_yet(spark, folders):
    assert _rows(intraday.intraday_bars(spark, folders[1])) == []
    intraday.merge_parts(spark, folders[1])
