"""The bars that sync runs deliver: which bar of a day a run gets, and that long windows never gather on the driver."""

from __future__ import annotations
from equisieve.plans import operations

BAR = "CAST(day AS TIMESTAMP) AS ts_utc, day, close AS open, close AS high, close AS low, close, 1D AS volume, CAST(NULL AS DOUBLE) AS turnover, source"


def _bars(spark, values: str):
    return spark.sql(f"SELECT 'HK' AS market, '0700.HK' AS symbol, {BAR} FROM (SELECT CAST(day AS DATE) AS day, source, CAST(close AS DOUBLE) AS close FROM VALUES {values} AS t(day, source, close))")


def _log(spark):
    return spark.sql("""SELECT run_id, 'HK' AS market, '0700.HK' AS symbol, provider, status, true AS terminal, DATE'2018-01-01' AS window_start, DATE'2026-02-04' AS window_end
        FROM VALUES ('a', 'web', 'success'), ('b', 'web', 'failed'), ('c', 'none', 'success') AS t(run_id, provider, status)""")


def _tables(spark, folder) -> dict:
    tables = {
        "fetch_attempts": """SELECT 1L AS attempt_id, 'r' AS run_id, '0700.HK' AS symbol, 'HK' AS market, 'web' AS provider, 0 AS position, DATE'2018-01-01' AS window_start,
            DATE'2026-02-04' AS window_end, 1L AS rows_fetched, CAST(NULL AS STRING) AS error_type, CAST(NULL AS STRING) AS error_message,
            TIMESTAMP'2026-02-04 10:00:00' AS started_at, TIMESTAMP'2026-02-04 10:00:01' AS finished_at""",
        "vendor_bars": """SELECT 'b' AS batch_id, 'web' AS source, 'HK.00700' AS code, '2026-02-03' AS time_key, '1D' AS timeframe, 9D AS open, 9D AS high, 9D AS low, 9D AS close,
            200000L AS volume, 1D AS turnover, TIMESTAMP'2026-02-04 00:00:00' AS landed_at""",
    }
    for name, statement in tables.items():
        spark.sql(statement).write.parquet(f"{folder}/{name}.parquet")


def test_failover_parses_the_landed_rows_once(spark, tmp_path):
    _tables(spark, tmp_path)
    out = operations.source_failover(spark, str(tmp_path))
    assert [(r["close"], r["origin"]) for r in out.collect()] == [(9.0, "fetched")]
    final = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final and "Broadcast" not in final
