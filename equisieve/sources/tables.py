"""Explicit schemas for the raw input tables and a reader that applies them.

Schemas are declared, never inferred: identifiers keep leading zeros and a
scan over millions of files does not sample them for types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "watchlist": _schema(("symbol", S), ("market", S), ("currency", S), ("tags", S)),
    "code_lists": _schema(("entry_id", L), ("list_name", S), ("position", I), ("code", S), ("name", S)),
    "vendor_bars": _schema(
        ("batch_id", S), ("source", S), ("code", S), ("time_key", S), ("timeframe", S),
        ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L), ("turnover", D), ("landed_at", TS),
    ),
    "legacy_files": _schema(("file_id", L), ("path", S), ("body", S)),
    "legacy_processed": _schema(
        ("ts_utc", TS), ("symbol", S), ("market", S), ("currency", S), ("timeframe", S),
        ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D), ("turnover", D),
    ),
    "quote_snaps": _schema(
        ("snap_id", L), ("code", S), ("update_time", S), ("bid_price", D), ("ask_price", D),
        ("last_price", D), ("delayed", B), ("source", S),
    ),
    "corp_actions": _schema(("action_id", L), ("market", S), ("symbol", S), ("ex_date", DT), ("factor", D), ("kind", S)),
    "fundamentals": _schema(
        ("report_id", L), ("market", S), ("symbol", S), ("quarter", S), ("fiscal_year", I),
        ("report_date", DT), ("field", S), ("value", D),
    ),
    "plates": _schema(("plate_code", S), ("plate_name", S), ("market", S), ("symbol", S)),
    "fetch_attempts": _schema(
        ("attempt_id", L), ("run_id", S), ("symbol", S), ("market", S), ("provider", S), ("position", I),
        ("window_start", DT), ("window_end", DT), ("rows_fetched", L), ("error_type", S),
        ("error_message", S), ("started_at", TS), ("finished_at", TS),
    ),
    "health_probes": _schema(
        ("probe_id", L), ("provider", S), ("supports_history_bars", B), ("available", B),
        ("requires_network", B), ("notes", S), ("checked_at", TS),
    ),
    "provider_routes": _schema(
        ("provider", S), ("kind", S), ("enabled", B), ("allowed_markets", T.ArrayType(S)),
        ("datasets", T.ArrayType(S)), ("dataset", S), ("market", S), ("position", I),
    ),
}


# Tables that users write by hand, whose columns are checked before reading.
REQUIRED_COLUMNS = {"watchlist": ("symbol", "market", "currency", "tags")}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    path = table_path(data_dir, name)
    if name in REQUIRED_COLUMNS:
        # Under a declared schema a missing column would arrive as nulls.
        missing = [c for c in REQUIRED_COLUMNS[name] if c not in spark.read.parquet(path).columns]
        if missing:
            raise ValueError(f"{name} lacks required columns: {missing}")
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


def read_watchlist_csv(spark: SparkSession, path: str) -> DataFrame:
    """A watchlist kept as CSV with a header: every column read as text, so symbols keep
    their leading zeros and nothing is inferred. Cleaning is ``clean_watchlist``'s job."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)
