"""Bars of minutes and hours from quotes, put together from partial bars in any order.

A partial bar covers the quotes of one minute that arrived together. Partial bars of a minute, or
of an hour, merge into one whatever order they come in, so late quotes only ever add one more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names of the timeframes and the unit of time that each covers.
TIMEFRAMES = {"1M_BAR": "minute", "60M": "hour"}
PART_SCHEMA = (
    "code string, period timestamp, first struct<ts_utc: timestamp, snap_id: bigint, last: double>, "
    "final struct<ts_utc: timestamp, snap_id: bigint, last: double>, high double, low double, quotes bigint"
)


def partial_bars(quotes: DataFrame) -> DataFrame:
    """One partial bar per code and minute of ``quotes`` (code, ts_utc, snap_id, last)."""
    quote, order = F.struct("ts_utc", "snap_id", "last"), F.struct("ts_utc", "snap_id")
    return quotes.groupBy("code", F.date_trunc("minute", "ts_utc").alias("period")).agg(
        F.min_by(quote, order).alias("first"), F.max_by(quote, order).alias("final"),
        F.max("last").alias("high"), F.min("last").alias("low"), F.count("*").alias("quotes"),
    )


def merged_bars(parts: DataFrame, unit: str = "minute") -> DataFrame:
    """Partial bars merged to one per code and ``unit`` of time, in the same columns."""
    return parts.groupBy("code", F.date_trunc(unit, "period").alias("period")).agg(
        F.min("first").alias("first"), F.max("final").alias("final"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("quotes").alias("quotes"),
    )


def finished_bars(parts: DataFrame) -> DataFrame:
    """The bars of every timeframe: open and close are the prices of the first and last quote, ties by snapshot id."""
    minutes = merged_bars(parts)
    bars = None
    for timeframe, unit in TIMEFRAMES.items():
        rows = (minutes if unit == "minute" else merged_bars(minutes, unit)).select(
            "code", F.lit(timeframe).alias("timeframe"), F.col("period").alias("ts_utc"),
            F.col("first.last").alias("open"), "high", "low", F.col("final.last").alias("close"), "quotes",
        )
        bars = rows if bars is None else bars.unionByName(rows)
    return bars
