"""Raw bar rows from any source into the common schema.

A source hands over whatever columns it has; these functions pick the time
column, parse times leniently (a bad value becomes null and the row is kept),
fill absent columns with defaults and drop everything else, so sources of
different shapes meet in one ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equisieve.functions.calendar import is_weekday, parse_iso_utc
from equisieve.functions.text import nan_to_null, strip, upper_strip

# Candidate time columns, in order of preference.
TIME_COLUMNS = ["ts_utc", "time_key", "timestamp", "ts", "datetime"]
BAR_NUMBERS = ["open", "high", "low", "close", "volume", "turnover"]
TEXT_DEFAULTS = {"symbol": "UNKNOWN", "market": "UNKNOWN", "currency": "UNKNOWN", "timeframe": "1D", "adjustment": "forward", "quality_flags": ""}


def _time(df: DataFrame) -> Column:
    """The first time column that exists, as UTC; text is parsed as ISO (no zone means UTC)."""
    for name in TIME_COLUMNS:
        if name in df.columns:
            field = df.schema[name].dataType
            if isinstance(field, (T.TimestampType, T.TimestampNTZType)):
                return F.col(name).cast("timestamp")
            if isinstance(field, T.DateType):
                return F.to_timestamp(F.col(name))
            return parse_iso_utc(F.col(name).cast("string"))
    return F.lit(None).cast("timestamp")


def _text(df: DataFrame, name: str) -> Column:
    default = F.lit(TEXT_DEFAULTS[name])
    return F.coalesce(F.col(name).cast("string"), default) if name in df.columns else default


def _number(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        return F.lit(None).cast("double")
    return nan_to_null(F.col(name).try_cast("double"))


def _source(df: DataFrame, source: str) -> Column:
    if "source" not in df.columns:
        return F.lit(source)
    given = strip(F.col("source").cast("string"))
    return F.when(F.coalesce(given, F.lit("")) == "", F.lit(source)).otherwise(F.col("source"))


def daily_calendar(bars: DataFrame) -> DataFrame:
    """For daily (``1D``, any case) rows: floor the time to UTC midnight and drop Saturdays and
    Sundays. Other timeframes pass unchanged; rows with a null time are kept."""
    daily = F.upper(F.coalesce(F.col("timeframe"), F.lit("1D"))) == "1D"
    floored = bars.withColumn("ts_utc", F.when(daily, F.date_trunc("day", "ts_utc")).otherwise(F.col("ts_utc")))
    keep = ~daily | F.col("ts_utc").isNull() | is_weekday(F.to_date("ts_utc"))
    return floored.where(keep)


def normalize_bars(raw: DataFrame, source: str, symbol_col: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw bar rows to the 14-column bar schema, then the daily calendar.

    ``symbol_col`` names the column holding the symbol when it is not
    ``symbol``. Absent or null text becomes UNKNOWN (symbol, market,
    currency), ``1D``, ``forward`` and '' (flags); an absent or empty source
    takes ``source``. Market and currency are upper-cased. Unparsable times and
    numbers become null. The columns ``keep`` are carried along at the end.
    """
    df = raw.withColumnRenamed(symbol_col, "symbol") if symbol_col and symbol_col != "symbol" else raw
    rows = df.select(
        _time(df).alias("ts_utc"), _text(df, "symbol").alias("symbol"),
        *[upper_strip(_text(df, c)).alias(c) for c in ["market", "currency"]],
        *[_text(df, c).alias(c) for c in ["timeframe", "adjustment"]],
        *[_number(df, c).alias(c) for c in BAR_NUMBERS],
        _source(df, source).alias("source"),
        _text(df, "quality_flags").alias("quality_flags"),
        *keep,
    )
    return daily_calendar(rows)
