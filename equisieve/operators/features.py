"""Per-series features over daily bars: return, moving-average gap, volatility.

All frames count rows, not calendar days. Every window here shares one
specification, partitioned by series and ordered by day, so Spark sorts each
series once. A daily series holds at most one row per weekday, so a partition
of the window never exceeds a few thousand rows whatever the market's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["market", "symbol"]


def series_window(order: str = "day") -> Window:
    return Window.partitionBy(*SERIES).orderBy(order)


def frame(rows: int, order: str = "day") -> Window:
    """The current row and the ``rows - 1`` rows before it in the series."""
    return series_window(order).rowsBetween(1 - rows, 0)


def full_mean(col: str, rows: int, order: str = "day") -> Column:
    """Mean over a full frame of ``rows`` non-null values, else null."""
    w = frame(rows, order)
    return F.when(F.count(col).over(w) == rows, F.avg(col).over(w))


def with_ret_1d(bars: DataFrame, order: str = "day") -> DataFrame:
    """ret_1d = close / previous row's close - 1; null without both or when the previous is 0."""
    prev = F.lag("close").over(series_window(order))
    return bars.withColumn("ret_1d", F.try_divide(F.col("close"), prev) - 1)


def with_features(bars: DataFrame, order: str = "day") -> DataFrame:
    """Adds ret_1d, sma_3_gap and volatility_3 to every bar."""
    w3 = frame(3, order)
    out = with_ret_1d(bars, order)
    out = out.withColumn(
        "sma_3_gap", F.try_divide(F.col("close"), full_mean("close", 3, order)) - 1
    )
    return out.withColumn(
        "volatility_3",
        F.when(F.count("ret_1d").over(w3) == 3, F.stddev_samp("ret_1d").over(w3)),
    )


def forward_return(bars: int = 5, order: str = "day") -> Column:
    """Close of the ``bars``-th later bar of the series / this close - 1; null without both or when this one is 0."""
    return F.try_divide(F.lead("close", bars).over(series_window(order)), F.col("close")) - 1


def last_per_series(df: DataFrame, order: str = "day") -> DataFrame:
    """The last row of each series, found on the same sort as the features."""
    nxt = F.lead(order).over(series_window(order))
    return df.withColumn("_next", nxt).where(F.col("_next").isNull()).drop("_next")


def latest_features(bars: DataFrame) -> DataFrame:
    """One row per series: its last bar with ret_1d, sma_3_gap and volatility_3."""
    return last_per_series(with_features(bars)).select(
        "market", "symbol", "day", "ts_utc", "currency", "close", "volume", "turnover",
        "ret_1d", "sma_3_gap", "volatility_3",
    )


def latest_features_with_totals(bars: DataFrame) -> DataFrame:
    """``latest_features`` plus each series' bar count (``series_bars``) and first day
    (``first_day``), computed in the same partitioned pass; the last day is ``day``."""
    whole = Window.partitionBy(*SERIES)
    rows = with_features(bars).withColumn("series_bars", F.count("*").over(whole)).withColumn("first_day", F.min("day").over(whole))
    return last_per_series(rows).select(
        "market", "symbol", "day", "ts_utc", "currency", "close", "volume", "turnover",
        "ret_1d", "sma_3_gap", "volatility_3", "series_bars", "first_day",
    )


def bars_as_of(bars: DataFrame, as_of: str | None) -> DataFrame:
    """Bars on or before ``as_of`` (all bars when it is None)."""
    if as_of is None:
        return bars
    return bars.where(F.col("day") <= F.lit(as_of).cast("date"))
