"""A log-linear trend forecast per series, computed with built-in regression aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MODEL_NAME = "loglinear_20"


def forecast_returns(bars: DataFrame, lookback: int = 20, horizon: int = 5, min_points: int = 3) -> DataFrame:
    """Slope of ln(close) on bar number over each series' last ``lookback`` bars.

    Bars are numbered 1..n from the oldest of the window; only closes above 0
    are points. With at least ``min_points`` points the forecast is
    ``exp(horizon * slope) - 1``; otherwise the series has no row.
    """
    newest_first = Window.partitionBy("market", "symbol").orderBy(F.col("day").desc())
    recent = bars.withColumn("_age", F.row_number().over(newest_first)).where(F.col("_age") <= lookback)
    counted = recent.withColumn("_n", F.count("*").over(Window.partitionBy("market", "symbol")))
    points = counted.where(F.col("close") > 0).select(
        "market", "symbol", (F.col("_n") - F.col("_age") + 1).cast("double").alias("x"), F.ln("close").alias("y")
    )
    fit = points.groupBy("market", "symbol").agg(F.count("*").alias("_pts"), F.regr_slope("y", "x").alias("_slope"))
    return fit.where((F.col("_pts") >= min_points) & F.col("_slope").isNotNull()).select(
        "market", "symbol", (F.exp(F.col("_slope") * horizon) - 1).alias("forecast_return_5d"), F.lit(MODEL_NAME).alias("model")
    )


def forecasts_at_every_bar(bars: DataFrame, lookback: int = 20, horizon: int = 5, min_points: int = 3) -> DataFrame:
    """``bars`` with the forecast as it stood at each of them, in ``forecast_return_5d``.

    The same fit as ``forecast_returns`` over the bar and the ``lookback - 1`` bars before it, so
    later bars never enter it; null where that gives no row. The regression slides along each
    series in one sorted pass. Numbering bars from the start of the series shifts the trend line
    but not its slope.
    """
    series = Window.partitionBy("market", "symbol").orderBy("day")
    recent = series.rowsBetween(1 - lookback, 0)
    points = bars.withColumn("_x", F.row_number().over(series).cast("double")).withColumn("_y", F.when(F.col("close") > 0, F.ln("close")))
    forecast = F.exp(F.regr_slope("_y", "_x").over(recent) * horizon) - 1
    return points.withColumn(
        "forecast_return_5d", F.when(F.count("_y").over(recent) >= min_points, forecast)
    ).drop("_x", "_y")
