"""Price adjustment for corporate actions and resampling to weekly or monthly bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADJUSTED = ["open", "high", "low", "close"]


def adjustment_factors(actions: DataFrame) -> DataFrame:
    """Actions with a factor; repeats of one (market, symbol, ex_date, factor, kind) count once."""
    return actions.where(F.col("factor").isNotNull() & ~F.isnan("factor")).select("market", "symbol", "ex_date", "factor", "kind").distinct()


def adjust_prices(bars: DataFrame, factors: DataFrame, mode: str = "forward") -> DataFrame:
    """Forward, backward or no adjustment of open, high, low and close.

    Forward multiplies by the product of the series' factors dated after the
    bar; backward divides by the product of those dated on or before it. This
    as-of lookup is a union of bars and factor events sorted once per series,
    with running products over the events, not a range join.
    """
    if mode not in ("forward", "backward", "none"):
        raise ValueError(f"unknown adjustment mode: {mode!r}")
    base = bars.select("market", "symbol", "ts_utc", "day", *ADJUSTED)
    if mode == "none":
        return base.withColumn("adjustment", F.lit(mode)).drop("day")
    events = factors.select(
        "market", "symbol", F.lit(None).cast("timestamp").alias("ts_utc"), F.col("ex_date").alias("day"),
        *[F.lit(None).cast("double").alias(c) for c in ADJUSTED], F.col("factor"), F.lit(0).alias("_is_bar"),
    )
    rows = base.withColumn("factor", F.lit(None).cast("double")).withColumn("_is_bar", F.lit(1)).unionByName(events)
    # Both modes use a running product over the rows before the bar, which Spark
    # evaluates incrementally (a frame reaching to the end of the partition would
    # be recomputed for every row). Backward walks forward in time with the events
    # of a date ahead of its bar, so they count; forward walks backward in time
    # with the bar ahead of its date's events, so only later dates count.
    series = Window.partitionBy("market", "symbol")
    if mode == "forward":
        w = series.orderBy(F.col("day").desc(), F.col("_is_bar").desc())
        adjusted = [(F.col(c) * F.col("_s")).alias(c) for c in ADJUSTED]
    else:
        w = series.orderBy("day", "_is_bar")
        adjusted = [F.try_divide(F.col(c), F.col("_s")).alias(c) for c in ADJUSTED]
    scale = F.coalesce(F.product("factor").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    out = rows.withColumn("_s", scale).where(F.col("_is_bar") == 1)
    return out.select("market", "symbol", "ts_utc", F.lit(mode).alias("adjustment"), *adjusted)


# Bar periods: 1M is a calendar month, 1M_BAR one minute.
CALENDAR_BUCKETS = {"1D": "day", "1W": "week", "1M": "month"}
MINUTE_BUCKETS = {"60M": 60, "30M": 30, "15M": 15, "5M": 5, "1M_BAR": 1}
TIMEFRAMES = [*CALENDAR_BUCKETS, *MINUTE_BUCKETS]


def bucket_start(ts: Column, timeframe: str) -> Column:
    """Start of the UTC bucket of ``timeframe`` holding ``ts`` (weeks start on Monday)."""
    if timeframe in CALENDAR_BUCKETS:
        return F.date_trunc(CALENDAR_BUCKETS[timeframe], ts)
    if timeframe in MINUTE_BUCKETS:
        width = MINUTE_BUCKETS[timeframe] * 60
        return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / width) * width)
    raise ValueError(f"unsupported timeframe: {timeframe!r}")


def resample_bars(bars: DataFrame, timeframe: str = "1W") -> DataFrame:
    """Bars of ``timeframe`` per series from finer bars (or ticks with price as open, high,
    low and close).

    First open, max high, min low, last close by time, summed volume and
    turnover; nulls are skipped by max, min and sums. ``bars`` counts the
    input rows of each bucket. The aggregate combines map-side, so a heavily
    traded instrument is reduced before the shuffle.
    """
    if timeframe not in TIMEFRAMES:
        raise ValueError(f"unsupported timeframe: {timeframe!r}")
    bucket = bucket_start(F.col("ts_utc"), timeframe).alias("ts_utc")
    agg = bars.groupBy("market", "symbol", bucket).agg(
        F.min_by("open", "ts_utc").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "ts_utc").alias("close"), F.sum("volume").alias("volume"), F.sum("turnover").alias("turnover"),
        F.count("*").alias("bars"),
    )
    return agg.select("market", "symbol", F.lit(timeframe).alias("timeframe"), "ts_utc", "open", "high", "low", "close", "volume", "turnover", "bars")
