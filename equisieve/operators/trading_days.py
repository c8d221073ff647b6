"""Trading calendars inferred from the bars, and the trading days that a series really misses.

Exchanges publish their holidays apart from their prices; here, a weekday on which almost none of a
market's series has a bar counts as closed. A calendar has one row per market and weekday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equisieve.functions.calendar import is_weekday
from equisieve.session import broadcast_if_small

SERIES = ["market", "symbol"]


def trading_calendar(bars: DataFrame, min_series: int = 10, traded_share: float = 0.1) -> DataFrame:
    """Every weekday between a market's first and last bar, and whether the market was ``closed``.

    It was if at least ``min_series`` of its series span the day and at most ``traded_share`` of
    those have a bar on it. ``number`` counts the trading days up to and including the day, and
    ``closed_days`` the closed ones.
    """
    # Series that begin and end are summed up along the calendar, so none meets the days between.
    spans = bars.groupBy(*SERIES).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    ends = F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("by")), F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("by")))
    changes = spans.select("market", F.inline(ends)).groupBy("market", "day").agg(F.sum("by").alias("change"))
    traded = bars.groupBy("market", "day").agg(F.count_distinct("symbol").alias("traded"))
    days = spans.groupBy("market").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    days = days.select("market", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("market").orderBy("day")
    spanned = days.join(changes, ["market", "day"], "left").join(traded, ["market", "day"], "left").withColumn("spanning", F.sum("change").over(so_far))
    closed = (F.col("spanning") >= min_series) & (F.coalesce("traded", F.lit(0)) <= F.col("spanning") * traded_share)
    judged = spanned.where(is_weekday(F.col("day"))).select("market", "day", closed.alias("closed"))
    count = lambda condition: F.sum(condition.cast("long")).over(so_far)
    return judged.withColumn("number", count(~F.col("closed"))).withColumn("closed_days", count(F.col("closed")))


def trading_day_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Runs of trading days without a bar between a series' first and last one.

    Weekends and closed days neither count nor break a run, even when the series has a bar then.
    ``calendar`` is that of ``trading_calendar``, written once.
    """
    calendar = broadcast_if_small(calendar, calendar.count())
    order = Window.partitionBy(*SERIES).orderBy("day")
    placed = bars.select(*SERIES, "day").join(calendar.select("market", "day", "closed", "number"), ["market", "day"])
    placed = placed.withColumn("is_first", F.lag("day").over(order).isNull()).withColumn("is_last", F.lead("day").over(order).isNull())
    # A first or last bar on a closed day still bounds the span: it stands just before the next
    # trading day, or just after the one before.
    number = F.col("number") + (F.col("closed") & F.col("is_last") & ~F.col("is_first")).cast("long")
    bounds = placed.where("NOT closed OR is_first OR is_last").withColumn("number", number)
    runs = bounds.select("market", "symbol", (F.lag("number").over(order) + 1).alias("from"), (F.col("number") - 1).alias("to")).where("from <= to")
    trading = calendar.where("NOT closed")
    first = trading.select("market", F.col("number").alias("from"), F.col("day").alias("start_date"), F.col("closed_days").alias("closed_before"))
    last = trading.select("market", F.col("number").alias("to"), F.col("day").alias("end_date"), F.col("closed_days").alias("closed_by"))
    return runs.join(first, ["market", "from"]).join(last, ["market", "to"]).select(
        *SERIES, "start_date", "end_date", (F.col("to") - F.col("from") + 1).alias("missing_days"), (F.col("closed_by") - F.col("closed_before")).alias("closed_days")
    )
