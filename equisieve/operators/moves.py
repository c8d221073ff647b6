"""How unusual a price move is: its rank among all earlier daily returns of its market.

The history of returns is kept as one small quantile sketch per market and day. Sketches merge, so
what was known on any day is the merger of the earlier days' sketches, and ranking new quotes reads
no old bar: only the sketches and each instrument's last close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisieve.operators.features import with_ret_1d
from equisieve.session import broadcast_if_small, stage

MOVE_DECIMALS = 10
# Size of a sketch: ranks are within about half a percent of the exact ones, in some 25 KB.
SKETCH_K = 1000
# Steps in which a rank is told, a power of two less one; each is about a fifth of a percent.
STEPS = 511
# Histories, of ``STEPS`` numbers each, that are broadcast together at most: about 20 MB.
BROADCAST_HISTORIES = 5000


def return_sketches(bars: DataFrame) -> DataFrame:
    """Per market and day, the number of daily returns (``n``) and a quantile sketch of them."""
    returns = with_ret_1d(bars).where("ret_1d IS NOT NULL").select("market", "day", F.round("ret_1d", MOVE_DECIMALS).alias("ret"))
    return returns.groupBy("market", "day").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("ret", SKETCH_K).alias("sketch"))


def _before(*keys: str) -> Window:
    """All rows of earlier days."""
    return Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)


def returns_before(sketches: DataFrame, days: DataFrame) -> DataFrame:
    """For each (market, day) of ``days``, all returns of earlier days: their number and ``cuts``.

    ``cuts`` are the returns that end each of ``STEPS`` equal shares of them, in ascending order.
    """
    timeline = sketches.select("market", "day", "n", "sketch").unionByName(days.select("market", "day", F.lit(True).alias("asked")), allowMissingColumns=True)
    earlier = _before("market")
    known = timeline.select(
        "market", "day", "asked", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"), F.kll_merge_agg_double("sketch", SKETCH_K).over(earlier).alias("sketch")
    )
    shares = F.array(*[F.lit(step / STEPS) for step in range(1, STEPS + 1)])
    return known.where("asked").select("market", "day", "n", F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", shares)).alias("cuts"))


def share_up_to(cuts: Column, value: Column) -> Column:
    """The share of a history at or below ``value``, by binary search among its ``cuts``."""
    halves = F.array(*[F.lit((STEPS + 1) >> half) for half in range(1, STEPS.bit_length() + 1)])
    below = F.aggregate(halves, F.lit(0), lambda found, step: F.when(F.get(cuts, found + step - 1) <= value, found + step).otherwise(found))
    return F.when(cuts.isNotNull(), below / STEPS)


def closes_before(bars: DataFrame, days: DataFrame) -> DataFrame:
    """For each (symbol, day) of ``days``, market and close of the symbol's last bar of an earlier day."""
    timeline = bars.select("symbol", "day", F.struct("market", "close").alias("bar")).unionByName(
        days.select("symbol", "day", F.lit(True).alias("asked")), allowMissingColumns=True
    )
    known = timeline.withColumn("bar", F.last("bar", ignorenulls=True).over(_before("symbol")))
    return known.where("asked AND bar IS NOT NULL").select("symbol", "day", "bar.market", "bar.close")


def move_ranks(quotes: DataFrame, bars: DataFrame, sketches: DataFrame) -> DataFrame:
    """Each quote's move since the last close, and the share of earlier daily returns at or below it.

    ``quotes`` has snap_id, ts_utc, symbol and last. A quote without a close before its UTC day, or
    with a close of 0, has no row. ``n`` is exact; ``p`` comes from the sketches and is null where
    ``n`` is 0.
    """
    quotes = quotes.withColumn("day", F.to_date("ts_utc"))
    # Closes are looked up once per instrument and day, however often it is quoted.
    closes = closes_before(bars, quotes.select("symbol", "day").distinct())
    moves = quotes.join(closes, ["symbol", "day"]).where("close <> 0").select(
        "snap_id", "ts_utc", "market", "symbol", "day", F.round(F.col("last") / F.col("close") - 1, MOVE_DECIMALS).alias("move")
    )
    moves = stage(moves, "quote-moves")
    history = stage(returns_before(sketches, moves.select("market", "day").distinct()), "returns-before")
    ranked = moves.join(broadcast_if_small(history, history.count(), BROADCAST_HISTORIES), ["market", "day"])
    return ranked.select("snap_id", "ts_utc", "market", "symbol", "move", "n", share_up_to(F.col("cuts"), F.col("move")).alias("p"))
