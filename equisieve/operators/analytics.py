"""Market-wide views over the daily history: breadth, sector returns, return
distribution, active instruments, delivery delays and vendor disagreement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equisieve.operators.features import with_ret_1d


def market_breadth(bars: DataFrame) -> DataFrame:
    """Per market and day: bars that rose, fell, stayed flat or have no return."""
    r = F.col("ret_1d")
    return with_ret_1d(bars).groupBy("market", "day").agg(
        F.count_if(r > 0).alias("advancers"),
        F.count_if(r < 0).alias("decliners"),
        F.count_if(r == 0).alias("unchanged"),
        F.count_if(r.isNull()).alias("no_return"),
        F.count("*").alias("total"),
    )


def plate_returns(bars: DataFrame, plates: DataFrame) -> DataFrame:
    """Equal-weighted daily return of each plate over members with a return that day.

    The membership table is joined as a regular relation; adaptive execution
    broadcasts it only when its measured size is under the broadcast threshold.
    """
    members = plates.select("plate_code", "market", "symbol").distinct()
    rets = with_ret_1d(bars).where(F.col("ret_1d").isNotNull()).select("market", "symbol", "day", "ret_1d")
    joined = rets.join(members, ["market", "symbol"])
    return joined.groupBy("plate_code", "day").agg(F.count("*").alias("members"), F.avg("ret_1d").alias("avg_ret"))


def return_quantiles(bars: DataFrame, probabilities=(0.05, 0.5, 0.95), accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of daily returns per market.

    ``percentile_approx`` merges per-partition sketches, so a hot market is
    summarised where it lies; each reported value is an actual return whose
    rank is within n / accuracy of the exact one. n is exact.
    """
    r = with_ret_1d(bars).where(F.col("ret_1d").isNotNull())
    agg = r.groupBy("market").agg(
        F.count("*").alias("n"), F.percentile_approx("ret_1d", list(probabilities), accuracy).alias("_q")
    )
    return agg.select("market", "n", *[F.col("_q")[i].alias(f"q{int(round(p * 100)):02d}") for i, p in enumerate(probabilities)])


def active_symbols(bars: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate count of distinct instruments with a bar, per market and month (HyperLogLog++)."""
    return bars.groupBy("market", F.trunc("day", "month").alias("month")).agg(
        F.approx_count_distinct("symbol", relative_error).alias("active")
    )


def late_arrivals(parsed_rows: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per source: parsable rows, rows landed more than ``late_after_days`` after their day, and the worst delay."""
    rows = parsed_rows.where(F.col("ts").isNotNull()).withColumn(
        "_delay", F.datediff(F.to_date("landed_at"), F.col("day"))
    )
    return rows.groupBy("source").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("_delay") > late_after_days).alias("late_rows"),
        F.max("_delay").cast("long").alias("max_delay_days"),
    )


def vendor_disagreement(usable_rows: DataFrame, tolerance: float = 0.005, broker: str = "brokergw", web: str = "webquotes") -> DataFrame:
    """Instrument-days where the broker's and the web vendor's closes differ by more than ``tolerance``.

    Each vendor's close is the one of its latest landed row for the
    instrument-day (then the largest batch id), NaN meaning missing. The
    relative difference is ``|broker - web| / max(|broker|, |web|)``; two zero
    closes never qualify. Both winners come out of one aggregate with
    ``max_by``, which Spark combines map-side, so a hot instrument that was
    fetched again and again is reduced before the shuffle and no pairs of
    rows are formed.
    """
    src = F.col("source")
    arrival = F.struct("landed_at", "batch_id")
    close = F.nanvl(F.col("close"), F.lit(None).cast("double"))
    agg = usable_rows.where(src.isin(broker, web)).groupBy("symbol", "day").agg(
        F.max_by(F.when(src == broker, close), F.when(src == broker, arrival)).alias("broker_close"),
        F.max_by(F.when(src == web, close), F.when(src == web, arrival)).alias("web_close"),
    )
    b, w = F.col("broker_close"), F.col("web_close")
    scale = F.greatest(F.abs(b), F.abs(w))
    rel = F.when(scale > 0, F.abs(b - w) / scale)
    return agg.where(b.isNotNull() & w.isNotNull()).withColumn("rel_diff", rel).where(F.col("rel_diff") > tolerance)
