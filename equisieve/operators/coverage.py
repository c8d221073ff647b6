"""Coverage of stored series and the weekday gaps in them.

Gaps come from consecutive stored days of a series (a window over the
series' own rows), so work grows with the bars and the missing days, never
with a calendar-times-instruments grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisieve.functions.calendar import is_weekday, weekdays_between

SERIES = ["market", "symbol"]


def next_weekday(day: Column) -> Column:
    """``day`` itself when a weekday, else the following Monday."""
    wd = F.weekday(day)
    return F.when(wd == 5, F.date_add(day, 2)).when(wd == 6, F.date_add(day, 1)).otherwise(day)


def previous_weekday(day: Column) -> Column:
    """``day`` itself when a weekday, else the Friday before."""
    wd = F.weekday(day)
    return F.when(wd == 5, F.date_sub(day, 1)).when(wd == 6, F.date_sub(day, 2)).otherwise(day)


def _coverage_rows(agg: DataFrame, dataset: str = "history_bars", timeframe: str = "1D", adjustment: str = "forward") -> DataFrame:
    """Coverage rows from each series' totals; further columns of ``agg`` are kept at the end."""
    known = [*SERIES, "min_date", "max_date", "row_count", "provider"]
    return agg.select(
        F.lit(dataset).alias("dataset"), F.lit(timeframe).alias("timeframe"), F.lit(adjustment).alias("adjustment"),
        *SERIES, "provider", "min_date", "max_date", "row_count",
        (F.col("row_count") != weekdays_between(F.col("min_date"), F.col("max_date"))).alias("has_gaps"),
        F.lit(1).alias("schema_version"),
        *[F.col(c) for c in agg.columns if c not in known],
    )


def coverage(bars: DataFrame, extra: tuple[Column, ...] = ()) -> DataFrame:
    """One row per series: first and last day, bar count, source of the last bar, gap flag.

    ``extra`` aggregate columns are computed in the same pass and kept.
    """
    return _coverage_rows(bars.groupBy(*SERIES).agg(
        F.min("day").alias("min_date"), F.max("day").alias("max_date"), F.count("*").alias("row_count"),
        F.max_by("source", "day").alias("provider"), *extra,
    ))


def monthly_coverage(bars: DataFrame) -> DataFrame:
    """The parts that coverage is put together from: each series' totals of one calendar month.

    A month's part depends on that month's bars alone, so late or corrected bars make only their
    own months' parts out of date.
    """
    return bars.groupBy(*SERIES, F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.min("day").alias("min_date"), F.max("day").alias("max_date"), F.count("*").alias("row_count"),
        F.max_by("source", "day").alias("provider"), F.max("landed_at").alias("last_synced_at"),
    )


def merged_coverage(parts: DataFrame) -> DataFrame:
    """Coverage rows, with ``last_synced_at`` (the latest arrival), from the monthly parts of whole series."""
    return _coverage_rows(parts.groupBy(*SERIES).agg(
        F.min("min_date").alias("min_date"), F.max("max_date").alias("max_date"), F.sum("row_count").alias("row_count"),
        F.max_by("provider", "max_date").alias("provider"), F.max("last_synced_at").alias("last_synced_at"),
    ))


def refreshed_coverage(old: DataFrame, bars: DataFrame, touched: DataFrame) -> DataFrame:
    """``old`` with the rows of the ``touched`` series made anew from all their ``bars``."""
    series = touched.select(*SERIES).distinct()
    fresh = coverage(bars.join(series, SERIES, "left_semi"), extra=(F.max("landed_at").alias("last_synced_at"),))
    return old.join(series, SERIES, "left_anti").unionByName(fresh.select(*old.columns))


def has_gaps(days: DataFrame) -> DataFrame:
    """Per series, whether its distinct days differ from the weekdays between its first and last day.

    A weekend day among them counts as a difference; a single day never does.
    """
    distinct_days = days.where(F.col("day").isNotNull()).select(*SERIES, "day").distinct()
    per = distinct_days.groupBy(*SERIES).agg(
        F.min("day").alias("_lo"), F.max("day").alias("_hi"), F.count("*").alias("_n"),
        F.count_if(~is_weekday(F.col("day"))).alias("_we"),
    )
    gaps = (F.col("_n") > 1) & ((F.col("_we") > 0) | (F.col("_n") != weekdays_between(F.col("_lo"), F.col("_hi"))))
    return per.select(*SERIES, gaps.alias("has_gaps"))


def _gap_runs(bars: DataFrame, start: str, end: str) -> DataFrame:
    """Per series, the runs of missing weekdays in [start, end] between consecutive stored days.

    Every series with a bar (any date) takes part; sentinels just outside the
    range close the first and last runs.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    series = bars.select(*SERIES).distinct()
    sentinels = series.select(*SERIES, F.explode(F.array(F.date_sub(lo, 1), F.date_add(hi, 1))).alias("day"))
    # Only stored weekdays bound a run: a stray weekend bar must not split a Friday-Monday run.
    inside = bars.where((F.col("day") >= lo) & (F.col("day") <= hi) & is_weekday(F.col("day"))).select(*SERIES, "day")
    points = inside.unionByName(sentinels)
    w = Window.partitionBy(*SERIES).orderBy("day")
    runs = points.withColumn("_prev", F.lag("day").over(w)).where(F.col("_prev").isNotNull())
    runs = runs.select(
        *SERIES,
        next_weekday(F.date_add("_prev", 1)).alias("start_date"),
        previous_weekday(F.date_sub("day", 1)).alias("end_date"),
    )
    return runs.where(F.col("start_date") <= F.col("end_date")).withColumn(
        "missing_days", weekdays_between(F.col("start_date"), F.col("end_date"))
    )


def gap_windows(bars: DataFrame, start: str, end: str) -> DataFrame:
    """Runs of consecutive missing weekdays (Friday and Monday adjacent) per series."""
    if start > end:
        return _gap_runs(bars, start, end).where(F.lit(False))
    return _gap_runs(bars, start, end).select(*SERIES, "start_date", "end_date", "missing_days")


def missing_business_days(bars: DataFrame, start: str, end: str) -> DataFrame:
    """Weekdays in [start, end] on which a series with any bar has none; holidays count as missing."""
    runs = gap_windows(bars, start, end)
    days = runs.select(*SERIES, F.explode(F.sequence("start_date", "end_date")).alias("day"))
    return days.where(is_weekday(F.col("day")))


def merge_windows(windows: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Merge each series' overlapping or calendar-adjacent windows and join their reasons.

    Windows sort by (start, end, reason); one joins the current run when its
    start is at most one calendar day after the run's end so far. Reasons are
    the distinct ones in order of first appearance, joined with '+'. Merged
    windows with start after end are dropped.
    """
    order = Window.partitionBy(*keys).orderBy("start_date", "end_date", "reason")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    run_end = F.max("end_date").over(earlier)
    starts = F.when(run_end.isNull() | (F.col("start_date") > F.date_add(run_end, 1)), 1).otherwise(0)
    flagged = windows.withColumn("_new", starts).withColumn("_grp", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    first_seen = flagged.groupBy(*keys, "_grp", "reason").agg(
        F.min(F.struct("start_date", "end_date")).alias("_first"),
        F.min("start_date").alias("_s"), F.max("end_date").alias("_e"),
    )
    merged = first_seen.groupBy(*keys, "_grp").agg(
        F.min("_s").alias("start_date"),
        F.max("_e").alias("end_date"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(F.col("_first"), F.col("reason")))), lambda x: x["reason"]), "+"
        ).alias("reasons"),
    )
    return merged.where(F.col("start_date") <= F.col("end_date")).select(*keys, "start_date", "end_date", "reasons")


def freshness(bars: DataFrame, reference_date: str) -> DataFrame:
    """First and last bar day overall and the weekdays in (last day, reference date]."""
    ref = F.lit(reference_date).cast("date")
    agg = bars.agg(F.min("day").alias("min_date"), F.max("day").alias("max_date"))
    lag = F.when(F.col("max_date").isNull(), F.lit(None)).when(
        F.col("max_date") >= ref, F.lit(0)
    ).otherwise(weekdays_between(F.date_add("max_date", 1), ref))
    return agg.select("min_date", "max_date", lag.cast("long").alias("lag_trading_days"))
