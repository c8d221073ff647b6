"""Reported fundamentals joined to prices as they were known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equisieve.functions.text import nan_to_null

FIELDS = ["revenue", "net_profit", "eps", "pe_ratio", "pb_ratio", "market_cap", "roe", "dividend_yield"]
SERIES = ["market", "symbol"]


def month_end_bars(bars: DataFrame) -> DataFrame:
    """The last bar of each series in each calendar month: ``month`` (its first day), ``day``, ``close``."""
    last = bars.groupBy(*SERIES, F.trunc("day", "month").alias("month")).agg(F.max_by(F.struct("day", "close"), "day").alias("_bar"))
    return last.select(*SERIES, "month", "_bar.*")


def with_reports_as_of(rows: DataFrame, reports: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Add to each row the value of every field that was public on its ``day``.

    ``reports`` is long: market, symbol, report_date, report_id, field, value. For each field the
    latest report up to the day counts (then the largest id), whole: where it gives no number,
    the result is null and not an older value. Rows of series without reports stay.

    Reports and rows are laid on one time line per series, reports first within a day, and each
    field's last report is carried forward, so all fields take one shuffle and one sort and no
    row meets more than the reports before it.
    """
    other = [c for c in rows.columns if c not in (*SERIES, "day")]
    known = reports.where(F.col("field").isin(fields) & F.col("report_date").isNotNull())
    timeline = rows.select(*SERIES, "day", F.struct(*other).alias("_row")).unionByName(
        known.select(
            *SERIES, F.col("report_date").alias("day"), "report_id", "field",
            # Held in a struct, a missing value is still a report, and hides the ones before it.
            F.struct(nan_to_null("value").alias("value")).alias("_report"),
        ),
        allowMissingColumns=True,
    )
    so_far = Window.partitionBy(*SERIES).orderBy("day", F.col("_row").isNotNull(), "report_id").rowsBetween(Window.unboundedPreceding, 0)
    filled = timeline.select(
        *SERIES, "day", "_row",
        *[F.last(F.when(F.col("field") == f, F.col("_report")), ignorenulls=True).over(so_far).alias(f) for f in fields],
    )
    return filled.where(F.col("_row").isNotNull()).select(*SERIES, "day", "_row.*", *[F.col(f).value.alias(f) for f in fields])


def monthly_fundamentals(bars: DataFrame, fundamentals: DataFrame, quarter: str = "ANNUAL") -> DataFrame:
    """Each series' month-end close with the fundamentals of ``quarter`` reports public on that day."""
    rows = with_reports_as_of(month_end_bars(bars), fundamentals.where(F.col("quarter") == quarter))
    return rows.select(*SERIES, "month", "day", "close", *FIELDS)
