"""Every version of every daily bar with the time it was valid, so that past runs can be repeated
on the data they saw."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equisieve.functions.markets import market_from_ticker
from equisieve.functions.text import nan_to_null
from equisieve.operators.bars import PRICE_COLUMNS, usable_daily_rows

# What makes two landed rows of a bar different versions.
VALUE_COLUMNS = [*PRICE_COLUMNS, "volume", "turnover", "source"]


def bar_versions(vendor_bars: DataFrame) -> DataFrame:
    """One row per bar and unbroken stretch of time in which its values stayed the same.

    At any moment a bar shows the row that landed last by then (of rows landed together, the one
    with the largest batch id). ``valid_to`` is null for the version of today. Rows without a
    landing time were never seen at a known time and are left out.

    A bar that is fetched again and again is first reduced to its changes within each month of
    landing, so that its rows are spread over several tasks and few of them meet in the last.
    """
    rows = usable_daily_rows(vendor_bars).where("landed_at IS NOT NULL").select(
        "symbol", "day", "landed_at", "batch_id", F.trunc("landed_at", "month").alias("_landed_month"),
        F.struct(
            *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], F.col("volume").cast("double").alias("volume"),
            nan_to_null("turnover").alias("turnover"), "source",
        ).alias("_values"),
    )
    in_month = Window.partitionBy("symbol", "day", "_landed_month").orderBy("landed_at", "batch_id")
    landings = rows.withColumn("_next", F.lead("landed_at").over(in_month)).where("_next IS NULL OR _next > landed_at")
    in_time = Window.partitionBy("symbol", "day").orderBy("landed_at")
    changes = _changes(_changes(landings, in_month), in_time)
    market = market_from_ticker(F.col("symbol"))
    return changes.select(
        market.alias("market"), "symbol", F.to_timestamp("day").alias("ts_utc"), F.row_number().over(in_time).alias("version"),
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_time).alias("valid_to"),
        *[F.col(f"_values.{c}").alias(c) for c in VALUE_COLUMNS],
    )


def _changes(landings: DataFrame, order: Window) -> DataFrame:
    """The rows whose values differ from those of the row before, first rows included."""
    before = landings.withColumn("_before", F.lag("_values").over(order))
    return before.where(~F.col("_before").eqNullSafe(F.col("_values"))).drop("_before")


def history_as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The bars exactly as the history showed them at ``moment``."""
    at = F.lit(moment)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        "market", "symbol", "ts_utc", *VALUE_COLUMNS
    )
