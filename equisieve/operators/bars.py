"""Daily bars: from landed vendor replies to one deduplicated bar per instrument and day.

The key of a stored bar is (market, symbol, ts_utc). A market is derived from
the symbol, so deduplication shuffles on (symbol, day): every group is one
instrument-day, however often a hot code was re-fetched, and Spark's partial
window-group limit drops superseded copies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisieve.functions.calendar import is_weekday, parse_iso_utc
from equisieve.functions.markets import default_currency, instrument_from_vendor_code, market_from_ticker
from equisieve.functions.text import nan_to_null, upper_strip

PRICE_COLUMNS = ["open", "high", "low", "close"]

# Columns of the stored history table, in order.
HISTORY_COLUMNS = [
    "market", "symbol", "ts_utc", "timeframe", "adjustment", "currency",
    "open", "high", "low", "close", "volume", "turnover", "source",
]


def parsed_vendor_rows(vendor_bars: DataFrame) -> DataFrame:
    """Landed rows with the parsed time (``ts``), the UTC day and the instrument added."""
    # Spark copies a plain column's expression into every later filter on it; an exploded one is parsed once.
    ts = F.explode(F.array(parse_iso_utc(F.col("time_key"))))
    return (
        vendor_bars.withColumn("ts", ts)
        .withColumn("day", F.to_date("ts"))
        .withColumn("symbol", instrument_from_vendor_code(F.col("code")))
    )


def quarantine_reason() -> Column:
    """First reason a landed row cannot become a daily bar, or null when it can."""
    return (
        F.when(F.upper(F.col("timeframe")).isNull() | (F.upper(F.col("timeframe")) != "1D"), "bad_timeframe")
        .when(F.col("ts").isNull(), "bad_time")
        .when(~is_weekday(F.col("day")), "weekend")
    )


def usable_daily_rows(vendor_bars: DataFrame) -> DataFrame:
    """Landed rows that are daily bars on a weekday with a parsable time."""
    rows = parsed_vendor_rows(vendor_bars)
    return rows.where(
        (F.upper(F.col("timeframe")) == "1D") & F.col("ts").isNotNull() & is_weekday(F.col("day"))
    )


def latest_landed(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row that landed last (then the largest batch id); it wins whole."""
    w = Window.partitionBy(*keys).orderBy(F.col("landed_at").desc(), F.col("batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def landed_daily_bars(vendor_bars: DataFrame, per_source: bool = False, windows: DataFrame | None = None) -> DataFrame:
    """One bar per (market, symbol, day) from landed vendor replies, or one for each source.

    Keeps ``day``, ``landed_at`` and ``batch_id`` next to the history columns so
    later steps can order and audit by arrival. ``windows`` (``symbol``, ``source``,
    ``window_start``, ``window_end``) limits the bars of each source to those days; it
    goes with ``per_source``.
    """
    rows = usable_daily_rows(vendor_bars)
    if windows is not None:
        asked = (rows["symbol"] == windows["symbol"]) & (rows["source"] == windows["source"])
        rows = rows.join(windows, asked & rows["day"].between(windows["window_start"], windows["window_end"]), "left_semi")
    winners = latest_landed(rows, ["symbol", "day", *["source"] * per_source])
    market = market_from_ticker(F.col("symbol"))
    return winners.select(
        market.alias("market"),
        "symbol",
        F.to_timestamp(F.col("day")).alias("ts_utc"),
        F.lit("1D").alias("timeframe"),
        F.lit("forward").alias("adjustment"),
        default_currency(market).alias("currency"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        F.col("volume").cast("double").alias("volume"),
        nan_to_null("turnover").alias("turnover"),
        "source",
        "day",
        "landed_at",
        "batch_id",
    )


def quarantined_rows(vendor_bars: DataFrame) -> DataFrame:
    """Landed rows the history job cannot use, each with the first failing reason."""
    rows = parsed_vendor_rows(vendor_bars).withColumn("reason", quarantine_reason())
    return rows.where(F.col("reason").isNotNull()).select(
        "batch_id", "source", "code", "time_key", "landed_at", "reason"
    )


def conform_legacy_processed(legacy: DataFrame) -> DataFrame:
    """Old processed bars as history candidates: upper-case market, floor to UTC midnight, weekdays only."""
    day = F.to_date("ts_utc")
    return (
        legacy.where(F.col("ts_utc").isNotNull())
        .withColumn("market", upper_strip("market"))
        .withColumn("ts_utc", F.date_trunc("day", "ts_utc"))
        .withColumn("day", day)
        .where(is_weekday(F.col("day")))
        .withColumn("source", F.lit("legacy_processed"))
        .withColumn("arrival", F.lit("1970-01-01 00:00:00").cast("timestamp"))
        .select(
            "market", "symbol", "ts_utc", "day",
            *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
            nan_to_null("volume").alias("volume"),
            "source", "arrival",
        )
    )


def dedupe_bars(candidates: DataFrame, keys: tuple[str, ...] = ("market", "symbol", "ts_utc")) -> DataFrame:
    """One bar per key: a live source beats a ``legacy_`` one, then the later
    ``arrival`` wins, then the greater close (nulls lowest). The whole row wins."""
    live = (~F.coalesce(F.col("source"), F.lit("")).startswith("legacy_")).cast("int")
    w = Window.partitionBy(*keys).orderBy(live.desc(), F.col("arrival").desc(), F.col("close").desc_nulls_last())
    return candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
