"""Quote snapshots: normalisation to the quote schema and the latest quote per code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equisieve.functions.calendar import parse_exchange_time
from equisieve.functions.text import nan_to_null, upper_strip

# Broker code prefixes and the market each one belongs to.
PREFIX_MARKET = {"US": "US", "HK": "HK", "SH": "CN", "SZ": "CN", "DE": "EU", "PA": "EU", "AS": "EU", "MI": "EU"}
QUOTE_CURRENCY = {"US": "USD", "HK": "HKD", "CN": "CNY", "EU": "EUR"}


def _map(mapping: dict[str, str]):
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def broker_code(code: Column) -> Column:
    """A quote's code without white space around it and in upper case; a bare five-digit one is an HK broker code."""
    clean = upper_strip(code)
    return F.when(clean.rlike(r"^\d{5}$"), F.concat(F.lit("HK."), clean)).otherwise(clean)


def normalize_quotes(snaps: DataFrame, now: str) -> DataFrame:
    """Snapshots to (ts_utc, code, market, currency, bid, ask, last, source, quality_flags).

    A zone-less ``YYYY-MM-DD HH:MM:SS`` time is exchange time (UTC+8); a missing
    or unparsable one becomes ``now``. A bare five-digit code is an HK broker code.
    """
    code = broker_code(F.col("code"))
    ts = F.coalesce(parse_exchange_time(F.col("update_time")), F.lit(now).cast("timestamp"))
    prefix = F.when(F.instr(code, ".") > 0, F.substring_index(code, ".", 1))
    market = F.coalesce(F.try_element_at(_map(PREFIX_MARKET), prefix), F.lit("UNKNOWN"))
    return snaps.withColumn("code", code).withColumn("market", market).select(
        "snap_id", ts.alias("ts_utc"), "code", "market",
        F.coalesce(F.try_element_at(_map(QUOTE_CURRENCY), F.col("market")), F.lit("UNKNOWN")).alias("currency"),
        nan_to_null("bid_price").alias("bid"), nan_to_null("ask_price").alias("ask"), nan_to_null("last_price").alias("last"),
        "source", F.lit("").alias("quality_flags"),
    )


def timed_quotes(snaps: DataFrame) -> DataFrame:
    """Snapshots with a parsable time, code stripped and upper-cased, NaN prices as null."""
    ts = parse_exchange_time(F.col("update_time"))
    return snaps.select(
        upper_strip("code").alias("code"), ts.alias("ts_utc"), "snap_id",
        nan_to_null("bid_price").alias("bid"), nan_to_null("ask_price").alias("ask"), nan_to_null("last_price").alias("last"),
    ).where(F.col("ts_utc").isNotNull())


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Per code, the quote with the greatest time (ties: the largest snapshot id), with spread and crossed flag.

    ``max_by`` aggregates partially before the shuffle, so a code quoted
    millions of times sends one row per partition.
    """
    best = quotes.groupBy("code").agg(F.max_by(F.struct("ts_utc", "snap_id", "bid", "ask", "last"), F.struct("ts_utc", "snap_id")).alias("_q"))
    return with_spread(best.select("code", "_q.*"))


def with_spread(quotes: DataFrame) -> DataFrame:
    both = F.col("bid").isNotNull() & F.col("ask").isNotNull()
    return quotes.withColumn("spread", F.col("ask") - F.col("bid")).withColumn("crossed", F.when(both, F.col("bid") > F.col("ask")).otherwise(F.lit(False)))


def priced_quotes(snaps: DataFrame) -> DataFrame:
    """Snapshots with a parsable time and a last price: ``snap_id``, ``code``, ``ts_utc``, ``last``."""
    rows = snaps.select(
        "snap_id", broker_code(F.col("code")).alias("code"), parse_exchange_time(F.col("update_time")).alias("ts_utc"), nan_to_null("last_price").alias("last")
    )
    return rows.where("ts_utc IS NOT NULL AND last IS NOT NULL")
