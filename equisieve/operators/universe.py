"""Universe tables: the watchlist, explicit symbol specs, rule and screen universes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisieve.functions.markets import default_currency
from equisieve.functions.symbols import (
    broker_code_market, from_broker_code, store_symbol_from_codes, to_broker_code, to_suffix_ticker,
)
from equisieve.functions.text import strip, upper_strip

UNIVERSE_COLUMNS = ["symbol", "market", "currency", "tags"]


def clean_watchlist(watchlist: DataFrame) -> DataFrame:
    """Light cleaning, no deduplication: strip symbol, strip and upper-case market and currency.

    Fails when one of symbol, market, currency or tags is missing; other
    columns are dropped.
    """
    missing = [c for c in UNIVERSE_COLUMNS if c not in watchlist.columns]
    if missing:
        raise ValueError(f"watchlist lacks required columns: {missing}")
    return watchlist.select(
        strip("symbol").alias("symbol"), upper_strip("market").alias("market"),
        upper_strip("currency").alias("currency"), "tags",
    )


def with_default_currency(rows: DataFrame, nulls: bool = True) -> DataFrame:
    """An empty currency, and with ``nulls`` a null one, becomes the market's default (UNKNOWN for other markets)."""
    given = F.coalesce(F.col("currency"), F.lit("")) if nulls else F.col("currency")
    return rows.withColumn("currency", F.when(given == "", default_currency(F.col("market"))).otherwise(F.col("currency")))


def watchlist_universe(watchlist: DataFrame) -> DataFrame:
    """Cleaned watchlist lines with a symbol, an empty currency defaulted, exact repeats kept once."""
    rows = clean_watchlist(watchlist).where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
    return with_default_currency(rows, nulls=False).select(*UNIVERSE_COLUMNS).distinct()


def screen_list_universe(codes: DataFrame) -> DataFrame:
    """Screen hits to universe rows: blank codes dropped, the first hit (by position, then
    entry id) kept per list and code, symbol and market read from the broker code."""
    hits = codes.withColumn("_code", upper_strip("code")).where(F.col("_code").isNotNull() & (F.col("_code") != ""))
    first = Window.partitionBy("list_name", "_code").orderBy("position", "entry_id")
    hits = hits.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1)
    market = broker_code_market(F.col("_code"))
    return hits.select(
        from_broker_code(F.col("_code")).alias("symbol"), market.alias("market"),
        screen_currency(market).alias("currency"), F.lit("screen").alias("tags"),
    )


def screen_currency(market: Column) -> Column:
    """Currency of a screen hit: HKD, CNY or USD by market, else UNKNOWN."""
    return default_currency(market, markets=["HK", "CN", "US"])


def instruments(watchlist: DataFrame) -> DataFrame:
    """Distinct (symbol, market) of the watchlist with a non-empty symbol: the routed universe."""
    rows = watchlist.select(strip("symbol").alias("symbol"), upper_strip("market").alias("market"))
    return rows.where(F.col("symbol").isNotNull() & (F.col("symbol") != "") & F.col("market").isNotNull()).distinct()


def parse_symbol_specs(codes: DataFrame) -> DataFrame:
    """``MARKET.SYMBOL[:CCY]`` specs to universe rows, with a ``malformed`` flag per spec.

    The currency follows the last ':'; the rest splits at its first '.' into
    market (upper-cased) and symbol (case kept), both required. A missing
    currency defaults by market, else UNKNOWN. Null or blank specs are skipped.
    """
    spec = strip("code")
    rows = codes.withColumn("_spec", spec).where(F.col("_spec").isNotNull() & (F.col("_spec") != ""))
    has_ccy = F.instr(F.col("_spec"), ":") > 0
    ccy = F.when(has_ccy, upper_strip(F.substring_index(F.col("_spec"), ":", -1)))
    rest = F.when(
        has_ccy, F.expr("substring(_spec, 1, length(_spec) - length(substring_index(_spec, ':', -1)) - 1)")
    ).otherwise(F.col("_spec"))
    rows = rows.withColumn("_rest", rest).withColumn("_ccy", ccy)
    has_dot = F.instr(F.col("_rest"), ".") > 0
    market = upper_strip(F.substring_index(F.col("_rest"), ".", 1))
    symbol = strip(F.col("_rest").substr(F.instr(F.col("_rest"), ".") + 1, F.length(F.col("_rest"))))
    rows = rows.withColumn("market", F.when(has_dot, market)).withColumn("symbol", F.when(has_dot, symbol))
    malformed = ~has_dot | (F.coalesce(F.col("market"), F.lit("")) == "") | (F.coalesce(F.col("symbol"), F.lit("")) == "")
    currency = F.when(F.coalesce(F.col("_ccy"), F.lit("")) != "", F.col("_ccy")).otherwise(default_currency(F.col("market")))
    return rows.select(
        "entry_id", "list_name", "code", "symbol", "market", currency.alias("currency"),
        F.lit("cli_input").alias("tags"), malformed.alias("malformed"),
    )


def symbol_spec_universe(codes: DataFrame) -> DataFrame:
    """Valid specs as universe rows (repeats kept)."""
    return parse_symbol_specs(codes).where(~F.col("malformed")).drop("malformed")


def malformed_specs(codes: DataFrame) -> DataFrame:
    """Specs that cannot be read, with their entry id, so the caller can report them."""
    return parse_symbol_specs(codes).where(F.col("malformed")).select("entry_id", "list_name", "code")


def rules_universe(watchlist: DataFrame, markets=("US",)) -> DataFrame:
    """Distinct instruments of the whitelisted markets, currency defaulted by market, tagged from_rules."""
    rows = with_default_currency(clean_watchlist(watchlist).where(F.col("symbol").isNotNull() & (F.col("symbol") != "")))
    if markets:
        rows = rows.where(F.col("market").isin(list(markets)))
    return rows.select("symbol", "market", "currency").distinct().withColumn("tags", F.lit("from_rules"))


def screen_hits(codes: DataFrame, prefix: str = "screen_") -> DataFrame:
    """Rows of screen-result lists with the broker code resolved to symbol and market."""
    rows = codes.where(F.col("list_name").startswith(prefix) & F.col("code").isNotNull())
    return rows.select(
        "entry_id", "list_name", "position", "code", "name",
        broker_code_market(F.col("code")).alias("market"), from_broker_code(F.col("code")).alias("symbol"),
    )


def dedupe_universe(codes: DataFrame, prefix: str = "screen_") -> DataFrame:
    """Screen hits to a clean universe per list: drop blank codes, keep the first hit per
    code, then per (symbol, market), in position order (ties by entry id)."""
    hits = codes.where(F.col("list_name").startswith(prefix)).withColumn("_code", upper_strip("code"))
    hits = hits.where(F.col("_code").isNotNull() & (F.col("_code") != ""))
    order = [F.col("position"), F.col("entry_id")]
    first_code = Window.partitionBy("list_name", "_code").orderBy(*order)
    hits = hits.withColumn("_rn", F.row_number().over(first_code)).where(F.col("_rn") == 1)
    hits = hits.withColumn("symbol", from_broker_code(F.col("_code"))).withColumn("market", broker_code_market(F.col("_code")))
    first_pair = Window.partitionBy("list_name", "symbol", "market").orderBy(*order)
    hits = hits.withColumn("_rn", F.row_number().over(first_pair)).where(F.col("_rn") == 1)
    return hits.select("list_name", "entry_id", "symbol", "market", screen_currency(F.col("market")).alias("currency"), F.lit("screen").alias("tags"))


def crosswalk(universe: DataFrame) -> DataFrame:
    """Each universe instrument with its broker code and web ticker."""
    return universe.select(
        "symbol", "market",
        to_broker_code(F.col("symbol"), F.col("market")).alias("broker_code"),
        to_suffix_ticker(F.col("symbol"), F.col("market")).alias("ticker"),
    )


def contract_hints(watchlist: DataFrame, broker: str = "ibkr_gw") -> DataFrame:
    """Broker-facing symbols: ``market:symbol`` hints for IBKR-style brokers, else ''."""
    rows = watchlist.select(strip("symbol").alias("symbol"), upper_strip("market").alias("market"))
    hint = F.concat(F.col("market"), F.lit(":"), F.col("symbol")) if broker.lower().startswith("ibkr") else F.lit("")
    return rows.select("symbol", "market", F.col("symbol").alias("broker_symbol"), hint.alias("contract_hint"))


def watchlist_tags(watchlist: DataFrame) -> DataFrame:
    """(market, symbol, tag) rows: each watchlist line's ';'-separated labels, stripped."""
    rows = watchlist.select(
        upper_strip("symbol").alias("symbol"), upper_strip("market").alias("market"),
        F.explode(F.split(F.coalesce(F.col("tags"), F.lit("")), ";")).alias("_t"),
    )
    return rows.select("market", "symbol", strip("_t").alias("tag")).where(F.col("tag") != "").distinct()


def with_store_symbol(rows: DataFrame, symbol: str = "symbol", market: str = "market", out: str = "store_symbol") -> DataFrame:
    """Add the history store's instrument name for each (symbol, market).

    The stripped inputs, the broker code and the web ticker are separate
    columns first, so each crosswalk rule is evaluated once per row and the
    generated code stays small.
    """
    staged = rows.withColumn("_xs", strip(symbol)).withColumn("_xm", upper_strip(market))
    staged = staged.withColumn("_xb", to_broker_code(F.col("_xs"), F.col("_xm"))).withColumn(
        "_xt", to_suffix_ticker(F.col("_xs"), F.col("_xm"))
    )
    # Never null ('' when a symbol cannot be mapped): joins on this column then add no
    # inferred not-null filter that would copy the whole crosswalk into the scan.
    name = F.coalesce(store_symbol_from_codes(F.col("_xb"), F.col("_xt"), F.col("_xm")), F.lit(""))
    return staged.withColumn(out, name).drop("_xs", "_xm", "_xb", "_xt")
