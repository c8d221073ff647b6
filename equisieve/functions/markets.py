"""Market domains: default currencies and market inference from symbols."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from equisieve.functions.text import upper_strip

# Default settlement currency of each market.
MARKET_CURRENCY = {"US": "USD", "HK": "HKD", "CN": "CNY", "EU": "EUR", "JP": "JPY"}

# Exchange suffixes of web tickers that mark a European listing.
EU_SUFFIXES = ["DE", "PA", "AS", "MI"]


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(m, key)


def default_currency(market: Column, unknown: str | None = "UNKNOWN", markets: list[str] | None = None) -> Column:
    """Market default currency; ``unknown`` for any other market."""
    mapping = MARKET_CURRENCY if markets is None else {k: MARKET_CURRENCY[k] for k in markets}
    return F.coalesce(_lookup(mapping, market), F.lit(unknown))


def market_from_ticker(symbol: Column) -> Column:
    """Market of a stored instrument from its suffix: .HK, .SS/.SZ, European suffixes, else US."""
    eu = "|".join(EU_SUFFIXES)
    return (
        F.when(symbol.endswith(".HK"), "HK")
        .when(symbol.rlike(r"\.(SS|SZ)$"), "CN")
        .when(symbol.rlike(rf"\.({eu})$"), "EU")
        .otherwise("US")
    )


def instrument_from_vendor_code(code: Column) -> Column:
    """Stored instrument of a landed vendor code.

    Codes are trimmed and upper-cased; the broker's ``HK.ddddd`` becomes ``ddddd.HK``
    less one leading zero, so ``HK.09003`` and ``9003.HK`` meet.
    """
    c = upper_strip(code)
    digits = F.substring(c, 4, 5)
    return F.when(
        c.rlike(r"^HK\.\d{5}$"), F.concat(F.regexp_replace(digits, "^0", ""), F.lit(".HK"))
    ).otherwise(c)
