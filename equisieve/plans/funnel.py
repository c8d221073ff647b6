"""Why an instrument was or wasn't picked: the screening followed step by step for the watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisieve.functions.symbols import to_suffix_ticker
from equisieve.operators import selection as SEL
from equisieve.operators.features import latest_features
from equisieve.operators.routing import resolve_routes
from equisieve.operators.universe import instruments
from equisieve.plans.common import FEATURES_CTES, daily_bars, load
from equisieve.plans.research import score_sql
from equisieve.plans.universe import ROUTES_SQL_CTES, ticker_sql


def screening_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watchlist instrument, how far it gets in the screening and what stops it."""
    routed = resolve_routes(instruments(load(spark, data_dir, "watchlist")), load(spark, data_dir, "provider_routes"))
    routed = routed.select("symbol", "market", to_suffix_ticker(F.col("symbol"), F.col("market")).alias("ticker"), "reason")
    return SEL.screening_outcomes(routed, latest_features(daily_bars(spark, data_dir)))


# DuckDB statement of what the job returns, used by the tests.
SCREENING_FUNNEL_SQL = f"""WITH {ROUTES_SQL_CTES}, {FEATURES_CTES},
passing AS (
  SELECT *, 0.0 AS forecast FROM latest
  WHERE market = 'HK' AND close >= 5 AND volume >= 100000 AND coalesce(volatility_3, 0) <= 0.2
),
scored AS (SELECT market, symbol, round({score_sql()}, 9) AS score FROM passing),
places AS (SELECT market, symbol, row_number() OVER (ORDER BY score DESC, market, symbol) AS position FROM scored),
asked AS (SELECT symbol, market, {ticker_sql('symbol', 'market')} AS ticker, reason FROM resolved)
SELECT a.symbol, a.market, a.ticker, l.day, l.close, l.volume, l.volatility_3,
  CASE WHEN a.reason IS NOT NULL THEN 'unrouted' WHEN l.day IS NULL THEN 'no_bars' WHEN l.market <> 'HK' THEN 'market'
       WHEN l.close IS NULL OR l.close < 5 THEN 'close' WHEN l.volume IS NULL OR l.volume < 100000 THEN 'volume'
       WHEN l.volatility_3 > 0.2 THEN 'volatility' WHEN p.position > 20 THEN 'not_in_top' ELSE 'picked' END AS outcome,
  a.reason, CASE WHEN a.reason IS NULL THEN p.position END AS position
FROM asked a LEFT JOIN latest l ON l.market = a.market AND l.symbol = a.ticker
LEFT JOIN places p ON p.market = a.market AND p.symbol = a.ticker"""
