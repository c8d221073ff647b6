"""Research jobs over the daily history: features, forecasts, scores and candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisieve.operators import features as feat
from equisieve.operators import selection as sel
from equisieve.operators.forecast import forecast_returns as fit_forecasts
from equisieve.operators.ranking import RankSpec, percentile_ranks
from equisieve.plans.common import FEATURES_CTES, daily_bars


def ret_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily simple return of each bar against the previous bar of its series."""
    return feat.with_ret_1d(daily_bars(spark, data_dir)).select("market", "symbol", "day", "close", "ret_1d")


def sma_3_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap of each close to the mean of its last three closes."""
    return feat.with_features(daily_bars(spark, data_dir)).select("market", "symbol", "day", "sma_3_gap")


def volatility_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of the last three daily returns, per bar."""
    return feat.with_features(daily_bars(spark, data_dir)).select("market", "symbol", "day", "volatility_3")


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per series from its last bar."""
    return feat.latest_features(daily_bars(spark, data_dir)).select(
        "market", "symbol", "day", "close", "volume", "turnover", "ret_1d", "sma_3_gap", "volatility_3"
    )


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sectional percentile of each series' latest return, and its reverse.

    p is the average-tie percentile among non-null returns (0 for null);
    p_rev = 1 - p, the form the score uses for features where lower is
    better, so a null return gets 1.
    """
    latest = feat.latest_features(daily_bars(spark, data_dir)).select(
        "market", "symbol", F.round("ret_1d", sel.RANK_DECIMALS).alias("ret_1d")
    )
    ranked = percentile_ranks(latest, ["market", "symbol"], [RankSpec("p", "ret_1d")])
    return ranked.select("market", "symbol", "ret_1d", "p", (1 - F.col("p")).alias("p_rev"))


def forecast_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-day return forecast per series from a log-linear trend over its last 20 bars."""
    return fit_forecasts(daily_bars(spark, data_dir))


def attach_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest features with the forecast of each series joined on."""
    bars = daily_bars(spark, data_dir)
    joined = sel.with_forecast(feat.latest_features(bars), fit_forecasts(bars))
    return joined.select("market", "symbol", "close", "ret_1d", "volatility_3", "forecast_return_5d")


def _unforecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.with_forecast(feat.latest_features(daily_bars(spark, data_dir)), None)


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted percentile score of every series (no forecast model: forecasts tie at 0)."""
    scored = sel.composite_score(_unforecast_features(spark, data_dir))
    return scored.select("symbol", "market", "ret_1d", "volume", "volatility_3", "score")


def hard_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series passing the default market, price, volume, volatility and forecast thresholds."""
    kept = sel.hard_filters(_unforecast_features(spark, data_dir))
    return kept.select("symbol", "market", "close", "volume", "ret_1d", "volatility_3")


def scored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing the hard filters, scored over the passing rows."""
    return sel.composite_score(sel.hard_filters(_unforecast_features(spark, data_dir)))


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 20 screened series by composite score, numbered from 1."""
    top = sel.rank_top(scored_candidates(spark, data_dir), 20)
    return top.select("rank", "symbol", "market", "close", "volume", "ret_1d", "volatility_3", "score")


def top_candidates_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 20 screened series when the five-day forecast takes part in the score."""
    bars = daily_bars(spark, data_dir)
    top = sel.top_candidates(sel.with_forecast(feat.latest_features(bars), fit_forecasts(bars)))
    return top.select("rank", "symbol", "market", "close", "volume", "ret_1d", "volatility_3", "forecast_return_5d", "score")


def passthrough_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feature rows unscored, ranked by (market, symbol), for runs with selection off."""
    rows = sel.passthrough_candidates(feat.latest_features(daily_bars(spark, data_dir)))
    return rows.select("rank", "market", "symbol", "close", "ret_1d", "volatility_3", "forecast_return_5d", "score")


def portfolio_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top candidates under the HKD allow-list and at most 10 picks per market."""
    out = sel.portfolio_constraints(scored_candidates(spark, data_dir), sel.Constraints(), 20)
    return out.select("rank", "market", "symbol", "currency", "score")


# DuckDB statements of what the research queries return, used by the tests.


def _percentile_sql(col: str, per: str = "0") -> str:
    """p = (rank + (ties - 1) / 2) / non-null count over ``col`` rounded to 10 places, among rows
    that agree in ``per``; null gives 0."""
    v = f"round({col}, 10)"
    return (
        f"CASE WHEN {v} IS NULL THEN 0.0 ELSE (rank() OVER (PARTITION BY {per}, {v} IS NULL ORDER BY {v}) "
        f"+ (count(*) OVER (PARTITION BY {per}, {v}) - 1) / 2.0) / count({v}) OVER (PARTITION BY {per}) END"
    )


def score_sql(per: str = "0") -> str:
    return (
        f"0.0 + 0.5 * {_percentile_sql('forecast', per)} + 0.2 * {_percentile_sql('ret_1d', per)} "
        f"+ 0.2 * {_percentile_sql('volume', per)} + 0.1 * (1 - {_percentile_sql('volatility_3', per)})"
    )


_HARD_FILTERED = """
filtered AS (
  SELECT market, symbol, close, volume, ret_1d, volatility_3, 0.0 AS forecast FROM latest
  WHERE market IN ('HK') AND close >= 5 AND volume >= 100000 AND coalesce(volatility_3, 0) <= 0.2
)"""

RET_1D_SQL = f"WITH {FEATURES_CTES} SELECT market, symbol, day, close, ret_1d FROM feat"
SMA_3_GAP_SQL = f"WITH {FEATURES_CTES} SELECT market, symbol, day, sma_3_gap FROM feat"
VOLATILITY_3_SQL = f"WITH {FEATURES_CTES} SELECT market, symbol, day, volatility_3 FROM feat"
LATEST_FEATURES_SQL = f"""WITH {FEATURES_CTES}
SELECT market, symbol, day, close, volume, turnover, ret_1d, sma_3_gap, volatility_3 FROM latest"""
PERCENTILE_RANK_SQL = f"""WITH {FEATURES_CTES}
SELECT market, symbol, round(ret_1d, 10) AS ret_1d, {_percentile_sql('ret_1d')} AS p,
       1 - {_percentile_sql('ret_1d')} AS p_rev
FROM latest"""
COMPOSITE_SCORE_SQL = f"""WITH {FEATURES_CTES}
SELECT symbol, market, ret_1d, volume, volatility_3, {score_sql()} AS score
FROM (SELECT *, 0.0 AS forecast FROM latest)"""
HARD_FILTERS_SQL = f"""WITH {FEATURES_CTES}, {_HARD_FILTERED}
SELECT symbol, market, close, volume, ret_1d, volatility_3 FROM filtered"""
SCORED_SQL_CTES = f"""{FEATURES_CTES}, {_HARD_FILTERED},
scored AS (SELECT *, round({score_sql()}, 9) AS score FROM filtered)"""
TOP_CANDIDATES_SQL = f"""WITH {SCORED_SQL_CTES}
SELECT CAST(row_number() OVER (ORDER BY score DESC, market, symbol) AS INTEGER) AS rank,
       symbol, market, close, volume, ret_1d, volatility_3, score
FROM scored ORDER BY score DESC, market, symbol LIMIT 20"""
PASSTHROUGH_CANDIDATES_SQL = f"""WITH {FEATURES_CTES}
SELECT CAST(row_number() OVER (ORDER BY market, symbol) AS INTEGER) AS rank, market, symbol, close, ret_1d,
       volatility_3, 0.0 AS forecast_return_5d, 0.0 AS score
FROM latest"""
PORTFOLIO_CONSTRAINTS_SQL = f"""WITH {SCORED_SQL_CTES},
allowed AS (
  SELECT *, CASE market WHEN 'HK' THEN 'HKD' WHEN 'US' THEN 'USD' WHEN 'CN' THEN 'CNY' WHEN 'EU' THEN 'EUR' END AS currency
  FROM scored
),
capped AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY market ORDER BY score DESC, symbol) AS _pos FROM allowed
    WHERE currency IN ('HKD')
  ) WHERE _pos <= 10
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, market, symbol) AS INTEGER) AS rank, market, symbol, currency, score
FROM capped ORDER BY score DESC, market, symbol LIMIT 20"""
FORECAST_RETURNS_SQL = f"""WITH {FEATURES_CTES},
recent AS (
  SELECT market, symbol, close, count(*) OVER (PARTITION BY market, symbol) - _age + 1 AS x
  FROM with_ret WHERE _age <= 20
),
fit AS (
  SELECT market, symbol, count(*) AS pts, regr_slope(ln(close), x) AS slope
  FROM recent WHERE close > 0 GROUP BY market, symbol
)
SELECT market, symbol, exp(5 * slope) - 1 AS forecast_return_5d, 'loglinear_20' AS model
FROM fit WHERE pts >= 3 AND slope IS NOT NULL"""
ATTACH_FORECAST_SQL = f"""WITH {FEATURES_CTES},
recent AS (
  SELECT market, symbol, close, count(*) OVER (PARTITION BY market, symbol) - _age + 1 AS x
  FROM with_ret WHERE _age <= 20
),
fit AS (
  SELECT market, symbol, count(*) AS pts, regr_slope(ln(close), x) AS slope
  FROM recent WHERE close > 0 GROUP BY market, symbol
),
fc AS (SELECT market, symbol, exp(5 * slope) - 1 AS forecast_return_5d FROM fit WHERE pts >= 3 AND slope IS NOT NULL)
SELECT l.market, l.symbol, l.close, l.ret_1d, l.volatility_3,
       coalesce(fc.forecast_return_5d, CASE WHEN (SELECT count(*) FROM fc) = 0 THEN 0.0 END) AS forecast_return_5d
FROM latest l LEFT JOIN fc USING (market, symbol)"""
