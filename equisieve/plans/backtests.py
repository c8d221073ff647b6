"""Backtest jobs: past selections, past forecasts, and fundamentals as they were known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equisieve.operators import backtest
from equisieve.operators.fundamentals import FIELDS, monthly_fundamentals
from equisieve.plans.common import DAILY_BARS_CTES, FEATURES_CTES, daily_bars, load, nan_null_sql
from equisieve.plans.research import score_sql


def selection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per past day, how the 20 best-ranked series did over the next five bars, against all candidates."""
    return backtest.selection_returns(backtest.ranked_days(daily_bars(spark, data_dir)), 20)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and month, how well the five-day forecasts made on every bar came true."""
    return backtest.forecast_errors(daily_bars(spark, data_dir))


def fundamentals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and month, the last close with the annual fundamentals that were public then."""
    return monthly_fundamentals(daily_bars(spark, data_dir), load(spark, data_dir, "fundamentals"))


def factor_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, month and factor of the score, how well it ordered series by their next five bars' return."""
    return backtest.monthly_evidence(backtest.daily_rank_correlations(daily_bars(spark, data_dir)))


# DuckDB statements of what the jobs return, used by the tests.

SELECTION_BACKTEST_SQL = f"""WITH {FEATURES_CTES},
forward AS (
  SELECT *, 0.0 AS forecast,
         CASE WHEN close <> 0 THEN lead(close, 5) OVER (PARTITION BY market, symbol ORDER BY day) / close - 1 END AS fwd
  FROM feat
),
passing AS (
  SELECT * FROM forward WHERE market = 'HK' AND close >= 5 AND volume >= 100000 AND coalesce(volatility_3, 0) <= 0.2
),
scored AS (SELECT *, round({score_sql(per='day')}, 9) AS score FROM passing),
numbered AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY score DESC, market, symbol) AS place FROM scored)
SELECT day, count(*) AS candidates, count(*) FILTER (WHERE place <= 20) AS picks,
       avg(fwd) FILTER (WHERE place <= 20) AS pick_return, avg(fwd) AS all_return
FROM numbered GROUP BY day"""

# The trend as it stood at every bar, from a separate fit of each bar's last 20.
_FITS_CTES = """numbered AS (SELECT *, row_number() OVER (PARTITION BY market, symbol ORDER BY day) AS x FROM bars),
fits AS (
  SELECT now.market, now.symbol, now.x, count(*) AS points, regr_slope(ln(past.close), past.x - now.x) AS slope
  FROM numbered now JOIN numbered past ON past.market = now.market AND past.symbol = now.symbol AND past.x BETWEEN now.x - 19 AND now.x
  WHERE past.close > 0 GROUP BY ALL
)"""

FORECAST_BACKTEST_SQL = f"""WITH {DAILY_BARS_CTES}, {_FITS_CTES},
cases AS (
  SELECT b.market, CAST(date_trunc('month', b.day) AS DATE) AS month, round(exp(5 * f.slope) - 1, 10) AS forecast,
         round(later.close / b.close - 1, 10) AS actual
  FROM numbered b JOIN fits f USING (market, symbol, x)
  JOIN numbered later ON later.market = b.market AND later.symbol = b.symbol AND later.x = b.x + 5
  WHERE f.points >= 3 AND f.slope IS NOT NULL AND b.close <> 0 AND later.close IS NOT NULL
)
SELECT market, month, count(*) AS cases, avg(forecast - actual) AS mean_error, avg(abs(forecast - actual)) AS mean_abs_error,
       avg(abs(actual)) AS naive_abs_error, avg(CASE WHEN sign(forecast) * sign(actual) = 1 THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM cases GROUP BY market, month"""

_FIELD_AS_OF = """(SELECT {value} FROM fundamentals f
   WHERE f.market = m.market AND f.symbol = m.symbol AND f.quarter = 'ANNUAL' AND f.field = '{field}' AND f.report_date <= m.day
   ORDER BY f.report_date DESC, f.report_id DESC LIMIT 1) AS {field}"""
_FIELDS_AS_OF = ",\n  ".join(_FIELD_AS_OF.format(field=f, value=nan_null_sql("value")) for f in FIELDS)

FUNDAMENTALS_AS_OF_SQL = f"""WITH {DAILY_BARS_CTES},
m AS (
  SELECT market, symbol, CAST(date_trunc('month', day) AS DATE) AS month, day, close FROM bars
  QUALIFY row_number() OVER (PARTITION BY market, symbol, date_trunc('month', day) ORDER BY day DESC) = 1
)
SELECT market, symbol, month, day, close,
  {_FIELDS_AS_OF}
FROM m"""

FACTOR_EVIDENCE_SQL = f"""WITH {FEATURES_CTES}, {_FITS_CTES},
wide AS (
  SELECT f.market, f.day, round(f.ret_1d, 10) AS ret_1d, round(f.sma_3_gap, 10) AS sma_3_gap,
         round(f.volatility_3, 10) AS volatility_3, round(f.volume, 10) AS volume,
         round(CASE WHEN t.points >= 3 THEN exp(5 * t.slope) - 1 END, 10) AS forecast_return_5d,
         round(later.close / nullif(f.close, 0) - 1, 10) AS fwd
  FROM feat f JOIN numbered n USING (market, symbol, day)
  LEFT JOIN fits t ON t.market = n.market AND t.symbol = n.symbol AND t.x = n.x
  JOIN numbered later ON later.market = n.market AND later.symbol = n.symbol AND later.x = n.x + 5
),
cases AS (
  SELECT * FROM (UNPIVOT wide ON ret_1d, sma_3_gap, volatility_3, volume, forecast_return_5d INTO NAME factor VALUE value)
  WHERE fwd IS NOT NULL
),
ranked AS (
  SELECT market, day, factor,
    rank() OVER (PARTITION BY market, day, factor ORDER BY value) + (count(*) OVER (PARTITION BY market, day, factor, value) - 1) / 2.0 AS a,
    rank() OVER (PARTITION BY market, day, factor ORDER BY fwd) + (count(*) OVER (PARTITION BY market, day, factor, fwd) - 1) / 2.0 AS b
  FROM cases
),
daily AS (
  SELECT market, day, factor, count(*) AS cases, round(corr(a, b), 10) AS ic FROM ranked
  GROUP BY market, day, factor HAVING min(a) < max(a) AND min(b) < max(b)
)
SELECT market, CAST(date_trunc('month', day) AS DATE) AS month, factor, count(*) AS days, CAST(sum(cases) AS BIGINT) AS cases,
       round(avg(ic), 9) AS mean_ic, avg(CASE WHEN ic > 0 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM daily GROUP BY ALL"""
