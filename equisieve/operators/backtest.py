"""Replays over the stored history: what selection and forecasts would have said on every past day,
and what prices did next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisieve.operators import features as feat
from equisieve.operators import selection as sel
from equisieve.operators.forecast import forecasts_at_every_bar

RETURN_DECIMALS = 10


def ranked_days(
    bars: DataFrame, rules: sel.HardFilters = sel.HardFilters(), weights: dict | None = None, horizon: int = 5,
) -> DataFrame:
    """Every past day's candidates as the selection would have ranked them that evening.

    One row per day and series with a bar that day that passes ``rules``, with its score, its
    ``rank`` among the day's rows and ``forward_return``, its return over the next ``horizon``
    bars. Features look back only, so later bars affect nothing but the forward return. The bars
    are shuffled once by series for the features and the passing rows once by day for all ranks.
    """
    rows = feat.with_features(bars).withColumn("forward_return", feat.forward_return(horizon))
    scored = sel.composite_score(sel.hard_filters(sel.with_forecast(rows, None), rules), weights, within=["day"])
    scored = scored.withColumn("score", F.round("score", sel.SCORE_DECIMALS))
    best_first = Window.partitionBy("day").orderBy(F.col("score").desc(), "market", "symbol")
    return scored.select(
        "day", F.row_number().over(best_first).alias("rank"), "market", "symbol", "close", "volume",
        "ret_1d", "volatility_3", "score", "forward_return",
    )


def selection_returns(ranked: DataFrame, top_n: int = 20) -> DataFrame:
    """Per day, the mean forward return of the first ``top_n`` candidates against that of all of them."""
    picked = F.col("rank") <= top_n
    return ranked.groupBy("day").agg(
        F.count("*").alias("candidates"), F.count_if(picked).alias("picks"),
        F.avg(F.when(picked, F.col("forward_return"))).alias("pick_return"), F.avg("forward_return").alias("all_return"),
    )


def forecast_errors(bars: DataFrame, horizon: int = 5) -> DataFrame:
    """Per market and month of the forecasting bar, how the forecasts compare with what prices then did.

    ``naive_abs_error`` is the error of always forecasting no change; ``hit_rate`` the share of
    forecasts with the right sign, where a flat forecast or a flat price is never right.
    """
    rows = forecasts_at_every_bar(bars, horizon=horizon).select(
        "market", F.trunc("day", "month").alias("month"),
        F.round("forecast_return_5d", RETURN_DECIMALS).alias("forecast"),
        F.round(feat.forward_return(horizon), RETURN_DECIMALS).alias("actual"),
    )
    error = F.col("forecast") - F.col("actual")
    hit = ((F.col("forecast") > 0) & (F.col("actual") > 0)) | ((F.col("forecast") < 0) & (F.col("actual") < 0))
    return rows.where("forecast IS NOT NULL AND actual IS NOT NULL").groupBy("market", "month").agg(
        F.count("*").alias("cases"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error"),
        F.avg(F.abs("actual")).alias("naive_abs_error"), F.avg(hit.cast("double")).alias("hit_rate"),
    )


# What the score is made of, and what could be.
FACTORS = ("ret_1d", "sma_3_gap", "volatility_3", "volume", "forecast_return_5d")


def daily_rank_correlations(bars: DataFrame, factors: tuple[str, ...] = FACTORS, horizon: int = 5) -> DataFrame:
    """Per market, day and factor, how well the factor ordered the series by their next returns.

    ``ic`` is the correlation of both ranks over the ``cases`` series with a bar that day, a
    factor and a return over the next ``horizon`` bars; a day on which either doesn't vary has no
    row. Ranks are counted in halves around their mean, as whole numbers, so their sums are exact
    whatever the order of the rows. A market's rows of one day and factor are sorted by one task.
    """
    rows = forecasts_at_every_bar(feat.with_features(bars), horizon=horizon).withColumn("_next", feat.forward_return(horizon))
    each = F.explode(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.round(F.col(f).cast("double"), RETURN_DECIMALS).alias("value")) for f in factors
    ]))
    cases = rows.select("market", "day", F.round("_next", RETURN_DECIMALS).alias("_next"), each.alias("_f")).select(
        "market", "day", "_f.factor", "_f.value", "_next"
    ).where("value IS NOT NULL AND _next IS NOT NULL")
    group = Window.partitionBy("market", "day", "factor")

    def centred_rank(column: str) -> Column:
        ordered = group.orderBy(column)
        return F.rank().over(ordered) - 1 + F.count("*").over(ordered) - F.count("*").over(group)

    ranked = cases.select("market", "day", "factor", centred_rank("value").alias("a"), centred_rank("_next").alias("b"))
    sums = ranked.groupBy("market", "day", "factor").agg(
        F.count("*").alias("cases"), F.sum(F.col("a") * F.col("b")).cast("double").alias("ab"),
        F.sum(F.col("a") * F.col("a")).cast("double").alias("aa"), F.sum(F.col("b") * F.col("b")).cast("double").alias("bb"),
    )
    ic = F.round(F.col("ab") / (F.sqrt("aa") * F.sqrt("bb")), RETURN_DECIMALS)
    return sums.where("aa > 0 AND bb > 0").select("market", "day", "factor", "cases", ic.alias("ic"))


def monthly_evidence(correlations: DataFrame) -> DataFrame:
    """Per market, month and factor, the mean of the days' rank correlations and the share above 0."""
    return correlations.groupBy("market", F.trunc("day", "month").alias("month"), "factor").agg(
        F.count("*").alias("days"), F.sum("cases").alias("cases"), F.round(F.avg("ic"), 9).alias("mean_ic"),
        F.avg((F.col("ic") > 0).cast("double")).alias("positive_share"),
    )
