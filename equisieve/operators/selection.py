"""Selection: hard filters, percentile scores, top candidates and constraints."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisieve.functions.markets import default_currency
from equisieve.operators.ranking import RankSpec, global_row_number, percentile_ranks, percentile_ranks_within
from equisieve.session import stage


@dataclass(frozen=True)
class HardFilters:
    """Thresholds of the screening run; bounds are inclusive, None disables one."""

    market_whitelist: tuple[str, ...] = ("HK",)
    min_close: float | None = 5.0
    min_volume: float | None = 100000.0
    max_volatility_3: float | None = 0.2
    min_forecast_return_5d: float | None = -0.05


# Default weights of the composite score.
DEFAULT_WEIGHTS = {"forecast_return_5d": 0.5, "ret_1d": 0.2, "volume": 0.2, "volatility_3": 0.1}
# Features where a lower value is better, scored as 1 - percentile.
REVERSED_FEATURES = ("volatility_3",)
RANK_DECIMALS = 10
SCORE_DECIMALS = 9


@dataclass(frozen=True)
class Constraints:
    """Portfolio limits applied before the final cut."""

    currency_allowlist: tuple[str, ...] = ("HKD",)
    max_per_market: dict = field(default_factory=lambda: {"HK": 10})
    default_max_per_market: int | None = None


def with_forecast(features: DataFrame, forecasts: DataFrame | None) -> DataFrame:
    """Left-join forecasts on (market, symbol); with no forecasts at all the column is 0.0."""
    if forecasts is None:
        return features.withColumn("forecast_return_5d", F.lit(0.0))
    forecasts = stage(forecasts.select("market", "symbol", "forecast_return_5d"), "forecasts")
    has_any = forecasts.limit(1).count() > 0
    if not has_any:
        return features.withColumn("forecast_return_5d", F.lit(0.0))
    return features.join(forecasts.select("market", "symbol", "forecast_return_5d"), ["market", "symbol"], "left")


def filter_checks(rules: HardFilters = HardFilters(), with_forecast: bool = True) -> dict[str, Column]:
    """Every configured threshold by the name of what it looks at, in the order they are applied.

    Each is a condition that is never null: a null close or volume fails, a null volatility or
    forecast counts as 0.
    """
    checks = {}
    if rules.market_whitelist:
        checks["market"] = F.coalesce(F.col("market").isin(list(rules.market_whitelist)), F.lit(False))
    if rules.min_close is not None:
        checks["close"] = F.coalesce(F.col("close") >= rules.min_close, F.lit(False))
    if rules.min_volume is not None:
        checks["volume"] = F.coalesce(F.col("volume") >= rules.min_volume, F.lit(False))
    if rules.max_volatility_3 is not None:
        checks["volatility"] = F.coalesce(F.col("volatility_3"), F.lit(0.0)) <= rules.max_volatility_3
    if rules.min_forecast_return_5d is not None and with_forecast:
        checks["forecast"] = F.coalesce(F.col("forecast_return_5d"), F.lit(0.0)) >= rules.min_forecast_return_5d
    return checks


def hard_filters(candidates: DataFrame, rules: HardFilters = HardFilters()) -> DataFrame:
    """Keep rows passing every configured threshold; null close or volume fails."""
    checks = filter_checks(rules, "forecast_return_5d" in candidates.columns)
    return candidates.where(reduce(and_, checks.values(), F.lit(True)))


def composite_score(candidates: DataFrame, weights: dict | None = None, within: list[str] | None = None) -> DataFrame:
    """score = sum of weight * percentile of each feature (1 - percentile for volatility).

    Given weights override the defaults key by key; unknown keys and non-numeric
    values are ignored, and a feature absent from the table adds nothing. With
    ``within``, rows are ranked only among those with equal values there.
    """
    merged = dict(DEFAULT_WEIGHTS)
    for k, v in (weights or {}).items():
        if k in DEFAULT_WEIGHTS and isinstance(v, (int, float)) and not isinstance(v, bool):
            merged[k] = float(v)
    present = [f for f in merged if f in candidates.columns]
    rounded = candidates
    for f in present:
        rounded = rounded.withColumn(f"_r_{f}", F.round(F.col(f), RANK_DECIMALS))
    specs = [RankSpec(f"_p_{f}", f"_r_{f}") for f in present]
    if specs and within:
        out = percentile_ranks_within(rounded, within, specs)
    else:
        out = percentile_ranks(rounded, ["market", "symbol"], specs) if specs else rounded
    score = F.lit(0.0)
    for f in present:
        part = (1 - F.col(f"_p_{f}")) if f in REVERSED_FEATURES else F.col(f"_p_{f}")
        score = score + F.lit(merged[f]) * part
    out = out.withColumn("score", score)
    return out.drop(*[c for c in out.columns if c.startswith("_p_") or c.startswith("_r_")])


def rank_top(scored: DataFrame, top_n: int = 20) -> DataFrame:
    """Round the score to 9 places, sort by it descending, then market and symbol; keep
    ``max(top_n, 1)`` rows numbered from 1.

    Rounding first makes near-equal float sums tie, so the order does not hang
    on the last bit of a sum. Spark plans the sort and limit as a distributed
    top-k (``TakeOrderedAndProject``): each task keeps its best n rows and only
    those reach the final merge, so the numbering window sees at most n rows.
    """
    n = max(int(top_n), 1)
    rounded = scored.withColumn("score", F.round(F.col("score"), SCORE_DECIMALS))
    order = [F.col("score").desc(), F.col("market"), F.col("symbol")]
    top = rounded.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_candidates(features: DataFrame, rules: HardFilters = HardFilters(), weights: dict | None = None, top_n: int = 20) -> DataFrame:
    """Filter, score over the passing rows of all markets together, keep the best ``top_n``."""
    scored = composite_score(hard_filters(features, rules), weights)
    return rank_top(scored, top_n)


def passthrough_candidates(features: DataFrame) -> DataFrame:
    """Every feature row unscored (score and forecast 0), numbered by (market, symbol)."""
    rows = features.withColumn("score", F.lit(0.0)).withColumn("forecast_return_5d", F.lit(0.0))
    return global_row_number(rows, [F.col("market"), F.col("symbol")], "rank")


def portfolio_constraints(scored: DataFrame, constraints: Constraints = Constraints(), top_n: int = 20) -> DataFrame:
    """Apply the currency allow-list and per-market caps, then the final top-``top_n`` cut."""
    rows = scored.withColumn("currency", default_currency(F.col("market"), unknown=None))
    rows = rows.withColumn("score", F.round(F.col("score"), SCORE_DECIMALS))
    if constraints.currency_allowlist:
        rows = rows.where(F.col("currency").isin(list(constraints.currency_allowlist)))
    caps = dict(constraints.max_per_market)
    if caps or constraints.default_max_per_market is not None:
        per_market = Window.partitionBy("market").orderBy(F.col("score").desc(), "symbol")
        cap = F.lit(constraints.default_max_per_market)
        for market, limit in caps.items():
            cap = F.when(F.col("market") == market, F.lit(limit)).otherwise(cap)
        rows = rows.withColumn("_pos", F.row_number().over(per_market))
        # A literal bound lets Spark keep only the leading rows per market before the shuffle. The
        # final cut takes at most ``top_n`` rows, so without a cap no market needs more than that.
        limit = constraints.default_max_per_market if constraints.default_max_per_market is not None else max(int(top_n), 1)
        rows = rows.where(F.col("_pos") <= max([limit, *caps.values()]))
        rows = rows.where(cap.isNull() | (F.col("_pos") <= cap)).drop("_pos")
    return rank_top(rows, top_n)


def screening_outcomes(routed: DataFrame, features: DataFrame, rules: HardFilters = HardFilters(), weights: dict | None = None, top_n: int = 20) -> DataFrame:
    """How far each instrument gets in the screening, and what stops it.

    ``routed`` holds instruments with the ``ticker`` of their series and the ``reason`` why no
    provider serves them, null for routed ones; ``features`` the latest row of every series.
    ``outcome`` is the first that applies: ``unrouted``, ``no_bars``, the name of the first filter
    that the series fails, ``not_in_top`` or ``picked``. ``position`` is the place among all
    passing series, whether or not an instrument asks for them.
    """
    latest = stage(with_forecast(features, None), "screened-features")
    scored = composite_score(hard_filters(latest, rules), weights).select(
        "market", "symbol", F.round("score", SCORE_DECIMALS).alias("score")
    )
    places = global_row_number(scored, [F.col("score").desc(), F.col("market"), F.col("symbol")], "position")
    failed = F.coalesce(*[F.when(~passes, F.lit(name)) for name, passes in filter_checks(rules).items()], F.lit(None).cast("string"))
    series = latest.withColumn("_failed", failed).join(places.select("market", "symbol", "position"), ["market", "symbol"], "left")
    series = series.select("market", F.col("symbol").alias("ticker"), "day", "close", "volume", "volatility_3", "_failed", "position")
    outcome = (
        F.when(F.col("reason").isNotNull(), "unrouted")
        .when(F.col("day").isNull(), "no_bars")
        .when(F.col("_failed").isNotNull(), F.col("_failed"))
        .otherwise(F.when(F.col("position") <= max(top_n, 1), "picked").otherwise("not_in_top"))
    )
    return routed.join(series, ["market", "ticker"], "left").withColumn("outcome", outcome).select(
        "symbol", "market", "ticker", "day", "close", "volume", "volatility_3", "outcome", "reason",
        F.when(F.col("outcome").isin("not_in_top", "picked"), F.col("position").cast("long")).alias("position"),
    )
