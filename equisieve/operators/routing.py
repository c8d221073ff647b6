"""Provider routing: the first eligible data provider per instrument, fallbacks and rejections.

The routing configuration is a small, fixed-size table (one row per route
entry); it is resolved per market first, and the resolved table, whose size is
bounded by the number of markets, is broadcast to the universe once its row count
is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equisieve.session import broadcast_if_small

DEFAULT_IMPLEMENTED = ("brokergw", "webquotes", "us_files", "cn_files")


def provider_settings(routes: DataFrame) -> DataFrame:
    """One settings row per configured provider (rows with a kind)."""
    configured = routes.where(F.col("kind").isNotNull())
    return configured.groupBy("provider").agg(
        F.first("kind", ignorenulls=True).alias("kind"),
        F.first("enabled", ignorenulls=True).alias("enabled"),
        F.first("allowed_markets", ignorenulls=True).alias("allowed_markets"),
        F.first("datasets", ignorenulls=True).alias("datasets"),
    )


def route_entries(routes: DataFrame, dataset: str = "history_bars", selected=None) -> DataFrame:
    """(market, position, provider) route entries of ``dataset``.

    ``selected`` providers, when given, replace each market's route.
    """
    entries = routes.where((F.col("dataset") == dataset) & F.col("provider").isNotNull() & F.col("market").isNotNull())
    if selected:
        markets = entries.select("market").distinct()
        chosen = F.posexplode(F.array(*[F.lit(p) for p in selected]))
        return markets.select("market", chosen.alias("position", "provider"))
    return entries.select("market", "position", "provider")


def evaluate_routes(routes: DataFrame, dataset: str = "history_bars", implemented=DEFAULT_IMPLEMENTED, selected=None) -> DataFrame:
    """Each route entry with the first reason its provider is rejected (null if eligible)."""
    entries = route_entries(routes, dataset, selected)
    joined = entries.join(provider_settings(routes), "provider", "left")
    allowed = F.coalesce(F.col("allowed_markets"), F.array().cast("array<string>"))
    datasets = F.coalesce(F.col("datasets"), F.array().cast("array<string>"))
    reason = (
        F.when(F.col("kind").isNull(), "not_configured")
        .when(~F.coalesce(F.col("enabled"), F.lit(False)), "disabled")
        .when((F.size(allowed) > 0) & ~F.array_contains(allowed, F.col("market")), "market_not_allowed")
        .when((F.size(datasets) > 0) & ~F.array_contains(datasets, F.lit(dataset)), "dataset_not_allowed")
        .when(~F.col("provider").isin(list(implemented)), "not_implemented")
    )
    return joined.select("market", "position", "provider", reason.alias("rejection"))


def market_routes(routes: DataFrame, dataset: str = "history_bars", implemented=DEFAULT_IMPLEMENTED, selected=None) -> DataFrame:
    """Per market: route providers in order, the eligible ones, and 'provider:reason' rejections."""
    evaluated = evaluate_routes(routes, dataset, implemented, selected)
    ordered = F.array_sort(F.collect_list(F.struct("position", "provider", "rejection")))
    per_market = evaluated.groupBy("market").agg(ordered.alias("_routes"))
    return per_market.select(
        "market",
        F.transform("_routes", lambda r: r["provider"]).alias("candidate_providers"),
        F.transform(F.filter("_routes", lambda r: r["rejection"].isNull()), lambda r: r["provider"]).alias("eligible"),
        F.transform("_routes", lambda r: F.concat(r["provider"], F.lit(":"), r["rejection"])).alias("rejections"),
    )


def resolve_routes(universe: DataFrame, routes: DataFrame, dataset: str = "history_bars", implemented=DEFAULT_IMPLEMENTED, allowed_markets=(), selected=None) -> DataFrame:
    """Universe rows with their routing outcome: provider, fallbacks, or the skip reason."""
    per_market = market_routes(routes, dataset, implemented, selected)
    # One row per routed market: counted (over the small routing table) before it is broadcast.
    joined = universe.join(broadcast_if_small(per_market, per_market.count()), "market", "left")
    market_ok = F.col("market").isin(list(allowed_markets)) if allowed_markets else F.lit(True)
    reason = (
        F.when(~market_ok, "filtered_by_allowed_market")
        .when(F.col("candidate_providers").isNull() | (F.size("candidate_providers") == 0), "no_route_for_market")
        .when(F.size("eligible") == 0, "no_eligible_provider")
    )
    return joined.withColumn("reason", reason)


def route_providers(universe: DataFrame, routes: DataFrame, **kw) -> DataFrame:
    """Routed instruments: the first eligible provider and the other eligible ones in order."""
    resolved = resolve_routes(universe, routes, **kw).where(F.col("reason").isNull())
    return resolved.select(
        "symbol", "market", F.col("eligible")[0].alias("provider"),
        F.slice("eligible", 2, F.greatest(F.size("eligible") - 1, F.lit(0))).alias("fallback_providers"),
    )


def route_rejections(universe: DataFrame, routes: DataFrame, **kw) -> DataFrame:
    """Unrouted instruments with the reason, route providers and each provider's rejection."""
    resolved = resolve_routes(universe, routes, **kw).where(F.col("reason").isNotNull())
    empty = F.array().cast("array<string>")
    late = F.col("reason") == "no_eligible_provider"
    return resolved.select(
        "symbol", "market", "reason",
        F.when(late, F.col("candidate_providers")).otherwise(empty).alias("candidate_providers"),
        F.when(late, F.col("rejections")).otherwise(empty).alias("rejections"),
    )
