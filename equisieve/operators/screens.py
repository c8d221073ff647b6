"""Screens judged at each series' last bar on or before an as-of date.

A screen spec is a list of filter dicts in the broker's request shape; the
supported filter types and fields form a closed list and anything else is
rejected. Every indicator is a window over the series' own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equisieve.functions.markets import default_currency
from equisieve.operators.features import bars_as_of, frame, full_mean, last_per_series
from equisieve.operators.ranking import global_row_number

SIMPLE_FIELDS = {"CUR_PRICE": "close", "VOLUME": "volume", "TURNOVER": "turnover"}
ACCUMULATE_FIELDS = {"VOLUME": "volume", "TURNOVER": "turnover"}
INDICATORS = {"MA"}
POSITIONS = {"MORE", "LESS"}


def _in_range(value: Column, low: float | None, high: float | None) -> Column:
    cond = value.isNotNull()
    if low is not None:
        cond = cond & (value >= low)
    if high is not None:
        cond = cond & (value <= high)
    return F.coalesce(cond, F.lit(False))


def judged(bars: DataFrame, as_of: str | None, **indicators: Column) -> DataFrame:
    """Each series' last bar on or before ``as_of`` with indicator columns computed over its history."""
    rows = bars_as_of(bars, as_of)
    for name, expr in indicators.items():
        rows = rows.withColumn(name, expr)
    return last_per_series(rows)


def screen_simple(bars: DataFrame, as_of: str | None = None, low: float | None = None, high: float | None = None, field: str = "CUR_PRICE") -> DataFrame:
    """Series whose snapshot field (close for CUR_PRICE) lies in [low, high]."""
    col = SIMPLE_FIELDS[field]
    last = judged(bars, as_of)
    return last.where(_in_range(F.col(col), low, high))


def accumulated(col: str, days: int) -> Column:
    """Sum over the bar and the ``days - 1`` before it; null when every value is null."""
    w = frame(days)
    return F.when(F.count(col).over(w) > 0, F.sum(col).over(w))


def screen_accumulate(bars: DataFrame, as_of: str | None = None, days: int = 1, low: float | None = None, high: float | None = None, field: str = "VOLUME") -> DataFrame:
    """Series whose field summed over the last ``days`` bars lies in [low, high]."""
    col = ACCUMULATE_FIELDS[field]
    last = judged(bars, as_of, acc_value=accumulated(col, days))
    return last.where(_in_range(F.col("acc_value"), low, high))


def latest_reports(fundamentals: DataFrame, field: str, quarter: str = "ANNUAL", as_of: str | None = None) -> DataFrame:
    """Per (market, symbol), the report of ``field`` and ``quarter`` public last by ``as_of``
    (latest report date, then the largest report id, so restatements win)."""
    rows = fundamentals.where((F.col("field") == field) & (F.col("quarter") == quarter))
    if as_of is not None:
        rows = rows.where(F.col("report_date") <= F.lit(as_of).cast("date"))
    order = F.struct("report_date", "report_id")
    best = rows.groupBy("market", "symbol").agg(F.max_by(F.struct("fiscal_year", "report_date", "value"), order).alias("_r"))
    return best.select("market", "symbol", "_r.fiscal_year", "_r.report_date", "_r.value")


def screen_financial(fundamentals: DataFrame, field: str, quarter: str = "ANNUAL", as_of: str | None = None, low: float | None = None, high: float | None = None) -> DataFrame:
    """Series whose latest public value of a reported field lies in [low, high]."""
    latest = latest_reports(fundamentals, field, quarter, as_of)
    return latest.where(_in_range(F.col("value"), low, high))


def screen_pattern(bars: DataFrame, as_of: str | None = None, periods=(5, 10, 20), consecutive_period: int = 3, rising: bool = True) -> DataFrame:
    """Series whose moving averages were stacked (shortest above, rising) on the judged bar
    and the ``consecutive_period - 1`` bars before it."""
    rows = bars_as_of(bars, as_of)
    names = [f"ma_{n}" for n in periods]
    for n, name in zip(periods, names):
        rows = rows.withColumn(name, full_mean("close", n))
    stacked = F.lit(True)
    for a, b in zip(names, names[1:]):
        stacked = stacked & ((F.col(a) > F.col(b)) if rising else (F.col(a) < F.col(b)))
    rows = rows.withColumn("_stacked", F.coalesce(stacked, F.lit(False)))
    w = frame(consecutive_period)
    rows = rows.withColumn("_held", F.count_if(F.col("_stacked")).over(w))
    return last_per_series(rows).where(F.col("_held") == consecutive_period).drop("_stacked", "_held")


def _indicator(spec: dict) -> tuple[str, int]:
    name = str(spec.get("stock_field1", "")).upper()
    params = spec.get("stock_field1_para") or []
    if name not in INDICATORS or len(params) != 1:
        raise ValueError(f"unsupported indicator: {spec.get('stock_field1')!r} {params!r}")
    return f"{name.lower()}_{int(params[0])}", int(params[0])


def indicator_predicates(filters: list[dict]) -> tuple[dict[str, Column], list[Column]]:
    """Indicator columns and predicates of custom-indicator filters (``MA(n)`` against
    ``VALUE`` or another ``MA``; ``MORE`` and ``LESS`` are strict)."""
    columns: dict[str, Column] = {}
    preds: list[Column] = []
    for spec in filters:
        if spec.get("type") != "custom_indicator":
            raise ValueError(f"unsupported filter type: {spec.get('type')!r}")
        if str(spec.get("ktype", "K_DAY")).upper() != "K_DAY" or int(spec.get("consecutive_period", 1)) > 1:
            raise ValueError("longer bars and several bars in a row need screen_by_spec")
        position = str(spec.get("relative_position", "")).upper()
        if position not in POSITIONS:
            raise ValueError(f"unsupported relative_position: {spec.get('relative_position')!r}")
        left, n = _indicator(spec)
        columns[left] = full_mean("close", n)
        other = str(spec.get("stock_field2", "VALUE")).upper()
        if other == "VALUE":
            right = F.lit(float(spec["value"]))
        else:
            rname, rn = _indicator({"stock_field1": other, "stock_field1_para": spec.get("stock_field2_para")})
            columns[rname] = full_mean("close", rn)
            right = F.col(rname)
        cmp = (F.col(left) > right) if position == "MORE" else (F.col(left) < right)
        if not spec.get("is_no_filter", False):
            preds.append(F.coalesce(cmp, F.lit(False)))
    return columns, preds


def screen_indicator(bars: DataFrame, filters: list[dict], as_of: str | None = None) -> DataFrame:
    """Series passing every custom-indicator filter on the judged bar."""
    columns, preds = indicator_predicates(filters)
    last = judged(bars, as_of, **columns)
    cond = F.lit(True)
    for p in preds:
        cond = cond & p
    return last.where(cond)


def screen_universe(
    bars: DataFrame,
    filters: list[dict],
    market: str = "HK",
    plates: DataFrame | None = None,
    plate_code: str | None = None,
    cap: int = 40000,
    as_of: str | None = None,
    sort_field: str | None = None,
) -> DataFrame:
    """Run a screen spec inside one market (and optional plate), keep the first ``cap``
    hits by the sort field descending then symbol, and emit them as a universe.

    ``all_count`` is the number of hits before the cap; it comes from the same
    range-partitioned numbering that applies the cap, so no global aggregate
    has to be joined back.
    """
    if not filters:
        raise ValueError("a screen needs at least one filter")
    candidates = bars.where(F.col("market") == market)
    if plate_code:
        if plates is None:
            raise ValueError("plate_code given without a plates table")
        members = plates.where((F.col("plate_code") == plate_code) & (F.col("market") == market)).select("market", "symbol")
        candidates = candidates.join(members.distinct(), ["market", "symbol"], "left_semi")
    hits = screen_indicator(candidates, filters, as_of)
    sort_col = sort_field or _indicator(filters[0])[0]
    numbered = global_row_number(hits, [F.col(sort_col).desc(), F.col("symbol")], "_pos", total="all_count")
    return numbered.where(F.col("_pos") <= cap).select(
        "symbol", "market", default_currency(F.col("market")).alias("currency"),
        F.lit("screen_filter").alias("tags"), sort_col, "all_count",
        (F.col("all_count") > cap).alias("truncated"),
    )


def liquidity_rules(
    bars: DataFrame,
    tags: DataFrame,
    as_of: str | None = None,
    lookback: int = 20,
    min_avg_turnover: float = 10_000_000,
    min_avg_volume: float = 100_000,
    price_min: float = 1,
    price_max: float = 1000,
    exclude_tags=("exclude_st",),
    preferred_tags=("core", "growth"),
) -> DataFrame:
    """Keep liquid series: mean close*volume and mean volume over the last ``lookback`` bars,
    a close in the price band and no excluded tag; flag preferred tags.

    ``tags`` holds (market, symbol, tag) rows, one per label.
    """
    w = frame(lookback)
    last = judged(
        bars, as_of,
        avg_turnover=F.avg(F.col("close") * F.col("volume")).over(w),
        avg_volume=F.avg("volume").over(w),
    )
    per_series = tags.groupBy("market", "symbol").agg(
        F.bool_or(F.col("tag").isin(list(exclude_tags))).alias("_excluded"),
        F.bool_or(F.col("tag").isin(list(preferred_tags))).alias("preferred"),
    )
    joined = last.join(per_series, ["market", "symbol"], "left")
    keep = (
        F.coalesce(F.col("avg_turnover") >= min_avg_turnover, F.lit(False))
        & F.coalesce(F.col("avg_volume") >= min_avg_volume, F.lit(False))
        & F.coalesce(F.col("close").between(price_min, price_max), F.lit(False))
        & ~F.coalesce(F.col("_excluded"), F.lit(False))
    )
    return joined.where(keep).withColumn("preferred", F.coalesce(F.col("preferred"), F.lit(False))).drop("_excluded")
