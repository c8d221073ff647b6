"""Whole screen specs: one list that mixes price, accumulated, financial, pattern and indicator filters.

Every filter is a dict in the broker's request shape and becomes a condition on one series'
bars, daily or longer, or on its latest report. All conditions on bars of one length share a
single pass over them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equisieve.operators.features import SERIES, bars_as_of, frame, full_mean, last_per_series, series_window
from equisieve.operators.prices import resample_bars
from equisieve.operators.ranking import global_row_number
from equisieve.operators.screens import ACCUMULATE_FIELDS, POSITIONS, SIMPLE_FIELDS, accumulated, latest_reports

DAILY = "K_DAY"
LONGER_BARS = {"K_WEEK": "1W", "K_MON": "1M"}
# Averages that stand in this order, each above the next (or below it).
ALIGNED_AVERAGES = (5, 10, 20)
ALIGNMENTS = {"MA_ALIGNMENT_LONG": "MORE", "MA_ALIGNMENT_SHORT": "LESS"}
SORTS = ("ASCEND", "DESCEND")
DIGITS = 10


@dataclass(frozen=True)
class Condition:
    """What must hold on the last ``periods`` bars of one length; ``columns`` are worked out first."""

    holds: Column
    columns: dict[str, Column] = field(default_factory=dict)
    bars: str = DAILY
    periods: int = 1


def _known(told: object, known) -> str:
    name = str(told).upper()
    if name not in known:
        raise ValueError(f"unsupported value in a screen filter: {told!r}")
    return name


def _within(value: Column, spec: dict) -> Column:
    low, high = spec.get("filter_min"), spec.get("filter_max")
    holds = value.isNotNull()
    holds = holds if low is None else holds & (value >= low)
    return holds if high is None else holds & (value <= high)


def _value(spec: dict) -> tuple[str, Column]:
    """Name and value of what a simple or accumulate filter looks at."""
    if spec["type"] == "simple":
        name = SIMPLE_FIELDS[_known(spec.get("stock_field"), SIMPLE_FIELDS)]
        return name, F.col(name)
    days, wanted = int(spec.get("days", 1)), _known(spec.get("stock_field"), {"CHANGE_RATE", *ACCUMULATE_FIELDS})
    if wanted == "CHANGE_RATE":
        earlier = F.lag("close", days).over(series_window())
        return f"change_{days}", F.round(F.try_divide(F.col("close"), earlier) - 1, DIGITS)
    return f"{ACCUMULATE_FIELDS[wanted]}_{days}", accumulated(ACCUMULATE_FIELDS[wanted], days)


def _average(told: object, parameters: list | None) -> tuple[str, Column]:
    if _known(told, {"MA"}) and len(parameters or []) != 1:
        raise ValueError(f"an average takes one length, not {parameters!r}")
    return f"ma_{int(parameters[0])}", F.round(full_mean("close", int(parameters[0])), DIGITS)


def _compared(left: Column, position: str, right: Column) -> Column:
    return left > right if position == "MORE" else left < right


def _condition(spec: dict) -> Condition:
    """The condition of a filter on bars, which hold the values of simple and accumulate filters already."""
    if spec["type"] in ("simple", "accumulate"):
        return Condition(_within(F.col(_value(spec)[0]), spec))
    length = _known(spec.get("ktype", DAILY), {DAILY, *LONGER_BARS})
    periods = max(int(spec.get("consecutive_period", 1)), 1)
    if spec["type"] == "pattern":
        position = ALIGNMENTS[_known(spec.get("stock_field"), ALIGNMENTS)]
        columns = dict(_average("MA", [n]) for n in ALIGNED_AVERAGES)
        first, second, third = map(F.col, columns)
        return Condition(_compared(first, position, second) & _compared(second, position, third), columns, length, periods)
    position = _known(spec.get("relative_position"), POSITIONS)
    columns = dict([_average(spec.get("stock_field1"), spec.get("stock_field1_para"))])
    left = F.col(next(iter(columns)))
    if str(spec.get("stock_field2", "VALUE")).upper() == "VALUE":
        return Condition(_compared(left, position, F.lit(float(spec["value"]))), columns, length, periods)
    name, value = _average(spec["stock_field2"], spec.get("stock_field2_para"))
    return Condition(_compared(left, position, F.col(name)), columns | {name: value}, length, periods)


def _passing(bars: DataFrame, conditions: list[Condition]) -> DataFrame:
    """The last bar of each series on which all conditions hold."""
    rows = bars.withColumns({name: value for c in conditions for name, value in c.columns.items()})
    rows = rows.withColumns({f"_held_{i}": F.count_if(c.holds).over(frame(c.periods)) for i, c in enumerate(conditions)})
    last = last_per_series(rows)
    for i, condition in enumerate(conditions):
        last = last.where(F.col(f"_held_{i}") == condition.periods).drop(f"_held_{i}")
    return last


def screen_by_spec(bars: DataFrame, fundamentals: DataFrame, filters: list[dict], as_of: str | None = None) -> DataFrame:
    """Series that pass every filter at their last bar on or before ``as_of``, in the spec's order.

    Filter types are ``simple``, ``accumulate`` (``CHANGE_RATE`` is the change of the close over
    ``days`` bars), ``financial``, ``pattern`` and ``custom_indicator``; the last two may ask for
    weekly or monthly bars, the unfinished one included, and for several bars in a row. A null
    value fails. ``is_no_filter`` marks a filter that only adds its value. One filter on values may
    have a ``sort``; ``position`` counts from 1 in that order, then by symbol. The order of the
    filters does not matter. An empty list, an unknown type and unknown fields are errors.
    """
    if not filters:
        raise ValueError("a screen needs at least one filter")
    filters = [spec | {"type": str(spec.get("type")).strip().lower()} for spec in filters]
    conditions: dict[str, list[Condition]] = {DAILY: []}
    shown: dict[str, Column] = {}
    reports, order = [], []
    for spec in filters:
        _known(spec["type"], {"SIMPLE", "ACCUMULATE", "FINANCIAL", "PATTERN", "CUSTOM_INDICATOR"})
        if spec["type"] == "financial":
            name = str(spec["stock_field"]).lower()
            reports.append((name, spec))
        elif spec["type"] in ("simple", "accumulate"):
            name, shown[name] = _value(spec)
        if spec.get("sort"):
            if order or spec["type"] in ("pattern", "custom_indicator"):
                raise ValueError("one filter on a value can set the order")
            order = [F.col(name).asc_nulls_last() if _known(spec["sort"], SORTS) == "ASCEND" else F.col(name).desc_nulls_last()]
        if spec["type"] != "financial" and not spec.get("is_no_filter"):
            condition = _condition(spec)
            conditions.setdefault(condition.bars, []).append(condition)

    daily = bars_as_of(bars, as_of)
    hits = _passing(daily.withColumns(shown), conditions.pop(DAILY)).select(*SERIES, "day", *dict.fromkeys(["close", *shown]))
    for length, asked in conditions.items():
        longer = resample_bars(daily, LONGER_BARS[length]).withColumn("day", F.to_date("ts_utc"))
        hits = hits.join(_passing(longer, asked).select(*SERIES), SERIES, "left_semi")
    for name, spec in reports:
        latest = latest_reports(fundamentals, name, str(spec.get("quarter", "ANNUAL")).upper(), as_of)
        hits = hits.join(latest.select(*SERIES, F.col("value").alias(name)), SERIES, "left")
        if not spec.get("is_no_filter"):
            hits = hits.where(_within(F.col(name), spec))
    return global_row_number(hits, [*order, F.col("symbol"), F.col("market")], "position")
