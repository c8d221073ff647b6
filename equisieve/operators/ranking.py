"""Cross-sectional ranks computed without funnelling the market through one task.

A rank over all instruments needs a global order. Instead of an unpartitioned
window, the distinct values of every ranked feature are range-partitioned
together; each range counts its own rows, a table with one row per range and
feature (its size is bounded by the partition count times the feature count,
so it is safe to broadcast) turns those counts into offsets, and ranks inside
a range come from a window partitioned by range.

The input, one row per ranked entity, is written once to the shared folder
first: the range sampling pass and the join back would otherwise each
recompute it from the full history. The ranged rows are written too, each with
the number of its range: range bounds come from a sample, so a second pass
over the same plan could draw other bounds, and offsets would not fit the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equisieve.session import broadcast_if_small, default_parallelism, stage


@dataclass(frozen=True)
class RankSpec:
    """Rank ``value`` into column ``out``; ``descending`` ranks the largest first."""

    out: str
    value: str
    descending: bool = False


# Rows per range partition: a range is ranked by one task, so this bounds its work.
ROWS_PER_RANGE = 200_000


def _range_count(staged: DataFrame, partitions: int | None) -> int:
    """Number of ranges for a staged input: enough to keep each near ``ROWS_PER_RANGE``
    rows, at most the shuffle partition count (or ``partitions`` when given)."""
    if partitions:
        return partitions
    cap = default_parallelism(staged.sparkSession)
    return max(1, min(cap, -(-staged.count() // ROWS_PER_RANGE)))


def _percentiles(long: DataFrame, parts: int, feature_count: int) -> DataFrame:
    """(_f, _v) -> _p for a long table of (_f feature, _v value) rows, nulls excluded.

    The offsets table has at most one row per range and feature.
    """
    values = long.where(F.col("_v").isNotNull()).groupBy("_f", "_v").agg(F.count("*").alias("_t"))
    ranged = stage(values.repartitionByRange(parts, "_f", "_v").withColumn("_b", F.spark_partition_id()), "value-ranges")
    sizes = ranged.groupBy("_f", "_b").agg(F.sum("_t").alias("_bt"))
    before = Window.partitionBy("_f").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_f", "_b",
        F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"),
        F.sum("_bt").over(Window.partitionBy("_f")).alias("_n"),
    )
    within = Window.partitionBy("_b", "_f").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_lt", F.coalesce(F.sum("_t").over(within), F.lit(0)))
        .join(broadcast_if_small(offsets, parts * feature_count), ["_f", "_b"])
        .select("_f", "_v", ((F.col("_off") + F.col("_lt") + (F.col("_t") + 1) / 2) / F.col("_n")).alias("_p"))
    )


def percentile_ranks(df: DataFrame, keys: list[str], specs: list[RankSpec], partitions: int | None = None) -> DataFrame:
    """Add one percentile column per spec: (rank + (ties - 1) / 2) / n.

    rank is 1-based among the non-null values, ties share the average rank, n
    counts the non-null values, and a null value gets 0. ``keys`` must identify
    a row of ``df``.
    """
    df = stage(df, "rank-input")
    parts = _range_count(df, partitions)
    items = [
        F.struct(F.lit(s.out).alias("_f"), (-F.col(s.value) if s.descending else F.col(s.value)).cast("double").alias("_v"))
        for s in specs
    ]
    long = df.select(*keys, F.explode(F.array(*items)).alias("_i")).select(*keys, "_i._f", "_i._v")
    pct = _percentiles(long, parts, len(specs))
    scored = long.join(pct, ["_f", "_v"], "left")
    wide = scored.groupBy(*keys).agg(
        *[F.coalesce(F.max(F.when(F.col("_f") == s.out, F.col("_p"))), F.lit(0.0)).alias(s.out) for s in specs]
    )
    return df.join(wide, keys, "left")


def percentile_ranks_within(df: DataFrame, groups: list[str], specs: list[RankSpec]) -> DataFrame:
    """The same percentiles, ranked separately inside every group of ``groups``, all groups in one pass.

    Meant for many cross-sections at once, such as one for every past day: the rows are
    shuffled once by group and sorted there once for each spec, so a group must be one that a
    task can sort (it spills to disk when it is large). A market's rows of one day are.
    """
    whole = Window.partitionBy(*groups)
    for s in specs:
        value = F.col(s.value)
        ranked = whole.orderBy(value.desc_nulls_last() if s.descending else value.asc_nulls_last())
        # Rows below a value, plus rows up to and including its ties: their mean is the shared rank.
        below, up_to = F.rank().over(ranked) - 1, F.count(value).over(ranked)
        share = (below + up_to + 1) / 2 / F.count(value).over(whole)
        df = df.withColumn(s.out, F.when(value.isNull(), F.lit(0.0)).otherwise(share))
    return df


def percentile_rank(df: DataFrame, keys: list[str], value: str, out: str, descending: bool = False) -> DataFrame:
    return percentile_ranks(df, keys, [RankSpec(out, value, descending)])


def global_row_number(df: DataFrame, order: list, out: str = "rank", partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` (a total order), range-partitioned, no single task.

    With ``total`` set, that column carries n on every row.
    """
    staged = stage(df, "numbering-input")
    parts = _range_count(staged, partitions)
    ranged = stage(staged.repartitionByRange(parts, *order).withColumn("_b", F.spark_partition_id()), "row-ranges")
    sizes = ranged.groupBy("_b").agg(F.count("*").alias("_bt"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_b",
        F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"),
        F.sum("_bt").over(Window.partitionBy(F.lit(0))).alias("_n"),
    )
    w = Window.partitionBy("_b").orderBy(*order)
    out_df = (
        ranged.withColumn("_rn", F.row_number().over(w))
        .join(broadcast_if_small(offsets, parts), "_b")
        .withColumn(out, (F.col("_off") + F.col("_rn")).cast("int"))
    )
    if total:
        out_df = out_df.withColumn(total, F.col("_n").cast("long"))
    return out_df.drop("_b", "_rn", "_off", "_n")
