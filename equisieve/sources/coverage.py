"""Upkeep of the stored coverage table, from one small part per series and month.

A sync changes few months of long histories. Only those months' bars are read again; their parts
replace the old ones, and coverage is put together from all parts, some twenty times fewer than bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisieve.operators import coverage as C
from equisieve.sources import store as S


def upsert_with_coverage(batch: DataFrame, store: str) -> list[tuple]:
    """``upsert_bars`` that keeps the coverage table in step; returns the touched partitions."""
    return S.upsert_bars(batch, store, on_applied=lambda touched: refresh_stored_coverage(batch.sparkSession, store, touched))


def refresh_stored_coverage(spark: SparkSession, store: str, touched: list[tuple]) -> None:
    """Bring coverage up to date with the bars of the ``touched`` (market, year, month) partitions.

    A store without parts, such as one written before they were kept, gets them for all its bars.
    Running this again changes nothing.
    """
    path, bars = f"{store}/coverage_parts", S.read_bars(spark, store).withColumn("day", F.to_date("ts_utc"))
    if S.recover_table(spark, path):
        changed = F.coalesce(S.in_partitions(touched), F.lit(False))
        parts = spark.read.parquet(path).where(~changed).unionByName(C.monthly_coverage(bars.where(changed)))
    else:
        parts = C.monthly_coverage(bars)
    S.replace_table(parts, path)
    S.write_coverage(C.merged_coverage(spark.read.parquet(path)), store)
