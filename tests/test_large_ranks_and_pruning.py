"""Ranks over many ranges, partition pruning of upserts, and inputs that must be refused."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from equisieve.operators.legacy import json_records, seen_files
from equisieve.operators.ranking import RankSpec, global_row_number, percentile_ranks
from equisieve.plans.research import top_candidates_with_forecast
from equisieve.sources.tables import read_table


@pytest.fixture
def without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def test_ranks_over_several_ranges_equal_one_window(spark, without_exchange_reuse):
    rows = spark.range(600_000).select("id", F.pmod(F.xxhash64("id"), F.lit(200_000)).cast("double").alias("v"), F.lit("x").alias("extra"))
    numbered = global_row_number(rows, [F.col("v"), F.col("id")], "rank")
    expected = rows.withColumn("want", F.row_number().over(Window.orderBy("v", "id"))).select("id", "want")
    assert numbered.join(expected, "id").where("rank = want and extra = 'x'").count() == 600_000
    ranked = percentile_ranks(rows, ["id"], [RankSpec("p", "v")])
    same = Window.partitionBy("v")
    expected = (
        rows.withColumn("r", F.rank().over(Window.orderBy("v"))).withColumn("t", F.count("*").over(same))
        .select("id", ((F.col("r") + (F.col("t") - 1) / 2) / 600_000).alias("want"))
    )
    assert ranked.join(expected, "id").where("abs(p - want) < 1e-12 and extra = 'x'").count() == 600_000


def test_watchlist_without_a_column_is_refused(spark, tmp_path):
    spark.createDataFrame([("A", "US", "USD")], "symbol string, market string, currency string").write.parquet(str(tmp_path / "watchlist.parquet"))
    with pytest.raises(ValueError, match="tags"):
        read_table(spark, str(tmp_path), "watchlist")


def test_only_whole_arrays_are_read_from_old_caches(spark):
    record = '{"timestamp": "2024-01-02", "symbol": "A", "market": "US", "close": "1"}'
    bodies = [f"[{record}]", record, f"[{record}] trailing", f"[{record}], [{record}]", "", None, "{}", "[]"]
    files = spark.createDataFrame([(f"raw/vendor{i}/bars.json", body) for i, body in enumerate(bodies)], "path string, body string")
    assert [r.source for r in json_records(seen_files(files)).collect()] == ["legacy_vendor0"]


def test_forecast_takes_part_in_the_ranking(spark, data_root):
    top = top_candidates_with_forecast(spark, f"{data_root}/sf0.01").collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(r.market == "HK" and (r.forecast_return_5d or 0) >= -0.05 for r in top)
    assert [r.score for r in top] == sorted((r.score for r in top), reverse=True)
