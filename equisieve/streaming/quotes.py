"""Keep the latest quote per code from a stream of snapshot files.

Each micro-batch is reduced to its latest quote per code and merged into the
latest-quote table by the same rule (greatest time, then largest snapshot
id), through a staged rewrite; replaying a batch after a restart leaves the
table unchanged, and checkpointed offsets mean no file is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equisieve.operators.quotes import latest_quotes, timed_quotes
from equisieve.session import ensure_utc
from equisieve.sources import store as S
from equisieve.sources.tables import SCHEMAS

LATEST_COLUMNS = ["code", "ts_utc", "snap_id", "bid", "ask", "last", "spread", "crossed"]


def merge_latest(batch_latest: DataFrame, table: str) -> None:
    spark = batch_latest.sparkSession
    rows = batch_latest.select("code", "ts_utc", "snap_id", "bid", "ask", "last")
    if S.recover_table(spark, table):
        rows = spark.read.parquet(table).select(*rows.columns).unionByName(rows)
    S.replace_table(latest_quotes(rows).select(*LATEST_COLUMNS), table)


def start_quotes_latest(spark: SparkSession, landing_dir: str, table: str, checkpoint_dir: str, max_files_per_trigger: int = 16):
    """Start the stream from ``landing_dir`` into the latest-quote ``table``, processing what
    has landed (``max_files_per_trigger`` files per micro-batch) and stopping."""
    ensure_utc(spark)
    source = spark.readStream.schema(SCHEMAS["quote_snaps"]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(latest_quotes(timed_quotes(batch)), table)

    return source.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def run_quotes_latest(spark: SparkSession, landing_dir: str, table: str, checkpoint_dir: str, max_files_per_trigger: int = 16) -> DataFrame:
    query = start_quotes_latest(spark, landing_dir, table, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    if not S.recover_table(spark, table):
        return spark.createDataFrame([], "code string, ts_utc timestamp, snap_id bigint, bid double, ask double, last double, spread double, crossed boolean")
    return spark.read.parquet(table).select(*LATEST_COLUMNS)
