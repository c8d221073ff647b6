"""Keep the history store current while vendor bar files keep landing.

Each micro-batch is merged into the store with the same upsert as the batch
sync. The merge keeps one bar per key by a fixed rule (a live source, then the
later arrival, then the larger batch id), so it is idempotent: a micro-batch
replayed after a restart changes nothing, and the checkpointed file offsets
ensure no landed file is skipped. No watermark is used; a bar landed weeks
late still replaces an earlier one when the rule prefers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisieve.operators.bars import landed_daily_bars
from equisieve.session import ensure_utc
from equisieve.sources import store as S
from equisieve.sources.coverage import upsert_with_coverage
from equisieve.sources.tables import SCHEMAS

STREAM_COLUMNS = ["symbol", "ts_utc", "open", "high", "low", "close", "volume", "turnover", "source", "landed_at"]


def start_bars_upsert(
    spark: SparkSession,
    landing_dir: str,
    store: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 16,
    available_now: bool = True,
):
    """Start the stream from ``landing_dir`` into ``store``; returns the StreamingQuery.

    Every micro-batch rewrites the months it touches, so fewer, larger
    batches (``max_files_per_trigger`` landed files each) cost less than many
    small ones. ``available_now`` processes what has landed and stops;
    otherwise the stream triggers every minute.
    """
    ensure_utc(spark)
    source = (
        spark.readStream.schema(SCHEMAS["vendor_bars"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_with_coverage(landed_daily_bars(batch), store)

    writer = source.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_state(spark: SparkSession, store: str) -> DataFrame:
    """The bars the stream has stored so far."""
    return S.read_bars(spark, store).select(*STREAM_COLUMNS)


def run_bars_upsert(spark: SparkSession, landing_dir: str, store: str, checkpoint_dir: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Process everything landed so far, then return the stored state."""
    query = start_bars_upsert(spark, landing_dir, store, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    return stream_state(spark, store).where(F.col("ts_utc").isNotNull())
