"""Keep minute and hourly bars current from a stream of quote snapshots.

A quote may arrive days late and still counts, so no watermark may close a bar, and a state store
would have to hold every bar ever begun. The state is a table instead: each micro-batch writes the
partial bars of its own quotes to a folder named after the batch, and readers merge them. A batch
that runs again after a restart replaces its own folder, so no quote counts twice. ``merge_parts``
now and then sums up all earlier batches, so that readers open few files however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisieve.operators.intraday import PART_SCHEMA, finished_bars, merged_bars, partial_bars
from equisieve.operators.quotes import priced_quotes
from equisieve.session import ensure_utc
from equisieve.sources import store as S
from equisieve.sources.tables import SCHEMAS


def start_intraday_bars(
    spark: SparkSession, landing_dir: str, table: str, checkpoint_dir: str, max_files_per_trigger: int = 16, available_now: bool = True,
):
    """Start the stream from ``landing_dir`` into ``table``; returns the StreamingQuery.

    ``available_now`` processes what has landed and stops; otherwise the stream triggers every minute.
    """
    ensure_utc(spark)
    source = spark.readStream.schema(SCHEMAS["quote_snaps"]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)

    def write_parts(batch: DataFrame, batch_id: int) -> None:
        parts = partial_bars(priced_quotes(batch)).withColumn("day", F.to_date("period"))
        parts.repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{table}/parts/batch={batch_id}")

    writer = source.writeStream.foreachBatch(write_parts).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stored_parts(spark: SparkSession, table: str) -> DataFrame:
    """Partial bars that together cover every quote so far: the newest summary and all later batches."""
    newest = S.newest_complete(spark, f"{table}/merged", "upto=")
    parts = spark.createDataFrame([], f"{PART_SCHEMA}, day date")
    if newest >= 0:
        parts = spark.read.schema(parts.schema).parquet(f"{table}/merged/upto={newest}")
    if S.path_exists(spark, f"{table}/parts"):
        batches = spark.read.schema(f"{PART_SCHEMA}, batch bigint, day date").parquet(f"{table}/parts")
        parts = parts.unionByName(batches.where(F.col("batch") > newest).drop("batch"))
    return parts


def merge_parts(spark: SparkSession, table: str) -> None:
    """Sum up all finished micro-batches but the last, which may still run again."""
    fs, root, _ = S._fs(spark, f"{table}/parts")
    last = max([int(st.getPath().getName().removeprefix("batch=")) for st in (fs.listStatus(root) if fs.exists(root) else [])], default=0) - 1
    newest = S.newest_complete(spark, f"{table}/merged", "upto=")
    if last <= newest:
        return
    batches = spark.read.schema(f"{PART_SCHEMA}, batch bigint, day date").parquet(f"{table}/parts").where(F.col("batch").between(newest + 1, last))
    parts = batches.drop("batch")
    if newest >= 0:
        parts = parts.unionByName(spark.read.schema(parts.schema).parquet(f"{table}/merged/upto={newest}"))
    merged = merged_bars(parts).withColumn("day", F.to_date("period"))
    merged.repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{table}/merged/upto={last}")


def intraday_bars(spark: SparkSession, table: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The minute and hourly bars so far, of the UTC days from ``start`` to ``end`` if given."""
    parts = stored_parts(spark, table)
    if start:
        parts = parts.where(F.col("day") >= F.lit(start).cast("date"))
    if end:
        parts = parts.where(F.col("day") <= F.lit(end).cast("date"))
    return finished_bars(parts)


def run_intraday_bars(spark: SparkSession, landing_dir: str, table: str, checkpoint_dir: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Process everything landed so far, then return the bars."""
    start_intraday_bars(spark, landing_dir, table, checkpoint_dir, max_files_per_trigger).awaitTermination()
    return intraday_bars(spark, table)
