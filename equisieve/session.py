"""Session settings and the shared scratch location jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "equisieve", extra: dict | None = None,
) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE on, UI off.

    ``extra`` adds or overrides settings, for example on a cluster
    ``{"spark.checkpoint.dir": "<shared folder>", "spark.sql.files.maxPartitionBytes": "256m"}``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, str(value))
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: bar days and naive vendor times are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    Uses the checkpoint directory the cluster names (``spark.checkpoint.dir``
    or one set on the SparkContext); without one, the SQL warehouse folder.
    """
    jsc = spark.sparkContext._jsc
    checkpoint = jsc.sc().getCheckpointDir()
    if checkpoint.isDefined():
        return checkpoint.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.conf.get("spark.sql.warehouse.dir")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared root, unique to this call."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/equisieve/{label}-{uuid.uuid4().hex[:12]}"


def default_parallelism(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared root and read it back.

    Used where a small derived table (one row per instrument, say) would
    otherwise be recomputed from the full history by each of several
    consumers, such as a self-join or the sampling pass of a range
    partitioning. A written table cuts the lineage and, unlike a cache,
    survives the loss of an executor.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Largest table, in rows, that is ever broadcast on purpose.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its known row count is within ``limit``.

    Beyond the limit the table is returned unmarked, so the join falls back to
    a shuffle join (or to adaptive execution's own choice from measured sizes).
    """
    return F.broadcast(df) if rows <= limit else df
