"""Old bar caches: JSON record files and a processed Parquet table, as history candidates."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PythonException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equisieve.session import stage
from equisieve.sources.store import file_sizes

# A cache file sits directly in one vendor folder: raw/<vendor>/bars*.json.
LEGACY_PATH_PATTERN = r"^raw/([^/]+)/bars[^/]*\.json$"
RECORD_FIELDS = ["timestamp", "symbol", "market", "currency", "timeframe", "open", "high", "low", "close", "volume", "source"]
RECORDS_SCHEMA = T.ArrayType(T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS]))
PROCESSED = "legacy_processed"


def read_cache_folder(spark: SparkSession, root: str) -> DataFrame:
    """The JSON cache files below ``root`` as rows: ``path`` (relative to it) and ``body``.

    Spark finds the files and reads each whole, in parallel. It passes over empty ones, so those
    are listed beside the others.
    """
    pattern = f"{root.rstrip('/')}/raw/*/bars*.json"
    empty = [(path,) for path, size in file_sizes(spark, pattern) if not size]
    files = spark.createDataFrame(empty, "path string").withColumn("body", F.lit(""))
    if file_sizes(spark, pattern):
        # File names come percent-encoded; a plus sign in them stands for itself.
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        whole = spark.read.text(pattern, wholetext=True).select(path.alias("path"), F.col("value").alias("body"))
        files = files.unionByName(whole)
    return files.withColumn("path", F.regexp_extract("path", r"(raw/[^/]+/[^/]+)$", 1))


def read_processed_table(spark: SparkSession, path: str, label: str) -> DataFrame | None:
    """The old processed table, whether its times are stored in micro- or nanoseconds; None if it can't be read.

    Spark reads nanoseconds only as plain numbers, under a setting of the whole session. The table
    is therefore copied to the shared folder while the setting is on.
    """
    setting = "spark.sql.legacy.parquet.nanosAsLong"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        table = spark.read.parquet(path)
        if dict(table.dtypes)["ts_utc"] == "bigint":
            # Whole microseconds, rounded down also before 1970.
            table = table.withColumn("ts_utc", F.timestamp_micros(F.expr("(ts_utc - pmod(ts_utc, 1000)) div 1000")))
        return stage(table, label)
    except (AnalysisException, PythonException, SparkRuntimeException, Py4JJavaError):
        return None
    finally:
        spark.conf.set(setting, before)


def seen_files(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Files whose relative path is exactly raw/<vendor>/bars*.json, with the vendor folder."""
    folder = F.regexp_extract(F.col(path_col), LEGACY_PATH_PATTERN, 1)
    return files.withColumn("folder", folder).where(F.col("folder") != "")


def with_records(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Seen files with their ``records``: null unless the body is a JSON array of objects, empty for an empty one.

    Fields are read as text and cast later, so ``"n/a"`` becomes null instead of discarding the file.
    """
    # Inside an object, only a whole array parses as one: at the top level a single object would
    # be taken for a list of one, and text after the array would go unnoticed.
    holder = T.StructType([T.StructField("records", RECORDS_SCHEMA), T.StructField("whole", T.BooleanType())])
    text = F.concat(F.lit('{"records":'), F.col(body_col), F.lit(',"whole":true}'))
    held = files.withColumn("_held", F.from_json(text, holder, {"mode": "PERMISSIVE"}))
    # A body that goes on after the array can add keys of its own to the object.
    alone = F.json_object_keys(text) == F.array(F.lit("records"), F.lit("whole"))
    objects = alone & F.col("_held.whole") & ~F.exists("_held.records", lambda record: record.isNull())
    return held.withColumn("records", F.when(objects, F.col("_held.records"))).drop("_held")


def json_records(files: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Bar records of seen files, as text; a body that is not a JSON array of objects yields nothing."""
    found = with_records(files, body_col).select(*keep, "folder", F.explode("records").alias("r"))
    src = F.col("r.source")
    return found.select(
        *[F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS if c != "source"],
        F.when(src.isNull() | (F.trim(src) == ""), F.concat(F.lit("legacy_"), F.col("folder"))).otherwise(src).alias("source"),
        *keep,
    )


def stored_bars(normalized: DataFrame) -> DataFrame:
    """Normalised old bars as the store takes them: with a time, and older than anything that landed since."""
    return normalized.where(F.col("ts_utc").isNotNull()).withColumns({
        "day": F.to_date("ts_utc"), "landed_at": F.lit("1970-01-01 00:00:00").cast("timestamp"), "batch_id": F.lit(None).cast("string"),
    })
