"""Lines that many documents share: which of them each document keeps, as compressed bitmaps.

Lines are compared by their keys: without white space at both ends, and with A to Z in lower
case. Of a key that enough documents hold, only the document with the largest id keeps its lines.

Hashes of all keys are dealt to tasks by ranges and sorted there by document and line, so each
task streams through its keys and meets the keeping document first. A key that holds more than a
small share of all lines would keep one task busy for long: such keys are settled by an aggregate,
which sums up where the lines lie, and meet their lines again by broadcast. No text is shuffled to
find repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equisieve.llm.letters import ascii_lower
from equisieve.session import default_parallelism, stage

WHITE_SPACE = " \t\n\v\f\r"

# Keys with at least this share of all lines are common: there can be a thousand of them at most.
COMMON_SHARE = 0.001
# Lines looked at to find common keys. They only decide how a key is settled, never the result.
LOOKED_AT = 1_000_000

KEY = ["hash", "check"]


def line_key(line: Column) -> Column:
    """What a line is compared by."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def _hashed_lines(docs: DataFrame, min_chars: int, id_column: str, text_column: str) -> DataFrame:
    """One row for each line that is long enough: its key's hashes, its document and its number."""
    split = docs.select(
        F.struct(F.col(id_column).alias("id")).alias("doc"), F.xxhash64(text_column).alias("content"),
        F.split(text_column, "\n", -1).alias("lines"),
    )
    lines = split.select("doc", "content", F.posexplode("lines").alias("line", "text")).where(F.char_length("text") >= min_chars)
    key = line_key(F.col("text"))
    # 96 bits tell keys apart even among a trillion lines.
    hashes = F.when(F.char_length(key) >= min_chars, F.struct(F.xxhash64(key).alias("hash"), F.hash(key).alias("check")))
    written = stage(lines.select("doc", "content", "line", hashes.alias("key")), "hashed-lines")
    return written.where("key IS NOT NULL").select("key.*", "doc", "content", "line")


def _common_keys(lines: DataFrame, share: float) -> DataFrame:
    """Keys that hold about ``share`` of all lines or more, judged by a sample."""
    total = lines.count()
    looked_at = lines.select(*KEY).sample(min(1.0, LOOKED_AT / max(total, 1)), seed=0)
    return looked_at.groupBy(*KEY).agg(F.count("*").alias("n")).where(F.col("n") >= max(share * min(total, LOOKED_AT), 2)).select(*KEY)


def _dropped_lines(lines: DataFrame, min_documents: int, common_share: float) -> DataFrame:
    common = stage(_common_keys(lines, common_share), "common-keys")
    # At most ``1 / common_share`` keys, whatever the input.
    keepers = lines.join(F.broadcast(common), KEY).groupBy(*KEY).agg(F.max("doc").alias("keeper"), F.count_distinct("doc").alias("docs"))
    keepers = keepers.where(F.col("docs") >= min_documents)
    of_common = lines.join(F.broadcast(keepers), KEY).where("doc != keeper")

    same_key = Window.partitionBy(*KEY)
    others = lines.join(F.broadcast(common), KEY, "left_anti").repartitionByRange(default_parallelism(lines.sparkSession), *KEY)
    ranked = others.withColumn("nth", F.dense_rank().over(same_key.orderBy(F.col("doc").desc())))
    of_others = ranked.withColumn("docs", F.max("nth").over(same_key)).where((F.col("nth") > 1) & (F.col("docs") >= min_documents))
    found = ["doc", "content", "line"]
    return of_common.select(*found).unionByName(of_others.select(*found))


def keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3, id_column: str = "doc_id", text_column: str = "text",
    common_share: float = COMMON_SHARE,
) -> DataFrame:
    """For each document that loses lines, which ones it keeps.

    Keys of at least ``min_chars`` code points that at least ``min_documents`` documents hold lose
    all their lines except those in the document with the largest id. Lines end at ``\\n``.

    Returns ``id``, ``content`` (``xxhash64`` of the text) and ``keep``, a run-length coded bitmap:
    the number of lines kept at the start, then dropped, kept, dropped and so on; all lines after
    the last run are kept. Documents that lose nothing have no row. Rows with one id count as one
    document, each with its own bitmap, and a null id is the smallest. A null text has no lines to lose.
    """
    dropped = _dropped_lines(_hashed_lines(docs, min_chars, id_column, text_column), min_documents, common_share)
    per_document = dropped.groupBy("doc", "content").agg(F.array_sort(F.collect_set("line")).alias("n"))
    n = F.col("n")
    per_document = per_document.select(
        "doc", "content",
        F.filter(n, lambda x, i: (i == 0) | (F.get(n, i - 1) != x - 1)).alias("first"),
        F.filter(n, lambda x, i: F.coalesce(F.get(n, i + 1) != x + 1, F.lit(True))).alias("last"),
    )
    first, last = F.col("first"), F.col("last")
    runs = F.transform(first, lambda start, i: F.array(
        start - F.when(i == 0, 0).otherwise(F.get(last, i - 1) + 1), F.get(last, i) - start + 1,
    ))
    return per_document.select("doc.id", "content", F.flatten(runs).alias("keep"))


def kept_lines(lines: Column, keep: Column) -> Column:
    """Those of ``lines`` that a bitmap of ``keep_bitmaps`` keeps; all of them without a bitmap."""
    flags = F.flatten(F.transform(keep, lambda length, i: F.array_repeat(i % 2 == 0, length)))
    return F.when(keep.isNull(), lines).otherwise(F.filter(lines, lambda _, i: F.coalesce(F.get(flags, i), F.lit(True))))


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **limits) -> DataFrame:
    """All rows of ``docs`` with the text they keep, and how many lines they had and lost.

    Adds ``n_lines`` and ``n_dropped`` (long), in place of columns of those names, and replaces the
    text; a null text is one empty line. ``limits`` are those of ``keep_bitmaps``.
    """
    docs = docs.drop("n_lines", "n_dropped")
    bitmaps = stage(keep_bitmaps(docs, id_column=id_column, text_column=text_column, **limits), "keep-bitmaps")
    bitmaps = bitmaps.select(F.col("id").alias("__id"), F.col("content").alias("__content"), F.col("keep").alias("__keep"))
    same = F.col(id_column).eqNullSafe(F.col("__id")) & (F.xxhash64(text_column) == F.col("__content"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    joined = docs.join(bitmaps, same, "left").withColumn("__lines", F.split(text, "\n", -1))
    joined = joined.withColumn("__kept", kept_lines(F.col("__lines"), F.col("__keep")))
    return joined.select(
        *[F.when(F.col("__keep").isNull(), text).otherwise(F.array_join("__kept", "\n")).alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns],
        F.size("__lines").cast("long").alias("n_lines"), (F.size("__lines") - F.size("__kept")).cast("long").alias("n_dropped"),
    )
