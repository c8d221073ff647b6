"""Find benchmark passages in training documents with spaced seeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equisieve.session import broadcast_if_small, stage

# Token positions that each mask compares; the positions between them may differ.
MASKS = ((0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 8, 9), (0, 1, 4, 6, 9, 11))
# Share of a passage's tokens that must agree, and how many at least.
LEAST_AGREEMENT = 0.5
LEAST_TOKENS = 8
# Agreeing tokens in a row that count as found however long the passage is.
LEAST_STRETCH = 13
# Agreeing tokens on both sides of a single change that is passed over.
KEPT_AROUND = "1111"
# Words of benchmark items that may be broadcast together, about 16 bytes each.
BROADCAST_ENTRIES = 2_000_000
# Seeds of the benchmark that may be broadcast; about 24 bytes each.
SEED_BROADCAST_ROWS = 2_000_000


def tokens(text: Column) -> Column:
    """Lower-case words of letters, marks and digits; a null text has none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.array_remove(words, "")


def _seeds(words: str, start: str, masks: list[tuple[int, ...]]) -> Column:
    """One hash for each mask laid on ``words`` at ``start``; null where the mask runs over the end."""
    begin = F.col(start)
    hashes = [
        F.when(
            begin + mask[-1] < F.size(words),
            F.xxhash64(F.lit(number), *[F.get(F.col(words), begin + offset) for offset in mask]),
        )
        for number, mask in enumerate(masks)
    ]
    return F.array(*hashes)


def _compared(start: Column) -> Column:
    """Lay an item on a document's ``words`` from ``start`` on: the tokens that overlap, with a sign for
    each, 1 where both agree."""
    skipped = F.greatest(-start, F.lit(0))
    overlap = F.least(F.size("item_words"), F.size("words") - start) - skipped
    here, there = F.slice("words", F.greatest(start, F.lit(0)) + 1, overlap), F.slice("item_words", skipped + 1, overlap)
    signs = F.array_join(F.zip_with(here, there, lambda a, b: F.when(a == b, "1").otherwise("0")), "")
    return F.struct(start.alias("start"), overlap.alias("overlap_tokens"), signs.alias("signs"))


def _broadcast_by_length(rows: DataFrame, length: Column) -> DataFrame:
    """Mark ``rows`` for broadcast if their arrays, of ``length`` entries each, are small together."""
    return broadcast_if_small(rows, rows.agg(F.sum(length)).first()[0] or 0, BROADCAST_ENTRIES)


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text_column: str = "text",
    least_agreement: float = LEAST_AGREEMENT, least_tokens: int = LEAST_TOKENS, least_stretch: int = LEAST_STRETCH,
) -> DataFrame:
    """Benchmark items found in documents: one row per document and item, at its best place.

    Columns: ``key``, ``item_id``, ``start`` (token of the document where the item would begin,
    counted from 0; negative if the document starts inside the item), ``item_tokens``,
    ``overlap_tokens`` (of the item inside the document) and ``agreeing_tokens``.

    Fixed masks hash some token positions of every window and ignore the rest, so a window
    still meets its source after words were substituted. Every meeting is then checked token by
    token along its alignment: an item counts as found when at least ``least_agreement`` of all
    its tokens, and ``least_tokens``, stand at their places, or ``least_stretch`` of them in a
    row, or twice as many with single changes among them, so that a quoted part of a long item
    counts too. Items shorter than the shortest mask
    (8 tokens) are found where all their tokens stand in a row. Case and punctuation do not
    matter. Documents without text, and an empty benchmark, give no rows; repeated rows with one key count as one
    document, and so do all rows with a null key.
    """
    items = stage(
        benchmark.where("text is not null").select("item_id", tokens(F.col("text")).alias("item_words")).distinct(),
        "benchmark-items",
    )
    size = F.size("item_words")
    shortest = min(mask[-1] for mask in MASKS) + 1
    short = [row[0] for row in items.where((size > 0) & (size < shortest)).select(size).distinct().sort(size).collect()]
    # A short item has one seed, a mask without gaps over all of it.
    masks = [*MASKS, *(tuple(range(length)) for length in short)]
    seeds = (
        items.select("item_id", "item_words", F.posexplode("item_words").alias("item_start", "_"))
        .select("item_id", "item_start", size.alias("length"), F.posexplode(_seeds("item_words", "item_start", masks)).alias("mask", "seed"))
        .where(F.col("seed").isNotNull() & ((F.col("mask") < len(MASKS)) | (F.col("length") == F.get(F.lit([len(m) for m in masks]), F.col("mask")))))
        .select("item_id", "item_start", "seed")
    )
    seeds = stage(seeds.distinct(), "benchmark-seeds")
    words_of = docs.select(F.col(key).alias("key"), tokens(F.col(text_column)).alias("words"))
    windows = words_of.select("key", "words", F.posexplode("words").alias("at", "_")).select("key", "at", F.explode(_seeds("words", "at", masks)).alias("seed"))
    # Hits are summed up to the alignments they speak for before any text is looked at again, so a
    # word that is repeated all through a document and an item costs no more than their lengths.
    hits = windows.where("seed is not null").join(broadcast_if_small(seeds, seeds.count(), SEED_BROADCAST_ROWS), "seed")
    alignments = hits.select("key", "item_id", (F.col("at") - F.col("item_start")).alias("start")).distinct()
    alignments = stage(alignments.groupBy("key", "item_id").agg(F.collect_list("start").alias("starts")), "benchmark-alignments")
    met = alignments.withColumnRenamed("key", "met_key").join(_broadcast_by_length(items, size), "item_id")
    met = _broadcast_by_length(met, size + F.size("starts"))
    compared = words_of.join(met, F.col("key").eqNullSafe(F.col("met_key"))).select(
        "key", "item_id", size.alias("item_tokens"), F.inline(F.transform("starts", _compared)).alias("start", "overlap_tokens", "signs")
    )
    checked = compared.withColumn("agreeing_tokens", F.length(F.translate("signs", "0", "")))
    agreeing = F.col("agreeing_tokens")
    similar = (agreeing >= least_tokens) & (agreeing >= least_agreement * F.col("item_tokens"))
    whole = (F.col("item_tokens") < shortest) & (agreeing == F.col("item_tokens"))
    # A single change between agreeing tokens does not end a stretch that is twice as long.
    mended = F.regexp_replace("signs", f"(?<={KEPT_AROUND})0(?={KEPT_AROUND})", "1")
    best = (
        checked.where(similar | whole | F.col("signs").contains("1" * least_stretch) | mended.contains("1" * 2 * least_stretch))
        .groupBy("key", "item_id", "item_tokens")
        .agg(F.max(F.struct("agreeing_tokens", (-F.col("start")).alias("early"), "overlap_tokens")).alias("best"))
    )
    return best.select(
        F.col("key").alias(key), "item_id", (-F.col("best.early")).alias("start"), "item_tokens",
        F.col("best.overlap_tokens").alias("overlap_tokens"), F.col("best.agreeing_tokens").alias("agreeing_tokens"),
    )
