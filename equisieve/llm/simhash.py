"""Near-duplicate documents by SimHash fingerprints compared exactly, tile against tile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equisieve.llm.arrow_text import joined_bytes, text_slices
from equisieve.llm.components import connected_components
from equisieve.session import stage

HASH_SEED = 42
LANES = np.uint64(0x0101010101010101)
# Fingerprints in one block; a task holds two blocks.
BLOCK_ROWS = 1 << 18
# Fingerprints on each side of one comparison matrix inside a task.
TILE_ROWS = 1024


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document: ``doc_id`` and its 64-bit ``fingerprint`` as a signed long.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. Each run of
    ``shingle_words`` words, repeats included, is hashed with XXH64; a text with fewer words is
    one shingle. A fingerprint bit is set when more than half the hashes set it. A null text, and
    a text without words, has fingerprint zero. Other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            bits = text_fingerprints(*joined_bytes(part.column("text")), shingle_words)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def text_fingerprints(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    """Fingerprints of the texts whose bytes lie end to end in ``data``."""
    upper = (data >= 65) & (data <= 90)
    data = np.where(upper, data + np.uint8(32), data)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    # With each word followed by one space, the words of a shingle are one slice of the result.
    lengths = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    packed = np.full(int(lengths.sum()) + len(starts), 32, np.uint8)
    targets = np.arange(int(lengths.sum())) + np.repeat(np.arange(len(starts)), lengths)
    packed[targets] = data[inside]
    heads = np.cumsum(lengths + 1) - lengths - 1
    tails = heads + lengths

    per_text = np.diff(np.searchsorted(starts, offsets))
    first_word = np.cumsum(per_text) - per_text
    shingles = np.where(per_text > 0, np.maximum(per_text - shingle_words + 1, 1), 0)
    step = np.arange(int(shingles.sum())) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    left = np.repeat(first_word, shingles) + step
    right = np.minimum(left + shingle_words, np.repeat(first_word + per_text, shingles)) - 1
    view, digest = packed.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(view[a:b], HASH_SEED) for a, b in zip(heads[left].tolist(), tails[right].tolist())), np.uint64, len(left)
    )
    return _majority(hashes, shingles)


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, the bits set in more than half of its hashes; ``counts`` are hashes per text."""
    result = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return result
    # Eight one-byte counters are added in one machine word, in runs too short to overflow.
    runs = -(-counts[full] // 255)
    run_of = np.repeat(np.arange(len(full)), runs)
    place = np.arange(len(run_of)) - np.repeat(np.cumsum(runs) - runs, runs)
    cuts = np.repeat(np.cumsum(counts[full]) - counts[full], runs) + 255 * place
    text_cuts = np.cumsum(runs) - runs
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, cuts)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), text_cuts, axis=0, dtype=np.int64)
        for lane in range(8):
            on = 2 * sums[:, lane] > counts[full]
            result[full] |= on.astype(np.uint64) << np.uint64(8 * lane + bit)
    return result


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, radius: int = 3,
) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``, the smallest id of the group. Two fingerprints link when they differ in at
    most ``radius`` bits. Copies share a fingerprint and are compared once. Documents with a null
    id take part and get their group's smallest other id, or null if it has none; repeated rows
    are returned as often as they occur. An empty table gives an empty result.
    """
    prints = stage(fingerprints(docs, id_column, text_column, shingle_words), "simhash-fingerprints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    links = close_fingerprints(distinct.select("fingerprint"), radius)
    roots = stage(connected_components(links), "simhash-roots")
    joined = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = joined.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def close_fingerprints(distinct: DataFrame, radius: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits.

    Fingerprints are dealt into blocks by their number of set bits, which can differ by
    ``radius`` at most between fingerprints that close; only such pairs of blocks meet in a
    task. A task compares its two blocks exactly and returns one link per fingerprint and group
    that it found, not every pair, so a large group of near copies stays linear.
    """
    spark = distinct.sparkSession
    marked = distinct.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    # At most 65 rows: one for each number of set bits.
    sizes = {r.ones: -(-r["count"] // block_rows) for r in marked.groupBy("ones").count().collect()}
    blocks = [(ones, part) for ones in sorted(sizes) for part in range(sizes[ones])]
    meetings = [
        (*block, f"{i}-{j}")
        for i, left in enumerate(blocks)
        for j, right in enumerate(blocks[i:], i)
        if right[0] - left[0] <= radius
        for block in {left, right}
    ]
    plan = spark.createDataFrame(meetings, "ones int, part int, meeting string")
    parts = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("ones")) if sizes else F.lit(1)
    dealt = marked.withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))

    def compared(block: pd.DataFrame) -> pd.DataFrame:
        links = linked(block["fingerprint"].to_numpy().view(np.uint64), radius)
        return pd.DataFrame({"a": links[0].view(np.int64), "b": links[1].view(np.int64)})

    return dealt.join(plan, ["ones", "part"]).groupBy("meeting").applyInPandas(compared, "a long, b long")


def linked(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint that has a close one, beside the first of its group."""
    quarters = np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int16)
    order = np.lexsort(quarters.T[::-1])
    prints, quarters = prints[order], quarters[order]
    starts = np.arange(0, len(prints), TILE_ROWS)
    lows, highs = np.minimum.reduceat(quarters, starts), np.maximum.reduceat(quarters, starts)
    parent = np.arange(len(prints))
    for i, start in enumerate(starts):
        rows = prints[start : start + TILE_ROWS, None]
        # The bit counts of two fingerprints' quarters differ by no more bits than they do.
        gaps = np.maximum(np.maximum(lows[i:] - highs[i], lows[i] - highs[i:]), 0).sum(axis=1)
        for j in np.flatnonzero(gaps <= radius) + i:
            other = starts[j]
            near = np.bitwise_count(rows ^ prints[None, other : other + TILE_ROWS]) <= radius
            left, right = np.nonzero(near)
            apart = left + start < right + other
            _unite(parent, left[apart] + start, right[apart] + other)
    while (parent[parent] != parent).any():
        parent = parent[parent]
    found = np.flatnonzero(parent != np.arange(len(prints)))
    return prints[found], prints[parent[found]]


def _unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Hang the larger root of each pair under the smaller until all pairs share one."""
    while len(left):
        left, right = _roots(parent, left), _roots(parent, right)
        apart = left != right
        left, right = left[apart], right[apart]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    above = parent[nodes]
    while (parent[above] != above).any():
        above = parent[above]
    return above
