"""Remove passages that an earlier document contains, by a suffix index built column by column.

Any passage of ``LEAST`` bytes has an anchor: of the 20-byte strings in it, the one with the
smallest hash. Two documents that share the passage share its anchor, so texts are cut into
short pieces around their anchors. First only the anchors' hashes are compared; then the pieces
whose anchor another document has go to tasks by anchor. Each task indexes its own small
collection of pieces, exactly: the suffixes of all pieces, one symbol longer in each round, are
kept in order together with the symbol before each and the length that each has in common with
the one above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equisieve.llm.arrow_text import joined_bytes, text_slices

# Bytes of a passage that counts as repeated, and of its anchor.
LEAST = 50
ANCHOR = 20
SPAN = LEAST - ANCHOR
# A shared passage holds the anchor and at least half the rest on one side of it.
SIDE = SPAN // 2
# Bytes of pieces that a task gathers before it packs them, as larger packs shrink better.
PACK_BYTES = 32_000_000
MIX_A, MIX_B, MIX_C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
# Bytes of text for each group of anchors, which one task indexes at a time.
GROUP_BYTES = 16_000_000
# Symbol before the first of a piece.
NONE = 256


def anchored_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut texts into pieces whose passages of ``LEAST`` bytes all have one anchor.

    Returns, for each piece, its text's number, its first byte and its size in ``data``, its
    anchor's place in it and the anchor's hash.
    """
    empty = tuple(np.zeros(0, np.int64) for _ in range(5))
    if len(data) < LEAST:
        return empty
    four = data[:-3].astype(np.uint64)
    for i in (1, 2, 3):
        four |= data[i : len(data) - 3 + i].astype(np.uint64) << np.uint64(8 * i)
    eight = four[:-4] | four[4:] << np.uint64(32)
    mixed = (eight[:-12] * MIX_A ^ (eight[8:-4] + MIX_B) * MIX_B) + four[16:] * MIX_C
    mixed ^= mixed >> np.uint64(29)
    mixed *= MIX_A
    # The place fills the low half, so that the first of equal anchors is the smallest.
    half = np.uint64(32)
    least = (mixed >> half) << half | np.arange(len(mixed), dtype=np.uint64)
    width = 1
    while 2 * width <= SPAN + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = SPAN + 1 - width
    least = np.minimum(least[:-rest], least[rest:]) if rest else least
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    whole = np.arange(len(least)) + LEAST <= offsets[text + 1]
    change = np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))
    begins = np.flatnonzero(change & whole)
    if not len(begins):
        return empty
    passages = np.add.reduceat(whole, np.flatnonzero(change), dtype=np.int64)
    passages = passages[passages > 0]
    place = (least[begins] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return text[begins], begins, passages + LEAST - 1, place - begins, (mixed[place] >> np.uint64(1)).astype(np.int64)


def gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``data`` end to end."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return data[np.arange(int(sizes.sum())) + np.repeat(shift, sizes)]


def _pack(values: np.ndarray) -> bytes:
    return len(values.tobytes()).to_bytes(8, "little") + (pa.compress(values.tobytes(), "zstd", asbytes=True) if len(values) else b"")


def _packed_by_group(group: np.ndarray, values: dict[str, np.ndarray], slices: tuple | None = None) -> pa.RecordBatch:
    """One row for each group with its part of every array, compressed, and of the bytes that ``slices`` names."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    edges = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)).tolist() if len(group) else [0]
    packed = {name: [_pack(value[order[a:b]]) for a, b in zip(edges, edges[1:])] for name, value in values.items()}
    if slices:
        data, start, size = slices
        packed["bytes"] = [_pack(gathered(data, start[order[a:b]], size[order[a:b]])) for a, b in zip(edges, edges[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(group[edges[:-1]], pa.int32()), *[pa.array(column, pa.binary()) for column in packed.values()]], ["group", *packed]
    )


def _unpack(packed: pd.Series, kind: type) -> np.ndarray:
    parts = [pa.decompress(p[8:], int.from_bytes(p[:8], "little"), "zstd", asbytes=True) for p in packed]
    return np.frombuffer(b"".join(parts), kind)


def shared_passages(data: np.ndarray, sizes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For every byte of the pieces in ``data``, whether a passage that begins there is in a piece of a smaller owner.

    Round by round, the suffixes of all pieces grow by one symbol to the left. Sorting the
    symbols before the suffixes, which stand in order, puts the longer suffixes in order.
    """
    count, ends, symbols_of = len(sizes), np.cumsum(sizes), data.astype(np.uint16)
    # One row for each suffix, in order: its piece, its length, the symbol before it and what it
    # has in common with the row above. The empty suffixes come first.
    empty = np.arange(count, dtype=np.int32), np.zeros(count, np.int32), symbols_of[ends - 1], np.zeros(count, np.int32)
    rows, fresh = empty, np.ones(count, bool)
    while fresh.any():
        piece, length, before, common = rows
        times = np.bincount(before, minlength=NONE + 1)[:NONE]
        order = np.argsort(before, kind="stable")[: times.sum()]
        symbols, new = np.repeat(np.arange(NONE, dtype=np.uint16), times), fresh[order]
        # Suffixes known before keep their order; the new ones are put in between.
        source = order[new]
        own, size = piece[source], length[source] + 1
        left = np.where(size < sizes[own], symbols_of[ends[own] - size - 1], np.uint16(NONE))
        grown = [np.empty(len(order), column.dtype) for column in rows]
        for column, old, added in zip(grown, rows, (own, size, left, 0)):
            column[~new], column[new] = old[count:], added
        # What a suffix has in common with the one above it changes only beside new ones.
        near = new | np.append(False, new[:-1])
        alike = np.append(False, symbols[1:] == symbols[:-1])
        beside = np.flatnonzero(near & alike)
        grown[3][near & ~alike] = 0
        if len(beside):
            edges = np.stack([order[beside - 1] + 1, order[beside] + 1], axis=1).ravel()
            grown[3][beside] = np.minimum.reduceat(np.append(common, np.int32(0)), edges)[::2] + 1
        rows = tuple(np.append(first, column) for first, column in zip(empty, grown))
        fresh = np.append(np.zeros(count, bool), new) & (rows[2] != NONE)
    piece, length, _, common = rows
    group = np.cumsum(common < LEAST) - 1
    smallest = np.minimum.reduceat(owner[piece], np.flatnonzero(common < LEAST))
    found = (length >= LEAST) & (smallest[group] < owner[piece])
    result = np.zeros(len(data), bool)
    result[ends[piece[found]] - length[found]] = True
    return result


def shared_anchors(blocks: pd.DataFrame) -> pd.DataFrame:
    """The pieces, by document and number in it, whose anchor's hash another document has."""
    owner, number, anchor = _unpack(blocks["owners"], np.int64), _unpack(blocks["numbers"], np.int32), _unpack(blocks["anchors"], np.uint32)
    order = np.argsort(anchor)
    owner, number, anchor = owner[order], number[order], anchor[order]
    edges = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.zeros(0, int)
    several = np.minimum.reduceat(owner, edges) != np.maximum.reduceat(owner, edges) if len(edges) else np.zeros(0, bool)
    chosen = np.repeat(several, np.diff(np.append(edges, len(anchor))))
    return pd.DataFrame({"owner": owner[chosen], "number": number[chosen]})


def repeated_spans(blocks: pd.DataFrame) -> pd.DataFrame:
    """Spans of documents that repeat a smaller document, among the pieces of one group of anchors."""
    owner, content, start = _unpack(blocks["owners"], np.int64), _unpack(blocks["contents"], np.int64), _unpack(blocks["starts"], np.int32)
    size, anchor = _unpack(blocks["sizes"], np.uint8).astype(np.int64), _unpack(blocks["anchors"], np.uint8).astype(np.int64)
    data = _unpack(blocks["bytes"], np.uint8)
    at = np.cumsum(size) - size
    view, digest = memoryview(data), xxhash.xxh3_64_intdigest
    hashes = np.fromiter((digest(view[a:b]) for a, b in zip(at.tolist(), (at + size).tolist())), np.uint64, len(at))
    # Copies of a piece are indexed once, for the smallest of their documents.
    order = np.lexsort((owner, hashes))
    firsts = np.append(True, hashes[order][1:] != hashes[order][:-1])
    chosen = order[firsts]
    model = np.empty(len(at), np.int64)
    model[order] = np.cumsum(firsts) - 1

    # Only pieces that agree with another on one side of the anchor can share a passage.
    middle = at[chosen] + anchor[chosen]
    likely = np.zeros(len(chosen), bool)
    for low, high in ((-SIDE, ANCHOR), (0, ANCHOR + SIDE)):
        inside = np.flatnonzero((anchor[chosen] + low >= 0) & (anchor[chosen] + high <= size[chosen]))
        key = np.zeros(len(inside), np.uint64)
        for step in range(low, high):
            key = (key ^ data[middle[inside] + step]) * MIX_A
            key ^= key >> np.uint64(31)
        _, back, times = np.unique(key, return_inverse=True, return_counts=True)
        likely[inside[times[back] > 1]] = True
    picked = np.flatnonzero(likely)
    begins = np.zeros(int(size[chosen].sum()), bool)
    own_at = np.cumsum(size[chosen]) - size[chosen]
    if len(picked):
        rows = chosen[picked]
        shared = shared_passages(gathered(data, at[rows], size[rows]), size[rows], owner[rows])
        places = np.arange(len(shared)) + np.repeat(own_at[picked] - (np.cumsum(size[rows]) - size[rows]), size[rows])
        begins[places] = shared

    later = owner > owner[chosen][model]
    passages = size - LEAST + 1
    spans = [(np.flatnonzero(later), np.zeros(later.sum(), np.int64), passages[later])]
    some = np.flatnonzero(~later & (np.add.reduceat(begins, own_at, dtype=np.int64)[model] > 0)) if len(at) else np.zeros(0, int)
    for row in some.tolist():
        first = own_at[model[row]]
        flags = np.diff(np.concatenate(([0], begins[first : first + passages[row]].view(np.int8), [0])))
        low, high = np.flatnonzero(flags == 1), np.flatnonzero(flags == -1)
        spans.append((np.full(len(low), row), low, high))
    row, low, high = (np.concatenate(column) for column in zip(*spans))
    return pd.DataFrame({"owner": owner[row], "content": content[row], "low": start[row] + low, "high": start[row] + high + LEAST - 1})


def group_count(text_bytes: int, partitions: int, group_bytes: int = GROUP_BYTES) -> int:
    """Groups to deal anchors to: a few for each partition, and more for larger inputs, so that groups keep their size."""
    return max(4 * partitions, -(-text_bytes // group_bytes))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Remove every byte that lies in a passage of 50 bytes which a document with a smaller id has too.

    Texts count as UTF-8 bytes, passages never cross documents, and all are judged on the input.
    Returns for every row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed
    stretches) and ``kept``, the bytes left. Null texts are empty. Rows with a null id, and rows
    with one id, do not count as smaller than each other; those with a null id stay whole.
    Pieces are dealt to groups of anchors, at least one for each ``group_bytes`` of text.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    groups = group_count(total, partitions, group_bytes)
    rows = docs.select(F.col(id_column).cast("long").alias("owner"), F.xxhash64(text_column).alias("content"), F.col(text_column).alias("whole"))
    # The column has a name of its own, or Spark would drop the alias in one of two uses and shuffle twice.
    named = rows.where("owner is not null")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "whole"):
            text, _, _, _, mixed = anchored_pieces(*joined_bytes(part.column("whole")))
            number = np.arange(len(text)) - np.searchsorted(text, text)
            owners = part.column("owner").to_numpy()[text]
            values = {"owners": owners, "numbers": number.astype(np.int32), "anchors": (mixed // groups).astype(np.uint32)}
            yield _packed_by_group(mixed % groups, values)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []
        for part in text_slices(batches, "whole"):
            data, offsets = joined_bytes(part.column("whole"))
            text, start, size, anchor, mixed = anchored_pieces(data, offsets)
            number = np.arange(len(text)) - np.searchsorted(text, text)
            wanted = part.column("numbers")
            keys = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy()) << 32 | wanted.flatten().to_numpy()
            picked = np.flatnonzero(np.isin(text << 32 | number, keys))
            text, start, size, anchor, mixed = (x[picked] for x in (text, start, size, anchor, mixed))
            owners, contents = (part.column(c).to_numpy()[text] for c in ("owner", "content"))
            waiting.append((mixed % groups, owners, contents, start - offsets[text], size, anchor, gathered(data, start, size)))
            if sum(len(columns[-1]) for columns in waiting) > PACK_BYTES:
                yield packed(waiting)
                waiting = []
        if waiting:
            yield packed(waiting)

    def packed(waiting: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        group, owners, contents, starts, size, anchor, data = (np.concatenate(column) for column in zip(*waiting))
        values = {"owners": owners, "contents": contents, "starts": starts.astype(np.int32), "sizes": size.astype(np.uint8), "anchors": anchor.astype(np.uint8)}
        return _packed_by_group(group, values, (data, np.cumsum(size) - size, size))

    # The texts are shuffled by owner once, for the cutting and for the final removal.
    texts = named.repartition(partitions, "owner")
    kinds = "group int, owners binary, numbers binary, anchors binary"
    met = named.select("owner", "whole").mapInArrow(anchors, kinds).groupBy("group").applyInPandas(shared_anchors, "owner long, number int")
    numbers = met.groupBy("owner").agg(F.collect_set("number").alias("numbers"))
    kinds = "group int, owners binary, contents binary, starts binary, sizes binary, anchors binary, bytes binary"
    pieces = texts.join(numbers, "owner").select("owner", "content", "whole", "numbers").mapInArrow(cut, kinds)
    found = pieces.groupBy("group").applyInPandas(repeated_spans, "owner long, content long, low long, high long")
    spans = found.groupBy("owner").agg(F.collect_list(F.struct("content", "low", "high")).alias("spans"))

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "whole"):
            done = [_without(*row) for row in zip(part.column("whole"), part.column("content").to_pylist(), part.column("spans"))]
            total, removed, stretches, kept = zip(*done)
            yield pa.RecordBatch.from_arrays(
                [part.column("owner"), *[pa.array(x, pa.int64()) for x in (total, removed, stretches)], pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    joined = texts.join(spans, "owner", "left").select("owner", "content", "whole", "spans")
    unnamed = rows.where("owner is null").select("owner", "content", "whole", F.lit(None).cast(joined.schema["spans"].dataType).alias("spans"))
    return joined.union(unnamed).mapInArrow(left, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _without(text: pa.Scalar, content: int, spans: pa.Scalar) -> tuple[int, int, int, bytes]:
    """A text's size, the bytes and stretches removed, and the bytes left.

    ``spans`` are those of all texts with one id; ``content`` tells which belong to this one.
    """
    data = text.as_buffer().to_pybytes() if text.is_valid else b""
    if not data or not spans.is_valid:
        return len(data), 0, 0, data
    own = spans.values.field("content").to_numpy() == content
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, spans.values.field("low").to_numpy()[own], 1)
    np.add.at(edges, spans.values.field("high").to_numpy()[own], -1)
    gone = np.cumsum(edges)[:-1] > 0
    stretches = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(data), int(gone.sum()), stretches, np.frombuffer(data, np.uint8)[~gone].tobytes()
