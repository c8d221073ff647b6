"""Spelling variants: words of a corpus that differ from a much commoner word by one letter.

Near words are found by scanning sorted lists of words. For each word, a band of three cells of the
edit matrix is kept while a list is scanned; words that begin alike share the rows of their common
beginning, and once no cell of a row is within one edit, all words with that beginning are skipped.
The scan takes one letter of all words at a time, so that numpy carries it out for many words at once.

No list holds the whole vocabulary. One edit touches one part of a word and leaves the others as
they are, so words are dealt into lists by all their letters but those of one part, once for each
part. Near words meet in exactly one list where the edit lies in the part left open, and a list only
holds words that share at least half of their letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equisieve.session import stage

# Letters in a part, and the most parts of a word.
PART_LETTERS, MOST_PARTS = 4, 4
# Cells of letters held at once as numbers, and words whose matrix rows are kept at once.
CELLS, QUERIES = 2_000_000, 20_000
FAR = 2


def letter_runs(text: Column) -> Column:
    """The words of a text: longest runs of the letters A to Z, a to z and U+00C0 to U+00FF."""
    return F.regexp_extract_all(text, F.lit("([A-Za-zÀ-ÿ]+)"))


def _lists(words: DataFrame, min_letters: int) -> DataFrame:
    """Deal words (word, n) into lists: ``list`` names one, ``part`` holds the letters left open.

    Each list is for pairs whose shorter word has a certain length; ``longer`` marks the words with
    one letter more. ``last`` marks lists where the open part ends the word.
    """
    length = F.char_length("word")
    shorter = words.select("word", "n", length.alias("length"), F.explode(F.array(length, length - 1)).alias("shorter"))
    parts = F.least(F.ceil(F.col("shorter") / PART_LETTERS), F.lit(MOST_PARTS)).cast("int")
    shorter = shorter.where(F.col("shorter") >= max(min_letters, 1)).withColumn("parts", parts)
    each = shorter.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("open"))
    each = each.withColumn("start", F.expr("open * shorter div parts")).withColumn("rest", F.expr("shorter - (open + 1) * shorter div parts"))
    return each.select(
        "word", "n", (F.col("length") > F.col("shorter")).alias("longer"), (F.col("rest") == 0).alias("last"),
        F.concat_ws(" ", "shorter", "open", F.expr("left(word, start)"), F.expr("right(word, rest)")).alias("list"),
        F.expr("substring(word, start + 1, length - start - rest)").alias("part"),
    )


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted rows so that no list is cut; lists are handed over many at a time."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        names = batch.column("list")
        changes = pc.indices_nonzero(pc.not_equal(names[1:], names[:-1])) if batch.num_rows > 1 else []
        if waiting and waiting[-1].column("list")[-1] != names[0]:
            cut = 0
        elif not len(changes):
            waiting.append(batch)
            continue
        else:
            cut = changes[0].as_py() + 1
        if waiting or cut:
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
        start = changes[-1].as_py() + 1 if len(changes) else 0
        if start > cut:
            yield pa.Table.from_batches([batch.slice(cut, start - cut)])
        waiting = [batch.slice(max(start, cut))]
    if waiting:
        yield pa.Table.from_batches(waiting)


def near_in_sorted_lists(letters: np.ndarray, first: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs one edit apart among rows of letters: positions of the query and of the other row.

    ``letters`` holds code points, 0 after the end of a row, and is sorted within each list;
    ``first`` marks the first row of each list. Each of ``queries`` is compared with its own list.
    """
    rows, width = letters.shape
    lengths = np.count_nonzero(letters, axis=1)
    padded = np.pad(letters, ((0, 0), (0, 2)))
    number = np.cumsum(first) - 1
    starts = np.append(np.flatnonzero(first), rows)
    # A range of rows that begin alike, the query, and its cells before, on and after the diagonal.
    low, high, query = starts[number[queries]], starts[number[queries] + 1], queries
    before, on, after = (np.full(len(queries), value, np.int8) for value in (FAR, 0, 1))
    changed, found = first.copy(), []
    for depth in range(width):
        # Split each range by its next letter.
        changed[1:] |= letters[1:, depth] != letters[:-1, depth]
        heads = np.flatnonzero(changed)
        head_of = np.cumsum(changed) - 1
        begin = head_of[low]
        count = head_of[high - 1] - begin + 1
        origin = np.repeat(np.arange(len(low)), count)
        head = np.arange(len(origin)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin, count)
        low = heads[head]
        letter = letters[low, depth]
        going_on = letter > 0
        origin, head, low, letter = origin[going_on], head[going_on], low[going_on], letter[going_on]
        high = np.append(heads, rows)[head + 1]
        query, before, on, after = query[origin], before[origin], on[origin], after[origin]
        # The next row of each band; what lies beyond the query's end is far.
        left = lengths[query] - depth
        asked = padded[query, max(depth - 1, 0)] if depth else np.zeros(len(query), letters.dtype)
        new_before = np.minimum(before + (letter != asked), on + 1)
        new_on = np.minimum(np.minimum(on + (letter != padded[query, depth]), after + 1), new_before + 1)
        new_after = np.minimum(after + (letter != padded[query, depth + 1]), new_on + 1)
        before = np.where(left >= 0, np.minimum(new_before, FAR), FAR).astype(np.int8)
        on = np.where(left >= 1, np.minimum(new_on, FAR), FAR).astype(np.int8)
        after = np.where(left >= 2, np.minimum(new_after, FAR), FAR).astype(np.int8)
        ends = lengths[low] == depth + 1
        near = ends & np.choose(np.clip(left, 0, 3), [before == 1, on == 1, after == 1, np.zeros(len(left), bool)])
        found.append((query[near], low[near]))
        # Ranges that begin too differently are skipped whole.
        alive = np.minimum(np.minimum(before, on), after) < FAR
        low, high, query, before, on, after = (column[alive] for column in (low, high, query, before, on, after))
        if not len(low):
            break
    return tuple(np.concatenate(side) for side in zip(*found))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_lists(batches):
        table = table.combine_chunks()
        names = table.column("list")
        first = np.ones(table.num_rows, bool)
        first[1:] = pc.not_equal(names[1:], names[:-1]).to_numpy() if table.num_rows > 1 else first[1:]
        letters = np.array(table.column("part").to_pylist(), dtype=np.str_)
        letters = letters.view(np.uint32).reshape(table.num_rows, -1)
        alone = first & np.append(first[1:], True)
        longer, last = (table.column(c).to_numpy() for c in ("longer", "last"))
        asked = np.flatnonzero(~alone)
        for start in range(0, len(asked), QUERIES):
            query, other = near_in_sorted_lists(letters, first, asked[start : start + QUERIES])
            # Two longer words meet in the lists for their own length. A letter more at the end of the
            # open part belongs to the next part's list.
            differs = (letters[query] != letters[other]).argmax(axis=1)
            inside = differs < np.minimum(np.count_nonzero(letters[query], axis=1), np.count_nonzero(letters[other], axis=1))
            kept = ~(longer[query] & longer[other]) & (inside | last[query])
            query, other = pa.array(query[kept]), pa.array(other[kept])
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays(c.chunks) if isinstance(c, pa.ChunkedArray) else c for c in (
                    table.column("word").take(query), table.column("word").take(other), table.column("n").take(other))],
                ["word", "near", "near_n"],
            )


def near_words(words: DataFrame, min_letters: int = 1) -> DataFrame:
    """All pairs of distinct words (word, n) one inserted, deleted or replaced letter apart, both ways round:
    ``word``, ``near``, ``near_n``. Words have at least ``min_letters`` letters."""
    lists = _lists(words, min_letters).repartition("list").sortWithinPartitions("list", "part")
    return lists.mapInArrow(_scan, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: every pass joins the table with itself and doubles the steps taken."""
    links, moved = stage(forms.select("word", F.col("form").alias("root")), "word-roots"), True
    while moved:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        links = stage(links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "word-roots")
        moved = bool(links.where("moved").limit(1).count())
        links = links.select("word", "root")
    return links


def spelling_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """Group the distinct words of ``words`` (a column ``word``, one row per occurrence) by spelling.

    Words with at least ``min_letters`` letters and ``min_count`` occurrences take part; null and
    empty words never do, and other columns are ignored. A word's ``form`` is its commonest near
    word (ties: the first in code-point order) if that occurs at least ``ratio`` times as often, else
    null. ``root`` is the last word reached from form to form, the word itself if it has none.

    Returns ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (near words) and ``form_n``.
    """
    counted = words.where(F.char_length("word") >= max(min_letters, 1)).groupBy("word").agg(F.count("*").alias("n"))
    counted = stage(counted.where(F.col("n") >= min_count), "counted-words")
    best = near_words(counted, min_letters).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    common = -F.col("best.less") >= ratio * F.col("n")
    judged = counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
    )
    judged = stage(judged, "word-forms")
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
