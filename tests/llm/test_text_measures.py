"""Quality measures and votes, benchmark overlaps and SimHash groups against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from equisieve.llm import decontaminate, quality, simhash

DOCS = "doc_id long, text string, words string"


def made_up_texts(seed: int, count: int) -> list[str | None]:
    """Random texts for the test with repeated lines, odd white space, signs and copies."""
    rng = random.Random(seed)
    vocabulary = [*"abcdefg", "Word", "ÉTÉ", "日本", "x y", "#", "$$", "a|b"]
    lines = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 12))) for _ in range(15)]
    texts = [rng.choice("\n\r\t ").join(rng.choices(lines, k=rng.randint(0, 9))) for _ in range(count)]
    return [None, "", " \n\t", "one", *texts, *texts[:5], " ".join(["same"] * 3000)]


def expected_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_counting_by_hand(spark):
    texts = made_up_texts(1, 60)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)
    for row in quality.text_measures(docs).collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == expected_measures(texts[row.doc_id]), texts[row.doc_id]


def test_votes_outweigh_single_doubts_and_find_junk(spark):
    good = "the quick brown fox jumps over the lazy dog while many other animals look on " * 1
    rows = [(i, " ".join(f"{w}{i}" for w in (good * 5).split()), "") for i in range(50)]
    rows += [(100 + i, " ".join(f"{w}{i}###" for w in (good * 5).split()), "") for i in range(8)]
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(kept[i] for i in range(50)) and not any(kept[100 + i] for i in range(8))


def test_estimated_accuracies_follow_agreement():
    # Two rules that agree, and a third that votes at random against them.
    patterns = [((1, 1, 1), 400), ((1, 1, -1), 400), ((-1, -1, 1), 100), ((-1, -1, -1), 100)]
    accuracy, share = quality.estimate_accuracies(patterns)
    assert accuracy[0] > 0.9 and accuracy[1] > 0.9 and accuracy[2] < 0.6 and 0.7 < share < 0.9


def test_empty_table_has_no_verdicts(spark):
    empty = spark.createDataFrame([], DOCS)
    assert quality.quality_verdicts(empty).collect() == []
    assert simhash.near_duplicate_groups(empty).collect() == []
    items = spark.createDataFrame([(1, "a b c d e f g h i j k l m")], "item_id long, text string")
    assert decontaminate.benchmark_overlaps(empty, items).collect() == []
    assert decontaminate.benchmark_overlaps(spark.createDataFrame([(1, "a b", "")], DOCS), items.limit(0)).collect() == []


def test_overlaps_survive_substitutions_and_edges(spark):
    item = [f"item{i}" for i in range(30)]
    other = [f"other{i}" for i in range(40)]
    changed = [w if i % 6 != 5 else "changed" for i, w in enumerate(item)]
    texts = {
        1: " ".join(other + item + other),
        2: ", ".join(other + changed).upper(),
        3: " ".join(item[10:] + other),
        4: " ".join(other),
        5: " ".join(item[:12] + other),
        6: None,
    }
    docs = spark.createDataFrame([*((i, t, "clash") for i, t in texts.items()), (1, texts[1], "again")], DOCS)
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.benchmark_overlaps(docs, items).collect()}
    assert set(found) == {1, 2, 3}
    assert (found[1].start, found[1].agreeing_tokens) == (40, 30)
    assert (found[2].start, found[2].agreeing_tokens) == (40, 25)
    assert (found[3].start, found[3].overlap_tokens, found[3].agreeing_tokens) == (-10, 20, 20)


def expected_fingerprint(text: str | None, width: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_all_pairs(spark):
    texts = made_up_texts(2, 80)
    ids = [None if i == 9 else i for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in zip(ids, texts)], DOCS)
    prints = [expected_fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    close = [[j for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3] for a in prints]
    while (new := [min(label[j] for j in near) for near in close]) != label:
        label = new
    smallest = {g: min((i for i, x in zip(ids, label) if x == g and i is not None), default=None) for g in set(label)}
    got = Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == Counter((i, p, smallest[g]) for i, p, g in zip(ids, prints, label))


@pytest.mark.parametrize("block_rows", [16, 1 << 18])
def test_close_fingerprints_link_what_all_pairs_link(spark, block_rows):
    rng = np.random.default_rng(5)
    prints = {int(x) for x in rng.integers(0, 1 << 63, 60)}
    for start in list(prints)[:12]:
        for _ in range(8):
            start ^= 1 << int(rng.integers(0, 63)) ^ 1 << int(rng.integers(0, 63))
            prints.add(start)
    from equisieve.llm.components import connected_components

    links = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3, block_rows)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    nodes = sorted(prints)
    label = dict(zip(nodes, nodes))
    while (new := {a: min(label[b] for b in nodes if (a ^ b).bit_count() <= 3) for a in nodes}) != label:
        label = new
    assert {p: roots.get(p, p) for p in nodes} == label


def test_quoted_parts_and_short_items_are_found(spark):
    words = [f"w{i}" for i in range(300)]
    inserted = [w for i, word in enumerate(words[:60]) for w in ([word, "new"] if i % 15 == 14 else [word])]
    items = [(1, " ".join(words)), (2, "Brief item, here."), (3, "一个完整的句子"), (4, " ".join(f"v{w}" for w in words[:60])), (5, "")]
    rows = [
        (1, "before " + " ".join(words[100:200]) + " after"), (2, "a brief ITEM here too"), (3, "前面，一个完整的句子。后面"),
        (4, " ".join(f"v{w}" if w != "new" else w for w in inserted)), (5, "brief item not here"), (6, " ".join(words[:12])), (7, None),
    ]
    docs = spark.createDataFrame([(*r, "") for r in rows], DOCS)
    found = decontaminate.benchmark_overlaps(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): (r.start, r.agreeing_tokens) for r in found.collect()}
    assert got == {(1, 1): (-99, 100), (2, 2): (1, 3), (3, 3): (1, 1), (4, 4): (0, 15)}


def test_one_word_repeated_through_document_and_item(spark):
    docs = spark.createDataFrame([(1, "word " * 20_000, ""), (2, "other " * 30, "")], DOCS)
    found = decontaminate.benchmark_overlaps(docs, spark.createDataFrame([(7, "word " * 100)], "item_id long, text string"))
    assert [(r.doc_id, r.start, r.agreeing_tokens) for r in found.collect()] == [(1, 0, 100)]


def test_quoted_part_with_changed_words(spark):
    item = [f"w{i}" for i in range(300)]
    quote = ["changed" if i % 10 == 5 else word for i, word in enumerate(item[100:200])]
    docs = spark.createDataFrame([(1, " ".join(["before"] * 50 + quote + ["after"] * 50), ""), (2, " ".join(item[i] for i in range(0, 300, 3)), "")], DOCS)
    found = decontaminate.benchmark_overlaps(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert [(r.doc_id, r.start, r.agreeing_tokens) for r in found.collect()] == [(1, -50, 90)]
