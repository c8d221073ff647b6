"""Lines that documents share, against a plain count of who holds them."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from equisieve.llm import repeated_lines

SPACE = " \t\n\v\f\r"
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _key(line: str) -> str:
    return line.strip(SPACE).translate(LOWER)


def _expected(rows, min_chars, min_documents):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(_key(line)) >= min_chars:
                holders[_key(line)].add(doc if doc is not None else float("-inf"))
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        shared = lambda line: len(holders.get(_key(line), ())) >= min_documents
        mine = doc if doc is not None else float("-inf")
        kept = [line for line in lines if not (shared(line) and mine != max(holders[_key(line)]))]
        result.append((str(doc), len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result)


def _found(docs, **limits):
    table = repeated_lines.without_repeated_lines(docs, **limits)
    return sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in table.collect())


@pytest.mark.parametrize("common_share", [0.001, 0.05, 1.0])
def test_equals_a_plain_count(spark, common_share):
    """Whether a key counts as common must not change the result."""
    random.seed(3)
    lines = ["", "  \t", "short", "ab", "AB", " aB\r", "Éa b", "éa b", "x" * 30, "Common line", "common LINE ", *[f"line {i}" for i in range(40)]]
    weights = [9 if "ommon" in line else 1 for line in lines]
    rows = [(i, "\n".join(random.choices(lines, weights, k=random.randint(1, 12)))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _found(docs, min_chars=2, min_documents=3, common_share=common_share) == _expected(rows, 2, 3)


def test_odd_rows(spark):
    """Null ids and texts, repeated rows and ids, one very long text, columns with clashing names."""
    shared = "a line that several documents hold"
    long = "\n".join([shared, *[f"number {i} of many lines" for i in range(30_000)], shared])
    rows = [(None, shared), (None, shared), (1, None), (2, ""), (3, f"{shared}\n{shared.upper()}\n"), (4, long), (4, f"x\n{shared}"), (3, f"{shared}\n{shared.upper()}\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("x")).withColumn("keep", F.lit("x")).withColumn("a.b", F.lit(1))
    assert _found(docs) == _expected(rows, 20, 3)


def test_empty_table(spark):
    assert _found(spark.createDataFrame([], "doc_id long, text string")) == []


def test_bitmaps_are_run_lengths(spark):
    rows = [(1, "aa\nx\naa\nbb\ny\nz"), (2, "aa\nbb"), (3, "bb\naa\nx")]
    bitmaps = repeated_lines.keep_bitmaps(spark.createDataFrame(rows, "doc_id long, text string"), min_chars=2, min_documents=3)
    assert {r.id: r.keep for r in bitmaps.collect()} == {1: [0, 1, 1, 2], 2: [0, 2]}
