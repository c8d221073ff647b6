"""Manifests against a hash tree built row by row."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from equisieve.llm import merkle

VALUES = ["doc_id", "source", "lang", "text"]
SCHEMA = "doc_id long, source string, lang string, text string, leaf string, row string"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    texts = [None if v is None else str(v) for v in row[:4]]
    return _hash(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes``, and for each the digests beside its path."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for mine in run:
                for leaf in under[mine]:
                    proofs[leaf] += [nodes[other] for other in run if other != mine]
        nodes, under = [_hash(*[nodes[i] for i in run]) for run in runs], [[leaf for i in run for leaf in under[i]] for run in runs]
    return nodes[0], proofs


def _expected(rows) -> list[tuple]:
    parts = {}
    for row in rows:
        parts.setdefault(row[1], []).append(row)
    names = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        ordered = sorted(parts[name], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees.append((ordered, *_tree([_leaf(r) for r in ordered])))
    root, above = _tree([subroot for _, subroot, _ in trees])
    return sorted(
        (str(row[0]), _leaf(row), subroot, root, "".join(proof + beside))
        for (ordered, subroot, proofs), beside in zip(trees, above)
        for row, proof in zip(ordered, proofs)
    )


def _found(table) -> list[tuple]:
    rows = table.select("doc_id", "leaf", "subroot", "root", F.lower(F.hex("proof")), merkle.root_from_proof(F.col("leaf"), F.col("proof"), F.col("path")).alias("again")).collect()
    assert all(r.again == r.root for r in rows)
    return sorted((str(r[0]), *r[1:5]) for r in rows)


@pytest.mark.parametrize("sizes", [[1], [2], [1, 1, 1, 1], [3, 4], [28, 9, 10, 1, 2]])
def test_every_leaf_reaches_the_root(spark, sizes):
    rows = [(1000 * p + 7 * i % 101, f"s{p}" if p else None, "en", f"text {i}\n") for p, n in enumerate(sizes) for i in range(n)]
    table = merkle.manifest(spark.createDataFrame(rows, SCHEMA.split(", leaf")[0]), VALUES)
    assert _found(table) == _expected(rows)


def test_odd_rows_and_clashing_columns(spark):
    rows = [
        (None, "b", None, None, "x", "y"), (None, "b", None, None, "x", "y"), (5, "b", "en", "", "x", "y"), (5, "b", "en", "é" * 50_000, "x", "y"),
        (5, None, "en", "a", None, None), (-3, "é", "de", "a", None, None), (4, "z", "de", "-", None, None), (4, "Z", "de", "a", None, None),
    ]
    assert _found(merkle.manifest(spark.createDataFrame(rows, SCHEMA), VALUES)) == _expected(rows)


def test_a_changed_row_or_proof_is_noticed(spark):
    rows = [(i, "s", "en", f"text {i}") for i in range(11)]
    table = merkle.manifest(spark.createDataFrame(rows, SCHEMA.split(", leaf")[0]), VALUES)
    changed = merkle.row_digest(F.col("doc_id"), F.lit("s"), F.lit("en"), F.lit("other"))
    wrong = F.concat(F.unhex(F.lit("00" * 32)), F.expr("substring(proof, 33)"))
    path = F.col("path")
    found = table.select(
        (merkle.root_from_proof(changed, F.col("proof"), path) == F.col("root")).alias("row"),
        (merkle.root_from_proof(F.col("leaf"), wrong, path) == F.col("root")).alias("proof"),
    )
    assert [tuple(r) for r in found.distinct().collect()] == [(False, False)]


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA), VALUES).collect() == []
