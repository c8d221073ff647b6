"""The corpus pipeline's stages on odd rows: nulls, repeats, clashing columns and empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, replaced string, words string"


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    item = " ".join(f"item{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    long = " ".join(f"word{i}" for i in range(80))
    row = lambda i, text, lang="en": (i, text, lang, "s", len(text or ""), 1.0, "kept", None)
    rows = [
        row(1, long), row(2, long), row(2, long), row(None, "a text without an id, in words of its own"), row(3, None), row(4, "1234 !"),
        row(5, f"before {item} after"), row(6, "write to someone@mail.org, please, about other things", None), row(7, "", None),
        row(8, "one id but two texts, this is the first"), row(8, "quite another text under the same number"),
    ]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_each_stage_keeps_columns_and_clean_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, left = docs.columns, []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, data_dir)
        assert docs.columns == columns
        left.append(sorted((r.doc_id or 0) for r in docs.collect()))
    assert left == [[0, 1, 2, 2, 5, 6, 8, 8], [0, 1, 5, 6, 8, 8], [0, 1, 6, 8, 8], [0, 1, 6, 8, 8]]
    texts = {r.doc_id: r for r in docs.collect()}
    assert "someone@mail.org" not in texts[6].text and texts[6].n_chars == len(texts[6].text) and texts[6].replaced == "kept"


def test_run_returns_ids_of_what_is_left(spark, data_dir):
    coded = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(r.doc_id or 0 for r in coded) == [0, 1, 6, 8, 8] and all(r.token_ids for r in coded)


def test_stages_take_empty_tables(spark, data_dir):
    docs = spark.createDataFrame([], COLUMNS)
    for _, apply in corpus_pipeline.STAGES:
        assert apply(spark, docs, data_dir).collect() == []


def test_a_copy_with_an_id_is_kept(spark, data_dir):
    rows = [(i, "the same text of several words in three rows", "en", "s", 1, 1.0, None, None) for i in (None, 9, 12)]
    kept = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, COLUMNS), data_dir)
    assert [r.doc_id for r in kept.collect()] == [9]
