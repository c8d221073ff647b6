"""Encoding, decoding and token files against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from equisieve.llm import bpe, token_files

DOCS = "doc_id long, text string, ids string"
PIECES = ["a", "b", " ", "  ", "\n", " \n ", "\t", "the", " of", "'s", "ing", "1", "2024", "!!", "é", "ß", "中文", "　", "\xa0", "\x1c", "<|endoftext|>", "aaaa", "🙂"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(bpe.tokenizer_file())


def random_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(count)]


def test_ids_equal_merging_by_rank(library):
    pairs = bpe.encoder(Path(bpe.tokenizer_file()).read_text(encoding="utf-8"))
    texts = ["", " ", "a ", "x" * 5000, "ab" * 3000, "\n \n foo", *random_texts(1, 3000)]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    ids, counts = pairs.words.of_texts(texts)
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]
    assert [pairs.encode(t) for t in texts] == expected


def test_decoding_gives_back_texts_and_marks_broken_bytes(library):
    pairs = bpe.encoder(Path(bpe.tokenizer_file()).read_text(encoding="utf-8"))
    for text in random_texts(2, 300):
        assert pairs.decode(np.array(pairs.encode(text), np.int64)) == text
    half = pairs.encode("中")[:1]
    assert pairs.decode(np.array(half)) == library.decode(half, skip_special_tokens=False)


def test_documents_keep_rows_with_nulls_and_repeats(spark, library):
    rows = [(1, "Hello there", "clash"), (1, "Hello there", "clash"), (None, "x", None), (2, None, ""), (3, "", "")]
    got = sorted((r.doc_id or 0, r.token_ids, r.decoded) for r in bpe.encode_documents(spark.createDataFrame(rows, DOCS), bpe.tokenizer_file()).collect())
    expected = sorted((i or 0, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t, _ in rows)
    assert got == expected
    assert bpe.encode_documents(spark.createDataFrame([], DOCS), bpe.tokenizer_file()).count() == 0


@pytest.mark.parametrize("shards", [1, 4])
def test_token_files_read_back_in_order(spark, library, tmp_path, shards):
    rows = [(i * 7 % 50, t, "clash") for i, t in enumerate(random_texts(3, 50))] + [(None, "first", ""), (60, None, ""), (60, "tie", "")]
    folder = token_files.write_token_files(spark.createDataFrame(rows, DOCS), str(tmp_path / "set"), bpe.tokenizer_file(), 2, shards)
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in token_files.read_documents(spark, folder).collect())
    assert [r[1] for r in got] == [None, *sorted(i for i, _, _ in rows if i is not None)]
    assert [r[0] for r in got] == (np.cumsum([0, *[r[2] for r in got]])[:-1]).tolist()
    expected = {}
    for i, text, _ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.setdefault(i, []).append((len(ids), zlib.crc32(ids.tobytes())))
    assert {i: sorted(r[2:] for r in got if r[1] == i) for i in expected} == {i: sorted(v) for i, v in expected.items()}


def test_token_files_of_an_empty_table(spark, tmp_path):
    folder = token_files.write_token_files(spark.createDataFrame([], DOCS), str(tmp_path / "set"), bpe.tokenizer_file(), 2, 2)
    assert token_files.read_documents(spark, folder).collect() == []


def test_token_files_refuse_a_store_that_cannot_be_mapped(spark):
    with pytest.raises(ValueError, match="mounted"):
        token_files.shared_folder("hdfs://cluster/tokens")
