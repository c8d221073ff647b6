"""Token ids as flat binary files for memory-mapped training, with an offset for each document.

A dataset is a folder of shards. ``<shard>.ids`` holds the ids of the shard's documents end to
end as little-endian unsigned integers of 16 or 32 bits; ``<shard>.ends`` holds one 64-bit
number for each document, the ids in the shard up to the document's end; ``<shard>.keys`` holds
the documents' own 64-bit ids. ``index.json`` lists the shards in order with the number of ids
before each, so that a document's place in the whole dataset is its shard's base plus its
offset. Documents lie in ascending order of their ids.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisieve.llm.arrow_text import text_slices
from equisieve.llm.word_ids import WordIds, byte_letters

# Documents without an id come first; their key is the smallest 64-bit number.
NO_KEY = np.iinfo(np.int64).min


def shared_folder(path: str) -> str:
    """The plain path of a folder that every task can open and memory-map.

    Flat files cannot be mapped through an object store's or HDFS's own client: mount it, and
    give the mounted path.
    """
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"token files need a mounted folder that can be memory-mapped, not {path}")
    return parsed.path


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> WordIds:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    told = json.loads(vocabulary)
    split = told.get("pre_tokenizer") or {}
    if told.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError("only byte-level vocabularies that split text before words are supported")
    letters, merge = str.maketrans({chr(byte): letter for byte, letter in byte_letters().items()}), tokenizer.model.tokenize
    return WordIds(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        lambda piece: [token.id for token in merge(piece.encode("utf-8").decode("latin-1").translate(letters))],
        [token["content"] for token in told["added_tokens"]],
    )


def write_token_files(
    docs: DataFrame, folder: str, vocabulary_path: str, end_id: int, shards: int, id_column: str = "doc_id", text_column: str = "text",
) -> str:
    """Encode every whole text, append ``end_id`` to each document and write the dataset.

    ``shards`` is the number of files; documents are dealt to them by ranges of their id, so
    repeated ids stay together, ordered by text. A null text is an empty document of one id. A
    task writes its shard under a name of its own and then renames it, so a task that runs twice
    leaves one whole shard. Returns the folder, which must not hold another dataset.
    """
    root = shared_folder(folder)
    os.makedirs(root)
    vocabulary = Path(vocabulary_path).read_text(encoding="utf-8")
    largest = max([*json.loads(vocabulary)["model"]["vocab"].values(), end_id])
    kind = "<u2" if largest < 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        words, name, total, rows = _encoder(shared.value), f"{root}/shard-{number:06d}", 0, 0
        draft = f"{name}-{uuid.uuid4().hex}"
        with open(f"{draft}.ids", "wb") as ids_file, open(f"{draft}.ends", "wb") as ends_file, open(f"{draft}.keys", "wb") as keys_file:
            for part in text_slices(batches, "text"):
                ids, counts = words.of_texts([text or "" for text in part.column("text").to_pylist()])
                ends = np.cumsum(counts)
                np.insert(ids, ends, end_id).astype(kind).tofile(ids_file)
                (total + ends + np.arange(1, len(ends) + 1)).astype("<i8").tofile(ends_file)
                part.column("key").fill_null(NO_KEY).to_numpy().astype("<i8").tofile(keys_file)
                total, rows = total + int(ends[-1]) + len(ends), rows + len(ends)
        for kept in ("ids", "ends", "keys"):
            os.replace(f"{draft}.{kept}", f"{name}.{kept}")
        yield pa.RecordBatch.from_pydict({"shard": [os.path.basename(name)], "documents": [rows], "tokens": [total]})

    dealt = (
        docs.select(F.col(id_column).cast("long").alias("key"), F.col(text_column).alias("text"))
        .repartitionByRange(shards, "key", F.xxhash64("text"))
        .sortWithinPartitions("key", F.xxhash64("text"), "text")
    )
    # One small row for each shard.
    sizes = sorted(dealt.mapInArrow(written, "shard string, documents long, tokens long").collect())
    bases = np.cumsum([0, *[size.tokens for size in sizes]]).tolist()
    listed = [{"shard": s.shard, "documents": s.documents, "tokens": s.tokens, "base": base} for s, base in zip(sizes, bases)]
    Path(f"{root}/index.json").write_text(json.dumps({"dtype": kind, "shards": listed}, indent=1))
    return folder


def open_shard(root: str, name: str, dtype: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shard's ids, document ends and document keys, memory-mapped."""
    return tuple(
        np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
        for path, kind in ((f"{root}/{name}.ids", dtype), (f"{root}/{name}.ends", "<i8"), (f"{root}/{name}.keys", "<i8"))
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a dataset as its files hold it.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    root = shared_folder(folder)
    index = json.loads(Path(f"{root}/index.json").read_text())
    dtype = index["dtype"]
    shards = spark.createDataFrame([(s["shard"], s["base"]) for s in index["shards"]], "shard string, base long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids, ends, keys = open_shard(root, shard["shard"], dtype)
                starts = np.append(0, ends[:-1]) if len(ends) else ends
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64(), mask=keys == NO_KEY), pa.array(starts + shard["base"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = shards.repartition(max(1, len(index["shards"])), "shard")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
