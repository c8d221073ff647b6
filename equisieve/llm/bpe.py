"""Byte-pair encoding in linear time, and decoding, from a public tokenizer's merge list."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equisieve.llm.arrow_text import text_slices
from equisieve.llm.word_ids import WordIds, byte_letters, split_pieces

# Words, and pairs of tokens, that an encoder remembers; its own tables already take memory.
REMEMBERED_WORDS = 200_000


class BytePairs:
    """Encoder and decoder of one byte-level vocabulary.

    A word's tokens are found from left to right: the longest token that matches, or the next
    shorter one, is taken if plain merging would keep it apart from the token before it; if none
    fits, the last token is taken back. Each position is left for good after one failure, so the
    work is linear in the word's length and the result equals merging pairs by rank.
    """

    def __init__(self, vocabulary: str):
        told = json.loads(vocabulary)
        if told["model"]["type"] != "BPE" or told.get("normalizer") or (told.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
        letters = {letter: byte for byte, letter in byte_letters().items()}
        spelled = {token: bytes(letters[c] for c in token) for token in told["model"]["vocab"] if all(c in letters for c in token)}
        ids = told["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        # Tokens are numbered by merge rank here: 256 bytes first, then one for each merge.
        self.bytes_of = [bytes([b]) for b in range(256)]
        self.parts = [(b, b) for b in range(256)]
        self.joined: dict[tuple[int, int], int] = {}
        rank_of = {b: i for i, b in enumerate(self.bytes_of)}
        for merge in told["model"]["merges"]:
            left, right = (spelled[x] for x in (merge if isinstance(merge, list) else merge.split(" ")))
            pair = rank_of[left], rank_of[right]
            self.joined[pair] = rank_of[left + right] = len(self.parts)
            self.parts.append(pair)
            self.bytes_of.append(left + right)
        by_bytes = {spelled[t]: i for t, i in ids.items() if t in spelled and t not in self.special}
        self.sizes = [len(b) for b in self.bytes_of]
        self.id_of = [by_bytes[b] for b in self.bytes_of]
        self.matches = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        # Single bytes need no search: each is its own token.
        for rank, token in enumerate(self.bytes_of[256:], 256):
            self.matches.add_word(token.decode("latin-1"), rank)
        self.matches.make_automaton()
        self.shorter = [rank_of[next(b[:n] for n in range(len(b) - 1, 0, -1) if b[:n] in rank_of)] if len(b) > 1 else -1 for b in self.bytes_of]
        self.apart: dict[int, bool] = {}
        # The offset table of decoding: all tokens' bytes end to end, and where each id's begin.
        texts = {i: spelled[t] for t, i in ids.items() if t in spelled} | {i: t.encode() for t, i in self.special.items()}
        table = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.pool = np.frombuffer(b"".join(table), np.uint8)
        self.lengths = np.array([len(b) for b in table], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words = WordIds(self.encode, lambda piece: self.encode_word(piece.encode("utf-8")), list(self.special), REMEMBERED_WORDS)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether plain merging leaves these two tokens side by side.

        Undoes the merges of both tokens, latest first. If the two ends that face each other at
        some time had a merge of their own earlier than the merge undone last, it would have won;
        of equal merges the left one comes first.
        """
        a, b, limit = left, right, len(self.parts)
        while True:
            if self.joined.get((a, b), limit) < limit:
                return False
            if max(a, b) < 256:
                return True
            if a > b:
                limit, a = a, self.parts[a][1]
            else:
                limit, b = b + 1, self.parts[b][0]

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one piece of text, without looking across its ends."""
        size, sizes, shorter, apart = len(word), self.sizes, self.shorter, self.apart
        longest = [*word]
        for end, rank in self.matches.iter(word.decode("latin-1")):
            # Of the tokens that end at one byte, the automaton gives every one; longer ends come later.
            longest[end - sizes[rank] + 1] = rank
        taken: list[int] = []
        dead = bytearray(size + 1)
        at, token, count = 0, longest[0], len(sizes)
        while True:
            end = at + sizes[token]
            fits = not dead[end]
            if fits and at:
                pair = taken[-1] * count + token
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self.stay_apart(taken[-1], token)
            if fits:
                taken.append(token)
                if end == size:
                    break
                at = end
                token = longest[at]
            elif token >= 256:
                token = shorter[token]
            else:
                # Nothing fits from here on: take the last token back; as its end is dead now, a shorter one follows.
                dead[at] = 1
                token = taken.pop()
                at -= sizes[token]
        if len(apart) > REMEMBERED_WORDS:
            apart.clear()
        id_of = self.id_of
        return [id_of[t] for t in taken]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; names of special tokens in it become those tokens."""
        parts = self.special_split.split(text) if self.special_split else [text]
        ids: list[int] = []
        for part in parts:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for piece in split_pieces(part):
                    ids += self.encode_word(piece.encode("utf-8"))
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        places = np.arange(int(lengths.sum())) + np.repeat(shift, lengths)
        return self.pool[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> BytePairs:
    """The encoder of a vocabulary file's content, built once in each Python worker."""
    return BytePairs(vocabulary)


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text and the text decoded from them.

    Returns ``doc_id``, ``token_ids`` (array of int) and ``decoded`` for each row; other columns
    are not read. The ids equal those of plain byte-pair merging by rank; no special tokens are
    added, but their names in a text become them. A null text counts as empty and has no ids.
    The vocabulary is read where the job is started and sent to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_text(encoding="utf-8"))
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_column].dataType),
        T.StructField("token_ids", T.ArrayType(T.IntegerType())),
        T.StructField("decoded", T.StringType()),
    ])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = encoder(shared.value)
        for part in text_slices(batches, "text"):
            ids, counts = pairs.words.of_texts([text or "" for text in part.column("text").to_pylist()])
            ends = np.cumsum(counts)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))
            texts = [pairs.decode(ids[end - count : end]) for end, count in zip(ends.tolist(), counts.tolist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(texts, pa.string())], schema.names)

    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(encoded, schema)
