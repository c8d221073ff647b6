"""Language of a text by a string kernel: shared letter sequences with a few landmark texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equisieve.llm.arrow_text import text_slices

UNDETERMINED = "und"
# Letter sequences are told apart by a hash of so many bits, whatever letters they are made of.
GRAM_BITS = 18
GRAM_SPACE = 1 << GRAM_BITS
SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """What a task needs to score texts: the landmarks' letter sequences and their weights."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)


def gram_presence(text: str, present: np.ndarray) -> bool:
    """Mark in ``present`` each sequence of 1 to 3 letters of a text; False if it has no letter.

    Case is ignored, and a run of other characters counts as one boundary.
    """
    present[:] = False
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    ones = np.where(_letters()[points], points, 0).astype(np.uint64)
    ones = ones[np.append(True, (ones[1:] != 0) | (ones[:-1] != 0))]
    if not ones.any():
        return False
    # A code point takes 21 bits, so three of them make a number of their own.
    twos = ones[:-1] << np.uint64(21) | ones[1:]
    threes = twos[:-1] << np.uint64(21) | ones[2:]
    for grams in (ones, twos, threes):
        present[(grams + np.uint64(1)) * SPREAD >> np.uint64(64 - GRAM_BITS)] = True
    return True


def train(
    labelled: DataFrame, text_column: str = "text", label_column: str = "lang", key_column: str = "doc_id",
    texts_per_language: int = 300, longest_text: int = 20_000, landmarks: int = 256, ridge: float = 1e-2,
) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression on a bounded sample of labelled texts.

    The sample holds ``texts_per_language`` texts of each label, picked by a hash of their key. Texts
    of more than ``longest_text`` characters are picked last, where a label has too few others, and
    teach by their first ``longest_text`` characters. The kernel of two texts is the
    number of letter sequences (one to three letters) present in both, divided by the geometric
    mean of their own numbers. Its Nyström approximation uses ``landmarks`` texts of the sample.
    Rows with a null text or label are left out; without any the model knows no language.
    """
    key, label = F.col(key_column), F.col(label_column)
    usable = labelled.where(label.isNotNull() & F.col(text_column).isNotNull())
    order = W.partitionBy("label").orderBy("long", F.xxhash64("key"), "key", "content")
    rows = (
        usable.select(label.alias("label"), key.alias("key"), F.xxhash64(text_column).alias("content"), (F.char_length(text_column) > longest_text).alias("long"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= texts_per_language)
    )
    texts = usable.select(key.alias("key"), label.alias("label"), F.col(text_column).alias("text"))
    # Bounded by the number of labels times texts_per_language.
    chosen = texts.join(
        F.broadcast(rows.select("key", "label", "content", "place")),
        texts.key.eqNullSafe(rows.key) & (texts.label == rows.label) & (F.xxhash64("text") == rows.content),
    )
    sample = chosen.groupBy(rows.label, "place").agg(F.min(F.left("text", F.lit(longest_text))).alias("text")).orderBy("place", "label").collect()
    present = np.zeros(GRAM_SPACE, bool)
    sets, labels = [], []
    for row in sample:
        if gram_presence(row.text, present):
            sets.append(np.flatnonzero(present))
            labels.append(row.label)
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros(0, np.int64), np.zeros((0, 0), np.float32), np.zeros(0, np.float32))
    return _fit(sets, labels, languages, landmarks, ridge)


def _fit(sets, labels, languages, landmarks, ridge) -> LanguageModel:
    """Regression on Nyström features, folded into one weight per letter sequence and language.

    A text's kernel with the landmarks is linear in the presence of their sequences, and so is
    everything after it, apart from the text's own length, by which tasks divide.
    """
    grams = np.unique(np.concatenate(sets[:landmarks]))
    seen = np.zeros((len(sets), len(grams)), np.float32)
    for row, found in enumerate(sets):
        seen[row] = np.isin(grams, found, assume_unique=True)
    sizes = np.sqrt([len(found) for found in sets])
    marks = seen[:landmarks] / sizes[:landmarks, None]
    kernel = (seen / sizes[:, None]) @ marks.T
    values, vectors = np.linalg.eigh(kernel[: len(marks)].astype(np.float64))
    good = values > 1e-6 * values[-1]
    to_features = vectors[:, good] / np.sqrt(values[good])
    features = kernel @ to_features
    targets = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    middle, level = features.mean(axis=0), targets.mean(axis=0)
    centred = features - middle
    solved = np.linalg.solve(centred.T @ centred + ridge * len(sets) / len(marks) * np.eye(centred.shape[1]), centred.T @ (targets - level))
    return LanguageModel(
        languages, grams, (marks.T @ (to_features @ solved)).astype(np.float32), (level - middle @ solved).astype(np.float32)
    )


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """The best language of each text with its score between 0 and 1."""
    present = np.zeros(GRAM_SPACE, bool)
    seen = np.zeros((len(texts), len(model.grams)), np.float32)
    sizes = np.zeros(len(texts))
    for row, text in enumerate(texts):
        if text and gram_presence(text, present):
            seen[row], sizes[row] = present[model.grams], np.sqrt(np.count_nonzero(present))
    if not model.languages:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts)
    raw = (seen @ model.weights) / np.maximum(sizes, 1)[:, None] + model.offsets
    best = raw.argmax(axis=1)
    shares = np.exp(3 * (raw - raw.max(axis=1, keepdims=True)))
    known = sizes > 0
    scores = np.where(known, 1 / shares.sum(axis=1), 0.0)
    return [model.languages[i] if k else UNDETERMINED for i, k in zip(best, known)], scores.tolist()


def with_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text", label_as: str = "lang_pred", score_as: str = "score",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add the predicted language and its score to every row of ``docs``.

    ``keep`` names the columns to return, all by default; a column of ``docs`` with the name of a
    new one is replaced. A text that is null or has no letter gets ``und`` and score 0. Among
    equal scores the language first in alphabetical order wins.
    """
    kept = [c for c in (keep or docs.columns) if c not in (label_as, score_as)]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_column).alias("__text"))
    schema = T.StructType(
        [source.schema[c] for c in kept] + [T.StructField(label_as, T.StringType()), T.StructField(score_as, T.DoubleType())]
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "__text"):
            languages, scores = predict(shared.value, part.column("__text").to_pylist())
            columns = [part.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [*kept, label_as, score_as]
            )

    return source.mapInArrow(scored, schema)


def held_out(key: Column, every: int = 5) -> Column:
    """Whether a row is kept from training: one in ``every``, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % every == 0, F.lit(False))
