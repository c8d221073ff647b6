"""From raw documents to token ids: a chain of stages, each over all that the one before kept.

Every stage takes ``(spark, docs, data_dir)`` and returns documents with their own columns; the
last returns token ids. ``run`` writes each result to shared storage and reads it back, so a
lost executor never repeats more than one stage.

A document is known by its id together with its text, so that rows with a null or repeated id
are judged by what they say. Extra columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equisieve.llm import bpe, decontaminate, language, simhash, surrogates
from equisieve.session import broadcast_if_small, stage
from equisieve.sources.tables import read_table

DOCUMENT = "__document"


def _document() -> Column:
    # Rows without an id come after all others, so that they are never kept in place of a known one.
    return F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", F.xxhash64("text").alias("content")).alias(DOCUMENT)


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose language cannot be told: without text, or without a letter.

    The classifier learns from the languages given in ``docs``; where none is given, every text
    with a letter stays.
    """
    model = language.train(docs.where(~language.held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    found = language.with_language(docs, model, label_as="__language", score_as="__score")
    return found.where(F.col("__language") != language.UNDETERMINED).select(*[f"`{c}`" for c in docs.columns])


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id."""
    keyed = docs.select(_document(), "text")
    groups = simhash.near_duplicate_groups(keyed, id_column=DOCUMENT)
    kept = groups.select(F.col("component_id").alias(DOCUMENT)).distinct()
    # Both sides meet by document, where repeated rows are dropped without another shuffle.
    return docs.select("*", _document()).join(kept, DOCUMENT, "left_semi").dropDuplicates([DOCUMENT]).drop(DOCUMENT)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain an item of the benchmark."""
    overlaps = decontaminate.benchmark_overlaps(docs.select(_document(), "text"), read_table(spark, data_dir, "benchmark"), key=DOCUMENT)
    found = stage(overlaps.select(DOCUMENT).distinct(), "documents-with-benchmark-items")
    return docs.select("*", _document()).join(broadcast_if_small(found, found.count()), DOCUMENT, "left_anti").drop(DOCUMENT)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets in every text; ``n_chars`` follows the new text."""
    found = surrogates.replace_personal_data(docs, surrogates.session_key(spark), replaced_as="__replaced")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*[f"`{c}`" for c in docs.columns])


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode_documents(docs, bpe.tokenizer_file())


STAGES = [
    ("language", in_known_language),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark_items),
    ("personal_data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the token ids of what is left."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), f"corpus-{name}")
    return docs
