"""The jobs of this subpackage over a folder of tables: documents, pages and benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equisieve.llm import bpe, decontaminate, language, main_text, quality, repeated_lines, repeats, simhash, surrogates, token_files, url_trust
from equisieve.session import new_run_dir
from equisieve.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest id of its group of near copies."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the place and the agreement of each."""
    return decontaminate.benchmark_overlaps(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text measures, the two hard limits and the voted verdict.

    A document fails the hard limits with fewer than 20 words or with more than 30 % of its
    words in repeated runs of eight; it is kept if it passes them and the rules' verdict is good.
    """
    judged = quality.quality_verdicts(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "quality",
    )


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = language.held_out(F.col("doc_id"))
    model = language.train(docs.where(~held_out))
    found = language.with_language(docs, model, keep=["doc_id"])
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens and digests of its ids and of the text decoded from them."""
    coded = bpe.encode_documents(read_table(spark, data_dir, "documents"), bpe.tokenizer_file())
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


# Id that ends each document in the token files.
END_ID = 2


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as flat token files under the shared folder and list them as the files hold them."""
    docs = read_table(spark, data_dir, "documents")
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    folder = token_files.write_token_files(docs, new_run_dir(spark, "token-files"), bpe.tokenizer_file(), END_ID, shards)
    return token_files.read_documents(spark, folder)


URL_RULES = [
    url_trust.UrlRule("allow", "com", "/"),
    url_trust.UrlRule("block", "example.com", "/en/"),
    url_trust.UrlRule("allow", "www.example.com", "/en/"),
    url_trust.UrlRule("block", "net", "/es/"),
    url_trust.UrlRule("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the URL rules, and by its host's place among the links elsewhere."""
    return url_trust.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = main_text.extract_main_text(read_table(spark, data_dir, "pages"), keep=("url",))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal data and secrets replaced, and what stands where."""
    found = surrogates.replace_personal_data(read_table(spark, data_dir, "documents"), surrogates.session_key(spark), keep=["doc_id"])
    return found.withColumn("n_replaced", F.size("replaced").cast("long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the bytes that an earlier document has too."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document has and loses because a later document has them too, and what is left.

    Lines of 20 characters or more that three documents share stay only in the last of them.
    """
    left = repeated_lines.without_repeated_lines(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
