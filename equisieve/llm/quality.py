"""Document quality by weak supervision: rules vote, their accuracies are estimated, not set."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equisieve.session import stage

WINDOW_WORDS = 8
# Bounds that keep an estimated accuracy away from "no better than chance" and from certainty.
ACCURACY_RANGE = (0.55, 0.99)
FIRST_ACCURACY = 0.8
FIRST_SHARE_GOOD = 0.7
EM_PASSES = 50


def text_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts over every whole text, one row per document.

    ``n_words`` (runs of characters other than ASCII white space), ``word_chars`` (code points in
    them), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier line) and ``n_repeat_words`` (words in runs of
    eight words that occur twice or more in the text, the first occurrence included). A null
    text counts as empty. Other columns are not read; repeated rows stay.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    split = docs.select(
        F.col(id_column).alias("doc_id"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))).alias("lines"),
    )
    last = F.size("words") - WINDOW_WORDS
    hashed = split.select(
        "doc_id", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            last > 0,
            F.transform(
                F.sequence(F.lit(0), last),
                lambda i: F.xxhash64(*[F.get(F.col("words"), i + k) for k in range(WINDOW_WORDS)]),
            ),
        ).alias("windows"),
    )
    # Only texts with a repeated window go on to find where the repeats lie.
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = hashed.withColumn(
        "placed",
        F.when(repeated, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))),
    ).drop("windows")
    starts = F.transform(
        F.filter(
            "placed",
            lambda w, i: F.get("placed", i - 1)["h"].eqNullSafe(w["h"]) | F.get("placed", i + 1)["h"].eqNullSafe(w["h"]),
        ),
        lambda w: w["at"],
    )
    found = placed.withColumn("starts", F.sort_array(starts)).drop("placed")
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW_WORDS)))),
        F.lit(0), lambda total, words: total + words,
    )
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a row of measures: 1 for good, -1 for bad, 0 to abstain.

    That a text lacks one defect says little about the others, so rules on repeats and on word
    length only ever vote against a text.
    """
    words = F.greatest("n_words", F.lit(1))
    symbols, length = F.col("n_symbols"), F.col("word_chars") / words
    return {
        "length": _vote(bad=F.col("n_words") < 20, good=F.col("n_words") >= 50),
        "symbols_per_word": _vote(bad=symbols > 0.1 * words, good=symbols <= 0.01 * words),
        "symbols_per_character": _vote(bad=symbols > 0.03 * F.col("word_chars"), good=symbols <= 0.002 * F.col("word_chars")),
        "word_length": _vote(bad=(length < 2.5) | (length > 12)),
        "repeated_lines": _vote(bad=F.col("n_dup_lines") > 0.3 * F.greatest("n_lines", F.lit(1))),
        "repeated_words": _vote(bad=F.col("n_repeat_words") > 0.3 * words),
    }


def _vote(bad: Column, good: Column | None = None) -> Column:
    return F.when(bad, F.lit(-1)).when(F.lit(False) if good is None else good, F.lit(1)).otherwise(F.lit(0))


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[list[float], float]:
    """Each rule's accuracy and the share of good documents, by expectation-maximisation.

    ``patterns`` holds each combination of votes once, with the number of documents that have
    it, so its length is bounded by the number of rules (three to that power), not by the data.
    """
    rules = len(patterns[0][0]) if patterns else 0
    accuracy, share = [FIRST_ACCURACY] * rules, FIRST_SHARE_GOOD
    total = sum(count for _, count in patterns)
    for _ in range(EM_PASSES if total else 0):
        weighed = [(votes, count, _posterior(votes, accuracy, share)) for votes, count in patterns]
        share = min(max(sum(count * good for _, count, good in weighed) / total, 0.01), 0.99)
        for rule in range(rules):
            cast = sum(count for votes, count, _ in weighed if votes[rule])
            right = sum(count * (good if votes[rule] > 0 else 1 - good) for votes, count, good in weighed if votes[rule])
            if cast:
                accuracy[rule] = min(max(right / cast, ACCURACY_RANGE[0]), ACCURACY_RANGE[1])
    return accuracy, share


def _posterior(votes: tuple[int, ...], accuracy: list[float], share: float) -> float:
    odds = math.log(share / (1 - share)) + sum(v * math.log(a / (1 - a)) for v, a in zip(votes, accuracy))
    return 1 / (1 + math.exp(-odds))


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_quality: float = 0.5) -> DataFrame:
    """The measures of every document with its ``quality`` probability and ``kept``.

    Rules vote good, bad or abstain on each document. How often each rule is right is estimated
    from how the rules agree over all documents, and a document's probability of being good
    follows from its votes weighted by those accuracies; ``kept`` says whether it reaches
    ``least_quality``. An empty table gives an empty result.
    """
    votes = rule_votes()
    measures = stage(text_measures(docs, id_column, text_column), "text-measures")
    voted = measures.select("*", *[vote.alias(f"vote_{name}") for name, vote in votes.items()])
    names = [f"vote_{name}" for name in votes]
    patterns = [(tuple(row)[:-1], row["count"]) for row in voted.groupBy(*names).count().collect()]
    accuracy, share = estimate_accuracies(sorted(patterns))
    odds = F.lit(math.log(share / (1 - share)))
    for name, right in zip(names, accuracy):
        odds = odds + F.col(name) * math.log(right / (1 - right))
    quality = 1 / (1 + F.exp(-odds))
    return voted.withColumn("quality", quality).withColumn("kept", F.col("quality") >= least_quality)
