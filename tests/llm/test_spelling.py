"""Near words and their groups against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from equisieve.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :]


def _expected(occurrences, min_letters, min_count):
    counted = {w: n for w, n in Counter(w for w in occurrences if w).items() if n >= min_count and len(w) >= min_letters}
    forms, near_of = {}, {}
    for word, n in counted.items():
        near_of[word] = near = [other for other in counted if _one_edit(word, other)]
        best = min(near, key=lambda other: (-counted[other], other), default=None)
        forms[word] = best if best and counted[best] >= 2 * n else None
    rows = []
    for word, n in counted.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, len(near_of[word]), counted.get(forms[word])))
    return sorted(rows)


def _found(spark, words, **limits):
    table = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), **limits)
    return sorted(tuple(r) for r in table.collect())


@pytest.mark.parametrize("seed,least", [(1, 1), (2, 3), (3, 5)])
def test_equals_a_comparison_of_all_pairs(spark, seed, least):
    random.seed(seed)
    words = ["".join(random.choices("abé", k=random.randint(0, 9))) for _ in range(2500)]
    words += ["".join(random.choices("ab", k=random.randint(14, 18))) for _ in range(1200)]
    words += [w for w in words[:300] for _ in range(random.choice([1, 4, 20]))]
    assert _found(spark, words, min_letters=least, min_count=1) == _expected(words, least, 1)


def test_chains_end_at_the_commonest_word(spark):
    """Each spelling here is twice as common as the one before, so all of them lead to the last."""
    words = [word for power, word in enumerate(["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]) for _ in range(2**power)]
    found = _found(spark, words, min_count=1)
    assert found == _expected(words, 5, 1)
    assert {row[2] for row in found} == {"bbbbb"}


def test_null_empty_and_very_long_words(spark):
    words = [None, "", "a" * 40_000, "a" * 40_000, "a" * 39_999, "𝔞bcde", "𝔟bcde", "𝔟bcde"]
    assert _found(spark, words, min_count=1) == _expected(words, 5, 1)
    assert _found(spark, [None]) == []


def test_letter_runs(spark):
    text = spark.createDataFrame([("Größe x9Ab-ß×ÿ Łódź",), ("",), (None,)], "text string")
    assert [r[0] for r in text.select(spelling.letter_runs(text.text)).collect()] == [["Größe", "x", "Ab", "ß×ÿ", "ód"], [], None]
