"""Spelling variants against a comparison of all pairs, on made-up words."""

import random

import pytest

from edgemeter.llm import spelling


def near(a, b):
    """Exactly one character inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_match_all_pairs(spark):
    """Words of few letters, so that bigrams repeat and many words are near."""
    pick = random.Random(2)
    counts = {"".join(pick.choices("abñ", k=pick.randint(7, 9))): pick.choice([2, 3, 30, 400]) for _ in range(700)}
    counts |= {"aaaaaaa": 5000, "aaaaaaaa": 400, "aaaaaaaaa": 30, "lonesome": 2}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling.variants(rows).collect()}
    found = {a: [b for b in counts if near(a, b)] for a in counts}
    best = {a: min(others, key=lambda b: (-counts[b], b)) for a, others in found.items() if others}
    form = {a: b for a, b in best.items() if counts[b] >= spelling.LEAD * counts[a]}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        assert got.pop(word) == (form.get(word), root, n, len(found[word]), counts.get(form.get(word)))
    assert not got


def test_words_of_texts(spark):
    texts = [("Straße-HOLIDAYS, holidays' ÉCOLIERS x",), (None,), ("",), ("holidays short",)]
    words = spark.createDataFrame(texts, "text string").selectExpr("text").select(spelling.runs("text").alias("r")).selectExpr("explode(r) as word")
    assert [tuple(r) for r in spelling.word_counts(words).collect()] == [("holidays", 3)]
    assert sorted(r.word for r in words.collect()) == ["holidays"] * 3 + ["École".upper()[0] + "coliers"]
    assert spelling.variants(spelling.word_counts(words.where("false"))).count() == 0
    with pytest.raises(ValueError):
        spelling.word_counts(words, min_length=4)


def test_pivots_are_the_cheapest_disjoint_pair():
    assert spelling.pivots([0, 1, 2], [5, 1, 9]) == (0, 2)
    assert spelling.pivots([1, 2, 5, 8], [4, 1, 3, 2]) == (2, 8)
