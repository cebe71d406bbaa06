"""Group spelling variants: words that differ by one character, led by the one that is far more frequent.

Pairs are found through pivotal grams. Of all bigrams of a word the rarest three, with every repeat of them, are its
prefix; two of these that don't overlap, chosen by dynamic programming for the fewest expected partners, are its
pivots. One edit spoils at most one of the pivots. So of two words that are one edit apart, the one whose prefix
ends with the rarer bigram has a pivot that the prefix of the other holds too. This bigram stands equally far from
the start of both words if the edit comes after it, and from their ends if before. The side with the edit is cut in
half, and one half is the same in both words too. Words are looked up by their length, the place of the bigram and all
that must be the same, so hardly any others are found. All pairs are verified.

Defined results: null words are left out; a word without a near word has neither form nor near words; words that
occur equally often don't lead one another. No words give no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.llm.common import written
from edgemeter.sources.tables import spread

MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times more frequent a near word must be to lead.
LEAD = 10
#: Bigrams are counted in this many buckets, which bounds what every task is sent.
BUCKETS = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def runs(text: Column | str, min_length: int = MIN_LENGTH) -> Column:
    """All runs of at least ``min_length`` letters of the Latin-1 range, A to Z in lower case."""
    found = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return F.transform(found, lambda run: F.translate(run, _UPPER, _LOWER))


def word_counts(words: DataFrame, word: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct words of at least ``min_length`` characters that occur ``min_count`` times or more, as (word, n)."""
    if min_length < 5:
        raise ValueError("words of fewer than 5 characters may have near words without three bigrams")
    long_enough = words.select(F.col(word).alias("word")).where(F.char_length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """The two places, at least two apart, whose costs have the smallest sum; places rise."""
    one: list[tuple[int, int]] = []  # cheapest of the first places, for each number of them
    best = None
    for i, (place, cost) in enumerate(zip(places, costs, strict=True)):
        free = i - 1 if i and places[i - 1] == place - 1 else i
        if free:
            total = one[free - 1][0] + cost
            if best is None or total < best[0]:
                best = total, one[free - 1][1], place
        one.append(min(one[-1], (cost, place)) if one else (cost, place))
    return best[1], best[2]


class Pivots:
    """Rare bigrams of words, given how often the bigrams of each bucket occur."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.ranks: dict[str, tuple[int, str]] = {}

    def rank(self, gram: str) -> tuple[int, str]:
        if gram not in self.ranks:
            self.ranks[gram] = int(self.counts[zlib.crc32(gram.encode()) % BUCKETS]), gram
        return self.ranks[gram]

    def places(self, word: str) -> dict[str, list[int]]:
        """Where the bigrams of the prefix start (``held``), and the pivots among them (``asked``)."""
        ranks = [self.rank(word[i : i + 2]) for i in range(len(word) - 1)]
        last = sorted(ranks)[2]
        prefix = [i for i, rank in enumerate(ranks) if rank <= last]
        return {"held": prefix, "asked": list(pivots(prefix, [ranks[i][0] for i in prefix]))}


def _places(counts: np.ndarray):
    kind = pa.struct([("held", pa.list_(pa.int32())), ("asked", pa.list_(pa.int32()))])

    @F.arrow_udf("struct<held:array<int>,asked:array<int>>")
    def places(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chosen = Pivots(counts)
        for words in batches:
            yield pa.array([chosen.places(word) for word in words.to_pylist()], kind)

    return places


def keys(word: Column, at: Column, length: Column) -> Column:
    """Hashes of what a near word of ``length`` characters has in common with ``word`` if the bigram at ``at`` is in both.

    One for each half, of the part after or before the bigram, that the edit may lie in.
    """
    own = F.char_length(word)
    head = lambda size: F.substring(word, F.lit(1), size)
    tail = lambda size: F.substring(word, own - size + 1, size)
    after = length - at - 2
    start = length - own + at
    return F.array(
        F.xxhash64(F.lit(1), length, at, head(at + 2 + F.floor(after / 2).cast("int"))),
        F.xxhash64(F.lit(2), length, at, head(at + 2), tail(F.ceil(after / 2).cast("int"))),
        F.xxhash64(F.lit(3), length, start, head(F.floor(start / 2).cast("int")), tail(own - at)),
        F.xxhash64(F.lit(4), length, start, tail(length - F.floor(start / 2).cast("int"))),
    )


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n, other, other_n): every word of ``counts`` with each word that is exactly one edit away."""
    grams = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2)))
    buckets = counts.select(F.explode(grams).alias("gram")).groupBy((F.crc32("gram") % BUCKETS).alias("bucket")).count()
    held = np.zeros(BUCKETS, np.int64)
    for row in buckets.collect():
        held[row.bucket] = row["count"]
    placed = spread(written(spread(counts).select("word", "n", _places(held)("word").alias("places")), "spelling-places"))

    size = F.char_length("word")
    index = placed.select("word", "n", F.explode("places.held").alias("at"))
    index = index.select("word", "n", F.explode(keys(F.col("word"), F.col("at"), size)).alias("key"))
    asked = placed.select("word", "n", F.explode("places.asked").alias("at")).select("*", F.explode(F.array(size - 1, size, size + 1)).alias("length"))
    asked = asked.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(keys(F.col("word"), F.col("at"), F.col("length"))).alias("key"))
    # Without the hint, Spark would take the size of the words for that of their keys and broadcast these.
    pairs = index.join(asked.hint("merge"), "key").where(F.levenshtein("word", "other", 1) == 1)
    both = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of each word lead, by doubling the distance per step."""
    at = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        up = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = at.join(up, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step = written(step, "spelling-roots")
        at = step.drop("moved")
        if step.where("moved").isEmpty():
            return at


def variants(counts: DataFrame, lead: int = LEAD) -> DataFrame:
    """Every word with its ``form``, the most frequent near word if it is ``lead`` times as frequent, and its ``root``.

    ``root`` is where the forms lead in the end, or the word itself. ``n_near`` counts near words, ``n`` and ``form_n``
    occurrences. Of equally frequent near words, the first in code-point order is taken.
    """
    counts = written(counts, "spelling-counts")
    best = near_words(counts).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    leads = -F.col("best.n") >= lead * F.col("n")
    found = best.select("word", "n_near", F.when(leads, F.col("best.other")).alias("form"), F.when(leads, -F.col("best.n")).alias("form_n"))
    found = written(found, "spelling-forms")
    out = counts.join(found, "word", "left").join(roots(found.where("form is not null")), "word", "left")
    near = F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", near, "form_n")
