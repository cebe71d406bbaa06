"""Fingerprints of whole texts whose differing bits measure how much two texts differ.

Terms are pairs of neighbouring words, in lower case, the edges of the text counting as words. Each term
is hashed to 256 bits and votes on every bit, with a weight that grows with the logarithm of its frequency; the majority gives the
fingerprint. The share of differing bits estimates the angle between the term vectors of two texts.

``near`` finds all fingerprints within a Hamming radius: the bits are cut into one block more than the
radius, so two such fingerprints agree on a whole block, and one table per block joins on it.

Defined results: a null text counts as empty; all empty texts share one fingerprint; equal texts have
equal fingerprints; ties between votes go to the first term of the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from edgemeter.llm.common import mixed, slices, word_hashes

BITS = 256
RADIUS = 7
_DOC_BITS = np.uint64(16)
_TERMS = 1 << 14
_EDGE = np.uint64(0x5851F42D4C957F2D)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)


def _signs(terms: np.ndarray) -> np.ndarray:
    """The bits that each term votes for."""
    return np.unpackbits(mixed(terms[:, None] ^ _SEEDS).view(np.uint8), axis=1)


def fingerprints_of(texts: list[bytes | None]) -> np.ndarray:
    """One row of four 64-bit words per text."""
    words = [word_hashes((t or b"").lower()) for t in texts]
    edge = np.array([_EDGE])
    chain = np.concatenate([edge, *(x for w in words for x in (w, edge))])
    terms = mixed(chain[:-1] * _BASE + chain[1:])
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(w) + 1 for w in words])
    first = _signs(terms[np.cumsum([0] + [len(w) + 1 for w in words[:-1]])] >> _DOC_BITS)
    distinct, times = np.unique(terms >> _DOC_BITS | owner << np.uint64(64 - _DOC_BITS), return_counts=True)
    terms = np.repeat(distinct, 1 + np.log2(times).astype(np.int64))  # frequent terms count more, not in proportion
    starts = np.searchsorted(terms >> np.uint64(64 - _DOC_BITS), np.arange(len(texts) + 1))
    terms &= np.uint64((1 << (64 - int(_DOC_BITS))) - 1)
    votes = np.zeros((len(texts), BITS))
    for at in range(0, len(terms), _TERMS):
        some = terms[at : at + _TERMS]
        bits = _signs(some)
        docs = np.arange(np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, at + len(some), "left"))
        votes[docs] += np.add.reduceat(bits, np.maximum(starts[docs] - at, 0), axis=0, dtype=np.int32)
    won = votes + first / 2 > (np.diff(starts)[:, None] + 0.5) / 2
    return np.packbits(won, axis=1).view(">u8").astype(np.int64)


@F.arrow_udf(ArrayType(LongType()))
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fingerprint of each text as four 64-bit numbers."""
    for batch in batches:
        found = [fingerprints_of(part.cast(pa.binary()).to_pylist()).ravel() for part in slices(batch)]
        values = np.concatenate([np.zeros(0, np.int64), *found])
        yield pa.ListArray.from_arrays(np.arange(0, len(values) + 1, BITS // 64, dtype=np.int32), values)


def as_text(found: Column | str) -> Column:
    """A fingerprint as 64 hexadecimal digits."""
    return F.lower(F.array_join(F.transform(found, lambda w: F.lpad(F.hex(w), 16, "0")), ""))


def distance(a: Column, b: Column) -> Column:
    """How many bits differ."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, BITS // 64)), F.bit_count(a[0].bitwiseXOR(b[0])))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the angle between the terms of two texts, 0 at least."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (math.pi / BITS)))


def near(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs of distinct fingerprints at most ``radius`` bits apart.

    Both tables have a column ``fingerprint``. The result has ``query``, ``fingerprint`` and ``distance``;
    join it with the tables to get the documents, as equal fingerprints are searched once.
    """
    def tables(df: DataFrame, name: str) -> DataFrame:
        width = BITS // (radius + 1)
        digits = F.array_join(F.transform("fingerprint", lambda w: F.lpad(F.conv(F.hex(w), 16, 2), 64, "0")), "")
        blocks = F.array(*[F.substring(digits, 1 + i * width, width) for i in range(radius + 1)])
        return df.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.posexplode(blocks).alias("table", "block"))

    pairs = tables(queries, "query").join(tables(fingerprints, "fingerprint"), ["table", "block"])
    pairs = pairs.select("query", "fingerprint", distance(F.col("query"), F.col("fingerprint")).alias("distance"))
    return pairs.where(F.col("distance") <= radius).distinct()
