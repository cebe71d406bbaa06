"""Helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgemeter.session import run_folder

SLICE_BYTES = 4 << 20
#: Numbers that keys are hashed to, to tell which rows of a table may have a partner; so many can be broadcast.
MARKS = 1 << 20
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_BLANK = re.compile(rb"[\x09-\x0d ]")
_IS_BLANK = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back.

    Later steps then restart from the files when an executor is lost, and steps that use the
    table twice compute it once.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _marked(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """Rows whose key shares its mark with one of ``keys`` (``left_semi``), or with none (``left_anti``)."""
    mark = F.pmod(F.xxhash64(key), F.lit(MARKS))
    marks = keys.select(mark.alias("mark")).distinct()
    return rows.join(F.broadcast(marks), mark == marks["mark"], how)


def among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``. Only rows that may be are shuffled, which spares the texts of the others."""
    return _marked(rows, keys, key, "left_semi").join(keys, key, "left_semi")


def without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``keys``. Only rows that may be in it are shuffled; ``rows`` is read twice."""
    unsure = _marked(rows, keys, key, "left_semi").join(keys, key, "left_anti")
    return _marked(rows, keys, key, "left_anti").unionByName(unsure.select(*rows.columns))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an Arrow array of texts into runs of about ``limit`` bytes and 10,000 rows, one row at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit or i - start >= 10_000:
            yield texts.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(texts):
        yield texts.slice(start)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    return x ^ (x >> np.uint64(32))


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    up = np.full(size, np.uint64(_BASE))
    down = np.full(size, np.uint64(pow(_BASE, -1, 1 << 64)))
    return np.cumprod(up), np.cumprod(down)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text; words are parted by ASCII white space."""
    out, start = [np.zeros(0, np.uint64)], 0
    while start < len(text):
        gap = _BLANK.search(text, min(start + _PIECE, len(text)))
        end = gap.start() if gap else len(text)
        data = np.frombuffer(text, np.uint8, end - start, start)
        up, down = _powers(max(2 * _PIECE, 1 << len(data).bit_length()))
        edges = np.flatnonzero(np.diff(_IS_BLANK[data], prepend=True, append=True))
        first, past = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
        out.append(mixed((sums[past] - sums[first]) * down[first]))
        start = end
    return np.concatenate(out)
