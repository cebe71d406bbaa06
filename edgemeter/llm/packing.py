"""Pack tokenised documents into training sequences of a fixed length with next to no padding.

Every partition is packed on its own, in blocks of bounded size, so no document moves between tasks.
Full windows of a long document become sequences of their own. The rest lengths of a block form a
histogram; all ways to fill a window with up to three lengths are enumerated, and non-negative least
squares finds how often to use each so that the histogram is used up. Rounded down, these counts say
which documents share a sequence. What is left over is cut to fill the remaining gaps and packed one
after another. The last tokens of a partition become sequences whose lengths are powers of two, which
need no padding.

Defined results: a null text counts as empty, and an empty document is its end token alone; repeated rows
are packed each for itself; an empty table gives no pieces.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 4096
END_TOKEN = 2
BIN = 128
BLOCK_TOKENS = 4 << 20
MAX_WORDS = 200_000
_TEXTS = 256
_TOGETHER = 64
_PIECE_BYTES = 1 << 20
_MARK = "\x01"
_STOP = re.compile(rb"([a-z0-9])([.,])(?=[ \n\t\r]|\Z)")
_BLANKS = bytes.maketrans(b"\n\t\r", b"   ")


@dataclass
class Piece:
    """A run of tokens of one document: ``ids`` from position ``start``."""

    key: object
    start: int
    total: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.key, self.start, self.total, self.ids[:size]),
            Piece(self.key, self.start + size, self.total, self.ids[size:]),
        )


def fillings(units: int) -> list[tuple[int, ...]]:
    """All ways to write ``units`` as a sum of one to three positive numbers in falling order."""
    out = [(units,)]
    for a in range(1, units):
        for b in range(1, min(a, units - a) + 1):
            rest = units - a - b
            if rest <= b:
                out.append((a, b, rest) if rest else (a, b))
    return out


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        slope = a.T @ (b - a @ x)
        slope[free] = -np.inf
        new = int(slope.argmax())
        if slope[new] <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        free[new] = True
        while True:
            goal = np.zeros_like(x)
            goal[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (goal <= 0)
            if not low.any():
                break
            share = (x[low] / np.maximum(x[low] - goal[low], 1e-12)).min()
            x += share * (goal - x)
            free &= x > 1e-9
            x[~free] = 0
        x = goal
    return x


class Packer:
    """Packs the pieces of one partition; holds the leftovers of a block until the next one."""

    def __init__(self, window: int = WINDOW, width: int = BIN):
        self.window, self.width = window, width
        self.ways = fillings(window // width)
        self.uses = np.zeros((window // width, len(self.ways)))
        for j, way in enumerate(self.ways):
            for size in way:
                self.uses[size - 1, j] += 1
        self.left: deque[Piece] = deque()

    def block(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        """Full sequences from a block of pieces shorter than a window."""
        bins: list[list[Piece]] = [[] for _ in range(self.window // self.width)]
        for piece in pieces:
            bins[-(-len(piece.ids) // self.width) - 1].append(piece)
        counts = np.array([len(b) for b in bins], float)
        planned = []
        for way, times in zip(self.ways, non_negative_least_squares(self.uses, counts), strict=True):
            for _ in range(int(times + 1e-6)):
                if all(len(bins[size - 1]) >= way.count(size) for size in way):
                    planned.append([bins[size - 1].pop() for size in way])
        self.left.extend(piece for b in reversed(bins) for piece in b)
        for sequence in planned:
            gap = self.window - sum(len(p.ids) for p in sequence)
            if gap > sum(len(p.ids) for p in self.left):
                self.left.extendleft(sequence)
            else:
                yield sequence + self.take(gap)
        while (waiting := sum(len(p.ids) for p in self.left)) >= self.window:
            for _ in range(waiting // self.window):
                yield self.take(self.window)

    def take(self, size: int) -> list[Piece]:
        """The next ``size`` waiting tokens, the last piece cut to fit."""
        out = []
        while size:
            piece = self.left.popleft()
            if len(piece.ids) > size:
                piece, rest = piece.cut(size)
                self.left.appendleft(rest)
            out.append(piece)
            size -= len(piece.ids)
        return out

    def finish(self) -> Iterator[list[Piece]]:
        """The last tokens as sequences of falling powers of two."""
        while waiting := sum(len(p.ids) for p in self.left):
            yield self.take(min(self.window, 1 << (waiting.bit_length() - 1)))


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    It suits tokenizers that drop white space, as tokens then never span two words. Words seen before
    are looked up. Once ``MAX_WORDS`` are known, those seen only once are forgotten, and at least half of all.
    Texts that hold a token the tokenizer was given by name, such as ``<|endoftext|>``, are encoded whole, as such
    tokens may lie inside words.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        named = [re.escape(token.content.lower()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.named = re.compile("|".join(named) or r"(?!)")
        self.tokenizer.encode_special_tokens = True
        self.mark = self.ids(_MARK)
        if self.ids(f"Ab. {_MARK}\nb") != self.ids("ab") + self.ids(".") + self.mark + self.ids("b") or len(self.mark) != 1:
            raise ValueError("the tokenizer must drop white space and case")
        self.codes, self.starts = {}, np.zeros(1, np.int64)
        self.flat, self.uses = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.forget()

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def whole(self, text: str) -> np.ndarray:
        """Token ids of a text in which named tokens count as such, and the end token."""
        self.tokenizer.encode_special_tokens = False
        ids = self.ids(text)
        self.tokenizer.encode_special_tokens = True
        return np.array([*ids, END_TOKEN], np.uint32)

    def tokens(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words with these codes, one after another, and where each word ends."""
        first = self.starts[codes]
        sizes = self.starts[codes + 1] - first
        ends = np.cumsum(sizes)
        return self.flat[np.repeat(first - ends + sizes, sizes) + np.arange(sizes.sum())], ends

    def forget(self) -> None:
        """Keep the words seen more than once since the last time, and of these the more frequent ones."""
        often = np.argsort(-self.uses, kind="stable")[: MAX_WORDS // 2]
        often = often[self.uses[often] > 1]
        words = list(self.codes)
        ids, ends = self.tokens(often)
        self.known = len(often)
        self.codes = defaultdict(count(self.known).__next__, {words[i]: code for code, i in enumerate(often)})
        self.starts = np.concatenate([[0], ends, np.zeros(1 << 16, np.int64)])
        self.flat = np.concatenate([ids, np.zeros(1 << 18, np.uint32)])
        self.uses = np.zeros(self.known, np.int64)

    def learn(self) -> None:
        """Encode the words that got a code since the last call, many in one text with marks between."""
        new = list(islice(reversed(self.codes), len(self.codes) - self.known))[::-1]
        groups = [new[i : i + _TOGETHER] for i in range(0, len(new), _TOGETHER)]
        texts = [f" {_MARK} ".join(w.decode() for w in group) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, np.uint32)
            ends = np.append(np.flatnonzero(ids == self.mark[0]), len(ids))
            if len(ends) == len(group):
                sizes = np.diff(ends, prepend=-1) - 1
                ids = ids[ids != self.mark[0]]
            else:  # a word holds the mark itself
                apart = [self.ids(w.decode()) for w in group]
                sizes, ids = np.array([len(x) for x in apart]), np.array(sum(apart, []), np.uint32)
            at = self.starts[self.known]
            while len(self.flat) < at + len(ids):
                self.flat = np.append(self.flat, np.zeros_like(self.flat))
            while len(self.starts) <= self.known + len(group):
                self.starts = np.append(self.starts, np.zeros_like(self.starts))
            self.flat[at : at + len(ids)] = ids
            self.starts[self.known + 1 : self.known + 1 + len(group)] = at + np.cumsum(sizes)
            self.known += len(group)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text and the end token."""
        if self.known > MAX_WORDS:
            self.forget()
        code = self.codes.__getitem__
        whole = {i for i, t in enumerate(texts) if t and self.named.search(t.lower())}
        cached = ["" if i in whole else t or "" for i, t in enumerate(texts)]
        found = [[np.fromiter(map(code, words), np.int64, len(words)) for words in words_in(t)] for t in cached]
        self.learn()
        out = []
        self.uses = np.append(self.uses, np.zeros(self.known - len(self.uses), np.int64))
        for i, parts in enumerate(found):
            if i in whole:
                out.append(self.whole(texts[i]))
                continue
            codes = np.concatenate([*parts, np.zeros(0, np.int64)])
            np.add.at(self.uses, codes, 1)
            ids, _ = self.tokens(codes)
            out.append(np.append(ids, np.uint32(END_TOKEN)))
        return out


def words_in(text: str) -> Iterator[list[bytes]]:
    """Lower-cased words of a text, piece by piece; a comma or full stop after a word stands apart."""
    data = _STOP.sub(rb"\1 \2", text.encode().lower()).translate(_BLANKS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split(b" ")
        start = end + 1


@cache
def encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python worker, which Spark reuses for later tasks."""
    return WordEncoder(tokenizer_file)


def pack(
    documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", with_ids: bool = False,
    window: int = WINDOW, block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """One row per piece: document, place in it, place in its sequence, checksum and, if asked for, ids."""
    documents = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
        + ", ids array<int>" * with_ids
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file)
        packer, number = Packer(window), TaskContext.get().partitionId() << 32
        kind = None

        def table(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            out = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    ids = np.ascontiguousarray(p.ids, "<u4")
                    out.append((p.key, p.start, len(ids), zlib.crc32(ids), p.total, number, offset, ids))
                    offset += len(ids)
                number += 1
            if out:
                columns = [pa.array(v, pa.int64()) for v in list(zip(*out, strict=True))[1:7]]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
                arrays = [pa.array([o[0] for o in out], kind), *columns]
                if with_ids:
                    arrays.append(pa.array([o[7].astype(np.int32) for o in out], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(arrays, names + ["ids"] * with_ids)

        waiting, size = [], 0
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for at in range(0, len(batch), _TEXTS):
                some = batch.slice(at, _TEXTS)
                whole = []
                for name, ids in zip(some["doc_id"].to_pylist(), words.encode(some["text"].to_pylist()), strict=True):
                    piece = Piece(name, 0, len(ids), ids)
                    while len(piece.ids) >= window:
                        full, piece = piece.cut(window)
                        whole.append([full])
                    if len(piece.ids):
                        waiting.append(piece)
                        size += len(piece.ids)
                yield from table(iter(whole))
                if size >= block_tokens:
                    yield from table(packer.block(waiting))
                    waiting, size = [], 0
        yield from table(packer.block(waiting))
        yield from table(packer.finish())

    return documents.mapInArrow(rows, schema)
