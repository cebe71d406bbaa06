"""Find credentials in text, by their form and by how hard they are to guess.

Fixed forms come first: values assigned to a credential name, cloud access keys, and long hexadecimal
runs. Then every value that stands in a credential context is priced: the cheapest way to split it into
common words, dates, repeats, keyboard walks and brute-force characters gives the guesses an attacker
needs. Values that need ``MIN_COST`` orders of magnitude or more are reported as ``guess`` spans, so that
passwords with unusual characters are found and placeholders such as ``changeme`` are not. ``common_words`` learns
which words the documents themselves use, so that "the password is incorrect" is none either. References to a
value kept elsewhere, such as ``${NAME}``, are no guess spans.

Defined results: a null text counts as empty; an empty text has no spans; offsets count code points and
ends are exclusive; a guess span inside a span of a fixed form is left out, as that one reports it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from edgemeter.llm.common import slices

KINDS = ("assign", "access", "hex", "guess")
MIN_COST = 8.0

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: The name may end a longer one, as in DB_PASSWORD or clientSecret; words such as "compass" are no names.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|(?<!com)(?<!by)(?<!sur)(?<!tres)(?<!over)(?<!under)pass|pwd|credentials?|secret|token"""
    r"""|(?:api|private|access|secret)[ _-]?key)[0-9]*\b["']?"""
    r"""\x20*(?:[:=]>?|\x20is\x20)\x20*["']?([^\s"'<>,;]{6,})""",
    re.IGNORECASE | re.ASCII,
)

#: Common parts of chosen passwords, most common first; the position is the number of guesses.
WORDS = """
password pass admin welcome login letmein monkey dragon master qwerty love hello princess sunshine
shadow football baseball superman michael jordan summer winter spring autumn secret user root test
guest default change changeme me my the your example sample dummy placeholder none null string value
token key api here insert enter todo redacted hidden required optional new old super iloveyou trust
no one access service server database data mysql postgres oracle public private local host dev prod
staging temp demo company office computer internet google apple green blue red black white orange
purple money happy lucky family friend angel flower cookie coffee tiger eagle
""".split()
_RANK = {word: i + 1 for i, word in enumerate(WORDS)}
#: Words that are learned from documents, and how many of these must have them.
MAX_WORDS = 20_000
MIN_DOCUMENTS = 3
_LONGEST = 20
_REFERENCE = re.compile(r"\$[{(]|\$[A-Z_0-9]+$|%[A-Z_0-9]+%$|\{\{|os\.environ|os\.getenv|process\.env|ENV\[")
_LEET = str.maketrans("013457@$!", "oieastasi")
#: Rows of keys, and the alphabet, whose neighbours are typed without thought.
_WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz", "qazwsxedcrfvtgbyhnujmikolp")
_STEPS = {pair for row in _WALKS for way in (row, row[::-1]) for pair in zip(way, way[1:], strict=False)}
_DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0\d|1[0-2])\1[0-3]\d)?|[0-3]\d([-/.]?)(?:0\d|1[0-2])\2(?:19|20)\d\d")
_SPLIT = math.log10(2)


def _brute(char: str) -> float:
    return math.log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


def common_words(documents: DataFrame, text: str = "text", limit: int = MAX_WORDS) -> dict[str, int]:
    """Ranks of the words above and of the ``limit`` words of 4 to 20 plain letters that most documents have."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(rf"\b[a-z]{{4,{_LONGEST}}}\b"), F.lit(0)))
    counts = documents.select(F.explode(words).alias("word")).groupBy("word").count().where(F.col("count") >= MIN_DOCUMENTS)
    learned = [r.word for r in counts.orderBy(F.desc("count"), "word").limit(limit).collect()]
    return {word: i + 1 for i, word in enumerate(dict.fromkeys([*WORDS, *learned]))}


def guess_cost(value: str, ranks: dict[str, int] = _RANK) -> float:
    """Powers of ten of guesses for the cheapest split of ``value`` into guessable parts."""
    lower = value.lower()
    plain = lower.translate(_LEET)
    n = len(value)
    best = [0.0] + [math.inf] * n
    run = step = 0  # how long the repeat and the keyboard walk that end here are
    for end in range(1, n + 1):
        last = lower[end - 1]
        run = run + 1 if end > 1 and last == lower[end - 2] else 1
        step = step + 1 if end > 1 and (lower[end - 2], last) in _STEPS else 1
        cost = best[end - 1] + _brute(value[end - 1])
        if run >= 3:
            cost = min(cost, best[end - run] + _brute(last) + math.log10(run) + _SPLIT)
        if step >= 3:
            cost = min(cost, best[end - step] + math.log10(50 * step) + _SPLIT)
        for start in range(max(0, end - _LONGEST), end - 1):
            word = lower[start:end]
            rank = ranks.get(word) or (ranks.get(plain[start:end], 0) * 4)
            if rank:
                shape = 0 if value[start:end] == word else 1 if value[start:end].istitle() else 2
                cost = min(cost, best[start] + math.log10(rank + 1) + shape * _SPLIT + _SPLIT)
        for size in (4, 8, 10):
            if size <= end and last.isdigit() and _DATE.fullmatch(lower, end - size, end):
                cost = min(cost, best[end - size] + math.log10(100 if size == 4 else 36_500) + _SPLIT)
        best[end] = cost
    return best[n]


def find_spans(text: str, min_cost: float = MIN_COST, ranks: dict[str, int] = _RANK) -> list[tuple[str, int, int, float | None]]:
    """(kind, start, end, cost) of every credential, by start and then kind."""
    found = [("assign", *m.span(), None) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), None) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in _HEX.finditer(text)]
    fixed = list(found)
    for m in _CONTEXT.finditer(text):
        start, end = m.span(1)
        value = m[1].rstrip(".)")
        end = start + len(value)
        if _REFERENCE.match(value) or any(s <= start and end <= e for _, s, e, _ in fixed):
            continue
        if (cost := guess_cost(value, ranks)) >= min_cost:
            found.append(("guess", start, end, cost))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", LongType()),
    StructField("end", LongType()), StructField("cost", DoubleType()),
]))


def secret_spans(text: Column | str, ranks: dict[str, int] = _RANK) -> Column:
    """Array of the spans of each text; ``cost`` is set for guess spans. ``ranks`` may come from :func:`common_words`."""
    names = ("kind", "start", "end", "cost")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cost", pa.float64())]))

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [find_spans(t or "", ranks=ranks) for part in slices(batch) for t in part.to_pylist()]
            yield pa.array([[dict(zip(names, s, strict=True)) for s in row] for row in rows], kind)

    return spans(text)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column | str, spans: Column | str, mark: str = "[secret]") -> Column:
    """The text with every span, overlapping ones as one, replaced by ``mark``."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))

    def cut(done: Column, s: Column) -> Column:
        before = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        out = F.when(s["start"] >= done["at"], F.concat(done["out"], before, F.lit(mark))).otherwise(done["out"])
        return F.struct(out.alias("out"), F.greatest(done["at"], s["end"]).alias("at"))

    whole = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.aggregate(spans, start, cut, whole)
