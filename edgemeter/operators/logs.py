"""Access-log operators: split, validate, type, bill and bucket.

Every operator is a plain ``DataFrame -> DataFrame`` function, so batch jobs
and streaming micro-batches share them. Lines are split exactly once and
their numeric fields checked exactly once: each stage sits behind a
one-element ``explode``, which keeps the optimizer from copying the split or
the casts into every filter that reads them. The column expressions are
built once per JVM and reused by every job.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgemeter.functions.buckets import record_date, record_time
from edgemeter.functions.fields import double_text_ok, double_value, field_rule_is_finite, split_fields, typed_field
from edgemeter.schemas import ENVELOPE, LOG_FIELD_NAMES, LOG_FIELDS, N_LOG_FIELDS, NUMERIC_POSITIONS

FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
NON_BILLABLE_METHODS = ("HEAD", "PURGE")


def _once(df: DataFrame, expr: Column, name: str, keep: list[str]) -> DataFrame:
    """Evaluate ``expr`` once per row and expose it as column ``name``."""
    return df.select(*keep, F.explode(F.array(expr)).alias(name))


@functools.lru_cache(maxsize=4)
def _split_expressions(jvm_key: int) -> tuple[Column, Column]:
    """The split of ``value`` and the field count of ``fields``, built once per JVM."""
    n_fields = F.when(F.col("fields").isNotNull(), F.size("fields").try_cast("int")).alias("n_fields")
    return split_fields(F.col("value")), n_fields


def split_log_fields(messages: DataFrame) -> DataFrame:
    """Add ``fields`` (the split line) and ``n_fields`` to every message row."""
    keep = [c for c in messages.columns]
    split_expr, n_fields = _split_expressions(id(messages.sparkSession._jvm))
    split = _once(messages, split_expr, "fields", keep)
    return split.select("*", n_fields)


def well_formed(messages: DataFrame) -> DataFrame:
    """Keep the rows whose line has exactly 39 fields after the split."""
    split = split_log_fields(messages)
    return split.where(F.col("n_fields") == N_LOG_FIELDS).select(*messages.columns)


@dataclass(frozen=True)
class _LineExpressions:
    numbers: Column
    reason: Column
    columns: tuple[Column, ...]


def _cast_inside(name: str, kind: str) -> bool:
    # Integers need their cast to check the range, and the event time to check
    # it is finite; other doubles only need a pattern test before the barrier.
    return kind != "double" or field_rule_is_finite(name)


@functools.lru_cache(maxsize=4)
def _line_expressions(jvm_key: int) -> _LineExpressions:
    """The typing expressions of a line, built once per JVM.

    They are plain unresolved column expressions over ``fields``,
    ``n_fields`` and ``num``; building them takes thousands of calls into
    the JVM, so they are reused by every job instead of rebuilt.
    """
    fields = F.col("fields")
    checks = []
    for pos in NUMERIC_POSITIONS:
        name, kind = LOG_FIELDS[pos]
        text = F.get(fields, pos)
        if _cast_inside(name, kind):
            checks.append(typed_field(text, kind, field_rule_is_finite(name)).alias(name))
        else:
            checks.append(double_text_ok(text).alias(name))
    numeric_ok = F.lit(True)
    for pos in NUMERIC_POSITIONS:
        name, kind = LOG_FIELDS[pos]
        ok = F.col(f"num.{name}").isNotNull() if _cast_inside(name, kind) else F.col(f"num.{name}")
        numeric_ok = numeric_ok & ok
    reason = (
        F.when(F.col("n_fields").isNull() | (F.col("n_fields") != N_LOG_FIELDS), F.lit(FIELD_COUNT))
        .when(~numeric_ok, F.lit(BAD_NUMBER))
        .alias("reason")
    )

    def column(pos: int, name: str, kind: str) -> Column:
        if kind == "string":
            return F.get(fields, pos).alias(name)
        if _cast_inside(name, kind):
            return F.col(f"num.{name}").alias(name)
        # Cast after the barrier: only jobs that read this field pay for it.
        return F.when(F.col(f"num.{name}"), double_value(F.get(fields, pos))).alias(name)

    columns = tuple(column(pos, name, kind) for pos, (name, kind) in enumerate(LOG_FIELDS))
    return _LineExpressions(F.struct(*checks), reason, columns)


def typed_lines(messages: DataFrame) -> DataFrame:
    """Envelope, raw value, field count, the 39 typed fields and ``reason``.

    ``reason`` is null for a valid line, ``field_count`` when the value is null
    or does not hold exactly 39 fields, else ``bad_number`` when a numeric
    field breaks its rule. Typed numeric fields are null where invalid.
    Only the 15 numbers are checked behind the evaluate-once barrier (a small
    fixed-width struct); text fields are read straight from the split array.
    """
    keep = [c for c in (*ENVELOPE, "value") if c in messages.columns]
    split = split_log_fields(messages.select(*keep))
    exprs = _line_expressions(id(messages.sparkSession._jvm))
    with_numbers = _once(split, exprs.numbers, "num", [*keep, "fields", "n_fields"])
    return with_numbers.select(*keep, "fields", "n_fields", *exprs.columns, exprs.reason)


def parse_logs(messages: DataFrame, on_error: str = "reject") -> DataFrame:
    """Valid lines as the envelope plus 39 named, typed columns.

    ``-`` is 0 in numeric fields and stays ``-`` in text fields, so no parsed
    column is null. With ``on_error="reject"`` invalid lines are left out (see
    :func:`rejected_lines`); with ``"fail"`` any invalid line raises
    :class:`RejectedRecord`, checked eagerly by one bounded job.
    """
    if on_error == "fail":
        fail_on_rejects(rejected_lines(messages))
    elif on_error != "reject":
        raise ValueError(f"on_error must be 'reject' or 'fail', not {on_error!r}")
    lines = typed_lines(messages)
    envelope = [c for c in ENVELOPE if c in messages.columns]
    return lines.where(F.col("reason").isNull()).select(*envelope, *LOG_FIELD_NAMES)


def rejected_lines(messages: DataFrame) -> DataFrame:
    """Dead-letter rows: envelope, value unchanged, ``reason`` and ``n_fields``."""
    lines = typed_lines(messages)
    envelope = [c for c in ENVELOPE if c in messages.columns]
    return lines.where(F.col("reason").isNotNull()).select(*envelope, "value", "reason", "n_fields")


class RejectedRecord(ValueError):
    """A message failed validation while ``on_error="fail"`` was asked for."""


def fail_on_rejects(rejects: DataFrame) -> None:
    """Raise :class:`RejectedRecord` naming one reject when any exists (one bounded job)."""
    first = rejects.limit(1).collect()
    if first:
        raise RejectedRecord(f"unparseable message: {first[0].asDict()}")


def is_billable(method: Column, segment_type: Column) -> Column:
    """Billing keeps every method except exactly HEAD and PURGE, and segment types other than 0."""
    return ~method.isin(*NON_BILLABLE_METHODS) & (segment_type != 0)


def billable(logs: DataFrame) -> DataFrame:
    """Parsed records that count towards billed traffic (case-sensitive method test)."""
    return logs.where(is_billable(F.col("request_method"), F.col("segment_type")))


def billable_bytes_expr() -> Column:
    """Segment bytes, plus the request length when the segment type is exactly 2; exact decimal."""
    return F.col("segment_bytes_sent").cast("decimal(38,0)") + F.when(
        F.col("segment_type") == 2, F.col("request_length")
    ).otherwise(0).cast("decimal(38,0)")


def with_billable_bytes(logs: DataFrame, name: str = "bytes") -> DataFrame:
    return logs.withColumn(name, billable_bytes_expr())


def with_record_time(logs: DataFrame, seconds: int = 300) -> DataFrame:
    """Add the bucket of ``msec`` as UTC text ``yyyy-MM-dd HH:mm:ss``."""
    return logs.withColumn("record_time", record_time(F.col("msec"), seconds))


def with_record_date(logs: DataFrame) -> DataFrame:
    """Add the calendar date of the bucket as ``yyyy-MM-dd``."""
    if "record_time" not in logs.columns:
        logs = with_record_time(logs)
    return logs.withColumn("record_date", record_date(F.col("record_time")))
