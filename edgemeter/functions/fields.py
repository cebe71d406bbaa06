"""Column expressions for splitting and typing access-log lines.

All of these are native Spark expressions, so they run inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Integer text: optional sign and digits only, no spaces.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
# Floating-point text: a decimal or exponent literal, or a signed NaN/Infinity,
# with optional surrounding blanks (characters up to U+0020).
DOUBLE_PATTERN = (
    r"\A[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*\z"
)
# Same as DOUBLE_PATTERN without the non-finite spellings.
FINITE_DOUBLE_PATTERN = (
    r"\A[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*\z"
)
MISSING = "-"


def split_fields(value: Column) -> Column:
    """Split a line at every ``|`` and drop the trailing empty fields.

    No quoting, escaping or trimming applies. ``''`` gives ``['']``, a value
    made only of pipes gives ``[]`` and a null value gives null.
    """
    trimmed = F.rtrim(value, F.lit("|"))
    return (
        F.when(value.isNull(), F.lit(None).cast("array<string>"))
        .when((trimmed == "") & (value != ""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, r"\|", -1))
    )


def typed_field(text: Column, type_name: str, finite: bool = False) -> Column:
    """Type one numeric field; ``-`` is 0 and text breaking the rule is null."""
    if type_name in ("int", "bigint"):
        pattern = INT_PATTERN
    else:
        pattern = FINITE_DOUBLE_PATTERN if finite else DOUBLE_PATTERN
    parsed = F.when(text.rlike(pattern), text.try_cast(type_name))
    if finite:
        parsed = F.when(~F.isnan(parsed) & (F.abs(parsed) != float("inf")), parsed)
    return F.when(text == MISSING, F.lit(0).cast(type_name)).otherwise(parsed)


def double_text_ok(text: Column) -> Column:
    """Whether a double field is ``-`` or a valid literal; needs no cast.

    Every text matching the pattern parses (overflow gives an infinity, which
    is allowed outside the event time), so validity alone is a pattern test.
    """
    return (text == MISSING) | text.rlike(DOUBLE_PATTERN)


def double_value(text: Column) -> Column:
    """The value of a double field already known to be valid."""
    return F.when(text == MISSING, F.lit(0.0)).otherwise(text.try_cast("double"))


def field_rule_is_finite(name: str) -> bool:
    """The event time must be a finite number; other doubles may be NaN or infinite."""
    return name == "msec"

