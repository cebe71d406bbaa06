"""Time-ordered batch ids ("submit ids") stamped on every traffic row.

Layout of a 64-bit id: the batch time in milliseconds since a fixed epoch,
shifted left by 17 bits, OR-ed with a 17-bit sequence, plus one. The
arithmetic stays in 64-bit integers; ids exceed 2^53 and must never pass
through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Millisecond epoch the id counts from, and the width of the sequence part.
ID_EPOCH_MS = 1288834974657
SEQUENCE_BITS = 17
SEQUENCE_MASK = (1 << SEQUENCE_BITS) - 1


def submit_id(batch_ms: Column, seq: Column | int = 0) -> Column:
    """Id of a batch fetched at ``batch_ms``; ``seq`` tells apart batches of one millisecond."""
    seq_col = seq if isinstance(seq, Column) else F.lit(seq).cast("bigint")
    shifted = F.shiftleft(batch_ms.cast("bigint") - F.lit(ID_EPOCH_MS), SEQUENCE_BITS)
    return shifted.bitwiseOR(seq_col) + F.lit(1).cast("bigint")


def submit_id_value(batch_ms: int, seq: int = 0) -> int:
    """The same id computed on the driver, for one batch time."""
    return (((batch_ms - ID_EPOCH_MS) << SEQUENCE_BITS) | seq) + 1


def batch_ms_of(submit_id_col: Column) -> Column:
    """Batch time in epoch milliseconds recovered from an id."""
    return F.shiftright(submit_id_col - F.lit(1), SEQUENCE_BITS) + F.lit(ID_EPOCH_MS)


def sequence_of(submit_id_col: Column) -> Column:
    """The 17-bit sequence part of an id."""
    return (submit_id_col - F.lit(1)).bitwiseAND(F.lit(SEQUENCE_MASK)).cast("int")
