"""Bandwidth-sample operators: JSON parsing, sums and JSON rendering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgemeter.functions.fields import FINITE_DOUBLE_PATTERN
from edgemeter.operators.logs import fail_on_rejects
from edgemeter.schemas import ENVELOPE

BAD_JSON = "bad_json"
BAD_NUMBER = "bad_number"

# Every key is read as text: a number keeps its digits, an array or object its
# compact JSON text ("[3, 17]" becomes "[3,17]").
SAMPLE_JSON_SCHEMA = "v struct<uuid string, sp string, bandwidth string, location string>, end int"


def typed_samples(messages: DataFrame) -> DataFrame:
    """Envelope, value, the four sample columns and ``reason`` (null when valid).

    Spark's parser stops at the end of the first JSON value. The text is therefore parsed inside
    another object, whose last key is only reached when nothing follows the sample.
    """
    whole = F.concat(F.lit('{"v":'), F.col("value"), F.lit(',"end":1}'))
    keep = [c for c in (*ENVELOPE, "value") if c in messages.columns]
    parsed = messages.select(
        *keep,
        F.explode(
            F.array(
                F.struct(
                    F.json_object_keys("value").isNotNull().alias("is_object"),
                    F.from_json(whole, SAMPLE_JSON_SCHEMA, {"allowSingleQuotes": "false"}).alias("j"),
                )
            )
        ).alias("p"),
    )
    bandwidth_text = F.col("p.j.v.bandwidth")
    bandwidth = F.when(bandwidth_text.rlike(FINITE_DOUBLE_PATTERN), bandwidth_text.try_cast("double"))
    valid = F.col("p.is_object") & F.col("p.j.v").isNotNull() & (F.col("p.j.end") == 1)
    reason = (
        F.when(~F.coalesce(valid, F.lit(False)), F.lit(BAD_JSON))
        .when(bandwidth.isNull() | (F.abs(bandwidth) == F.lit(float("inf"))), F.lit(BAD_NUMBER))
    )
    return parsed.select(
        *keep,
        F.col("p.j.v.uuid").alias("uuid"),
        F.col("p.j.v.sp").alias("sp"),
        bandwidth.alias("bandwidth"),
        F.col("p.j.v.location").alias("location"),
        reason.alias("reason"),
    )


def parse_samples(messages: DataFrame, on_error: str = "reject") -> DataFrame:
    """Valid samples: envelope plus uuid, sp, bandwidth (double) and location (compact JSON text).

    ``on_error="fail"`` raises on the first unparseable sample instead of leaving it out.
    """
    if on_error == "fail":
        fail_on_rejects(rejected_samples(messages))
    elif on_error != "reject":
        raise ValueError(f"on_error must be 'reject' or 'fail', not {on_error!r}")
    envelope = [c for c in ENVELOPE if c in messages.columns]
    s = typed_samples(messages)
    return s.where(F.col("reason").isNull()).select(*envelope, "uuid", "sp", "bandwidth", "location")


def rejected_samples(messages: DataFrame) -> DataFrame:
    """Dead-letter rows for samples: envelope, value unchanged and ``reason``."""
    envelope = [c for c in ENVELOPE if c in messages.columns]
    s = typed_samples(messages)
    return s.where(F.col("reason").isNotNull()).select(*envelope, "value", "reason")


def bandwidth_totals(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of bandwidth per (uuid, sp, location); nulls form their own groups."""
    return samples.groupBy(*by, "uuid", "sp", "location").agg(
        F.sum("bandwidth").alias("bandwidth"), F.count(F.lit(1)).alias("n_samples")
    )


def sample_json(uuid: Column, sp: Column, bandwidth: Column, location: Column) -> Column:
    """JSON object with keys uuid, sp, bandwidth, location in order; null keys omitted.

    ``location`` is written as a JSON string holding its text.
    """
    return F.to_json(F.struct(uuid.alias("uuid"), sp.alias("sp"), bandwidth.alias("bandwidth"), location.alias("location")))


def to_json_lines(totals: DataFrame) -> DataFrame:
    """Render each bandwidth sum as one JSON text line in ``value``."""
    return totals.withColumn(
        "value", sample_json(F.col("uuid"), F.col("sp"), F.col("bandwidth"), F.col("location"))
    )


def sample_message_value(uuid: Column, sp: Column, bandwidth: Column, location: Column) -> Column:
    """A sample as sent on the topic: like :func:`sample_json`, but location as a JSON array.

    The location text is already compact JSON, so an array is written as is;
    anything else is written as a JSON string.
    """
    head = F.to_json(F.struct(uuid.alias("uuid"), sp.alias("sp"), bandwidth.alias("bandwidth")))
    body = F.substring(head, 1, F.length(head) - 1)
    is_array = location.startswith("[") & F.from_json(location, "array<string>").isNotNull()
    quoted = F.to_json(F.array(location))
    loc_json = F.when(is_array, location).otherwise(F.substring(quoted, 2, F.length(quoted) - 2))
    sep = F.when(body == "{", F.lit("")).otherwise(F.lit(","))
    return F.when(location.isNull(), head).otherwise(F.concat(body, sep, F.lit('"location":'), loc_json, F.lit("}")))


def republish_samples(samples: DataFrame) -> DataFrame:
    """Keyless messages re-encoding each valid sample for a downstream topic."""
    return samples.select(
        "topic",
        "partition_num",
        "msg_offset",
        sample_message_value(F.col("uuid"), F.col("sp"), F.col("bandwidth"), F.col("location")).alias("value"),
    )


def bandwidth_by_location(samples: DataFrame) -> DataFrame:
    """Total bandwidth, distinct non-null devices and sample count per location text."""
    per_uuid = samples.groupBy("location", "uuid").agg(
        F.sum("bandwidth").alias("_bw"), F.count(F.lit(1)).alias("_n")
    )
    return per_uuid.groupBy("location").agg(
        F.sum("_bw").alias("bandwidth"),
        F.count("uuid").alias("n_uuids"),
        F.sum("_n").alias("n_samples"),
    )


def provider_bandwidth_per_batch(samples: DataFrame) -> DataFrame:
    """Bandwidth per provider within each sample batch, with distinct non-null devices."""
    per_uuid = samples.groupBy("batch_ms", "sp", "uuid").agg(F.sum("bandwidth").alias("_bw"))
    return per_uuid.groupBy("batch_ms", "sp").agg(
        F.sum("_bw").alias("bandwidth"), F.count("uuid").alias("n_uuids")
    )


def provider_name_variants(samples: DataFrame) -> DataFrame:
    """Provider codes that differ only in case or white space."""
    norm = F.lower(F.regexp_replace(F.col("sp"), r"(?U)\s+", ""))
    per_sp = samples.where(F.col("sp").isNotNull()).groupBy(norm.alias("norm"), "sp").agg(
        F.count(F.lit(1)).alias("n_samples"), F.sum("bandwidth").alias("bandwidth")
    )
    w = Window.partitionBy("norm")
    return per_sp.withColumn("_variants", F.count(F.lit(1)).over(w)).where(F.col("_variants") > 1).drop("_variants")
