"""From reply rows to typed observations: classify, decode, flatten, name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import reply
from meteoflow.functions.timefmt import date_of_text, lenient_local_date, parse_local_minute
from meteoflow.schemas import REPLY_LEAVES


def with_parsed_body(replies: DataFrame) -> DataFrame:
    """Add `_v`, the body parsed once to VARIANT, for the expressions that follow."""
    return replies.withColumn("_v", reply.parse_body(F.col("body")))


def classify_replies(replies: DataFrame) -> DataFrame:
    """Add `_v` and `reason` (null when the reply is accepted) to reply rows.

    Replies that were classified before and kept their `reason` are only parsed, which is the smaller part of the work.
    """
    if "reason" in replies.columns:
        return with_parsed_body(replies)
    parsed = reply.with_reply_schemas(with_parsed_body(replies))
    reason = reply.rejection_reason(F.col("status"), F.col("body"), F.col("_v"))
    # `reason` comes out of a one-row generator: Catalyst keeps filters on generated
    # columns above the generator, so a later `where(reason ...)` is not rewritten into
    # the parse and type checks once per reference.
    keep = [c for c in parsed.columns if c not in reply.SCHEMA_COLUMNS]
    return parsed.select(*keep, F.inline(F.array(F.struct(reason.alias("reason")))))


def split_bad_responses(replies: DataFrame) -> DataFrame:
    """seq, accepted, reason: one row per reply, with exactly one reason when rejected."""
    return classify_replies(replies).select(
        "seq", F.col("reason").isNull().alias("accepted"), F.col("reason")
    )


def reply_outcomes(replies: DataFrame) -> DataFrame:
    """Reply rows with `outcome`: 'accepted' or the rejection reason."""
    return classify_replies(replies).withColumn("outcome", F.coalesce("reason", F.lit("accepted"))).drop("_v")


def decoded_leaves(classified: DataFrame) -> DataFrame:
    """Accepted rows of `classify_replies` output as seq and the 39 typed leaves under dotted names."""
    return classified.where(F.col("reason").isNull()).select(
        "seq", *[reply.typed_leaf(F.col("_v"), p, t).alias(p) for p, t in REPLY_LEAVES]
    )


def normalize_json(replies: DataFrame) -> DataFrame:
    """Accepted replies decoded with the fixed schema: seq and the 39 leaves under dotted names.

    A leaf that is absent or JSON null is null; an integer in a double leaf becomes a double;
    strings are kept exactly; unknown fields are ignored.
    """
    return decoded_leaves(classify_replies(replies))


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Turn every '.' in a column name into '_', keeping order and values.

    Raises ValueError naming both columns when two names would collide.
    """
    seen: dict[str, str] = {}
    for name in df.columns:
        new = name.replace(".", "_")
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {name!r} both become {new!r}")
        seen[new] = name
    return df.toDF(*[n.replace(".", "_") for n in df.columns])


def landed_rows(classified: DataFrame) -> DataFrame:
    """Accepted rows of `classify_replies` output as raw-zone rows: seq, 39 flat leaves, local `date`."""
    flat = sanitize_columns(decoded_leaves(classified))
    return flat.withColumn("date", date_of_text(F.col("location_localtime")))


def target_readings(replies: DataFrame) -> DataFrame:
    """One reading per polling target and local minute, from its first accepted reply: target_id, localtime, temperature_c."""
    rows = classify_replies(replies).where(F.col("reason").isNull()).select(
        "target_id", "seq",
        parse_local_minute(F.try_variant_get("_v", "$.location.localtime", "string")).alias("localtime"),
        reply.typed_leaf(F.col("_v"), "current.temp_c", "double").alias("temperature_c"),
    )
    # Replies without a valid minute are left out by what their group lacks: a filter on the time itself would move
    # below the parse and parse every body again.
    first = F.min(F.when(F.col("localtime").isNotNull(), F.struct("seq", "temperature_c"))).alias("first")
    readings = rows.groupBy("target_id", "localtime").agg(first).where(F.col("first").isNotNull())
    return readings.select("target_id", "localtime", "first.temperature_c")


def quarantined_replies(classified: DataFrame) -> DataFrame:
    """Rejected rows of `classify_replies` output with their reason, for the quarantine table."""
    return classified.where(F.col("reason").isNotNull()).select(
        "seq", "target_id", "q", "requested_at", "status", "body", "error", "reason"
    )


def derive_date(replies: DataFrame) -> DataFrame:
    """seq, localtime_text, date for replies that are one JSON object with a string local time."""
    parsed = with_parsed_body(replies)
    lt = reply.value_at(F.col("_v"), "location.localtime")
    return (
        parsed.where(reply.is_object(F.col("_v")) & (reply.json_kind(lt) == "string"))
        .select("seq", F.try_variant_get("_v", "$.location.localtime", "string").alias("localtime_text"))
        .withColumn("date", lenient_local_date(F.col("localtime_text")))
    )


def error_replies(replies: DataFrame) -> DataFrame:
    """Replies that are one JSON object without a location object but with a string message."""
    parsed = with_parsed_body(replies)
    v = F.col("_v")
    return parsed.where(
        reply.is_object(v)
        & ~reply.is_object(v, "location")
        & (reply.json_kind(reply.value_at(v, "message")) == "string")
    ).withColumn("message", F.try_variant_get(v, "$.message", "string"))
