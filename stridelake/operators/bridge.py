"""Device bridge: landed broker messages to keyed telemetry records.

The reference topic layout is gait/telemetry/<device token>; the token is resolved to the
patient through an equi join with the patient dimension, and payload bytes pass through
untouched (never decoded), so undecodable payloads are forwarded as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOPIC_PREFIX = ("gait", "telemetry")


def topic_token(messages: DataFrame) -> DataFrame:
    """(offset, token) of each distinct message whose topic is exactly gait/telemetry/<token>."""
    parts = F.split(F.col("topic"), "/", -1)
    m = messages.dropDuplicates(["offset"]).withColumn("_parts", parts)
    ok = (F.size("_parts") == 3) & (F.get("_parts", 0) == TOPIC_PREFIX[0]) & (F.get("_parts", 1) == TOPIC_PREFIX[1])
    return m.filter(ok).select("offset", F.get("_parts", 2).alias("token"), "value", "timestamp")


def resolve_token(tokens: DataFrame, patients: DataFrame) -> DataFrame:
    """Messages whose token is exactly some patient's telemetry token, with the patient id."""
    p = patients.select(F.col("telemetry_token").alias("token"), F.col("id").alias("patient_id"))
    return tokens.join(p, "token")


def bridge_records(messages: DataFrame, patients: DataFrame) -> DataFrame:
    """Keyed records: key = patient id as ASCII digits, value unchanged, source offset kept."""
    r = resolve_token(topic_token(messages), patients)
    return r.select(
        F.col("patient_id").cast("string").cast("binary").alias("key"),
        "value",
        "patient_id",
        F.col("offset").alias("source_offset"),
        "timestamp",
    )


def bridge_drop_counts(messages: DataFrame, patients: DataFrame) -> DataFrame:
    """Counts of distinct messages dropped for a foreign topic layout or an unknown token."""
    parts = F.split(F.col("topic"), "/", -1)
    m = messages.dropDuplicates(["offset"]).withColumn("_parts", parts)
    ok = (F.size("_parts") == 3) & (F.get("_parts", 0) == TOPIC_PREFIX[0]) & (F.get("_parts", 1) == TOPIC_PREFIX[1])
    m = m.withColumn("token", F.when(ok, F.get("_parts", 2)))
    known = patients.select(F.col("telemetry_token").alias("token"), F.lit(True).alias("_known")).dropDuplicates(["token"])
    j = m.join(known, "token", "left")
    return j.agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("token").isNull()).alias("n_bad_topic"),
        F.count_if(F.col("token").isNotNull() & F.col("_known").isNull()).alias("n_unknown_token"),
        F.count_if(F.col("_known").isNotNull()).alias("n_forwarded"),
    )
