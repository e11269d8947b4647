"""Telemetry jobs: decoding, device bridging, sessions, windows and live step counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridelake.operators import bridge as B
from stridelake.operators import ingest as I
from stridelake.operators import quality as Q
from stridelake.operators import windows as W
from stridelake.operators.signal import live_peak_count
from stridelake.session import materialize, stage
from stridelake.sources.tables import Tables

# Energy per second of stepping at the live counter's METs (4.0), per kg of body weight.
LIVE_METS = 4.0
DEFAULT_WEIGHT_KG = 70.0


def accepted_messages(records: DataFrame) -> DataFrame:
    """Accepted (not yet de-duplicated) messages; sessionize removes repeats in its own shuffle."""
    p = I.parse_records(records)
    return p.filter(F.col("reject_reason").isNull()).select("partition", "offset", "timestamp", "patient_id", "is_start", "samples")


def stored_sessions(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sessionised messages without their samples, and `samples(message, samples)` beside them.

    The messages are parsed once and stored. Sessions and sample positions are found from rows that
    are small enough to sort; `message` leads back to the samples of each.
    """
    # The number also keeps the filter behind the parse, which would otherwise run again for the filter.
    parsed = I.parse_records(records).withColumn("message", F.monotonically_increasing_id())
    columns = ["partition", "offset", "timestamp", "patient_id", "is_start", "message", "samples"]
    stored = stage(parsed.where("reject_reason IS NULL").select(*columns, F.size("samples").alias("n_samples")))
    bucketed = materialize(W.bucket_messages(stored.drop("samples")))
    return W.sessionize(bucketed, bucketed=True), stored.select("message", "samples")


def sessions_of(records: DataFrame) -> DataFrame:
    """Sessionised messages, each with its number of samples."""
    return stored_sessions(records)[0]


def windows_of(records: DataFrame, size: int = W.WINDOW_SAMPLES, with_source: bool = False) -> DataFrame:
    """Complete `size`-sample windows of every session."""
    sessions, samples = stored_sessions(records)
    return W.count_windows(sessions, size, with_source, samples)


def telemetry_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Accepted per-patient messages with command flags and numeric samples."""
    return I.telemetry_ingest(Tables(spark, base).telemetry_records)


def decode_payload(spark: SparkSession, base: str) -> DataFrame:
    """Decodability and JSON kind of every distinct record."""
    return I.decode_payload(Tables(spark, base).telemetry_records)


def patient_key(spark: SparkSession, base: str) -> DataFrame:
    """Resolved patient and its source for every distinct record."""
    return I.patient_key(Tables(spark, base).telemetry_records)


def session_commands(spark: SparkSession, base: str) -> DataFrame:
    """START_SESSION records of resolved patients."""
    return I.session_commands(Tables(spark, base).telemetry_records)


def payload_samples(spark: SparkSession, base: str) -> DataFrame:
    """Raw sample lists by payload shape."""
    return I.payload_samples(Tables(spark, base).telemetry_records)


def coerce_samples(spark: SparkSession, base: str) -> DataFrame:
    """Numeric samples and dropped-value counts."""
    return I.coerced_samples(Tables(spark, base).telemetry_records)


def ingest_quality_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily record, repeat, reject, sample and lateness counts."""
    return Q.ingest_quality_daily(Tables(spark, base).telemetry_records)


def sessionize(spark: SparkSession, base: str) -> DataFrame:
    """Session number of every accepted message."""
    s = sessions_of(Tables(spark, base).telemetry_records)
    return s.select("partition", "offset", "patient_id", "timestamp", "session_no")


def count_windows(spark: SparkSession, base: str) -> DataFrame:
    """Complete 3000-sample windows of every session."""
    return windows_of(Tables(spark, base).telemetry_records)


def enrich_profile(spark: SparkSession, base: str) -> DataFrame:
    """Weight and height of every session's patient."""
    t = Tables(spark, base)
    return W.enrich_profile(sessions_of(t.telemetry_records), t.patients)


def live_steps(spark: SparkSession, base: str) -> DataFrame:
    """Steps of every complete one-second chunk, each chunk filtered alone."""
    chunks = windows_of(Tables(spark, base).telemetry_records, W.CHUNK_SAMPLES)
    return chunks.select(
        "patient_id", "session_no", F.col("window_no").alias("chunk_no"), (live_peak_count(F.col("samples")) * 2).alias("steps")
    )


def running_totals(chunks: DataFrame, weight: DataFrame, bucket: int = 3600) -> DataFrame:
    """Running steps and calories per session over chunk order, as a two-level prefix sum.

    Chunks are grouped into ranges of `bucket` chunks (an hour of signal); a running window
    inside each range is added to the prefix over the per-range totals, so a long session is
    never one task's partition.
    """
    kcal = F.when(F.col("steps") > 0, F.lit(LIVE_METS) * F.col("weight_kg") / F.lit(3600.0)).otherwise(F.lit(0.0))
    c = chunks.join(weight, "patient_id", "left").withColumn("weight_kg", F.coalesce("weight_kg", F.lit(DEFAULT_WEIGHT_KG)))
    c = c.withColumn("_kcal", kcal).withColumn("_r", F.floor((F.col("chunk_no") - 1) / F.lit(bucket)))
    inside = Window.partitionBy("patient_id", "session_no", "_r").orderBy("chunk_no").rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("_s", F.sum("steps").over(inside)).withColumn("_k", F.sum("_kcal").over(inside))
    ranges = c.groupBy("patient_id", "session_no", "_r").agg(F.sum("steps").alias("_rs"), F.sum("_kcal").alias("_rk"))
    prior = Window.partitionBy("patient_id", "session_no").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "patient_id", "session_no", "_r",
        F.coalesce(F.sum("_rs").over(prior), F.lit(0)).alias("_ps"),
        F.coalesce(F.sum("_rk").over(prior), F.lit(0.0)).alias("_pk"),
    )
    j = c.join(ranges, ["patient_id", "session_no", "_r"])
    return j.select(
        "patient_id", "session_no", "chunk_no",
        (F.col("_ps") + F.col("_s")).cast("bigint").alias("total_steps"),
        (F.col("_pk") + F.col("_k")).alias("total_calories"),
    )


def live_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running live steps and calories within each session."""
    t = Tables(spark, base)
    weight = t.patients.select(F.col("id").alias("patient_id"), F.col("weight").alias("weight_kg"))
    # one row per chunk, read by both branches of the prefix sum: checkpoint it once
    return running_totals(materialize(live_steps(spark, base)), weight)


def topic_token(spark: SparkSession, base: str) -> DataFrame:
    """Device token of every landed message with a gait/telemetry/<token> topic."""
    return B.topic_token(Tables(spark, base).device_messages).select("offset", "token")


def resolve_token(spark: SparkSession, base: str) -> DataFrame:
    """Patient of every landed message whose token is known."""
    t = Tables(spark, base)
    return B.resolve_token(B.topic_token(t.device_messages), t.patients).select("offset", "patient_id")


def bridge_device_messages(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Keyed telemetry records forwarded from landed device messages.

    With `output`, the records are written below it partitioned by patient-key hash bucket and
    read back, together with a one-row file of drop counters.
    """
    t = Tables(spark, base)
    recs = B.bridge_records(t.device_messages, t.patients)
    if output is None:
        return recs
    recs.write.mode("overwrite").parquet(f"{output}/records")
    B.bridge_drop_counts(t.device_messages, t.patients).write.mode("overwrite").parquet(f"{output}/counters")
    return spark.read.schema(recs.schema).parquet(f"{output}/records")


TOPIC_TOKEN_SQL = """
SELECT DISTINCT "offset", string_split(topic, '/')[3] AS token FROM device_messages
WHERE len(string_split(topic, '/')) = 3 AND string_split(topic, '/')[1] = 'gait' AND string_split(topic, '/')[2] = 'telemetry'
"""

RESOLVE_TOKEN_SQL = f"""
SELECT t."offset", p.id AS patient_id FROM ({TOPIC_TOKEN_SQL}) t JOIN patients p ON p.telemetry_token = t.token
"""

BRIDGE_DEVICE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT ON ("offset") * FROM device_messages),
t AS (SELECT *, string_split(topic, '/') AS parts FROM m)
SELECT CAST(CAST(p.id AS VARCHAR) AS BLOB) AS key, t.value, p.id AS patient_id, t."offset" AS source_offset, t."timestamp"
FROM t JOIN patients p ON p.telemetry_token = t.parts[3]
WHERE len(t.parts) = 3 AND t.parts[1] = 'gait' AND t.parts[2] = 'telemetry'
"""


def write_ingest(spark: SparkSession, base: str, output: str) -> None:
    """Write accepted messages and the quarantine (rejected records with their reason)."""
    rec = Tables(spark, base).telemetry_records.dropDuplicates(["partition", "offset"])
    parsed = I.parse_records(rec)
    parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason", "key_source").write.mode("overwrite").parquet(
        f"{output}/accepted"
    )
    parsed.filter(F.col("reject_reason").isNotNull()).select("partition", "offset", "timestamp", "reject_reason").write.mode(
        "overwrite"
    ).parquet(f"{output}/quarantine")
