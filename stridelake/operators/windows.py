"""Sessions and fixed-size sample windows from accepted telemetry messages.

Scale design. A patient may hold a third of all messages, so no step partitions by patient
alone:
  * Messages are hash-partitioned once by (patient, hour bucket). A patient's hour is bounded
    by the device rate (at most 360,000 samples), whatever the table size.
  * Session numbers and sample positions are two-level prefix sums: a running window inside
    each (patient, bucket), plus a prefix over the small per-bucket summary table (one row
    per patient-hour), joined back on the bucket key.
  * Each message is cut into at most a few pieces, one per window it overlaps; windows are
    assembled by grouping pieces on (patient, session, window) - bounded groups of at most
    `window_size` samples spread evenly over tasks. Samples stay in arrays throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 1800
WINDOW_SAMPLES = 3000
CHUNK_SAMPLES = 100
BUCKET_SECONDS = 3600

_ORDER = ["timestamp", "partition", "offset"]


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def bucket_messages(messages: DataFrame, bucket_seconds: int = BUCKET_SECONDS, dedupe: bool = True) -> DataFrame:
    """Hash-partition messages by (patient, time bucket), dropping repeated records in the same shuffle."""
    m = messages.withColumn("_b", _bucket(F.col("timestamp"), bucket_seconds)).repartition("patient_id", "_b")
    if dedupe:
        m = m.dropDuplicates(["patient_id", "_b", "partition", "offset"])
    return m


def sessionize(
    messages: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
    dedupe: bool = True,
    bucketed: bool = False,
) -> DataFrame:
    """Number each patient's messages into sessions.

    Messages are ordered per patient by (timestamp, partition, offset). The first message opens
    session 1; a later one opens the next session when it is a START_SESSION command or arrives
    more than `gap_seconds` after the previous message. Returns the input columns plus
    `session_no` and the bucket column `_b` (kept so later steps reuse the partitioning).
    With `dedupe`, repeated (partition, offset) records are dropped inside the same shuffle.
    With `bucketed`, `messages` already come from `bucket_messages` (for example checkpointed,
    so that the summary branches below read it instead of recomputing it).
    """
    gap = F.lit(gap_seconds * 1_000_000)
    m = messages if bucketed else bucket_messages(messages, bucket_seconds, dedupe)
    w = Window.partitionBy("patient_id", "_b").orderBy(*_ORDER)
    m = m.withColumn("_prev_ts", F.lag("timestamp").over(w)).withColumn("_rn", F.row_number().over(w))
    opens_inside = (F.col("_rn") > 1) & (
        F.col("is_start") | ((F.unix_micros("timestamp") - F.unix_micros("_prev_ts")) > gap)
    )
    m = m.withColumn("_open_in", opens_inside)

    buckets = m.groupBy("patient_id", "_b").agg(
        F.min(F.struct(*_ORDER, "is_start")).alias("_first"),
        F.max("timestamp").alias("_last_ts"),
        F.count_if("_open_in").alias("_n_open_in"),
    )
    per_patient = Window.partitionBy("patient_id").orderBy("_b")
    prev_last = F.lag("_last_ts").over(per_patient)
    buckets = buckets.withColumn(
        "_first_open",
        prev_last.isNull()
        | F.col("_first.is_start")
        | ((F.unix_micros("_first.timestamp") - F.unix_micros(prev_last)) > gap),
    )
    opens = F.col("_n_open_in") + F.col("_first_open").cast("bigint")
    buckets = buckets.withColumn(
        "_base",
        F.coalesce(F.sum(opens).over(per_patient.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("patient_id", "_b", "_base", "_first_open")

    j = m.join(buckets, ["patient_id", "_b"])
    opened = F.when(F.col("_rn") == 1, F.col("_first_open")).otherwise(F.col("_open_in")).cast("bigint")
    running = Window.partitionBy("patient_id", "_b").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("session_no", (F.col("_base") + F.sum(opened).over(running)).cast("bigint"))
    return j.drop("_prev_ts", "_rn", "_open_in", "_base", "_first_open")


def sample_positions(sessions: DataFrame) -> DataFrame:
    """Add `_start`: the session-wide position of each message's first sample (message order).

    The number of samples is `n_samples` where the sessions have it, else the size of `samples`.
    """
    n = (F.col("n_samples") if "n_samples" in sessions.columns else F.size("samples")).cast("bigint")
    within = Window.partitionBy("patient_id", "_b", "session_no").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    s = sessions.withColumn("_n", n).withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    chunks = s.groupBy("patient_id", "session_no", "_b").agg(F.sum("_n").alias("_chunk_n"))
    by_bucket = Window.partitionBy("patient_id", "session_no").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_chunk_base", F.coalesce(F.sum("_chunk_n").over(by_bucket), F.lit(0))).drop("_chunk_n")
    s = s.join(chunks, ["patient_id", "session_no", "_b"])
    return s.withColumn("_start", F.col("_chunk_base") + F.col("_before")).drop("_chunk_base", "_before")


def window_pieces(positioned: DataFrame, size: int) -> DataFrame:
    """Cut each message into pieces, one per `size`-sample window it overlaps."""
    W = F.lit(size).cast("bigint")
    start, n = F.col("_start"), F.col("_n")
    ks = F.when(n > 0, F.sequence(F.floor(start / W).cast("bigint"), F.floor((start + n - 1) / W).cast("bigint")))
    p = positioned.select(
        "patient_id", "session_no", "timestamp", "partition", "offset", "samples", "_start", "_n", F.explode(ks).alias("_k")
    )
    lo = F.greatest(F.lit(0).cast("bigint"), F.col("_k") * W - start)
    hi = F.least(n, (F.col("_k") + 1) * W - start)
    return p.select(
        "patient_id",
        "session_no",
        (F.col("_k") + 1).alias("window_no"),
        (start + lo - F.col("_k") * W).alias("pos"),
        F.slice("samples", (lo + 1).cast("int"), (hi - lo).cast("int")).alias("vals"),
        "timestamp",
        "partition",
        "offset",
        (hi - 1).alias("msg_index"),
    )


def assemble_windows(pieces: DataFrame, size: int, with_source: bool = False) -> DataFrame:
    """Group pieces into complete windows; incomplete session tails yield nothing.

    With `with_source`, also returns the broker partition of the message holding the window's
    last sample and that sample's index in the message: together with the patient and the
    offset they identify the window independently of session numbering.
    """
    g = pieces.groupBy("patient_id", "session_no", "window_no").agg(
        F.sort_array(F.collect_list(F.struct("pos", "vals"))).alias("_parts"),
        F.max(F.struct("pos", "timestamp", "partition", "offset", "msg_index")).alias("_last"),
        F.sum(F.size("vals")).alias("_len"),
    )
    extra = [F.col("_last.partition").alias("end_partition"), F.col("_last.msg_index").alias("end_index")] if with_source else []
    return g.filter(F.col("_len") == size).select(
        "patient_id",
        "session_no",
        "window_no",
        F.col("_last.timestamp").alias("timestamp"),
        F.col("_last.offset").alias("end_offset"),
        F.flatten(F.transform("_parts", lambda x: x["vals"])).alias("samples"),
        *extra,
    )


def count_windows(
    sessions: DataFrame, size: int = WINDOW_SAMPLES, with_source: bool = False, samples: DataFrame | None = None
) -> DataFrame:
    """Consecutive non-overlapping `size`-sample windows of each session's concatenated samples.

    With `samples(message, samples)`, the sessions hold only `message` and `n_samples`: positions are
    found without the samples, which then move past the short rows unsorted.
    """
    positioned = sample_positions(sessions)
    if samples is not None:
        positioned = samples.join(positioned.hint("shuffle_hash"), "message")
    return assemble_windows(window_pieces(positioned, size), size, with_source)


def enrich_profile(sessions: DataFrame, patients: DataFrame, default_kg: float = 70.0, default_cm: float = 175.0) -> DataFrame:
    """Weight and height per (patient, session); defaults when the patient row is missing."""
    keys = sessions.select("patient_id", "session_no").distinct()
    prof = patients.select(F.col("id").alias("patient_id"), "weight", "height", F.lit(True).alias("_known"))
    j = keys.join(prof, "patient_id", "left")
    return j.select(
        "patient_id",
        "session_no",
        F.coalesce(F.col("weight"), F.lit(default_kg)).alias("weight_kg"),
        F.coalesce(F.col("height"), F.lit(default_cm)).alias("height_cm"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_patient"),
    )
