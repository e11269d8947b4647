"""Streaming gait monitor: windows -> features -> per-session monitor state -> sinks.

The window stream (from `stream_events`) is analysed statelessly (the same filter, peak,
stride and feature expressions as the batch job). The adaptive monitor keeps, per session
(identified by the offset that opened it, so eviction-safe), the newest 50 windows of its
baseline and judges new windows with the function that the batch job uses. Sessions idle for longer than the session gap in event time are evicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stridelake.operators import anomaly as A
from stridelake.operators import strides as S
from stridelake.session import ship_package

SESSION_KEY = ["patient_id", "session_start_partition", "session_start_offset"]
GAP_MS = 1800 * 1000

MONITOR_STATE = T.StructType(
    [
        T.StructField("baseline", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("last_ms", T.LongType()),
    ]
)

JUDGED = ["anomaly_score", "gait_health", "root_cause_feature", "z_score", "current_val", "normal_ref"]
PASSED = ["timestamp", "end_partition", "end_offset", "end_index", "max_gyr_ms", "val_gyr_hs", "swing_time",
          "stance_time", "stride_time", "stride_cv", "n_strides"]

SCORED = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("session_start_partition", T.IntegerType()),
        T.StructField("session_start_offset", T.LongType()),
        T.StructField("window_no", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("end_partition", T.IntegerType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("end_index", T.LongType()),
        T.StructField("max_gyr_ms", T.DoubleType()),
        T.StructField("val_gyr_hs", T.DoubleType()),
        T.StructField("swing_time", T.DoubleType()),
        T.StructField("stance_time", T.DoubleType()),
        T.StructField("stride_time", T.DoubleType()),
        T.StructField("stride_cv", T.DoubleType()),
        T.StructField("n_strides", T.IntegerType()),
        T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("gait_health", T.StringType()),
        T.StructField("root_cause_feature", T.StringType()),
        T.StructField("z_score", T.DoubleType()),
        T.StructField("current_val", T.DoubleType()),
        T.StructField("normal_ref", T.DoubleType()),
    ]
)


def monitor_step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Judge a session's new walking windows; resting windows only keep its baseline alive."""
    if state.hasTimedOut:
        state.remove()
        return
    parts = [b for b in batches if len(b)]
    if not parts:
        return
    stored, last = state.get if state.exists else ([], -1)
    rows = pd.concat(parts, ignore_index=True).sort_values("window_no", kind="stable")
    last = max(last, int(rows["ts_ms"].max()))
    rows = rows[rows["is_walking"].to_numpy(dtype=bool)].reset_index(drop=True)
    vectors = rows[A.MODEL_FEATURES].to_numpy(dtype=np.float64)
    baseline = np.array([list(b) for b in stored], dtype=np.float64).reshape(-1, len(A.MODEL_FEATURES))
    judged, baseline = A.follow_baseline(vectors, rows["is_reliable"].to_numpy(dtype=bool), baseline)
    state.update((baseline.tolist(), last))
    state.setTimeoutTimestamp(max(last + GAP_MS + 1, state.getCurrentWatermarkMs() + 1))
    found = rows[["window_no", *PASSED]].assign(**dict(zip(SESSION_KEY, key)), **{c: judged[c] for c in (*JUDGED, "scored")})
    found = found[found["scored"].astype(bool)]
    if len(found):
        yield found[[f.name for f in SCORED.fields]]


def stream_monitor(windows: DataFrame, patients: DataFrame, delay: str = "30 minutes") -> DataFrame:
    """Scored windows with report and anomaly fields, from a stream of session windows.

    Windows at rest reach the state as well: a session is idle when its device is silent, not when
    its wearer sits down.
    """
    ship_package(windows.sparkSession)
    analysed = S.analyse_windows(windows.withWatermark("timestamp", delay))
    feats = analysed.select(
        *SESSION_KEY, "window_no", "timestamp", "end_partition", "end_offset", "end_index",
        F.unix_millis("timestamp").alias("ts_ms"), F.coalesce("is_walking", F.lit(False)).alias("is_walking"), *S.feature_columns(),
    ).withColumn("is_reliable", F.coalesce(F.col("n_strides") >= S.RELIABLE_STRIDES, F.lit(False)))
    return feats.groupBy(*SESSION_KEY).applyInPandasWithState(
        monitor_step, SCORED, MONITOR_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def sink_scored_batch(scored: DataFrame, patients: DataFrame, users: DataFrame, out: str) -> None:
    """Write one micro-batch of scored windows: reports, then their anomalies, then alerts."""
    from stridelake.operators.dimensions import alert_outbox
    from stridelake.plans.monitor_jobs import anomaly_log_rows, report_id, report_rows, with_activity
    from stridelake.streaming.sinks import write_anomalies, write_outbox, write_reports

    results = with_activity(scored, patients).withColumn(
        "window_report_id", report_id([F.col("patient_id"), F.col("end_partition"), F.col("end_offset"), F.col("end_index")])
    )
    write_reports(report_rows(results), f"{out}/window_reports")
    anomalies = anomaly_log_rows(results)
    write_anomalies(anomalies, f"{out}/window_reports", f"{out}/anomaly_logs")
    # All anomalies of the batch, not only those appended now: a replay after a crash between the
    # two writes finds them stored, and their alerts are still due. The outbox drops known ones.
    write_outbox(alert_outbox(anomalies, patients, users), f"{out}/alert_outbox")
