"""Gait monitor jobs: window signal analysis, features, calibration, outlier scoring and
the report and anomaly rows that the monitor stores.

Pipeline (one plan for every patient at once):
  records -> accepted messages -> sessions -> 3000-sample windows -> filter + peaks (Arrow UDF)
  -> strides, gate, features (array expressions) -> per-session adaptive fold over feature rows
  -> report rows and anomaly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators import anomaly as A
from stridelake.operators import strides as S
from stridelake.plans.telemetry_jobs import windows_of
from stridelake.session import checkpoint_dir, materialize
from stridelake.sources.tables import Tables

KEYS = ["patient_id", "session_no", "window_no"]


def analysed_windows(records: DataFrame) -> DataFrame:
    """Every complete window with its signal analysis and source identity."""
    return S.analyse_windows(windows_of(records, with_source=True))


def walking_features(analysed: DataFrame) -> DataFrame:
    """Walking windows with the seven gait parameters and the reliability flag."""
    f = analysed.filter(F.col("is_walking")).select(
        *KEYS, "timestamp", "end_offset", "end_partition", "end_index", *S.feature_columns()
    )
    return f.withColumn("is_reliable", F.col("n_strides") >= S.RELIABLE_STRIDES)


def _features(spark: SparkSession, base: str, shared: bool = False) -> DataFrame:
    """Walking-window features. With `shared`, checkpointed: for jobs whose plan reads the
    small feature table from several branches, so the signal path runs once."""
    f = walking_features(analysed_windows(Tables(spark, base).telemetry_records))
    return materialize(f) if shared else f


def lowpass_windows(spark: SparkSession, base: str) -> DataFrame:
    """Zero-phase low-pass filtered samples of every window (null when a sample is not finite)."""
    return analysed_windows(Tables(spark, base).telemetry_records).select(*KEYS, "filtered")


def detect_peaks(spark: SparkSession, base: str) -> DataFrame:
    """Mid-swing peaks and heel-strike troughs of every filterable window."""
    a = analysed_windows(Tables(spark, base).telemetry_records)
    return a.filter(F.col("filtered").isNotNull()).select(*KEYS, "ms_idx", "hs_idx")


def match_heel_strikes(spark: SparkSession, base: str) -> DataFrame:
    """Each mid-swing peak with its heel strike."""
    a = analysed_windows(Tables(spark, base).telemetry_records)
    return a.select(*KEYS, F.inline("pairs"))


def stride_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Strides from consecutive matched heel strikes."""
    a = analysed_windows(Tables(spark, base).telemetry_records)
    return a.select(*KEYS, F.inline("strides")).select(*KEYS, "hs", "next_ms", "next_hs", "stride_time")


def toe_off(spark: SparkSession, base: str) -> DataFrame:
    """Toe-off of every stride with a non-empty search interval."""
    a = analysed_windows(Tables(spark, base).telemetry_records)
    s = a.select(*KEYS, F.inline("strides")).filter(F.col("to_idx").isNotNull())
    return s.select(*KEYS, "hs", "to_idx", "stance", "swing")


def plausible_strides(spark: SparkSession, base: str) -> DataFrame:
    """Strides with plausible stance and swing."""
    a = analysed_windows(Tables(spark, base).telemetry_records)
    return a.select(*KEYS, F.inline("valid")).select(*KEYS, "hs", "to_idx", "stance", "swing")


def walking_gate(spark: SparkSession, base: str) -> DataFrame:
    """Walking decision and first failed reason of every window."""
    a = analysed_windows(Tables(spark, base).telemetry_records)
    return a.select(*KEYS, "is_walking", "reject_reason")


def gait_features(spark: SparkSession, base: str) -> DataFrame:
    """Seven gait parameters of every walking window."""
    return _features(spark, base).select(
        *KEYS, "max_gyr_ms", "val_gyr_hs", "swing_time", "stance_time", "stride_time", "stride_cv", "n_strides"
    )


def reliable_windows(spark: SparkSession, base: str) -> DataFrame:
    """Whether each walking window may train the baseline."""
    return _features(spark, base).select(*KEYS, "is_reliable")


def _profiles(patients: DataFrame) -> DataFrame:
    return patients.select(F.col("id").alias("patient_id"), F.col("weight").alias("weight_kg"), F.col("height").alias("height_cm"))


def with_activity(features: DataFrame, patients: DataFrame) -> DataFrame:
    """Features with steps, cadence, METs, calories and distance (70 kg and 175 cm defaults)."""
    j = features.join(_profiles(patients), "patient_id", "left")
    kg = F.coalesce(F.col("weight_kg"), F.lit(70.0))
    cm = F.coalesce(F.col("height_cm"), F.lit(175.0))
    return j.select(*features.columns, *S.activity_columns(F.col("n_strides"), kg, cm))


def activity_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Steps, cadence, METs, calories and distance of every walking window."""
    t = Tables(spark, base)
    a = with_activity(_features(spark, base), t.patients)
    return a.select(*KEYS, "steps", "cadence", "mets", "calories", "distance_m")


def calibration_progress(spark: SparkSession, base: str) -> DataFrame:
    """Calibration count and phase of every walking window."""
    return A.calibration_progress(_features(spark, base))


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Calibration-baseline z-scores of every walking window."""
    return A.standardize_features(_features(spark, base, shared=True))


def lof_fit(spark: SparkSession, base: str) -> DataFrame:
    """Calibration LOF model (k, offset) per session."""
    return A.lof_fit(_features(spark, base, shared=True))


def lof_score(spark: SparkSession, base: str) -> DataFrame:
    """Fixed-baseline LOF score of every post-calibration walking window."""
    return A.lof_score(_features(spark, base, shared=True))


def root_cause(spark: SparkSession, base: str) -> DataFrame:
    """Root-cause feature of every fixed-baseline anomaly."""
    return A.root_cause(_features(spark, base, shared=True))


def adaptive_monitor(spark: SparkSession, base: str) -> DataFrame:
    """The adaptive calibrate-then-monitor fold over every session's walking windows."""
    return A.adaptive_monitor(_features(spark, base))


def report_id(cols: list) -> F.Column:
    """Deterministic UUID-shaped id from the window's source identity."""
    h = F.md5(F.concat_ws("|", *[c.cast("string") for c in cols]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


def monitor_results(features: DataFrame, patients: DataFrame, checkpoint: bool = False) -> DataFrame:
    """Scored windows: features, activity and fold verdicts of every window scored in monitoring.

    The fold output is small (one row per walking window); with `checkpoint` it is written to
    the session's checkpoint folder so downstream writes do not recompute the signal path.
    """
    folded = A.adaptive_monitor(features)
    if checkpoint:
        checkpoint_dir(features.sparkSession)
        folded = folded.checkpoint(eager=True)
    scored = folded.filter(F.col("scored")).drop("is_reliable")
    j = with_activity(features, patients).join(scored, KEYS)
    rid = report_id([F.col("patient_id"), F.col("end_partition"), F.col("end_offset"), F.col("end_index")])
    return j.withColumn("window_report_id", rid)


REPORT_COLUMNS = [
    "window_report_id", "patient_id", "timestamp", "status", "gait_health", "anomaly_score",
    "max_gyr_ms", "val_gyr_hs", "swing_time", "stance_time", "stride_time", "stride_cv",
    "n_strides", "steps", "calories", "distance_m",
]


def report_rows(results: DataFrame) -> DataFrame:
    """The 16-column window report of each scored window."""
    return results.withColumn("status", F.lit("MONITORING")).select(*REPORT_COLUMNS)


def anomaly_log_rows(results: DataFrame) -> DataFrame:
    """One anomaly log row per anomalous scored window, sharing its report id and timestamp."""
    a = results.filter(F.col("gait_health") == "ANOMALY_DETECTED")
    return a.select(
        report_id([F.lit("anomaly"), F.col("window_report_id")]).alias("anomaly_id"),
        F.col("window_report_id").alias("window_id"),
        "patient_id", "timestamp", "anomaly_score", "root_cause_feature", "z_score", "current_val", "normal_ref",
    )


def window_report_rows(spark: SparkSession, base: str) -> DataFrame:
    """Window reports of every scored monitoring window."""
    t = Tables(spark, base)
    return report_rows(monitor_results(_features(spark, base, shared=True), t.patients))


def anomaly_rows(spark: SparkSession, base: str) -> DataFrame:
    """Anomaly log rows of every anomalous scored window."""
    t = Tables(spark, base)
    return anomaly_log_rows(monitor_results(_features(spark, base, shared=True), t.patients))


def gait_monitor_batch(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """All telemetry to scored window reports (and anomaly logs).

    Without `output` returns the report rows. With `output`, checkpoints the fold, writes
    window reports and then anomaly logs below `output`, each partitioned by report month,
    and returns the stored reports.
    """
    t = Tables(spark, base)
    feats = _features(spark, base, shared=True)
    if output is None:
        return report_rows(monitor_results(feats, t.patients))
    from stridelake.operators.facts import report_month, write_partitioned

    results = monitor_results(feats, t.patients, checkpoint=True)
    write_partitioned(report_rows(results).withColumn("report_month", report_month()), f"{output}/window_reports")
    write_partitioned(anomaly_log_rows(results).withColumn("report_month", report_month()), f"{output}/anomaly_logs")
    return spark.read.parquet(f"{output}/window_reports").select(*REPORT_COLUMNS)
