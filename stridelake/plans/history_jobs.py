"""Jobs over whole patient histories: episodes, back-tests, slow change, silence and signal coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions.periods import as_date, utc_date
from stridelake.operators import coverage as C
from stridelake.operators import facts as X
from stridelake.operators import history as H
from stridelake.operators import strides as S
from stridelake.operators import windows as W
from stridelake.operators.signal import live_peak_count
from stridelake.plans.monitor_jobs import walking_features
from stridelake.plans.telemetry_jobs import DEFAULT_WEIGHT_KG, LIVE_METS, accepted_messages, sessions_of, stored_sessions
from stridelake.session import materialize
from stridelake.sources.tables import Tables


def anomaly_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's anomalies condensed into episodes."""
    t = Tables(spark, base)
    return H.anomaly_episodes(X.partitioned_anomalies(t.anomaly_logs, t.window_reports), t.window_reports)


def monitor_backtest(spark: SparkSession, base: str) -> DataFrame:
    """All stored reports judged again with one lasting baseline per patient."""
    return H.monitor_backtest(Tables(spark, base).window_reports)


def gait_drift(spark: SparkSession, base: str) -> DataFrame:
    """Slow change of every patient's gait features over the stored days."""
    return H.gait_drift(Tables(spark, base).daily_averages)


def silent_patients(spark: SparkSession, base: str, today: dt.date | str | None = None) -> DataFrame:
    """Days since every patient was last active; `today` defaults to the day after the last active one."""
    t = Tables(spark, base)
    sent = accepted_messages(t.telemetry_records).where(F.size("samples") > 0).select("patient_id", utc_date("timestamp").alias("day"))
    reported = t.window_reports.select("patient_id", utc_date("timestamp").alias("day"))
    walked = t.daily_averages.where("total_windows_analyzed > 0").select("patient_id", F.col("report_date").alias("day"))
    active = materialize(sent.union(reported).union(walked).where("day IS NOT NULL").distinct())
    if today is None:
        last = active.agg(F.max("day")).first()[0]
        today = dt.date.max if last is None else last + dt.timedelta(days=1)
    return H.silent_patients(t.patients, active, F.lit(as_date(today)))


def window_continuity(spark: SparkSession, base: str) -> DataFrame:
    """Messages, time span and longest pause of every complete window."""
    return C.window_continuity(sessions_of(Tables(spark, base).telemetry_records))


def monitoring_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How much of each patient's walking was scored."""
    t = Tables(spark, base)
    sessions, samples = stored_sessions(t.telemetry_records)
    features = materialize(walking_features(S.analyse_windows(W.count_windows(sessions, with_source=True, samples=samples))))
    return C.monitoring_coverage(t.patients, sessions, features)


def live_session_summary(spark: SparkSession, base: str) -> DataFrame:
    """Every session with its live step counter beside the steps found in its windows."""
    t = Tables(spark, base)
    sessions, samples = stored_sessions(t.telemetry_records)
    analysed = S.analyse_windows(W.count_windows(sessions, samples=samples))
    windows = analysed.select(*C.SESSION, "is_walking", *(c for c in S.feature_columns()))
    weight = t.patients.select(F.col("id").alias("patient_id"), F.col("weight").alias("weight_kg"))
    chunks = W.count_windows(sessions, W.CHUNK_SAMPLES, samples=samples).select(*C.SESSION, (F.coalesce(live_peak_count(F.col("samples")), F.lit(0)) * 2).alias("steps"))
    burnt = F.when(F.col("steps") > 0, LIVE_METS * F.coalesce("weight_kg", F.lit(DEFAULT_WEIGHT_KG)) / 3600).otherwise(0.0)
    return C.session_summary(sessions, windows, materialize(chunks).join(weight, "patient_id", "left").withColumn("calories", burnt))


ANOMALY_EPISODES_SQL = """
WITH a AS (
  SELECT a.patient_id, a.anomaly_id, a.anomaly_score, a.root_cause_feature, w."timestamp" AS moment
  FROM anomaly_logs a JOIN window_reports w ON w.window_report_id = a.window_id),
o AS (SELECT *, COALESCE(epoch_us(moment) - epoch_us(LAG(moment) OVER (PARTITION BY patient_id ORDER BY moment, anomaly_id)) > 1800000000, TRUE) AS opens FROM a),
n AS (SELECT *, CAST(SUM(CAST(opens AS INT)) OVER (PARTITION BY patient_id ORDER BY moment, anomaly_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS episode_no FROM o),
e AS (SELECT patient_id, episode_no, MIN(moment) AS started_at, MAX(moment) AS ended_at, COUNT(*) AS n_anomalies, MIN(anomaly_score) AS worst_score FROM n GROUP BY 1, 2),
c AS (
  SELECT patient_id, episode_no, root_cause_feature,
         ROW_NUMBER() OVER (PARTITION BY patient_id, episode_no ORDER BY COUNT(*) DESC, root_cause_feature) AS place
  FROM n WHERE root_cause_feature IS NOT NULL GROUP BY 1, 2, 3)
SELECT e.patient_id, e.episode_no, started_at, ended_at, n_anomalies,
       (SELECT COUNT(*) FROM window_reports w WHERE w.patient_id = e.patient_id AND w."timestamp" BETWEEN started_at AND ended_at) AS n_windows,
       worst_score, c.root_cause_feature AS main_cause
FROM e LEFT JOIN c ON c.patient_id = e.patient_id AND c.episode_no = e.episode_no AND c.place = 1
"""
