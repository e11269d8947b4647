"""Report jobs: newest rows, recent history, lookups and summaries for every patient at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions import periods as P
from stridelake.operators import reports as Q
from stridelake.operators import rollups as R
from stridelake.sources.tables import Tables

DEFAULT_COMPARISON_DAY = dt.date(2026, 2, 28)
DEFAULT_TODAY = dt.date(2026, 6, 1)


def latest_window_report(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's newest window report."""
    return Q.latest_window_report(Tables(spark, base).window_reports)


def latest_daily(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's newest stored daily row."""
    return Q.latest_daily(Tables(spark, base).daily_averages)


def recent_daily(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's last 7 daily rows, oldest first."""
    return Q.recent_rows(Tables(spark, base).daily_averages, "report_date", 7)


def recent_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's last 4 weekly rollups, oldest first."""
    return Q.recent_rows(R.weekly_rollup(Tables(spark, base).daily_averages), "report_week", 4)


def recent_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's last 6 monthly rollups, oldest first."""
    return Q.recent_rows(R.monthly_rollup(Tables(spark, base).daily_averages), "report_month", 6)


def recent_yearly(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's last 4 yearly rollups, oldest first."""
    return Q.recent_rows(R.yearly_rollup(Tables(spark, base).daily_averages), "report_year", 4)


def daily_by_date(spark: SparkSession, base: str) -> DataFrame:
    """The daily row of each (patient, day) named by a patient's session-stop request."""
    t = Tables(spark, base)
    return Q.daily_by_date(t.daily_averages, Q.stop_request_days(t.api_requests, t.patients))


def anomaly_history(spark: SparkSession, base: str) -> DataFrame:
    """All anomalies of known patients."""
    t = Tables(spark, base)
    return Q.anomaly_history(t.anomaly_logs, t.patients)


def caretaker_status(spark: SparkSession, base: str) -> DataFrame:
    """Whether each patient has a caretaker, and which."""
    return Q.caretaker_status(Tables(spark, base).patients)


def period_comparison(spark: SparkSession, base: str, day: dt.date | str = DEFAULT_COMPARISON_DAY) -> DataFrame:
    """Current and previous week, month and year rollups of every patient for `day`."""
    return Q.period_comparison(Tables(spark, base).daily_averages, P.as_date(day))


def period_keys(spark: SparkSession, base: str) -> DataFrame:
    """Period keys of every stored report date."""
    return Q.period_keys(Tables(spark, base).daily_averages)


def previous_period_keys(spark: SparkSession, base: str, extra_dates: list[str] | None = None) -> DataFrame:
    """Current and previous period keys of each request date (plus any extra texts)."""
    t = Tables(spark, base)
    texts = t.api_requests.select(F.date_format(P.utc_date("received_at"), "yyyy-MM-dd").alias("date_text"))
    if extra_dates:
        texts = texts.unionByName(spark.createDataFrame([(s,) for s in extra_dates], "date_text string"))
    return Q.previous_period_keys(texts)


def report_ids(spark: SparkSession, base: str) -> DataFrame:
    """Deterministic rollup ids for every stored daily row."""
    return Q.report_ids(Tables(spark, base).daily_averages)


def anomaly_cause_summary(spark: SparkSession, base: str) -> DataFrame:
    """Monthly anomaly counts by root-cause feature."""
    return Q.anomaly_cause_summary(Tables(spark, base).anomaly_logs)


def patient_activity_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per patient and month: active days, steps and anomaly days."""
    return Q.patient_activity_trend(Tables(spark, base).daily_averages)


def caretaker_overview(spark: SparkSession, base: str, today: dt.date | str = DEFAULT_TODAY) -> DataFrame:
    """Per caretaker: roster size, last week's anomalies and the newest report time."""
    t = Tables(spark, base)
    return Q.caretaker_overview(t.caretakers, t.patients, t.anomaly_logs, t.window_reports, P.as_date(today))


_M = (
    "total_windows_analyzed, total_steps, total_calories, total_distance_m, avg_max_gyr_ms, avg_val_gyr_hs, "
    "avg_swing_time, avg_stance_time, avg_stride_cv, avg_cadence, anomaly_count"
)

LATEST_WINDOW_REPORT_SQL = """
SELECT patient_id, window_report_id, "timestamp", status, gait_health, anomaly_score, steps
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY "timestamp" DESC, window_report_id DESC) AS rn
      FROM window_reports) WHERE rn = 1
"""

LATEST_DAILY_SQL = f"""
SELECT patient_id, report_date, {_M}
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY report_date DESC) AS rn FROM daily_averages)
WHERE rn = 1
"""


def _recent_sql(source: str, key: str, k: int) -> str:
    return f"""
SELECT patient_id, {key}, CAST(cnt - rn + 1 AS INTEGER) AS rank_no, {_M}
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY {key} DESC) AS rn,
             LEAST(COUNT(*) OVER (PARTITION BY patient_id), {k}) AS cnt
      FROM ({source}))
WHERE rn <= {k}
"""


ANOMALY_HISTORY_SQL = """
SELECT anomaly_id, window_id, patient_id, "timestamp", anomaly_score, root_cause_feature, z_score
FROM anomaly_logs WHERE patient_id IN (SELECT id FROM patients)
"""

CARETAKER_STATUS_SQL = """
SELECT id AS patient_id, caretaker_id IS NOT NULL AS has_caretaker, caretaker_id FROM patients
"""

DAILY_BY_DATE_SQL = f"""
WITH req AS (
  SELECT DISTINCT p.id AS patient_id, CAST((r.received_at AT TIME ZONE 'UTC') AS DATE) AS report_date
  FROM api_requests r JOIN patients p ON p.user_id = r.user_id
  WHERE r.kind = 'stop_session'
)
SELECT req.patient_id, req.report_date, d.patient_id IS NOT NULL AS found,
       d.total_windows_analyzed, d.total_steps, d.total_calories, d.total_distance_m, d.avg_max_gyr_ms,
       d.avg_val_gyr_hs, d.avg_swing_time, d.avg_stance_time, d.avg_stride_cv, d.avg_cadence, d.anomaly_count
FROM req LEFT JOIN daily_averages d ON d.patient_id = req.patient_id AND d.report_date = req.report_date
"""

PERIOD_KEYS_SQL = """
SELECT report_date, strftime(report_date, '%Y%m%d') AS day_key,
       printf('%d-W%02d', isoyear(report_date), week(report_date)) AS week_key,
       strftime(report_date, '%Y-%m') AS month_key, CAST(year(report_date) AS INTEGER) AS year,
       CAST(report_date - (isodow(report_date) - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
       CAST(report_date + (7 - isodow(report_date)) * INTERVAL 1 DAY AS DATE) AS week_end
FROM (SELECT DISTINCT report_date FROM daily_averages)
"""

REPORT_IDS_SQL = """
SELECT daily_report_id,
       'daily_' || patient_id || '_' || strftime(report_date, '%Y%m%d') AS daily_id,
       'weekly_' || patient_id || '_' || printf('%d-W%02d', isoyear(report_date), week(report_date)) AS weekly_id,
       'monthly_' || patient_id || '_' || strftime(report_date, '%Y-%m') AS monthly_id,
       'yearly_' || patient_id || '_' || CAST(year(report_date) AS VARCHAR) AS yearly_id
FROM daily_averages
"""

ANOMALY_CAUSE_SUMMARY_SQL = """
SELECT strftime(("timestamp" AT TIME ZONE 'UTC'), '%Y-%m') AS month, root_cause_feature,
       COUNT(*) AS n_anomalies, COUNT(DISTINCT patient_id) AS n_patients, AVG(abs(z_score)) AS mean_abs_z
FROM anomaly_logs GROUP BY 1, 2
"""

PATIENT_ACTIVITY_TREND_SQL = """
SELECT patient_id, strftime(report_date, '%Y-%m') AS month,
       COUNT(*) FILTER (WHERE total_windows_analyzed > 0) AS active_days,
       CAST(COALESCE(SUM(total_steps), 0) AS BIGINT) AS total_steps,
       COUNT(*) FILTER (WHERE anomaly_count > 0) AS anomaly_days,
       CASE WHEN COUNT(*) FILTER (WHERE total_windows_analyzed > 0) = 0 THEN NULL
            ELSE COALESCE(SUM(total_steps), 0) / COUNT(*) FILTER (WHERE total_windows_analyzed > 0) END AS mean_daily_steps
FROM daily_averages GROUP BY 1, 2
"""

CARETAKER_OVERVIEW_SQL = """
WITH roster AS (SELECT id AS patient_id, caretaker_id FROM patients WHERE caretaker_id IS NOT NULL),
an AS (SELECT patient_id, COUNT(*) AS n FROM anomaly_logs
       WHERE "timestamp" >= TIMESTAMPTZ '2026-05-25 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-06-01 00:00:00+00'
       GROUP BY 1),
lr AS (SELECT patient_id, MAX("timestamp") AS ts FROM window_reports GROUP BY 1),
pc AS (SELECT r.caretaker_id, COUNT(*) AS n_patients, CAST(COALESCE(SUM(an.n), 0) AS BIGINT) AS n_anomalies,
              COUNT(*) FILTER (WHERE an.n > 0) AS n_patients_with_anomaly, MAX(lr.ts) AS last_report_at
       FROM roster r LEFT JOIN an USING (patient_id) LEFT JOIN lr USING (patient_id) GROUP BY 1)
SELECT c.id AS caretaker_id, COALESCE(pc.n_patients, 0) AS n_patients, COALESCE(pc.n_anomalies, 0) AS n_anomalies,
       COALESCE(pc.n_patients_with_anomaly, 0) AS n_patients_with_anomaly, pc.last_report_at
FROM caretakers c LEFT JOIN pc ON pc.caretaker_id = c.id
"""

PERIOD_COMPARISON_SQL = """
WITH p AS (SELECT DISTINCT patient_id FROM daily_averages),
keyed AS (
  SELECT patient_id, g.grain,
         CASE g.grain WHEN 'week' THEN printf('%d-W%02d', isoyear(report_date), week(report_date))
                      WHEN 'month' THEN strftime(report_date, '%Y-%m')
                      ELSE CAST(year(report_date) AS VARCHAR) END AS k,
         total_steps, total_windows_analyzed, avg_stride_cv, anomaly_count
  FROM daily_averages CROSS JOIN (SELECT 'week' AS grain UNION ALL SELECT 'month' UNION ALL SELECT 'year') g
),
r AS (SELECT patient_id, grain, k, CAST(SUM(COALESCE(total_steps, 0)) AS BIGINT) AS steps,
             CAST(SUM(COALESCE(total_windows_analyzed, 0)) AS BIGINT) AS windows,
             AVG(avg_stride_cv) AS cv, CAST(SUM(COALESCE(anomaly_count, 0)) AS BIGINT) AS anom
      FROM keyed GROUP BY 1, 2, 3),
keys AS (SELECT * FROM (VALUES ('week', '2026-W09', '2026-W08'), ('month', '2026-02', '2026-01'), ('year', '2026', '2025'))
         t(grain, latest_key, previous_key))
SELECT p.patient_id, keys.grain, keys.latest_key, keys.previous_key,
       l.steps AS latest_total_steps, v.steps AS previous_total_steps,
       CASE WHEN l.steps IS NULL THEN NULL WHEN l.steps = 0 OR l.windows = 0 THEN 0.0 ELSE l.steps / (l.windows * 0.5) END AS latest_avg_cadence,
       CASE WHEN v.steps IS NULL THEN NULL WHEN v.steps = 0 OR v.windows = 0 THEN 0.0 ELSE v.steps / (v.windows * 0.5) END AS previous_avg_cadence,
       l.cv AS latest_avg_stride_cv, v.cv AS previous_avg_stride_cv,
       l.anom AS latest_anomaly_count, v.anom AS previous_anomaly_count
FROM p CROSS JOIN keys
LEFT JOIN r l ON l.patient_id = p.patient_id AND l.grain = keys.grain AND l.k = keys.latest_key
LEFT JOIN r v ON v.patient_id = p.patient_id AND v.grain = keys.grain AND v.k = keys.previous_key
"""


def _recent_sources():
    from stridelake.plans.rollup_jobs import MONTHLY_ROLLUP_SQL, WEEKLY_ROLLUP_SQL, YEARLY_ROLLUP_SQL

    return WEEKLY_ROLLUP_SQL, MONTHLY_ROLLUP_SQL, YEARLY_ROLLUP_SQL


RECENT_DAILY_SQL = _recent_sql("SELECT * FROM daily_averages", "report_date", 7)
RECENT_WEEKLY_SQL = _recent_sql(_recent_sources()[0], "report_week", 4)
RECENT_MONTHLY_SQL = _recent_sql(_recent_sources()[1], "report_month", 6)
RECENT_YEARLY_SQL = _recent_sql(_recent_sources()[2], "report_year", 4)

PREVIOUS_PERIOD_KEYS_SQL = """
WITH t AS (SELECT DISTINCT strftime((received_at AT TIME ZONE 'UTC'), '%Y-%m-%d') AS date_text FROM api_requests),
d AS (SELECT date_text, CAST(date_text AS DATE) AS d FROM t)
SELECT date_text, true AS valid,
       printf('%d-W%02d', isoyear(d), week(d)) AS week_key,
       printf('%d-W%02d', isoyear(d - 7), week(d - 7)) AS prev_week_key,
       strftime(d, '%Y-%m') AS month_key,
       strftime(date_trunc('month', d) - INTERVAL 1 DAY, '%Y-%m') AS prev_month_key,
       CAST(year(d) AS INTEGER) AS year, CAST(year(d) - 1 AS INTEGER) AS prev_year
FROM d
"""
