"""Rollup jobs: daily summaries from window reports and the coarser grains from daily rows.

The SQL constants state, for DuckDB over the same tables (each registered as a view under
its table name), what the jobs return; the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions import periods as P
from stridelake.operators import rollups as R
from stridelake.sources.tables import Tables

# Default run date of the nightly refresh in the packaged jobs: it refreshes the day before.
DEFAULT_TODAY = dt.date(2026, 6, 1)


def daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per patient and UTC day: counts, sums, gait means, anomalies and cadence of MONITORING reports."""
    return R.daily_rollup(Tables(spark, base).window_reports)


def weekly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Stored daily rows rolled up per patient and ISO week."""
    return R.weekly_rollup(Tables(spark, base).daily_averages)


def monthly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Stored daily rows rolled up per patient and calendar month."""
    return R.monthly_rollup(Tables(spark, base).daily_averages)


def yearly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Stored daily rows rolled up per patient and calendar year."""
    return R.yearly_rollup(Tables(spark, base).daily_averages)


def rollup_cadence(spark: SparkSession, base: str) -> DataFrame:
    """Cadence of every stored daily row, recomputed from its totals."""
    d = Tables(spark, base).daily_averages
    return d.select("daily_report_id", R.rollup_cadence(F.col("total_steps"), F.col("total_windows_analyzed")).alias("cadence"))


def rollup_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Stored daily rows merged with fresh daily rows computed from all window reports."""
    t = Tables(spark, base)
    return R.rollup_upsert(t.daily_averages, R.daily_rollup(t.window_reports), "daily")


def nightly_rollup_refresh(spark: SparkSession, base: str, today: dt.date | str = DEFAULT_TODAY) -> DataFrame:
    """The daily table after refreshing yesterday (relative to `today`) from window reports."""
    t = Tables(spark, base)
    return R.refresh_daily_for_day(t.window_reports, t.daily_averages, P.yesterday(today))


def period_slice(spark: SparkSession, base: str, day: dt.date | str = "2026-03-18", grain: str = "week", patient_id: int | None = None) -> DataFrame:
    """Window reports of one UTC day, ISO week, month or year (optionally one patient)."""
    r = R.period_slice(Tables(spark, base).window_reports, P.as_date(day), grain, patient_id)
    return r.select("window_report_id", "patient_id", "timestamp", "status", "gait_health", "steps")


DAILY_ROLLUP_SQL = """
WITH m AS (
  SELECT patient_id, CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS report_date, *
  EXCLUDE (patient_id)
  FROM window_reports WHERE status = 'MONITORING'
), g AS (
  SELECT patient_id, report_date,
         COUNT(*) AS total_windows_analyzed,
         CAST(COALESCE(SUM(steps), 0) AS BIGINT) AS total_steps,
         COALESCE(SUM(calories), 0.0) AS total_calories,
         COALESCE(SUM(distance_m), 0.0) AS total_distance_m,
         AVG(max_gyr_ms) AS avg_max_gyr_ms, AVG(val_gyr_hs) AS avg_val_gyr_hs,
         AVG(swing_time) AS avg_swing_time, AVG(stance_time) AS avg_stance_time,
         AVG(stride_cv) AS avg_stride_cv,
         COUNT(*) FILTER (WHERE gait_health = 'ANOMALY_DETECTED') AS anomaly_count
  FROM m GROUP BY patient_id, report_date
)
SELECT 'daily_' || CAST(patient_id AS VARCHAR) || '_' || strftime(report_date, '%Y%m%d') AS daily_report_id,
       patient_id, report_date, total_windows_analyzed, total_steps, total_calories, total_distance_m,
       avg_max_gyr_ms, avg_val_gyr_hs, avg_swing_time, avg_stance_time, avg_stride_cv,
       CASE WHEN total_steps = 0 OR total_windows_analyzed = 0 THEN 0.0
            ELSE total_steps / (total_windows_analyzed * 0.5) END AS avg_cadence,
       anomaly_count
FROM g
"""


def _coarse_sql(prefix: str, key_col: str, key_expr: str) -> str:
    return f"""
WITH k AS (SELECT *, {key_expr} AS {key_col} FROM daily_averages),
g AS (
  SELECT patient_id, {key_col},
         CAST(COALESCE(SUM(total_windows_analyzed), 0) AS BIGINT) AS total_windows_analyzed,
         CAST(COALESCE(SUM(total_steps), 0) AS BIGINT) AS total_steps,
         COALESCE(SUM(total_calories), 0.0) AS total_calories,
         COALESCE(SUM(total_distance_m), 0.0) AS total_distance_m,
         AVG(avg_max_gyr_ms) AS avg_max_gyr_ms, AVG(avg_val_gyr_hs) AS avg_val_gyr_hs,
         AVG(avg_swing_time) AS avg_swing_time, AVG(avg_stance_time) AS avg_stance_time,
         AVG(avg_stride_cv) AS avg_stride_cv,
         CAST(COALESCE(SUM(anomaly_count), 0) AS BIGINT) AS anomaly_count
  FROM k GROUP BY patient_id, {key_col}
)
SELECT '{prefix}_' || CAST(patient_id AS VARCHAR) || '_' || CAST({key_col} AS VARCHAR) AS {prefix}_report_id,
       patient_id, {key_col}, total_windows_analyzed, total_steps, total_calories, total_distance_m,
       avg_max_gyr_ms, avg_val_gyr_hs, avg_swing_time, avg_stance_time, avg_stride_cv,
       CASE WHEN total_steps = 0 OR total_windows_analyzed = 0 THEN 0.0
            ELSE total_steps / (total_windows_analyzed * 0.5) END AS avg_cadence,
       anomaly_count
FROM g
"""


WEEKLY_ROLLUP_SQL = _coarse_sql("weekly", "report_week", "printf('%d-W%02d', isoyear(report_date), week(report_date))")
MONTHLY_ROLLUP_SQL = _coarse_sql("monthly", "report_month", "strftime(report_date, '%Y-%m')")
YEARLY_ROLLUP_SQL = _coarse_sql("yearly", "report_year", "CAST(year(report_date) AS INTEGER)")

ROLLUP_CADENCE_SQL = """
SELECT daily_report_id,
       CASE WHEN COALESCE(total_steps, 0) = 0 OR COALESCE(total_windows_analyzed, 0) = 0 THEN 0.0
            ELSE total_steps / (total_windows_analyzed * 0.5) END AS cadence
FROM daily_averages
"""

_MEASURES = (
    "total_windows_analyzed, total_steps, total_calories, total_distance_m, avg_max_gyr_ms, avg_val_gyr_hs, "
    "avg_swing_time, avg_stance_time, avg_stride_cv, avg_cadence, anomaly_count"
)


def _upsert_sql(fresh_sql: str) -> str:
    cols = [c.strip() for c in _MEASURES.split(",")]
    picks = ",\n       ".join(f"CASE WHEN f.patient_id IS NOT NULL THEN f.{c} ELSE s.{c} END AS {c}" for c in cols)
    return f"""
WITH f AS ({fresh_sql})
SELECT COALESCE(s.daily_report_id, f.daily_report_id) AS daily_report_id,
       COALESCE(s.patient_id, f.patient_id) AS patient_id,
       COALESCE(s.report_date, f.report_date) AS report_date,
       {picks}
FROM daily_averages s FULL OUTER JOIN f
  ON s.patient_id = f.patient_id AND s.report_date = f.report_date
"""


ROLLUP_UPSERT_SQL = _upsert_sql(DAILY_ROLLUP_SQL)

NIGHTLY_ROLLUP_REFRESH_SQL = _upsert_sql(
    f"SELECT * FROM ({DAILY_ROLLUP_SQL}) WHERE report_date = DATE '{P.yesterday(DEFAULT_TODAY).isoformat()}'"
)

PERIOD_SLICE_SQL = """
SELECT window_report_id, patient_id, "timestamp", status, gait_health, steps
FROM window_reports
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-16 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-23 00:00:00+00'
"""
