"""Cohort jobs: peer snapshot refresh and per-patient benchmarks against the stored snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import cohorts as C
from stridelake.sources.tables import Tables

# Stamp written on refreshed snapshot rows by the packaged jobs.
DEFAULT_NOW = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def cohort_centers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-null patient ages."""
    return C.cohort_centers(Tables(spark, base).patients)


def age_cohort_members(spark: SparkSession, base: str) -> DataFrame:
    """Patients within five years of each cohort centre."""
    return C.age_cohort_members(Tables(spark, base).patients)


def cohort_values(spark: SparkSession, base: str) -> DataFrame:
    """Fresh ascending peer values per (centre, metric)."""
    t = Tables(spark, base)
    return C.cohort_values(t.patients, t.daily_averages)


def cohort_stats(spark: SparkSession, base: str) -> DataFrame:
    """Size, mean, sample SD and bounds of every stored peer list."""
    return C.cohort_stats(Tables(spark, base).cohort_benchmark_data)


def cohort_percentile(spark: SparkSession, base: str) -> DataFrame:
    """Exact percentile of each patient's latest metrics within the stored cohort."""
    t = Tables(spark, base)
    return C.cohort_percentile(t.patients, t.daily_averages, t.cohort_benchmark_data)


def approx_cohort_percentile(spark: SparkSession, base: str) -> DataFrame:
    """Approximate percentiles within one percentage point, at constant cost per patient."""
    t = Tables(spark, base)
    return C.approx_cohort_percentile(t.patients, t.daily_averages, t.cohort_benchmark_data)


def peer_label(spark: SparkSession, base: str) -> DataFrame:
    """Above / below / with peers labels of each patient's latest metrics."""
    t = Tables(spark, base)
    return C.peer_label(t.patients, t.daily_averages, t.cohort_benchmark_data)


def cohort_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Seven benchmark rows per aged patient."""
    t = Tables(spark, base)
    return C.cohort_benchmark(t.patients, t.daily_averages, t.cohort_benchmark_data)


def cohort_upsert(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The stored snapshot merged with fresh cohort values."""
    t = Tables(spark, base)
    return C.cohort_upsert(t.cohort_benchmark_data, C.cohort_values(t.patients, t.daily_averages), now)


def cohort_refresh(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW, output: str | None = None) -> DataFrame:
    """Rebuild the snapshot from latest daily rows and upsert it; optionally write it to `output`."""
    merged = cohort_upsert(spark, base, now)
    if output is not None:
        merged.write.mode("overwrite").parquet(output)
        return spark.read.schema(merged.schema).parquet(output)
    return merged


_LATEST = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY report_date DESC) AS rn FROM daily_averages)
  WHERE rn = 1
),
vals AS (
  SELECT patient_id, 'avg_max_gyr_ms' AS metric, avg_max_gyr_ms AS value FROM latest
  UNION ALL SELECT patient_id, 'avg_val_gyr_hs', avg_val_gyr_hs FROM latest
  UNION ALL SELECT patient_id, 'avg_swing_time', avg_swing_time FROM latest
  UNION ALL SELECT patient_id, 'avg_stance_time', avg_stance_time FROM latest
  UNION ALL SELECT patient_id, 'avg_stride_cv', avg_stride_cv FROM latest
  UNION ALL SELECT patient_id, 'total_steps', CAST(total_steps AS DOUBLE) FROM latest
  UNION ALL SELECT patient_id, 'avg_cadence', avg_cadence FROM latest
),
metrics AS (
  SELECT * FROM (VALUES ('avg_max_gyr_ms'), ('avg_val_gyr_hs'), ('avg_swing_time'), ('avg_stance_time'),
                        ('avg_stride_cv'), ('total_steps'), ('avg_cadence')) m(metric)
)"""

COHORT_CENTERS_SQL = "SELECT DISTINCT age AS age_center FROM patients WHERE age IS NOT NULL"

AGE_COHORT_MEMBERS_SQL = """
SELECT c.age_center, p.id AS patient_id, p.age
FROM (SELECT DISTINCT age AS age_center FROM patients WHERE age IS NOT NULL) c
JOIN patients p ON p.age IS NOT NULL AND abs(p.age - c.age_center) <= 5
"""

COHORT_VALUES_SQL = f"""
WITH {_LATEST},
centers AS (SELECT DISTINCT age AS age_center FROM patients WHERE age IS NOT NULL),
members AS (SELECT c.age_center, p.id AS patient_id FROM centers c JOIN patients p
            ON p.age IS NOT NULL AND abs(p.age - c.age_center) <= 5),
lists AS (SELECT m.age_center, v.metric, list_sort(list(v.value)) AS cohort_vals
          FROM members m JOIN vals v ON v.patient_id = m.patient_id WHERE v.value IS NOT NULL
          GROUP BY 1, 2)
SELECT c.age_center, metrics.metric, COALESCE(l.cohort_vals, CAST([] AS DOUBLE[])) AS cohort_vals
FROM centers c CROSS JOIN metrics
LEFT JOIN lists l ON l.age_center = c.age_center AND l.metric = metrics.metric
"""

_STATS = """
stats AS (
  SELECT age_center, metric, cohort_vals, len(cohort_vals) AS n,
         CASE WHEN len(cohort_vals) > 0 THEN list_sum(cohort_vals) / len(cohort_vals) END AS mean,
         CASE WHEN len(cohort_vals) > 1 THEN list_stddev_samp(cohort_vals)
              WHEN len(cohort_vals) = 1 THEN 0.0 END AS sd
  FROM (SELECT DISTINCT ON (age_center, metric) * FROM cohort_benchmark_data)
)"""

COHORT_STATS_SQL = f"""
WITH {_STATS}
SELECT age_center, metric, CAST(n AS BIGINT) AS size, mean, sd, mean - sd AS lower, mean + sd AS upper FROM stats
"""

_PER_PATIENT = f"""
WITH {_LATEST}, {_STATS},
pm AS (SELECT p.id AS patient_id, p.age, metrics.metric, v.value
       FROM patients p CROSS JOIN metrics
       LEFT JOIN vals v ON v.patient_id = p.id AND v.metric = metrics.metric
       WHERE p.age IS NOT NULL),
j AS (SELECT pm.*, s.cohort_vals, COALESCE(s.n, 0) AS n, s.mean, s.sd,
             len(list_filter(s.cohort_vals, lambda x: x < pm.value)) AS below
      FROM pm LEFT JOIN stats s ON s.age_center = pm.age AND s.metric = pm.metric)"""

_PCT = "CASE WHEN value IS NULL OR n = 0 THEN NULL ELSE CAST(printf('%.1f', (below / n) * 100.0) AS DOUBLE) END"
_LABEL = """CASE WHEN value IS NULL OR n = 0 THEN NULL WHEN value > mean + sd THEN 'above_peers'
                 WHEN value < mean - sd THEN 'below_peers' ELSE 'with_peers' END"""

COHORT_PERCENTILE_SQL = f"""{_PER_PATIENT}
SELECT patient_id, metric, {_PCT} AS percentile FROM j
"""

PEER_LABEL_SQL = f"""{_PER_PATIENT}
SELECT patient_id, metric, {_LABEL} AS label, CAST(age - 5 AS VARCHAR) || '–' || CAST(age + 5 AS VARCHAR) AS cohort_age_range
FROM j
"""


def _r4(x: str) -> str:
    return f"CAST(printf('%.4f', {x}) AS DOUBLE)"


COHORT_BENCHMARK_SQL = f"""{_PER_PATIENT}
SELECT patient_id, age AS patient_age, CAST(age - 5 AS VARCHAR) || '–' || CAST(age + 5 AS VARCHAR) AS cohort_age_range,
       metric,
       CASE WHEN n > 0 AND value IS NOT NULL THEN {_r4('value')} ELSE value END AS patient_value,
       CASE WHEN n > 0 THEN {_r4('mean')} END AS cohort_avg,
       CAST(n AS BIGINT) AS cohort_size,
       {_PCT} AS percentile,
       CASE WHEN n > 0 THEN {_r4('mean - sd')} END AS lower_bound,
       CASE WHEN n > 0 THEN {_r4('mean + sd')} END AS upper_bound,
       {_LABEL} AS label
FROM j
"""

COHORT_UPSERT_SQL = f"""
WITH fresh AS ({COHORT_VALUES_SQL}),
stored AS (SELECT DISTINCT ON (age_center, metric) * FROM cohort_benchmark_data)
SELECT COALESCE(s.age_center, f.age_center) AS age_center, COALESCE(s.metric, f.metric) AS metric,
       CASE WHEN f.metric IS NOT NULL THEN f.cohort_vals ELSE s.cohort_vals END AS cohort_vals,
       CASE WHEN f.metric IS NOT NULL THEN TIMESTAMPTZ '{DEFAULT_NOW.strftime('%Y-%m-%d %H:%M:%S')}+00' ELSE s.updated_at END AS updated_at
FROM stored s FULL OUTER JOIN fresh f ON s.age_center = f.age_center AND s.metric = f.metric
"""

COHORT_REFRESH_SQL = COHORT_UPSERT_SQL
