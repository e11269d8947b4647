"""Fact-table maintenance jobs: realignment, partitioned loads and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions import periods as P
from stridelake.operators import facts as X
from stridelake.session import materialize
from stridelake.sources.tables import Tables

DEFAULT_TODAY = dt.date(2026, 6, 1)
DEFAULT_RETENTION_DAYS = 0


def realign_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Anomalies moved to their report's timestamp; orphans dropped."""
    t = Tables(spark, base)
    return X.realign_anomalies(t.anomaly_logs, t.window_reports)


def partitioned_load(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Realigned anomalies with their report month; with `output`, also writes both fact
    tables partitioned by month below it and returns the anomalies read back."""
    t = Tables(spark, base)
    anomalies = X.partitioned_anomalies(t.anomaly_logs, t.window_reports)
    if output is None:
        return anomalies
    reports = t.window_reports.withColumn("report_month", X.report_month())
    X.write_partitioned(reports, f"{output}/window_reports")
    X.write_partitioned(anomalies, f"{output}/anomaly_logs")
    back = spark.read.parquet(f"{output}/anomaly_logs")
    return back.select(*anomalies.columns)


def retention_purge(spark: SparkSession, base: str, today: dt.date | str = DEFAULT_TODAY, retention_days: int = DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Window reports remaining after the retention purge."""
    t = Tables(spark, base)
    return X.retention_purge(t.window_reports, t.anomaly_logs, P.as_date(today), retention_days)


def purge_and_store(spark: SparkSession, store: str, today: dt.date | str, retention_days: int = DEFAULT_RETENTION_DAYS) -> list[str]:
    """Purge the month-partitioned `window_reports` below `store` and return the months rewritten.

    Only months that lose rows are written again. The cutoff is stored first, in `purged_before`;
    the rollup refreshes leave earlier days alone, whose reports are no longer complete.
    """
    day = P.as_date(today)
    reports, anomalies = (spark.read.parquet(f"{store}/{name}") for name in ("window_reports", "anomaly_logs"))
    cutoff = day - dt.timedelta(days=retention_days)
    spark.createDataFrame([(cutoff,)], "cutoff date").write.mode("append").parquet(f"{store}/purged_before")
    expired = reports.where(F.col("report_month") <= f"{cutoff:%Y-%m}")
    remaining = X.retention_purge(expired, anomalies, day, retention_days)
    before = expired.groupBy("report_month").agg(F.count("*").alias("before"))
    after = remaining.groupBy("report_month").agg(F.count("*").alias("after"))
    shrunk = before.join(after, "report_month", "left").where("before > coalesce(after, 0)")
    months = {row.report_month: row.after for row in shrunk.collect()}
    if months:
        kept = materialize(remaining.where(F.col("report_month").isin(*months)))
        X.write_partitioned(kept, f"{store}/window_reports")
        for month in (m for m, after in months.items() if after is None):
            # A dynamic overwrite leaves partitions without new rows as they are.
            kept.limit(0).drop("report_month").write.mode("overwrite").parquet(f"{store}/window_reports/report_month={month}")
    return sorted(months)


REALIGN_ANOMALIES_SQL = """
SELECT a.anomaly_id, a.window_id, w."timestamp" AS "timestamp", a."timestamp" AS old_timestamp,
       w."timestamp" <> a."timestamp" AS moved
FROM anomaly_logs a JOIN window_reports w ON w.window_report_id = a.window_id
"""

PARTITIONED_LOAD_SQL = """
SELECT a.anomaly_id, a.window_id, a.patient_id, w."timestamp" AS "timestamp", a.anomaly_score, a.root_cause_feature,
       a.z_score, a.current_val, a.normal_ref, strftime((w."timestamp" AT TIME ZONE 'UTC'), '%Y-%m') AS report_month
FROM anomaly_logs a JOIN window_reports w ON w.window_report_id = a.window_id
"""

RETENTION_PURGE_SQL = """
SELECT * FROM window_reports
WHERE "timestamp" >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
   OR window_report_id IN (SELECT window_id FROM anomaly_logs)
"""
