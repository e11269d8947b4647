"""Declared schemas and readers for the relational tables and landed message tables.

Every table is read with an explicit schema (never inferred), so column pruning and
filter pushdown reach the parquet scan and a drifting file fails loudly.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TELEMETRY_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

DEVICE_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("offset", T.LongType()),
    ]
)

PATIENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("caretaker_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("telemetry_token", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

CARETAKERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

GAIT_FEATURE_COLUMNS = ["max_gyr_ms", "val_gyr_hs", "swing_time", "stance_time", "stride_time", "stride_cv"]

WINDOW_REPORTS = T.StructType(
    [
        T.StructField("window_report_id", T.StringType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("gait_health", T.StringType()),
        T.StructField("anomaly_score", T.DoubleType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in GAIT_FEATURE_COLUMNS]
    + [
        T.StructField("n_strides", T.IntegerType()),
        T.StructField("steps", T.IntegerType()),
        T.StructField("calories", T.DoubleType()),
        T.StructField("distance_m", T.DoubleType()),
    ]
)

ANOMALY_LOGS = T.StructType(
    [
        T.StructField("anomaly_id", T.StringType()),
        T.StructField("window_id", T.StringType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("root_cause_feature", T.StringType()),
        T.StructField("z_score", T.DoubleType()),
        T.StructField("current_val", T.DoubleType()),
        T.StructField("normal_ref", T.DoubleType()),
    ]
)

# Measures shared by the daily, weekly, monthly and yearly rollup tables, in table order.
ROLLUP_MEASURES = T.StructType(
    [
        T.StructField("total_windows_analyzed", T.LongType()),
        T.StructField("total_steps", T.LongType()),
        T.StructField("total_calories", T.DoubleType()),
        T.StructField("total_distance_m", T.DoubleType()),
        T.StructField("avg_max_gyr_ms", T.DoubleType()),
        T.StructField("avg_val_gyr_hs", T.DoubleType()),
        T.StructField("avg_swing_time", T.DoubleType()),
        T.StructField("avg_stance_time", T.DoubleType()),
        T.StructField("avg_stride_cv", T.DoubleType()),
        T.StructField("avg_cadence", T.DoubleType()),
        T.StructField("anomaly_count", T.LongType()),
    ]
)
MEASURE_COLUMNS = [f.name for f in ROLLUP_MEASURES.fields]

DAILY_AVERAGES = T.StructType(
    [
        T.StructField("daily_report_id", T.StringType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("report_date", T.DateType()),
    ]
    + ROLLUP_MEASURES.fields
)

WEEKLY_AVERAGES, MONTHLY_AVERAGES, YEARLY_AVERAGES = (
    T.StructType(
        [T.StructField(f"{grain}_report_id", T.StringType()), T.StructField("patient_id", T.LongType()), T.StructField(key, kind)]
        + ROLLUP_MEASURES.fields
    )
    for grain, key, kind in (
        ("weekly", "report_week", T.StringType()),
        ("monthly", "report_month", T.StringType()),
        ("yearly", "report_year", T.IntegerType()),
    )
)

COHORT_BENCHMARK_DATA = T.StructType(
    [
        T.StructField("age_center", T.IntegerType()),
        T.StructField("metric", T.StringType()),
        T.StructField("cohort_vals", T.ArrayType(T.DoubleType())),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ALERT_DELIVERIES = T.StructType(
    [
        T.StructField("attempt_id", T.StringType()),
        T.StructField("anomaly_id", T.StringType()),
        T.StructField("attempted_at", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "telemetry_records": TELEMETRY_RECORDS,
    "device_messages": DEVICE_MESSAGES,
    "patients": PATIENTS,
    "users": USERS,
    "caretakers": CARETAKERS,
    "window_reports": WINDOW_REPORTS,
    "anomaly_logs": ANOMALY_LOGS,
    "daily_averages": DAILY_AVERAGES,
    "weekly_averages": WEEKLY_AVERAGES,
    "monthly_averages": MONTHLY_AVERAGES,
    "yearly_averages": YEARLY_AVERAGES,
    "cohort_benchmark_data": COHORT_BENCHMARK_DATA,
    "api_requests": API_REQUESTS,
    "alert_deliveries": ALERT_DELIVERIES,
}


def table_path(base: str, name: str) -> str:
    """Location of table `name` below `base`: a `<name>.parquet` file or folder."""
    return os.path.join(base, f"{name}.parquet")


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at `path`, on any file system Spark reads, or None if nothing is stored there.

    Every other error is raised: a read that fails must not pass for an empty table.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # The second comes of a folder without data files, which a write of no rows leaves behind.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessors for every table under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
