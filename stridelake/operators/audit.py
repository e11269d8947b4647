"""Relational integrity audit for file tables, which enforce no keys or constraints.

Each rule is an anti join or a grouped count; all violations are unioned into one
(table_name, rule, row_ref) list. Each violating row is listed once per rule it breaks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.periods import utc_text

def _ref(table: str) -> Column:
    if table == "window_reports":
        return F.concat_ws("|", F.col("window_report_id"), utc_text("timestamp", micros=True))
    if table == "anomaly_logs":
        return F.concat_ws("|", F.col("anomaly_id"), utc_text("timestamp", micros=True))
    if table == "daily_averages":
        return F.col("daily_report_id")
    return F.col("id").cast("string")


def _violations(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), _ref(table).alias("row_ref"))


def _shared(df: DataFrame, table: str, rule: str, key: list[Column], non_null: bool = True) -> DataFrame:
    """Rows whose value of `key` is shared with another row (nulls never collide)."""
    keyed = df.select("*", *[k.alias(f"_k{i}") for i, k in enumerate(key)])
    kcols = [f"_k{i}" for i in range(len(key))]
    if non_null:
        keyed = keyed.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in kcols]))
    dup = keyed.groupBy(*kcols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(*kcols)
    return _violations(keyed.join(dup, kcols, "left_semi"), table, rule)


def _missing_ref(df: DataFrame, table: str, rule: str, col: str, target: DataFrame, target_col: str) -> DataFrame:
    refs = target.select(F.col(target_col).alias(col)).distinct()
    return _violations(df.filter(F.col(col).isNotNull()).join(refs, col, "left_anti"), table, rule)


def integrity_audit(users, caretakers, patients, reports, anomalies, daily) -> DataFrame:
    """Every violation of key, unique, check and foreign-key rules across the six tables."""
    parts = [
        _shared(users, "users", "duplicate_key", [F.col("id")]),
        _shared(caretakers, "caretakers", "duplicate_key", [F.col("id")]),
        _shared(patients, "patients", "duplicate_key", [F.col("id")]),
        _shared(reports, "window_reports", "duplicate_key", [F.col("window_report_id"), F.col("timestamp")]),
        _shared(anomalies, "anomaly_logs", "duplicate_key", [F.col("anomaly_id"), F.col("timestamp")]),
        _shared(daily, "daily_averages", "duplicate_key", [F.col("daily_report_id")]),
        _shared(users, "users", "unique_username", [F.col("username")]),
        _shared(users, "users", "unique_email", [F.lower(F.col("email"))]),
        _shared(patients, "patients", "unique_user_id", [F.col("user_id")]),
        _shared(caretakers, "caretakers", "unique_user_id", [F.col("user_id")]),
        _shared(patients, "patients", "unique_token", [F.col("telemetry_token")]),
        _shared(daily, "daily_averages", "unique_patient_date", [F.col("patient_id"), F.col("report_date")]),
        _violations(users.filter(~F.col("role").isin("caretaker", "patient")), "users", "check_role"),
        _violations(reports.filter(F.col("status").isNotNull() & ~F.col("status").isin("CALIBRATING", "MONITORING")), "window_reports", "check_status"),
        _violations(reports.filter(F.col("gait_health").isNotNull() & ~F.col("gait_health").isin("NORMAL", "ANOMALY_DETECTED")), "window_reports", "check_health"),
        _missing_ref(patients, "patients", "fk_user", "user_id", users, "id"),
        _missing_ref(caretakers, "caretakers", "fk_user", "user_id", users, "id"),
        _missing_ref(patients, "patients", "fk_caretaker", "caretaker_id", caretakers, "id"),
        _missing_ref(reports, "window_reports", "fk_patient", "patient_id", patients, "id"),
        _missing_ref(anomalies, "anomaly_logs", "fk_patient", "patient_id", patients, "id"),
        _missing_ref(daily, "daily_averages", "fk_patient", "patient_id", patients, "id"),
        _violations(
            anomalies.join(
                reports.select(F.col("window_report_id").alias("window_id"), "timestamp").distinct(), ["window_id", "timestamp"], "left_anti"
            ),
            "anomaly_logs",
            "fk_report",
        ),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()
