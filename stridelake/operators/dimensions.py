"""Account, profile and access jobs over the user, caretaker and patient dimensions.

Dimensions are small next to the telemetry facts, but every job here is still a set of
joins and aggregates (no per-row lookups), so it runs unchanged on large account tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions.identity import html_escape, normalize_login
from stridelake.functions.periods import utc_date, utc_text


def access_scope(users: DataFrame, caretakers: DataFrame, patients: DataFrame) -> DataFrame:
    """(user_id, patient_id, via) for each patient an account may view: itself, or linked patients."""
    own = (
        users.filter(F.col("role") == "patient")
        .select(F.col("id").alias("user_id"))
        .join(patients.select(F.col("user_id"), F.col("id").alias("patient_id")), "user_id")
        .select("user_id", "patient_id", F.lit("self").alias("via"))
    )
    carers = (
        users.filter(F.col("role") == "caretaker")
        .select(F.col("id").alias("user_id"))
        .join(caretakers.select("user_id", F.col("id").alias("caretaker_id")), "user_id")
    )
    linked = carers.join(
        patients.select(F.col("caretaker_id"), F.col("id").alias("patient_id")), "caretaker_id"
    ).select("user_id", "patient_id", F.lit("caretaker").alias("via"))
    return own.unionByName(linked).dropDuplicates(["user_id", "patient_id"])


def profile_status(users: DataFrame, caretakers: DataFrame, patients: DataFrame) -> DataFrame:
    """Whether each account has a profile for its role."""
    c = caretakers.select(F.col("user_id")).distinct().select("user_id", F.lit(True).alias("_c"))
    p = patients.select(F.col("user_id")).filter(F.col("user_id").isNotNull()).distinct().select("user_id", F.lit(True).alias("_p"))
    u = users.select(F.col("id").alias("user_id"), "role").join(c, "user_id", "left").join(p, "user_id", "left")
    has = F.when(F.col("role") == "caretaker", F.col("_c").isNotNull()).otherwise(F.col("_p").isNotNull())
    return u.select("user_id", "role", has.alias("has_profile"))


def profile_view(users: DataFrame, caretakers: DataFrame, patients: DataFrame) -> DataFrame:
    """Profile fields of each account that has a profile for its role."""
    u = users.select(F.col("id").alias("user_id"), "role")
    carers = u.filter(F.col("role") == "caretaker").join(
        caretakers.select("user_id", F.col("id").alias("profile_id"), "first_name", "last_name"), "user_id"
    )
    pats = u.filter((F.col("role") != "caretaker") | F.col("role").isNull()).join(
        patients.select("user_id", F.col("id").alias("profile_id"), "first_name", "last_name", "age", "height", "weight"), "user_id"
    )
    return carers.unionByName(pats, allowMissingColumns=True).select(
        "user_id", "role", "profile_id", "first_name", "last_name", "age", "height", "weight"
    )


def caretaker_roster(caretakers: DataFrame, patients: DataFrame, users: DataFrame) -> DataFrame:
    """Each caretaker's linked patients that have a user account, with the username."""
    return (
        patients.select(F.col("id").alias("patient_id"), "caretaker_id", "user_id")
        .join(caretakers.select(F.col("id").alias("caretaker_id")), "caretaker_id", "left_semi")
        .join(users.select(F.col("id").alias("user_id"), "username"), "user_id")
        .select("caretaker_id", "patient_id", "username")
    )


def alert_recipients(anomalies: DataFrame, patients: DataFrame, users: DataFrame) -> DataFrame:
    """The patient's own account email for each anomaly; null without a patient, user id or user."""
    owner = patients.select(F.col("id").alias("patient_id"), F.col("user_id"))
    mail = users.select(F.col("id").alias("user_id"), "email")
    return (
        anomalies.select("anomaly_id", "patient_id")
        .join(owner, "patient_id", "left")
        .join(mail, "user_id", "left")
        .select("anomaly_id", "patient_id", "email")
    )


def _fmt(col):
    return F.coalesce(col.cast("string"), F.lit("n/a"))


def alert_outbox(anomalies: DataFrame, patients: DataFrame, users: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One HTML alert per anomaly addressed to the patient's own email; undeliverable when none.

    `keep` names columns of `anomalies` that the result carries as well.
    """
    owner = patients.select(F.col("id").alias("patient_id"), "user_id")
    mail = users.select(F.col("id").alias("user_id"), F.col("email").alias("recipient"))
    a = anomalies.join(owner, "patient_id", "left").join(mail, "user_id", "left")
    pid = html_escape(F.col("patient_id").cast("string"))
    cause = html_escape(F.coalesce(F.col("root_cause_feature"), F.lit("unknown")))
    when = F.concat(utc_text("timestamp"), F.lit(" UTC"))
    body = F.concat(
        F.lit("<html><body><h2>Gait anomaly detected</h2><ul>"),
        F.lit("<li>Patient: "), pid, F.lit("</li>"),
        F.lit("<li>Anomaly score: "), _fmt(F.col("anomaly_score")), F.lit("</li>"),
        F.lit("<li>Root cause: "), cause, F.lit("</li>"),
        F.lit("<li>Z-score: "), _fmt(F.col("z_score")), F.lit("</li>"),
        F.lit("<li>Current value: "), _fmt(F.col("current_val")), F.lit("</li>"),
        F.lit("<li>Reference value: "), _fmt(F.col("normal_ref")), F.lit("</li>"),
        F.lit("<li>Time: "), F.coalesce(when, F.lit("n/a")), F.lit("</li>"),
        F.lit("</ul></body></html>"),
    )
    return a.select(
        "anomaly_id",
        "patient_id",
        "recipient",
        F.col("recipient").isNull().alias("undeliverable"),
        F.concat(F.lit("Gait anomaly alert for patient "), pid).alias("subject"),
        body.alias("body"),
        *(keep or []),
    )


def undelivered_alerts(anomalies: DataFrame, patients: DataFrame, users: DataFrame, attempts: DataFrame) -> DataFrame:
    """Alerts that have a recipient and were never sent, queued per recipient from the oldest on.

    One successful attempt settles an alert, whatever came before or after. Addresses that differ
    only in case share a queue. Places are counted by day first, so a long queue is no single task.
    """
    tries = attempts.groupBy("anomaly_id").agg(
        F.countDistinct("attempt_id").alias("n_attempts"), F.max("attempted_at").alias("last_attempt_at"), F.count_if(F.col("outcome") == "SENT").alias("sent")
    )
    due = anomalies.join(tries, "anomaly_id", "left").where(F.coalesce("sent", F.lit(0)) == 0)
    open_alerts = alert_outbox(due, patients, users, ["timestamp", "n_attempts", "last_attempt_at"]).where("NOT undeliverable")
    queued = open_alerts.withColumn("_queue", F.lower("recipient")).withColumn("_day", utc_date("timestamp"))
    within = Window.partitionBy("_queue", "_day").orderBy("timestamp", "anomaly_id")
    earlier = Window.partitionBy("_queue").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = queued.groupBy("_queue", "_day").count().withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    placed = queued.withColumn("_at", F.row_number().over(within)).join(days, (queued["_queue"] == days["_queue"]) & queued["_day"].eqNullSafe(days["_day"]))
    return placed.select(
        "anomaly_id", "timestamp", "recipient", (F.col("_before") + F.col("_at")).alias("queue_no"), "patient_id",
        F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"), "last_attempt_at", "subject", "body",
    )


def normalize_identity(users: DataFrame) -> DataFrame:
    """Canonical username and email of every account."""
    return users.select("id", normalize_login(F.col("username")).alias("username_norm"), normalize_login(F.col("email")).alias("email_norm"))


def duplicate_emails(users: DataFrame) -> DataFrame:
    """Emails that collide when case is ignored (no trimming), with the number of accounts."""
    return (
        users.select(F.lower("email").alias("normalized_email"))
        .groupBy("normalized_email")
        .agg(F.count(F.lit(1)).alias("n_users"))
        .filter(F.col("n_users") > 1)
    )


def identity_backfill_users(users: DataFrame, domain: str) -> DataFrame:
    """Users with a null email given '<username>@<domain>'; every other column unchanged."""
    return users.select(
        "id", "username",
        F.coalesce(F.col("email"), F.concat(F.col("username"), F.lit("@" + domain))).alias("email"),
        "role", "created_at", "updated_at",
    )


def identity_backfill_patients(patients: DataFrame) -> DataFrame:
    """Patients with a null or empty token given a fresh random one.

    Tokens are random version-4 UUIDs (122 random bits), so a collision with an existing or
    another new token is negligible; `integrity_audit` reports any that occurs.
    """
    missing = F.col("telemetry_token").isNull() | (F.col("telemetry_token") == "")
    return patients.withColumn("telemetry_token", F.when(missing, F.expr("uuid()")).otherwise(F.col("telemetry_token")))
