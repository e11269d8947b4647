"""Account, profile, access and alert jobs over the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import audit as A
from stridelake.operators import dimensions as D
from stridelake.sources.tables import Tables

# Domain of placeholder emails given to accounts that have none.
PLACEHOLDER_DOMAIN = "placeholder.invalid"


def access_scope(spark: SparkSession, base: str) -> DataFrame:
    """Which patients each account may view."""
    t = Tables(spark, base)
    return D.access_scope(t.users, t.caretakers, t.patients)


def profile_status(spark: SparkSession, base: str) -> DataFrame:
    """Whether each account has a profile for its role."""
    t = Tables(spark, base)
    return D.profile_status(t.users, t.caretakers, t.patients)


def profile_view(spark: SparkSession, base: str) -> DataFrame:
    """Profile fields of every account with a profile."""
    t = Tables(spark, base)
    return D.profile_view(t.users, t.caretakers, t.patients)


def caretaker_roster(spark: SparkSession, base: str) -> DataFrame:
    """Each caretaker's linked patients with usernames."""
    t = Tables(spark, base)
    return D.caretaker_roster(t.caretakers, t.patients, t.users)


def alert_recipients(spark: SparkSession, base: str) -> DataFrame:
    """The patient's own email for each anomaly."""
    t = Tables(spark, base)
    return D.alert_recipients(t.anomaly_logs, t.patients, t.users)


def alert_outbox(spark: SparkSession, base: str) -> DataFrame:
    """One HTML alert per logged anomaly."""
    t = Tables(spark, base)
    return D.alert_outbox(t.anomaly_logs, t.patients, t.users)


def alert_outbox_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Alerts still to be delivered, in the order of each recipient's queue."""
    t = Tables(spark, base)
    return D.undelivered_alerts(t.anomaly_logs, t.patients, t.users, t.alert_deliveries)


def normalize_identity(spark: SparkSession, base: str) -> DataFrame:
    """Canonical login identifiers of every account."""
    return D.normalize_identity(Tables(spark, base).users)


def duplicate_emails(spark: SparkSession, base: str) -> DataFrame:
    """Emails that collide when case is ignored."""
    return D.duplicate_emails(Tables(spark, base).users)


def identity_backfill(spark: SparkSession, base: str, domain: str = PLACEHOLDER_DOMAIN) -> DataFrame:
    """Users with missing emails backfilled from their username."""
    return D.identity_backfill_users(Tables(spark, base).users, domain)


def integrity_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every key, unique, check and foreign-key violation."""
    t = Tables(spark, base)
    return A.integrity_audit(t.users, t.caretakers, t.patients, t.window_reports, t.anomaly_logs, t.daily_averages)


ACCESS_SCOPE_SQL = """
SELECT DISTINCT u.id AS user_id, p.id AS patient_id, 'self' AS via
FROM users u JOIN patients p ON p.user_id = u.id WHERE u.role = 'patient'
UNION
SELECT DISTINCT u.id, p.id, 'caretaker'
FROM users u JOIN caretakers c ON c.user_id = u.id JOIN patients p ON p.caretaker_id = c.id WHERE u.role = 'caretaker'
"""

PROFILE_STATUS_SQL = """
SELECT u.id AS user_id, u.role,
       CASE WHEN u.role = 'caretaker' THEN EXISTS (SELECT 1 FROM caretakers c WHERE c.user_id = u.id)
            ELSE EXISTS (SELECT 1 FROM patients p WHERE p.user_id = u.id) END AS has_profile
FROM users u
"""

PROFILE_VIEW_SQL = """
SELECT u.id AS user_id, u.role, c.id AS profile_id, c.first_name, c.last_name,
       CAST(NULL AS INTEGER) AS age, CAST(NULL AS DOUBLE) AS height, CAST(NULL AS DOUBLE) AS weight
FROM users u JOIN caretakers c ON c.user_id = u.id WHERE u.role = 'caretaker'
UNION ALL
SELECT u.id, u.role, p.id, p.first_name, p.last_name, p.age, p.height, p.weight
FROM users u JOIN patients p ON p.user_id = u.id WHERE u.role IS DISTINCT FROM 'caretaker'
"""

CARETAKER_ROSTER_SQL = """
SELECT p.caretaker_id, p.id AS patient_id, u.username
FROM patients p JOIN users u ON u.id = p.user_id
WHERE p.caretaker_id IN (SELECT id FROM caretakers)
"""

ALERT_RECIPIENTS_SQL = """
SELECT a.anomaly_id, a.patient_id, u.email
FROM anomaly_logs a LEFT JOIN patients p ON p.id = a.patient_id LEFT JOIN users u ON u.id = p.user_id
"""

NORMALIZE_IDENTITY_SQL = """
SELECT id,
       lower(regexp_replace(username, '^[\\s\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\s\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g')) AS username_norm,
       lower(regexp_replace(email, '^[\\s\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\s\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '', 'g')) AS email_norm
FROM users
"""

DUPLICATE_EMAILS_SQL = """
SELECT lower(email) AS normalized_email, COUNT(*) AS n_users FROM users GROUP BY 1 HAVING COUNT(*) > 1
"""

IDENTITY_BACKFILL_SQL = f"""
SELECT id, username, COALESCE(email, username || '@{PLACEHOLDER_DOMAIN}') AS email, role, created_at, updated_at FROM users
"""

ALERT_OUTBOX_DELIVERY_SQL = """
WITH tries AS (
  SELECT anomaly_id, COUNT(DISTINCT attempt_id) AS n_attempts, MAX(attempted_at) AS last_attempt_at FROM alert_deliveries GROUP BY anomaly_id)
SELECT a.anomaly_id, a."timestamp" AS "timestamp", u.email AS recipient,
       ROW_NUMBER() OVER (PARTITION BY lower(u.email) ORDER BY a."timestamp", a.anomaly_id) AS queue_no,
       a.patient_id, COALESCE(t.n_attempts, 0) AS n_attempts, t.last_attempt_at
FROM anomaly_logs a JOIN patients p ON p.id = a.patient_id JOIN users u ON u.id = p.user_id LEFT JOIN tries t ON t.anomaly_id = a.anomaly_id
WHERE u.email IS NOT NULL AND a.anomaly_id NOT IN (SELECT anomaly_id FROM alert_deliveries WHERE outcome = 'SENT' AND anomaly_id IS NOT NULL)
"""

_TS = "strftime(\"timestamp\", '%Y-%m-%d %H:%M:%S.%f')"

INTEGRITY_AUDIT_SQL = f"""
WITH wr AS (SELECT *, window_report_id || '|' || {_TS} AS ref FROM window_reports),
al AS (SELECT *, anomaly_id || '|' || {_TS} AS ref FROM anomaly_logs),
v AS (
  SELECT 'users' AS table_name, 'duplicate_key' AS rule, CAST(id AS VARCHAR) AS row_ref FROM users WHERE id IN (SELECT id FROM users GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'caretakers', 'duplicate_key', CAST(id AS VARCHAR) FROM caretakers WHERE id IN (SELECT id FROM caretakers GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'patients', 'duplicate_key', CAST(id AS VARCHAR) FROM patients WHERE id IN (SELECT id FROM patients GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'window_reports', 'duplicate_key', ref FROM wr WHERE (window_report_id, "timestamp") IN (SELECT (window_report_id, "timestamp") FROM window_reports GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'anomaly_logs', 'duplicate_key', ref FROM al WHERE (anomaly_id, "timestamp") IN (SELECT (anomaly_id, "timestamp") FROM anomaly_logs GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'daily_averages', 'duplicate_key', daily_report_id FROM daily_averages WHERE daily_report_id IN (SELECT daily_report_id FROM daily_averages GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'users', 'unique_username', CAST(id AS VARCHAR) FROM users WHERE username IN (SELECT username FROM users GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'users', 'unique_email', CAST(id AS VARCHAR) FROM users WHERE lower(email) IN (SELECT lower(email) FROM users GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'patients', 'unique_user_id', CAST(id AS VARCHAR) FROM patients WHERE user_id IN (SELECT user_id FROM patients WHERE user_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'caretakers', 'unique_user_id', CAST(id AS VARCHAR) FROM caretakers WHERE user_id IN (SELECT user_id FROM caretakers WHERE user_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'patients', 'unique_token', CAST(id AS VARCHAR) FROM patients WHERE telemetry_token IN (SELECT telemetry_token FROM patients GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'daily_averages', 'unique_patient_date', daily_report_id FROM daily_averages WHERE (patient_id, report_date) IN (SELECT (patient_id, report_date) FROM daily_averages GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'users', 'check_role', CAST(id AS VARCHAR) FROM users WHERE role NOT IN ('caretaker', 'patient')
  UNION ALL SELECT 'window_reports', 'check_status', ref FROM wr WHERE status IS NOT NULL AND status NOT IN ('CALIBRATING', 'MONITORING')
  UNION ALL SELECT 'window_reports', 'check_health', ref FROM wr WHERE gait_health IS NOT NULL AND gait_health NOT IN ('NORMAL', 'ANOMALY_DETECTED')
  UNION ALL SELECT 'patients', 'fk_user', CAST(id AS VARCHAR) FROM patients WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
  UNION ALL SELECT 'caretakers', 'fk_user', CAST(id AS VARCHAR) FROM caretakers WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
  UNION ALL SELECT 'patients', 'fk_caretaker', CAST(id AS VARCHAR) FROM patients WHERE caretaker_id IS NOT NULL AND caretaker_id NOT IN (SELECT id FROM caretakers)
  UNION ALL SELECT 'window_reports', 'fk_patient', ref FROM wr WHERE patient_id NOT IN (SELECT id FROM patients)
  UNION ALL SELECT 'anomaly_logs', 'fk_patient', ref FROM al WHERE patient_id NOT IN (SELECT id FROM patients)
  UNION ALL SELECT 'daily_averages', 'fk_patient', daily_report_id FROM daily_averages WHERE patient_id NOT IN (SELECT id FROM patients)
  UNION ALL SELECT 'anomaly_logs', 'fk_report', ref FROM al a WHERE NOT EXISTS (SELECT 1 FROM window_reports w WHERE w.window_report_id = a.window_id AND w."timestamp" = a."timestamp")
)
SELECT DISTINCT table_name, rule, row_ref FROM v
"""


def write_identity_backfill(spark: SparkSession, base: str, output: str, domain: str = PLACEHOLDER_DOMAIN) -> None:
    """Write users with placeholder emails and patients with every token present and unique."""
    t = Tables(spark, base)
    D.identity_backfill_users(t.users, domain).write.mode("overwrite").parquet(f"{output}/users")
    D.identity_backfill_patients(t.patients).write.mode("overwrite").parquet(f"{output}/patients")


def write_lowercased_emails(spark: SparkSession, base: str, output: str) -> bool:
    """When no two emails collide ignoring case, write users with lower-cased emails; returns
    whether the table was written (colliding emails must be resolved first)."""
    from pyspark.sql import functions as F

    t = Tables(spark, base)
    if D.duplicate_emails(t.users).take(1):
        return False
    t.users.withColumn("email", F.lower("email")).write.mode("overwrite").parquet(f"{output}/users")
    return True


def append_alert_outbox(spark: SparkSession, base: str, outbox: str) -> DataFrame:
    """Append alerts for anomalies not yet in the outbox (at most once per anomaly); returns them."""
    from stridelake.streaming.sinks import write_outbox

    t = Tables(spark, base)
    return write_outbox(D.alert_outbox(t.anomaly_logs, t.patients, t.users), outbox)
