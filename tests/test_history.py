"""Episodes, back-tests, coverage and time texts against values worked out by hand or step by step."""

import datetime as dt

import numpy as np
import pytest

from stridelake.functions.periods import utc_text
from stridelake.operators import coverage as C
from stridelake.operators import history as H
from stridelake.operators.audit import integrity_audit
from stridelake.operators.dimensions import alert_outbox
from stridelake.operators.windows import sessionize
from stridelake.sources.tables import SCHEMAS

START = dt.datetime(2026, 3, 1, 23, 40, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def table(spark, name, *rows):
    """Rows of a table, made up for the test; columns that a row leaves out are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def test_a_pause_of_half_an_hour_keeps_an_episode_together(spark):
    times = {"a": 0, "b": 1800, "c": 3601, "d": 3601 + 1801}
    scores = {"a": (-1.0, "swing_time"), "b": (None, "max_gyr"), "c": (-3.0, None), "d": (None, None)}
    anomalies = table(spark, "anomaly_logs", *({"anomaly_id": k, "patient_id": 1, "timestamp": at(s), "anomaly_score": scores[k][0], "root_cause_feature": scores[k][1]} for k, s in times.items()))
    reports = table(spark, "window_reports", *({"window_report_id": str(s), "patient_id": p, "timestamp": at(s)} for p, s in [(1, -1), (1, 0), (1, 900), (2, 900), (1, 1800), (1, 1801), (1, 3601)]))
    found = [(r.episode_no, r.started_at.timestamp(), r.n_anomalies, r.n_windows, r.worst_score, r.main_cause) for r in H.anomaly_episodes(anomalies, reports).collect()]
    assert sorted(found) == [(1, at(0).timestamp(), 2, 3, -1.0, "max_gyr"), (2, at(3601).timestamp(), 1, 1, -3.0, None), (3, at(5402).timestamp(), 1, 0, None, None)]


def test_windows_know_the_breaks_inside_them(spark):
    """Windows of 10 samples: the message at 4 s reaches over two, an empty one belongs to none."""
    sent = [(0, 4), (1, 3), (2, 0), (4, 8), (9, 5), (10, 3)]
    messages = [(1, at(s), 0, i, False, [0.0] * n) for i, (s, n) in enumerate(sent)]
    schema = "patient_id long, timestamp timestamp, partition int, offset long, is_start boolean, samples array<double>"
    found = C.window_continuity(sessionize(spark.createDataFrame(messages, schema)), 10).collect()
    assert sorted((r.window_no, r.n_messages, r.elapsed_s, r.longest_gap_s) for r in found) == [(1, 3, 4.0, 3.0), (2, 2, 5.0, 5.0)]


def test_slope_and_trend_of_a_few_days(spark):
    days = [(1, 2.0), (2, 1.0), (4, 4.0), (4, 6.0), (6, None)]
    rows = [{"patient_id": 1, "report_date": dt.date(2026, 1, d), "avg_swing_time": v, "avg_stride_cv": float("inf")} for d, v in days]
    (found,) = H.gait_drift(table(spark, "daily_averages", *rows)).collect()
    # Daily values 2, 1 and 5: slopes -1, 1 and 2 a day, two pairs rise and one falls.
    assert (found.feature, found.n_days, found.slope_per_year, found.trend_z) == ("avg_swing_time", 3, 365.0, 0.0)


def test_times_are_written_in_utc_whatever_the_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        moment = dt.datetime(2026, 3, 8, 7, 5, 9, 120, tzinfo=dt.timezone.utc)  # an hour that New York skips
        report = table(spark, "window_reports", {"window_report_id": "r", "timestamp": moment, "patient_id": 9})
        empty = {name: table(spark, name) for name in ("caretakers", "patients", "daily_averages", "anomaly_logs")}
        users = table(spark, "users", {"id": 1, "username": "a"}, {"id": 2, "username": "b", "role": "guest"})
        found = integrity_audit(users, empty["caretakers"], empty["patients"], report, empty["anomaly_logs"], empty["daily_averages"])
        assert sorted(map(tuple, found.collect())) == [("users", "check_role", "2"), ("window_reports", "fk_patient", "r|2026-03-08 07:05:09.000120")]
        anomaly = table(spark, "anomaly_logs", {"anomaly_id": "a", "patient_id": 9, "timestamp": moment, "root_cause_feature": "<b>"})
        (alert,) = alert_outbox(anomaly, empty["patients"], users).collect()
        assert "<li>Time: 2026-03-08 07:05:09 UTC</li>" in alert.body and "&lt;b&gt;" in alert.body and alert.undeliverable
        assert report.select(utc_text("timestamp")).first()[0] == "2026-03-08 07:05:09"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
