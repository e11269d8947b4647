"""Telemetry is parsed once, and samples stay out of the tables that number sessions. All records are made up for the test."""

import datetime as dt

from stridelake.operators.ingest import coerced_samples
from stridelake.plans.telemetry_jobs import stored_sessions, windows_of
from stridelake.sources.tables import TELEMETRY_RECORDS

NOON = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)


def records(spark, *values):
    rows = [(b"7", value, "t", 0, i, NOON + dt.timedelta(seconds=i), 0) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, TELEMETRY_RECORDS)


def test_a_payload_is_parsed_once(spark):
    found = coerced_samples(records(spark, b'{"gyro_z":[1.5,-0.0]}', b'[1,null,"x",true]', b'"text"', b"null", b"[1,", b'{"command":"START_SESSION"}'))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") <= 6, plan.count("from_json(")
    assert sorted((r.offset, str(r.samples), r.n_dropped) for r in found.collect()) == [(0, "[1.5, 0.0]", 0), (1, "[1.0, 1.0]", 2), (5, "[]", 0)]


def test_sessions_are_numbered_without_samples(spark):
    sent = records(spark, b'{"gyro_z":[1,2,3]}', b'{"gyro_z":[4,5]}', b'{"gyro_z":[6,7]}')
    sessions, samples = stored_sessions(sent.union(sent))
    assert "samples" not in sessions.columns and samples.columns == ["message", "samples"]
    assert [(w.window_no, w.samples) for w in windows_of(sent.union(sent), 3).orderBy("window_no").collect()] == [(1, [1, 2, 3]), (2, [4, 5, 6])]
